"""Change log, daily backlog and snapshot audit on small made-up histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from exposure_lake.plans.history_jobs import audit_snapshot, backlog_by_day, change_log
from exposure_lake.plans.state_jobs import replay_history
from exposure_lake.schema import EXPOSURE_EVENTS


def history(spark, rows):
    """Rows of (exposure, day of May 2024, status, severity, risk, service, class), in arrival order."""
    names = [f.name for f in EXPOSURE_EVENTS.fields]
    data = []
    for seq, (exposure, day, status, severity, risk, service, kind) in enumerate(rows):
        values = {"event_id": f"e{seq}", "arrival_seq": seq, "office_id": "o1", "exposure_id": exposure, "severity": severity,
                  "timestamp": dt.datetime(2024, 5, day, 9), "created_at": dt.datetime(2024, 6, 1), "exposure_status": status,
                  "exposure_class": kind, "risk_score": risk, "service_json": service}
        data.append(tuple(values.get(name) for name in names))
    return spark.createDataFrame(data, EXPOSURE_EVENTS)


def test_change_log(spark):
    log = change_log(history(spark, [
        ("x", 5, "open", 50, None, '{"name":"a"}', "db"),
        ("x", 6, "open", 50, None, None, "db"),
        ("x", 4, "resolved", 50, 0.0, "", "db"),
        ("x", 7, "resolved", 60, None, None, "db"),
        ("y", 7, "open", 1, None, None, "db")])).orderBy("event_id").collect()
    assert [(r.event_id, r.changed) for r in log] == [("e2", ["exposure_status", "risk_score", "service_json"]), ("e3", ["severity"])]
    assert log[0].changed_at == dt.datetime(2024, 5, 4, 9)
    assert (log[0].old_status, log[0].new_status, log[0].old_risk_score, log[0].new_risk_score) == ("open", "resolved", None, 0.0)
    assert (log[1].old_severity, log[1].new_severity, log[1].old_service_json, log[1].new_service_json) == (50, 60, "", "")


def test_backlog_matches_a_count_of_every_day(spark):
    rows = [("x", 1, "open", 1, None, None, "db"), ("x", 4, "resolved", 1, None, None, "db"), ("y", 2, "observed", 1, None, None, "db"),
            ("y", 5, "open", 1, None, None, "web"), ("z", 3, "open", 1, None, None, "db"), ("z", 3, "suppressed", 1, None, None, "db"),
            ("x", 7, "open", 1, None, None, "web"), ("x", 2, "observed", 1, None, None, "web"), ("w", 8, "resolved", 1, None, None, "db")]
    expected, before = set(), {}
    for day in range(1, 9):
        now = {}
        for _, r in sorted(enumerate(rows), key=lambda x: (x[1][1], x[0])):
            if r[1] <= day:
                now[r[0]] = r[6] if r[2] in ("open", "observed") else None
        for kind in ("db", "web"):
            opened = sum(k == kind and before.get(x) != kind for x, k in now.items())
            closed = sum(k == kind and now.get(x) != kind for x, k in before.items())
            count = sum(k == kind for k in now.values())
            if count or opened or closed:
                expected.add((dt.date(2024, 5, day), "o1", kind, count, opened, closed))
        before = now
    found = [tuple(r) for r in backlog_by_day(history(spark, rows)).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_backlog_of_no_events(spark):
    assert backlog_by_day(history(spark, [])).count() == 0


def test_audit_names_each_disagreement(spark):
    events = history(spark, [("same", 1, "open", 5, None, None, "db"), ("same", 2, "open", 6, None, None, "db"),
                             ("other", 1, "open", 5, 1.5, None, "db"), ("twice", 1, "open", 5, None, None, "db"),
                             ("lost", 1, "open", 5, None, None, "db")])
    replayed = replay_history(events).drop("_arrivals", "_new_key")
    other = F.col("exposure_id") == "other"
    current = (replayed.where("exposure_id <> 'lost'").withColumn("severity", F.when(other, 9).otherwise(F.col("severity")))
               .withColumn("risk_score", F.when(~other, F.col("risk_score"))))
    extra = replayed.where("exposure_id = 'lost'").withColumn("exposure_id", F.lit("extra"))
    current = current.unionByName(current.where("exposure_id = 'twice'")).unionByName(extra)
    found = {r.exposure_id: (r.verdict, r.differing, r.history_rows) for r in audit_snapshot(current, events).collect()}
    assert found == {"same": ("same", [], 2), "other": ("differs", ["risk_score", "severity"], 1), "twice": ("repeated", [], 1),
                     "lost": ("only_history", [], 1), "extra": ("only_current", [], 0)}
