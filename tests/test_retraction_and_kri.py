"""Retractions and monthly risk indicators on small made-up histories, and on the sample tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from exposure_lake.plans import history_jobs, retract_jobs
from exposure_lake.plans.state_jobs import replay_history
from exposure_lake.schema import EXPOSURE_EVENTS
from exposure_lake.sources.tables import exposure_events, exposures_current, table_path
from oracle import compare, duck


def events(spark, rows):
    """Rows of dictionaries, in arrival order, with defaults for what they leave out."""
    data = []
    for seq, row in enumerate(rows):
        values = {"event_id": f"e{seq}", "arrival_seq": seq, "office_id": "o1", "asset_id": "a1", "severity": 10, "exposure_status": "open",
                  "created_at": dt.datetime(2024, 6, 1 + seq)} | row
        data.append(tuple(values.get(f.name) for f in EXPOSURE_EVENTS.fields))
    return spark.createDataFrame(data, EXPOSURE_EVENTS)


@pytest.fixture
def tables(spark, tmp_path):
    day = [dt.datetime(2024, 5, d) for d in range(1, 9)]
    history = events(spark, [
        {"exposure_id": "both", "timestamp": day[0], "scanner_id": "good", "severity": 20, "risk_score": 2.0},
        {"exposure_id": "both", "timestamp": day[1], "scanner_id": "bad", "severity": 95, "risk_score": 9.0, "dst_ip": "10.0.0.1"},
        {"exposure_id": "only", "timestamp": day[2], "scanner_id": "bad"},
        {"exposure_id": "only", "timestamp": day[3], "scanner_id": "bad"},
        {"exposure_id": "other", "timestamp": day[4], "scanner_id": "good"},
        {"exposure_id": "other", "timestamp": day[5], "scanner_id": None}])
    history.write.parquet(table_path(str(tmp_path), "exposure_events"))
    current = replay_history(history).drop("_arrivals", "_new_key").withColumn("office_name", F.lit("North"))
    unknown = current.where("exposure_id = 'other'").withColumn("exposure_id", F.lit("unknown to the history"))
    current.unionByName(unknown).write.parquet(table_path(str(tmp_path), "exposures_current"))
    return str(tmp_path)


def test_retraction_restores_or_removes(spark, tables, tmp_path):
    out = str(tmp_path / "new")
    found = {r.exposure_id: r for r in retract_jobs.retract(spark, tables, out).collect()}
    assert {k: (r.outcome, r.retracted_events, r.severity, r.risk_score) for k, r in found.items()} == {
        "both": ("restored", 1, 20, 2.0), "only": ("removed", 2, None, None)}
    assert found["both"].last_seen == dt.datetime(2024, 5, 1)
    before = {r.exposure_id: r for r in exposures_current(spark, tables).collect()}
    after = {r.exposure_id: r for r in exposures_current(spark, out).collect()}
    assert set(after) == set(before) - {"only"}
    assert all(after[k] == before[k] for k in after if k != "both")
    assert (after["both"].office_name, after["both"].dst_ip, after["both"].id) == ("North", None, before["both"].id)
    assert exposure_events(spark, out).count() == 3 and exposure_events(spark, tables).count() == 6
    assert retract_jobs.retract(spark, out, str(tmp_path / "again"), "bad").count() == 0


def test_retraction_of_a_period(spark, tables, tmp_path):
    report = retract_jobs.retract(spark, tables, str(tmp_path / "new"), "bad", dt.datetime(2024, 6, 2), dt.datetime(2024, 6, 4))
    assert {(r.exposure_id, r.outcome, r.retracted_events) for r in report.collect()} == {("both", "restored", 1), ("only", "restored", 1)}


def test_indicators_at_month_ends(spark):
    history = events(spark, [
        {"exposure_id": "x", "timestamp": dt.datetime(2023, 1, 1), "risk_score": 3.0},  # over 30 days before the end of January
        {"exposure_id": "y", "timestamp": dt.datetime(2023, 1, 31), "asset_id": "a2", "severity": 90},  # also counts for February
        {"exposure_id": "z", "timestamp": dt.datetime(2023, 3, 5), "exposure_status": "resolved"},
        {"exposure_id": "x", "timestamp": dt.datetime(2023, 3, 6), "asset_id": "a3"},
        {"exposure_id": "x", "timestamp": None}])
    found = {tuple(r) for r in history_jobs.kri_by_month(history).collect()}
    assert found == {(dt.date(2023, 1, 1), "o1", 1, 1, 1, 100.0, 1, None), (dt.date(2023, 2, 1), "o1", 1, 1, 1, 100.0, 1, None),
                     (dt.date(2023, 3, 1), "o1", 1, 1, 2, 50.0, 0, 3.0)}
    assert history_jobs.kri_by_month(events(spark, [])).count() == 0


def test_indicators_match_their_sql(spark, sf001):
    with open(os.path.join(os.path.dirname(history_jobs.__file__), "office_kri_by_month.sql"), encoding="utf-8") as file:
        assert compare(history_jobs.office_kri_by_month(spark, sf001), duck(sf001), file.read(), ordered=False) == []
