"""Strict reading, rule checks and text limits of canonical events built here."""

from __future__ import annotations

import copy
import json

from pyspark.sql import functions as F

from exposure_lake.operators.sanitize import sanitize_events
from exposure_lake.operators.validate import with_rule_errors
from exposure_lake.sources.feed import parse_events

# A minimal valid event, made up for the test.
BASE = {
    "schema_version": "1.0.0", "@timestamp": "2024-05-01T10:00:00Z",
    "event": {"id": "e-1", "kind": "event", "category": ["network"], "type": ["info"],
              "action": "exposure_opened", "severity": 70, "risk_score": 55.5},
    "office": {"id": "o1", "name": "Harbour Street"},
    "scanner": {"id": "s1", "type": "nmap"},
    "target": {"asset": {"id": "10.0.0.1", "ip": ["10.0.0.1"], "managed": True}},
    "exposure": {"id": "x1", "class": "remote_admin_exposed", "status": "open",
                 "vector": {"transport": "tcp", "protocol": "ssh", "dst": {"ip": "10.0.0.1", "port": 22}},
                 "confidence": 0.9},
}


def variant(**changes):
    doc = copy.deepcopy(BASE)
    for path, value in changes.items():
        node = doc
        keys = path.split("__")
        for k in keys[:-1]:
            node = node[k]
        if value is _DROP:
            node.pop(keys[-1])
        else:
            node[keys[-1]] = value
    return json.dumps(doc)


_DROP = object()


def _parse(spark, payloads):
    feed = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "feed_seq long, payload string")
    return parse_events(feed, keep=["feed_seq"])


def test_strict_reading(spark):
    aliased = json.loads(variant(**{"@timestamp": _DROP}))
    aliased["timestamp"] = "2024-05-01T10:00:00Z"
    both = json.loads(variant())
    both["timestamp"] = "2024-05-01T10:00:00Z"
    class_alias = json.loads(variant())
    class_alias["exposure"]["class_"] = class_alias["exposure"].pop("class")
    payloads = [
        variant(),                                                  # 0 valid
        variant(event__extra="x"),                                  # 1 unknown key deep
        variant(event__severity="70"),                              # 2 string for int
        variant(event__severity=70.0),                              # 3 float for int
        json.dumps(aliased),                                        # 4 alias accepted
        json.dumps(both),                                           # 5 both spellings
        json.dumps(class_alias),                                    # 6 class_ accepted
        variant().replace('"kind": "event"', '"kind": "event", "kind": "alert"'),  # 7 repeated key
        variant(event__category=["network", None]),                 # 8 null list member
        variant(office=_DROP),                                      # 9 missing office
        variant(**{"@timestamp": "yesterday"}),                     # 10 not ISO
        variant(target__asset__managed="yes"),                      # 11 string for bool
        variant(evidence=[{"http": {"title": "t", "body": "secret"}}]),  # 12 body not in model
        variant()[:-5],                                             # 13 truncated
        "[1, 2]",                                                   # 14 not an object
        variant(exposure__vector__dst__port=None, disposition=None),  # 15 nulls for optional
        variant(event__risk_score=100),                             # 16 integer for number
        variant(**{"@timestamp": "20240501T100000Z"}, exposure__first_seen="2024-05-01"),  # 17 other ISO-8601 forms
    ]
    got = {r.feed_seq: r for r in _parse(spark, payloads).collect()}
    accepted = {k for k, r in got.items() if r.accepted}
    assert accepted == {0, 4, 6, 15, 16, 17}
    for k, r in got.items():
        assert (len(r.read_errors) == 0) == r.accepted
        if not r.accepted:
            assert r.event is None
    assert got[4].timestamp is not None and got[6].exposure["class"] == "remote_admin_exposed"
    assert got[17].timestamp == got[0].timestamp and got[17].exposure["first_seen"].isoformat() == "2024-05-01T00:00:00"
    assert got[0].event["severity"] == 70 and got[0].target["asset"]["managed"] is True


def test_rules(spark):
    payloads = [
        variant(),
        variant(exposure__status="resolved"),
        variant(exposure__vector__dst__port=70000),
        variant(exposure__vector__dst=_DROP),
        variant(exposure__vector__dst=_DROP, **{"exposure__class": "service_advertised_mdns"}),
        variant(event__severity=150, exposure__confidence=1.5, event__kind="Alert"),
        variant(exposure__first_seen="2024-05-02T00:00:00Z", exposure__last_seen="2024-05-01T00:00:00Z"),
    ]
    payloads += [variant(event__severity=3_000_000_000), variant(exposure__vector__dst__port=2**40)]  # beyond 32 bits
    checked = with_rule_errors(_parse(spark, payloads).filter("accepted"))
    got = {r.feed_seq: r for r in checked.collect()}
    assert got[0].valid and got[4].valid
    assert not got[1].valid and not got[2].valid and not got[3].valid and not got[6].valid
    assert len(got[5].errors) == 3
    assert got[7].errors == ["event.severity outside 0-100"] and got[8].errors == ["vector.dst.port outside 0-65535"]


def test_text_limits(spark):
    payloads = [variant(event__reason="r" * 1001, disposition={"notes": "n" * 2000},
                        evidence=[{"http": {"title": "t" * 501}}, {"probe": "p"}])]
    cut = sanitize_events(_parse(spark, payloads)).select(
        F.col("event.reason").alias("reason"), F.col("disposition.notes").alias("notes"),
        F.col("evidence")[0]["http"]["title"].alias("title")).first()
    assert cut.reason == "r" * 1000 + "..." and cut.notes == "n" * 2000 and cut.title == "t" * 500 + "..."


def test_feed_load_statistics(spark, sf001):
    from exposure_lake.plans.feed_jobs import checked_feed, ingest_event_feed
    from exposure_lake.sources.tables import event_feed, exposures_current

    got = ingest_event_feed(spark, sf001).first()
    checked = checked_feed(event_feed(spark, sf001)).select(
        "feed_seq", "valid", F.col("event.id").alias("eid"), F.col("office.id").alias("o"),
        F.col("exposure.id").alias("x")).collect()
    known = {(r.office_id, r.exposure_id) for r in exposures_current(spark, sf001).collect()}
    seen, inserted, new_keys = set(), 0, set()
    for r in sorted(checked, key=lambda r: r.feed_seq):
        if not r.valid or r.eid in seen:
            continue
        seen.add(r.eid)
        inserted += 1
        if (r.o, r.x) not in known:
            new_keys.add((r.o, r.x))
    valid = sum(1 for r in checked if r.valid)
    assert got.total_processed == valid and got.rejected == len(checked) - valid
    assert got.events_inserted == inserted and got.duplicates_skipped == valid - inserted
    assert got.exposures_inserted == len(new_keys) and got.exposures_updated == inserted - len(new_keys)


def test_append_skips_stored_and_repeated_ids(spark, sf001):
    from exposure_lake.plans.feed_jobs import append_events, checked_feed
    from exposure_lake.sources.tables import event_feed, exposure_events

    got = append_events(spark, sf001).select("event_id", "feed_seq").collect()
    stored = {r.event_id for r in exposure_events(spark, sf001).select("event_id").collect()}
    checked = checked_feed(event_feed(spark, sf001)).select(
        "feed_seq", "valid", F.col("event.id").alias("eid")).collect()
    expected, seen = set(), set()
    for r in sorted(checked, key=lambda r: r.feed_seq):
        if r.valid and r.eid not in seen:
            seen.add(r.eid)
            if r.eid not in stored:
                expected.add((r.eid, r.feed_seq))
    assert {(r.event_id, r.feed_seq) for r in got} == expected
