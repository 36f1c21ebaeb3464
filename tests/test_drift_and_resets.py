"""Payloads that depart from the event model, and members set to null; all events are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from exposure_lake.operators.flatten import to_current_rows
from exposure_lake.operators.merge import merge_current
from exposure_lake.sources.drift import departures, schema_drift
from exposure_lake.sources.feed import parse_events, reset_columns
from exposure_lake.sources.tables import event_feed
from test_feed import _DROP, variant

BATCH = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)


def _with(name: str, value: object) -> str:
    return json.dumps({**json.loads(variant()), name: value})


@pytest.mark.parametrize("payload,expected", [
    (variant(event__extra={"a": 1}, office=_DROP), [("event.extra", "unknown_key"), ("office", "missing")]),
    (variant(event__severity="70", office__name=None), [("event.severity", "wrong_type"), ("office.name", "missing")]),
    (variant(evidence=[{"http": {"body": "b"}}, {"http": {"body": "c"}}, 3]), [("evidence[]", "wrong_type"), ("evidence[].http.body", "unknown_key")]),
    (variant(event__category=["a", None], target__asset__managed="yes"), [("event.category[]", "wrong_type"), ("target.asset.managed", "wrong_type")]),
    (variant(**{"@timestamp": "yesterday"}, exposure__class=_DROP), [("@timestamp", "wrong_type"), ("exposure.class", "missing")]),
    (_with("timestamp", "2024-05-01"), [("@timestamp", "unknown_key")]),
    (variant(exposure__vector="tcp", event__severity=7.0), [("event.severity", "wrong_type"), ("exposure.vector", "wrong_type")]),
    (variant()[:-3], [("", "unreadable")]), ("[1]", [("", "unreadable")]), ("", [("", "unreadable")]), ('{"a": 1, "a": 2}', [("", "unreadable")]),
])
def test_faulty_paths_are_named(payload, expected):
    assert departures(payload) == expected


def test_only_rejected_payloads_count(spark):
    at = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    bad = variant(event__extra=1)
    rows = [(" Feed-A ", at[2], bad), ("feed-a", at[0], bad), ("feed-b", at[3], bad), ("feed-a", at[1], variant())]
    found = schema_drift(spark.createDataFrame(rows, "source string, received_at timestamp, payload string")).collect()
    assert sorted(map(tuple, found)) == [("feed-a", "event.extra", "unknown_key", 2, at[0], at[2]), ("feed-b", "event.extra", "unknown_key", 1, at[3], at[3])]


def test_every_rejected_payload_of_a_feed_has_a_named_fault(spark, sf001):
    checked = parse_events(event_feed(spark, sf001), keep=["payload"]).select("accepted", "payload").collect()
    unnamed = [r.payload for r in checked if not r.accepted and departures(r.payload) == [("", "unreadable")]]
    assert not [p for p in unnamed if _is_object(p)]
    assert not [r.payload for r in checked if r.accepted and departures(r.payload) != [("", "unreadable")]]


def _is_object(text: str) -> bool:
    """Whether a text is one JSON object without repeated keys."""
    try:
        return isinstance(json.loads(text, object_pairs_hook=lambda pairs: dict(pairs) if len(dict(pairs)) == len(pairs) else 1 / 0), dict)
    except (ValueError, ZeroDivisionError):
        return False


def test_only_an_explicit_null_clears_a_stored_value(spark):
    def told(**changes):
        return variant(exposure__service={"name": "ssh", "product": "OpenSSH", "tls": False}, target__asset__os="Linux", disposition={"ticket": "T-1"}, **changes)
    payloads = [("kept", [told(), variant()]), ("one", [told(), variant(exposure__service={"product": None}, target__asset__os=None)]),
                ("all", [told(), variant(exposure__service=None, disposition=None, event__risk_score=None)]), ("again", [told(), variant(exposure__service=None), told()])]
    rows = [(i, p.replace('"x1"', f'"{name}"')) for name, some in payloads for i, p in enumerate(some)]
    feed = spark.createDataFrame(rows, "feed_seq long, payload string")
    events = parse_events(feed, keep=["feed_seq", "payload"]).withColumn("_resets", reset_columns(F.col("payload")))
    current = to_current_rows(events, BATCH, keep=["feed_seq", "_resets"]).withColumnRenamed("feed_seq", "_ord")
    snapshot = merge_current(None, current.where("_ord = 0"), BATCH)
    for merged in (merge_current(None, current, BATCH), merge_current(snapshot, current.where("_ord > 0"), BATCH), merge_current(snapshot, current.where("_ord > 0"), BATCH, fold_all=True)):
        got = {r.exposure_id: (r.service_name, r.service_product, r.service_tls, r.asset_os, r.disposition_ticket, r.risk_score) for r in merged.collect()}
        assert got == {"kept": ("ssh", "OpenSSH", False, "Linux", "T-1", 55.5), "one": ("ssh", None, False, None, "T-1", 55.5),
                       "all": (None, None, None, "Linux", None, None), "again": ("ssh", "OpenSSH", False, "Linux", "T-1", 55.5)}
        assert all(r.first_seen and r.created_at for r in merged.collect())
