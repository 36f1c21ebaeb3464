"""Input made up to break a batch: each bad item is rejected alone; figures and times stay exact."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from exposure_lake.functions.aggs import pct, ratio2
from exposure_lake.operators.flatten import to_history_rows
from exposure_lake.sources import scans
from scanfiles import files_df, host, nmap_doc, port
from test_feed import _parse, variant

BATCH = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)


def test_text_after_json_is_rejected(spark):
    finding = '[{"host": "http://a"}]'
    texts = [finding, finding + " junk", finding + finding, "[1]] junk", f" {finding}\n", '{"a": 1}']
    files = files_df(spark, [(i, f"{i}.json", "o1", "nuclei", t) for i, t in enumerate(texts)])
    assert {r.file_id for r in scans.screen_scans(files).where("accepted").collect()} == {0, 4}
    events = _parse(spark, [variant(), variant() + variant(), variant() + " x", ""]).collect()
    assert [r.feed_seq for r in sorted(events) if r.accepted] == [0]


def test_start_beyond_all_times_fails_only_its_file(spark):
    hosts = host([("10.0.0.1", "ipv4")], port("22"))
    files = files_df(spark, [(1, "a.xml", "o1", "nmap", nmap_doc(hosts, start="99999999999999")), (2, "b.xml", "o1", "nmap", nmap_doc(hosts))])
    rows = scans.nmap_rows(scans.parse_nmap(scans.screen_scans(files)), BATCH).collect()
    assert {r.file_id: r.file_error is None for r in rows} == {1: False, 2: True}


def test_slashes_must_follow_the_scheme(spark):
    hosts = ["http://a", "//a", "example.com/a//b", "a:80//b"]
    files = files_df(spark, [(1, "a.json", "o1", "nuclei", json.dumps([{"host": h} for h in hosts]))])
    found = scans.nuclei_findings(scans.screen_scans(files), BATCH).collect()
    assert {r.host for r in found if r.drop_reason is None} == {"http://a", "//a"}


def test_stored_payload_keeps_microseconds(spark):
    events = _parse(spark, [variant(**{"@timestamp": "2024-05-01T10:00:00.123456Z"})])
    payload = json.loads(to_history_rows(events, BATCH).first().raw_payload_json)
    assert payload["@timestamp"] == "2024-05-01T10:00:00.123456Z" and "disposition" in payload


def test_shares_are_rounded_once(spark):
    row = spark.range(1).select(pct(F.lit(114_656), F.lit(200_255)).alias("a"), ratio2(F.lit(11_465_600.0), F.lit(200_255)).alias("b"),
                                pct(F.lit(1), F.lit(0)).alias("c"), pct(F.lit(1), F.lit(800)).alias("d")).first()
    assert tuple(row) == (57.25, 57.25, None, 0.13)
