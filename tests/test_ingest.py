"""Batch and streaming loads of scanner files built here, against the rules of the merge."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from exposure_lake.plans.scan_ingest import ingest_files, load_history, stage_batch
from exposure_lake.session import work_root
from exposure_lake.sources.scans import MAX_FILE_BYTES
from exposure_lake.sources.tables import landed_file_stream, landed_files
from exposure_lake.store import ExposureStore
from exposure_lake.streaming.scan_stream import scan_file_stream, start_scan_stream
from scanfiles import files_df, host, nmap_doc, port

BATCH = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)
SSH = '<service name="ssh" product="OpenSSH"/>'


def _store(spark) -> ExposureStore:
    return ExposureStore(spark, os.path.join(work_root(spark), f"test-store-{uuid.uuid4().hex[:8]}"))


def _files(spark):
    a = nmap_doc(host([("10.0.0.1", "ipv4")], port("22", service=SSH) + port("80")), start="1704888000")
    b = nmap_doc(host([("10.0.0.1", "ipv4")], port("22", service='<service name="ssh" product="Dropbear"/>')),
                 start="1704800000")
    c = ('[{"template-id": "redis-open", "info": {"severity": "critical", "tags": ["redis"]}, '
         '"host": "tcp://10.0.0.2:6379"}, {"template-id": null, "host": "http://x"}]')
    return files_df(spark, [(1, "land/o1/a.xml", "o1", "nmap", a), (2, "land/o1/b.xml", "o1", "nmap", b),
                            (3, "land/o1/c.json", "o1", "nuclei", c), (4, "land/o1/d.xml", "o1", "NMAP", ""),
                            (5, "land/o1/e.xml", "o1", "nmap", a)])


def _snapshot(store):
    cols = ["office_id", "exposure_id", "status", "severity", "first_seen", "last_seen", "service_product",
            "created_at", "updated_at", "id"]
    return sorted(tuple(r) for r in store.current().select(*cols).collect())


def test_batch_report_and_replay(spark):
    store = _store(spark)
    report = {r.file_id: r for r in ingest_files(spark, _files(spark), store, BATCH, "b1").collect()}
    assert report[1].status == "success" and report[1].events == 2 and report[1].exposures_new == 2
    assert report[2].events == 1 and report[2].exposures_new == 0 and report[2].exposures_updated == 1
    assert report[3].events == 1 and report[3].exposures_new == 1
    assert report[4].status == "error" and report[4].events == 0 and report[4].error
    assert report[5].events == 2 and report[5].exposures_new == 0
    history = store.history()
    assert history.count() == 6 and history.select("event_id").distinct().count() == 6
    current = {r.service_product: r for r in store.current().filter(F.col("dst_port") == 22).collect()}
    # The later file (by path) applies last although its scan is older.
    row = store.current().filter(F.col("dst_port") == 22).first()
    assert row.service_product == "OpenSSH" and row.last_seen == dt.datetime(2024, 1, 10, 12, 0)
    assert row.first_seen == dt.datetime(2024, 1, 10, 12, 0) and row.updated_at == dt.datetime(2024, 8, 1)
    assert len(current) == 1
    quarantine = store.quarantine().collect()
    assert {q.error_type for q in quarantine} == {"rejected_file", "record_error"}
    again = ingest_files(spark, _files(spark), store, BATCH, "b1").collect()
    assert len(again) == 5 and store.history().count() == 6


def test_files_of_one_part_are_parsed_by_several_tasks(spark, tmp_path):
    files = files_df(spark, [(i, f"land/o1/{i}.json", "o1", "nuclei", "[]") for i in range(40)]).coalesce(1)
    staged = stage_batch(spark, files, BATCH, str(tmp_path / "staged"))["files"]
    assert staged.count() == 40 and staged.select(F.input_file_name()).distinct().count() > 2


def test_split_batches_give_the_same_state(spark):
    whole = _store(spark)
    ingest_files(spark, _files(spark), whole, BATCH, "all")
    split = _store(spark)
    files = _files(spark)
    ingest_files(spark, files.filter("file_id <= 2"), split, BATCH, "first")
    ingest_files(spark, files.filter("file_id > 2"), split, BATCH, "second")
    assert _snapshot(whole) == _snapshot(split)
    assert split.history().count() == whole.history().count()


def test_stream_restart_equals_batch(spark):
    files = _files(spark).withColumn("landed_at", F.col("landed_at") + F.expr("make_interval(0,0,0,0,0,0,file_id)"))
    landing = os.path.join(work_root(spark), f"test-landing-{uuid.uuid4().hex[:8]}")
    for fid in (1, 2):
        files.filter(F.col("file_id") == fid).write.parquet(os.path.join(landing, f"part-{fid}"))
    store = _store(spark)
    checkpoint = os.path.join(store.root, "_checkpoint")
    stream = scan_file_stream(spark, landing + "/*", files_per_batch=2)
    start_scan_stream(stream, store, checkpoint, BATCH).awaitTermination()
    for fid in (3, 4, 5):
        files.filter(F.col("file_id") == fid).write.parquet(os.path.join(landing, f"part-{fid}"))
    start_scan_stream(scan_file_stream(spark, landing + "/*", files_per_batch=2), store, checkpoint,
                      BATCH).awaitTermination()
    batch = _store(spark)
    ingest_files(spark, files, batch, BATCH, "all", order_by=["landed_at", "path"])
    cols = ["office_id", "exposure_id", "status", "severity", "first_seen", "last_seen", "service_product"]
    assert sorted(store.current().select(*cols).collect()) == sorted(batch.current().select(*cols).collect())
    assert store.history().count() == batch.history().count() == 6


def test_scan_report_matches_a_sequential_replay(spark, sf001):
    from exposure_lake.operators.canonical import to_canonical_events
    from exposure_lake.operators.validate import with_rule_errors
    from exposure_lake.sources.adapters import normalize, observations, screened_files
    from exposure_lake.sources.tables import exposures_current, scan_files

    files = scan_files(spark, sf001)
    store = ExposureStore(spark, os.path.join(work_root(spark), f"test-store-{uuid.uuid4().hex[:8]}"),
                          base_current=os.path.join(sf001, "exposures_current.parquet"))
    report = {r.file_id: r for r in ingest_files(spark, files, store, BATCH, "sf").collect()}
    events = with_rule_errors(to_canonical_events(observations(normalize(screened_files(files), BATCH)), BATCH))
    rows = events.filter("valid").select("path", "file_id", "item", "sub", F.col("office.id").alias("o"),
                                         "exposure_id").collect()
    known = {(r.office_id, r.exposure_id) for r in exposures_current(spark, sf001).collect()}
    paths = {r.file_id: r.path for r in files.select("file_id", "path").collect()}
    expected = {fid: [0, 0] for fid in paths}
    for r in sorted(rows, key=lambda r: (r.path, r.item, r.sub)):
        expected[r.file_id][0] += 1
        if (r.o, r.exposure_id) not in known:
            known.add((r.o, r.exposure_id))
            expected[r.file_id][1] += 1
    for fid, (n, new) in expected.items():
        got = report[fid]
        assert (got.events, got.exposures_new, got.exposures_updated) == (n, new, n - new), paths[fid]
    assert store.history().count() == len(rows)
    assert store.current().count() == len(known)


def test_event_time_order_for_backfills(spark):
    store = _store(spark)
    ingest_files(spark, _files(spark), store, BATCH, "backfill", order_by=["timestamp", "path"])
    row = store.current().filter(F.col("dst_port") == 22).first()
    # In event time the newer scan (file a, 2024-01-10) applies last.
    assert row.last_seen == dt.datetime(2024, 1, 10, 12, 0) and row.service_product == "OpenSSH"
    assert row.first_seen == dt.datetime(2024, 1, 9, 11, 33, 20)


def test_failed_load_can_run_again(spark, monkeypatch):
    clean, broken = _store(spark), _store(spark)
    ingest_files(spark, _files(spark), clean, BATCH, "b1")

    def fail(*args):
        raise OSError("the storage is away")
    with monkeypatch.context() as m:
        m.setattr(broken, "_commit", fail)
        with pytest.raises(OSError):
            ingest_files(spark, _files(spark), broken, BATCH, "b1")
    assert broken.history().count() == 0
    ingest_files(spark, _files(spark), broken, BATCH, "b1")
    assert broken.history().count() == clean.history().count()
    assert [r[:-1] for r in _snapshot(broken)] == [r[:-1] for r in _snapshot(clean)]


def test_load_history_and_dates(spark):
    store = _store(spark)
    files = _files(spark)
    ingest_files(spark, files.filter("file_id <= 2"), store, BATCH, "first")
    ingest_files(spark, files.filter("file_id > 2"), store, BATCH, "second")
    loads = {r.load_id: r for r in load_history(store).collect()}
    assert all(r.merge_ms >= 0 for r in loads.values())
    assert {k: tuple(r)[2:-1] for k, r in loads.items()} == {"first": (2, 0, 3, 0, 2, 1), "second": (3, 1, 3, 1, 1, 2)}
    recent = store.history(since=dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc))
    assert recent.count() == store.history().filter("timestamp >= '2024-01-10'").count() == 5
    filters = [line for line in recent._jdf.queryExecution().toString().splitlines() if "PartitionFilters" in line]
    assert filters and all("event_date" in line.split("PartitionFilters")[1] for line in filters)


def test_stream_of_raw_files_loads_each_once(spark):
    landing = os.path.join(work_root(spark), f"test-raw-{uuid.uuid4().hex[:8]}")
    folder = os.path.join(landing, "o1", "scanner-1")
    os.makedirs(folder)

    def drop(rows):
        for row in rows:
            with open(os.path.join(folder, os.path.basename(row.path)), "wb") as out:
                out.write(row.content)

    files = _files(spark).orderBy("file_id").collect()
    store = _store(spark)
    checkpoint = os.path.join(store.root, "_checkpoint")
    drop(files[:2])
    start_scan_stream(landed_file_stream(spark, landing), store, checkpoint, BATCH).awaitTermination()
    assert store.history().count() == 3
    drop(files[2:])
    with open(os.path.join(folder, "huge.xml"), "wb") as out:
        out.truncate(MAX_FILE_BYTES + 1)
    start_scan_stream(landed_file_stream(spark, landing), store, checkpoint, BATCH).awaitTermination()
    assert store.history().count() == 6
    rejected = {os.path.basename(r.filename): r for r in store.quarantine().filter("error_type = 'rejected_file'").collect()}
    assert set(rejected) == {"huge.xml"} and rejected["huge.xml"].file_size == MAX_FILE_BYTES + 1
    landed = {os.path.basename(r.path): r for r in landed_files(spark, landing).collect()}
    assert len(landed) == 5 and landed["huge.xml"].content is None and landed["c.json"].scanner_type == "nuclei"
    assert landed["a.xml"].office_id == "o1" and landed["a.xml"].scanner_id == "scanner-1"
