"""Streams that stop and start again, on rows and files made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import shutil

import pytest

from exposure_lake.plans.stream_jobs import stream_landing_folder, stream_late_events
from exposure_lake.schema import EXPOSURE_EVENTS, EXPOSURES_CURRENT
from exposure_lake.store import ExposureStore
from exposure_lake.streaming.late_events import day_counts, start_day_counts
from exposure_lake.streaming.scan_stream import landing_ledger, scan_file_stream, start_scan_stream
from scanfiles import files_df, host, nmap_doc, port

SCHEMA = "timestamp timestamp, created_at timestamp, office_id string, exposure_id string"


def test_late_events_are_counted_apart_across_restarts(spark, tmp_path):
    rng, start = random.Random(8), dt.datetime(2024, 1, 1)
    rows = []
    for _ in range(400):
        at = start + dt.timedelta(hours=rng.randrange(240))
        rows.append((at, at + dt.timedelta(hours=rng.choice([0, 1, 12, 40, 90])), rng.choice("ab"), f"x{rng.randrange(9)}"))
    rows.append((start, start + dt.timedelta(days=2), "edge", "x1"))  # exactly when the grace period ends
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "counts")
    for part in (rows[:150], rows[150:]):
        spark.createDataFrame(part, SCHEMA).repartition(3).write.mode("append").parquet(landing)
        for _ in range(2):  # the second start finds nothing new
            for query in start_day_counts(spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 2).parquet(landing), folder):
                query.awaitTermination()
    expected = {}
    for day, office in {(t.date(), o) for t, _, o, _ in rows}:
        some = [(created, x) for t, created, o, x in rows if (t.date(), o) == (day, office)]
        closes = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=2)
        late = [created for created, _ in some if created >= closes]
        expected[day, office] = (len(some) - len(late), len({x for created, x in some if created < closes}), len(late), max(late, default=None))
    assert {(r.day, r.office_id): tuple(r)[2:] for r in day_counts(spark, folder).collect()} == expected
    assert expected[start.date(), "edge"][2] == 1


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_every_landed_file_is_in_the_ledger_once(spark, tmp_path, files_per_batch):
    good = nmap_doc(host([("10.0.0.1", "ipv4")], port("22") + port("80")))
    contents = [good, good, "", "<nmaprun", "[]"]
    rows = files_df(spark, [(i, f"{i}.x", "o1", "nuclei" if c == "[]" else "nmap", c) for i, c in enumerate(contents)])
    landing, root = str(tmp_path / "landing"), str(tmp_path / "store")
    for part in (rows.where("file_id < 3"), rows.where("file_id >= 3")):
        part.repartition(2).write.mode("append").parquet(landing)
        store = ExposureStore(spark, root)
        start_scan_stream(scan_file_stream(spark, landing, files_per_batch), store, str(tmp_path / "progress"), dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)).awaitTermination()
    got = {r.file_id: (r.status, r.file_size, r.events, r.error is None) for r in landing_ledger(ExposureStore(spark, root)).collect()}
    assert got == {0: ("loaded", len(good), 2, True), 1: ("loaded", len(good), 2, True), 2: ("quarantined", 0, 0, False),
                   3: ("quarantined", 8, 0, False), 4: ("loaded", 2, 0, True)}
    assert ExposureStore(spark, root).history().count() == 4


@pytest.mark.parametrize("one_file", [True, False])
def test_stored_tables_are_streamed_from_one_file_or_a_folder(spark, tmp_path, one_file):
    start = dt.datetime(2024, 1, 1)
    tables = {
        "scan_files": files_df(spark, [(i, f"{i}.json", "o1", "nuclei", "[]") for i in range(3)]),
        "exposures_current": spark.createDataFrame([], EXPOSURES_CURRENT),
        "exposure_events": spark.createDataFrame(
            [{"timestamp": start, "created_at": start, "office_id": "o1", "exposure_id": str(i)} for i in range(3)], EXPOSURE_EVENTS)}
    for name, rows in tables.items():
        rows.repartition(1 if one_file else 2).write.parquet(str(tmp_path / ("written" if one_file else "tables") / f"{name}.parquet"))
        if one_file:
            (tmp_path / "tables").mkdir(exist_ok=True)
            shutil.copy(next((tmp_path / "written" / f"{name}.parquet").glob("part-*.parquet")), tmp_path / "tables" / f"{name}.parquet")
    assert sorted((r.file_id, r.status) for r in stream_landing_folder(spark, str(tmp_path / "tables")).collect()) == [(i, "loaded") for i in range(3)]
    assert [r.events for r in stream_late_events(spark, str(tmp_path / "tables")).collect()] == [3]
