"""The streaming load as a job: stream the landed files into a store, return the snapshot."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from exposure_lake.functions.timecols import DEFAULT_AS_OF
from exposure_lake.schema import EXPOSURE_EVENTS
from exposure_lake.session import ensure_utc, new_run_dir
from exposure_lake.sources.tables import stream_path, table_path
from exposure_lake.store import ExposureStore
from exposure_lake.streaming.late_events import day_counts, start_day_counts
from exposure_lake.streaming.scan_stream import landing_ledger, scan_file_stream, start_scan_stream

SNAPSHOT_COLUMNS = ["office_id", "exposure_id", "exposure_class", "status", "severity", "first_seen", "last_seen",
                    "asset_id", "dst_port"]


def _finish(*queries: StreamingQuery) -> None:
    """Wait until streams have taken all that is there."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def _streamed(spark: SparkSession, tables_dir: str, batch_time: dt.datetime) -> ExposureStore:
    """A store over the stored snapshot into which every landed file was streamed."""
    ensure_utc(spark)
    root = new_run_dir(spark, "stream-scans")
    store = ExposureStore(spark, root, base_current=table_path(tables_dir, "exposures_current"))
    files = scan_file_stream(spark, stream_path(tables_dir, "scan_files"))
    _finish(start_scan_stream(files, store, os.path.join(root, "_checkpoint"), batch_time))
    return store


def stream_scan_files(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stream every landed file into a store over the stored snapshot; return the final snapshot."""
    return _streamed(spark, tables_dir, batch_time).current().select(*SNAPSHOT_COLUMNS)


def stream_landing_folder(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stream every landed file into a store; return what became of each, empty and oversized ones included."""
    return landing_ledger(_streamed(spark, tables_dir, batch_time))


def stream_late_events(spark: SparkSession, tables_dir: str, grace: str = "1 day") -> DataFrame:
    """Stream the stored history by arrival; count each day's events, and apart from them those that came too late."""
    ensure_utc(spark)
    folder = new_run_dir(spark, "day-counts")
    events = spark.readStream.schema(EXPOSURE_EVENTS).parquet(stream_path(tables_dir, "exposure_events"))
    _finish(*start_day_counts(events, folder, grace))
    return day_counts(spark, folder)
