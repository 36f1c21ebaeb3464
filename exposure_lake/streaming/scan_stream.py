"""Continuous ingestion of landed scanner files with Structured Streaming.

Files are read incrementally from a folder of ``scan_files``-shaped parquet, or,
with ``sources.tables.landed_file_stream``, from a folder of raw files. Each micro-batch is
applied to the store by ``ingest_files`` under the load id ``stream-<batch id>``,
so a batch replayed after a restart finds its commit and is skipped; the
stream's checkpoint records which files were read. No watermark is used:
exposures never expire and late files still apply, in (landed_at, path) order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_lake.plans.scan_ingest import ingest_files
from exposure_lake.schema import SCAN_FILES
from exposure_lake.store import ExposureStore

STREAM_ORDER = ["landed_at", "path"]


def scan_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                     name_glob: str | None = None) -> DataFrame:
    """A streaming DataFrame over parquet files of the ``scan_files`` shape in ``folder``.

    ``name_glob`` restricts the files read (for a folder holding other tables).
    """
    reader = spark.readStream.schema(SCAN_FILES)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_scan_stream(stream: DataFrame, store: ExposureStore, checkpoint: str, batch_time: dt.datetime,
                      available_now: bool = True, interval: str = "1 minute"):
    """Start the query that applies every micro-batch to ``store``; returns the ``StreamingQuery``.

    With ``available_now`` it stops after the files present; else it looks for
    new ones every ``interval``. Each batch rewrites the snapshot, so a large one
    calls for longer intervals.
    """
    spark = store.spark

    def apply(batch: DataFrame, batch_id: int) -> None:
        ingest_files(spark, batch, store, batch_time, f"stream-{batch_id:08d}", order_by=STREAM_ORDER)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def landing_ledger(store: ExposureStore) -> DataFrame:
    """One row for every file that scan loads have taken: what became of it, and why if it was quarantined.

    ``events`` counts the history rows stored from the file. Only committed loads count, so a
    batch that failed and ran again is told once.
    """
    spark, staged = store.spark, f"{store.root}/_staged"

    def table(name: str) -> DataFrame:
        return spark.read.option("basePath", staged).parquet(f"{staged}/load=*/{name}")
    loads = store.load_records().select(F.get_json_object("stats", "$.folder").alias("load"))
    sizes = table("files").select("load", "file_id", F.col("length").alias("file_size"))
    status = F.when(F.col("status") == "success", "loaded").otherwise("quarantined")
    return table("report").join(loads, "load", "left_semi").join(sizes, ["load", "file_id"]).select(
        "file_id", status.alias("status"), "file_size", "events", "error")
