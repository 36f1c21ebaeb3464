"""Load a batch of landed scanner files into the store.

One batch is staged once: files are screened, routed to their adapters,
turned into canonical events and checked against the model rules, and the
results (events, failures, per-file verdicts) are written below the run folder
in shared storage. Everything after that reads the staged tables, so the raw
files are parsed a single time and a lost executor only recomputes its part.

The store then receives, as one commit: valid events appended to history, the
snapshot merged in arrival order (files by ``order_by``, observations in
document order), and every failure in the quarantine. A batch whose load id is
already committed is not applied again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_lake.operators.canonical import to_canonical_events
from exposure_lake.operators.flatten import to_current_rows, to_history_rows
from exposure_lake.operators.merge import KEY, merge_current
from exposure_lake.operators.sanitize import sanitize_events
from exposure_lake.operators.validate import with_rule_errors
from exposure_lake.sources.adapters import failures, normalize, observations, screened_files
from exposure_lake.store import HISTORY_COLUMNS, ExposureStore

FILE_COLUMNS = ["file_id", "path", "office_id", "scanner_id", "scanner_type", "landed_at", "length",
                "content_sha256", "scanner", "accepted", "reason"]
REPORT_COLUMNS = ["file_id", "path", "status", "events", "exposures_new", "exposures_updated", "error"]
WHOLE_FILE_ERRORS = ["rejected_file", "parse_error"]


def stage_batch(spark: SparkSession, files: DataFrame, batch_time: dt.datetime, folder: str) -> dict[str, DataFrame]:
    """Screen, normalise and validate ``files`` once; write and re-read the results.

    The screened files are kept for the two passes that read them (verdicts,
    adapter rows); every file is parsed once, in the adapter pass, and the
    events and failures are then derived from the staged rows. Files are dealt out
    first: scans compress so well that thousands may come from one part of a table.
    """
    paths = {name: os.path.join(folder, name) for name in ("files", "rows", "events", "failures")}
    screened = screened_files(files.repartition("path")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        screened.select(*FILE_COLUMNS).write.parquet(paths["files"])
        normalize(screened, batch_time).write.parquet(paths["rows"])
    finally:
        screened.unpersist()
    rows = spark.read.parquet(paths["rows"])
    events = with_rule_errors(to_canonical_events(observations(rows), batch_time))
    events.write.parquet(paths["events"])
    failures(rows).write.parquet(paths["failures"])
    return {name: spark.read.parquet(paths[name]) for name in ("files", "events", "failures")}


def _order(order_by: list[str]) -> F.Column:
    return F.struct(*[F.col(c) for c in order_by], F.col("item"), F.col("sub"))


def quarantine_rows(failures: DataFrame, invalid: DataFrame, batch_time: dt.datetime) -> DataFrame:
    """Dead-letter rows: whole files, dropped records and events that broke a rule."""
    records = invalid.select("file_id", "path", "item", "office_id", F.col("scanner.type").alias("scanner_type"),
                             F.lit(None).cast("long").alias("length"), "content_sha256",
                             F.lit("invalid_event").alias("error_type"),
                             F.array_join("errors", "; ").alias("error_message"), "sub")
    fails = failures.withColumn("sub", F.lit(None).cast("int"))
    both = fails.unionByName(records)
    details = F.to_json(F.struct(F.col("file_id"), F.col("item"), F.col("sub")))
    return both.select(
        F.substring(F.sha2(F.concat_ws("|", F.lit("quarantine"), F.col("path"), F.col("error_type"),
                                       F.coalesce(F.col("item").cast("string"), F.lit("")),
                                       F.coalesce(F.col("sub").cast("string"), F.lit(""))), 256), 1, 32).alias("id"),
        F.col("path").alias("filename"), F.col("length").cast("long").alias("file_size"),
        F.col("content_sha256").alias("file_hash"), "error_type",
        F.coalesce(F.nullif(F.col("error_message"), F.lit("")), F.lit("rejected")).alias("error_message"),
        details.alias("error_details_json"), "scanner_type", "office_id",
        F.lit(batch_time).cast("timestamp").alias("quarantined_at"))


def file_report(staged: dict[str, DataFrame], snapshot: DataFrame, order_by: list[str]) -> DataFrame:
    """One row per file: status, valid events, new keys and updates, error."""
    files, events, failures = staged["files"], staged["events"], staged["failures"]
    valid = events.filter(F.col("valid"))
    missing = [c for c in order_by if c not in valid.columns]
    if missing:
        valid = valid.join(files.select("file_id", *missing), "file_id")
    per_file = valid.groupBy("file_id").agg(F.count(F.lit(1)).alias("events"))
    keyed = valid.select("file_id", F.col("office.id").alias("office_id"), "exposure_id", *order_by, "item", "sub")
    first = keyed.groupBy(*KEY).agg(F.min_by("file_id", _order(order_by)).alias("first_file"))
    fresh = first.join(snapshot.select(*KEY), KEY, "left_anti")
    new_per_file = fresh.groupBy(F.col("first_file").alias("file_id")).agg(F.count(F.lit(1)).alias("exposures_new"))
    errors = (failures.filter(F.col("error_type").isin(*WHOLE_FILE_ERRORS))
              .groupBy("file_id").agg(F.min("error_message").alias("error")))
    out = (files.select("file_id", "path").join(errors, "file_id", "left").join(per_file, "file_id", "left")
           .join(new_per_file, "file_id", "left"))
    ok = F.col("error").isNull()
    n = F.when(ok, F.coalesce(F.col("events"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    new = F.when(ok, F.coalesce(F.col("exposures_new"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    return out.select("file_id", "path", F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
                      n.alias("events"), new.alias("exposures_new"), (n - new).alias("exposures_updated"),
                      F.col("error"))


def load_history(store: ExposureStore) -> DataFrame:
    """One row per stored scan load: its files, events, exposures, rejects and the duration of its merge."""
    counts = ["files", "file_errors", "events", "rejected_findings", "exposures_new", "merge_ms"]
    stats = F.from_json("stats", ", ".join(f"{name} bigint" for name in counts))
    loads = store.load_records().select("load_id", "batch_time", F.inline(F.array(stats))).filter(F.col("files").isNotNull())
    return loads.select("load_id", "batch_time", "files", F.col("file_errors").alias("rejected_files"), "events", "rejected_findings",
                        "exposures_new", (F.col("events") - F.col("exposures_new")).alias("exposures_updated"), "merge_ms")


def ingest_files(spark: SparkSession, files: DataFrame, store: ExposureStore, batch_time: dt.datetime,
                 load_id: str, order_by: list[str] | None = None) -> DataFrame:
    """Apply one batch of files to ``store``; return the per-file report.

    ``order_by`` names the columns that set the arrival order of files
    (default: path; a stream uses landed_at then path). Backfills that should
    apply in event time pass ``["timestamp", "path"]``. A committed ``load_id`` is not applied twice; its report is
    rebuilt from the staged tables.
    """
    order_by = order_by or ["path"]
    if store.committed_load(load_id) is None:
        store.new_attempt()
    folder = os.path.join(store.root, "_staged", f"load={store.folder(load_id)}")
    report_path = os.path.join(folder, "report")
    if store.committed_load(load_id) is not None:
        return spark.read.parquet(report_path).select(*REPORT_COLUMNS)
    snapshot_before = store.current()
    staged = stage_batch(spark, files, batch_time, folder)
    events = staged["events"]
    missing = [c for c in order_by if c not in events.columns]
    if missing:
        events = events.join(staged["files"].select("file_id", *missing), "file_id")
    valid = sanitize_events(events.filter(F.col("valid")))
    invalid = events.filter(~F.col("valid"))
    order = _order(order_by)

    carried = [c for c in order_by if c not in HISTORY_COLUMNS] + ["item", "sub"]
    history = to_history_rows(valid, batch_time, keep=carried)
    base = store.next_arrival_seq()
    history = (history.orderBy(*order_by, "item", "sub")
               .withColumn("arrival_seq", F.monotonically_increasing_id() + F.lit(base))
               .drop(*carried))
    rows = to_current_rows(valid.withColumn("_ord", order), batch_time, keep=["_ord"])
    merged = merge_current(snapshot_before, rows, batch_time)
    quarantine = quarantine_rows(staged["failures"], invalid, batch_time)
    file_report(staged, snapshot_before, order_by).write.parquet(report_path)
    report = spark.read.parquet(report_path)

    def stats() -> dict:
        totals = report.agg(F.count(F.lit(1)).alias("files"), F.sum("events").alias("events"), F.sum("exposures_new").alias("new"),
                            F.count_if(F.col("status") == "error").alias("errors")).first()
        dropped = staged["failures"].filter(F.col("error_type") == "record_error").count()
        broken = staged["events"].filter(~F.col("valid") & (F.col("scanner.type") == "nuclei")).count()
        return {"files": totals["files"], "events": int(totals["events"] or 0), "exposures_new": int(totals["new"] or 0),
                "file_errors": int(totals["errors"] or 0), "rejected_findings": dropped + broken}

    store.write_load(load_id, batch_time, history, merged, quarantine, stats)
    return report.select(*REPORT_COLUMNS)
