"""Jobs that maintain the current-state snapshot from stored history rows.

* ``merge_events_into_current``: apply the stored history, in arrival order, to
  the snapshot and write the new snapshot as a committed load.
* ``rebuild_current_from_history``: replay the whole history into an empty state.
* ``ingest_events``: load history rows as one batch into a store (created on
  first use) and report inserted and updated keys.
* ``ingest_metrics``: per-load batch figures and open exposures per office and class.

Each job takes ``(spark, tables_dir)``; jobs that write use a fresh store below
the session's shared checkpoint folder, seeded (read-only) from the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_lake.functions.timecols import DEFAULT_AS_OF
from exposure_lake.operators.flatten import history_to_current_rows
from exposure_lake.operators.merge import merge_current
from exposure_lake.session import ensure_utc, new_run_dir
from exposure_lake.sources.tables import exposure_events, exposures_current, quarantined_files, table_path
from exposure_lake.store import ExposureStore

DEFAULT_BATCH_TIME = DEFAULT_AS_OF

MERGE_COLUMNS = ["office_id", "exposure_id", "exposure_class", "status", "severity", "risk_score", "confidence",
                 "first_seen", "last_seen", "event_action", "event_kind", "asset_id", "dst_port", "service_json",
                 "created_at", "updated_at"]

REBUILD_COLUMNS = ["office_id", "exposure_id", "exposure_class", "asset_id", "status", "severity", "risk_score",
                   "confidence", "first_seen", "last_seen", "event_action", "event_kind", "dst_ip", "dst_port",
                   "protocol", "transport", "network_direction", "service_json", "asset_hostname", "observations",
                   "created_at", "updated_at"]


def apply_history(snapshot: DataFrame, history: DataFrame, batch_time: dt.datetime,
                  fold_all: bool = False) -> DataFrame:
    """Snapshot merged with history rows ordered by ``arrival_seq``."""
    return merge_current(snapshot, history_to_current_rows(history), batch_time, fold_all=fold_all)


def replay_history(history: DataFrame) -> DataFrame:
    """A snapshot rebuilt from history alone (no starting state)."""
    return merge_current(None, history_to_current_rows(history), None, updated_rule="last_created")


def _store(spark: SparkSession, tables_dir: str, kind: str, seeded: bool = True) -> ExposureStore:
    return ExposureStore(spark, new_run_dir(spark, kind),
                         base_history=table_path(tables_dir, "exposure_events") if seeded else None,
                         base_current=table_path(tables_dir, "exposures_current") if seeded else None,
                         base_quarantine=table_path(tables_dir, "quarantined_files") if seeded else None)


def merge_stored_history(store: ExposureStore, batch_time: dt.datetime, load_id: str = "merge-history") -> dict:
    """Apply a store's history to its snapshot as one load; return the inserted and updated counts."""
    merged = apply_history(store.current(), store.history(), batch_time, fold_all=True)
    path = store.snapshot_path(load_id)

    def stats():
        row = store.spark.read.parquet(path).agg(F.count_if(F.col("_new_key")).alias("ins")).first()
        total = store.history().count()
        return {"exposures_inserted": int(row["ins"]), "exposures_updated": total - int(row["ins"])}

    done = store.write_load(load_id, batch_time, None, merged, None, stats)
    return {name: done[name] for name in ("exposures_inserted", "exposures_updated")}


def merge_events_into_current(spark: SparkSession, tables_dir: str,
                              batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Apply the stored history to the snapshot; return the committed new snapshot."""
    ensure_utc(spark)
    store = _store(spark, tables_dir, "merge")
    merge_stored_history(store, batch_time)
    return store.current().select(*MERGE_COLUMNS)


def rebuild_current_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every stored event, in arrival order, into an empty state."""
    ensure_utc(spark)
    rebuilt = replay_history(exposure_events(spark, tables_dir))
    return rebuilt.withColumnRenamed("_arrivals", "observations").select(*REBUILD_COLUMNS)


def ingest_events(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Load all history rows as one batch into a new store over the snapshot."""
    ensure_utc(spark)
    store = ExposureStore(spark, new_run_dir(spark, "ingest-events"),
                          base_current=table_path(tables_dir, "exposures_current"))
    batch = exposure_events(spark, tables_dir)
    known = store.history().select("event_id")
    fresh = batch.join(known, "event_id", "left_anti")
    merged = apply_history(store.current(), fresh, batch_time, fold_all=True)
    load_id = "ingest-events"
    path = store.snapshot_path(load_id)

    def stats():
        total = batch.count()
        inserted = fresh.count()
        new_keys = spark.read.parquet(path).agg(F.count_if(F.col("_new_key"))).first()[0]
        return {"total_processed": total, "events_inserted": inserted,
                "exposures_inserted": int(new_keys), "exposures_updated": total - int(new_keys)}

    result = store.write_load(load_id, batch_time, fresh, merged, None, stats)
    return spark.createDataFrame([(result["total_processed"], result["events_inserted"],
                                   result["exposures_inserted"], result["exposures_updated"])],
                                 "total_processed bigint, events_inserted bigint, exposures_inserted bigint, "
                                 "exposures_updated bigint")


def ingest_metrics_of(history: DataFrame, current: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per load batch (minute of ``created_at``) and per office and class figures."""
    minute = F.date_trunc("minute", F.col("created_at"))
    batches = history.groupBy(minute.alias("batch_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("office_id").alias("offices"))
    rejected = quarantine.groupBy(F.date_trunc("minute", F.col("quarantined_at")).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("rejected"))
    batch_rows = batches.join(rejected, "batch_start", "left").select(
        F.lit("batch").alias("kind"), "batch_start", "events", "offices",
        F.coalesce(F.col("rejected"), F.lit(0).cast("long")).alias("rejected"),
        F.lit(None).cast("string").alias("office_id"), F.lit(None).cast("string").alias("exposure_class"),
        F.lit(None).cast("long").alias("open_exposures"))
    open_rows = (current.filter(F.col("status").isin("open", "observed"))
                 .groupBy("office_id", "exposure_class")
                 .agg(F.count_distinct("exposure_id").alias("open_exposures"))
                 .select(F.lit("open").alias("kind"), F.lit(None).cast("timestamp").alias("batch_start"),
                         F.lit(None).cast("long").alias("events"), F.lit(None).cast("long").alias("offices"),
                         F.lit(None).cast("long").alias("rejected"), "office_id", "exposure_class", "open_exposures"))
    return batch_rows.unionByName(open_rows)


def ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operational metrics over the stored tables."""
    ensure_utc(spark)
    return ingest_metrics_of(exposure_events(spark, tables_dir), exposures_current(spark, tables_dir),
                             quarantined_files(spark, tables_dir)).orderBy(
        "kind", F.col("batch_start").asc_nulls_last(), F.col("office_id").asc_nulls_last(),
        F.col("exposure_class").asc_nulls_last())


__all__ = ["merge_events_into_current", "rebuild_current_from_history", "ingest_events", "ingest_metrics",
           "apply_history", "replay_history", "ingest_metrics_of", "merge_stored_history"]
