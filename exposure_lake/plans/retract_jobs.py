"""Undo faulty loads: take a scanner's events back out of the history and the snapshot.

The tables that a retraction starts from are only read. The new ones go to a
folder of their own, which other jobs can take as their tables folder:

    retracted_events.parquet    the events taken out, kept for audit
    exposure_events.parquet     the history without them
    exposures_current.parquet   the snapshot without their effects
    retractions.parquet         what happened to each exposure they touched

``retractions`` is written last: without it, the folder is not complete and the
old tables stay the valid ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_lake.functions.timecols import ts_lit
from exposure_lake.operators.merge import CURRENT_COLUMNS, KEY
from exposure_lake.plans.state_jobs import replay_history
from exposure_lake.session import ensure_utc, new_run_dir
from exposure_lake.sources.tables import exposure_events, exposures_current, table_path

#: Snapshot columns that no event of the history carries, so that a restored exposure keeps them.
NOT_IN_HISTORY = ["id", "asset_mac", "office_name", "office_region", "office_network_zone", "data_class_json",
                  "disposition_ticket", "disposition_owner", "disposition_sla"]

REPORT_COLUMNS = ["status", "severity", "risk_score", "first_seen", "last_seen", "service_json"]


def busiest_scanner(history: DataFrame) -> str | None:
    """The scanner with most events, the first by name among equals; None without events."""
    top = history.where(F.col("scanner_id").isNotNull()).groupBy("scanner_id").count().orderBy(F.desc("count"), "scanner_id").first()
    return top and top["scanner_id"]


def without_events(current: DataFrame, remaining: DataFrame, touched: DataFrame) -> DataFrame:
    """The snapshot after events of the ``touched`` exposures were taken out of the history.

    Such an exposure gets the state that its remaining events give, or goes if it
    has none. All other rows stay as they are, also those the history doesn't know.
    """
    replayed = replay_history(remaining.join(touched, KEY, "left_semi"))
    details = current.join(touched, KEY, "left_semi").dropDuplicates(KEY).select(*KEY, F.struct(*NOT_IN_HISTORY).alias("_kept"))
    restored = replayed.join(details, KEY, "left").select(
        *[F.coalesce(F.col(f"_kept.{c}"), F.col(c)).alias(c) if c in NOT_IN_HISTORY else F.col(c) for c in CURRENT_COLUMNS])
    return current.select(*CURRENT_COLUMNS).join(touched, KEY, "left_anti").select(*CURRENT_COLUMNS).unionByName(restored)


def retract(spark: SparkSession, tables_dir: str, target_dir: str, scanner_id: str | None = None,
            loaded_from: dt.datetime | None = None, loaded_until: dt.datetime | None = None) -> DataFrame:
    """Write the tables of ``tables_dir`` without one scanner's events to the new folder ``target_dir``.

    ``scanner_id`` defaults to the scanner with most events. Only events stored
    from ``loaded_from`` on and before ``loaded_until`` are retracted. Returns one row for each exposure that
    lost events: ``outcome`` is ``removed`` if none are left, else ``restored``, with its state from then on.
    """
    history = exposure_events(spark, tables_dir)
    chosen = F.col("scanner_id") == F.lit(busiest_scanner(history) if scanner_id is None else scanner_id)
    if loaded_from is not None:
        chosen &= F.col("created_at") >= ts_lit(loaded_from)
    if loaded_until is not None:
        chosen &= F.col("created_at") < ts_lit(loaded_until)
    chosen = F.coalesce(chosen, F.lit(False))

    history.where(chosen).write.parquet(table_path(target_dir, "retracted_events"))
    history.where(~chosen).write.parquet(table_path(target_dir, "exposure_events"))
    lost = spark.read.schema(history.schema).parquet(table_path(target_dir, "retracted_events")).groupBy(*KEY).agg(F.count("*").alias("retracted_events"))
    without_events(exposures_current(spark, tables_dir), exposure_events(spark, target_dir), lost.select(*KEY)).write.parquet(
        table_path(target_dir, "exposures_current"))

    states = exposures_current(spark, target_dir).select(*KEY, *REPORT_COLUMNS, F.lit("restored").alias("outcome"))
    report = lost.join(states, KEY, "left").select(
        *KEY, F.coalesce("outcome", F.lit("removed")).alias("outcome"), "retracted_events", *REPORT_COLUMNS)
    report.write.parquet(table_path(target_dir, "retractions"))
    return spark.read.schema(report.schema).parquet(table_path(target_dir, "retractions"))


def retract_scanner_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take out all events of the scanner with most of them; return what became of its exposures."""
    ensure_utc(spark)
    return retract(spark, tables_dir, new_run_dir(spark, "retraction"))
