"""Jobs over the integration feed of canonical events.

The feed is parsed strictly once (``sources.feed``), checked against the model
rules (``operators.validate``), cut to the storage text limits
(``operators.sanitize``) and then flattened, appended and merged. The jobs
share that one chain, so the JSON is parsed a single time per job.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exposure_lake.operators.flatten import to_current_rows as flatten_current
from exposure_lake.operators.flatten import to_history_rows
from exposure_lake.operators.merge import merge_current as merge_rows
from exposure_lake.operators.sanitize import sanitize_events as cut_texts
from exposure_lake.operators.validate import with_rule_errors
from exposure_lake.session import ensure_utc, new_run_dir
from exposure_lake.sources.drift import schema_drift
from exposure_lake.sources.feed import parse_events, reset_columns
from exposure_lake.sources.feed import read_events as read_feed
from exposure_lake.sources.tables import event_feed, exposures_current, table_path
from exposure_lake.store import ExposureStore

DEFAULT_BATCH_TIME = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)


def checked_feed(feed: DataFrame) -> DataFrame:
    """Every feed row with ``accepted``, ``valid``, all errors and the typed event."""
    parsed = parse_events(feed, keep=["feed_seq", "payload"])
    checked = with_rule_errors(parsed)
    valid = F.col("accepted") & F.col("valid")
    all_errors = F.when(F.col("accepted"), F.col("errors")).otherwise(F.col("read_errors"))
    return checked.withColumn("valid", F.coalesce(valid, F.lit(False))).withColumn("all_errors", all_errors)


def valid_events(feed: DataFrame) -> DataFrame:
    """Accepted, rule-abiding and sanitised events, with ``feed_seq``."""
    return cut_texts(checked_feed(feed).filter(F.col("valid")))


def first_of_each_id(events: DataFrame) -> DataFrame:
    """Keep the first (lowest ``feed_seq``) row of each event id."""
    w = Window.partitionBy(F.col("event.id")).orderBy("feed_seq")
    return events.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def feed_quarantine(checked: DataFrame, batch_time: dt.datetime) -> DataFrame:
    """Dead-letter rows for feed records that failed reading or the rules."""
    bad = checked.filter(~F.col("valid"))
    kind = F.when(F.col("accepted"), F.lit("invalid_event")).otherwise(F.lit("malformed_event"))
    return bad.select(
        F.concat_ws("-", F.lit("feed"), F.col("feed_seq").cast("string"),
                    F.substring(F.sha2(F.col("payload"), 256), 1, 12)).alias("id"),
        F.concat(F.lit("event_feed/"), F.col("feed_seq").cast("string")).alias("filename"),
        F.octet_length("payload").cast("long").alias("file_size"),
        F.sha2(F.col("payload"), 256).alias("file_hash"), kind.alias("error_type"),
        F.coalesce(F.array_join(F.col("all_errors"), "; "), F.lit("rejected")).alias("error_message"),
        F.to_json(F.col("all_errors")).alias("error_details_json"),
        F.lit(None).cast("string").alias("scanner_type"),
        F.get_json_object(F.col("payload"), "$.office.id").alias("office_id"),
        F.lit(batch_time).cast("timestamp").alias("quarantined_at"))


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict read of every feed row: accepted flag and key fields."""
    ensure_utc(spark)
    return read_feed(event_feed(spark, tables_dir))


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule check of every accepted feed row, listing all errors."""
    ensure_utc(spark)
    parsed = parse_events(event_feed(spark, tables_dir), keep=["feed_seq"]).filter(F.col("accepted"))
    return with_rule_errors(parsed).select("feed_seq", "valid", "errors")


def sanitize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text fields of accepted feed rows after the storage limits."""
    ensure_utc(spark)
    parsed = parse_events(event_feed(spark, tables_dir), keep=["feed_seq"]).filter(F.col("accepted"))
    cut = cut_texts(parsed)
    return cut.select("feed_seq", F.col("event.reason").alias("reason"),
                      F.transform("evidence", lambda ev: ev["http"]["title"]).alias("titles"),
                      F.col("disposition.notes").alias("notes"), "has_body")


def to_current_rows(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Current-state rows of the valid feed events."""
    ensure_utc(spark)
    rows = flatten_current(valid_events(event_feed(spark, tables_dir)), batch_time, keep=["feed_seq"])
    return rows.select("feed_seq", "office_id", "exposure_id", "status", "first_seen", "last_seen", "asset_id",
                       "asset_ip", "asset_managed", "service_name", "service_product", "service_tls",
                       "service_auth", "office_name", "office_region", "office_network_zone", "data_class_json",
                       "disposition_ticket", "disposition_owner", "disposition_sla")


MERGE_CURRENT_COLUMNS = ["office_id", "exposure_id", "status", "severity", "risk_score", "first_seen", "last_seen",
                         "event_action", "asset_hostname", "service_product", "service_tls", "service_auth",
                         "disposition_ticket", "created_at", "updated_at"]


def merge_current(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Upsert the valid feed events into the snapshot; the new snapshot is committed first."""
    ensure_utc(spark)
    store = ExposureStore(spark, new_run_dir(spark, "merge-feed"),
                          base_current=table_path(tables_dir, "exposures_current"))
    staged = os.path.join(store.root, "_staged", "current-rows")
    flatten_current(valid_events(event_feed(spark, tables_dir)), batch_time, keep=["feed_seq"]).write.parquet(staged)
    rows = spark.read.parquet(staged)
    merged = merge_rows(store.current(), rows.withColumnRenamed("feed_seq", "_ord"), batch_time)
    store.write_load("merge-feed", batch_time, None, merged, None, {})
    return store.current().select(*MERGE_CURRENT_COLUMNS)


RESET_COLUMNS = ["office_id", "exposure_id", "status", "severity", "risk_score", "confidence", "dst_port", "first_seen", "last_seen",
                 "asset_hostname", "asset_os", "asset_managed", "service_product", "service_version", "service_tls", "service_auth",
                 "disposition_ticket", "disposition_owner"]


def merge_with_resets(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Upsert the valid feed events; an explicit JSON null clears a stored detail, a missing member keeps it."""
    ensure_utc(spark)
    store = ExposureStore(spark, new_run_dir(spark, "merge-resets"), base_current=table_path(tables_dir, "exposures_current"))
    staged = os.path.join(store.root, "_staged", "current-rows")
    events = valid_events(event_feed(spark, tables_dir)).withColumn("_resets", reset_columns(F.col("payload")))
    flatten_current(events, batch_time, keep=["feed_seq", "_resets"]).write.parquet(staged)
    merged = merge_rows(store.current(), spark.read.parquet(staged).withColumnRenamed("feed_seq", "_ord"), batch_time)
    store.write_load("merge-resets", batch_time, None, merged, None, {})
    return store.current().select(*RESET_COLUMNS)


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and since when each producer's payloads depart from the event model."""
    ensure_utc(spark)
    return schema_drift(event_feed(spark, tables_dir))


APPEND_COLUMNS = ["event_id", "feed_seq", "timestamp", "office_id", "asset_id", "exposure_id", "exposure_class",
                  "exposure_status", "event_action", "event_kind", "severity", "risk_score", "confidence", "dst_ip",
                  "dst_port", "protocol", "transport", "network_direction", "scanner_id", "scanner_type",
                  "scan_run_id", "dedupe_key"]


def new_history_rows(events: DataFrame, stored_ids: DataFrame | None, load_time: dt.datetime,
                     first_seq: int = 0) -> DataFrame:
    """History rows of events whose id is neither stored nor held by an earlier row."""
    firsts = first_of_each_id(events)
    rows = to_history_rows(firsts, load_time, keep=["feed_seq"])
    if stored_ids is not None:
        rows = rows.join(stored_ids.select("event_id"), "event_id", "left_anti")
    return rows.withColumn("arrival_seq", F.col("feed_seq") + F.lit(first_seq))


def append_events(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Append the valid feed events whose id is new to the stored history."""
    ensure_utc(spark)
    store = ExposureStore(spark, new_run_dir(spark, "append"),
                          base_history=table_path(tables_dir, "exposure_events"))
    staged = os.path.join(store.root, "_staged", "valid-events")
    valid_events(event_feed(spark, tables_dir)).write.parquet(staged)
    events = spark.read.parquet(staged)
    valid = events.count()
    offset = store.next_arrival_seq()
    rows = new_history_rows(events, store.history(), batch_time, offset)

    def stats():
        appended = store.load_history("append-feed").count()
        return {"appended": appended, "skipped_repeated_ids": valid - appended}

    store.write_load("append-feed", batch_time, rows, None, None, stats)
    own = store.load_history("append-feed")
    return own.withColumn("feed_seq", F.col("arrival_seq") - F.lit(offset)).select(*APPEND_COLUMNS)


def ingest_event_feed(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Load the feed: store valid events in history and state, quarantine the rest, return counts."""
    ensure_utc(spark)
    store = ExposureStore(spark, new_run_dir(spark, "ingest-feed"),
                          base_current=table_path(tables_dir, "exposures_current"))
    load_id = "feed-load"
    checked = checked_feed(event_feed(spark, tables_dir))
    path = new_run_dir(spark, "feed-checked")
    checked.write.parquet(path)
    checked = spark.read.parquet(path)
    valid = cut_texts(checked.filter(F.col("valid")))
    inserted = first_of_each_id(valid)
    history = new_history_rows(valid, store.history(), batch_time, store.next_arrival_seq())
    rows = flatten_current(inserted, batch_time, keep=["feed_seq"]).withColumnRenamed("feed_seq", "_ord")
    merged = merge_rows(store.current(), rows, batch_time)
    snap_path = store.snapshot_path(load_id)

    def stats():
        counts = checked.agg(F.count_if(F.col("valid")).alias("valid"),
                             F.count_if(~F.col("valid")).alias("rejected")).first()
        n_inserted = inserted.count()
        new_keys = spark.read.parquet(snap_path).agg(F.count_if(F.col("_new_key"))).first()[0]
        return {"total_processed": int(counts["valid"]), "events_inserted": int(n_inserted),
                "duplicates_skipped": int(counts["valid"]) - int(n_inserted),
                "exposures_inserted": int(new_keys), "exposures_updated": int(n_inserted) - int(new_keys),
                "rejected": int(counts["rejected"])}

    result = store.write_load(load_id, batch_time, history, merged, feed_quarantine(checked, batch_time), stats)
    return spark.createDataFrame(
        [(result["total_processed"], result["events_inserted"], result["duplicates_skipped"],
          result["exposures_inserted"], result["exposures_updated"], result["rejected"])],
        "total_processed bigint, events_inserted bigint, duplicates_skipped bigint, exposures_inserted bigint, "
        "exposures_updated bigint, rejected bigint")


__all__ = ["read_events", "validate_events", "sanitize_events", "to_current_rows", "merge_current", "append_events",
           "ingest_event_feed", "checked_feed", "valid_events", "exposures_current"]
