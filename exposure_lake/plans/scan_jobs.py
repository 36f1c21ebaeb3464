"""Jobs over landed scanner files (the ``scan_files`` table).

Each job takes ``(spark, tables_dir)`` and reads the whole ``scan_files`` table;
the per-step jobs expose one stage of the scan pipeline (screen, flatten,
resolve, fingerprint, classify, score, identify, assemble) and share the same
operators that the batch and streaming loads run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_lake.functions.timecols import DEFAULT_AS_OF
from exposure_lake.operators.canonical import (
    OFFICE_NAME_PREFIX, SCAN_ACTION, SCAN_AUTH, SCAN_BIND_SCOPE, SCAN_CATEGORY, SCAN_DIRECTION, SCAN_EVENT_KIND,
    SCAN_EVENT_TYPE, SCAN_STATUS, identity_columns,
)
from exposure_lake.operators.endpoints import endpoint_columns
from exposure_lake.operators.rules import finding_class, finding_severity, port_class, port_severity
from exposure_lake.plans.scan_ingest import ingest_files, load_history, quarantine_rows
from exposure_lake.schema import SCHEMA_VERSION
from exposure_lake.session import ensure_utc, new_run_dir
from exposure_lake.sources import scans
from exposure_lake.sources.adapters import failures, normalize, observations, screened_files
from exposure_lake.sources.tables import scan_files, table_path
from exposure_lake.store import ExposureStore

DEFAULT_BATCH_TIME = DEFAULT_AS_OF


def _screened(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return screened_files(scan_files(spark, tables_dir))


def screen_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for every landed file: normalised type, accepted, reason."""
    return _screened(spark, tables_dir).select("file_id", "scanner", "accepted", "reason")


def hash_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 of every file's content in place of the content."""
    ensure_utc(spark)
    files = scan_files(spark, tables_dir)
    return files.select("file_id", "length", F.sha2(F.col("content"), 256).alias("content_sha256"))


def _nmap_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scans.nmap_hosts(scans.parse_nmap(_screened(spark, tables_dir)))


def resolve_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address, hardware address and host name of every scanned nmap host."""
    return _nmap_hosts(spark, tables_dir).select("file_id", "item", "asset_ip", "asset_mac", "asset_hostname",
                                                 "open_ports")


def _nmap_ports(spark: SparkSession, tables_dir: str, batch_time: dt.datetime) -> DataFrame:
    return scans.nmap_ports(scans.parse_nmap(_screened(spark, tables_dir)), batch_time)


def nmap_ports(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """One row per open port of each addressed host of the accepted nmap files."""
    return _nmap_ports(spark, tables_dir, batch_time).select(
        "file_id", "item", "sub", "scan_time", "asset_ip", "asset_mac", "asset_hostname", "port", "transport",
        "service_name", "service_product", "service_version", "tls", "scanner_version")


def _port_class(df: DataFrame) -> DataFrame:
    return df.withColumn("exposure_class", port_class(F.col("port"), F.col("service_name"),
                                                      F.col("service_product")))


def classify_ports(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Exposure class of every open nmap port."""
    return _port_class(_nmap_ports(spark, tables_dir, batch_time)).select("file_id", "item", "sub", "exposure_class")


def score_ports(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Severity of every open nmap port from its class and product."""
    df = _port_class(_nmap_ports(spark, tables_dir, batch_time))
    return df.select("file_id", "item", "sub", "exposure_class",
                     port_severity(F.col("exposure_class"), F.col("service_product")).cast("int").alias("severity"))


def _findings(spark: SparkSession, tables_dir: str, batch_time: dt.datetime) -> DataFrame:
    found = scans.nuclei_findings(_screened(spark, tables_dir), batch_time)
    return found.filter(F.col("drop_reason").isNull())


def nuclei_findings(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """One row per kept finding object of the accepted Nuclei files."""
    return _findings(spark, tables_dir, batch_time).select(
        "file_id", "item", "template_id", "severity_label", "tags", "finding_type", "host", "first_result",
        "found_at")


def resolve_endpoints(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Scheme, address, host name and port of every finding's target URL."""
    ep = endpoint_columns(F.col("host"))
    return _findings(spark, tables_dir, batch_time).select("file_id", "item", *[c.alias(n) for n, c in ep.items()])


def classify_findings(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Exposure class of every finding from its tags and template id."""
    return _findings(spark, tables_dir, batch_time).select(
        "file_id", "item", finding_class(F.col("tags"), F.col("template_id")).alias("exposure_class"))


def score_findings(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Severity of every finding from its class and severity label."""
    df = _findings(spark, tables_dir, batch_time).withColumn(
        "exposure_class", finding_class(F.col("tags"), F.col("template_id")))
    return df.select("file_id", "item", "exposure_class",
                     finding_severity(F.col("exposure_class"), F.col("severity_label")).cast("int").alias("severity"))


def _observations(spark: SparkSession, tables_dir: str, batch_time: dt.datetime) -> DataFrame:
    return observations(normalize(_screened(spark, tables_dir), batch_time))


def normalize_scans(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Flat observations of every file, routed to its scanner's rules."""
    return _observations(spark, tables_dir, batch_time).select(
        "file_id", "item", "sub", "scanner", "office_id", "asset_id", "dst_ip", "dst_port", "protocol",
        "exposure_class", "severity", "observed_at")


def fingerprint_services(spark: SparkSession, tables_dir: str,
                         batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Service name, product, version and TLS flag of every observation."""
    return _observations(spark, tables_dir, batch_time).select(
        "file_id", "item", "sub", "service_name", "service_product", "service_version", "tls")


def _identified(spark: SparkSession, tables_dir: str, batch_time: dt.datetime) -> DataFrame:
    obs = _observations(spark, tables_dir, batch_time)
    return obs.select("file_id", "item", "sub", *[c.alias(n) for n, c in identity_columns(batch_time).items()])


def with_exposure_id(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Stable exposure identity of every observation."""
    return _identified(spark, tables_dir, batch_time).select("file_id", "item", "sub", "exposure_id")


def with_dedupe_key(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Exposure identity refined by the service product."""
    return _identified(spark, tables_dir, batch_time).select("file_id", "item", "sub", "dedupe_key")


def with_event_id(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Time-sortable UUID version 7 of every observation, equal on every run."""
    return _identified(spark, tables_dir, batch_time).select("file_id", "item", "sub", "event_id")


def to_canonical(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """The canonical event fields that scanners fill with fixed values."""
    obs = _observations(spark, tables_dir, batch_time)
    ts = F.col("observed_at")
    return obs.select(
        "file_id", "item", "sub", F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.lit(SCAN_EVENT_KIND).alias("event_kind"), F.array(*[F.lit(c) for c in SCAN_CATEGORY]).alias("category"),
        F.array(*[F.lit(c) for c in SCAN_EVENT_TYPE]).alias("event_type"), F.lit(SCAN_ACTION).alias("event_action"),
        F.lit(SCAN_STATUS).alias("status"), F.lit(SCAN_DIRECTION).alias("network_direction"),
        F.lit(SCAN_AUTH).alias("auth"), F.lit(SCAN_BIND_SCOPE).alias("bind_scope"),
        F.concat(F.lit(OFFICE_NAME_PREFIX), F.col("office_id")).alias("office_name"),
        ts.alias("first_seen"), ts.alias("last_seen"), F.col("vector_protocol"), "transport", "scanner_version",
        F.lit(None).cast("double").alias("risk_score"))


QUARANTINE_COLUMNS = ["filename", "file_size", "file_hash", "error_type", "error_message", "scanner_type",
                      "office_id", "quarantined_at"]


def quarantine_failures(spark: SparkSession, tables_dir: str,
                        batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Dead-letter rows of the files that cannot be loaded, appended to a store's quarantine.

    The store starts from the stored quarantine table, which is read and never
    rewritten; the new rows are committed as one load and returned.
    """
    ensure_utc(spark)
    store = ExposureStore(spark, new_run_dir(spark, "quarantine"),
                          base_quarantine=table_path(tables_dir, "quarantined_files"))
    failed = failures(normalize(_screened(spark, tables_dir), batch_time))
    whole = failed.filter(F.col("error_type").isin("rejected_file", "parse_error"))
    empty_invalid = spark.createDataFrame([], "file_id bigint, path string, item int, sub int, office_id string, "
                                              "scanner struct<type:string>, content_sha256 string, "
                                              "errors array<string>")
    rows = quarantine_rows(whole, empty_invalid, batch_time)
    store.write_load("quarantine", batch_time, None, None, rows, {})
    own = store.spark.read.parquet(store._p("quarantined_files"))
    return own.select(*QUARANTINE_COLUMNS)


def ingest_scan_files(spark: SparkSession, tables_dir: str,
                      batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Load every landed file as one batch over the stored snapshot; report per file."""
    ensure_utc(spark)
    store = ExposureStore(spark, new_run_dir(spark, "ingest-scans"),
                          base_current=table_path(tables_dir, "exposures_current"))
    return ingest_files(spark, scan_files(spark, tables_dir), store, batch_time, "scan-batch")


__all__ = ["screen_scans", "hash_evidence", "resolve_assets", "nmap_ports", "classify_ports", "score_ports",
           "nuclei_findings", "resolve_endpoints", "classify_findings", "score_findings", "normalize_scans",
           "fingerprint_services", "with_exposure_id", "with_dedupe_key", "with_event_id", "to_canonical",
           "quarantine_failures", "ingest_scan_files"]


def scan_load_history(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Load the landed files month by month over the stored snapshot; return the record that each load left."""
    ensure_utc(spark)
    store = ExposureStore(spark, new_run_dir(spark, "monthly-loads"), base_current=table_path(tables_dir, "exposures_current"))
    files = scan_files(spark, tables_dir)
    month = F.trunc("landed_at", "month")
    for row in files.select(month.alias("month")).distinct().orderBy("month").collect():
        ingest_files(spark, files.filter(month.eqNullSafe(F.lit(row.month))), store, batch_time, str(row.month))
    return load_history(store).select(F.to_timestamp("load_id").alias("load_start"), "files", "rejected_files", "events",
                                      "rejected_findings", "exposures_new", "exposures_updated", "merge_ms")
