"""Scanner adapters: one function per scanner type turning screened files into rows.

An adapter takes the screened files of its type (``scan_files`` columns plus
``scanner``, ``accepted``, ``reason``, ``content_sha256``) and the batch time,
and returns one DataFrame with ``ADAPTED_COLUMNS``: flat observations, and
failures (a whole file or a single record) marked by a non-NULL
``error_type``. Keeping both in one row set lets a load parse every file once
and write the result in one pass. nmap and Nuclei are built in;
``register_scanner`` adds more. Files of an unregistered type are rejected by
the screen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_lake.operators.endpoints import endpoint_columns
from exposure_lake.operators.rules import (
    finding_class, finding_severity, finding_version, port_class, port_severity,
)
from exposure_lake.sources import scans

OBSERVATION_COLUMNS = [
    "file_id", "path", "item", "sub", "scanner", "office_id", "scanner_id", "content_sha256",
    "asset_id", "asset_ip", "asset_mac", "asset_hostname", "dst_ip", "dst_port", "protocol", "vector_protocol",
    "transport", "service_name", "service_product", "service_version", "tls", "exposure_class", "severity",
    "observed_at", "scanner_version",
]
FAILURE_COLUMNS = ["file_id", "path", "item", "office_id", "scanner_type", "length", "content_sha256",
                   "error_type", "error_message"]
ADAPTED_COLUMNS = OBSERVATION_COLUMNS + ["scanner_type", "length", "error_type", "error_message"]

Adapter = Callable[[DataFrame, dt.datetime], DataFrame]


def _null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def nmap_adapter(files: DataFrame, batch_time: dt.datetime) -> DataFrame:
    """Open ports of nmap hosts, and one failure row per file failing as a whole."""
    rows = scans.nmap_rows(scans.parse_nmap(files), batch_time)
    failed = F.col("file_error").isNotNull()
    cls = port_class(F.col("port"), F.col("service_name"), F.col("service_product"))
    out = rows.select(
        "file_id", "path", "item", "sub", "scanner", "office_id", "scanner_id", "content_sha256",
        F.col("asset_ip").alias("asset_id"), "asset_ip", "asset_mac", "asset_hostname",
        F.col("asset_ip").alias("dst_ip"), F.col("port").alias("dst_port"),
        F.col("service_name").alias("protocol"), F.col("service_name").alias("vector_protocol"),
        "transport", "service_name", "service_product", "service_version", "tls",
        cls.alias("exposure_class"),
        port_severity(cls, F.col("service_product")).cast("int").alias("severity"),
        F.col("scan_time").alias("observed_at"), "scanner_version", "scanner_type", "length",
        F.when(failed, F.lit("parse_error")).alias("error_type"), F.col("file_error").alias("error_message"))
    return out.select(*ADAPTED_COLUMNS)


def nuclei_adapter(files: DataFrame, batch_time: dt.datetime) -> DataFrame:
    """Findings with a usable host; dropped findings become record failure rows."""
    findings = scans.nuclei_findings(files, batch_time)
    ep = endpoint_columns(F.col("host"))
    resolved = findings.select(*findings.columns, *[c.alias("_" + n) for n, c in ep.items()])
    error = F.coalesce(F.col("drop_reason"),
                       F.when(F.col("_ip").isNull(), F.lit("host has no usable address")))
    cls = finding_class(F.col("tags"), F.col("template_id"))
    out = resolved.select(
        "file_id", "path", "item", F.lit(0).alias("sub"), "scanner", "office_id", "scanner_id", "content_sha256",
        F.coalesce(F.col("_hostname"), F.col("_ip")).alias("asset_id"), F.col("_ip").alias("asset_ip"),
        _null("string").alias("asset_mac"), F.col("_hostname").alias("asset_hostname"),
        F.col("_ip").alias("dst_ip"), F.col("_port").alias("dst_port"),
        F.col("template_id").alias("protocol"),
        F.coalesce(F.col("_scheme"), F.col("finding_type")).alias("vector_protocol"),
        F.lit("tcp").alias("transport"), F.col("template_id").alias("service_name"),
        F.col("first_result").alias("service_product"),
        finding_version(F.col("first_result")).alias("service_version"),
        F.coalesce(F.col("_scheme") == "https", F.lit(False)).alias("tls"),
        cls.alias("exposure_class"),
        finding_severity(cls, F.col("severity_label")).cast("int").alias("severity"),
        F.col("found_at").alias("observed_at"), F.lit("unknown").alias("scanner_version"),
        "scanner_type", "length",
        F.when(error.isNotNull(), F.lit("record_error")).alias("error_type"), error.alias("error_message"))
    return out.select(*ADAPTED_COLUMNS)


ADAPTERS: dict[str, Adapter] = {"nmap": nmap_adapter, "nuclei": nuclei_adapter}


def register_scanner(name: str, adapter: Adapter) -> None:
    """Register (or replace) the adapter of a scanner type; names match case-insensitively."""
    ADAPTERS[name.strip().lower()] = adapter


def registered_scanners() -> list[str]:
    return sorted(ADAPTERS)


def screened_files(files: DataFrame) -> DataFrame:
    """Files with their screen verdict and content digest."""
    known = registered_scanners()
    with_sha = files.withColumn("content_sha256", F.sha2(F.col("content"), 256))
    return scans.screen_scans(with_sha, known=known)


def normalize(screened: DataFrame, batch_time: dt.datetime) -> DataFrame:
    """Route each accepted file to its adapter; rejected files become failure rows.

    The type is taken as the sender wrote it, not from the screen, so that Spark
    filters first and screens only the files of each branch.
    """
    kind = scans.scanner_kind(F.col("scanner_type"))
    parts = [ADAPTERS[name](screened.filter(kind == name), batch_time).select(*ADAPTED_COLUMNS)
             for name in registered_scanners()]
    rejected = screened.filter(~F.col("accepted")).select(
        "file_id", "path", _null("int").alias("item"), _null("int").alias("sub"), "scanner", "office_id",
        "scanner_id", "content_sha256",
        *[_null(dtype).alias(c) for c, dtype in _OBSERVATION_TYPES.items()],
        "scanner_type", "length", F.lit("rejected_file").alias("error_type"), F.col("reason").alias("error_message"))
    out = parts[0]
    for part in parts[1:] + [rejected.select(*ADAPTED_COLUMNS)]:
        out = out.unionByName(part)
    return out


# Types of the observation columns that a rejected file leaves empty.
_OBSERVATION_TYPES = {
    "asset_id": "string", "asset_ip": "string", "asset_mac": "string", "asset_hostname": "string",
    "dst_ip": "string", "dst_port": "int", "protocol": "string", "vector_protocol": "string",
    "transport": "string", "service_name": "string", "service_product": "string", "service_version": "string",
    "tls": "boolean", "exposure_class": "string", "severity": "int", "observed_at": "timestamp",
    "scanner_version": "string",
}


def observations(rows: DataFrame) -> DataFrame:
    """The observation rows of ``normalize`` output."""
    return rows.filter(F.col("error_type").isNull()).select(*OBSERVATION_COLUMNS)


def failures(rows: DataFrame) -> DataFrame:
    """The failure rows (whole files and single records) of ``normalize`` output."""
    return rows.filter(F.col("error_type").isNotNull()).select(*FAILURE_COLUMNS)
