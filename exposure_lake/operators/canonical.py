"""Assemble canonical events from flat scanner observations.

Scanner observations fill the canonical model with fixed values: every scan
reports an open exposure (``exposure_opened``, status ``open``), seen on the
internal network, with unknown authentication and bind scope, and first and
last seen at the observation time. Scanners never supply a risk score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_lake.operators.identity import dedupe_key, event_id, exposure_id
from exposure_lake.schema import (
    ASSET, CORRELATION, DISPOSITION, EVIDENCE, OFFICE, OWNER, RESOURCE, SCANNER, SCHEMA_VERSION,
)

# Fixed values of scanner-made events.
SCAN_EVENT_KIND = "event"
SCAN_CATEGORY = ["network"]
SCAN_EVENT_TYPE = ["info"]
SCAN_ACTION = "exposure_opened"
SCAN_STATUS = "open"
SCAN_DIRECTION = "internal"
SCAN_AUTH = "unknown"
SCAN_BIND_SCOPE = "unknown"
OFFICE_NAME_PREFIX = "Office-"
_EVIDENCE_LIST = "array<" + EVIDENCE.simpleString() + ">"


def _null(dtype) -> Column:
    return F.lit(None).cast(dtype)


def identity_columns(batch_time: dt.datetime) -> dict[str, Column]:
    o, a, ip, port, proto, cls = (F.col(c) for c in ("office_id", "asset_id", "dst_ip", "dst_port", "protocol",
                                                     "exposure_class"))
    return {
        "exposure_id": exposure_id(o, a, ip, port, proto, cls),
        "dedupe_key": dedupe_key(o, a, ip, port, proto, cls, F.col("service_product")),
        "event_id": event_id(batch_time, F.col("content_sha256"), o, F.col("scanner_id"), F.col("path"),
                             F.col("item"), F.col("sub")),
    }


def to_canonical_events(obs: DataFrame, batch_time: dt.datetime, keep: list[str] | None = None) -> DataFrame:
    """Canonical event columns (``schema_version`` ... ``disposition``) for each observation."""
    ids = identity_columns(batch_time)
    staged = obs.select(*obs.columns, *[c.alias(n) for n, c in ids.items()])
    ts = F.col("observed_at")
    event = F.struct(
        F.col("event_id").alias("id"), F.lit(SCAN_EVENT_KIND).alias("kind"),
        F.array(*[F.lit(c) for c in SCAN_CATEGORY]).alias("category"),
        F.array(*[F.lit(c) for c in SCAN_EVENT_TYPE]).alias("type"),
        F.lit(SCAN_ACTION).alias("action"), F.col("severity").cast("int").alias("severity"),
        ts.alias("created"), F.lit(batch_time).cast("timestamp").alias("ingested"),
        _null("string").alias("reason"), _null("double").alias("risk_score"),
        F.struct(_null("string").alias("scan_run_id"), _null("string").alias("scan_policy_id"),
                 F.col("dedupe_key").alias("dedupe_key")).cast(CORRELATION).alias("correlation"))
    office = F.struct(F.col("office_id").alias("id"),
                      F.concat(F.lit(OFFICE_NAME_PREFIX), F.col("office_id")).alias("name"),
                      *[_null("string").alias(n) for n in ("region", "timezone", "network_zone", "ssid", "vlan",
                                                           "subnet")]).cast(OFFICE)
    scanner = F.struct(F.col("scanner_id").alias("id"), F.col("scanner").alias("type"),
                       F.col("scanner_version").alias("version"), _null("string").alias("ip"),
                       _null("string").alias("hostname")).cast(SCANNER)
    asset = F.struct(F.col("asset_id").alias("id"), F.col("asset_hostname").alias("hostname"),
                     F.array(F.col("asset_ip")).alias("ip"), F.col("asset_mac").alias("mac"),
                     _null("string").alias("os"), _null("string").alias("device_type"),
                     _null("boolean").alias("managed")).cast(ASSET)
    target = F.struct(asset.alias("asset"), _null(OWNER).alias("owner"))
    vector = F.struct(F.col("transport").alias("transport"), F.col("vector_protocol").alias("protocol"),
                      F.struct(_null("string").alias("ip")).alias("src"),
                      F.struct(F.col("dst_ip").alias("ip"), F.col("dst_port").cast("int").alias("port")).alias("dst"),
                      F.lit(SCAN_DIRECTION).alias("network_direction"), _null("string").alias("community_id"))
    service = F.struct(F.col("service_name").alias("name"), F.col("service_product").alias("product"),
                       F.col("service_version").alias("version"), F.col("tls").alias("tls"),
                       F.lit(SCAN_AUTH).alias("auth"), F.lit(SCAN_BIND_SCOPE).alias("bind_scope"))
    exposure = F.struct(F.col("exposure_id").alias("id"), F.col("exposure_class").alias("class"),
                        F.lit(SCAN_STATUS).alias("status"), vector.alias("vector"), service.alias("service"),
                        _null(RESOURCE).alias("resource"), _null("array<string>").alias("data_class"),
                        _null("double").alias("confidence"), ts.alias("first_seen"), ts.alias("last_seen"))
    canonical = {"schema_version", "timestamp", "event", "office", "scanner", "target", "exposure", "evidence",
                 "disposition"}
    carry = keep if keep is not None else [c for c in obs.columns if c not in canonical]
    return staged.select(
        *carry, "event_id", "exposure_id", "dedupe_key",
        F.lit(SCHEMA_VERSION).alias("schema_version"), ts.alias("timestamp"), event.alias("event"),
        office.alias("office"), scanner.alias("scanner"), target.alias("target"), exposure.alias("exposure"),
        _null(_EVIDENCE_LIST).alias("evidence"),
        _null(DISPOSITION).alias("disposition"))

