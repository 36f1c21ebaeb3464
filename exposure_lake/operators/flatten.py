"""Flatten canonical events into the stored row shapes.

``to_history_rows`` gives the append-only ``exposure_events`` shape,
``to_current_rows`` the ``exposures_current`` shape and
``history_to_current_rows`` turns stored history rows back into current-state
rows so that history can be replayed into a snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_lake.schema import SERVICE

_JSON_OPTS = {"ignoreNullFields": "false"}


def struct_json(col: Column) -> Column:
    """The whole struct as JSON text with null members kept; NULL when absent."""
    return F.when(col.isNotNull(), F.to_json(col, _JSON_OPTS))


def to_history_rows(events: DataFrame, load_time: dt.datetime, keep: list[str] | None = None) -> DataFrame:
    """History rows from canonical events (column ``event``, ``exposure`` ... at top level).

    ``raw_payload_json`` is the event as given (callers sanitise first).
    ``keep`` lists extra columns to carry through, such as an order column.
    """
    e, x, v = F.col("event"), F.col("exposure"), F.col("exposure.vector")
    payload = F.to_json(F.struct(*[F.col(c) for c in
                                   ["schema_version", "timestamp", "event", "office", "scanner", "target",
                                    "exposure", "evidence", "disposition"]]),
                        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"})
    payload = F.regexp_replace(payload, r'^\{"schema_version":("[^"]*"|null),"timestamp":', '{"schema_version":$1,"@timestamp":')
    return events.select(
        e["id"].alias("event_id"), F.col("timestamp"),
        F.col("office.id").alias("office_id"), F.col("target.asset.id").alias("asset_id"),
        x["id"].alias("exposure_id"), x["class"].alias("exposure_class"), x["status"].alias("exposure_status"),
        e["action"].alias("event_action"), e["kind"].alias("event_kind"), e["severity"].try_cast("int").alias("severity"),
        e["risk_score"].alias("risk_score"), x["confidence"].alias("confidence"),
        v["dst"]["ip"].alias("dst_ip"), v["dst"]["port"].try_cast("int").alias("dst_port"), v["protocol"].alias("protocol"),
        v["transport"].alias("transport"), v["network_direction"].alias("network_direction"),
        struct_json(x["service"]).alias("service_json"), struct_json(x["resource"]).alias("resource_json"),
        F.col("scanner.id").alias("scanner_id"), F.col("scanner.type").alias("scanner_type"),
        e["correlation"]["scan_run_id"].alias("scan_run_id"), e["correlation"]["dedupe_key"].alias("dedupe_key"),
        payload.alias("raw_payload_json"), F.lit(load_time).cast("timestamp").alias("created_at"),
        F.col("target.asset.hostname").alias("asset_hostname"),
        F.try_element_at(F.col("target.asset.ip"), F.lit(1)).alias("asset_ip"),
        F.col("target.asset.os").alias("asset_os"), F.col("target.asset.managed").alias("asset_managed"),
        *[F.col(c) for c in (keep or [])],
    )


def to_current_rows(events: DataFrame, batch_time: dt.datetime, keep: list[str] | None = None) -> DataFrame:
    """Current-state rows from canonical events, one per event."""
    e, x, v = F.col("event"), F.col("exposure"), F.col("exposure.vector")
    s, a, o, d = F.col("exposure.service"), F.col("target.asset"), F.col("office"), F.col("disposition")
    data_class = F.when(F.size(F.coalesce(x["data_class"], F.array())) > 0, F.to_json(x["data_class"]))
    return events.select(
        F.lit(None).cast("string").alias("id"),
        o["id"].alias("office_id"), x["id"].alias("exposure_id"), x["class"].alias("exposure_class"),
        x["status"].alias("status"), v["dst"]["ip"].alias("dst_ip"), v["dst"]["port"].try_cast("int").alias("dst_port"),
        v["protocol"].alias("protocol"), v["transport"].alias("transport"),
        v["network_direction"].alias("network_direction"), e["severity"].try_cast("int").alias("severity"),
        e["risk_score"].alias("risk_score"), x["confidence"].alias("confidence"),
        F.coalesce(x["first_seen"], F.col("timestamp")).alias("first_seen"),
        F.coalesce(x["last_seen"], F.col("timestamp")).alias("last_seen"),
        a["id"].alias("asset_id"), a["hostname"].alias("asset_hostname"),
        F.try_element_at(a["ip"], F.lit(1)).alias("asset_ip"), a["mac"].alias("asset_mac"),
        a["os"].alias("asset_os"), a["managed"].alias("asset_managed"),
        s["name"].alias("service_name"), s["product"].alias("service_product"),
        s["version"].alias("service_version"), s["tls"].alias("service_tls"), s["auth"].alias("service_auth"),
        s["bind_scope"].alias("service_bind_scope"), struct_json(s).alias("service_json"),
        struct_json(x["resource"]).alias("resource_json"), e["action"].alias("event_action"),
        e["kind"].alias("event_kind"), F.col("scanner.id").alias("scanner_id"),
        F.col("scanner.type").alias("scanner_type"), o["name"].alias("office_name"),
        o["region"].alias("office_region"), o["network_zone"].alias("office_network_zone"),
        data_class.alias("data_class_json"), d["ticket"].alias("disposition_ticket"),
        d["owner"].alias("disposition_owner"), d["sla"].alias("disposition_sla"),
        F.lit(batch_time).cast("timestamp").alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        *[F.col(c) for c in (keep or [])],
    )


def history_to_current_rows(history: DataFrame) -> DataFrame:
    """Current-state rows from stored history rows, one per row.

    The history keeps the service as JSON text; its members are read back so
    that the per-column merge sees them. First and last sighting are the event
    time; office descriptions are absent and therefore keep earlier values.
    """
    svc = F.from_json(F.col("service_json"), SERVICE)
    return history.select(
        F.lit(None).cast("string").alias("id"), "office_id", "exposure_id", "exposure_class",
        F.col("exposure_status").alias("status"), "dst_ip", "dst_port", "protocol", "transport",
        "network_direction", "severity", "risk_score", "confidence",
        F.col("timestamp").alias("first_seen"), F.col("timestamp").alias("last_seen"),
        "asset_id", "asset_hostname", "asset_ip", F.lit(None).cast("string").alias("asset_mac"),
        "asset_os", "asset_managed",
        svc["name"].alias("service_name"), svc["product"].alias("service_product"),
        svc["version"].alias("service_version"), svc["tls"].alias("service_tls"),
        svc["auth"].alias("service_auth"), svc["bind_scope"].alias("service_bind_scope"),
        "service_json", "resource_json", "event_action", "event_kind", "scanner_id", "scanner_type",
        "created_at", F.lit(None).cast("timestamp").alias("updated_at"),
        F.col("arrival_seq").alias("_ord"),
    )
