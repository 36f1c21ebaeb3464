"""Enum, range and cross-field rules of the canonical event model.

Every rule is a native predicate; a row's errors are collected with
``array_compact(array(when(broken, message), ...))`` so that each row lists all of
its failures, and a NULL optional field breaks no rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_lake.schema import (
    BIND_SCOPES, DATA_CLASSES, EVENT_ACTIONS, EVENT_KINDS, EVIDENCE_RESULTS, EXPOSURE_CLASSES, EXPOSURE_STATUSES,
    NETWORK_DIRECTIONS, PORTLESS_CLASSES, RESOURCE_TYPES, SERVICE_AUTH, TRANSPORTS,
)


def _not_in(col: Column, values: list[str]) -> Column:
    """True when a present value is outside ``values``."""
    return col.isNotNull() & ~col.isin(*values)


def _outside(col: Column, low: float, high: float) -> Column:
    return col.isNotNull() & ((col < low) | (col > high))


def rule_checks() -> list[tuple[Column, str]]:
    e, x, v = F.col("event"), F.col("exposure"), F.col("exposure.vector")
    port = v["dst"]["port"]
    transport = v["transport"]
    evidence = F.coalesce(F.col("evidence"), F.array())
    return [
        (_not_in(e["kind"], EVENT_KINDS), "event.kind not an allowed value"),
        (_not_in(e["action"], EVENT_ACTIONS), "event.action not an allowed value"),
        (_not_in(x["class"], EXPOSURE_CLASSES), "exposure.class not an allowed value"),
        (_not_in(x["status"], EXPOSURE_STATUSES), "exposure.status not an allowed value"),
        (_not_in(transport, TRANSPORTS), "vector.transport not an allowed value"),
        (_not_in(v["network_direction"], NETWORK_DIRECTIONS), "vector.network_direction not an allowed value"),
        (_not_in(x["service"]["auth"], SERVICE_AUTH), "service.auth not an allowed value"),
        (_not_in(x["service"]["bind_scope"], BIND_SCOPES), "service.bind_scope not an allowed value"),
        (_not_in(x["resource"]["type"], RESOURCE_TYPES), "resource.type not an allowed value"),
        (F.exists(F.coalesce(x["data_class"], F.array()), lambda d: d.isNull() | ~d.isin(*DATA_CLASSES)),
         "data_class member not an allowed value"),
        (F.exists(evidence, lambda ev: _not_in(ev["result"], EVIDENCE_RESULTS)),
         "evidence.result not an allowed value"),
        (_outside(e["severity"], 0, 100), "event.severity outside 0-100"),
        (_outside(e["risk_score"], 0, 100), "event.risk_score outside 0-100"),
        (_outside(x["confidence"], 0, 1), "exposure.confidence outside 0-1"),
        (_outside(port, 0, 65535), "vector.dst.port outside 0-65535"),
        (x["first_seen"].isNotNull() & x["last_seen"].isNotNull() & (x["last_seen"] < x["first_seen"]),
         "exposure.last_seen before first_seen"),
        (transport.isin("tcp", "udp") & port.isNull() & ~F.coalesce(x["class"].isin(*PORTLESS_CLASSES), F.lit(False)),
         "tcp or udp exposure without a port"),
        ((x["status"] == "resolved") & ~F.coalesce(e["action"] == "exposure_resolved", F.lit(False)),
         "status resolved needs action exposure_resolved"),
        ((x["status"] == "suppressed") & ~F.coalesce(e["action"] == "exposure_suppressed", F.lit(False)),
         "status suppressed needs action exposure_suppressed"),
    ]


def with_rule_errors(events: DataFrame) -> DataFrame:
    """Add ``errors`` (one entry per failed rule) and ``valid``."""
    errs = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(msg))
                                     for cond, msg in rule_checks()]))
    return events.withColumn("errors", errs).withColumn("valid", F.size("errors") == 0)
