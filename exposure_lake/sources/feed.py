"""Strict loading of canonical events from JSON text.

Spark's JSON reader is permissive: it coerces numbers to strings, ignores
unknown keys and nulls a whole array for one bad element. Here each payload is
parsed once into a VARIANT (``try_parse_json`` gives NULL for malformed text and
for repeated keys), and the key and type checks are generated from one model
spec: every object may hold only its declared keys, required members must be
present and non-null, and every value must have its declared JSON type with no
coercion (integers are integers, booleans booleans, lists arrays). All checks are
native expressions evaluated in one projection; nothing leaves the JVM.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposure_lake.functions.barrier import computed_once
from exposure_lake.functions.jsontext import whole_json
from exposure_lake.schema import (
    ASSET, CORRELATION, DISPOSITION, EVIDENCE, OFFICE, OWNER, RESOURCE, SCANNER, SERVICE, VECTOR,
)
from exposure_lake.sources.scans import parse_iso_time

# Model spec: key -> (json type, required, children). Types: str, int, num, bool,
# ts (ISO-8601 text), obj, strs (array of strings), objs (array of objects).
_CORRELATION = {"scan_run_id": ("str", False), "scan_policy_id": ("str", False), "dedupe_key": ("str", False)}
_EVENT = {
    "id": ("str", True), "kind": ("str", True), "category": ("strs", True), "type": ("strs", True),
    "action": ("str", True), "severity": ("int", True), "created": ("ts", False), "ingested": ("ts", False),
    "reason": ("str", False), "risk_score": ("num", False), "correlation": ("obj", False, _CORRELATION),
}
_OFFICE = {"id": ("str", True), "name": ("str", True), "region": ("str", False), "timezone": ("str", False),
           "network_zone": ("str", False), "ssid": ("str", False), "vlan": ("str", False), "subnet": ("str", False)}
_SCANNER = {"id": ("str", True), "type": ("str", True), "version": ("str", False), "ip": ("str", False),
            "hostname": ("str", False)}
_ASSET = {"id": ("str", True), "hostname": ("str", False), "ip": ("strs", False), "mac": ("str", False),
          "os": ("str", False), "device_type": ("str", False), "managed": ("bool", False)}
_OWNER = {"user_id": ("str", False), "email": ("str", False), "team": ("str", False)}
_TARGET = {"asset": ("obj", True, _ASSET), "owner": ("obj", False, _OWNER)}
_VECTOR = {"transport": ("str", True), "protocol": ("str", True), "src": ("obj", False, {"ip": ("str", False)}),
           "dst": ("obj", False, {"ip": ("str", False), "port": ("int", False)}),
           "network_direction": ("str", False), "community_id": ("str", False)}
_SERVICE = {"name": ("str", False), "product": ("str", False), "version": ("str", False), "tls": ("bool", False),
            "auth": ("str", False), "bind_scope": ("str", False)}
_RESOURCE = {"type": ("str", False), "identifier": ("str", False), "evidence_hash": ("str", False)}
_EXPOSURE = {"id": ("str", True), "class": ("str", True), "status": ("str", True), "vector": ("obj", True, _VECTOR),
             "service": ("obj", False, _SERVICE), "resource": ("obj", False, _RESOURCE),
             "data_class": ("strs", False), "confidence": ("num", False), "first_seen": ("ts", False),
             "last_seen": ("ts", False)}
_HTTP = {"status_code": ("int", False), "title": ("str", False), "server_header": ("str", False)}
_EVIDENCE = {"probe": ("str", False), "target": ("str", False), "result": ("str", False),
             "http": ("obj", False, _HTTP), "raw_hash": ("str", False)}
_DISPOSITION = {"ticket": ("str", False), "owner": ("str", False), "sla": ("str", False), "notes": ("str", False)}
MODEL = {
    "schema_version": ("str", True), "@timestamp": ("ts", True), "event": ("obj", True, _EVENT),
    "office": ("obj", True, _OFFICE), "scanner": ("obj", True, _SCANNER), "target": ("obj", True, _TARGET),
    "exposure": ("obj", True, _EXPOSURE), "evidence": ("objs", False, _EVIDENCE),
    "disposition": ("obj", False, _DISPOSITION),
}
# Accepted alternative spellings of two keys.
ALIASES = {"@timestamp": "timestamp", "class": "class_"}

# How ``schema_of_variant`` spells each JSON value type the model accepts.
_INT = r"(?:TINYINT|SMALLINT|INT|BIGINT)"
_TYPE_RE = {
    "str": "STRING", "ts": "STRING", "bool": "BOOLEAN", "int": _INT,
    "num": r"(?:TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))",
    "strs": r"ARRAY<(?:STRING|VOID)>",
}


def _key_re(key: str) -> str:
    plain = key.replace("_", "").isalnum()
    return re.escape(key if plain else f"`{key}`")


def _shape_re(spec: dict) -> str:
    """Regex of every ``schema_of_variant`` string an object of ``spec`` may have.

    Variant objects list their keys in byte order, so the accepted shapes form a
    regular language: each declared key in order, optional or required, with
    its accepted types (``VOID`` is a JSON null, allowed for optional keys).
    Aliased spellings are both optional here and checked for exactly-one apart.
    """
    fields = []
    for key, entry in spec.items():
        fields.append((key, entry))
        if key in ALIASES:
            fields.append((ALIASES[key], entry))
    parts = []
    for key, entry in sorted(fields, key=lambda kv: kv[0].encode()):
        kind, required = entry[0], entry[1]
        if kind == "obj":
            t = _shape_re(entry[2])
        elif kind == "objs":
            t = r"ARRAY<(?:VOID|" + _shape_re(entry[2]) + ")>"
        else:
            t = _TYPE_RE[kind]
        aliased = key in ALIASES or key in ALIASES.values()
        if required and not aliased:
            parts.append(f"(?:, )?{_key_re(key)}: {t}")
        elif aliased:
            parts.append(f"(?:(?:, )?{_key_re(key)}: {t})?")
        else:
            parts.append(f"(?:(?:, )?{_key_re(key)}: (?:{t}|VOID))?")
    return "OBJECT<" + "".join(parts) + ">"


SHAPE_RE = "^" + _shape_re(MODEL) + "$"

# Members whose values need more than their JSON type: ISO-8601 times, and
# lists that must not hold a null element.
_TIME_PATHS = ["$['event']['created']", "$['event']['ingested']", "$['exposure']['first_seen']",
               "$['exposure']['last_seen']"]
_LIST_PATHS = ["$['event']['category']", "$['event']['type']", "$['target']['asset']['ip']",
               "$['exposure']['data_class']", "$['evidence']"]
_REQUIRED = [("schema_version",), ("event", "id"), ("event", "kind"), ("event", "category"), ("event", "type"),
             ("event", "action"), ("event", "severity"), ("office", "id"), ("office", "name"), ("scanner", "id"),
             ("scanner", "type"), ("target", "asset", "id"), ("exposure", "id"), ("exposure", "status"),
             ("exposure", "vector", "transport"), ("exposure", "vector", "protocol")]


def _path(parts) -> str:
    return "$" + "".join("['" + p + "']" for p in parts)


def _time_ok(text: Column) -> Column:
    return text.isNull() | parse_iso_time(text).isNotNull()


def _present(v: Column, path: str) -> Column:
    m = F.try_variant_get(v, path, "variant")
    return m.isNotNull() & ~F.is_variant_null(m)


def _one_of(v: Column, a: str, b: str) -> Column:
    return _present(v, a) != _present(v, b)


def _value_checks(v: Column) -> list[tuple[Column, str]]:
    ts = F.coalesce(F.try_variant_get(v, "$['@timestamp']", "string"), F.try_variant_get(v, "$['timestamp']", "string"))
    checks = [
        (_one_of(v, "$['@timestamp']", "$['timestamp']"), "exactly one of @timestamp and timestamp"),
        (_one_of(v, "$['exposure']['class']", "$['exposure']['class_']"), "exactly one of class and class_"),
        (ts.isNotNull() & _time_ok(ts), "@timestamp is ISO-8601"),
    ]
    for p in _TIME_PATHS:
        checks.append((_time_ok(F.try_variant_get(v, p, "string")), f"{p} is ISO-8601"))
    for p in _LIST_PATHS:
        arr = F.try_variant_get(v, p, "array<variant>")
        checks.append((~F.coalesce(F.exists(arr, lambda x: x.isNull() | F.is_variant_null(x)), F.lit(False)),
                       f"{p} holds no null"))
    return checks


# Whole numbers are read in 64 bits, so that one beyond its range meets the range checks instead of becoming NULL.
_DST_READ = T.StructType([T.StructField("ip", T.StringType()), T.StructField("port", T.LongType())])
_VECTOR_READ = T.StructType([T.StructField(f.name, _DST_READ) if f.name == "dst" else f for f in VECTOR.fields])
_EXPOSURE_READ = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("class", T.StringType()),
    T.StructField("class_", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("vector", _VECTOR_READ), T.StructField("service", SERVICE), T.StructField("resource", RESOURCE),
    T.StructField("data_class", T.ArrayType(T.StringType())), T.StructField("confidence", T.DoubleType()),
    T.StructField("first_seen", T.StringType()), T.StructField("last_seen", T.StringType()),
])
_EVENT_READ = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("category", T.ArrayType(T.StringType())), T.StructField("type", T.ArrayType(T.StringType())),
    T.StructField("action", T.StringType()), T.StructField("severity", T.LongType()),
    T.StructField("created", T.StringType()), T.StructField("ingested", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("risk_score", T.DoubleType()),
    T.StructField("correlation", CORRELATION),
])
_TARGET_READ = T.StructType([T.StructField("asset", ASSET), T.StructField("owner", OWNER)])


def canonical_from_variant(v: Column) -> list[Column]:
    """Typed canonical event columns from an accepted payload variant."""
    ts = parse_iso_time(F.coalesce(F.try_variant_get(v, "$['@timestamp']", "string"),
                                   F.try_variant_get(v, "$['timestamp']", "string")))
    event = F.try_variant_get(v, "$['event']", _EVENT_READ.simpleString())
    event = event.withField("created", parse_iso_time(event["created"])).withField("ingested", parse_iso_time(event["ingested"]))
    x = F.try_variant_get(v, "$['exposure']", _EXPOSURE_READ.simpleString())
    exposure = F.struct(
        x["id"].alias("id"), F.coalesce(x["class"], x["class_"]).alias("class"), x["status"].alias("status"),
        x["vector"].alias("vector"), x["service"].alias("service"), x["resource"].alias("resource"),
        x["data_class"].alias("data_class"), x["confidence"].alias("confidence"),
        parse_iso_time(x["first_seen"]).alias("first_seen"), parse_iso_time(x["last_seen"]).alias("last_seen"))
    return [
        F.try_variant_get(v, "$['schema_version']", "string").alias("schema_version"),
        ts.alias("timestamp"),
        event.alias("event"),
        F.try_variant_get(v, "$['office']", OFFICE.simpleString()).alias("office"),
        F.try_variant_get(v, "$['scanner']", SCANNER.simpleString()).alias("scanner"),
        F.try_variant_get(v, "$['target']", _TARGET_READ.simpleString()).alias("target"),
        exposure.alias("exposure"),
        F.try_variant_get(v, "$['evidence']", T.ArrayType(EVIDENCE).simpleString()).alias("evidence"),
        F.try_variant_get(v, "$['disposition']", DISPOSITION.simpleString()).alias("disposition"),
    ]


#: Stored columns that an event may reset, and the member that each is taken from.
RESETTABLE = {
    "risk_score": "event.risk_score", "confidence": "exposure.confidence", "data_class_json": "exposure.data_class",
    "dst_ip": "exposure.vector.dst.ip", "dst_port": "exposure.vector.dst.port", "network_direction": "exposure.vector.network_direction",
    "service_json": "exposure.service", "resource_json": "exposure.resource", "asset_ip": "target.asset.ip",
    "office_region": "office.region", "office_network_zone": "office.network_zone",
    **{f"service_{m}": f"exposure.service.{m}" for m in ("name", "product", "version", "tls", "auth", "bind_scope")},
    **{f"asset_{m}": f"target.asset.{m}" for m in ("hostname", "mac", "os", "managed")},
    **{f"disposition_{m}": f"disposition.{m}" for m in ("ticket", "owner", "sla")},
}


def reset_columns(payload: Column) -> Column:
    """The stored columns whose member is an explicit JSON null in the payload, or lies in an object that is."""
    document = F.try_parse_json(payload)

    def is_reset(member: str) -> Column:
        parts = member.split(".")
        nulls = [F.coalesce(F.is_variant_null(F.try_variant_get(document, _path(parts[:n]), "variant")), F.lit(False)) for n in range(1, len(parts) + 1)]
        return reduce(Column.__or__, nulls)
    return F.array_compact(F.array(*[F.when(is_reset(member), F.lit(column)) for column, member in RESETTABLE.items()]))


def check_events(feed: DataFrame, payload: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """Whether each payload matches the model: ``accepted`` and ``read_errors``, with the parsed document in ``_v``.

    One ``schema_of_variant`` per row gives the document's full key and type
    tree, matched against the model's precompiled shape pattern; a handful of
    value checks (times, null list members, alias pairs) complete the rules.
    """
    keep = keep if keep is not None else [c for c in feed.columns if c != payload]
    staged = computed_once(feed, keep, [whole_json(F.col(payload)).alias("_v")])
    staged = computed_once(staged, keep, [F.col("_v"), F.schema_of_variant("_v").alias("_shape")])
    vv, shape = F.col("_v"), F.col("_shape")
    shape_ok = F.coalesce(shape.rlike(SHAPE_RE), F.lit(False))
    checks = _value_checks(vv)
    values_ok = F.lit(True)
    for ok, _ in checks:
        values_ok = values_ok & F.coalesce(ok, F.lit(False))
    accepted = vv.isNotNull() & shape_ok & values_ok
    missing = [F.when(~_present(vv, _path(p)), F.lit("missing " + ".".join(p))) for p in _REQUIRED]
    detail = F.array_compact(F.array(
        F.when(~shape_ok, F.concat(F.lit("keys or types outside the event model: "), shape)),
        *missing, *[F.when(~F.coalesce(ok, F.lit(False)), F.lit("failed: " + msg)) for ok, msg in checks]))
    err = (F.when(vv.isNull(), F.array(F.lit("malformed JSON or repeated key")))
           .when(~shape.startswith("OBJECT<"), F.array(F.lit("payload is not a JSON object")))
           .when(~accepted, detail).otherwise(F.array().cast("array<string>")))
    return computed_once(staged, keep, [accepted.alias("accepted"), err.alias("read_errors"),
                                        F.lit(False).alias("has_body"), vv.alias("_v")])


def parse_events(feed: DataFrame, payload: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """Parse and check every payload; returns ``accepted``, ``read_errors`` and the event columns.

    Event columns are NULL for rejected rows. ``keep`` lists input columns to carry.
    """
    keep = keep if keep is not None else [c for c in feed.columns if c != payload]
    return _finish(check_events(feed, payload, keep), keep, canonical_from_variant(F.col("_v")))


def _finish(checked: DataFrame, keep: list[str], cols: list[Column]) -> DataFrame:
    names = ["schema_version", "timestamp", "event", "office", "scanner", "target", "exposure", "evidence",
             "disposition"]
    acc = F.col("accepted")
    typed = [F.when(acc, c).alias(n) for c, n in zip(cols, names)]
    return computed_once(checked, keep, [acc, F.col("read_errors"), F.col("has_body"), *typed])


def read_events(feed: DataFrame) -> DataFrame:
    """One row per feed row: accepted flag and the key fields of accepted events."""
    parsed = parse_events(feed, keep=["feed_seq"])
    return parsed.select(
        "feed_seq", "accepted", F.col("event.id").alias("event_id"), F.col("timestamp").alias("event_time"),
        F.col("office.id").alias("office_id"), F.col("exposure.id").alias("exposure_id"),
        F.col("exposure.class").alias("exposure_class"), F.col("event.action").alias("event_action"),
        F.col("event.severity").try_cast("int").alias("severity"))
