"""Landed scanner files: screening and flattening of nmap XML and Nuclei JSON.

Every step is a projection over the ``scan_files`` shape (one row per file), so
files are screened and parsed in parallel in one narrow stage. JSON goes
through Spark's VARIANT type; nmap XML through ``from_xml`` with an explicit
schema. Only the XML safety screen runs in Python: a streaming ``expat`` pass
(Arrow-batched) that rejects entity declarations, excessive nesting, a wrong
root and malformed documents, none of which ``from_xml`` reports.
"""

from __future__ import annotations

import datetime as dt
from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposure_lake.functions.barrier import computed_once
from exposure_lake.functions.jsontext import whole_json
from exposure_lake.schema import MAX_FILE_BYTES, MAX_XML_DEPTH

KNOWN_SCANNERS = ["nmap", "nuclei"]


def scanner_kind(col: Column) -> Column:
    """The routing type of a file: trimmed and lower-cased, NULL meaning nmap."""
    return F.coalesce(F.lower(F.trim(col)), F.lit("nmap"))


# --- XML safety screen -------------------------------------------------------

class _Rejected(Exception):
    pass


def xml_problem(data: bytes | None) -> str | None:
    """Why an nmap document may not be parsed, or None when it is safe.

    Rejects entity declarations and external entity references (a bare
    ``<!DOCTYPE nmaprun>`` is fine), element nesting deeper than the limit with
    the root at depth 0, a root other than ``nmaprun`` and any well-formedness
    error, trailing content included.
    """
    if data is None:
        return None
    depth = [-1]
    root: list[str] = []

    def start(name, _attrs):
        depth[0] += 1
        if not root:
            root.append(name)
            if name != "nmaprun":
                raise _Rejected(f"root element is {name}, not nmaprun")
        if depth[0] > MAX_XML_DEPTH:
            raise _Rejected(f"element nesting deeper than {MAX_XML_DEPTH}")

    def end(_name):
        depth[0] -= 1

    def entity(*_args):
        raise _Rejected("entity declaration")

    def external(*_args):
        raise _Rejected("external entity reference")

    parser = expat.ParserCreate()
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.EntityDeclHandler = entity
    parser.UnparsedEntityDeclHandler = entity
    parser.ExternalEntityRefHandler = external
    try:
        parser.Parse(data, True)
    except _Rejected as exc:
        return str(exc)
    except expat.ExpatError as exc:
        return f"malformed XML: {expat.ErrorString(exc.code)} at line {exc.lineno}"
    if not root:
        return "no root element"
    return None


@F.pandas_udf(T.StringType())
def _xml_screen(content: pd.Series) -> pd.Series:
    return content.map(xml_problem)


def screen_scans(files: DataFrame, known: list[str] | None = None) -> DataFrame:
    """Add ``scanner``, ``accepted`` and ``reason`` to every file row.

    ``scanner`` is the normalised type (NULL when unknown). Size and encoding are
    checked first; only nmap files that pass them reach the XML screen, and
    Nuclei files must be one JSON array with no repeated key in any object.
    ``known`` lists the accepted types (default nmap and Nuclei); other types
    that an adapter was registered for get the size and encoding checks only.
    """
    kind = scanner_kind(F.col("scanner_type"))
    known = kind.isin(*(known or KNOWN_SCANNERS))
    text = F.col("content").cast("string")
    too_big = F.col("length") > F.lit(MAX_FILE_BYTES)
    empty = F.coalesce(F.col("length") == 0, F.lit(True)) | F.col("content").isNull()
    bad_utf8 = ~F.coalesce(F.is_valid_utf8(text), F.lit(False))
    pre = (F.when(~known, F.concat(F.lit("unknown scanner type: "), F.coalesce(F.col("scanner_type"), F.lit(""))))
           .when(too_big, F.lit(f"file larger than {MAX_FILE_BYTES} bytes"))
           .when(empty, F.lit("empty file"))
           .when(bad_utf8, F.lit("content is not valid UTF-8")))
    staged = computed_once(files, files.columns, [F.when(known, kind).alias("scanner"), pre.alias("_pre")])
    nmap_ok = (F.col("scanner") == "nmap") & F.col("_pre").isNull()
    nuclei_ok = (F.col("scanner") == "nuclei") & F.col("_pre").isNull()
    xml_reason = _xml_screen(F.when(nmap_ok, F.col("content")))
    parsed = whole_json(F.when(nuclei_ok, text))
    json_reason = (F.when(parsed.isNull(), F.lit("malformed JSON or repeated key"))
                   .when(F.try_variant_get(parsed, "$", "array<variant>").isNull(),
                         F.lit("top-level JSON value is not an array")))
    reason = F.coalesce(F.col("_pre"), F.when(nmap_ok, xml_reason), F.when(nuclei_ok, json_reason))
    out = computed_once(staged, files.columns + ["scanner"], [reason.alias("reason")])
    return out.withColumn("accepted", F.col("reason").isNull())


# --- nmap ---------------------------------------------------------------------

def _s(name: str) -> T.StructField:
    return T.StructField(name, T.StringType(), True)


NMAP_PORT = T.StructType([
    _s("_protocol"), _s("_portid"),
    T.StructField("state", T.StructType([_s("_state")])),
    T.StructField("service", T.StructType([_s("_name"), _s("_product"), _s("_version"), _s("_tunnel")])),
])
NMAP_HOST = T.StructType([
    T.StructField("status", T.StructType([_s("_state")])),
    T.StructField("address", T.ArrayType(T.StructType([_s("_addr"), _s("_addrtype")]))),
    T.StructField("hostnames", T.StructType([T.StructField("hostname", T.ArrayType(T.StructType([_s("_name")])))])),
    T.StructField("ports", T.StructType([T.StructField("port", T.ArrayType(NMAP_PORT))])),
])
NMAP_RUN = T.StructType([_s("_start"), _s("_version"), T.StructField("scaninfo", T.ArrayType(T.StructType([_s("_protocol"), _s("_services")]))),
                         T.StructField("host", T.ArrayType(NMAP_HOST))])

#: Epoch seconds of the years 1 to 9999.
START_RANGE = (-62_135_596_800, 253_402_300_799)
_INTEGER = r"^\s*[+-]?\d+\s*$"


def _as_int(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), F.trim(text).try_cast("bigint"))


def parse_nmap(screened: DataFrame) -> DataFrame:
    """Accepted nmap files with the parsed document and a whole-file failure.

    ``file_error`` is set when the root ``start`` is neither empty nor an integer
    within the years 1 to 9999, or the ``portid`` of an open port of a host with
    an address is not an integer within 0-65535; such files yield no rows.
    """
    nmap = screened.filter(F.col("accepted") & (F.col("scanner") == "nmap"))
    doc = F.from_xml(F.col("content").cast("string"), NMAP_RUN, {"ignoreSurroundingSpaces": "false"})
    parsed = computed_once(nmap, [c for c in nmap.columns if c != "content"], [doc.alias("doc")])
    addressed = F.filter(F.coalesce(F.col("doc.host"), F.array()), lambda h: _first_ip(h["address"]).isNotNull())
    ports = F.flatten(F.transform(addressed, lambda h: F.coalesce(h["ports"]["port"], F.array())))
    start = F.nullif(F.col("doc._start"), F.lit(""))
    bad_start = start.isNotNull() & ~F.coalesce(_as_int(start).between(*START_RANGE), F.lit(False))
    bad_port = F.exists(ports, lambda p: (p["state"]["_state"] == "open") & p["_portid"].isNotNull() & (
        _as_int(p["_portid"]).isNull() | ~_as_int(p["_portid"]).between(0, 65535)))
    error = (F.when(F.col("doc").isNull(), F.lit("nmap document could not be read"))
             .when(bad_start, F.lit("scan start is not a time in epoch seconds"))
             .when(bad_port, F.lit("port id is not an integer in 0-65535")))
    return parsed.withColumn("file_error", error)


def _first_ip(addresses: Column) -> Column:
    ips = F.filter(F.coalesce(addresses, F.array()),
                   lambda a: a["_addrtype"].isin("ipv4", "ipv6") & (F.coalesce(a["_addr"], F.lit("")) != ""))
    return F.try_element_at(ips, F.lit(1))["_addr"]


def _last_mac(addresses: Column) -> Column:
    macs = F.filter(F.coalesce(addresses, F.array()), lambda a: a["_addrtype"] == "mac")
    return F.try_element_at(macs, F.lit(-1))["_addr"]


def nmap_hosts(parsed: DataFrame) -> DataFrame:
    """One row per host with an address, from files that did not fail as a whole.

    ``item`` is the host's 0-based position; ``ports`` keeps the host's port
    elements for the port flattening.
    """
    ok = parsed.filter(F.col("file_error").isNull())
    keep = [c for c in ok.columns if c != "doc"]
    hosts = ok.select(*keep, F.col("doc._start").alias("_start"), F.col("doc._version").alias("_version"),
                      F.posexplode(F.coalesce(F.col("doc.host"), F.array())).alias("item", "host"))
    h = F.col("host")
    ports = F.coalesce(h["ports"]["port"], F.array())
    out = hosts.select(
        *keep, "_start", "_version", F.col("item").cast("int").alias("item"),
        _first_ip(h["address"]).alias("asset_ip"), _last_mac(h["address"]).alias("asset_mac"),
        F.try_element_at(h["hostnames"]["hostname"], F.lit(1))["_name"].alias("asset_hostname"),
        F.size(F.filter(ports, lambda p: p["state"]["_state"] == "open")).cast("int").alias("open_ports"),
        ports.alias("ports"))
    return out.filter(F.col("asset_ip").isNotNull())


def _transport(protocol: Column) -> Column:
    return F.when(F.coalesce(protocol, F.lit("tcp")) == "tcp", F.lit("tcp")).otherwise(F.lit("udp"))


def _scanned_ranges(scaninfo: Column) -> Column:
    """The port ranges of a scan, from lists such as ``22,80,1000-2000``; unreadable entries are left out."""
    def ranges(info: Column) -> Column:
        return F.transform(F.split(F.coalesce(info["_services"], F.lit("")), ","), lambda part: F.named_struct(
            F.lit("transport"), info["_protocol"],
            F.lit("low"), F.regexp_extract(part, r"^\s*(\d+)\s*(?:-\s*\d+\s*)?$", 1).try_cast("int"),
            F.lit("high"), F.regexp_extract(part, r"^\s*(?:\d+\s*-)?\s*(\d+)\s*$", 1).try_cast("int")))
    listed = F.flatten(F.transform(F.coalesce(scaninfo, F.array()), ranges))
    return F.filter(listed, lambda r: r["low"].isNotNull() & r["high"].isNotNull())


def nmap_host_scans(parsed: DataFrame) -> DataFrame:
    """What each scan tells about each host with an address: one row per file and host element.

    ``is_up`` is false for hosts that the scan found down. ``ranges`` holds the ports that the scan
    tried, ``open`` those that it found open, in document order. ``scanned_at`` is the scan's start, else
    the time at which its file landed. Files that failed as a whole have no rows.
    """
    hosts = parsed.filter(F.col("file_error").isNull()).select(
        "file_id", "office_id", "landed_at", _as_int(F.col("doc._start")).alias("start"),
        _scanned_ranges(F.col("doc.scaninfo")).alias("ranges"), F.posexplode("doc.host").alias("item", "host"))
    open_ports = F.filter(F.coalesce(F.col("host.ports.port"), F.array()), lambda p: p["state"]["_state"] == "open")
    found = F.transform(open_ports, lambda p: F.struct(
        _transport(p["_protocol"]).alias("transport"), F.coalesce(_as_int(p["_portid"]), F.lit(0)).cast("int").alias("port"),
        F.coalesce(p["service"]["_name"], F.lit("unknown")).alias("service_name"),
        p["service"]["_product"].alias("service_product"), p["service"]["_version"].alias("service_version")))
    return hosts.select(
        "file_id", "office_id", "landed_at", F.coalesce(F.timestamp_seconds("start"), "landed_at").alias("scanned_at"), "item",
        _first_ip(F.col("host.address")).alias("asset_ip"), (~F.col("host.status._state").eqNullSafe("down")).alias("is_up"),
        "ranges", found.alias("open")).filter(F.col("asset_ip").isNotNull())


def nmap_rows(parsed: DataFrame, batch_time: dt.datetime) -> DataFrame:
    """Open ports of addressed hosts, plus one row per file that failed as a whole.

    Hosts and ports are flattened in one pass over the parsed document (``item``
    and ``sub`` are the 0-based positions of the host and of the port within
    it), so a caller that needs both the observations and the file failures
    parses each file once. Failed files carry ``file_error`` and NULL port
    columns.
    """
    keep = [c for c in parsed.columns if c != "doc"]
    hosts = F.coalesce(F.col("doc.host"), F.array())

    def host_ports(h: Column, i: Column) -> Column:
        ip, mac = _first_ip(h["address"]), _last_mac(h["address"])
        name = F.try_element_at(h["hostnames"]["hostname"], F.lit(1))["_name"]
        return F.transform(F.coalesce(h["ports"]["port"], F.array()), lambda p, j: F.struct(
            i.alias("item"), j.alias("sub"), ip.alias("asset_ip"), mac.alias("asset_mac"),
            name.alias("asset_hostname"), p.alias("port")))

    pairs = F.filter(F.flatten(F.transform(hosts, host_ports)),
                     lambda x: (x["port"]["state"]["_state"] == "open") & x["asset_ip"].isNotNull())
    exploded = parsed.select(*keep, F.col("doc._start").alias("_start"), F.col("doc._version").alias("_version"),
                             F.explode_outer(F.when(F.col("file_error").isNull(), pairs)).alias("x"))
    exploded = exploded.filter(F.col("file_error").isNotNull() | F.col("x").isNotNull())
    x = F.col("x")
    p = x["port"]
    svc = p["service"]
    tunnel = svc["_tunnel"]
    start = _as_int(F.col("_start"))
    return exploded.select(
        *keep, x["item"].cast("int").alias("item"), x["sub"].cast("int").alias("sub"),
        F.coalesce(F.timestamp_seconds(F.when(start.between(*START_RANGE), start)), F.lit(batch_time).cast("timestamp")).alias("scan_time"),
        x["asset_ip"].alias("asset_ip"), x["asset_mac"].alias("asset_mac"),
        x["asset_hostname"].alias("asset_hostname"),
        F.coalesce(_as_int(p["_portid"]), F.lit(0)).cast("int").alias("port"),
        _transport(p["_protocol"]).alias("transport"),
        F.coalesce(svc["_name"], F.lit("unknown")).alias("service_name"),
        svc["_product"].alias("service_product"), svc["_version"].alias("service_version"),
        F.when(tunnel.isNull(), F.lit(None).cast("boolean")).otherwise(tunnel == "ssl").alias("tls"),
        F.coalesce(F.col("_version"), F.lit("unknown")).alias("scanner_version"))


def nmap_ports(parsed: DataFrame, batch_time: dt.datetime) -> DataFrame:
    """One row per open port of each addressed host: scan time, address and service attributes."""
    return nmap_rows(parsed, batch_time).filter(F.col("file_error").isNull())


# --- Nuclei -------------------------------------------------------------------

# ISO-8601 in the forms Python's ``datetime.fromisoformat`` reads: extended or
# basic date, optional time with optional fraction, optional zone.
ISO_PARTS = (r"^(\d{4})-?(\d{2})-?(\d{2})(?:[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d{1,9}))?)?)?)?"
              r"(Z|z|[+-]\d{2}(?::?\d{2})?)?$")


def parse_iso_time(text: Column) -> Column:
    """An ISO-8601 text as a timestamp (UTC when it names no zone), else NULL."""
    def part(i: int) -> Column:
        return F.nullif(F.regexp_extract(text, ISO_PARTS, i), F.lit(""))

    frac = F.coalesce(part(7), F.lit("0"))
    secs = (F.coalesce(part(6), F.lit("0")).cast("decimal(16,6)")
            + F.concat(F.lit("0."), F.rpad(F.substring(frac, 1, 6), 6, "0")).cast("decimal(16,6)"))
    zone = part(8)
    tz = F.when(zone.isNull() | F.upper(zone).eqNullSafe("Z"), F.lit("UTC")).otherwise(
        F.concat(F.substring(zone, 1, 3), F.lit(":"),
                 F.coalesce(F.nullif(F.substring(F.regexp_replace(zone, ":", ""), 4, 2), F.lit("")), F.lit("00"))))
    ts = F.try_make_timestamp(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                              F.coalesce(part(4), F.lit("0")).cast("int"),
                              F.coalesce(part(5), F.lit("0")).cast("int"), secs, tz)
    return F.when(text.rlike(ISO_PARTS), ts)


def _member(v: Column, key: str) -> Column:
    return F.try_variant_get(v, "$['" + key + "']", "variant")


def _is_null(m: Column) -> Column:
    """Present as an explicit JSON null."""
    return m.isNotNull() & F.is_variant_null(m)


def _kind(m: Column) -> Column:
    return F.schema_of_variant(m)


def nuclei_findings(screened: DataFrame, batch_time: dt.datetime) -> DataFrame:
    """One row per JSON object of each accepted Nuclei array, with ``drop_reason``.

    Rows with a ``drop_reason`` are findings the rules reject (an explicit null
    for a defaulted key, a wrong type, a host that is missing or has no ``//``);
    callers route them to the quarantine. Non-object elements are skipped.
    """
    nuclei = screened.filter(F.col("accepted") & (F.col("scanner") == "nuclei"))
    keep = [c for c in nuclei.columns if c != "content"]
    arr = F.try_variant_get(F.try_parse_json(F.col("content").cast("string")), "$", "array<variant>")
    items = computed_once(nuclei, keep, [arr.alias("_arr")])
    items = items.select(*keep, F.posexplode("_arr").alias("item", "f"))
    items = items.filter(_kind(F.col("f")).startswith("OBJECT"))
    f = F.col("f")
    tid, info, host, ftype = _member(f, "template-id"), _member(f, "info"), _member(f, "host"), _member(f, "type")
    sev, tags = _member(info, "severity"), _member(info, "tags")
    results = F.try_variant_get(f, "$['extracted-results']", "array<variant>")
    stamp = _member(f, "timestamp")
    cols = [
        F.col("item").cast("int").alias("item"),
        F.coalesce(F.try_variant_get(tid, "$", "string"), F.lit("unknown")).alias("template_id"),
        F.coalesce(F.try_variant_get(sev, "$", "string"), F.lit("info")).alias("severity_label"),
        F.coalesce(F.try_variant_get(tags, "$", "array<string>"), F.array().cast("array<string>")).alias("tags"),
        F.coalesce(F.try_variant_get(ftype, "$", "string"), F.lit("unknown")).alias("finding_type"),
        F.try_variant_get(host, "$", "string").alias("host"),
        F.nullif(F.try_variant_get(F.try_element_at(results, F.lit(1)), "$", "string"), F.lit("")).alias(
            "first_result"),
        F.coalesce(parse_iso_time(F.try_variant_get(stamp, "$", "string")),
                   F.lit(batch_time).cast("timestamp")).alias("found_at"),
    ]

    def not_str(m: Column) -> Column:
        return m.isNotNull() & ~_is_null(m) & (_kind(m) != "STRING")

    tag_list = F.try_variant_get(tags, "$", "array<variant>")
    bad_tags = tags.isNotNull() & ~_is_null(tags) & ~F.coalesce(
        F.forall(tag_list, lambda t: _kind(t) == "STRING"), F.lit(False))
    host_text = F.try_variant_get(host, "$", "string")
    drop = (F.when(_is_null(tid), F.lit("template-id is null"))
            .when(_is_null(info), F.lit("info is null"))
            .when(info.isNotNull() & ~_kind(info).startswith("OBJECT"), F.lit("info is not an object"))
            .when(_is_null(sev), F.lit("info.severity is null"))
            .when(_is_null(tags), F.lit("info.tags is null"))
            .when(_is_null(host) | host.isNull(), F.lit("host is missing or null"))
            .when(not_str(tid), F.lit("template-id is not a string"))
            .when(not_str(sev), F.lit("info.severity is not a string"))
            .when(bad_tags, F.lit("info.tags is not a list of strings"))
            .when(not_str(host), F.lit("host is not a string"))
            .when(~host_text.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:)?//"), F.lit("host has no '//' after its scheme")))
    return computed_once(items, keep, [*cols, drop.alias("drop_reason")])
