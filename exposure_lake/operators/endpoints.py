"""Split a target URL column into scheme, address, host name and port.

Native regular expressions only. The URL's authority is the text after ``//``
up to the next ``/``, ``?`` or ``#``; credentials and IPv6 brackets are removed
and the host lower-cased. A dotted quad fills ``ip`` alone; any other host fills
both ``ip`` and ``hostname``. When the authority cannot be split (unbalanced
brackets, a non-numeric or out-of-range port) the first dotted quad and the
first ``:digits`` of the whole text are used instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Well-known ports used when a URL names no port (or port 0), by scheme.
SCHEME_DEFAULT_PORTS = {"http": 80, "https": 443, "ftp": 21, "ssh": 22, "telnet": 23, "smtp": 25, "dns": 53}

_SPLIT = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?//([^/?#]*)"
_QUAD = r"^(\d+)\.(\d+)\.(\d+)\.(\d+)$"


def _default_port(scheme: Column) -> Column:
    out = F.lit(None).cast("int")
    for name, port in reversed(list(SCHEME_DEFAULT_PORTS.items())):
        out = F.when(scheme == name, F.lit(port)).otherwise(out)
    return out


def is_dotted_quad(host: Column) -> Column:
    parts = [F.regexp_extract(host, _QUAD, i) for i in range(1, 5)]
    ok = host.rlike(_QUAD)
    for p in parts:
        ok = ok & (p.try_cast("int") <= 255)
    return F.coalesce(ok, F.lit(False))


def endpoint_columns(url: Column) -> dict[str, Column]:
    """``scheme``, ``ip``, ``hostname`` and ``port`` expressions for a URL column."""
    split_ok = url.rlike(_SPLIT)
    scheme = F.lower(F.regexp_extract(url, _SPLIT, 1))
    netloc = F.when(split_ok, F.regexp_extract(url, _SPLIT, 2)).otherwise(F.lit(""))
    hostinfo = F.regexp_extract(netloc, r"([^@]*)$", 1)
    bracketed = hostinfo.startswith("[")
    host = F.lower(F.when(bracketed, F.regexp_extract(hostinfo, r"^\[([^\]]*)\]", 1))
                   .otherwise(F.regexp_extract(hostinfo, r"^([^:]*)", 1)))
    port_text = F.when(bracketed, F.regexp_extract(hostinfo, r"^\[[^\]]*\]:(.*)$", 1)).otherwise(
        F.regexp_extract(hostinfo, r"^[^:]*:(.*)$", 1))
    port_num = F.when(port_text.rlike(r"^[0-9]+$"), port_text.try_cast("int"))
    unbalanced = netloc.contains("[") != netloc.contains("]")
    port_bad = (port_text != "") & (port_num.isNull() | (port_num > 65535))
    broken = unbalanced | port_bad
    # The host as the URL parser sees it; empty means no usable host.
    fallback_host = F.regexp_extract(netloc, r"^([^:]*)", 1)
    name = F.when(host != "", host).otherwise(fallback_host)
    parsed_ip = F.when(unbalanced, F.lit(None)).otherwise(F.nullif(name, F.lit("")))
    parsed_hostname = F.when(unbalanced | is_dotted_quad(name), F.lit(None)).otherwise(F.nullif(name, F.lit("")))
    quad = F.nullif(F.regexp_extract(url, r"(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})", 1), F.lit(""))
    loose_port = F.nullif(F.regexp_extract(url, r":(\d+)", 1), F.lit("")).try_cast("int")
    scheme_name = F.when(scheme == "", F.lit("unknown")).otherwise(scheme)
    default = _default_port(scheme)
    port = F.when(F.coalesce(port_num, F.lit(0)) != 0, port_num).otherwise(default)
    return {
        "scheme": scheme_name,
        "ip": F.when(broken, F.coalesce(quad, parsed_ip)).otherwise(parsed_ip),
        "hostname": parsed_hostname,
        "port": F.when(broken, loose_port).otherwise(port),
    }


def resolve_endpoints(df: DataFrame, url_col: str = "host") -> DataFrame:
    """Add ``scheme``, ``ip``, ``hostname`` and ``port`` derived from ``url_col``."""
    cols = endpoint_columns(F.col(url_col))
    return df.select(*df.columns, *[c.alias(n) for n, c in cols.items()])
