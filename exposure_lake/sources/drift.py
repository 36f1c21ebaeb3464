"""Where rejected event payloads depart from the canonical model.

The strict reader decides which payloads are rejected; only those are walked here,
member by member, because their shape is unknown.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposure_lake.sources.feed import ALIASES, MODEL, check_events
from exposure_lake.sources.scans import ISO_PARTS

PROBLEMS = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("problem", T.StringType())]))
UNREADABLE = ("", "unreadable")
_TYPES = {"str": (str,), "int": (int,), "num": (int, float), "bool": (bool,)}


def _members(pairs: list[tuple]) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("repeated key")
    return found


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def _is_time(value: object) -> bool:
    try:
        return isinstance(value, str) and bool(re.match(ISO_PARTS, value) and dt.datetime.fromisoformat(value.upper()))
    except ValueError:
        return False


def _fits(value: object, kind: str) -> bool:
    if kind == "ts":
        return _is_time(value)
    return type(value) in _TYPES[kind] and not (type(value) is int and abs(value) >= 2**63)


def _walk(value: object, kind: str, model: dict | None, path: str, found: set[tuple[str, str]]) -> None:
    """Add every ``(path, problem)`` at and below a value; nothing below a faulty one is looked at."""
    if kind in ("strs", "objs"):
        if not isinstance(value, list):
            found.add((path, "wrong_type"))
        for element in value if isinstance(value, list) else ():
            _walk(element, "obj" if kind == "objs" else "str", model, f"{path}[]", found)
        return
    if kind != "obj" or not isinstance(value, dict):
        if kind == "obj" or not _fits(value, kind):
            found.add((path, "wrong_type"))
        return
    dot = f"{path}." if path else ""
    spellings = {name: [n for n in (name, ALIASES.get(name)) if n in value] for name in model}
    known = {n for names in spellings.values() for n in names}
    found.update((dot + name, "unknown_key") for name in value if name not in known)
    for name, (kind_of, required, *inner) in model.items():
        given = spellings[name]
        if len(given) > 1:
            found.add((dot + name, "unknown_key"))  # both spellings of one member
        elif given and value[given[0]] is not None:
            _walk(value[given[0]], kind_of, inner[0] if inner else None, dot + name, found)
        elif required:
            found.add((dot + name, "missing"))


def departures(payload: str | None) -> list[tuple[str, str]]:
    """Every ``(path, problem)`` of one rejected payload."""
    try:
        document = json.loads(payload or "", object_pairs_hook=_members, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return [UNREADABLE]
    found: set[tuple[str, str]] = set()
    if isinstance(document, dict):
        _walk(document, "obj", MODEL, "", found)
    return sorted(found) or [UNREADABLE]


@F.pandas_udf(PROBLEMS)
def _departures(payloads: pd.Series) -> pd.Series:
    return payloads.map(departures)


def schema_drift(feed: DataFrame) -> DataFrame:
    """Per producer, path and problem how many payloads depart from the model, and since when.

    Problems are ``unreadable`` (not one JSON object, or a repeated key), ``unknown_key``, ``missing`` and
    ``wrong_type``. A path names members from the root, with ``[]`` for the elements of a list.
    """
    rejected = check_events(feed, keep=["source", "received_at", "payload"]).where(~F.col("accepted"))
    found = rejected.select(F.lower(F.btrim("source", F.lit(" \t\n\r\v\f"))).alias("source"), "received_at", F.inline(_departures("payload")))
    return found.groupBy("source", "path", "problem").agg(
        F.count("*").alias("payloads"), F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
