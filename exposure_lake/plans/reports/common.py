"""Row sets that the reports share.

* ACTIVE: current rows that are open or observed and were seen in the last 30 days.
* LIVE / CLOSED: current rows by status, with no time window.
* SANE: current rows whose first and last sighting are both known and ordered.
* NEW(n): history rows that opened an exposure in the last ``n`` days.

All time bounds are literals computed from ``as_of``, so Catalyst pushes them
into the parquet scan together with the status and action predicates.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_lake.functions.timecols import DEFAULT_AS_OF, since, to_utc, ts_lit
from exposure_lake.schema import CLOSED_STATUSES, LIVE_STATUSES

_SQL_DIR = os.path.dirname(__file__)


def for_office(df: DataFrame, office: str | None) -> DataFrame:
    """Restrict to one office when ``office`` is given."""
    return df if office is None else df.filter(F.col("office_id") == F.lit(office))


def live(current: DataFrame) -> DataFrame:
    return current.filter(F.col("status").isin(*LIVE_STATUSES))


def closed(current: DataFrame) -> DataFrame:
    return current.filter(F.col("status").isin(*CLOSED_STATUSES))


def active(current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return live(current).filter(F.col("last_seen") >= since(as_of, days))


def sane(current: DataFrame) -> DataFrame:
    return current.filter(F.col("first_seen").isNotNull() & F.col("last_seen").isNotNull()
                          & (F.col("last_seen") >= F.col("first_seen")))


def recent(events: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    return events.filter(F.col("timestamp") >= since(as_of, days))


def opened(events: DataFrame, as_of: dt.datetime | None = None, days: int | None = None) -> DataFrame:
    rows = events.filter(F.col("event_action") == "exposure_opened")
    return rows if days is None else recent(rows, as_of, days)


def asc(*cols: str) -> list[Column]:
    """Ascending tie-breakers, NULLs after values."""
    return [F.col(c).asc_nulls_last() for c in cols]


def desc(*cols: str) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in cols]


def reference_sql(name: str, as_of: dt.datetime = DEFAULT_AS_OF, office: str | None = None,
                  asset: str | None = None) -> str:
    """The DuckDB statement that states what report ``name`` returns.

    Each report has a ``<name>.sql`` file beside this module, written over views
    ``exposure_events`` and ``exposures_current``. ``:as_of`` becomes a UTC
    timestamp literal and ``:office_filter`` an optional office predicate.
    """
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    stamp = to_utc(as_of).strftime("%Y-%m-%d %H:%M:%S.%f")
    text = text.replace(":as_of", f"TIMESTAMPTZ '{stamp}+00'")
    office_pred = "TRUE" if office is None else "office_id = '" + office.replace("'", "''") + "'"
    text = text.replace(":office_filter", office_pred)
    if asset is not None:
        text = text.replace(":asset_id", "'" + asset.replace("'", "''") + "'")
    return text


__all__ = ["ts_lit", "for_office", "live", "closed", "active", "sane", "recent", "opened",
           "asc", "desc", "reference_sql"]
