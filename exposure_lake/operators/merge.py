"""Null-preserving keyed upsert of observations into the current-state snapshot.

Rows apply to the key ``(office_id, exposure_id)`` in arrival order, with the
existing snapshot row (if any) first:

* ``first_seen``, ``created_at`` and ``id`` come from the first arrival;
* ``last_seen``, ``status``, ``severity``, ``event_action`` and ``event_kind``
  come from the last arrival, even when its time is older;
* every other column takes its last non-null value (false, 0 and '' overwrite).

The merge is one aggregation on the full key, so the hot office spreads over
its many exposures. Only snapshot keys that the batch touches are re-folded;
the rest of the snapshot passes through a left-anti join unchanged, which AQE
turns into a broadcast filter when the batch's key set is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_lake.schema import EXPOSURES_CURRENT

KEY = ["office_id", "exposure_id"]
FIRST_ARRIVAL = ["first_seen", "created_at", "id"]
LAST_ARRIVAL = ["last_seen", "status", "severity", "event_action", "event_kind"]
CURRENT_COLUMNS = [f.name for f in EXPOSURES_CURRENT.fields]


def row_id(office: Column, exposure: Column) -> Column:
    """A deterministic row id for a new key, in UUID layout, so retries agree."""
    h = F.sha2(F.concat_ws("|", F.lit("current"), office, exposure), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def conform(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Select the current-state columns, typed, adding NULLs for missing ones."""
    types = {f.name: f.dataType for f in EXPOSURES_CURRENT.fields}
    cols = columns or CURRENT_COLUMNS
    present = set(df.columns)
    return df.select(*[(F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c) for c in cols],
                     *[c for c in df.columns if c.startswith("_")])


def _before(snapshot: DataFrame, new: DataFrame) -> DataFrame:
    """Snapshot rows with the order columns of new rows, before all of them."""
    kept = [c for c in snapshot.columns if not c.startswith("_")]
    order = {c: F.lit(0) if c == "_src" else F.lit(None).cast(new.schema[c].dataType) for c in new.columns if c.startswith("_")}
    return snapshot.select(*kept, *[value.alias(c) for c, value in order.items()])


def merge_current(snapshot: DataFrame | None, rows: DataFrame, batch_time: dt.datetime | None,
                  updated_rule: str = "batch_time", fold_all: bool = False) -> DataFrame:
    """Merge ``rows`` (current-state shape plus an ``_ord`` order column) into ``snapshot``.

    A column ``_resets`` may list columns whose NULL in that row is a value of its own,
    which clears what was known before.

    ``snapshot`` None means an empty starting state (a rebuild): the rows are
    folded directly, with no key-set joins. ``fold_all`` folds every snapshot
    row with the new rows instead of splitting the snapshot by the batch's key
    set; it gives the same result and is cheaper when the batch touches most
    keys (applying a whole history).

    ``updated_rule``: ``"batch_time"`` sets ``updated_at`` to ``batch_time`` when a
    key got a new row and now has more than one arrival, else keeps the snapshot
    value; ``"last_created"`` sets it to the last arrival's ``created_at`` when the
    key has more than one arrival, else NULL (a rebuild from history).
    Returns the full new snapshot with ``_arrivals`` (rows folded per key) and
    ``_new_key`` (key absent from the snapshot) beside the columns.
    """
    new = conform(rows).withColumn("_src", F.lit(1))
    untouched = None
    if snapshot is None:
        both = new
    elif fold_all:
        both = _before(conform(snapshot), new).unionByName(new)
    else:
        touched = new.select(*KEY).distinct()
        snap = conform(snapshot)
        untouched = snap.join(touched, KEY, "left_anti")
        both = _before(snap.join(touched, KEY, "left_semi"), new).unionByName(new)

    o = F.struct(F.col("_src"), F.col("_ord"))
    aggs = []
    for c in CURRENT_COLUMNS:
        if c in KEY or c == "updated_at":
            continue
        if c in FIRST_ARRIVAL:
            aggs.append(F.min_by(F.col(c), o).alias(c))
        elif c in LAST_ARRIVAL:
            aggs.append(F.max_by(F.col(c), o).alias(c))
        else:
            told = F.col(c).isNotNull()
            if "_resets" in both.columns:
                told = told | F.coalesce(F.array_contains("_resets", c), F.lit(False))
            aggs.append(F.max_by(F.col(c), F.when(told, o)).alias(c))
    aggs += [F.count(F.lit(1)).alias("_arrivals"), F.count_if(F.col("_src") == 0).alias("_had_snapshot"),
             F.max_by(F.col("updated_at"), F.when(F.col("_src") == 0, o)).alias("_snap_updated"),
             F.max_by(F.col("created_at"), o).alias("_last_created")]
    folded = both.groupBy(*KEY).agg(*aggs)

    if updated_rule == "batch_time":
        updated = F.when(F.col("_arrivals") > 1, F.lit(batch_time).cast("timestamp")).otherwise(F.col("_snap_updated"))
    else:
        updated = F.when(F.col("_arrivals") > 1, F.col("_last_created"))
    folded = folded.withColumn("updated_at", updated).withColumn("id", F.coalesce(
        F.col("id"), row_id(F.col("office_id"), F.col("exposure_id"))))
    folded = folded.withColumn("_new_key", F.col("_had_snapshot") == 0)
    merged = folded.select(*CURRENT_COLUMNS, "_arrivals", "_new_key")
    if untouched is None:
        return merged
    kept = untouched.select(*CURRENT_COLUMNS, F.lit(1).cast("long").alias("_arrivals"),
                            F.lit(False).alias("_new_key"))
    return merged.unionByName(kept)


def merge_stats(merged: DataFrame, total_rows: int | Column) -> DataFrame:
    """Inserted keys and updated rows of one merge (rows minus inserted keys)."""
    agg = merged.agg(F.count_if(F.col("_new_key")).alias("exposures_inserted"))
    return agg.select("exposures_inserted",
                      (F.lit(total_rows) - F.col("exposures_inserted")).alias("exposures_updated"))
