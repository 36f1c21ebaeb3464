"""Exact per-group median of a non-negative integer column, without holding a group.

``percentile`` keeps every value of a group in one task, which fails when one
group (a hot office, a common class) holds a large share of the rows. This
operator finds the two middle order statistics of each group by radix
selection: four passes, each counting rows per 16-bit digit of the value among
the rows that still match the digits chosen so far. Every pass is an
aggregation with map-side combine, and per group at most 65,536 digit counts
ever meet in one place, so memory stays bounded whatever the group size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DIGIT_BITS = 16
_SHIFTS = [48, 32, 16, 0]


def _key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds)


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Return one row per group of ``keys`` with ``out`` = exact median of ``value``.

    ``value`` must be a non-negative long; NULL values are ignored. The median of
    an even count is the mean of the two middle values. Group keys compare
    null-safely, so NULL is a group of its own.
    """
    base = df.select(*[F.col(k) for k in keys], F.col(value).cast("long").alias("_v")).filter(
        F.col("_v").isNotNull())
    counts = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    targets = counts.select(
        *keys,
        F.explode(F.array(
            F.struct(F.lit(0).alias("_t"), ((F.col("_n") - 1) / 2).cast("long").alias("_k")),
            F.struct(F.lit(1).alias("_t"), (F.col("_n") / 2).cast("long").alias("_k")),
        )).alias("_tk"),
    ).select(*keys, "_tk._t", "_tk._k", F.lit(0).cast("long").alias("_prefix"))

    mask = (1 << _DIGIT_BITS) - 1
    for shift in _SHIFTS:
        rows = base.withColumn("_digit", F.shiftright("_v", shift).bitwiseAND(F.lit(mask)))
        if shift + _DIGIT_BITS < 64:
            rows = rows.withColumn("_p", F.shiftright("_v", shift + _DIGIT_BITS))
        else:
            rows = rows.withColumn("_p", F.lit(0).cast("long"))
        t = targets.alias("t")
        r = rows.alias("r")
        joined = r.join(t, _key_match(r, t, keys) & (F.col("r._p") == F.col("t._prefix")), "inner")
        hist = joined.groupBy(*[F.col(f"t.{k}").alias(k) for k in keys],
                              F.col("t._t").alias("_t"), F.col("t._k").alias("_k"),
                              F.col("t._prefix").alias("_prefix"),
                              F.col("r._digit").alias("_digit")).agg(F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy(*keys, "_t").orderBy("_digit").rowsBetween(Window.unboundedPreceding, 0)
        ranked = hist.withColumn("_cum", F.sum("_c").over(w))
        targets = ranked.filter((F.col("_cum") - F.col("_c") <= F.col("_k")) & (F.col("_k") < F.col("_cum"))).select(
            *keys, "_t",
            (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"),
            (F.shiftleft("_prefix", _DIGIT_BITS) + F.col("_digit")).alias("_prefix"),
        )

    return targets.groupBy(*keys).agg(
        ((F.min("_prefix").cast("double") + F.max("_prefix").cast("double")) / 2).alias(out))
