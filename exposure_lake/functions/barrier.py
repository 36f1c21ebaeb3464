"""Evaluate expensive expressions once per row.

Catalyst merges adjacent projections, so a column computed by an expensive
expression (parsing a JSON payload, extracting a nested struct) and then read
through many field references can be re-derived once per reference. Routing
the values through a one-element ``inline`` makes them generator outputs: later
projections read the computed values and cannot fold the expression back in.
It adds no shuffle and no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, keep: list[str], exprs: list[Column]) -> DataFrame:
    """``df.select(*keep, *exprs)`` with ``exprs`` evaluated a single time per row.

    Every expression must carry an alias, which becomes its column name.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))
