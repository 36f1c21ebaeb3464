"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_lake.session import new_run_dir


def _written(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back, so that the next pass starts from files."""
    path = new_run_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of the links ``(a, b)`` the smallest node it can reach.

    Nodes may be of any type that has an order, structs included. Returns ``(node,
    component)`` for nodes that have a link to another node. Each pass hooks
    larger neighbours, then smaller ones, to the smallest node around, so the
    number of passes grows with the logarithm of the longest chain. Links only
    meet in joins and minima; a node with very many of them is never gathered.
    """
    links = _written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _fingerprint(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        others = links.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = _written(others.union(least).distinct())
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
