"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_lake.llm.workspace import stored

#: Links that a task shortens together.
LINKS_TOGETHER = 1 << 18


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _to_smallest(links: pa.Table) -> pa.RecordBatch:
    """Links from each node to the smallest one that it reaches by these links alone."""
    both = pa.concat_arrays([c for name in ("a", "b") for c in links[name].chunks])
    names = both.unique()
    names = names.take(pc.array_sort_indices(names))
    one, two = pc.index_in(both, names).to_numpy().astype(np.int64).reshape(2, -1)
    root = np.arange(len(names))
    while True:
        of_one, of_two = root[one], root[two]
        apart = of_one != of_two
        if not apart.any():
            break
        np.minimum.at(root, np.maximum(of_one, of_two)[apart], np.minimum(of_one, of_two)[apart])
        while (root[root] != root).any():
            root = root[root]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([names.take(pa.array(linked)), names.take(pa.array(root[linked]))], ["a", "b"])


def _shortened(links: DataFrame) -> DataFrame:
    """Fewer and shorter links between the same components, from a bounded number of links at a time."""
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, n = [], 0
        for batch in batches:
            some.append(batch)
            n += batch.num_rows
            if n >= LINKS_TOGETHER:
                yield _to_smallest(pa.Table.from_batches(some))
                some, n = [], 0
        if n:
            yield _to_smallest(pa.Table.from_batches(some))
    return links.mapInArrow(shorten, links.schema)


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of the links ``(a, b)`` the smallest node it can reach.

    Returns ``(node, component)`` for nodes that have a link to another node.
    Tasks first shorten the chains among the links they hold. Then each pass hooks
    larger neighbours, then smaller ones, to the smallest node around; the number
    of passes grows with the logarithm of the longest path that is left.
    A node with very many links only meets them in joins and minima, which
    Spark can split, and the links are never gathered in one place.
    """
    links = stored(_shortened(links.where("a <> b").select("a", "b").distinct()), "links")
    before = _fingerprint(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        others = links.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(others.union(least).distinct(), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
