"""Link embeddings of the same label whose cosine similarity is very high.

Vectors are turned so that their first components carry most of the variance.
Two effects follow. Similar vectors lie close in the first component, so only
tiles that are neighbours there are compared. And a pair's product can be summed
from the leading dimensions on: the rest is at most the product of the two
remaining lengths, and a pair is given up as soon as it can't reach the
threshold any more. Pairs that stay are decided by the cosine of the given
vectors in double precision.

Equal vectors are compared once and counted as many. Tiles have a bounded number
of vectors, whatever label or place the vectors share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_lake.llm.components import connected_components
from exposure_lake.llm.workspace import stored

TILE_VECTORS = 1024
DIMENSION_STEP = 8


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct vectors of a label that have a direction: ``(label, vector, node, n)``."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where("label is not null and embedding is not null").where(finite & F.exists(v, lambda x: x != 0))
            .select("vec_id", "label", v.alias("vector")).groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("n")))


def _matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Axes of all ``vector`` rows of this length, the one with most variance first."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if batch.num_rows:
                x = np.hstack([_unit(_matrix(batch["vector"])), np.ones((batch.num_rows, 1))])
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])
    sums = vectors.select("vector").mapInArrow(moments, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((size + 1) ** 2)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    total = total.reshape(size + 1, size + 1) / max(1, total[-1])
    return np.linalg.eigh(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]))[1][:, ::-1]


def _similar(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of at least the threshold."""
    unit_a, unit_b = _unit(a), _unit(b)
    turned_a, turned_b = unit_a @ axes, unit_b @ axes
    left, right = np.arange(len(a)), np.arange(len(b))
    done, partial = 0, np.zeros((len(a), len(b)))
    while done < a.shape[1] and len(left) and len(right):
        step = slice(done, done + DIMENSION_STEP)
        partial += turned_a[left, step] @ turned_b[right, step].T
        done += DIMENSION_STEP
        rest = np.outer(np.linalg.norm(turned_a[left, done:], axis=1), np.linalg.norm(turned_b[right, done:], axis=1))
        alive = partial + rest >= threshold - 1e-9
        rows, columns = alive.any(axis=1), alive.any(axis=0)
        left, right, partial = left[rows], right[columns], partial[np.ix_(rows, columns)]
        alive = alive[np.ix_(rows, columns)]
    out = np.zeros((len(a), len(b)), bool)
    if len(left) and len(right):
        i, k = np.nonzero(alive)
        i, k = left[i], right[k]
        for part in range(0, len(i), 100_000):
            some = slice(part, part + 100_000)
            out[i[some], k[some]] = np.einsum("ij,ij->i", unit_a[i[some]], unit_b[k[some]]) >= threshold
    return out


def _spanning(links: np.ndarray) -> Iterator[tuple[int, int]]:
    """Few links that connect the same columns and rows as all of them; columns count on from the rows."""
    n = links.shape[0]
    new_rows, new_columns = links.any(axis=1), links.any(axis=0)
    while new_rows.any():
        root = int(np.argmax(new_rows))
        new_rows[root] = False
        rows = np.array([root])
        while len(rows):
            columns = np.flatnonzero(links[rows].any(axis=0) & new_columns)
            new_columns[columns] = False
            yield from ((root, n + int(c)) for c in columns)
            rows = np.flatnonzero(links[:, columns].any(axis=1) & new_rows) if len(columns) else columns
            new_rows[rows] = False
            yield from ((root, int(r)) for r in rows)


def near_duplicates(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``threshold``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Returns for every row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest ``vec_id`` reachable by links,
    itself included) and ``kept`` (whether that is the row's own). Null labels,
    null or zero vectors and those with null or non-finite components link with
    nothing, nor do vectors of different length.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    distinct = stored(_usable(vectors).withColumn("size", F.size("vector")), "vectors")
    width = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-9
    weights, links = None, None
    for size in sorted(r["size"] for r in distinct.select("size").distinct().collect()):
        same = distinct.where(F.col("size") == size)
        axes = spark.sparkContext.broadcast(principal_axes(same, size))

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    band = np.floor(_unit(_matrix(batch["vector"])) @ axes.value[:, 0] / width).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(band)], [*batch.schema.names, "band"])

        kind = same.schema["label"].dataType.simpleString()
        placed = stored(same.select("label", "vector", "node", "n").mapInArrow(
            place, f"label {kind}, vector array<double>, node {id_type}, n long, band long"), "placed")
        bands = placed.groupBy("label", "band").agg(F.ceil(F.count("*") / TILE_VECTORS).alias("tiles"))
        tiles = bands.select("label", "band", "tiles", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"))
        other = tiles.select("label", F.col("band").alias("band_b"), F.col("tile").alias("tile_b"))
        pairs = tiles.join(other, "label").where("band_b = band + 1 or (band_b = band and tile_b >= tile)")
        pairs = pairs.select("label", F.struct("label", "band", "tile", "band_b", "tile_b").alias("pair"))
        dealt = placed.join(bands, ["label", "band"]).withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
        sides = []
        for side, suffix in enumerate(("", "_b")):
            one = pairs.select("pair", F.col("pair.label").alias("label"), F.col(f"pair.band{suffix}").alias("band"), F.col(f"pair.tile{suffix}").alias("tile"))
            sides.append(dealt.join(one, ["label", "band", "tile"]).select("pair", F.lit(side).alias("side"), "node", "n", "vector"))

        def compare(table: pa.Table) -> pa.Table:
            table = table.combine_chunks()
            side, node, n, x = table["side"].to_numpy(), table["node"], table["n"].to_numpy(), _matrix(table["vector"])
            a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
            found = _similar(x[a], x[b], axes.value, threshold)
            pair = table["pair"][0].as_py()
            within = (pair["band"], pair["tile"]) == (pair["band_b"], pair["tile_b"])
            if within:
                order_a, order_b = (np.argsort(node.take(pa.array(s)).to_numpy()) for s in (a, b))
                found[order_a, order_b] = False
            both = np.append(a, b)
            tree = np.array(list(_spanning(found)), np.int64).reshape(-1, 2)
            count = np.append(found @ n[b], np.zeros(len(b), np.int64) if within else n[a] @ found)
            some = np.flatnonzero(count)
            first = np.append(both[some], both[tree[:, 0]])
            second = np.append(both[some], both[tree[:, 1]])
            return pa.table({"a": node.take(pa.array(first)), "b": node.take(pa.array(second)), "n": pa.array(np.append(count[some], np.zeros(len(tree), np.int64)))})

        out = stored(sides[0].union(sides[1]).groupBy("pair").applyInArrow(compare, f"a {id_type}, b {id_type}, n long"), "similar")
        counted, joined = out.where("a = b").select(F.col("a").alias("node"), F.col("n").alias("others")), out.where("a <> b").select("a", "b")
        weights = counted if weights is None else weights.union(counted)
        links = joined if links is None else links.union(joined)
    if links is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    nodes = (distinct.join(weights.groupBy("node").agg(F.sum("others").alias("others")), "node", "left").join(connected_components(links), "node", "left")
             .select("label", "vector", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    return (vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")).join(nodes, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
