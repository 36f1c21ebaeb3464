"""Group documents whose sets of word n-grams have a high Jaccard similarity.

The n-grams of all documents stand in one global order: rare ones first, by an
estimate of how many documents hold them, then by hash. That order serves twice.

* Two similar sets must share one of the first n-grams of each (their prefix),
  so only documents that meet there are compared.
* The order is cut into fragments. How many n-grams two documents have in each
  fragment bounds their overlap, which rules most pairs out. For the others the
  overlap is counted in each fragment on its own, from the two documents'
  n-grams of that fragment, and the counts are summed per pair.

Documents with equal sets are one node of the graph. Inside a group that meets
at an n-gram, each member is first compared with one pivot, then, if they are not yet
linked, with the first set of the whole group and the first of its largest linked part.
What is linked by then needs no further comparison; members still outside are compared
with all others of their group that they can link with. So a large group of near copies
costs a few comparisons per member, and no link between different groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_lake.llm.components import connected_components
from exposure_lake.llm.words import mix, shingle_sets, utf8
from exposure_lake.llm.workspace import key_filter, may_hold, slot, stored

#: Counters for n-grams, each shared by all n-grams with the same low bits; a task adds to its own copy of them.
COUNTERS = 1 << 22
#: Counters that travel together when those of all tasks are added up.
COUNTERS_TOGETHER = 1 << 16
#: Documents above the average of a counter from which the holders of an n-gram are dealt into parts.
CROWD = 2_000
#: Documents whose n-grams a task holds at a time.
FEW_ROWS = 1_000
#: Narrow fragments in which n-grams are only numbered, a byte for each.
NARROW = 256
#: Parts, from 1, into which the holders of an n-gram with a crowd are dealt; part 0 has all holders of any other.
SPREAD = 64


def _signature(grams: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal numbers."""
    total = mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))
    return int(mix(np.array([total]))[0] >> np.uint64(1))


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for steps that give out many rows for each."""
    for batch in batches:
        for first in range(0, batch.num_rows, FEW_ROWS):
            yield batch.slice(first, FEW_ROWS)


def set_summaries(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, node, lengths)`` for each document, and ``(block, counters)`` for each task.

    ``lengths`` holds the number of n-grams in each narrow fragment, 255 at most.
    Each row has one of the two; ``counters`` is a compressed block of the task's
    counters, in which equal sets count once.
    """
    names = ["doc_id", "n_shingles", "node", "lengths", "block", "counters"]
    id_type = docs.schema["doc_id"].dataType

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.arange(NARROW, dtype=np.uint64) << np.uint64(56)
        counters, seen, ids = np.zeros(COUNTERS, np.uint32), set(), None
        for batch in _few(batches):
            ids, sizes, nodes, lengths = batch["doc_id"], [], [], []
            for g in shingle_sets(utf8(batch["text"]), width):
                node = _signature(g) if len(g) else None
                sizes.append(len(g))
                nodes.append(node)
                lengths.append(np.minimum(np.diff(np.append(np.searchsorted(g, bounds), len(g))), 255).astype(np.uint8).tobytes())
                if node not in seen:
                    seen.add(node)
                    np.add.at(counters, _counter(g), np.uint32(1))
            none = pa.nulls(len(sizes), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(lengths, pa.binary()), none, pa.nulls(len(sizes), pa.binary())], names)
        if ids is not None:
            blocks = np.minimum(counters, 65535).astype(np.uint16).reshape(-1, COUNTERS_TOGETHER)
            none = pa.nulls(len(blocks), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(blocks), ids.type), none, none, pa.nulls(len(blocks), pa.binary()), pa.array(range(len(blocks)), pa.int32()),
                 pa.array([pa.compress(b.tobytes(), "zstd", asbytes=True) for b in blocks], pa.binary())], names)
    return docs.select("doc_id", "text").mapInArrow(
        summarise, f"doc_id {id_type.simpleString()}, n_shingles long, node long, lengths binary, block int, counters binary")


def _counter(grams: np.ndarray) -> np.ndarray:
    """The counter of each n-gram."""
    return (grams & np.uint64(COUNTERS - 1)).astype(np.int64)


def gram_frequencies(blocks: DataFrame, crowd: int) -> tuple[np.ndarray, int]:
    """How often the n-grams of each counter occur, in steps that fit 16 bits, and the step from which they have a crowd.

    The tasks' counters are added up by block on the executors; what reaches the
    driver has the same size for any corpus. Frequencies only decide the order in
    which n-grams are looked at and how work is dealt out, never the result.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch["block"].to_pylist(), batch["counters"], strict=True):
                some = np.frombuffer(pa.decompress(packed.as_buffer(), 2 * COUNTERS_TOGETHER, "zstd"), np.uint16)
                totals[block] = totals.get(block, 0) + some.astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(totals, pa.int32()), pa.array([np.minimum(t, 2**32 - 1).astype(np.uint32).tobytes() for t in totals.values()], pa.binary())], ["block", "counters"])

    total = np.zeros((COUNTERS // COUNTERS_TOGETHER, COUNTERS_TOGETHER), np.uint32)
    added = blocks.select("block", "counters").repartition("block").mapInArrow(add, "block int, counters binary").toArrow()
    for block, counters in zip(added["block"].to_pylist(), added["counters"], strict=True):
        total[block] = np.frombuffer(counters.as_buffer(), np.uint32)
    mean = total.mean()
    step = max(1, int(mean) // 256)
    total //= np.uint32(step)
    return np.minimum(total, 65535, out=total).astype(np.uint16).ravel(), int((mean + max(crowd, 6 * mean ** 0.5)) // step)


def prefix_rows(docs: DataFrame, width: int, percent: int, frequencies: Broadcast, crowded: int) -> DataFrame:
    """Each set's first n-grams in the global order: ``(gram, part, rank, size, node)``."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = frequencies.value
        for batch in _few(batches):
            seen, rows = set(), []
            for g in shingle_sets(utf8(batch["text"]), width):
                node = _signature(g) if len(g) else None
                if node is None or node in seen:
                    continue
                seen.add(node)
                n = often[_counter(g)]
                size = len(g)
                first = size - -(-percent * size // 100) + 1
                order = np.argsort(n, kind="stable")[:first]
                part = np.where(n[order] >= crowded, 1 + node % SPREAD, 0)
                rows.append((g[order].view(np.int64), part, np.arange(len(order)), np.full(len(order), size), np.full(len(order), node)))
            if rows:
                columns = [np.concatenate(x) for x in zip(*rows, strict=True)]
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(k.to_pandas_dtype())) for c, k in zip(columns, kinds, strict=True)],
                                                 ["gram", "part", "rank", "size", "node"])
    return docs.select("text").mapInArrow(prefixes, "gram long, part int, rank int, size int, node long")


def _with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted prefix rows keep n-grams that occur twice, and name the first holder of each.

    ``more`` is false where two sets meet alone, which comparing them settles. The
    last row of a batch waits for the next one, so a group may span batches.
    """
    names = ["gram", "part", "rank", "size", "node", "pivot", "pivot_size", "pivot_rank", "more"]
    kept = pivot = None  # the last row, and the pivot of its group if that has begun to be written
    for batch in batches:
        table = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
        gram, node = table["gram"].to_numpy(), table["node"].to_numpy()
        if not len(gram):
            continue
        again = np.append(False, (gram[1:] == gram[:-1]) & (node[1:] == node[:-1]))  # equal sets
        table = table.filter(pa.array(~again))
        cols = {c: table[c].to_numpy() for c in names[:5]}
        n = len(cols["gram"])
        new = np.ones(n, bool)
        new[1:] = (cols["gram"][1:] != cols["gram"][:-1]) | (cols["part"][1:] != cols["part"][:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        heads = {"pivot": cols["node"][first], "pivot_size": cols["size"][first], "pivot_rank": cols["rank"][first]}
        alone = new & np.append(new[1:], True)
        starts = np.flatnonzero(new)
        lengths = np.diff(np.append(starts, n))
        more = np.repeat((lengths != 2) | (starts + lengths == n) | (cols["part"][starts] > 0), lengths)
        if pivot is not None:
            for c in heads:
                heads[c] = np.where(first == 0, pivot[c], heads[c])
            alone[0] = False
            more |= first == 0
        write = ~alone | (cols["part"] > 0)
        write[-1] = False
        last = {c: heads[c][-1] for c in heads}
        pivot = last if first[-1] != n - 1 or (first[-1] == 0 and pivot is not None) else None
        kept = table.slice(n - 1)
        yield pa.RecordBatch.from_arrays([pa.array(x[write]) for x in (*cols.values(), *heads.values(), more)], names)
    if kept is not None and kept.num_rows and (pivot is not None or kept["part"][0].as_py() > 0):
        own = {c: kept[c].to_numpy() for c in names[:5]}
        pivot = pivot or {"pivot": own["node"][0], "pivot_size": own["size"][0], "pivot_rank": own["rank"][0]}
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in own.values()] + [pa.array([pivot[c]], kind) for c, kind in zip(names[5:8], (pa.int64(), pa.int32(), pa.int32()), strict=True)] + [pa.array([True])], names)


def _can_link(percent: int, size_a: str, rank_a: str, size_b: str, rank_b: str) -> str:
    """Whether sets of these sizes, which first meet at these places, can be similar enough."""
    need = f"(({percent} * ({size_a} + {size_b}) + {99 + percent}) div {100 + percent})"
    return f"{size_a} - {rank_a} >= {need} and {size_b} - {rank_b} >= {need}"


def rule_out(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose n-grams are spread over the narrow fragments too differently to be similar."""
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, NARROW).astype(np.int16) for c in ("lengths_a", "lengths_b"))
            apart = np.abs(one - two).sum(axis=1, dtype=np.int64)
            yield batch.filter(pa.array((100 + percent) * apart <= (100 - percent) * batch["sizes"].to_numpy())).select(["a", "b"])

    of_a = sets.select(F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("lengths").alias("lengths_a"))
    of_b = sets.select(F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("lengths").alias("lengths_b"))
    return (pairs.join(of_a, "a").join(of_b, "b").select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "lengths_a", "lengths_b")
            .mapInArrow(close, "a long, b long"))


def count_overlaps(docs: DataFrame, sets: DataFrame, pairs: DataFrame, width: int, percent: int, fragments: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes that are similar enough, by partial overlaps summed per pair."""
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.uint64(64 - fragments.bit_length() + 1)
        for batch in _few(batches):
            rows = []
            batch = batch.filter(pa.array(may_hold(wanted.value, batch["slot"].to_numpy())))
            for g in shingle_sets(utf8(batch["text"]), width):
                cuts = np.searchsorted(g >> shift, np.arange(fragments + 1, dtype=np.uint64))
                rows += [(_signature(g), f, len(g), g[cuts[f]:cuts[f + 1]].view(np.int64)) for f in range(fragments) if cuts[f + 1] > cuts[f]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64())))],
                ["node", "fragment", "size", "grams"])

    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    one_each = sets.join(nodes, "node", "left_semi")
    wanted = key_filter(one_each, "doc_id")
    parts = docs.select(slot("doc_id"), "text").mapInArrow(segments, "node long, fragment int, size int, grams array<long>")
    parts = stored(parts, "segments").dropDuplicates(["node", "fragment"])
    of_a = parts.select(F.col("node").alias("a"), "fragment", F.col("size").alias("size_a"), F.col("grams").alias("grams_a"))
    of_b = parts.select(F.col("node").alias("b"), "fragment", F.col("size").alias("size_b"), F.col("grams").alias("grams_b"))
    partial = pairs.join(of_a, "a").join(of_b, ["b", "fragment"]).select(
        "a", "b", "size_a", "size_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("n"))
    return (partial.groupBy("a", "b", "size_a", "size_b").agg(F.sum("n").alias("n"))
            .where(f"{100 + percent} * n >= {percent} * (size_a + size_b)").select("a", "b"))


def open_groups(meetings: DataFrame, found: DataFrame) -> DataFrame:
    """The sets that meet at an n-gram without all being linked yet.

    ``main`` is the first set, in the order of ranks, of the component that most of
    them belong to, and ``lead`` the first set of all. Sets that come first have the
    fewest rare n-grams of their own, so most near copies link with them. A passage that
    several sets share gives many n-grams at which the same sets meet; only the first of
    these in the global order is kept. Every rank is smallest there, so a pair that can
    link anywhere in the passage can link there.
    """
    member = stored(meetings.where("more").select("gram", "rank", "size", "node").join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node")), "members")
    parts = member.groupBy("gram", "component").agg(
        F.count("*").alias("n"), F.min(F.struct("rank", "size", "node", "component")).alias("head"),
        F.sum("rank").alias("ranks"), F.bit_xor(F.xxhash64("node")).alias("same"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("same_too"))
    largest = parts.groupBy("gram").agg(
        F.count("*").alias("parts"), F.struct(F.max_by("head", "n").alias("main"), F.min("head").alias("lead")).alias("heads"),
        F.sum("n").alias("members"), F.sum("ranks").alias("ranks"), F.bit_xor("same").alias("same"), F.bit_xor("same_too").alias("same_too")).where("parts > 1")
    largest = (largest.groupBy("members", "same", "same_too").agg(F.min_by(F.struct("gram", "heads"), F.struct("ranks", "gram")).alias("first"))
               .select("first.gram", "first.heads.*"))
    return stored(member.join(largest, "gram"), "open")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 75, fragments: int = 8, crowd: int = CROWD) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` in a hundred.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    for every row ``doc_id``, ``n_shingles`` (the size of its set) and
    ``component_id``, the smallest ``doc_id`` reachable by links. A null or blank
    text has an empty set and stands alone. Equal sets always link; rows that
    repeat a ``doc_id`` each return a row. ``fragments`` is a power of two. The
    documents of an n-gram that about ``crowd`` or more hold are dealt to several tasks.
    """
    spark = docs.sparkSession
    both = stored(set_summaries(docs, width), "sets")
    summaries = both.where("block is null").select("doc_id", "n_shingles", "node")
    sets = stored(both.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size"), F.min("lengths").alias("lengths")), "distinct-sets")
    frequencies, crowded = gram_frequencies(both.where("block is not null"), crowd)
    prefixes = prefix_rows(docs, width, percent, spark.sparkContext.broadcast(frequencies), crowded)
    meetings = stored(prefixes.repartition("gram", "part").sortWithinPartitions("gram", "part", "rank", "size", "node").mapInArrow(
        _with_pivots, "gram long, part int, rank int, size int, node long, pivot long, pivot_size int, pivot_rank int, more boolean"), "meetings")

    pairs = (meetings.where("node <> pivot").where(_can_link(percent, "size", "rank", "pivot_size", "pivot_rank"))
             .select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b")).distinct())
    pairs = stored(pairs, "pairs")
    links = count_overlaps(docs, sets, stored(rule_out(pairs, sets, percent), "close-pairs"), width, percent, fragments)
    found = stored(connected_components(links), "components")

    groups = open_groups(meetings, found)
    near = (groups.select("rank", "size", "node", "component", F.explode(F.array("main", "lead")).alias("head"))
            .where("component <> head.component").where(_can_link(percent, "size", "rank", "head.size", "head.rank"))
            .select(F.greatest("node", "head.node").alias("a"), F.least("node", "head.node").alias("b")).distinct())
    near = stored(near.join(pairs, ["a", "b"], "left_anti"), "pairs")
    if not near.isEmpty():
        more = count_overlaps(docs, sets, stored(rule_out(near, sets, percent), "close-pairs"), width, percent, fragments)
        found = stored(connected_components(more.union(found)), "components")
        groups = open_groups(meetings, found)

    outside = groups.where("component <> main.component").select("gram", *[F.col(c).alias(f"{c}_o") for c in ("rank", "size", "node", "component")])
    rest = (outside.join(groups, "gram").where("component <> component_o").where(_can_link(percent, "size", "rank", "size_o", "rank_o"))
            .select(F.greatest("node", "node_o").alias("a"), F.least("node", "node_o").alias("b")).distinct())
    rest = stored(rule_out(rest.join(pairs.union(near), ["a", "b"], "left_anti"), sets, percent), "close-pairs")
    if not rest.isEmpty():
        found = stored(connected_components(count_overlaps(docs, sets, rest, width, percent, fragments).union(found)), "components")

    of_set = sets.select("node", F.col("doc_id").alias("low")).join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = of_set.groupBy("component").agg(F.min("low").alias("component_id"))
    ids = of_set.join(lowest, "component").select("node", "component_id")
    return summaries.join(ids, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
