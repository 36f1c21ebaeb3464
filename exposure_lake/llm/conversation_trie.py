"""A trie of conversations: what many of them share at their start, and what storing it once would save.

Conversations are sorted by the digests of their turns, so that those with the same start
stand together, and cut into shards. Each shard builds the trie of its own conversations,
as balanced parentheses: the end of a subtree delimits the members, leaves and savings
below a node, which are differences of running sums.

Only nodes on the path of a shard's first or last conversation, its spines, can go on in
another shard. Their parts are merged by node; what they add to the nodes above them is
summed along the spines again. All other nodes are final where they are built.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure_lake.llm.parentheses import BalancedParentheses
from exposure_lake.llm.workspace import stored

#: A shard ends after this many turns; a longer conversation stands in one shard all the same.
SHARD_TURNS = 400_000
#: Ids of conversations that end at one node, in one row.
IDS_IN_ROW = 50_000

_KEY = 16
_NODES = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "ends_sha256 string, n_words long, path long, ends string")
_NAMES = [c.split()[0] for c in _NODES.split(", ")]
_KINDS = [{"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[c.split()[1]] for c in _NODES.split(", ")]


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row ``(conv_id, turns)`` for each conversation from rows of ``(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, null first, and equal ones by role and text. A null role or text becomes empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """``(conv_id, path, words)``: the digests of a conversation's turns, one after the other, and their numbers of words."""
    def digest(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.md5(F.concat_ws(":", F.length(role), role, text))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    words = F.transform(turns, lambda t: F.coalesce(F.regexp_count(t["text"], F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)))
    return conversations.select("conv_id", F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"), words.alias("words"))


class _Shard:
    """The trie of some sorted conversations, from arrays over their turns."""

    def __init__(self, ids: np.ndarray, paths: list[bytes], words: np.ndarray):
        keys = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, _KEY // 8)
        depth = np.array([len(p) // _KEY for p in paths])
        begin = np.cumsum(depth) - depth
        both = np.minimum(depth, np.append(0, depth[:-1]))  # turns that could be those of the conversation before
        of, first = np.repeat(np.arange(len(ids)), both), np.cumsum(both) - both
        place = np.arange(both.sum()) - np.repeat(first, both)
        differs = np.append((keys[begin[of] + place] != keys[begin[of - 1] + place]).any(axis=1), True)
        next_difference = np.minimum.accumulate(np.where(differs, np.arange(len(differs)), len(differs))[::-1])[::-1]
        same = np.minimum(next_difference[np.minimum(first, len(differs) - 1)] - first, both)
        added = depth - same
        added[0] += 1  # the root
        closed = np.append(0, depth[:-1] - same[1:])
        runs = np.stack([closed, added], axis=1).ravel()
        self.tree = BalancedParentheses(np.append(np.repeat(np.tile([False, True], len(ids)), runs), np.zeros(depth[-1] + 1, bool)))
        self.ids, self.paths, self.length = ids, paths, depth
        self.maker = np.repeat(np.arange(len(ids)), added)  # the first member of each node
        self.depth = np.arange(added.sum()) - np.repeat(np.cumsum(added) - added, added) + np.repeat(depth - added + 1, added)
        self.words = np.append(0, words)[np.where(self.depth > 0, begin[self.maker] + self.depth, 0)]
        close = self.tree.find_close()
        opened = self.tree.opens
        settled = np.cumsum(runs)[1::2] - 1  # the last parenthesis written when a conversation ends
        self.until = np.searchsorted(settled, close)
        self.n_convs = self.until - self.maker
        self.last = self.tree.nodes_until(close)
        self.n_leaves = self.tree.leaves_until(close) - np.append(0, self.tree.leaves_until(opened[1:] - 1))
        self.parent = self.ancestor(np.arange(len(self.depth)), self.depth - 1)
        self.n_children = np.bincount(self.parent[1:], minlength=len(self.depth))
        self.end_node = self.ancestor(self.tree.nodes_until(settled), depth)

    def ancestor(self, before: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The last node of a depth that stands before a place in preorder."""
        n = len(self.depth) + 1
        order = np.argsort(self.depth, kind="stable")
        return order[np.maximum(np.searchsorted(self.depth[order] * n + order, depth * n + before) - 1, 0)]

    def below(self, values: np.ndarray) -> np.ndarray:
        """The sum of a value over each node's subtree."""
        total = np.append(0, np.cumsum(values))
        return total[self.last] - total[:-1]

    def lowest_ids(self) -> np.ndarray:
        """The smallest id of each node's members, from minima over runs of 1, 2, 4 ... conversations."""
        minima = [self.ids]
        while 2 ** len(minima) <= len(self.ids):
            half = 2 ** (len(minima) - 1)
            minima.append(np.append(np.minimum(minima[-1][:-half], minima[-1][half:]), minima[-1][-half:]))
        level = np.log2(self.n_convs).astype(int)
        table = np.stack(minima)
        return np.minimum(table[level, self.maker], table[level, self.until - (1 << level)])

    def spine(self, conversation: int) -> np.ndarray:
        """The nodes from the root to the end of a conversation."""
        return self.ancestor(np.full(self.length[conversation] + 1, self.end_node[conversation] + 1), np.arange(self.length[conversation] + 1))


def _digests(path: bytes) -> list[bytes]:
    """A digest for every start of a path, each from the one before."""
    out = [hashlib.md5(b"").digest()]
    for at in range(0, len(path), _KEY):
        out.append(hashlib.md5(out[-1] + path[at:at + _KEY]).digest())
    return out


def _shard_rows(shard: _Shard, number: int) -> Iterator[pa.RecordBatch]:
    """Final rows for nodes inside the shard; for its spines what the shard knows of each node, and the ids that end there."""
    lowest, saved = shard.lowest_ids(), (shard.n_convs - 1) * shard.words
    spines = [shard.spine(0), shard.spine(len(shard.ids) - 1)]
    digests = [_digests(shard.paths[0]), _digests(shard.paths[-1])]
    inner = np.ones(len(shard.depth), bool)
    inner[np.concatenate(spines)] = False
    leaf = shard.below(inner & (shard.n_children == 0))
    saved = shard.below(np.where(inner, saved, 0))
    n_children = np.bincount(shard.parent[1:][inner[1:]], minlength=len(inner))
    digest_of = {int(node): digest for nodes, some in zip(spines, digests) for node, digest in zip(nodes, some)}

    starts = np.flatnonzero(np.diff(shard.end_node, prepend=-1))
    ends = {int(shard.end_node[i]): (i, j) for i, j in zip(starts, [*starts[1:], len(shard.ids)])}
    text = shard.ids.astype("U").tolist()
    nothing = hashlib.sha256(b"").hexdigest()
    nodes = np.flatnonzero(inner)
    sha = [hashlib.sha256(",".join(text[slice(*ends[n])]).encode()).hexdigest() if n in ends else nothing for n in nodes.tolist()]
    above = shard.parent[nodes]
    columns = [None, [digest_of.get(n) for n in above.tolist()], lowest[nodes], shard.depth[nodes], np.ma.array(lowest[above], mask=~inner[above]),
               shard.n_convs[nodes], shard.n_children[nodes], leaf[nodes], saved[nodes], sha, None, None, None]
    yield _batch(columns, len(nodes))

    done = set()
    for side, (nodes, some) in enumerate(zip(spines, digests)):
        new = np.array([int(n) not in done for n in nodes])  # what both spines share is told once
        done.update(nodes.tolist())
        yield _batch([some, [None, *some[:-1]], lowest[nodes], shard.depth[nodes], None, *(np.where(new, x[nodes], 0) for x in (shard.n_convs, n_children, leaf, saved)),
                      None, shard.words[nodes], np.full(len(nodes), number * 2 + side), None], len(nodes))
        for node, digest in zip(nodes[new].tolist(), np.array(some, object)[new]):
            first, last = ends.get(node, (0, 0))
            for at in range(first, last, IDS_IN_ROW):
                yield _batch([[digest], None, [int(shard.ids[at])], *[None] * 9, [",".join(text[at:min(at + IDS_IN_ROW, last)])]], 1)


def _batch(columns: list, n: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.nulls(n, k) if c is None else pa.array(c, k) for c, k in zip(columns, _KINDS)], _NAMES)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the ids of each node, whose rows arrive in order, without holding them."""
    node = digest = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["node"] == node:
                digest.update(b"," + row["ends"].encode())
                continue
            if node is not None:
                out.append((node, digest.hexdigest()))
            node, digest = row["node"], hashlib.sha256(row["ends"].encode())
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.binary()), pa.array([r[1] for r in out], pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct start of a conversation, from the empty one on, as a node of a trie.

    ``conversations`` has an integer ``conv_id`` and ``turns``, an array of ``(role, text)``;
    ``gather_turns`` makes it from single turns. Returns for each node ``conv_id``, the
    smallest id of its members (the conversations that start with it), ``depth``, the
    parent's ``conv_id`` (null for the root), the numbers of members, of children and of childless
    nodes in its subtree, ``saved_tokens``, and ``ends_sha256``, the digest of the ascending ids
    of members that end there. What is saved is, for every node of the subtree, the words of
    its last turn times the members after the first.

    A conversation without turns is a member of the root; a repeated row is a member more.
    An empty table has no nodes. Other columns are ignored.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, turns = TaskContext.get().partitionId() << 24, [], 0

        def built() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            words = np.concatenate([c.flatten().to_numpy() for c in table["words"].chunks])
            return _shard_rows(_Shard(table["conv_id"].to_numpy(), table["path"].to_pylist(), words), number)
        for batch in batches:
            first = 0
            ends = turns + np.cumsum(pa.compute.list_value_length(batch["words"]).to_numpy(zero_copy_only=False))
            while first < batch.num_rows:
                n = int(np.searchsorted(ends[first:], shard_turns)) + 1
                held.append(batch.slice(first, n))
                if first + n > batch.num_rows:
                    turns = int(ends[-1])
                    break
                yield from built()
                ends, first, number, held, turns = ends - ends[first + n - 1], first + n, number + 1, [], 0
        if held:
            yield from built()

    paths = stored(_paths(conversations), "paths")
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    rows = stored(ordered.mapInArrow(shards, _NODES), "shards")

    parts = rows.where("path is not null")
    merged = parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.max("n_words").alias("n_words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.min("path").alias("owner"))
    merged = stored(merged, "spines")
    kids = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    merged = merged.join(kids, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own = merged.select("node", F.col("owner").alias("path"), (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved"))
    upwards = Window.partitionBy("path").orderBy(F.desc("depth"))
    above = (parts.select("node", "path", "depth").join(own, ["node", "path"], "left")
             .select("node", F.sum("leaf").over(upwards).alias("leaf"), F.sum("saved").over(upwards).alias("saved"))
             .groupBy("node").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")))
    ends = (rows.where("ends is not null").select("node", "conv_id", "ends").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_end_digests, "node binary, ends_sha256 string"))
    named = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("named"))
    spines = merged.join(above, "node").join(ends, "node", "left").join(named, "parent", "left").select(
        "conv_id", "depth", F.col("named").alias("parent_conv_id"), "n_convs", "n_children", (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
    inner = rows.where("node is null").join(named, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "named"))
    return inner.select(*spines.columns).union(spines)
