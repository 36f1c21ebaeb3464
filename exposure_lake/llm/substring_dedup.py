"""Remove passages that an earlier document already holds.

Each document is parsed relative to all documents with a smaller id, in the
manner of relative Lempel-Ziv coding: from left to right it is cut into factors,
each as long as the indexed reference text allows. Factors of at least
``window`` words are duplicate spans.

The reference text is indexed in blocks whose ends depend on the words alone, so
equal passages are cut alike wherever they stand. A block is a stretch of
windows that have the same anchor, the smallest hash of half a window's words.
The index names the first document to hold each block. A block that is known as
a whole continues a factor at once. Where a factor begins or ends the blocks
differ but share their anchor, and there each window is looked up by itself, so
factors are exact to the word. Blocks whose anchor no other document has, which
is most of them, leave the job after one aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_lake.llm.words import chunks, hash_words, rolling, utf8
from exposure_lake.llm.workspace import stored


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    tiles = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(tiles, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1:width - 1 + n])


def blocks(texts: list[bytes], window: int) -> Iterator[tuple]:
    """For each text: anchors, hashes, first windows and window counts of its blocks, and its word hashes."""
    half = window // 2
    for _, some in chunks(texts):
        words, offsets = hash_words(some)
        if len(words) >= window:
            at = np.arange(len(words) - half + 1)
            lowest = _sliding_minimum(rolling(words, at, at + half), window - half + 1)
        for begin, end in zip(offsets[:-1], offsets[1:]):
            n = end - begin - window + 1
            if n <= 0:
                none = np.zeros(0, np.uint64)
                yield none, none, none.astype(np.int64), none.astype(np.int64), words[begin:end]
                continue
            anchor = lowest[begin:begin + n]
            first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
            count = np.diff(np.append(first, n))
            own = words[begin:end]
            yield anchor[first], rolling(own, first, first + count + window - 1), first, count, own


def _windows(own: np.ndarray, first: np.ndarray, count: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all windows of the given blocks."""
    starts = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    return starts, rolling(own, starts, starts + window)


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _sets(column) -> list[np.ndarray]:
    """The hashes listed for each row; null is an empty list."""
    return [np.array(x if x is not None else [], np.int64).view(np.uint64) for x in column.to_pylist()]


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut from each document the spans that a document with a smaller id also holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by ASCII white space. A word is removed if it lies in ``window``
    consecutive words that also stand in a document with a smaller ``doc_id``.
    Returns for every row ``doc_id``, ``n_words``, ``spans`` (removed words as
    ``start`` and ``end``, end excluded) and ``kept_text``, the words left over
    with one space between them. Null texts have no words. Rows with a null
    ``doc_id`` are neither reference nor cut, and rows that repeat a ``doc_id``
    do not cut each other.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(a, h) for a, h, *_ in blocks(utf8(batch["text"]), window)]
            if found:
                owner = np.repeat(np.arange(len(found)), [len(a) for a, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(owner)), _longs(np.concatenate([a for a, _ in found])),
                     _longs(np.concatenate([h for _, h in found]))], ["doc_id", "anchor", "block"])

    def cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, hashes = [], [np.zeros(0, np.uint64)]
            for i, ((_, h, first, count, own), wanted) in enumerate(zip(blocks(utf8(batch["text"]), window), _sets(batch["wanted"]), strict=True)):
                cut = np.isin(h, wanted)
                hashes.append(np.unique(_windows(own, first[cut], count[cut], window)[1]))
                owner += [i] * len(hashes[-1])
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(owner, pa.int64())), _longs(np.concatenate(hashes))], ["doc_id", "hash"])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch["text"])
            n_words, spans, kept = [], [], []
            for text, (_, h, first, count, own), whole, single in zip(
                    texts, blocks(texts, window), _sets(batch["whole"]), _sets(batch["single"]), strict=True):
                words = text.split()
                n_words.append(len(words))
                known = np.zeros(len(words) + 1, np.int64)
                if len(whole) or len(single):
                    full = np.isin(h, whole)
                    starts, hashes = _windows(own, first[~full], count[~full], window)
                    starts = np.concatenate([_windows(own, first[full], count[full], window)[0], starts[np.isin(hashes, single)]])
                    np.add.at(known, starts, 1)
                    np.add.at(known, starts + window, -1)
                inside = np.cumsum(known) > 0
                edge = np.flatnonzero(np.diff(inside, prepend=False))
                factors = list(zip(edge[0::2].tolist(), edge[1::2].tolist(), strict=True))
                spans.append([{"start": a, "end": b} for a, b in factors])
                if factors:
                    words = [w for w, cut in zip(words, inside, strict=False) if not cut]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()).cast("string")],
                ["doc_id", "n_words", "spans", "kept_text"])

    held = stored(docs.where("doc_id is not null").mapInArrow(index, f"doc_id {id_type}, anchor long, block long"), "blocks")
    shared = held.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("anchor")
    held = stored(held.join(shared, "anchor", "left_semi"), "shared-blocks")
    earliest = held.groupBy("anchor", "block").agg(F.min("doc_id").alias("first"))
    varied = held.groupBy("anchor").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high").select("anchor")
    known = stored(held.join(earliest, ["anchor", "block"]).where("first < doc_id").select("doc_id", "block"), "known-blocks")

    wanted = earliest.join(varied, "anchor", "left_semi").groupBy(F.col("first").alias("doc_id")).agg(F.collect_set("block").alias("wanted"))
    hashes = stored(docs.join(wanted, "doc_id").mapInArrow(cut_windows, f"doc_id {id_type}, hash long"), "windows")
    earliest = hashes.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    single = hashes.join(earliest, "hash").where("first < doc_id")

    whole = known.groupBy("doc_id").agg(F.collect_set("block").alias("whole"))
    single = single.groupBy("doc_id").agg(F.collect_set("hash").alias("single"))
    marks = whole.join(single, "doc_id", "full")
    return docs.join(marks, "doc_id", "left").mapInArrow(
        parse, f"doc_id {id_type}, n_words long, spans array<struct<start: long, end: long>>, kept_text string")
