"""Find training documents that hold items of a benchmark.

The benchmark is the indexed side: an inverted index from words to items with
BM25 weights, divided by the score that the item's own text would get, so that
one threshold suits short and long items. Every passage of every document is a
query, and all items above the threshold are retrieved. As in block-max WAND,
items stand in blocks, the index keeps each word's largest weight per block, and
a passage is scored against the items of a block only if those weights could add
up to the threshold. What is retrieved counts only if the passage also has the
word sequences of the item's question and of its answer.

A word is a run of letters, their marks and digits, compared without case in every
script, so punctuation and whatever else touches an item don't hide it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_lake.llm.words import chunks, rolling, utf8

#: Items in a block share their upper bounds.
BLOCK_ITEMS = 16
#: UTF-8 bytes of benchmark text indexed at a time; a larger benchmark takes several passes.
INDEX_BYTES = 200_000
GRAM = 5


@dataclass
class ItemIndex:
    """BM25 weights of words in items, their maxima per block, and the items' word sequences."""

    ids: pa.Array
    words: np.ndarray
    weights: np.ndarray
    block_weights: np.ndarray
    questions: list[tuple[int, np.ndarray]]
    answers: list[tuple[int, np.ndarray]]
    longest: int


@cache
def _letter_codes() -> np.ndarray:
    """A random number for each letter, mark and digit of Unicode, and 0 for all other characters."""
    codes = np.random.default_rng(7).integers(1, 2**63, 0x110000, dtype=np.uint64)
    codes[[category(chr(i))[0] not in "LMN" for i in range(len(codes))]] = 0
    return codes


def _folded(column) -> list[str]:
    """The texts of an Arrow string column without case; null becomes empty."""
    return [t.decode("utf-8", "replace").casefold() for t in utf8(column)]


def _hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts, and the offsets at which each text's words begin."""
    codes = _letter_codes()[np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)]
    edge = np.flatnonzero(np.diff(codes != 0, prepend=False))
    starts, ends = edge[0::2], edge[1::2]
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    return rolling(codes, starts, ends), np.searchsorted(starts, bounds)


def _grams(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    starts = np.arange(max(0, len(words) - width + 1))
    return rolling(words, starts, starts + width)


def _part(words: np.ndarray) -> tuple[int, np.ndarray]:
    """The word sequences of a question or an answer and their width: five words, or all of a shorter part."""
    width = min(GRAM, len(words))
    return width, _grams(words, width)


def build_index(items: pa.Table, k1: float = 1.2, b: float = 0.75) -> ItemIndex | None:
    """Index items with ``item_id`` and ``text``, or ``question`` and ``answer`` instead of ``text``.

    Of a plain text, the last quarter, but at least five words, counts as the answer.
    """
    split = {"question", "answer"} <= set(items.column_names)
    parts = [_folded(items[c].combine_chunks()) for c in (("question", "answer") if split else ("text",))]
    hashed = []
    for columns in zip(*parts, strict=True):
        words, offsets = _hash_words(list(columns))
        cut = offsets[1] if split else max(len(words) - max(GRAM, len(words) // 4), 0)
        hashed.append((words, int(cut)))
    kept = [i for i, (w, _) in enumerate(hashed) if len(w)]
    if not kept:
        return None
    kept.sort(key=lambda i: hashed[i][0].min())
    texts = [hashed[i] for i in kept]
    words = np.unique(np.concatenate([w for w, _ in texts]))
    tf = np.zeros((len(words), len(texts)), np.float32)
    for k, (w, _) in enumerate(texts):
        np.add.at(tf[:, k], np.searchsorted(words, w), 1)
    df = (tf > 0).sum(axis=1)
    length = tf.sum(axis=0)
    idf = np.log(1 + (len(texts) - df + 0.5) / (df + 0.5))
    weights = idf[:, None] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / length.mean()))
    weights = (weights / weights.sum(axis=0)).astype(np.float32)
    blocks = np.maximum.reduceat(weights, np.arange(0, len(texts), BLOCK_ITEMS), axis=1)
    return ItemIndex(items["item_id"].combine_chunks().take(pa.array(kept)), words, weights, blocks,
                     [_part(w[:c] if c else w) for w, c in texts], [_part(w[c:] if len(w) > c else w) for w, c in texts],
                     max(len(w) for w, _ in texts))


def _retrieve(index: ItemIndex, words: np.ndarray, begin: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int, int, float]]:
    """Text, passage bounds, item and score of everything above the threshold.

    A passage is two neighbouring stretches, each as long as the longest item, so
    every item that a text holds lies whole in one of its passages.
    """
    step = max(index.longest, 32)
    counts = np.diff(begin)
    n_steps = -(-counts // step)
    first = np.cumsum(n_steps) - n_steps
    text_of_step = np.repeat(np.arange(len(counts)), n_steps)
    start_of_step = begin[text_of_step] + (np.arange(n_steps.sum()) - first[text_of_step]) * step
    if not len(start_of_step):
        return
    at = np.minimum(np.searchsorted(index.words, words), len(index.words) - 1)
    known = np.flatnonzero(index.words[at] == words)
    step_of = np.searchsorted(start_of_step, known, side="right") - 1
    keys = np.unique(step_of * len(index.words) + at[known])
    step_of, terms = keys // len(index.words), keys % len(index.words)
    cuts = np.searchsorted(step_of, np.arange(len(start_of_step) + 1))
    bounds = np.zeros((len(start_of_step) + 1, index.block_weights.shape[1]), np.float32)
    filled = np.flatnonzero(cuts[1:] > cuts[:-1])
    if len(filled):
        bounds[filled] = np.add.reduceat(index.block_weights[terms], cuts[filled], axis=0)
    follows = np.append(text_of_step[1:] == text_of_step[:-1], False)
    bounds = bounds[:-1] + bounds[1:] * follows[:, None]
    for s in np.flatnonzero((bounds >= threshold).any(axis=1)):
        own = np.unique(terms[cuts[s]:cuts[s + 1 + follows[s]]])
        for block in np.flatnonzero(bounds[s] >= threshold):
            if index.block_weights[own, block].sum() < threshold:
                continue
            scores = index.weights[own, block * BLOCK_ITEMS:(block + 1) * BLOCK_ITEMS].sum(axis=0)
            text = text_of_step[s]
            end = min(start_of_step[s] + 2 * step, begin[text + 1])
            for k in np.flatnonzero(scores >= threshold):
                yield text, start_of_step[s], end, block * BLOCK_ITEMS + k, float(scores[k])


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.5, min_overlap: float = 0.5) -> DataFrame:
    """Pairs of documents and benchmark items that they hold.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text`` (or ``question`` and ``answer``); other columns are ignored. Returns
    one row for each pair: ``doc_id``, ``item_id``, the best ``score`` (1: all the
    item's words), and ``question_overlap`` and ``answer_overlap``, the shares of
    the five-word sequences found, both at least ``min_overlap``; a question or
    answer of fewer words is one sequence. Null and blank texts on either side
    match nothing.
    """
    doc_type, item_type = (d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (items, "item_id")))
    schema = f"doc_id {doc_type}, item_id {item_type}, score double, question_overlap double, answer_overlap double"
    texts = [c for c in ("question", "answer") if c in items.columns]
    texts = texts if len(texts) == 2 else ["text"]
    size = items.agg(F.sum(sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in texts), F.lit(0)))).first()[0] or 0
    passes = 1 + size // INDEX_BYTES
    out = None
    for k in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).select("item_id", *texts).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(build_index(some))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches if index else ():
                found: dict[tuple[int, int], tuple[float, float, float]] = {}
                for first, group in chunks(_folded(batch["text"])):
                    words, begin = _hash_words(group)
                    for text, start, end, item, score in _retrieve(index, words, begin, threshold):
                        overlaps = [float(np.isin(grams, _grams(words[start:end], width)).mean()) for width, grams in (index.questions[item], index.answers[item])]
                        if min(overlaps) >= min_overlap:
                            key = first + int(text), int(item)
                            found[key] = max(found.get(key, (0.0, 0.0, 0.0)), (score, *overlaps))
                places = [pa.array([k[i] for k in found], pa.int64()) for i in (0, 1)]
                values = [pa.array([v[i] for v in found.values()], pa.float64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(places[0]), index.ids.take(places[1]), *values],
                                                 ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
        hits = docs.select("doc_id", "text").mapInArrow(search, schema)
        out = hits if out is None else out.union(hits)
    return out
