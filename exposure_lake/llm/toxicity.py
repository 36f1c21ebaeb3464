"""Score texts for toxicity with a linear classifier on character n-grams.

A feature says whether an n-gram occurs in a text. It is scaled by its naive
Bayes log-count ratio, how much likelier it is in toxic than in other labelled
texts, and a logistic regression weighs the scaled features. N-grams that the
labelled texts hardly tell apart are left out, so a long clean text doesn't
gather a score from many slight hints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
CHUNK_CHARS = 200_000
WIDTHS = (4, 5, 6)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class ToxicityModel:
    """A weight for each bucket of n-grams, zero for those left out."""

    weights: np.ndarray
    intercept: float


def _features(texts: list[str | None], wanted: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The distinct buckets of each text's n-grams, only ``wanted`` ones if given."""
    texts = [" " + " ".join((t or "").lower().split()) + " " for t in texts]
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= CHUNK_CHARS):
            size += len(texts[last])
            last += 1
        points = np.frombuffer("".join(texts[first:last]).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + np.uint64(1)
        ends = np.cumsum([len(t) for t in texts[first:last]])
        places, found = [], []
        h = np.zeros(len(points), np.uint64)
        for k in range(max(WIDTHS)):
            n = max(0, len(points) - k)
            h = h[:n] * np.uint64(1_000_003) + points[k:]
            if k + 1 in WIDTHS:
                bucket = ((h ^ (h >> np.uint64(29))) * _STEP >> np.uint64(44)).astype(np.int64)
                at = np.arange(n) if wanted is None else np.flatnonzero(wanted[bucket])
                owner = np.searchsorted(ends, at, side="right")
                inside = at + k < ends[owner]
                places.append(owner[inside])
                found.append(bucket[at[inside]])
        pairs = np.unique(np.concatenate(places) * BUCKETS + np.concatenate(found))
        cuts = np.searchsorted(pairs, np.arange(last - first + 1) * BUCKETS)
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield pairs[a:b] % BUCKETS
        first = last


def _fit(rows: np.ndarray, columns: np.ndarray, scale: np.ndarray, toxic: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient descent; ``scale`` has the value of each column.

    Each column moves at the largest rate that is safe for it, so n-grams of few
    texts are learnt as soon as those of many.
    """
    n, k = len(toxic), len(scale)
    values = np.append(scale[columns], np.ones(n))
    rows, columns = np.append(rows, np.arange(n)), np.append(columns, np.full(n, k))
    reach = np.bincount(rows, np.abs(values), minlength=n)
    shrink = np.append(np.full(k, penalty), 0.0)
    rate = 1 / (np.bincount(columns, np.abs(values) * reach[rows], minlength=k + 1) / 4 + shrink)
    w = ahead = np.zeros(k + 1)
    for step in range(steps):
        z = np.bincount(rows, values * ahead[columns], minlength=n)
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic
        new = ahead - rate * (np.bincount(columns, values * error[rows], minlength=k + 1) + shrink * ahead)
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w[:k], w[k]


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, min_texts: int = 5, min_ratio: float = 1.5,
          max_features: int = 100_000, penalty: float = 0.1, steps: int = 300) -> ToxicityModel:
    """Fit the classifier on at most ``max_rows`` labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); nulls are left out. The
    sample is drawn by a hash of ``doc_id`` and bounds what the last step gathers.
    N-grams count if at least ``min_texts`` texts of the sample have them and
    their ratio is beyond ``min_ratio`` either way.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS + 1), np.int32)
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for k in (0, 1):
                own = batch["text"].filter(pa.array(toxic == k)).to_pylist()
                for found in _features(own):
                    total[k, found] += 1
                total[k, BUCKETS] += len(own)
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, total[0, used], total[1, used])], ["bucket", "clean", "toxic"])

    counts = (texts.mapInArrow(count, "bucket long, clean int, toxic int").groupBy("bucket")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(f"clean + toxic >= {min_texts}"))
    size = counts.where(f"bucket = {BUCKETS}").first()
    if size is None or not size["clean"] or not size["toxic"]:
        share = 0.0 if size is None or not size["toxic"] else 1.0
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 30.0 * (2 * share - 1))
    ratio = F.log((F.col("toxic") + 1) / (size["toxic"] + 2)) - F.log((F.col("clean") + 1) / (size["clean"] + 2))
    table = (counts.where(f"bucket < {BUCKETS}").select("bucket", ratio.alias("ratio"), (F.col("clean") + F.col("toxic")).alias("n"))
             .where(F.abs("ratio") >= min_ratio).orderBy(F.desc(F.abs("ratio") * F.sqrt("n")), "bucket").limit(max_features).toArrow())
    ratios = np.zeros(BUCKETS)
    ratios[table["bucket"].to_numpy()] = table["ratio"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(ratios != 0)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.astype(np.int32) for x in _features(batch["text"].to_pylist(), shared.value)]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.int32()))], ["toxic", "found"])

    sample = texts.mapInArrow(keep, "toxic int, found array<int>").toArrow().combine_chunks()
    found = sample["found"].combine_chunks()
    columns = found.flatten().to_numpy()
    rows = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
    used, columns = np.unique(columns, return_inverse=True)
    w, b = _fit(rows, columns, ratios[used], sample["toxic"].to_numpy(), penalty, steps)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = w * ratios[used]
    return ToxicityModel(weights, float(b))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each whole text; returns ``(doc_id, score)`` with scores from 0 to 1.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts have no n-grams and get the model's score for such a text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        wanted = m.weights != 0
        for batch in batches:
            z = np.array([m.weights[x].sum(dtype=np.float64) for x in _features(batch["text"].to_pylist(), wanted)]) + m.intercept
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(z, -500, 500))))], ["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
