"""Identify the language of texts with multinomial naive Bayes on character n-grams.

Runs of one to three characters are hashed into a fixed number of buckets. Their
counts per language come from all labelled texts. The logarithms of their
probabilities form one matrix, buckets by languages, which is sent to every task
and has the same size however much text there is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
CHUNK_CHARS = 200_000
UNDETERMINED = "und"
_STEP = np.uint32(0x9E3779B1)


@dataclass
class LanguageModel:
    """``log_probs`` has a row for each bucket and a column for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that begin at each character and at the text's end, and the first place of each text.

    Three spaces stand between texts and the last two are left out, so no n-gram reaches into the next text.
    """
    points = np.frombuffer("   ".join([*texts, "  "]).encode("utf-32-le", "replace"), np.uint32)
    h = (points + np.uint32(1)) * _STEP
    second = h[:-1] * np.uint32(31) + h[1:]
    third = second[:-1] * np.uint32(31) + h[2:]
    out = np.empty((len(third), 3), np.uint32)
    for column, x in enumerate((h[:len(third)], second[:len(third)], third)):
        x = (x ^ (x >> np.uint32(15))) * _STEP
        out[:, column] = x >> np.uint32(17)
    sizes = np.array([len(t) + 1 for t in texts])
    between = np.cumsum(sizes + 2)
    own = np.ones(len(out), bool)
    own[between - 1] = own[between - 2] = False
    return out[own], np.append(0, np.cumsum(sizes))


def _chunks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    first, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > CHUNK_CHARS:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(t) + 1
    if first < len(texts):
        yield first, texts[first:]


def _lowered(column) -> list[str]:
    return [(t or "").lower() for t in column.to_pylist()]


def train(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on all rows of ``text`` and ``lang``; nulls in either are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch["lang"].to_pylist(), _lowered(batch["text"])
            for lang in set(langs):
                own = [t for t, x in zip(texts, langs, strict=True) if x == lang]
                for _, some in _chunks(own):
                    grams, _ = _grams(some)
                    total = totals.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                    total[:BUCKETS] += np.bincount(grams.ravel(), minlength=BUCKETS)
                    total[BUCKETS] += len(some)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "bucket", "n"])

    counts = (labelled.where("text is not null and lang is not null").select("text", "lang")
              .mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = np.array(counts["lang"].to_pylist(), object)
    languages = sorted(set(names))
    table = np.zeros((BUCKETS + 1, len(languages)))
    for k, lang in enumerate(languages):
        own = names == lang
        table[counts["bucket"].to_numpy()[own], k] = counts["n"].to_numpy()[own]
    seen = table[:BUCKETS] + smoothing
    texts = table[BUCKETS] + 1
    return LanguageModel(languages, np.log(texts / texts.sum()), np.log(seen / seen.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``(doc_id, lang_pred, score)`` with the probability of the predicted
    language. A null text, one without a letter, and every text under a model
    without languages get ``und`` and the score 0. Ties go to the language that
    comes first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            texts = _lowered(batch["text"])
            langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for first, some in _chunks(texts) if m.languages else ():
                grams, begin = _grams(some)
                each = m.log_probs[grams[:, 0]]
                each += m.log_probs[grams[:, 1]]
                each += m.log_probs[grams[:, 2]]
                total = np.add.reduceat(each, begin[:-1], axis=0, dtype=np.float64) + m.log_priors
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                best = total.argmax(axis=1)
                for i, (k, text) in enumerate(zip(best, some, strict=True)):
                    if any(map(str.isalpha, text)):
                        langs[first + i] = m.languages[k]
                        scores[first + i] = odds[i, k] / odds[i].sum()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
