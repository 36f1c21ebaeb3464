"""Operators that look for equal or similar content, against brute force over small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from exposure_lake.llm import embedding_dedup, ngram_join, substring_dedup
from exposure_lake.llm.components import connected_components

DOCS = "doc_id long, text string, node string, size int, spans string"


def _docs(spark, rows):
    """Documents with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], DOCS)


def _components(ids, linked):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            if low[a] != m or low[b] != m:
                low[a] = low[b] = m
                changed = True
    return low


def _shingles(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = lowered.encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _edited(rng, words, n):
    out = list(words)
    for _ in range(n):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


def test_similar_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n ", "one", "ONE", "one two", "É a b c d e", "é a b c d e"]
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 120))]
        texts += [_edited(rng, base, rng.randrange(0, 5)) for _ in range(rng.randrange(1, 12))]
    crowd = [f"c{i}" for i in range(90)]
    texts += [_edited(rng, crowd, rng.randrange(0, 4)) for _ in range(120)]
    rng.shuffle(texts)
    sets = [_shingles(t) for t in texts]
    linked = [(i, k) for i in range(len(texts)) for k in range(i) if sets[i] and sets[k]
              and 100 * len(sets[i] & sets[k]) >= 75 * len(sets[i] | sets[k])]
    low = _components(range(len(texts)), linked)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_groups(_docs(spark, enumerate(texts))).collect()}
    assert got == {i: (len(sets[i]), low[i]) for i in range(len(texts))}


@pytest.mark.parametrize("crowd", [8, ngram_join.CROWD])
def test_near_copies_of_any_number_form_one_group(spark, crowd):
    rng = random.Random(11)
    rows, expected = [], {}
    for g, size in enumerate([10, 15, 20, 30, 45, 60, 90, 130, 200] * 4):
        base = [f"g{g}w{i}" for i in range(90)]
        for _ in range(size):
            expected[len(rows)] = len(rows) if not rows or rows[-1][2] != g else expected[len(rows) - 1]
            rows.append((len(rows), _edited(rng, base, 1), g))
    docs = _docs(spark, [r[:2] for r in rows]).coalesce(1)
    assert {r["doc_id"]: r["component_id"] for r in ngram_join.similar_groups(docs, crowd=crowd).collect()} == expected


def _kept(texts, window):
    """What stays of each text, by looking up every window in all earlier texts."""
    seen, out = {}, {}
    words = {i: (t or "").encode().split() for i, t in texts}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            seen.setdefault(tuple(words[i][k:k + window]), i)
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if seen[tuple(own[k:k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    return out


def test_comparisons_grow_with_the_number_of_copies(spark, monkeypatch):
    """Copies that are a little too different for the original are not compared with every other copy."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join(words)]
    for i in range(400):
        copy = list(words)
        for place in rng.sample(range(5, 145, 6), i % 6 + 1):
            copy[place] = f"v{rng.random()}"
        texts.append(" ".join(copy))
    compared, rule_out = [], ngram_join.rule_out

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return rule_out(pairs, *rest)

    monkeypatch.setattr(ngram_join, "rule_out", counted)
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.similar_groups(_docs(spark, enumerate(texts)), crowd=50).collect()}
    assert all(got[i] == 0 for i in range(len(texts)) if i == 0 or (i - 1) % 6 < 4)
    assert sum(compared) < 10 * len(texts)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(6)
    names = [f"n{i:03}" for i in rng.sample(range(1000), 300)]
    links = list(zip(names[:150], names[1:151], strict=True)) + [(names[200], n) for n in names[201:250]] + [(names[260], names[260])]
    low = _components({n for link in links[:-1] for n in link}, links[:-1])
    found = connected_components(spark.createDataFrame(links, "a string, b string").repartition(7)).collect()
    assert len(found) == len(low) and {r["node"]: r["component"] for r in found} == low


@pytest.mark.parametrize("window", [4, 50])
def test_repeated_spans_match_brute_force(spark, window):
    rng = random.Random(window)
    shared = [[f"p{rng.randrange(30)}" for _ in range(rng.randrange(window - 1, 3 * window))] for _ in range(8)]
    rows = [(1, None), (2, ""), (3, "a  b\tc d"), (4, "same " * 3 * window), (5, "same " * 4 * window)]
    for i in range(6, 60):
        words = []
        for _ in range(rng.randrange(1, 5)):
            words += [f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(0, window))] + rng.choice(shared)
        rows.append((i, " ".join(words)))
    found = substring_dedup.repeated_spans(_docs(spark, rows), window).collect()
    got = {r["doc_id"]: (r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), r["kept_text"]) for r in found}
    assert got == _kept(rows, window)


def test_near_duplicate_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    vectors = [centres[i % 12] + rng.normal(size=24) * rng.choice([0, 0.05, 0.12]) for i in range(200)]
    rows = [(i, v.tolist(), i % 2, "x") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] * 24, [None] + [1.0] * 23, []]
    rows += [(1000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(2000, rows[0][1], None, "x"), (2001, rows[0][1], None, "x")]
    unit = [v / np.linalg.norm(v) for v in vectors]
    linked = [(i, k) for i in range(200) for k in range(i) if i % 2 == k % 2 and unit[i] @ unit[k] >= 0.98]
    low = _components([r[0] for r in rows], linked)
    n = {r[0]: sum(r[0] in pair for pair in linked) for r in rows}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_dedup.near_duplicates(table).collect()}
    assert linked and got == {i: (n[i], low[i], low[i] == i) for i in low}


def test_empty_tables_give_empty_results(spark):
    none = _docs(spark, [(1, "a")]).where("doc_id = 0")
    assert ngram_join.similar_groups(none).count() == 0
    assert substring_dedup.repeated_spans(none).count() == 0
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
