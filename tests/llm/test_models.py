"""The trained classifiers, on made-up sentences that they have not seen."""

from __future__ import annotations

import random

from exposure_lake.llm import language_id, toxicity

ENGLISH = "the weather is nice and we went with them to see what they had there this morning".split()
GERMAN = "das wetter ist schön und wir gingen mit ihnen um zu sehen was sie dort heute morgen hatten".split()
CLEAN = "garden river bread window market letter summer music winter travel".split()
RUDE = ["worthless idiot", "stupid moron", "shut up loser"]  # made-up insults for the test


def _sentences(words, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=12)) for _ in range(n)]


def test_language_of_unseen_texts(spark):
    rows = [(t, "en") for t in _sentences(ENGLISH, 40, 1)] + [(t, "de") for t in _sentences(GERMAN, 40, 2)] + [(None, "en"), ("x", None)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    texts = _sentences(ENGLISH, 10, 3) + _sentences(GERMAN, 10, 4) + [None, "", "123 !?", ENGLISH[0] * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert [got[i]["lang_pred"] for i in range(23)] == ["en"] * 10 + ["de"] * 10 + ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language_id.identify(docs.where("doc_id < 0"), model).count() == 0


def test_language_does_not_depend_on_other_rows(spark):
    rows = [(t, "en") for t in _sentences(ENGLISH, 40, 1)] + [(t, "de") for t in _sentences(GERMAN, 40, 2)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    texts = [t[i % 7:i % 7 + 1 + i % 5] for i, t in enumerate(_sentences(ENGLISH, 100, 8) + _sentences(GERMAN, 100, 9))] + ["½ ②", "", "a"]

    def found(order):
        docs = spark.createDataFrame([(i, texts[i]) for i in order], "doc_id long, text string").coalesce(1)
        return {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify(docs, model).collect()}
    forwards = found(range(len(texts)))
    assert forwards == found(range(len(texts) - 1, -1, -1)) and forwards[200] == ("und", 0.0)
    assert found([3]) == {3: forwards[3]}


def test_language_without_examples_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert language_id.identify(docs, model).first()["lang_pred"] == "und"


def test_toxicity_of_unseen_texts(spark):
    clean, rude = _sentences(CLEAN, 80, 5), [f"{a} {RUDE[i % 3]} {b}" for i, (a, b) in enumerate(zip(_sentences(CLEAN, 80, 6), _sentences(CLEAN, 80, 7)))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*clean, *rude, None, ""])], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i >= 80)) for i in range(160) if i % 4] + [(1, None), (None, 1)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all((scores[i] >= 0.3) == (i >= 80) for i in range(0, 160, 4))
    assert scores[160] == scores[161] and 0 <= scores[160] < 0.3


def test_toxicity_without_labels_scores_every_text(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= r["score"] <= 1 for r in toxicity.score(docs, model).collect())
