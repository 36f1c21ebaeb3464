"""Helpers that all corpus operators share; all rows are made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline
from exposure_lake.llm import workspace
from exposure_lake.llm.workspace import without


@pytest.mark.parametrize("slots", [1 << 15, workspace.SLOTS])
def test_rows_of_dropped_keys_go_and_all_others_stay(spark, monkeypatch, slots):
    monkeypatch.setattr(workspace, "SLOTS", slots)  # with few of them the filters err more often
    rows = [(None if i % 10 == 0 else i // 2, f"text {i}") for i in range(8000)]
    dropped = [(i,) for i in range(0, 4000, 3)] + [(3,), (None,), (9000,)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for gone in (dropped, []):
        kept = without(docs, spark.createDataFrame(gone, "doc_id long"), "doc_id")
        keys = {k for k, in gone if k is not None}
        assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == sorted((t, k) for k, t in rows if k not in keys)


def test_stages_leave_texts_that_stay_where_they_are(spark, capsys):
    docs = spark.createDataFrame([(1, "the cat sat on the mat", "en"), (2, "12 34", "en")], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert [r["doc_id"] for r in kept.collect()] == [1]
    kept.explain(mode="extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].strip()
    assert plan.startswith("Union") and plan.count("Join LeftAnti") == 1  # only one of the two parts is joined
