"""Jobs over a folder of corpus tables; each is ``job(spark, tables_dir) -> DataFrame``.

The folder holds ``documents.parquet`` (doc_id, text, lang), ``labels.parquet``
(doc_id, toxic), ``pages.parquet`` (page_id, url, html), ``benchmark.parquet``
(item_id, text) and ``embeddings.parquet`` (vec_id, embedding, label). Models
learn from three quarters of the documents; ``held_out`` marks the others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_lake.llm import (byte_bpe, decontamination, embedding_dedup, html_extract, language_id, license_scan, ngram_join, substring_dedup,
                               surrogates, token_alignment, toxicity, word_bpe)
from exposure_lake.llm.workspace import held_out

#: The share of toxic texts below which a score is more likely a false alarm.
TOXIC_FROM = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def surrogate_key() -> str:
    """The key of surrogates, from the environment variable SURROGATE_KEY."""
    return os.environ.get("SURROGATE_KEY", "no secret key is set")


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def rank_file() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known licence text or notice in the documents."""
    return license_scan.find_licenses(_table(spark, tables_dir, "documents"))


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with surrogates for all personal data."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, surrogate_key())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    spans = substring_dedup.repeated_spans(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return spans.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def toxic_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.train(docs, _table(spark, tables_dir, "labels").where(~held_out("doc_id")))
    return toxicity.score(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extract.extract(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that are nearly the same."""
    return embedding_dedup.near_duplicates(_table(spark, tables_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    docs = _table(spark, tables_dir, "documents")
    found = language_id.identify(docs, language_id.train(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word sequences."""
    return ngram_join.similar_groups(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and its decoding."""
    return byte_bpe.token_digests(_table(spark, tables_dir, "documents"), byte_bpe.read_ranks(rank_file()))


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document under a vocabulary of lower-case words."""
    return word_bpe.token_digests(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode())


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer correspond in every document."""
    return token_alignment.alignment_statistics(
        _table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))
