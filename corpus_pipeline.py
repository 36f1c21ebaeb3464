"""Prepare a corpus for training: five stages, each over all that the one before kept.

``run(spark, tables_dir)`` applies them to ``documents.parquet``. Each stage is
written to the shared folder and read again, so a lost executor costs only work
of the current stage. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_lake.llm import byte_bpe, decontamination, language_id, ngram_join, surrogates
from exposure_lake.llm.jobs import rank_file, surrogate_key
from exposure_lake.llm.workspace import stored, without


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised."""
    found = language_id.identify(docs, language_id.train(docs))
    rejected = found.where(F.col("lang_pred") == language_id.UNDETERMINED)
    return without(docs, rejected, "doc_id")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    extra = ngram_join.similar_groups(docs).where("doc_id <> component_id")
    return without(docs, extra, "doc_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = decontamination.contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return without(docs, leaks, "doc_id")


def replace_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put surrogates in place of personal data; ``n_chars`` follows the new text."""
    replaced = surrogates.replace_entities(docs, surrogate_key())
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.when(F.col("n_entities") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return replaced.select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of each document, and whether decoding them gives its text."""
    decoded = byte_bpe.encode_and_decode(docs, byte_bpe.read_ranks(rank_file()))
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("private data", replace_private_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "stage")
    return docs
