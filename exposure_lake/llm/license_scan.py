"""Recognise licence texts by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, copyright lines
and British or American spelling. The canonical form has none of these, so equal
licences have equal digests and an equi-join finds them.

A whole text is looked up in two forms. One drops copyright lines, which suits a
grant that follows its copyright line at once. The other drops each copyright
statement up to the end of its paragraph and is the same at every line width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_lake.llm.license_texts import KNOWN_DIGESTS, KNOWN_LICENSES

#: Words that licence comparisons treat as equal, as they stand in the canonical form.
EQUIVALENT = {"licence": "license", "sub license": "sublicense", "non infringement": "noninfringement", "favour": "favor", "organisation": "organization",
              "authorised": "authorized", "recognised": "recognized", "acknowledgement": "acknowledgment", "fulfil ": "fulfill ", "copyright owner": "copyright holder",
              "https ": "http "}
_COPYRIGHT = r"(?m)^[^\p{L}\p{N}\n©(]*(?:copyright\b(?!\s*(?:holder|owner|notice|law|licen[cs]e|interest|statement|disclaimer|treat|and|or|in|on|to|is|as)|[,.;)/])|©|\(c\))[^\n]*(?:,\s*\n[^\n]+)*"
_STATEMENT = r"(?s)copyright\s+(?:\(c\)|©|[\[<]|\d{4}).*?(?=\n\s*\n|\z)"


def _usual_spelling(words: Column) -> Column:
    for spelling, usual in EQUIVALENT.items():
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return words


def canonical(text: Column) -> Column:
    """The canonical form of a text, with its line breaks."""
    return _usual_spelling(F.regexp_replace(F.regexp_replace(F.lower(text), _COPYRIGHT, ""), r"[^\p{L}\p{N}\n]+", " "))


def flowing(text: Column) -> Column:
    """The canonical form of a text, which is the same wherever its lines break."""
    return _usual_spelling(F.regexp_replace(F.regexp_replace(F.lower(text), _STATEMENT, ""), r"[^\p{L}\p{N}]+", " "))


def _digest(canonical_text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(canonical_text, r"\s+", " ")), 256)


def known_digests(spark: SparkSession, licenses: list[tuple[str, str]] | None = None) -> DataFrame:
    """``(license_id, digest)`` of each known licence text."""
    rows = spark.createDataFrame(KNOWN_LICENSES if licenses is None else licenses, "license_id string, text string")
    known = rows.select("license_id", F.explode(F.array(_digest(canonical(F.col("text"))), _digest(flowing(F.col("text"))))).alias("digest"))
    if licenses is None:
        known = known.union(spark.createDataFrame(KNOWN_DIGESTS, "license_id string, digest string"))
    return known.dropDuplicates(["digest"])


def find_licenses(docs: DataFrame, licenses: list[tuple[str, str]] | None = None) -> DataFrame:
    """Look up whole texts, and each of their lines, among the known licences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row for each match: ``doc_id``, ``license_id``, ``scope`` (``text`` if the
    whole text is the licence, ``line`` if a line of a longer text is) and
    ``line`` (from 1; null for a whole text). Null and blank texts match nothing.
    The list of known licences is short and goes to every task.
    """
    lines = F.split("canonical", "\n")
    units = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), canonical(F.col("text")).alias("canonical"), flowing(F.col("text")).alias("flowing"))
             .where((F.trim("canonical") != "") | (F.trim("flowing") != ""))
             .select("doc_id", "row", F.explode(F.concat(
                 F.array_distinct(F.array(*[F.struct(F.lit(0).alias("line"), _digest(F.col(form)).alias("digest")) for form in ("canonical", "flowing")])),
                 F.when(F.size(lines) > 1, F.transform(lines, lambda x, i: F.struct((i + 1).alias("line"), _digest(x).alias("digest"))))
                 .otherwise(F.array().cast("array<struct<line: int, digest: string>>")))).alias("unit")))
    found = units.select("doc_id", "row", "unit.*").join(F.broadcast(known_digests(docs.sparkSession, licenses)), "digest")
    found = found.dropDuplicates(["row", "license_id", "line"])
    return found.select("doc_id", "license_id", F.when(F.col("line") == 0, "text").otherwise("line").alias("scope"), F.nullif("line", F.lit(0)).alias("line"))
