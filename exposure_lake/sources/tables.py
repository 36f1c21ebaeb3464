"""Readers for the stored tables and the landed scanner files.

Every reader passes an explicit schema, so nothing is inferred and a missing
column fails loudly instead of silently changing a report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from exposure_lake.schema import TABLE_SCHEMAS
from exposure_lake.sources.scans import MAX_FILE_BYTES

RAW_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def table_path(base: str, name: str) -> str:
    """Path of a table stored as ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")


def stream_path(base: str, name: str) -> str:
    """Path from which a stream reads a stored table, be it one file or a folder of files.

    A stream takes a plain path for a folder; the braces make it a pattern that only this table matches.
    """
    return table_path(base, f"{{{name}}}")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the stored tables from a folder of parquet tables."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))


def exposure_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "exposure_events")


def exposures_current(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "exposures_current")


def quarantined_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "quarantined_files")


def scan_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "scan_files")


def event_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "event_feed")


def landed_files(spark: SparkSession, landing_dir: str, office_id: str | None = None,
                 scanner_id: str | None = None, scanner_type: str | None = None) -> DataFrame:
    """Read a landing folder of scanner files into the ``scan_files`` shape.

    Files are found recursively. ``office_id`` and ``scanner_id`` default to the
    path layout ``.../<office>/<scanner>/<file>`` when not given; the scanner type
    defaults to the file extension (``xml`` means nmap, ``json`` Nuclei).
    Files above the size limit are kept so that they reach the quarantine, but
    their content is never read. Zero-byte files don't appear: Spark's file
    reader passes over them.
    """
    return _as_scan_files(spark.read, landing_dir, office_id, scanner_id, scanner_type)


def landed_file_stream(spark: SparkSession, landing_dir: str, office_id: str | None = None, scanner_id: str | None = None,
                       scanner_type: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """``landed_files`` as a stream: files appear in it once, after they land.

    Scanners should write elsewhere and move finished files into the folder.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _as_scan_files(reader, landing_dir, office_id, scanner_id, scanner_type)


def _as_scan_files(reader: DataFrameReader | DataStreamReader, landing_dir: str, office_id: str | None, scanner_id: str | None,
                   scanner_type: str | None) -> DataFrame:
    files = reader.format("binaryFile").schema(RAW_FILE).option("recursiveFileLookup", "true").load(landing_dir)
    too_big = F.col("length") > MAX_FILE_BYTES
    raw = files.where(~too_big).unionByName(files.where(too_big).withColumn("content", F.lit(None).cast("binary")))
    parts = F.split(F.col("path"), "/")
    office = F.lit(office_id) if office_id is not None else F.element_at(parts, -3)
    scanner = F.lit(scanner_id) if scanner_id is not None else F.element_at(parts, -2)
    ext = F.lower(F.regexp_extract(F.col("path"), r"\.([A-Za-z0-9]+)$", 1))
    stype = (F.lit(scanner_type) if scanner_type is not None
             else F.when(ext == "json", F.lit("nuclei")).otherwise(F.lit("nmap")))
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path"),
        office.alias("office_id"),
        scanner.alias("scanner_id"),
        stype.alias("scanner_type"),
        F.col("modificationTime").alias("landed_at"),
        F.col("length"),
        F.col("content"),
    )
