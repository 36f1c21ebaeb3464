"""Shared storage for intermediate tables and small helpers over text columns."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder once and read it back.

    Later steps then start from files that survive the loss of an executor,
    instead of repeating the work above them.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_shared(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one new file where every executor can read it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def held_out(doc_id) -> F.Column:
    """True for the quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


#: Places of a filter: four megabytes, however many keys it holds.
SLOTS = 1 << 25


def slot(key: str, *salt: int) -> F.Column:
    """The place of a key in every filter with the same salt."""
    return F.pmod(F.xxhash64(key, *map(F.lit, salt)), F.lit(SLOTS)).alias("slot")


def key_filter(keys: DataFrame, key: str, *salt: int) -> Broadcast:
    """A small filter for rows that may have one of the keys, to use before a join.

    It holds a bit for each slot. Rows of other keys may pass, never the reverse,
    so the join that follows decides; large texts needn't be shuffled for it.
    """
    place = keys.select((slot(key, *salt) + 1).alias("place"))
    parts = place.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toArrow()
    bits = np.zeros((SLOTS // 32768, 4096), np.uint8)
    for part, some in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        bits[part - 1] = np.frombuffer(some, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits.ravel())


def may_hold(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which slots are set in a filter."""
    return (bits[slots >> 3] >> (slots & 7) & 1).astype(bool)


def may_be_among(keys: DataFrame, key: str, *salt: int) -> F.Column:
    """True for every row whose key is among the given ones, and by chance for a few others."""
    bits = key_filter(keys, key, *salt)

    @F.arrow_udf("boolean")
    def look_up(slots: pa.Array) -> pa.Array:
        return pa.array(may_hold(bits.value, slots.to_numpy(zero_copy_only=False)))
    return look_up(slot(key, *salt))


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows whose key isn't among those of ``dropped``; rows without a key stay.

    A filter of these keys passes most rows that stay. A second one, of the keys that
    the first takes for dropped ones by mistake, finds their rows, and only these are
    joined. All other rows, texts included, are never shuffled.
    """
    dropped = stored(dropped.select(key).distinct(), "dropped")
    doubtful = rows.where(may := may_be_among(dropped, key))
    mistaken = doubtful.select(key).join(dropped, key, "left_anti")
    rest = doubtful.where(may_be_among(mistaken, key, 1)).join(dropped, key, "left_anti")
    return rows.where(~may).union(rest.select(*rows.columns))
