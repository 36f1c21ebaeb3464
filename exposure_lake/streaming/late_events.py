"""Daily event counts that are fixed after a grace period, with later events kept apart.

A day's events count towards it until ``grace`` after its end (UTC); what is stored later is late.
That depends on the event alone, so neither the order of arrival nor a restart changes it.
On-time and late events go to tables of their own below one folder, each written exactly
once by a stream that keeps its progress there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

STORED = "day date, office_id string, exposure_id string, created_at timestamp"
TABLES = {"on_time": False, "late": True}


def start_day_counts(events: DataFrame, folder: str, grace: str = "1 day", available_now: bool = True, interval: str = "1 minute") -> list[StreamingQuery]:
    """Start the streams that sort arriving history rows into the two tables.

    With ``available_now`` they stop after the rows present; start them again on the same folder to go on.
    """
    day = F.to_date("timestamp")
    closes = F.date_add(day, 1).cast("timestamp") + F.expr(f"interval {grace}")
    rows = events.select(day.alias("day"), "office_id", "exposure_id", "created_at", (F.col("created_at") >= closes).alias("is_late"))
    started = []
    for name, is_late in TABLES.items():
        writer = (rows.where(F.col("is_late") == is_late).drop("is_late").writeStream.format("parquet")
                  .option("path", f"{folder}/{name}").option("checkpointLocation", f"{folder}/_progress/{name}"))
        started.append((writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start())
    return started


def day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events, different exposures and late events per day and office, as far as they have arrived."""
    rows = None
    for name, is_late in TABLES.items():
        part = spark.read.schema(STORED).parquet(f"{folder}/{name}").withColumn("is_late", F.lit(is_late))
        rows = part if rows is None else rows.union(part)
    return rows.groupBy("day", "office_id").agg(
        F.count_if(~F.col("is_late")).alias("events"), F.count_distinct(F.when(~F.col("is_late"), F.col("exposure_id"))).alias("exposures"),
        F.count_if("is_late").alias("late_events"), F.max(F.when(F.col("is_late"), F.col("created_at"))).alias("last_late_at"))
