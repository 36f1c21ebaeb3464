"""Jobs about machines: which assets are one machine, and how many are scanned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exposure_lake.operators.components import connected_components
from exposure_lake.schema import LIVE_STATUSES
from exposure_lake.session import ensure_utc, new_run_dir
from exposure_lake.sources.tables import exposure_events, exposures_current

IDENTIFIERS = ["asset_id", "asset_hostname", "asset_ip", "asset_mac"]

#: Size of a sketch of distinct assets: its standard error is 1.04 / sqrt(2 ** 13), about 1.2 percent.
SKETCH_SIZE = 13
WEEK, MONTH = 7, 30


def same_machines(current: DataFrame) -> DataFrame:
    """Which assets of an office are one machine, and the machine's live exposures.

    Assets that share an identifier (see ``IDENTIFIERS``; letter case and
    surrounding white space don't count) are one machine, also through others.
    Each is linked to the smallest asset with that identifier alone, so a very
    common identifier gives as many links as it has assets. An exposure seen on
    several assets of a machine counts once.
    """
    asset = F.struct("office_id", "asset_id").alias("asset")
    identifiers = F.array_distinct(F.transform(F.array(*IDENTIFIERS), lambda i: F.lower(F.btrim(i, F.lit(" \t\n\r\v\f")))))
    named = current.select(asset, "office_id", F.explode(identifiers).alias("identifier")).where("identifier <> ''").distinct()
    first = named.groupBy("office_id", "identifier").agg(F.min("asset").alias("first"))
    links = named.join(first, ["office_id", "identifier"]).select(F.col("asset").alias("a"), F.col("first").alias("b"))
    machine = connected_components(links).select(F.col("node").alias("asset"), F.col("component").alias("machine"))
    live = F.when(F.col("status").isin(*LIVE_STATUSES), F.col("exposure_id"))
    rows = current.select(asset, live.alias("live")).distinct().join(machine, "asset", "left")
    rows = rows.withColumn("machine", F.coalesce("machine", "asset"))
    exposures = rows.select("machine", "live").distinct().groupBy("machine").agg(F.count("live").alias("live_exposures"))
    assets = rows.select("machine", "asset").distinct()
    sizes = assets.groupBy("machine").agg(F.count("*").alias("machine_assets"))
    return assets.join(sizes.join(exposures, "machine"), "machine").select(
        "asset.office_id", "asset.asset_id", F.col("machine.asset_id").alias("machine_id"), "machine_assets", "live_exposures")


def unify_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The machine of every asset in the stored snapshot."""
    ensure_utc(spark)
    return same_machines(exposures_current(spark, tables_dir))


def daily_reach(history: DataFrame) -> DataFrame:
    """A mergeable sketch of the assets scanned on each day in each office.

    Append what this returns for new or late rows to what is stored; ``rolling_reach``
    merges sketches of the same day and office.
    """
    return history.groupBy(F.to_date("timestamp").alias("day"), "office_id").agg(F.hll_sketch_agg("asset_id", SKETCH_SIZE).alias("assets"))


def rolling_reach(daily: DataFrame) -> DataFrame:
    """Estimated numbers of different assets scanned in the last 7 and 30 days, per office and overall (office NULL).

    An office has a row for every day up to the table's last on which it was scanned in the 30 days before.
    """
    by_office = daily.where("day is not null").groupBy("day", "office_id").agg(F.hll_union_agg("assets").alias("assets"))
    overall = by_office.groupBy("day").agg(F.hll_union_agg("assets").alias("assets")).select("day", F.lit(None).cast("string").alias("office_id"), "assets")
    scanned = by_office.union(overall)
    last_day = by_office.agg(F.max("day").alias("last_day"))
    days = (scanned.crossJoin(F.broadcast(last_day))  # one row
            .select("office_id", F.explode(F.sequence("day", F.least(F.date_add("day", MONTH - 1), "last_day"))).alias("day")).distinct())
    filled = days.alias("d").join(scanned.alias("s"), F.expr("d.day = s.day and d.office_id <=> s.office_id"), "left").select("d.day", "d.office_id", "s.assets")
    filled = filled.withColumn("number", F.unix_date("day"))

    def reach(n_days: int):
        window = Window.partitionBy("office_id").orderBy("number").rangeBetween(1 - n_days, 0)
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("assets").over(window)), F.lit(0)).cast("double")
    return filled.select("day", "office_id", reach(WEEK).alias("assets_7d"), reach(MONTH).alias("assets_30d"))


def rolling_asset_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily sketches of the whole history, then report from them."""
    ensure_utc(spark)
    path = new_run_dir(spark, "daily-reach")
    daily_reach(exposure_events(spark, tables_dir)).write.parquet(path)
    return rolling_reach(spark.read.parquet(path))
