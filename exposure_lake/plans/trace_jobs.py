"""Jobs that compare scans with each other and with what is stored.

* ``closure_candidates``: live exposures that later scans of their host no longer found.
* ``scan_changes``: ports that opened, closed or changed their service between two scans.
* ``event_source_scans``: the file that each stored event most probably came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exposure_lake.schema import LIVE_STATUSES
from exposure_lake.session import ensure_utc, new_run_dir
from exposure_lake.sources import scans
from exposure_lake.sources.adapters import screened_files
from exposure_lake.sources.tables import exposure_events, exposures_current, scan_files

SERVICE = ["service_name", "service_product", "service_version"]


def _covers(transport: Column, port: Column) -> Column:
    """Whether a scan tried a port."""
    return F.exists("ranges", lambda r: (r["transport"] == transport) & port.between(r["low"], r["high"]))


def _last_open(transport: Column, port: Column) -> Column:
    """What a scan found at a port, its last mention if there are several; NULL if it wasn't open."""
    return F.try_element_at(F.filter("open", lambda p: (p["transport"] == transport) & (p["port"] == port)), F.lit(-1))


def _host_scans(files: DataFrame) -> DataFrame:
    """The host scans of a table of landed files, written once because jobs read them twice."""
    nmap = files.filter(scans.scanner_kind(F.col("scanner_type")) == "nmap")
    path = new_run_dir(files.sparkSession, "host-scans")
    scans.nmap_host_scans(scans.parse_nmap(screened_files(nmap))).write.parquet(path)
    return files.sparkSession.read.parquet(path)


def missing_exposures(current: DataFrame, host_scans: DataFrame) -> DataFrame:
    """Live exposures whose host was scanned later, port included, without finding it open.

    ``covering_scans`` counts the files that tried the port, ``missing_since`` is the time of the first.
    A host that a scan found down, or a port outside its ranges, tells nothing.
    """
    live = current.filter(F.col("status").isin(*LIVE_STATUSES) & F.col("transport").isin("tcp", "udp") & F.col("dst_port").isNotNull())
    kept = ["id", "office_id", "exposure_id", "asset_id", "dst_ip", "dst_port", "transport", "severity", "last_seen"]
    later = (live.select(*kept).join(host_scans.withColumnRenamed("asset_ip", "dst_ip"), ["office_id", "dst_ip"])
             .filter(F.col("scanned_at") > F.col("last_seen")))
    port = (F.col("transport"), F.col("dst_port"))
    found = later.select(*kept, "file_id", "scanned_at", (F.col("is_up") & _covers(*port)).alias("covers"), _last_open(*port).isNotNull().alias("is_open"))
    by_file = found.groupBy(*kept, "file_id").agg(F.max("covers").alias("covers"), F.max("is_open").alias("is_open"), F.min("scanned_at").alias("scanned_at"))
    return (by_file.filter("covers").groupBy(*kept)
            .agg(F.count("*").alias("covering_scans"), F.min("scanned_at").alias("missing_since"), F.max("is_open").alias("_is_open"))
            .filter(~F.col("_is_open")).drop("_is_open"))


def closure_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live exposures of the stored snapshot that are probably fixed."""
    ensure_utc(spark)
    return missing_exposures(exposures_current(spark, tables_dir), _host_scans(scan_files(spark, tables_dir)))


def port_changes(host_scans: DataFrame) -> DataFrame:
    """Compare each finding of a scan about a port with the one before.

    Only ports that some scan found open can change, so the others, tens of thousands for each
    host, are never listed.
    """
    ports = host_scans.filter("is_up").select("office_id", "asset_ip", F.explode("open").alias("p")).select("office_id", "asset_ip", "p.transport", "p.port").distinct()
    key = ["office_id", "asset_ip", "transport", "port"]
    port = (F.col("transport"), F.col("port"))
    found = (host_scans.filter("is_up").join(ports, ["office_id", "asset_ip"])
             .select(*key, "file_id", "scanned_at", "landed_at", "item", _last_open(*port).alias("found"), _covers(*port).alias("covers")))
    found = found.filter(F.col("covers") | F.col("found").isNotNull()).groupBy(*key, "file_id", "scanned_at", "landed_at").agg(
        F.max_by("found", F.when(F.col("found").isNotNull(), F.col("item"))).alias("found"))
    order = Window.partitionBy(*key).orderBy("scanned_at", "landed_at", "file_id")
    pairs = found.select("*", F.lag("found").over(order).alias("old"), F.lag("scanned_at").over(order).alias("previous_at"), F.row_number().over(order).alias("n"))
    same_service = F.lit(True)
    for c in SERVICE:
        same_service = same_service & F.col(f"found.{c}").eqNullSafe(F.col(f"old.{c}"))
    was_open, is_open = F.col("old").isNotNull(), F.col("found").isNotNull()
    change = F.when(is_open & ~was_open, "opened").when(was_open & ~is_open, "closed").when(was_open & is_open & ~same_service, "service")
    return pairs.filter("n > 1").select(
        *key, "file_id", change.alias("change"), "scanned_at", "previous_at",
        *[F.col(f"{side}.{c}").alias(f"{name}_{c}") for c in SERVICE for side, name in (("old", "old"), ("found", "new"))]).filter("change is not null")


def scan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed at the ports of every host from one landed nmap scan to the next."""
    ensure_utc(spark)
    return port_changes(_host_scans(scan_files(spark, tables_dir)))


def latest_files(events: DataFrame, files: DataFrame) -> DataFrame:
    """For each event the last file that its scanner had delivered when it was stored.

    Events and files are put in one order per scanner and day. What an event's own day doesn't
    tell comes from the last file of the days before, so no scanner's rows are all in one task.
    """
    key = ["office_id", "scanner_id"]
    file = F.struct("landed_at", "file_id", "path")
    rows = files.select(*key, F.col("landed_at").alias("at"), file.alias("file"), F.lit(None).cast("string").alias("event_id")).unionByName(
        events.select(*key, F.col("created_at").alias("at"), F.lit(None).cast(files.select(file.alias("f")).schema["f"].dataType).alias("file"), "event_id"))
    rows = rows.withColumn("day", F.to_date("at"))
    within = Window.partitionBy(*key, "day").orderBy("at", F.col("file").isNull(), "file").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*key, "day").agg(F.max("file").alias("last"))
    days = days.select(*key, "day", F.last("last", ignorenulls=True).over(before).alias("carried"))
    traced = rows.withColumn("found", F.last("file", ignorenulls=True).over(within)).filter(F.col("event_id").isNotNull()).join(days, [*key, "day"], "left")
    source = F.coalesce("found", "carried")
    return traced.select("event_id", *key, source["file_id"].alias("file_id"), source["path"].alias("path"), source["landed_at"].alias("landed_at"))


def event_source_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probable source file of every stored event; files that could not be loaded are never one."""
    ensure_utc(spark)
    files = scan_files(spark, tables_dir)
    screened = screened_files(files)
    other = screened.filter(F.col("accepted") & (scans.scanner_kind(F.col("scanner_type")) != "nmap"))
    nmap = scans.parse_nmap(screened.filter(scans.scanner_kind(F.col("scanner_type")) == "nmap")).filter(F.col("file_error").isNull())
    columns = ["file_id", "path", "office_id", "scanner_id", "landed_at"]
    return latest_files(exposure_events(spark, tables_dir), nmap.select(*columns).union(other.select(*columns)))
