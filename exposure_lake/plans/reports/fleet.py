"""Cross-office risk reports over the history and the current snapshot.

Every report is ``name(events, current, as_of=...) -> DataFrame``: ``events`` is
the ``exposure_events`` history, ``current`` the ``exposures_current`` snapshot
and ``as_of`` the report clock. Aggregations are plain ``groupBy().agg()`` so
Spark combines partial aggregates map-side before the shuffle; reports that
keep only the top rows use ``orderBy().limit()``, which plans as a bounded
per-partition top-k instead of a global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_lake.functions.aggs import band_counts, nd, nd_if, pct, severity_band
from exposure_lake.functions.timecols import (
    DEFAULT_AS_OF, age_us, avg_days, avg_hours, days, hours, span_us, sum_days, sum_hours,
    utc_date, week_start,
)
from exposure_lake.operators.median import exact_median
from exposure_lake.plans.reports.common import active, asc, closed, desc, opened, recent, sane



def new_by_office(events: DataFrame, current: DataFrame | None = None,
                  as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Opening observations per office over all history (every rescan counts)."""
    return (opened(events).groupBy("office_id")
            .agg(F.count(F.lit(1)).alias("new_exposure_count"))
            .orderBy(*desc("new_exposure_count"), *asc("office_id")))


def new_by_office_action(events: DataFrame, current: DataFrame | None = None,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Openings of the last 30 days per office: count, distinct exposures, first and last."""
    return (opened(events, as_of, 30).groupBy("office_id", "event_action")
            .agg(F.count(F.lit(1)).alias("exposure_count"), nd("exposure_id").alias("unique_exposures"),
                 F.min("timestamp").alias("first_occurrence"), F.max("timestamp").alias("last_occurrence"))
            .orderBy(*desc("exposure_count"), *asc("office_id")))


def new_daily_trend(events: DataFrame, current: DataFrame | None = None,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily openings per office over 90 days with severity and risk."""
    return (opened(events, as_of, 90)
            .groupBy(utc_date("timestamp").alias("detection_date"), "office_id")
            .agg(F.count(F.lit(1)).alias("new_exposures"), nd("exposure_id").alias("unique_exposures"),
                 F.avg(F.col("severity")).alias("avg_severity"), F.sum(F.col("risk_score")).alias("total_risk_score"))
            .orderBy(F.col("detection_date").desc(), *asc("office_id")))


def active_by_status(events: DataFrame | None, current: DataFrame,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Size of the active population per status."""
    return (active(current, as_of).groupBy("status")
            .agg(nd("exposure_id").alias("active_exposure_count"), nd("office_id").alias("offices_affected"),
                 nd("asset_id").alias("assets_affected"), F.avg(F.col("severity")).alias("avg_severity"),
                 F.sum(F.col("risk_score")).alias("total_risk_score"))
            .orderBy(*desc("active_exposure_count"), *asc("status")))


def active_by_office(events: DataFrame | None, current: DataFrame,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Active exposures per office, split into open and observed."""
    return (active(current, as_of).groupBy("office_id", "office_name")
            .agg(nd("exposure_id").alias("active_exposures"),
                 nd_if(F.col("status") == "open", "exposure_id").alias("open_count"),
                 nd_if(F.col("status") == "observed", "exposure_id").alias("observed_count"),
                 nd("asset_id").alias("affected_assets"), F.avg(F.col("severity")).alias("avg_severity"),
                 F.sum(F.col("risk_score")).alias("total_risk_score"))
            .orderBy(*desc("active_exposures"), *asc("office_id", "office_name")))


def active_detail(events: DataFrame | None, current: DataFrame,
                  as_of: dt.datetime = DEFAULT_AS_OF, limit: int = 100) -> DataFrame:
    """The most recently seen active exposures."""
    return (active(current, as_of)
            .orderBy(*desc("last_seen", "severity"), *asc("office_id", "exposure_id"))
            .limit(limit)
            .select("exposure_id", "exposure_class", "status", "first_seen", "last_seen", "severity",
                    "risk_score", "office_id", "asset_id", "asset_hostname", "dst_ip", "dst_port", "protocol"))


def _exposed_and_scanned(events: DataFrame, current: DataFrame, as_of: dt.datetime,
                         extra: list[str]) -> DataFrame:
    """Assets of ACTIVE and of the last 30 days of history, tagged by side.

    One union feeding one aggregation replaces a join of two aggregates.
    """
    cols = extra + ["asset_id"]
    exposed = active(current, as_of).select(*cols, F.lit(True).alias("_exposed"))
    scanned = recent(events, as_of, 30).select(*cols, F.lit(False).alias("_exposed"))
    return exposed.unionByName(scanned)


def endpoint_rate(events: DataFrame, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Share of recently scanned assets that carry an active exposure, fleet-wide."""
    both = _exposed_and_scanned(events, current, as_of, [])
    agg = both.agg(nd_if(F.col("_exposed"), "asset_id").alias("exposed_count"),
                   nd_if(~F.col("_exposed"), "asset_id").alias("scanned_count"))
    return agg.select("exposed_count", "scanned_count",
                      pct(F.col("exposed_count"), F.col("scanned_count")).alias("exposure_rate_pct"))


def endpoint_rate_by_office(events: DataFrame, current: DataFrame,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per office present on both sides, the share of scanned assets that are exposed."""
    both = _exposed_and_scanned(events, current, as_of, ["office_id"])
    agg = (both.groupBy("office_id")
           .agg(nd_if(F.col("_exposed"), "asset_id").alias("exposed_count"),
                nd_if(~F.col("_exposed"), "asset_id").alias("scanned_count"),
                F.count_if(F.col("_exposed")).alias("_na"), F.count_if(~F.col("_exposed")).alias("_ns"))
           .filter((F.col("_na") > 0) & (F.col("_ns") > 0)))
    return (agg.select("office_id", "exposed_count", "scanned_count",
                       pct(F.col("exposed_count"), F.col("scanned_count")).alias("exposure_rate_pct"))
            .orderBy(*desc("exposure_rate_pct"), *asc("office_id")))


_ASSET_OFFICE = ["asset_id", "asset_hostname", "asset_ip", "asset_os", "asset_managed", "office_id", "office_name"]


def exposed_endpoints(events: DataFrame | None, current: DataFrame,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every asset with active exposures."""
    return (active(current, as_of).groupBy(*_ASSET_OFFICE)
            .agg(nd("exposure_id").alias("exposure_count"), F.max(F.col("severity")).alias("max_severity"),
                 F.sum(F.col("risk_score")).alias("total_risk_score"), F.min("first_seen").alias("first_exposure_seen"),
                 F.max("last_seen").alias("last_exposure_seen"))
            .orderBy(*desc("total_risk_score"), *asc(*_ASSET_OFFICE)))


def class_incidence(events: DataFrame, current: DataFrame | None = None,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Openings of the last 30 days per exposure class."""
    return (opened(events, as_of, 30).groupBy("exposure_class")
            .agg(F.count(F.lit(1)).alias("new_exposure_count"), nd("exposure_id").alias("unique_exposures"),
                 nd("office_id").alias("offices_affected"), F.avg(F.col("severity")).alias("avg_severity"),
                 F.sum(F.col("risk_score")).alias("total_risk_score"))
            .orderBy(*desc("new_exposure_count"), *asc("exposure_class")))


def class_prevalence(events: DataFrame | None, current: DataFrame,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Active exposures per exposure class."""
    return (active(current, as_of).groupBy("exposure_class")
            .agg(nd("exposure_id").alias("active_exposure_count"), nd("office_id").alias("offices_affected"),
                 nd("asset_id").alias("assets_affected"), F.avg(F.col("severity")).alias("avg_severity"),
                 F.sum(F.col("risk_score")).alias("total_risk_score"))
            .orderBy(*desc("active_exposure_count"), *asc("exposure_class")))


def class_distribution(events: DataFrame, current: DataFrame,
                       as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Openings of the last 30 days beside active exposures, per class.

    Both sides go through one union and one aggregation, which gives the same
    rows as a full outer join of two aggregates with zero-filled counts.
    """
    new = opened(events, as_of, 30).select("exposure_class", "exposure_id", "severity",
                                           F.lit(True).alias("_new"))
    act = active(current, as_of).select("exposure_class", "exposure_id", "severity", F.lit(False).alias("_new"))
    isnew = F.col("_new")
    agg = (new.unionByName(act).groupBy("exposure_class")
           .agg(F.count_if(isnew).alias("new_exposures"),
                nd_if(isnew, "exposure_id").alias("new_unique_exposures"),
                nd_if(~isnew, "exposure_id").alias("active_exposures"),
                F.avg(F.when(isnew, F.col("severity"))).alias("avg_severity_new"),
                F.avg(F.when(~isnew, F.col("severity"))).alias("avg_severity_active")))
    return (agg.withColumn("total_count", F.col("new_exposures") + F.col("active_exposures"))
            .orderBy(*desc("total_count"), *asc("exposure_class")))


_OFFICE3 = ["office_id", "office_name", "office_region"]


def top_risky_offices(events: DataFrame | None, current: DataFrame,
                      as_of: dt.datetime = DEFAULT_AS_OF, limit: int = 20) -> DataFrame:
    """The offices carrying the most active risk, with severity band counts."""
    return (active(current, as_of).groupBy(*_OFFICE3)
            .agg(nd("exposure_id").alias("active_exposures"), nd("asset_id").alias("affected_assets"),
                 F.sum(F.col("risk_score")).alias("total_risk_score"), F.avg(F.col("risk_score")).alias("avg_risk_score"),
                 F.max(F.col("risk_score")).alias("max_risk_score"), F.sum(F.col("severity")).alias("total_severity"),
                 F.avg(F.col("severity")).alias("avg_severity"), *band_counts(4))
            .orderBy(*desc("total_risk_score"), *asc(*_OFFICE3))
            .limit(limit))


def top_offices_by_incidence(events: DataFrame, current: DataFrame | None = None,
                             as_of: dt.datetime = DEFAULT_AS_OF, limit: int = 20) -> DataFrame:
    """The offices with the most risk among the openings of the last 30 days."""
    return (opened(events, as_of, 30).groupBy("office_id")
            .agg(F.count(F.lit(1)).alias("new_exposure_count"), nd("exposure_id").alias("unique_exposures"),
                 F.sum(F.col("severity")).alias("total_severity"), F.avg(F.col("severity")).alias("avg_severity"),
                 F.sum(F.col("risk_score")).alias("total_risk_score"), F.avg(F.col("risk_score")).alias("avg_risk_score"),
                 *band_counts(3))
            .orderBy(*desc("total_risk_score"), *asc("office_id"))
            .limit(limit))


def weekly_risk_by_office(events: DataFrame, current: DataFrame | None = None,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Weekly openings per office over 90 days."""
    return (opened(events, as_of, 90)
            .groupBy(week_start("timestamp").alias("week_start"), "office_id")
            .agg(F.count(F.lit(1)).alias("new_exposures"), F.sum(F.col("severity")).alias("total_severity"),
                 F.sum(F.col("risk_score")).alias("total_risk_score"), F.avg(F.col("risk_score")).alias("avg_risk_score"))
            .orderBy(F.col("week_start").desc(), *desc("total_risk_score"), *asc("office_id")))


def dwell_detail(events: DataFrame | None, current: DataFrame,
                 as_of: dt.datetime = DEFAULT_AS_OF, limit: int = 100) -> DataFrame:
    """The exposures visible longest between first and last sighting."""
    rows = sane(current).withColumn("_us", span_us("first_seen", "last_seen"))
    return (rows.orderBy(F.col("_us").desc(), *asc("office_id", "exposure_id")).limit(limit)
            .select("exposure_id", "exposure_class", "status", "office_id", "office_name", "asset_id",
                    "asset_hostname", "first_seen", "last_seen", "severity", "risk_score",
                    hours(F.col("_us")).alias("dwell_time_hours"), days(F.col("_us")).alias("dwell_time_days"),
                    days(age_us(as_of)).alias("age_days")))


def _with_span(current: DataFrame) -> DataFrame:
    return sane(current).withColumn("_us", span_us("first_seen", "last_seen"))


def dwell_by_class(events: DataFrame | None, current: DataFrame,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Dwell per class: mean, exact median, minimum and maximum."""
    rows = _with_span(current)
    us = F.col("_us")
    agg = rows.groupBy("exposure_class").agg(
        F.count(F.lit(1)).alias("exposure_count"), avg_hours(us).alias("avg_dwell_hours"),
        avg_days(us).alias("avg_dwell_days"), F.min(us).alias("_min"), F.max(us).alias("_max"))
    med = exact_median(rows, ["exposure_class"], "_us", "_med")
    out = agg.join(med, agg["exposure_class"].eqNullSafe(med["exposure_class"]), "left").select(
        agg["exposure_class"], "exposure_count", "avg_dwell_hours", "avg_dwell_days",
        hours(F.col("_med")).alias("median_dwell_hours"), hours(F.col("_min")).alias("min_dwell_hours"),
        hours(F.col("_max")).alias("max_dwell_hours"))
    return out.orderBy(*desc("avg_dwell_hours"), *asc("exposure_class"))


def dwell_by_office(events: DataFrame | None, current: DataFrame,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Dwell per office in days: mean, exact median and maximum."""
    rows = _with_span(current)
    us = F.col("_us")
    keys = ["office_id", "office_name"]
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("exposure_count"),
                                  avg_days(us).alias("avg_dwell_days"), F.max(us).alias("_max"))
    med = exact_median(rows, keys, "_us", "_med")
    cond = agg["office_id"].eqNullSafe(med["office_id"]) & agg["office_name"].eqNullSafe(med["office_name"])
    out = agg.join(med, cond, "left").select(
        agg["office_id"], agg["office_name"], "exposure_count", "avg_dwell_days",
        days(F.col("_med")).alias("median_dwell_days"), days(F.col("_max")).alias("max_dwell_days"))
    return out.orderBy(*desc("avg_dwell_days"), *asc("office_id", "office_name"))


def time_to_remediation(events: DataFrame | None, current: DataFrame,
                        as_of: dt.datetime = DEFAULT_AS_OF, limit: int = 100) -> DataFrame:
    """The closed exposures that took longest from first to last sighting."""
    rows = _with_span(closed(current))
    return (rows.orderBy(F.col("_us").desc(), *asc("office_id", "exposure_id")).limit(limit)
            .select("exposure_id", "exposure_class", "office_id", "office_name", "first_seen", "last_seen",
                    "severity", days(F.col("_us")).alias("time_to_remediation_days")))


def _hours(rows: DataFrame, keys: list, order_keys: list[str], extra: list | None = None) -> DataFrame:
    us = F.col("_us")
    aggs = [F.count(F.lit(1)).alias("exposure_count"), sum_hours(us).alias("total_exposure_hours"),
            sum_days(us).alias("total_exposure_days"), avg_hours(us).alias("avg_exposure_hours")]
    return (rows.groupBy(*keys).agg(*aggs, *(extra or []))
            .orderBy(*desc("total_exposure_hours"), *asc(*order_keys)))


def hours_by_office(events: DataFrame | None, current: DataFrame,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Total and mean exposure hours per office."""
    return _hours(_with_span(current), ["office_id", "office_name"], ["office_id", "office_name"])


def hours_by_class(events: DataFrame | None, current: DataFrame,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Total and mean exposure hours per exposure class."""
    return _hours(_with_span(current), ["exposure_class"], ["exposure_class"])


def hours_by_band(events: DataFrame | None, current: DataFrame,
                  as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Total and mean exposure hours per severity band."""
    rows = _with_span(current).withColumn("severity_band", severity_band())
    return _hours(rows, ["severity_band"], ["severity_band"])


def risk_weighted_hours():
    """Sum of dwell hours weighted by risk score, or by severity where it is NULL."""
    return F.sum(hours(F.col("_us")) * F.coalesce(F.col("risk_score"), F.col("severity").cast("double")))


def risk_time_matrix(events: DataFrame | None, current: DataFrame,
                     as_of: dt.datetime = DEFAULT_AS_OF, limit: int = 50) -> DataFrame:
    """The office, class and band cells with the most risk-weighted exposure time."""
    keys = ["office_id", "office_name", "exposure_class", "severity_band"]
    rows = _with_span(current).withColumn("severity_band", severity_band(words_only=True))
    us = F.col("_us")
    return (rows.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("exposure_count"), sum_hours(us).alias("total_exposure_hours"),
                 avg_hours(us).alias("avg_exposure_hours"),
                 risk_weighted_hours().alias("risk_weighted_exposure_hours"))
            .orderBy(*desc("risk_weighted_exposure_hours"), *asc(*keys)).limit(limit))


def top_unknown_ports(events: DataFrame | None, current: DataFrame,
                      as_of: dt.datetime = DEFAULT_AS_OF, limit: int = 10) -> DataFrame:
    """The ports most often seen with an unrecognised service."""
    return (current.filter((F.col("exposure_class") == "unknown_service_exposed") & F.col("dst_port").isNotNull())
            .groupBy("dst_port").agg(F.count(F.lit(1)).alias("port_count"))
            .orderBy(*desc("port_count"), *asc("dst_port")).limit(limit))


def exposure_lifecycle(events: DataFrame, current: DataFrame | None = None,
                       as_of: dt.datetime = DEFAULT_AS_OF, limit: int = 100) -> DataFrame:
    """When each exposure opened, when and how it closed; the most recently opened."""
    keys = ["exposure_id", "office_id", "exposure_class"]
    action = F.col("event_action")
    rows = events.filter(action.isin("exposure_opened", "exposure_resolved", "exposure_suppressed"))
    agg = rows.groupBy(*keys).agg(
        F.min(F.when(action == "exposure_opened", F.col("timestamp"))).alias("opened_at"),
        F.max(F.when(action == "exposure_resolved", F.col("timestamp"))).alias("_resolved"),
        F.max(F.when(action == "exposure_suppressed", F.col("timestamp"))).alias("_suppressed"),
        F.count_if(action == "exposure_resolved").alias("_nr"),
        F.count_if(action == "exposure_suppressed").alias("_ns"))
    closed_at = F.when(F.col("_nr") > 0, F.col("_resolved")).otherwise(F.col("_suppressed"))
    closure = (F.when(F.col("_nr") > 0, F.lit("resolved")).when(F.col("_ns") > 0, F.lit("suppressed"))
               .otherwise(F.lit("still_open")))
    return (agg.orderBy(*desc("opened_at"), *asc(*keys)).limit(limit)
            .select(*keys, "opened_at", closed_at.alias("closed_at"), closure.alias("closure_type"))
            .withColumn("time_to_close_days", days(span_us("opened_at", "closed_at"))))


def asset_risk_profile(events: DataFrame | None, current: DataFrame,
                       as_of: dt.datetime = DEFAULT_AS_OF, limit: int = 50) -> DataFrame:
    """The assets with the most live exposures and risk, counting all their exposures."""
    keys = ["asset_id", "asset_hostname", "asset_ip", "asset_os", "office_id", "office_name"]
    return (current.groupBy(*keys)
            .agg(nd("exposure_id").alias("total_exposures"),
                 nd_if(F.col("status").isin("open", "observed"), "exposure_id").alias("active_exposures"),
                 nd("exposure_class").alias("exposure_class_count"), F.max(F.col("severity")).alias("max_severity"),
                 F.sum(F.col("risk_score")).alias("total_risk_score"), F.avg(F.col("risk_score")).alias("avg_risk_score"))
            .orderBy(*desc("active_exposures", "total_risk_score"), *asc(*keys)).limit(limit))


FLEET_REPORTS = {
    "new_by_office": new_by_office,
    "new_by_office_action": new_by_office_action,
    "new_daily_trend": new_daily_trend,
    "active_by_status": active_by_status,
    "active_by_office": active_by_office,
    "active_detail": active_detail,
    "endpoint_rate": endpoint_rate,
    "endpoint_rate_by_office": endpoint_rate_by_office,
    "exposed_endpoints": exposed_endpoints,
    "class_incidence": class_incidence,
    "class_prevalence": class_prevalence,
    "class_distribution": class_distribution,
    "top_risky_offices": top_risky_offices,
    "top_offices_by_incidence": top_offices_by_incidence,
    "weekly_risk_by_office": weekly_risk_by_office,
    "dwell_detail": dwell_detail,
    "dwell_by_class": dwell_by_class,
    "dwell_by_office": dwell_by_office,
    "time_to_remediation": time_to_remediation,
    "hours_by_office": hours_by_office,
    "hours_by_class": hours_by_class,
    "hours_by_band": hours_by_band,
    "risk_time_matrix": risk_time_matrix,
    "top_unknown_ports": top_unknown_ports,
    "exposure_lifecycle": exposure_lifecycle,
    "asset_risk_profile": asset_risk_profile,
}
