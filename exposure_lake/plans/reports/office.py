"""Single-office risk reports.

Each report is ``name(events, current, as_of=..., office=None) -> DataFrame``.
Without ``office`` the report covers every row it reads; with it, only rows of
that office. The office predicate is a literal equality, pushed into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_lake.functions.aggs import band_counts, nd, nd_if, pct, ratio2, severity_band, value_list
from exposure_lake.functions.aggs import is_critical, is_high, is_low, is_medium
from exposure_lake.functions.timecols import (
    DEFAULT_AS_OF, age_us, avg_days, avg_hours, days, span_us, sum_days, sum_hours, utc_date, week_start,
)
from exposure_lake.operators.median import exact_median
from exposure_lake.plans.reports.common import (
    active, asc, closed, desc, for_office, live, opened, recent, sane,
)
from exposure_lake.plans.reports.fleet import risk_weighted_hours
from exposure_lake.functions.timecols import since



def office_overview(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    office: str | None = None) -> DataFrame:
    """One line per office: active exposures, exposed assets, bands and risk."""
    keys = ["office_id", "office_name", "office_region"]
    return (active(for_office(current, office), as_of).groupBy(*keys)
            .agg(nd("exposure_id").alias("total_active_exposures"), nd("asset_id").alias("exposed_assets"),
                 *band_counts(4), F.sum(F.col("risk_score")).alias("total_risk_score"), F.avg(F.col("risk_score")).alias("avg_risk_score"),
                 F.max(F.col("risk_score")).alias("max_risk_score"), F.avg(F.col("severity")).alias("avg_severity"),
                 F.max(F.col("severity")).alias("max_severity"))
            .orderBy(*asc(*keys)))


def office_daily_trend(events: DataFrame, current: DataFrame | None = None,
                       as_of: dt.datetime = DEFAULT_AS_OF, office: str | None = None) -> DataFrame:
    """Daily openings over 90 days."""
    return (opened(for_office(events, office), as_of, 90).groupBy(utc_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("new_exposures"), nd("exposure_id").alias("unique_exposures"),
                 nd("asset_id").alias("affected_assets"), F.avg(F.col("severity")).alias("avg_severity"),
                 F.sum(F.col("risk_score")).alias("daily_risk_score"), *band_counts(3))
            .orderBy(F.col("date").desc()))


def office_weekly_trend(events: DataFrame, current: DataFrame | None = None,
                        as_of: dt.datetime = DEFAULT_AS_OF, office: str | None = None) -> DataFrame:
    """Weekly openings over 180 days."""
    return (opened(for_office(events, office), as_of, 180).groupBy(week_start("timestamp").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("new_exposures"), nd("exposure_id").alias("unique_exposures"),
                 nd("asset_id").alias("affected_assets"), F.avg(F.col("severity")).alias("avg_severity"),
                 F.sum(F.col("risk_score")).alias("weekly_risk_score"), *band_counts(2))
            .orderBy(F.col("week_start").desc()))


_MACHINE5 = ["asset_id", "asset_hostname", "asset_ip", "asset_os", "asset_managed"]
_MACHINE4 = ["asset_id", "asset_hostname", "asset_ip", "asset_os"]


def machines_by_risk(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                     office: str | None = None, limit: int = 20) -> DataFrame:
    """The machines carrying the most active risk."""
    return (active(for_office(current, office), as_of).groupBy(*_MACHINE5)
            .agg(nd("exposure_id").alias("total_exposures"), nd("exposure_id").alias("active_exposures"),
                 nd("exposure_class").alias("exposure_class_count"), *band_counts(3),
                 F.max(F.col("severity")).alias("max_severity"), F.avg(F.col("severity")).alias("avg_severity"),
                 F.sum(F.col("risk_score")).alias("total_risk_score"), F.avg(F.col("risk_score")).alias("avg_risk_score"),
                 F.min("first_seen").alias("first_exposure_date"), F.max("last_seen").alias("last_exposure_date"))
            .orderBy(*desc("total_risk_score"), *asc(*_MACHINE5)).limit(limit))


def machines_by_count(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                      office: str | None = None, limit: int = 20) -> DataFrame:
    """The machines with the most active exposures, listing their classes."""
    return (active(for_office(current, office), as_of).groupBy(*_MACHINE4)
            .agg(nd("exposure_id").alias("active_exposures"), value_list("exposure_class").alias("exposure_classes"),
                 F.sum(F.col("risk_score")).alias("total_risk_score"), F.max(F.col("severity")).alias("max_severity"),
                 F.avg(F.col("severity")).alias("avg_severity"), *band_counts(2))
            .orderBy(*desc("active_exposures"), *asc(*_MACHINE4)).limit(limit))


def _active_ports(current: DataFrame, as_of: dt.datetime, office: str | None) -> DataFrame:
    return active(for_office(current, office), as_of).filter(F.col("dst_port").isNotNull())


def top_ports(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
              office: str | None = None, limit: int = 20) -> DataFrame:
    """The ports with the most active exposures."""
    return (_active_ports(current, as_of, office).groupBy("dst_port")
            .agg(nd("exposure_id").alias("exposure_count"), nd("asset_id").alias("affected_assets"),
                 value_list("protocol").alias("protocols"), value_list("transport").alias("transports"),
                 F.avg(F.col("severity")).alias("avg_severity"), F.max(F.col("severity")).alias("max_severity"),
                 F.sum(F.col("risk_score")).alias("total_risk_score"), F.avg(F.col("risk_score")).alias("avg_risk_score"),
                 *band_counts(3), nd("service_name").alias("unique_services"),
                 value_list("service_name").alias("service_names"))
            .orderBy(*desc("exposure_count", "total_risk_score"), *asc("dst_port")).limit(limit))


def high_risk_ports(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    office: str | None = None, limit: int = 20) -> DataFrame:
    """The ports with the most risk among active high and critical exposures."""
    return (_active_ports(current, as_of, office).filter(F.col("severity") >= 70).groupBy("dst_port")
            .agg(nd("exposure_id").alias("exposure_count"), nd("asset_id").alias("affected_assets"),
                 value_list("service_name").alias("services"), F.avg(F.col("severity")).alias("avg_severity"),
                 F.sum(F.col("risk_score")).alias("total_risk_score"), *band_counts(2))
            .orderBy(*desc("total_risk_score", "critical_count"), *asc("dst_port")).limit(limit))


def port_detail(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                office: str | None = None) -> DataFrame:
    """Every active exposure with a port, by port."""
    return (_active_ports(current, as_of, office)
            .orderBy(*asc("dst_port"), *desc("severity"), *asc("office_id", "exposure_id"))
            .select("dst_port", "protocol", "asset_id", "asset_hostname", "asset_ip", "exposure_class",
                    "service_name", "service_product", "service_version", "severity", "risk_score",
                    "first_seen", "last_seen"))


def unknown_ports(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                  office: str | None = None) -> DataFrame:
    """Ports whose active exposures have an unrecognised service."""
    return (_active_ports(current, as_of, office).filter(F.col("exposure_class") == "unknown_service_exposed")
            .groupBy("dst_port")
            .agg(nd("exposure_id").alias("exposure_count"), nd("asset_id").alias("affected_assets"),
                 F.avg(F.col("severity")).alias("avg_severity"), F.sum(F.col("risk_score")).alias("total_risk_score"),
                 value_list("service_name").alias("detected_services"))
            .orderBy(*desc("exposure_count", "total_risk_score"), *asc("dst_port")))


def office_class_prevalence(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                            office: str | None = None) -> DataFrame:
    """Active exposures of an office per exposure class."""
    return (active(for_office(current, office), as_of).groupBy("exposure_class")
            .agg(nd("exposure_id").alias("active_exposure_count"), nd("asset_id").alias("assets_affected"),
                 F.avg(F.col("severity")).alias("avg_severity"), F.max(F.col("severity")).alias("max_severity"),
                 F.sum(F.col("risk_score")).alias("total_risk_score"), F.avg(F.col("risk_score")).alias("avg_risk_score"), *band_counts(3))
            .orderBy(*desc("total_risk_score", "active_exposure_count"), *asc("exposure_class")))


def office_class_incidence(events: DataFrame, current: DataFrame | None = None,
                           as_of: dt.datetime = DEFAULT_AS_OF, office: str | None = None) -> DataFrame:
    """Openings of the last 30 days per exposure class."""
    return (opened(for_office(events, office), as_of, 30).groupBy("exposure_class")
            .agg(F.count(F.lit(1)).alias("new_exposure_count"), nd("exposure_id").alias("unique_exposures"),
                 nd("asset_id").alias("assets_affected"), F.avg(F.col("severity")).alias("avg_severity"),
                 F.sum(F.col("risk_score")).alias("total_risk_score"), *band_counts(2))
            .orderBy(*desc("total_risk_score", "new_exposure_count"), *asc("exposure_class")))


def class_weekly_trend(events: DataFrame, current: DataFrame | None = None,
                       as_of: dt.datetime = DEFAULT_AS_OF, office: str | None = None) -> DataFrame:
    """Weekly openings per exposure class over 90 days."""
    return (opened(for_office(events, office), as_of, 90)
            .groupBy(week_start("timestamp").alias("week_start"), "exposure_class")
            .agg(F.count(F.lit(1)).alias("new_exposures"), F.avg(F.col("severity")).alias("avg_severity"),
                 F.sum(F.col("risk_score")).alias("weekly_risk_score"))
            .orderBy(F.col("week_start").desc(), *desc("weekly_risk_score"), *asc("exposure_class")))


def _active_services(current: DataFrame, as_of: dt.datetime, office: str | None) -> DataFrame:
    return active(for_office(current, office), as_of).filter(F.col("service_name").isNotNull())


def service_summary(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    office: str | None = None) -> DataFrame:
    """Active exposures per service and product."""
    return (_active_services(current, as_of, office).groupBy("service_name", "service_product")
            .agg(nd("exposure_id").alias("exposure_count"), nd("asset_id").alias("assets_running_service"),
                 nd("dst_port").alias("ports_used"), nd("service_version").alias("version_count"),
                 value_list("service_version").alias("versions"), F.avg(F.col("severity")).alias("avg_severity"),
                 F.max(F.col("severity")).alias("max_severity"), F.sum(F.col("risk_score")).alias("total_risk_score"), *band_counts(2))
            .orderBy(*desc("total_risk_score", "exposure_count"), *asc("service_name", "service_product")))


def service_detail(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   office: str | None = None) -> DataFrame:
    """Every active exposure with a known service."""
    return (_active_services(current, as_of, office)
            .orderBy(*desc("severity", "risk_score"), *asc("office_id", "exposure_id"))
            .select("service_name", "service_product", "service_version", "dst_port", "protocol", "asset_id",
                    "asset_hostname", "asset_ip", "exposure_class", "severity", "risk_score", "service_auth",
                    "service_tls", "first_seen", "last_seen"))


def _service_port_groups(rows: DataFrame) -> DataFrame:
    keys = ["service_name", "service_product", "dst_port"]
    return (rows.groupBy(*keys)
            .agg(nd("asset_id").alias("exposed_assets"), nd("exposure_id").alias("exposure_count"),
                 F.avg(F.col("severity")).alias("avg_severity"), F.sum(F.col("risk_score")).alias("total_risk_score"))
            .orderBy(*desc("total_risk_score"), *asc(*keys)))


def services_without_auth(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                          office: str | None = None) -> DataFrame:
    """Active services that need no authentication."""
    rows = active(for_office(current, office), as_of).filter(F.col("service_auth") == "not_required")
    return _service_port_groups(rows)


def services_without_tls(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                         office: str | None = None) -> DataFrame:
    """Active services known to run without TLS (unknown TLS does not count)."""
    rows = active(for_office(current, office), as_of).filter(F.col("service_tls") == F.lit(False))
    return _service_port_groups(rows)


def _scanned_and_active(events: DataFrame, current: DataFrame, as_of: dt.datetime, office: str | None,
                        cols: list[str]) -> DataFrame:
    scanned = recent(for_office(events, office), as_of, 30).select(*cols, F.lit(False).alias("_active"))
    act_cols = [F.col(c) if c == "asset_id" else F.lit(None).cast(
        "boolean" if c == "asset_managed" else "string").alias(c) for c in cols]
    act = active(for_office(current, office), as_of).select(*act_cols, F.lit(True).alias("_active"))
    return scanned.unionByName(act)


def asset_coverage(events: DataFrame, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   office: str | None = None) -> DataFrame:
    """How many recently scanned assets are exposed, managed and unmanaged.

    Per asset, one aggregation tells whether it was scanned and whether it is
    active, which replaces a distinct-then-left-join plan by a single shuffle.
    """
    rows = _scanned_and_active(events, current, as_of, office, ["asset_id", "asset_managed"])
    per_asset = rows.groupBy("asset_id").agg(
        F.count_if(~F.col("_active")).alias("_scanned"), F.count_if(F.col("_active")).alias("_act"),
        F.count_if(~F.col("_active") & (F.col("asset_managed") == F.lit(True))).alias("_m"),
        F.count_if(~F.col("_active") & (F.col("asset_managed") == F.lit(False))).alias("_u"))
    scanned = per_asset.filter(F.col("_scanned") > 0)
    agg = scanned.agg(F.count(F.lit(1)).alias("total_scanned_assets"),
                      F.count_if(F.col("_act") > 0).alias("exposed_assets"),
                      F.count_if(F.col("_m") > 0).alias("managed_assets"),
                      F.count_if(F.col("_u") > 0).alias("unmanaged_assets"))
    return agg.select("total_scanned_assets", "exposed_assets",
                      pct(F.col("exposed_assets"), F.col("total_scanned_assets")).alias("exposure_rate_pct"),
                      "managed_assets", "unmanaged_assets")


def asset_inventory(events: DataFrame, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    office: str | None = None) -> DataFrame:
    """Every recently scanned asset marked Exposed or Clean with its active totals."""
    inventory = recent(for_office(events, office), as_of, 30).select(*_MACHINE5).distinct()
    totals = (active(for_office(current, office), as_of).groupBy("asset_id")
              .agg(nd("exposure_id").alias("_count"), F.sum(F.col("risk_score")).alias("_risk"), F.max(F.col("severity")).alias("_sev"),
                   F.lit(True).alias("_matched")))
    joined = inventory.join(totals, "asset_id", "left")
    return (joined.orderBy(*desc("_risk", "_count"), *asc(*_MACHINE5))
            .select(*_MACHINE5,
                    F.when(F.col("_matched"), F.lit("Exposed")).otherwise(F.lit("Clean")).alias("status"),
                    F.coalesce(F.col("_count"), F.lit(0).cast("long")).alias("exposure_count"),
                    F.coalesce(F.col("_risk"), F.lit(0.0)).alias("total_risk_score"),
                    F.coalesce(F.col("_sev"), F.lit(0)).alias("max_severity")))


def exposure_by_os(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   office: str | None = None) -> DataFrame:
    """Per operating system: recently seen assets, how many are exposed, severity and risk."""
    rows = for_office(current, office).filter(F.col("last_seen") >= since(as_of, 30))
    return (rows.groupBy("asset_os")
            .agg(nd("asset_id").alias("asset_count"),
                 nd_if(F.col("status").isin("open", "observed"), "asset_id").alias("exposed_assets"),
                 nd("exposure_id").alias("total_exposures"), F.avg(F.col("severity")).alias("avg_severity"),
                 F.sum(F.col("risk_score")).alias("total_risk_score"))
            .orderBy(*desc("total_risk_score"), *asc("asset_os")))


def critical_exposures(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       office: str | None = None) -> DataFrame:
    """Every active critical exposure with its age and dwell."""
    rows = active(for_office(current, office), as_of).filter(F.col("severity") >= 90).select(
        "exposure_id", "exposure_class", "asset_id", "asset_hostname", "asset_ip", "dst_port", "protocol",
        "service_name", "service_product", "severity", "risk_score", "first_seen", "last_seen",
        days(age_us(as_of)).alias("age_days"), days(span_us("first_seen", "last_seen")).alias("dwell_time_days"),
        "office_id")
    return rows.orderBy(*desc("severity", "risk_score", "age_days"), *asc("office_id", "exposure_id")).drop("office_id")


def high_exposures(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   office: str | None = None) -> DataFrame:
    """Every active exposure of severity 70 to 89 with its age."""
    rows = active(for_office(current, office), as_of).filter((F.col("severity") >= 70) & (F.col("severity") <= 89)).select(
        "exposure_id", "exposure_class", "asset_id", "asset_hostname", "asset_ip", "dst_port", "protocol",
        "service_name", "severity", "risk_score", "first_seen", "last_seen",
        days(age_us(as_of)).alias("age_days"), "office_id")
    return rows.orderBy(*desc("severity", "risk_score", "age_days"), *asc("office_id", "exposure_id")).drop("office_id")


def oldest_unresolved(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                      office: str | None = None, limit: int = 50) -> DataFrame:
    """The oldest live exposures of severity 70 or more."""
    rows = live(for_office(current, office)).filter(F.col("severity") >= 70)
    return (rows.orderBy(*asc("first_seen", "office_id", "exposure_id")).limit(limit)
            .select("exposure_id", "exposure_class", "asset_id", "asset_hostname", "asset_ip", "dst_port",
                    "service_name", "severity", "risk_score", "first_seen", "last_seen",
                    days(age_us(as_of)).alias("age_days"),
                    days(span_us("first_seen", "last_seen")).alias("dwell_time_days")))


def recently_discovered(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                        office: str | None = None) -> DataFrame:
    """Live exposures first seen in the last seven days."""
    rows = live(for_office(current, office)).filter(F.col("first_seen") >= since(as_of, 7))
    return (rows.orderBy(*desc("first_seen", "severity"), *asc("office_id", "exposure_id"))
            .select("exposure_id", "exposure_class", "asset_id", "asset_hostname", "asset_ip", "dst_port",
                    "protocol", "service_name", "severity", "risk_score", "first_seen", "last_seen"))


def recently_resolved(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                      office: str | None = None) -> DataFrame:
    """Exposures closed and last seen in the last 30 days."""
    rows = closed(for_office(current, office)).filter(F.col("last_seen") >= since(as_of, 30))
    return (rows.orderBy(*desc("last_seen"), *asc("office_id", "exposure_id"))
            .select("exposure_id", "exposure_class", "asset_id", "asset_hostname", "dst_port", "severity",
                    "first_seen", "last_seen",
                    days(span_us("first_seen", "last_seen")).alias("time_to_remediation_days")))


def daily_activity(events: DataFrame, current: DataFrame | None = None, as_of: dt.datetime = DEFAULT_AS_OF,
                   office: str | None = None) -> DataFrame:
    """Daily openings, resolutions and suppressions of the last 30 days."""
    rows = recent(for_office(events, office), as_of, 30).filter(
        F.col("event_action").isin("exposure_opened", "exposure_resolved", "exposure_suppressed"))
    return (rows.groupBy(utc_date("timestamp").alias("date"), "event_action")
            .agg(F.count(F.lit(1)).alias("event_count"), nd("exposure_id").alias("unique_exposures"),
                 nd("asset_id").alias("affected_assets"), F.avg(F.col("severity")).alias("avg_severity"))
            .orderBy(F.col("date").desc(), *asc("event_action")))


def live_dwell_by_class(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                        office: str | None = None) -> DataFrame:
    """Dwell of live exposures per class: mean, exact median, extremes, severity, risk."""
    rows = sane(live(for_office(current, office))).withColumn("_us", span_us("first_seen", "last_seen"))
    us = F.col("_us")
    agg = rows.groupBy("exposure_class").agg(
        F.count(F.lit(1)).alias("exposure_count"), avg_days(us).alias("avg_dwell_days"),
        F.min(us).alias("_min"), F.max(us).alias("_max"), F.avg(F.col("severity")).alias("avg_severity"),
        F.sum(F.col("risk_score")).alias("total_risk_score"))
    med = exact_median(rows, ["exposure_class"], "_us", "_med")
    out = agg.join(med, agg["exposure_class"].eqNullSafe(med["exposure_class"]), "left").select(
        agg["exposure_class"], "exposure_count", "avg_dwell_days", days(F.col("_med")).alias("median_dwell_days"),
        days(F.col("_min")).alias("min_dwell_days"), days(F.col("_max")).alias("max_dwell_days"),
        "avg_severity", "total_risk_score")
    return out.orderBy(*desc("avg_dwell_days"), *asc("exposure_class"))


def longest_dwelling(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                     office: str | None = None, limit: int = 50) -> DataFrame:
    """The live exposures with the longest span between first and last sighting."""
    rows = live(for_office(current, office)).filter(
        F.col("first_seen").isNotNull() & F.col("last_seen").isNotNull()).withColumn(
        "_us", span_us("first_seen", "last_seen"))
    return (rows.orderBy(F.col("_us").desc(), *asc("office_id", "exposure_id")).limit(limit)
            .select("exposure_id", "exposure_class", "asset_id", "asset_hostname", "dst_port", "severity",
                    "risk_score", "first_seen", "last_seen", days(F.col("_us")).alias("dwell_time_days"),
                    days(age_us(as_of)).alias("age_days")))


def live_hours_by_band(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       office: str | None = None) -> DataFrame:
    """Exposure hours of live exposures per band, plain and risk-weighted."""
    rows = (sane(live(for_office(current, office))).withColumn("_us", span_us("first_seen", "last_seen"))
            .withColumn("severity_band", severity_band()))
    us = F.col("_us")
    return (rows.groupBy("severity_band")
            .agg(F.count(F.lit(1)).alias("exposure_count"), sum_hours(us).alias("total_exposure_hours"),
                 sum_days(us).alias("total_exposure_days"), avg_hours(us).alias("avg_exposure_hours"),
                 risk_weighted_hours().alias("risk_weighted_exposure_hours"))
            .orderBy(*desc("risk_weighted_exposure_hours"), *asc("severity_band")))


def by_direction(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                 office: str | None = None) -> DataFrame:
    """Active exposures per network direction."""
    return (active(for_office(current, office), as_of).groupBy("network_direction")
            .agg(nd("exposure_id").alias("exposure_count"), nd("asset_id").alias("affected_assets"),
                 F.avg(F.col("severity")).alias("avg_severity"), F.sum(F.col("risk_score")).alias("total_risk_score"), *band_counts(2))
            .orderBy(*desc("total_risk_score"), *asc("network_direction")))


def by_transport(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                 office: str | None = None) -> DataFrame:
    """Active exposures per transport and protocol."""
    return (active(for_office(current, office), as_of).groupBy("transport", "protocol")
            .agg(nd("exposure_id").alias("exposure_count"), nd("asset_id").alias("affected_assets"),
                 nd("dst_port").alias("unique_ports"), F.avg(F.col("severity")).alias("avg_severity"),
                 F.sum(F.col("risk_score")).alias("total_risk_score"))
            .orderBy(*desc("total_risk_score", "exposure_count"), *asc("transport", "protocol")))


def public_facing(events: DataFrame | None, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                  office: str | None = None) -> DataFrame:
    """Active exposures whose direction is inbound or unknown."""
    rows = active(for_office(current, office), as_of).filter(F.col("network_direction").isin("inbound", "unknown"))
    return (rows.orderBy(*desc("severity", "risk_score"), *asc("office_id", "exposure_id"))
            .select("exposure_id", "exposure_class", "asset_id", "asset_hostname", "dst_ip", "dst_port", "protocol",
                    "network_direction", "service_name", "severity", "risk_score", "first_seen", "last_seen"))


def executive_summary(events: DataFrame, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                      office: str | None = None) -> DataFrame:
    """One row: active exposures, exposed share, risk, bands and seven-day net change.

    The three inputs (ACTIVE, 30 and 7 days of history) are tagged and unioned
    into one aggregation; no join is needed to line the figures up.
    """
    cols = ["exposure_id", "asset_id", "severity", "risk_score", "event_action"]
    act = active(for_office(current, office), as_of).select(
        "exposure_id", "asset_id", "severity", "risk_score", F.lit(None).cast("string").alias("event_action"),
        F.lit("a").alias("_side"), F.lit(False).alias("_in7"))
    hist = recent(for_office(events, office), as_of, 30).select(
        *cols, F.lit("e").alias("_side"), (F.col("timestamp") >= since(as_of, 7)).alias("_in7"))
    rows = act.unionByName(hist)
    is_a = F.col("_side") == "a"
    in7 = (F.col("_side") == "e") & F.col("_in7")
    agg = rows.agg(
        nd_if(is_a, "exposure_id").alias("total_exposures"),
        nd_if(is_a, "asset_id").alias("exposed_assets"),
        nd_if(~is_a, "asset_id").alias("total_scanned_assets"),
        F.sum(F.when(is_a, F.col("risk_score"))).alias("total_risk_score"),
        nd_if(is_a & is_critical(), "exposure_id").alias("critical"),
        nd_if(is_a & is_high(), "exposure_id").alias("high"),
        nd_if(is_a & is_medium(), "exposure_id").alias("medium"),
        nd_if(is_a & is_low(), "exposure_id").alias("low"),
        nd_if(in7 & (F.col("event_action") == "exposure_opened"), "exposure_id").alias("new_last_7d"),
        nd_if(in7 & (F.col("event_action") == "exposure_resolved"), "exposure_id").alias("resolved_last_7d"))
    return agg.select(
        "total_exposures", "exposed_assets", "total_scanned_assets",
        pct(F.col("exposed_assets"), F.col("total_scanned_assets")).alias("exposure_rate_pct"),
        "total_risk_score",
        ratio2(F.col("total_risk_score"), F.col("total_exposures")).alias("avg_risk_per_exposure"),
        "critical", "high", "medium", "low", "new_last_7d", "resolved_last_7d",
        (F.col("new_last_7d") - F.col("resolved_last_7d")).alias("net_change_7d"))


def machine_profile(events: DataFrame | None, current: DataFrame, asset_id: str,
                    as_of: dt.datetime = DEFAULT_AS_OF, office: str | None = None) -> DataFrame:
    """All live exposures of one machine with service details and dwell."""
    rows = live(for_office(current, office)).filter(F.col("asset_id") == F.lit(asset_id))
    return (rows.orderBy(*desc("severity", "risk_score"), *asc("office_id", "exposure_id"))
            .select("exposure_id", "exposure_class", "status", "severity", "risk_score", "dst_ip", "dst_port",
                    "protocol", "service_name", "service_product", "service_version", "first_seen", "last_seen",
                    days(span_us("first_seen", "last_seen")).alias("dwell_time_days")))


OFFICE_REPORTS = {
    "office_overview": office_overview,
    "office_daily_trend": office_daily_trend,
    "office_weekly_trend": office_weekly_trend,
    "machines_by_risk": machines_by_risk,
    "machines_by_count": machines_by_count,
    "top_ports": top_ports,
    "high_risk_ports": high_risk_ports,
    "port_detail": port_detail,
    "unknown_ports": unknown_ports,
    "office_class_prevalence": office_class_prevalence,
    "office_class_incidence": office_class_incidence,
    "class_weekly_trend": class_weekly_trend,
    "service_summary": service_summary,
    "service_detail": service_detail,
    "services_without_auth": services_without_auth,
    "services_without_tls": services_without_tls,
    "asset_coverage": asset_coverage,
    "asset_inventory": asset_inventory,
    "exposure_by_os": exposure_by_os,
    "critical_exposures": critical_exposures,
    "high_exposures": high_exposures,
    "oldest_unresolved": oldest_unresolved,
    "recently_discovered": recently_discovered,
    "recently_resolved": recently_resolved,
    "daily_activity": daily_activity,
    "live_dwell_by_class": live_dwell_by_class,
    "longest_dwelling": longest_dwelling,
    "live_hours_by_band": live_hours_by_band,
    "by_direction": by_direction,
    "by_transport": by_transport,
    "public_facing": public_facing,
    "executive_summary": executive_summary,
}
