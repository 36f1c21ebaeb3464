"""Report jobs: each reads the stored tables from a folder and runs one report.

Every job is ``job(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame``; the
folder holds ``exposure_events.parquet`` and ``exposures_current.parquet``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_lake.functions.timecols import DEFAULT_AS_OF
from exposure_lake.plans.reports import fleet, office
from exposure_lake.session import ensure_utc
from exposure_lake.sources.tables import exposure_events, exposures_current


def _job(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    def job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
        ensure_utc(spark)
        return report(exposure_events(spark, tables_dir), exposures_current(spark, tables_dir), as_of=as_of)

    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


new_by_office = _job(fleet.new_by_office)
new_by_office_action = _job(fleet.new_by_office_action)
new_daily_trend = _job(fleet.new_daily_trend)
active_by_status = _job(fleet.active_by_status)
active_by_office = _job(fleet.active_by_office)
active_detail = _job(fleet.active_detail)
endpoint_rate = _job(fleet.endpoint_rate)
endpoint_rate_by_office = _job(fleet.endpoint_rate_by_office)
exposed_endpoints = _job(fleet.exposed_endpoints)
class_incidence = _job(fleet.class_incidence)
class_prevalence = _job(fleet.class_prevalence)
class_distribution = _job(fleet.class_distribution)
top_risky_offices = _job(fleet.top_risky_offices)
top_offices_by_incidence = _job(fleet.top_offices_by_incidence)
weekly_risk_by_office = _job(fleet.weekly_risk_by_office)
dwell_detail = _job(fleet.dwell_detail)
dwell_by_class = _job(fleet.dwell_by_class)
dwell_by_office = _job(fleet.dwell_by_office)
time_to_remediation = _job(fleet.time_to_remediation)
hours_by_office = _job(fleet.hours_by_office)
hours_by_class = _job(fleet.hours_by_class)
hours_by_band = _job(fleet.hours_by_band)
risk_time_matrix = _job(fleet.risk_time_matrix)
top_unknown_ports = _job(fleet.top_unknown_ports)
exposure_lifecycle = _job(fleet.exposure_lifecycle)
asset_risk_profile = _job(fleet.asset_risk_profile)

office_overview = _job(office.office_overview)
office_daily_trend = _job(office.office_daily_trend)
office_weekly_trend = _job(office.office_weekly_trend)
machines_by_risk = _job(office.machines_by_risk)
machines_by_count = _job(office.machines_by_count)
top_ports = _job(office.top_ports)
high_risk_ports = _job(office.high_risk_ports)
port_detail = _job(office.port_detail)
unknown_ports = _job(office.unknown_ports)
office_class_prevalence = _job(office.office_class_prevalence)
office_class_incidence = _job(office.office_class_incidence)
class_weekly_trend = _job(office.class_weekly_trend)
service_summary = _job(office.service_summary)
service_detail = _job(office.service_detail)
services_without_auth = _job(office.services_without_auth)
services_without_tls = _job(office.services_without_tls)
asset_coverage = _job(office.asset_coverage)
asset_inventory = _job(office.asset_inventory)
exposure_by_os = _job(office.exposure_by_os)
critical_exposures = _job(office.critical_exposures)
high_exposures = _job(office.high_exposures)
oldest_unresolved = _job(office.oldest_unresolved)
recently_discovered = _job(office.recently_discovered)
recently_resolved = _job(office.recently_resolved)
daily_activity = _job(office.daily_activity)
live_dwell_by_class = _job(office.live_dwell_by_class)
longest_dwelling = _job(office.longest_dwelling)
live_hours_by_band = _job(office.live_hours_by_band)
by_direction = _job(office.by_direction)
by_transport = _job(office.by_transport)
public_facing = _job(office.public_facing)
executive_summary = _job(office.executive_summary)


def most_exposed_asset(current: DataFrame) -> str | None:
    """The asset with the most live exposures (ties by asset id), or None."""
    row = (current.filter(F.col("status").isin("open", "observed")).groupBy("asset_id")
           .agg(F.count_distinct("exposure_id").alias("n"))
           .orderBy(F.col("n").desc(), F.col("asset_id").asc_nulls_last()).select("asset_id").first())
    return None if row is None else row["asset_id"]


def machine_profile(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    asset_id: str | None = None) -> DataFrame:
    """Profile of one machine; by default the machine with the most live exposures."""
    ensure_utc(spark)
    current = exposures_current(spark, tables_dir)
    chosen = asset_id if asset_id is not None else most_exposed_asset(current)
    return office.machine_profile(None, current, asset_id=chosen if chosen is not None else "", as_of=as_of)
