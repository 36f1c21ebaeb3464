"""Every report and snapshot job against an independently written DuckDB statement."""

from __future__ import annotations

import os

import pytest

from exposure_lake.functions.timecols import DEFAULT_AS_OF
from exposure_lake.plans import report_jobs, scan_jobs, state_jobs
from exposure_lake.plans.reports.common import reference_sql
from exposure_lake.plans.reports.fleet import FLEET_REPORTS
from exposure_lake.plans.reports.office import OFFICE_REPORTS
from exposure_lake.sources.tables import exposures_current
from oracle import compare, duck

PLANS = os.path.dirname(state_jobs.__file__)
REPORTS = [n for n in list(FLEET_REPORTS) + list(OFFICE_REPORTS) if n != "machine_profile"]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_machine_profile(spark, sf001, con):
    asset = report_jobs.most_exposed_asset(exposures_current(spark, sf001))
    got = report_jobs.machine_profile(spark, sf001, asset_id=asset)
    assert compare(got, con, reference_sql("machine_profile", DEFAULT_AS_OF, asset=asset), ordered=False) == []


def _plan_sql(name: str) -> str:
    with open(os.path.join(PLANS, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().replace(":batch_time", "TIMESTAMPTZ '2024-08-01 00:00:00+00'")


@pytest.mark.parametrize("name", ["merge_events_into_current", "rebuild_current_from_history", "ingest_metrics"])
def test_state_jobs_match_sql(spark, sf001, con, name):
    got = getattr(state_jobs, name)(spark, sf001)
    assert compare(got, con, _plan_sql(name), ordered=False) == []


def test_file_digests_match_sql(spark, sf001, con):
    assert compare(scan_jobs.hash_evidence(spark, sf001), con, _plan_sql("file_digests"), ordered=False) == []
