"""Machines behind assets and rolling counts, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from exposure_lake.plans.asset_jobs import daily_reach, rolling_reach, same_machines

CURRENT = "office_id string, asset_id string, asset_hostname string, asset_ip string, asset_mac string, exposure_id string, status string"


def test_chains_of_identifiers_are_one_machine(spark):
    chain = [("o1", f"a{i:02}", f"name{i}", f" NAME{i + 1} ", None, f"x{i}", "open") for i in range(20)]
    rows = chain + [
        ("o1", "b1", None, "10.0.0.1", "  ", "x1", "observed"), ("o1", "b2", "", "10.0.0.1", " ", "x1", "open"),  # one exposure seen twice
        ("o1", "c", None, None, None, "x9", "resolved"), ("o2", "a00", "name1", None, None, "x1", "open"), ("o1", "a00", "name0", None, None, "x0", "open")]
    got = {(r.office_id, r.asset_id): (r.machine_id, r.machine_assets, r.live_exposures) for r in same_machines(spark.createDataFrame(rows, CURRENT)).collect()}
    expected = {("o1", f"a{i:02}"): ("a00", 20, 20) for i in range(20)}
    expected |= {("o1", "b1"): ("b1", 2, 1), ("o1", "b2"): ("b1", 2, 1), ("o1", "c"): ("c", 1, 0), ("o2", "a00"): ("a00", 1, 1)}
    assert got == expected
    assert same_machines(spark.createDataFrame([], CURRENT)).count() == 0


def test_rolling_counts_stay_close_to_exact_ones(spark):
    rng, start = random.Random(4), dt.datetime(2024, 1, 1)
    days = [d for d in range(100) if not 20 < d < 60]
    rows = [(start + dt.timedelta(days=rng.choice(days), hours=rng.randrange(24)), rng.choice(["o1", "o1", "o2"]), f"a{rng.randrange(900)}") for _ in range(6000)]
    rows.append((start + dt.timedelta(days=99), "o1", "a1"))
    history = spark.createDataFrame(rows, "timestamp timestamp, office_id string, asset_id string")
    early = history.where("timestamp < '2024-02-01'")
    daily = daily_reach(early).union(daily_reach(history.where("timestamp >= '2024-02-01'"))).union(daily_reach(early.limit(100)))  # some rows twice
    got = {(r.day, r.office_id): (r.assets_7d, r.assets_30d) for r in rolling_reach(daily).collect()}
    expected = {}
    for i in range(100):
        day = (start + dt.timedelta(days=i)).date()
        for office in ("o1", "o2", None):
            week, month = ({a for t, o, a in rows if office in (o, None) and 0 <= (day - t.date()).days < n} for n in (7, 30))
            if month:
                expected[day, office] = len(week), len(month)
    assert got.keys() == expected.keys()
    assert all(abs(found - exact) <= 0.1 * exact for k in got for found, exact in zip(got[k], expected[k]))
