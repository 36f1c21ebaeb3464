"""Comparisons between scans and stored rows, on files and rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from exposure_lake.plans.history_jobs import episodes
from exposure_lake.plans.trace_jobs import latest_files, missing_exposures, port_changes
from exposure_lake.sources import scans
from exposure_lake.sources.adapters import screened_files
from scanfiles import files_df, nmap_doc

START = dt.datetime(2024, 1, 1)
RANGES = '<scaninfo protocol="tcp" services="22,80-90,x"/><scaninfo protocol="udp" services="53"/>'


def _host(ip: str, ports: str, state: str | None = "up") -> str:
    status = f'<status state="{state}"/>' if state else ""
    return f'<host>{status}<address addr="{ip}" addrtype="ipv4"/><ports>{ports}</ports></host>'


def _port(number: int, product: str = "", state: str = "open") -> str:
    return f'<port protocol="tcp" portid="{number}"><state state="{state}"/><service name="s" product="{product}"/></port>'


@pytest.fixture(scope="module")
def host_scans(spark):
    """Scans of one host, an hour apart; the last file can't be loaded."""
    hosts = [_host("10.0.0.1", _port(22, "A") + _port(8080)), _host("10.0.0.1", _port(22, "B") + _port(85)), _host("10.0.0.1", _port(22), state="down"),
             _host("10.0.0.1", _port(85, state="closed"), state=None), _host("10.0.0.1", _port(22, "B")), _host("10.0.0.1", _port(99999))]
    rows = [(i, f"{i}.xml", "o1", "nmap", nmap_doc(RANGES + h, start=str(1_704_067_200 + 3600 * i))) for i, h in enumerate(hosts)]
    return scans.nmap_host_scans(scans.parse_nmap(screened_files(files_df(spark, rows)))).cache()


def test_exposures_are_missing_only_where_a_scan_looked(spark, host_scans):
    rows = [("closed", "tcp", 85, "open", 1), ("still open later", "tcp", 22, "open", 0), ("never tried again", "tcp", 8080, "open", 0), ("udp", "udp", 53, "observed", 3),
            ("seen last", "tcp", 85, "open", 9), ("resolved", "tcp", 85, "resolved", 1), ("no port", "tcp", None, "open", 1)]
    current = spark.createDataFrame(
        [(i, "o1", i, "a", "10.0.0.1", port, transport, 50, START + dt.timedelta(hours=hour), status) for i, transport, port, status, hour in rows],
        "id string, office_id string, exposure_id string, asset_id string, dst_ip string, dst_port int, transport string, severity int, last_seen timestamp, status string")
    got = {r.id: (r.covering_scans, r.missing_since) for r in missing_exposures(current, host_scans).collect()}
    assert got == {"closed": (2, START + dt.timedelta(hours=3)), "udp": (1, START + dt.timedelta(hours=4))}


def test_ports_change_between_scans(host_scans):
    got = {(r.port, r.file_id): (r.change, r.old_service_product, r.new_service_product, r.previous_at.hour) for r in port_changes(host_scans).collect()}
    assert got == {(22, 1): ("service", "A", "B", 0), (22, 3): ("closed", "B", None, 1), (22, 4): ("opened", None, "B", 3),
                   (85, 1): ("opened", None, "", 0), (85, 3): ("closed", "", None, 1)}


def test_events_are_traced_to_the_latest_file_before_them(spark):
    rng = random.Random(6)

    def at():
        return START + dt.timedelta(hours=rng.randrange(0, 240, 6))
    files = [(i, f"{i}.xml", rng.choice("ab"), rng.choice("st"), at()) for i in range(60)]
    events = [(f"e{i}", rng.choice("abc"), rng.choice("st"), at()) for i in range(200)]
    found = latest_files(spark.createDataFrame(events, "event_id string, office_id string, scanner_id string, created_at timestamp"),
                         spark.createDataFrame(files, "file_id long, path string, office_id string, scanner_id string, landed_at timestamp")).collect()
    got = {r.event_id: (r.file_id, r.path, r.landed_at) for r in found}
    for event_id, office, scanner, created in events:
        before = [(landed, i, path) for i, path, o, s, landed in files if (o, s) == (office, scanner) and landed <= created]
        landed, i, path = max(before, default=(None, None, None))
        assert got.pop(event_id) == (i, path, landed)
    assert not got


def test_reopened_exposures_have_an_episode_each(spark):
    told = ["suppressed", "open", "observed", "other", "resolved", "resolved", "observed", "suppressed", "open", "open"]
    rows = [("o1", "x", START + dt.timedelta(days=i), 100 - i, f"class{i}", status) for i, status in enumerate(told)]  # they arrived in reverse
    rows += [("o2", "x", START, 2, "b", "resolved"), ("o2", "x", START, 1, "a", "open"), ("o3", "x", START, 1, "a", "resolved")]
    history = spark.createDataFrame(rows, "office_id string, exposure_id string, timestamp timestamp, arrival_seq long, exposure_class string, exposure_status string")
    got = [tuple(r)[:1] + tuple(r)[2:4] + tuple(r)[6:] for r in episodes(history).orderBy("office_id", "episode").collect()]
    assert got == [("o1", 1, "class1", "resolved", 3.0, 2), ("o1", 2, "class6", "suppressed", 1.0, 1), ("o1", 3, "class8", "still_open", None, 2), ("o2", 1, "a", "resolved", 0.0, 1)]
