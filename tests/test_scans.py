"""Scanner file rules on small files built here, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from exposure_lake.operators.endpoints import resolve_endpoints
from exposure_lake.operators.identity import dedupe_key, event_id, exposure_id
from exposure_lake.sources import scans
from exposure_lake.sources.adapters import normalize, observations, screened_files
from scanfiles import files_df, host, nmap_doc, port

BATCH = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)
SSH = '<service name="ssh" product="OpenSSH" version="9.6"/>'


def _screen(spark, rows):
    out = screened_files(files_df(spark, rows)).select("file_id", "scanner", "accepted", "reason").collect()
    return {r.file_id: r for r in out}


def test_screen_rules(spark):
    ok_host = host([("10.0.0.1", "ipv4")], port("22", service=SSH))
    deep = "<a>" * 50 + "</a>" * 50
    too_deep = "<a>" * 51 + "</a>" * 51
    rows = [
        (1, "p/1.xml", "o1", "nmap", nmap_doc(ok_host)),
        (2, "p/2.xml", "o1", "nmap", nmap_doc(ok_host, prolog='<!DOCTYPE nmaprun [<!ENTITY x "boom">]>')),
        (3, "p/3.xml", "o1", "nmap", nmap_doc(ok_host, prolog="<!DOCTYPE nmaprun>")),
        (4, "p/4.xml", "o1", "nmap", nmap_doc(deep)),
        (5, "p/5.xml", "o1", "nmap", nmap_doc(too_deep)),
        (6, "p/6.xml", "o1", "nmap", nmap_doc(ok_host, root="scanrun")),
        (7, "p/7.xml", "o1", "nmap", nmap_doc(ok_host) + "<junk/>"),
        (8, "p/8.xml", "o1", " NMAP ", nmap_doc(ok_host)),
        (9, "p/9.xml", "o1", None, nmap_doc(ok_host)),
        (10, "p/10.json", "o1", "nuclei", "[]"),
        (11, "p/11.json", "o1", "Nuclei", '{"template-id": "x"}'),
        (12, "p/12.json", "o1", "nuclei", '[{"host": "http://a", "host": "http://b"}]'),
        (13, "p/13.json", "o1", "nuclei", '[{"host": "http://a"'),
        (14, "p/14.bin", "o1", "masscan", "anything"),
        (15, "p/15.xml", "o1", "nmap", ""),
        (16, "p/16.xml", "o1", "nmap", b"<nmaprun>\xff\xfe</nmaprun>"),
        (17, "p/17.xml", "o1", "nmap", nmap_doc(ok_host)[:40]),
    ]
    got = _screen(spark, rows)
    accepted = {k for k, r in got.items() if r.accepted}
    assert accepted == {1, 3, 4, 8, 9, 10}
    for k, r in got.items():
        assert (r.reason is None) == r.accepted
    assert got[8].scanner == "nmap" and got[9].scanner == "nmap" and got[11].scanner == "nuclei"
    assert got[14].scanner is None
    assert "entity" in got[2].reason and "deeper" in got[5].reason and "nmaprun" in got[6].reason


def test_size_limit(spark):
    big = "<nmaprun>" + " " * (10 * 1024 * 1024) + "</nmaprun>"
    got = _screen(spark, [(1, "p/big.xml", "o1", "nmap", big)])
    assert not got[1].accepted and "larger" in got[1].reason


def test_nmap_ports_and_assets(spark):
    h1 = host([("fd00::6d", "ipv6"), ("10.0.0.109", "ipv4"), ("02:AA", "mac"), ("06:BB", "mac")],
              port("22", service=SSH)
              + port("443", state="open|filtered")
              + port("80", state=None)
              + port("443", proto="sctp", service='<service name="http" tunnel="ssl"/>')
              + port("8443", service='<service name="http" tunnel="tls"/>')
              + port("9100")
              + port("23", state="closed"), hostname="NAS-1.corp")
    h2 = host([("02:CC", "mac")], port("22", service=SSH))
    h3 = host([("", "ipv4"), ("10.0.0.7", "ipv4")], "")
    rows = [(1, "p/1.xml", "o1", "nmap", nmap_doc(h1 + h2 + h3)),
            (2, "p/2.xml", "o1", "nmap", nmap_doc(h1, start=None)),
            (3, "p/3.xml", "o1", "nmap", nmap_doc(host([("10.0.0.2", "ipv4")], port("22") + port("x", "closed")))),
            (4, "p/4.xml", "o1", "nmap", nmap_doc(h1, start="12.5")),
            (5, "p/5.xml", "o1", "nmap", nmap_doc(host([("10.0.0.2", "ipv4")], port("70000")))),
            (6, "p/6.xml", "o1", "nmap", nmap_doc(host([("02:CC", "mac")], port("x")) + host([("10.0.0.3", "ipv4")], port("22")), start=""))]
    parsed = scans.parse_nmap(screened_files(files_df(spark, rows)))
    errors = {r.file_id: r.file_error for r in parsed.select("file_id", "file_error").collect()}
    assert [i for i, error in sorted(errors.items()) if error] == [4, 5]
    hosts = scans.nmap_hosts(parsed)
    assets = {(r.file_id, r.item): r for r in hosts.collect()}
    assert set(assets) == {(1, 0), (1, 2), (2, 0), (3, 0), (6, 1)}
    assert assets[(1, 0)].asset_ip == "fd00::6d" and assets[(1, 0)].asset_mac == "06:BB"
    assert assets[(1, 0)].asset_hostname == "NAS-1.corp" and assets[(1, 0)].open_ports == 4
    assert assets[(1, 2)].asset_ip == "10.0.0.7" and assets[(1, 2)].open_ports == 0
    ports = {(r.file_id, r.item, r.sub): r for r in scans.nmap_ports(parsed, BATCH).collect()}
    assert sorted(k for k in ports if k[0] == 1) == [(1, 0, 0), (1, 0, 3), (1, 0, 4), (1, 0, 5)]
    ssh, sctp, tls_other, bare = ports[(1, 0, 0)], ports[(1, 0, 3)], ports[(1, 0, 4)], ports[(1, 0, 5)]
    assert ssh.tls is None and ssh.transport == "tcp" and ssh.service_product == "OpenSSH"
    assert sctp.transport == "udp" and sctp.tls is True
    assert tls_other.tls is False
    assert bare.service_name == "unknown" and bare.service_product is None
    assert ssh.scan_time == dt.datetime(2024, 1, 10, 12, 15, 3)
    assert ports[(2, 0, 0)].scan_time == ports[(6, 1, 0)].scan_time == dt.datetime(2024, 8, 1)
    assert ssh.scanner_version == "7.94"


NUCLEI = """[
 {"template-id": "mysql-detect", "info": {"severity": "HIGH", "tags": ["MySQL"]},
  "host": "tcp://user:pw@10.0.0.5:3306", "extracted-results": ["MySQL 8.0.33"], "timestamp": "20240113T103000"},
 {"info": {}, "host": "http://Web.Example.com/x", "timestamp": "not a time"},
 {"template-id": null, "info": {"severity": "low"}, "host": "http://10.0.0.6"},
 {"template-id": "a", "info": {"severity": "low"}, "host": "10.0.0.1:22"},
 42,
 {"template-id": "b", "info": {"tags": ["exposure"]}, "host": "https://10.0.0.8",
  "extracted-results": [""], "timestamp": "2024-02-01T10:00:00+02:00"},
 {"template-id": "c", "info": null, "host": "http://10.0.0.9"},
 {"template-id": "grafana-dashboard", "info": {"severity": "info", "tags": null}, "host": "http://10.0.0.9"}
]"""


def test_nuclei_findings(spark):
    screened = screened_files(files_df(spark, [(1, "p/n.json", "o1", "nuclei", NUCLEI)]))
    found = {r.item: r for r in scans.nuclei_findings(screened, BATCH).collect()}
    assert sorted(found) == [0, 1, 2, 3, 5, 6, 7]
    kept = {k for k, r in found.items() if r.drop_reason is None}
    assert kept == {0, 1, 5}
    first = found[0]
    assert first.severity_label == "HIGH" and first.tags == ["MySQL"] and first.finding_type == "unknown"
    assert first.found_at == dt.datetime(2024, 1, 13, 10, 30)
    assert first.first_result == "MySQL 8.0.33"
    second = found[1]
    assert second.template_id == "unknown" and second.severity_label == "info" and second.tags == []
    assert second.found_at == dt.datetime(2024, 8, 1)
    assert found[5].first_result is None and found[5].found_at == dt.datetime(2024, 2, 1, 8, 0)
    obs = {r.item: r for r in observations(normalize(screened, BATCH)).collect()}
    assert obs[0].exposure_class == "db_exposed" and obs[0].severity == 90
    assert obs[0].dst_ip == "10.0.0.5" and obs[0].dst_port == 3306 and obs[0].service_version == "8.0.33"
    assert obs[0].tls is False and obs[0].protocol == "mysql-detect"
    assert obs[1].asset_id == "web.example.com" and obs[1].dst_port == 80
    assert obs[5].exposure_class == "http_content_leak" and obs[5].tls is True and obs[5].dst_port == 443


def test_port_classes_and_scores(spark):
    svc = '<service name="{}" product="{}"/>'
    h = host([("10.0.0.1", "ipv4")],
             port("9222", service=svc.format("http", "Chrome"))
             + port("8080", service=svc.format("http-proxy", "Jenkins"))
             + port("2375", service=svc.format("unknown", "Docker Engine"))
             + port("12345", service=svc.format("x", "docker"))
             + port("2222", service=svc.format("ssh", "x"))
             + port("50000", service=svc.format("x", "x"))
             + port("6379", service=svc.format("http", "Redis")))
    obs = observations(normalize(screened_files(files_df(spark, [(1, "p/1.xml", "o1", "nmap", nmap_doc(h))])), BATCH))
    got = {r.sub: (r.exposure_class, r.severity) for r in obs.collect()}
    assert got == {0: ("http_content_leak", 50), 1: ("http_content_leak", 60), 2: ("container_api_exposed", 95),
                   3: ("container_api_exposed", 95), 4: ("remote_admin_exposed", 70), 5: ("debug_port_exposed", 60),
                   6: ("db_exposed", 90)}


@pytest.mark.parametrize("url,scheme,ip,hostname,port", [
    ("http://user:pw@Example.COM:8080/x", "http", "example.com", "example.com", 8080),
    ("https://[fe80::1]/", "https", "fe80::1", "fe80::1", 443),
    ("tcp://10.0.0.1:0", "tcp", "10.0.0.1", None, None),
    ("ftp://10.0.0.300", "ftp", "10.0.0.300", "10.0.0.300", 21),
    ("//10.0.0.5:22", "unknown", "10.0.0.5", None, 22),
    ("http://10.0.0.1:70000", "http", "10.0.0.1", None, 70000),
    ("10.0.0.1:22", "unknown", None, None, None),
    ("http://[::1/x", "http", None, None, 1),
])
def test_endpoints(spark, url, scheme, ip, hostname, port):
    row = resolve_endpoints(spark.createDataFrame([(url,)], "host string")).first()
    assert (row.scheme, row.ip, row.hostname, row.port) == (scheme, ip, hostname, port)


def test_identity_check_values(spark):
    df = spark.createDataFrame([("o1", "10.0.0.1", "10.0.0.1", 22, "ssh", "remote_admin_exposed", None),
                                ("o1", "10.0.0.1", "10.0.0.1", None, "mdns", "service_advertised_mdns", None),
                                ("o1", "10.0.0.1", "10.0.0.1", 22, "ssh", "remote_admin_exposed", "OpenSSH")],
                               "o string, a string, ip string, port int, proto string, cls string, product string")
    c = [F.col(x) for x in ("o", "a", "ip", "port", "proto", "cls")]
    rows = df.select(exposure_id(*c).alias("x"), dedupe_key(*c, F.col("product")).alias("d")).collect()
    assert rows[0].x == "1580313c6ce3168c83096e935dbb395a"
    assert rows[1].x == "901d19b72c9f39fd2abdec17cdf8c256"
    assert rows[0].d == "0d59be0af107f1f885e62f1576912913"
    assert rows[2].d == "eb0209828cc4dfff95236ed7521bc5d8"


def test_event_ids(spark):
    df = spark.range(2000).select(F.col("id").alias("pos"))
    ids = [r.e for r in df.select(event_id(BATCH, F.lit("sha"), F.lit("o1"), F.col("pos")).alias("e")).collect()]
    again = [r.e for r in df.select(event_id(BATCH, F.lit("sha"), F.lit("o1"), F.col("pos")).alias("e")).collect()]
    assert ids == again and len(set(ids)) == len(ids)
    millis = int(BATCH.timestamp() * 1000)
    for e in ids[:50]:
        parts = e.split("-")
        assert [len(p) for p in parts] == [8, 4, 4, 4, 12] and e == e.lower()
        assert int(parts[0] + parts[1], 16) == millis
        assert parts[2][0] == "7" and parts[3][0] in "89ab"


def test_added_scanner_adapter(spark):
    from exposure_lake.sources import adapters

    def one_line_adapter(files, batch_time):
        # A made-up format for the test: "ip port service" in one line.
        parts = F.split(F.trim(F.col("content").cast("string")), " ")
        return files.select(
            "file_id", "path", F.lit(0).alias("item"), F.lit(0).alias("sub"), "scanner", "office_id", "scanner_id",
            "content_sha256", parts[0].alias("asset_id"), parts[0].alias("asset_ip"),
            F.lit(None).cast("string").alias("asset_mac"), F.lit(None).cast("string").alias("asset_hostname"),
            parts[0].alias("dst_ip"), parts[1].cast("int").alias("dst_port"), parts[2].alias("protocol"),
            parts[2].alias("vector_protocol"), F.lit("tcp").alias("transport"), parts[2].alias("service_name"),
            F.lit(None).cast("string").alias("service_product"), F.lit(None).cast("string").alias("service_version"),
            F.lit(None).cast("boolean").alias("tls"), F.lit("remote_admin_exposed").alias("exposure_class"),
            F.lit(70).alias("severity"), F.lit(BATCH).cast("timestamp").alias("observed_at"),
            F.lit("1").alias("scanner_version"), "scanner_type", "length",
            F.lit(None).cast("string").alias("error_type"), F.lit(None).cast("string").alias("error_message"))

    adapters.register_scanner(" LineScan ", one_line_adapter)
    try:
        rows = [(1, "p/1.txt", "o1", "linescan", "10.0.0.9 22 ssh"), (2, "p/2.txt", "o1", "otherscan", "x")]
        screened = screened_files(files_df(spark, rows))
        verdicts = {r.file_id: r.accepted for r in screened.collect()}
        assert verdicts == {1: True, 2: False}
        obs = observations(normalize(screened, BATCH)).collect()
        assert [(o.dst_ip, o.dst_port, o.scanner) for o in obs] == [("10.0.0.9", 22, "linescan")]
    finally:
        adapters.ADAPTERS.pop("linescan", None)
