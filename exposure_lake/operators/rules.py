"""Classification, scoring and service fingerprints of scanner observations.

Rule tables are plain data compiled into ordered ``when`` chains, so every rule
runs as a native expression inside whole-stage code generation. The first
matching rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_lake.schema import CLASS_BASE_SEVERITY

# nmap port rules, in precedence order: (class, ports, service names equal to,
# service name contains, product contains). Service and product are lower-cased.
PORT_RULES = [
    ("fileshare_exposed", [445, 548], [], ["smb", "microsoft-ds"], []),
    ("remote_admin_exposed", [22, 3389, 5900], ["ssh", "rdp", "ms-wbt-server"], ["vnc"], []),
    ("container_api_exposed", [2375, 2376, 6443], [], ["docker", "kubernetes", "k8s"], ["docker"]),
    ("db_exposed", [3306, 5432, 27017, 6379], [], ["mysql", "postgresql", "mongodb", "redis"], []),
    ("vcs_protocol_exposed", [9418], ["git"], [], []),
    ("http_content_leak", [80, 443, 8000, 8080, 8888], [], ["http"], []),
    ("debug_port_exposed", [9222, 6000, 63342, 5037, 50000, 5555, 5559, 1099], [], [], ["jenkins"]),
]
# Products that raise an nmap port's severity by PRODUCT_BONUS (capped at 100).
RISKY_PRODUCTS = ["docker", "kubernetes", "jenkins"]
PRODUCT_BONUS = 10

# Nuclei tag rules, in precedence order: (class, tags, template id contains).
TAG_RULES = [
    ("db_exposed", ["database", "mongodb", "mysql", "postgresql", "redis", "db"], []),
    ("container_api_exposed", ["docker", "kubernetes", "k8s", "container"], []),
    ("remote_admin_exposed", ["admin", "ssh", "rdp", "vnc", "telnet"], []),
    ("debug_port_exposed", ["debug", "console", "panel"], ["debug", "console", "panel", "dashboard"]),
    ("fileshare_exposed", ["smb", "nfs", "ftp", "fileshare"], []),
    ("vcs_protocol_exposed", ["git", "svn", "cvs", "vcs"], []),
    ("http_content_leak", ["exposure", "disclosure", "leak"], []),
    ("service_advertised_mdns", ["mdns", "bonjour", "zeroconf"], []),
    ("egress_tunnel_indicator", ["tunnel", "proxy", "socks", "vpn"], []),
]
# Nuclei severity labels (lower-cased) and their scores; other labels score 30.
LABEL_SCORES = {"critical": 95, "high": 80, "medium": 60, "low": 40, "info": 20}
OTHER_LABEL_SCORE = 30
FALLBACK_CLASS = "unknown_service_exposed"


def _any(preds: list[Column]) -> Column:
    out = F.lit(False)
    for p in preds:
        out = out | p
    return out


def port_class(port: Column, service: Column, product: Column) -> Column:
    s = F.lower(F.coalesce(service, F.lit("")))
    p = F.lower(F.coalesce(product, F.lit("")))
    out = F.lit(FALLBACK_CLASS)
    for cls, ports, equal, contains, product_contains in reversed(PORT_RULES):
        cond = _any([port.isin(*ports)] + [s == e for e in equal] + [s.contains(c) for c in contains]
                    + [p.contains(c) for c in product_contains])
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(cls)).otherwise(out)
    return out


def base_severity(cls: Column) -> Column:
    out = F.lit(CLASS_BASE_SEVERITY[FALLBACK_CLASS])
    for name, sev in CLASS_BASE_SEVERITY.items():
        out = F.when(cls == name, F.lit(sev)).otherwise(out)
    return out


def port_severity(cls: Column, product: Column) -> Column:
    p = F.lower(product)
    risky = F.coalesce(_any([p.contains(x) for x in RISKY_PRODUCTS]), F.lit(False))
    return F.least(base_severity(cls) + F.when(risky, F.lit(PRODUCT_BONUS)).otherwise(F.lit(0)), F.lit(100))


def finding_class(tags: Column, template_id: Column) -> Column:
    low = F.transform(F.coalesce(tags, F.array().cast("array<string>")), lambda t: F.lower(t))
    tid = F.lower(F.coalesce(template_id, F.lit("")))
    out = F.lit(FALLBACK_CLASS)
    for cls, names, id_contains in reversed(TAG_RULES):
        cond = F.arrays_overlap(low, F.array(*[F.lit(n) for n in names])) | _any([tid.contains(c) for c in id_contains])
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(cls)).otherwise(out)
    return out


def label_score(label: Column) -> Column:
    low = F.lower(label)
    out = F.lit(OTHER_LABEL_SCORE)
    for name, score in LABEL_SCORES.items():
        out = F.when(low == name, F.lit(score)).otherwise(out)
    return out


def finding_severity(cls: Column, label: Column) -> Column:
    return F.greatest(base_severity(cls), label_score(label))


def classify_ports(df: DataFrame) -> DataFrame:
    """Add ``exposure_class`` from ``port``, ``service_name`` and ``service_product``."""
    return df.withColumn("exposure_class",
                         port_class(F.col("port"), F.col("service_name"), F.col("service_product")))


def score_ports(df: DataFrame) -> DataFrame:
    """Add ``severity`` from ``exposure_class`` and ``service_product``."""
    return df.withColumn("severity", port_severity(F.col("exposure_class"), F.col("service_product")).cast("int"))


def classify_findings(df: DataFrame) -> DataFrame:
    """Add ``exposure_class`` from ``tags`` and ``template_id``."""
    return df.withColumn("exposure_class", finding_class(F.col("tags"), F.col("template_id")))


def score_findings(df: DataFrame) -> DataFrame:
    """Add ``severity`` from ``exposure_class`` and ``severity_label``."""
    return df.withColumn("severity", finding_severity(F.col("exposure_class"), F.col("severity_label")).cast("int"))


# Version text inside a Nuclei extracted result: digits.digits[.digits].
VERSION_PATTERN = r"v?(\d+\.\d+(?:\.\d+)?)"


def finding_version(product: Column) -> Column:
    return F.nullif(F.regexp_extract(product, VERSION_PATTERN, 1), F.lit(""))
