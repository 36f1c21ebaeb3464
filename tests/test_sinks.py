"""Publishing round trip and the quarantine append, on the smallest tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F
from exposure_lake.plans.scan_jobs import quarantine_failures, screen_scans
from exposure_lake.sources.tables import  scan_files


def test_quarantine_rows_for_rejected_files(spark, sf0001):
    rows = quarantine_failures(spark, sf0001).collect()
    rejected = {r.file_id for r in screen_scans(spark, sf0001).filter(~F.col("accepted")).collect()}
    files = {r.path: r for r in scan_files(spark, sf0001).filter(F.col("file_id").isin(*rejected)).collect()}
    names = [r.filename for r in rows]
    assert set(files) <= set(names) and len(names) == len(set(names))
    for r in rows:
        if r.filename in files:
            f = files[r.filename]
            assert r.file_size == f.length and r.error_type and r.error_message
            assert r.office_id == f.office_id and r.scanner_type == f.scanner_type
            assert r.file_hash == hashlib.sha256(bytes(f.content or b"")).hexdigest()
