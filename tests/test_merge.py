"""The keyed merge: its two folding modes agree and replay is order-faithful."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from exposure_lake.operators.flatten import history_to_current_rows
from exposure_lake.operators.merge import merge_current
from exposure_lake.sources.tables import exposure_events, exposures_current

BATCH = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)


def test_fold_modes_agree(spark, sf001):
    snapshot = exposures_current(spark, sf001)
    batch = history_to_current_rows(exposure_events(spark, sf001).filter(F.col("timestamp") >= "2024-06-01"))
    touched = merge_current(snapshot, batch, BATCH)
    everything = merge_current(snapshot, batch, BATCH, fold_all=True)
    assert touched.count() == everything.count()
    assert touched.exceptAll(everything).count() == 0 and everything.exceptAll(touched).count() == 0


def test_last_arrival_wins_even_when_older(spark):
    rows = spark.createDataFrame(
        [("o1", "x1", "open", 50, dt.datetime(2024, 5, 2), "a", None, 1),
         ("o1", "x1", "resolved", 40, dt.datetime(2024, 5, 1), None, False, 2),
         ("o1", "x1", "open", 60, dt.datetime(2024, 4, 1), None, None, 3)],
        "office_id string, exposure_id string, status string, severity int, last_seen timestamp, "
        "service_product string, service_tls boolean, _ord long")
    rows = rows.withColumn("first_seen", F.col("last_seen"))
    row = merge_current(None, rows, BATCH, updated_rule="last_created").first()
    assert row.status == "open" and row.severity == 60 and row.last_seen == dt.datetime(2024, 4, 1)
    assert row.first_seen == dt.datetime(2024, 5, 2)
    assert row.service_product == "a" and row.service_tls is False
