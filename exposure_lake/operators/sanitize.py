"""Text limits applied to canonical events before storage, and evidence digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_lake.schema import NOTES_LIMIT, REASON_LIMIT, TITLE_LIMIT


def cut(col: Column, limit: int) -> Column:
    """Keep at most ``limit`` characters, appending '...' only when cut; NULL stays NULL."""
    return F.when(F.char_length(col) > limit, F.concat(F.substring(col, 1, limit), F.lit("..."))).otherwise(col)


def sanitize_events(events: DataFrame) -> DataFrame:
    """Cut event reasons, evidence HTTP titles and disposition notes.

    HTTP body members are not part of the typed event, so they never reach
    storage.
    """
    out = events.withColumn("event", F.col("event").withField("reason", cut(F.col("event.reason"), REASON_LIMIT)))
    out = out.withColumn("evidence", F.transform(
        F.col("evidence"),
        lambda ev: ev.withField("http", F.when(ev["http"].isNotNull(), ev["http"].withField(
            "title", cut(ev["http"]["title"], TITLE_LIMIT)))))) if "evidence" in events.columns else out
    out = out.withColumn("disposition", F.when(F.col("disposition").isNotNull(), F.col("disposition").withField(
        "notes", cut(F.col("disposition.notes"), NOTES_LIMIT))))
    return out


def hash_evidence(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Replace ``col`` (text or bytes) by its 64-character lower-case SHA-256 digest."""
    name = out or f"{col}_sha256"
    return df.withColumn(name, F.sha2(F.col(col), 256)).drop(col)
