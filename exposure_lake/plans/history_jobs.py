"""Jobs that follow exposures through the event history.

* ``exposure_change_log``: every event that altered what is known of an exposure.
* ``open_backlog_by_day``: how many exposures were open, opened and closed each day.
* ``exposure_episodes``: the periods in which each exposure was open.
* ``office_kri_by_month``: each office's key risk indicators at every month's end.
* ``audit_current_against_history``: where the snapshot and the history disagree.

All work is keyed on single exposures, so an office with very many rows spreads
over its exposures. An exposure is one ``(office_id, exposure_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exposure_lake.operators.merge import KEY
from exposure_lake.plans.state_jobs import replay_history
from exposure_lake.schema import CLOSED_STATUSES, LIVE_STATUSES
from exposure_lake.session import ensure_utc
from exposure_lake.sources.tables import exposure_events, exposures_current

#: History columns whose changes are logged, and their short names, in alphabetical order.
TRACKED = {"exposure_status": "status", "risk_score": "risk_score", "service_json": "service_json", "severity": "severity"}

#: Snapshot columns that the history must reproduce, in alphabetical order.
AUDITED = ["confidence", "dst_ip", "dst_port", "event_action", "event_kind", "first_seen", "last_seen", "network_direction",
           "protocol", "risk_score", "service_json", "severity", "status", "transport"]


def _names_where(conditions: dict[str, Column]) -> Column:
    """The names whose condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in conditions.items()]))


def change_log(history: DataFrame) -> DataFrame:
    """Events that changed a tracked column, with the values known before and after.

    A value stays known until a later arrival brings another one; NULL brings
    none. The first event of an exposure changes nothing.
    """
    arrivals = Window.partitionBy(*KEY).orderBy("arrival_seq")
    before = arrivals.rowsBetween(Window.unboundedPreceding, -1)
    known = history.select(
        "event_id", *KEY, F.col("timestamp").alias("changed_at"), F.row_number().over(arrivals).alias("_arrival"), *TRACKED,
        *[F.last(c, ignorenulls=True).over(before).alias(f"old_{short}") for c, short in TRACKED.items()])
    changed = {c: F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"old_{short}")) for c, short in TRACKED.items()}
    shown = [column for c in ("exposure_status", "severity", "risk_score", "service_json") for column in (
        F.col(f"old_{TRACKED[c]}"), F.coalesce(F.col(c), F.col(f"old_{TRACKED[c]}")).alias(f"new_{TRACKED[c]}"))]
    return (known.where(F.col("_arrival") > 1)
            .select("event_id", *KEY, "changed_at", _names_where(changed).alias("changed"), *shown)
            .where(F.size("changed") > 0))


def exposure_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed when, over the whole stored history."""
    ensure_utc(spark)
    return change_log(exposure_events(spark, tables_dir))


def backlog_by_day(history: DataFrame) -> DataFrame:
    """Open, newly open and closed exposures per day, office and class.

    Each exposure is reduced to its last state of every day on which it has
    events. Where that state differs from the one before, it adds to the day's
    opened or closed count, and the running difference of the two is the backlog.
    Only these counts, not the exposures, are then spread over quiet days.
    """
    dated = history.where(F.col("timestamp").isNotNull()).select(
        *KEY, F.to_date("timestamp").alias("day"), F.struct("timestamp", "arrival_seq").alias("at"),
        F.when(F.col("exposure_status").isin(*LIVE_STATUSES), F.struct("exposure_class")).alias("open_as"))
    last_day = dated.agg(F.max("day")).scalar()
    states = dated.groupBy(*KEY, "day").agg(F.max_by("open_as", "at").alias("open_as"))
    earlier = F.lag("open_as").over(Window.partitionBy(*KEY).orderBy("day"))
    moves = states.withColumn("was", earlier).where(~F.col("open_as").eqNullSafe(F.col("was")))
    steps = moves.select("day", "office_id", F.inline(F.filter(
        F.array(F.struct(F.col("open_as").alias("state"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                F.struct(F.col("was").alias("state"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))),
        lambda step: step["state"].isNotNull())))
    counts = (steps.groupBy("day", "office_id", F.col("state.exposure_class").alias("exposure_class"))
              .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    days = Window.partitionBy("office_id", "exposure_class").orderBy("day")
    spans = counts.select(
        "*", F.sum(F.col("opened") - F.col("closed")).over(days).alias("open_exposures"),
        F.coalesce(F.date_sub(F.lead("day").over(days), 1), last_day).alias("until"))
    until = F.when(F.col("open_exposures") > 0, F.col("until")).otherwise(F.col("day"))
    spread = spans.withColumn("on", F.explode(F.sequence("day", until)))
    first = F.col("on") == F.col("day")
    return spread.select(
        F.col("on").alias("day"), "office_id", "exposure_class", "open_exposures",
        F.when(first, F.col("opened")).otherwise(0).alias("opened"), F.when(first, F.col("closed")).otherwise(0).alias("closed"))


def open_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the backlog of open exposures developed over the stored history."""
    ensure_utc(spark)
    return backlog_by_day(exposure_events(spark, tables_dir))


def episodes(history: DataFrame) -> DataFrame:
    """The periods in which each exposure was open, numbered from 1.

    A live status opens an episode unless one is open, a closing one ends it. Events are followed by
    their own time, so late ones take their place.
    """
    at = F.struct("timestamp", "arrival_seq")
    order = Window.partitionBy(*KEY).orderBy("timestamp", "arrival_seq")
    live = F.col("exposure_status").isin(*LIVE_STATUSES)
    told = history.where(live | F.col("exposure_status").isin(*CLOSED_STATUSES)).select(
        *KEY, "timestamp", at.alias("at"), "exposure_class", "exposure_status", live.alias("live"), F.coalesce(F.lag(live).over(order), F.lit(False)).alias("was_live"))
    numbered = told.where("live or was_live").withColumn("episode", F.count_if(F.col("live") & ~F.col("was_live")).over(Window.partitionBy(*KEY).orderBy("at")))
    ended = F.max(F.when(~F.col("live"), F.struct("timestamp", "exposure_status")))
    found = numbered.groupBy(*KEY, "episode").agg(
        F.min_by("exposure_class", "at").alias("exposure_class"), F.min("timestamp").alias("opened_at"), ended.alias("end"), F.count_if("live").alias("observations"))
    seconds = (F.unix_micros("end.timestamp") - F.unix_micros("opened_at")) / F.lit(1e6)
    return found.select(
        *KEY, "episode", "exposure_class", "opened_at", F.col("end.timestamp").alias("closed_at"),
        F.coalesce("end.exposure_status", F.lit("still_open")).alias("closure_type"), (seconds / 86_400).alias("days_open"), "observations")


def exposure_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period in which an exposure of the stored history was open."""
    ensure_utc(spark)
    return episodes(exposure_events(spark, tables_dir))


def kri_by_month(history: DataFrame) -> DataFrame:
    """Key risk indicators of each office as they stood at the end of every month.

    The current snapshot no longer tells them, so they come from the events of the
    30 days before each month's end. Such days belong to one month, or to two where
    the next month is shorter; an event is counted in each. Exposures are reduced to
    one row a month first, so a busy exposure or office doesn't hold up one task.
    Events without a time are left out.
    """
    at = F.struct("timestamp", "arrival_seq")
    dated = history.where(F.col("timestamp").isNotNull()).select(
        *KEY, "timestamp", at.alias("at"), "asset_id", "exposure_status", "severity", "risk_score", F.trunc("timestamp", "month").alias("own"))
    recent = F.col("timestamp") >= F.add_months("month", 1).cast("timestamp") - F.expr("interval 30 days")
    placed = (dated.select("*", F.explode(F.array("own", F.add_months("own", 1))).alias("month")).withColumn("recent", recent)
              .where((F.col("own") == F.col("month")) | (F.col("recent") & (F.col("month") <= dated.agg(F.max("own")).scalar()))))
    states = placed.groupBy(*KEY, "month").agg(
        F.max_by(F.struct("exposure_status", "severity", "asset_id"), F.when(F.col("recent"), F.col("at"))).alias("state"),
        F.max_by("risk_score", F.when(F.col("risk_score").isNotNull(), F.col("at"))).alias("risk"))
    risk = F.last("risk", ignorenulls=True).over(Window.partitionBy(*KEY).orderBy("month"))
    active = (states.withColumn("risk", risk).where(F.col("state.exposure_status").isin(*LIVE_STATUSES)).groupBy("month", "office_id").agg(
        F.count("*").alias("active_exposures"), F.count_distinct("state.asset_id").alias("exposed_assets"),
        F.count_if(F.col("state.severity") >= 90).alias("critical_exposures"), F.sum("risk").alias("total_risk_score")))
    scanned = placed.where("recent").groupBy("month", "office_id").agg(F.count_distinct("asset_id").alias("scanned_assets"))
    both = scanned.unionByName(active, allowMissingColumns=True).groupBy("month", "office_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("active_exposures", "exposed_assets", "scanned_assets", "critical_exposures")],
        F.max("total_risk_score").alias("total_risk_score"))
    share = F.round(F.try_divide(F.lit(100.0) * F.col("exposed_assets"), F.col("scanned_assets")), 2)
    return both.select("month", "office_id", "active_exposures", "exposed_assets", "scanned_assets", share.alias("exposure_rate_pct"),
                       "critical_exposures", "total_risk_score")


def office_kri_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether offices improve: their risk indicators at the end of every month of the stored history."""
    ensure_utc(spark)
    return kri_by_month(exposure_events(spark, tables_dir))


def audit_snapshot(current: DataFrame, history: DataFrame) -> DataFrame:
    """Compare a snapshot with the state that replaying the history gives.

    One row per exposure of either side. ``verdict`` is ``repeated`` when the
    snapshot has several rows for it, ``only_current`` or ``only_history`` when a
    side lacks it, else ``differs`` or ``same``; ``differing`` names the columns.
    """
    kept = current.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"), F.any_value(F.struct(*AUDITED)).alias("kept"))
    replayed = replay_history(history).select(
        *[F.col(c).alias(f"_{c}") for c in KEY], F.struct(*AUDITED).alias("replayed"), F.col("_arrivals").alias("history_rows"))
    same_key = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY]
    both = kept.join(replayed, same_key, "full")
    in_current, in_history = F.col("rows").isNotNull(), F.col("history_rows").isNotNull()
    differing = _names_where({c: ~F.col(f"kept.{c}").eqNullSafe(F.col(f"replayed.{c}")) for c in AUDITED})
    verdict = (F.when(F.col("rows") > 1, "repeated").when(~in_history, "only_current").when(~in_current, "only_history")
               .when(F.size(differing) > 0, "differs").otherwise("same"))
    return both.select(
        *[F.when(in_current, F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in KEY], verdict.alias("verdict"),
        F.when(verdict == "differs", differing).otherwise(F.array().cast("array<string>")).alias("differing"),
        F.coalesce("history_rows", F.lit(0)).cast("long").alias("history_rows"))


def audit_current_against_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exposure on which the stored snapshot and the stored history disagree, and those that agree."""
    ensure_utc(spark)
    return audit_snapshot(exposures_current(spark, tables_dir), exposure_events(spark, tables_dir))
