"""Aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEVERITY_BAND_LABELS = ["Critical (90-100)", "High (70-89)", "Medium (40-69)", "Low (0-39)"]
SEVERITY_BAND_WORDS = ["Critical", "High", "Medium", "Low"]


def nd(col: str) -> Column:
    """Exact distinct count of the non-null values of ``col``."""
    return F.count_distinct(F.col(col))


def nd_if(cond: Column, col: str) -> Column:
    return F.count_distinct(F.when(cond, F.col(col)))


def sev() -> Column:
    return F.col("severity")


def is_critical() -> Column:
    return sev() >= 90


def is_high() -> Column:
    return (sev() >= 70) & (sev() < 90)


def is_medium() -> Column:
    return (sev() >= 40) & (sev() < 70)


def is_low() -> Column:
    return sev() < 40


BAND_TESTS = [("critical_count", is_critical), ("high_count", is_high),
              ("medium_count", is_medium), ("low_count", is_low)]


def band_counts(n: int) -> list[Column]:
    """Row counts of the first ``n`` severity bands, critical first."""
    return [F.count_if(test()).alias(name) for name, test in BAND_TESTS[:n]]


def severity_band(words_only: bool = False) -> Column:
    labels = SEVERITY_BAND_WORDS if words_only else SEVERITY_BAND_LABELS
    return (F.when(is_critical(), labels[0]).when(sev() >= 70, labels[1])
            .when(sev() >= 40, labels[2]).otherwise(labels[3]))


def value_list(col: str) -> Column:
    """Distinct non-null values sorted ascending and joined by ', '; NULL if none."""
    c = F.col(col)
    return F.when(F.count(c) > 0, F.array_join(F.array_sort(F.collect_set(c)), ", "))


def pct(num: Column, den: Column) -> Column:
    """``100 * num / den`` rounded half away from zero to 2 places; NULL if den is 0."""
    exact = F.try_divide((num * 100).cast("decimal(20,0)"), den.cast("decimal(15,0)"))
    return F.round(exact, 2).cast("double")


def ratio2(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to 2 places; NULL if den is 0."""
    exact = F.try_divide(num.cast("decimal(24,8)"), den.cast("decimal(12,0)"))
    return F.round(exact, 2).cast("double")
