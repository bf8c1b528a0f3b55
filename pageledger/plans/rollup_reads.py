"""Reports answered from sealed rollups plus stored rows of unsealed days.

With coverage [lo, hi], days [start, min(end, hi)] come from a rollup and
later days from stored rows; no coverage, or a start outside [lo, hi], means
stored rows only. Each result equals its counterpart over stored rows, which
holds because PV adds up across days and trends never add UV across days.
Filtered reports and UV breakdowns have no rollup and always read stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.config import HIERARCHIES, check_dimension
from pageledger.functions.labels import label_missing
from pageledger.operators.filters import DayRange, narrow, scan_range
from pageledger.operators.reports import breakdown, clamp_limit, daily_trend, metric_column, with_total
from pageledger.sources.store import AnalyticsStore


@dataclass(frozen=True)
class RollupPlan:
    """Which days a report reads from a rollup and which from stored rows."""

    sealed: DayRange | None
    raw: DayRange | None


def plan_ranges(day_range: DayRange, coverage: tuple[date, date] | None) -> RollupPlan:
    if coverage is None:
        return RollupPlan(None, day_range)
    lo, hi = coverage
    if day_range.start < lo or day_range.start > hi:
        return RollupPlan(None, day_range)
    sealed = DayRange(day_range.start, min(day_range.end, hi))
    raw = DayRange(hi + timedelta(days=1), day_range.end) if day_range.end > hi else None
    return RollupPlan(sealed, raw)


def _keyed_counts(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*keys).agg(F.sum("pv").alias("pv"))


def breakdown_from_rollup(
    dim_daily: DataFrame,
    pv: DataFrame,
    coverage: tuple[date, date] | None,
    dim: str,
    day_range: DayRange,
    limit: int = 10,
) -> DataFrame:
    """Top-k values of one dimension by PV with the range total (value, pv, total)."""
    check_dimension(dim)
    plan = plan_ranges(day_range, coverage)
    parts = []
    if plan.sealed:
        parts.append(
            scan_range(dim_daily, plan.sealed)
            .where(F.col("dimension") == dim)
            .select(F.col("value").alias(dim), "pv")
        )
    if plan.raw:
        parts.append(scan_range(pv, plan.raw).groupBy(dim).agg(F.count(F.lit(1)).alias("pv")))
    counts = _keyed_counts(parts, [dim])
    groups = counts.groupingSets([[dim], []], dim).agg(F.sum("pv").alias("pv"), F.grouping_id().alias("gid"))
    labelled = groups.select(label_missing(F.col(dim), dim).alias("value"), "pv", "gid")
    return with_total(labelled, "pv", ["value"], clamp_limit(limit, [dim]))


def hierarchy_from_rollup(
    hier_daily: DataFrame,
    pv: DataFrame,
    coverage: tuple[date, date] | None,
    hier: str,
    depth: int,
    day_range: DayRange,
    limit: int = 50,
) -> DataFrame:
    """PV for the leading ``depth`` levels of a hierarchy, deeper levels summed away."""
    levels = list(HIERARCHIES[hier][:depth])
    plan = plan_ranges(day_range, coverage)
    parts = []
    if plan.sealed:
        parts.append(
            scan_range(hier_daily, plan.sealed)
            .where(F.col("hier") == hier)
            .select(*[F.col(f"k{i}").alias(d) for i, d in enumerate(levels)], "pv")
        )
    if plan.raw:
        parts.append(scan_range(pv, plan.raw).groupBy(*levels).agg(F.count(F.lit(1)).alias("pv")))
    counts = _keyed_counts(parts, levels)
    groups = counts.groupingSets([levels, []], *levels).agg(F.sum("pv").alias("pv"), F.grouping_id().alias("gid"))
    labelled = groups.select(*[label_missing(F.col(d), d).alias(d) for d in levels], "pv", "gid")
    return with_total(labelled, "pv", levels, clamp_limit(limit, levels))


def trend_from_rollup(
    spark: SparkSession,
    site_daily: DataFrame,
    pv: DataFrame,
    coverage: tuple[date, date] | None,
    day_range: DayRange,
    metric: str = "uv",
) -> DataFrame:
    """PV or exact UV per day, zero-filled; sealed days read the site rollup."""
    plan = plan_ranges(day_range, coverage)
    if plan.sealed is None:
        return daily_trend(spark, scan_range(pv, day_range), day_range, metric)
    parts = [scan_range(site_daily, plan.sealed).select("day", F.col(metric))]
    if plan.raw:
        parts.append(scan_range(pv, plan.raw).groupBy("day").agg(metric_column(metric).alias(metric)))
    per_day = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    days = spark.range(day_range.days).select(F.date_add(F.lit(day_range.start), F.col("id").cast("int")).alias("day"))
    return (
        days.join(F.broadcast(per_day), "day", "left")
        .select("day", F.coalesce(F.col(metric), F.lit(0)).cast("long").alias(metric))
        .orderBy("day")
    )


def routed_report(
    store: AnalyticsStore,
    dims: Sequence[str],
    day_range: DayRange,
    metric: str = "pv",
    include: Sequence[tuple[str, str]] = (),
    exclude: Sequence[tuple[str, str]] = (),
    limit: int = 10,
) -> DataFrame:
    """Top values or pairs from the cheapest source that can answer: (source, k0, k1, value, total).

    Rollups hold page views of single dimensions and of the leading levels of
    hierarchies, without filters, for ranges that start within coverage. All
    else is counted from stored rows. Both give the same result.
    """
    coverage, rows = store.coverage(), store.pageviews()
    hier = next((name for name, levels in HIERARCHIES.items() if list(levels[: len(dims)]) == list(dims)), None)
    sealed = plan_ranges(day_range, coverage).sealed and metric == "pv" and not include and not exclude
    source = "rollup" if sealed and (len(dims) == 1 or hier) else "raw"
    if source == "raw":
        found = breakdown(narrow(rows, day_range, include, exclude), dims, metric, limit)
    elif len(dims) == 1:
        found = breakdown_from_rollup(store.rollup("dim_daily"), rows, coverage, dims[0], day_range, limit)
    else:
        found = hierarchy_from_rollup(store.rollup("hier_daily"), rows, coverage, hier, len(dims), day_range, limit)
    names = ["value"] if len(dims) == 1 else list(dims)
    second = F.col(names[1]) if len(names) > 1 else F.lit(None).cast("string")
    return found.select(
        F.lit(source).alias("source"), F.col(names[0]).alias("k0"), second.alias("k1"), F.col(metric).alias("value"), "total"
    )
