"""Reports over page views: breakdowns, trends, overview panels and country views.

Page views (PV) are row counts and add up; unique visitors (UV) are exact
distinct counts of visitor_id and are never summed across groups or days.
Each breakdown is a single grouping-sets aggregate: the groups and the grand
total come out of one scan and one shuffle, the top-k is a bounded sort, and
the total is attached to the kept rows with a window over at most k+1 rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageledger.config import (
    MAX_BREAKDOWN_LIMIT,
    MAX_TUPLE_LIMIT,
    UNKNOWN_COUNTRY,
    check_dimension,
)
from pageledger.functions.labels import label_missing
from pageledger.operators.filters import DayRange

# The most rows of a rank that Spark cuts off before its shuffle (spark.sql.optimizer.windowGroupLimitThreshold).
GROUP_LIMIT = 1000
RANK_BUCKETS = 64
OVERVIEW_PANELS = ("referrer_domain", "path", "country", "browser", "os", "device_type")


def metric_column(metric: str) -> Column:
    if metric == "pv":
        return F.count(F.lit(1))
    if metric == "uv":
        return F.count_distinct(F.col("visitor_id"))
    raise ValueError(f"unknown metric {metric!r}; expected 'pv' or 'uv'")


def clamp_limit(limit: int, dims: Sequence[str]) -> int:
    upper = MAX_BREAKDOWN_LIMIT if len(dims) == 1 else MAX_TUPLE_LIMIT
    return max(1, min(upper, int(limit)))


def _check_dims(dims: Sequence[str]) -> list[str]:
    dims = [check_dimension(d) for d in dims]
    if not 1 <= len(dims) <= 3:
        raise ValueError("a breakdown takes one to three dimensions")
    if len(set(dims)) != len(dims):
        raise ValueError("dimensions of a breakdown must differ")
    return dims


def with_total(groups: DataFrame, metric: str, key_cols: Sequence[str], limit: int) -> DataFrame:
    """Top ``limit`` groups of a grouping-sets result plus the grand-total column.

    ``groups`` has the key columns, ``metric`` and ``gid`` (0 for a group, non-zero
    for the grand-total row). Rows are ranked within their grouping set, which
    Spark plans as a group limit before the shuffle, so one aggregate feeds
    both the top-k and the total and only k+1 rows reach the final window.
    Spark does so for up to ``GROUP_LIMIT`` rows; for more, groups are first
    ranked within hash buckets, so one task ranks only what those have left.
    Ties are broken by the keys ascending.
    """
    order = [F.col(metric).desc()] + [F.col(k).asc() for k in key_cols]
    if limit > GROUP_LIMIT:
        buckets = groups.withColumn("_bucket", F.pmod(F.xxhash64(*key_cols), F.lit(RANK_BUCKETS)))
        rank = F.row_number().over(Window.partitionBy("gid", "_bucket").orderBy(*order))
        groups = buckets.withColumn("_rank", rank).where(F.col("_rank") <= limit).drop("_bucket", "_rank")
    ranked = groups.withColumn("_rank", F.row_number().over(Window.partitionBy("gid").orderBy(*order)))
    kept = ranked.where(F.col("_rank") <= limit)
    total = F.max(F.when(F.col("gid") != 0, F.col(metric))).over(Window.partitionBy())
    return (
        kept.withColumn("total", total)
        .where(F.col("gid") == 0)
        .select(*key_cols, F.col(metric).cast("long").alias(metric), F.col("total").cast("long").alias("total"))
    )


def breakdown(pv: DataFrame, dims: Sequence[str], metric: str = "pv", limit: int = 10) -> DataFrame:
    """Top-k values (or tuples) of dimensions by PV or exact UV, with the range total.

    Groups are stored values, NULL being its own group, labelled on output.
    The PV total counts every row, including groups the limit cuts; the UV
    total is a separate distinct count of all rows, not a sum of groups.
    One dimension gives columns (value, metric, total); several give one
    column per dimension.
    """
    dims = _check_dims(dims)
    limit = clamp_limit(limit, dims)
    groups = pv.groupingSets([list(dims), []], *dims).agg(
        metric_column(metric).alias(metric), F.grouping_id().alias("gid")
    )
    names = ["value"] if len(dims) == 1 else list(dims)
    labelled = groups.select(
        *[label_missing(F.col(d), d).alias(n) for d, n in zip(dims, names)], metric, "gid"
    )
    return with_total(labelled, metric, names, limit)


def calendar(spark: SparkSession, day_range: DayRange) -> DataFrame:
    """One row per day of an inclusive range."""
    return spark.range(day_range.days).select(F.date_add(F.lit(day_range.start), F.col("id").cast("int")).alias("day"))


def daily_trend(spark: SparkSession, pv: DataFrame, day_range: DayRange, metric: str = "pv") -> DataFrame:
    """PV or exact UV per day, ascending, zero-filled over every day of the range.

    ``pv`` must already be narrowed to the range. The per-day result has at
    most one row per day of the range, so it is broadcast to the calendar.
    """
    per_day = pv.groupBy("day").agg(metric_column(metric).alias(metric))
    return (
        calendar(spark, day_range)
        .join(F.broadcast(per_day), "day", "left")
        .select("day", F.coalesce(F.col(metric), F.lit(0)).cast("long").alias(metric))
        .orderBy("day")
    )


def unpivot_dimensions(pv: DataFrame, dims: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """(dimension, value) rows, one per input row and dimension; NULL values are kept."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
    return pv.select(*extra, F.inline(pairs))


def overview_panels(
    pv: DataFrame, panels: Sequence[str] = OVERVIEW_PANELS, k: int = 8, metric: str = "pv"
) -> DataFrame:
    """Top ``k`` values by page views or visitors for each panel dimension, with the share of the panel's largest.

    pct = 100 * metric / largest metric of the panel, 0 when that largest is 0.
    """
    for d in panels:
        check_dimension(d)
    rows = unpivot_dimensions(pv, panels, ["visitor_id"] if metric == "uv" else [])
    counts = rows.groupBy("dimension", "value").agg(metric_column(metric).alias(metric))
    label = F.coalesce(
        F.col("value"), F.when(F.col("dimension") == "referrer_domain", F.lit("(direct)")).otherwise(F.lit("(unknown)"))
    )
    labelled = counts.select("dimension", label.alias("value"), metric)
    by_panel = Window.partitionBy("dimension")
    ranked = labelled.withColumn(
        "rank", F.row_number().over(by_panel.orderBy(F.col(metric).desc(), F.col("value").asc()))
    ).where(F.col("rank") <= k)
    top = F.max(metric).over(by_panel)
    return ranked.select(
        "dimension",
        "value",
        F.col(metric).cast("long").alias(metric),
        F.coalesce(F.try_divide(F.col(metric) * F.lit(100.0), top), F.lit(0.0)).alias("pct"),
    )


def distinct_countries(countries: DataFrame) -> DataFrame:
    """The caller's country table, one row per code; any code may have a name and an anchor."""
    return countries.dropDuplicates(["country"]).select("country", "name", "lon", "lat")


def country_report(pv: DataFrame, countries: DataFrame, metric: str = "pv") -> DataFrame:
    """Metric per stored country value with display name and map anchor.

    NULL is labelled '(unknown)'. The name falls back to the code (or label)
    when the table has no row or a NULL name; lon and lat are NULL then.
    """
    per_country = pv.groupBy("country").agg(metric_column(metric).alias(metric))
    c = distinct_countries(countries).withColumnRenamed("country", "code")
    joined = per_country.join(c, per_country["country"] == c["code"], "left")
    label = label_missing(F.col("country"), "country")
    return joined.select(
        label.alias("country"),
        F.coalesce(F.col("name"), label).alias("name"),
        F.col("lon"),
        F.col("lat"),
        F.col(metric).cast("long").alias(metric),
    )


def country_map(pv: DataFrame, countries: DataFrame, metric: str = "uv") -> DataFrame:
    """Map form: only countries with a row whose lon and lat are both present."""
    per_country = pv.where(F.col("country").isNotNull() & (F.col("country") != UNKNOWN_COUNTRY)).groupBy(
        "country"
    ).agg(metric_column(metric).alias(metric))
    drawable = distinct_countries(countries).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return per_country.join(drawable, "country", "inner").select(
        "country",
        F.coalesce(F.col("name"), F.col("country")).alias("name"),
        "lon",
        "lat",
        F.col(metric).cast("long").alias(metric),
    )


def _day_within(lo: date | None, hi: date | None) -> Column:
    """day in [lo, hi]; a None bound is open."""
    cond = F.col("day").isNotNull()
    if lo is not None:
        cond = cond & (F.col("day") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("day") <= F.lit(hi))
    return cond


def visitor_window_counts(pv: DataFrame, windows: dict[str, tuple[date | None, date | None]]) -> DataFrame:
    """One row with PV and exact UV for several day windows from a single scan.

    Rows are first reduced per visitor (map-side combined), then summed, so
    every window's distinct count comes out of one shuffle keyed on visitor.
    A None bound leaves that side of a window open. Columns ``<name>_pv`` and ``<name>_uv`` for every window.
    """
    per_visitor = pv.groupBy("visitor_id").agg(
        *[F.count(F.when(_day_within(lo, hi), 1)).alias(name) for name, (lo, hi) in windows.items()]
    )
    return per_visitor.agg(
        *[
            agg
            for name in windows
            for agg in (
                F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(f"{name}_pv"),
                F.count(F.when(F.col(name) > 0, 1)).cast("long").alias(f"{name}_uv"),
            )
        ]
    )


def visitor_cohorts(pv: DataFrame) -> DataFrame:
    """For the visitors first seen in each month, how many came back in each later one, and their share."""
    month = (F.year("day") * 100 + F.month("day")).alias("month")
    active = pv.groupBy("visitor_id", month).agg(F.lit(1).alias("seen"))
    first = F.min("month").over(Window.partitionBy("visitor_id"))
    counts = active.withColumn("cohort", first).groupBy("cohort", "month").agg(F.count("*").alias("visitors"))

    def number(month: str) -> Column:
        return F.floor(F.col(month) / 100) * 12 + F.col(month) % 100

    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("visitors"))).over(Window.partitionBy("cohort"))
    return counts.select(
        "cohort", "month", (number("month") - number("cohort")).cast("int").alias("months_later"), "visitors",
        (F.col("visitors") / size).alias("share"),
    )


def traffic_changes(pv: DataFrame, now: DayRange, before: DayRange, dims: Sequence[str] = OVERVIEW_PANELS) -> DataFrame:
    """Page views and exact visitors of every value in two periods, and the change of page views."""
    in_now = F.col("day").between(F.lit(now.start), F.lit(now.end))
    rows = pv.where(in_now | F.col("day").between(F.lit(before.start), F.lit(before.end))).withColumn("_now", in_now)
    labelled = rows.select("visitor_id", "_now", *(label_missing(F.col(d), d).alias(d) for d in dims))
    # One row per value and visitor first, so that no set of visitors is held for a frequent value.
    visitor = unpivot_dimensions(labelled, dims, extra=["visitor_id", "_now"]).groupBy("dimension", "value", "visitor_id")
    counts = visitor.agg(F.count_if("_now").alias("now"), F.count_if(~F.col("_now")).alias("before"))
    return counts.groupBy("dimension", "value").agg(
        F.sum("now").alias("pv_now"),
        F.sum("before").alias("pv_before"),
        F.count_if(F.col("now") > 0).alias("uv_now"),
        F.count_if(F.col("before") > 0).alias("uv_before"),
        (F.sum("now") - F.sum("before")).alias("pv_change"),
    )
