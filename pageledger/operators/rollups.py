"""Daily rollups and the monthly archive, computed from stored page views.

The site rollup keeps PV and exact UV per day. The dimension and hierarchy
rollups keep PV only, because PV adds up across days and UV does not. The
monthly archive keeps PV and exact UV per month, dimension and labelled value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pageledger.config import DIMENSIONS, HIERARCHIES, missing_label
from pageledger.operators.reports import unpivot_dimensions


def site_daily(pv: DataFrame) -> DataFrame:
    """PV and exact UV per stored day; days without rows have no row."""
    return pv.groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("pv"), F.count_distinct("visitor_id").cast("long").alias("uv")
    )


def dim_daily(pv: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """PV per day, dimension and stored value (NULL kept as its own value)."""
    return (
        unpivot_dimensions(pv, dims, extra=["day"])
        .groupBy("day", "dimension", "value")
        .agg(F.count(F.lit(1)).cast("long").alias("pv"))
    )


def hier_daily(pv: DataFrame, hierarchies: Mapping[str, Sequence[str]] = HIERARCHIES) -> DataFrame:
    """PV per day and whole tuple of each hierarchy; k2 is NULL for two-level hierarchies."""
    null = F.lit(None).cast("string")
    tuples = F.array(
        *[
            F.struct(
                F.lit(name).alias("hier"),
                *[(F.col(levels[i]) if i < len(levels) else null).alias(f"k{i}") for i in range(3)],
            )
            for name, levels in hierarchies.items()
        ]
    )
    return (
        pv.select("day", F.inline(tuples))
        .groupBy("day", "hier", "k0", "k1", "k2")
        .agg(F.count(F.lit(1)).cast("long").alias("pv"))
    )


def month_of(day_col) -> F.Column:
    return (F.year(day_col) * 100 + F.month(day_col)).cast("int")


def _by_month(pv: DataFrame, dims: Sequence[str]) -> GroupedData:
    """Rows grouped by month, dimension and labelled value, and by ('total', '') per month."""
    labelled = [
        F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(d), F.lit(missing_label(d))).alias("value"))
        for d in dims
    ]
    total = F.struct(F.lit("total").alias("dimension"), F.lit("").alias("value"))
    rows = pv.select(month_of(F.col("day")).alias("month"), "visitor_id", F.inline(F.array(total, *labelled)))
    return rows.groupBy("month", "dimension", "value")


def monthly_archive(pv: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """PV and exact UV per month, dimension and labelled value, plus ('total', '') per month.

    Each dimension's PV sums to the month's total; UV is not additive.
    """
    return _by_month(pv, dims).agg(
        F.count(F.lit(1)).cast("long").alias("pv"), F.count_distinct("visitor_id").cast("long").alias("uv")
    )


def monthly_history(pv: DataFrame, monthly: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """PV per month, dimension and labelled value over the archive and the stored rows.

    Late rows of an archived month add to it.
    """
    stored = _by_month(pv, dims).agg(F.count(F.lit(1)).alias("pv"))
    both = monthly.select("month", "dimension", "value", "pv").unionByName(stored)
    return both.groupBy("month", "dimension", "value").agg(F.sum("pv").alias("pv"))
