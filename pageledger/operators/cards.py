"""Headline cards and the nightly unique-visitor snapshot.

Cards show PV and exact UV for today, the last 7 days, the last 30 days and
all time. UV over long windows is expensive, so it is taken from a nightly
snapshot; PV is cheap and always current. One-row results are combined by a
union and an aggregate, never by a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageledger.operators.reports import visitor_window_counts

SUNDAY = 6


@dataclass(frozen=True)
class Snapshot:
    """A previous snapshot's all-time value, carried forward when not due."""

    as_of: date
    all_time: int
    all_time_as_of: date


def snapshot_windows(today: date) -> dict[str, tuple[date, date]]:
    return {
        "last7": (today - timedelta(days=6), today),
        "last30": (today - timedelta(days=29), today),
    }


def all_time_due(today: date, previous: Snapshot | None) -> bool:
    """The all-time count is recomputed weekly, on Sundays, or when none exists."""
    return previous is None or today.weekday() == SUNDAY


def uv_snapshot(pv: DataFrame, today: date, previous: Snapshot | None = None) -> DataFrame:
    """One row: as_of, last7d, last30d, all_time, all_time_as_of.

    last7d and last30d are exact distinct visitors over [today-6, today] and
    [today-29, today]. all_time covers every retained row and is recomputed
    when due; otherwise it is carried forward with its own date. All windows
    come from one scan grouped by visitor.
    """
    windows = snapshot_windows(today)
    due = all_time_due(today, previous)
    if due:
        windows["all"] = (None, None)
    else:
        pv = pv.where(F.col("day").between(*map(F.lit, windows["last30"])))
    counts = visitor_window_counts(pv, windows)
    if due:
        all_time, all_as_of = F.col("all_uv"), F.lit(today)
    else:
        all_time, all_as_of = F.lit(previous.all_time).cast("long"), F.lit(previous.all_time_as_of)
    return counts.select(
        F.lit(today).alias("as_of"),
        F.col("last7_uv").alias("last7d"),
        F.col("last30_uv").alias("last30d"),
        all_time.cast("long").alias("all_time"),
        all_as_of.alias("all_time_as_of"),
    )


CARD_COLUMNS = (
    "today_pv",
    "today_uv",
    "last7_pv",
    "last7_uv",
    "last30_pv",
    "last30_uv",
    "all_pv",
    "all_uv",
    "uv_as_of",
)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with distinct columns into a single row."""
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def archived_pv(monthly: DataFrame) -> DataFrame:
    """One row: archived_pv, the sum of the archive's monthly 'total' page views."""
    return monthly.where(F.col("dimension") == "total").agg(
        F.coalesce(F.sum("pv"), F.lit(0)).cast("long").alias("archived_pv")
    )


def summary_cards(pv: DataFrame, monthly: DataFrame, today: date, snapshot: DataFrame | None = None) -> DataFrame:
    """Cards from stored rows and the archive, ignoring filters.

    PV: today's rows, rows of the last 7 and 30 days, and every row dated up
    to today plus the archive's monthly totals. UV comes from ``snapshot``;
    when none is given, a snapshot as of today is computed in the same scan.
    """
    windows = {"today": (today, today), **snapshot_windows(today), "upto": (None, today)}
    if snapshot is None:
        windows["all"] = (None, None)
    counts = visitor_window_counts(pv, windows)
    if snapshot is None:
        # One aggregate gives the PV and the fresh snapshot's UV columns.
        merged = _one_row(
            counts.select(
                "today_pv", "today_uv", "last7_pv", "last30_pv", "upto_pv",
                "last7_uv", "last30_uv", "all_uv", F.lit(today).alias("uv_as_of"),
            ),
            archived_pv(monthly),
        )
    else:
        uv = snapshot.select(
            F.col("last7d").alias("last7_uv"),
            F.col("last30d").alias("last30_uv"),
            F.col("all_time").alias("all_uv"),
            F.col("as_of").alias("uv_as_of"),
        )
        merged = _one_row(
            counts.select("today_pv", "today_uv", "last7_pv", "last30_pv", "upto_pv"), uv, archived_pv(monthly)
        )
    return merged.select(
        F.coalesce("today_pv", F.lit(0)).cast("long").alias("today_pv"),
        F.coalesce("today_uv", F.lit(0)).cast("long").alias("today_uv"),
        F.coalesce("last7_pv", F.lit(0)).cast("long").alias("last7_pv"),
        F.col("last7_uv").cast("long").alias("last7_uv"),
        F.coalesce("last30_pv", F.lit(0)).cast("long").alias("last30_pv"),
        F.col("last30_uv").cast("long").alias("last30_uv"),
        (F.coalesce("upto_pv", F.lit(0)) + F.coalesce("archived_pv", F.lit(0))).cast("long").alias("all_pv"),
        F.col("all_uv").cast("long").alias("all_uv"),
        F.col("uv_as_of").cast("date").alias("uv_as_of"),
    )


def summary_cards_sealed(
    pv: DataFrame,
    site_daily: DataFrame,
    monthly: DataFrame,
    snapshot: DataFrame,
    coverage: tuple[date, date] | None,
    today: date,
) -> DataFrame:
    """Cards served from nightly state: sealed site rollup plus the raw tail.

    PV of a window is its sealed days (from the site rollup) plus stored rows
    of unsealed days up to yesterday plus today's rows; all time adds the
    archive's totals. Stored days before coverage are not counted. Today's UV
    is live; other UVs come from the snapshot.
    """
    lo, hi = coverage if coverage else (None, None)
    sealed = (
        site_daily.where(F.col("day").between(F.lit(lo), F.lit(hi))).select("day", "pv")
        if coverage
        else site_daily.limit(0).select("day", "pv")
    )
    raw_from = hi + timedelta(days=1) if coverage else None
    raw_rows = pv.where(F.col("day") <= F.lit(today))
    if raw_from is not None:
        raw_rows = raw_rows.where(F.col("day") >= F.lit(raw_from))
    raw = raw_rows.groupBy("day").agg(F.count(F.lit(1)).alias("pv"))
    days = sealed.unionByName(raw)
    w7, w30 = snapshot_windows(today)["last7"], snapshot_windows(today)["last30"]

    def window_sum(lo_hi: tuple[date, date]) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("day").between(F.lit(lo_hi[0]), F.lit(lo_hi[1])), F.col("pv"))), F.lit(0))

    pv_cards = days.agg(
        window_sum(w7).alias("last7_pv"),
        window_sum(w30).alias("last30_pv"),
        F.coalesce(F.sum("pv"), F.lit(0)).alias("upto_pv"),
    )
    live = pv.where(F.col("day") == F.lit(today)).agg(
        F.count(F.lit(1)).alias("today_pv"), F.count_distinct("visitor_id").alias("today_uv")
    )
    uv = snapshot.select(
        F.col("last7d").alias("last7_uv"),
        F.col("last30d").alias("last30_uv"),
        F.col("all_time").alias("all_uv"),
        F.col("as_of").alias("uv_as_of"),
    )
    merged = _one_row(live, pv_cards, uv, archived_pv(monthly))
    return merged.select(
        F.coalesce("today_pv", F.lit(0)).cast("long").alias("today_pv"),
        F.coalesce("today_uv", F.lit(0)).cast("long").alias("today_uv"),
        F.col("last7_pv").cast("long").alias("last7_pv"),
        F.col("last7_uv").cast("long").alias("last7_uv"),
        F.col("last30_pv").cast("long").alias("last30_pv"),
        F.col("last30_uv").cast("long").alias("last30_uv"),
        (F.col("upto_pv") + F.coalesce("archived_pv", F.lit(0))).cast("long").alias("all_pv"),
        F.col("all_uv").cast("long").alias("all_uv"),
        F.col("uv_as_of").cast("date").alias("uv_as_of"),
    )
