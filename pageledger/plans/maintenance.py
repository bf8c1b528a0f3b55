"""Nightly maintenance: seal days into rollups, refresh, back-fill, retention, audit.

Each job reads stored rows, writes rollups first and coverage last, and only
ever widens coverage, so a failed night leaves a consistent (if older) state
and a rerun repeats the same writes. Day arithmetic is on the local calendar.
The nightly order is refresh, snapshot, retention.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageledger.config import HIERARCHIES
from pageledger.operators import rollups
from pageledger.operators.cards import CARD_COLUMNS, Snapshot, summary_cards_sealed, uv_snapshot
from pageledger.operators.filters import DayRange, scan_range
from pageledger.operators.reports import unpivot_dimensions
from pageledger.sources.store import AnalyticsStore, at_once

# Longest forward range one refresh seals, so a backlog is absorbed over nights.
MAX_SEAL_DAYS_PER_RUN = 7
# Days below coverage one refresh back-fills.
BACKFILL_DAYS_PER_RUN = 3
# Days before today that may still receive late rows; sealing starts there.
RESEAL_LAG_DAYS = 2


def seal_days(store: AnalyticsStore, start: date, end: date) -> DataFrame:
    """Recompute the three rollups of [start, end] from stored rows and replace those days.

    Coverage becomes [min(lo, start), max(hi, end)] and is written after the
    rollups. A retired dimension, and hierarchies with it, are left out.
    Returns the site rollup rows written.
    """
    pv = scan_range(store.pageviews(), DayRange(start, end))
    fresh = {
        "dim_daily": rollups.dim_daily(pv, store.dimensions()),
        "hier_daily": rollups.hier_daily(pv, store.hierarchies()),
        "site_daily": rollups.site_daily(pv),
    }
    at_once(partial(store.replace_days, table, rows) for table, rows in fresh.items())
    cov = store.coverage()
    lo, hi = (min(cov[0], start), max(cov[1], end)) if cov else (start, end)
    store.write_coverage(lo, hi)
    return store.rollup("site_daily").where(F.col("day").between(F.lit(start), F.lit(end)))


@dataclass(frozen=True)
class RefreshResult:
    forward: DayRange | None
    backward: DayRange | None
    coverage: tuple[date, date] | None


def oldest_stored_day(store: AnalyticsStore) -> date | None:
    return store.pageviews().agg(F.min("day").alias("d")).first()["d"]


def refresh_rollups(store: AnalyticsStore, today: date) -> RefreshResult:
    """Nightly refresh: seal forward without gaps, then extend coverage backward.

    Forward: from min(hi + 1, today - 2) (today - 2 with no coverage), at most
    seven days, never past yesterday. Backward, from the low bound after the
    forward seal: up to three days below it, stopping at the oldest stored day.
    """
    yesterday = today - timedelta(days=1)
    cov = store.coverage()
    lag_start = today - timedelta(days=RESEAL_LAG_DAYS)
    f_start = min(cov[1] + timedelta(days=1), lag_start) if cov else lag_start
    f_end = min(yesterday, f_start + timedelta(days=MAX_SEAL_DAYS_PER_RUN - 1))
    forward = None
    if f_start <= f_end:
        seal_days(store, f_start, f_end)
        forward = DayRange(f_start, f_end)
    backward = None
    cov = store.coverage()
    if cov:
        oldest = oldest_stored_day(store)
        if oldest is not None and oldest < cov[0]:
            b_start = max(oldest, cov[0] - timedelta(days=BACKFILL_DAYS_PER_RUN))
            b_end = cov[0] - timedelta(days=1)
            seal_days(store, b_start, b_end)
            backward = DayRange(b_start, b_end)
    return RefreshResult(forward, backward, store.coverage())


def backfill_rollups(store: AnalyticsStore, today: date, days: int = 31) -> DayRange:
    """One-off back-fill: seal the ``days`` closed days before today."""
    span = DayRange(today - timedelta(days=days), today - timedelta(days=1))
    seal_days(store, span.start, span.end)
    return span


def take_snapshot(store: AnalyticsStore, today: date) -> DataFrame:
    """Nightly visitor snapshot, carrying all-time forward when it is not due."""
    prev_row = store.snapshot().first()
    previous = (
        Snapshot(prev_row["as_of"], prev_row["all_time"], prev_row["all_time_as_of"]) if prev_row else None
    )
    snap = uv_snapshot(store.pageviews(), today, previous).checkpoint(eager=True)
    store.write_snapshot(snap)
    return store.snapshot()


def retention_cutoff(today: date, months: int = 6) -> date:
    """First kept day: the first day of the month ``months`` before today's month."""
    index = today.year * 12 + (today.month - 1) - months
    return date(index // 12, index % 12 + 1, 1)


def apply_retention(store: AnalyticsStore, today: date, months: int = 6) -> DataFrame:
    """Archive every stored month before the cutoff, then remove its rows and rollup days.

    Archive rows are upserted by (month, dimension, value): equal keys take the
    new counts, other rows of the month stay. Once they are written, the fact
    table and the rollups get versions without the archived months, and
    coverage's low bound is raised to the first day after the last of them.
    Returns the archive afterwards.
    """
    cutoff = retention_cutoff(today, months)
    old_rows = store.pageviews().where(F.col("day") < F.lit(cutoff))
    fresh = rollups.monthly_archive(old_rows, store.dimensions()).checkpoint(eager=True)
    months_done = [r["month"] for r in fresh.select("month").distinct().orderBy("month").collect()]
    if months_done:
        previous = store.monthly().where(F.col("month").isin(months_done))
        kept = previous.join(fresh.select("month", "dimension", "value"), ["month", "dimension", "value"], "left_anti")
        merged = kept.unionByName(fresh).checkpoint(eager=True)
        store.replace_months(merged)
        last = months_done[-1]
        after_last = date(last // 100 + (last % 100) // 12, (last % 100) % 12 + 1, 1)
        store.keep_from(after_last)
        cov = store.coverage()
        if cov and cov[0] < after_last:
            store.write_coverage(after_last, max(cov[1], after_last))
    return store.monthly()


def nightly_run(store: AnalyticsStore, today: date, months: int = 6) -> DataFrame:
    """One night: refresh the rollups, take the visitor snapshot, apply retention.

    Returns one row: coverage, stored rows and rollup days afterwards, and the cards.
    """
    refresh_rollups(store, today)
    take_snapshot(store, today)
    apply_retention(store, today, months)
    lo, hi = store.coverage()
    site = store.rollup("site_daily")
    cards = summary_cards_sealed(store.pageviews(), site, store.monthly(), store.snapshot(), (lo, hi), today)
    head = [F.lit(today).alias("run_day"), F.lit(lo).alias("min_day"), F.lit(hi).alias("max_day")]
    counts = [F.lit(store.pageviews().count()).cast("long").alias("stored_rows"), F.lit(site.count()).cast("long").alias("site_days")]
    return cards.select(*head, *counts, *CARD_COLUMNS)


def retire_dimension(store: AnalyticsStore, dimension: str) -> DataFrame:
    """Drop a dimension: its fact column, dictionary entries, rollup and archive rows.

    Hierarchies with it go too. All later steps work with the dimensions left.
    Returns the archive afterwards.
    """
    gone = [name for name, levels in HIERARCHIES.items() if dimension in levels]
    other = F.col("dimension") != dimension
    tables = {
        "pageviews": store.pageviews().drop(dimension),
        "dictionary": store.dictionary().where(other),
        "monthly": store.monthly().where(other),
        "dim_daily": store.rollup("dim_daily").where(other),
        "hier_daily": store.rollup("hier_daily").where(~F.col("hier").isin(gone)),
    }
    store.replace_tables(tables, retired=(*store.state().retired, dimension))
    return store.monthly()


def reconcile_checks(store: AnalyticsStore) -> list[str]:
    """Names of the audit's checks, by the dimensions and hierarchies that the store has left."""
    dims, hiers = [f"dim:{d}" for d in store.dimensions()], [f"hier:{h}" for h in store.hierarchies()]
    return [*dims, "site_pv", "site_uv", *hiers, "all_time_pv"]


def _mismatches(expected: DataFrame, actual: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keys whose value differs between two tables, a missing side counting as a difference."""
    e = expected.select(*keys, F.col(value).alias("_e"))
    a = actual.select(*[F.col(k).alias(f"_a_{k}") for k in keys], F.col(value).alias("_a"))
    cond = [e[k].eqNullSafe(a[f"_a_{k}"]) for k in keys]
    joined = e.join(a, cond, "full_outer")
    return joined.where(~F.col("_e").eqNullSafe(F.col("_a"))).select(
        *[F.coalesce(F.col(k), F.col(f"_a_{k}")).alias(k) for k in keys]
    )


def reconcile(store: AnalyticsStore, start: date, end: date) -> DataFrame:
    """Audit the sealed rollups of [start, end] against stored rows.

    One row per check: per-value totals of each dimension, daily PV and UV,
    whole hierarchy tuples and all-time PV, with the number of mismatches.
    """
    span = DayRange(start, end)
    pv = scan_range(store.pageviews(), span)

    def in_span(df: DataFrame) -> DataFrame:
        return scan_range(df, span)

    raw_dims = unpivot_dimensions(pv, store.dimensions()).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("pv"))
    rolled_dims = in_span(store.rollup("dim_daily")).groupBy("dimension", "value").agg(F.sum("pv").alias("pv"))
    dim_bad = _mismatches(raw_dims, rolled_dims, ["dimension", "value"], "pv").select(
        F.concat(F.lit("dim:"), F.col("dimension")).alias("check")
    )
    raw_site = rollups.site_daily(pv)
    rolled_site = in_span(store.rollup("site_daily"))
    site_pv_bad = _mismatches(raw_site, rolled_site, ["day"], "pv").select(F.lit("site_pv").alias("check"))
    site_uv_bad = _mismatches(raw_site, rolled_site, ["day"], "uv").select(F.lit("site_uv").alias("check"))
    keys = ["hier", "k0", "k1", "k2"]
    raw_hier = rollups.hier_daily(pv, store.hierarchies()).groupBy(*keys).agg(F.sum("pv").alias("pv"))
    rolled_hier = in_span(store.rollup("hier_daily")).groupBy(*keys).agg(F.sum("pv").alias("pv"))
    hier_bad = _mismatches(raw_hier, rolled_hier, keys, "pv").select(
        F.concat(F.lit("hier:"), F.col("hier")).alias("check")
    )
    totals = (
        pv.agg(F.count(F.lit(1)).alias("pv"))
        .select(F.lit(1).alias("k"), "pv")
        .unionByName(rolled_site.agg(F.coalesce(F.sum("pv"), F.lit(0)).alias("pv")).select(F.lit(2).alias("k"), "pv"))
    )
    all_bad = (
        totals.agg(F.count_distinct("pv").alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("all_time_pv").alias("check"))
    )
    bad = dim_bad.unionByName(site_pv_bad).unionByName(site_uv_bad).unionByName(hier_bad).unionByName(all_bad)
    counts = bad.groupBy("check").agg(F.count(F.lit(1)).alias("mismatches"))
    checks = store.spark.createDataFrame([(c,) for c in reconcile_checks(store)], "check string")
    return checks.join(F.broadcast(counts), "check", "left").select(
        "check", F.coalesce(F.col("mismatches"), F.lit(0)).cast("long").alias("mismatches")
    )
