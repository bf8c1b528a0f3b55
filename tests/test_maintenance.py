"""Maintenance invariants: rollups equal stored rows, reseal is idempotent, retention keeps all-time PV."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from pageledger.operators import rollups
from pageledger.operators.filters import DayRange
from pageledger.plans import maintenance, rollup_reads
from pageledger.plans.maintenance_jobs import open_store


def collect_sorted(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


def test_refresh_table(spark, sf001):
    cases = [
        (None, ((date(2024, 1, 29), date(2024, 1, 30)), (date(2024, 1, 26), date(2024, 1, 28))), (date(2024, 1, 26), date(2024, 1, 30))),
        ((date(2024, 1, 1), date(2024, 1, 29)), ((date(2024, 1, 29), date(2024, 1, 30)), None), None),
        ((date(2024, 1, 3), date(2024, 1, 10)), ((date(2024, 1, 11), date(2024, 1, 17)), (date(2023, 12, 31), date(2024, 1, 2))), None),
    ]
    for before, (forward, backward), after in cases:
        store = open_store(spark, sf001, "test-refresh")
        if before:
            maintenance.seal_days(store, *before)
        result = maintenance.refresh_rollups(store, date(2024, 1, 31))
        assert (result.forward.start, result.forward.end) == forward
        if backward:
            assert (result.backward.start, result.backward.end) == backward
        if after:
            assert result.coverage == after


def test_reseal_is_idempotent_and_equals_raw(spark, sf001):
    store = open_store(spark, sf001, "test-seal")
    span = DayRange(date(2024, 1, 20), date(2024, 1, 22))
    maintenance.seal_days(store, span.start, span.end)
    first = collect_sorted(store.rollup("dim_daily"))
    maintenance.seal_days(store, span.start, span.end)
    assert collect_sorted(store.rollup("dim_daily")) == first
    raw = rollups.dim_daily(store.pageviews().where(F.col("day").between(F.lit(span.start), F.lit(span.end))))
    assert collect_sorted(raw.select("day", "dimension", "value", "pv")) == first
    assert store.coverage() == (span.start, span.end)


def test_rollup_plus_tail_equals_raw_at_every_split(spark, sf001):
    store = open_store(spark, sf001, "test-split")
    span = DayRange(date(2024, 1, 25), date(2024, 1, 31))
    raw = collect_sorted(
        rollup_reads.breakdown_from_rollup(store.rollup("dim_daily"), store.pageviews(), None, "country", span, 200)
    )
    for hi in (date(2024, 1, 25), date(2024, 1, 28), date(2024, 1, 31)):
        maintenance.seal_days(store, span.start, hi)
        got = collect_sorted(
            rollup_reads.breakdown_from_rollup(store.rollup("dim_daily"), store.pageviews(), (span.start, hi), "country", span, 200)
        )
        assert got == raw


def test_dimension_pv_sums_to_total_in_archive(spark, sf001):
    pv = spark.read.parquet(f"{sf001}/pageviews.parquet").where(F.col("day") < F.lit(date(2023, 7, 1)))
    archive = rollups.monthly_archive(pv)
    sums = archive.groupBy("month", "dimension").agg(F.sum("pv").alias("pv"))
    totals = sums.where(F.col("dimension") == "total").select("month", F.col("pv").alias("total"))
    bad = sums.join(totals, "month").where(F.col("pv") != F.col("total"))
    assert bad.count() == 0


def test_retention_keeps_all_time_pv(spark, sf0001):
    store = open_store(spark, sf0001, "test-retention")
    store.write_monthly(spark.read.parquet(f"{sf0001}/monthly.parquet").limit(0))
    before = store.pageviews().count()
    maintenance.apply_retention(store, date(2024, 1, 31))
    after_rows = store.pageviews().count()
    archived = store.monthly().where(F.col("dimension") == "total").agg(F.sum("pv")).first()[0]
    assert after_rows + archived == before
