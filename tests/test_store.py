"""Versioned tables, the record of dimensions, and star encoding, on made-up page views."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from pageledger.operators.reports import breakdown
from pageledger.operators.star import decode_star, encode_star
from pageledger.plans import maintenance
from pageledger.sources.session import use_utc
from pageledger.sources.store import ROLLUPS, AnalyticsStore
from tests.test_nightly import VIEW

TODAY = date(2024, 1, 31)


@pytest.fixture()
def store(spark, tmp_path):
    days = [date(2023, month, 3) for month in range(5, 13)] + [date(2024, 1, day) for day in (1, 29, 30, 31)]
    rows = [(k, day, k % 3, f"/{k % 2}/", None, "JP", "B", "1", "O", "1", "desktop", None, "M") for k, day in enumerate(days * 2)]
    store = AnalyticsStore(use_utc(spark), str(tmp_path / "store"))
    store.append_pageviews(spark.createDataFrame(rows, VIEW))
    maintenance.seal_days(store, date(2023, 5, 1), date(2024, 1, 30))
    return store


def test_retention_removes_archived_days(spark, store):
    maintenance.apply_retention(store, TODAY)
    again = AnalyticsStore(spark, store.root)
    for table in ("pageviews", *ROLLUPS):
        assert spark.read.parquet(again.path(table)).agg(F.min("day")).first()[0] == date(2023, 7, 3)
    archived = again.monthly().where("dimension = 'total'").agg(F.sum("pv")).first()[0]
    assert (archived, again.pageviews().count()) == (4, 20)
    assert again.coverage() == (date(2023, 7, 1), date(2024, 1, 30))
    before = again.path("pageviews")
    maintenance.apply_retention(again, TODAY)
    assert again.path("pageviews") == before


def test_audit_after_a_dimension_is_retired(spark, store):
    maintenance.retire_dimension(store, "device_model")
    again = AnalyticsStore(spark, store.root)
    assert "device_model" not in again.pageviews().columns
    span = (date(2023, 5, 1), date(2024, 1, 30))
    checks = {row["check"]: row["mismatches"] for row in maintenance.reconcile(again, *span).collect()}
    assert len(checks) == 14 and set(checks.values()) == {0}
    assert not {"dim:device_model", "hier:device"} & set(checks)
    maintenance.refresh_rollups(again, TODAY)
    assert set(row["mismatches"] for row in maintenance.reconcile(again, *span).collect()) == {0}


def test_catching_up_closes_the_gap(store):
    store.write_coverage(date(2023, 12, 20), date(2024, 1, 10))
    nights = [maintenance.refresh_rollups(store, date(2024, 1, day)) for day in (29, 30, 31)]
    assert [(night.forward.start.day, night.forward.end.day) for night in nights] == [(11, 17), (18, 24), (25, 30)]
    assert [night.coverage[0] for night in nights] == [date(2023, 12, 17), date(2023, 12, 14), date(2023, 12, 11)]


def test_star_encoding_goes_back_and_forth(spark, store):
    pv = store.pageviews()
    entries = [("path", 1, "/0/"), ("path", 4, "/1/"), ("country", 1, "JP"), ("browser", 1, "B"), ("browser_version", 1, "1"), ("os", 2, "O")]
    entries += [("os_version", 1, "1"), ("device_type", 1, "desktop"), ("device_model", 3, "M")]
    dictionary = spark.createDataFrame(entries, "dimension string, id long, value string")
    star = encode_star(pv, dictionary)
    assert {(row.path_id, row.ref_domain_id, row.os_id, row.device_model_id) for row in star.collect()} == {(1, None, 2, 3), (4, None, 2, 3)}
    back = decode_star(star, dictionary, labelled=False)
    assert sorted(back.collect()) == sorted(pv.select(*back.columns).collect())


def test_long_breakdowns_rank_in_two_steps(spark):
    rows = spark.range(5000).select(
        F.col("id").alias("visitor_id"), (F.col("id") % 2500).cast("string").alias("path"), F.lit("JP").alias("country")
    )
    rows = rows.unionByName(rows.where("path < '2'"))
    top = breakdown(rows, ["path", "country"], "pv", 2000).collect()
    counts = sorted(((-row.pv, row.path) for row in top))
    want = sorted((-4 if str(k) < "2" else -2, str(k)) for k in range(2500))
    assert counts == want[:2000] and {row.total for row in top} == {rows.count()}
