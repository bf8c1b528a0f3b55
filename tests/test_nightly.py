"""Steps of one store in sequence, request bodies at the edge of JSON, and reports that choose their source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from pageledger.operators.hierarchy import nested_tree
from pageledger.plans import maintenance, maintenance_jobs

VIEW = "event_id long, day date, visitor_id long, path string, referrer_domain string, country string, browser string, browser_version string, os string, os_version string, device_type string, device_vendor string, device_model string"


def views(spark, *days):
    rows = [(k, day, k, "/", None, "JP", "B", "1", "O", "1", "desktop", None, None) for k, day in enumerate(days)]
    return spark.createDataFrame(rows, VIEW)


def test_late_rows_of_archived_months_are_reported(spark, tmp_path):
    store = maintenance_jobs.AnalyticsStore(spark, str(tmp_path / "store"))
    store.append_pageviews(views(spark, date(2023, 5, 3), date(2024, 1, 30)))
    night = maintenance.nightly_run(store, date(2024, 1, 31)).first()
    assert (night["stored_rows"], night["all_pv"]) == (1, 2)
    store.append_pageviews(views(spark, date(2023, 5, 4), date(2024, 1, 31)))
    assert [r["day"] for r in store.late_rows().collect()] == [date(2023, 5, 4)]
    assert store.pageviews().count() == 2


def test_refresh_works_after_a_dimension_is_retired(spark, tmp_path):
    store = maintenance_jobs.AnalyticsStore(spark, str(tmp_path / "store"))
    store.append_pageviews(views(spark, date(2024, 1, 29), date(2024, 1, 30)))
    maintenance.retire_dimension(store, "device_model")
    maintenance.refresh_rollups(store, date(2024, 1, 31))
    dims = store.rollup("dim_daily").select("dimension").distinct()
    assert dims.count() == 9 and dims.where("dimension = 'device_model'").isEmpty()


def test_nested_tree_orders_children_by_value_then_key(spark):
    rows = spark.createDataFrame([("1", "b"), ("1", "a"), ("1", "c"), ("1", "c"), ("2", "a")], "os string, os_version string")
    tree = {r["key"]: [(c["key"], c["value"]) for c in r["children"]] for r in nested_tree(rows, ["os", "os_version"]).collect()}
    assert tree == {"1": [("c", 2), ("a", 1), ("b", 1)], "2": [("a", 1)]}


def test_reports_choose_a_source_and_agree_with_stored_rows(spark, sf0001):
    found = maintenance_jobs.routed_reports(spark, sf0001)
    sources = {r["request"]: r["source"] for r in found.select("request", "source").distinct().collect()}
    assert sources == {"referrer": "rollup", "device": "rollup"} | dict.fromkeys(("pair", "visitors", "ios", "early", "tail"), "raw")
    stored = spark.read.parquet(f"{sf0001}/pageviews.parquet").where(F.col("day").between("2024-01-20", "2024-01-31")).count()
    assert {r["total"] for r in found.where("source = 'rollup'").collect()} == {stored}
