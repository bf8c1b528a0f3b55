"""Steps that follow one another, and values outside the usual tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F
from pageledger.operators.reports import country_report
from pageledger.operators.star import dense_numbering


def test_any_country_code_keeps_its_name(spark):
    views = spark.createDataFrame([(date(2024, 1, 1), 1, c) for c in ("T1", "jp", "FR")], "day date, visitor_id long, country string")
    names = spark.createDataFrame([("T1", "Tor", 1.0, 2.0), ("jp", "Japan", 3.0, 4.0)], "country string, name string, lon double, lat double")
    assert {r["country"]: r["name"] for r in country_report(views, names).collect()} == {"T1": "Tor", "jp": "Japan", "FR": "FR"}


def test_numbers_are_unique_without_exchange_reuse(spark):
    rows = spark.range(20_000).select((F.col("id") % 3).alias("kind"), F.xxhash64("id").alias("value"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = dense_numbering(rows, "kind", ["value"])
        assert numbered.select("kind", "seq").distinct().count() == 20_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
