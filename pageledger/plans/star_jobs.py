"""Named jobs over the dictionary-encoded (star) form of the fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.operators import star
from pageledger.plans.defaults import table
from pageledger.plans.maintenance import seal_days
from pageledger.sources.session import new_run_dir
from pageledger.sources.store import AnalyticsStore


def extend_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """New dictionary entries for stored values without one, appended to the dictionary.

    Returns the new entries only; existing entries never change.
    """
    out_dir = out_dir or new_run_dir(spark, "dictionary")
    existing = table(spark, tables_dir, "dictionary")
    new = star.extend_dictionary(table(spark, tables_dir, "pageviews"), existing).checkpoint(eager=True)
    existing.unionByName(new).write.mode("errorifexists").parquet(f"{out_dir}/dictionary")
    return new


def encode_star(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode the fact table with the extended dictionary; writes both, returns the encoded rows."""
    out_dir = out_dir or new_run_dir(spark, "star")
    pv = table(spark, tables_dir, "pageviews")
    existing = table(spark, tables_dir, "dictionary")
    new = star.extend_dictionary(pv, existing)
    existing.unionByName(new).write.mode("errorifexists").parquet(f"{out_dir}/dictionary")
    dictionary = spark.read.parquet(f"{out_dir}/dictionary")
    star.encode_star(pv, dictionary).write.mode("errorifexists").parquet(f"{out_dir}/star_events")
    return spark.read.parquet(f"{out_dir}/star_events")


def decode_star_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve every id of the encoded dump to its text; no row lost or repeated."""
    return star.decode_star(table(spark, tables_dir, "star_events"), table(spark, tables_dir, "dictionary"))


def import_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move an encoded dump into the fact table of a new store and seal its days.

    Returns, for each dimension, how many rows resolved, were absent or dangled.
    """
    dump, dictionary = table(spark, tables_dir, "star_events"), table(spark, tables_dir, "dictionary")
    store = AnalyticsStore(spark, new_run_dir(spark, "import"))
    store.append_pageviews(star.decode_star(dump, dictionary, labelled=False))
    first, last = store.pageviews().agg(F.min("day"), F.max("day")).first()
    if first:
        seal_days(store, first, last)
    report = star.decoding_report(dump, dictionary)
    every = spark.createDataFrame([(d,) for d in _DIM_ID], "dimension string")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in report.columns if c != "dimension"]
    return every.join(report, "dimension", "left").select("dimension", *counts)


_DIM_ID = {
    "path": "path_id", "referrer_domain": "ref_domain_id", "country": "country_id", "browser": "browser_id",
    "browser_version": "browser_ver_id", "os": "os_id", "os_version": "os_ver_id", "device_type": "device_type_id",
    "device_vendor": "device_vendor_id", "device_model": "device_model_id",
}

DECODE_STAR_DUMP_SQL = (
    "SELECT s.id AS event_id, CAST(strptime(CAST(s.day AS VARCHAR), '%Y%m%d') AS DATE) AS day, s.visitor_id, "
    + ", ".join(
        f"coalesce((SELECT min(value) FROM dictionary x WHERE x.dimension = '{d}' AND x.id = s.{c}), "
        f"'{'(direct)' if d == 'referrer_domain' else '(unknown)'}') AS {d}"
        for d, c in _DIM_ID.items()
    )
    + " FROM star_events s"
)


def star_breakdown_pageviews(
    spark: SparkSession,
    tables_dir: str,
    dim: str = "country",
    start: date = date(2024, 1, 1),
    end: date = date(2024, 1, 31),
    limit: int = 10,
) -> DataFrame:
    """Top id groups of one dimension by page views on the encoded dump, labelled after the cut."""
    lo, hi = int(start.strftime("%Y%m%d")), int(end.strftime("%Y%m%d"))
    rows = table(spark, tables_dir, "star_events").where(F.col("day").between(lo, hi))
    return star.star_breakdown(rows, table(spark, tables_dir, "dictionary"), dim, limit)


STAR_BREAKDOWN_PAGEVIEWS_SQL = """
WITH rows AS (SELECT * FROM star_events WHERE day BETWEEN 20240101 AND 20240131),
g AS (SELECT country_id AS value_id, count(*) AS pv FROM rows GROUP BY country_id),
top AS (SELECT * FROM g ORDER BY pv DESC, value_id NULLS FIRST LIMIT 10)
SELECT top.value_id, coalesce((SELECT min(value) FROM dictionary d WHERE d.dimension = 'country' AND d.id = top.value_id), '(unknown)') AS value,
       top.pv, (SELECT count(*) FROM rows) AS total
FROM top
"""

EXTEND_DICTIONARY_SQL = """
WITH seen AS (
""" + " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, {d} AS value, min(event_id) AS first_event FROM pageviews WHERE {d} IS NOT NULL AND {d} <> '' GROUP BY {d}"
    for d in _DIM_ID
) + """
), new AS (
  SELECT s.* FROM seen s WHERE NOT EXISTS (SELECT 1 FROM dictionary d WHERE d.dimension = s.dimension AND d.value = s.value)
)
SELECT n.dimension,
  CAST(coalesce((SELECT max(id) FROM dictionary d WHERE d.dimension = n.dimension), 0)
       + row_number() OVER (PARTITION BY n.dimension ORDER BY n.first_event, n.value) AS BIGINT) AS id,
  n.value
FROM new n
"""

IMPORT_DUMP_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, count(x.value) FILTER (s.{c} <> 0) AS rows_resolved, count(*) FILTER (coalesce(s.{c}, 0) = 0) AS rows_absent, "
    f"count(*) FILTER (s.{c} <> 0 AND x.value IS NULL) AS rows_dangling, count(DISTINCT x.value) FILTER (s.{c} <> 0) AS values_used "
    f"FROM star_events s LEFT JOIN dictionary x ON x.dimension = '{d}' AND x.id = s.{c}"
    for d, c in _DIM_ID.items()
)
