"""Named maintenance jobs and rollup-backed reads over a fresh analytics store.

Each job builds the state it describes in a new store folder under the
shared folder (the given fact table is attached, never copied), runs the
maintenance step, and returns the table the step produced.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.operators.cards import summary_cards_sealed as cards_sealed
from pageledger.operators.filters import DayRange
from pageledger.plans import maintenance, rollup_reads
from pageledger.plans.defaults import REPORT_DAY, table
from pageledger.sources.session import new_run_dir, use_utc
from pageledger.sources.store import AnalyticsStore
from pageledger.sources.tables import table_path

_JANUARY_SEALED = DayRange(date(2024, 1, 1), date(2024, 1, 28))


def open_store(spark: SparkSession, tables_dir: str, label: str, root: str | None = None) -> AnalyticsStore:
    """A new store whose stored rows are the ``pageviews`` table of ``tables_dir``."""
    use_utc(spark)
    store = AnalyticsStore(spark, root or new_run_dir(spark, label))
    store.attach_fact_table(table_path(tables_dir, "pageviews"))
    return store


def _copy_archive(store: AnalyticsStore, spark: SparkSession, tables_dir: str) -> None:
    store.write_monthly(table(spark, tables_dir, "monthly"))


def seal_days(spark: SparkSession, tables_dir: str, start: date = date(2024, 1, 20), end: date = date(2024, 1, 30)) -> DataFrame:
    """Seal a day range into empty rollups; returns the site rollup written."""
    store = open_store(spark, tables_dir, "seal")
    return maintenance.seal_days(store, start, end)


SEAL_DAYS_SQL = """
SELECT day, count(*) AS pv, count(DISTINCT visitor_id) AS uv FROM pageviews
WHERE day BETWEEN DATE '2024-01-20' AND DATE '2024-01-30' GROUP BY day
"""


def backfill_rollups(spark: SparkSession, tables_dir: str, today: date = REPORT_DAY) -> DataFrame:
    """One-off back-fill of the 31 closed days before today; returns the dimension rollup."""
    store = open_store(spark, tables_dir, "backfill")
    span = maintenance.backfill_rollups(store, today)
    return store.rollup("dim_daily").where(F.col("day").between(F.lit(span.start), F.lit(span.end)))


BACKFILL_ROLLUPS_SQL = " UNION ALL ".join(
    f"SELECT day, '{d}' AS dimension, {d} AS value, count(*) AS pv FROM pageviews "
    f"WHERE day BETWEEN DATE '2023-12-31' AND DATE '2024-01-30' GROUP BY day, {d}"
    for d in ("path", "referrer_domain", "country", "browser", "browser_version", "os", "os_version", "device_type", "device_vendor", "device_model")
)


def _refresh_row(run_day: date | None, result: maintenance.RefreshResult) -> tuple:
    f, b, c = result.forward, result.backward, result.coverage
    row = (
        f.start if f else None,
        f.end if f else None,
        b.start if b else None,
        b.end if b else None,
        c[0] if c else None,
        c[1] if c else None,
    )
    return (run_day, *row) if run_day is not None else row


_REFRESH_SCHEMA = (
    "forward_start date, forward_end date, backward_start date, backward_end date, min_day date, max_day date"
)


def refresh_rollups(
    spark: SparkSession,
    tables_dir: str,
    today: date = REPORT_DAY,
    sealed: DayRange = DayRange(date(2024, 1, 3), date(2024, 1, 10)),
) -> DataFrame:
    """One nightly refresh after ``sealed`` was sealed: the ranges sealed and coverage after."""
    store = open_store(spark, tables_dir, "refresh")
    maintenance.seal_days(store, sealed.start, sealed.end)
    result = maintenance.refresh_rollups(store, today)
    return spark.createDataFrame([_refresh_row(None, result)], _REFRESH_SCHEMA)


def catch_up_rollups(
    spark: SparkSession, tables_dir: str, first: date = date(2024, 1, 25), last: date = REPORT_DAY
) -> DataFrame:
    """Successive nightly refreshes from an empty store, one row per night."""
    store = open_store(spark, tables_dir, "catchup")
    rows = []
    night = first
    while night <= last:
        rows.append(_refresh_row(night, maintenance.refresh_rollups(store, night)))
        night += timedelta(days=1)
    return spark.createDataFrame(rows, "run_day date, " + _REFRESH_SCHEMA)


def apply_retention(
    spark: SparkSession,
    tables_dir: str,
    today: date = REPORT_DAY,
    sealed: DayRange = DayRange(date(2023, 5, 1), date(2024, 1, 30)),
    months: int = 6,
) -> DataFrame:
    """Monthly retention over a store sealed for ``sealed``; returns the archive afterwards."""
    store = open_store(spark, tables_dir, "retention")
    _copy_archive(store, spark, tables_dir)
    maintenance.seal_days(store, sealed.start, sealed.end)
    return maintenance.apply_retention(store, today, months)


def nightly_run(
    spark: SparkSession,
    tables_dir: str,
    nights: tuple[date, ...] = (date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 1)),
    sealed: DayRange = DayRange(date(2023, 5, 1), date(2024, 1, 20)),
) -> DataFrame:
    """Successive nights over one store that gains each day's rows before its night; one row per night."""
    use_utc(spark)
    store = AnalyticsStore(spark, new_run_dir(spark, "nightly"))
    rows = table(spark, tables_dir, "pageviews")
    _copy_archive(store, spark, tables_dir)
    store.append_pageviews(rows.where(F.col("day") <= F.lit(nights[0])))
    maintenance.seal_days(store, sealed.start, sealed.end)
    report = []
    for before, night in zip((None, *nights), nights):
        if before:
            store.append_pageviews(rows.where((F.col("day") > F.lit(before)) & (F.col("day") <= F.lit(night))))
        after = maintenance.nightly_run(store, night)
        report.append(after.first())
    return spark.createDataFrame(report, after.schema)


def uv_snapshot(spark: SparkSession, tables_dir: str, today: date = REPORT_DAY) -> DataFrame:
    """Write the nightly visitor snapshot of a store that has none yet; returns the snapshot table."""
    return maintenance.take_snapshot(open_store(spark, tables_dir, "snapshot"), today)


UV_SNAPSHOT_SQL = """
SELECT DATE '2024-01-31' AS as_of,
  count(DISTINCT visitor_id) FILTER (WHERE day BETWEEN DATE '2024-01-25' AND DATE '2024-01-31') AS last7d,
  count(DISTINCT visitor_id) FILTER (WHERE day BETWEEN DATE '2024-01-02' AND DATE '2024-01-31') AS last30d,
  count(DISTINCT visitor_id) AS all_time, DATE '2024-01-31' AS all_time_as_of
FROM pageviews
"""


def routed_reports(spark: SparkSession, tables_dir: str, sealed: DayRange = _JANUARY_SEALED) -> DataFrame:
    """Seven typical report requests over one store, each answered from the source that fits it."""
    store = _sealed_through(spark, tables_dir, "routed", sealed)
    span = DayRange(date(2024, 1, 20), date(2024, 1, 31))
    requests = {
        "referrer": {"dims": ["referrer_domain"]},
        "device": {"dims": ["device_type", "device_vendor"]},
        "pair": {"dims": ["country", "os"]},
        "visitors": {"dims": ["browser"], "metric": "uv"},
        "ios": {"dims": ["path"], "include": [("os", "iOS")]},
        "early": {"dims": ["country"], "day_range": DayRange(date(2023, 12, 31), span.end)},
        "tail": {"dims": ["country"], "day_range": DayRange(date(2024, 1, 29), span.end)},
    }
    answers = [
        rollup_reads.routed_report(store, **({"day_range": span} | request)).select(F.lit(name).alias("request"), "*")
        for name, request in requests.items()
    ]
    return reduce(DataFrame.unionByName, answers)


def retire_dimension(spark: SparkSession, tables_dir: str, dimension: str = "device_model") -> DataFrame:
    """Retire one dimension from the fact table, dictionary and archive; returns the archive."""
    store = open_store(spark, tables_dir, "retire")
    _copy_archive(store, spark, tables_dir)
    store.write_dictionary(table(spark, tables_dir, "dictionary"))
    return maintenance.retire_dimension(store, dimension)


def _sealed_through(spark: SparkSession, tables_dir: str, label: str, sealed: DayRange) -> AnalyticsStore:
    store = open_store(spark, tables_dir, label)
    maintenance.seal_days(store, sealed.start, sealed.end)
    return store


def breakdown_from_rollup(
    spark: SparkSession,
    tables_dir: str,
    dim: str = "country",
    day_range: DayRange = DayRange(date(2024, 1, 20), date(2024, 1, 31)),
    limit: int = 10,
    sealed: DayRange = _JANUARY_SEALED,
) -> DataFrame:
    """Top values by page views from sealed dimension rollups plus the unsealed tail."""
    store = _sealed_through(spark, tables_dir, "rollup-read", sealed)
    return rollup_reads.breakdown_from_rollup(
        store.rollup("dim_daily"), store.pageviews(), store.coverage(), dim, day_range, limit
    )


BREAKDOWN_FROM_ROLLUP_SQL = """
WITH rows AS (SELECT * FROM pageviews WHERE day BETWEEN DATE '2024-01-20' AND DATE '2024-01-31'),
g AS (SELECT coalesce(country, '(unknown)') AS value, count(*) AS pv FROM rows GROUP BY country)
SELECT g.*, (SELECT count(*) FROM rows) AS total FROM (SELECT * FROM g ORDER BY pv DESC, value LIMIT 10) g
"""


def hierarchy_from_rollup(
    spark: SparkSession,
    tables_dir: str,
    hier: str = "device",
    depth: int = 2,
    day_range: DayRange = DayRange(date(2024, 1, 15), date(2024, 1, 31)),
    limit: int = 50,
    sealed: DayRange = _JANUARY_SEALED,
) -> DataFrame:
    """Page views of a hierarchy prefix from sealed hierarchy rollups plus the unsealed tail."""
    store = _sealed_through(spark, tables_dir, "rollup-read", sealed)
    return rollup_reads.hierarchy_from_rollup(
        store.rollup("hier_daily"), store.pageviews(), store.coverage(), hier, depth, day_range, limit
    )


HIERARCHY_FROM_ROLLUP_SQL = """
WITH rows AS (SELECT * FROM pageviews WHERE day BETWEEN DATE '2024-01-15' AND DATE '2024-01-31'),
g AS (SELECT coalesce(device_type, '(unknown)') AS device_type, coalesce(device_vendor, '(unknown)') AS device_vendor,
             count(*) AS pv FROM rows GROUP BY ALL)
SELECT g.*, (SELECT count(*) FROM rows) AS total FROM (SELECT * FROM g ORDER BY pv DESC, device_type, device_vendor LIMIT 50) g
"""


def trend_from_rollup(
    spark: SparkSession,
    tables_dir: str,
    day_range: DayRange = DayRange(date(2024, 1, 20), date(2024, 1, 31)),
    metric: str = "uv",
    sealed: DayRange = _JANUARY_SEALED,
) -> DataFrame:
    """Daily exact unique visitors, sealed days from the site rollup, zero-filled."""
    store = _sealed_through(spark, tables_dir, "rollup-read", sealed)
    return rollup_reads.trend_from_rollup(
        spark, store.rollup("site_daily"), store.pageviews(), store.coverage(), day_range, metric
    )


TREND_FROM_ROLLUP_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-20', DATE '2024-02-01', INTERVAL 1 DAY) t(d)),
per_day AS (SELECT day, count(DISTINCT visitor_id) AS uv FROM pageviews GROUP BY day)
SELECT days.day, CAST(coalesce(uv, 0) AS BIGINT) AS uv FROM days LEFT JOIN per_day USING (day) ORDER BY day
"""


def summary_cards_sealed(
    spark: SparkSession,
    tables_dir: str,
    today: date = REPORT_DAY,
    sealed: DayRange = DayRange(date(2023, 7, 1), date(2024, 1, 29)),
) -> DataFrame:
    """Headline cards served from nightly state: sealed site rollup, raw tail and snapshot."""
    store = open_store(spark, tables_dir, "cards")
    _copy_archive(store, spark, tables_dir)
    maintenance.seal_days(store, sealed.start, sealed.end)
    snapshot = maintenance.take_snapshot(store, today)
    return cards_sealed(
        store.pageviews(), store.rollup("site_daily"), store.monthly(), snapshot, store.coverage(), today
    )


SUMMARY_CARDS_SEALED_SQL = """
SELECT
  count(*) FILTER (WHERE day = DATE '2024-01-31') AS today_pv,
  count(DISTINCT visitor_id) FILTER (WHERE day = DATE '2024-01-31') AS today_uv,
  count(*) FILTER (WHERE day BETWEEN DATE '2024-01-25' AND DATE '2024-01-31') AS last7_pv,
  count(DISTINCT visitor_id) FILTER (WHERE day BETWEEN DATE '2024-01-25' AND DATE '2024-01-31') AS last7_uv,
  count(*) FILTER (WHERE day BETWEEN DATE '2024-01-02' AND DATE '2024-01-31') AS last30_pv,
  count(DISTINCT visitor_id) FILTER (WHERE day BETWEEN DATE '2024-01-02' AND DATE '2024-01-31') AS last30_uv,
  count(*) FILTER (WHERE day BETWEEN DATE '2023-07-01' AND DATE '2024-01-31')
    + (SELECT CAST(coalesce(sum(pv), 0) AS BIGINT) FROM monthly WHERE dimension = 'total') AS all_pv,
  count(DISTINCT visitor_id) AS all_uv,
  DATE '2024-01-31' AS uv_as_of
FROM pageviews
"""


_ARCHIVE_DIMS = ("path", "referrer_domain", "country", "browser", "browser_version", "os", "os_version", "device_type", "device_vendor", "device_model")

APPLY_RETENTION_SQL = (
    "WITH rows AS (SELECT *, CAST(strftime(day, '%Y%m') AS INTEGER) AS month FROM pageviews WHERE day < DATE '2023-07-01'), fresh AS ("
    + " UNION ALL ".join(
        ["SELECT month, 'total' AS dimension, '' AS value, count(*) AS pv, count(DISTINCT visitor_id) AS uv FROM rows GROUP BY month"]
        + [
            f"SELECT month, '{d}', coalesce({d}, '{'(direct)' if d == 'referrer_domain' else '(unknown)'}'), count(*), count(DISTINCT visitor_id) FROM rows GROUP BY ALL"
            for d in _ARCHIVE_DIMS
        ]
    )
    + ") SELECT m.* FROM monthly m WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.month = m.month AND f.dimension = m.dimension AND f.value = m.value)"
    " UNION ALL SELECT * FROM fresh"
)

RETIRE_DIMENSION_SQL = "SELECT * FROM monthly WHERE dimension <> 'device_model'"
