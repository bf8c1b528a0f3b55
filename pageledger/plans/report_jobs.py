"""Named reports over the stored page views.

Each job takes (spark, tables_dir) and returns a DataFrame; parameters are
keyword arguments defaulting to the dashboard's everyday questions as of the
reporting day. The ``*_SQL`` constants state the same results in DuckDB SQL
over views named after the tables; tests compare the two.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.operators import hierarchy, reports, rollups
from pageledger.operators.cards import summary_cards as cards_from_rows
from pageledger.operators.filters import DayRange, include_filter as keep_matching
from pageledger.operators.filters import exclude_filter as drop_matching
from pageledger.operators.filters import narrow, resolve_range, scan_range as rows_in_range
from pageledger.plans.defaults import REPORT_DAY, table

LAST7 = resolve_range(REPORT_DAY)
LAST28 = resolve_range(REPORT_DAY, preset="last28")


def scan_range(spark: SparkSession, tables_dir: str, today: date = REPORT_DAY, start: date | None = date(2023, 1, 1), end: date | None = None) -> DataFrame:
    """Stored page views of a requested range after defaults, collapse and the 185-day cap."""
    return rows_in_range(table(spark, tables_dir, "pageviews"), resolve_range(today, start, end))


SCAN_RANGE_SQL = "SELECT * FROM pageviews WHERE day BETWEEN DATE '2023-07-31' AND DATE '2024-01-31'"


def include_filter(spark: SparkSession, tables_dir: str, pairs=(("country", "JP"), ("device_type", "mobile"))) -> DataFrame:
    """Page views equal on every requested (dimension, value) pair, over the whole table."""
    kept = keep_matching(table(spark, tables_dir, "pageviews"), pairs)
    return kept.select("event_id", "day", "visitor_id", "country", "device_type")


INCLUDE_FILTER_SQL = """
SELECT event_id, day, visitor_id, country, device_type FROM pageviews
WHERE country = 'JP' AND device_type = 'mobile'
"""


def exclude_filter(spark: SparkSession, tables_dir: str, pairs=(("referrer_domain", "(internal)"), ("country", "XX"))) -> DataFrame:
    """Page views matching no excluded pair; NULLs of an excluded dimension stay."""
    kept = drop_matching(table(spark, tables_dir, "pageviews"), pairs)
    return kept.select("event_id", "referrer_domain", "country")


EXCLUDE_FILTER_SQL = """
SELECT event_id, referrer_domain, country FROM pageviews
WHERE referrer_domain IS DISTINCT FROM '(internal)' AND country IS DISTINCT FROM 'XX'
"""


def _breakdown(spark, tables_dir, dims, metric, limit, day_range=LAST7, include=(), exclude=()) -> DataFrame:
    rows = narrow(table(spark, tables_dir, "pageviews"), day_range, include, exclude)
    return reports.breakdown(rows, dims, metric, limit)


def breakdown_pageviews(spark: SparkSession, tables_dir: str, dim: str = "referrer_domain", limit: int = 10, day_range: DayRange = LAST7) -> DataFrame:
    """Top values of one dimension by page views, with the total over all groups."""
    return _breakdown(spark, tables_dir, [dim], "pv", limit, day_range)


def _top_sql(dim_exprs: list[str], names: list[str], metric_sql: str, metric: str, limit: int, where: str) -> str:
    keys = ", ".join(f"{e} AS {n}" for e, n in zip(dim_exprs, names))
    order = ", ".join(names)
    total = "count(*)" if metric == "pv" else "count(DISTINCT visitor_id)"
    return f"""
WITH rows AS (SELECT * FROM pageviews WHERE {where}),
groups AS (SELECT {keys}, {metric_sql} AS {metric} FROM rows GROUP BY ALL),
total AS (SELECT {total} AS total FROM rows)
SELECT g.*, t.total FROM (SELECT * FROM groups ORDER BY {metric} DESC, {order} LIMIT {limit}) g, total t
"""


_LAST7_SQL = "day BETWEEN DATE '2024-01-25' AND DATE '2024-01-31'"

BREAKDOWN_PAGEVIEWS_SQL = _top_sql(["coalesce(referrer_domain, '(direct)')"], ["value"], "count(*)", "pv", 10, _LAST7_SQL)


def breakdown_visitors(spark: SparkSession, tables_dir: str, dim: str = "browser", limit: int = 10, day_range: DayRange = LAST7) -> DataFrame:
    """Top values of one dimension by exact unique visitors, with the range's distinct total."""
    return _breakdown(spark, tables_dir, [dim], "uv", limit, day_range)


BREAKDOWN_VISITORS_SQL = _top_sql(["coalesce(browser, '(unknown)')"], ["value"], "count(DISTINCT visitor_id)", "uv", 10, _LAST7_SQL)


def breakdown_tuples_pageviews(spark: SparkSession, tables_dir: str, dims=("country", "path"), limit: int = 100, day_range: DayRange = LAST7) -> DataFrame:
    """Top combinations of two dimensions by page views, with the range total."""
    return _breakdown(spark, tables_dir, list(dims), "pv", limit, day_range)


BREAKDOWN_TUPLES_PAGEVIEWS_SQL = _top_sql(
    ["coalesce(country, '(unknown)')", "coalesce(path, '(unknown)')"], ["country", "path"], "count(*)", "pv", 100, _LAST7_SQL
)


def breakdown_tuples_visitors(
    spark: SparkSession,
    tables_dir: str,
    dims=("os", "os_version"),
    limit: int = 50,
    day_range: DayRange = DayRange(date(2023, 12, 18), date(2024, 1, 31)),
) -> DataFrame:
    """Top combinations of two dimensions by exact unique visitors, with the distinct total."""
    return _breakdown(spark, tables_dir, list(dims), "uv", limit, day_range)


BREAKDOWN_TUPLES_VISITORS_SQL = _top_sql(
    ["coalesce(os, '(unknown)')", "coalesce(os_version, '(unknown)')"],
    ["os", "os_version"],
    "count(DISTINCT visitor_id)",
    "uv",
    50,
    "day BETWEEN DATE '2023-12-18' AND DATE '2024-01-31'",
)


def top_referrers_last7_visitors(spark: SparkSession, tables_dir: str, today: date = REPORT_DAY) -> DataFrame:
    """Top referrers by exact unique visitors over the last 7 days, unknown country excluded.

    total is the distinct visitor count of all remaining rows, not a sum of groups.
    """
    return _breakdown(spark, tables_dir, ["referrer_domain"], "uv", 10, resolve_range(today), exclude=[("country", "XX")])


TOP_REFERRERS_LAST7_VISITORS_SQL = _top_sql(
    ["coalesce(referrer_domain, '(direct)')"],
    ["value"],
    "count(DISTINCT visitor_id)",
    "uv",
    10,
    _LAST7_SQL + " AND country IS DISTINCT FROM 'XX'",
)


def us_top_paths(spark: SparkSession, tables_dir: str, country: str = "US", today: date = REPORT_DAY) -> DataFrame:
    """Top pages by page views for one country over the last 7 days, with the filtered total."""
    return _breakdown(spark, tables_dir, ["path"], "pv", 10, resolve_range(today), include=[("country", country)])


US_TOP_PATHS_SQL = _top_sql(["coalesce(path, '(unknown)')"], ["value"], "count(*)", "pv", 10, _LAST7_SQL + " AND country = 'US'")


def device_drilldown(spark: SparkSession, tables_dir: str, today: date = REPORT_DAY, limit: int = 2000) -> DataFrame:
    """Page views by device type, vendor and model over the last 7 days, up to the tuple limit."""
    return _breakdown(spark, tables_dir, ["device_type", "device_vendor", "device_model"], "pv", limit, resolve_range(today))


DEVICE_DRILLDOWN_SQL = _top_sql(
    ["coalesce(device_type, '(unknown)')", "coalesce(device_vendor, '(unknown)')", "coalesce(device_model, '(unknown)')"],
    ["device_type", "device_vendor", "device_model"],
    "count(*)",
    "pv",
    2000,
    _LAST7_SQL,
)


def daily_trend_pageviews(
    spark: SparkSession,
    tables_dir: str,
    day_range: DayRange = DayRange(date(2023, 12, 20), date(2024, 1, 31)),
    include=(("country", "US"),),
) -> DataFrame:
    """Page views per day under an include filter, zero-filled over the range."""
    rows = narrow(table(spark, tables_dir, "pageviews"), day_range, include)
    return reports.daily_trend(spark, rows, day_range, "pv")


def _trend_sql(metric_sql: str, metric: str, lo: str, hi: str, where: str = "TRUE") -> str:
    return f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '{lo}', DATE '{hi}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
per_day AS (SELECT day, {metric_sql} AS {metric} FROM pageviews WHERE day BETWEEN DATE '{lo}' AND DATE '{hi}' AND {where} GROUP BY day)
SELECT days.day, CAST(coalesce(per_day.{metric}, 0) AS BIGINT) AS {metric} FROM days LEFT JOIN per_day USING (day) ORDER BY day
"""


DAILY_TREND_PAGEVIEWS_SQL = _trend_sql("count(*)", "pv", "2023-12-20", "2024-01-31", "country = 'US'")


def daily_trend_visitors(
    spark: SparkSession, tables_dir: str, day_range: DayRange = DayRange(date(2023, 4, 20), date(2023, 5, 10))
) -> DataFrame:
    """Exact unique visitors per day, zero-filled, including days before the data begin."""
    rows = narrow(table(spark, tables_dir, "pageviews"), day_range)
    return reports.daily_trend(spark, rows, day_range, "uv")


DAILY_TREND_VISITORS_SQL = _trend_sql("count(DISTINCT visitor_id)", "uv", "2023-04-20", "2023-05-10")


def filtered_visitor_trend(
    spark: SparkSession,
    tables_dir: str,
    day_range: DayRange = DayRange(date(2024, 1, 1), date(2024, 1, 31)),
    referrer: str = "www.searchly.example",
) -> DataFrame:
    """Daily exact unique visitors for one traffic source on non-desktop devices, zero-filled."""
    rows = narrow(
        table(spark, tables_dir, "pageviews"),
        day_range,
        include=[("referrer_domain", referrer)],
        exclude=[("device_type", "desktop")],
    )
    return reports.daily_trend(spark, rows, day_range, "uv")


FILTERED_VISITOR_TREND_SQL = _trend_sql(
    "count(DISTINCT visitor_id)",
    "uv",
    "2024-01-01",
    "2024-01-31",
    "referrer_domain = 'www.searchly.example' AND device_type IS DISTINCT FROM 'desktop'",
)


def overview_panels(spark: SparkSession, tables_dir: str, day_range: DayRange = LAST7, include=()) -> DataFrame:
    """Top 8 values by page views for six panels, each with its share of the panel's largest."""
    rows = narrow(table(spark, tables_dir, "pageviews"), day_range, include)
    return reports.overview_panels(rows)


def overview_panels_visitors(spark: SparkSession, tables_dir: str, day_range: DayRange = LAST7) -> DataFrame:
    """The overview panels with the metric switched to exact unique visitors."""
    return reports.overview_panels(narrow(table(spark, tables_dir, "pageviews"), day_range), metric="uv")


def _panels_sql(where: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, coalesce({d}, '{'(direct)' if d == 'referrer_domain' else '(unknown)'}') AS value, count(*) AS pv FROM rows GROUP BY {d}"
        for d in reports.OVERVIEW_PANELS
    )
    return f"""
WITH rows AS (SELECT * FROM pageviews WHERE {where}),
counts AS ({parts}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY pv DESC, value) AS rk,
                  max(pv) OVER (PARTITION BY dimension) AS top FROM counts)
SELECT dimension, value, pv, CASE WHEN top = 0 THEN 0.0 ELSE 100.0 * pv / top END AS pct FROM ranked WHERE rk <= 8
"""


OVERVIEW_PANELS_SQL = _panels_sql(_LAST7_SQL)
OVERVIEW_PANELS_VISITORS_SQL = OVERVIEW_PANELS_SQL.replace("count(*) AS pv", "count(DISTINCT visitor_id) AS uv").replace(
    "pv", "uv"
)


def filtered_overview(spark: SparkSession, tables_dir: str, os_name: str = "iOS") -> DataFrame:
    """Overview panels among page views of one operating system."""
    return overview_panels(spark, tables_dir, LAST7, include=[("os", os_name)])


FILTERED_OVERVIEW_SQL = _panels_sql(_LAST7_SQL + " AND os = 'iOS'")


def country_report(spark: SparkSession, tables_dir: str, day_range: DayRange = LAST7) -> DataFrame:
    """Page views per country with display names and map anchors; no country dropped."""
    rows = narrow(table(spark, tables_dir, "pageviews"), day_range)
    return reports.country_report(rows, table(spark, tables_dir, "countries"), "pv")


COUNTRY_REPORT_SQL = """
WITH per AS (SELECT country, count(*) AS pv FROM pageviews WHERE day BETWEEN DATE '2024-01-25' AND DATE '2024-01-31' GROUP BY country)
SELECT coalesce(per.country, '(unknown)') AS country, coalesce(c.name, per.country, '(unknown)') AS name, c.lon, c.lat, per.pv
FROM per LEFT JOIN countries c ON c.country = per.country
"""


def country_map(spark: SparkSession, tables_dir: str, today: date = REPORT_DAY) -> DataFrame:
    """Exact unique visitors per drawable country over the last 28 days."""
    rows = narrow(table(spark, tables_dir, "pageviews"), resolve_range(today, preset="last28"))
    return reports.country_map(rows, table(spark, tables_dir, "countries"), "uv")


COUNTRY_MAP_SQL = """
WITH per AS (SELECT country, count(DISTINCT visitor_id) AS uv FROM pageviews
             WHERE day BETWEEN DATE '2024-01-04' AND DATE '2024-01-31' AND country <> 'XX' GROUP BY country)
SELECT per.country, coalesce(c.name, per.country) AS name, c.lon, c.lat, per.uv
FROM per JOIN countries c ON c.country = per.country WHERE c.lon IS NOT NULL AND c.lat IS NOT NULL
"""


def summary_cards(spark: SparkSession, tables_dir: str, today: date = REPORT_DAY) -> DataFrame:
    """Headline cards with no sealed rollups and a snapshot taken today."""
    return cards_from_rows(table(spark, tables_dir, "pageviews"), table(spark, tables_dir, "monthly"), today)


SUMMARY_CARDS_SQL = """
SELECT
  count(*) FILTER (WHERE day = DATE '2024-01-31') AS today_pv,
  count(DISTINCT visitor_id) FILTER (WHERE day = DATE '2024-01-31') AS today_uv,
  count(*) FILTER (WHERE day BETWEEN DATE '2024-01-25' AND DATE '2024-01-31') AS last7_pv,
  count(DISTINCT visitor_id) FILTER (WHERE day BETWEEN DATE '2024-01-25' AND DATE '2024-01-31') AS last7_uv,
  count(*) FILTER (WHERE day BETWEEN DATE '2024-01-02' AND DATE '2024-01-31') AS last30_pv,
  count(DISTINCT visitor_id) FILTER (WHERE day BETWEEN DATE '2024-01-02' AND DATE '2024-01-31') AS last30_uv,
  count(*) FILTER (WHERE day <= DATE '2024-01-31')
    + (SELECT CAST(coalesce(sum(pv), 0) AS BIGINT) FROM monthly WHERE dimension = 'total') AS all_pv,
  count(DISTINCT visitor_id) AS all_uv,
  DATE '2024-01-31' AS uv_as_of
FROM pageviews
"""


def hierarchy_tree_nodes(spark: SparkSession, tables_dir: str, day_range: DayRange = LAST28) -> DataFrame:
    """Drill-down tree of page views: device type, then vendor, then model."""
    rows = narrow(table(spark, tables_dir, "pageviews"), day_range)
    return hierarchy.tree_nodes(rows, ["device_type", "device_vendor", "device_model"], "pv")


def hierarchy_tree_visitors(spark: SparkSession, tables_dir: str, day_range: DayRange = LAST28) -> DataFrame:
    """Drill-down tree of unique visitors: browser, then version (parents sum their tuples)."""
    rows = narrow(table(spark, tables_dir, "pageviews"), day_range)
    return hierarchy.tree_nodes(rows, ["browser", "browser_version"], "uv")


def hierarchy_leaf_paths(spark: SparkSession, tables_dir: str, day_range: DayRange = LAST28) -> DataFrame:
    """Grid form of the operating-system tree: one row per kept leaf path."""
    rows = narrow(table(spark, tables_dir, "pageviews"), day_range)
    return hierarchy.tree_leaves(rows, ["os", "os_version"], "pv")


def rollup_site_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and exact unique visitors per stored day."""
    return rollups.site_daily(table(spark, tables_dir, "pageviews"))


ROLLUP_SITE_DAILY_SQL = "SELECT day, count(*) AS pv, count(DISTINCT visitor_id) AS uv FROM pageviews GROUP BY day"


def rollup_dim_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per day, dimension and stored value for the ten dimensions."""
    return rollups.dim_daily(table(spark, tables_dir, "pageviews"))


ROLLUP_DIM_DAILY_SQL = " UNION ALL ".join(
    f"SELECT day, '{d}' AS dimension, {d} AS value, count(*) AS pv FROM pageviews GROUP BY day, {d}"
    for d in ("path", "referrer_domain", "country", "browser", "browser_version", "os", "os_version", "device_type", "device_vendor", "device_model")
)


def rollup_hier_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per day and whole tuple for the browser, os and device hierarchies."""
    return rollups.hier_daily(table(spark, tables_dir, "pageviews"))


ROLLUP_HIER_DAILY_SQL = """
SELECT day, 'browser' AS hier, browser AS k0, browser_version AS k1, CAST(NULL AS VARCHAR) AS k2, count(*) AS pv FROM pageviews GROUP BY ALL
UNION ALL SELECT day, 'os', os, os_version, CAST(NULL AS VARCHAR), count(*) FROM pageviews GROUP BY ALL
UNION ALL SELECT day, 'device', device_type, device_vendor, device_model, count(*) FROM pageviews GROUP BY ALL
"""


def monthly_archive(spark: SparkSession, tables_dir: str, before: date = date(2023, 7, 1)) -> DataFrame:
    """Archive rows (PV and exact UV per month, dimension and labelled value) of months before ``before``."""
    rows = table(spark, tables_dir, "pageviews").where(F.col("day") < F.lit(before))
    return rollups.monthly_archive(rows)


MONTHLY_ARCHIVE_SQL = "WITH rows AS (SELECT *, CAST(strftime(day, '%Y%m') AS INTEGER) AS month FROM pageviews WHERE day < DATE '2023-07-01') " + " UNION ALL ".join(
    ["SELECT month, 'total' AS dimension, '' AS value, count(*) AS pv, count(DISTINCT visitor_id) AS uv FROM rows GROUP BY month"]
    + [
        f"SELECT month, '{d}', coalesce({d}, '{'(direct)' if d == 'referrer_domain' else '(unknown)'}'), count(*), count(DISTINCT visitor_id) FROM rows GROUP BY ALL"
        for d in ("path", "referrer_domain", "country", "browser", "browser_version", "os", "os_version", "device_type", "device_vendor", "device_model")
    ]
)


def monthly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per month and value of every dimension, over archived and stored months."""
    return rollups.monthly_history(table(spark, tables_dir, "pageviews"), table(spark, tables_dir, "monthly"))


MONTHLY_HISTORY_SQL = f"""
SELECT month, dimension, value, CAST(sum(pv) AS BIGINT) AS pv FROM (
  SELECT month, dimension, value, pv FROM monthly
  UNION ALL SELECT month, dimension, value, pv FROM ({MONTHLY_ARCHIVE_SQL.replace(" WHERE day < DATE '2023-07-01'", "")}))
GROUP BY ALL
"""


def hierarchy_nested(spark: SparkSession, tables_dir: str, day_range: DayRange = LAST28) -> DataFrame:
    """Drill-down tree of page views in nested form: device types hold vendors, and those hold models."""
    rows = narrow(table(spark, tables_dir, "pageviews"), day_range)
    return hierarchy.nested_tree(rows, ["device_type", "device_vendor", "device_model"])


def visitor_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader loyalty: visitors by the month they were first seen and the months in which they came back."""
    return reports.visitor_cohorts(table(spark, tables_dir, "pageviews"))


VISITOR_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT visitor_id, year(day) * 100 + month(day) AS month FROM pageviews),
f AS (SELECT visitor_id, min(month) AS cohort FROM a GROUP BY 1),
c AS (SELECT cohort, month, count(*) AS visitors FROM a JOIN f USING (visitor_id) GROUP BY 1, 2)
SELECT cohort, month, (month // 100 - cohort // 100) * 12 + month % 100 - cohort % 100 AS months_later, visitors,
       visitors / (SELECT o.visitors FROM c o WHERE o.cohort = c.cohort AND o.month = c.cohort) AS share
FROM c
"""


def traffic_changes(spark: SparkSession, tables_dir: str, today: date = REPORT_DAY, days: int = 28) -> DataFrame:
    """What changed: every value of the overview's panels in the last ``days`` days against those before."""
    start = today - timedelta(days=days - 1)
    now, before = DayRange(start, today), DayRange(start - timedelta(days=days), start - timedelta(days=1))
    return reports.traffic_changes(table(spark, tables_dir, "pageviews"), now, before)


TRAFFIC_CHANGES_SQL = """
WITH v AS (SELECT day, visitor_id, unnest([
    {'dimension': 'referrer_domain', 'value': coalesce(referrer_domain, '(direct)')}, {'dimension': 'path', 'value': coalesce(path, '(unknown)')},
    {'dimension': 'country', 'value': coalesce(country, '(unknown)')}, {'dimension': 'browser', 'value': coalesce(browser, '(unknown)')},
    {'dimension': 'os', 'value': coalesce(os, '(unknown)')}, {'dimension': 'device_type', 'value': coalesce(device_type, '(unknown)')}], recursive := true),
    day >= DATE '2024-01-04' AS now
  FROM pageviews WHERE day BETWEEN DATE '2023-12-07' AND DATE '2024-01-31')
SELECT dimension, value, count(*) FILTER (now) AS pv_now, count(*) FILTER (NOT now) AS pv_before,
  count(DISTINCT visitor_id) FILTER (now) AS uv_now, count(DISTINCT visitor_id) FILTER (NOT now) AS uv_before,
  count(*) FILTER (now) - count(*) FILTER (NOT now) AS pv_change
FROM v GROUP BY ALL
"""
