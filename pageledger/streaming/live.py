"""Live views over the relayed event feed.

Only rows of type 'pageview' are views; each delivered message counts, copies
included. Running aggregates run in update mode (see ``sinks``), and the final
views are read from the latest row of each key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageledger.config import UNKNOWN_COUNTRY
from pageledger.operators.reports import distinct_countries
from pageledger.operators.spans import join_spans


def views(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("type") == "pageview")


# --- running totals -------------------------------------------------------------


def visitor_counts(feed: DataFrame, since: datetime) -> DataFrame:
    """Per-visitor view counts since the view opened (the state of the totals)."""
    opened = views(feed).where(F.col("ts") >= F.lit(since))
    return opened.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("views"))


def totals_from_counts(counts: DataFrame) -> DataFrame:
    """One row: pv, the number of views, and uv, the number of distinct visitors."""
    return counts.agg(
        F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("pv"), F.count(F.lit(1)).cast("long").alias("uv")
    )


# --- one-minute timeline --------------------------------------------------------


def minute_visitors(feed: DataFrame, horizon: str = "30 minutes") -> DataFrame:
    """Views per epoch-aligned UTC minute and visitor.

    Each visitor of a minute is a row of state, so no state grows with a
    minute's visitors. The watermark lets minutes older than ``horizon`` behind
    the newest view be evicted; they never fall in the last 30 minutes.
    """
    v = views(feed).withWatermark("ts", horizon)
    counts = v.groupBy(F.window("ts", "1 minute"), "visitor_id").agg(F.count(F.lit(1)).alias("views"))
    return counts.select(F.col("window.start").alias("minute"), "visitor_id", "views")


def last_minutes(visitors: DataFrame, span: int = 30) -> DataFrame:
    """The rows of the ``span`` minutes ending at the newest."""
    newest = visitors.agg(F.max("minute").alias("newest"))
    since = F.col("newest") - F.make_interval(mins=F.lit(span - 1))
    return visitors.join(F.broadcast(newest), F.col("minute") >= since).drop("newest")


def minutes_from_visitors(visitors: DataFrame) -> DataFrame:
    """Views and distinct visitors per minute, from one row per minute and visitor."""
    return visitors.groupBy("minute").agg(F.sum("views").alias("pv"), F.count(F.lit(1)).alias("uv"))


def timeline_from_minutes(spark: SparkSession, minutes: DataFrame, span: int = 30) -> DataFrame:
    """The ``span`` minutes ending at the newest minute, zero-filled."""
    recent = minutes.withColumn("_last", F.max("minute").over(Window.partitionBy()))
    last = recent.select("_last").limit(1)
    spine = last.select(
        F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("i"), "_last"
    ).select((F.col("_last") - F.make_interval(mins=F.lit(span - 1) - F.col("i"))).alias("minute"))
    window_rows = recent.where(F.col("minute") >= F.col("_last") - F.make_interval(mins=F.lit(span - 1))).select(
        "minute", "pv", "uv"
    )
    return spine.join(F.broadcast(window_rows), "minute", "left").select(
        "minute",
        F.coalesce("pv", F.lit(0)).cast("long").alias("pv"),
        F.coalesce("uv", F.lit(0)).cast("long").alias("uv"),
    )


# --- top paths and countries ------------------------------------------------------


def path_counts(feed: DataFrame) -> DataFrame:
    path = F.when(F.coalesce(F.col("path"), F.lit("")) == "", F.lit("/")).otherwise(F.col("path"))
    return views(feed).groupBy(path.alias("path")).agg(F.count(F.lit(1)).alias("pv"))


def top_paths(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` paths with most views, with pct of the largest."""
    top = counts.orderBy(F.col("pv").desc(), F.col("path").asc()).limit(k)
    largest = F.max("pv").over(Window.partitionBy())
    return top.select(
        "path",
        F.col("pv").cast("long").alias("pv"),
        F.coalesce(F.try_divide(F.col("pv") * F.lit(100.0), largest), F.lit(0.0)).alias("pct"),
    )


def view_country() -> Column:
    """A view's country; NULL or empty is 'XX'."""
    return F.when(F.coalesce(F.col("country"), F.lit("")) == "", F.lit(UNKNOWN_COUNTRY)).otherwise(F.col("country"))


def country_counts(feed: DataFrame) -> DataFrame:
    """Running views per country, a NULL or empty country as 'XX'."""
    return views(feed).groupBy(view_country().alias("country")).agg(F.count(F.lit(1)).alias("pv"))


def drawable_countries(countries: DataFrame) -> DataFrame:
    """Known countries with both coordinates."""
    known = distinct_countries(countries).where(F.col("country") != UNKNOWN_COUNTRY)
    return known.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def country_dots(counts: DataFrame, countries: DataFrame) -> DataFrame:
    """Counts of countries that can be drawn: a row with both coordinates, pv above 0."""
    return (
        counts.where(F.col("pv") > 0)
        .join(drawable_countries(countries), "country", "inner")
        .select(
            "country",
            F.coalesce(F.col("name"), F.col("country")).alias("name"),
            "lon",
            "lat",
            F.col("pv").cast("long").alias("pv"),
        )
    )


# --- countries that just rose -------------------------------------------------------

PULSE_MS = 1500
PULSES = "country string, first timestamp, last timestamp, pv bigint"


def pulses(spans: DataFrame) -> DataFrame:
    """The pulses that spans of views make: ``country``, ``first`` and ``last`` view and ``pv``."""
    return join_spans(spans, ["country"], PULSE_MS, {"pv": F.sum("pv")})


def view_spans(feed: DataFrame, countries: DataFrame) -> DataFrame:
    """The views of drawable countries as spans: one for each country and instant."""
    seen = views(feed).select(view_country().alias("country"), F.col("ts").alias("first"))
    seen = seen.join(drawable_countries(countries).select("country"), "country", "left_semi")
    return seen.groupBy("country", "first").agg(F.count(F.lit(1)).alias("pv")).withColumn("last", F.col("first"))
