"""Spans of events that follow each other closely: visits of a reader, pulses of a map dot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageledger.functions.labels import label_missing

VISIT_GAP_MS = 30 * 60 * 1000


def _joined(spans: DataFrame, keys: Sequence[str], gap_ms: int, totals: Mapping[str, Column]) -> DataFrame:
    by_time = Window.partitionBy(*keys).orderBy("first", "last")
    before = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.unix_micros("first") - F.unix_micros(before) > gap_ms * 1000, F.lit(True))
    numbered = spans.withColumn("_new", new.cast("int"))
    numbered = numbered.withColumn("_span", F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    bounds = {"first": F.min("first"), "last": F.max("last")}
    joined = numbered.groupBy(*keys, "_span").agg(*(total.alias(name) for name, total in (bounds | dict(totals)).items()))
    return joined.drop("_span")


def join_spans(spans: DataFrame, keys: Sequence[str], gap_ms: int, totals: Mapping[str, Column]) -> DataFrame:
    """Join the spans of each key that lie at most ``gap_ms`` apart.

    A span has ``first`` and ``last``, the times of its first and last event
    (equal for a single event); ``totals`` says how further columns add up.
    Spans are joined within each hour and then across hours, where a key has few
    left, however many events it has: no task sorts all events of a busy key.
    """
    hourly = _joined(spans.withColumn("_hour", F.date_trunc("hour", "first")), [*keys, "_hour"], gap_ms, totals)
    return _joined(hourly.drop("_hour"), keys, gap_ms, totals)


def visits(views: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Page views with ``ts``, grouped into visits: one per visitor until a gap longer than ``gap_ms``.

    Source and landing page are those of the first view by time, then id; the exit page is that of the last.
    """
    place = F.struct("ts", "event_id", "path", "referrer_domain")
    times = {"first": F.col("ts"), "last": F.col("ts"), "views": F.lit(1), "landing": place, "exit": place}
    totals = {"views": F.sum("views"), "landing": F.min("landing"), "exit": F.max("exit")}
    spans = views.select("visitor_id", *(value.alias(name) for name, value in times.items()))
    return join_spans(spans, ["visitor_id"], gap_ms, totals).select(
        F.col("landing.event_id").alias("first_id"),
        "visitor_id",
        F.col("first").alias("started_at"),
        F.col("last").alias("ended_at"),
        F.col("views").cast("long").alias("views"),
        F.col("landing.path").alias("landing_path"),
        F.col("exit.path").alias("exit_path"),
        label_missing(F.col("landing.referrer_domain"), "referrer_domain").alias("source"),
    )
