"""Dictionary encoding of the fact table (a star schema) and its inverse.

The dictionary holds (dimension, id, value) entries with ids counted from 1
within a dimension. New values get the next ids of their dimension in order
of first arrival (smallest event_id), existing ids never change. Encoding
replaces the ten strings by ids and the day by its yyyymmdd integer; decoding
resolves ids back to text, giving NULL, 0 and dangling ids the missing label.

A dimension's entries join by value or id. Where Spark has to shuffle for that,
the rows of one value are spread over ``SALTS`` tasks, since one path or a
missing referrer may hold a third of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageledger.config import DIMENSIONS, missing_label
from pageledger.operators.reports import unpivot_dimensions, with_total
from pageledger.sources.session import shared_dir
from pageledger.sources.tables import STAR_ID_COLUMNS

# Tasks that share the rows of one value in a join; each entry is sent to all of them.
SALTS = 32


def _lookup(rows: DataFrame, dictionary: DataFrame, dim: str, by: str, key: str, found: str) -> DataFrame:
    """``rows`` with ``found``, the ``id`` or ``value`` of the entry of ``dim`` whose ``by`` (the other) equals ``key``.

    Rows without an entry get NULL. ``rows`` have a column ``_salt``.
    """
    other = "value" if by == "id" else "id"
    entries = dictionary.where(F.col("dimension") == dim).groupBy(F.col(by).alias("_key")).agg(F.min(other).alias(found))
    entries = entries.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    same = (rows[key] == entries["_key"]) & (rows["_salt"] == entries["_copy"])
    return rows.join(entries, same, "left").drop("_key", "_copy")


def _salted(rows: DataFrame, id_col: str) -> DataFrame:
    return rows.withColumn("_salt", F.pmod(F.xxhash64(id_col), F.lit(SALTS)).cast("int"))


def dense_numbering(df: DataFrame, group: str, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``seq``: 1, 2, ... within each ``group`` value in ``order``.

    A window over one group would put a whole dimension in one task, so rows
    are range-partitioned on (group, order), numbered within each partition,
    and shifted by the counts of earlier partitions of the same group (a
    table of partitions x groups, which is small).
    """
    keys = [group, *order]
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    shared_dir(df.sparkSession)
    # Both uses below must see the same partitions, so they are written once.
    parted = df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = parted.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", group).orderBy(*[F.col(k) for k in order]))
    )
    counts = parted.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", group, "_offset")
    return (
        local.join(F.broadcast(offsets), ["_part", group])
        .withColumn("seq", (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def extend_dictionary(pv: DataFrame, dictionary: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """New entries (dimension, id, value) for stored values missing from the dictionary.

    Values compare exactly; NULL and empty values get no entry. Ids continue
    from the largest existing id of the dimension, in order of first arrival.
    """
    seen = (
        unpivot_dimensions(pv, dims, extra=["event_id"])
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
        .groupBy("dimension", "value")
        .agg(F.min("event_id").alias("first_event"))
    )
    known = dictionary.select("dimension", "value")
    new = seen.join(known, ["dimension", "value"], "left_anti")
    numbered = dense_numbering(new, "dimension", ["first_event", "value"])
    max_ids = dictionary.groupBy("dimension").agg(F.max("id").alias("max_id"))
    return numbered.join(F.broadcast(max_ids), "dimension", "left").select(
        "dimension",
        (F.coalesce(F.col("max_id"), F.lit(0)) + F.col("seq")).cast("long").alias("id"),
        "value",
    )


def encode_star(pv: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Fact rows with dimension ids in place of text and day as yyyymmdd; NULL stays NULL."""
    out = _salted(pv, "event_id")
    for dim in DIMENSIONS:
        out = _lookup(out, dictionary, dim, "value", dim, STAR_ID_COLUMNS[dim])
    return out.select(
        F.col("event_id").alias("id"),
        F.date_format("day", "yyyyMMdd").cast("int").alias("day"),
        "visitor_id",
        *[F.col(STAR_ID_COLUMNS[d]).cast("long").alias(STAR_ID_COLUMNS[d]) for d in DIMENSIONS],
    )


def day_from_int(day: F.Column) -> F.Column:
    return F.to_date(day.cast("string"), "yyyyMMdd")


def decode_star(star: DataFrame, dictionary: DataFrame, labelled: bool = True) -> DataFrame:
    """Fact rows with text in place of ids.

    NULL, 0 and dangling ids get the missing label, or NULL if not ``labelled``.
    Left joins only, so no row is dropped or repeated.
    """
    out = _salted(star, "id")
    for dim in DIMENSIONS:
        out = _lookup(out, dictionary, dim, "id", STAR_ID_COLUMNS[dim], dim)
    return out.select(
        F.col("id").alias("event_id"),
        day_from_int(F.col("day")).alias("day"),
        "visitor_id",
        *[F.coalesce(F.col(d), F.lit(missing_label(d))).alias(d) if labelled else d for d in DIMENSIONS],
    )


def decoding_report(star: DataFrame, dictionary: DataFrame) -> DataFrame:
    """For each dimension, rows whose id resolves, is absent (NULL or 0) or dangles, and the distinct values in use."""
    ids = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(c).cast("long").alias("id")) for d, c in STAR_ID_COLUMNS.items()))
    used = star.select(F.inline(ids)).groupBy("dimension", "id").agg(F.count("*").alias("n"))
    found = used.join(dictionary.groupBy("dimension", "id").agg(F.min("value").alias("value")), ["dimension", "id"], "left")
    absent = F.coalesce(F.col("id"), F.lit(0)) == 0
    resolved = ~absent & F.col("value").isNotNull()

    def rows(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("long")

    return found.groupBy("dimension").agg(
        rows(resolved).alias("rows_resolved"),
        rows(absent).alias("rows_absent"),
        rows(~absent & F.col("value").isNull()).alias("rows_dangling"),
        F.count_distinct(F.when(resolved, F.col("value"))).alias("values_used"),
    )


def star_breakdown(star: DataFrame, dictionary: DataFrame, dim: str, limit: int = 10) -> DataFrame:
    """Top-k id groups of one dimension by PV on the encoded table, labels resolved after the cut.

    Columns: value_id, value, pv, total. Only the kept rows are joined to the
    dictionary.
    """
    id_col = STAR_ID_COLUMNS[dim]
    groups = star.groupingSets([[id_col], []], id_col).agg(
        F.count(F.lit(1)).alias("pv"), F.grouping_id().alias("gid")
    )
    top = with_total(groups.withColumnRenamed(id_col, "value_id"), "pv", ["value_id"], limit)
    entries = dictionary.where(F.col("dimension") == dim).select(
        F.col("id").alias("_id"), F.col("value").alias("_value")
    ).dropDuplicates(["_id"])
    labelled = top.join(entries, top["value_id"] == entries["_id"], "left")
    return labelled.select(
        "value_id",
        F.coalesce(F.col("_value"), F.lit(missing_label(dim))).alias("value"),
        "pv",
        "total",
    )
