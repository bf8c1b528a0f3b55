"""Drill-down trees over a hierarchy of dimensions.

The tree is built from the largest full tuples (2000 by default): a node is
a label prefix and its value sums the tuples under it, so a parent keeps the
value of children that are cut, and a visitor parent is the sum of its
children's tuple counts. Roots keep their 20 largest, each kept node its 12
largest children, those their 8 largest; cutting a node cuts its subtree.
Only the tuple aggregate touches the fact rows; the rest works on at most
``max_tuples`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageledger.config import check_dimension
from pageledger.functions.labels import label_missing
from pageledger.operators.reports import metric_column

DEFAULT_LIMITS = (20, 12, 8)


def top_tuples(pv: DataFrame, levels: Sequence[str], metric: str = "pv", max_tuples: int = 2000) -> DataFrame:
    """The ``max_tuples`` largest full tuples, labelled, as (k0.., value)."""
    levels = [check_dimension(d) for d in levels]
    grouped = pv.groupBy(*levels).agg(metric_column(metric).alias("value"))
    keys = [f"k{i}" for i in range(len(levels))]
    labelled = grouped.select(*[label_missing(F.col(d), d).alias(k) for d, k in zip(levels, keys)], "value")
    return labelled.orderBy(F.col("value").desc(), *[F.col(k).asc() for k in keys]).limit(max_tuples)


def tree_nodes(
    pv: DataFrame,
    levels: Sequence[str],
    metric: str = "pv",
    limits: Sequence[int] = DEFAULT_LIMITS,
    max_tuples: int = 2000,
) -> DataFrame:
    """Kept nodes of the tree: (depth, k0.., value, pct), labels NULL below the depth."""
    n = len(levels)
    keys = [f"k{i}" for i in range(n)]
    tuples = top_tuples(pv, levels, metric, max_tuples)
    null = F.lit(None).cast("string")
    per_depth = []
    for depth in range(n):
        prefix = keys[: depth + 1]
        nodes = tuples.groupBy(*prefix).agg(F.sum("value").alias("value"))
        parent = keys[:depth]
        w = Window.partitionBy(*parent) if parent else Window.partitionBy()
        ranked = nodes.withColumn(
            "rank", F.row_number().over(w.orderBy(F.col("value").desc(), *[F.col(k).asc() for k in prefix]))
        ).where(F.col("rank") <= limits[depth])
        per_depth.append(ranked.select(*prefix, "value"))
    kept = [per_depth[0]]
    for depth in range(1, n):
        parent = keys[:depth]
        kept.append(per_depth[depth].join(kept[depth - 1].select(*parent), parent, "left_semi"))
    rows = [
        k.select(F.lit(d).alias("depth"), *[(F.col(c) if i <= d else null).alias(c) for i, c in enumerate(keys)], "value")
        for d, k in enumerate(kept)
    ]
    nodes = rows[0]
    for r in rows[1:]:
        nodes = nodes.unionByName(r)
    root_total = F.sum(F.when(F.col("depth") == 0, F.col("value"))).over(Window.partitionBy())
    return nodes.select(
        F.col("depth").cast("int").alias("depth"),
        *keys,
        F.col("value").cast("long").alias("value"),
        F.coalesce(F.try_divide(F.col("value") * F.lit(100.0), root_total), F.lit(0.0)).alias("pct"),
    )


def tree_leaves(
    pv: DataFrame,
    levels: Sequence[str],
    metric: str = "pv",
    limits: Sequence[int] = DEFAULT_LIMITS,
    max_tuples: int = 2000,
) -> DataFrame:
    """Grid form of the tree: one row per kept node without kept children."""
    keys = [f"k{i}" for i in range(len(levels))]
    nodes = tree_nodes(pv, levels, metric, limits, max_tuples)
    children = nodes.where(F.col("depth") > 0).select(
        (F.col("depth") - 1).alias("depth"),
        *[
            F.when(F.lit(i) < F.col("depth"), F.col(k)).alias(k)
            for i, k in enumerate(keys)
        ],
    )
    leaves = nodes.join(children, [nodes["depth"] == children["depth"]] + [nodes[k].eqNullSafe(children[k]) for k in keys], "left_anti")
    return leaves.select(*keys, "value")


def nested_tree(pv: DataFrame, levels: Sequence[str], metric: str = "pv") -> DataFrame:
    """Nested form of the tree: one row per root (key, value, dim, children), children nested the same way.

    Lists run from largest to smallest value, then by key. They hold kept nodes
    only, so their length is bounded by the tree's limits.
    """
    keys = [f"k{i}" for i in range(len(levels))]
    nodes = tree_nodes(pv, levels, metric)
    below = None
    for depth in reversed(range(len(levels))):
        parent = keys[:depth]
        level = nodes.where(F.col("depth") == depth).select(*keys[: depth + 1], "value")
        columns = [F.col(keys[depth]).alias("key"), "value", F.lit(levels[depth]).alias("dim")]
        if below is not None:
            level = level.join(below, keys[: depth + 1], "left")
            columns.append("children")
        if depth == 0:
            return level.select(*columns)
        ordered = F.sort_array(F.collect_list(F.struct((-F.col("value")).alias("rank"), keys[depth], F.struct(*columns).alias("node"))))
        below = level.groupBy(*parent).agg(F.transform(ordered, lambda item: item["node"]).alias("children"))
