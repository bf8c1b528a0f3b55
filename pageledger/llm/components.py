"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageledger.llm.staging import staged


def _towards_minimum(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link each node's larger (or, if not ``upwards``, smaller) neighbours and itself to its least neighbour."""
    turned = edges.select(F.col("low").alias("high"), F.col("high").alias("low"))
    around = edges.unionByName(turned) if upwards else edges
    least = around.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
    joined = around.join(least, "high")
    if upwards:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(least.toDF("high", "low"))
    return moved.where("high > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of every node that is not the least itself.

    ``edges`` has ``high`` and ``low`` with ``high > low``. Each round links
    neighbours to the least node around them, so the rounds grow with the
    logarithm of the longest path; only a count and a checksum reach the driver.
    """
    state = None
    edges = staged(edges.distinct(), "edges")
    while True:
        edges = staged(_towards_minimum(_towards_minimum(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
