"""First occurrences of hashed things over all texts, without bringing the rows of any of them together.

Rows hold a hash in two parts, ``name`` and ``check``, the text's id ``doc`` and
the ``place`` in it. First is the lowest id. What repeats is everything that is
not first, so only the first places go back to their texts. They are minima,
which Spark combines before it shuffles, however frequent a hash is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def place_schema(id_type: DataType) -> str:
    return f"name long, check int, doc {id_type.simpleString()}, place long"


def place_rows(batch: pa.RecordBatch, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    """Names, checks, text numbers and places as rows; ``batch`` has the texts' ids in ``doc``."""
    name, check, text, place = found
    columns = [pa.array(name.view(np.int64)), pa.array(check), batch.column("doc").take(pa.array(text)), pa.array(place)]
    return pa.record_batch(columns, ["name", "check", "doc", "place"])


def first_places(rows: DataFrame, column: str, only: Column | None = None) -> DataFrame:
    """For each document, the places where it holds the first occurrence of a name (if ``only`` holds)."""
    firsts = rows.groupBy("name", "check").agg(
        F.min("doc").alias("doc"), F.min_by("place", "doc").alias("place"), F.count("*").alias("times")
    )
    return firsts.where(F.lit(True) if only is None else only).groupBy("doc").agg(F.collect_list("place").alias(column))
