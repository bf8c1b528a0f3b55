"""Output labels for NULL groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pageledger.config import missing_label


def label_missing(col: Column, dimension: str) -> Column:
    """NULL becomes '(direct)' for the referrer and '(unknown)' for other dimensions."""
    return F.coalesce(col, F.lit(missing_label(dimension)))
