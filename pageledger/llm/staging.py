"""Written intermediate tables: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pageledger.sources.session import new_run_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder that all executors share, and read it back."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
