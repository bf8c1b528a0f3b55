"""Session settings the jobs rely on, and the shared folder for written state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, and let JSON objects repeat a key.

    Stored timestamps are UTC instants; local days are derived with an explicit
    zone, so the session zone must not shift them. Browsers take the last value
    of a repeated key.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and written state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only
    a local session without one gets a fresh folder of its own; a cluster
    session must name a shared folder, since a machine-local one is not seen
    by other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="pageledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/pageledger-runs/{label}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written once to the shared folder and read back, so that later steps don't compute them again."""
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
