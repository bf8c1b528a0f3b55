"""The writable analytics store: fact table, rollups, archive and bookkeeping.

Tables under one root folder:

- ``pageviews``     fact rows, partitioned by day (or the caller's fact table)
- ``site_daily``, ``dim_daily``, ``hier_daily``  rollups, partitioned by day
- ``monthly``       archive, partitioned by month
- ``dictionary``    ids of dimension values
- ``late_rows``     rows refused because their month is archived
- ``coverage``      one row (min_day, max_day): the sealed day range
- ``uv_snapshot``   one row: the nightly visitor snapshot
- ``state``         the store's own record, one row for each change

The state says where each table lies now, from which day on rows are stored and
which dimensions are left. Steps that take rows or columns out of tables write
new versions of them and then switch the state, all tables at once: a reader
sees either the old or the new ones, and a step that fails halfway changes
nothing. Old versions are left for the storage's own rules to expire.

Rollup days are replaced with dynamic partition overwrite, so sealing a day
twice gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.config import DIMENSIONS, HIERARCHIES
from pageledger.sources.batches import BatchTable
from pageledger.sources.tables import (
    COVERAGE,
    DICTIONARY,
    DIM_DAILY,
    HIER_DAILY,
    MONTHLY,
    PAGEVIEWS,
    SITE_DAILY,
    UV_SNAPSHOT,
)

ROLLUPS = ("site_daily", "dim_daily", "hier_daily")
_ROLLUP_SCHEMAS = {"site_daily": SITE_DAILY, "dim_daily": DIM_DAILY, "hier_daily": HIER_DAILY}


STATE = "folders map<string, string>, first_day date, retired array<string>"


@dataclass(frozen=True)
class State:
    """Where tables lie that are not in their first folder, the first stored day, and the dimensions that are gone."""

    folders: Mapping[str, str] = field(default_factory=dict)
    first_day: date | None = None
    retired: tuple[str, ...] = ()


def at_once(steps: Iterable[Callable[[], None]]) -> None:
    """Run independent Spark jobs side by side, and fail if one of them fails.

    A table with many small days is written by few tasks; several tables
    written at once still keep the cluster busy.
    """
    with ThreadPoolExecutor() as pool:
        for running in [pool.submit(step) for step in steps]:
            running.result()


@dataclass
class AnalyticsStore:
    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        """List day folders in as many tasks as the cluster runs at once, not in one task for each folder."""
        slots = self.spark.sparkContext.defaultParallelism
        self.spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", slots)

    def path(self, table: str) -> str:
        """The folder of a table's current version."""
        return self.state().folders.get(table, f"{self.root}/{table}")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def _read(self, table: str, schema) -> DataFrame:
        path = self.path(table)
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    # -- state ------------------------------------------------------------------

    def state(self) -> State:
        """The store's record; read once, and kept by this object, which is the store's only writer."""
        if not hasattr(self, "_state"):
            row = BatchTable(self.spark, f"{self.root}/state").newest(STATE)
            self._state = State(row["folders"], row["first_day"], tuple(row["retired"])) if row else State()
        return self._state

    def _switch(self, state: State) -> None:
        row = self.spark.createDataFrame([(dict(state.folders), state.first_day, list(state.retired))], STATE)
        BatchTable(self.spark, f"{self.root}/state").add(row.coalesce(1))
        self._state = state

    def replace_tables(self, tables: Mapping[str, DataFrame], **changes: object) -> None:
        """Write new versions of tables, then make them the current ones, together with other changes of the state."""
        version = uuid.uuid4().hex[:12]
        new = {table: f"{self.root}/{table}-{version}" for table in tables}

        def write(table: str) -> None:
            rows = tables[table]
            key = next((column for column in ("day", "month") if column in rows.columns), None)
            writer = rows.hint("rebalance", key).write.partitionBy(key) if key else rows.write
            writer.parquet(new[table])

        at_once(partial(write, table) for table in tables)
        self._switch(replace(self.state(), folders={**self.state().folders, **new}, **changes))

    def dimensions(self) -> list[str]:
        """The dimensions that are left."""
        return [dimension for dimension in DIMENSIONS if dimension not in self.state().retired]

    def hierarchies(self) -> dict[str, tuple[str, ...]]:
        """The hierarchies all of whose levels are left."""
        return {name: levels for name, levels in HIERARCHIES.items() if not set(levels) & set(self.state().retired)}

    def keep_from(self, first_day: date) -> None:
        """Take all rows before ``first_day`` out of the fact table and the rollups."""
        tables = {"pageviews": self.pageviews()} | {table: self.rollup(table) for table in ROLLUPS if self._exists(self.path(table))}
        kept = {table: rows.where(F.col("day") >= F.lit(first_day)) for table, rows in tables.items()}
        self.replace_tables(kept, first_day=first_day)

    # -- bookkeeping ------------------------------------------------------------

    def coverage(self) -> tuple[date, date] | None:
        if not self._exists(self.path("coverage")):
            return None
        row = self.spark.read.schema(COVERAGE).parquet(self.path("coverage")).first()
        if row is None or row["min_day"] is None:
            return None
        return row["min_day"], row["max_day"]

    def write_coverage(self, lo: date, hi: date) -> None:
        df = self.spark.createDataFrame([(lo, hi)], COVERAGE)
        df.coalesce(1).write.mode("overwrite").parquet(self.path("coverage"))

    def snapshot(self) -> DataFrame:
        return self._read("uv_snapshot", UV_SNAPSHOT)

    def write_snapshot(self, snapshot: DataFrame) -> None:
        """Replace the one-row snapshot table."""
        snapshot.coalesce(1).write.mode("overwrite").parquet(self.path("uv_snapshot"))

    # -- tables -----------------------------------------------------------------

    def attach_fact_table(self, fact_path: str) -> None:
        """Use an existing day-keyed fact table as the store's stored rows."""
        self._switch(replace(self.state(), folders={**self.state().folders, "pageviews": fact_path}))

    def pageviews(self) -> DataFrame:
        """Stored rows, with the dimensions that are left."""
        if not self._exists(self.path("pageviews")):
            return self.spark.createDataFrame([], PAGEVIEWS).drop(*self.state().retired)
        pv = self.spark.read.parquet(self.path("pageviews"))
        return pv.select(*[c for c in PAGEVIEWS.fieldNames() if c in pv.columns])

    def append_pageviews(self, rows: DataFrame) -> None:
        """Add fact rows to the stored ones.

        Rows of months that retention has archived can't join them any more:
        they are kept apart in ``late_rows``, where they can be reported.
        """
        first_day = self.state().first_day
        if first_day:
            rows.where(F.col("day") < F.lit(first_day)).write.mode("append").parquet(self.path("late_rows"))
            rows = rows.where(F.col("day") >= F.lit(first_day))
        rows = rows.drop(*self.state().retired)
        rows.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(self.path("pageviews"))

    def late_rows(self) -> DataFrame:
        """Rows refused because their month was archived before they came."""
        return self._read("late_rows", PAGEVIEWS)

    def rollup(self, table: str) -> DataFrame:
        return self._read(table, _ROLLUP_SCHEMAS[table])

    def replace_days(self, table: str, rows: DataFrame) -> None:
        """Replace the day partitions present in ``rows`` (idempotent per day).

        Large days are split over tasks by size. Rows are sorted within files,
        so a report on one dimension skips most of a rollup.
        """
        order = [c for c in ("day", "dimension", "hier") if c in rows.columns]
        (
            rows.hint("rebalance", "day")
            .sortWithinPartitions(*order)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.path(table))
        )

    def monthly(self) -> DataFrame:
        return self._read("monthly", MONTHLY)

    def replace_months(self, rows: DataFrame) -> None:
        """Replace the month partitions present in ``rows`` of the archive."""
        (
            rows.hint("rebalance", "month")
            .sortWithinPartitions("month", "dimension")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(self.path("monthly"))
        )

    def write_monthly(self, rows: DataFrame) -> None:
        rows.write.mode("overwrite").partitionBy("month").parquet(self.path("monthly"))

    def dictionary(self) -> DataFrame:
        return self._read("dictionary", DICTIONARY)

    def write_dictionary(self, rows: DataFrame, mode: str = "overwrite") -> None:
        rows.write.mode(mode).parquet(self.path("dictionary"))
