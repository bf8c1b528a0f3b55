"""Tables that a stream writes batch by batch, each batch exactly once.

A batch is written aside and then renamed to its own folder, so readers, other
streams among them, see it as a whole or not at all. A batch that a restarted
stream repeats finds its folder and is left as it is. The rename must be atomic,
as on HDFS and local disks.

For tables of running values, in which each batch holds the rows that changed,
``fold`` gathers the latest row of each key at intervals. Reading then takes the
newest fold and the few batches after it, however long the stream has run.
Folded batches stay until the storage's own rules expire them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FOLD_EVERY = 20


class BatchTable:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._fs = self._hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._hadoop.Path(self.path))

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}-{batch_id:012d}"

    def _ids(self, kind: str) -> list[int]:
        found = self._fs.globStatus(self._hadoop.Path(f"{self.path}/{kind}-*"))
        return sorted(int(status.getPath().getName().rpartition("-")[2]) for status in found)

    def publish(self, rows: DataFrame, batch_id: int, kind: str = "batch") -> None:
        """Write a batch, unless it is there already."""
        target = self._hadoop.Path(self._folder(kind, batch_id))
        if self._fs.exists(target):
            return
        aside = f"{self.path}/_written/{uuid.uuid4().hex}"
        rows.write.parquet(aside)
        if not self._fs.rename(self._hadoop.Path(aside), target):
            raise OSError(f"cannot rename {aside} to {target}")

    def read(self, schema: StructType | str) -> DataFrame:
        """The rows of all batches."""
        folders = [self._folder("batch", k) for k in self._ids("batch")]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def add(self, rows: DataFrame) -> None:
        """Write one more batch, after the newest."""
        self.publish(rows, max(self._ids("batch"), default=-1) + 1)

    def newest(self, schema: StructType | str) -> Row | None:
        """The first row of the newest batch."""
        ids = self._ids("batch")
        return self.spark.read.schema(schema).parquet(self._folder("batch", ids[-1])).first() if ids else None

    def read_stream(self, schema: StructType | str) -> DataFrame:
        """The rows of all batches as a stream of its own."""
        return self.spark.readStream.schema(schema).parquet(f"{self.path}/batch-*")

    def latest(self, schema: StructType | str, keys: Sequence[str], until: int | None = None) -> DataFrame:
        """Each key's row from the newest batch that has it, up to the batch ``until``."""
        folds = [k for k in self._ids("fold") if until is None or k <= until]
        folded = folds[-1] if folds else -1
        new = [k for k in self._ids("batch") if k > folded and (until is None or k <= until)]
        folders = [self._folder("fold", k) for k in folds[-1:]] + [self._folder("batch", k) for k in new]
        if not folders:
            return self.spark.createDataFrame([], schema)
        log = self.spark.read.schema(schema).parquet(*folders)
        values = [column for column in log.columns if column not in keys]
        # Folder names have their number in fixed width, so the newest is the greatest.
        batch = F.regexp_extract(F.input_file_name(), r"/(?:batch|fold)-(\d+)/[^/]*$", 1)
        newest = log.withColumn("_batch", batch).groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_row"))
        return newest.select(*keys, *(F.col("_row").getField(value).alias(value) for value in values))

    def fold(
        self, schema: StructType | str, keys: Sequence[str], until: int, keep: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Gather the latest rows up to the batch ``until``; ``keep`` may leave out those that nobody will read."""
        rows = self.latest(schema, keys, until)
        self.publish(keep(rows) if keep else rows, until, "fold")
