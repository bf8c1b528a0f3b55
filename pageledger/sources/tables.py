"""Explicit schemas and readers for the analytics tables.

Every table is read with its declared schema, never inferred, so a malformed
file fails loudly and the scan only decodes the columns a plan asks for.
A table lives at ``<tables_dir>/<name>.parquet`` (a file or a directory of
part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pageledger.config import DIMENSIONS


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_DIM_FIELDS = tuple((d, StringType()) for d in DIMENSIONS)

# Raw request log of the collect endpoint.
BEACONS = _schema(
    ("request_id", LongType()),
    ("ts", TimestampType()),
    ("method", StringType()),
    ("origin", StringType()),
    ("referer", StringType()),
    ("ip", StringType()),
    ("user_agent", StringType()),
    ("country", StringType()),
    ("body", StringType()),
)

# Stored fact table: one row per accepted page view.
PAGEVIEWS = _schema(
    ("event_id", LongType()),
    ("day", DateType()),
    ("visitor_id", LongType()),
    *_DIM_FIELDS,
)

# Dictionary-encoded fact rows (ids instead of text, day as yyyymmdd).
STAR_ID_COLUMNS: dict[str, str] = {
    "path": "path_id",
    "referrer_domain": "ref_domain_id",
    "country": "country_id",
    "browser": "browser_id",
    "browser_version": "browser_ver_id",
    "os": "os_id",
    "os_version": "os_ver_id",
    "device_type": "device_type_id",
    "device_vendor": "device_vendor_id",
    "device_model": "device_model_id",
}
STAR_EVENTS = _schema(
    ("id", LongType()),
    ("day", IntegerType()),
    ("visitor_id", LongType()),
    *((c, LongType()) for c in STAR_ID_COLUMNS.values()),
)

DICTIONARY = _schema(("dimension", StringType()), ("id", LongType()), ("value", StringType()))

COUNTRIES = _schema(
    ("country", StringType()),
    ("name", StringType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
)

MONTHLY = _schema(
    ("month", IntegerType()),
    ("dimension", StringType()),
    ("value", StringType()),
    ("pv", LongType()),
    ("uv", LongType()),
)

LIVE_EVENTS = _schema(
    ("ts", TimestampType()),
    ("type", StringType()),
    ("visitor_id", LongType()),
    ("path", StringType()),
    ("country", StringType()),
    ("referrer_domain", StringType()),
    ("browser", StringType()),
    ("browser_version", StringType()),
    ("os", StringType()),
    ("os_version", StringType()),
    ("device_type", StringType()),
    ("device_vendor", StringType()),
    ("device_model", StringType()),
)

# Derived tables written by the maintenance jobs.
SITE_DAILY = _schema(("day", DateType()), ("pv", LongType()), ("uv", LongType()))
DIM_DAILY = _schema(
    ("day", DateType()), ("dimension", StringType()), ("value", StringType()), ("pv", LongType())
)
HIER_DAILY = _schema(
    ("day", DateType()),
    ("hier", StringType()),
    ("k0", StringType()),
    ("k1", StringType()),
    ("k2", StringType()),
    ("pv", LongType()),
)
COVERAGE = _schema(("min_day", DateType()), ("max_day", DateType()))
UV_SNAPSHOT = _schema(
    ("as_of", DateType()),
    ("last7d", LongType()),
    ("last30d", LongType()),
    ("all_time", LongType()),
    ("all_time_as_of", DateType()),
)
ADMISSIONS = _schema(("request_id", LongType()), ("outcome", StringType()), ("is_bot", BooleanType()))

SCHEMAS: dict[str, StructType] = {
    "beacons": BEACONS,
    "pageviews": PAGEVIEWS,
    "star_events": STAR_EVENTS,
    "dictionary": DICTIONARY,
    "countries": COUNTRIES,
    "monthly": MONTHLY,
    "live_events": LIVE_EVENTS,
    "site_daily": SITE_DAILY,
    "dim_daily": DIM_DAILY,
    "hier_daily": HIER_DAILY,
    "coverage": COVERAGE,
    "uv_snapshot": UV_SNAPSHOT,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a parquet location as a stream with an explicit schema.

    A directory is watched for new part files. A single file is read through
    its parent directory with a name filter, since a file stream source must
    be rooted at a directory.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    return read_stream(spark, table_path(tables_dir, name), SCHEMAS[name], max_files_per_trigger)
