"""Settings of the bundled analytics tables: the site and its reporting day.

The tables describe one site, ``https://notes.example.net`` in ``Asia/Tokyo``,
whose last stored day is 2024-01-31; named jobs report as of that day unless
told otherwise.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pageledger.config import Site
from pageledger.sources.session import use_utc
from pageledger.sources.tables import read_table

SITE = Site(origin="https://notes.example.net", timezone="Asia/Tokyo", rate_limit=120, rate_period_seconds=60)
REPORT_DAY = date(2024, 1, 31)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)
