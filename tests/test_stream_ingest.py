"""Stream ingest on made-up requests: late ones, repeated batches, a failing live feed; and folded running values."""

from __future__ import annotations
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pageledger.plans.defaults import SITE
from pageledger.sources.batches import BatchTable
from pageledger.sources.tables import BEACONS

NOON = datetime(2024, 1, 20, 12)
AGENT = "Mozilla/5.0 (X11; Linux x86_64; rv:120.0) Gecko/20100101 Firefox/120.0"


def request(request_id, ts=NOON, ip="192.0.2.1", origin=SITE.origin, agent=AGENT):
    return (request_id, ts, "POST", origin, None, ip, agent, "JP", '{"path": "/a/"}')


def add_file(spark, tables, requests):
    spark.createDataFrame(requests, BEACONS).coalesce(1).write.mode("append").parquet(f"{tables}/beacons.parquet")


@pytest.mark.parametrize("with_fold", [False, True])
def test_latest_rows_with_and_without_folds(spark, tmp_path, with_fold):
    table = BatchTable(spark, f"{tmp_path}/values")
    schema = "key string, n long"
    assert table.latest(schema, ["key"]).count() == 0
    for k, changed in enumerate([{"a": 1, "b": 1}, {"a": 2}, {"c": 1}, {"b": 5}]):
        rows = spark.createDataFrame(list(changed.items()), schema)
        table.publish(rows, k)
        table.publish(rows.withColumn("n", F.lit(99).cast("long")), k)  # repeated after a restart: the first one stays
        if with_fold and k == 1:
            table.fold(schema, ["key"], k)
            table.fold(schema, ["key"], k)
    latest = table.latest(schema, ["key"])
    assert {row.key: row.n for row in latest.collect()} == {"a": 2, "b": 5, "c": 1}
    read = {Path(name).parent.name[-1] for name in latest.inputFiles()}
    assert read == ({"1", "2", "3"} if with_fold else {"0", "1", "2", "3"})
    assert table.read(schema).count() == 5
