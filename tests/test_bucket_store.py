"""The indicator store in buckets: what an update rewrites, and streams that stop and start again."""

import os

import pytest
from pyspark.sql import functions as F
from ioclake.plans.ingest import ingest
from ioclake.streaming.bucket_store import bucket_folders, create_store, stored_rows, update_store
from ioclake.tables import read


def larger(current, batch):
    return current.union(batch).groupBy("id").agg(F.max("n").alias("n"))


def test_an_update_rewrites_only_the_buckets_it_touches(spark, workdir):
    rows = spark.range(200).select(F.col("id").cast("string"), F.lit(1).alias("n"))
    empty = rows.limit(0)
    create_store(rows, workdir)
    before = bucket_folders(spark, workdir)
    batch = spark.createDataFrame([("7", 5), ("new", 6)], "id string, n int")
    for _ in range(2):
        update_store(batch, workdir, 0, larger, empty)
        after = bucket_folders(spark, workdir)
        assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    create_store(rows, workdir)
    found = {r.id: r.n for r in stored_rows(spark, workdir, empty).collect()}
    assert found == {str(k): 1 for k in range(200)} | {"7": 5, "new": 6}


def test_an_empty_store_grows(spark, workdir):
    empty = spark.createDataFrame([], "id string, n int")
    create_store(empty, workdir)
    assert stored_rows(spark, workdir, empty).count() == 0
    update_store(spark.createDataFrame([("a", 1)], "id string, n int"), workdir, 0, larger, empty)
    assert [tuple(r) for r in stored_rows(spark, workdir, empty).collect()] == [("a", 1)]
