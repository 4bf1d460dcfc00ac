"""An indicator store of which an update rewrites only the parts that it touches.

Rows lie in buckets by the hash of their id.  Version ``v`` of the store is the
folder ``v=<version>`` with new copies of the buckets that changed; every other
bucket stays where an earlier version put it.  A version that is written again,
after a stop in the middle, starts from the versions before it and so comes out
the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.tables import write_table

ROWS_PER_BUCKET = 500_000
FEWEST_BUCKETS = 16


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path in its own form."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the complete ``v=<id>`` folders under ``folder``."""
    fs, p = file_system(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def bucket_folders(spark: SparkSession, store: str, before: int | None = None) -> dict[str, str]:
    """Where the newest copy of each bucket lies, among the versions before ``before``."""
    newest = {}
    for version in versions(spark, store):
        if before is None or version < before:
            fs, p = file_system(spark, f"{store}/v={version}")
            names = [s.getPath().getName() for s in fs.listStatus(p)]
            newest |= {n.removeprefix("bucket="): f"{store}/v={version}/{n}" for n in names if n.startswith("bucket=")}
    return newest


def with_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Add the name of each row's bucket, which tells their number too."""
    return rows.withColumn("bucket", F.concat(F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}")))


def write_version(rows: DataFrame, store: str, version: int) -> None:
    rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/v={version}")


def create_store(rows: DataFrame, store: str) -> None:
    """Write ``rows``, with the unique key ``id``, as the version before all updates, if the store has none."""
    if not versions(rows.sparkSession, store):
        write_version(with_bucket(rows, max(FEWEST_BUCKETS, rows.count() // ROWS_PER_BUCKET)), store, -1)


def update_store(batch: DataFrame, store: str, version: int, merge: Callable[[DataFrame, DataFrame], DataFrame], empty: DataFrame) -> None:
    """Write version ``version``: ``merge`` of the stored rows of all touched buckets with ``batch``.

    ``empty`` is a table without rows that has the store's columns.
    """
    spark = batch.sparkSession
    folders = bucket_folders(spark, store, version)
    buckets = int(next(iter(folders)).rpartition("-of-")[2]) if folders else FEWEST_BUCKETS
    batch = write_table(with_bucket(batch, buckets), "store-batch")
    touched = [r.bucket for r in batch.select("bucket").distinct().collect()]
    paths = [folders[b] for b in touched if b in folders]
    current = spark.read.schema(empty.schema).parquet(*paths) if paths else empty
    write_version(with_bucket(merge(current, batch.drop("bucket")), buckets), store, version)


def stored_rows(spark: SparkSession, store: str, empty: DataFrame) -> DataFrame:
    """All rows of the newest version."""
    paths = list(bucket_folders(spark, store).values())
    return spark.read.schema(empty.schema).parquet(*paths) if paths else empty
