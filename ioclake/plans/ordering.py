"""A global, gap-free row position without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from ioclake.tables import stage_cut


def global_index(df: DataFrame, order_col: str, name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0-based position of each row in ascending ``order_col`` (unique values).

    The rows are range-partitioned on ``order_col`` and checkpointed, so the
    partition layout is fixed; per-partition row counts (one small row per
    partition) give each partition's offset, and the position inside a
    partition is a window over that partition only.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartitionByRange(n, order_col).withColumn("_pid", F.spark_partition_id())
    laid = stage_cut(laid, keep_partitioning=True)
    counts = laid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off")
    )
    w = Window.partitionBy("_pid").orderBy(order_col)
    return (
        laid.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + F.row_number().over(w) - 1)
        .drop("_pid", "_off")
    )
