"""Table access and small execution helpers shared by all jobs."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of the indicator store and its operational log.
STORE_TABLES = (
    "feed_sources",
    "sinks",
    "ip_networks",
    "allowlist_entries",
    "feed_runs",
    "feed_payloads",
    "indicators",
    "observations",
    "dead_letters",
    "host_resolutions",
)

# Configuration-sized tables that may be broadcast once their size is checked.
SMALL_TABLE_ROWS = 200_000


def configure(spark: SparkSession) -> SparkSession:
    """Session settings every job relies on (UTC clock, adaptive execution)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Python's dict keeps the last value of a repeated key; maps built from
    # feed records follow the same rule.
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Rows with long texts or bodies reach Python in small batches, so its workers stay small.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    # A task that writes a folder for each of a few sinks or months keeps their files open side by side;
    # else it would first sort all its rows by folder, in memory that grows with them.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "16")
    return spark


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as Parquet under ``root``."""
    configure(spark)
    checkpoint_base(spark)
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it: a proven bound, never a guess.

    Tables above the bound are returned unchanged so the planner falls back to
    a shuffle join (with adaptive skew handling).
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for durable job state, from ``spark.checkpoint.dir``.

    On a cluster the setting names a shared folder and is used as it is.
    Only a local session without the setting gets a folder of its own (in
    the system's temporary folder), so tests and single-machine runs work.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for durable job state"
            )
        import tempfile

        base = tempfile.mkdtemp(prefix="ioclake-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Jobs that need durable intermediate data (lineage cuts, stream state,
    snapshots, archives) write below it; each call names a new folder.
    """
    return os.path.join(checkpoint_base(spark), f"{purpose}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is set."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        spark.sparkContext.setCheckpointDir(fallback)
        base = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def stage_cut(df: DataFrame, keep_partitioning: bool = False) -> DataFrame:
    """Materialize one stage's output in the shared checkpoint folder.

    Each stage's plan (decoding, the four parsers, canonical forms, the
    enricher chain) is large; cutting lineage between stages keeps planning
    time flat and lets a lost executor recompute from the last stage rather
    than from the raw payloads.  Plans with side effects (fetching,
    archiving) are cut the same way so that their tasks run exactly once.

    By default the stage is written as Parquet and read back: one job,
    compressed columns, and later stages read only the columns they use.
    ``keep_partitioning`` keeps the hash partitioning for consumers that
    group by the same key: the stage is persisted first so that the
    checkpoint files are written from the stored blocks instead of
    computing the stage a second time.
    """
    spark = df.sparkSession
    if keep_partitioning:
        stored = df.persist(StorageLevel.MEMORY_AND_DISK)
        cut = stored.checkpoint(eager=True)
        stored.unpersist()
        return cut
    path = scratch_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def write_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under the shared checkpoint folder and return it read back."""
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
