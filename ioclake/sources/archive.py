"""Payload archive: each fetched body stored gzip-compressed, and read back for replay.

Objects live at ``<root>/<source_id>/<run_id>/<tag>.bin.gz``.  Writing is
spread over the executors (rows are hash-partitioned by object path so that
a path is only ever written by one task, last payload id winning); the
filesystem is reached through Arrow's filesystem layer, so the root may be
a local or mounted folder, HDFS or an object store.  Reading goes the same
way and opens the gzip members in Arrow batches.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ioclake.tables import read, scratch_dir, stage_cut, write_table

ARCHIVED_SCHEMA = "payload_id bigint, path string, original_bytes bigint"


def archive_tag(etag: Column, fetched_at: Column) -> Column:
    """The etag, else fetched_at as yyyyMMddTHHmmssZ; outer quotes stripped, '/' -> '_'."""
    stamp = F.date_format(fetched_at, "yyyyMMdd'T'HHmmss'Z'")
    tag = F.coalesce(etag, stamp)
    return F.replace(F.regexp_replace(tag, r'^"+|"+$', ""), F.lit("/"), F.lit("_"))


def archive_paths(payloads: DataFrame) -> DataFrame:
    """Relative object path of every payload with a body."""
    p = payloads.where(F.col("body").isNotNull())
    path = F.concat_ws("/", "source_id", "run_id", F.concat(archive_tag(F.col("etag"), F.col("fetched_at")), F.lit(".bin.gz")))
    return p.select("payload_id", path.alias("path"), "body")


def _writer(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = pafs.FileSystem.from_uri(root)
        made: set[str] = set()
        for pdf in batches:
            sizes = []
            for path, body in zip(pdf["path"], pdf["body"]):
                target = f"{base.rstrip('/')}/{path}"
                parent = target.rsplit("/", 1)[0]
                if parent not in made:
                    filesystem.create_dir(parent, recursive=True)
                    made.add(parent)
                # mtime=0 keeps the object bytes a function of the body alone; the
                # stream itself must not compress again (pyarrow infers gzip from '.gz').
                with filesystem.open_output_stream(target, compression=None) as out:
                    out.write(gzip.compress(body, mtime=0))
                sizes.append(len(body))
            yield pd.DataFrame({"payload_id": pdf["payload_id"], "path": pdf["path"], "original_bytes": sizes})

    return write


def archive_payloads(payloads: DataFrame, root: str) -> DataFrame:
    """Write every body gzip-compressed under ``root``; one row per payload (lazy until an action)."""
    p = archive_paths(payloads)
    # All payloads of one path land in one task, in payload_id order: the last write wins.
    laid = p.repartition("path").sortWithinPartitions("path", "payload_id")
    return laid.mapInPandas(_writer(root), ARCHIVED_SCHEMA)


_GUNZIP_TYPE = T.StructType([T.StructField("body", T.BinaryType()), T.StructField("error", T.StringType())])


@F.pandas_udf(_GUNZIP_TYPE)
def gunzip_udf(content: pd.Series) -> pd.DataFrame:
    bodies, errors = [], []
    for c in content:
        try:
            bodies.append(gzip.decompress(c))
            errors.append(None)
        except (OSError, EOFError, ValueError, zlib.error) as exc:
            bodies.append(None)
            errors.append(type(exc).__name__)
    return pd.DataFrame({"body": bodies, "error": errors})


def _list_objects(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, _ = pafs.FileSystem.from_uri(root)
        for pdf in batches:
            for folder in pdf["folder"]:
                found = filesystem.get_file_info(pafs.FileSelector(folder, recursive=True))
                yield pd.DataFrame({"path": [f.path for f in found if f.is_file and f.path.endswith(".bin.gz")]}, dtype=object)

    return run


def _read_objects(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, _ = pafs.FileSystem.from_uri(root)
        for pdf in batches:
            for path in pdf["path"]:
                with filesystem.open_input_stream(path, compression=None) as stream:
                    yield pd.DataFrame({"path": [path], "content": [stream.read()]})

    return run


def read_archive(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(payload rows, errors) of an archive: source_id, run_id, tag and the gunzipped body.

    Spark's own file sources leave out names that begin with ``_`` or ``.``, as
    tags may, so the tasks list the objects themselves, each source's in one
    task, and then read them spread over all tasks.
    """
    filesystem, base = pafs.FileSystem.from_uri(root)
    sources = [(f.path,) for f in filesystem.get_file_info(pafs.FileSelector(base)) if not f.is_file]
    folders = spark.createDataFrame(sources, "folder string").repartition(max(1, len(sources)), "folder")
    listed = stage_cut(folders.mapInPandas(_list_objects(root), "path string"))
    spread = listed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
    files = spread.mapInPandas(_read_objects(root), "path string, content binary")
    parts = F.split(F.col("path"), "/")
    n = F.size(parts)
    opened = files.select(
        F.element_at(parts, n - 2).alias("source_id"),
        F.element_at(parts, n - 1).alias("run_id"),
        F.regexp_replace(F.element_at(parts, n), r"\.bin\.gz$", "").alias("tag"),
        "path",
        gunzip_udf(F.col("content")).alias("g"),
    )
    rows = opened.where(F.col("g.error").isNull()).select("source_id", "run_id", "tag", F.col("g.body").alias("body"))
    errors = opened.where(F.col("g.error").isNotNull()).select("path", F.col("g.error").alias("error"))
    return rows, errors


# ---------------------------------------------------------------- table jobs


def run_archive_payloads(spark: SparkSession, root: str) -> DataFrame:
    target = scratch_dir(spark, "archive")
    written = archive_payloads(read(spark, root, "feed_payloads"), target)
    # The writes are side effects of the tasks: materialize them once.
    return stage_cut(written)


def run_read_archived_payloads(spark: SparkSession, root: str) -> DataFrame:
    target = scratch_dir(spark, "archive")
    stage_cut(archive_payloads(read(spark, root, "feed_payloads"), target))
    rows, errors = read_archive(spark, target)
    # Objects that fail to open are reported in a table of their own.
    write_table(errors, "archive-errors")
    return rows
