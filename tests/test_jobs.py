"""Whole jobs: fetching through an injected transport, the payload archive, and stream against batch."""

import os
import tempfile

from pyspark.sql import functions as F

from ioclake.operators.analytics import corroboration
from ioclake.sources.archive import archive_payloads, read_archive
from ioclake.streaming.jobs import run_corroboration_stream, run_dead_letter_rate_stream, run_sightings_hourly_stream
from ioclake.tables import read, stage_cut


def _logging_transport(log_dir):
    """An invented transport: answers 200 with a fixed body and logs each call to its own file."""

    def factory():
        def send(url, headers):
            fd, _ = tempfile.mkstemp(dir=log_dir)
            os.write(fd, url.encode())
            os.close(fd)
            return 200, {"ETag": '"abc"', "Content-Type": "text/plain"}, b"8.8.8.8\n"

        return send

    return factory


def test_archive_round_trip(spark, small, workdir):
    pay = read(spark, small, "feed_payloads").where(F.col("body").isNotNull())
    stage_cut(archive_payloads(pay, workdir))
    rows, errors = read_archive(spark, workdir)
    assert errors.count() == 0
    # The archive keeps one body per (source, run, tag) path; every archived body equals a stored one.
    stored = pay.select("source_id", "run_id", F.sha2("body", 256).alias("h"))
    back = rows.select("source_id", "run_id", F.sha2("body", 256).alias("h"))
    assert back.count() > 0
    assert back.join(stored, ["source_id", "run_id", "h"], "left_anti").count() == 0
    assert stored.select("source_id", "run_id").distinct().join(back, ["source_id", "run_id"], "left_anti").count() == 0


def test_archived_objects_with_hidden_names_are_read(spark, workdir):
    # Made-up payloads whose tags begin as the names of hidden files do; one object is no gzip file.
    rows = [(k, "_s", ".r", f'"{tag}"', bytearray(tag.encode())) for k, tag in enumerate(["_a", ".b", "c"])]
    payloads = spark.createDataFrame(rows, "payload_id long, source_id string, run_id string, etag string, body binary")
    archive_payloads(payloads.withColumn("fetched_at", F.lit(None).cast("timestamp")), workdir).collect()
    with open(os.path.join(workdir, "_s", ".r", "d.bin.gz"), "wb") as f:
        f.write(b"no gzip")
    found, errors = read_archive(spark, workdir)
    assert sorted((r.source_id, r.run_id, r.tag, bytes(r.body)) for r in found.collect()) == [("_s", ".r", t, t.encode()) for t in (".b", "_a", "c")]
    assert [r.path.rsplit("/", 1)[1] for r in errors.collect()] == ["d.bin.gz"]


def test_corroboration_stream_equals_batch(spark, small):
    batch = corroboration(read(spark, small, "observations"))
    stream = run_corroboration_stream(spark, small).select(*batch.columns)
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0


def in_many_files(spark, small, workdir, table):
    read(spark, small, table).repartition(5).write.parquet(f"{workdir}/{table}.parquet")
    return workdir


def test_hourly_counts_hold_every_sighting_of_a_table_in_many_files(spark, small, workdir):
    counted = run_sightings_hourly_stream(spark, in_many_files(spark, small, workdir, "observations"))
    assert counted.agg(F.sum("sightings")).first()[0] == read(spark, small, "observations").count()
