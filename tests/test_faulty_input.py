"""One bad payload neither stops a job nor takes others with it.  All bodies are made up for the tests."""

import datetime as dt
import io
import json
import zipfile

from pyspark.sql import functions as F

from ioclake.operators.analytics import tlp_leak_audit
from ioclake.operators.network import screen_urls
from ioclake.plans.ingest import payload_failures
from ioclake.sources.parsers import decoded_payloads, json_records, ndjson_records, parse_csv, parse_paged
from ioclake.sources.payloads import decompress_payloads
from ioclake.streaming.jobs import read_stream

UTC = dt.timezone.utc


def test_csv_cell_of_any_length(make_feed):
    long = "x" * 200_000
    payloads, sources = make_feed("csv", [f'ip,note\n1.2.3.4,"{long}"\n', "ip,note\n5.6.7.8,ok\n"], delimiter=",", has_header=True, comment_prefix="#")
    rows = {r.payload_id: r.fields for r in parse_csv(decoded_payloads(payloads, sources)).collect()}
    assert rows[1000]["note"] == long and rows[1001]["ip"] == "5.6.7.8"


def test_json_with_repeated_keys_and_long_documents(make_feed):
    bodies = ['[{"a":1,"a":2}]', json.dumps([{"a": k} for k in range(50)]), "[" + "1," * 100, '[{"a":NaN}]' + " " * 200]
    payloads, sources = make_feed("json", bodies)
    sources = sources.withColumn("root_path", F.lit(None).cast("string"))
    decoded = decoded_payloads(payloads, sources)
    found = json_records(decoded, [None], variant_bytes=100).collect()
    assert [json.loads(r.record)["a"] for r in found if r.payload_id == 1000] == [2]
    assert sorted(json.loads(r.record)["a"] for r in found if r.payload_id == 1001) == list(range(50))
    assert not [r for r in found if r.payload_id > 1001]
    assert sorted((r.payload_id, r.reason) for r in payload_failures(decoded, payloads).collect()) == [(1002, "parse"), (1003, "parse")]


def test_ndjson_line_with_repeated_keys(make_feed):
    payloads, sources = make_feed("ndjson", ['{"a":1,"a":2}\n{"a":3}\n'])
    assert ndjson_records(decoded_payloads(payloads, sources)).count() == 2


def test_encrypted_zip_is_reported(make_feed):
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as z:
        z.writestr("feed.csv", "ip\n1.2.3.4\n")
    body = bytearray(held.getvalue())
    body[6] |= 1  # the encryption flag of the member and of the directory entry
    body[body.index(b"PK\x01\x02") + 8] |= 1
    payloads, _ = make_feed("csv", [bytes(body), b"plain"])
    payloads = payloads.withColumn("content_encoding", F.when(F.col("payload_id") == 1000, "zip"))
    found = {r.payload_id: (r.data, r.error) for r in decompress_payloads(payloads).collect()}
    assert found[1000] == (None, "bad_zip") and bytes(found[1001][0]) == b"plain"


def test_paged_scores(make_feed):
    items = [{"observable_type": "IP", "value": "1.2.3.4"}, {"observable_type": "domain", "value": "a.example", "score": 99999999999}]
    payloads, sources = make_feed("json", [json.dumps({"next_cursor": None, "items": items})], root_path="items", confidence_default=85)
    found = {r.record_seq: (r.observable_type, r.score) for r in parse_paged(decoded_payloads(payloads, sources), ["items"]).collect()}
    assert found == {0: ("ipv4", 85), 1: ("domain", None)}


def test_leaks_exceed_the_sinks_limit(spark):
    seen = spark.createDataFrame([(1, "i", "GREEN"), (2, "i", "AMBER"), (3, "j", "GREEN"), (4, "j", "RED")], "obs_id long, indicator_id string, tlp string").withColumn("source_id", F.lit("s"))
    sinks = spark.createDataFrame([("s", "kafka", "AMBER", True)], "sink_id string, kind string, max_tlp string, enabled boolean")
    assert [(r.obs_id, r.effective_tlp) for r in tlp_leak_audit(seen, sinks).collect()] == [(3, "RED")]


def test_numeric_hosts_that_are_no_addresses_are_unresolved(spark):
    urls = spark.createDataFrame([("https://999.1.1.1/",), ("https://123.456/x",), ("https://8.8.8.8/",), ("https://10.0.0.1/",)], "url string")
    nothing = spark.createDataFrame([], "host string, address string")
    found = {r.url: r.reason for r in screen_urls(urls, nothing).collect()}
    assert found == {"https://999.1.1.1/": "unresolved", "https://123.456/x": "unresolved", "https://8.8.8.8/": None, "https://10.0.0.1/": "denied_address"}


def test_streams_follow_tables_of_many_files(spark, workdir):
    rows = spark.range(10).repartition(4)
    rows.write.parquet(f"{workdir}/numbers.parquet")
    stream = read_stream(spark, workdir, rows.schema, "numbers.parquet")
    stream.writeStream.format("memory").queryName("numbers").option("checkpointLocation", f"{workdir}/state").trigger(availableNow=True).start().awaitTermination()
    assert spark.table("numbers").count() == 10


def test_a_stream_catches_up_in_one_batch_unless_told_otherwise(spark, workdir):
    rows = spark.range(10).repartition(4)
    rows.write.parquet(f"{workdir}/numbers.parquet")
    for limit, batches in ((None, 1), (1, 4)):
        seen = []
        stream = read_stream(spark, workdir, rows.schema, "numbers.parquet", limit).writeStream.foreachBatch(lambda batch, _, seen=seen: seen.append(batch.count()))
        stream.option("checkpointLocation", f"{workdir}/state-{limit}").trigger(availableNow=True).start().awaitTermination()
        assert sum(seen) == 10 and len(seen) == batches
