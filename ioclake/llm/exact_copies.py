"""Groups of documents with the same text, letter case of A-Z aside, and the one of each group that stays.

A text is known by the SHA-256 of its normalised form.  A text with very many
copies would bring all of them to one task, so frequent digests take a way of
their own: the Misra-Gries count behind ``freqItems`` names every digest that
may hold more than ``FREQUENT_SHARE`` of all rows, one aggregation finds
exactly which row of each stays and how many there are, and the answers, at
most ``1 / FREQUENT_SHARE`` rows, are broadcast to the copies where they lie.
All other digests meet through an ordinary shuffle.  Only digests and ids move.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ioclake.tables import read, write_table

FREQUENT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text with A-Z lower-cased; a null text counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), 256)


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): which document of its group of equal texts stays.

    Columns: ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``,
    ``kept`` and ``text_sha256``.  Exactly one row of a group is kept: of
    several rows with the largest id any one, and a row without an id only
    where no row of the group has one.  Other columns of ``docs`` are not read.
    """
    rows = docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"), F.monotonically_increasing_id().alias("_row"))
    rows = write_table(rows, "text-digests")
    last = F.max(F.struct("doc_id", "_row"))

    frequent = rows.freqItems(["text_sha256"], FREQUENT_SHARE).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    found = rows.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256")
    winners = write_table(found.agg(last.alias("_last"), F.count("*").alias("group_size")), "frequent-texts")

    copies = rows.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    rare = rows.join(F.broadcast(winners), "text_sha256", "left_anti")
    rare = rare.select("*", last.over(group).alias("_last"), F.count("*").over(group).alias("group_size"))
    kept = F.col("_row") == F.col("_last._row")
    return copies.unionByName(rare).select("doc_id", F.col("_last.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256")


def run_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_copies(read(spark, root, "documents"))


EXACT_COPIES_SQL = """
with t as (
    select doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) as text_sha256
    from documents
)
select doc_id, max(doc_id) over g as keep_id, count(*) over g as group_size, doc_id = max(doc_id) over g as kept, text_sha256
from t
window g as (partition by text_sha256)
"""
