"""Bounded samples of labelled rows for fitting models; everything else reads all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the id's CRC-32 (of its decimal text) leaves remainder ``fold``; a null id never does."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def sample_per_class(labelled: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` distinct ids of each label, in the order of their hash.

    ``labelled`` has ``doc_id`` and the label.  The limit applies inside each
    partition before anything is shuffled, so a label that holds most rows costs no more.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = labelled.select("doc_id", label).dropna().withColumn("_place", F.row_number().over(order))
    return ranked.where(F.col("_place") <= per_class).select("doc_id", label).distinct()


def sampled_texts(docs: DataFrame, labelled: DataFrame, label: str, per_class: int) -> list[tuple[str, object]]:
    """(text, label) of the sampled ids, brought to the driver: at most two texts for each sampled id."""
    ids = sample_per_class(labelled, label, per_class)
    size = ids.count()
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(ids), "doc_id")
    rows = texts.select("text", label, F.xxhash64("text").alias("_order")).limit(2 * size).collect()
    return [(r["text"], r[label]) for r in sorted(rows, key=lambda r: (r["_order"], str(r[label])))]
