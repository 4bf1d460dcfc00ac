"""Preparation of a document collection for training: from raw documents to packed token sequences.

Each stage works on what the one before it kept, as written to the cluster's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.llm.jaccard_join import one_of_each_group
from ioclake.llm.language_id import UNKNOWN, fit_language_id, language
from ioclake.llm.packing import pack_documents
from ioclake.llm.secret_scan import fit_network, redact
from ioclake.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_score
from ioclake.tables import read, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon learned from ``labels`` does not call toxic."""
    lexicon = fit_toxicity(docs, read(spark, sf_dir, "labels").select("doc_id", "toxic"))
    return docs.where(toxicity_score(spark, F.col("text"), lexicon) < THRESHOLD)


def drop_without_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognisable language; a missing ``lang`` is filled in."""
    found = language(spark, F.col("text"), fit_language_id(docs))["lang"]
    return docs.withColumn("lang", F.when(found != UNKNOWN, F.coalesce("lang", found))).where("lang is not null")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: four fifths of their runs of five words are the same."""
    return one_of_each_group(docs, words=5, percent=80)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` counted anew."""
    hidden = docs.withColumn("text", redact(F.col("text"), fit_network(docs)))
    return hidden.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, placed in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_without_language),
    ("near_copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; every result is written as Parquet and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
