"""From raw documents to training tokens, stage by stage.

Each stage reads what the one before has written: toxic documents go, then exact
copies, then near copies; the rest is mixed to the sources' target weights and
encoded. Every stage but the last keeps the columns of ``documents``.

Null texts count as empty. They pass the toxicity filter, all but one of them go
as exact copies of each other, and they yield no tokens. Empty tables pass through.
Each row counts for itself, also if its ``doc_id`` is null or repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sondeo.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from sondeo.session import remove_at_exit, scratch_path
from sondeo.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a tagger trained on the store's labels doesn't find toxic."""
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.without_copies(docs, exact_dedup.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight calls for."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests that show the round trip."""
    return bpe.round_trip(docs, bpe.ranks_path(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the store's documents, writing each result before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}-{uuid.uuid4().hex}")
        remove_at_exit(spark, path)
        result = stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
