"""Exact deduplication against a persistent index of text digests.

Two texts are equal when they are identical after deleting blanks, tabs and
line ends. The index holds one row per distinct text seen so far, bucketed and
sorted by digest, so a new batch is matched by a sort-merge anti-join that
reads the index in place: only the batch's digests move. Digests not found are
appended. The texts themselves never leave the scan.

A null text counts as an empty one. Of equal texts in a batch the one with the
most code points stays, then the smallest ``doc_id``, null last; a text that an earlier
batch brought in is represented by the row kept then.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.llm.rows import ROW_KEY, keyed, without
from sondeo.session import materialize, remove_at_exit, scratch_path
from sondeo.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def fingerprints(documents: DataFrame, row: Column) -> DataFrame:
    """Row key, ``doc_id``, digest of the normalised text and the original's code points."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        row.alias(ROW_KEY), "doc_id",
        F.sha2(F.regexp_replace(text, WHITE_SPACE, "").cast("binary"), 256).alias("text_sha256"),
        F.length(text).cast("long").alias("code_points"),
    )


def open_index(spark: SparkSession, path: str, buckets: int | None = None) -> str:
    """Declare the index kept in folder ``path`` and return its table name.

    The folder outlives the session. Its number of buckets (at first the session's
    shuffle partitions, if not given) is noted beside it and holds from then on.
    """
    note = _bucket_note(path)
    try:
        buckets = spark.read.schema("buckets int").parquet(note).first().buckets
    except AnalysisException:  # a new index
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(note)
    name = f"text_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} (text_sha256 STRING, keep_id BIGINT, seen BIGINT)
        USING parquet CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS
        LOCATION '{path}'""")
    return name


def _bucket_note(path: str) -> str:
    return path.rstrip("/") + ".buckets"


def deduplicate(documents: DataFrame, index: str) -> DataFrame:
    """Decide which documents of a batch stay and add their texts to the index.

    Returns a row per document, dropped ones too: ``doc_id, keep_id,
    group_size, kept, text_sha256``. ``group_size`` counts the equal texts of
    this batch.
    """
    return _decisions(fingerprints(documents, F.monotonically_increasing_id()), index).drop(ROW_KEY)


def _decisions(prints: DataFrame, index: str) -> DataFrame:
    """The rows of ``deduplicate`` with their row keys, from the documents' ``fingerprints``."""
    spark = prints.sparkSession
    prints = materialize(prints, "text-digests")
    # partial sums before the shuffle: a text copied millions of times sends a row per task
    groups = materialize(prints.groupBy("text_sha256").agg(
        F.min(F.struct(-F.col("code_points"), F.isnull("doc_id"), "doc_id", ROW_KEY)).alias("best"),
        F.count("*").alias("group_size")), "text-groups")

    known = spark.table(index)
    fresh = groups.join(known.hint("merge"), "text_sha256", "left_anti")
    fresh = materialize(fresh.select("text_sha256", F.col("best.doc_id").alias("keep_id"),
                                     F.col("group_size").alias("seen"), F.col("best")[ROW_KEY].alias("keep_row")), "new-texts")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()[1])
    earlier = groups.join(known.select("text_sha256", "keep_id").hint("merge"), "text_sha256")
    decided = materialize(
        earlier.select("text_sha256", "keep_id", "group_size", F.lit(None).cast("bigint").alias("keep_row")).union(
            fresh.select("text_sha256", "keep_id", F.col("seen").alias("group_size"), "keep_row")),
        "text-decisions")
    # one sorted file per bucket and batch
    fresh.drop("keep_row").repartition(buckets, "text_sha256").write.insertInto(index)

    # both sides are plain tables, so Spark can split the partition of a much copied text
    return prints.join(decided, "text_sha256").select(
        ROW_KEY, "doc_id", "keep_id", "group_size",
        F.col(ROW_KEY).eqNullSafe(F.col("keep_row")).alias("kept"), "text_sha256")


def without_copies(documents: DataFrame, index: str) -> DataFrame:
    """The documents that stay, as they are: one row of each text, whatever its ``doc_id``."""
    rows = keyed(documents)
    prints = fingerprints(rows.select(ROW_KEY, "row.doc_id", "row.text"), F.col(ROW_KEY))
    return without(rows, _decisions(prints, index).where("NOT kept"))


def new_index(spark: SparkSession) -> str:
    """An empty index for this run alone, removed when the run ends."""
    path = scratch_path(spark, f"text-index-{uuid.uuid4().hex}")
    remove_at_exit(spark, path)
    remove_at_exit(spark, _bucket_note(path))
    return open_index(spark, path)


def document_copies(spark: SparkSession, store: str) -> DataFrame:
    """Which documents of a store are exact copies and which row of each stays."""
    return deduplicate(read_table(spark, store, "documents"), new_index(spark))


# The same decisions over a whole table at once.
DOCUMENT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id NULLS LAST) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id NULLS LAST) = 1 AS kept,
       text_sha256
FROM d
"""
