"""Mixing document sources to target weights by systematic sampling.

Each source gets a share of the mix by weight, but never more than a stated
number of repeats of itself; what a small source cannot take goes to the others.
A document's expected copies are its source's target over the source's size.
They are summed up along the source, ordered by document size, from one random
offset, and a document is emitted once per whole number that its stretch
crosses. Counts are then right to within one copy, and because neighbours
are alike in size, so are the words.

A null source is a source of its own, last in order. A null text has no words;
it is sampled like any other but adds nothing. Copies are whole documents.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sondeo.llm.rows import ROW_KEY, keyed
from sondeo.session import materialize
from sondeo.sources.tables import read_table

WORD_BREAK = r"[\x20\x09-\x0D]+"
# Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
# Words of the mix over words of all sources, and the most that one source is repeated.
MIX_SHARE = 1.5
MOST_REPEATS = 2


def word_count(text: Column) -> Column:
    """Runs of anything but blanks, tabs and line ends; none in a null text."""
    parts = F.split(F.coalesce(text, F.lit("")), WORD_BREAK)
    ends = F.when(parts[0] == "", 1).otherwise(0) + F.when(
        (F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
    return (F.size(parts) - ends).cast("long")


def source_targets(sources: DataFrame, share: float = MIX_SHARE, repeats: float = MOST_REPEATS,
                   weights: tuple = WEIGHTS) -> DataFrame:
    """Add ``target`` to a table ``source, source_size`` with a row per source.

    A target is the smaller of ``repeats`` times the source and its weight
    times one common level; the level makes the targets add up to the mix.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    cap = repeats * F.col("source_size").cast("double")
    weighed = sources.withColumn("weight", weight.cast("double")).withColumn("cap", cap)
    # sources that reach their cap first come first; the level is what is left for the others
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    left = share / repeats * F.sum("cap").over(everywhere) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levelled = weighed.withColumn("level", left / open_weight)
    first_open = F.first(F.when(F.col("cap") >= F.col("weight") * F.col("level"), F.col("level")), ignorenulls=True)
    level = first_open.over(everywhere)
    return levelled.withColumn("target", F.least("cap", F.coalesce(F.col("weight") * level, F.col("cap")))).select(
        "source", "source_size", "target")


def copies_per_document(sized: DataFrame, seed: int = 7) -> DataFrame:
    """How often the mix takes each row of a table ``doc_id, source, size``.

    Adds ``source_size, target, copies``. The rank of a document within its
    source comes from a range-partitioned sort and one offset per partition
    and source, so a source of any size spreads over many tasks.
    """
    # three passes follow, and none of them should read the texts again
    sized = materialize(sized.select("doc_id", "source", "size"), "document-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    at = F.monotonically_increasing_id()
    ordered = materialize(sized.repartitionByRange("source", "size", "doc_id").sortWithinPartitions(
        "source", "size", "doc_id").select("*", at.alias("at")).withColumn("part", F.shiftright("at", 33)),
        "sources-by-size")
    runs = ordered.groupBy("part", "source").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    runs = runs.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).select(
        "r.part", "r.source", "first", "before", "source_size", "target")
    ranked = ordered.alias("d").join(runs.alias("r"), F.expr("d.part = r.part AND d.source <=> r.source")).select(
        "d.doc_id", "d.source", "d.size", "source_size", "target",
        (F.col("at") - F.col("first") + F.col("before")).alias("rank"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole, offset = F.floor(rate), F.lit(Random(seed).random())
    part = rate - whole
    crossed = F.floor(offset + part * (F.col("rank") + 1)) - F.floor(offset + part * F.col("rank"))
    return ranked.select("doc_id", "source", "size", "source_size", "target",
                         (whole + F.least(crossed, F.lit(1))).cast("int").alias("copies"))


def mix(documents: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it.

    Keeps the columns of ``documents``. Each row counts for itself, also if its
    ``doc_id`` is null or repeated.
    """
    rows = keyed(documents)
    sized = rows.select(F.struct("row.doc_id", ROW_KEY).alias("doc_id"), "row.source", word_count(F.col("row.text")).alias("size"))
    copies = copies_per_document(sized, seed).where("copies > 0").select(F.col("doc_id")[ROW_KEY].alias(ROW_KEY), "copies")
    return rows.join(copies, ROW_KEY).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, store: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's target."""
    sized = read_table(spark, store, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    return copies_per_document(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
