"""A uniform shuffle of all rows into shards of exact size, with one exchange.

How many rows each input partition sends to each shard is drawn first: a
communication matrix whose rows follow the multivariate hypergeometric law, as
the counts of a truly random order would. Each partition is then put into
random order locally and dealt out by its counts, and after the exchange every
shard is put into random order again. No global sort is needed, and the sizes
are exact because the matrix columns add up to them.

Every row takes part: null and repeated rows are rows like any other, and an
empty table gives empty shards. The same seed and the same input files give
the same shards.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate
from random import Random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sondeo.session import materialize
from sondeo.sources.tables import read_table

# Spark numbers rows as partition << 33 | position.
POSITION_BITS = 33
# Rows that one task puts into order after the exchange.
ROWS_PER_BLOCK = 500_000
# Few blocks would fill the shuffle partitions unevenly.
BLOCKS_PER_PARTITION = 4


def hypergeometric(rng: Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items, taken without replacement, are good.

    Exact inversion at any population size: weights follow from the ratio of
    neighbouring probabilities, outwards from the mode until they vanish.
    """
    low, high = max(0, drawn - bad), min(drawn, good)
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    up, weight = [1.0], 1.0
    for k in range(mode, high):
        weight *= (good - k) * (drawn - k) / ((k + 1) * (bad - drawn + k + 1))
        if weight < 1e-18:
            break
        up.append(weight)
    down, weight = [], 1.0
    for k in range(mode, low, -1):
        weight *= k * (bad - drawn + k) / ((good - k + 1) * (drawn - k + 1))
        if weight < 1e-18:
            break
        down.append(weight)
    sums = list(accumulate(down[::-1] + up))
    return mode - len(down) + min(bisect_left(sums, rng.random() * sums[-1]), len(sums) - 1)


def communication_matrix(partition_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard, with exact row and column sums."""
    rng, room, matrix = Random(seed), list(shard_rows), []
    for rows in partition_rows:
        left, pool, sent = rows, sum(room), []
        for space in room:
            pool -= space
            taken = hypergeometric(rng, space, pool, left)
            sent.append(taken)
            left -= taken
        room = [space - taken for space, taken in zip(room, sent)]
        matrix.append(sent)
    return matrix


def even_sizes(rows: int, shards: int) -> list[int]:
    """Shard sizes that differ by one at most."""
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 7) -> DataFrame:
    """Every row with its ``shard`` and its ``slot`` there, gapless from 0.

    Input columns named ``shard`` or ``slot`` are replaced. The rows are
    written once, in their local order, so that counting and dealing see the
    same partitions even if a task is run again.
    """
    spark = rows.sparkSession
    kept = [F.col(f"`{name}`") for name in rows.columns if name.lower() not in ("shard", "slot")]
    ordered = rows.select(F.struct(*kept).alias("row"), F.rand(seed).alias("key")).sortWithinPartitions("key")
    staged = materialize(ordered.select("row", F.monotonically_increasing_id().alias("at")), "shuffled-parts")
    part = F.shiftright("at", POSITION_BITS).cast("int")

    # one count per input partition, and one matrix row each: small on any cluster
    counts = staged.groupBy(part.alias("part")).count().orderBy("part").collect()
    total = sum(count["count"] for count in counts)
    matrix = communication_matrix([count["count"] for count in counts], even_sizes(total, shards), seed)
    ends = spark.createDataFrame([(count["part"], list(accumulate(sent))) for count, sent in zip(counts, matrix)],
                                 "part int, ends array<bigint>")

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = 1 + max(total // ROWS_PER_BLOCK, BLOCKS_PER_PARTITION * partitions) // shards
    order = F.xxhash64(F.lit(seed), "at")
    dealt = staged.withColumn("part", part).join(F.broadcast(ends), "part").select(
        "row", "at",
        F.size(F.filter("ends", lambda end: end <= F.col("at").bitwiseAND((1 << POSITION_BITS) - 1))).alias("shard"),
        F.pmod(order, F.lit(blocks)).cast("int").alias("block"))

    # a shard is put into order block by block; a block starts where those before it end
    sizes = dealt.groupBy("shard", "block").count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "block").orderBy(order, "at")
    placed = dealt.withColumn("place", F.row_number().over(within) - 1)
    return placed.join(starts, ["shard", "block"]).select(
        "row.*", "shard", (F.col("start") + F.col("place")).alias("slot"))


def sharded_documents(spark: SparkSession, store: str) -> DataFrame:
    """All documents of a store in eight shards of equal row counts.

    ``size`` is the UTF-8 length of the text plus one, 0 + 1 for a null text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, store, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(rows, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
