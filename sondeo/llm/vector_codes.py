"""Compression of vectors to a few bytes each by product codes.

A vector is cut into consecutive parts, and each part is replaced by the number of
the nearest entry in that part's codebook. The codebooks are fitted to all vectors
in a fixed number of passes; each pass assigns every part and moves the entries to
the mean of their parts. All arithmetic is on whole numbers, so results are exact
and the same however the table is partitioned.

The nearest entry is found by equal-average search: entries are sorted by the sum of
their components, and a part looks outward from its own sum. By the inequality of
Cauchy and Schwarz an entry is at least (difference of the sums)^2 / dimension away,
so the search ends once that strictly exceeds the best distance; ties are all seen.

Rows whose vector is null, empty or has null or non-finite components are left out,
and so are vectors of another length than that of the smallest id. An empty table
gives an empty one. If the length is no multiple of the number of parts, the first
parts are one component longer. Components are held within a range (over +-30,000 for
64 dimensions) in which no sum of squares overflows.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.session import materialize, ship_package
from sondeo.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Components become whole numbers of this fraction of one.
SCALE = 4096
# Stands for the difference to an entry that isn't there; real ones stay below 2**32.
NONE_LEFT = 2**40


def whole_vectors(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of an Arrow list array and their components as a matrix of whole numbers."""
    sizes = np.array(vectors.value_lengths().fill_null(0), np.int64)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # nulls become NaN
    flawed = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    ends = np.cumsum(sizes)
    places = np.flatnonzero((sizes == length) & (flawed[ends] == flawed[ends - sizes]))
    cells = (ends - sizes)[places][:, None] + np.arange(length)
    limit = min(2**33 // length, isqrt(2**60 // length))
    return places, np.clip(np.floor(values[cells] * SCALE), -limit, limit).astype(np.int64)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the number of the nearest entry, the lowest of equals, and its squared distance."""
    dimension, count = max(parts.shape[1], 1), len(entries)
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, entries = sums[order], entries[order]
    own = parts.sum(axis=1)
    above = np.searchsorted(sums, own)
    below = above - 1
    number = np.full(len(parts), count)
    best = np.full(len(parts), 2**62 // dimension)
    searching = np.arange(len(parts))
    while len(searching):
        low, high, sum_ = below[searching], above[searching], own[searching]
        # the entry with the next closest sum, on either side
        gap_low = np.where(low >= 0, sum_ - sums[low], NONE_LEFT)
        gap_high = np.where(high < count, sums[np.minimum(high, count - 1)] - sum_, NONE_LEFT)
        down = gap_low <= gap_high
        gap = np.minimum(gap_low, gap_high)
        going = gap < NONE_LEFT
        going[going] = gap[going] ** 2 <= best[searching[going]] * dimension
        searching, down = searching[going], down[going]
        at = np.where(down, low[going], high[going])
        distance = ((parts[searching] - entries[at]) ** 2).sum(axis=1)
        closer = (distance < best[searching]) | ((distance == best[searching]) & (order[at] < number[searching]))
        best[searching[closer]], number[searching[closer]] = distance[closer], order[at[closer]]
        below[searching[down]] -= 1
        above[searching[~down]] += 1
    return number, best


def cut(matrix: np.ndarray) -> list[np.ndarray]:
    """The consecutive parts of every row."""
    return np.array_split(matrix, PARTS, axis=1)


def _part_sums(batches, codebooks: list[np.ndarray], length: int):
    """Per part, entry and component: how many parts the entry stands for and their sum, over one task's rows."""
    counts = [np.zeros(len(book), np.int64) for book in codebooks]
    sums = [np.zeros_like(book) for book in codebooks]
    for batch in batches:
        for part, values in enumerate(cut(whole_vectors(batch.column(0), length)[1])):
            number, _ = nearest(values, codebooks[part])
            counts[part] += np.bincount(number, minlength=len(counts[part]))
            np.add.at(sums[part], number, values)
    rows = [(part, entry, place, int(counts[part][entry]), int(total))
            for part, book in enumerate(sums) for entry, totals in enumerate(book) if counts[part][entry]
            for place, total in enumerate(totals)]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)],
                                         ["part", "entry", "place", "parts", "total"])


def fit_codebooks(vectors: DataFrame) -> list[np.ndarray]:
    """A codebook per part from all vectors of a table ``vec_id, embedding``; none for a table without any.

    Starts from the parts of the vectors with the smallest ids. What reaches the
    driver are sums per entry, whatever the number of vectors.
    """
    ship_package(vectors.sparkSession)
    x = "CAST(x AS DOUBLE)"
    usable = vectors.where(f"size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan({x}) AND abs({x}) < double('inf'))")
    by_id = [F.col("vec_id").asc_nulls_last(), F.col("embedding")]
    first = usable.select("vec_id", "embedding").orderBy(*by_id).limit(1).collect()
    if not first:
        return []
    length = len(first[0].embedding)
    first = usable.where(F.size("embedding") == length).select("vec_id", "embedding").orderBy(*by_id).limit(ENTRIES).collect()
    codebooks = cut(whole_vectors(pa.array([row.embedding for row in first]), length)[1])
    for _ in range(ROUNDS):
        sums = vectors.select("embedding").mapInArrow(
            partial(_part_sums, codebooks=codebooks, length=length),
            "part bigint, entry bigint, place bigint, parts bigint, total bigint")
        moved = [book.copy() for book in codebooks]
        for row in sums.groupBy("part", "entry", "place").agg(F.sum("parts").alias("parts"), F.sum("total").alias("total")).collect():
            moved[row.part][row.entry, row.place] = row.total // row.parts
        codebooks = moved
    return codebooks


def _codes(batches, codebooks: list[np.ndarray], length: int):
    for batch in batches:
        places, matrix = whole_vectors(batch.column("embedding"), length)
        found = [nearest(values, book) for values, book in zip(cut(matrix), codebooks)]
        numbers = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
        errors = np.sum([distance for _, distance in found], axis=0)
        kept = batch.take(pa.array(places))
        yield pa.RecordBatch.from_arrays(
            [kept.column("vec_id"), kept.column("label"), pa.array([row.tobytes().hex() for row in numbers], pa.string()),
             pa.array(errors, pa.int64())], ["vec_id", "label", "code", "error"])


def encode(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``vec_id, label, code, error`` for every usable vector.

    ``code`` has two hex digits per part; ``error`` is the squared distance to what
    the code stands for, in units of ``1 / SCALE`` squared.
    """
    ship_package(vectors.sparkSession)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, label {vectors.schema['label'].dataType.simpleString()}"
    rows = vectors.select("vec_id", "label", "embedding")
    if not codebooks:
        return rows.where("false").select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error"))
    length = sum(book.shape[1] for book in codebooks)
    return rows.mapInArrow(partial(_codes, codebooks=codebooks, length=length), f"{schema}, code string, error bigint")


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and place."""
    return sha256(",".join(str(value) for book in codebooks for value in book.ravel().tolist()).encode()).hexdigest()


def vector_codes(spark: SparkSession, store: str) -> DataFrame:
    """Code and error of every vector of a store, and the summed error of all vectors with its label."""
    vectors = read_table(spark, store, "embeddings")
    codebooks = fit_codebooks(vectors)
    codes = materialize(encode(vectors, codebooks), "vector-codes")
    # a row per label; plain tables on both sides, so a common label's rows can be split
    by_label = codes.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("own_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
