"""Product codes against a plain search through all entries."""

import math
import random

import numpy as np

from sondeo.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows):
    """Codes and codebooks by comparing every part with every entry."""
    kept = sorted((i, [math.floor(4096 * x) for x in vector]) for i, vector, *_ in rows
                  if vector and all(x is not None and math.isfinite(x) for x in vector))
    width = len(kept[0][1]) // 8
    parts = [[vector[p * width:(p + 1) * width] for _, vector in kept] for p in range(8)]
    books = [[list(part) for part in column[:16]] for column in parts]

    def assigned(column, book):
        return [min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book)) for part in column]

    for _ in range(6):
        for column, book in zip(parts, books):
            found = assigned(column, book)
            for k in range(len(book)):
                own = [part for part, (_, number) in zip(column, found) if number == k]
                if own:
                    book[k] = [sum(values) // len(own) for values in zip(*own)]
    found = [assigned(column, book) for column, book in zip(parts, books)]
    return {i: ("".join(f"{column[n][1]:02x}" for column in found), sum(column[n][0] for column in found))
            for n, (i, _) in enumerate(kept)}, books


def test_codes_equal_a_plain_search(spark):
    rng = random.Random(1)
    rows = [(i, [round(rng.gauss(0, .2), 2) for _ in range(24)], i % 3, "x") for i in range(150)]
    rows += [(200 + i, rows[7][1], None, None) for i in range(60)]  # many equal vectors
    rows += [(301, None, 1, ""), (302, [], 1, ""), (303, [0.1, None] * 12, 1, ""), (304, [float("nan")] * 24, 1, ""),
             (305, [float("inf")] * 24, None, "")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    single = [(row[0], None if row[1] is None else [None if x is None else float(np.float32(x)) for x in row[1]]) for row in rows]
    expected, books = plain_codes(single)
    codebooks = vector_codes.fit_codebooks(vectors)
    assert [book.tolist() for book in codebooks] == books
    got = {row.vec_id: (row.code, row.error) for row in vector_codes.encode(vectors, codebooks).collect()}
    assert got == expected


def test_search_sees_ties_and_far_entries():
    rng = np.random.default_rng(2)
    for dimension in (1, 3):
        entries = rng.integers(-4, 5, (16, dimension)) * 2
        parts = rng.integers(-40, 41, (500, dimension))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        number, best = vector_codes.nearest(parts, entries)
        assert (number == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_few_short_or_no_vectors(spark):
    """Fewer vectors than entries, fewer components than parts, another length, no usable vector at all."""
    few = spark.createDataFrame([(2, [1.0, 2.0, 3.0], 1, ""), (1, [0.5, 0.5, 1e30], None, ""), (3, [1.0], 1, "")], SCHEMA)
    rows = vector_codes.encode(few, vector_codes.fit_codebooks(few)).collect()
    assert sorted((row.vec_id, row.code, row.error) for row in rows) == [(1, "00" * 8, 0), (2, "01" * 3 + "00" * 5, 0)]
    for empty in (few.where("false"), few.selectExpr("vec_id", "CAST(NULL AS ARRAY<FLOAT>) AS embedding", "label")):
        assert vector_codes.encode(empty, vector_codes.fit_codebooks(empty)).collect() == []


def test_labels_share_their_error(spark, tmp_path):
    rows = [(i, [float(i % 7), 1.0] * 8, (0, None)[i % 2], "") for i in range(40)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = vector_codes.vector_codes(spark, str(tmp_path)).collect()
    for remainder in (0, 1):
        own = [row for row in got if row.vec_id % 2 == remainder]
        assert len(own) == 20 and {row.label_error for row in own} == {sum(row.error for row in own)}
