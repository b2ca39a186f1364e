"""All stages on small stores made for the test, with columns named like the stages' own."""

import random


import corpus_pipeline
from sondeo.llm import bpe, exact_dedup, toxicity

EXTRA = ["copies", "toxicity", "_row_key", "row_key", "row", "a.b"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{name}` string" for name in EXTRA)
LABELS = "doc_id long, quality int, toxic int"


def test_other_columns_pass_through_every_stage(spark, tmp_path):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randint(0, 900)}" for _ in range(60)) for _ in range(40)]
    rows = [(i, text, "en", f"s{i % 3}", 1, *EXTRA) for i, text in enumerate([*texts, texts[0], texts[1] + " more", None, ""])]
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([(i, 1, i % 2) for i in range(10)], LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns, name
        rows = got.collect()
        assert rows and all(list(row[5:]) == EXTRA for row in rows), name


def test_empty_tables_pass_through(spark, tmp_path):
    for name, schema in (("documents", SCHEMA), ("labels", LABELS)):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert toxicity.document_toxicity(spark, str(tmp_path)).collect() == []


def test_nothing_is_toxic_without_labels():
    scores, spans = toxicity.tag(["any text", ""], toxicity._Evidence(toxicity.learn([])))
    assert max(scores) < 0.01 and spans == [[], []]


def test_reopened_index_knows_its_texts(spark, tmp_path):
    docs = spark.range(200).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    path = str(tmp_path / "index")
    index = exact_dedup.open_index(spark, path, buckets=8)
    assert exact_dedup.deduplicate(docs, index).where("kept").count() == 200
    spark.sql(f"DROP TABLE {index}")
    again = exact_dedup.open_index(spark, path, buckets=4)
    assert exact_dedup.deduplicate(docs, again).where("kept").count() == 0


def test_a_million_letters_are_one_piece():
    with open(bpe.ranks_path(), "rb") as file:
        codec = bpe.BytePairCodec(file.read())
    text = "abcdefghij" * 100_000
    assert codec.decode(codec.encode(text)) == text.encode()
