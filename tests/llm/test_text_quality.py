"""Rule ensemble on small texts that are made up for the test."""

import random

from sondeo.llm import text_quality

TEXT = "doc_id long, text string, quality int, words string"


def written(spark, tmp_path, rows):
    """A store with the rows' texts and labels; ``words`` is an extra column named like a statistic."""
    table = spark.createDataFrame(rows, TEXT)
    table.select("doc_id", "text", "words").write.parquet(str(tmp_path / "documents.parquet"))
    table.select("doc_id", "quality").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_held_out_texts_are_told_apart(spark, tmp_path):
    rng = random.Random(3)
    words = ["river", "stone", "letter", "garden", "window", "summer", "bridge", "song", "paper", "night"]

    def text(good):
        chosen = rng.choices(words, k=rng.randint(20, 60))
        if good:
            return " ".join(chosen).capitalize() + "."
        return " ".join(word + "%%%" for word in chosen) if rng.random() < 0.5 else " ".join(chosen).upper() + "!!"

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0), "x") for i in range(400)]
    rows += [(1000, None, None, None), (1001, "", None, None), (1002, "word " * 50_000, None, "")]
    got = text_quality.document_quality_scores(spark, written(spark, tmp_path, rows)).collect()
    assert len(got) == len(rows) and all(0 <= row.score <= 1 for row in got)
    held_out = [row for row in got if row.held_out and row.doc_id < 400]
    assert len(held_out) > 50 and all(row.predicted == int(row.doc_id % 4 > 0) for row in held_out)
    by_id = {row.doc_id: row.score for row in got}
    assert by_id[1000] == by_id[1001]


def test_statistics_of_a_text(spark):
    row = text_quality.with_statistics(spark.createDataFrame([(1, "No, no NO!\n12 | a a")], "doc_id long, text string")).first()
    assert row.asDict() == {
        "words": 7.0, "word_length": 8 / 7, "capitals": 3 / 8, "numbers": 0.2, "punctuation": 2 / 7, "shouting": 1 / 7,
        "symbols_per_word": 1 / 7, "words_per_line": 3.5, "different_words": 6 / 7, "repeated_neighbours": 1 / 7}


def test_labels_of_one_kind_none_or_no_texts(spark):
    rows = spark.createDataFrame([(i, "a text", 1, "") for i in range(10)], TEXT)
    documents = rows.drop("quality")
    learnt = text_quality.learn(text_quality.labelled_statistics(documents, rows.select("doc_id", "quality")))
    assert learnt.rules == () and learnt.base > 0
    unlabelled = rows.selectExpr("doc_id", "CAST(NULL AS INT) AS quality")
    assert text_quality.learn(text_quality.labelled_statistics(documents, unlabelled)) == text_quality.Ensemble(0.0)
    nothing = text_quality.labelled_statistics(documents.where("false"), rows.select("doc_id", "quality"))
    assert text_quality.learn(nothing) == text_quality.Ensemble(0.0)
    scored = text_quality.with_statistics(documents, "doc_id").select(text_quality.Ensemble(0.0).score().alias("score"))
    assert {row.score for row in scored.collect()} == {0.5}
