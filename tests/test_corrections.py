"""Gaps of studies and misspelt labels, on polls made up for the test."""

from sondeo.operators import corrections as C
from sondeo.operators.config import RaceSettings

TYPED = ("race string, source_id string, pollster string, start_date date, end_date date, sample_size int, "
         "margin_of_error double, method string, choice string")


def test_gaps_take_the_only_value_of_their_study(spark):
    rows = [("r", "1", "P", None, None, 800, None, "", "a"), ("r", "1", None, None, None, None, 2.5, None, "b"),
            ("r", "1", None, None, None, 800, 3.0, None, "c"), ("r", "1", None, None, None, 800, None, None, "c"),
            ("q", "1", None, None, None, None, None, None, "d"), ("r", None, "P", None, None, 800, None, None, "e"),
            ("r", None, None, None, None, None, None, None, "f")]
    filled = C.fill_study_gaps(spark.createDataFrame(rows, TYPED))
    expected = [("r", "1", "P", None, None, 800, None, "", "a"), ("r", "1", "P", None, None, 800, 2.5, "", "b"),
                ("r", "1", "P", None, None, 800, 3.0, "", "c"), ("r", "1", "P", None, None, 800, None, "", "c")] + rows[4:]
    assert sorted(map(tuple, filled.collect()), key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, C.fill_study_gaps(filled).collect()), key=str) == sorted(expected, key=str)


def test_fixes_name_the_nearest_label_and_the_polls_they_complete(spark):
    rules = [("r", 1, "required", "Ana Ruiz", None), ("r", 2, "required", "Íñigo Paz", None), ("r", 3, "other", "Nadie", None),
             ("q", 1, "required", "Anna Ruis", None)]
    config = spark.createDataFrame([("r",), ("q",)], "race string")
    settings = RaceSettings.of(config, spark.createDataFrame(rules, "race string, rule_no int, kind string, pattern string, target string"),
                               spark.createDataFrame([], "race string, field string, value string"),
                               spark.createDataFrame([], "party_name string, color_hex string"))
    polls = {1: ["Ana  Ruis", "Íñigo Paz"], 2: ["Ana  Ruis", "Ana Ruiz", "Íñigo Paz"], 3: ["Ana  Ruis", "INIGO PAZ"],
             4: ["Ana Ruiz", "INIGO PAZ", "Somebody else", None], 5: ["Otra", "Ana Ruiz"]}
    rows = [("r", number, label) for number, labels in polls.items() for label in labels] * 2
    fixes = C.suggest_label_fixes(spark.createDataFrame(rows, "race string, poll_id int, choice string"), settings)
    assert {tuple(row) for row in fixes.collect()} == {
        ("r", "Ana  Ruis", "Ana Ruiz", 1, 3, 1), ("r", "INIGO PAZ", "Íñigo Paz", 0, 2, 1), ("r", "Otra", "Otro", 1, 1, 0)}
    assert C.plain_form(" \tÁ́B  c ") == "ab c"
