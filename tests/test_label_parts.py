from sondeo.operators.prepare import LABEL_PART_RULES, replace_label_parts


def corrected(spark, rows, rules):
    df = spark.createDataFrame(rows, "race string, choice string, pct double")
    return sorted(((r.race, r.choice, r.pct) for r in replace_label_parts(df, rules).collect()), key=str)


def test_default_rules_keep_the_rest_of_the_label(spark):
    rows = [("a", "Ana   Núñez_PAZ", 1.0), ("a", "Otro", 2.0), ("a", "Otro", 2.0), ("b", None, None), ("b", "", 3.0)]
    assert corrected(spark, rows, LABEL_PART_RULES) == sorted(
        [("a", "Ana Núñez-PAZ", 1.0), ("a", "Otro", 2.0), ("a", "Otro", 2.0), ("b", None, None), ("b", "", 3.0)], key=str)


def test_rules_run_in_order_for_their_race_with_plain_replacements(spark):
    rules = [("a", "x+", r"$1\y"), (None, "y", "z"), ("b", "(?i)OTRO", "Other")]
    assert corrected(spark, [("a", "xx-x", 1.0), ("b", "xx otro y", 1.0)], rules) == [
        ("a", r"$1\z-$1\z", 1.0), ("b", "xx Other z", 1.0)]
