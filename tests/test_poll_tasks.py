"""How the steps that every poll passes spread over tasks."""

import datetime as dt

from pyspark.sql import functions as F

from sondeo.operators import grid, impute, inputs, prepare
from sondeo.operators.numbering import number_in_order
from tests import fixture_f1 as F1


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def tasks_of(df):
    """Number of tasks that give rows."""
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def many_polls(spark):
    start = dt.date(2024, 1, 1)
    rows = [("r", i, start, start + dt.timedelta(2), choice, 40.0 + i % 7, 2, 900 if i % 5 else None)
            for i in range(200) for choice in ("a", "b", None)[: 1 + i % 3]]
    return spark.createDataFrame(
        rows, "race string, poll_id int, start_date date, end_date date, choice string, pct double, duration int, sample_size int")


def test_grids_of_small_tables_are_built_in_many_tasks(spark):
    points = grid.poll_points(many_polls(spark), F1.settings(spark), fill=False)
    assert points.count() == 400 and points.filter("pct IS NULL").count() == 67
    assert tasks_of(points) > 1
    assert tasks_of(impute.impute_shares(points)) > 1


def test_model_inputs_shuffle_polls_but_not_their_grid(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        rows = inputs.model_inputs(many_polls(spark), F1.settings(spark), dt.date(2024, 3, 1))
        assert "SortMergeJoin" not in plan_of(rows)
        assert rows.count() == 400
        assert rows.select("sample_size").distinct().collect() == [(900,)]
    finally:
        spark.conf.set(threshold, before)


def test_poll_numbers_are_not_joined_back_to_rows(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    day = dt.date(2024, 1, 1)
    race = F1.settings(spark).race_config.first()["race"]
    rows = spark.createDataFrame(
        [(race, f"s{i}", house, 900, None, None, day, day, day, None, choice, 1.0, "general")
         for i, (house, choice) in enumerate([("b", "x"), ("b", "y"), (None, "x"), ("a", "x"), ("a", "x")])],
        "race string, source_id string, pollster string, sample_size int, margin_of_error double, method string, published_date date, "
        "start_date date, end_date date, matchup string, choice string, pct double, quality string")
    try:
        settings = F1.settings(spark)
        settings.race_config = settings.race_config.withColumn("key_with_source", F.lit(False))
        numbered = prepare.assign_poll_id(rows, settings)
        assert "SortMergeJoin" not in plan_of(numbered)
        assert sorted(map(tuple, numbered.select("poll_id", "source_id").collect())) == [
            (1, "s3"), (1, "s4"), (2, "s0"), (2, "s1"), (3, "s2")]
    finally:
        spark.conf.set(threshold, before)


def test_numbering_needs_no_window_over_its_rows(spark, monkeypatch):
    plans = []
    from sondeo.operators import numbering

    written = numbering.materialize
    monkeypatch.setattr(numbering, "materialize", lambda df: plans.append(plan_of(df)) or written(df))
    df = spark.range(500).selectExpr("'g' AS g", "499 - id AS k")
    assert number_in_order(df, "g", ["k"], "n", partitions=5).filter("n <> k + 1").count() == 0
    assert len(plans) == 1 and "Window" not in plans[0]
