"""What becomes of every sheet row on its way to the share model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeo.operators import inputs as I
from sondeo.operators import prepare as P
from sondeo.operators.config import RaceSettings
from sondeo.session import materialize


def _listed(df: DataFrame, settings: RaceSettings, field: str, column: str) -> DataFrame:
    """Add ``_<field>``: whether a row's value is blocked for its race."""
    values = settings.bc(settings.exclusions(field).select(
        F.col("race").alias("_race"), F.col("value").alias("_value"), F.lit(True).alias(f"_{field}")))
    return df.join(values, (F.col("race") == F.col("_race")) & (F.col(column) == F.col("_value")), "left").drop("_race", "_value")


def row_fates(typed: DataFrame, settings: RaceSettings) -> DataFrame:
    """Typed rows with their choice, result and ``fate``: the first of the steps before numbering that loses them."""
    config = settings.bc(settings.race_config.select(
        "race", F.col("question").alias("_question"), "start_cutoff", "cutoff_inclusive"))
    rows = P.with_choice(typed.join(config, "race", "left"))
    for field, column in (("source_id", "source_id"), ("pollster", "pollster"), ("choice", "choice")):
        rows = _listed(rows, settings, field, column)
    fate = (F.when(F.col("source_id").isNull(), "blank")
            .when(~F.coalesce(F.col("question") == F.col("_question"), F.lit(False)), "question")
            .when(~P.after_cutoff(), "cutoff")
            .when(F.coalesce("_source_id", "_pollster", "_choice").isNotNull(), "blocked"))
    return rows.select(*P.SELECTED_COLUMNS, fate.alias("fate"))


def poll_audit(typed: DataFrame, settings: RaceSettings, as_of: dt.date) -> DataFrame:
    """Rows per race, source id and fate: the step that loses them, or ``used`` by the model fitted at ``as_of``.

    Rows are tagged rather than filtered, so they add up to the sheet. From numbering on a row
    shares the fate of its poll, which is decided once per poll.
    """
    tagged = materialize(row_fates(typed, settings), "row-fates")
    numbered = materialize(P.assign_poll_id(tagged.filter("fate IS NULL").drop("fate"), settings), "numbered-rows")
    complete = materialize(P.require_choices(P.unified_labels(numbered, settings), settings), "complete-polls")
    inputs = I.model_inputs(P.finished_polls(complete, settings), settings, as_of)

    polls = numbered.groupBy("race", "source_id", "poll_id").agg(
        F.max("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.count("*").alias("rows"))
    blocked = P.drop_blocked_poll_ids(polls, settings).select("race", "poll_id", F.lit(True).alias("_allowed")).distinct()
    contender = complete.select("race", "poll_id", F.lit(True).alias("_contender")).distinct()
    used = I.complete_polls(inputs).select("race", "poll_id", F.lit(True).alias("_used"))
    for known in (blocked, contender, used):
        polls = polls.join(known, ["race", "poll_id"], "left")
    fate = (F.when(F.col("_allowed").isNull(), "blocked")
            .when(F.col("_contender").isNull(), "contender")
            .when(~_dated(), "dates")
            .when(F.col("end_date") > F.lit(as_of).cast("date"), "later")
            .when(F.col("_used").isNull(), "incomplete")
            .otherwise("used"))
    lost = tagged.filter("fate IS NOT NULL").groupBy("race", "source_id", "fate").agg(F.count("*").alias("rows"))
    found = polls.select("race", "source_id", fate.alias("fate"), "rows")
    return lost.unionByName(found).groupBy("race", "source_id", "fate").agg(F.sum("rows").alias("rows"))


def _dated() -> Column:
    """Whether fieldwork has both dates and doesn't end before it starts."""
    return F.coalesce(F.col("end_date") >= F.col("start_date"), F.lit(False))
