"""Data-quality checks on typed and prepared polls, each returning a DataFrame.

They expose what a person would otherwise eyeball before a report: unmapped
labels, totals that are not 100, mistyped years, implausible fieldwork and
configuration that matches nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondeo.operators.config import OTHER, UNDECIDED, RaceSettings
from sondeo.operators.numbering import number_in_order

# Totals further than this from 100 are flagged.
TOTAL_TOLERANCE = 1e-6


def poll_count(prepared: DataFrame) -> DataFrame:
    """Distinct prepared polls per race."""
    return prepared.groupBy("race").agg(F.count_distinct("poll_id").alias("polls"))


def choice_counts(prepared: DataFrame) -> DataFrame:
    """Rows per race and choice, ranked by falling count (ties by label, null last)."""
    counts = prepared.groupBy("race", "choice").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("race").orderBy(F.desc("rows"), F.asc_nulls_last("choice"))
    return counts.withColumn("rank", F.row_number().over(w))


def poll_totals(prepared: DataFrame, only_bad: bool = False) -> DataFrame:
    """Sum of each poll's results (null if any is null) and whether it is not 100."""
    all_present = F.count("pct") == F.count(F.lit(1))
    out = (prepared.groupBy("race", "poll_id")
           .agg(F.min("source_id").alias("source_id"), F.max("pollster").alias("pollster"),
                F.when(all_present, F.sum("pct")).alias("total")))
    out = out.withColumn("bad", F.col("total").isNull()
                         | (F.abs(F.col("total") - 100) > TOTAL_TOLERANCE))
    return out.filter(F.col("bad")) if only_bad else out


def missingness(typed: DataFrame) -> DataFrame:
    """Null count and rate of every column, from one pass over the table."""
    cols = typed.columns
    agg = typed.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls"))
        for i, c in enumerate(cols)])).alias("_s"))
    return stacked.select(F.col("_s.column").alias("column"), F.col("_s.nulls").alias("nulls"),
                          F.col("_rows").alias("rows"),
                          (F.col("_s.nulls") / F.col("_rows")).alias("rate"))


def future_dates(prepared: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct date triples with any date after ``as_of`` (null is not later)."""
    d = F.lit(as_of).cast("date")
    later = ((F.col("published_date") > d) | (F.col("start_date") > d) | (F.col("end_date") > d))
    return (prepared.select("race", "published_date", "start_date", "end_date")
            .filter(F.coalesce(later, F.lit(False))).distinct())


def longest_fieldwork(prepared: DataFrame) -> DataFrame:
    """Polls ranked by falling fieldwork length within each race.

    Ranking runs as a range-partitioned numbering, so a race with very many
    polls is spread over several tasks.
    """
    polls = prepared.groupBy("race", "poll_id").agg(
        F.max("pollster").alias("pollster"), F.max("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"), F.max("duration").alias("duration"))
    polls = polls.withColumn("_neg_duration", -F.col("duration"))
    ranked = number_in_order(polls, "race", ["_neg_duration", "poll_id"], "rank")
    return ranked.select("race", "poll_id", "pollster", "start_date", "end_date", "duration",
                         "rank")


def fieldwork_histogram(prepared: DataFrame, bin_days: int = 1) -> DataFrame:
    """Distinct date windows per race counted in bins of ``bin_days`` days."""
    if bin_days < 1:
        raise ValueError("bin_days must be a positive integer")
    windows = prepared.select("race", "published_date", "start_date", "end_date",
                              "duration").distinct()
    return (windows.withColumn("bin", (F.floor(F.col("duration") / bin_days) * bin_days)
                               .cast("int"))
            .groupBy("race", "bin").agg(F.count(F.lit(1)).alias("windows")))


def polls_by_start(prepared: DataFrame) -> DataFrame:
    """Polls starting on each date per race, ranked by falling count then date."""
    counts = prepared.groupBy("race", "start_date").agg(F.count_distinct("poll_id").alias("polls"))
    w = Window.partitionBy("race").orderBy(F.desc("polls"), F.asc("start_date"))
    return counts.withColumn("rank", F.row_number().over(w))


def method_mix(prepared: DataFrame) -> DataFrame:
    """Polls per method and quality, the quality's total and the method's share of it."""
    polls = prepared.select("race", "method", "quality", "poll_id").distinct()
    by_method = polls.groupBy("race", "method", "quality").agg(F.count(F.lit(1)).alias("polls"))
    by_quality = (prepared.groupBy("race", "quality")
                  .agg(F.count_distinct("poll_id").alias("quality_polls")))
    return (by_method.join(by_quality, ["race", "quality"])
            .select("race", "method", "quality", "polls", "quality_polls",
                    (F.col("polls") / F.col("quality_polls")).alias("share")))


def duplicate_publications(numbered: DataFrame) -> DataFrame:
    """Polls whose rows carry two or more publication dates."""
    return (numbered.groupBy("race", "poll_id")
            .agg(F.count_distinct("published_date").alias("dates"),
                 F.min("published_date").alias("first_published"),
                 F.max("published_date").alias("last_published"),
                 F.count(F.lit(1)).alias("rows"))
            .filter(F.col("dates") >= 2))


def unmapped_labels(prepared: DataFrame, settings: RaceSettings) -> DataFrame:
    """Labels in prepared polls that are not a required contender, Other or Undecided."""
    req = settings.bc(settings.rules("required")
                      .select("race", F.col("pattern").alias("choice")).distinct())
    rows = (prepared.filter(F.col("choice").isNull() | ~F.col("choice").isin(OTHER, UNDECIDED))
            .join(req, ["race", "choice"], "left_anti"))
    return (rows.groupBy("race", "choice")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("poll_id").alias("polls")))


def config_check(selected: DataFrame, merged: DataFrame, prepared: DataFrame,
                 settings: RaceSettings) -> DataFrame:
    """Configuration that matches nothing: races without polls, unseen labels.

    ``selected`` is the question-selected rows, ``merged`` the rows after
    coalition mapping, ``prepared`` the prepared polls.
    """
    cfg = settings.race_config
    no_polls = (cfg.select("race").join(selected.select("race").distinct(), "race", "left_anti")
                .select("race", F.lit("no_polls").alias("kind"),
                        F.lit(None).cast("string").alias("label")))
    req = settings.rules("required").select("race", F.col("pattern").alias("label")).distinct()
    seen_merged = merged.select("race", F.col("choice").alias("label")).distinct()
    unseen_req = (req.join(seen_merged, ["race", "label"], "left_anti")
                  .select("race", F.lit("unseen_required").alias("kind"), "label"))
    margin = (cfg.select("race", F.col("lead").alias("label"))
              .union(cfg.select("race", F.col("rival").alias("label"))).distinct())
    seen_prep = prepared.select("race", F.col("choice").alias("label")).distinct()
    unseen_margin = (margin.join(seen_prep, ["race", "label"], "left_anti")
                     .select("race", F.lit("unseen_margin").alias("kind"), "label"))
    return no_polls.unionByName(unseen_req).unionByName(unseen_margin).distinct()


def pollster_activity(typed: DataFrame) -> DataFrame:
    """Studies, rows and races per pollster and month of fieldwork start."""
    return (typed.withColumn("month", F.trunc("start_date", "month").cast("date"))
            .groupBy("pollster", "month")
            .agg(F.count_distinct("source_id").alias("studies"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("race").alias("races")))
