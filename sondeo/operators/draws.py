"""Summaries of posterior share draws: intervals, leaders, win probabilities.

Input is a long table (race, draw, day, choice, theta). Every grouping is by
(race, day, choice) or (race, draw, day): small groups of bounded size (the
number of draws or of choices), spread over many tasks however many races
or days there are, with partial aggregation before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondeo.operators.config import OTHER, UNDECIDED

LOWER_Q = 0.025
UPPER_Q = 0.975


def summarize_draws(draws: DataFrame) -> DataFrame:
    """Mean and 2.5% / 97.5% quantiles (linear interpolation) per race, day and choice."""
    return (draws.groupBy("race", "day", "choice")
            .agg(F.avg("theta").alias("mean"),
                 F.percentile("theta", LOWER_Q).alias("lo"),
                 F.percentile("theta", UPPER_Q).alias("hi"),
                 F.count(F.lit(1)).alias("draws")))


def draw_leaders(draws: DataFrame) -> DataFrame:
    """Rows whose theta is the largest of their race, draw and day (ties all kept)."""
    top = F.max("theta").over(Window.partitionBy("race", "draw", "day"))
    return (draws.withColumn("_top", top).filter(F.col("theta") == F.col("_top"))
            .select("race", "draw", "day", "choice", "theta"))


def win_probability(draws: DataFrame) -> DataFrame:
    """Share of draws each choice leads per race and day; ties credit every leader."""
    wins = (draw_leaders(draws).groupBy("race", "day", "choice")
            .agg(F.count(F.lit(1)).alias("wins")))
    total = F.sum("wins").over(Window.partitionBy("race", "day"))
    return wins.withColumn("prob", F.col("wins") / total)


def complete_choices(probs: DataFrame, draws: DataFrame, colors: DataFrame) -> DataFrame:
    """Win probabilities for every choice of the race on every day (0 if it never leads).

    ``colors`` is (choice, color); unknown choices get a null colour.
    """
    days = draws.select("race", "day").distinct()
    choices = draws.select("race", "choice").distinct()
    grid = days.join(choices, "race")
    out = (grid.join(probs, ["race", "day", "choice"], "left")
           .select("race", "day", "choice",
                   F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
                   F.coalesce("prob", F.lit(0.0)).alias("prob")))
    return out.join(colors, "choice", "left").select("race", "day", "choice", "wins", "prob",
                                                     "color")


def contenders_only(complete: DataFrame) -> DataFrame:
    """Drop Other and Undecided without rescaling the remaining probabilities."""
    return complete.filter(~F.col("choice").isin(OTHER, UNDECIDED))


def latest_on_or_before(df: DataFrame, day: int) -> DataFrame:
    """Rows on each race's largest day that is at most ``day``."""
    kept = df.filter(F.col("day") <= day)
    last = kept.groupBy("race").agg(F.max("day").alias("_last"))
    return kept.join(last, "race").filter(F.col("day") == F.col("_last")).drop("_last")


def last_day_rows(df: DataFrame) -> DataFrame:
    """Rows on each race's largest day."""
    last = df.groupBy("race").agg(F.max("day").alias("_last"))
    return df.join(last, "race").filter(F.col("day") == F.col("_last")).drop("_last")


def rank_contenders(complete: DataFrame) -> DataFrame:
    """Each race's choices on its last day, ranked by probability (ties by name)."""
    rows = last_day_rows(complete)
    w = Window.partitionBy("race").orderBy(F.desc("prob"), F.asc("choice"))
    return rows.select("race", "day", "choice", "prob", F.row_number().over(w).alias("rank"))


def win_probability_at(complete: DataFrame, day: int) -> DataFrame:
    """Probability and colour of each choice on one day."""
    return (complete.filter(F.col("day") == day)
            .select("race", "choice", "prob", "day", "color"))


def race_leaderboard(summary: DataFrame, complete: DataFrame) -> DataFrame:
    """Last modelled day per race: shares, intervals and win probabilities, ranked by share."""
    rows = last_day_rows(summary.select("race", "day", "choice", "mean", "lo", "hi"))
    rows = rows.join(complete.select("race", "day", "choice", "prob", "color"),
                     ["race", "day", "choice"], "left")
    w = Window.partitionBy("race").orderBy(F.desc("mean"), F.asc("choice"))
    return rows.select("race", "day", "choice", "mean", "lo", "hi",
                       F.coalesce("prob", F.lit(0.0)).alias("prob"), "color",
                       F.row_number().over(w).alias("rank"))


def trend_series(summary: DataFrame, day: int) -> DataFrame:
    """Chart rows up to ``day``: percent values, rounded copies and last-day labels."""
    rows = summary.filter(F.col("day") <= day)
    last = F.max("day").over(Window.partitionBy("race"))
    pct = {c: F.col(c) * 100 for c in ("mean", "lo", "hi")}
    out = rows.select("race", "day", "choice",
                      pct["mean"].alias("mean_pct"), pct["lo"].alias("lo_pct"),
                      pct["hi"].alias("hi_pct"), last.alias("_last"))
    out = out.select("*", *[F.bround(F.col(f"{c}_pct"), 0).cast("int").alias(f"{c}_round")
                            for c in ("mean", "lo", "hi")])
    label = F.when(F.col("day") == F.col("_last"),
                   F.concat(F.col("mean_round").cast("string"), F.lit("% "), F.col("choice")))
    return out.select("race", "day", "choice", "mean_pct", "lo_pct", "hi_pct", "mean_round",
                      "lo_round", "hi_round", label.alias("label"))


def outlook_series(summary: DataFrame, day: int, names: dict | None = None) -> DataFrame:
    """Estimates from ``day`` on, with short display names and a label on that day."""
    rows = summary.filter(F.col("day") >= day)
    names = names or {}
    if names:
        mapping = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
        name = F.coalesce(F.element_at(mapping, F.col("choice")), F.col("choice"))
    else:
        name = F.col("choice")
    pct = F.bround(F.col("mean") * 100, 0).cast("long").cast("string")
    label = F.when(F.col("day") == day, F.concat(pct, F.lit(" %  "), name))
    return rows.select("race", "day", "choice", name.alias("name"), "mean", "lo", "hi",
                       label.alias("label"))

