"""Jobs over a table of posterior share draws (``share_draws``).

These summarise any draw table with the same columns, such as one written
by ``posterior_draws``: intervals, leaders, win probabilities and chart rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.operators import draws as D
from sondeo.sources.tables import read_table

# Day used by the day-based reports when none is given.
DEFAULT_DAY = 30


def _draws(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "share_draws")


def _colors(spark: SparkSession, base: str) -> DataFrame:
    pal = read_table(spark, base, "party_colors")
    return F.broadcast(pal.select(F.col("party_name").alias("choice"),
                                  F.col("color_hex").alias("color")))


def summarize_draws(spark: SparkSession, base: str) -> DataFrame:
    """Mean and 95% interval per race, day and choice."""
    return D.summarize_draws(_draws(spark, base))


def win_probability(spark: SparkSession, base: str) -> DataFrame:
    """Share of draws each choice leads, per race and day."""
    return D.win_probability(_draws(spark, base))


def draw_leaders(spark: SparkSession, base: str) -> DataFrame:
    """Leading choice or choices per race, draw and day."""
    return D.draw_leaders(_draws(spark, base))


def complete_choices(spark: SparkSession, base: str) -> DataFrame:
    """Win probabilities for every choice and day, zeros included, with colours."""
    draws = _draws(spark, base)
    return D.complete_choices(D.win_probability(draws), draws, _colors(spark, base))


def contenders_only(spark: SparkSession, base: str) -> DataFrame:
    """Complete win probabilities without Other and Undecided, not rescaled."""
    return D.contenders_only(complete_choices(spark, base))


def latest_estimates(spark: SparkSession, base: str, day: int = DEFAULT_DAY) -> DataFrame:
    """Each race's summary on its last day at or before ``day``."""
    return D.latest_on_or_before(summarize_draws(spark, base), day)


def rank_contenders(spark: SparkSession, base: str) -> DataFrame:
    """Choices ranked by win probability on each race's last day."""
    return D.rank_contenders(complete_choices(spark, base))


def win_probability_at(spark: SparkSession, base: str, day: int = DEFAULT_DAY) -> DataFrame:
    """Win probability and colour of each choice on one day."""
    return D.win_probability_at(complete_choices(spark, base), day)


def race_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Last-day shares, intervals and win probabilities, ranked by share."""
    return D.race_leaderboard(summarize_draws(spark, base), complete_choices(spark, base))


def trend_series(spark: SparkSession, base: str, day: int = DEFAULT_DAY) -> DataFrame:
    """Chart rows in percent up to ``day`` with last-day labels."""
    return D.trend_series(summarize_draws(spark, base), day)


def outlook_series(spark: SparkSession, base: str, day: int = DEFAULT_DAY,
                   names: dict | None = None) -> DataFrame:
    """Chart rows from ``day`` on with short names and a label on that day."""
    return D.outlook_series(summarize_draws(spark, base), day, names)
