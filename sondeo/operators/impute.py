"""Filling gaps before the model: sample sizes per race, shares per race and choice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeo.functions.stats import mean_half_even
from sondeo.operators.config import broadcast_checked
from sondeo.session import materialize

# Exact zero shares are lifted to this value: the model takes logarithms.
ZERO_FLOOR = 0.1


def impute_sample_size(prepared: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Null sample sizes become the race's mean over poll x choice rows, rounded half to even.

    Polls with more choice rows weigh more in the mean. The mean is one
    partial aggregation per race, joined back as a small table. ``keep`` names
    columns to return as well.
    """
    means = (prepared.groupBy("race")
             .agg(F.bround(F.avg("sample_size"), 0).cast("int").alias("_mean_n")))
    j = prepared.join(F.broadcast(means), "race", "left")
    imputed = F.col("sample_size").isNull() & F.col("_mean_n").isNotNull()
    return j.select("race", "poll_id", "choice",
                    F.coalesce("sample_size", "_mean_n").alias("sample_size"),
                    imputed.alias("imputed"), *keep)


def impute_shares(grid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """On the poll x choice grid with gaps left null, fill each gap with the choice's mean.

    The mean is unweighted over the race's polls, real zeros included,
    rounded half to even to one decimal. Afterwards every exact zero becomes
    0.1. A choice with no value anywhere in its race stays null. The means are a small
    table, so the grid stays where it is. ``keep`` names columns of it to return as well.
    """
    means = (grid.filter(F.col("pct").isNotNull()).groupBy("race", "choice")
             .agg(mean_half_even("pct", 1).alias("_mean_pct")))
    j = grid.join(broadcast_checked(materialize(means, "mean-shares")), ["race", "choice"], "left")
    filled = F.coalesce("pct", "_mean_pct")
    return j.select("race", "poll_id", "choice",
                    F.when(filled == 0, F.lit(ZERO_FLOOR)).otherwise(filled).alias("pct"),
                    (F.col("pct").isNull() & F.col("_mean_pct").isNotNull()).alias("imputed"), *keep)
