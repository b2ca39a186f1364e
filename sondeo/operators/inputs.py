"""Model inputs: day index, fieldwork windows, imputed sizes and shares, evidence.

The model works on a per-race day index. Day 1 is the day after the race's
first fieldwork start ``t0``; a poll ending on date E sits on day E - t0 + 1,
raised to the race's longest fieldwork when smaller so that every window
starts on day 1 or later. Polls are reduced to sufficient statistics
(``poll_evidence``) before anything is grouped by race, so the per-race fit
sees a small table however many polls a race has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondeo.operators.config import RaceSettings
from sondeo.operators.grid import poll_points
from sondeo.operators.impute import ZERO_FLOOR, impute_sample_size, impute_shares
from sondeo.session import materialize

INPUT_COLUMNS = ["race", "poll_id", "t0", "t_days", "end_day", "duration", "sample_size",
                 "choice", "pct"]


def usable_polls(prepared: DataFrame, settings: RaceSettings, as_of: dt.date,
                 horizon: dt.date | None = None, per_race_horizon=None) -> DataFrame:
    """Prepared polls ending by ``as_of`` and by the horizon, with a ``_horizon`` column.

    The horizon is one date for all races, or a race_config date column
    (a name such as ``election_date`` or a column expression) given as
    ``per_race_horizon``. It defaults to ``as_of``.
    """
    if per_race_horizon is not None:
        h = F.col(per_race_horizon) if isinstance(per_race_horizon, str) else per_race_horizon
        cfg = settings.bc(settings.race_config.select("race", h.cast("date").alias("_horizon")))
        polls = prepared.join(cfg, "race")
    else:
        polls = prepared.withColumn("_horizon", F.lit(horizon or as_of).cast("date"))
    return polls.filter((F.col("end_date") <= F.lit(as_of).cast("date"))
                        & (F.col("end_date") <= F.col("_horizon")))


def race_calendar(polls: DataFrame) -> DataFrame:
    """Per race: t0 (first start), longest duration and day count T.

    T = max(horizon - t0, last end day), so that a poll ending on the
    horizon still has its day.
    """
    cal = (polls.groupBy("race")
           .agg(F.min("start_date").alias("t0"),
                F.max("duration").alias("longest"),
                F.max("end_date").alias("_last_end"),
                F.max("_horizon").alias("horizon")))
    last_day = F.greatest(F.datediff("_last_end", "t0") + 1, F.col("longest"))
    return (cal.withColumn("t_days", F.greatest(F.datediff("horizon", "t0"), last_day)
                           .cast("int"))
            .drop("_last_end"))


def model_inputs(prepared: DataFrame, settings: RaceSettings, as_of: dt.date,
                 horizon: dt.date | None = None, per_race_horizon=None) -> DataFrame:
    """Day index, fieldwork length, imputed sample size and shares per poll and choice.

    Imputation means are taken over the usable polls only.
    """
    polls = usable_polls(prepared, settings, as_of, horizon, per_race_horizon)
    # one row per race
    cal = F.broadcast(materialize(race_calendar(polls).select("race", "t0", "t_days", "longest"), "race-calendar"))
    sized = impute_sample_size(polls, keep=("pct", "end_date", "duration")).drop("imputed")
    # what holds for a whole poll goes along with its results, so that the grid needs no join
    per_poll = ("duration", "sample_size")
    shares = impute_shares(poll_points(sized, settings, fill=False, keep=per_poll), keep=("date", *per_poll))
    end_day = F.greatest(F.datediff("date", "t0") + 1, F.col("longest")).cast("int")
    return shares.join(cal, "race").withColumn("end_day", end_day).select(*INPUT_COLUMNS)


def calendar(inputs: DataFrame) -> DataFrame:
    """Per race: t0, the number of modelled days and the day on which its last poll ends."""
    return inputs.groupBy("race", "t0", "t_days").agg(F.max("end_day").alias("last_day"))


def fieldwork_weights(inputs: DataFrame) -> DataFrame:
    """One row per poll and covered day, weight 1 / duration (a poll's weights sum to 1)."""
    polls = inputs.select("race", "poll_id", "end_day", "duration").distinct()
    return polls.select(
        "race", "poll_id",
        F.explode(F.sequence(F.col("end_day") - F.col("duration") + 1, F.col("end_day")))
        .alias("day"),
        (F.lit(1.0) / F.col("duration")).alias("weight"))


def lifted_share() -> Column:
    """A poll's share; one below zero, as some sheets hold, counts as ``ZERO_FLOOR`` like exact zeros do."""
    return F.when(F.col("pct") < 0, F.lit(ZERO_FLOOR)).otherwise(F.col("pct"))


def known_share() -> Column:
    return F.col("pct").isNotNull() & F.col("sample_size").isNotNull()


def complete_polls(inputs: DataFrame) -> DataFrame:
    """``race, poll_id, total`` of the polls that the model uses: all shares and the sample size are known."""
    return (inputs.groupBy("race", "poll_id").agg(F.bool_and(known_share()).alias("_known"), F.sum(lifted_share()).alias("total"))
            .filter("_known").drop("_known"))


def poll_evidence(inputs: DataFrame) -> DataFrame:
    """Sufficient statistics of the polls for the model.

    Polls with any null share, or no size, drop out. Shares are lifted above
    zero, because a log share must exist, and scaled to sum 1
    per poll; polls with equal (end_day, duration, sample_size) are reduced to
    a count and the sum of log shares per choice, which is all the Dirichlet
    likelihood needs. Grouping is by poll, then by window, never by race.
    """
    poll = Window.partitionBy("race", "poll_id")
    shares = (inputs.withColumn("_known", F.bool_and(known_share()).over(poll)).filter("_known")
              .withColumn("total", F.sum(lifted_share()).over(poll)))
    return (shares.groupBy("race", "end_day", "duration", "sample_size", "choice")
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.sum(F.log(lifted_share() / F.col("total"))).alias("sum_log_share")))
