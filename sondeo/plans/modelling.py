"""Jobs that fit the share model and derive estimates, forecasts and win probabilities.

All races are fitted in one job. The report date ``as_of`` replaces the
clock: only polls ending on or before it are used. Estimates run up to
``as_of``; forecasts run to each race's election day from the same polls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sondeo.model import posterior as M
from sondeo.operators import inputs as I
from sondeo.operators.config import OTHER, UNDECIDED, RaceSettings
from sondeo.plans.derived import derived_table
from sondeo.plans.preparation import POLL_INPUTS, prepared_polls
from sondeo.plans.preparation import settings as load_settings
from sondeo.session import materialize

# Report date used when a job is run without one.
DEFAULT_AS_OF = dt.date(2024, 5, 15)
# Draws of election day itself: win probabilities come within 0.02 of the posterior's.
FINAL_DRAWS = 10_000
ESTIMATE_COLUMNS = ["race", "day", "date", "choice", "mean", "lo", "hi", "color"]


def fit_from_prepared(prepared: DataFrame, settings: RaceSettings, as_of: dt.date,
                      horizon: dt.date | None = None, per_race_horizon=None,
                      alpha: float = M.DEFAULT_ALPHA, final_only: bool = False) -> DataFrame:
    """Fit every race's posterior from prepared polls (see ``model_inputs``)."""
    inputs = materialize(I.model_inputs(prepared, settings, as_of, horizon, per_race_horizon), "model-inputs")
    return M.fit_shares(I.poll_evidence(inputs), I.calendar(inputs), alpha, final_only)


def with_colors(df: DataFrame, settings: RaceSettings) -> DataFrame:
    return df.join(settings.colors(), "choice", "left")


def model_inputs_job(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                     horizon: dt.date | None = None) -> DataFrame:
    """Model inputs per race, poll and choice for a fit up to ``horizon`` (default ``as_of``)."""
    s = load_settings(spark, base)
    return I.model_inputs(prepared_polls(spark, base), s, as_of, horizon)


def fieldwork_weights_job(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                          horizon: dt.date | None = None) -> DataFrame:
    """Each usable poll spread evenly over its fieldwork days."""
    return I.fieldwork_weights(model_inputs_job(spark, base, as_of, horizon))


def poll_evidence_job(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                      horizon: dt.date | None = None) -> DataFrame:
    """Sufficient statistics of each race's usable polls."""
    return I.poll_evidence(model_inputs_job(spark, base, as_of, horizon))


def share_fit(spark: SparkSession, base: str, as_of: dt.date) -> DataFrame:
    """Each race's fit from all polls known at ``as_of``, written once for estimates, forecasts and reports.

    It runs to election day or the report date, whichever is later: days without polls
    don't inform earlier ones, so estimates and forecasts are different days of one fit.
    """
    s = load_settings(spark, base)
    horizon = F.greatest(F.col("election_date"), F.lit(as_of).cast("date"))
    return derived_table(spark, base, POLL_INPUTS, "share-fit",
                         lambda: fit_from_prepared(prepared_polls(spark, base), s, as_of, per_race_horizon=horizon), as_of=as_of)


def share_summary(spark: SparkSession, base: str, as_of: dt.date) -> DataFrame:
    """Means, intervals and win probabilities of every day of ``share_fit``."""
    return derived_table(spark, base, POLL_INPUTS, "share-summary",
                         lambda: M.posterior_summary(share_fit(spark, base, as_of)), as_of=as_of)


def up_to(days: DataFrame, date) -> DataFrame:
    """The days of fits or summaries up to a date, or to the day on which the last poll ends if that is later."""
    first = F.date_sub("date", F.col("day"))
    return days.filter(F.col("day") <= F.greatest(F.datediff(date, first), F.col("last_day")))


def estimate_fit(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The days of the fit up to the report date."""
    return up_to(share_fit(spark, base, as_of), F.lit(as_of).cast("date"))


def _forecast(spark: SparkSession, base: str, as_of: dt.date, shared, own) -> DataFrame:
    """``shared`` for races that vote on or after the report date; for others ``own`` of a fit without later polls."""
    s = load_settings(spark, base)
    past = s.race_config.filter(F.col("election_date") < F.lit(as_of).cast("date")).select("race")
    if past.isEmpty():
        return shared
    fit = derived_table(
        spark, base, POLL_INPUTS, "past-election-fit",
        lambda: fit_from_prepared(prepared_polls(spark, base).join(s.bc(past), "race", "left_semi"), s, as_of,
                                  per_race_horizon="election_date"), as_of=as_of)
    return shared.join(s.bc(past), "race", "left_anti").unionByName(own(fit))


def forecast_fit(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The fit from the first poll to election day."""
    return _forecast(spark, base, as_of, share_fit(spark, base, as_of), lambda fit: fit)


def forecast_summary(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _forecast(spark, base, as_of, share_summary(spark, base, as_of), M.posterior_summary)


def estimate_daily_shares(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF
                          ) -> DataFrame:
    """Daily share estimates with 95% intervals up to the report date."""
    days = up_to(share_summary(spark, base, as_of), F.lit(as_of).cast("date"))
    return with_colors(days, load_settings(spark, base)).select(*ESTIMATE_COLUMNS)


def forecast_election_day(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF
                          ) -> DataFrame:
    """Daily share estimates from the first poll to election day, polls known at ``as_of``."""
    return with_colors(forecast_summary(spark, base, as_of), load_settings(spark, base)).select(*ESTIMATE_COLUMNS)


def daily_win_probability(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                          min_prob: float = 0.001) -> DataFrame:
    """Per race and day, each choice's probability of leading (Other and Undecided compete)."""
    summary = forecast_summary(spark, base, as_of)
    return (summary.filter(F.col("prob") > min_prob)
            .select("race", "day", "date", "choice", "prob"))


def election_day_contenders(spark: SparkSession, base: str, as_of: dt.date) -> DataFrame:
    """Election day's shares and win probabilities of contenders, for races that report the latter.

    Drawn for that day alone, so there can be many draws.
    """
    s = load_settings(spark, base)
    days = s.bc(s.race_config.filter("win_probability").select("race", "election_date"))
    fit = forecast_fit(spark, base, as_of).join(days, "race").filter("date = election_date")
    summary = M.posterior_summary(fit.drop("election_date"), n_draws=FINAL_DRAWS)
    return summary.filter(~F.col("choice").isin(OTHER, UNDECIDED))


def forecast_win_probability(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF
                             ) -> DataFrame:
    """Each contender's probability of leading on election day, not renormalised."""
    rows = election_day_contenders(spark, base, as_of)
    return with_colors(rows, load_settings(spark, base)).select("race", "date", "choice", "prob", "color")


def election_outlook(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF
                     ) -> DataFrame:
    """Election-day share, interval and win probability per contender, ranked."""
    w = Window.partitionBy("race").orderBy(F.desc("prob"), F.desc("mean"), F.asc("choice"))
    return election_day_contenders(spark, base, as_of).select(
        "race", "date", "choice", "mean", "lo", "hi", "prob", F.row_number().over(w).alias("rank"))


def posterior_draws_job(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                        horizon: dt.date | None = None, seed: int = 0) -> DataFrame:
    """1,000 draws of each race's daily shares from the fit up to ``horizon`` (default ``as_of``)."""
    if horizon is None or horizon == as_of:
        return M.posterior_draws(estimate_fit(spark, base, as_of), seed=seed)
    fit = fit_from_prepared(prepared_polls(spark, base), load_settings(spark, base), as_of, horizon)
    return M.posterior_draws(fit, seed=seed)


def fit_status(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per race: whether the election-day fit converged, Newton iterations and days."""
    return M.fit_status(forecast_fit(spark, base, as_of))
