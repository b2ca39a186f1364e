"""Jobs for per-poll views and data-quality checks of the prepared polls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sondeo.operators import audit as A
from sondeo.operators import grid as G
from sondeo.operators import impute as IM
from sondeo.operators import prepare as P
from sondeo.operators import quality as Q
from sondeo.plans.modelling import DEFAULT_AS_OF
from sondeo.plans.preparation import prepared_polls, settings, typed_polls


def poll_audit(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The step at which each sheet row is lost on its way to the share model, or that it is used."""
    return A.poll_audit(typed_polls(spark, base), settings(spark, base), as_of)


def poll_points(spark: SparkSession, base: str) -> DataFrame:
    """Dense poll x choice grid dated at fieldwork end."""
    return G.poll_points(prepared_polls(spark, base), settings(spark, base))


def distinct_polls(spark: SparkSession, base: str) -> DataFrame:
    """One row per prepared poll with its attributes."""
    return G.distinct_polls(prepared_polls(spark, base))


def race_summary(spark: SparkSession, base: str) -> DataFrame:
    """Polls, first start and last end per race."""
    return G.race_summary(prepared_polls(spark, base))


def poll_margins(spark: SparkSession, base: str) -> DataFrame:
    """Configured lead and rival results and margin per poll."""
    return G.poll_margins(prepared_polls(spark, base), settings(spark, base))


def impute_sample_size(spark: SparkSession, base: str) -> DataFrame:
    """Sample sizes with gaps filled by the race's rounded row-weighted mean."""
    return IM.impute_sample_size(prepared_polls(spark, base))


def impute_shares(spark: SparkSession, base: str) -> DataFrame:
    """Grid shares with gaps filled by the choice's rounded mean, zeros lifted to 0.1."""
    prepared = prepared_polls(spark, base)
    return IM.impute_shares(G.poll_points(prepared, settings(spark, base), fill=False))


def poll_count(spark: SparkSession, base: str) -> DataFrame:
    """Distinct prepared polls per race."""
    return Q.poll_count(prepared_polls(spark, base))


def choice_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per race and choice, ranked."""
    return Q.choice_counts(prepared_polls(spark, base))


def poll_totals(spark: SparkSession, base: str, only_bad: bool = False) -> DataFrame:
    """Each poll's total and whether it is missing or not 100."""
    return Q.poll_totals(prepared_polls(spark, base), only_bad)


def missingness(spark: SparkSession, base: str) -> DataFrame:
    """Null count and rate per column of the typed poll table."""
    return Q.missingness(typed_polls(spark, base))


def future_dates(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Date triples with a date after ``as_of``."""
    return Q.future_dates(prepared_polls(spark, base), as_of)


def longest_fieldwork(spark: SparkSession, base: str) -> DataFrame:
    """Polls ranked by falling fieldwork length."""
    return Q.longest_fieldwork(prepared_polls(spark, base))


def fieldwork_histogram(spark: SparkSession, base: str, bin_days: int = 1) -> DataFrame:
    """Fieldwork lengths of distinct date windows in day bins."""
    return Q.fieldwork_histogram(prepared_polls(spark, base), bin_days)


def polls_by_start(spark: SparkSession, base: str) -> DataFrame:
    """Polls per start date, ranked."""
    return Q.polls_by_start(prepared_polls(spark, base))


def method_mix(spark: SparkSession, base: str) -> DataFrame:
    """Polls per method and quality with the quality's totals."""
    return Q.method_mix(prepared_polls(spark, base))


def duplicate_publications(spark: SparkSession, base: str) -> DataFrame:
    """Polls entered under more than one publication date."""
    return Q.duplicate_publications(P.numbered_polls(typed_polls(spark, base),
                                                     settings(spark, base)))


def unmapped_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labels that escaped the contender, Other and Undecided rules."""
    return Q.unmapped_labels(prepared_polls(spark, base), settings(spark, base))


def config_check(spark: SparkSession, base: str) -> DataFrame:
    """Races without polls and configured labels that never appear."""
    s = settings(spark, base)
    typed = typed_polls(spark, base)
    selected = P.select_question(P.drop_blank_rows(typed), s)
    merged = P.labelled_polls(typed, s)
    return Q.config_check(selected, merged, prepared_polls(spark, base), s)


def pollster_activity(spark: SparkSession, base: str) -> DataFrame:
    """Studies, rows and races per pollster and month."""
    return Q.pollster_activity(typed_polls(spark, base))
