"""Jobs over the normalised poll store and the approval sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sondeo.operators import approval as AP
from sondeo.operators import prepare as P
from sondeo.operators import store as ST
from sondeo.plans.preparation import settings
from sondeo.sources.tables import read_table


def _store(spark: SparkSession, base: str):
    return [read_table(spark, base, t) for t in
            ("intent_records", "intent_votes", "form_designs", "survey_forms", "party_colors")]


def latest_record_per_form(spark: SparkSession, base: str) -> DataFrame:
    """The newest record version(s) of each form."""
    return ST.latest_records(read_table(spark, base, "intent_records"))


def assemble_store_polls(spark: SparkSession, base: str) -> DataFrame:
    """Poll results from the store: newest record's votes with design, colour and dates."""
    return ST.assemble_store_polls(*_store(spark, base))


def store_integrity(spark: SparkSession, base: str) -> DataFrame:
    """Broken-link counts of the store."""
    return ST.store_integrity(*_store(spark, base))


def store_race_polls(spark: SparkSession, base: str) -> DataFrame:
    """Prepared polls built from the store instead of the sheet."""
    s = settings(spark, base)
    rows = ST.store_polls_as_sheet(assemble_store_polls(spark, base), s.race_config)
    return P.prepare_race_polls(rows, s)


def approval_series(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Long approval series per entity, date and series."""
    return AP.approval_series(read_table(spark, base, "approval_sheet"), start, end)
