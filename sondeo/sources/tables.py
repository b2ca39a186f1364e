"""Loading the input tables of a poll store from one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables of a poll store, each held as <folder>/<name>.parquet.
POLL_TABLES = (
    "poll_sheet", "approval_sheet", "survey_forms", "form_designs", "intent_records",
    "intent_votes", "party_colors", "race_config", "race_rules", "race_exclusions", "share_draws",
)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; Parquet keeps column pruning and filter pushdown."""
    return spark.read.parquet(table_path(base, name))
