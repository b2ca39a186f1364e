"""Rows with a key of their own, for documents whose ids may be null or repeated.

The document's columns are held together in one, so any column names will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeo.session import materialize

ROW_KEY = "row_key"


def keyed(documents: DataFrame) -> DataFrame:
    """``row`` with all columns and ``row_key``, written down so that a row keeps its key however often it is read."""
    return materialize(documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias(ROW_KEY)), "keyed-rows")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``row_key`` isn't among those dropped, as they were."""
    return rows.join(dropped.select(ROW_KEY), ROW_KEY, "left_anti").select("row.*")
