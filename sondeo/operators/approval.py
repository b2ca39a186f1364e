"""Approval ratings: wide sheets of approval columns to long daily series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The approval columns of the sheet, each becoming one series.
APPROVAL_SERIES = ["aprobacion", "aprobacion_gobierno_federal", "aprobacion_gobierno_local"]


def approval_series(sheet: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                    series: list[str] | None = None) -> DataFrame:
    """One row per entity, date and series with share = value / 100 (nulls kept).

    Undated rows go; ``start`` and ``end`` bound the dates inclusively.
    """
    cols = [c for c in (series or APPROVAL_SERIES) if c in sheet.columns]
    rows = sheet.filter(F.col("fecha").isNotNull())
    if start is not None:
        rows = rows.filter(F.col("fecha") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.filter(F.col("fecha") <= F.lit(end).cast("date"))
    long = rows.unpivot(["entity", "fecha"], cols, "series", "value")
    return long.select("entity", F.col("fecha").alias("date"), "series",
                       (F.col("value").cast("double") / 100).alias("share"))
