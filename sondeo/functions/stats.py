"""Aggregates that round exactly, whatever order Spark adds the values in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values are compared in millionths, far below the data's one-decimal precision.
_SCALE_DIGITS = 6


def mean_half_even(c, digits: int) -> Column:
    """Mean of the non-null values, rounded half to even to ``digits`` decimals.

    A floating-point average can land on either side of a tie such as 12.25
    depending on the order of addition across partitions. Here the values
    are summed as integers in millionths and the rational mean is rounded
    with integer division, so the result is exact and reproducible.
    """
    col = F.col(c) if isinstance(c, str) else c
    units = F.sum(F.round(col * (10 ** _SCALE_DIGITS)).cast("long"))
    denom = F.count(col) * F.lit(10 ** (_SCALE_DIGITS - digits))
    q = F.floor(units / denom).cast("long")
    r = units - q * denom
    bump = (F.when(2 * r > denom, 1).when((2 * r == denom) & (q % 2 == 1), 1).otherwise(0))
    return F.when(F.count(col) > 0, ((q + bump) / F.lit(10 ** digits)).cast("double"))


def mean_half_even_sql(expr: str, digits: int) -> str:
    """The same aggregate in SQL (DuckDB dialect), for reference queries."""
    units = f"sum(CAST(round({expr} * {10 ** _SCALE_DIGITS}) AS BIGINT))"
    denom = f"(count({expr}) * {10 ** (_SCALE_DIGITS - digits)})"
    q = f"CAST(floor({units} / {denom}) AS BIGINT)"
    r = f"({units} - {q} * {denom})"
    return (f"CASE WHEN count({expr}) > 0 THEN CAST(({q} + CASE WHEN 2 * {r} > {denom} THEN 1 "
            f"WHEN 2 * {r} = {denom} AND {q} % 2 = 1 THEN 1 ELSE 0 END) AS DOUBLE) "
            f"/ {10 ** digits} END")
