"""Numbering rows 1, 2, ... in sorted order within a group, without one task per group.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts a whole
group in one task, so one large group (a hot race) becomes a straggler.
Here rows are range-partitioned on (g, k) across many tasks, numbered
locally, and each local number is shifted by the counts of the same group
in earlier range partitions, the distributed form of zipWithIndex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondeo.session import materialize


def _order_exprs(order: list) -> list[Column]:
    out = []
    for c in order:
        out.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return out


def number_in_order(df: DataFrame, group: str, order: list, out: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... per ``group`` in ``order`` (ascending, nulls last).

    Rows must be distinct on (group, order) for the numbers to be a dense
    rank; ties otherwise get consecutive numbers in arbitrary order.
    """
    sort_exprs = [F.col(group).asc_nulls_last()] + _order_exprs(order)
    ranged = (df.repartitionByRange(partitions, *sort_exprs) if partitions
              else df.repartitionByRange(*sort_exprs))
    part, at = "__range_part", "__at"
    # places in the sorted partitions: consecutive within each, so no window is needed
    local = ranged.sortWithinPartitions(*sort_exprs).withColumns(
        {part: F.spark_partition_id(), at: F.monotonically_increasing_id()})
    # both are only meaningful for this one computation: write it so that the
    # counts and the numbers below read the same rows
    local = materialize(local)
    counts = local.groupBy(part, group).agg(F.count(F.lit(1)).alias("__n"), F.min(at).alias("__first"))
    before = F.coalesce(F.sum("__n").over(
        Window.partitionBy(group).orderBy(part)
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # one row per range partition and group: bounded by partitions x groups
    offsets = F.broadcast(counts.select(part, group, (before - F.col("__first") + 1).alias("__offset")))
    return (local.join(offsets, [part, group])
            .withColumn(out, (F.col(at) + F.col("__offset")).cast("int"))
            .drop(part, at, "__offset"))
