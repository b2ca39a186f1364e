"""Tables that several jobs need, written once and read by all of them.

Typing the sheet, preparing the polls and fitting the model are the costly steps, and
most jobs start from their results. ``derived_table`` writes such a result the first
time that it is asked for. Its key holds the input files with their sizes and times of change and
the parameters, so changed input or another report date never meets an old table.
The tables lie in the shared checkpoint folder and last as long as the application.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.session import checkpoint_dir, remove_at_exit, scratch_path
from sondeo.sources.tables import table_path

_WRITTEN: dict[tuple, tuple[str, object]] = {}


def input_state(spark: SparkSession, base: str, tables: tuple[str, ...]) -> tuple:
    """Number and checksum of the files of some tables, from their names, sizes and times of change."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [table_path(base, name) for name in tables])
    state = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count("*"), F.bit_xor(state), F.sum(F.shiftright(state, 20))).first())


def derived_table(spark: SparkSession, base: str, tables: tuple[str, ...], name: str,
                  make: Callable[[], DataFrame], **parameters) -> DataFrame:
    """The table that ``make`` gives for the store's ``tables`` and the parameters, written on first use."""
    key = (spark.sparkContext.applicationId, checkpoint_dir(spark), base, name,
           tuple(sorted(parameters.items())), input_state(spark, base, tables))
    if key not in _WRITTEN:
        path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
        table = make()
        table.write.mode("errorifexists").parquet(path)
        remove_at_exit(spark, path)
        _WRITTEN[key] = path, table.schema
    path, schema = _WRITTEN[key]
    return spark.read.schema(schema).parquet(path)


def forget_tables() -> None:
    """Have every derived table computed anew when it is next asked for."""
    _WRITTEN.clear()
