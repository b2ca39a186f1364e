"""Typing poll sheet rows continuously as sheet files arrive.

Rows are typed exactly as in batch ingestion (``type_poll_rows``) and
appended to the typed poll table by Spark's file sink. The sink's commit
log and the checkpoint's offsets make the stream exactly-once: a restart
from the same checkpoint neither loses nor repeats rows. Rows captured long
after their fieldwork are just rows; no watermark drops them, because later
reports refit from the whole table anyway.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sondeo.sources.sheet import RAW_SHEET_SCHEMA, TYPED_COLUMNS, type_poll_rows


def read_sheet_stream(spark: SparkSession, source: str, schema=None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw sheet rows from Parquet files landing under ``source``."""
    reader = spark.readStream.schema(schema or RAW_SHEET_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(source):
        # a single file: a glob matching exactly that name, as streams watch folders
        source = os.path.join(os.path.dirname(source), "{" + os.path.basename(source) + "}")
    return reader.parquet(source)


def typed_stream(raw: DataFrame) -> DataFrame:
    """Typed rows of a raw sheet stream, in the typed poll table's column order."""
    return type_poll_rows(raw.select(*[F.col(f.name).cast(f.dataType)
                                       for f in RAW_SHEET_SCHEMA.fields]))


def start_sheet_ingestion(spark: SparkSession, source: str, table_path: str,
                          checkpoint: str, available_now: bool = True,
                          schema=None) -> StreamingQuery:
    """Append typed rows from ``source`` to the Parquet table at ``table_path``.

    With ``available_now`` the query processes everything that has arrived
    and stops; otherwise it keeps running every 30 seconds.
    """
    stream = typed_stream(read_sheet_stream(spark, source, schema)).select(*TYPED_COLUMNS)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def ingest_available(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Ingest every sheet row that has arrived, then return the typed table so far."""
    table = os.path.join(out_dir, "typed_polls")
    q = start_sheet_ingestion(spark, source, table, os.path.join(out_dir, "_checkpoint"),
                              schema=spark.read.parquet(source).schema)
    q.awaitTermination()
    return spark.read.schema(_typed_schema(spark)).parquet(table)


def _typed_schema(spark: SparkSession):
    raw = spark.createDataFrame([], RAW_SHEET_SCHEMA)
    return type_poll_rows(raw).schema


def stream_poll_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stream the store's poll sheet into a fresh typed table and return it.

    The table and its checkpoint live in a new folder under the shared
    checkpoint folder; rerunning against that folder would add only rows
    that arrived since.
    """
    import uuid

    from sondeo.session import scratch_path
    from sondeo.sources.tables import table_path

    out = scratch_path(spark, f"sheet_stream-{uuid.uuid4().hex}")
    return ingest_available(spark, table_path(base, "poll_sheet"), out)
