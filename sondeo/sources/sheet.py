"""The poll sheet: raw published polls typed into one fixed schema.

Published polls are typed by hand into a shared sheet, one row per study,
question, match-up and choice. Headers drift between sheets, numbers arrive
as text ('1,200', 'NE', '1200.0') and labels carry stray white space. This
module maps every header variant to one English column name, types each
column and writes the typed poll table that every later job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeo.functions.text import sentence_case, strip_accents, to_decimal, to_int, trim_ws

# Sheet headers (after header cleaning) and the column each one feeds.
# The fieldwork-method header appears under two names.
HEADER_ALIASES = {
    "id": "source_id",
    "casa_encuestadora": "pollster",
    "numero_de_entrevistas": "sample_size",
    "error_muestral": "margin_of_error",
    "levantamiento": "method",
    "tipo_de_levantamiento": "method",
    "fecha_de_publicacion": "published_date",
    "inicio": "start_date",
    "final": "end_date",
    "tipo_de_pregunta": "question",
    "careo": "matchup",
    "candidato_publicado": "published_label",
    "partido_o_alianza": "party",
    "intencion_de_voto_por_partido_bruta": "party_pct",
    "intencion_de_voto_por_candidato_bruta": "candidate_pct",
    "candidato_modelo": "candidate",
}

# The raw sheet as read: numbers typed as text stay text until typed here.
RAW_SHEET_SCHEMA = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("pollster", T.StringType()),
    T.StructField("sample_size", T.StringType()),
    T.StructField("margin_of_error", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("published_date", T.DateType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("question", T.StringType()),
    T.StructField("matchup", T.StringType()),
    T.StructField("published_label", T.StringType()),
    T.StructField("party", T.StringType()),
    T.StructField("party_pct", T.DoubleType()),
    T.StructField("candidate_pct", T.DoubleType()),
    T.StructField("candidate", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
])

# Columns of the typed poll table, in order.
TYPED_COLUMNS = [
    "race", "source_id", "pollster", "sample_size", "margin_of_error", "method",
    "published_date", "start_date", "end_date", "question", "matchup", "published_label",
    "party", "party_pct", "candidate_pct", "candidate", "quality", "captured_at",
]

# Every poll of the sheet has the same quality grade.
QUALITY = "general"


def align_headers(df: DataFrame) -> DataFrame:
    """Rename drifting sheet headers to the fixed names and add missing columns as null."""
    renamed = df
    for col in df.columns:
        target = HEADER_ALIASES.get(col)
        if target and target not in df.columns:
            renamed = renamed.withColumnRenamed(col, target)
    cols = []
    for field in RAW_SHEET_SCHEMA.fields:
        if field.name in renamed.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return renamed.select(*cols)


def type_poll_rows(raw: DataFrame) -> DataFrame:
    """Type and clean every column of raw sheet rows; one output row per input row.

    pollster and candidate lose outer white space; sample_size is the text's
    number truncated toward zero; margin_of_error is rounded half to even to
    one decimal; method is sentence-cased without accents.
    """
    return raw.select(
        "race",
        "source_id",
        trim_ws("pollster").alias("pollster"),
        to_int("sample_size").alias("sample_size"),
        F.bround(to_decimal("margin_of_error"), 1).cast("double").alias("margin_of_error"),
        strip_accents(sentence_case(trim_ws("method"))).alias("method"),
        "published_date", "start_date", "end_date", "question", "matchup", "published_label",
        "party", "party_pct", "candidate_pct",
        trim_ws("candidate").alias("candidate"),
        F.lit(QUALITY).alias("quality"),
        "captured_at",
    )


def read_poll_sheet(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw sheet files (Parquet or CSV with a header row) under one fixed schema."""
    if fmt == "csv":
        df = spark.read.option("header", True).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    return align_headers(df)


def ingest_poll_sheet(raw: DataFrame) -> DataFrame:
    """The typed poll table from raw sheet rows (already under the fixed schema)."""
    return type_poll_rows(align_headers(raw))


def write_typed_polls(typed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the typed poll table as it comes: every later job reads all races, so nothing is moved for them."""
    typed.write.mode(mode).parquet(path)
