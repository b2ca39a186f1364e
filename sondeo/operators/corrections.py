"""Repairs that the sheet's own rows and the race settings suggest.

``fill_study_gaps`` completes a study's empty cells from its other rows, since one
missing sample size or date would split a poll in two. ``suggest_label_fixes`` finds
the known choice that an unknown label probably misspells, and how many polls the
correction would bring back.
"""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.operators.config import OTHER, UNDECIDED, RaceSettings
from sondeo.session import materialize, ship_package

# Columns that all rows of a study should agree on.
STUDY_COLUMNS = ["pollster", "start_date", "end_date", "sample_size", "margin_of_error", "method"]
# A suggestion may change one character in this many.
CHARACTERS_PER_EDIT = 3


def fill_study_gaps(typed: DataFrame) -> DataFrame:
    """Fill nulls of a study (race and source id) with the one value that its other rows hold.

    Columns where a study holds several values stay as they are, since one id may cover
    several polls. Rows without a source id pass unchanged, and no row is added or lost.
    Only one row per study is joined back, however many rows a study has.
    """
    agreed = typed.filter("source_id IS NOT NULL").groupBy("race", "source_id").agg(
        *(F.when(F.min(name) == F.max(name), F.min(name)).alias(f"_{name}") for name in STUDY_COLUMNS))
    return typed.join(agreed, ["race", "source_id"], "left").select(
        *(F.coalesce(name, f"_{name}").alias(name) if name in STUDY_COLUMNS else name for name in typed.columns))


def plain_form(label: str) -> str:
    """A label in lower case without accents and with single spaces between its words."""
    letters = (char for char in unicodedata.normalize("NFD", label) if not unicodedata.category(char).startswith("M"))
    return re.sub(r"\s+", " ", "".join(letters).lower()).strip()


def _plain_forms(spark: SparkSession):
    """``plain_form`` as a column function; Spark has no Unicode decomposition of its own."""
    ship_package(spark)

    @F.arrow_udf("string")
    def forms(labels: pa.Array) -> pa.Array:
        return pa.array([None if label is None else plain_form(label) for label in labels.to_pylist()], pa.string())

    return forms


def known_labels(settings: RaceSettings) -> DataFrame:
    """``race, label`` of every choice that a race's settings name, Other and Undecided included."""
    named = settings.race_rules.filter(F.col("kind").isin("required", "other", "undecided") & F.col("pattern").isNotNull())
    buckets = settings.race_config.select("race", F.explode(F.array(F.lit(OTHER), F.lit(UNDECIDED))).alias("label"))
    return named.select("race", F.col("pattern").alias("label")).union(buckets).distinct()


def suggest_label_fixes(labelled: DataFrame, settings: RaceSettings) -> DataFrame:
    """The nearest known label of each unknown one, if at most a third of its characters differ.

    ``labelled`` are rows with aliases and coalitions applied. ``rescued`` counts the polls
    that lack one required label and would be complete with the correction. Each distinct label is
    compared once, with the array of its race's known labels; ties go to the first in binary order.
    """
    spark = labelled.sparkSession
    form = _plain_forms(spark)
    listed = materialize(labelled.select("race", "poll_id", "choice").filter("choice IS NOT NULL").distinct(), "listed-labels")
    known = known_labels(settings).withColumn("form", form(F.col("label"))).groupBy("race").agg(
        F.collect_list(F.struct("label", "form")).alias("known"))
    nearest = F.array_min(F.transform("known", lambda own: F.struct(
        F.levenshtein(F.col("form"), own["form"]).alias("distance"), own["label"].alias("label"))))
    unknown = listed.select("race", "choice").distinct().join(settings.bc(known), "race").filter(
        ~F.exists("known", lambda own: own["label"] == F.col("choice")))
    fixes = unknown.withColumn("form", form(F.col("choice"))).withColumn("nearest", nearest).filter(
        CHARACTERS_PER_EDIT * F.col("nearest.distance") <= F.length("form")).select(
        "race", "choice", F.col("nearest.label").alias("suggestion"), F.col("nearest.distance").alias("distance"))

    required = settings.rules("required").groupBy("race").agg(F.collect_set("pattern").alias("required"))
    present = F.collect_set(F.when(F.array_contains("required", F.col("choice")), F.col("choice")))
    lacking = listed.join(settings.bc(required), "race").groupBy("race", "poll_id").agg(
        F.array_except(F.any_value("required"), present).alias("lacking"))
    completes = F.coalesce(F.col("lacking") == F.array("suggestion"), F.lit(False))
    return listed.join(fixes, ["race", "choice"]).join(lacking, ["race", "poll_id"], "left").groupBy(
        "race", "choice", "suggestion", "distance").agg(
        F.count("*").alias("polls"), F.count_if(completes).alias("rescued"))
