"""The normalised poll store: forms, sample designs, record versions and votes.

A form (one poll) may have several versions of its vote-intention record;
the newest wins and tied newest versions all stay. Every join is on a key
of the store and is planned by Spark (sort-merge or, for the small palette,
broadcast), so no table passes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ASSEMBLED_COLUMNS = ["form_id", "record_id", "created_at", "party", "result", "vote_created_at",
                     "sample_size", "color_hex", "start_date", "end_date", "race", "pollster"]


def latest_records(records: DataFrame) -> DataFrame:
    """Each form's newest record version or versions (null timestamps ignored)."""
    dated = records.filter(F.col("created_at").isNotNull())
    newest = F.max("created_at").over(Window.partitionBy("form_id"))
    return (dated.withColumn("_newest", newest)
            .filter(F.col("created_at") == F.col("_newest")).drop("_newest"))


def assemble_store_polls(records: DataFrame, votes: DataFrame, designs: DataFrame,
                         forms: DataFrame, colors: DataFrame) -> DataFrame:
    """Vote rows of each form's newest record, with design, colour and fieldwork."""
    recs = latest_records(records.join(votes.select("record_id").distinct(), "record_id",
                                       "left_semi"))
    v = votes.select("record_id", "party", "result",
                     F.col("created_at").alias("vote_created_at"))
    pal = F.broadcast(colors.select(F.col("party_name").alias("party"), "color_hex"))
    return (recs.join(v, "record_id")
            .join(designs.select("form_id", "sample_size"), "form_id", "left")
            .join(pal, "party", "left")
            .join(forms.select("form_id", "start_date", "end_date", "race", "pollster"),
                  "form_id")
            .select(*ASSEMBLED_COLUMNS))


def store_integrity(records: DataFrame, votes: DataFrame, designs: DataFrame,
                    forms: DataFrame, colors: DataFrame) -> DataFrame:
    """Counts of broken links in the store, one row per kind (zeros included)."""
    vote_orphans = votes.join(records.select("record_id").distinct(), "record_id", "left_anti")
    record_orphans = records.join(forms.select("form_id").distinct(), "form_id", "left_anti")
    no_design = forms.join(designs.select("form_id").distinct(), "form_id", "left_anti")
    no_color = (votes.select("party").distinct()
                .join(F.broadcast(colors.select(F.col("party_name").alias("party"))), "party",
                      "left_anti"))
    tied = (latest_records(records).groupBy("form_id").count().filter(F.col("count") >= 2))

    def count_of(df: DataFrame, kind: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(kind).alias("kind"),
                                                               "count")

    parts = [count_of(vote_orphans, "vote_without_record"),
             count_of(record_orphans, "record_without_form"),
             count_of(no_design, "form_without_design"),
             count_of(no_color, "party_without_color"),
             count_of(tied, "tied_latest_record")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_polls_as_sheet(assembled: DataFrame, race_config: DataFrame) -> DataFrame:
    """Store polls as typed sheet rows, so the race preparation can run on them.

    Each form becomes a study (source id 'form_<id>') answering its race's
    configured question; the party is the choice label and the result goes
    to the column that question reads. Record versions were resolved already.
    """
    from sondeo.operators.config import PARTY_QUESTION
    cfg = F.broadcast(race_config.select("race", "question"))
    j = assembled.join(cfg, "race")
    party_q = F.col("question") == F.lit(PARTY_QUESTION)
    return j.select(
        "race",
        F.concat(F.lit("form_"), F.col("form_id").cast("string")).alias("source_id"),
        "pollster",
        F.col("sample_size").cast("int").alias("sample_size"),
        F.lit(None).cast("double").alias("margin_of_error"),
        F.lit(None).cast("string").alias("method"),
        F.lit(None).cast("date").alias("published_date"),
        "start_date", "end_date", "question",
        F.lit(None).cast("string").alias("matchup"),
        F.col("party").alias("published_label"),
        "party",
        F.when(party_q, F.col("result")).alias("party_pct"),
        F.when(~party_q, F.col("result")).alias("candidate_pct"),
        F.when(~party_q, F.col("party")).alias("candidate"),
        F.lit("general").alias("quality"),
        F.col("created_at").alias("captured_at"),
    )
