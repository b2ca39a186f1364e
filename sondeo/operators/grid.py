"""Per-poll views of prepared polls: the dense poll x choice grid and poll attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeo.operators.config import RaceSettings, broadcast_checked
from sondeo.session import materialize
from sondeo.sources.sheet import QUALITY


def race_choices(prepared: DataFrame) -> DataFrame:
    """Each race's distinct non-null choice labels."""
    return prepared.filter(F.col("choice").isNotNull()).select("race", "choice").distinct()


def by_poll(df: DataFrame) -> DataFrame:
    """Deal rows out by poll to at least as many tasks as run at once.

    Polls are small where they are stored, but their grids are not: left to itself, adaptive
    execution would build those of many polls in one task.
    """
    spark = df.sparkSession
    tasks = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, "race", "poll_id")


def poll_points(prepared: DataFrame, settings: RaceSettings, fill: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every poll against every choice of its race, dated at fieldwork end.

    A poll lacking a choice (or with a null result) gets 0.0 where the race
    zero-fills and null otherwise; ``fill=False`` always leaves the gap null.
    Colour comes from the palette by choice name, never from the poll row.
    Results are gathered by poll and completed from the race's choice list, a small table, so the
    grid itself is never shuffled. ``keep`` names columns of polls to return as well.
    """
    choices = race_choices(prepared).groupBy("race").agg(F.collect_list("choice").alias("_choices"))
    polls = by_poll(prepared.select("race", "poll_id", "end_date", "choice", "pct", *keep)).groupBy(
        "race", "poll_id", F.col("end_date").alias("date")).agg(
        F.collect_list(F.when(F.col("choice").isNotNull(), F.struct("choice", "pct"))).alias("_results"),
        *(F.max(name).alias(name) for name in keep))
    missing = F.transform(F.array_except("_choices", F.col("_results.choice")),
                          lambda choice: F.struct(choice.alias("choice"), F.lit(None).cast("double").alias("pct")))
    out = polls.join(broadcast_checked(materialize(choices, "race-choices")), "race").select(
        "race", "poll_id", "date", *keep, F.inline(F.concat("_results", missing)))
    if fill:
        cfg = settings.bc(settings.race_config.select("race", "zero_fill"))
        out = (out.join(cfg, "race", "left")
               .withColumn("pct", F.when(F.col("zero_fill"), F.coalesce("pct", F.lit(0.0)))
                           .otherwise(F.col("pct"))))
    colors = settings.colors()
    out = out.join(colors, "choice", "left")
    return out.select("race", "poll_id", "date", "choice", "pct", "color",
                      F.lit(QUALITY).alias("quality"), *keep)


def distinct_polls(prepared: DataFrame) -> DataFrame:
    """One row per prepared poll with its attributes and its number of choice rows."""
    return (prepared.groupBy("race", "poll_id")
            .agg(F.min("source_id").alias("source_id"),
                 F.max("pollster").alias("pollster"),
                 F.max("start_date").alias("start_date"),
                 F.max("end_date").alias("end_date"),
                 F.max("published_date").alias("published_date"),
                 F.max("method").alias("method"),
                 F.max("quality").alias("quality"),
                 F.max("sample_size").alias("sample_size"),
                 F.max("margin_of_error").alias("margin_of_error"),
                 F.max("duration").alias("duration"),
                 F.count(F.lit(1)).alias("choices")))


def race_summary(prepared: DataFrame) -> DataFrame:
    """Per race: distinct polls, first fieldwork start and last fieldwork end."""
    return (prepared.groupBy("race")
            .agg(F.count_distinct("poll_id").alias("polls"),
                 F.min("start_date").alias("first_start"),
                 F.max("end_date").alias("last_end")))


def poll_margins(prepared: DataFrame, settings: RaceSettings) -> DataFrame:
    """Per poll: the configured lead's and rival's results and their unrounded margin.

    A missing contender counts 0 where the race zero-fills, else null. One
    aggregation per poll; no grid is built.
    """
    cfg = settings.bc(settings.race_config.select("race", "lead", "rival", "zero_fill"))
    j = prepared.join(cfg, "race")
    agg = (j.groupBy("race", "poll_id")
           .agg(F.max("end_date").alias("end_date"),
                F.max(F.when(F.col("choice") == F.col("lead"), F.col("pct"))).alias("lead_pct"),
                F.max(F.when(F.col("choice") == F.col("rival"), F.col("pct"))).alias("rival_pct"),
                F.max("zero_fill").alias("zero_fill")))
    fill = lambda c: F.when(F.col("zero_fill"), F.coalesce(c, F.lit(0.0))).otherwise(c)
    return (agg.select("race", "poll_id", "end_date",
                       fill(F.col("lead_pct")).alias("lead_pct"),
                       fill(F.col("rival_pct")).alias("rival_pct"))
            .withColumn("margin", F.col("lead_pct") - F.col("rival_pct")))
