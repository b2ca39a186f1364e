"""Per-race configuration held as small tables and joined on ``race``.

Races differ in which question they report, cut-off dates, poll keys,
label rules, blocklists and margins. Instead of one script per race, these
settings are rows of ``race_config``, ``race_rules`` and ``race_exclusions``,
joined to the polls so that every race is processed in the same job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.sources.tables import read_table

# Labels of the two buckets every race reports besides its contenders.
OTHER = "Otro"
UNDECIDED = "Ns/Nc"
# Question type whose result sits in the party column; other types use the candidate column.
PARTY_QUESTION = "Intención de voto por partido"

# Largest configuration table that is shipped to every task as a broadcast.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether a table is proven small enough to ship to every task."""
    return df.count() <= max_rows


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a small table only after checking its row count.

    Above the bound the table is returned as is and Spark plans a shuffle
    join (adaptive execution may still broadcast it from runtime sizes).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


@dataclass
class RaceSettings:
    """The configuration tables of a set of races."""

    race_config: DataFrame
    race_rules: DataFrame
    race_exclusions: DataFrame
    party_colors: DataFrame
    small: bool = True

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "RaceSettings":
        """Read the four settings tables and check once that they are small."""
        return cls.of(
            read_table(spark, base, "race_config"),
            read_table(spark, base, "race_rules"),
            read_table(spark, base, "race_exclusions"),
            read_table(spark, base, "party_colors"),
        )

    @classmethod
    def of(cls, race_config: DataFrame, race_rules: DataFrame, race_exclusions: DataFrame,
           party_colors: DataFrame) -> "RaceSettings":
        tables = [race_config, race_rules.dropDuplicates(), race_exclusions.dropDuplicates(),
                  party_colors]
        small = all(fits_broadcast(t) for t in tables)
        return cls(*tables, small=small)

    def bc(self, df: DataFrame) -> DataFrame:
        """Mark a table derived from the settings for broadcast when the settings are small."""
        return F.broadcast(df) if self.small else df

    def rules(self, kind: str) -> DataFrame:
        return self.race_rules.filter(F.col("kind") == kind)

    def exclusions(self, field: str) -> DataFrame:
        return (self.race_exclusions.filter(F.col("field") == field)
                .select("race", "value").distinct())

    def colors(self) -> DataFrame:
        """Palette as (choice, color); names are unique in the palette."""
        return self.bc(self.party_colors.select(F.col("party_name").alias("choice"),
                                                F.col("color_hex").alias("color")))
