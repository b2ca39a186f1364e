"""From typed sheet rows to one clean row per race, poll and choice.

Each step is its own function taking and returning a DataFrame, so a race
report can be rebuilt from any intermediate. ``prepare_race_polls`` chains
them in the order the results depend on:

drop blank rows -> select the race's question -> start cut-off -> blocklists
-> number the polls -> blocked poll numbers -> label aliases -> coalitions
-> required contenders -> Other / Undecided buckets -> colours -> sums per
poll and choice -> fieldwork repair.

Every join with configuration is a broadcast hash join on ``race`` (the
settings are checked to be small), so rows never shuffle for it. Shuffles
happen only where polls are grouped: numbering, the required-contender check
and the sums, all keyed by poll, which spreads a hot race over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondeo.operators.config import OTHER, PARTY_QUESTION, UNDECIDED, RaceSettings
from sondeo.operators.numbering import number_in_order

# Columns of sheet rows once the question is chosen.
SELECTED_COLUMNS = [
    "race", "source_id", "pollster", "sample_size", "margin_of_error", "method",
    "published_date", "start_date", "end_date", "matchup", "choice", "pct", "quality",
]
# The same with the poll number.
NUMBERED_COLUMNS = SELECTED_COLUMNS[:1] + ["poll_id"] + SELECTED_COLUMNS[1:]
# Columns of prepared polls: one row per race, poll and choice.
PREPARED_COLUMNS = [
    "race", "poll_id", "source_id", "pollster", "start_date", "end_date", "published_date",
    "choice", "pct", "method", "quality", "sample_size", "margin_of_error", "color", "duration",
]
# Poll key after the source id, in sort order; each match-up is its own poll.
POLL_KEY = ["pollster", "start_date", "end_date", "margin_of_error", "sample_size", "method",
            "matchup"]


def drop_blank_rows(typed: DataFrame) -> DataFrame:
    """Drop sheet rows without a source id (an empty string is not blank)."""
    return typed.filter(F.col("source_id").isNotNull())


def select_question(df: DataFrame, settings: RaceSettings) -> DataFrame:
    """Keep each race's configured question and take its choice label and result.

    Party questions read the party column and its result; candidate questions
    the candidate column. Races without configuration drop out.
    """
    cfg = settings.bc(settings.race_config.select("race", F.col("question").alias("_question")))
    return with_choice(df.join(cfg, "race").filter(F.col("question") == F.col("_question"))).select(*SELECTED_COLUMNS)


def with_choice(df: DataFrame) -> DataFrame:
    """Add the choice label and result that a row's question reads."""
    party = F.col("question") == F.lit(PARTY_QUESTION)
    return (df.withColumn("choice", F.when(party, F.col("party")).otherwise(F.col("candidate")))
            .withColumn("pct", F.when(party, F.col("party_pct")).otherwise(F.col("candidate_pct"))))


def since_cutoff(df: DataFrame, settings: RaceSettings) -> DataFrame:
    """Keep rows whose fieldwork starts on/after (or after) the race's cut-off date."""
    cfg = settings.bc(settings.race_config.select("race", "start_cutoff", "cutoff_inclusive"))
    return df.join(cfg, "race").filter(after_cutoff()).select(*df.columns)


def after_cutoff() -> Column:
    """Whether fieldwork starts late enough for the race's cut-off columns."""
    cut = F.col("start_cutoff")
    keep = (cut.isNull()
            | (F.col("cutoff_inclusive") & (F.col("start_date") >= cut))
            | (~F.col("cutoff_inclusive") & (F.col("start_date") > cut)))
    return F.coalesce(keep, F.lit(False))


def exclude_blocked(df: DataFrame, settings: RaceSettings) -> DataFrame:
    """Remove rows whose source id, pollster or choice is blocked for their race.

    Anti-joins keep rows whose compared value is null, as a blocklist should.
    """
    out = df
    for field in ("source_id", "pollster", "choice"):
        block = settings.bc(settings.exclusions(field).withColumnRenamed("value", "_blocked"))
        out = out.join(block, (out["race"] == block["race"]) & (out[field] == block["_blocked"]),
                       "left_anti")
    return out


def assign_poll_id(df: DataFrame, settings: RaceSettings) -> DataFrame:
    """Number each race's distinct polls from 1 in key order, nulls last.

    The key is source id (only where the race keys on it), pollster, dates,
    error, sample size, method and match-up. Rows are gathered by poll, so that each poll is
    numbered together with its few rows and the numbers need not be joined back to the sheet.
    """
    cfg = settings.bc(settings.race_config.select("race", "key_with_source"))
    key = ["_key_source"] + POLL_KEY
    rest = [c for c in SELECTED_COLUMNS if c != "race" and c not in POLL_KEY]
    polls = (df.join(cfg, "race")
             .withColumn("_key_source", F.when(F.col("key_with_source"), F.col("source_id")))
             .groupBy("race", *key).agg(F.collect_list(F.struct(*rest)).alias("_rows")))
    numbered = number_in_order(polls, "race", key, "poll_id")
    return numbered.select("race", "poll_id", *POLL_KEY, F.inline("_rows")).select(*NUMBERED_COLUMNS)


def drop_blocked_poll_ids(df: DataFrame, settings: RaceSettings) -> DataFrame:
    """Remove polls whose number is listed for their race under 'poll_id'."""
    block = settings.bc(settings.exclusions("poll_id")
                        .select("race", F.col("value").try_cast("int").alias("_blocked_id"))
                        .filter(F.col("_blocked_id").isNotNull()))
    return df.join(block, (df["race"] == block["race"]) & (df["poll_id"] == block["_blocked_id"]),
                   "left_anti")


# Slips of typing in every race's labels: doubled spaces and underscores for hyphens.
LABEL_PART_RULES = [(None, " {2,}", " "), (None, "_", "-")]


def replace_label_parts(df: DataFrame, rules: list[tuple[str | None, str, str]]) -> DataFrame:
    """Correct parts of the choice label and leave the rest of it as it is.

    A rule is ``(race, pattern, replacement)``; without a race it holds for all.
    Rules run in order, each on the previous result: every match of the regular
    expression becomes the replacement, which is plain text. Null labels stay null.
    """
    choice = F.col("choice")
    for race, pattern, replacement in rules:
        plain = replacement.replace("\\", "\\\\").replace("$", "\\$")
        corrected = F.regexp_replace(choice, pattern, plain)
        choice = corrected if race is None else F.when(F.col("race") == race, corrected).otherwise(choice)
    return df.withColumn("choice", choice)


def canonicalize_labels(df: DataFrame, settings: RaceSettings) -> DataFrame:
    """Apply each race's ordered whole-label regex rules to the choice.

    Rules run in rule order, each on the previous result: where the pattern
    is found in the label, the whole label becomes the rule's target.
    """
    rules = (settings.rules("alias_whole")
             .groupBy("race")
             .agg(F.array_sort(F.collect_list(F.struct("rule_no", "pattern", "target")))
                  .alias("_aliases")))
    rules = settings.bc(rules)
    relabel = F.aggregate(
        F.col("_aliases"), F.col("choice"),
        lambda acc, r: F.when(F.rlike(acc, r["pattern"]), r["target"]).otherwise(acc))
    return (df.join(rules, "race", "left")
            .withColumn("choice", F.when(F.col("_aliases").isNull(), F.col("choice"))
                        .otherwise(relabel))
            .select(*df.columns))


def merge_coalitions(df: DataFrame, settings: RaceSettings) -> DataFrame:
    """Map a party to its coalition label (lowest rule number wins, applied once)."""
    mapping = (settings.rules("coalition")
               .groupBy("race", "pattern")
               .agg(F.min_by("target", "rule_no").alias("_coalition")))
    mapping = settings.bc(mapping)
    j = df.join(mapping, (df["race"] == mapping["race"]) & (df["choice"] == mapping["pattern"]),
                "left")
    return j.select(*[F.coalesce(mapping["_coalition"], df["choice"]).alias("choice")
                      if c == "choice" else df[c] for c in df.columns])


def require_choices(df: DataFrame, settings: RaceSettings) -> DataFrame:
    """Keep a poll only when it lists every required contender of its race.

    A label counts even when its result is null. Races without required
    rules keep every poll. The check is a window per poll, so the only
    shuffle is by (race, poll_id).
    """
    req = settings.rules("required").select("race", F.col("pattern").alias("_required")).distinct()
    req_n = settings.bc(req.groupBy("race").agg(F.count(F.lit(1)).alias("_n_required")))
    req = settings.bc(req)
    tagged = (df.join(req, (df["race"] == req["race"]) & (df["choice"] == req["_required"]),
                      "left")
              .select(*[df[c] for c in df.columns], req["_required"])
              .join(req_n, "race", "left"))
    seen = F.size(F.collect_set("_required").over(Window.partitionBy("race", "poll_id")))
    return (tagged.withColumn("_seen", seen)
            .filter(F.col("_n_required").isNull() | (F.col("_seen") >= F.col("_n_required")))
            .select(*df.columns))


def bucket_choices(df: DataFrame, settings: RaceSettings) -> DataFrame:
    """Recode labels listed for the race into 'Otro' (Other) or 'Ns/Nc' (Undecided).

    A label listed under both kinds goes to Other; unlisted labels stay.
    """
    buckets = (settings.race_rules.filter(F.col("kind").isin("other", "undecided"))
               .groupBy("race", "pattern")
               .agg(F.max(F.col("kind") == "other").alias("_is_other"))
               .select("race", "pattern",
                       F.when(F.col("_is_other"), F.lit(OTHER)).otherwise(F.lit(UNDECIDED))
                       .alias("_bucket")))
    buckets = settings.bc(buckets)
    j = df.join(buckets, (df["race"] == buckets["race"]) & (df["choice"] == buckets["pattern"]),
                "left")
    return j.select(*[F.coalesce(buckets["_bucket"], df["choice"]).alias("choice")
                      if c == "choice" else df[c] for c in df.columns])


def attach_colors(df: DataFrame, settings: RaceSettings) -> DataFrame:
    """Add each choice's display colour from the palette (exact name), else null."""
    colors = settings.colors()
    j = df.join(colors, df["choice"] == colors["choice"], "left")
    return j.select(*[df[c] for c in df.columns], colors["color"])


def collapse_choices(df: DataFrame) -> DataFrame:
    """Sum results per race, poll and choice; one null result makes the sum null.

    The latest publication date and the smallest source id represent the
    group; the other attributes are equal within a poll and choice.
    """
    all_present = F.count("pct") == F.count(F.lit(1))
    return (df.groupBy("race", "poll_id", "choice")
            .agg(F.min("source_id").alias("source_id"),
                 F.max("pollster").alias("pollster"),
                 F.max("start_date").alias("start_date"),
                 F.max("end_date").alias("end_date"),
                 F.max("published_date").alias("published_date"),
                 F.when(all_present, F.sum("pct")).alias("pct"),
                 F.max("method").alias("method"),
                 F.max("quality").alias("quality"),
                 F.max("sample_size").alias("sample_size"),
                 F.max("margin_of_error").alias("margin_of_error"),
                 F.max("color").alias("color"))
            .select(*PREPARED_COLUMNS[:-1]))


def repair_fieldwork(df: DataFrame) -> DataFrame:
    """Fieldwork length in days; single-day polls start a day earlier; bad dates go."""
    days = F.datediff("end_date", "start_date")
    return (df.withColumn("_days", days)
            .withColumn("start_date", F.when(F.col("_days") == 0, F.date_sub("start_date", 1))
                        .otherwise(F.col("start_date")))
            .withColumn("duration", F.when(F.col("_days") == 0, F.lit(1))
                        .otherwise(F.col("_days")).cast("int"))
            .filter(F.col("duration") > 0)
            .select(*PREPARED_COLUMNS))


def numbered_polls(typed: DataFrame, settings: RaceSettings) -> DataFrame:
    """Typed rows up to poll numbering: blank rows, question, cut-off, blocklists."""
    df = drop_blank_rows(typed)
    df = select_question(df, settings)
    df = since_cutoff(df, settings)
    df = exclude_blocked(df, settings)
    return assign_poll_id(df, settings)


def labelled_polls(typed: DataFrame, settings: RaceSettings) -> DataFrame:
    """Numbered rows after blocked poll numbers, aliases and coalitions."""
    return unified_labels(numbered_polls(typed, settings), settings)


def unified_labels(numbered: DataFrame, settings: RaceSettings) -> DataFrame:
    """Numbered rows without blocked polls, with aliases and coalitions applied."""
    df = canonicalize_labels(drop_blocked_poll_ids(numbered, settings), settings)
    return merge_coalitions(df, settings)


def prepare_race_polls(typed: DataFrame, settings: RaceSettings) -> DataFrame:
    """One clean row per race, poll and choice, following each race's settings."""
    return finished_polls(require_choices(labelled_polls(typed, settings), settings), settings)


def finished_polls(complete: DataFrame, settings: RaceSettings) -> DataFrame:
    """Prepared polls from the rows of polls that list every required contender."""
    df = bucket_choices(complete, settings)
    df = attach_colors(df, settings)
    df = collapse_choices(df)
    return repair_fieldwork(df)
