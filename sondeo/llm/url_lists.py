"""Block lists as they stood when a page was fetched.

List entries are dated: an entry is added on one day and perhaps removed on
another. They become validity intervals, and each capture is held against the
entries that were in force at its fetch time, so an old crawl is judged by the
lists of its day. An entry is a domain, which covers its subdomains, or a host
with a path, which covers everything below that path. Case matters in paths only.

Captures without a URL or fetch time match nothing. An undated addition holds
from the start and an undated removal is ignored; of an addition and a removal
dated alike the removal counts. Repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scheme, user information and port aside, the host of a URL; then its path.
HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/([^?#]*)"


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, HOST, 1))


def covering_entries(url: Column) -> Column:
    """Every list entry that would cover a URL: parent domains, then paths of its host."""
    labels = F.split(host(url), r"\.")
    # a bare top-level domain is no entry
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_extract(url, PATH, 1), "/"), lambda step: step != "")
    paths = F.when(F.size(steps) > 0, F.transform(
        F.sequence(F.lit(1), F.size(steps)),
        lambda i: F.concat_ws("/", host(url), F.array_join(F.slice(steps, F.lit(1), i), "/")))
    ).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(domains, paths))


def listed(entry: Column) -> Column:
    """An entry as ``covering_entries`` writes it: host in lower case, path as it is, no slash at the end."""
    bare = F.rtrim(entry, F.lit("/"))
    return F.concat(F.lower(F.substring_index(bare, "/", 1)), F.regexp_extract(bare, "(?s)/.*", 0))


def validity(changes: DataFrame) -> DataFrame:
    """Dated changes ``list, entry, added, dated`` as intervals ``[since, until)``."""
    dated = changes.where("entry IS NOT NULL AND added IS NOT NULL AND (dated IS NOT NULL OR added)")
    states = dated.groupBy("list", listed(F.col("entry")).alias("entry"),
                           F.coalesce("dated", F.lit("0001-01-01").cast("timestamp")).alias("since")).agg(
        F.min("added").alias("added"))
    following = F.lead("since").over(Window.partitionBy("list", "entry").orderBy("since"))
    return states.withColumn("until", following).where("added").select("list", "entry", "since", "until")


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """All captures with the lists that covered them at ``fetched_at``.

    Adds ``lists`` (sorted, empty if none) and ``blocked``. Each distinct URL
    and time is looked up once; Spark splits the join where one domain holds
    much of the crawl.
    """
    asked = captures.select("url", "fetched_at").where(
        "url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
    entries = validity(changes)
    wanted = asked.select("url", "fetched_at", F.explode(covering_entries(F.col("url"))).alias("entry"))
    in_force = (F.col("fetched_at") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = wanted.join(entries, "entry").where(in_force).groupBy("url", "fetched_at").agg(
        F.sort_array(F.collect_set(F.coalesce("list", F.lit("")))).alias("lists"))
    rest = [F.col(f"c.`{name}`") for name in captures.columns if name.lower() not in ("lists", "blocked")]
    return captures.alias("c").join(
        found.alias("f"), F.expr("c.url = f.url AND c.fetched_at = f.fetched_at"), "left").select(
        *rest, F.coalesce("f.lists", F.array().cast("array<string>")).alias("lists"),
        F.col("f.lists").isNotNull().alias("blocked"))
