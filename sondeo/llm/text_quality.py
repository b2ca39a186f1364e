"""Text quality from a sparse ensemble of rules.

Small trees are grown on statistics of labelled texts. Every path from a root to a node
is a rule, a conjunction of limits such as ``capitals > 0.4 AND words <= 200``, and a
logistic regression with a lasso penalty weighs the rules, which leaves few of them.
The rules are plain column expressions, so scoring is one scan without Python, and
the ensemble can be read and checked by people.

Null texts count as empty ones and get a score like any other. Without labels of both
kinds there is nothing to learn: every text then gets the share of good ones among the labels,
counting one more of either kind.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.llm.toxicity import held_out
from sondeo.session import materialize
from sondeo.sources.tables import read_table

# Labelled texts that the ensemble learns from, at most.
LARGEST_SAMPLE = 20_000
TREES = 40
DEEPEST_RULE = 3
SEED = 11
LASSO_PENALTY = 0.002
GOOD_FROM = 0.3


def _count(pattern: str) -> str:
    """SQL for the number of characters of a class in ``text``."""
    return f"length(regexp_replace(text, r'[^{pattern}]+', ''))"


# Statistics of ``text`` by name, in SQL. Those of the second step read the counts of the first.
COUNTS = {
    "spaced": r"filter(split(text, r'[\x20\x09-\x0D]+'), word -> word <> '')",
    "letters": _count(r"\p{L}"),
    "capital_letters": _count(r"\p{Lu}"),
    "digits": _count(r"\p{N}"),
    "marks": _count(r".,;:!?"),
    "loud_marks": _count(r"!?"),
    # neither letters, digits, white space nor the marks of ordinary prose
    "symbols": "length(regexp_replace(text, r'[\\p{L}\\p{N}\\p{M}\\s.,;:!?()\\x22\\x27-]+', ''))",
    "line_ends": _count(r"\n"),
}
STATISTICS = {
    "words": "size(spaced)",
    "word_length": "letters / greatest(size(spaced), 1)",
    "capitals": "capital_letters / greatest(letters, 1)",
    "numbers": "digits / greatest(letters + digits, 1)",
    "punctuation": "marks / greatest(size(spaced), 1)",
    "shouting": "loud_marks / greatest(size(spaced), 1)",
    "symbols_per_word": "symbols / greatest(size(spaced), 1)",
    "words_per_line": "size(spaced) / (line_ends + 1)",
    "different_words": "size(array_distinct(spaced)) / greatest(size(spaced), 1)",
    "repeated_neighbours": "size(filter(spaced, (word, i) -> word = get(spaced, i - 1))) / greatest(size(spaced), 1)",
}


def with_statistics(documents: DataFrame, *kept: str) -> DataFrame:
    """The columns ``kept`` and all statistics of each whole text, as doubles."""
    texts = documents.select(*kept, F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.select(*kept, *(F.expr(sql).alias(name) for name, sql in COUNTS.items()))
    return counted.select(*kept, *(F.expr(sql).cast("double").alias(name) for name, sql in STATISTICS.items()))


@dataclass(frozen=True)
class Ensemble:
    """Rules in SQL over the statistics, each with its weight, and the log-odds of a text that meets none."""

    base: float
    rules: tuple[tuple[str, float], ...] = ()

    def score(self) -> Column:
        """Probability that a text is good, from its statistics."""
        odds = F.lit(self.base)
        for rule, weight in self.rules:
            odds = odds + F.when(F.expr(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def labelled_statistics(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and ``good`` (0 or 1) of the texts to learn from, the same ones at every run."""
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select(
        "doc_id", (F.col("quality") == 1).cast("double").alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(LARGEST_SAMPLE)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = materialize(with_statistics(texts, "doc_id", "good"), "labelled-statistics")
    # trees draw their rows by place, so a fixed order makes them repeatable; the sample is bounded
    return materialize(rows.repartition(1).sortWithinPartitions("doc_id", "good", *STATISTICS), "labelled-statistics")


def tree_rules(forest) -> list[str]:
    """The paths to all nodes of a forest, without repeats. Limits on the same statistic are joined."""
    names = list(STATISTICS)
    rules: dict[str, None] = {}
    waiting = [(tree._call_java("rootNode"), {}) for tree in forest.trees]
    while waiting:
        node, limits = waiting.pop()
        if limits:
            rules[" AND ".join(f"{name} {sign} {limit!r}D" for (name, sign), limit in sorted(limits.items()))] = None
        if node.subtreeDepth():
            split = node.split()
            name, limit = names[split.featureIndex()], split.threshold()
            waiting.append((node.leftChild(), limits | {(name, "<="): min(limit, limits.get((name, "<="), limit))}))
            waiting.append((node.rightChild(), limits | {(name, ">"): max(limit, limits.get((name, ">"), limit))}))
    return sorted(rules)


def learn(examples: DataFrame) -> Ensemble:
    """Grow trees on rows of statistics and ``good``, take their paths as rules and weigh these."""
    total, good = examples.agg(F.count("*"), F.coalesce(F.sum("good"), F.lit(0.0))).first()
    share = (good + 1) / (total + 2)
    if good in (0, total):
        return Ensemble(log(share / (1 - share)))
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(examples)
    forest = RandomForestClassifier(
        featuresCol="statistics", labelCol="good", numTrees=TREES, maxDepth=DEEPEST_RULE, seed=SEED,
        featureSubsetStrategy="onethird").fit(rows)
    rules = tree_rules(forest)
    if not rules:
        return Ensemble(log(share / (1 - share)))
    met = examples.select("good", *(F.expr(rule).cast("double").alias(f"rule_{i}") for i, rule in enumerate(rules)))
    met = VectorAssembler(inputCols=met.columns[1:], outputCol="rules").transform(met).select("good", "rules")
    weighed = LogisticRegression(featuresCol="rules", labelCol="good", regParam=LASSO_PENALTY, elasticNetParam=1.0).fit(
        materialize(met, "rules-met"))
    weights = weighed.coefficients.toArray().tolist()
    return Ensemble(weighed.intercept, tuple((rule, weight) for rule, weight in zip(rules, weights) if weight))


def document_quality_scores(spark: SparkSession, store: str) -> DataFrame:
    """Quality score and verdict of every document of a store."""
    documents = read_table(spark, store, "documents")
    ensemble = learn(labelled_statistics(documents, read_table(spark, store, "labels")))
    scored = with_statistics(documents, "doc_id").select("doc_id", ensemble.score().alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         F.when(F.col("score") >= GOOD_FROM, 1).otherwise(0).alias("predicted"))
