"""Quality rules: fixed limits first, then robust multivariate outliers.

Texts that are too short or mostly repeat themselves fail at once. Of the
others, each language and source has its own idea of what is normal: the
centre and covariance of four text statistics, estimated from the half of its
documents that lies closest together (minimum covariance determinant, found by
concentration steps). A document is rejected when its Mahalanobis distance from
that centre is larger than chance explains. Small groups lean on their language.

Everything is built from column expressions. Null texts have no words and fail;
null languages and sources are groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sondeo.session import materialize
from sondeo.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Vector of a document: a transformed statistic and the least spread that counts as
# variation, so that a statistic that is constant in a group doesn't reject every other value.
VECTOR = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("log1p(n_symbols / n_words)", 0.05),
    "equal_lines": ("log1p(n_dup_lines)", 0.4),
    "repeats": ("n_repeat_words / n_words", 0.1),
}
NAMES = list(VECTOR)
GROUP = ["lang", "source"]
# Scatter of the closest half of normal vectors in four dimensions, as a factor to their covariance.
HALF_SCATTER = 2.1
# Documents' worth of the language's estimate that each group starts with.
PRIOR_ROWS = 50
CONCENTRATION_STEPS = 3
# 99.99% point of the chi-square law with four degrees of freedom.
FARTHEST = 23.5


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts that the rules read, from whole texts."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = documents.select(
        "doc_id", "lang", "source",
        F.filter(F.split(text, WHITE_SPACE), lambda word: word != "").alias("words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"))
    counted = split.select(
        "doc_id", "lang", "source", "n_symbols", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    # hashes of the windows of three words, in text order
    windows = F.when(F.col("n_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))
    ).otherwise(F.array().cast("array<bigint>"))
    hashed = counted.withColumn("windows", windows).drop("words")
    return hashed.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.when(F.size("windows") == F.size(F.array_distinct("windows")), F.lit(0))
        .otherwise(_covered("windows")).cast("long").alias("n_repeat_words"))


def _covered(windows: str) -> Column:
    """Words in windows that occur twice or more: equal ones are neighbours once sorted."""
    placed = F.sort_array(F.transform(windows, lambda key, i: F.struct(key.alias("key"), i.alias("i"))))

    def repeated(entries: Column) -> Column:
        return F.filter(entries, lambda entry, i: (entry["key"] == F.get(entries, i - 1)["key"])
                        | (entry["key"] == F.get(entries, i + 1)["key"]))

    # a one-element array gives the sorted entries a name, so they are sorted once
    starts = F.flatten(F.transform(F.array(placed), repeated))
    return F.size(F.array_distinct(F.flatten(F.transform(
        starts, lambda entry: F.array(entry["i"], entry["i"] + 1, entry["i"] + 2)))))


def base_failed() -> Column:
    return (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def _pairs():
    return [(a, b) for i, a in enumerate(NAMES) for b in NAMES[:i + 1]]


def _estimates(vectors: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of the covariance per group, from the given rows.

    Sums are taken before the shuffle, so a group of any size is a row per task.
    """
    sums = vectors.groupBy(*GROUP).agg(
        F.count("*").alias("n"), *[F.sum(a).alias(f"s_{a}") for a in NAMES],
        *[F.sum(F.col(a) * F.col(b)).alias(f"s_{a}_{b}") for a, b in _pairs()])
    whole = Window.partitionBy("lang")
    pooled = sums.withColumns({f"l_{name[2:]}": F.sum(name).over(whole) / F.sum("n").over(whole)
                               for name in sums.columns if name.startswith("s_")})
    rows = F.col("n") + PRIOR_ROWS
    centred = pooled.withColumns({
        f"m_{a}": (F.col(f"s_{a}") + PRIOR_ROWS * F.col(f"l_{a}")) / rows for a in NAMES})
    scatter = {}
    for a, b in _pairs():
        own = (F.col(f"s_{a}_{b}") - F.col(f"m_{a}") * F.col(f"s_{b}") - F.col(f"m_{b}") * F.col(f"s_{a}")
               + F.col("n") * F.col(f"m_{a}") * F.col(f"m_{b}"))
        language = F.col(f"l_{a}_{b}") - F.col(f"l_{a}") * F.col(f"l_{b}")
        least = VECTOR[a][1] ** 2 if a == b else 0.0
        scatter[f"c_{a}_{b}"] = HALF_SCATTER * (own + PRIOR_ROWS * language) / rows + F.lit(least)
    factored = centred.withColumns(scatter)
    for i, a in enumerate(NAMES):
        for j, b in enumerate(NAMES[:i + 1]):
            rest = F.col(f"c_{a}_{b}")
            for before in NAMES[:j]:
                rest = rest - F.col(f"f_{a}_{before}") * F.col(f"f_{b}_{before}")
            least = F.lit(VECTOR[a][1] ** 2 / 4)  # rounding must not turn a variance negative
            factored = factored.withColumn(
                f"f_{a}_{b}", F.sqrt(F.greatest(rest, least)) if a == b else rest / F.col(f"f_{b}_{b}"))
    return factored.select(*GROUP, *[f"m_{a}" for a in NAMES], *[f"f_{a}_{b}" for a, b in _pairs()])


def _with_distance(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance of each row from its group's centre."""
    same = F.expr(" AND ".join(f"v.{name} <=> e.{name}" for name in GROUP))
    joined = vectors.alias("v").join(estimates.alias("e"), same, "left").select(
        *[f"v.{name}" for name in vectors.columns], *[f"e.{name}" for name in estimates.columns if name not in GROUP])
    for i, a in enumerate(NAMES):
        rest = F.col(a) - F.col(f"m_{a}")
        for before in NAMES[:i]:
            rest = rest - F.col(f"f_{a}_{before}") * F.col(f"y_{before}")
        joined = joined.withColumn(f"y_{a}", rest / F.col(f"f_{a}_{a}"))
    distance = sum((F.col(f"y_{a}") * F.col(f"y_{a}") for a in NAMES), F.lit(0.0))
    return joined.select(*vectors.columns, distance.alias("distance"))


def _closest_half(measured: DataFrame) -> DataFrame:
    half = measured.groupBy(*GROUP).agg(F.percentile_approx("distance", 0.5).alias("half"))
    same = F.expr(" AND ".join(f"v.{name} <=> h.{name}" for name in GROUP))
    return measured.alias("v").join(half.alias("h"), same).where("v.distance <= h.half").select(
        *[f"v.{name}" for name in GROUP + NAMES])


def judge(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``doc_id, n_words``, the four counts, ``base_failed``, ``kept`` and
    ``distance`` (squared; null where the fixed limits already decided).
    """
    counts = materialize(text_statistics(documents), "text-statistics")
    rated = counts.withColumn("base_failed", base_failed())
    vectors = rated.where(~F.col("base_failed")).select(
        *GROUP, *[F.expr(expression).alias(name) for name, (expression, _) in VECTOR.items()])
    # start from the language's medians, then let each group concentrate
    medians = vectors.groupBy("lang").agg(*[F.percentile_approx(a, 0.5).alias(f"m_{a}") for a in NAMES])
    start = vectors.alias("v").join(medians.alias("e"), F.expr("v.lang <=> e.lang")).select(
        "v.*", sum((F.pow((F.col(a) - F.col(f"m_{a}")) / VECTOR[a][1], 2) for a in NAMES), F.lit(0.0)).alias("distance"))
    estimates = materialize(_estimates(_closest_half(start)), "group-centres")
    for _ in range(CONCENTRATION_STEPS):
        estimates = materialize(_estimates(_closest_half(_with_distance(vectors, estimates))), "group-centres")
    usable = rated.withColumns({
        name: F.when(~F.col("base_failed"), F.expr(expression)) for name, (expression, _) in VECTOR.items()})
    return _with_distance(usable, estimates).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= FARTHEST, F.lit(False))).alias("kept"), "distance")


def document_quality(spark: SparkSession, store: str) -> DataFrame:
    """Quality statistics and verdict of every document of a store."""
    return judge(read_table(spark, store, "documents"))
