"""Toxic spans and document scores from a conditional random field.

Labels exist for whole documents only, so tokens are labelled first: a word, or
the beginning of a word, marks toxicity when it turns up in several toxic
documents, each time between other neighbours, and practically never in clean
ones. (Rare words of copied documents always keep their neighbours and so don't
count.) The tagger learns from those token labels and then reads every document
in full: the score is the chance of the likeliest toxic token, and runs of
likely tokens are returned as spans.

A null or empty text scores 0 and has no spans.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.llm import crf
from sondeo.session import ship_package
from sondeo.sources.tables import read_table

# Labelled documents that the tagger learns from, at most, of either kind.
TOXIC_SAMPLE = 1_000
CLEAN_SAMPLE = 2_500
HELD_OUT_FOLDS = 5
# Surprise (in nats) from which a word counts as a mark, and its least number of toxic documents.
LEAST_SURPRISE = 12.0
LEAST_DOCUMENTS = 3
# Share of toxic documents among those with a word that counts as a mark. A common
# beginning may have so many clean documents per toxic one.
LEAST_PURITY = 0.7
CLEAN_PER_STEM = 0.01
TOXIC_FROM = 0.5
# Words that the tagger learns from at a stretch.
STRETCH = 200
REMEMBERED_WORDS = 400_000


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def labelled_sample(documents: DataFrame, labels: DataFrame) -> list:
    """Texts and labels to learn from, bounded and the same at every run."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    by_chance = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("toxic = 1").orderBy(*by_chance).limit(TOXIC_SAMPLE).union(
        known.where("toxic <> 1").orderBy(*by_chance).limit(CLEAN_SAMPLE))
    texts = documents.select("doc_id", "text").where("text IS NOT NULL")
    return sorted(texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").collect())


def words_of(text: str | None) -> list[str]:
    return crf.WORD.findall((text or "").lower())


def _distinct_per(features: np.ndarray, others: np.ndarray, count: int) -> np.ndarray:
    """How many different ``others`` each of ``count`` features is seen with."""
    span = int(others.max(initial=0)) + 1
    pairs = np.unique(features.astype(np.int64) * span + others)
    return np.bincount(pairs // span, minlength=count)


def toxic_marks(vocabulary: list[str], toxic: list[np.ndarray], clean: list[np.ndarray]) -> np.ndarray:
    """Which words of the vocabulary mark toxic documents, given as places in it."""
    names: dict[str, int] = {}
    own = np.full((len(vocabulary), crf.SLOTS - 1), -1)
    for place, word in enumerate(vocabulary):
        for slot, name in enumerate(crf.features(word)[1:]):
            own[place, slot] = names.setdefault(name, len(names))

    def seen(values: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Different values that the words of each feature come with."""
        features = own[words]
        known = features >= 0
        return _distinct_per(features[known], np.broadcast_to(values[:, None], features.shape)[known], len(names))

    def joined(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return (np.concatenate([np.empty(0, np.int64), *documents]).astype(np.int64),
                np.repeat(np.arange(len(documents)), [len(words) for words in documents]).astype(np.int64))

    words, documents = joined(toxic)
    edge, size = np.flatnonzero(np.diff(documents)) + 1, len(vocabulary) + 1
    before, after = np.append(size - 1, words)[:len(words)], np.append(words[1:], size - 1)[:len(words)]
    before[edge] = after[edge - 1] = size - 1
    neighbours = np.unique(before * size + after, return_inverse=True)[1] if len(words) else words
    inside, contexts, forms = seen(documents, words), seen(neighbours, words), seen(words, words)
    elsewhere = np.zeros(len(names), np.int64)
    for first in range(0, len(clean), 100):  # documents are counted once each, so parts add up
        elsewhere += seen(*joined(clean[first:first + 100])[::-1])
    share = (len(toxic) + 1) / (len(toxic) + len(clean) + 2)
    support = np.minimum(contexts, 2 * inside)
    purity = inside / (inside + elsewhere + 1 - share)
    beginning = np.array([name.endswith("*") for name in names], bool)
    pure = np.where(beginning, (elsewhere <= CLEAN_PER_STEM * inside) & (forms >= crf.LEAST_FORMS), purity >= LEAST_PURITY)
    surprise = support * np.log(np.maximum(purity, 1e-9) / share)
    marks = pure & (inside >= LEAST_DOCUMENTS) & (surprise >= LEAST_SURPRISE)
    return np.append(marks, False)[own].any(axis=1)


def learn(sample: list) -> crf.Tagger:
    """Fit the tagger on rows ``(doc_id, toxic, text)``, which are used up: words become numbers at once.

    Without any words to learn from, the tagger finds nothing toxic.
    """
    numbers: dict[str, int] = {}
    toxic, clean = [], []
    while sample:
        _, label, text = sample.pop()
        words = np.array([numbers.setdefault(word, len(numbers)) for word in words_of(text)], np.int32)
        (toxic if label == 1 else clean).append(words)
    vocabulary = list(numbers)
    marked = toxic_marks(vocabulary, toxic, clean)
    documents = toxic + clean
    tokens = np.concatenate([np.empty(0, np.int32), *documents])
    # stretches of bounded length keep the passes short
    sizes = np.array([min(STRETCH, len(words) - at) for words in documents for at in range(0, len(words), STRETCH)], np.int64)
    return crf.fit(vocabulary, tokens, marked[tokens].astype(float), sizes)


class _Evidence(dict):
    """Log-odds by word, worked out on first use; bounded."""

    def __init__(self, tagger: crf.Tagger):
        super().__init__()
        self.tagger = tagger

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = self.tagger.evidence(word)
        return value


def tag(texts: list[str | None], evidence: _Evidence) -> tuple[list[float], list[list[tuple[int, int]]]]:
    """Score and toxic spans (code point offsets) of each text."""
    words = [words_of(text) for text in texts]
    sizes = np.array([len(row) for row in words], np.int64)
    starts = np.cumsum(sizes) - sizes
    log_odds = np.fromiter(map(evidence.__getitem__, chain.from_iterable(words)), float, int(sizes.sum()))
    chance = crf.marginals(log_odds, starts, sizes, evidence.tagger.steps)
    scores, spans = [], []
    for text, start, size in zip(texts, starts, sizes):
        own = chance[start:start + size]
        scores.append(float(own.max()) if size else 0.0)
        spans.append(_spans(text, own >= TOXIC_FROM) if size and scores[-1] >= TOXIC_FROM else [])
    return scores, spans


def _spans(text: str, toxic: np.ndarray) -> list[tuple[int, int]]:
    """Join neighbouring toxic words; offsets refer to the text as it is."""
    # lower-casing may lengthen a text, so words are found again in the original
    found = list(crf.WORD.finditer(text))
    if len(found) != len(toxic):
        found = list(crf.WORD.finditer(text.lower()))
    spans: list[tuple[int, int]] = []
    for i in np.flatnonzero(toxic):
        if spans and i and toxic[i - 1]:
            spans[-1] = (spans[-1][0], found[i].end())
        else:
            spans.append(found[i].span())
    return spans


def tagger(spark: SparkSession, model: crf.Tagger):
    """A column function from text to ``struct<score, spans>``."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    @F.arrow_udf("struct<score:double,spans:array<struct<start:int,end:int>>>")
    def toxicity(batches: pa.Array) -> pa.Array:
        evidence = _evidence(shared.value)
        rows = []
        for at in range(0, len(batches), 1000):
            for score, spans in zip(*tag(batches[at:at + 1000].to_pylist(), evidence)):
                rows.append({"score": score, "spans": [{"start": a, "end": b} for a, b in spans]})
        return pa.array(rows, kind)

    return toxicity.asNondeterministic()  # or it would run once for each field that is read


_REMEMBERED: list[_Evidence] = []


def _evidence(model: crf.Tagger) -> _Evidence:
    """The worker's memory for this model; an earlier model's is dropped."""
    if not _REMEMBERED or _REMEMBERED[0].tagger is not model:
        _REMEMBERED[:] = [_Evidence(model)]
    return _REMEMBERED[0]


def fitted(documents: DataFrame, labels: DataFrame):
    """The column function of a tagger that has learnt from the labelled documents."""
    return tagger(documents.sparkSession, learn(labelled_sample(documents, labels)))


def score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``toxicity`` (``score`` and ``spans``) to every document; a column of that name is replaced."""
    return documents.withColumn("toxicity", fitted(documents, labels)(F.col("text")))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays below the threshold, as they are."""
    return documents.where(fitted(documents, labels)(F.col("text"))["score"] < TOXIC_FROM)


def document_toxicity(spark: SparkSession, store: str) -> DataFrame:
    """Toxicity score and verdict of every document of a store."""
    scored = score(read_table(spark, store, "documents").select("doc_id", "text"), read_table(spark, store, "labels"))
    value = F.col("toxicity.score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), value.alias("score"),
                         F.when(value >= TOXIC_FROM, 1).otherwise(0).alias("predicted"),
                         F.col("toxicity.spans").alias("spans"))
