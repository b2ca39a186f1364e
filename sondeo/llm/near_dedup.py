"""Near-duplicate documents by Order MinHash and banded alignment.

A text becomes its sequence of five-word shingles, each labelled with how often
it has occurred so far. For a hash function, an Order MinHash sketch takes the
few labelled shingles with the smallest values and keeps them in text order, so
two texts agree when they share shingles *and* their order: edit similarity, not
just overlap. Two sketches make a band; texts that agree in a band are candidates.
Short texts have too few shingles for that to be reliable. They also meet by pairs of
their smallest shingles, so many that no two similar ones can miss each other.
A candidate pair is verified by aligning the two sequences within a band around
the diagonal that no pair of the wanted similarity can leave.

Similarity is aligned shingles over all distinct shingles of both, 0.8 or more. Classes are the connected groups of such links. Identical texts are
joined beforehand, so copies are never compared. Within a bucket of candidates,
every member is first compared with one centre, which settles most buckets. What
still lies apart from the centre's class meets the rest of its bucket in blocks of
bounded size: a task takes two blocks, counts the shingles that their texts share
as one matrix product and aligns only the pairs that these counts allow and that no
link joins yet. So nothing is capped, no bucket is gathered in one task and pairs
never become rows.

Words are lower-cased runs of letters and digits. A text with fewer than five is
one shingle; null texts and texts without words are one class of exact copies
each to themselves: they are never anyone's duplicate.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import OrderedDict
from hashlib import blake2b
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.llm.rows import ROW_KEY, keyed, without
from sondeo.session import materialize, ship_package
from sondeo.sources.tables import read_table

WORD = re.compile(r"[^\W_]+")
SHINGLE_WORDS = 5
# The bands and the least shared minima below are made for this similarity.
SIMILARITY = 0.8
# A long pair of similarity 0.8 shares one of 24 bands of two sketches with almost 99%, a pair of 0.4 with 1.6%;
# with 20 shingles in all it is 97%, with 5 only 62%.
BANDS = 24
SKETCHES_PER_BAND = 2
SMALLEST = 4
# Texts of up to so many shingles have keys that similar ones always share. A text similar to one of 24 has 30 at most.
SHORT = 30
# Of the 48 smallest shingles, a pair of similarity 0.8 shares fewer than this once in 10,000 times.
LEAST_SHARED_MINIMA = 27
# A block holds about so many texts and shingles at most; one longer text is a block of its own.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 1_000_000
# Shingles that one matrix product takes at a time.
PRODUCT_WIDTH = 4096
REMEMBERED_WORDS = 300_000
# Texts whose shingles a worker keeps while it compares others with them.
REMEMBERED_TEXTS = 16

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.random.default_rng(20).integers(1, 2**63, BANDS * SKETCHES_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    """A stable 64-bit hash per word; forgets everything once full."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little")
        return value


_HASHES = _WordHashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the labelled shingles in text order; empty without words."""
    words = WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(hashes))
    count = len(hashes) - width + 1
    rolled = np.zeros(count, np.uint64)
    for i in range(width):
        rolled = _mixed(rolled * np.uint64(31) + hashes[i:i + count])
    order = np.argsort(rolled, kind="stable")
    ordered = rolled[order]
    repeated = np.flatnonzero(ordered[1:] == ordered[:-1]) + 1
    if len(repeated):
        first = np.zeros(count, np.int64)
        fresh = np.ones(count, bool)
        fresh[repeated] = False
        first[fresh] = np.flatnonzero(fresh)
        occurrence = np.arange(count) - np.maximum.accumulate(first)
        rolled[order] = np.where(occurrence > 0, _mixed(ordered + occurrence.astype(np.uint64) * _MIX), ordered)
    return rolled


def bands(sequence: np.ndarray) -> tuple[list[int], list[int]]:
    """One key per band, from the smallest shingles of its sketches in text order.

    Also a byte of the smallest shingle of each sketch: how many two texts have in
    common estimates their similarity without reading them.
    """
    size = min(SMALLEST, len(sequence))
    picked = np.empty((len(_ODD), size), np.uint64)
    minima = np.empty(len(_ODD), np.uint64)
    for row, odd in enumerate(_ODD):
        values = sequence * odd
        if len(sequence) > size:
            at = np.sort(np.argpartition(values, size - 1)[:size])
            picked[row], values = sequence[at], values[at]
        else:
            picked[row] = sequence
        minima[row] = values.min()
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in picked.reshape(BANDS, -1).T:
        keys = _mixed((keys ^ column) * _MIX)
    return keys.astype(np.int64).tolist(), _mixed(minima).astype(np.int8).tolist()


def short_keys(sequence: np.ndarray, least: float = SIMILARITY) -> list[int]:
    """Keys of a short text, of which any text at least ``least`` similar has one too.

    Such texts have at least ``least`` of this one's shingles in common. Even if all
    others are smaller, the two smallest common ones are among the first few by value;
    every two of these, in text order, make a key.
    """
    if len(sequence) > SHORT:
        return []
    others = len(sequence) - ceil(least * len(sequence) - 1e-9)
    first = sequence[np.sort(np.argsort(sequence)[:others + 2])]
    pairs = np.array(list(combinations(first, 2)), np.uint64).reshape(-1, 2)
    return _mixed((_mixed(pairs[:, 0]) ^ pairs[:, 1]) * _MIX).astype(np.int64).tolist()


def aligned(left: np.ndarray, right: np.ndarray, least: float = SIMILARITY) -> float:
    """Similarity of two shingle sequences, or 0.0 if it is below ``least``.

    Labelled shingles occur once each, so the longest common subsequence is the
    longest rising run of matched positions. Unmatched shingles are at most
    ``(1 - least) / (1 + least)`` of both texts, which bounds how far a match can
    lie off the diagonal.
    """
    total = len(left) + len(right)
    if not total or min(len(left), len(right)) < least * max(len(left), len(right)):
        return 0.0
    width = (1 - least) / (1 + least) * total
    common, at_left, at_right = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    if len(common) < least * (total - len(common)):
        return 0.0
    inside = np.abs(at_left - at_right) <= width
    at_left, at_right = at_left[inside], at_right[inside]
    path = at_right[np.argsort(at_left)]
    if (path[1:] > path[:-1]).all():
        length = len(path)
    else:
        tails: list[int] = []
        for position in path.tolist():
            place = bisect_left(tails, position)
            tails[place:place + 1] = [position]
        length = len(tails)
    similarity = length / (total - length)
    return similarity if similarity >= least else 0.0


def _sketches(texts: pa.Array) -> pa.Array:
    """Digest and length of the whole sequence, its band keys and then its short keys; null, 0 and empty without words."""
    contents, lengths, keys, minima = [], [], [], []
    for text in texts:
        sequence = shingles(text.as_py())
        contents.append(blake2b(sequence.tobytes(), digest_size=16).digest() if len(sequence) else None)
        lengths.append(len(sequence))
        own_keys, own_minima = bands(sequence) if len(sequence) else ([], [])
        keys.append(own_keys + short_keys(sequence))
        minima.append(own_minima)
    return pa.StructArray.from_arrays(
        [pa.array(contents, pa.binary()), pa.array(lengths, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
         pa.array(minima, pa.list_(pa.int8()))],
        ["content", "length", "bands", "minima"])


def _verifier(least: float):
    """Keeps the pairs of texts that are similar enough; rows come sorted by the first id."""

    def verify(batches):
        kept: OrderedDict[int, np.ndarray] = OrderedDict()
        for batch in batches:
            left, right = [], []
            texts, others = batch.column("text"), batch.column("other_text")
            for i, (a, b) in enumerate(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())):
                if a not in kept:
                    kept[a] = shingles(texts[i].as_py())
                    if len(kept) > REMEMBERED_TEXTS:
                        kept.popitem(last=False)
                if aligned(kept[a], shingles(others[i].as_py()), least):
                    left.append(a)
                    right.append(b)
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return verify


def verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Of the pairs ``a, b`` those whose texts are at least ``least`` similar."""
    first = texts.select(F.col("id").alias("a"), "text")
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("other_text"))
    return pairs.join(second, "b").join(first, "a").select("a", "b", "text", "other_text").mapInArrow(
        _verifier(least), "a bigint, b bigint")


def shared_counts(sequences: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many shingles each text at the places ``first`` has in common with each at ``second``."""
    owners = np.repeat(np.arange(len(sequences)), [len(sequence) for sequence in sequences])
    _, columns, uses = np.unique(np.concatenate(sequences), return_inverse=True, return_counts=True)
    common = uses > 1
    places = np.cumsum(common) - 1
    inside = common[columns]
    owners, columns = owners[inside], places[columns[inside]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    counts = np.zeros((len(first), len(second)), np.float32)
    for start in range(0, int(common.sum()), PRODUCT_WIDTH):
        low, high = np.searchsorted(columns, [start, start + PRODUCT_WIDTH])
        held = np.zeros((len(sequences), PRODUCT_WIDTH), np.float32)
        held[owners[low:high], columns[low:high] - start] = 1
        counts += held[first] @ held[second].T
    return counts


def _block_linker(least: float):
    """Links between the texts of two blocks, or within one: enough of them to join what belongs together."""

    def link(table: pa.Table) -> pa.Table:
        ids, roots = table.column("id").to_pylist(), table.column("root").to_pylist()
        sides = np.array(table.column("side").to_pylist())
        sequences = [shingles(text.as_py()) for text in table.column("text")]
        first, second = np.flatnonzero(sides == sides.min()), np.flatnonzero(sides == sides.max())
        lengths = np.array([len(sequence) for sequence in sequences], np.float32)
        counts = shared_counts(sequences, first, second)
        enough = counts >= least * (lengths[first][:, None] + lengths[second][None, :] - counts) - 1e-3
        above: dict[int, int] = {}

        def top(root: int) -> int:
            while root in above:
                root = above[root]
            return root

        left, right = [], []
        for i, j in zip(*(side.tolist() for side in np.nonzero(enough))):
            a, b = first[i], second[j]
            one, other = top(roots[a]), top(roots[b])
            if one != other and aligned(sequences[a], sequences[b], least):
                above[max(one, other)] = min(one, other)
                left.append(ids[a])
                right.append(ids[b])
        return pa.table([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return link


def linked_in_blocks(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links ``a, b`` that join all similar texts of a bucket, for members with their class and the centre's.

    Members of the centre's class are linked already, so their blocks meet only those of the others.
    """
    apart = F.col("root") != F.col("centre_root")
    sizes = members.groupBy("band", "key").agg(
        *(F.ceil(F.greatest(F.count_if(side) / BLOCK_TEXTS, F.coalesce(F.sum(F.when(side, F.col("length"))), F.lit(0)) / BLOCK_SHINGLES)).cast("int").alias(name)
          for name, side in (("others", apart), ("joined", ~apart))),
        F.count("*").alias("texts"), F.bit_xor(F.xxhash64("id")).alias("who"), F.sum(F.xxhash64("id", F.lit(1)) % 2**31).alias("also"))
    # near copies agree in many bands: buckets with the same members are compared once
    sizes = sizes.groupBy("texts", "who", "also").agg(F.min(F.struct("band", "key", "others", "joined")).alias("bucket")).select("bucket.*")
    drawn = F.xxhash64("id", F.lit(2))
    block = F.when(apart, F.pmod(drawn, "others")).otherwise(F.col("others") + F.pmod(drawn, "joined")).cast("int")
    partners = F.when(apart, F.sequence(F.lit(0), F.col("others") + F.col("joined") - 1)).otherwise(
        F.sequence(F.lit(0), F.col("others") - 1))
    placed = members.join(sizes, ["band", "key"]).select("id", "root", "band", "key", block.alias("side"), partners.alias("partners"))
    placed = materialize(placed, "blocks")
    met = placed.join(texts, "id").select("id", "root", "band", "key", "side", "text", F.explode("partners").alias("partner"))
    pair = met.select("id", "root", "side", "text", "band", "key", F.least("side", "partner").alias("low"),
                      F.greatest("side", "partner").alias("high"))
    return pair.groupBy("band", "key", "low", "high").applyInArrow(_block_linker(least), "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """``id, root`` for every linked id, where ``root`` is the smallest id it is connected to.

    Each round replaces an id's links by links to its smallest neighbour, which
    halves long chains; the links are written down between rounds.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("low"))
        smallest = materialize(smallest.select("u", F.least("u", "low").alias("low")), "smallest")
        # a neighbour and the id itself both hang on the smallest id around
        moved = both.join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).union(
            smallest.select("u", F.col("low").alias("v"))).where("u <> v")
        following = materialize(moved.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
        if _settled(following):
            return following.select(F.col("u").alias("id"), F.col("v").alias("root"))
        edges = following


def _settled(edges: DataFrame) -> bool:
    """Whether every id hangs on exactly one root and no root hangs on another id."""
    ends = edges.select("u", F.lit(1).alias("up")).union(edges.select(F.col("v").alias("u"), F.lit(0)))
    odd = ends.groupBy("u").agg(F.sum("up").alias("up"), F.min("up").alias("low")).where("up > 1 OR up = 1 AND low = 0")
    return odd.isEmpty()


def classes(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every document; ``class_id`` is the smallest id of its class.

    ``doc_id`` must be unique and never null.
    """
    spark = documents.sparkSession
    ship_package(spark)
    sketches = F.arrow_udf(_sketches, "struct<content:binary,length:bigint,bands:array<bigint>,minima:array<tinyint>>").asNondeterministic()
    sketched = documents.select(F.col("doc_id").alias("id"), sketches(F.col("text")).alias("sketch"))
    prints = materialize(sketched.select("id", "sketch.*"), "sketches")
    copies = materialize(prints.where("content IS NOT NULL").groupBy("content").agg(
        F.min_by(F.struct("id", "length", "bands", "minima"), "id").alias("first")), "distinct-texts")
    members = copies.select(F.col("first.id").alias("id"), F.posexplode("first.bands").alias("band", "key"))
    # short keys follow those of the bands, in no order that two texts would share
    members = members.withColumn("band", F.least("band", F.lit(BANDS)))
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    live = materialize(_shared_buckets(members.withColumn("root", F.col("id"))).drop("root").join(
        copies.select("first.id", "first.length", "first.minima"), "id"), "candidates")
    # all texts move once at most; what follows moves only those that share a bucket
    texts = materialize(texts.join(live.select("id").distinct(), "id", "left_semi"), "candidate-texts")

    # the same choice in every band, so a group that shares many buckets has few centres
    centres = materialize(live.groupBy("band", "key").agg(
        F.min_by(F.struct("id", "minima"), F.struct(F.xxhash64("id"), "id")).alias("centre")).select(
        "band", "key", F.col("centre.id").alias("a"), F.col("centre.minima").alias("a_minima")), "centres")
    shared = F.size(F.filter(F.zip_with("minima", "a_minima", lambda x, y: x == y), lambda same: same))
    # written down first: with their size known, few pairs are sent to the texts and not the reverse
    met = live.join(centres, ["band", "key"]).where((F.col("id") != F.col("a")) & (
        (shared >= LEAST_SHARED_MINIMA) | (F.col("length") <= SHORT)))
    pairs = materialize(met.select("a", F.col("id").alias("b")).distinct(), "pairs")
    links = materialize(verified(pairs, texts, SIMILARITY), "links")
    roots = components(links)

    # a centre has met everyone in its bucket and leaves it
    rooted = live.drop("minima").join(centres.drop("a_minima"), ["band", "key"]).join(roots, "id", "left").join(
        roots.select(F.col("id").alias("a"), F.col("root").alias("centre_root")), "a", "left").where("id <> a").select(
        "id", "length", "band", "key", F.coalesce("root", "id").alias("root"), F.coalesce("centre_root", "a").alias("centre_root"))
    rest = materialize(_shared_buckets(rooted), "apart")
    if not rest.isEmpty():
        roots = components(links.union(materialize(linked_in_blocks(rest, texts, SIMILARITY), "block-links")))

    firsts = copies.select("content", F.col("first.id").alias("id")).join(roots, "id", "left").select(
        "content", F.coalesce("root", "id").alias("class_id"))
    # plain tables on both sides, so Spark can split the partition of a much copied text
    return prints.select("id", "content").join(materialize(firsts, "classes"), "content", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"))


def _shared_buckets(members: DataFrame) -> DataFrame:
    """Members of the buckets that still hold texts of different classes."""
    mixed = members.groupBy("band", "key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return members.join(mixed.select("band", "key"), ["band", "key"])


def without_near_copies(documents: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest ``doc_id``, null last, as it is."""
    rows = keyed(documents)
    found = classes(rows.select(F.col(ROW_KEY).alias("doc_id"), "row.text")).withColumnRenamed("doc_id", ROW_KEY)
    found = materialize(found.join(rows.select(ROW_KEY, "row.doc_id"), ROW_KEY), "row-classes")
    first = found.groupBy("class_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW_KEY))[ROW_KEY].alias(ROW_KEY))
    return without(rows, found.select(ROW_KEY).join(first, ROW_KEY, "left_anti"))


def document_classes(spark: SparkSession, store: str) -> DataFrame:
    """Near-duplicate class of every document of a store; the smallest id of a class stays."""
    found = classes(read_table(spark, store, "documents").select("doc_id", "text"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))
