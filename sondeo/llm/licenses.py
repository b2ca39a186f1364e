"""Licence texts and notices inside documents.

Every text is read in overlapping windows of several lengths. A window's MinHash
bands are looked up among those of the licence templates, cut into windows of the
same length at every word, so a copied stretch meets its equal: unchanged it agrees
in every band, and at a similarity of 0.8 it agrees in one of eight with more than
99.9%. Each template found is then verified exactly: the share of its shingles that
the document contains. Where templates claim the same words, the fullest match
stays.

Words are lower-cased runs of letters and digits, and shingles have five. Null and
empty texts hold no licence. A template needs five words.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.llm.license_notices import NOTICES, templates as all_templates
from sondeo.session import ship_package
from sondeo.sources.tables import read_table

WORD = re.compile(r"[^\W_]+")
SHINGLE_WORDS = 5
CONTAINED = 0.8
# Window lengths in shingles; each window is made of the shorter ones.
WINDOWS = (1, 4, 16, 64)
BANDS = 8
ROWS = 2
REMEMBERED_WORDS = 300_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.random.default_rng(4).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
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
    """Hashes of the five-word shingles in text order."""
    words = WORD.findall((text or "").lower())
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    rolled = np.zeros(count, np.uint64)
    for i in range(SHINGLE_WORDS):
        rolled = _mixed(rolled * np.uint64(31) + hashes[i:i + count])
    return rolled


def window_keys(sequence: np.ndarray, stride: bool):
    """Yield, per window length, the band keys of the windows: an array per band.

    With ``stride``, windows start a quarter of their length apart, else at every shingle.
    """
    if not len(sequence):
        return
    yield 1, [sequence]  # a single shingle is its own minimum
    lowest = sequence[None, :] * _ODD[:, None]
    size = 1
    for length in WINDOWS[1:]:
        if len(sequence) < length:
            return
        while size < length:  # minima over twice the length from two neighbours
            lowest = np.minimum(lowest[:, :-size], lowest[:, size:])
            size *= 2
        chosen = lowest[:, ::length // 4] if stride else lowest
        keys = np.full(chosen[0].shape, length, np.uint64)[None, :] + np.arange(BANDS, dtype=np.uint64)[:, None]
        for row in range(ROWS):
            keys = _mixed((keys ^ chosen[row::ROWS]) * _MIX)
        yield length, list(keys)


class TemplateIndex:
    """Band keys of all templates and their shingles."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in templates]
        self.sequences = [np.unique(shingles(text)) for _, text in templates]
        keys_of, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for i, (_, text) in enumerate(templates):
            sequence = shingles(text)
            # the longest window that fits in the copy wherever a text's windows begin
            fitting = max(length for length in WINDOWS if length == 1 or 5 * length <= 4 * len(sequence))
            for length, keys in window_keys(sequence, stride=False):
                if length == fitting:
                    keys_of.append(np.unique(np.concatenate(keys)))
                    owners.append(np.full(len(keys_of[-1]), i))
        # whole licences have many keys: sorted arrays, with a key once for each of its templates
        every = np.concatenate(keys_of)
        order = np.argsort(every, kind="stable")
        self.keys, self.templates = every[order], np.concatenate(owners)[order]

    def candidates(self, sequence: np.ndarray) -> set[int]:
        met: set[int] = set()
        for _, bands in window_keys(sequence, stride=True):
            asked = np.concatenate(bands)
            place = np.minimum(np.searchsorted(self.keys, asked), len(self.keys) - 1)
            hits = np.unique(asked[self.keys[place] == asked])
            for start, end in zip(np.searchsorted(self.keys, hits), np.searchsorted(self.keys, hits, side="right")):
                met.update(self.templates[start:end].tolist())
        return met

    def scan(self, text: str | None) -> list[dict]:
        sequence = shingles(text)
        if not len(sequence) or not len(self.keys):
            return []
        matches = []
        for i in self.candidates(sequence):
            at = np.flatnonzero(np.isin(sequence, self.sequences[i]))
            contained = len(np.unique(sequence[at])) / len(self.sequences[i])
            if contained >= CONTAINED:
                matches.append((-contained, -len(self.sequences[i]), i, set(at.tolist())))
        kept, taken = [], set()
        for contained, _, i, at in sorted(matches, key=lambda match: match[:3]):
            if len(at & taken) * 2 < len(at):
                taken |= at
                kept.append({"license": self.names[i], "contained": -contained,
                             "first_word": min(at), "last_word": max(at) + SHINGLE_WORDS - 1})
        return kept


@lru_cache(maxsize=4)
def _index(templates: tuple[tuple[str, str], ...]) -> TemplateIndex:
    return TemplateIndex(templates)


def scanner(spark: SparkSession, templates: list[tuple[str, str]]):
    """A column function from text to the licences in it.

    The templates travel with the function: a fixed list of some hundred texts at most.
    """
    ship_package(spark)
    fixed = tuple(map(tuple, templates))
    kind = pa.list_(pa.struct([("license", pa.string()), ("contained", pa.float64()),
                               ("first_word", pa.int32()), ("last_word", pa.int32())]))

    @F.arrow_udf("array<struct<license:string,contained:double,first_word:int,last_word:int>>")
    def found_licenses(texts: pa.Array) -> pa.Array:
        index = _index(fixed)
        return pa.array([index.scan(text.as_py()) for text in texts], kind)

    return found_licenses.asNondeterministic()  # or it would run once more for each use


def scan(documents: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """A row per document and licence found: ``doc_id, license, contained, first_word, last_word``."""
    find = scanner(documents.sparkSession, templates or all_templates())
    return documents.select("doc_id", F.explode(find(F.col("text"))).alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, store: str) -> DataFrame:
    """Licences found in the documents of a store."""
    return scan(read_table(spark, store, "documents"))
