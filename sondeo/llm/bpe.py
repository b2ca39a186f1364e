"""Byte-level BPE: texts to token ids and back, exactly as rank merging gives them.

A rank file lists every token's bytes and its id, which is also its merge
rank. A text is first cut by ``SPLIT_PATTERN``; each piece is encoded on its
own. Merging pair by pair is quadratic in the piece, so a piece is instead
walked once: an Aho-Corasick automaton over the vocabulary (bytes written as
Latin-1 characters) finds the longest token that starts at a byte, which is
tried before its shorter prefixes, and a token may follow another only if merging the bytes of those
two alone gives back the same two. A run of tokens that agree pairwise is the
merge result, so the first complete run is the answer; byte positions that lead
nowhere are remembered and never tried twice.

Null texts are encoded as empty ones: no tokens, no bytes. No text is cut,
however long it is.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.session import ship_package
from sondeo.sources.tables import read_table

# Contractions, words, numbers and other runs, each with one leading space, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pieces whose ids a Python worker remembers; all are forgotten once it is full.
REMEMBERED_PIECES = 300_000
# Pairs of tokens whose compatibility it remembers.
REMEMBERED_PAIRS = 1 << 18
# Longer pieces hardly ever come back.
LONGEST_REMEMBERED = 48
# Texts beyond this many characters are split lazily to bound memory.
LAZY_SPLIT_CHARS = 1_000_000


class TokenTable:
    """Bytes of every token of a rank file, all that decoding takes."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in lines}

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class BytePairCodec(TokenTable):
    """Encoder and decoder for one rank file; also a map from piece to ids."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__(rank_file)
        self.ranks = {token: rank for rank, token in self.tokens.items()}
        self.sizes = {rank: len(token) for token, rank in self.ranks.items()}
        self.shorter = {rank: self._longest_prefix(token) for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.longest = max(map(len, self.ranks))
        self.may_follow = lru_cache(maxsize=REMEMBERED_PAIRS)(self._may_follow)
        self.pieces = _Remembered(self.encode_piece)

    def _longest_prefix(self, token: bytes) -> int:
        """Rank of the longest shorter token that ``token`` starts with, -1 if none."""
        return next((self.ranks[token[:end]] for end in range(len(token) - 1, 0, -1)
                     if token[:end] in self.ranks), -1)

    def merge(self, data: bytes) -> list[int]:
        """Plain rank merging; only ever used on the bytes of two tokens."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _may_follow(self, left: int, right: int) -> bool:
        return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8")
        if data in self.ranks:
            return (self.ranks[data],)
        letters, longest = data.decode("latin-1"), self.automaton.iter_long
        sizes, shorter, may_follow = self.sizes, self.shorter, self.may_follow
        path: list[int] = []
        hopeless = bytearray(len(data) + 1)
        # a search reads all that it is given, so a long piece is given in stretches of the longest token
        reach = self.longest if len(letters) > self.longest else 0
        at, token = 0, next(longest(letters[:reach or None]))[1]
        while at < len(data):
            if token < 0:  # nothing fits here: give up the token before and try a shorter one
                if not path:
                    raise ValueError("the vocabulary lacks a byte of the text")
                hopeless[at] = 1
                token = path.pop()
                at -= sizes[token]
            elif not hopeless[at + sizes[token]] and (not path or may_follow(path[-1], token)):
                path.append(token)
                at += sizes[token]
                if at < len(data):
                    token = next(longest(letters[at:at + reach]) if reach else longest(letters, at))[1]
                continue
            token = shorter[token]
        return tuple(path)

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        if len(text) > LAZY_SPLIT_CHARS:
            pieces = (found.group() for found in self.split.finditer(text))
        else:
            pieces = self.split.findall(text)
        return np.fromiter(chain.from_iterable(map(self.pieces.__getitem__, pieces)), np.int32)


class _Remembered(dict):
    """Values by key, worked out on first use, with a bound on how many stay."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[key] = value
        return value


@lru_cache(maxsize=1)
def _codec(rank_file: bytes) -> BytePairCodec:
    return BytePairCodec(rank_file)


@lru_cache(maxsize=1)
def _token_table(rank_file: bytes) -> TokenTable:
    return TokenTable(rank_file)


def _encoded(codec: BytePairCodec, texts: pa.Array) -> pa.Array:
    """Token ids of every text; null ones count as empty."""
    ends, values = [0], bytearray()  # one growing buffer: a batch may hold millions of ids
    for text in texts:
        ids = codec.encode(text.as_py())
        values += ids.tobytes()
        ends.append(ends[-1] + len(ids))
    ids = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)


def _decoded(table: TokenTable, rows: pa.Array) -> pa.Array:
    """Bytes that every list of ids stands for; none for a null one."""
    ends, values = np.zeros(len(rows) + 1, np.int32), bytearray()
    for place, row in enumerate(rows, start=1):
        if row.is_valid:
            values += table.decode(row.values.to_numpy(zero_copy_only=False).tolist())
        ends[place] = len(values)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def encoder(spark: SparkSession, rank_path: str):
    """A column function from text to ``array<int>`` token ids."""
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(_read(rank_path))

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return _encoded(_codec(ranks.value), texts)

    # kept apart from what reads the ids, or a plan that uses them twice would encode twice
    return token_ids.asNondeterministic()


def decoder(spark: SparkSession, rank_path: str):
    """A column function from token ids to the bytes they stand for."""
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(_read(rank_path))

    @F.arrow_udf("binary")
    def token_bytes(rows: pa.Array) -> pa.Array:
        return _decoded(_token_table(ranks.value), rows)

    return token_bytes


def recoder(spark: SparkSession, rank_path: str):
    """A column function from text to ``struct<token_ids, decoded>``: the ids, and the bytes decoded from them.

    One Python worker does both, where ``encoder`` and ``decoder`` in one plan take two.
    """
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(_read(rank_path))

    @F.arrow_udf("struct<token_ids:array<int>,decoded:binary>")
    def recoded(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        ids = _encoded(codec, texts)
        return pa.StructArray.from_arrays([ids, _decoded(codec, ids)], ["token_ids", "decoded"])

    return recoded.asNondeterministic()


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def ranks_path(name: str = MULTILINGUAL_RANKS, folder: str | None = None) -> str:
    """Path of a rank file in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256)


def round_trip(documents: DataFrame, rank_path: str, with_ids: bool = False) -> DataFrame:
    """Encode every text, decode the ids again and return digests of both.

    A row per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``, and
    with ``with_ids`` also ``token_ids``. Nothing is shuffled.
    """
    recode = recoder(documents.sparkSession, rank_path)
    encoded = documents.select("doc_id", recode(F.col("text")).alias("recoded")).select("doc_id", "recoded.*")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        id_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *(["token_ids"] if with_ids else []),
    )


def tokenised_documents(spark: SparkSession, store: str) -> DataFrame:
    """Token counts and round-trip digests of every document of a store."""
    return round_trip(read_table(spark, store, "documents"), ranks_path())
