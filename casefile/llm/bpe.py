"""Byte-level BPE encoding and decoding with numpy.

A text is cut into pieces by the tokenizer's split pattern. Distinct pieces of similar
length form a padded matrix of token ids, in which every row merges its leftmost pair of
lowest rank in each round, until no row has a pair left.
"""

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space in Unicode. No piece goes on past the end of a word into white space, so a
# text may be cut there, and each white space kept with the word after it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
PAD, NONE = 0xFFFFFFFF, 0xFFFFFFFF
MATRIX_CELLS = 1 << 18
PORTION_CHARS = 1 << 20
CACHED_CHUNKS = 200_000


def portions(texts: list[str], most: int) -> Iterator[list[str]]:
    """Runs of whole texts with about ``most`` characters each."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size > most:
            yield part
            part, size = [], 0
    yield part


class PairTable:
    """Open-addressed hash table from a pair of token ids to the id of their merge."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(len(merged) * 4).bit_length())
        self.keys = np.full(1 << self.bits, ~np.uint64(0))
        self.values = np.full(1 << self.bits, NONE, np.uint32)
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == ~np.uint64(0)
            first = np.unique(np.where(free, slots, -1), return_index=True)[1]
            placed = np.zeros(len(keys), bool)
            placed[first] = free[first]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], (slots[~placed] + 1) % len(self.keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, which is also its rank; NONE where there is none."""
        keys = left.astype(np.uint64) << np.uint64(32) | right
        slots = self._slots(keys)
        found = self.keys[slots]
        result = np.where(found == keys, self.values[slots], NONE)
        open_ = np.flatnonzero((found != keys) & (found != ~np.uint64(0)))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self.keys)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            result[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (found != ~np.uint64(0))]
        return result


class BytePairEncoder:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.uint32)
        pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.pairs = PairTable(*np.array(pairs, np.uint32).reshape(-1, 3).T)
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        for part in portions(texts, PORTION_CHARS):
            chunks = [CHUNK.findall(text) for text in part]
            if len(self.known) > CACHED_CHUNKS:
                self.known.clear()
            self._learn(list(set().union(*chunks) - self.known.keys()))
            for words in chunks:
                yield b"".join(map(self.known.__getitem__, words))

    def _learn(self, chunks: list[str]) -> None:
        pieces = [self.split(chunk) for chunk in chunks]
        buckets: dict[int, list[str]] = {}
        for piece in set().union(*pieces):
            buckets.setdefault(len(piece.encode()).bit_length(), []).append(piece)
        ids: dict[str, bytes] = {}
        for size, rows in buckets.items():
            step = max(1, MATRIX_CELLS >> size)
            for at in range(0, len(rows), step):
                ids.update(zip(rows[at:at + step], self._merge([piece.encode() for piece in rows[at:at + step]])))
        self.known.update((chunk, b"".join(map(ids.__getitem__, own))) for chunk, own in zip(chunks, pieces))

    def _merge(self, bodies: list[bytes]) -> list[bytes]:
        lengths = np.array([len(b) for b in bodies])
        ids = np.full((len(bodies), lengths.max() + 1), PAD, np.uint32)
        ids[np.arange(ids.shape[1]) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(bodies), np.uint8)]
        ranks = self.pairs.merge_of(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        rows, done = np.arange(len(bodies)), [b""] * len(bodies)
        while len(rows):
            best = ranks.argmin(1)
            merged = ranks[np.arange(len(rows)), best]
            ready = merged == NONE
            if ready.any():
                whole, width = ids[ready].astype("<u4").tobytes(), 4 * ids.shape[1]
                for i, (row, n) in enumerate(zip(rows[ready].tolist(), lengths[ready].tolist())):
                    done[row] = whole[i * width:i * width + 4 * n]
                rows, ids, ranks, best, merged, lengths = (x[~ready] for x in (rows, ids, ranks, best, merged, lengths))
                if not len(rows):
                    break
            each = np.arange(len(rows))
            ids[each, best] = merged
            ids, ranks, lengths = _without(ids, best + 1), _without(ranks, best), lengths - 1
            for side in (best - 1, best):  # the pairs on both sides of the merged one
                near = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                ranks[near, side[near]] = self.pairs.merge_of(ids[near, side[near]], ids[near, side[near] + 1])
        return done

    def decode(self, ids: bytes) -> bytes:
        """The bytes that little-endian unsigned 32-bit ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _without(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
    """``matrix`` less one cell of each row."""
    keep = np.ones(matrix.shape, bool)
    keep[np.arange(len(matrix)), column] = False
    return matrix[keep].reshape(len(matrix), -1)


@lru_cache(maxsize=2)
def _encoder(name: str) -> BytePairEncoder:
    return BytePairEncoder(SparkFiles.get(name))


def _shipped(spark: SparkSession, path: str) -> str:
    """Send a rank file, whose size is that of its vocabulary, to all executors."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """Token ids of a text column as binary: little-endian unsigned 32-bit integers.

    Null counts as empty, which gives no ids. Text that looks like a special token is
    ordinary text.
    """
    name = _shipped(spark, ranks_path)

    @F.pandas_udf("binary")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series(list(_encoder(name).encode(series.tolist())), dtype=object)

    return encoded.asNondeterministic()(F.coalesce(text, F.lit("")))  # else Spark encodes once for each use


def round_trip(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """A struct of the ``ids`` that ``encode`` gives and the bytes ``decoded`` from them, by one Python worker."""
    name = _shipped(spark, ranks_path)

    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in batches:
            ids = list(_encoder(name).encode(series.tolist()))
            yield pd.DataFrame({"ids": ids, "decoded": list(map(_encoder(name).decode, ids))})

    return both.asNondeterministic()(F.coalesce(text, F.lit("")))


def decode(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The UTF-8 bytes that a column of ``encode`` stands for; null gives none."""
    name = _shipped(spark, ranks_path)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            yield pd.Series([_encoder(name).decode(ids) for ids in series], dtype=object)

    return decoded.asNondeterministic()(F.coalesce(ids, F.lit(b"")))
