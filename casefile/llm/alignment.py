"""Which tokens of two tokenizers stand for the same text, and how often in a corpus.

Both tokenizers cut a text into bytes, so their tokens can be laid over one another. Most
tokens of one cover exactly a token of the other with the same bytes. A table made from the
vocabularies names that partner, and a vector as long as the vocabulary counts the documents
that hold the two linked. Only links between tokens of different bytes are counted as pairs.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from casefile.llm.bpe import SPACE
from casefile.llm.lexicon import Vocabulary
from casefile.llm.storage import stored

# A text is cut before a plain space that follows a letter or sign; there both tokenizers begin a token.
OTHER_SPACE = SPACE.replace(" ", "", 1)
PART = re.compile(f"[{SPACE}]*[^{SPACE}]+(?:[{OTHER_SPACE}][{SPACE}]*[^{SPACE}]*)*|[{SPACE}]+")
IDS = 1 << 16
PORTION_BYTES = 1 << 19
LINK_BYTES = 1 << 22
FREQUENT_PAIRS = 1 << 18


class Aligner:
    """Lays the tokens of a byte-level BPE (a ``tokenizers`` file) over those of a sentencepiece model."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = Vocabulary(a_path, special=False), SentencePieceProcessor(model_file=b_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if max(len(self.a.lengths), len(pieces)) > IDS or any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("needs ids below 65536 and pieces that hold spaces only at their start")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_lengths = np.array([len(b) for b in self.b_bytes])
        by_bytes = {self.b_bytes[i]: i for i in sorted(range(len(pieces)), key=lambda i: not self.b.is_byte(i))}
        self.same = np.full(IDS, IDS)
        for i, own in self.a.bytes_of.items():
            self.same[i] = by_bytes.get(own, IDS)
        self.names = np.array([f"{i}{end}" for end in (",", "|", ";", "") for i in range(IDS)], object)

    def align(self, texts: list[str]) -> Iterator[tuple[int, str, bytes]]:
        """For each text: both numbers of tokens (a's times 2**32), the groups, and the links as 32-bit integers, a-id first."""
        parts = [PART.findall(" " + text) if text else [] for text in texts]
        known = self._learn(list(set().union(*parts)))
        for own in parts:
            found = [known.get(word) for word in own]
            if not found or None in found:  # the pieces don't give back the text
                yield 0, "", b""
                continue
            sizes, groups, links = zip(*found)
            yield sum(sizes), ";".join(groups), b"".join(links)

    def _learn(self, words: list[str]) -> dict[str, tuple[int, str, bytes]]:
        pieces = self.b.encode([word[1:] for word in words], num_threads=1)  # the model puts a space before each
        pieces = [own if word != " " else [self.b.piece_to_id("▁")] for word, own in zip(words, pieces)]
        given_back = lambda lists: b"".join(map(self.b_bytes.__getitem__, chain(*lists)))
        if given_back(pieces) != "".join(words).encode():
            whole = [(word, own) for word, own in zip(words, pieces) if given_back([own]) == word.encode()]
            words, pieces = [word for word, _ in whole], [own for _, own in whole]
        if not words:
            return {}
        ids = self.a.encode_words(words)
        a, b = np.frombuffer(b"".join(map(ids.__getitem__, words)), "<u4").astype(np.int64), np.fromiter(chain(*pieces), np.int64)
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b_lengths[b])
        stops = np.cumsum([len(word.encode()) for word in words])

        # Between two ends of any tokens lies one token of each side: a link.
        both = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        twice = both[1:] == both[:-1]
        ends, cuts = both[np.append(~twice, True)], both[1:][twice]
        links = (a[np.searchsorted(a_ends, ends)] << 16 | b[np.searchsorted(b_ends, ends)]).astype("<u4").tobytes()
        link_stops = (4 * np.searchsorted(ends, stops) + 4).tolist()

        # Tokens in order of their groups, side a first, each with the sign that follows it.
        side = np.concatenate([2 * np.searchsorted(cuts, a_ends), 2 * np.searchsorted(cuts, b_ends) + 1])
        order = np.argsort(side, kind="stable")
        side, tokens = side[order], np.concatenate([a, b])[order]
        sign = np.where(np.diff(side, append=-1) == 0, 0, np.where(side % 2 == 0, 1, 2))
        token_stops = np.searchsorted(side, 2 * np.searchsorted(cuts, stops) + 1, "right")
        sign[token_stops - 1] = 3
        names, token_stops = self.names[sign * IDS + tokens].tolist(), token_stops.tolist()
        n_a, n_b = (np.diff(np.searchsorted(side_ends, stops), prepend=-1) for side_ends in (a_ends, b_ends))
        return dict(zip(words, zip((n_a << 32 | n_b).tolist(), ["".join(names[i:j]) for i, j in zip([0, *token_stops], token_stops)],
                                   [links[i:j] for i, j in zip([0, *link_stops], link_stops)])))


@lru_cache(maxsize=1)
def _aligner(a_name: str, b_name: str) -> Aligner:
    return Aligner(SparkFiles.get(a_name), SparkFiles.get(b_name))


def align(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of each text by both tokenizers, in the smallest groups that cover the same bytes.

    Returns one row per input row: ``id_col, n_a, n_b, groups`` such as ``a1,a2|b1;a3|b2,b3``, and its
    links, the pairs of tokens that overlap: ``same`` holds the a-ids of links whose b-token has
    the same bytes (unsigned 16-bit integers), ``pairs`` all others (32 bits, a-id first). A text
    that is null or empty, or that the tokens don't give back whole, has no tokens.
    """
    for path in (a_path, b_path):
        docs.sparkSession.sparkContext.addFile(path)
    names = [path.rsplit("/", 1)[-1] for path in (a_path, b_path)]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _portions(batches, [1], PORTION_BYTES):
            aligner = _aligner(*names)
            sizes, groups, links = zip(*aligner.align(part.column(1).to_pylist()))
            tokens, pairs = np.array(sizes, np.int64), np.frombuffer(b"".join(links), "<u4")
            row, same = np.repeat(np.arange(len(links)), [len(own) // 4 for own in links]), aligner.same[pairs >> 16] == (pairs & 0xFFFF)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(tokens >> 32), pa.array(tokens & 0xFFFFFFFF), pa.array(groups, pa.string()),
                 _binary((pairs[same] >> 16).astype("<u2"), row[same], len(links)), _binary(pairs[~same], row[~same], len(links))],
                [id_col, "n_a", "n_b", "groups", "same", "pairs"])

    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))
    return rows.mapInArrow(aligned, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_a bigint, n_b bigint, groups string, same binary, pairs binary")


def _portions(batches: Iterator[pa.RecordBatch], columns: list[int], most: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in portions whose ``columns`` hold about ``most`` bytes, or one longer row."""
    for batch in batches:
        sizes = np.cumsum(sum(pc.binary_length(batch.column(c)).to_numpy().astype(np.int64) for c in columns))
        cuts = (np.flatnonzero(np.diff(sizes // most)) + 1).tolist()
        for start, stop in zip([0, *cuts], [*cuts, len(sizes)] if len(sizes) else []):
            yield batch.slice(start, stop - start)


def _binary(numbers: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """A binary column of the numbers of each row."""
    offsets = np.searchsorted(row, np.arange(rows + 1)) * numbers.itemsize
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(numbers.tobytes())])


def _flat(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a binary column one after another, and the row of each."""
    rows = column.to_pylist()
    found = np.frombuffer(b"".join(rows), kind).astype(np.int64)
    return found, np.repeat(np.arange(len(rows)), [len(row) // int(kind[-1]) for row in rows])


def _documents(rows: DataFrame, column: str, kind: str) -> DataFrame:
    """In how many rows each number in a binary column occurs: ``number, n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches, [0], LINK_BYTES):
            numbers, row = _flat(batch.column(0), kind)
            found, n = np.unique(np.unique(row << 32 | numbers) & 0xFFFFFFFF, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["number", "n"])

    return rows.select(column).mapInArrow(count, "number bigint, n bigint").groupBy("number").agg(F.sum("n").alias("n"))


def _vector(counts: DataFrame) -> np.ndarray:
    """At most 65,536 counts as a vector on the driver."""
    found = counts.toPandas()
    vector = np.zeros(IDS, np.int64)
    vector[found["number"].to_numpy(np.int64)] = found["n"]
    return vector


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace the links of ``align`` by ``n_links, n_best, count_sum``.

    A link counts the documents that hold its two tokens linked; ``count_sum`` adds that up over a
    row's links, and ``n_best`` tells for how many of them no other partner of the a-token counts
    more. The counts of the most frequent pairs fit a table of fixed size that all tasks hold, so
    only links of rarer pairs are joined with their counts, and no common pair crowds one task.
    """
    send = aligned.sparkSession.sparkContext.broadcast
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    pairs = stored(_documents(rows, "pairs", "<u4"), "token-pairs")
    same = _vector(_documents(rows, "same", "<u2"))
    best = np.maximum(same, _vector(pairs.groupBy(F.shiftright("number", 16).alias("number")).agg(F.max("n").alias("n"))))
    top = pairs.orderBy(F.desc("n"), "number").limit(FREQUENT_PAIRS).toPandas().sort_values("number")
    held = send((same, best, top["number"].to_numpy(np.int64), top["n"].to_numpy(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, best, numbers, counts = held.value
        for batch in _portions(batches, [1, 2], LINK_BYTES):
            a, row = _flat(batch.column(1), "<u2")
            pair, pair_row = _flat(batch.column(2), "<u4")
            at = np.searchsorted(numbers, pair)
            frequent = at < len(numbers)
            frequent[frequent] = numbers[at[frequent]] == pair[frequent]
            a, row, n = (np.concatenate(x) for x in ((a, pair[frequent] >> 16), (row, pair_row[frequent]), (same[a], counts[at[frequent]])))
            total = lambda weight: pa.array(np.bincount(row, weight, batch.num_rows).astype(np.int64))
            stops = np.searchsorted(pair_row[~frequent], np.arange(batch.num_rows + 1)).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(stops), pa.array(pair[~frequent]))
            yield pa.RecordBatch.from_arrays([batch.column(0), total(n == best[a]), total(n), rare], ["_row", "n_best", "count_sum", "rare"])

    scored = rows.select("_row", "same", "pairs").mapInArrow(score, "_row bigint, n_best bigint, count_sum bigint, rare array<bigint>")
    bests = send(best)

    @F.pandas_udf("bigint")
    def best_of(a):
        return a.map(lambda i: int(bests.value[i]))

    counted = pairs.select("number", "n", (F.col("n") == best_of(F.shiftright("number", 16))).cast("bigint").alias("best"))
    rare = scored.select("_row", F.explode("rare").alias("number")).join(counted, "number").select("_row", F.col("best").alias("n_best"), F.col("n").alias("count_sum"))
    sums = scored.drop("rare").union(rare).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    n_links = (F.octet_length("same") / 2 + F.octet_length("pairs") / 4).cast("bigint")
    return rows.withColumn("n_links", n_links).drop("same", "pairs").join(sums, "_row").drop("_row")
