"""A compact file format for token ids: interleaved range asymmetric numeral systems.

Documents are cut into blocks in order of their ids. All blocks share one table of id
frequencies. A block spreads its ids over parallel lanes and holds their final states, so
each block decodes on its own, and a checksum guards it. Files are Parquet: ``blocks`` with
the coded ids, ``places`` with the number of ids before each block, and ``frequencies``.
"""

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casefile.llm.bpe import portions
from casefile.llm.lexicon import byte_letters
from casefile.llm.storage import stored

SCALE = 20
LOW = np.uint64(1 << 31)
LANES = 2048
BLOCK_IDS = 1 << 19
PORTION_CHARS = 1 << 20
CACHED_WORDS = 200_000
SLICE_WORDS = 4096
# A private character that stands for a word with other than Latin characters, and its id.
MARK, PLACE = "\ue000", 1 << 16
# Characters up to Latin Extended-B, less the null character and the one letter that has two in lower case.
NOT_LATIN = re.compile("[^\x01-\u012f\u0131-\u024f]").search
SPACE, SINGLE, OTHER, LETTER = range(4)
LATIN = [chr(code) for code in range(0x250)]
KINDS = np.array([SPACE if c in "\t\n\v\f\r \x85\xa0" else LETTER if c.isalpha() else SINGLE if c.isnumeric() or c == "\0" else OTHER for c in LATIN], np.uint8)
LOWER = np.array([ord(MARK), *(ord(c.lower()[0]) for c in LATIN[1:])], "<u4")
BLOCK = "part int, block int, doc_ids array<bigint>, lengths array<bigint>, ids binary"
CODED = "part int, block int, doc_ids array<bigint>, lengths array<bigint>, states binary, words binary, crc32 bigint"


class Frequencies:
    """Shares of 2**SCALE for each id that occurs, by largest remainder of its count."""

    def __init__(self, counts: np.ndarray):
        seen = np.flatnonzero(counts)
        room = (1 << SCALE) - len(seen)
        exact = counts[seen] * (room / max(1, counts.sum()))
        share = np.floor(exact).astype(np.int64)
        if len(seen):
            share[np.argsort(share - exact, kind="stable")[:room - share.sum()]] += 1
        self.share = np.zeros(len(counts), np.uint64)
        self.share[seen] = share + 1
        self.start = np.concatenate([[0], np.cumsum(self.share)[:-1]]).astype(np.uint64)
        self.slots = np.repeat(np.arange(len(counts), dtype=np.uint16), self.share.astype(np.int64))


def compress(ids: np.ndarray, table: Frequencies) -> tuple[bytes, bytes]:
    """Final lane states and 32-bit words of a block of ids."""
    state, words = np.full(LANES, LOW), []
    for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
        part = ids[at:at + LANES]
        x, share = state[:len(part)], table.share[part]
        full = x >= share << np.uint64(63 - SCALE)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> np.uint64(32), x)
        quotient = x // share
        state[:len(part)] = (quotient << np.uint64(SCALE)) + (x - quotient * share) + table.start[part]
    return state.astype("<u8").tobytes(), b"".join(w.tobytes() for w in reversed(words))


def expand(states: bytes, words: bytes, n: int, table: Frequencies) -> np.ndarray:
    """The ``n`` ids of a compressed block."""
    state, stream, read = np.frombuffer(states, "<u8").copy(), np.frombuffer(words, "<u4"), 0
    ids = np.empty(n, np.uint16)
    for at in range(0, n, LANES):
        x = state[:min(LANES, n - at)]
        slot = x & np.uint64((1 << SCALE) - 1)
        part = ids[at:at + LANES] = table.slots[slot]
        x = table.share[part] * (x >> np.uint64(SCALE)) + slot - table.start[part]
        short = np.flatnonzero(x < LOW)
        x[short] = x[short] << np.uint64(32) | stream[read:read + len(short)]
        read += len(short)
        state[:len(x)] = x
    return ids


class WordEncoder:
    """Ids of texts by a word-level tokenizer, as little-endian unsigned 16-bit integers.

    The tokenizer lower-cases, cuts texts into runs of letters, single digits and runs of
    other characters, and merges within each. Latin text is cut by array operations and
    merged in one call, with a null character for the end of each piece. Words with other
    characters go to the tokenizer itself, some thousands at a time, as its results take much
    memory; their ids are kept for later texts, and a mark holds their place in the Latin text.
    The strings of special tokens are ordinary text.
    """

    def __init__(self, path: str):
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.tokenizer.encode_special_tokens = True
        vocabulary, byte_of = self.tokenizer.get_vocab(with_added_tokens=False), byte_letters()
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids of this tokenizer need more than 16 bits")
        ranks = {bytes(map(byte_of.__getitem__, token.removesuffix("</w>"))) + b"\0" * token.endswith("</w>"): i for token, i in vocabulary.items()}
        self.merge = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={MARK + "\0": PLACE}).encode_to_numpy

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for part in portions(texts, PORTION_CHARS):
            odd = [[word for word in text.replace("\n", " ").split(" ") if NOT_LATIN(word)] if NOT_LATIN(text) else [] for text in part]
            if len(self.known) > CACHED_WORDS:
                self.known = {}
            new = list(set().union(*odd) - self.known.keys())
            for at in range(0, len(new), SLICE_WORDS):
                few = new[at:at + SLICE_WORDS]
                for word, found in zip(few, self.tokenizer.encode_batch_fast(few, add_special_tokens=False)):
                    self.known[word] = np.array(found.ids, "<u2").tobytes()
            for text, own in zip(part, odd):
                if own:
                    text = " ".join("\0" if NOT_LATIN(word) else word for word in text.replace("\n", " ").split(" "))
                yield self._merged(text, own)

    def _merged(self, text: str, odd: list[str]) -> bytes:
        """Ids of a Latin text in which null characters stand for the words ``odd``."""
        found, odd, at = [], iter(odd), 0
        while at < len(text):
            stop = text.find(" ", at + PORTION_CHARS) + 1 or len(text)
            ids = self.merge(end_pieces(text[at:stop]), allowed_special="all")
            start = 0
            for place in np.flatnonzero(ids == PLACE).tolist():
                found += ids[start:place].astype("<u2").tobytes(), self.known[next(odd)]
                start = place + 1
            found.append(ids[start:].astype("<u2").tobytes())
            at = stop
        return b"".join(found)


def end_pieces(text: str) -> str:
    """The lower-case pieces of a Latin text, each with a null character after it."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kind, codes = KINDS[codes], LOWER[codes]
    ends = np.append(kind[1:] != kind[:-1], True) | (kind == SINGLE)
    # An apostrophe on its own takes the ending after it: 's 't 'm 'd 're 've 'll.
    for i in np.flatnonzero((codes == ord("'")) & ends & np.append(True, kind[:-1] != OTHER)).tolist():
        ending = codes[i + 1:i + 3].tobytes().decode("utf-32-le")
        size = 1 if ending[:1] in ("s", "t", "m", "d") else 2 if ending in ("re", "ve", "ll") else 0
        if size:
            ends[i], ends[i + size] = False, True
    shown = kind != SPACE
    widths = 1 + ends[shown]
    pieces = np.repeat(codes[shown], widths)
    pieces[(np.cumsum(widths) - 1)[widths == 2]] = 0
    return pieces.tobytes().decode("utf-32-le")


@lru_cache(maxsize=1)
def _encoder(name: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(name))


def token_blocks(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Blocks of whole documents in ascending order of ids, ``end_id`` after each document."""
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name, end = tokenizer_path.rsplit("/", 1)[-1], np.array([end_id], "<u2").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, ids, bodies, held = TaskContext.get().partitionId(), 0, [], [], 0

        def row():
            columns = [[part], [block], [ids], [[len(b) // 2 for b in bodies]], [b"".join(bodies)]]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["part", "block", "doc_ids", "lengths", "ids"])

        for batch in batches:
            for doc_id, body in zip(batch.column(0).to_pylist(), _encoder(name).encode(batch.column(1).to_pylist())):
                ids.append(doc_id)
                bodies.append(body + end)
                held += len(bodies[-1]) // 2
                if held >= BLOCK_IDS:
                    yield row()
                    block, ids, bodies, held = block + 1, [], [], 0
        if ids:
            yield row()

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(cut, BLOCK)


def count_ids(blocks: DataFrame) -> np.ndarray:
    """How often each 16-bit id occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total += np.bincount(np.frombuffer(ids.as_buffer(), "<u2"), minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])

    found = blocks.select("ids").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << 16, np.int64)
    counts[found["token"].to_numpy(np.int64)] = found["n"]
    return counts


def write(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them to the new folder ``path``. A null text counts as
    empty and gives the end id alone; rows without an id come first."""
    blocks = stored(token_blocks(docs, tokenizer_path, end_id, id_col, text_col), "token-blocks")
    counts = count_ids(blocks)
    table = Frequencies(counts)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids = np.frombuffer(batch.column(4)[i].as_buffer(), "<u2")
                states, words = compress(ids, table)
                rest = [pa.array([x], t) for x, t in ((states, pa.binary()), (words, pa.binary()), (zlib.crc32(ids), pa.int64()))]
                yield pa.RecordBatch.from_arrays([*(c.slice(i, 1) for c in batch.columns[:4]), *rest], ["part", "block", "doc_ids", "lengths", "states", "words", "crc32"])

    spark = docs.sparkSession
    blocks.mapInArrow(code, CODED).write.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda n, x: n + x).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))  # a row for each written partition
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.orderBy("part")).alias("parts_before"))
    places = sizes.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("before"))
    places.join(parts, "part").select("part", "block", (F.col("before") + F.col("parts_before")).alias("start")).write.parquet(f"{path}/places")
    seen = np.flatnonzero(counts)
    spark.createDataFrame([(int(i), int(counts[i])) for i in seen], "token int, n bigint").coalesce(1).write.parquet(f"{path}/frequencies")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder that ``write`` made: ``doc_id, part, block, behind, ids`` for each document.

    ``ids`` are little-endian unsigned 32-bit integers, and ``behind`` counts the ids before
    them in their block. A block that fails its checksum raises an error.
    """
    counts = np.zeros(1 << 16, np.int64)
    for row in spark.read.parquet(f"{path}/frequencies").collect():  # at most 2**16 rows
        counts[row.token] = row.n
    table = Frequencies(counts)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block, doc_ids, lengths, states, words, crc in zip(*(c.to_pylist() for c in batch.columns)):
                ids = expand(states, words, sum(lengths), table)
                if zlib.crc32(ids) != crc:
                    raise ValueError(f"checksum of block {block} of part {part} does not match")
                ends = np.cumsum(lengths)
                bodies = [ids[end - n:end].astype("<u4").tobytes() for end, n in zip(ends, lengths)]
                columns = [doc_ids, [part] * len(ends), [block] * len(ends), ends - lengths, bodies]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "part", "block", "behind", "ids"])

    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    columns = ["part", "block", "doc_ids", "lengths", "states", "words", "crc32"]
    return spark.read.parquet(f"{path}/blocks").select(columns).mapInArrow(decode, "doc_id bigint, part int, block int, behind bigint, ids binary")


def with_start(rows: DataFrame, path: str) -> DataFrame:
    """Replace ``part, block, behind`` by ``start``: the number of ids in all earlier documents.

    The rows move through a join, so reduce ``ids`` to what you need before.
    """
    places = rows.sparkSession.read.parquet(f"{path}/places").withColumnRenamed("start", "_start")
    return rows.join(places, ["part", "block"]).withColumn("start", F.col("_start") + F.col("behind")).drop("part", "block", "behind", "_start")
