"""Near-duplicate lines across a corpus: an exact set-similarity join on their words.

Two lines match if the Jaccard similarity of their sets of words reaches a threshold. In
one fixed order of words, rare ones first, matching lines share a word of their short
prefixes. Lines first meet at those words as short sketches: each word of a line flips one
bit, so that two sketches never differ in more bits than the lines do in words. Only at
words where its sketch is close to another one does a line then bring its whole set.

Two tables of fixed size save work: one counts hashed words and gives the order, the other
tells where lines have close sketches. Full tables never lose a match.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casefile.llm.storage import stored
from casefile.llm.words import FACTOR, hashed_words

SLOTS = 1 << 22
BLOCK_LINES = 512
PORTION_BYTES = 2 << 20
GROUP_SKETCHES = 1 << 20
SKETCH_WORDS = (128, 256, np.inf)  # lines of up to so many words have sketches of 96, 192 and 384 bits
CLOSE_SLOTS = 1 << 27
WORDS_BEFORE = 2


def word_sets(body: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Number and distinct word hashes of each line that has a word."""
    for number, line in enumerate(body.split(b"\n")):
        words = hashed_words(line)[1]
        if len(words):
            yield number, np.unique(words)


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Rows of ``id, body`` in lists of about two megabytes: id, number of the first line, and lines."""
    held, size = [], 0
    for batch in batches:
        for id_, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            start = number = 0
            while start <= len(body):
                end = body.find(b"\n", start + PORTION_BYTES)
                piece = body[start:end if end >= 0 else len(body)]
                held.append((id_, number, piece))
                start, number, size = start + len(piece) + 1, number + piece.count(b"\n") + 1, size + len(piece)
                if size >= PORTION_BYTES:
                    yield held
                    held, size = [], 0
    if held:
        yield held


class LineSets:
    """The distinct words of all lines of a portion that have a word, rare words first.

    ``words`` holds the sets one after another; line ``i`` has ``sizes[i]`` words from ``starts[i]`` on.
    """

    def __init__(self, portion: list[tuple[int, int, bytes]], counts: np.ndarray):
        body = b"\n".join(piece for *_, piece in portion)
        places, words = hashed_words(body)
        line = np.searchsorted(np.flatnonzero(np.frombuffer(body, np.uint8) == 10), places)
        words = rare_first(words, counts, line)
        new = np.ones(len(words), bool)
        new[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
        self.words, line = words[new], line[new]
        self.shared = counts[self.words % np.uint64(SLOTS)] > ONCE
        self.starts = np.flatnonzero(np.diff(line, prepend=-1))
        self.sizes = np.diff(self.starts, append=len(line))
        lines = np.array([piece.count(b"\n") + 1 for *_, piece in portion])
        before = np.cumsum(lines) - lines
        owner = np.searchsorted(before, line[self.starts], side="right") - 1
        self.ids = np.array([id_ for id_, *_ in portion], np.int64)[owner]
        self.lines = (line[self.starts] - before[owner] + np.array([first for _, first, _ in portion])[owner]).astype(np.int32)

    def keys(self, shift: int) -> np.ndarray:
        """A 64-bit hash of each set."""
        if not len(self.words):
            return self.words
        return np.add.reduceat((self.words ^ self.words >> np.uint64(shift)) * FACTOR, self.starts)

    def prefixes(self, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """For each prefix word that can be in two lines, the line's place in ``sizes`` and the word's in its set."""
        length = prefix_length(self.sizes, threshold)
        line = np.repeat(np.arange(len(length)), length)
        at = np.arange(len(line)) - np.repeat(np.cumsum(length) - length, length)
        shared = self.shared[self.starts[line] + at]
        return line[shared], at[shared]

    def sketches(self, columns: int) -> np.ndarray:
        """For each set, ``columns`` of 32 bits, of which each word flips one."""
        bit = (self.words >> np.uint64(24)) % np.uint64(32 * columns)
        flip = np.uint32(1) << (bit % np.uint64(32)).astype(np.uint32)
        parts = [np.where(bit // np.uint64(32) == i, flip, np.uint32(0)) for i in range(columns)]
        return np.stack([np.bitwise_xor.reduceat(part, self.starts) for part in parts], 1)


def rarity(counts: np.ndarray) -> np.ndarray:
    """Counts on a scale of one byte, six steps for each doubling."""
    return np.minimum(6 * np.log2(1.0 + counts), 255).astype(np.uint8)


ONCE = rarity(np.ones(1))[0]


def rare_first(words: np.ndarray, counts: np.ndarray, line: np.ndarray | None = None) -> np.ndarray:
    """``words`` with rare ones first, within each line if their ascending lines are given."""
    counts = counts[words % np.uint64(SLOTS)]
    if line is None:
        return words[np.lexsort((words, counts))]
    if counts.dtype == np.uint8 and len(line) and line[-1] < 1 << 22:  # one number then holds all but the last bits of a word
        both = line.astype(np.uint64) << np.uint64(42) | counts.astype(np.uint64) << np.uint64(34) | words >> np.uint64(30)
        order = np.argsort(both)
        both, found = both[order], words[order]
        if not ((both[1:] == both[:-1]) & (found[1:] != found[:-1])).any():
            return found
    return words[np.lexsort((words, counts, line))]


def prefix_length(size, threshold: float):
    return size - np.ceil(threshold * size - 1e-9).astype(np.int64) + 1


def slot_counts(docs: DataFrame, words_of) -> np.ndarray:
    """How often the words that ``words_of`` takes from lines of texts fall in each slot."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for portion in portions(batches):
            for words in words_of(b"\n".join(piece for *_, piece in portion)):
                np.add.at(total, words % np.uint64(SLOTS), 1)
        yield from packed({0: total})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for table in batch.column(1).to_pylist():
                total += np.frombuffer(zlib.decompress(table), np.int64)
        yield from packed({0: total})

    def packed(tables: dict) -> Iterator[pa.RecordBatch]:
        for key, total in tables.items():
            body = zlib.compress(total, 1)
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.int32()), pa.array([body], pa.binary())], ["half", "counts"])

    tables = docs.select(F.lit(0).alias("id"), "body").mapInArrow(count, "half int, counts binary")
    merged = tables.repartition(8).mapInArrow(add, "half int, counts binary").collect()  # eight tables of fixed size
    return sum((np.frombuffer(zlib.decompress(r.counts), np.int64) for r in merged), np.zeros(SLOTS, np.int64))


def matching_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """Lines that match an earlier line, in a text with a smaller id or earlier in their own.

    Returns ``id, line`` (from 0) and one earlier match as ``match_id, match_line``. Lines without a
    word match nothing. Ids are whole numbers; rows without an id or text are left out.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("body")).where("id is not null and body is not null")
    send = docs.sparkSession.sparkContext.broadcast
    seen = slot_counts(rows, lambda body: [hashed_words(body)[1]])
    counts, groups = send(rarity(seen)), int(seen.sum()) // (4 * GROUP_SKETCHES) + 1

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in portions(batches):
            sets = LineSets(portion, counts.value)
            if len(sets.words):
                yield from prefix_sketches(sets, threshold, groups)

    met = rows.mapInArrow(sketch, "part int, sketches binary").groupBy("part")
    close = met.applyInArrow(lambda table: close_lines(table, threshold), "slot bigint")
    bits = close.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    table = np.zeros((CLOSE_SLOTS >> 15, 1 << 12), np.uint8)
    for row in bits.toLocalIterator():  # at most 4,096 rows of 4 kB
        table[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    near = send(table.ravel())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in portions(batches):
            sets = LineSets(portion, counts.value)
            key = sets.keys(31)
            line, at = sets.prefixes(threshold)
            slots = close_slots(key[line], sets.words[sets.starts[line] + at])
            meets = (near.value[slots >> 3] >> (slots & 7) & 1).all(0)
            times = np.bincount(line[meets], minlength=len(key))
            places = lists(times, at[meets].astype(np.int32))
            words = lists(np.where(times > 0, sets.sizes, 0), sets.words[np.repeat(times > 0, sets.sizes)].view(np.int64))
            columns = [key.view(np.int64), sets.keys(29).view(np.int64), sets.ids, sets.lines]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), places, words], ["key", "check", "id", "line", "meets", "words"])

    lines = stored(rows.mapInArrow(describe, "key bigint, check bigint, id bigint, line int, meets array<int>, words array<bigint>"), "lines")
    place, key = F.struct("id", "line"), ["key", "check"]
    first = lines.groupBy(key).agg(F.min(place).alias("match"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = lines.select(*key, "id", "line").join(first, key).where("match.id != id or match.line != line").select("id", "line", "match")

    sets = lines.where("size(words) > 0").groupBy(key).agg(F.min(place).alias("place"), F.first("meets").alias("meets"), F.first("words").alias("words"))
    posted = sets.select("key", "place", "words", F.explode("meets").alias("at")).withColumn("word", F.col("words")[F.col("at")])
    common = posted.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_LINES)
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK_LINES), F.lit(1)).cast("int")
    members = (posted.join(F.broadcast(common), "word", "left").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .groupBy("word", F.least("block", "other"), F.greatest("block", "other"))
               .agg(F.array_sort(F.collect_list(F.struct("place.id", "place.line", "at", "words"))).alias("lines")).where("size(lines) > 1").select("lines"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [m for lines in batch.column(0) for m in later_matches([tuple(x.values()) for x in lines.as_py()], threshold)]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int32()]
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "line", "match_id", "match_line"])

    similar = members.mapInArrow(verify, "id bigint, line int, match_id bigint, match_line int").select("id", "line", F.struct(F.col("match_id").alias("id"), F.col("match_line").alias("line")).alias("match"))
    return copies.union(similar).groupBy("id", "line").agg(F.min("match").alias("match")).select("id", "line", F.col("match.id").alias("match_id"), F.col("match.line").alias("match_line"))


def most_differing(a, b, threshold: float):
    """In how many words two matching sets of ``a`` and ``b`` words can differ."""
    return a + b - 2 * np.ceil(threshold * (a + b) / (1 + threshold) - 1e-9).astype(np.int64)


def close_slots(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Two slots for a line at one of its words; 32 bits of each count."""
    mixed = (key.astype(np.uint32) ^ word.astype(np.uint32) * FACTOR) * FACTOR
    return np.stack([mixed >> np.uint64(37), mixed >> np.uint64(10)]).astype(np.int64) % CLOSE_SLOTS


def lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def prefix_sketches(sets: LineSets, threshold: float, groups: int) -> Iterator[pa.RecordBatch]:
    """Rows for groups of words, with an entry for each prefix word of each different line.

    Sketches of one length serve all pairs whose longer line has a certain size.
    """
    key = sets.keys(31)
    once = np.zeros(len(key), bool)
    once[np.unique(key, return_index=True)[1]] = True
    line, at = sets.prefixes(threshold)
    line, at = line[once[line]], at[once[line]]
    word = sets.words[sets.starts[line] + at]
    before = np.zeros((len(word), WORDS_BEFORE), np.uint32)
    for i in range(1, WORDS_BEFORE + 1):
        before[i:, i - 1] = np.where(line[i:] == line[:-i], word[:-i] | np.uint64(1), np.uint64(0))
    entries = np.column_stack([word.astype(np.uint32), sets.sizes[line].astype(np.uint32), key[line].astype(np.uint32), before])
    part = (word >> np.uint64(32)) % np.uint64(groups)
    order = np.argsort(part, kind="stable")
    shortest = 0
    for length, longest in enumerate(SKETCH_WORDS):
        size = sets.sizes[line[order]]
        chosen = order[(size <= longest) & (size >= threshold * shortest - 1e-9)]
        if len(chosen):
            parts, starts = np.unique(part[chosen], return_index=True)
            full = np.hstack([entries[chosen], sets.sketches(3 << length)[line[chosen]]])
            bodies = [some.tobytes() for some in np.split(full, starts[1:])]
            names = parts.astype(np.int32) * len(SKETCH_WORDS) + length
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(bodies, pa.binary())], ["part", "sketches"])
        shortest = longest + 1


def close_lines(table: pa.Table, threshold: float) -> pa.Table:
    """Slots, from 1, of lines at words where their sketch is close enough to that of a different line.

    Two lines that share one of the last prefix words before this one meet there already.
    """
    columns = 3 << table["part"][0].as_py() % len(SKETCH_WORDS)
    entries = np.frombuffer(b"".join(table["sketches"].to_pylist()), np.uint32).reshape(-1, 3 + WORDS_BEFORE + columns)
    entries = entries[np.lexsort((entries[:, 1], entries[:, 0]))]
    word, size, key, bits, before = entries[:, 0], entries[:, 1].astype(np.int64), entries[:, 2], entries[:, 3 + WORDS_BEFORE:], entries[:, 3:3 + WORDS_BEFORE]
    close, left, step = np.zeros(len(entries), bool), np.arange(len(entries)), 1
    while len(left := left[left + step < len(entries)]):
        # Sizes ascend, so a line that is too short for this one is too short for all later ones.
        left = left[(word[left] == word[left + step]) & (size[left] >= threshold * size[left + step] - 1e-9)]
        a = left[~(close[left] & close[left + step])]
        differ = np.bitwise_count(bits[a] ^ bits[a + step]).sum(1)
        copies = (differ == 0) & (size[a] == size[a + step]) & (key[a] == key[a + step])
        a = a[(differ <= most_differing(size[a], size[a + step], threshold)) & ~copies]
        shared = (before[a][:, :, None] == before[a + step][:, None]) & (before[a] > 0)[:, :, None]
        a = a[~shared.any((1, 2))]
        close[a] = close[a + step] = True
        step += 1
    return pa.table({"slot": np.unique(close_slots(key[close], word[close])) + 1})


def later_matches(lines: list[tuple[int, int, int, list[int]]], threshold: float) -> Iterator[tuple[int, int, int, int]]:
    """Each line ``(id, line, position of the shared word, word hashes)`` of a sorted list that
    matches one before it, with that match."""
    sets = [frozenset(words) for *_, words in lines]
    for i in range(1, len(lines)):
        a, p = len(sets[i]), lines[i][2]
        for j in range(i):
            b, q = len(sets[j]), lines[j][2]
            least = threshold * (a + b) / (1 + threshold) - 1e-9
            if min(a, b) >= least and min(p, q) + min(a - p, b - q) >= least and len(sets[i] & sets[j]) >= least:
                yield (*lines[i][:2], *lines[j][:2])
                break


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``id_col, n_lines, removed``: for each row, the sorted numbers of its lines that match earlier ones."""
    found = matching_lines(docs, id_col, text_col, threshold).groupBy("id").agg(F.array_sort(F.collect_list("line")).alias("removed"))
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.size(F.split(F.col(text_col), "\n", -1)), F.lit(0)).cast("bigint").alias("n_lines"))
    removed = F.coalesce("removed", F.expr("cast(array() as array<int>)"))
    return rows.join(found, rows["_id"] == found["id"], "left").select(F.col("_id").alias(id_col), F.when(F.col("n_lines") > 0, F.col("n_lines")).otherwise(0).alias("n_lines"), removed.alias("removed"))


def keep_lines(text, removed):
    """A column: ``text`` without the lines whose numbers are in ``removed``."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains(removed, i)), "\n")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` with each text less its lines that match earlier ones; all rows and columns stay.

    Null texts and rows without an id stay as they are. Rows that share an id each lose the
    lines found under it.
    """
    found = matching_lines(docs, id_col, text_col, threshold).groupBy("id").agg(F.collect_list("line").alias("removed"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).cast("bigint").alias("own_id"))
    joined = rows.join(found, F.col("own_id") == F.col("id"), "left")
    text = F.when(F.col("removed").isNull(), F.col("row")[text_col]).otherwise(keep_lines(F.col("row")[text_col], F.col("removed")))
    return joined.select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
