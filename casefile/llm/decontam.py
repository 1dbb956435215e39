"""Benchmark passages in a corpus, found with an Aho-Corasick automaton.

One automaton holds every window of consecutive benchmark words, with a number for each
word as its symbol, and one pass over a text finds all of them. It takes about half a kilobyte
for each word of the benchmark in every worker.
"""

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lower-cases A-Z and turns every other ASCII character but 0-9 and a-z into a space.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
HITS = "n_words bigint, ranges array<struct<start:int,end:int>>, spans array<struct<start:int,end:int>>, items array<string>"


def normalised(body: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    return body.translate(NORMAL).split()


def windows(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    """Every window of ``width`` consecutive words; fewer words, but not none, are one window."""
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


class Scanner:
    """Finds the windows of benchmark items in texts."""

    def __init__(self, items: list[tuple[str | None, bytes]], width: int):
        self.numbers: dict[bytes, int] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for item_id, body in items:
            for window in windows(normalised(body), width):
                key = tuple(self.numbers.setdefault(word, len(self.numbers) + 1) for word in window)
                self.automaton.add_word(key, (len(key), self.automaton.get(key, (0, frozenset()))[1] | {item_id}))
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list, list, list]:
        """Number of words, hit word ranges, their character spans in ``text``, item ids."""
        words = normalised((text or "").encode())
        ranges, found = [], set()
        for last, (n, ids) in self.automaton.iter(tuple([self.numbers.get(word, 0) for word in words])) if words and len(self.automaton) else ():
            found |= ids
            start = last + 1 - n
            while ranges and start <= ranges[-1][1]:
                start = min(start, ranges.pop()[0])
            ranges.append((start, last + 1))
        spans = []
        if ranges:
            places = [m.span() for m in WORD.finditer(text)]
            spans = [(places[a][0], places[b - 1][1]) for a, b in ranges]
        return len(words), ranges, spans, sorted(str(i) for i in found if i is not None)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", width: int = 10) -> DataFrame:
    """Where each text repeats ``width`` consecutive words of a benchmark item.

    Returns ``id_col, n_words, n_hit, items, spans``, one row per input row. ``items`` are
    the distinct ids, as sorted strings, of items with a window in the text; ``spans``
    are the character ranges of the hit words in the original text. Letter case and ASCII
    punctuation don't matter. A null text has no words. An item without an id marks words
    but is not listed. An item shorter than ``width`` must occur whole.
    """
    hit = _scan(benchmark, item_col, item_text_col, width)(F.col(text_col)).alias("hit")
    found = docs.select(F.col(id_col).alias("id"), hit).select("id", "hit.*")
    places = F.flatten(F.transform("ranges", lambda r: F.sequence(r["start"], r["end"] - 1)))
    return found.select(F.col("id").alias(id_col), "n_words", F.size(F.array_distinct(places)).cast("bigint").alias("n_hit"),
                        F.array_sort(F.array_distinct("items")).alias("items"), F.array_sort("spans").alias("spans"))


def _scan(benchmark: DataFrame, item_col: str, item_text_col: str, width: int):
    """A column function that scans texts for all items."""
    body = F.coalesce(F.col(item_text_col), F.lit("")).cast("binary")
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), body.alias("body")).distinct()
    sent = benchmark.sparkSession.sparkContext.broadcast([(r.item, bytes(r.body)) for r in items.collect()])

    @F.pandas_udf(HITS)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(sent.value, width)
        for series in texts:
            yield pd.DataFrame([scanner.scan(t) for t in series], columns=["n_words", "ranges", "spans", "items"])

    return scan.asNondeterministic()  # else Spark runs it once for each field read


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                               item_text_col: str = "text", width: int = 10) -> DataFrame:
    """``docs`` without the texts that repeat ``width`` words of a benchmark item."""
    return docs.where(F.size(_scan(benchmark, item_col, item_text_col, width)(F.col(text_col))["ranges"]) == 0)
