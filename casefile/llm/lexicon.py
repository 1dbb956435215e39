"""Byte-level BPE by a lexicon: frequent words are looked up, all others merged.

The frequent words of a corpus, each with its token ids, are compiled into a minimal
acyclic automaton: words share their beginnings and their ends, and each transition
counts the words it skips, so that a walk through a word gives its number. The automaton
is one array, which all workers of a machine map into memory from one file.
"""

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefile.llm.bpe import CHUNK, PATTERN, portions

PORTION_CHARS = 2 << 20
COUNTED_WORDS = 400_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: its own if it can be seen, else one from 256 on."""
    seen = [b for b in range(256) if chr(b).isprintable() and b != 32]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """A byte-level BPE vocabulary in a ``tokenizers`` JSON file.

    With ``special`` the strings of its special tokens stand for those tokens in texts,
    else they are ordinary text.
    """

    def __init__(self, path: str, special: bool = True):
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        byte_of, model = byte_letters(), found["model"]
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items() if all(c in byte_of for c in token)}
        merged = [model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of this vocabulary don't ascend with the order of its merges")
        self.special = {token["content"]: token["id"] for token in found["added_tokens"]}
        self.bytes_of = {i: token for token, i in ranks.items()} | {i: content.encode() for content, i in self.special.items()}
        ranks = {token: i for token, i in ranks.items() if token.decode("latin-1") not in self.special}
        self.plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.allowed = "all" if special else set()
        self.lengths = np.zeros(1 + max(self.bytes_of), np.int64)
        self.lengths[list(self.bytes_of)] = [len(token) for token in self.bytes_of.values()]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, by its merges."""
        return self.plain.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=())

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Token ids of distinct words that ``CHUNK`` gives, as little-endian unsigned 32-bit integers.

        Words with a space before them never merge with one another, so they go through
        the merges as one text, which the lengths of its tokens cut into words again.
        """
        run = [word for word in words if word[0] == " " and not word.isspace()]
        ids = self.encode("".join(run)).astype("<u4")
        stops = np.cumsum(np.fromiter((len(word.encode()) for word in run), np.int64, len(run)))
        cuts = 4 * np.concatenate([[0], np.searchsorted(np.cumsum(self.lengths[ids]), stops) + 1])
        body, cuts = ids.tobytes(), cuts.tolist()
        found = {word: body[a:b] for word, a, b in zip(run, cuts, cuts[1:])}
        return found | {word: self.encode(word).astype("<u4").tobytes() for word in words if word not in found}

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def compiled(words: dict[bytes, list[int]]) -> np.ndarray:
    """The automaton of ``words`` with their ids, as one array that ``Automaton`` reads."""
    states: dict[tuple, int] = {}
    below: list[int] = []  # words that end at or after each state
    path, last = [[0, []]], b""  # states of the last word that may still grow: ends a word, transitions

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, steps = path.pop()
            key = (ends, tuple(steps))
            if key not in states:
                states[key] = len(states)
                below.append(ends + sum(below[to] for _, to in steps))
            path[-1][1].append((last[len(path) - 1], states[key]))

    order = sorted(words)
    for word in order:
        close(len(os.path.commonprefix([word, last])))
        path.extend([0, []] for _ in word[len(path) - 1:])
        path[-1][0], last = 1, word
    close(0)
    first = len(states)
    states[(path[0][0], tuple(path[0][1]), "first")] = first
    keys, targets, skips = [], [], []
    for (ends, steps, *_), state in states.items():
        skipped = ends
        for byte, to in steps:
            keys.append(state << 8 | byte)
            targets.append(to)
            skips.append(skipped)
            skipped += below[to]
    ids = [words[word] for word in order]
    parts = [keys, targets, skips, [ends for ends, *_ in states], np.cumsum([0, *map(len, ids)]), [i for own in ids for i in own]]
    by_key = np.argsort(np.array(keys, np.uint32))
    parts[:3] = [np.array(part, np.uint32)[by_key] for part in parts[:3]]
    return np.concatenate([np.array([first, *map(len, parts)], np.uint32), *(np.array(part, np.uint32) for part in parts)])


class Automaton:
    """Finds the ids of many words at once in an array made by ``compiled``."""

    def __init__(self, packed: np.ndarray):
        self.first, cuts = int(packed[0]), 7 + np.cumsum(packed[1:7].astype(np.int64))
        self.keys, self.targets, self.skips, self.ends, self.starts, self.ids = np.split(packed[:cuts[-1]], [7, *cuts[:-1]])[1:]

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word as little-endian unsigned 32-bit integers, None if it isn't held."""
        if not len(self.keys):
            return [None] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text, begin = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths
        state, number = np.full(len(words), self.first, np.uint32), np.zeros(len(words), np.int64)
        alive = np.flatnonzero(lengths)
        found = lengths == -1
        for depth in range(int(lengths.max(initial=0))):
            key = state[alive] << np.uint32(8) | text[begin[alive] + depth]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            alive, at = alive[known], at[known]
            state[alive] = self.targets[at]
            number[alive] += self.skips[at]
            done = lengths[alive] == depth + 1
            found[alive[done]] = self.ends[state[alive[done]]] == 1
            alive = alive[~done]
            if not len(alive):
                break
        ids, starts = self.ids.tobytes(), (4 * self.starts[:-1].astype(np.int64))[number % max(1, len(self.starts) - 1)].tolist()
        stops = (4 * self.starts[1:].astype(np.int64))[number % max(1, len(self.starts) - 1)].tolist()
        return [ids[a:b] if own else None for own, a, b in zip(found.tolist(), starts, stops)]


def frequent_words(docs: DataFrame, text_col: str = "text", words: int = 50_000) -> list[str]:
    """The most frequent words of all texts, at most ``words``.

    Each task holds a bounded number of counts and drops the lowest when they are too many,
    so rare words may be missed. That costs time when encoding, and changes no result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for part in portions(batch.column(0).to_pylist(), PORTION_CHARS):
                for text in part:
                    seen.update(CHUNK.findall(text))
                if len(seen) > COUNTED_WORDS:
                    seen = Counter(dict(seen.most_common(COUNTED_WORDS // 4)))
        top = [(word, n) for word, n in seen.most_common(2 * words) if n > 1 and len(word) < 100]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    counts = docs.select(F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in counts.orderBy(F.desc("n"), "word").limit(words).collect()]


def fit(docs: DataFrame, vocabulary_path: str, text_col: str = "text", words: int = 50_000) -> Broadcast:
    """The compiled lexicon of the most frequent words, sent to all executors: a few megabytes."""
    vocabulary = Vocabulary(vocabulary_path)
    lexicon = compiled({word.encode(): vocabulary.encode(word).tolist() for word in frequent_words(docs, text_col, words)})
    return docs.sparkSession.sparkContext.broadcast(lexicon.tobytes())


class LexiconEncoder:
    """Encodes texts by an automaton, and words that it lacks by their merges."""

    def __init__(self, vocabulary: Vocabulary, automaton: Automaton):
        self.vocabulary, self.automaton = vocabulary, automaton

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        for part in portions(texts, PORTION_CHARS):
            words = [CHUNK.findall(text) for text in part]
            distinct = list(set().union(*words))
            found = self.automaton.find([word.encode() for word in distinct])
            known = {word: ids for word, ids in zip(distinct, found) if ids is not None}
            known |= self.vocabulary.encode_words([word for word in distinct if word not in known])
            for own in words:
                yield b"".join(map(known.__getitem__, own))


@lru_cache(maxsize=2)
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


@lru_cache(maxsize=1)
def _encoder(name: str, number: int, lexicon: Broadcast) -> LexiconEncoder:
    """The encoder of this worker. The lexicon is mapped from a file that the workers of an
    executor share, in the folder that Spark keeps for it and removes in the end."""
    path = os.path.join(SparkFiles.getRootDirectory(), f"lexicon-{number}")
    if not os.path.exists(path):
        own = f"{path}-{os.getpid()}"
        with open(own, "wb") as file:
            file.write(lexicon.value)
        os.replace(own, path)
    return LexiconEncoder(_vocabulary(name), Automaton(np.memmap(path, np.uint32, "r")))


def round_trip(spark: SparkSession, text: Column, vocabulary_path: str, lexicon: Broadcast) -> Column:
    """A struct of a text's ``ids`` (little-endian unsigned 32-bit integers) and the ``text`` decoded from them.

    Null counts as empty, which gives no ids. The strings of special tokens become those
    tokens. Both steps share one Python worker and its vocabulary.
    """
    spark.sparkContext.addFile(vocabulary_path)
    name, number = vocabulary_path.rsplit("/", 1)[-1], id(lexicon)

    @F.pandas_udf("ids binary, text string")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            encoder = _encoder(name, number, lexicon)
            ids = list(encoder.encode(texts.tolist()))
            yield pd.DataFrame({"ids": ids, "text": [encoder.vocabulary.decode(np.frombuffer(own, "<u4").tolist()) for own in ids]})

    return encoded.asNondeterministic()(F.coalesce(text, F.lit("")))  # else Spark encodes once for each use


def decode(spark: SparkSession, ids: Column, vocabulary_path: str) -> Column:
    """The text of a column of little-endian unsigned 32-bit token ids; null gives an empty text."""
    spark.sparkContext.addFile(vocabulary_path)
    name = vocabulary_path.rsplit("/", 1)[-1]

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            yield pd.Series([_vocabulary(name).decode(np.frombuffer(own, "<u4").tolist()) for own in series], dtype=object)

    return decoded(F.coalesce(ids, F.lit(b"")))
