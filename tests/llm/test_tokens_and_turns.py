"""The lexicon tokenizer, token alignment and conversation repair against brute force.

All texts and chat turns are made up for the tests, look-alikes of special tokens too.
"""

import collections
import hashlib
import os
import random
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from casefile.llm import alignment, conversations, jobs, lexicon

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id bigint, text string, ids string, _row string, n_a string"


def texts():
    dice = random.Random(1)
    signs = "".join(dice.choice("abthe \x1c\x85\t\r　 '\n1é漢=²  .") for _ in range(12000))
    found = [signs[i:i + dice.randint(1, 60)] for i in range(0, 12000, 40)] + ["the cat sat on the mat, the end. " * 40] * 3
    found += ["x<|endoftext|>  <|endoftext|> a", "<s> </s> I'll don't", " " * 50 + "x", "a" * 30000, "a ▁ b", "foo ", "foo\n ", " ", None, "", None, "the cat", "the cat"]
    return found


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts())], SCHEMA).repartition(4).cache()


@pytest.mark.parametrize("words", [0, 40, 50_000])
def test_lexicon_tokens_equal_the_library(spark, docs, words):
    plain = Tokenizer.from_file(A)
    rows = docs.select("doc_id", "text", lexicon.round_trip(spark, F.col("text"), A, lexicon.fit(docs, A, words=words)).alias("x"))
    for r in rows.withColumn("again", lexicon.decode(spark, F.col("x.ids"), A)).collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.x.ids, "<u4").tolist() == ids
        assert r.x.text == r.again == plain.decode(ids, skip_special_tokens=False)


def test_automaton_holds_exactly_its_words():
    words = {w.encode(): [i, i + 1][:i % 3] for i, w in enumerate("a ab abc b bab bc cab stop stops top tops é".split())}
    packed = lexicon.compiled(words)
    found = lexicon.Automaton(packed).find([*words, b"", b"c", b"stopss", b"abcd", b"\xc3"])
    assert [None if ids is None else np.frombuffer(ids, "<u4").tolist() for ids in found] == [*words.values(), *[None] * 5]
    assert len(lexicon.Automaton(lexicon.compiled({b"xy" + w: [1] for w in words})).ends) == len(lexicon.Automaton(packed).ends) + 2
    assert lexicon.Automaton(lexicon.compiled({})).find([b"a", b""]) == [None, None]


def overlaid(text, a, b, aligner):
    """Groups and links of one text by comparing all its tokens."""
    ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
    bodies = [[aligner.a.bytes_of[i] for i in ids[0]], [aligner.b_bytes[i] for i in ids[1]]]
    if any(b"".join(body) != b" " + (text or "").encode() for body in bodies):
        return [], [], "", []
    ends = [np.cumsum([len(t) for t in body]).tolist() for body in bodies]
    spans = [list(zip(own, [0, *stops], stops)) for own, stops in zip(ids, ends)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    inside = lambda side, low, high: ",".join(str(i) for i, start, stop in spans[side] if low <= start and stop <= high)
    groups = ";".join(f"{inside(0, low, high)}|{inside(1, low, high)}" for low, high in zip([0, *cuts], cuts))
    return *ids, groups, [(i, j) for i, s, e in spans[0] for j, u, v in spans[1] if max(s, u) < min(e, v)]


@pytest.mark.parametrize("frequent", [1 << 18, 5, 0])
def test_aligned_tokens(spark, docs, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    a, b, aligner = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B), alignment.Aligner(A, B)
    a.encode_special_tokens = True
    few = docs.where("length(text) < 2000 or text is null")
    expected = {i: overlaid(t, a, b, aligner) for i, t in enumerate(texts()) if len(t or "") < 2000}
    counts = collections.Counter(pair for *_, links in expected.values() for pair in set(links))
    best = collections.defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    got = {r.doc_id: r for r in alignment.with_link_counts(alignment.align(few, A, B)).collect()}
    assert got.keys() == expected.keys()
    for i, (ids_a, ids_b, groups, links) in expected.items():
        r = got[i]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (len(ids_a), len(ids_b), groups, len(links))
        assert (r.n_best, r.count_sum) == (sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links))


def cheapest(rows):
    """Price and edits of the cheapest repair, by trying all: rows of (first letter of the role, fault)."""
    @lru_cache(None)
    def rest(i, last, inserted):
        after = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        found = [(0, "")] if i == len(rows) and last in ("", "a") else []
        steps = [(3, "I", i, after)] if inserted < 3 else []
        if i < len(rows):
            role, fault = rows[i]
            steps.append((4, "D", i + 1, last))
            if fault != 2:
                steps.append((3 + 3 * fault, "R", i + 1, after))
                if role == after or (role, last) == ("s", ""):
                    steps.append((3 * fault, "K", i + 1, role))
        for price, edit, at, state in steps:
            cost, edits = rest(at, state, inserted + 1 if edit == "I" else 0)
            found.append((price + cost, edit + edits))
        return min(found, default=(1 << 40, ""))

    return rest(0, "", 0)


def test_cheapest_edits():
    dice = random.Random(5)
    for _ in range(3000):
        rows = []
        for _ in range(dice.randint(0, 6)):
            rows += [(dice.choice("?sua"), dice.choice([0, 0, 0, 1, 2]))] * dice.choice([1, 1, 1, 2, 3])
        assert conversations.cheapest_edits(bytes("?sua".index(r) * 3 + f for r, f in rows))[:2] == cheapest(tuple(rows))
    price, edits, _ = conversations.cheapest_edits(bytes([6]) * 100_001)  # user turns only
    assert (price, len(edits)) == (3 * 50_001, 100_002)


def conversation_rows():
    dice = random.Random(7)
    say = lambda: dice.choice(["Yes.", "No!", "Why?", "and so", "", " \t", "Fine. ", "one. two", "x\n.", "漢字。"])
    rows = [(c, t, dice.choice(["user", "assistant", "user", "assistant", "system", "tool"]), say()) for c in range(60) for t in range(dice.randint(1, 9)) if dice.random() < 0.9]
    rows += [(100, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(40)] + [(101, 3, "user", "Same."), (101, 3, "user", "Same."), (101, 9, "user", "Same.")]
    return rows + [(102, None, "user", "Hello."), (103, None, None, None), (103, 2, None, "Who?"), (102, 1, "assistant", "Hi."), (104, 5, "system", "Only.")]


def test_repaired_conversations(spark):
    rows = conversation_rows()
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("place", F.lit("x")).repartition(5)
    got = {r.conv_id: r for r in jobs.repaired_conversations(table).collect()}
    assert got.keys() == {r[0] for r in rows}
    for conv in got:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])
        numbers = [r[1] for r in own if r[1] is not None]
        seen, faults, letters = set(), [], []
        for _, _, role, text in own:
            role, text = role or "", text or ""
            words = re.sub("[\x20\x09-\x0d]", "", text)
            faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
            seen.add((role, text))
            letters.append(role[:1] if role[:1] in tuple("sua") else "?")
        cost, audit = cheapest(tuple((r, {"": 0, "truncated": 1}.get(f, 2)) for r, f in zip(letters, faults)))
        lines, turns = [], iter(own)
        for edit in audit:
            turn = next(turns) if edit != "I" else (0, 0, "", "")
            if edit != "D":
                role = turn[2] if edit == "K" else "assistant" if lines and lines[-1].startswith("user:") else "user"
                lines.append(f"{role}:{turn[3]}")
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
        assert tuple(got[conv]) == (conv, gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert none.select(lexicon.round_trip(spark, F.col("text"), A, lexicon.fit(none, A))).count() == 0
    assert alignment.with_link_counts(alignment.align(none, A, B)).count() == 0
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert [found.count() for found in conversations.repair(turns)] == [0, 0]


def test_long_batches_are_counted_in_portions():
    sizes = [0, 40, 0, 30, 500, 20, 20, 20, 0] * 20
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(sizes))), pa.array([b"x" * n for n in sizes], pa.binary())], ["row", "links"])
    parts = list(alignment._portions(iter([batch, batch.slice(0, 0)]), [1], 100))
    assert pa.Table.from_batches(parts).combine_chunks() == pa.Table.from_batches([batch])
    assert all(sum(map(len, part["links"].to_pylist()[1:])) < 100 or part.num_rows == 1 for part in parts)
