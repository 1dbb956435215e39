"""Corpus operators against brute force on small rows, odd ones included.

All texts are made up for the tests, personal data and look-alikes of special tokens too.
"""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casefile.llm import bpe, components, decontam, exact, fixity, jobs, langid, lines, pii, repeats, simhash, tokenfile, words

SCHEMA = "doc_id bigint, text string, lang string, id string, n_words string, _row string"
COMMON = "once upon a time there was a king who had three sons and a very old horse that could talk to all the birds of the wood"


def sample(n=60, seed=1):
    """Random texts of a few words with copies, near copies, shared passages and odd texts."""
    dice = random.Random(seed)
    word = lambda: "".join(dice.choice("abcdeé") for _ in range(dice.randint(1, 4)))
    texts = [" ".join(word() for _ in range(dice.randint(1, 60))) for _ in range(n)]
    texts += texts[:9] + [f"{t} {COMMON}\n{COMMON} {t[:20]}" for t in texts[10:20]]
    texts += [" ".join([*t.split()[:-1], "changed"]) for t in texts[20:40]]
    return texts + [None, "", " \n\t", None, "", "漢字 かな", "A a A a " * 40, "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, t, "en", None, "x", "y") for i, t in enumerate(sample())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def texts():
    return {i * 3 + 1: t for i, t in enumerate(sample())}


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("keep,pick", [("smallest", min), ("largest", max)])
def test_exact_duplicates(docs, texts, keep, pick):
    groups = collections.defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    got = {r.doc_id: r for r in exact.exact_duplicates(docs, keep=keep).collect()}
    assert got.keys() == texts.keys()
    for i, t in texts.items():
        own = groups[t or ""]
        digest = hashlib.sha256((t or "").encode()).hexdigest()
        assert tuple(got[i])[1:] == (pick(own), len(own), i == pick(own), digest)
    assert exact.without_exact_duplicates(docs, keep=keep).count() == len(groups)


def test_radix_trie_holds_each_string_once():
    trie, keys = exact.RadixTrie(), [b"", b"a", b"abc", b"abd", b"ab", b"b", b"abc", b""]
    for key in keys:
        node = trie.insert(key)
        node.value = (node.value or 0) + 1
    assert sorted(n.value for n in trie.terminals()) == sorted(collections.Counter(keys).values())


def test_finished_subtrees_leave_the_trie():
    keys = sorted({bytes(random.Random(i).choices(b"ab", k=i % 9)) for i in range(300)})
    trie, left = exact.RadixTrie(), []
    for n, key in enumerate(keys):
        trie.insert(key).value = key
        if n % 7 == 0:
            left += [node.value for node in trie.release(key)]
            assert all(key.startswith(node.value) for node in trie.terminals())
    assert sorted(left + [node.value for node in trie.terminals()]) == keys


def test_texts_with_one_digest_have_their_own_owners(docs, texts, monkeypatch):
    monkeypatch.setattr(exact, "content_hash", lambda text: F.lit("same"))
    monkeypatch.setattr(exact, "LENGTH_RANGE", 1 << 30)
    first = {}
    for i, t in texts.items():
        first.setdefault(t or "", i)
    assert {r.doc_id: r.keep_id for r in exact.exact_duplicates(docs).collect()} == {i: first[t or ""] for i, t in texts.items()}


def test_near_duplicates(docs, texts):
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == group:
            break
        group = new
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.one_of_each_group(docs).count() == len(set(group.values()))
    assert prints[next(i for i, t in texts.items() if t == "")] == 0


def test_blocks_of_a_crowded_bucket_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 4)
    prints = [1 << i | 1 << j for i in range(6) for j in range(i)]
    rows = spark.createDataFrame(list(enumerate(prints)), "node bigint, print bigint")
    groups = simhash.connected_components(simhash.near_links(rows)).collect()
    assert {r.node: r.component for r in groups} == dict.fromkeys(range(len(prints)), 0)


def test_benchmark_passages(spark, docs, texts):
    items = [(1, COMMON), (2, "Had THREE, sons - and a very"), (3, None), (None, "x"), (1, COMMON), (4, "nowhere to be found")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    got = {r.doc_id: r for r in decontam.benchmark_hits(docs, benchmark).collect()}
    for i, t in texts.items():
        own, hit, found = words(t), set(), set()
        for item, body in items:
            w = words(body)
            for k in range(max(1, len(w) - 9) if w else 0):
                part = w[k:k + 10]
                for at in range(len(own) - len(part) + 1):
                    if own[at:at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        found |= {str(item)} - {"None"}
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(own), len(hit), sorted(found))
        assert sum(len(words(t[s.start:s.end])) for s in got[i].spans) == len(hit)
    clean = decontam.without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not r.n_hit for r in got.values())


def test_repeated_rows_and_items_each_count(spark, docs):
    benchmark = spark.createDataFrame([(i, COMMON[i * 5:]) for i in range(6)], "item_id bigint, text string")
    docs = docs.union(docs.where("doc_id < 50")).union(docs.withColumn("doc_id", F.lit(None)))
    found = decontam.benchmark_hits(docs, benchmark.union(benchmark)).drop("spans").collect()
    assert len(found) == docs.count()
    assert sorted(found, key=str) == sorted(decontam.benchmark_hits(docs, benchmark).drop("spans").collect(), key=str)


def test_a_large_benchmark_fits_one_automaton():
    dice = random.Random(9)
    words = [f"w{i}".encode() for i in range(5000)]
    items = [(str(i), b" ".join(dice.choices(words, k=200))) for i in range(1000)]
    scanner = decontam.Scanner(items, 10)
    text = f"x {items[7][1].decode()} y {items[8][1][:60].decode()}"
    assert scanner.scan(text)[1][0] == (1, 201) and scanner.scan(text)[3] == ["7", "8"]


def test_byte_pairs_equal_tiktoken(spark, docs, texts):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoder = bpe.BytePairEncoder(path)
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks={b: r for r, b in encoder.bytes_of.items()}, special_tokens={})
    dice = random.Random(2)
    odd = ["".join(dice.choice("ab\x1c\x85\t\r　 '\n1é漢=") for _ in range(80)) for _ in range(300)] + ["I'll <|endoftext|>  ", " " * 50 + "x"]
    for text, ids in zip(odd, encoder.encode(odd)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
    rows = docs.select("doc_id", bpe.encode(spark, F.col("text"), path).alias("ids")).withColumn("back", bpe.decode(spark, F.col("ids"), path))
    for r in rows.collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.back) == (texts[r.doc_id] or "").encode()


def test_languages(spark):
    dice = random.Random(3)
    words = {"en": "the of and that with have this from they would there".split(), "de": "der die und nicht auch ein werden über schön größe ich".split()}
    rows = [(i, " ".join(dice.choices(words[lang], k=20)), lang) for i in range(120) for lang in words]
    odd = [(900, None, None), (901, "12 345 !?", "en"), (902, "", None)]
    model = langid.fit(spark.createDataFrame(rows[:160] + odd, "doc_id bigint, text string, lang string"))
    held = spark.createDataFrame(rows[160:] + odd, "doc_id bigint, text string, lang string")
    for r in held.select("doc_id", "lang", langid.identify(F.col("text"), model).alias("x")).collect():
        assert (r.x.language, r.x.rejected) == (("und", True) if r.doc_id >= 900 else (r.lang, False))
        assert 0 <= r.x.score <= 1
    assert langid.of_known_language(held, model).count() == 80
    assert langid.fit(held.where("lang is null")) is None


def test_unlearned_languages_are_rejected(spark):
    dice = random.Random(4)
    parts = {"en": "th er on an re he in ed nd ha at en es of or".split(), "fr": "é è qu eu ou ai en es le de re on ent aux ion".split()}
    text = lambda lang, n: " ".join("".join(dice.choices(parts[lang], k=dice.randint(1, 4))) for _ in range(n))
    rows = [(i, text(lang, dice.choice([5, 40, 200, 3000] if i % 20 == 0 else [40, 200])), lang) for i in range(200) for lang in parts]
    schema = "doc_id bigint, text string, lang string"
    model = langid.fit(spark.createDataFrame(rows + [(1000, "A.", "en"), (1001, "Von.", "fr")], schema))
    known = [(i, text(lang, n), lang) for i, n in enumerate([5, 10, 40, 200, 1000, 5000] * 5) for lang in parts]
    finnish = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto"
    hungarian = "Minden emberi lény szabadon születik és egyenlő méltósága és joga van. Az emberek, ésszel és lelkiismerettel bírván"
    russian = "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью"
    chinese = "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心，并应以兄弟关系的精神相对待。"
    unknown = [(i, t, None) for i, t in enumerate([finnish, hungarian, russian, chinese, russian * 20, chinese * 20])]
    assert langid.of_known_language(spark.createDataFrame(known, schema), model).count() == len(known)
    assert langid.of_known_language(spark.createDataFrame(unknown, schema), model).count() == 0


def test_components_never_broadcast_the_graph(spark, monkeypatch):
    ids, plans = list(range(200)), []
    random.Random(3).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (900, 901), (902, 902)], "a bigint, b bigint")
    checkpoint = type(links).checkpoint

    def with_plan(df):
        result = checkpoint(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return result

    monkeypatch.setattr(type(links), "checkpoint", with_plan)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == dict.fromkeys(ids, 0) | {900: 900, 901: 900}
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_personal_data(spark):
    texts = ["mail bob@example.com or +1 (555) 555-0100 now", None, "", "10.0.0.1 and 300.1.1.1 4111 1111 1111 1111 4111111111111112", "漢 a@b.c_d@e.f", "a" * 5000, "call 555-123-4567",
             "pay by card 4111111111111111 4111111111111111", "ring +33 1 23 45 67 89"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.base, r.spans) for r in rows.join(pii.personal_data(rows), "doc_id").select("doc_id", pii.as_text(F.col("base")).alias("base"), pii.as_text(F.col("spans")).alias("spans")).collect()}
    base = {0: "email:5:20,phone:24:41", 3: "ip:0:8", 4: "email:2:7,email:7:13", 8: "phone:5:22"}
    for i in range(len(texts)):
        assert got[i][0] == base.get(i, "")
        assert set(got[i][0].split(",")) - {""} <= set(got[i][1].split(","))


def test_personal_data_is_counted_by_kind(spark, scratch):
    texts = ["a@b.c, d@e.f and g@h.i from 10.0.0.1", "10.0.0.1 10.0.0.2 +33 1 23 45 67 89", "4111 1111 1111 1111", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    found = jobs.personal_data_in_documents(spark, scratch).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found] == [(3, 1, 0, 0), (0, 2, 0, 1), (0, 0, 1, 0), (0, 0, 0, 0)]


def test_base_spans_equal_the_plain_patterns(spark):
    dice = random.Random(11)
    parts = ["a@b.c", "x.y@z-1.org", "+49 30 1234567", "10.0.0.1", "256.1.1.1.1", "4111 1111 1111 1111", "5500-0000-0000-0004", "12", "7", " ", ", ", ".", "-", "@", "+", "(", "é", "漢", "\n", "1.2.3.4.5"]
    texts = ["".join(dice.choices(parts, k=dice.randint(1, 30))) for _ in range(400)]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        twice = [int(d) * 2 for d in digits[-2::-2]]
        luhn = (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")), "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in pii.personal_data(rows).select("doc_id", pii.as_text(F.col("base")).alias("base")).collect():
        assert r.base == ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in plain.items() for m in re.finditer(p, texts[r.doc_id]) if valid(k, m.group()))


def test_many_numbers_in_one_text(spark):
    text = ", ".join(f"10.0.{i % 256}.{i // 256}" for i in range(20_000))
    found = pii.personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert len(found.base) == 20_000
    assert [text[s.start:s.end] for s in found.base] == text.split(", ")


def test_matching_lines(docs, texts):
    seen, expected = [], collections.defaultdict(list)
    for i, t in texts.items():
        for n, line in enumerate((t or "").split("\n")):
            own = set(line.encode().split())
            if own:
                if any(5 * len(own & s) >= 4 * len(own | s) for s in seen):
                    expected[i].append(n)
                seen.append(own)
    got = lines.repeated_lines(docs).collect()
    assert {r.doc_id: r.removed for r in got} == {i: expected[i] for i in texts}
    rest = lines.without_repeated_lines(docs)
    kept = {i: t and "\n".join(x for n, x in enumerate(t.split("\n")) if n not in expected[i]) for i, t in texts.items()}
    assert rest.columns == docs.columns and {r.doc_id: r.text for r in rest.collect()} == kept


def lines_of_all_lengths():
    """Invented lines of 1 to 600 words over few words, each with copies that differ in more and more words."""
    dice = random.Random(5)
    for size in [1, 2, 5, 9, 40, 100, 125, 130, 160, 250, 270, 600]:
        line = dice.sample(range(2000), size)
        for changed in sorted({0, 1, size // 12, size // 10, size // 9, size // 8, size // 4}):
            yield " ".join(f"w{word}" for word in line[changed:] + dice.sample(range(2000), changed))


def test_matching_lines_of_all_lengths(spark):
    texts = list(lines_of_all_lengths())
    sets = [set(text.split()) for text in texts]
    expected = {i for i, own in enumerate(sets) if any(5 * len(own & s) >= 4 * len(own | s) for s in sets[:i])}
    found = lines.matching_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.id for r in found} == expected
    assert all(r.match_id < r.id and 5 * len(sets[r.id] & sets[r.match_id]) >= 4 * len(sets[r.id] | sets[r.match_id]) for r in found)


def test_only_similar_lines_bring_their_words():
    dice = random.Random(6)
    texts = [" ".join(f"w{dice.randrange(300)}" for _ in range(40)) for _ in range(1000)]  # invented; all share prefix words
    texts.append(texts[7] + " more")
    counts = np.full(lines.SLOTS, 255, np.uint8)
    sets = lines.LineSets([(0, 0, "\n".join(texts).encode())], counts)
    entries = pa.Table.from_batches(lines.prefix_sketches(sets, 0.8, 1))
    line, at = sets.prefixes(0.8)
    slots = lines.close_slots(sets.keys(31)[line], sets.words[sets.starts[line] + at]) + 1
    close = np.isin(slots, lines.close_lines(entries, 0.8)["slot"].to_numpy()).all(0)
    assert {7, 1000} <= set(line[close].tolist()) and close.sum() < 20 < len(line)


def test_word_hashes_tell_words_apart():
    names = ["a", "b", "ab", "ba", "é", "x" * 8, "x" * 9, "x" * 256, "x" * 257, "x" * 256 + "y", "a\0", "\0"]
    body = " \n".join(names + names[::-1]).encode()
    starts, hashes = words.hashed_words(body + b"\t")
    assert [body[i:].split()[0].decode() for i in starts] == names + names[::-1]
    assert hashes.tolist() == hashes[::-1].tolist() and len(set(hashes.tolist())) == len(names)
    assert len(words.hashed_words(b"")[0]) == len(words.hashed_words(b" \v\f")[0]) == 0


def test_common_words_are_ordered_by_their_counts(spark):
    names = [f"word{i}" for i in range(8)]
    text = "\n".join(" ".join(names[i] for i in range(8) if n < 300 * (i + 1)) for n in range(2400))
    counts = lines.slot_counts(spark.createDataFrame([(text.encode(),)] * 2, "body binary"), lambda body: (words for _, words in lines.word_sets(body)))
    hashes = [next(lines.word_sets(name.encode()))[1][0] for name in names]
    assert lines.rare_first(np.array(hashes), counts).tolist() == hashes
    assert lines.rare_first(np.array(hashes), lines.rarity(counts)).tolist() == hashes


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for i, t in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        kept = [True] * len(own)
        for k in range(len(own) - 19):
            window = tuple(own[k:k + 20])
            if window in seen:
                kept[k:k + 20] = [False] * 20
            seen.add(window)
        expected[i] = (len(own), len(own) - sum(kept), " ".join(w for w, k in zip(own, kept) if k))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text.decode()) for r in repeats.without_repeats(docs).collect()} == expected
    for s in repeats.repeated_spans(docs).collect():
        a, b = (re.findall(r"[^\x20\x09-\x0D]+", texts[i]) for i in (s.id, s.source_id))
        assert (s.source_id, s.source_start) < (s.id, s.start)
        assert a[s.start:s.end] == b[s.source_start:s.source_start + s.end - s.start]


def test_token_files(spark, docs, texts, scratch):
    path = vocabulary("word_bpe_49k.json")
    tokenfile.write(docs, f"{scratch}/ids", path, end_id=2)
    plain, before = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in tokenfile.with_start(tokenfile.read(spark, f"{scratch}/ids"), f"{scratch}/ids").collect()}
    for i, t in texts.items():
        ids = plain.encode(t or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (before, ids)
        before += len(ids)


def test_words_in_any_script_equal_the_tokenizer(monkeypatch):
    path, dice = vocabulary("word_bpe_49k.json"), random.Random(4)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    latin = [chr(code) for code in range(0x250)]
    mixed = [*"''''' \n\tstmdrevlSTLREV01,.-", "’", "Я", "中", "é", "İ", "\0", "😀", " ", "<|endoftext|>", "</w>"]
    odd = ["", " ", "'", "it's we'll I'M !'s 's''t 'sam", *(c + "a" + c + " 1" + c for c in latin)]
    odd += ["".join(dice.choices(mixed + latin * (n % 2), k=dice.randint(1, 60))) for n in range(4000)]
    expected = [found.ids for found in plain.encode_batch(odd, add_special_tokens=False)]
    for most in (tokenfile.PORTION_CHARS, 10):  # long texts are cut between words
        monkeypatch.setattr(tokenfile, "PORTION_CHARS", most)
        assert [np.frombuffer(ids, "<u2").tolist() for ids in tokenfile.WordEncoder(path).encode(odd)] == expected


def test_a_changed_block_fails_its_checksum(spark, docs, scratch):
    tokenfile.write(docs, f"{scratch}/ids", vocabulary("word_bpe_49k.json"), end_id=2)
    damaged = f"{scratch}/damaged"
    spark.read.parquet(f"{scratch}/ids/blocks").withColumn("crc32", F.col("crc32") + 1).write.parquet(f"{damaged}/blocks")
    spark.read.parquet(f"{scratch}/ids/frequencies").write.parquet(f"{damaged}/frequencies")
    with pytest.raises(Exception, match="checksum"):
        tokenfile.read(spark, damaged).collect()


def test_fixity_finds_each_fault(spark):
    rows = [(a, p, f"record {a} {p}".encode()) for a in range(3) for p in range(0, 700, 7)] + [(0, 7, b"twice"), (1, None, None)]
    schema = "archive bigint, position bigint, record binary"
    other = [r for r in rows if r[:2] != (1, 70)]
    other = [(a, p, b"changed" if (a, p) == (2, 140) else r) for a, p, r in other] + [(0, 699, b"more")]
    found = fixity.audit(spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema)).collect()
    assert {(r.archive, r.position, r.fault) for r in found} == {(1, 70, "missing_b"), (2, 140, "changed"), (0, 699, "missing_a")}
    assert fixity.audit(spark.createDataFrame(rows, schema), spark.createDataFrame(rows[::-1], schema)).count() == 0


def test_each_level_is_built_once(spark, monkeypatch):
    built, write = [], fixity.stored
    monkeypatch.setattr(fixity, "stored", lambda df, name: built.append(name) or write(df, name))
    records = spark.createDataFrame([(0, p, b"x") for p in range(300)], "archive bigint, position bigint, record binary")
    levels = fixity.tree(fixity.leaves(records).withColumn("n", F.lit(1)), 300)
    assert len(built) == len(levels) == 4
    assert [level.count() for level in levels] == [300, 19, 2, 1]
    assert not any("Aggregate" in level._jdf.queryExecution().toString() for level in levels)


def test_many_records_at_one_position_are_joined_in_steps(spark, monkeypatch):
    joined = fixity._joined
    monkeypatch.setattr(fixity, "_joined", lambda *c: F.when(F.count("*") <= 64, joined(*c)).otherwise(F.raise_error(F.lit("long list"))).alias("hash"))
    rows = [(0, None, f"record {i % 2000}".encode()) for i in range(2500)] + [(0, 5, b"x")] * 100
    a, b, c = (spark.createDataFrame(r, "archive bigint, position bigint, record binary") for r in (rows, rows[::-1], rows[1:]))
    assert fixity.audit(a, b).count() == 0
    assert [(r.archive, r.position, r.fault) for r in fixity.audit(a, c).collect()] == [(0, None, "changed")]


def test_empty_tables(spark, docs, scratch):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for found in (exact.exact_duplicates(none), exact.without_exact_duplicates(none), simhash.near_duplicates(none), simhash.one_of_each_group(none),
                  decontam.benchmark_hits(none, benchmark), pii.personal_data(none), lines.repeated_lines(none), repeats.without_repeats(none)):
        assert found.count() == 0
    assert decontam.benchmark_hits(docs, benchmark).where("n_hit > 0").count() == 0
    assert langid.fit(none) is None
    tokenfile.write(none, f"{scratch}/ids", vocabulary("word_bpe_49k.json"), end_id=2)
    assert tokenfile.read(spark, f"{scratch}/ids").count() == 0
    pages = fixity.warc_records(spark.createDataFrame([], "page_id bigint, url string, html string"))
    assert fixity.audit(pages, pages).count() == 0
