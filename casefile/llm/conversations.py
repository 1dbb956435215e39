"""Repair conversations so that they read: system first if at all, then user and assistant in turn.

Turns may be kept, given another role, deleted or inserted, each at a price, and the
cheapest repair wins. What a turn does to the price depends only on its role and fault, so
equal turns in a row form a run. A run is a power of one small matrix over (minimum, plus),
and powers of two of each matrix are kept. Only a few bytes for each turn are gathered
for a conversation; texts stay spread over the cluster.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casefile.llm.storage import stored

# What the repaired turns so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# Faults of a turn; an unusable one is blank or repeats an earlier turn.
SOUND, TRUNCATED, UNUSABLE = range(3)
REROLE, DELETE, INSERT, TRUNCATION = 3, 4, 3, 3
NEVER = 1 << 60
# The price of the turns that a conversation still needs after its last one.
ENDING = (0, 2 * INSERT, INSERT, 0)
NEXT = (USER, USER, ASSISTANT, USER)
# First letters of roles by number, 0 for all others, and what a turn of each role may follow.
ROLES = "?sua"
FOLLOWS = ((), (NOTHING,), (NOTHING, SYSTEM, ASSISTANT), (USER,))
LEGAL = {b"su", b"ua", b"au"}


def edits(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn of this role and fault: edit, its price and the state after it, in order of letters."""
    role, fault = divmod(code, 3)
    yield "D", DELETE, state
    if fault != UNUSABLE:
        price = TRUNCATION * (fault == TRUNCATED)
        if state in FOLLOWS[role]:
            yield "K", price, role
        yield "R", price + REROLE, NEXT[state]


@lru_cache(maxsize=None)
def power(code: int, exponent: int) -> tuple[tuple[int, ...], ...]:
    """Least prices from each state to each other one over 2**exponent equal turns, with any insertions before them."""
    if exponent:
        half = power(code, exponent - 1)
        return tuple(tuple(min(a + half[k][j] for k, a in enumerate(row)) for j in range(4)) for row in half)
    matrix = [[NEVER] * 4 for _ in range(4)]
    for start in range(4):
        state, inserted = start, 0
        for _ in range(3):  # more insertions only lead back to states seen before
            for _, price, after in edits(code, state):
                matrix[start][after] = min(matrix[start][after], inserted + price)
            state, inserted = NEXT[state], inserted + INSERT
    return tuple(map(tuple, matrix))


def before(code: int, exponent: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least prices up to the end from each state before 2**exponent equal turns, given those ``after`` them."""
    return tuple(min(a + b for a, b in zip(row, after)) for row in power(code, exponent))


def cheapest_edits(codes: bytes) -> tuple[int, str, str]:
    """The price of the cheapest repair of a conversation, its edits, and the role of each repaired turn.

    Of equally cheap repairs it takes the first in order of their edits' letters. ``k`` stands for a kept role.
    """
    runs = [(code, sum(1 for _ in same)) for code, same in groupby(codes)]
    ends = [ENDING]  # least prices up to the end from each state, behind each run from the last on
    for code, length in reversed(runs):
        rest = ends[-1]
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                rest = before(code, exponent, rest)
        ends.append(rest)
    state, price, audit, roles = NOTHING, ends.pop()[NOTHING], [], []

    def take(edit: str, after: int) -> int:
        audit.append(edit)
        if edit != "D":
            roles.append("k" if edit == "K" else ROLES[after])
        return after

    for code, length in runs:
        rests = [ends.pop()]
        for _ in range(length):
            rests.append(before(code, 0, rests[-1]))
        while len(rests) > 1:
            here, there = rests[-1], rests[-2]
            choices = sorted([*edits(code, state), ("I", INSERT, NEXT[state])])
            edit, _, after = next(c for c in choices if c[1] + (here if c[0] == "I" else there)[c[2]] == here[state])
            state = take(edit, after)
            if edit != "I":
                rests.pop()
    while ENDING[state]:
        state = take("I", NEXT[state])
    return price, "".join(audit), "".join(roles)


def ordered_turns(rows: DataFrame) -> DataFrame:
    """Distinct turns of ``rows`` in order, written: ``conv, turn, key, n, place, code`` and their faults.

    ``n`` counts the copies of a turn. ``place`` ascends by conversation, turn (null first) and text.
    """
    blank, cut = ~F.col("text").rlike(r"[^\x20\x09-\x0D]"), ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    facts = ["role_code", "blank", "cut"]
    seen = (rows.withColumn("role_code", F.greatest(F.expr(f"instr('{ROLES}', substring(role, 1, 1))") - 1, F.lit(0)))
            .withColumn("blank", blank).withColumn("cut", cut).groupBy("conv", "turn", "key").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in facts]))
    # The first turn with a text is sound as far as copies go; it joins its own row by a second grouping.
    first = seen.groupBy("conv", "key").agg(F.min(F.struct("turn", *facts)).alias("first")).select("conv", "first.turn", "key", F.lit(0).cast("bigint").alias("n"), *[f"first.{c}" for c in facts], F.lit(True).alias("lead"))
    merged = seen.withColumn("lead", F.lit(False)).union(first).groupBy("conv", "turn", "key").agg(F.sum("n").alias("n"), *[F.first(c).alias(c) for c in facts], F.max("lead").alias("lead"))
    fault = F.when(F.col("blank") | ~F.col("lead"), UNUSABLE).when(F.col("cut"), TRUNCATED).otherwise(SOUND)
    order = ["conv", "turn", "key"]
    placed = merged.withColumn("code", F.col("role_code") * 3 + fault).repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(placed.withColumn("place", F.monotonically_increasing_id()), "turns")


def plans(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``ordered_turns``: ``conv, cost, illegal, audit, roles, places``.

    ``roles`` has a letter for each repaired turn, and ``places`` the turn behind it, null for
    inserted ones. All three take a few bytes a turn.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, place, code, copies = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            new = np.flatnonzero((conv[1:] != conv[:-1]) | (np.diff(place) != 1)) + 1
            starts, stops = [0, *new.tolist()], [*new.tolist(), len(conv)]
            code, copies = code.astype("u1"), copies.astype("<u4")
            columns = [conv[starts], place[starts], [code[a:b].tobytes() for a, b in zip(starts, stops)], [copies[a:b].tobytes() for a, b in zip(starts, stops)]]
            if len(conv):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["conv", "place", "codes", "copies"])

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_plan(parts) for parts in batch.column(1).to_pylist()]
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.int64())]
            columns = zip(*found) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], ["conv", "cost", "illegal", "audit", "roles", "places"])

    kind = turns.schema["conv"].dataType.simpleString()
    parts = turns.select("conv", "place", "code", "n").mapInArrow(packed, f"conv {kind}, place bigint, codes binary, copies binary")
    whole = parts.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("place", "codes", "copies"))).alias("parts"))
    return whole.mapInArrow(planned, f"conv {kind}, cost bigint, illegal bigint, audit string, roles string, places array<bigint>")


def _plan(parts: list[dict]) -> tuple[int, int, str, str, list[int | None]]:
    """Cost, illegal neighbours, edits, roles and places of one conversation."""
    codes, places = bytearray(), []
    for part in parts:
        for i, (code, n) in enumerate(zip(part["codes"], np.frombuffer(part["copies"], "<u4").tolist())):
            codes += bytes([code]) + bytes([code // 3 * 3 + UNUSABLE]) * (n - 1)
            places += [part["place"] + i] * n
    letters = bytes(ord(ROLES[code // 3]) for code in codes)
    illegal = sum(letters[i:i + 2] not in LEGAL for i in range(len(letters) - 1))
    cost, audit, roles = cheapest_edits(bytes(codes))
    turns = iter(places)
    behind = [(edit, None if edit == "I" else next(turns)) for edit in audit]
    return cost, illegal, audit, roles, [place for edit, place in behind if edit != "D"]


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of each conversation: a report of them, and the repaired turns.

    Turns are taken in order of ``turn_col``, nulls first; turns with one number in order of a hash.
    A turn's first fault counts: blank, duplicate (role and text seen earlier in its conversation)
    or truncated (no full stop, exclamation or question mark at the end). Null roles and texts count as empty.

    The report has a row per conversation: ``conv, gaps`` (missing turn numbers), the faults ``blank,
    duplicate, truncated, illegal`` (neighbours out of turn), ``cost`` and ``audit`` (first letters of the edits).
    The turns are ``conv, position, role, text``, inserted ones with an empty text.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("key", F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)))
    ordered = ordered_turns(rows)
    found = stored(plans(ordered), "repair-plans")

    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    sound = F.col("lead") & ~F.col("blank")
    faults = ordered.groupBy("conv", "turn").agg(
        total(F.when(F.col("blank"), F.col("n"))).alias("blank"), total(F.when(~F.col("blank"), F.col("n") - F.when(sound, 1).otherwise(0))).alias("duplicate"),
        total(F.when(sound & F.col("cut"), 1)).alias("truncated")).groupBy("conv").agg(
        (F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)) - F.count("turn")).alias("gaps"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    report = faults.join(found, "conv").select("conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    new = found.select("conv", "roles", F.posexplode("places").alias("position", "place"))
    new = new.select("conv", "position", "place", F.expr("substring(roles, position + 1, 1)").alias("new_role"))
    texts = rows.groupBy("conv", "key").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    repaired = new.join(ordered.select("place", "key"), "place", "left").join(texts, ["conv", "key"], "left")
    role = F.when(F.col("new_role") == "u", "user").when(F.col("new_role") == "a", "assistant").otherwise(F.col("role"))
    return report, repaired.select("conv", "position", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
