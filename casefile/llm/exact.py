"""Exact duplicates of whole texts, found with radix tries.

Each task first inserts the texts it reads into a compressed radix (Patricia) trie, so a
text that fills a third of the table leaves each task once. The distinct texts are then
dealt by ranges of length and hash, and each partition inserts all its full byte strings
into one trie. They arrive in byte order, so once the trie is large, every subtree beside
the latest text is complete: it is written out and forgotten. A terminal node holds the id
that stays and the number of rows.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_TRIE_BYTES = 32 << 20
LENGTH_RANGE = 64
HASH_DIGITS = 4


class RadixTrie:
    """A compressed radix trie over byte strings; ``value`` of a terminal is free to use."""

    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes = b""):
        self.label, self.children, self.value = label, {}, None

    def insert(self, key: bytes) -> "RadixTrie":
        """The terminal node of ``key``, added if it is new."""
        node, at = self, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = RadixTrie(key[at:])
            elif not key.startswith(child.label, at):
                child = node._split(child, _shared(child.label, key[at:at + len(child.label)]))
            node, at = child, at + len(child.label)
        return node

    def _split(self, child: "RadixTrie", length: int) -> "RadixTrie":
        upper = self.children[child.label[0]] = RadixTrie(child.label[:length])
        child.label = child.label[length:]
        upper.children[child.label[0]] = child
        return upper

    def terminals(self) -> Iterator["RadixTrie"]:
        """Every node that holds a value, in no set order."""
        waiting = [self]
        while waiting:
            node = waiting.pop()
            waiting.extend(node.children.values())
            if node.value is not None:
                yield node

    def release(self, key: bytes) -> Iterator["RadixTrie"]:
        """Cut off every subtree beside the path to ``key`` and return its terminals."""
        node, at = self, 0
        while node is not None:
            onward = node.children.pop(key[at], None) if at < len(key) else None
            for child in node.children.values():
                yield from child.terminals()
            node.children = {} if onward is None else {key[at]: onward}
            node, at = onward, at + len(onward.label) if onward else at


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by bisection over slices."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def content_hash(text):
    return F.sha2(text, 256)


def _better(pick, a, b):
    return b if a is None else a if b is None else pick(a, b)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """For each row, the id that stays of all rows with the same text.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``, one row per input row.
    ``keep`` names the id of a group that stays: ``smallest`` or ``largest``. A null text
    counts as empty. A null id stays only where its whole group has none. Rows that
    repeat the id that stays are all marked as kept. An empty table gives an empty result.
    """
    pick = {"smallest": min, "largest": max}[keep]
    id_type = docs.schema[id_col].dataType
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).alias("length"), content_hash(text).alias("digest"),
                       F.xxhash64(text).alias("twin"), text.cast("binary").alias("body"))

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held = RadixTrie(), 0
        for batch in batches:
            for id_, length, digest, twin, body in zip(*(c.to_pylist() for c in batch.columns)):
                node = trie.insert(body)
                if node.value is None:
                    node.value, held = [id_, length, digest, twin, body, 1], held + length + 200
                else:
                    node.value[0], node.value[5] = _better(pick, node.value[0], id_), node.value[5] + 1
                if held > TASK_TRIE_BYTES:
                    yield from _rows(trie)
                    trie, held = RadixTrie(), 0
        yield from _rows(trie)

    def _rows(trie: RadixTrie) -> Iterator[pa.RecordBatch]:
        found = [node.value for node in trie.terminals()]
        for at in range(0, len(found), 2000):
            yield _batch(found[at:at + 2000], texts_schema)

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held = RadixTrie(), 0
        for batch in batches:
            for id_, length, digest, twin, body, n in zip(*(c.to_pylist() for c in batch.columns)):
                node = trie.insert(body)
                if node.value is None:
                    node.value, held = [length, digest, twin, id_, n], held + length + 200
                else:
                    node.value[3:] = _better(pick, node.value[3], id_), node.value[4] + n
                if held > TASK_TRIE_BYTES:
                    yield _batch([done.value for done in trie.release(body)], owners_schema)
                    held = length
        yield _batch([node.value for node in trie.terminals()], owners_schema)

    sample = docs.limit(0).select(F.col(id_col).alias("id")).toArrow().schema.field("id").type
    texts_schema = pa.schema([("id", sample), ("length", pa.int32()), ("digest", pa.string()), ("twin", pa.int64()), ("body", pa.binary()), ("n", pa.int64())])
    owners_schema = pa.schema([("length", pa.int32()), ("digest", pa.string()), ("twin", pa.int64()), ("keep_id", sample), ("group_size", pa.int64())])
    kind = id_type.simpleString()
    texts = rows.mapInArrow(of_task, f"id {kind}, length int, digest string, twin bigint, body binary, n bigint")
    owned = (texts.repartition(F.floor(F.col("length") / LENGTH_RANGE), F.substring("digest", 1, HASH_DIGITS)).sortWithinPartitions("body")
             .mapInArrow(owners, f"length int, digest string, twin bigint, keep_id {kind}, group_size bigint"))
    return (rows.drop("body").join(owned, ["length", "digest", "twin"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def _batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` without the rows that ``exact_duplicates`` does not keep."""
    dropped = (exact_duplicates(docs, id_col, text_col, keep).where(~F.col("kept"))
               .select(F.col(id_col).alias("_dropped_id"), F.col("text_sha256").alias("_dropped_digest")))
    digest = F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)
    return docs.join(dropped, docs[id_col].eqNullSafe(dropped["_dropped_id"]) & (digest == dropped["_dropped_digest"]), "left_anti")
