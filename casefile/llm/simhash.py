"""SimHash near-duplicates, found by multi-index hashing.

A fingerprint is cut into segments, so few of them that two linked fingerprints differ
by at most one bit in some segment. Each distinct fingerprint looks up its own value and
every one-bit neighbour of each segment, and complete distances decide.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from casefile.llm.components import connected_components
from casefile.llm.storage import stored
from casefile.session import checkpoint_root

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
SEED = 42
BUCKET_ROWS = 2048


def fingerprint(body: bytes, width: int = 3) -> int:
    """Signed 64-bit SimHash of ``body`` in UTF-8: a bit is set if over half the XXH64
    hashes of its ``width``-word shingles have it. A-Z count as a-z, words end at ASCII
    white space, and fewer words than ``width`` form one shingle. No word gives zero."""
    words = body.translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    n = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    slots = hashes.view(np.uint8).reshape(n, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(slots.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, width: int = 3) -> Column:
    """``fingerprint`` of a text column; null counts as empty."""
    @F.pandas_udf("bigint")
    def of_texts(bodies: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in bodies:
            yield pd.Series([fingerprint(b, width) for b in series], dtype="int64")

    return of_texts(F.coalesce(text, F.lit("")).cast("binary"))


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at ``max_bits`` or fewer differing bits.

    ``prints`` has distinct ``print`` (signed 64 bits) and ``node``. Fingerprints that
    meet in a bucket are compared block by block, each block pair in a row of its own,
    and a bucket gives links that span its groups instead of all its pairs.
    """
    segments = max_bits // 2 + 1
    width = 64 // segments
    cuts = [(i, i * width, width if i < segments - 1 else 64 - i * width) for i in range(segments)]
    entries = prints.select("print", "node", F.explode(F.array(*(
        F.struct(F.lit(i).alias("segment"), F.lit(w).alias("bits"), _segment(F.col("print"), shift, w).alias("value"))
        for i, shift, w in cuts))).alias("s")).select("print", "node", "s.*")
    one = F.expr("shiftleft(1L, bit)")  # of two neighbours, the one without the bit looks up the other
    flips = (entries.withColumn("bit", F.explode(F.expr("sequence(0, bits - 1)"))).where(F.col("value").bitwiseAND(one) == 0)
             .withColumn("value", F.col("value").bitwiseOR(one)).drop("bit"))
    key = ["segment", "value"]
    looked_up = entries.withColumn("own", F.lit(True)).union(flips.withColumn("own", F.lit(False))).drop("bits")
    met = looked_up.groupBy(key).agg(F.count("*").alias("n"), F.max("own").alias("own")).where("own and n > 1").drop("own")
    blocks = F.ceil(F.col("n") / BUCKET_ROWS).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    members = (looked_up.drop("own").join(met, key).withColumn("blocks", blocks).withColumn("block", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .groupBy(*key, F.least("block", "other"), F.greatest("block", "other"))
               .agg(F.collect_list(F.struct("print", "node")).alias("members")).select("members"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            ends, flat = lists.offsets.to_numpy(), lists.values
            bits, nodes = flat.field(0).to_numpy().view(np.uint64), flat.field(1).to_numpy()
            found = [spanning_links(bits[i:j], nodes[i:j], max_bits) for i, j in zip(ends, ends[1:])]
            a, b = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return members.mapInArrow(linked, "a bigint, b bigint").distinct()


def _segment(value: Column, shift: int, bits: int) -> Column:
    return F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << bits) - 1 if bits < 64 else -1)).cast("bigint")


def spanning_links(bits: np.ndarray, nodes: np.ndarray, max_bits: int) -> np.ndarray:
    """Two rows of nodes: links that span the groups which close fingerprints form."""
    links, left = [], np.arange(len(bits))
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            near = np.bitwise_count(bits[left] ^ bits[at]) <= max_bits
            if near.any():
                reached, left = left[near], left[~near]
                links.append(np.stack([np.full(len(reached), nodes[at]), nodes[reached]]))
                waiting.extend(reached)
    return np.concatenate(links, axis=1) if links else np.empty((2, 0), np.int64)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_bits: int = 3) -> DataFrame:
    """Each row's fingerprint and the smallest id reachable over links of close fingerprints.

    Returns ``id_col, fingerprint`` (16 hex digits) ``, component_id``, one row per input
    row. Ids are whole numbers. A null text counts as empty, and texts without a word
    share the fingerprint zero. A row without an id gets the component of its
    fingerprint, and none if no row with that fingerprint has an id.
    """
    checkpoint_root(docs.sparkSession)
    rows = stored(docs.select(F.col(id_col).cast("bigint").alias("id"), fingerprints(F.col(text_col), width).alias("print")), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("node")).where("node is not null"), "distinct-fingerprints")
    groups = connected_components(near_links(prints, max_bits))
    component = prints.join(groups.hint("merge"), "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return rows.join(component.hint("merge"), "print", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with the smallest id of each near-duplicate group; rows without an id stay."""
    dropped = near_duplicates(docs, id_col, text_col, width, max_bits).where(F.col("component_id") != F.col(id_col))
    dropped = dropped.select(F.col(id_col).alias("_dropped_id"))
    return docs.join(dropped, docs[id_col] == dropped["_dropped_id"], "left_anti")
