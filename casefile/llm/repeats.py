"""Long passages that texts repeat, found in a De Bruijn graph of word k-mers.

Every window of ``width`` words is an edge of the graph. A window's anchor is the short
word sequence in it with the lowest hash, so equal windows have equal anchors. Anchors are
about an eighth as many as windows, and only windows whose anchor occurs twice become
edges. Joins give each repeated edge its first place in the corpus. Edges that follow one
another both in a text and at their first places form a path without branches, which
becomes one span with the place it repeats.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from casefile.llm.storage import stored

ANCHOR_WORDS = 5
FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def word_hashes(body: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words end at ASCII white space."""
    words = body.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def sequence_hashes(words: np.ndarray, width: int, factor: np.uint64) -> np.ndarray:
    """A hash of each ``width`` consecutive words."""
    n = len(words) - width + 1
    if n < 1:
        return words[:0]
    total = words[:n].copy()
    for i in range(1, width):
        total = (total ^ total >> np.uint64(29)) * factor + words[i:i + n]
    return (total ^ total >> np.uint64(32)) * factor


def anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all short sequences, and for each window where its anchor starts."""
    short = sequence_hashes(words, ANCHOR_WORDS, FACTORS[0])
    if len(words) < width:
        return short, np.empty(0, np.int64)
    each = np.lib.stride_tricks.sliding_window_view(short, width - ANCHOR_WORDS + 1)
    return short, each.argmin(1) + np.arange(len(each))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 20) -> DataFrame:
    """Spans of words covered by windows that also start earlier in the corpus.

    Returns ``id, start, end, source_id, source_start``: word positions, end exclusive, and an earlier
    place of the same words, in a text with a smaller id or earlier in the same text.
    Ids are whole numbers; rows without one are left out. Null texts have no words.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("body")).where("id is not null and body is not null")

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                short, places = anchors(word_hashes(body), width)
                places = np.unique(places)
                if len(places):
                    yield _columns(anchor=short[places].view(np.int64), id=np.full(len(places), id_), at=places.astype(np.int32))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, body, marks in zip(*(c.to_pylist() for c in batch.columns)):
                words = word_hashes(body)
                short, places = anchors(words, width)
                hashes = sequence_hashes(words, width, FACTORS[1]).view(np.int64)
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(places)) + 1, [len(places)]])
                marked = np.isin(places[cuts[:-1]], marks)
                runs = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(hashes)).filter(pa.array(marked))
                at = cuts[:-1][marked]
                yield _columns(anchor=short[places[at]].view(np.int64), id=np.full(len(at), id_), at=at.astype(np.int32), edges=runs)

    found = stored(rows.mapInArrow(anchored, "anchor bigint, id bigint, at int"), "anchors")
    # Written, so that the join with a very common anchor can be split.
    twice = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    marks = found.join(twice, "anchor").groupBy("id").agg(F.collect_list("at").alias("marks"))
    runs = rows.join(marks, "id").select("id", "body", "marks").mapInArrow(edges, "anchor bigint, id bigint, at int, edges array<bigint>")
    runs = stored(runs.withColumn("run", F.xxhash64("edges")), "repeated-windows")

    # Equal runs of edges repeat the first of them whole. Different runs with one anchor can
    # still share edges, which their first places show.
    first = runs.groupBy("anchor", "run").agg(F.min(F.struct("id", "at", "edges")).alias("source"), F.count("*").alias("n"))
    whole = (runs.select("anchor", "run", "id", "at", F.size("edges").alias("n"))
             .join(first.where("n > 1").select("anchor", "run", F.col("source.id").alias("source_id"), F.col("source.at").alias("source_at")), ["anchor", "run"]))
    branching = first.groupBy("anchor").agg(F.count("*").alias("runs")).where("runs > 1").drop("runs")
    single = (first.join(branching, "anchor").select("anchor", "source.id", "source.at", F.posexplode("source.edges").alias("i", "edge"))
              .select("anchor", "edge", "id", (F.col("at") + F.col("i")).alias("at"), F.lit(1).alias("n")))
    places = single.groupBy("anchor", "edge").agg(F.min(F.struct("id", "at")).alias("source"), F.count("*").alias("times")).where("times > 1")
    parts = single.join(places.select("anchor", "edge", F.col("source.id").alias("source_id"), F.col("source.at").alias("source_at")), ["anchor", "edge"])
    later = whole.drop("anchor", "run").union(parts.drop("anchor", "edge")).where("source_id != id or source_at != at")

    # Along a path, position and first place ascend together; a gap starts a new path.
    path = Window.partitionBy("id", "source_id", "shift").orderBy("at")
    later = later.withColumn("shift", F.col("at") - F.col("source_at"))
    later = later.withColumn("new", F.coalesce(F.col("at") > F.lag(F.col("at") + F.col("n")).over(path), F.lit(True)).cast("int"))
    paths = later.withColumn("path", F.sum("new").over(path)).groupBy("id", "source_id", "shift", "path")
    return (paths.agg(F.min("at").alias("start"), (F.max(F.col("at") + F.col("n")) + width - 1).alias("end"))
            .select("id", "start", "end", "source_id", (F.col("start") - F.col("shift")).alias("source_start")))


def _columns(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 20) -> DataFrame:
    """Texts less the words of ``repeated_spans``, the rest joined by single spaces.

    Returns ``id_col, n_words, n_removed, kept_text`` (UTF-8), one row per input row. Rows
    that share an id are each relieved of the spans found under it.
    """
    spans = repeated_spans(docs, id_col, text_col, width).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("n_words bigint, n_removed bigint, kept_text binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for bodies, cuts in batches:
            yield pd.DataFrame([_cut(*row) for row in zip(bodies, cuts)], columns=["n_words", "n_removed", "kept_text"])

    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))
    joined = rows.join(spans, rows["_id"] == spans["id"], "left")
    return joined.select(F.col("_id").alias(id_col), cut.asNondeterministic()("body", "spans").alias("rest")).select(id_col, "rest.*")


def _cut(body: bytes, spans) -> tuple[int, int, bytes]:
    words = body.split()
    kept = np.ones(len(words), bool)
    for span in spans if spans is not None else ():
        kept[span["start"]:span["end"]] = False
    return len(words), int(len(words) - kept.sum()), b" ".join(w for w, k in zip(words, kept) if k)
