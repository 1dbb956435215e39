"""LIBSVM parsing on hand-built lines (made up for the test), and a round trip through
Spark's libsvm source."""

from casefile.sources.libsvm import libsvm_rejects, load_vectors, read_libsvm_rows
from casefile.sources.raw import RAW_SCHEMAS

LINES = [
    "2 1:43 2:1.3 8:21.2 67:1 69:1",
    "  0 1:47 3:2.8   ",
    "",
    "# a comment",
    "label features",
    "1 3:1 2:1",
    "1 0:5",
    "1 2:x",
    "4",
]


def test_parse_and_quarantine(spark):
    raw = spark.createDataFrame([(x,) for x in LINES], RAW_SCHEMAS["libsvm_rows"])
    rows = [(r["label"], list(r["indices"]), list(r["values"])) for r in read_libsvm_rows(raw).collect()]
    assert sorted(rows) == sorted([(2.0, [1, 2, 8, 67, 69], [43.0, 1.3, 21.2, 1.0, 1.0]),
                                   (0.0, [1, 3], [47.0, 2.8]), (4.0, [], [])])
    rejected = sorted(r["line"] for r in libsvm_rejects(raw).collect())
    assert rejected == ["1 0:5", "1 2:x", "1 3:1 2:1", "label features"]


def test_round_trip_through_spark_source(spark, scratch):
    lines = ["2 1:43 2:1.3 8:21.2", "0 1:47 3:2.8"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/lines")
    vectors = sorted((r["label"], r["features"].toArray().tolist()) for r in load_vectors(spark, f"{scratch}/lines", 8).collect())
    assert vectors == [(0.0, [47.0, 0.0, 2.8, 0, 0, 0, 0, 0]), (2.0, [43.0, 1.3, 0, 0, 0, 0, 0, 21.2])]
