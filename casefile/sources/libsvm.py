"""LIBSVM text: validating parser with quarantine, and reading vectors for training.

Lines are parsed with SQL string and higher-order functions, so the whole file is
checked in parallel without Python. Valid lines can then be written as text and read
back with Spark's ``libsvm`` source, which builds the sparse vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefile.functions.parse import DECIMAL_PATTERN, trimmed

_NUMBER = DECIMAL_PATTERN.strip("^$")
# A whole data line: a numeric label, then space-separated index:value pairs. The group is
# possessive, so a line may hold any number of pairs without deep recursion.
LINE_PATTERN = rf"^{_NUMBER}( +[0-9]+:{_NUMBER})*+$"
_INF = float("inf")


def parsed_lines(raw: DataFrame) -> DataFrame:
    """Every raw line with its trimmed text, parse result and ``reject_reason``.

    Blank lines and '#' comments are marked 'skipped'; malformed data lines 'malformed'.
    One pattern checks the line's shape; the line is then split once, in stages, so
    each array is built once per row. Indices must be at least 1 and strictly
    ascending (the sorted array equals the written one and has no repeats), and values
    must be finite.
    """
    text = raw.select(trimmed("line").alias("text"))
    shaped = text.select("text", F.col("text").rlike(LINE_PATTERN).alias("_shape"),
                         F.split("text", " +").alias("_tokens"))
    pairs = shaped.select("text", "_shape", F.col("_tokens")[0].alias("_label"),
                          F.slice("_tokens", 2, F.greatest(F.size("_tokens") - 1, F.lit(0))).alias("_pairs"))
    split_pairs = pairs.select("text", "_shape", "_label",
                               F.transform("_pairs", lambda p: F.split(p, ":")).alias("_kv"))
    arrays = split_pairs.select(
        "text", "_shape", F.col("_label").try_cast("double").alias("label"),
        F.transform("_kv", lambda kv: F.get(kv, 0).try_cast("int")).alias("indices"),
        F.transform("_kv", lambda kv: F.get(kv, 1).try_cast("double")).alias("values"))
    n = F.size("indices")
    ascending = (F.array_sort("indices") == F.col("indices")) & (F.size(F.array_distinct("indices")) == n)
    positive = F.coalesce(F.array_min("indices") >= 1, F.lit(True))
    no_overflow = F.coalesce(F.forall("indices", lambda i: i.isNotNull()), F.lit(True))
    finite = F.coalesce((F.array_max("values") < F.lit(_INF)) & (F.array_min("values") > F.lit(-_INF)), F.lit(True))
    label_ok = F.abs(F.col("label")) < F.lit(_INF)
    valid = F.col("_shape") & label_ok & ascending & positive & no_overflow & finite
    skipped = (F.col("text") == "") | F.col("text").startswith("#")
    reason = F.when(skipped, F.lit("skipped")).when(~F.coalesce(valid, F.lit(False)), F.lit("malformed"))
    return arrays.select("text", "label", "indices", "values", reason.alias("reject_reason"))


def read_libsvm_rows(raw: DataFrame) -> DataFrame:
    """Accepted lines: label, 1-based indices and values in written order.

    Filtering pushes the reject test below the parse, which evaluates the array
    expressions again; jobs over large files parse once into a table and filter that.
    """
    return parsed_lines(raw).filter(F.col("reject_reason").isNull()).select("label", "indices", "values")


def libsvm_rejects(raw: DataFrame) -> DataFrame:
    """Malformed lines with their reason (blank and comment lines are not rejects)."""
    return malformed_lines(parsed_lines(raw))


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """The malformed lines of ``parsed_lines`` output, with their reason."""
    return parsed.filter(F.col("reject_reason") == "malformed").select(F.col("text").alias("line"), "reject_reason")


def largest_index(rows: DataFrame) -> DataFrame:
    """One row: the number of rows and the largest feature index."""
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), F.max(F.array_max("indices")).alias("max_index"))


def load_vectors(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read LIBSVM text with Spark's source: label and a sparse ``features`` vector."""
    return spark.read.format("libsvm").option("numFeatures", str(num_features)).load(path)


# DuckDB SQL stating the accepted lines of ``libsvm_rows``.
READ_LIBSVM_SQL = r"""
WITH t AS (SELECT trim(line) AS text FROM libsvm_rows),
tok AS (SELECT text, string_split_regex(text, ' +') AS tokens FROM t WHERE text <> '' AND NOT starts_with(text, '#')),
parts AS (
  SELECT text, tokens[1] AS label_text, tokens[2:] AS pairs,
         list_transform(tokens[2:], lambda p: TRY_CAST(split_part(p, ':', 1) AS INTEGER)) AS indices,
         list_transform(tokens[2:], lambda p: TRY_CAST(split_part(p, ':', 2) AS DOUBLE)) AS "values"
  FROM tok)
SELECT CAST(label_text AS DOUBLE) AS label, indices, "values" FROM parts
WHERE regexp_full_match(label_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND coalesce(list_bool_and(list_transform(pairs, lambda p:
        regexp_full_match(p, '[0-9]+:[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))), true)
  AND coalesce(list_bool_and(list_transform(indices, lambda i: i IS NOT NULL AND i >= 1)), true)
  AND coalesce(list_bool_and(list_transform(range(1, len(indices)), lambda k: indices[k] < indices[k + 1])), true)
  AND coalesce(list_bool_and(list_transform("values", lambda v: isfinite(v))), true)
"""
