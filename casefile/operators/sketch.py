"""Approximate aggregates with stated error bounds.

* Distinct counts: HyperLogLog++ (``approx_count_distinct``) per group.
* Quantiles: Greenwald-Khanna style summaries (``percentile_approx``) per group.
* Heavy hitters: mergeable Misra-Gries summaries. Each partition keeps at most k
  counters in bounded memory; merging sums counters and subtracts the (k+1)-th largest,
  so every estimate lies within N / (k + 1) below the true count and never above it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casefile.session import checkpoint_root

# Rows that a partition holds before it adds them to its summary.
SUMMARY_ROWS = 100_000


def approx_distinct_by(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Per group: n (rows with a value, exact) and an estimate of distinct values.

    The estimate is capped by n, which it can never truly exceed.
    """
    agg = df.filter(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct(value, rsd).alias("_d"))
    return agg.select(group, "n", F.least(F.col("_d"), F.col("n")).cast("bigint").alias("n_approx"))


def approx_quantiles_by(df: DataFrame, group: str, value: str, probabilities: Sequence[float],
                        names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group: n and approximate quantiles with rank error at most n / accuracy."""
    qs = F.percentile_approx(value, list(probabilities), accuracy)
    agg = df.filter(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return agg.select(group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, keys: Sequence[str], k: int, top: int, name: str = "n_approx") -> DataFrame:
    """The ``top`` keys by estimated count from Misra-Gries summaries of size ``k``.

    Estimates lie in [true - N / (k + 1), true]. Every partition summarises its rows block
    by block in bounded memory; the per-partition summaries (at most k rows each) are
    merged with a shuffle on the key and one global cut at the (k+1)-th largest sum.
    """
    keys = list(keys)
    schema = T.StructType([df.schema[c] for c in keys] + [T.StructField("_c", T.LongType())])

    def reduce(parts: list[pa.Table]) -> pa.Table:
        """Add up counters and keep the k largest, less the (k+1)-th largest count; ties may fall to zero."""
        summed = pa.concat_tables(parts).group_by(keys, use_threads=False).aggregate([("_c", "sum")])
        counts = summed["_c_sum"].to_numpy()
        if len(counts) > k:
            order = np.argpartition(-counts, k)
            summed, counts = summed.take(order[:k]), counts[order[:k]] - counts[order[k]]
        return summed.select(keys).append_column("_c", pa.array(counts, pa.int64()))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        for batch in batches:
            ones = pa.array(np.ones(batch.num_rows, np.int64))
            parts.append(pa.Table.from_batches([batch]).append_column("_c", ones))
            waiting += batch.num_rows
            if waiting >= SUMMARY_ROWS:
                parts, waiting = [reduce(parts)], 0
        if parts:
            yield from reduce(parts).to_batches()

    checkpoint_root(df.sparkSession)
    partial = df.select(*keys).mapInArrow(summarise, schema)
    merged = partial.groupBy(*keys).agg(F.sum("_c").alias("_c")).checkpoint()
    # The (k+1)-th largest merged counter: a bounded read of k + 1 values.
    largest = [r["_c"] for r in merged.orderBy(F.col("_c").desc()).limit(k + 1).select("_c").collect()]
    cut = largest[k] if len(largest) > k else 0
    estimated = merged.select(*keys, F.greatest(F.col("_c") - F.lit(cut), F.lit(0)).cast("bigint").alias(name))
    return estimated.orderBy(F.col(name).desc(), *[F.col(c).asc_nulls_last() for c in keys]).limit(top)
