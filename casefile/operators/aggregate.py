"""Grouped counts, means, shares and rankings.

All aggregations are single ``groupBy`` stages, so Spark combines partial results on
the map side before the shuffle; a hot key (one city may hold a large share of all
rows) is reduced to one row per task before it moves. Percentages are computed with
window sums over already-aggregated rows, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def key_order(keys: str | Sequence[str]) -> list[Column]:
    """Ascending key order with nulls last, the tie-break of every ranked result."""
    return [F.col(k).asc_nulls_last() for k in _cols(keys)]


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """One row per distinct key (null is a group), with its row count."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def ranked(df: DataFrame, value: str, keys: str | Sequence[str], descending: bool = True) -> DataFrame:
    """Order by ``value`` (descending by default), ties by key ascending, nulls last."""
    first = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    return df.orderBy(first, *key_order(keys))


def ranked_count(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """``count_by`` ordered most first, ties by key."""
    return ranked(count_by(df, keys, name), name, keys)


def mean_by(df: DataFrame, keys: str | Sequence[str], value: str, name: str,
            count_name: str | None = "n_places") -> DataFrame:
    """Plain mean of ``value`` per key, each row weighing one, with the row count."""
    aggs = [F.avg(value).alias(name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*_cols(keys)).agg(*aggs)


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; null when whole is zero or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def share_within(counts: DataFrame, n: str, partition: str | Sequence[str] | None,
                 name: str = "pct") -> DataFrame:
    """Add 100 * n / (sum of n within the partition) to aggregated rows.

    ``counts`` must already be aggregated, so the window runs over few rows per
    partition key; with no partition the window spans the (small) aggregated result.
    """
    window = Window.partitionBy(*_cols(partition)) if partition else Window.partitionBy()
    return counts.withColumn(name, pct(F.col(n), F.sum(n).over(window)))


def top_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int,
                  rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``.

    A rank filter over ``row_number`` lets Spark plan a per-group limit before the
    window sort, so each group keeps at most k rows early.
    """
    window = Window.partitionBy(*_cols(group)).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(window)).filter(F.col(rank_name) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with their rank 1..k.

    The limit is planned as a bounded top-k per task plus a final merge; the rank window
    then runs over at most k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
