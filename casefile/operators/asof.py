"""As-of joins: the newest fact known at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_known(rows: DataFrame, facts: DataFrame, by: Sequence[str], at: str) -> DataFrame:
    """Add to each row the newest of ``facts`` with the same ``by`` and a time ``at`` no later than its own.

    ``facts`` have one row per ``by`` and ``at``; their time becomes ``known_<at>``. Rows without such
    a fact, or with a null key or time, stay with nulls. Only the distinct keys and times of the rows
    are sorted with the facts, so a hot key costs no more than the times at which it occurs.
    """
    keys = [*by, at]
    values = [c for c in facts.columns if c not in keys]
    told = facts.select(*keys, F.struct(F.col(at).alias(f"known_{at}"), *values).alias("_fact"))
    asked = rows.select(*keys).dropna().distinct().withColumn("_fact", F.lit(None).cast(told.schema["_fact"].dataType))
    so_far = Window.partitionBy(*by).orderBy(F.col(at), F.col("_fact").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = told.unionByName(asked).withColumn("_latest", F.last("_fact", ignorenulls=True).over(so_far))
    found = found.filter(F.col("_fact").isNull()).select(*keys, "_latest.*")
    return rows.join(found, keys, "left")
