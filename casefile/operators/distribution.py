"""Histograms and kernel density estimates per group.

Both first reduce the data to counts per (group, value), so the work after the shuffle
is proportional to the distinct values, not the rows. Grids of bins or points are
generated per group with ``sequence`` and ``explode`` and joined back, which fills
empty bins without any cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram_by(df: DataFrame, group: str, value: str, low: float, high: float, width: float) -> DataFrame:
    """Equal-width bins over [low, high], the last bin closed.

    One row per group and bin, empty bins included: bin_start, bin_end, n; plus the
    group's total rows (values outside the range included) and its fullest bin.
    """
    n_bins = int(round((high - low) / width))
    v = F.col(value)
    in_range = v.isNotNull() & (v >= low) & (v <= high)
    bin_index = F.least(F.floor((v - F.lit(low)) / F.lit(width)).cast("int"), F.lit(n_bins - 1))
    binned = df.select(group, F.when(in_range, bin_index).alias("_bin"))
    per_value = binned.groupBy(group, "_bin").agg(F.count(F.lit(1)).alias("n"))
    totals = per_value.groupBy(group).agg(F.sum("n").alias("group_total"))
    grid = totals.select(group, "group_total",
                         F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("_bin"))
    counts = per_value.filter(F.col("_bin").isNotNull())
    filled = (grid.join(counts, [group, "_bin"], "left")
              .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")))
    with_max = filled.withColumn("max_bin_n", F.max("n").over(Window.partitionBy(group)))
    return with_max.select(
        group,
        (F.lit(low) + F.col("_bin") * F.lit(width)).cast("int").alias("bin_start"),
        (F.lit(low) + (F.col("_bin") + 1) * F.lit(width)).cast("int").alias("bin_end"),
        "n",
        F.col("group_total").cast("bigint").alias("group_total"),
        F.col("max_bin_n").cast("bigint").alias("max_bin_n"),
    )


def epanechnikov_density_by(df: DataFrame, group: str, value: str, grid_low: int, grid_high: int,
                            bandwidth: float) -> DataFrame:
    """Epanechnikov kernel density per group on the integer grid [grid_low, grid_high].

    density(x) = mean over the group's values a of K((x - a) / h) / h, with
    K(u) = 0.75 * (1 - u^2) for |u| <= 1 and 0 otherwise. Each distinct value adds
    only to the grid points within one bandwidth of it, so the cost is distinct values
    times 2h + 1 points, whatever the row count.
    """
    h = float(bandwidth)
    v = F.col(value).cast("double")
    counted = (df.filter(F.col(value).isNotNull())
               .groupBy(group, v.alias("_a")).agg(F.count(F.lit(1)).alias("_c")))
    lo = F.greatest(F.ceil(F.col("_a") - h), F.lit(grid_low)).cast("int")
    hi = F.least(F.floor(F.col("_a") + h), F.lit(grid_high)).cast("int")
    near = (counted.filter(lo <= hi)
            .select(group, "_a", "_c", F.explode(F.sequence(lo, hi)).alias("x")))
    u = (F.col("x") - F.col("_a")) / F.lit(h)
    kernel = F.when(F.abs(u) <= 1, F.lit(0.75) * (F.lit(1.0) - u * u)).otherwise(F.lit(0.0)) / F.lit(h)
    sums = near.groupBy(group, "x").agg(F.sum(F.col("_c") * kernel).alias("_s"))
    totals = counted.groupBy(group).agg(F.sum("_c").alias("_n"))
    grid = totals.select(group, "_n", F.explode(F.sequence(F.lit(grid_low), F.lit(grid_high))).alias("x"))
    return (grid.join(sums, [group, "x"], "left")
            .select(group, F.col("x").cast("int").alias("x"),
                    (F.coalesce(F.col("_s"), F.lit(0.0)) / F.col("_n")).alias("density")))
