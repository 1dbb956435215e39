"""Months in which a state's level of incidents changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casefile.operators.aggregate import count_by


def best_periods(n: np.ndarray, days: np.ndarray) -> list[tuple[int, int]]:
    """Divide months into periods of steady level: first month and month after the last of each.

    A period with N incidents in D days costs 3 ln M - 2 N ln(N / D) for M months in all, so a
    further period must explain its counts that much better. The cheapest division of each
    beginning of the series extends that of a shorter one.
    """
    months = len(n)
    total, length = np.concatenate([[0], np.cumsum(n)]), np.concatenate([[0], np.cumsum(days)])
    cost, start = np.zeros(months + 1), np.zeros(months + 1, int)
    for stop in range(1, months + 1):
        inside = total[stop] - total[:stop]
        fit = inside * np.log(np.where(inside, inside, 1) / np.where(inside, length[stop] - length[:stop], 1))
        found = cost[:stop] + 3 * np.log(months) - 2 * fit
        start[stop] = found.argmin()
        cost[stop] = found[start[stop]]
    periods, stop = [], months
    while stop:
        periods.append((int(start[stop]), stop))
        stop = int(start[stop])
    return periods[::-1]


def state_level_shifts(clean: DataFrame) -> DataFrame:
    """Each state's periods of steady incident numbers: ``state, first_month, last_month, n, per_day``.

    Months run from the first to the last incident with a state, the same for every state, and a
    month without incidents counts as 0. Only monthly counts are grouped by state.
    """
    months = clean.filter(F.col("state").isNotNull()).select("state", F.trunc("date", "month").alias("month"))
    ends = months.agg(F.min("month"), F.max("month")).first()
    schema = "state string, first_month date, last_month date, n bigint, per_day double"
    if ends[0] is None:
        return clean.sparkSession.createDataFrame([], schema)
    calendar = pd.period_range(ends[0], ends[1], freq="M")
    days = calendar.days_in_month.to_numpy()

    def divided(counts: pd.DataFrame) -> pd.DataFrame:
        n = np.zeros(len(calendar), np.int64)
        n[calendar.get_indexer(pd.PeriodIndex(pd.to_datetime(counts["month"]), freq="M"))] = counts["n"]
        rows = [(counts["state"].iloc[0], calendar[a].start_time.date(), calendar[b - 1].start_time.date(), int(n[a:b].sum()), n[a:b].sum() / days[a:b].sum())
                for a, b in best_periods(n, days)]
        return pd.DataFrame(rows, columns=["state", "first_month", "last_month", "n", "per_day"])

    return count_by(months, ["state", "month"]).groupBy("state").applyInPandas(divided, schema).orderBy("state", "first_month")
