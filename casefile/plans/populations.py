"""Incidents against state populations: as-of matching, and rates steadied for small states."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casefile.operators.aggregate import count_by
from casefile.operators.asof import latest_known
from casefile.sources.census import LOAD_STATE_RACE_POPULATION_SQL, with_loaded
from casefile.sources.incidents import CLEAN_INCIDENTS_SQL


def match_incident_populations(clean: DataFrame, totals: DataFrame, by_race: DataFrame) -> DataFrame:
    """Each incident with the latest population of its state, and of its race there, known in its year.

    A later year is never used. Incidents without such a year, state or race keep nulls.
    """
    rows = clean.select("id", "state", "race", F.year("date").alias("year"))
    rows = latest_known(rows, totals.select("state", "year", "population"), ["state"], "year").withColumnRenamed("known_year", "population_year")
    races = by_race.select("state", "race", "year", F.col("population").alias("race_population"))
    rows = latest_known(rows, races, ["state", "race"], "year").withColumnRenamed("known_year", "race_population_year")
    return rows.select("id", "population_year", "population", "race_population_year", "race_population")


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the logarithm of the gamma function, for positive numbers."""
    x, lower = np.array(x, float), 0.0
    for _ in range(10):  # move up to where the series below holds
        small = x < 10
        lower = lower + np.where(small, 1 / x, 0)
        x = np.where(small, x + 1, x)
    y = 1 / (x * x)
    return np.log(x) - 1 / (2 * x) - y * (1 / 12 - y * (1 / 120 - y * (1 / 252 - y * (1 / 240 - y / 132)))) - lower


def _root(rising, low: float, high: float) -> float:
    """Where a function that rises through zero between two positive numbers is zero."""
    for _ in range(200):
        middle = math.sqrt(low * high)
        if middle in (low, high):
            break
        low, high = (low, middle) if rising(middle) > 0 else (middle, high)
    return middle


def gamma_of_rates(n: np.ndarray, size: np.ndarray) -> tuple[float, float] | None:
    """Shape and inverse scale of the gamma distribution of rates that makes the counts ``n`` most probable.

    Each count is Poisson-distributed around its rate times ``size``. None if the counts vary
    no more than equal rates would let them: then the likelihood has no finite maximum.
    """
    mean = n.sum() / size.sum() if len(n) else 0
    if not mean or ((n - mean * size) ** 2 - n).sum() <= 0:
        return None
    scale = lambda a: _root(lambda b: ((n * b - a * size) / (b + size)).sum(), a / mean * 1e-9, a / mean * 1e9)

    def falling(a: float) -> float:
        b = scale(a)
        return -(digamma(n + a) - digamma(np.full(len(n), a)) - np.log1p(size / b)).sum()

    shape = _root(falling, 1e-9, 1e12)
    return shape, scale(shape)


def gamma_quantiles(shape: float, shares: tuple[float, ...]) -> list[float]:
    """Quantiles of the gamma distribution with this shape and scale 1, by integrating over its logarithm."""
    middle = math.log(shape)
    u, step = np.linspace(middle - 12 / math.sqrt(shape) - 45 / shape, math.log(shape + 12 * math.sqrt(shape) + 60), 20_001, retstep=True)
    density = lambda u: np.exp(shape * (u - middle) - np.exp(u) + shape)
    at, between = density(u), density(u[:-1] + step / 2)
    below = np.concatenate([[0], np.cumsum(step / 6 * (at[:-1] + 4 * between + at[1:]))])
    found = []
    for share in shares:
        i = int(np.searchsorted(below, share * below[-1])) - 1
        rest, slope = share * below[-1] - below[i], at[i] * (shape - math.exp(u[i]))
        further = rest / at[i]
        for _ in range(4):
            further = rest / (at[i] + slope * further / 2)
        found.append(math.exp(u[i] + further))
    return found


def steadied_rate_by_state(clean: DataFrame, population: DataFrame) -> DataFrame:
    """Incidents per million of each state, pulled towards the national rate as far as its numbers are few.

    The states' rates are taken to follow one gamma distribution, fitted to all counts. Given its
    own count, each state's rate then has a mean, ``estimate``, and a 95 % range, ``low`` to ``high``.
    """
    counts = count_by(clean.select("state").filter(F.col("state").isNotNull()), "state")
    rows = population.filter("population > 0").select("state", "population").join(counts, "state", "left").fillna(0, ["n"])
    known = rows.select("n", "population").toPandas().astype(float)  # a row per state of the population table
    fitted = gamma_of_rates(known["n"].to_numpy(), known["population"].to_numpy())
    rows = rows.select("state", "n", "population", (F.col("n") * 1_000_000.0 / F.col("population")).alias("per_million"))
    if fitted is None:
        national = F.lit(float(1_000_000 * known["n"].sum() / known["population"].sum()) if len(known) else 0.0)
        found = rows.select("*", national.alias("estimate"), national.alias("low"), national.alias("high"))
    else:
        shape, scale = fitted

        @F.pandas_udf("low double, high double")
        def limits(n: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([gamma_quantiles(x + shape, (0.025, 0.975)) for x in n], columns=["low", "high"])

        per_million = lambda x: x * 1_000_000.0 / (F.col("population") + scale)
        found = rows.withColumn("limits", limits("n")).select("state", "n", "population", "per_million", per_million(F.col("n") + shape).alias("estimate"),
                                                              per_million(F.col("limits.low")).alias("low"), per_million(F.col("limits.high")).alias("high"))
    return found.orderBy(F.desc("estimate"), "state")


# DuckDB SQL stating the matched populations from the raw tables.
MATCH_INCIDENT_POPULATIONS_SQL = with_loaded(f""", clean_incidents AS ({CLEAN_INCIDENTS_SQL}), by_race AS ({LOAD_STATE_RACE_POPULATION_SQL}),
totals AS (SELECT state, year, max(population) AS population FROM loaded_population WHERE gender = 'Total' AND age_group = 'Total' GROUP BY ALL),
of_state AS (SELECT c.id, max(t.year) AS year FROM clean_incidents c JOIN totals t ON t.state = c.state AND t.year <= year(c.date) GROUP BY c.id),
of_race AS (SELECT c.id, max(t.year) AS year FROM clean_incidents c JOIN by_race t ON t.state = c.state AND t.race = c.race AND t.year <= year(c.date) GROUP BY c.id)
SELECT c.id, s.year AS population_year, t.population, r.year AS race_population_year, b.population AS race_population
FROM clean_incidents c LEFT JOIN of_state s ON s.id = c.id LEFT JOIN totals t ON t.state = c.state AND t.year = s.year
LEFT JOIN of_race r ON r.id = c.id LEFT JOIN by_race b ON b.state = c.state AND b.race = c.race AND b.year = r.year""")
