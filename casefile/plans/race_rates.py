"""Killings per race against yearly populations by race.

Incidents and populations are both reduced to one row per state, year and race before
they meet, so joins run over aggregated rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casefile.functions.codes import MAJOR_RACES
from casefile.operators.aggregate import count_by
from casefile.operators.logit import ridge_logit
from casefile.plans.cohorts import UNJUST_SQL, unjust
from casefile.session import job_folder
from casefile.sources.census import LOAD_STATE_RACE_POPULATION_SQL
from casefile.sources.incidents import with_clean_incidents
from casefile.sources.sinks import write_table


def rate_by_race_year(clean: DataFrame, populations: DataFrame) -> DataFrame:
    """Incidents per million of each major race and year, against the race's national population of that year."""
    incidents = count_by(clean.filter(F.col("race").isin(MAJOR_RACES)).select("race", F.year("date").alias("year")), ["race", "year"])
    national = populations.groupBy("race", "year").agg(F.sum("population").alias("population"), F.count("*").alias("n_states"))
    return incidents.join(national, ["race", "year"]).select(
        "race", "year", "n", "population", "n_states",
        F.try_divide(F.col("n") * 1_000_000.0, F.col("population")).alias("per_million")).orderBy("race", "year")


def rate_by_state_race(clean: DataFrame, populations: DataFrame, year: int = 2016) -> DataFrame:
    """Incidents of all years per million of each state's major races in one year."""
    incidents = count_by(clean.filter(F.col("race").isin(MAJOR_RACES)).select("state", "race"), ["state", "race"])
    of_year = populations.filter(F.col("year") == year).select("state", "race", "population")
    return incidents.join(of_year, ["state", "race"]).select(
        "state", "race", "n", "population",
        F.try_divide(F.col("n") * 1_000_000.0, F.col("population")).alias("per_million")).orderBy("state", "race")


COHORTS = ["all", "unjust"]


def disparity_strata(clean: DataFrame, populations: DataFrame) -> DataFrame:
    """Each state and year with people: its incidents by cohort and race, and its people by race."""
    cohorts = dict(zip(COHORTS, (F.lit(True), unjust())))
    place = ["state", "year"]
    incidents = clean.filter(F.col("race").isin(MAJOR_RACES)).withColumn("year", F.year("date")).groupBy(*place).agg(
        *[F.count_if(member & (F.col("race") == race)).alias(f"{cohort}_{race}")
          for cohort, member in cohorts.items() for race in MAJOR_RACES])
    people = populations.filter(F.col("race").isin(MAJOR_RACES)).groupBy(*place).agg(
        F.sum("population").alias("people"),
        *[F.sum(F.when(F.col("race") == race, F.col("population")).otherwise(0)).alias(f"people_{race}") for race in MAJOR_RACES])
    return incidents.join(people.filter("people > 0"), place)


def race_disparity(clean: DataFrame, populations: DataFrame) -> DataFrame:
    """Observed incidents per race against those expected from its share of the population.

    Expected numbers are summed over states and years: each spreads its incidents over the
    races by population. Two cohorts, all incidents and the unjust ones, give ten rows.
    """
    return disparity_of(disparity_strata(clean, populations))


def disparity_of(strata: DataFrame) -> DataFrame:
    """The ten rows of ``race_disparity`` from its strata."""
    sums = []
    for cohort in COHORTS:
        total = sum(F.col(f"{cohort}_{race}") for race in MAJOR_RACES)
        for race in MAJOR_RACES:
            sums.append(F.struct(
                F.lit(cohort).alias("cohort"), F.lit(race).alias("race"),
                F.coalesce(F.sum(f"{cohort}_{race}"), F.lit(0)).alias("n"),
                F.coalesce(F.sum(total * F.col(f"people_{race}") / F.col("people")), F.lit(0.0)).alias("n_expected")))
    found = strata.agg(F.array(*sums).alias("rows"))
    return found.select(F.inline("rows")).withColumn("ratio", F.try_divide(F.col("n").cast("double"), F.col("n_expected")))


def resampled_ratios(counts: np.ndarray, shares: np.ndarray, dice: np.random.Generator) -> np.ndarray:
    """Each race's ratio of observed to expected incidents in one resample.

    ``counts`` are incidents and ``shares`` of the people, by stratum and race. Drawing as many
    incidents as there are, with replacement, is one multinomial draw over those counts.
    """
    drawn = dice.multinomial(counts.sum(), counts.ravel() / counts.sum()).reshape(counts.shape)
    expected = drawn.sum(1) @ shares
    return np.divide(drawn.sum(0), expected, out=np.full(len(expected), np.nan), where=expected > 0)


def race_disparity_intervals(clean: DataFrame, populations: DataFrame, resamples: int = 20_000) -> DataFrame:
    """The ratios of ``race_disparity`` with their 95 % bootstrap intervals.

    Incidents count by state, year and race, and that table alone is resampled, so the work doesn't
    grow with the incidents. 20,000 resamples place a percentile within a half point of its rank.
    """
    spark = clean.sparkSession
    strata = disparity_strata(clean, populations).orderBy("state", "year").toPandas()  # a row per state and year of the population table
    people = strata[[f"people_{race}" for race in MAJOR_RACES]].to_numpy(float)
    shares = people / strata[["people"]].to_numpy(float)
    counts = {cohort: strata[[f"{cohort}_{race}" for race in MAJOR_RACES]].to_numpy(np.int64) for cohort in COHORTS}

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cohort, own in counts.items():
                if own.sum():
                    ratios = [resampled_ratios(own, shares, np.random.default_rng([i, len(cohort)])) for i in batch["id"]]
                    yield pd.DataFrame({"cohort": cohort, "race": MAJOR_RACES * len(ratios), "resampled": np.concatenate(ratios)})

    drawn = spark.range(resamples).mapInPandas(draw, "cohort string, race string, resampled double").filter(~F.isnan("resampled"))
    limits = drawn.groupBy("cohort", "race").agg(F.percentile("resampled", [0.025, 0.975]).alias("limits"))
    rows = disparity_of(spark.createDataFrame(strata)) if len(strata) else race_disparity(clean, populations)
    low, high = (F.when(F.col("ratio").isNotNull(), F.get("limits", i)) for i in (0, 1))
    return rows.join(limits, ["cohort", "race"], "left").select("cohort", "race", "ratio", low.alias("low"), high.alias("high"))


def unjust_odds(clean: DataFrame, places: DataFrame) -> DataFrame:
    """How race, gender, age and the place's figures change the odds that a killing was unjust.

    ``places`` is the result of ``match_incident_places``. Incidents that lack one of the facts are
    left out. Odds ratios are against white men, per ten years of age, ten points of poverty or
    schooling, and 10,000 dollars of income, each with a 95 % interval. The rows are read several
    times, so they are written first.
    """
    spark = clean.sparkSession
    figures = ["median_income", "poverty_rate", "pct_completed_hs"]
    known = clean.filter(F.col("race").isin(MAJOR_RACES) & F.col("gender").isin("M", "F") & F.col("age").isNotNull())
    rows = known.select("id", "race", "gender", "age", unjust().alias("unjust")).join(places.select("id", *figures).dropna(), "id")
    out = job_folder(spark, "unjust_odds", fresh=True)
    write_table(rows.drop("id"), f"{out}/table")
    terms = {race: F.col("race") == race for race in MAJOR_RACES if race != "W"} | {"F": F.col("gender") == "F"}
    terms |= {"age": F.col("age") / 10, "poverty_rate": F.col("poverty_rate") / 10, "pct_completed_hs": F.col("pct_completed_hs") / 10, "median_income": F.col("median_income") / 10_000}
    found = ridge_logit(spark.read.parquet(f"{out}/table"), terms, F.col("unjust"))
    odds = [(term, math.exp(c), math.exp(c - 1.96 * error), math.exp(c + 1.96 * error)) for term, (c, error) in found.items()]
    return spark.createDataFrame(odds, "term string, odds_ratio double, low double, high double")


# DuckDB SQL stating each result above from the raw tables.
_MAJOR = "('W', 'B', 'H', 'A', 'N')"
_POPULATIONS = f", populations AS ({LOAD_STATE_RACE_POPULATION_SQL})"

RATE_BY_RACE_YEAR_SQL = with_clean_incidents(f"""{_POPULATIONS},
kills AS (SELECT race, CAST(year(date) AS INTEGER) AS year, count(*) AS n FROM clean_incidents WHERE race IN {_MAJOR} GROUP BY ALL),
nation AS (SELECT race, year, CAST(sum(population) AS BIGINT) AS population, count(*) AS n_states FROM populations GROUP BY ALL)
SELECT race, year, n, population, n_states, CASE WHEN population > 0 THEN n * 1000000.0::DOUBLE / population END AS per_million
FROM kills JOIN nation USING (race, year)""")
RATE_BY_STATE_RACE_SQL = with_clean_incidents(f"""{_POPULATIONS}
SELECT c.state, c.race, count(*) AS n, any_value(p.population) AS population,
       CASE WHEN any_value(p.population) > 0 THEN count(*) * 1000000.0::DOUBLE / any_value(p.population) END AS per_million
FROM clean_incidents c JOIN populations p ON p.state = c.state AND p.race = c.race AND p.year = 2016
WHERE c.race IN {_MAJOR} GROUP BY c.state, c.race""")
RACE_DISPARITY_SQL = with_clean_incidents(f"""{_POPULATIONS},
strata AS (SELECT state, year, sum(population) AS people FROM populations WHERE race IN {_MAJOR} GROUP BY ALL HAVING people > 0),
members AS (SELECT 'all' AS cohort, state, year(date) AS year, race FROM clean_incidents WHERE race IN {_MAJOR}
            UNION ALL SELECT 'unjust', state, year(date), race FROM clean_incidents WHERE race IN {_MAJOR} AND {UNJUST_SQL}),
inside AS (SELECT m.*, s.people FROM members m JOIN strata s USING (state, year)),
grid AS (SELECT * FROM (VALUES ('all'), ('unjust')) c(cohort), (VALUES ('W'), ('B'), ('H'), ('A'), ('N')) r(race)),
seen AS (SELECT cohort, race, count(*) AS n FROM inside GROUP BY ALL),
expected AS (SELECT i.cohort, p.race, sum(p.population::DOUBLE / i.people) AS n_expected
             FROM inside i JOIN populations p USING (state, year) GROUP BY ALL)
SELECT cohort, race, coalesce(n, 0) AS n, coalesce(n_expected, 0) AS n_expected,
       CASE WHEN n_expected > 0 THEN coalesce(n, 0) / n_expected END AS ratio
FROM grid LEFT JOIN seen USING (cohort, race) LEFT JOIN expected USING (cohort, race)""")
