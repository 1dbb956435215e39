"""Counts and rankings over the clean incidents (one row per incident id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casefile.functions.codes import GENDER_NAMES, MAJOR_RACES, RACE_NAMES, lookup
from casefile.functions.parse import first_name as first_name_of
from casefile.operators.aggregate import (
    count_by, key_order, ranked, ranked_count, share_within, top_per_group,
)
from casefile.operators.distribution import epanechnikov_density_by, histogram_by
from casefile.operators.sketch import approx_distinct_by, approx_quantiles_by, heavy_hitters
from casefile.sources.incidents import with_clean_incidents as _with_clean


def count_by_state(clean: DataFrame) -> DataFrame:
    """Incidents per state, most first, ties by state."""
    return ranked_count(clean.select("state"), "state")


def count_by_race(clean: DataFrame) -> DataFrame:
    """Incidents per race code, most first, ties by code."""
    return ranked_count(clean.select("race"), "race")


def first_names(clean: DataFrame) -> DataFrame:
    """Each incident's first name: its name up to the first space."""
    return clean.select("id", first_name_of("name").alias("first_name"))


def count_by_first_name(clean: DataFrame) -> DataFrame:
    """Incidents per first name, most first, ties by name."""
    return ranked_count(first_names(clean).select("first_name"), "first_name")


def count_by_manner(clean: DataFrame) -> DataFrame:
    """Incidents per manner of death, most first."""
    return ranked_count(clean.select("manner_of_death"), "manner_of_death")


def count_by_weapon(clean: DataFrame) -> DataFrame:
    """Incidents per weapon, most first, missing as its own group."""
    return ranked_count(clean.select("armed"), "armed")


def count_by_city(clean: DataFrame) -> DataFrame:
    """Per city name whatever its state: namesakes in different states merge."""
    return ranked_count(clean.select("city"), "city")


def count_by_flee(clean: DataFrame) -> DataFrame:
    """Incidents per flee value (lower-cased), most first, missing as its own group."""
    return ranked_count(clean.select("flee"), "flee")


def count_by_body_camera(clean: DataFrame) -> DataFrame:
    """Incidents with and without body-camera footage."""
    return ranked_count(clean.select("body_camera"), "body_camera")


def count_by_gender(clean: DataFrame) -> DataFrame:
    """Incidents per gender, most first; every incident counts once."""
    return ranked_count(clean.select("gender"), "gender")


def count_by_month(clean: DataFrame) -> DataFrame:
    """Per calendar month 1-12, all years pooled, in month order."""
    months = clean.select(F.month("date").alias("month"))
    return count_by(months, "month").orderBy("month")


def count_by_year_month(clean: DataFrame) -> DataFrame:
    """Incidents per (year, month) of the incident date, in time order."""
    months = clean.select(F.year("date").alias("year"), F.month("date").alias("month"))
    return count_by(months, ["year", "month"]).orderBy("year", "month")


def monthly_running_total(clean: DataFrame) -> DataFrame:
    """Incidents per month and the running total since the start of the year.

    The window runs over the monthly counts (at most twelve rows per year).
    """
    monthly = count_by_year_month(clean)
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("year_to_date", F.sum("n").over(ytd).cast("bigint")).orderBy("year", "month")


def count_by_state_and_race(clean: DataFrame) -> DataFrame:
    """Per (state, race) the count and its share of the state's incidents."""
    counts = count_by(clean.select("state", "race"), ["state", "race"])
    return share_within(counts, "n", "state", "share").orderBy(*key_order(["state", "race"]))


def body_camera_rate_by_state(clean: DataFrame) -> DataFrame:
    """Per state, incidents and the share filmed by a body camera, highest share first."""
    agg = clean.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("body_camera")).alias("n_camera"))
    out = agg.withColumn("pct_camera", F.col("n_camera") * 100.0 / F.col("n"))
    return ranked(out, "pct_camera", "state")


def mean_age_by_race(clean: DataFrame) -> DataFrame:
    """Mean age per race, and the truncated mean (integer division of the sum)."""
    aged = clean.filter(F.col("age").isNotNull())
    agg = aged.groupBy("race").agg(
        F.count(F.lit(1)).alias("n"), F.avg("age").alias("mean_age"), F.sum("age").alias("_sum"))
    out = agg.select("race", "n", "mean_age",
                     F.expr("_sum div n").cast("double").alias("mean_age_truncated"))
    return ranked(out, "mean_age", "race")


def top_weapon_by_race(clean: DataFrame) -> DataFrame:
    """The most frequent weapon per race (ties by weapon), its count and the race's total."""
    armed = clean.filter(F.col("armed").isNotNull()).select("race", "armed")
    pairs = count_by(armed, ["race", "armed"])
    with_total = pairs.withColumn("n_race", F.sum("n").over(Window.partitionBy("race")))
    best = top_per_group(with_total, "race", [F.col("n").desc(), F.col("armed").asc()], 1)
    return best.select("race", "armed", "n", F.col("n_race").cast("bigint")).orderBy(*key_order("race"))


def top_cities_by_state(clean: DataFrame, k: int = 3) -> DataFrame:
    """The k cities with most incidents per state; same-named cities stay apart."""
    places = clean.filter(F.col("state").isNotNull() & F.col("city").isNotNull()).select("state", "city")
    counts = count_by(places, ["state", "city"])
    top = top_per_group(counts, "state", [F.col("n").desc(), F.col("city").asc()], k)
    return top.select("state", F.col("rank").cast("int"), "city", "n").orderBy("state", "rank")


def mark_missing(clean: DataFrame) -> DataFrame:
    """Incidents lacking age or race, with the placeholder markers -1 and '?'."""
    missing = clean.filter(F.col("age").isNull() | F.col("race").isNull())
    which = (F.when(F.col("age").isNull() & F.col("race").isNull(), "both")
             .when(F.col("age").isNull(), "age").otherwise("race"))
    return missing.select("id", F.coalesce("age", F.lit(-1)).alias("age"),
                          F.coalesce("race", F.lit("?")).alias("race"), which.alias("missing"))


def training_cohort(clean: DataFrame) -> DataFrame:
    """Incidents a race classifier may learn from: major race, positive age, stated weapon."""
    return clean.filter(F.col("race").isin(*MAJOR_RACES) & (F.col("age") > 0) & F.col("armed").isNotNull()) \
        .select("id", "name", "age", "race", "armed", "city", "state")


def labelled_ages(clean: DataFrame) -> DataFrame:
    """Row-level ages with gender and race spelled out, for distribution charts."""
    return clean.filter(F.col("age").isNotNull()).select(
        "id", "age", lookup(GENDER_NAMES, "gender").alias("gender_label"),
        lookup(RACE_NAMES, "race").alias("race_label"))


def age_histogram_by_gender(clean: DataFrame) -> DataFrame:
    """Two-year age bins from 10 to 90 per gender, with totals and the fullest bin."""
    ages = labelled_ages(clean).filter(F.col("gender_label").isNotNull())
    return histogram_by(ages, "gender_label", "age", 10, 90, 2).orderBy("gender_label", "bin_start")


def age_density_by_race(clean: DataFrame, bandwidth: float = 7.0) -> DataFrame:
    """Epanechnikov age density per race on the grid 6..90."""
    ages = labelled_ages(clean).filter(F.col("race_label").isNotNull())
    return epanechnikov_density_by(ages, "race_label", "age", 6, 90, bandwidth).orderBy("race_label", "x")


def approx_distinct_names_by_state(clean: DataFrame) -> DataFrame:
    """Per state, named incidents and an HLL estimate of distinct names (never above the count)."""
    named = clean.filter(F.col("state").isNotNull() & F.col("name").isNotNull())
    out = approx_distinct_by(named, "state", "name", rsd=0.01)
    return out.withColumnRenamed("n_approx", "n_names_approx").orderBy("state")


def approx_age_quantiles_by_race(clean: DataFrame) -> DataFrame:
    """Per race, aged incidents and approximate age quartiles."""
    aged = clean.filter(F.col("age").isNotNull())
    out = approx_quantiles_by(aged, "race", "age", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    return out.select("race", "n", *[F.col(q).cast("int").alias(q) for q in ("q25", "q50", "q75")]) \
        .orderBy(*key_order("race"))


def approx_top_cities(clean: DataFrame, top: int = 20, counters: int = 2000) -> DataFrame:
    """The places with most incidents from bounded-memory Misra-Gries counting.

    With 2,000 counters every estimate lies within N / 2,001 (under 0.001 N) below the
    true count.
    """
    places = clean.filter(F.col("state").isNotNull() & F.col("city").isNotNull()).select("state", "city")
    return heavy_hitters(places, ["state", "city"], counters, top)


# DuckDB SQL stating each result above from the raw tables (the clean incidents CTE is
# shared); the tests compare the Spark results with them.


def _count_sql(column: str, expr: str | None = None) -> str:
    e = expr or column
    return _with_clean(f"SELECT {e} AS {column}, count(*) AS n FROM clean_incidents GROUP BY 1")


COUNT_BY_STATE_SQL = _count_sql("state")
COUNT_BY_RACE_SQL = _count_sql("race")
COUNT_BY_FIRST_NAME_SQL = _count_sql("first_name", "split_part(name, ' ', 1)")
COUNT_BY_MANNER_SQL = _count_sql("manner_of_death")
COUNT_BY_WEAPON_SQL = _count_sql("armed")
COUNT_BY_CITY_SQL = _count_sql("city")
COUNT_BY_BODY_CAMERA_SQL = _count_sql("body_camera")
COUNT_BY_FLEE_SQL = _count_sql("flee")
COUNT_BY_GENDER_SQL = _count_sql("gender")
COUNT_BY_MONTH_SQL = _count_sql("month", "CAST(month(date) AS INTEGER)")
COUNT_BY_YEAR_MONTH_SQL = _with_clean("""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS n
FROM clean_incidents GROUP BY 1, 2""")
MONTHLY_RUNNING_TOTAL_SQL = _with_clean("""
SELECT year, month, n, CAST(sum(n) OVER (PARTITION BY year ORDER BY month) AS BIGINT) AS year_to_date FROM (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS n
  FROM clean_incidents GROUP BY 1, 2)""")
COUNT_BY_STATE_AND_RACE_SQL = _with_clean("""
SELECT state, race, n, n * 100.0::DOUBLE / sum(n) OVER (PARTITION BY state) AS share FROM (
  SELECT state, race, count(*) AS n FROM clean_incidents GROUP BY 1, 2)""")
BODY_CAMERA_RATE_BY_STATE_SQL = _with_clean("""
SELECT state, count(*) AS n, count(*) FILTER (WHERE body_camera) AS n_camera,
       (count(*) FILTER (WHERE body_camera)) * 100.0::DOUBLE / count(*) AS pct_camera
FROM clean_incidents GROUP BY state""")
MEAN_AGE_BY_RACE_SQL = _with_clean("""
SELECT race, count(*) AS n, avg(age) AS mean_age, CAST(sum(age) // count(*) AS DOUBLE) AS mean_age_truncated
FROM clean_incidents WHERE age IS NOT NULL GROUP BY race""")
TOP_WEAPON_BY_RACE_SQL = _with_clean("""
SELECT race, armed, n, n_race FROM (
  SELECT race, armed, count(*) AS n, CAST(sum(count(*)) OVER (PARTITION BY race) AS BIGINT) AS n_race
  FROM clean_incidents WHERE armed IS NOT NULL GROUP BY race, armed)
QUALIFY row_number() OVER (PARTITION BY race ORDER BY n DESC, armed) = 1""")
TOP_CITIES_BY_STATE_SQL = _with_clean("""
SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY n DESC, city) AS INTEGER) AS rank, city, n FROM (
  SELECT state, city, count(*) AS n FROM clean_incidents WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 3""")
MARK_MISSING_SQL = _with_clean("""
SELECT id, coalesce(age, -1) AS age, coalesce(race, '?') AS race,
       CASE WHEN age IS NULL AND race IS NULL THEN 'both' WHEN age IS NULL THEN 'age' ELSE 'race' END AS missing
FROM clean_incidents WHERE age IS NULL OR race IS NULL""")
FIRST_NAME_SQL = _with_clean("SELECT id, split_part(name, ' ', 1) AS first_name FROM clean_incidents")
TRAINING_COHORT_SQL = _with_clean("""
SELECT id, name, age, race, armed, city, state FROM clean_incidents
WHERE race IN ('W', 'B', 'H', 'A', 'N') AND age > 0 AND armed IS NOT NULL""")
_LABELLED_AGES = """
SELECT id, age,
       CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS gender_label,
       CASE race WHEN 'W' THEN 'White' WHEN 'B' THEN 'Black' WHEN 'H' THEN 'Hispanic' WHEN 'A' THEN 'Asian'
                 WHEN 'N' THEN 'Native American' WHEN 'O' THEN 'Other' END AS race_label
FROM clean_incidents WHERE age IS NOT NULL"""
LABELLED_AGES_SQL = _with_clean(_LABELLED_AGES)
AGE_HISTOGRAM_BY_GENDER_SQL = _with_clean(f"""
, ages AS ({_LABELLED_AGES}), g AS (SELECT gender_label, count(*) AS group_total FROM ages
  WHERE gender_label IS NOT NULL GROUP BY 1),
bins AS (SELECT g.gender_label, g.group_total, CAST(10 + 2 * b.i AS INTEGER) AS bin_start FROM g, range(40) AS b(i)),
counted AS (
  SELECT bins.gender_label, bins.bin_start, bins.group_total,
         count(a.age) AS n
  FROM bins LEFT JOIN ages a ON a.gender_label = bins.gender_label
    AND a.age >= bins.bin_start AND (a.age < bins.bin_start + 2 OR (bins.bin_start = 88 AND a.age <= 90))
  GROUP BY 1, 2, 3)
SELECT gender_label, bin_start, CAST(bin_start + 2 AS INTEGER) AS bin_end, n, group_total,
       max(n) OVER (PARTITION BY gender_label) AS max_bin_n FROM counted""").replace(") , ages", "), ages")
AGE_DENSITY_BY_RACE_SQL = _with_clean(f"""
, ages AS ({_LABELLED_AGES}), grid AS (SELECT CAST(x AS INTEGER) AS x FROM range(6, 91) AS r(x)),
groups AS (SELECT race_label, count(*) AS n FROM ages WHERE race_label IS NOT NULL GROUP BY 1)
SELECT groups.race_label, grid.x,
       coalesce(sum(CASE WHEN abs((grid.x - a.age) / 7.0) <= 1
                         THEN 0.75 * (1 - ((grid.x - a.age) / 7.0) * ((grid.x - a.age) / 7.0)) / 7.0 ELSE 0 END), 0)
         / any_value(groups.n) AS density
FROM groups CROSS JOIN grid LEFT JOIN ages a ON a.race_label = groups.race_label AND abs(grid.x - a.age) <= 7
GROUP BY 1, 2""").replace(") , ages", "), ages")

# The order each result promises.
COUNT_BY_STATE_SQL += " ORDER BY n DESC, state ASC NULLS LAST"
COUNT_BY_RACE_SQL += " ORDER BY n DESC, race ASC NULLS LAST"
COUNT_BY_FIRST_NAME_SQL += " ORDER BY n DESC, first_name ASC NULLS LAST"
COUNT_BY_MANNER_SQL += " ORDER BY n DESC, manner_of_death ASC NULLS LAST"
COUNT_BY_WEAPON_SQL += " ORDER BY n DESC, armed ASC NULLS LAST"
COUNT_BY_CITY_SQL += " ORDER BY n DESC, city ASC NULLS LAST"
COUNT_BY_BODY_CAMERA_SQL += " ORDER BY n DESC, body_camera ASC NULLS LAST"
COUNT_BY_FLEE_SQL += " ORDER BY n DESC, flee ASC NULLS LAST"
COUNT_BY_GENDER_SQL += " ORDER BY n DESC, gender ASC NULLS LAST"
COUNT_BY_MONTH_SQL += " ORDER BY month"
COUNT_BY_YEAR_MONTH_SQL += " ORDER BY year, month"
MONTHLY_RUNNING_TOTAL_SQL += " ORDER BY year, month"
BODY_CAMERA_RATE_BY_STATE_SQL += " ORDER BY pct_camera DESC, state ASC NULLS LAST"
MEAN_AGE_BY_RACE_SQL += " ORDER BY mean_age DESC, race ASC NULLS LAST"
TOP_CITIES_BY_STATE_SQL += " ORDER BY state, rank"
TOP_WEAPON_BY_RACE_SQL += " ORDER BY race ASC NULLS LAST"
AGE_HISTOGRAM_BY_GENDER_SQL += " ORDER BY gender_label, bin_start"
AGE_DENSITY_BY_RACE_SQL += " ORDER BY race_label, x"
