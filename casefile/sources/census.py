"""Census and state lookup ingestion.

Each loader returns the typed rows it accepts; ``*_rejects`` return the raw rows it
refuses with a reason. Repeated rows and repeated (state, city) pairs are all kept,
as the downstream means weigh every row once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casefile.functions.codes import RACE_NAMES, lookup
from casefile.functions.parse import (
    clean_text, parse_capped_income, parse_decimal, parse_digits, trimmed,
)
from casefile.sources.raw import CENSUS_VALUE_COLUMNS

BAD_VALUE = "bad_value"
BAD_NUMBER = "bad_number"
BAD_RACE = "bad_race"
HEADER = "header"
NO_CODE = "no_code"


def _place_columns() -> list[Column]:
    return [F.upper(clean_text("state")).alias("state"), clean_text("city").alias("city")]


def income_value(c: str = "median_income") -> Column:
    """Median household income: a capped value ('250,000+', '2,500-') or a finite number."""
    return F.coalesce(parse_capped_income(c), parse_decimal(c))


def _census_values(table: str) -> list[Column]:
    if table == "city_income":
        return [income_value().alias("median_income")]
    return [parse_decimal(c).alias(c) for c in CENSUS_VALUE_COLUMNS[table]]


def typed_census(raw: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of a city census table plus ``reject_reason``."""
    values = _census_values(table)
    typed = raw.select(*_place_columns(), *values, *keep)
    any_bad = None
    for c in CENSUS_VALUE_COLUMNS[table]:
        cond = F.col(c).isNull()
        any_bad = cond if any_bad is None else (any_bad | cond)
    return typed.withColumn("reject_reason", F.when(any_bad, F.lit(BAD_VALUE)))


def load_census(raw: DataFrame, table: str) -> DataFrame:
    """Accepted rows of a city census table: state, city and its typed values."""
    cols = ["state", "city", *CENSUS_VALUE_COLUMNS[table]]
    return typed_census(raw, table).filter(F.col("reject_reason").isNull()).select(*cols)


def typed_population(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed state population rows plus ``reject_reason``."""
    year = parse_digits("year", "int")
    population = parse_digits("population", "bigint")
    return raw.select(
        year.alias("year"),
        F.upper(clean_text("state")).alias("state"),
        population.alias("population"),
        trimmed("gender").alias("gender"),
        trimmed("age_group").alias("age_group"),
        F.when(year.isNull() | population.isNull(), F.lit(BAD_NUMBER)).alias("reject_reason"),
        *keep,
    )


def load_state_population(raw: DataFrame) -> DataFrame:
    """Rows whose year and population are whole numbers written with digits only."""
    return (typed_population(raw).filter(F.col("reject_reason").isNull())
            .select("year", "state", "population", "gender", "age_group"))


def typed_race_population(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed state populations by race, with race codes, plus ``reject_reason``."""
    codes = {name.lower(): code for code, name in RACE_NAMES.items()}
    year, population = parse_digits("year", "int"), parse_digits("population")
    race = lookup(codes, F.lower(trimmed("race")))
    reason = F.when(year.isNull() | population.isNull(), F.lit(BAD_NUMBER)).when(race.isNull(), F.lit(BAD_RACE))
    return raw.select(year.alias("year"), F.upper(clean_text("state")).alias("state"), race.alias("race"),
                      population.alias("population"), reason.alias("reject_reason"), *keep)


def largest_populations(accepted: DataFrame) -> DataFrame:
    """One population per year, state and race: the largest, so that repeated and revised rows don't add up."""
    return accepted.groupBy("year", "state", "race").agg(F.max("population").alias("population"))


def load_state_race_population(raw: DataFrame) -> DataFrame:
    """The valid population of each year, state and race."""
    return largest_populations(typed_race_population(raw).filter(F.col("reject_reason").isNull()))


def typed_state_codes(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trimmed lookup rows plus ``reject_reason`` ('header', then 'no_code')."""
    name = trimmed("name")
    code = F.upper(clean_text("code"))
    header = (name == F.lit("State")) & (code == F.lit("CODE"))
    return raw.select(
        name.alias("name"),
        clean_text("abbreviation").alias("abbreviation"),
        code.alias("code"),
        F.when(F.coalesce(header, F.lit(False)), F.lit(HEADER))
         .when(code.isNull(), F.lit(NO_CODE)).alias("reject_reason"),
        *keep,
    )


def load_state_codes(raw: DataFrame) -> DataFrame:
    """The state name lookup without its header line and rows lacking a code."""
    return (typed_state_codes(raw).filter(F.col("reject_reason").isNull())
            .select("name", "abbreviation", "code"))


def load_state_unemployment(raw: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Unemployment rates with each row's state code, matched by name ignoring case.

    The national row keeps a null code.
    """
    rates = raw.select(trimmed("name").alias("name"), parse_decimal("unemployment_rate").alias("unemployment_rate"))
    codes = state_codes.select(F.lower("name").alias("_key"), F.col("code"))
    keyed = rates.withColumn("_key", F.lower("name"))
    return keyed.join(codes, "_key", "left").select("name", "code", "unemployment_rate")


def population_year_candidates(raw: DataFrame, year: int) -> DataFrame:
    """Raw population rows that may be the year's totals.

    A superset test on the raw text (the exact rule compares trimmed values) that the
    parquet scan can evaluate itself, so row groups without the year or 'Total' are
    skipped before any parsing.
    """
    return raw.filter(F.col("year").contains(str(year)) & F.col("gender").contains("Total")
                      & F.col("age_group").contains("Total"))


def population_slice(population: DataFrame, year: int = 2016) -> DataFrame:
    """Each state's total resident population for one year.

    Keeps rows of the year whose gender and age group are exactly 'Total'; when a state
    has several such rows, the largest value is taken.
    """
    return (population
            .filter((F.col("year") == year) & (F.col("gender") == "Total") & (F.col("age_group") == "Total"))
            .groupBy("state")
            .agg(F.lit(year).alias("year"), F.max("population").alias("population"))
            .select("state", F.col("year").cast("int"), "population"))


def state_totals(population: DataFrame) -> DataFrame:
    """Every year's total population per state (the largest qualifying value)."""
    return (population
            .filter((F.col("gender") == "Total") & (F.col("age_group") == "Total"))
            .groupBy("state", "year")
            .agg(F.max("population").alias("population")))


# DuckDB SQL stating each loader's accepted rows, written independently of the code above.
DECIMAL_SQL = r"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
CAPPED_SQL = r"'([0-9]{1,3}(,[0-9]{3})+|[0-9]+)([+-])'"


def decimal_sql(column: str) -> str:
    """DuckDB expression: a finite decimal from trimmed text, else NULL."""
    t = f"trim({column})"
    return f"(CASE WHEN regexp_full_match({t}, {DECIMAL_SQL}) AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"


def capped_sql(column: str) -> str:
    """DuckDB expression: the number of a capped income such as '250,000+', else NULL."""
    t = f"trim({column})"
    digits = f"replace(regexp_extract({t}, {CAPPED_SQL}, 1), ',', '')"
    return f"(CASE WHEN regexp_full_match({t}, {CAPPED_SQL}) THEN TRY_CAST({digits} AS DOUBLE) END)"


def _place_sql() -> str:
    return "upper(nullif(trim(state), '')) AS state, nullif(trim(city), '') AS city"


LOAD_CITY_INCOME_SQL = f"""
SELECT * FROM (SELECT {_place_sql()}, coalesce({capped_sql('median_income')}, {decimal_sql('median_income')}) AS median_income
               FROM city_income) WHERE median_income IS NOT NULL
"""
LOAD_CITY_POVERTY_SQL = f"""
SELECT * FROM (SELECT {_place_sql()}, {decimal_sql('poverty_rate')} AS poverty_rate FROM city_poverty)
WHERE poverty_rate IS NOT NULL
"""
LOAD_CITY_EDUCATION_SQL = f"""
SELECT * FROM (SELECT {_place_sql()}, {decimal_sql('pct_completed_hs')} AS pct_completed_hs FROM city_education)
WHERE pct_completed_hs IS NOT NULL
"""
LOAD_CITY_RACE_SHARE_SQL = f"""
SELECT * FROM (SELECT {_place_sql()}, {decimal_sql('share_white')} AS share_white, {decimal_sql('share_black')} AS share_black,
                      {decimal_sql('share_native_american')} AS share_native_american,
                      {decimal_sql('share_asian')} AS share_asian, {decimal_sql('share_hispanic')} AS share_hispanic
               FROM city_race_share)
WHERE share_white IS NOT NULL AND share_black IS NOT NULL AND share_native_american IS NOT NULL
  AND share_asian IS NOT NULL AND share_hispanic IS NOT NULL
"""
LOAD_STATE_POPULATION_SQL = r"""
SELECT * FROM (
  SELECT CASE WHEN regexp_full_match(trim(year), '[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year,
         upper(nullif(trim(state), '')) AS state,
         CASE WHEN regexp_full_match(trim(population), '[0-9]+') THEN TRY_CAST(trim(population) AS BIGINT) END AS population,
         trim(gender) AS gender, trim(age_group) AS age_group
  FROM state_population)
WHERE year IS NOT NULL AND population IS NOT NULL
"""
LOAD_STATE_RACE_POPULATION_SQL = r"""
SELECT year, state, race, max(population) AS population FROM (
  SELECT CASE WHEN regexp_full_match(trim(year), '[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year,
         upper(nullif(trim(state), '')) AS state,
         CASE lower(trim(race)) WHEN 'white' THEN 'W' WHEN 'black' THEN 'B' WHEN 'hispanic' THEN 'H' WHEN 'asian' THEN 'A'
              WHEN 'native american' THEN 'N' WHEN 'other' THEN 'O' END AS race,
         CASE WHEN regexp_full_match(trim(population), '[0-9]+') THEN TRY_CAST(trim(population) AS BIGINT) END AS population
  FROM state_race_population)
WHERE year IS NOT NULL AND race IS NOT NULL AND population IS NOT NULL GROUP BY year, state, race
"""
LOAD_STATE_CODES_SQL = r"""
SELECT name, abbreviation, code FROM (
  SELECT trim(name) AS name, nullif(trim(abbreviation), '') AS abbreviation, upper(nullif(trim(code), '')) AS code
  FROM state_codes)
WHERE code IS NOT NULL AND NOT (name = 'State' AND code = 'CODE')
"""
LOAD_STATE_UNEMPLOYMENT_SQL = f"""
WITH codes AS ({LOAD_STATE_CODES_SQL})
SELECT trim(u.name) AS name, c.code, {decimal_sql('u.unemployment_rate')} AS unemployment_rate
FROM state_unemployment u LEFT JOIN codes c ON lower(trim(u.name)) = lower(c.name)
"""


def with_loaded(body: str) -> str:
    """DuckDB SQL with every loaded table available under a ``loaded_`` name."""
    return (f"WITH loaded_income AS ({LOAD_CITY_INCOME_SQL}), loaded_poverty AS ({LOAD_CITY_POVERTY_SQL}), "
            f"loaded_education AS ({LOAD_CITY_EDUCATION_SQL}), loaded_race_share AS ({LOAD_CITY_RACE_SHARE_SQL}), "
            f"loaded_population AS ({LOAD_STATE_POPULATION_SQL}), loaded_codes AS ({LOAD_STATE_CODES_SQL}), "
            f"loaded_unemployment AS ({LOAD_STATE_UNEMPLOYMENT_SQL}) {body}")


POPULATION_SLICE_SQL = with_loaded("""
SELECT state, CAST(2016 AS INTEGER) AS year, max(population) AS population FROM loaded_population
WHERE year = 2016 AND gender = 'Total' AND age_group = 'Total' GROUP BY state
""")
