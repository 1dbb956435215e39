"""State-level figures from the city census tables and their joins with incidents.

City tables are averaged per state with each place weighing one, as the analysis has
always done (city sizes are not in the data). Joins between per-state results run
over aggregated rows, one per state on each side.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casefile.functions.codes import RACE_POPULATIONS
from casefile.operators.aggregate import count_by, mean_by, ranked, top_k
from casefile.operators.ordinal import exact_median_by
from casefile.sources.census import with_loaded
from casefile.sources.incidents import CLEAN_INCIDENTS_SQL, with_clean_incidents

SHARE_GROUPS = ["white", "black", "native_american", "asian", "hispanic"]


def mean_income_by_state(income: DataFrame) -> DataFrame:
    """Plain mean of city median incomes per state, with the number of places."""
    return mean_by(income, "state", "median_income", "mean_income").orderBy("state")


def mean_poverty_by_state(poverty: DataFrame) -> DataFrame:
    """Plain mean of city poverty rates per state, poorest first."""
    return ranked(mean_by(poverty, "state", "poverty_rate", "mean_poverty_rate"), "mean_poverty_rate", "state")


def mean_education_by_state(education: DataFrame) -> DataFrame:
    """Plain mean of city high-school completion rates per state."""
    return mean_by(education, "state", "pct_completed_hs", "mean_pct_completed_hs").orderBy("state")


def race_profile_by_state(shares: DataFrame) -> DataFrame:
    """The five mean shares per state in one aggregation over one scan."""
    return shares.groupBy("state").agg(
        F.avg("share_asian").alias("mean_asian"),
        F.avg("share_white").alias("mean_white"),
        F.avg("share_black").alias("mean_black"),
        F.avg("share_native_american").alias("mean_native_american"),
        F.avg("share_hispanic").alias("mean_hispanic"),
        F.count(F.lit(1)).alias("n_places"),
    ).orderBy("state")


def mean_share_by_state(shares: DataFrame) -> DataFrame:
    """One row per state and group: the plain mean of that group's share."""
    means = shares.groupBy("state").agg(*[F.avg(f"share_{g}").alias(g) for g in SHARE_GROUPS])
    stacked = ", ".join(f"'{g}', `{g}`" for g in SHARE_GROUPS)
    return means.select("state", F.expr(f"stack({len(SHARE_GROUPS)}, {stacked}) as (`group`, mean_share)")) \
        .orderBy("state", "group")


def true_median_income_by_state(income: DataFrame) -> DataFrame:
    """Exact median of city incomes per state beside the mean.

    The median is found from cumulative counts over range partitions, so a state with a
    large share of all places is not sorted in a single task.
    """
    stats = income.groupBy("state").agg(F.count(F.lit(1)).alias("n_places"), F.avg("median_income").alias("mean_income"))
    medians = exact_median_by(income, "state", "median_income", "median_income")
    return stats.join(medians, "state").select("state", "n_places", "median_income", "mean_income").orderBy("state")


def education_vs_poverty(education: DataFrame, poverty: DataFrame) -> DataFrame:
    """States present in both tables with their mean schooling and mean poverty rate."""
    edu = mean_by(education, "state", "pct_completed_hs", "mean_pct_completed_hs", None)
    pov = mean_by(poverty, "state", "poverty_rate", "mean_poverty_rate", None)
    return edu.join(pov, "state").orderBy("state")


def poverty_with_state_names(poverty: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Mean poverty per state with its full name, poorest first; unnamed states drop out."""
    names = state_codes.select(F.col("code").alias("state"), "name")
    ranked_states = mean_by(poverty, "state", "poverty_rate", "mean_poverty_rate", None)
    return ranked(ranked_states.join(names, "state").select("state", "name", "mean_poverty_rate"),
                  "mean_poverty_rate", "state")


def rate_by_state(clean: DataFrame, population_2016: DataFrame, how: str = "inner") -> DataFrame:
    """Incidents of all years per resident of the chosen year, highest first.

    ``how`` is the join type: with the default inner join, states without a population
    drop out; "left" keeps them with a null rate.
    """
    counts = count_by(clean.select("state").filter(F.col("state").isNotNull()), "state")
    joined = counts.join(population_2016.select("state", "population"), "state", how)
    rate = F.try_divide(F.col("n").cast("double"), F.col("population").cast("double"))
    out = joined.select("state", "n", "population", rate.alias("rate"))
    return ranked(out.withColumn("per_million", F.col("rate") * 1_000_000.0), "rate", "state")


def rate_by_race(clean: DataFrame) -> DataFrame:
    """Incidents per resident for each major race, with fixed national populations."""
    spark = clean.sparkSession
    pops = spark.createDataFrame(list(RACE_POPULATIONS.items()), "race string, population bigint")
    counts = count_by(clean.select("race").filter(F.col("race").isNotNull()), "race")
    joined = counts.join(F.broadcast(pops), "race")
    rate = F.col("n").cast("double") / F.col("population").cast("double")
    out = joined.select("race", "n", "population", rate.alias("rate")).withColumn("per_million", F.col("rate") * 1_000_000.0)
    return ranked(out, "rate", "race")


def rate_by_state_year(clean: DataFrame, totals: DataFrame) -> DataFrame:
    """Incidents per million for each state and year against that year's population."""
    years = clean.filter(F.col("state").isNotNull()).select("state", F.year("date").alias("year"))
    counts = count_by(years, ["state", "year"])
    joined = counts.join(totals, ["state", "year"])
    return joined.select("state", F.col("year").cast("int"), "n", "population",
                         F.try_divide(F.col("n") * 1_000_000.0, F.col("population")).alias("per_million")).orderBy("state", "year")


def state_summary(income: DataFrame, clean: DataFrame, population_2016: DataFrame) -> DataFrame:
    """Per state: mean city income, incident count and population, for states in all three."""
    means = mean_by(income, "state", "median_income", "mean_income", None)
    counts = count_by(clean.select("state").filter(F.col("state").isNotNull()), "state")
    return means.join(counts, "state").join(population_2016.select("state", "population"), "state") \
        .select("state", "mean_income", "n", "population").orderBy("state")


def top_states_by_rate(rates: DataFrame, k: int = 15) -> DataFrame:
    """The k states with the highest incident rate, ranked 1..k."""
    top = top_k(rates, [F.col("rate").desc(), F.col("state").asc()], k)
    return top.select(F.col("rank").cast("int"), "state", "n", "population", "per_million").orderBy("rank")


def state_education_poverty_rate(education: DataFrame, poverty: DataFrame, rates: DataFrame) -> DataFrame:
    """Mean schooling, mean poverty and incidents per million for states present in all three."""
    return education_vs_poverty(education, poverty).join(rates.select("state", "per_million"), "state") \
        .select("state", "mean_pct_completed_hs", "mean_poverty_rate", "per_million").orderBy("state")


def unemployment_vs_mental_illness(unemployment: DataFrame, clean: DataFrame) -> DataFrame:
    """Per state with a rate and incidents: unemployment beside the share with signs of mental illness."""
    rates = unemployment.filter(F.col("code").isNotNull() & F.col("unemployment_rate").isNotNull()) \
        .select(F.col("code").alias("state"), "unemployment_rate")
    per_state = clean.filter(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("signs_of_mental_illness")).alias("n_mental"))
    joined = per_state.join(rates, "state")
    return joined.select("state", "unemployment_rate", "n", "n_mental",
                         (F.col("n_mental") * 100.0 / F.col("n")).alias("pct_mental")).orderBy("state")


def state_indicator_correlations(indicators: dict[str, DataFrame]) -> DataFrame:
    """Pearson's correlation of each pair of state indicators, over the states that have both.

    ``indicators`` maps each indicator's column name to a result with one row per state.
    """
    names = sorted(indicators)
    first, *others = (df.select("state", F.col(name).cast("double").alias(name)) for name, df in indicators.items())
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), others, first)
    states = rows.filter(F.col("state").isNotNull()).groupBy("state").agg(*[F.avg(n).alias(n) for n in names])
    pairs = []
    for a, b in combinations(names, 2):
        x, y = F.when(F.col(b).isNotNull(), F.col(a)), F.when(F.col(a).isNotNull(), F.col(b))
        varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr(x, y)))
        pairs.append(F.struct(F.lit(a).alias("indicator_a"), F.lit(b).alias("indicator_b"), F.count(x).alias("n_states"),
                              F.when(varied, r).alias("correlation")))
    return states.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))


def national_facts(income: DataFrame, poverty: DataFrame, education: DataFrame, shares: DataFrame,
                   unemployment: DataFrame, clean: DataFrame) -> DataFrame:
    """One row of national figures; each part is a global aggregate over one table."""
    parts = [
        income.agg(F.avg("median_income").alias("mean_income")),
        poverty.agg(F.avg("poverty_rate").alias("mean_poverty_rate")),
        education.agg(F.avg("pct_completed_hs").alias("mean_pct_completed_hs")),
        shares.agg(*[F.avg(f"share_{g}").alias(f"share_{g}") for g in SHARE_GROUPS]),
        unemployment.filter(F.col("code").isNotNull() & F.col("unemployment_rate").isNotNull())
        .agg(F.avg("unemployment_rate").alias("mean_unemployment_rate")),
        clean.agg(F.count(F.lit(1)).alias("n_incidents")),
    ]
    # Each part is exactly one row; joining them on a constant key lines them up.
    row = parts[0].withColumn("_one", F.lit(1))
    for part in parts[1:]:
        row = row.join(F.broadcast(part.withColumn("_one", F.lit(1))), "_one")
    return row.drop("_one")


# DuckDB SQL stating each result above from the raw tables.
MEAN_INCOME_BY_STATE_SQL = with_loaded(
    "SELECT state, avg(median_income) AS mean_income, count(*) AS n_places FROM loaded_income GROUP BY state")
MEAN_POVERTY_BY_STATE_SQL = with_loaded(
    "SELECT state, avg(poverty_rate) AS mean_poverty_rate, count(*) AS n_places FROM loaded_poverty GROUP BY state")
MEAN_EDUCATION_BY_STATE_SQL = with_loaded(
    "SELECT state, avg(pct_completed_hs) AS mean_pct_completed_hs, count(*) AS n_places FROM loaded_education GROUP BY state")
RACE_PROFILE_BY_STATE_SQL = with_loaded("""
SELECT state, avg(share_asian) AS mean_asian, avg(share_white) AS mean_white, avg(share_black) AS mean_black,
       avg(share_native_american) AS mean_native_american, avg(share_hispanic) AS mean_hispanic, count(*) AS n_places
FROM loaded_race_share GROUP BY state""")
MEAN_SHARE_BY_STATE_SQL = with_loaded(" UNION ALL ".join(
    f"SELECT state, '{g}' AS \"group\", avg(share_{g}) AS mean_share FROM loaded_race_share GROUP BY state"
    for g in SHARE_GROUPS))
TRUE_MEDIAN_INCOME_BY_STATE_SQL = with_loaded("""
SELECT state, count(*) AS n_places, median(median_income) AS median_income, avg(median_income) AS mean_income
FROM loaded_income GROUP BY state""")
_STATE_MEANS = """
edu AS (SELECT state, avg(pct_completed_hs) AS mean_pct_completed_hs FROM loaded_education GROUP BY state),
pov AS (SELECT state, avg(poverty_rate) AS mean_poverty_rate FROM loaded_poverty GROUP BY state)"""
EDUCATION_VS_POVERTY_SQL = with_loaded(f""", {_STATE_MEANS}
SELECT edu.state, mean_pct_completed_hs, mean_poverty_rate FROM edu JOIN pov USING (state)""")
POVERTY_WITH_STATE_NAMES_SQL = with_loaded(f""", {_STATE_MEANS}
SELECT pov.state, c.name, mean_poverty_rate FROM pov JOIN loaded_codes c ON c.code = pov.state""")
_POP_2016 = """
pop AS (SELECT state, max(population) AS population FROM loaded_population
        WHERE year = 2016 AND gender = 'Total' AND age_group = 'Total' GROUP BY state)"""
_RATES = f"""{_POP_2016},
kills AS (SELECT state, count(*) AS n FROM clean_incidents WHERE state IS NOT NULL GROUP BY state),
rates AS (SELECT kills.state, n, population, n::DOUBLE / population AS rate,
                 n::DOUBLE / population * 1000000.0::DOUBLE AS per_million FROM kills JOIN pop USING (state))"""


def _with_both(body: str) -> str:
    """Loaded census tables and the clean incidents together."""
    return with_loaded(f", clean_incidents AS ({CLEAN_INCIDENTS_SQL}) {body}")


RATE_BY_STATE_SQL = _with_both(f", {_RATES} SELECT * FROM rates")
TOP_STATES_BY_RATE_SQL = _with_both(f""", {_RATES}
SELECT CAST(row_number() OVER (ORDER BY rate DESC, state) AS INTEGER) AS rank, state, n, population, per_million
FROM rates QUALIFY rank <= 15""")
RATE_BY_RACE_SQL = with_clean_incidents(f"""
, pops AS (SELECT * FROM (VALUES {", ".join(f"('{k}', {v})" for k, v in RACE_POPULATIONS.items())}) AS p(race, population))
SELECT race, n, CAST(population AS BIGINT) AS population, n::DOUBLE / population AS rate,
       n::DOUBLE / population * 1000000.0::DOUBLE AS per_million
FROM (SELECT race, count(*) AS n FROM clean_incidents GROUP BY race) JOIN pops USING (race)""")
RATE_BY_STATE_YEAR_SQL = _with_both("""
, totals AS (SELECT state, year, max(population) AS population FROM loaded_population
             WHERE gender = 'Total' AND age_group = 'Total' GROUP BY state, year),
kills AS (SELECT state, CAST(year(date) AS INTEGER) AS year, count(*) AS n FROM clean_incidents
          WHERE state IS NOT NULL GROUP BY 1, 2)
SELECT kills.state, kills.year, n, population, n * 1000000.0::DOUBLE / population AS per_million
FROM kills JOIN totals USING (state, year)""")
STATE_SUMMARY_SQL = _with_both(f""", {_POP_2016},
inc AS (SELECT state, avg(median_income) AS mean_income FROM loaded_income GROUP BY state),
kills AS (SELECT state, count(*) AS n FROM clean_incidents WHERE state IS NOT NULL GROUP BY state)
SELECT inc.state, mean_income, n, population FROM inc JOIN kills USING (state) JOIN pop USING (state)""")
STATE_EDUCATION_POVERTY_RATE_SQL = _with_both(f""", {_STATE_MEANS}, {_RATES}
SELECT edu.state, mean_pct_completed_hs, mean_poverty_rate, per_million
FROM edu JOIN pov USING (state) JOIN rates USING (state)""")
UNEMPLOYMENT_VS_MENTAL_ILLNESS_SQL = _with_both("""
, per_state AS (SELECT state, count(*) AS n, count(*) FILTER (WHERE signs_of_mental_illness) AS n_mental
                FROM clean_incidents WHERE state IS NOT NULL GROUP BY state)
SELECT p.state, u.unemployment_rate, n, n_mental, n_mental * 100.0::DOUBLE / n AS pct_mental
FROM per_state p JOIN loaded_unemployment u ON u.code = p.state WHERE u.unemployment_rate IS NOT NULL""")
_INDICATORS = ["mean_income", "mean_pct_completed_hs", "mean_poverty_rate", "pct_mental", "per_million", "unemployment_rate"]
STATE_INDICATOR_CORRELATIONS_SQL = _with_both(f""", {_STATE_MEANS}, {_RATES},
inc AS (SELECT state, avg(median_income) AS mean_income FROM loaded_income GROUP BY state),
mental AS (SELECT c.state, avg(signs_of_mental_illness::INTEGER) * 100 AS pct_mental, any_value(u.unemployment_rate) AS unemployment_rate
           FROM clean_incidents c JOIN loaded_unemployment u ON u.code = c.state WHERE u.unemployment_rate IS NOT NULL GROUP BY c.state),
figures AS (SELECT * FROM inc FULL JOIN edu USING (state) FULL JOIN pov USING (state) FULL JOIN rates USING (state) FULL JOIN mental USING (state)),
long AS (UNPIVOT (SELECT state, {", ".join(_INDICATORS)} FROM figures WHERE state IS NOT NULL) ON {", ".join(_INDICATORS)} INTO NAME indicator VALUE v),
names AS (SELECT unnest({_INDICATORS}) AS indicator)
SELECT a.indicator AS indicator_a, b.indicator AS indicator_b, count(y.v) AS n_states,
       CASE WHEN min(x.v) FILTER (y.v IS NOT NULL) < max(x.v) FILTER (y.v IS NOT NULL) AND min(y.v) < max(y.v) THEN corr(y.v, x.v) END AS correlation
FROM names a JOIN names b ON a.indicator < b.indicator LEFT JOIN long x ON x.indicator = a.indicator
LEFT JOIN long y ON y.indicator = b.indicator AND y.state = x.state GROUP BY a.indicator, b.indicator""")
NATIONAL_FACTS_SQL = _with_both("""
SELECT (SELECT avg(median_income) FROM loaded_income) AS mean_income,
       (SELECT avg(poverty_rate) FROM loaded_poverty) AS mean_poverty_rate,
       (SELECT avg(pct_completed_hs) FROM loaded_education) AS mean_pct_completed_hs,
       (SELECT avg(share_white) FROM loaded_race_share) AS share_white,
       (SELECT avg(share_black) FROM loaded_race_share) AS share_black,
       (SELECT avg(share_native_american) FROM loaded_race_share) AS share_native_american,
       (SELECT avg(share_asian) FROM loaded_race_share) AS share_asian,
       (SELECT avg(share_hispanic) FROM loaded_race_share) AS share_hispanic,
       (SELECT avg(unemployment_rate) FROM loaded_unemployment WHERE code IS NOT NULL AND unemployment_rate IS NOT NULL)
         AS mean_unemployment_rate,
       (SELECT count(*) FROM clean_incidents) AS n_incidents""")

# The order each result promises.
MEAN_POVERTY_BY_STATE_SQL += " ORDER BY mean_poverty_rate DESC, state ASC NULLS LAST"
MEAN_INCOME_BY_STATE_SQL += " ORDER BY state"
MEAN_EDUCATION_BY_STATE_SQL += " ORDER BY state"
RACE_PROFILE_BY_STATE_SQL += " ORDER BY state"
POVERTY_WITH_STATE_NAMES_SQL += " ORDER BY mean_poverty_rate DESC, state ASC NULLS LAST"
RATE_BY_STATE_SQL += " ORDER BY rate DESC, state ASC NULLS LAST"
RATE_BY_RACE_SQL += " ORDER BY rate DESC, race ASC NULLS LAST"
TOP_STATES_BY_RATE_SQL += " ORDER BY rank"
