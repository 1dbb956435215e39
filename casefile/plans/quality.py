"""Enrichment of incidents with city census figures, and checks of how well the
tables fit together: unmatched places, states without lookups, coverage, duplicate
census keys and corrected deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casefile.functions.parse import capped_income_side, clean_text, parse_capped_income, trimmed, utc_day
from casefile.operators.aggregate import count_by, key_order
from casefile.operators.similar import close_pairs
from casefile.plans.counts import training_cohort
from casefile.sources.census import capped_sql, with_loaded
from casefile.sources.incidents import CLEAN_INCIDENTS_SQL, typed_incidents
from casefile.sources.raw import CENSUS_VALUE_COLUMNS, INCIDENT_TEXT_FIELDS

PLACE = ["city", "state"]


def enrich(incidents: DataFrame, shares: DataFrame, education: DataFrame, poverty: DataFrame,
           income: DataFrame | None = None) -> DataFrame:
    """Join incidents to their place's race shares, high-school rate and poverty rate.

    Exact inner joins on (city, state): an incident without a row in any table drops out,
    and a place listed twice multiplies its incidents. The census tables are joined first
    and dealt by place, so the incidents meet them in one join, whose hot city adaptive
    execution can split. ``income`` adds the place's median household income.
    """
    share_cols = ["share_white", "share_black", "share_native_american", "share_asian", "share_hispanic"]
    base = incidents.select("id", "age", "race", "armed", F.substring_index("name", " ", 1).alias("first_name"), *PLACE)
    figures = (shares.select(*PLACE, *share_cols).join(education.select(*PLACE, "pct_completed_hs"), PLACE)
               .join(poverty.select(*PLACE, "poverty_rate"), PLACE))
    if income is not None:
        figures = figures.join(income.select(*PLACE, "median_income"), PLACE)
    joined = base.join(figures.repartition(*PLACE), PLACE)
    return joined.select("id", "age", "race", "armed", "first_name", *share_cols, "pct_completed_hs", "poverty_rate",
                         *(["median_income"] if income is not None else []))


def enrich_incidents(clean: DataFrame, shares: DataFrame, education: DataFrame, poverty: DataFrame) -> DataFrame:
    """The classifier's incidents (training cohort) with their city census figures."""
    return enrich(training_cohort(clean), shares, education, poverty)


def plain_place_name(city: str) -> Column:
    """A census place's name up to its first comma and without one final kind of place."""
    return F.regexp_replace(F.substring_index(city, ",", 1), r" (city|town|village|CDP)\z", "")


def match_incident_places(clean: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Each incident with the census figures of its place, matched by exact or else by plain name.

    ``tables`` maps census table names to their accepted rows. Several matching rows give
    their mean, so no incident is lost or doubled. The distinct places of the incidents are
    matched first; the incidents then join them once, which lets a hot city be split.
    """
    figures = [c for t in tables for c in CENSUS_VALUE_COLUMNS[t]]
    first, *others = tables.values()
    census = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), others, first)
    means = lambda prefix: [F.avg(c).alias(f"{prefix}_{c}") for c in figures]
    exact = census.groupBy("state", "city").agg(*means("exact"))
    plain = census.groupBy("state", F.lower(plain_place_name("city")).alias("plain")).agg(*means("plain"))
    places = (clean.select(*PLACE).dropna().distinct().join(exact, PLACE, "left").withColumn("plain", F.lower("city"))
              .join(plain, ["state", "plain"], "left"))
    # A table's figures are all present or all absent, so its first one tells whether it matched.
    keys = [CENSUS_VALUE_COLUMNS[t][0] for t in tables]
    n_exact = sum(F.col(f"exact_{c}").isNotNull().cast("int") for c in keys)
    n_plain = sum((F.col(f"exact_{c}").isNull() & F.col(f"plain_{c}").isNotNull()).cast("int") for c in keys)
    matched = places.select(*PLACE, *[F.coalesce(f"exact_{c}", f"plain_{c}").alias(c) for c in figures],
                            n_exact.alias("n_exact"), n_plain.alias("n_plain")).repartition(*PLACE)
    return clean.select("id", *PLACE).join(matched, PLACE, "left").select(
        "id", *figures, *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_exact", "n_plain")])


def suggest_city_corrections(clean: DataFrame, tables: dict[str, DataFrame], edits: int = 2) -> DataFrame:
    """For each incident place that no census table knows, the census places it most likely means.

    ``candidates`` are the plain names of its state at the least ``distance``: characters inserted,
    deleted or replaced, at most ``edits`` and a quarter of the city's length. Without any, the
    list is empty and the distance null. Incidents without a city or state are left out.
    """
    names = reduce(DataFrame.unionByName, [t.select(*PLACE) for t in tables.values()]).dropna()
    plain = names.select("state", F.lower(plain_place_name("city")).alias("name")).distinct()
    places = count_by(clean.select("state", "city").dropna(), ["state", "city"], "n_incidents")
    unknown = places.join(names.distinct(), PLACE, "left_anti").withColumn("name", F.lower("city")).join(plain, ["state", "name"], "left_anti")
    near = close_pairs(unknown.drop("n_incidents"), plain, "name", edits, ["state"]).filter(F.col("distance") * 4 <= F.length("name"))
    found = near.groupBy("state", "city", "distance").agg(F.array_sort(F.collect_set("other_name")).alias("candidates"))
    best = found.groupBy("state", "city").agg(F.min(F.struct("distance", "candidates")).alias("best"))
    none = F.expr("cast(array() as array<string>)")
    return unknown.join(best, ["state", "city"], "left").select(
        "state", "city", "n_incidents", "best.distance", F.coalesce("best.candidates", none).alias("candidates")).orderBy("state", "city")


def unmatched_incident_cities(clean: DataFrame, shares: DataFrame, education: DataFrame, poverty: DataFrame) -> DataFrame:
    """Incident places missing from at least one enrichment table, with incidents lost.

    One aggregation over the union of incident places and census keys: a hot city is
    combined on the map side, and no join is needed. Census keys with a null part are
    left out, so a null incident city or state matches nothing.
    """
    def keys(table: DataFrame, name: str) -> DataFrame:
        return (table.select("state", "city").filter(F.col("state").isNotNull() & F.col("city").isNotNull())
                .select("state", "city", F.lit(name).alias("_src"), F.lit(0).cast("bigint").alias("_n")))

    incidents = clean.select("state", "city", F.lit("incidents").alias("_src"), F.lit(1).cast("bigint").alias("_n"))
    rows = (incidents.unionByName(keys(shares, "race_share")).unionByName(keys(education, "education"))
            .unionByName(keys(poverty, "poverty")))
    places = rows.groupBy("state", "city").agg(
        F.sum("_n").alias("n_incidents"),
        *[F.max(F.col("_src") == name).alias(f"_in_{name}") for name in ("race_share", "education", "poverty")])
    missing = F.filter(F.array(
        F.when(~F.col("_in_race_share"), F.lit("race_share")),
        F.when(~F.col("_in_education"), F.lit("education")),
        F.when(~F.col("_in_poverty"), F.lit("poverty"))), lambda x: x.isNotNull())
    return places.filter(F.col("n_incidents") > 0) \
        .select("state", "city", "n_incidents", missing.alias("missing")) \
        .filter(F.size("missing") > 0).orderBy(*key_order(["state", "city"]))


def orphan_states(clean: DataFrame, state_codes: DataFrame, population_2016: DataFrame) -> DataFrame:
    """Incident states lacking a lookup name, a population for the year, or both."""
    states = count_by(clean.select("state").filter(F.col("state").isNotNull()), "state", "n_incidents")
    codes = state_codes.select(F.col("code").alias("state")).distinct().withColumn("has_code", F.lit(True))
    pops = population_2016.select("state").distinct().withColumn("has_population", F.lit(True))
    joined = states.join(codes, "state", "left").join(pops, "state", "left")
    out = joined.select("state", "n_incidents",
                        F.coalesce("has_code", F.lit(False)).alias("has_code"),
                        F.coalesce("has_population", F.lit(False)).alias("has_population"))
    return out.filter(~(F.col("has_code") & F.col("has_population"))).orderBy("state")


def city_table_coverage(income: DataFrame, poverty: DataFrame, education: DataFrame, shares: DataFrame,
                        clean: DataFrame) -> DataFrame:
    """Per place, which census tables have it and how many incidents name it.

    One aggregation over the union of all place keys: no joins between the tables.
    """
    def tagged(df: DataFrame, source: str) -> DataFrame:
        return df.select("state", "city", F.lit(source).alias("_src"), F.lit(0).cast("bigint").alias("_n"))

    incidents = clean.select("state", "city", F.lit("incidents").alias("_src"), F.lit(1).cast("bigint").alias("_n"))
    rows = (tagged(income, "income").unionByName(tagged(poverty, "poverty"))
            .unionByName(tagged(education, "education")).unionByName(tagged(shares, "race_share"))
            .unionByName(incidents)).filter(F.col("state").isNotNull() & F.col("city").isNotNull())
    out = rows.groupBy("state", "city").agg(
        *[F.max(F.col("_src") == s).alias(f"in_{s}") for s in ("income", "poverty", "education", "race_share")],
        F.sum("_n").alias("n_incidents"))
    return out.orderBy("state", "city")


def duplicate_city_keys(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Census keys found in more than one raw row, and whether those rows disagree."""
    parts = []
    for source, raw in raw_tables.items():
        values = F.struct(*[F.col(c) for c in CENSUS_VALUE_COLUMNS[source]])
        parts.append(raw.select(F.lit(source).alias("source"), F.upper(trimmed("state")).alias("state"),
                                trimmed("city").alias("city"), F.to_json(values).alias("_values")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    versions = rows.groupBy("source", "state", "city", "_values").agg(F.count(F.lit(1)).alias("_n"))
    out = versions.groupBy("source", "state", "city").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return out.filter(F.col("n_rows") > 1).select("source", "state", "city", F.col("n_rows").cast("bigint"),
                                                   F.col("n_versions").cast("bigint")).orderBy("source", "state", "city")


def incident_corrections(raw: DataFrame) -> DataFrame:
    """Fields whose raw text changed between an id's first and latest delivery.

    One aggregation per id takes the earliest and latest rows as structs (combined on
    the map side); the fields are then unpivoted and compared null-safely.
    """
    fields = [F.col(c) for c in INCIDENT_TEXT_FIELDS]
    ends = raw.groupBy("id").agg(F.min(F.struct(F.col("loaded_at"), *fields)).alias("_first"),
                                 F.max(F.struct(F.col("loaded_at"), *fields)).alias("_last"))
    changed = ends.filter(F.col("_first.loaded_at") < F.col("_last.loaded_at"))
    pairs = ", ".join(f"'{c}', _first.`{c}`, _last.`{c}`" for c in INCIDENT_TEXT_FIELDS)
    long = changed.select("id", F.col("_first.loaded_at").alias("first_loaded_at"),
                          F.col("_last.loaded_at").alias("last_loaded_at"),
                          F.expr(f"stack({len(INCIDENT_TEXT_FIELDS)}, {pairs}) as (field, old_value, new_value)"))
    return long.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))) \
        .select("id", "field", "old_value", "new_value", "first_loaded_at", "last_loaded_at").orderBy("id", "field")


def clean_capped_income(raw_income: DataFrame) -> DataFrame:
    """Capped incomes such as '250,000+' and '2,500-' with their numbers."""
    value = parse_capped_income("median_income")
    return raw_income.filter(value.isNotNull()).select(
        F.upper(clean_text("state")).alias("state"), clean_text("city").alias("city"),
        F.col("median_income").alias("raw_value"), value.alias("median_income"),
        capped_income_side("median_income").alias("cap"))


def delivery_lag_by_year(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How long records took from the incident to their first accepted load, per year.

    Each id is represented by its first accepted delivery (an aggregation per id,
    combined on the map side). Per incident year: n, the ids; the approximate quartiles
    of the lag in days (rank error at most n / accuracy); the largest lag; and the share
    loaded within 30 days.
    """
    accepted = typed_incidents(raw).filter(F.col("reject_reason").isNull())
    first = accepted.groupBy("id").agg(F.min(F.struct("loaded_at", "date")).alias("_r"))
    lags = first.select(F.year("_r.date").cast("int").alias("year"),
                        F.datediff(utc_day("_r.loaded_at"), F.col("_r.date")).alias("lag_days"))
    quartiles = F.percentile_approx("lag_days", [0.25, 0.5, 0.75], accuracy)
    agg = lags.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), quartiles.alias("_q"), F.max("lag_days").alias("max_lag_days"),
        F.count_if(F.col("lag_days") <= 30).alias("_within"))
    return agg.select("year", "n", F.col("_q")[0].alias("lag_q25"), F.col("_q")[1].alias("lag_q50"),
                      F.col("_q")[2].alias("lag_q75"), "max_lag_days",
                      (F.col("_within") * 100.0 / F.col("n")).alias("pct_within_30_days")).orderBy("year")


# DuckDB SQL stating each result above from the raw tables.
def _with_all(body: str) -> str:
    return with_loaded(f", clean_incidents AS ({CLEAN_INCIDENTS_SQL}) {body}")


_ENRICHED = """
enriched AS (
  SELECT i.id, i.age, i.race, i.armed, split_part(i.name, ' ', 1) AS first_name,
         s.share_white, s.share_black, s.share_native_american, s.share_asian, s.share_hispanic,
         e.pct_completed_hs, p.poverty_rate
  FROM clean_incidents i
  JOIN loaded_race_share s ON s.city = i.city AND s.state = i.state
  JOIN loaded_education e ON e.city = i.city AND e.state = i.state
  JOIN loaded_poverty p ON p.city = i.city AND p.state = i.state
  WHERE i.race IN ('W', 'B', 'H', 'A', 'N') AND i.age > 0 AND i.armed IS NOT NULL)"""


def with_enriched(body: str) -> str:
    """DuckDB SQL with the enriched training incidents available as ``enriched``."""
    return _with_all(f", {_ENRICHED} {body}")


ENRICH_INCIDENTS_SQL = with_enriched("SELECT * FROM enriched")
UNMATCHED_INCIDENT_CITIES_SQL = _with_all("""
, places AS (SELECT state, city, count(*) AS n_incidents FROM clean_incidents GROUP BY 1, 2),
flags AS (
  SELECT p.*,
    EXISTS (SELECT 1 FROM loaded_race_share t WHERE t.state = p.state AND t.city = p.city) AS rs,
    EXISTS (SELECT 1 FROM loaded_education t WHERE t.state = p.state AND t.city = p.city) AS ed,
    EXISTS (SELECT 1 FROM loaded_poverty t WHERE t.state = p.state AND t.city = p.city) AS pv
  FROM places p)
SELECT state, city, n_incidents,
       list_filter([CASE WHEN NOT rs THEN 'race_share' END, CASE WHEN NOT ed THEN 'education' END,
                    CASE WHEN NOT pv THEN 'poverty' END], lambda x: x IS NOT NULL) AS missing
FROM flags WHERE NOT (rs AND ed AND pv)""")
ORPHAN_STATES_SQL = _with_all("""
, states AS (SELECT state, count(*) AS n_incidents FROM clean_incidents WHERE state IS NOT NULL GROUP BY state),
pop AS (SELECT DISTINCT state FROM loaded_population WHERE year = 2016 AND gender = 'Total' AND age_group = 'Total'),
flags AS (SELECT s.state, s.n_incidents,
                 s.state IN (SELECT code FROM loaded_codes) AS has_code,
                 s.state IN (SELECT state FROM pop) AS has_population FROM states s)
SELECT * FROM flags WHERE NOT (has_code AND has_population)""")
CITY_TABLE_COVERAGE_SQL = _with_all("""
, keys AS (
  SELECT state, city FROM loaded_income UNION SELECT state, city FROM loaded_poverty
  UNION SELECT state, city FROM loaded_education UNION SELECT state, city FROM loaded_race_share
  UNION SELECT state, city FROM clean_incidents)
SELECT k.state, k.city,
       EXISTS (SELECT 1 FROM loaded_income t WHERE t.state = k.state AND t.city = k.city) AS in_income,
       EXISTS (SELECT 1 FROM loaded_poverty t WHERE t.state = k.state AND t.city = k.city) AS in_poverty,
       EXISTS (SELECT 1 FROM loaded_education t WHERE t.state = k.state AND t.city = k.city) AS in_education,
       EXISTS (SELECT 1 FROM loaded_race_share t WHERE t.state = k.state AND t.city = k.city) AS in_race_share,
       (SELECT count(*) FROM clean_incidents t WHERE t.state = k.state AND t.city = k.city) AS n_incidents
FROM keys k WHERE k.state IS NOT NULL AND k.city IS NOT NULL""")
DUPLICATE_CITY_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS source, upper(trim(state)) AS state, trim(city) AS city, count(*) AS n_rows,
       count(DISTINCT ({", ".join(f"coalesce({c}, chr(0))" for c in cols)})) AS n_versions
FROM {t} GROUP BY 2, 3 HAVING count(*) > 1""" for t, cols in CENSUS_VALUE_COLUMNS.items())
INCIDENT_CORRECTIONS_SQL = f"""
WITH ends AS (
  SELECT id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at FROM incidents GROUP BY id
  HAVING min(loaded_at) < max(loaded_at)),
firsts AS (SELECT DISTINCT i.* FROM incidents i JOIN ends e ON i.id = e.id AND i.loaded_at = e.first_loaded_at),
lasts AS (SELECT DISTINCT i.* FROM incidents i JOIN ends e ON i.id = e.id AND i.loaded_at = e.last_loaded_at)
{" UNION ALL ".join(f'''SELECT f.id, '{c}' AS field, f.{c} AS old_value, l.{c} AS new_value, e.first_loaded_at, e.last_loaded_at
FROM ends e JOIN firsts f ON f.id = e.id JOIN lasts l ON l.id = e.id WHERE f.{c} IS DISTINCT FROM l.{c}''' for c in INCIDENT_TEXT_FIELDS)}
"""
CLEAN_CAPPED_INCOME_SQL = f"""
SELECT upper(nullif(trim(state), '')) AS state, nullif(trim(city), '') AS city, median_income AS raw_value,
       {capped_sql('median_income')} AS median_income,
       CASE WHEN right(trim(median_income), 1) = '+' THEN 'above' ELSE 'below' END AS cap
FROM city_income WHERE {capped_sql('median_income')} IS NOT NULL"""
_FIGURE_TABLES = {"income": ["median_income"], "poverty": ["poverty_rate"], "education": ["pct_completed_hs"],
                  "race_share": CENSUS_VALUE_COLUMNS["city_race_share"]}
_PLAIN_SQL = "lower(regexp_replace(split_part(t.city, ',', 1), ' (city|town|village|CDP)$', ''))"


def _match_sql(table: str, figures: list[str]) -> str:
    """Two tables: the means of one census table's rows by exact and by plain name, per incident."""
    means = ", ".join(f"avg(t.{c}) AS {c}" for c in figures)
    return f""", exact_{table} AS (SELECT c.id, {means} FROM clean_incidents c JOIN loaded_{table} t
                    ON t.state = c.state AND t.city = c.city GROUP BY c.id),
plain_{table} AS (SELECT c.id, {means} FROM clean_incidents c JOIN loaded_{table} t
                  ON t.state = c.state AND {_PLAIN_SQL} = lower(c.city) GROUP BY c.id)"""


MATCH_INCIDENT_PLACES_SQL = with_loaded(
    f", clean_incidents AS ({CLEAN_INCIDENTS_SQL})" + "".join(_match_sql(t, f) for t, f in _FIGURE_TABLES.items())
    + " SELECT c.id, " + ", ".join(f"coalesce(exact_{t}.{c}, plain_{t}.{c}) AS {c}" for t, f in _FIGURE_TABLES.items() for c in f)
    + ", " + " + ".join(f"(exact_{t}.id IS NOT NULL)::INTEGER" for t in _FIGURE_TABLES) + " AS n_exact, "
    + " + ".join(f"(exact_{t}.id IS NULL AND plain_{t}.id IS NOT NULL)::INTEGER" for t in _FIGURE_TABLES) + " AS n_plain FROM clean_incidents c "
    + " ".join(f"LEFT JOIN {k}_{t} ON {k}_{t}.id = c.id" for t in _FIGURE_TABLES for k in ("exact", "plain")))
