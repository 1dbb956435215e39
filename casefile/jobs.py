"""Jobs: every analysis as a function of a session and the folder of raw tables.

Each function reads the raw parquet tables it needs from ``folder`` with their explicit
schemas, applies the loaders' validation, and returns the result as a lazy DataFrame.
Jobs whose purpose includes writing (loads, quarantines, exports, the report, stream
and batch ingestion) write below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefile.plans import census as census_plans
from casefile.plans import classify, cohorts, counts, populations, quality, race_rates, shifts
from casefile.session import job_folder
from casefile.sources import census as census_sources
from casefile.sources import libsvm as libsvm_sources
from casefile.sources.audit import ingest_audit as audit_of
from casefile.sources.incidents import CLEAN_COLUMNS, clean_incidents
from casefile.sources.incidents import incident_history as history_of
from casefile.sources.loads import Load
from casefile.sources.loads import load as load_table
from casefile.sources.raw import read_raw
from casefile.sources.sinks import read_csv, write_csv, write_table


# ---------------------------------------------------------------- loaded inputs

def raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw input table, read with its explicit schema."""
    return read_raw(spark, folder, table)


# Session setting naming, for one raw folder, the clean incident table already written by
# ``load_incidents`` (its ``table`` folder): ``casefile.clean.incidents:<raw folder>``. When set, analyses read it instead of deduplicating the raw
# deliveries again, which saves the per-id shuffle in every query.
CLEAN_TABLE_KEY = "casefile.clean.incidents"


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """The clean incidents: latest accepted version per id."""
    written = spark.conf.get(f"{CLEAN_TABLE_KEY}:{folder}", None)
    if written:
        return spark.read.parquet(written).select(*CLEAN_COLUMNS)
    return clean_incidents(raw(spark, folder, "incidents"))


def census(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A city census table after validation (accepted rows only)."""
    return census_sources.load_census(raw(spark, folder, table), table)


def state_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The state name lookup after validation."""
    return census_sources.load_state_codes(raw(spark, folder, "state_codes"))


def population(spark: SparkSession, folder: str) -> DataFrame:
    """The state population table after validation."""
    return census_sources.load_state_population(raw(spark, folder, "state_population"))


def population_for(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """Each state's total population for one year, reading only candidate rows."""
    candidates = census_sources.population_year_candidates(raw(spark, folder, "state_population"), year)
    return census_sources.population_slice(census_sources.load_state_population(candidates), year)


def population_2016(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's total population in 2016, the base year of the per-capita rates."""
    return population_for(spark, folder, 2016)


def race_population(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly state populations by race after validation."""
    return census_sources.load_state_race_population(raw(spark, folder, "state_race_population"))


def unemployment(spark: SparkSession, folder: str) -> DataFrame:
    """State unemployment rates with their state codes."""
    return census_sources.load_state_unemployment(raw(spark, folder, "state_unemployment"), state_codes(spark, folder))


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Training incidents joined to their place's race shares, schooling and poverty."""
    return quality.enrich_incidents(clean(spark, folder), census(spark, folder, "city_race_share"),
                                    census(spark, folder, "city_education"), census(spark, folder, "city_poverty"))


# ---------------------------------------------------------------- loads that write

def written_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched incidents, written once for jobs that pass over them several times."""
    out = job_folder(spark, "enriched_incidents", fresh=True)
    write_table(enriched(spark, folder), f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def load(spark: SparkSession, folder: str, table: str) -> Load:
    """Validate a raw table and write its accepted rows and a quarantine into a new folder."""
    return load_table(raw(spark, folder, table), table, job_folder(spark, f"load_{table}", fresh=True))


def load_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean incidents (latest valid version per id) and a quarantine; return the written table."""
    return load(spark, folder, "incidents").table


def load_city_income(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid rows of the income census table (capped values become numbers) and a quarantine."""
    return load(spark, folder, "city_income").table


def load_city_poverty(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid rows of the poverty census table and a quarantine."""
    return load(spark, folder, "city_poverty").table


def load_city_education(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid rows of the high-school census table and a quarantine."""
    return load(spark, folder, "city_education").table


def load_city_race_share(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid rows of the race-share census table (one bad share rejects a row) and a quarantine."""
    return load(spark, folder, "city_race_share").table


def load_state_population(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid rows of the population table (whole numbers only) and a quarantine."""
    return load(spark, folder, "state_population").table


def load_state_race_population(spark: SparkSession, folder: str) -> DataFrame:
    """Write one valid population per year, state and race, and a quarantine."""
    return load(spark, folder, "state_race_population").table


def incident_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every accepted version of each incident with the time it was current, and return that table."""
    out = job_folder(spark, "incident_history", fresh=True)
    write_table(history_of(raw(spark, folder, "incidents")), f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def load_state_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The state name lookup without its header line and rows lacking a code."""
    return state_codes(spark, folder)


def load_state_unemployment(spark: SparkSession, folder: str) -> DataFrame:
    """Unemployment rates with the state code found by name, ignoring case."""
    return unemployment(spark, folder)


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load every raw input and count its rows read, kept and rejected, by reason."""
    tables = ["incidents", "city_income", "city_poverty", "city_education", "city_race_share",
              "state_population", "state_codes"]
    return audit_of({t: load(spark, folder, t) for t in tables})


# ---------------------------------------------------------------- incident counts


def count_by_state(spark, folder):
    """Incidents per state, most first."""
    return counts.count_by_state(clean(spark, folder))


def count_by_race(spark, folder):
    """Incidents per race code, most first; other and missing race are groups of their own."""
    return counts.count_by_race(clean(spark, folder))


def count_by_first_name(spark, folder):
    """Incidents per first name, most first; the unknown-name placeholder and missing names count as names."""
    return counts.count_by_first_name(clean(spark, folder))


def count_by_manner(spark, folder):
    """Incidents per manner of death, most first."""
    return counts.count_by_manner(clean(spark, folder))


def count_by_weapon(spark, folder):
    """Incidents per weapon carried, most first, missing included."""
    return counts.count_by_weapon(clean(spark, folder))


def count_by_city(spark, folder):
    """Incidents per city name, most first; same-named cities of different states are merged."""
    return counts.count_by_city(clean(spark, folder))


def count_by_flee(spark, folder):
    """Incidents per flee value, most first, missing included."""
    return counts.count_by_flee(clean(spark, folder))


def count_by_body_camera(spark, folder):
    """Incidents with and without body-camera footage."""
    return counts.count_by_body_camera(clean(spark, folder))


def count_by_month(spark, folder):
    """Incidents per calendar month, all years pooled, in month order."""
    return counts.count_by_month(clean(spark, folder))


def count_by_gender(spark, folder):
    """Incidents per gender, each incident counted once."""
    return counts.count_by_gender(clean(spark, folder))


def count_by_year_month(spark, folder):
    """Incidents per year and month, for the trend over time."""
    return counts.count_by_year_month(clean(spark, folder))


def count_by_state_and_race(spark, folder):
    """Incidents per state and race, with each race's share of the state's incidents."""
    return counts.count_by_state_and_race(clean(spark, folder))


def monthly_running_total(spark, folder):
    """Incidents per month with the running total since the start of the year."""
    return counts.monthly_running_total(clean(spark, folder))


def body_camera_rate_by_state(spark, folder):
    """Per state, incidents, those filmed by a body camera and their share."""
    return counts.body_camera_rate_by_state(clean(spark, folder))


def mean_age_by_race(spark, folder):
    """Mean age per race, also as the truncated whole number of older reports, oldest first."""
    return counts.mean_age_by_race(clean(spark, folder))


def top_weapon_by_race(spark, folder):
    """The most frequent weapon for each race, with its count and the race's total."""
    return counts.top_weapon_by_race(clean(spark, folder))


def top_cities_by_state(spark, folder):
    """The three cities with most incidents in each state."""
    return counts.top_cities_by_state(clean(spark, folder))


def mark_missing(spark, folder):
    """Clean incidents lacking age or race, with the -1 and '?' markers."""
    return counts.mark_missing(clean(spark, folder))


def first_name(spark, folder):
    """Each incident's first name: its name up to the first space."""
    return counts.first_names(clean(spark, folder))


def training_cohort(spark, folder):
    """Incidents the race classifier may learn from: major race, positive age, stated weapon."""
    return counts.training_cohort(clean(spark, folder))


def labelled_ages(spark, folder):
    """Row-level ages with gender and race spelled out, for the age charts."""
    return counts.labelled_ages(clean(spark, folder))


def age_histogram_by_gender(spark, folder):
    """Two-year age bins from 10 to 90 per gender, with totals and the fullest bin."""
    return counts.age_histogram_by_gender(clean(spark, folder))


def age_density_by_race(spark, folder):
    """Epanechnikov age density per race (bandwidth 7) on the grid 6..90."""
    return counts.age_density_by_race(clean(spark, folder))


def approx_distinct_names_by_state(spark, folder):
    """Distinct names per state, estimated with HyperLogLog within a few percent."""
    return counts.approx_distinct_names_by_state(clean(spark, folder))


def approx_age_quantiles_by_race(spark, folder):
    """Age quartiles and median per race with a bounded rank error."""
    return counts.approx_age_quantiles_by_race(clean(spark, folder))


def approx_top_cities(spark, folder):
    """The twenty places with most incidents, from bounded-memory Misra-Gries counts."""
    return counts.approx_top_cities(clean(spark, folder))


# ---------------------------------------------------------------- cohorts


def gender_cohort_share(spark, folder):
    """Share of incidents in which the person killed was female."""
    return cohorts.gender_cohort_share(clean(spark, folder))


def gender_cohort_breakdown(spark, folder):
    """Weapons among male victims and races among female victims, as percentages."""
    return cohorts.gender_cohort_breakdown(clean(spark, folder))


def unarmed_cohort_share(spark, folder):
    """Share of incidents in which the person was unarmed and not fleeing."""
    return cohorts.unarmed_cohort_share(clean(spark, folder))


def unarmed_cohort_breakdown(spark, folder):
    """Within the unarmed, not-fleeing cohort: percentages per race and per body-camera value."""
    return cohorts.unarmed_cohort_breakdown(clean(spark, folder))


def unjust_kills_by_race(spark, folder):
    """Per race, incidents of unarmed, non-attacking, non-fleeing people against all its incidents."""
    return cohorts.unjust_kills_by_race(clean(spark, folder))


def unjust_kills_by_state_and_race(spark, folder):
    """The races that each state's unjust killings hit, states with most of them first."""
    return cohorts.unjust_kills_by_state_and_race(clean(spark, folder))


def top_states_unjust_kills(spark, folder):
    """The ten states with most incidents of unarmed, non-attacking, non-fleeing people."""
    return cohorts.top_states_unjust_kills(clean(spark, folder))


def suspicious_cases_by_race(spark, folder):
    """Per race, incidents with no body camera, an unarmed person and no attack threat."""
    return cohorts.suspicious_cases_by_race(clean(spark, folder))


def mental_illness_vs_threat_level(spark, folder):
    """Signs of mental illness cross-counted with threat level."""
    return cohorts.mental_illness_vs_threat_level(clean(spark, folder))


def threat_level_cohorts(spark, folder):
    """Per threat level, the shares unarmed, fleeing, filmed and with signs of mental illness."""
    return cohorts.threat_level_cohorts(clean(spark, folder))


# ---------------------------------------------------------------- census and rates


def mean_income_by_state(spark, folder):
    """Plain mean of city median incomes per state."""
    return census_plans.mean_income_by_state(census(spark, folder, "city_income"))


def mean_poverty_by_state(spark, folder):
    """States ranked by the plain mean of their cities' poverty rates, poorest first."""
    return census_plans.mean_poverty_by_state(census(spark, folder, "city_poverty"))


def mean_education_by_state(spark, folder):
    """Plain mean of city high-school completion rates per state."""
    return census_plans.mean_education_by_state(census(spark, folder, "city_education"))


def mean_share_by_state(spark, folder):
    """Plain state mean of each race share, one row per state and group."""
    return census_plans.mean_share_by_state(census(spark, folder, "city_race_share"))


def race_profile_by_state(spark, folder):
    """Each state's five mean race shares in one row, from one scan."""
    return census_plans.race_profile_by_state(census(spark, folder, "city_race_share"))


def true_median_income_by_state(spark, folder):
    """Exact median of city incomes per state beside the plain mean."""
    return census_plans.true_median_income_by_state(census(spark, folder, "city_income"))


def education_vs_poverty(spark, folder):
    """Each state's mean schooling beside its mean poverty rate."""
    return census_plans.education_vs_poverty(census(spark, folder, "city_education"), census(spark, folder, "city_poverty"))


def poverty_with_state_names(spark, folder):
    """The state poverty ranking with full state names."""
    return census_plans.poverty_with_state_names(census(spark, folder, "city_poverty"), state_codes(spark, folder))


def population_slice(spark, folder, year: int = 2016):
    """Each state's total population for one year (2016 by default)."""
    return population_for(spark, folder, year).orderBy("state")


def rate_by_state(spark, folder):
    """Incidents per resident of each state, raw and per million, highest first."""
    return census_plans.rate_by_state(clean(spark, folder), population_2016(spark, folder))


def rate_by_race(spark, folder):
    """Incidents per resident of each major race from fixed national populations."""
    return census_plans.rate_by_race(clean(spark, folder))


def rate_by_race_year(spark, folder):
    """Incidents per million of each major race and year."""
    return race_rates.rate_by_race_year(clean(spark, folder), race_population(spark, folder))


def rate_by_state_race(spark, folder):
    """Incidents per million of each state's major races, by their population of 2016."""
    return race_rates.rate_by_state_race(clean(spark, folder), race_population(spark, folder))


def race_disparity_job(spark, folder):
    """Incidents per race, all and unjust ones, against those its share of the population suggests."""
    return race_rates.race_disparity(clean(spark, folder), race_population(spark, folder))


def race_disparity_intervals(spark, folder):
    """The ratios of race_disparity_job with 95 % intervals, to tell disparities from chance."""
    return race_rates.race_disparity_intervals(clean(spark, folder), race_population(spark, folder))


def unjust_odds_job(spark, folder):
    """Whether race changes the odds that a killing was unjust, all else allowed for."""
    return race_rates.unjust_odds(clean(spark, folder), match_incident_places(spark, folder))


def match_incident_populations(spark, folder):
    """Every incident with the latest population of its state and race known in its year."""
    return populations.match_incident_populations(clean(spark, folder), census_sources.state_totals(population(spark, folder)),
                                                  race_population(spark, folder))


def steadied_rate_by_state(spark, folder):
    """States ranked by rate, small ones pulled towards the national rate."""
    return populations.steadied_rate_by_state(clean(spark, folder), population_2016(spark, folder))


def state_level_shifts(spark, folder):
    """Months in which a state's level of incidents changed for good."""
    return shifts.state_level_shifts(clean(spark, folder))


def state_indicator_correlations(spark, folder):
    """How strongly income, schooling, poverty, unemployment, mental illness and killings go together across states."""
    illness = unemployment_vs_mental_illness(spark, folder)
    return census_plans.state_indicator_correlations({
        "mean_income": mean_income_by_state(spark, folder), "mean_pct_completed_hs": mean_education_by_state(spark, folder),
        "mean_poverty_rate": mean_poverty_by_state(spark, folder), "pct_mental": illness, "unemployment_rate": illness,
        "per_million": rate_by_state(spark, folder)})


def rate_by_state_year(spark, folder):
    """Incidents per million residents for each state and year."""
    return census_plans.rate_by_state_year(clean(spark, folder), census_sources.state_totals(population(spark, folder)))


def state_summary(spark, folder):
    """Per state: mean city income, incidents and population, for the combined chart."""
    return census_plans.state_summary(census(spark, folder, "city_income"), clean(spark, folder),
                                      population_2016(spark, folder))


def top_states_by_rate(spark, folder):
    """The fifteen states with most incidents per million residents."""
    return census_plans.top_states_by_rate(rate_by_state(spark, folder))


def state_education_poverty_rate(spark, folder):
    """States compared on schooling, poverty and incidents per million."""
    return census_plans.state_education_poverty_rate(census(spark, folder, "city_education"),
                                                     census(spark, folder, "city_poverty"), rate_by_state(spark, folder))


def unemployment_vs_mental_illness(spark, folder):
    """Each state's unemployment rate beside the share of incidents with signs of mental illness."""
    return census_plans.unemployment_vs_mental_illness(unemployment(spark, folder), clean(spark, folder))


def national_facts(spark, folder):
    """National means of income, poverty, schooling, race shares and unemployment, and the incident count."""
    return census_plans.national_facts(
        census(spark, folder, "city_income"), census(spark, folder, "city_poverty"),
        census(spark, folder, "city_education"), census(spark, folder, "city_race_share"),
        unemployment(spark, folder), clean(spark, folder))


# ---------------------------------------------------------------- data quality


def enrich_incidents(spark, folder):
    """The classifier's incidents with their place's race shares, schooling and poverty."""
    return enriched(spark, folder)


def census_tables(spark, folder) -> dict[str, DataFrame]:
    """All four city census tables after validation, by name."""
    return {t: census(spark, folder, t) for t in ("city_income", "city_poverty", "city_education", "city_race_share")}


def match_incident_places(spark, folder):
    """Every incident with its place's census figures, by exact or else by plain place name."""
    return quality.match_incident_places(clean(spark, folder), census_tables(spark, folder))


def unmatched_incident_cities(spark, folder):
    """Incident places missing from the enrichment tables, and the incidents each loses."""
    return quality.unmatched_incident_cities(clean(spark, folder), census(spark, folder, "city_race_share"),
                                             census(spark, folder, "city_education"), census(spark, folder, "city_poverty"))


def orphan_states(spark, folder):
    """Incident states without a lookup name or a population for the year."""
    return quality.orphan_states(clean(spark, folder), state_codes(spark, folder), population_2016(spark, folder))


def city_table_coverage(spark, folder):
    """For every place, which census tables hold it and how many incidents name it."""
    return quality.city_table_coverage(census(spark, folder, "city_income"), census(spark, folder, "city_poverty"),
                                       census(spark, folder, "city_education"), census(spark, folder, "city_race_share"),
                                       clean(spark, folder))


def duplicate_city_keys(spark, folder):
    """Census places listed more than once, and whether the copies disagree."""
    tables = ["city_income", "city_poverty", "city_education", "city_race_share"]
    return quality.duplicate_city_keys({t: raw(spark, folder, t) for t in tables})


def incident_corrections(spark, folder):
    """Fields whose raw value changed between an incident's first and latest delivery."""
    return quality.incident_corrections(raw(spark, folder, "incidents"))


def delivery_lag_by_year(spark, folder):
    """Per incident year, days from incident to first accepted load: quartiles and share within 30 days."""
    return quality.delivery_lag_by_year(raw(spark, folder, "incidents"))


def clean_capped_income(spark, folder):
    """Capped incomes such as '250,000+' with their numbers."""
    return quality.clean_capped_income(raw(spark, folder, "city_income"))


# ---------------------------------------------------------------- classifier


def encode_label(spark, folder):
    """Each training incident's numeric class label from its race code."""
    return classify.encode_label(counts.training_cohort(clean(spark, folder))).orderBy("id")


def weapon_vocabulary(spark, folder):
    """Distinct weapons of the enriched incidents with their positions in code-point order."""
    return classify.weapon_vocabulary(enriched(spark, folder))


def name_vocabulary(spark, folder):
    """Distinct first names of the enriched incidents with their positions in code-point order."""
    return classify.name_vocabulary(enriched(spark, folder))


def assemble_features(spark, folder):
    """Each enriched incident's eight numbers and its weapon and first-name slots in the feature vector."""
    return classify.assemble_features(written_enriched(spark, folder))


def train_test_split(spark, folder):
    """A repeatable 70/30 train/test assignment of the enriched incidents by a hash of the id."""
    return classify.train_test_split(enriched(spark, folder))


def write_libsvm(spark, folder):
    """Encode the enriched rows as LIBSVM lines and write them as a text folder."""
    labelled = written_enriched(spark, folder).withColumn("label", classify.race_label("race"))
    lines = classify.libsvm_lines(labelled)
    out = job_folder(spark, "write_libsvm", fresh=True)
    write_table(lines, f"{out}/lines")
    spark.read.parquet(f"{out}/lines").select("line").write.text(f"{out}/text")
    return spark.read.parquet(f"{out}/lines")


def train_classifier(spark, folder):
    """Fit the one-vs-rest race classifier on the training side; one summary row per class."""
    return classify.model_summary(classify.fit_classifier(written_enriched(spark, folder), 4))


def predict(spark, folder):
    """Predicted and true labels of the test-side incidents."""
    return classify.predictions(classify.fit_classifier(written_enriched(spark, folder), 4))


def evaluate_classifier(spark, folder):
    """Test-side accuracy and error of the classifier."""
    return classify.evaluate(classify.predictions(classify.fit_classifier(written_enriched(spark, folder), 4)))


def confusion_matrix(spark, folder):
    """Test incidents counted by true and predicted label."""
    return classify.confusion_matrix(classify.predictions(classify.fit_classifier(written_enriched(spark, folder), 4)))


def compare_feature_sets(spark, folder):
    """Accuracy of four growing feature sets on one split, to show what each feature group adds."""
    return classify.compare_feature_sets(written_enriched(spark, folder))


def race_classification_job(spark, folder):
    """Load the four inputs, enrich, fit on the training side, report hold-out accuracy."""
    return classify.run_summary(classify.fit_classifier(written_enriched(spark, folder), 4))


def income_feature_gain(spark, folder):
    """What the place's median household income adds to the race classifier."""
    tables = [census(spark, folder, t) for t in ("city_race_share", "city_education", "city_poverty")]
    rows = quality.enrich(counts.training_cohort(clean(spark, folder)), *tables, income=census(spark, folder, "city_income"))
    out = job_folder(spark, "income_feature_gain", fresh=True)
    write_table(rows, f"{out}/table")
    return classify.income_feature_gain(spark.read.parquet(f"{out}/table"))


def feature_set_significance(spark, folder):
    """Whether each larger feature set really predicts race better, by cross-validation."""
    return classify.feature_set_significance(written_enriched(spark, folder))


def impute_missing_race(spark, folder):
    """Predict race for clean incidents lacking it and write the predictions to their
    own table; the clean incidents are left as they are."""
    c = clean(spark, folder)
    fitted = classify.fit_classifier(written_enriched(spark, folder), 4)
    unknown_cohort = c.filter(F.col("race").isNull() & (F.col("age") > 0) & F.col("armed").isNotNull())
    unknown = quality.enrich(unknown_cohort, census(spark, folder, "city_race_share"),
                             census(spark, folder, "city_education"), census(spark, folder, "city_poverty"))
    out = job_folder(spark, "impute_missing_race", fresh=True)
    write_table(classify.impute_race(fitted, unknown), f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def read_libsvm(spark, folder):
    """Parse the ready-made training file into labelled sparse rows, quarantining malformed lines.

    Lines are parsed once and written; the quarantine, a report of the row count and the
    largest index, and the returned rows are all read from that written table.
    """
    out = job_folder(spark, "read_libsvm", fresh=True)
    write_table(libsvm_sources.parsed_lines(raw(spark, folder, "libsvm_rows")), f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    write_table(libsvm_sources.malformed_lines(parsed), f"{out}/quarantine")
    rows = parsed.filter(F.col("reject_reason").isNull()).select("label", "indices", "values")
    write_table(libsvm_sources.largest_index(rows), f"{out}/report")
    return rows


def libsvm_classification_job(spark, folder):
    """Train and evaluate the classifier from the ready-made training file."""
    return classify_libsvm(spark, raw(spark, folder, "libsvm_rows"))


def classify_libsvm(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Train and evaluate from LIBSVM lines: lines are parsed once and written, malformed
    ones quarantined, valid ones split by a hash of their text, written as text folders
    and read back with Spark's libsvm source."""
    out = job_folder(spark, "libsvm_classification", fresh=True)
    write_table(libsvm_sources.parsed_lines(lines), f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    write_table(libsvm_sources.malformed_lines(parsed), f"{out}/quarantine")
    valid = parsed.filter(F.col("reject_reason").isNull())
    sided = valid.withColumn("side", classify.side_of(classify.hash_bucket(F.col("text"))))
    stats = sided.agg(F.count(F.lit(1)).alias("n_rows"), F.max(F.array_max("indices")).alias("max_index"),
                      F.count_if(F.col("side") == "train").alias("n_train")).collect()[0]
    width = int(stats["max_index"] or 1)
    sided.filter(F.col("side") == "train").select("text").write.text(f"{out}/train")
    sided.filter(F.col("side") == "test").select("text").write.text(f"{out}/test")
    train = libsvm_sources.load_vectors(spark, f"{out}/train", width)
    test = libsvm_sources.load_vectors(spark, f"{out}/test", width)
    lr = LogisticRegression(maxIter=10, tol=1e-6, fitIntercept=True)
    model = OneVsRest(classifier=lr, parallelism=5).fit(train)
    scored = classify.evaluate(model.transform(test).select("label", "prediction"))
    return scored.select(F.lit(int(stats["n_rows"])).cast("bigint").alias("n_rows"),
                         F.lit(int(stats["n_train"])).cast("bigint").alias("n_train"),
                         "n_test", "accuracy", "test_error")


# ---------------------------------------------------------------- exports


def export_results(spark, folder):
    """Write count_by_state as a CSV folder with a header and read it back."""
    out = f"{job_folder(spark, 'export_results')}/count_by_state"
    write_csv(count_by_state(spark, folder), out, replace=True)
    return read_csv(spark, out, "state string, n bigint")


# ---------------------------------------------------------------- report, streams, upserts


def analytics_report(spark, folder):
    """The fifteen standard analyses written as CSV folders, listed with their row counts."""
    from casefile.plans.report import run_report
    return run_report(spark, folder, job_folder(spark, "analytics_report", fresh=True))


def stream_ingest_incidents(spark, folder):
    """Stream the raw incidents into a curated table (fresh checkpoint) and return it."""
    from casefile.streaming.ingest import run_ingest
    return run_ingest(spark, folder, job_folder(spark, "stream_ingest_incidents", fresh=True))


def stream_count_by_month(spark, folder):
    """Month counts kept current from a stream of raw incidents, corrections included."""
    from casefile.streaming.monthly import run_month_counts
    return run_month_counts(spark, folder, job_folder(spark, "stream_count_by_month", fresh=True))


def stream_weekly_counts_late(spark, folder):
    """Weekly counts from a stream with a 30-day lateness limit, late records reported."""
    from casefile.streaming.weekly import run_weekly_counts
    return run_weekly_counts(spark, folder, job_folder(spark, "stream_weekly_counts_late", fresh=True))


def upsert_incidents(spark, folder):
    """Apply every delivery day of the raw incidents to a fresh curated table."""
    from casefile.streaming.upsert import apply_batches
    return apply_batches(spark, raw(spark, folder, "incidents"), job_folder(spark, "upsert_incidents", fresh=True))
