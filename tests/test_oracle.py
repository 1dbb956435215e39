"""Every query whose result is fixed by its inputs, against DuckDB SQL over the same raw
tables. The odd tables carry nulls, padded and mixed-case text, repeated rows and keys."""

import pytest

from casefile import jobs
from casefile.plans import census as census_plans
from casefile.plans import classify, cohorts, counts, populations, quality, race_rates
from casefile.sources import audit, incidents, libsvm
from casefile.sources import census as census_sources
from casefile.streaming import ingest, monthly, upsert, weekly
from oracle import assert_same

CASES = [
    ("load_incidents", incidents.LOAD_INCIDENTS_SQL),
    ("load_city_income", census_sources.LOAD_CITY_INCOME_SQL),
    ("load_city_poverty", census_sources.LOAD_CITY_POVERTY_SQL),
    ("load_city_education", census_sources.LOAD_CITY_EDUCATION_SQL),
    ("load_city_race_share", census_sources.LOAD_CITY_RACE_SHARE_SQL),
    ("load_state_population", census_sources.LOAD_STATE_POPULATION_SQL),
    ("load_state_codes", census_sources.LOAD_STATE_CODES_SQL),
    ("load_state_unemployment", census_sources.LOAD_STATE_UNEMPLOYMENT_SQL),
    ("population_slice", census_sources.POPULATION_SLICE_SQL),
    ("ingest_audit", audit.INGEST_AUDIT_SQL),
    ("count_by_state", counts.COUNT_BY_STATE_SQL),
    ("count_by_race", counts.COUNT_BY_RACE_SQL),
    ("count_by_first_name", counts.COUNT_BY_FIRST_NAME_SQL),
    ("count_by_manner", counts.COUNT_BY_MANNER_SQL),
    ("count_by_weapon", counts.COUNT_BY_WEAPON_SQL),
    ("count_by_city", counts.COUNT_BY_CITY_SQL),
    ("count_by_body_camera", counts.COUNT_BY_BODY_CAMERA_SQL),
    ("count_by_flee", counts.COUNT_BY_FLEE_SQL),
    ("count_by_gender", counts.COUNT_BY_GENDER_SQL),
    ("count_by_month", counts.COUNT_BY_MONTH_SQL),
    ("count_by_year_month", counts.COUNT_BY_YEAR_MONTH_SQL),
    ("monthly_running_total", counts.MONTHLY_RUNNING_TOTAL_SQL),
    ("count_by_state_and_race", counts.COUNT_BY_STATE_AND_RACE_SQL),
    ("body_camera_rate_by_state", counts.BODY_CAMERA_RATE_BY_STATE_SQL),
    ("mean_age_by_race", counts.MEAN_AGE_BY_RACE_SQL),
    ("top_weapon_by_race", counts.TOP_WEAPON_BY_RACE_SQL),
    ("top_cities_by_state", counts.TOP_CITIES_BY_STATE_SQL),
    ("mark_missing", counts.MARK_MISSING_SQL),
    ("first_name", counts.FIRST_NAME_SQL),
    ("training_cohort", counts.TRAINING_COHORT_SQL),
    ("labelled_ages", counts.LABELLED_AGES_SQL),
    ("age_histogram_by_gender", counts.AGE_HISTOGRAM_BY_GENDER_SQL),
    ("age_density_by_race", counts.AGE_DENSITY_BY_RACE_SQL),
    ("gender_cohort_share", cohorts.GENDER_COHORT_SHARE_SQL),
    ("unarmed_cohort_share", cohorts.UNARMED_COHORT_SHARE_SQL),
    ("gender_cohort_breakdown", cohorts.GENDER_COHORT_BREAKDOWN_SQL),
    ("unarmed_cohort_breakdown", cohorts.UNARMED_COHORT_BREAKDOWN_SQL),
    ("unjust_kills_by_race", cohorts.UNJUST_KILLS_BY_RACE_SQL),
    ("top_states_unjust_kills", cohorts.TOP_STATES_UNJUST_KILLS_SQL),
    ("suspicious_cases_by_race", cohorts.SUSPICIOUS_CASES_BY_RACE_SQL),
    ("mental_illness_vs_threat_level", cohorts.MENTAL_ILLNESS_VS_THREAT_LEVEL_SQL),
    ("threat_level_cohorts", cohorts.THREAT_LEVEL_COHORTS_SQL),
    ("mean_income_by_state", census_plans.MEAN_INCOME_BY_STATE_SQL),
    ("mean_poverty_by_state", census_plans.MEAN_POVERTY_BY_STATE_SQL),
    ("mean_education_by_state", census_plans.MEAN_EDUCATION_BY_STATE_SQL),
    ("race_profile_by_state", census_plans.RACE_PROFILE_BY_STATE_SQL),
    ("mean_share_by_state", census_plans.MEAN_SHARE_BY_STATE_SQL),
    ("true_median_income_by_state", census_plans.TRUE_MEDIAN_INCOME_BY_STATE_SQL),
    ("education_vs_poverty", census_plans.EDUCATION_VS_POVERTY_SQL),
    ("poverty_with_state_names", census_plans.POVERTY_WITH_STATE_NAMES_SQL),
    ("rate_by_state", census_plans.RATE_BY_STATE_SQL),
    ("top_states_by_rate", census_plans.TOP_STATES_BY_RATE_SQL),
    ("rate_by_race", census_plans.RATE_BY_RACE_SQL),
    ("rate_by_state_year", census_plans.RATE_BY_STATE_YEAR_SQL),
    ("state_summary", census_plans.STATE_SUMMARY_SQL),
    ("state_education_poverty_rate", census_plans.STATE_EDUCATION_POVERTY_RATE_SQL),
    ("unemployment_vs_mental_illness", census_plans.UNEMPLOYMENT_VS_MENTAL_ILLNESS_SQL),
    ("national_facts", census_plans.NATIONAL_FACTS_SQL),
    ("enrich_incidents", quality.ENRICH_INCIDENTS_SQL),
    ("unmatched_incident_cities", quality.UNMATCHED_INCIDENT_CITIES_SQL),
    ("orphan_states", quality.ORPHAN_STATES_SQL),
    ("city_table_coverage", quality.CITY_TABLE_COVERAGE_SQL),
    ("duplicate_city_keys", quality.DUPLICATE_CITY_KEYS_SQL),
    ("incident_corrections", quality.INCIDENT_CORRECTIONS_SQL),
    ("clean_capped_income", quality.CLEAN_CAPPED_INCOME_SQL),
    ("encode_label", classify.ENCODE_LABEL_SQL),
    ("train_test_split", classify.TRAIN_TEST_SPLIT_SQL),
    ("weapon_vocabulary", classify.WEAPON_VOCABULARY_SQL),
    ("name_vocabulary", classify.NAME_VOCABULARY_SQL),
    ("assemble_features", classify.ASSEMBLE_FEATURES_SQL),
    ("write_libsvm", classify.WRITE_LIBSVM_SQL),
    ("read_libsvm", libsvm.READ_LIBSVM_SQL),
    ("export_results", counts.COUNT_BY_STATE_SQL),
    ("stream_ingest_incidents", ingest.CURATED_INCIDENTS_SQL),
    ("stream_count_by_month", monthly.STREAM_MONTH_COUNTS_SQL),
    ("stream_weekly_counts_late", weekly.WEEKLY_COUNTS_LATE_SQL),
    ("load_state_race_population", census_sources.LOAD_STATE_RACE_POPULATION_SQL),
    ("incident_history", incidents.INCIDENT_HISTORY_SQL),
    ("unjust_kills_by_state_and_race", cohorts.UNJUST_KILLS_BY_STATE_AND_RACE_SQL),
    ("rate_by_race_year", race_rates.RATE_BY_RACE_YEAR_SQL),
    ("rate_by_state_race", race_rates.RATE_BY_STATE_RACE_SQL),
    ("race_disparity_job", race_rates.RACE_DISPARITY_SQL),
    ("state_indicator_correlations", census_plans.STATE_INDICATOR_CORRELATIONS_SQL),
    ("match_incident_places", quality.MATCH_INCIDENT_PLACES_SQL),
    ("match_incident_populations", populations.MATCH_INCIDENT_POPULATIONS_SQL),
    ("upsert_incidents", upsert.UPSERTED_INCIDENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), sql, odd)


@pytest.mark.parametrize("name,sql", CASES[:12], ids=[c[0] for c in CASES[:12]])
def test_matches_sql_on_smallest_scale(spark, small, name, sql):
    assert_same(getattr(jobs, name)(spark, small), sql, small)


ORDERED = [(name, sql) for name, sql in CASES
           if "ORDER BY" in sql.rsplit(")", 1)[-1] and name not in ("export_results", "stream_count_by_month")]


@pytest.mark.parametrize("name,sql", ORDERED, ids=[c[0] for c in ORDERED])
def test_promised_order(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), sql, odd, ordered=True)
