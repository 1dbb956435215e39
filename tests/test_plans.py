"""Physical plans: filters and columns reach the scan, the race profile reads its table
once without a join, and no plan outside the classifier and sketches evaluates Python."""

import pytest

from casefile import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_race_profile_scans_once_without_join(spark, odd):
    text = plan(jobs.race_profile_by_state(spark, odd))
    assert text.count("FileScan") == 1 or text.count("Scan parquet") == 1
    assert "Join" not in text


@pytest.mark.parametrize("name", ["count_by_state", "rate_by_state", "gender_cohort_breakdown", "enrich_incidents",
                                  "age_density_by_race", "true_median_income_by_state", "top_cities_by_state"])
def test_no_python_in_plan(spark, odd, name):
    text = plan(getattr(jobs, name)(spark, odd))
    assert "Python" not in text and "ArrowEval" not in text


def test_count_by_state_reads_only_needed_columns(spark, odd):
    text = jobs.count_by_state(spark, odd)._jdf.queryExecution().executedPlan().toString()
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "name" not in schema and "city" not in schema and "state" in schema


def test_population_filter_is_pushed_to_the_scan(spark, odd):
    text = plan(jobs.population_slice(spark, odd))
    scan = [line for line in text.splitlines() if "FileScan" in line][0]
    assert "Contains(year" in scan and "PushedFilters: [IsNotNull(year)" in scan
