"""Laws that hold for any input: group counts sum to the row count, percentages to 100,
kept plus rejected to the rows read, and results do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from casefile import jobs
from casefile.plans import counts
from casefile.sources.incidents import clean_incidents
from casefile.sources.raw import read_raw

COUNTS = ["count_by_state", "count_by_race", "count_by_first_name", "count_by_manner", "count_by_weapon",
          "count_by_city", "count_by_body_camera", "count_by_flee", "count_by_gender", "count_by_month", "count_by_year_month"]


@pytest.fixture(scope="module")
def n_clean(spark, odd):
    return jobs.clean(spark, odd).count()


@pytest.mark.parametrize("name", COUNTS)
def test_counts_sum_to_clean_rows(spark, odd, n_clean, name):
    assert getattr(jobs, name)(spark, odd).agg(F.sum("n")).first()[0] == n_clean


def test_audit_balances(spark, odd):
    audit = jobs.ingest_audit(spark, odd)
    read = {t: jobs.raw(spark, odd, t).count() for t in ["incidents", "city_income", "state_population", "state_codes"]}
    sums = {r["source"]: r["n"] for r in audit.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    for table, n in read.items():
        assert sums[table] == n
    kept = {r["source"]: r["n"] for r in audit.filter("outcome = 'kept'").collect()}
    assert kept["incidents"] == jobs.clean(spark, odd).count()
    assert kept["city_income"] == jobs.census(spark, odd, "city_income").count()


@pytest.mark.parametrize("name,key", [("count_by_state_and_race", "state"), ("gender_cohort_breakdown", "cohort"),
                                      ("unarmed_cohort_breakdown", "dimension"),
                                      ("mental_illness_vs_threat_level", "signs_of_mental_illness")])
def test_percentages_sum_to_100(spark, odd, name, key):
    df = getattr(jobs, name)(spark, odd)
    share = "share" if "share" in df.columns else "pct"
    for row in df.groupBy(key).agg(F.sum(share).alias("s")).collect():
        assert row["s"] == pytest.approx(100.0)


def test_running_total_ends_at_year_count(spark, odd):
    rt = jobs.monthly_running_total(spark, odd)
    last = rt.groupBy("year").agg(F.max_by("year_to_date", "month").alias("ytd"), F.sum("n").alias("n"))
    assert last.filter("ytd <> n").count() == 0


def test_results_survive_repartitioning(spark, odd):
    raw = read_raw(spark, odd, "incidents")
    a = counts.count_by_city(clean_incidents(raw)).collect()
    b = counts.count_by_city(clean_incidents(raw.repartition(3, "city"))).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_histogram_and_density_laws(spark, odd):
    hist = jobs.age_histogram_by_gender(spark, odd)
    assert hist.groupBy("gender_label").count().filter("count <> 40").count() == 0
    dens = jobs.age_density_by_race(spark, odd)
    assert dens.filter("density < 0").count() == 0
    assert dens.groupBy("race_label").count().filter("count <> 85").count() == 0


def test_analyses_can_read_a_written_clean_table(spark, odd):
    written = jobs.load_incidents(spark, odd)
    path = written.inputFiles()[0].rsplit("/", 1)[0]
    expected = [tuple(r) for r in jobs.count_by_state(spark, odd).collect()]
    spark.conf.set(f"{jobs.CLEAN_TABLE_KEY}:{odd}", path)
    try:
        got = [tuple(r) for r in jobs.count_by_state(spark, odd).collect()]
        plan = jobs.count_by_state(spark, odd)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(f"{jobs.CLEAN_TABLE_KEY}:{odd}")
    assert got == expected
    assert "max_by" not in plan
