"""Approximate queries against exact brute-force answers, within their stated bounds."""

import pytest
from pyspark.sql import functions as F

from casefile import jobs
from casefile.operators.sketch import heavy_hitters


def test_distinct_names_within_five_percent(spark, odd):
    clean = jobs.clean(spark, odd).filter("state IS NOT NULL AND name IS NOT NULL")
    exact = {r["state"]: (r["n"], r["d"]) for r in
             clean.groupBy("state").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("name").alias("d")).collect()}
    for r in jobs.approx_distinct_names_by_state(spark, odd).collect():
        n, d = exact[r["state"]]
        assert r["n"] == n and r["n_names_approx"] <= n
        assert abs(r["n_names_approx"] - d) <= 0.05 * d


def test_quantiles_within_rank_error(spark, odd):
    clean = jobs.clean(spark, odd).filter("age IS NOT NULL")
    ages = {}
    for r in clean.select("race", "age").collect():
        ages.setdefault(r["race"], []).append(r["age"])
    for r in jobs.approx_age_quantiles_by_race(spark, odd).collect():
        values = sorted(ages[r["race"]])
        n = len(values)
        assert r["n"] == n and r["q25"] <= r["q50"] <= r["q75"]
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            target = p * n
            ranks = [i + 1 for i, v in enumerate(values) if v == r[q]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_top_cities_within_bounds(spark, odd):
    places = jobs.clean(spark, odd).filter("state IS NOT NULL AND city IS NOT NULL")
    n_total = places.count()
    truth = {(r["state"], r["city"]): r["n"] for r in places.groupBy("state", "city").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = jobs.approx_top_cities(spark, odd).collect()
    assert len(got) == min(20, len(truth))
    for r in got:
        true = truth[(r["state"], r["city"])]
        assert true - 0.001 * n_total <= r["n_approx"] <= true
    twentieth = sorted(truth.values(), reverse=True)[19]
    listed = {(r["state"], r["city"]) for r in got}
    for key, n in truth.items():
        if n > twentieth + 0.002 * n_total:
            assert key in listed


def test_heavy_hitters_with_few_counters_keep_the_bound(spark):
    rows = [("hot",)] * 300 + [(f"k{i % 97}",) for i in range(700)]
    df = spark.createDataFrame(rows, "k string").repartition(4)
    got = {r["k"]: r["n_approx"] for r in heavy_hitters(df, ["k"], 9, 5).collect()}
    assert 300 - 1000 / 10 <= got["hot"] <= 300


@pytest.mark.parametrize("name", ["approx_distinct_names_by_state", "approx_age_quantiles_by_race"])
def test_sketch_queries_have_one_row_per_group(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    key = df.columns[0]
    assert df.count() == df.select(key).distinct().count()


def test_delivery_lag_against_brute_force(spark, odd):
    from casefile.sources.incidents import typed_incidents
    from casefile.sources.raw import read_raw
    accepted = typed_incidents(read_raw(spark, odd, "incidents")).filter("reject_reason IS NULL")
    firsts = {}
    for r in accepted.select("id", "date", "loaded_at").collect():
        if r["id"] not in firsts or r["loaded_at"] < firsts[r["id"]][1]:
            firsts[r["id"]] = (r["date"], r["loaded_at"])
    per_year = {}
    for date, loaded in firsts.values():
        per_year.setdefault(date.year, []).append((loaded.date() - date).days)
    got = {r["year"]: r for r in jobs.delivery_lag_by_year(spark, odd).collect()}
    assert set(got) == set(per_year)
    for year, lags in per_year.items():
        row, lags = got[year], sorted(lags)
        n = len(lags)
        assert row["n"] == n and row["max_lag_days"] == lags[-1]
        assert row["pct_within_30_days"] == pytest.approx(100.0 * sum(1 for x in lags if x <= 30) / n)
        for q, p in (("lag_q25", 0.25), ("lag_q50", 0.5), ("lag_q75", 0.75)):
            ranks = [i + 1 for i, v in enumerate(lags) if v == row[q]]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1
