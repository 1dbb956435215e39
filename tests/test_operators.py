"""Generic operators against brute force, on inputs built here with one hot group that
holds most rows (made up for the test)."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from casefile.operators.aggregate import share_within, top_k, top_per_group
from casefile.operators.distribution import epanechnikov_density_by, histogram_by


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = [("HOT", float(rng.randint(0, 5000))) for _ in range(6000)]
    rows += [(f"S{i % 9}", float(rng.randint(0, 300))) for i in range(1500)]
    rows += [("ONE", 42.0), ("TWO", 1.0), ("TWO", 4.0), ("NULLS", None)]
    return spark.createDataFrame(rows, "g string, v double").repartition(8), rows


def test_histogram_and_density_against_brute_force(spark):
    rng = random.Random(3)
    ages = [("a", rng.randint(0, 100)) for _ in range(500)] + [("b", 90), ("b", 10), ("b", 89), ("b", None)]
    df = spark.createDataFrame(ages, "g string, age int")
    hist = {(r["g"], r["bin_start"]): r for r in histogram_by(df, "g", "age", 10, 90, 2).collect()}
    for g in ("a", "b"):
        values = [a for gg, a in ages if gg == g and a is not None]
        for start in range(10, 90, 2):
            expected = sum(1 for a in values if start <= a < start + 2 or (start == 88 and a == 90))
            assert hist[(g, start)]["n"] == expected
            assert hist[(g, start)]["group_total"] == sum(1 for gg, _ in ages if gg == g)
    dens = {(r["g"], r["x"]): r["density"] for r in epanechnikov_density_by(df, "g", "age", 6, 90, 7.0).collect()}
    for g in ("a", "b"):
        values = [a for gg, a in ages if gg == g and a is not None]
        for x in range(6, 91):
            k = [0.75 * (1 - ((x - a) / 7) ** 2) / 7 if abs((x - a) / 7) <= 1 else 0.0 for a in values]
            assert dens[(g, x)] == pytest.approx(sum(k) / len(values), abs=1e-12)


def test_ranking_helpers(spark):
    df = spark.createDataFrame([("x", "p", 5), ("x", "q", 5), ("x", "r", 1), ("y", "p", 2), (None, "s", 9)],
                               "g string, k string, n long")
    top = top_per_group(df, "g", [F.col("n").desc(), F.col("k").asc()], 1).select("g", "k").collect()
    assert sorted((r["g"] or "", r["k"]) for r in top) == [("", "s"), ("x", "p"), ("y", "p")]
    ranked = top_k(df, [F.col("n").desc(), F.col("k").asc()], 2).orderBy("rank").select("k", "rank").collect()
    assert [(r["k"], r["rank"]) for r in ranked] == [("s", 1), ("p", 2)]
    shares = share_within(df, "n", "g", "pct").filter("g = 'x'").agg(F.sum("pct")).first()[0]
    assert shares == pytest.approx(100.0)


def test_enrichment_with_shuffle_joins_and_a_hot_city(spark):
    """Rows built here: a third of the incidents name one city. With broadcasts switched
    off the census joins become shuffle joins (split by adaptive skew handling); the
    result must equal the broadcast plan's."""
    from casefile.plans.quality import enrich

    incidents = spark.createDataFrame(
        [(i, f"N{i % 7} Doe", 20 + i % 50, "WBHAN"[i % 5], "gun", "Hot" if i % 3 == 0 else f"C{i % 40}", "XA")
         for i in range(3000)],
        "id bigint, name string, age int, race string, armed string, city string, state string")
    places = [("XA", "Hot")] + [("XA", f"C{j}") for j in range(40) if j % 9]
    shares = spark.createDataFrame([(s, c, 10.0, 20.0, 30.0, 25.0, 15.0) for s, c in places],
                                   "state string, city string, share_white double, share_black double, "
                                   "share_native_american double, share_asian double, share_hispanic double")
    education = spark.createDataFrame([(s, c, 80.0) for s, c in places], "state string, city string, pct_completed_hs double")
    poverty = spark.createDataFrame([(s, c, 12.5) for s, c in places] + [("XA", "Hot", 13.5)],
                                    "state string, city string, poverty_rate double")
    broadcast_rows = sorted(tuple(r) for r in enrich(incidents, shares, education, poverty).collect())
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = enrich(incidents, shares, education, poverty)
        shuffle_rows = sorted(tuple(r) for r in df.collect())
        assert "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        if adaptive is None:
            spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        else:
            spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", adaptive)
    assert shuffle_rows == broadcast_rows
    hot = [r for r in broadcast_rows if r[0] % 3 == 0]
    assert len(hot) == 2 * 1000
