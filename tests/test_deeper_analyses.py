"""Analyses whose results no plain SQL states, against brute force on rows made up here."""

import datetime
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casefile.operators.asof import latest_known
from casefile.operators.logit import ridge_logit
from casefile.plans import classify, populations, quality, race_rates, shifts


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_latest_known(spark):
    facts = spark.createDataFrame([("x", 3, "c"), ("x", 5, None), ("y", 4, "d")], "key string, year int, value string")
    rows = [("x", 2), ("x", 3), ("x", 4), ("x", 9), ("y", 3), ("z", 9), (None, 9), ("x", None), ("x", 3)]
    got = latest_known(spark.createDataFrame(rows, "key string, year int"), facts, ["key"], "year").collect()
    known = {("x", 3): (3, "c"), ("x", 4): (3, "c"), ("x", 9): (5, None)}
    assert sorted(map(str, got)) == sorted(str(spark_row) for spark_row in [type(got[0])(key=k, year=y, known_year=known.get((k, y), (None, None))[0], value=known.get((k, y), (None, None))[1]) for k, y in rows])


def test_ridge_logit(spark):
    dice = np.random.default_rng(2)
    x = np.column_stack([np.ones(400), dice.integers(0, 2, 400), dice.normal(4, 2, 400)])
    y = (dice.random(400) < 1 / (1 + np.exp(-(x @ [-1, 1.5, 0.2])))).astype(float)
    found = ridge_logit(spark.createDataFrame([(float(a), float(b), float(c)) for (_, a, b), c in zip(x, y)], "a double, b double, y double"), {"a": F.col("a"), "b": F.col("b")}, F.col("y"))
    beta = np.zeros(3)
    for _ in range(200_000):  # plain gradient ascent
        slope = x.T @ (y - 1 / (1 + np.exp(-(x @ beta)))) - beta * [0, 1, 1]
        beta = beta + slope * 3e-4
        if np.abs(slope).max() < 1e-10:
            break
    p = 1 / (1 + np.exp(-(x @ beta)))
    errors = np.sqrt(np.diag(np.linalg.inv((x.T * (p * (1 - p))) @ x + np.diag([0, 1, 1]))))
    assert np.allclose([found["a"], found["b"]], list(zip(beta[1:], errors[1:])), atol=1e-7)
    assert ridge_logit(spark.createDataFrame([(1.0, 1.0)] * 3, "a double, y double"), {"a": F.col("a")}, F.col("y")) == {}


def test_gamma_of_rates_is_the_best_pair():
    dice = np.random.default_rng(3)
    size = dice.uniform(5e5, 3e7, 40)
    n = dice.poisson(dice.gamma(4, 2e-6, 40) * size).astype(float)
    chance = lambda a, b: sum(math.lgamma(x + a) - math.lgamma(a) + a * math.log(b / (b + s)) + x * math.log(s / (b + s)) for x, s in zip(n, size))
    a, b = populations.gamma_of_rates(n, size)
    assert all(chance(a, b) >= chance(a * p, b * q) for p, q in itertools.product([0.99, 1, 1.01], repeat=2))
    assert populations.gamma_of_rates(np.array([10.0, 20.0]), np.array([1e6, 2e6])) is None
    assert populations.gamma_of_rates(np.zeros(3), np.ones(3)) is None
    assert np.allclose(populations.gamma_quantiles(1.0, (0.025, 0.5, 0.975)), [-math.log(1 - p) for p in (0.025, 0.5, 0.975)], rtol=1e-7)
    assert np.allclose(populations.gamma_quantiles(1e8, (0.025, 0.975)), [1e8 - 1.959964e4, 1e8 + 1.959964e4], rtol=1e-7)


def test_steadied_rates(spark):
    counts = {"AA": 3, "BB": 400, "CC": 90}
    clean = spark.createDataFrame([(s,) for s, n in counts.items() for _ in range(n)] + [(None,)], "state string")
    people = spark.createDataFrame([("AA", 100_000), ("BB", 9_000_000), ("CC", 4_000_000), ("DD", 50_000), ("EE", 0)], "state string, population bigint")
    rows = {r.state: r for r in populations.steadied_rate_by_state(clean, people).collect()}
    assert rows.keys() == {"AA", "BB", "CC", "DD"} and rows["DD"].n == 0 < rows["DD"].estimate
    national = 493 / 13.15
    for r in rows.values():
        assert min(r.per_million, national) - 5 <= r.estimate <= max(r.per_million, national) + 5 and r.low < r.estimate < r.high
    flat = populations.steadied_rate_by_state(clean.limit(0), people).collect()
    assert {(r.estimate, r.low, r.high) for r in flat} == {(0.0, 0.0, 0.0)}
    assert populations.steadied_rate_by_state(clean, people.limit(0)).count() == 0


def test_best_periods():
    dice = random.Random(4)
    for months in (1, 2, 7, 9):
        for _ in range(20):
            n, days = np.array([dice.choice([0, 1, 3, 30, 60]) for _ in range(months)]), np.array([dice.choice([28, 30, 31]) for _ in range(months)])
            price = lambda a, b: 3 * math.log(months) - (2 * n[a:b].sum() * math.log(n[a:b].sum() / days[a:b].sum()) if n[a:b].sum() else 0)
            total = lambda cuts: sum(price(a, b) for a, b in zip([0, *cuts], [*cuts, months]))
            best = min(total(c) for k in range(months) for c in itertools.combinations(range(1, months), k))
            found = shifts.best_periods(n, days)
            assert [a for a, _ in found] == [0, *[b for _, b in found[:-1]]] and found[-1][1] == months
            assert math.isclose(sum(price(a, b) for a, b in found), best, abs_tol=1e-9)


def test_state_level_shifts(spark):
    day = datetime.date
    rows = [("AA", day(2020, m, 1 + i)) for m in range(1, 13) for i in range(20 if m > 6 else 2)] + [("BB", day(2020, 5, 31)), (None, day(2030, 1, 1))]
    got = [tuple(r)[:4] for r in shifts.state_level_shifts(spark.createDataFrame(rows, "state string, date date")).collect()]
    assert got == [("AA", day(2020, 1, 1), day(2020, 6, 1), 12), ("AA", day(2020, 7, 1), day(2020, 12, 1), 120), ("BB", day(2020, 1, 1), day(2020, 12, 1), 1)]
    assert shifts.state_level_shifts(spark.createDataFrame([], "state string, date date")).count() == 0


def test_city_corrections(spark):
    dice = random.Random(6)
    name = lambda: "".join(dice.choice("Aabcdé") for _ in range(dice.randint(2, 13)))
    census = [(dice.choice("XY"), name() + dice.choice(["", " city", ", Z County"])) for _ in range(120)]
    places = [(s, c[:2] + c[3:]) for s, c in census] + [(s, c) for s, c in census[:20]] + [(dice.choice("XY"), name()) for _ in range(60)] + [("X", None), (None, "abc")]
    tables = {t: spark.createDataFrame(census[i::2], "state string, city string") for i, t in enumerate(("city_income", "city_poverty"))}
    got = {(r.state, r.city): (r.n_incidents, r.distance, r.candidates) for r in quality.suggest_city_corrections(spark.createDataFrame(places, "state string, city string"), tables).collect()}
    plain = {(s, c.split(",")[0].removesuffix(" city").lower()) for s, c in census}
    expected = {}
    for s, c in set(places):
        if s and c and (s, c) not in census and (s, c.lower()) not in plain:
            near = [(d, p) for t, p in plain if t == s and (d := edits(c.lower(), p)) <= min(2, len(c) / 4)]
            least = min(near, default=(None,))[0]
            expected[s, c] = (places.count((s, c)), least, sorted(p for d, p in near if d == least))
    assert got == expected


def test_sign_test():
    exact = lambda g, l: min(1, sum(math.comb(g + l, k) for k in range(g + l + 1) if abs(2 * k - g - l) >= abs(g - l)) / 2 ** (g + l))
    for gained, lost in itertools.product(range(12), repeat=2):
        assert math.isclose(classify.sign_test(gained, lost), exact(gained, lost), rel_tol=1e-9)
    assert math.isclose(classify.sign_test(5200, 5000), exact(5200, 5000), rel_tol=1e-6)


def test_resampled_ratios_spread_as_they_should():
    counts, shares = np.array([[400, 100], [60, 40]]), np.array([[0.8, 0.2], [0.5, 0.5]])
    drawn = np.array([race_rates.resampled_ratios(counts, shares, np.random.default_rng(i)) for i in range(4000)])
    one_by_one = []
    dice = np.random.default_rng(0)
    cells = np.repeat(np.arange(4), counts.ravel())
    for _ in range(4000):
        sample = np.bincount(dice.choice(cells, len(cells)), minlength=4).reshape(2, 2)
        one_by_one.append(sample.sum(0) / (sample.sum(1) @ shares))
    assert np.allclose(np.percentile(drawn, [2.5, 97.5], 0), np.percentile(one_by_one, [2.5, 97.5], 0), atol=0.02)


def test_intervals_hold_their_ratio(spark, odd):
    from casefile import jobs
    rows = jobs.race_disparity_intervals(spark, odd).collect()
    ratios = {(r.cohort, r.race): r.ratio for r in jobs.race_disparity_job(spark, odd).collect()}
    assert {(r.cohort, r.race): r.ratio for r in rows} == pytest.approx(ratios, nan_ok=True)
    assert all((r.low is None) == (r.ratio is None) and (r.ratio is None or r.low <= r.high) for r in rows)
