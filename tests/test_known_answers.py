"""Formulas checked against published figures, on hand-built rows (made up for the test:
only the counts and populations matter)."""

import datetime as dt

import pytest

from casefile.plans import census as census_plans
from casefile.plans import counts
from casefile.sources.incidents import CLEAN_COLUMNS


def clean_rows(spark, rows):
    schema = ("id bigint, name string, date date, manner_of_death string, armed string, age int, gender string, "
              "race string, city string, state string, signs_of_mental_illness boolean, threat_level string, "
              "flee string, body_camera boolean, loaded_at timestamp")
    full = []
    for i, (state, race, age) in enumerate(rows):
        full.append((i, "N Doe", dt.date(2016, 1 + i % 12, 1), "shot", "gun", age, "M", race, "C", state,
                     False, "attack", "car", False, dt.datetime(2016, 2, 1)))
    df = spark.createDataFrame(full, schema)
    assert df.columns == CLEAN_COLUMNS
    return df


def test_rate_per_million_matches_published_value(spark):
    clean = clean_rows(spark, [("XA", "W", 30)] * 51 + [("XB", "W", 30)] * 424)
    pop = spark.createDataFrame([("XA", 2016, 2092789), ("XB", 2016, 39209127)], "state string, year int, population bigint")
    got = {r["state"]: r["per_million"] for r in census_plans.rate_by_state(clean, pop).collect()}
    assert got["XA"] == pytest.approx(24.369394143413406, rel=1e-12)
    assert got["XB"] == pytest.approx(10.81380873386954, rel=1e-12)


def test_rate_by_race_matches_published_value(spark):
    clean = clean_rows(spark, [("XA", "B", 30)] * 618 + [("XA", "N", 30)] * 31 + [("XA", "O", 30)] * 5)
    got = {r["race"]: r["per_million"] for r in census_plans.rate_by_race(clean).collect()}
    assert set(got) == {"B", "N"}
    assert got["B"] == pytest.approx(15.8749, abs=1e-4)
    assert got["N"] == pytest.approx(10.5721, abs=1e-4)


def test_truncated_mean_age(spark):
    ages = [33] * 412 + [13627 - 33 * 412]
    clean = clean_rows(spark, [("XA", "H", a) for a in ages])
    row = counts.mean_age_by_race(clean).collect()[0]
    assert row["n"] == 413
    assert row["mean_age"] == pytest.approx(32.9952, abs=1e-4)
    assert row["mean_age_truncated"] == 32.0
