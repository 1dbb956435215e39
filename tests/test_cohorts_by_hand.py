"""Cohort results on seven made-up incidents, with expected values written out by hand."""

import pytest

from casefile.plans import cohorts

ROWS = [  # state, race, gender, armed, flee, threat_level
    ("XA", "B", "M", "unarmed", "not fleeing", "other"),
    ("XA", "B", "F", "unarmed", "not fleeing", None),
    ("XA", "W", "M", "unarmed", "not fleeing", "attack"),
    ("XA", "W", "M", "gun", "car", "attack"),
    ("XB", None, "F", "unarmed", "not fleeing", "undetermined"),
    ("XB", "W", None, None, "not fleeing", "other"),
    (None, "W", "M", "unarmed", None, "other"),
]


@pytest.fixture(scope="module")
def clean(spark):
    return spark.createDataFrame([(*row, False) for row in ROWS],
                                 "state string, race string, gender string, armed string, flee string, threat_level string, body_camera boolean")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_shares(clean):
    assert rows(cohorts.gender_cohort_share(clean)) == [(2, 7, pytest.approx(200 / 7))]
    assert rows(cohorts.unarmed_cohort_share(clean)) == [(4, 7, pytest.approx(400 / 7))]


def test_unjust_kills(clean):
    assert rows(cohorts.unjust_kills_by_race(clean)) == [
        ("B", 2, 2, 100.0, pytest.approx(200 / 3)), ("W", 4, 0, 0.0, 0.0), (None, 1, 1, 100.0, pytest.approx(100 / 3))]
    assert rows(cohorts.top_states_unjust_kills(clean)) == [(1, "XA", 2, 4), (2, "XB", 1, 2)]
    assert rows(cohorts.unjust_kills_by_state_and_race(clean)) == [("XA", "B", 2, 2, 2, 100.0), ("XB", None, 1, 1, 1, 100.0)]


def test_breakdowns(clean):
    assert rows(cohorts.gender_cohort_breakdown(clean)) == [
        ("female", "race", "B", 1, 50.0), ("female", "race", None, 1, 50.0),
        ("male", "armed", "unarmed", 3, 75.0), ("male", "armed", "gun", 1, 25.0)]
    assert rows(cohorts.unarmed_cohort_breakdown(clean)) == [
        ("body_camera", "false", 4, 100.0), ("race", "B", 2, 50.0), ("race", "W", 1, 25.0), ("race", None, 1, 25.0)]
