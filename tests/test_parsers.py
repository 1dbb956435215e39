"""The strict parsers against plain-Python implementations of the same rules, on
generated text (numbers, dates and near misses)."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from casefile.functions.parse import (
    first_name, parse_capped_income, parse_day_month_year, parse_decimal, parse_flag, parse_whole,
)

DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def py_decimal(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def py_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", t)
    if not m:
        return None
    try:
        return dt.date(2000 + int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def py_whole(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def py_capped(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,3}(,[0-9]{3})+|[0-9]+)([+-])", text.strip(" "))
    return float(m.group(1).replace(",", "")) if m else None


numbers = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-10**12, 10**12).map(str),
    st.from_regex(r"\A ?[+-]?[0-9]{0,4}[.]?[0-9]{0,3}([eE][+-]?[0-9]{1,3})?[dfx%]? ?\Z"),
    st.sampled_from(["-", "(X)", "NaN", "", " ", "1,500", "250,000+", "2,500-", "12,34+", "1e999", ".5", "5.", "+.5e-3"]),
)
dates = st.one_of(
    st.builds(lambda d, m, y: f"{d}/{m}/{y}", st.integers(0, 40), st.integers(0, 14), st.integers(0, 120)),
    st.from_regex(r"\A ?[0-9]{1,3}/[0-9]{1,3}/[0-9]{1,4} ?\Z"),
    st.sampled_from(["2016-01-01", "31/02/16", "29/2/16", "29/2/17", "02/01/15", "", None]),
)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(numbers, st.none()), min_size=1, max_size=200))
def test_numbers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_decimal("t").alias("d"), parse_whole("t").alias("w"),
                     parse_capped_income("t").alias("c")).collect()
    for r in rows:
        assert r["d"] == py_decimal(r["t"]), r["t"]
        assert r["w"] == py_whole(r["t"]), r["t"]
        assert r["c"] == py_capped(r["t"]), r["t"]


@SETTINGS
@given(st.lists(dates, min_size=1, max_size=200))
def test_dates_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", parse_day_month_year("t").alias("d")).collect():
        assert r["d"] == py_date(r["t"]), r["t"]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=100))
def test_flags_and_first_names(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", parse_flag("t").alias("f"), first_name("t").alias("n")).collect():
        t = r["t"]
        assert r["f"] == (t is not None and t.strip(" ").lower() == "true")
        assert r["n"] == (None if t is None else t.split(" ")[0])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 5)), min_size=1, max_size=80))
def test_latest_version_matches_brute_force(spark, keys):
    """Generated deliveries: rows equal in (id, load time) are identical copies, and some
    values are null."""
    from casefile.sources.incidents import latest_per_id

    def row(i, t):
        value = None if (i + t) % 4 == 0 else f"v{i}-{t}"
        return (i, value, (i * 7 + t) % 3, dt.datetime(2020, 1, 1) + dt.timedelta(hours=t))

    rows = [row(i, t) for i, t in keys]
    df = spark.createDataFrame(rows, "id bigint, value string, n int, loaded_at timestamp")
    got = {r["id"]: tuple(r) for r in latest_per_id(df.repartition(3)).collect()}
    expected = {}
    for r in rows:
        if r[0] not in expected or r[3] > expected[r[0]][3]:
            expected[r[0]] = r
    assert got == expected
