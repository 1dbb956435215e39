"""Loader rules on hand-built raw rows. All names, places and values are made up for
these tests."""

import datetime as dt

from pyspark.sql import functions as F

from casefile.sources import census as census_sources
from casefile.sources.audit import ingest_audit
from casefile.sources.incidents import PART_ROWS, accepted_incidents, clean_incidents, latest_in_parts, rejected_incidents
from casefile.sources.raw import RAW_SCHEMAS

T0 = dt.datetime(2015, 1, 5, 10, 0, 0)
BASE = dict(id=1, name="Ada Roe", date="02/01/15", manner_of_death="shot", armed="gun", age="53", gender="F",
            race="A", city="Alton", state="WA", signs_of_mental_illness="TRUE", threat_level="attack",
            flee="Not fleeing", body_camera="FALSE", loaded_at=T0)
FIELDS = RAW_SCHEMAS["incidents"].fieldNames()


def incident(**changes):
    row = dict(BASE, **changes)
    return tuple(row[f] for f in FIELDS)


def load(spark, rows):
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["incidents"])
    return {r["id"]: r for r in clean_incidents(raw).collect()}, raw


def test_base_row_is_typed(spark):
    out, _ = load(spark, [incident()])
    r = out[1]
    assert r["date"] == dt.date(2015, 1, 2)
    assert (r["age"], r["gender"], r["race"], r["state"]) == (53, "F", "A", "WA")
    assert r["signs_of_mental_illness"] is True and r["body_camera"] is False
    assert (r["flee"], r["threat_level"], r["armed"]) == ("not fleeing", "attack", "gun")


def test_missing_and_malformed_values_become_null(spark):
    rows = [incident(id=2, age=""), incident(id=3, age="53.0"), incident(id=4, race=""), incident(id=5, age="-1"),
            incident(id=6, gender=""), incident(id=7, armed="  "), incident(id=8, age=" 49 "),
            incident(id=9, age="unknown", race="Asian", gender="Female")]
    out, _ = load(spark, rows)
    assert out[2]["age"] is None and out[3]["age"] is None and out[5]["age"] is None
    assert out[4]["race"] is None and out[4]["age"] == 53
    assert out[6]["gender"] is None and out[6]["city"] == "Alton" and out[6]["race"] == "A"
    assert out[7]["armed"] is None
    assert out[8]["age"] == 49
    assert out[9]["race"] == "A" and out[9]["gender"] == "F" and out[9]["age"] is None


def test_flags_are_true_only_for_true(spark):
    rows = [incident(id=i, body_camera=v, signs_of_mental_illness=v) for i, v in
            enumerate(["yes", "1", "Y", "true", "TRUE", " True "], start=10)]
    out, _ = load(spark, rows)
    assert [out[i]["body_camera"] for i in range(10, 16)] == [False, False, False, True, True, True]


def test_rejects_bad_dates_and_missing_camera(spark):
    rows = [incident(id=20, date="31/02/15"), incident(id=21, date="2015-01-02"), incident(id=22, date="2/1/15"),
            incident(id=23, body_camera=""), incident(id=24, body_camera=None), incident(id=25, date=None)]
    out, raw = load(spark, rows)
    assert set(out) == {22}
    assert out[22]["date"] == dt.date(2015, 1, 2)
    reasons = {r["id"]: r["reject_reason"] for r in rejected_incidents(raw).collect()}
    assert reasons == {20: "bad_date", 21: "bad_date", 23: "no_body_camera", 24: "no_body_camera", 25: "bad_date"}


def test_quoted_name_keeps_its_comma(spark):
    out, _ = load(spark, [incident(id=30, name='"Ada Roe, Jr."'), incident(id=31, name='Bo "Q" Lee')])
    assert out[30]["name"] == "Ada Roe, Jr."
    assert out[31]["name"] == 'Bo "Q" Lee'


def test_census_values(spark):
    raw = spark.createDataFrame(
        [("AL", "Alton", "11207"), ("al ", " Alton ", " 250,000+ "), ("AL", "Alton", "2,500-"), ("AL", "Alton", "-"),
         ("AL", "Alton", None), ("AL", "Alton", "(X)"), ("AL", "Alton", "NaN"), ("AL", "Alton", "1,500"),
         ("AL", "Alton", "1.5d"), ("AL", "Alton", "")],
        RAW_SCHEMAS["city_income"])
    got = sorted(r["median_income"] for r in census_sources.load_census(raw, "city_income").collect())
    assert got == [2500.0, 11207.0, 250000.0]
    rejects = census_sources.typed_census(raw, "city_income").filter("reject_reason = 'bad_value'").count()
    assert rejects == 7


def test_race_share_row_rejected_when_any_share_is_bad(spark):
    raw = spark.createDataFrame([("AL", "Alton", "67.2", "30.2", "0", "-", "1.6"),
                                 ("TN", "Alton, Moore County", "67.2", "30.2", "0", "1", "1.6")],
                                RAW_SCHEMAS["city_race_share"])
    rows = census_sources.load_census(raw, "city_race_share").collect()
    assert [(r["state"], r["city"]) for r in rows] == [("TN", "Alton, Moore County")]


def test_population_and_codes(spark):
    pop = spark.createDataFrame([
        ("2016", "AL", None, None, None, None, "Alton", "1000", "Total", "Total"),
        ("2016", "AL", None, None, None, None, "Alton", "1,000", "Total", "Total"),
        ("2016", "BE", None, None, None, None, "Bexley", "900", "total", "Total"),
        ("2015", "BE", None, None, None, None, "Bexley", "800", "Total", "Total"),
        ("2016", "CE", None, None, None, None, "Cerne", "700", "Female", "Total"),
    ], RAW_SCHEMAS["state_population"])
    loaded = census_sources.load_state_population(pop)
    assert loaded.count() == 4
    sliced = {r["state"]: r["population"] for r in census_sources.population_slice(loaded, 2016).collect()}
    assert sliced == {"AL": 1000}
    codes = spark.createDataFrame([("State", "Abbrev", "Code"), ("Alton  ", "Al.", "al"), ("Bexley", None, "BE"),
                                   ("Cerne", "Ce.", None)], RAW_SCHEMAS["state_codes"])
    got = sorted(tuple(r) for r in census_sources.load_state_codes(codes).collect())
    assert got == [("Alton", "Al.", "AL"), ("Bexley", None, "BE")]
    unemployment = spark.createDataFrame([("ALTON", "5.1"), (" Bexley", "-"), ("All states", "4.0")],
                                         RAW_SCHEMAS["state_unemployment"])
    joined = {r["name"]: (r["code"], r["unemployment_rate"]) for r in
              census_sources.load_state_unemployment(unemployment, census_sources.load_state_codes(codes)).collect()}
    assert joined == {"ALTON": ("AL", 5.1), "Bexley": ("BE", None), "All states": (None, 4.0)}


def test_empty_input_does_not_fail(spark):
    out, _ = load(spark, [])
    assert out == {}
    empty = spark.createDataFrame([], RAW_SCHEMAS["city_poverty"])
    assert census_sources.load_census(empty, "city_poverty").filter(F.lit(True)).count() == 0


def test_large_tables_are_reduced_in_more_parts(spark):
    rows = accepted_incidents(spark.createDataFrame([incident(id=50), incident(id=50), incident(id=51)], RAW_SCHEMAS["incidents"]))
    reduced = latest_in_parts(rows, 70 * PART_ROWS)
    plan = reduced._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and ", 70)" in plan
    assert sorted(r.id for r in reduced.collect()) == [50, 51]
