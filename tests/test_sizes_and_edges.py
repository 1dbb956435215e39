"""Inputs of sizes and shapes that small tables seldom have; all rows are made up here."""

from pyspark.sql import functions as F

from casefile import jobs
from casefile.functions.parse import clean_text
from casefile.operators.sketch import heavy_hitters
from casefile.plans.census import rate_by_state_year
from casefile.plans.quality import duplicate_city_keys
from casefile.sources.census import load_state_codes, load_state_population, load_state_unemployment, population_slice
from casefile.sources.libsvm import parsed_lines


def test_streams_read_a_table_of_part_files(spark, small, scratch):
    spark.read.parquet(f"{small}/incidents.parquet").repartition(3).write.parquet(f"{scratch}/incidents.parquet")
    months = lambda folder: sorted(tuple(r) for r in jobs.stream_count_by_month(spark, folder).collect())
    assert months(scratch) == sorted(tuple(r) for r in jobs.count_by_month(spark, small).collect())
    assert months(small) == months(scratch)


def test_long_libsvm_lines(spark):
    pairs = " ".join(f"{i}:1" for i in range(1, 20_001))
    rows = parsed_lines(spark.createDataFrame([(f"1 {pairs}",), (f"1 {pairs} x",)], "line string"))
    assert sorted(r.reject_reason or "" for r in rows.select("reject_reason").collect()) == ["", "malformed"]


def test_all_white_space_is_trimmed(spark):
    rows = spark.createDataFrame([("\tgun\n",), ("\t \r\n",)], "t string")
    assert [r.t for r in rows.select(clean_text("t").alias("t")).collect()] == ["gun", None]


def test_a_state_without_people_has_no_rate(spark):
    clean = spark.sql("SELECT 'XA' AS state, date'2016-05-05' AS date")
    totals = spark.sql("SELECT 'XA' AS state, 2016 AS year, 0L AS population")
    assert rate_by_state_year(clean, totals).first().per_million is None


def test_ties_still_fill_the_top(spark):
    rows = spark.range(3000).select(F.col("id").cast("string").alias("city"))
    assert heavy_hitters(rows, ["city"], k=100, top=20).count() == 20


def test_each_folder_has_its_own_clean_table(spark, small, scratch):
    table = jobs.clean(spark, small)
    table.limit(5).write.parquet(f"{scratch}/clean")
    spark.conf.set(f"{jobs.CLEAN_TABLE_KEY}:{scratch}", f"{scratch}/clean")
    assert jobs.clean(spark, scratch).count() == 5
    assert jobs.clean(spark, small).count() == table.count() > 5


def test_tabs_around_fields_are_trimmed(spark):
    people = spark.createDataFrame([("2016\t", "\tAB", "10 ", "Total\t", "\tTotal\n")], "year string, state string, population string, gender string, age_group string")
    assert [tuple(r) for r in population_slice(load_state_population(people)).collect()] == [("AB", 2016, 10)]
    codes = load_state_codes(spark.createDataFrame([("State\t", "Abbrev", "Code"), ("\tAland\n", "Al.", "AL")], "name string, abbreviation string, code string"))
    assert [tuple(r) for r in codes.collect()] == [("Aland", "Al.", "AL")]
    jobless = spark.createDataFrame([("aland\t", "5.5")], "name string, unemployment_rate string")
    assert [tuple(r) for r in load_state_unemployment(jobless, codes).collect()] == [("aland", "AL", 5.5)]
    places = spark.createDataFrame([("ab\t", "Town", "1"), ("AB", "\tTown", "1")], "state string, city string, poverty_rate string")
    assert [tuple(r) for r in duplicate_city_keys({"city_poverty": places}).collect()] == [("city_poverty", "AB", "Town", 2, 1)]
    lines = parsed_lines(spark.createDataFrame([("\t1 3:0.5\t",), ("\t# note",)], "line string")).collect()
    assert [(r.reject_reason, r.indices) for r in lines] == [(None, [3]), ("skipped", [None])]
