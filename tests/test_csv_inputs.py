"""Raw tables delivered as CSV files give the same results as the parquet tables. The
CSV files are written here from the odd tables."""

import pytest
from pyspark.sql import functions as F

from casefile import jobs
from casefile.sources.raw import RAW_SCHEMAS, read_raw

TABLES = ["incidents", "city_income", "city_poverty", "city_education", "city_race_share", "state_population",
          "state_codes", "state_unemployment"]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def csv_folder(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("csv"))
    for t in TABLES:
        df = read_raw(spark, odd, t, "parquet")
        (df.coalesce(1).write.option("header", True).option("escape", '"')
         .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{folder}/{t}.csv"))
    read_raw(spark, odd, "libsvm_rows", "parquet").coalesce(1).write.text(f"{folder}/libsvm_rows.txt")
    return folder


@pytest.mark.parametrize("name", ["load_incidents", "count_by_state", "mean_poverty_by_state", "rate_by_state",
                                  "race_profile_by_state", "load_state_codes", "load_state_unemployment",
                                  "true_median_income_by_state", "read_libsvm", "ingest_audit"])
def test_csv_matches_parquet(spark, odd, csv_folder, name):
    expected = sorted((tuple(r) for r in getattr(jobs, name)(spark, odd).collect()), key=_key)
    spark.conf.set("casefile.input.format", "csv")
    try:
        got = sorted((tuple(r) for r in getattr(jobs, name)(spark, csv_folder).collect()), key=_key)
    finally:
        spark.conf.unset("casefile.input.format")
    assert got == expected


def test_csv_without_load_time_uses_file_time(spark, csv_folder, scratch):
    raw = read_raw(spark, csv_folder, "incidents", "csv").drop("loaded_at").limit(50)
    raw.coalesce(1).write.option("header", True).csv(f"{scratch}/incidents.csv")
    back = read_raw(spark, scratch, "incidents", "csv")
    assert back.schema.fieldNames() == RAW_SCHEMAS["incidents"].fieldNames()
    assert back.filter(F.col("loaded_at").isNull()).count() == 0
