"""Explicit schemas of the raw input tables and their reader.

Every field a job parses arrives as text, so the schemas are all strings except the
incident number and the load time. Reading with an explicit schema avoids a schema
inference pass and keeps a drifted file from silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INCIDENT_TEXT_FIELDS = [
    "name", "date", "manner_of_death", "armed", "age", "gender", "race", "city", "state",
    "signs_of_mental_illness", "threat_level", "flee", "body_camera",
]


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


RAW_SCHEMAS: dict[str, T.StructType] = {
    "incidents": T.StructType(
        [T.StructField("id", T.LongType(), True)]
        + _strings(*INCIDENT_TEXT_FIELDS)
        + [T.StructField("loaded_at", T.TimestampType(), True)]
    ),
    "city_income": T.StructType(_strings("state", "city", "median_income")),
    "city_poverty": T.StructType(_strings("state", "city", "poverty_rate")),
    "city_education": T.StructType(_strings("state", "city", "pct_completed_hs")),
    "city_race_share": T.StructType(_strings(
        "state", "city", "share_white", "share_black", "share_native_american",
        "share_asian", "share_hispanic")),
    "state_population": T.StructType(_strings(
        "year", "state", "sumlev", "census_region", "census_division", "fips",
        "state_name", "population", "gender", "age_group")),
    "state_race_population": T.StructType(_strings("year", "state", "race", "population")),
    "state_codes": T.StructType(_strings("name", "abbreviation", "code")),
    "state_unemployment": T.StructType(_strings("name", "unemployment_rate")),
    "libsvm_rows": T.StructType(_strings("line")),
}

# The value columns of each census table, in file order.
CENSUS_VALUE_COLUMNS = {
    "city_income": ["median_income"],
    "city_poverty": ["poverty_rate"],
    "city_education": ["pct_completed_hs"],
    "city_race_share": ["share_white", "share_black", "share_native_american",
                        "share_asian", "share_hispanic"],
}


# Session setting that chooses the raw input format: "parquet" (default) or "csv".
INPUT_FORMAT_KEY = "casefile.input.format"


def table_path(folder: str, table: str, fmt: str = "parquet") -> str:
    """Path of a table inside a folder of raw tables."""
    return f"{folder.rstrip('/')}/{table}.{fmt}"


def read_raw(spark: SparkSession, folder: str, table: str, fmt: str | None = None) -> DataFrame:
    """Read one raw table from ``folder`` with its explicit schema.

    ``fmt`` is "parquet" or "csv"; by default it comes from the session setting
    ``casefile.input.format`` (parquet when unset). CSV files are read by position with
    a header line and real quoting, so a quoted name such as "Roe, Jr." stays one field.
    A CSV incident file may lack the load time; its rows then take the file's
    modification time, which orders deliveries made as separate files.
    """
    fmt = fmt or spark.conf.get(INPUT_FORMAT_KEY, "parquet")
    schema = RAW_SCHEMAS[table]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(folder, table))
    if fmt != "csv":
        raise ValueError(f"unknown input format {fmt!r}")
    if table == "libsvm_rows":
        return spark.read.text(table_path(folder, table, "txt")).withColumnRenamed("value", "line")
    reader = (spark.read.schema(schema).option("header", True).option("escape", '"')
              .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").option("mode", "PERMISSIVE"))
    df = reader.csv(table_path(folder, table, "csv"))
    if table == "incidents":
        df = df.withColumn("loaded_at", F.coalesce(F.col("loaded_at"), F.col("_metadata.file_modification_time")))
    return df.select(*schema.fieldNames())
