"""Writing results: parquet tables and CSV folders with a header line.

Sinks never remove existing data unless told to: by default a write into an existing
folder fails. Jobs write into fresh folders of their own; only a job whose purpose is
to keep one current copy (the CSV export) asks for replacement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a DataFrame as a parquet table; with ``replace`` an existing table is replaced."""
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a result as one CSV folder with a header line.

    Null values are written as empty fields and empty text as ``""``; text is quoted
    where needed. With ``replace`` a rerun replaces the folder.
    """
    mode = "overwrite" if replace else "errorifexists"
    df.write.mode(mode).option("header", True).option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with an explicit schema."""
    return spark.read.schema(schema).option("header", True).csv(path)
