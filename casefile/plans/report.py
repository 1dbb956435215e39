"""The standard analysis report: fifteen analyses written as CSV folders for charts.

Inputs are loaded and validated once and written as tables below the report folder,
which cuts their lineage; every analysis then reads those tables, so no raw input is
parsed twice and a lost executor never forces a re-parse of the raw files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefile.plans import census as census_plans
from casefile.plans import counts
from casefile.sources import census as census_sources
from casefile.sources.incidents import accepted_incidents, latest_in_parts
from casefile.sources.raw import read_raw
from casefile.sources.sinks import write_csv, write_table

CITY_TABLES = ["city_income", "city_poverty", "city_education", "city_race_share"]


def load_inputs(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Load and validate every input once, write it as a table, and read it back."""
    delivered = read_raw(spark, folder, "incidents")
    loaded = {"incidents": latest_in_parts(accepted_incidents(delivered), delivered.count())}
    for table in CITY_TABLES:
        loaded[table] = census_sources.load_census(read_raw(spark, folder, table), table)
    loaded["state_population"] = census_sources.load_state_population(read_raw(spark, folder, "state_population"))
    tables = {}
    for name, df in loaded.items():
        write_table(df, f"{out}/tables/{name}")
        tables[name] = spark.read.parquet(f"{out}/tables/{name}")
    return tables


def analyses(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The fifteen standard analyses, by name, over loaded tables."""
    clean = t["incidents"]
    pop = census_sources.population_slice(t["state_population"], 2016)
    return {
        "mean_poverty_by_state": census_plans.mean_poverty_by_state(t["city_poverty"]),
        "count_by_first_name": counts.count_by_first_name(clean),
        "mean_education_by_state": census_plans.mean_education_by_state(t["city_education"]),
        "count_by_state": counts.count_by_state(clean),
        "education_vs_poverty": census_plans.education_vs_poverty(t["city_education"], t["city_poverty"]),
        "count_by_race": counts.count_by_race(clean),
        "rate_by_state": census_plans.rate_by_state(clean, pop),
        "count_by_manner": counts.count_by_manner(clean),
        "count_by_city": counts.count_by_city(clean),
        "count_by_gender": counts.count_by_gender(clean),
        "mean_age_by_race": counts.mean_age_by_race(clean),
        "count_by_weapon": counts.count_by_weapon(clean),
        "count_by_body_camera": counts.count_by_body_camera(clean),
        "race_profile_by_state": census_plans.race_profile_by_state(t["city_race_share"]),
        "count_by_month": counts.count_by_month(clean),
    }


def run_report(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write each analysis as ``out/<name>`` CSV (header, one folder each) and return a
    listing of analysis, row count and folder.

    Each result is written by as many tasks as it has partitions; a sorted result keeps
    its order across the part files.
    """
    tables = load_inputs(spark, folder, out)
    listing = []
    for name, df in analyses(tables).items():
        path = f"{out}/{name}"
        write_csv(df, path)
        listing.append((name, path))
    parts = [spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("analysis"), "rows", F.lit(path).alias("folder")) for name, path in listing]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
