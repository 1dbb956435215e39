"""Ingest audit: for each raw input, rows kept and rejected by reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casefile.sources.loads import Load

CENSUS_TABLES = ["city_income", "city_poverty", "city_education", "city_race_share"]


def ingest_audit(loads: dict[str, Load]) -> DataFrame:
    """One row per (source, outcome) with n > 0; per source the n sum to the rows read.

    Counts come from what each load read and wrote. Accepted rows that are not in the
    written table, such as older versions of an incident, are 'superseded'.
    """
    parts = []
    for source, load in loads.items():
        outcome = F.coalesce("reject_reason", F.lit("superseded")).alias("outcome")
        read = load.read.groupBy(outcome).agg(F.count("*").alias("n"))
        kept = load.table.agg(F.count("*").alias("n")).select(F.expr("stack(2, 'kept', n, 'superseded', -n) as (outcome, n)"))
        parts.append(read.unionByName(kept).withColumn("source", F.lit(source)))
    counts = reduce(DataFrame.unionByName, parts).groupBy("source", "outcome").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") > 0).orderBy("source", "outcome")


# DuckDB SQL stating the audit from the raw tables.
def _census_outcomes_sql(table: str) -> str:
    from casefile.sources.census import capped_sql, decimal_sql
    from casefile.sources.raw import CENSUS_VALUE_COLUMNS
    checks = []
    for c in CENSUS_VALUE_COLUMNS[table]:
        value = f"coalesce({capped_sql(c)}, {decimal_sql(c)})" if table == "city_income" else decimal_sql(c)
        checks.append(f"{value} IS NULL")
    bad = " OR ".join(checks)
    return (f"SELECT '{table}' AS source, CASE WHEN {bad} THEN 'bad_value' ELSE 'kept' END AS outcome, count(*) AS n "
            f"FROM {table} GROUP BY 2")


def _ingest_audit_sql() -> str:
    from casefile.sources.incidents import TYPED_INCIDENTS_SQL
    incidents = f"""
    SELECT 'incidents' AS source,
           CASE WHEN reject_reason IS NOT NULL THEN reject_reason
                WHEN row_number() OVER (PARTITION BY id, reject_reason IS NULL ORDER BY loaded_at DESC) = 1 THEN 'kept'
                ELSE 'superseded' END AS outcome
    FROM ({TYPED_INCIDENTS_SQL})"""
    parts = [f"SELECT source, outcome, count(*) AS n FROM ({incidents}) GROUP BY 1, 2"]
    parts += [_census_outcomes_sql(t) for t in CENSUS_TABLES]
    parts.append(r"""SELECT 'state_population', CASE WHEN regexp_full_match(trim(year), '[0-9]+')
                 AND regexp_full_match(trim(population), '[0-9]+') THEN 'kept' ELSE 'bad_number' END, count(*)
                 FROM state_population GROUP BY 2""")
    parts.append("""SELECT 'state_codes', CASE WHEN trim(name) = 'State' AND upper(trim(code)) = 'CODE' THEN 'header'
                 WHEN nullif(trim(code), '') IS NULL THEN 'no_code' ELSE 'kept' END, count(*)
                 FROM state_codes GROUP BY 2""")
    return " UNION ALL ".join(parts)


INGEST_AUDIT_SQL = _ingest_audit_sql()
