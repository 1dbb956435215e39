"""Compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import math
import os

from decimal import Decimal

import duckdb

TABLES = ["incidents", "city_income", "city_poverty", "city_education", "city_race_share", "state_population",
          "state_race_population", "state_codes", "state_unemployment", "libsvm_rows"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def assert_same(spark_df, sql: str, folder: str, ordered: bool = False) -> None:
    cursor = duck(folder).execute(sql)
    columns = [d[0] for d in cursor.description]
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    exp_rows = [tuple(_norm(v) for v in r) for r in cursor.fetchall()]
    got_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    if not ordered:
        def key(r):
            return tuple((x is None, str(x)) for x in r)
        got_rows, exp_rows = sorted(got_rows, key=key), sorted(exp_rows, key=key)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    for g, e in zip(got_rows, exp_rows):
        assert g == e, (g, e)
