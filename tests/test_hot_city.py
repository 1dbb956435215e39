"""A hot city, made up here, in shuffle joins: its partition must be split."""

import pytest

from casefile.plans.quality import enrich, match_incident_places

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture()
def shuffle_joins(spark):
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture()
def tables(spark):
    place = "'XA' AS state, if(id = 0, 'Hot', concat('C', id)) AS city"
    return {
        "city_race_share": spark.range(40).selectExpr("'XA' AS state", "if(id = 0, 'Hot', concat('C', id)) AS city", *[
            f"20D AS share_{race}" for race in ("white", "black", "native_american", "asian", "hispanic")]),
        "city_education": spark.sql(f"SELECT {place}, 80D AS pct_completed_hs FROM range(40)"),
        "city_poverty": spark.sql(f"SELECT {place}, 12D AS poverty_rate FROM range(40)"),
    }


@pytest.fixture()
def incidents(spark):
    return spark.range(0, 60_000, 1, 12).selectExpr(
        "id", "concat('N', id, ' Doe') AS name", "30 AS age", "'W' AS race", "'gun' AS armed",
        "if(id % 2 = 0, 'Hot', concat('C', id % 40)) AS city", "'XA' AS state")


def final_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_splits_a_hot_city(shuffle_joins, tables, incidents):
    df = enrich(incidents, *tables.values())
    assert len(df.collect()) == 60_000
    assert "skew=true" in final_plan(df)


def test_matching_places_splits_a_hot_city(shuffle_joins, tables, incidents):
    df = match_incident_places(incidents, tables)
    rows = df.collect()
    assert len(rows) == 60_000 and {r.n_exact for r in rows} == {3}
    assert "skew=true" in final_plan(df)
