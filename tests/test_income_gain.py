"""The classifier with and without the place's income."""

from casefile import jobs
from casefile.plans.classify import income_feature_gain


def test_both_models_use_the_same_rows(spark, small):
    rows = jobs.income_feature_gain(spark, small).collect()
    assert [r.with_income for r in rows] == [False, True]
    assert rows[0][1:3] == rows[1][1:3] and rows[0].n_train > 0
    assert all(0 <= r.accuracy <= 1 for r in rows)


def test_no_rows_give_no_accuracy(spark):
    empty = spark.createDataFrame([], "id bigint, race string")
    assert [tuple(r) for r in income_feature_gain(empty).collect()] == [(False, 0, 0, None), (True, 0, 0, None)]
