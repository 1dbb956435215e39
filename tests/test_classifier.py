"""Classifier: the split is repeatable, disjoint and complete; features and vocabularies
agree; the model beats the majority class; unseen values and missing races score."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from casefile import jobs
from casefile.operators.together import Features, Regression, fit_together
from casefile.plans import classify


@pytest.fixture(scope="module")
def enriched(spark, odd):
    return jobs.enriched(spark, odd).persist()


@pytest.fixture(scope="module")
def fitted(enriched):
    return classify.fit_classifier(enriched, 4)


def test_split_is_disjoint_complete_and_near_70_30(spark, enriched):
    split = classify.train_test_split(enriched)
    ids = enriched.select("id").distinct()
    assert split.count() == ids.count()
    assert split.join(ids, "id", "left_anti").count() == 0
    test_share = split.filter("side = 'test'").count() / split.count()
    assert 0.25 < test_share < 0.35
    again = classify.train_test_split(enriched.repartition(5))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in split.collect())


def test_feature_slots_fit_the_vector(enriched):
    feats = classify.assemble_features(enriched)
    row = feats.agg(F.max("weapon_slot").alias("w"), F.max("name_slot").alias("m"), F.max("size").alias("s"),
                    F.min("size").alias("s0")).first()
    assert row["s"] == row["s0"]
    assert row["w"] < row["s"] and row["m"] < row["s"]
    assert feats.filter(F.size("numbers") != 8).count() == 0


def test_model_beats_majority_class(fitted):
    scored = classify.predictions(fitted)
    result = classify.evaluate(scored).first()
    majority = scored.groupBy("label").count().agg(F.max("count")).first()[0] / result["n_test"]
    assert result["n_test"] == fitted.test.count()
    assert result["accuracy"] > majority
    assert result["test_error"] == pytest.approx(1 - result["accuracy"])
    assert scored.filter(~F.col("prediction").isin(0.0, 1.0, 2.0, 3.0, 4.0)).count() == 0


def test_confusion_matrix_laws(fitted):
    scored = classify.predictions(fitted)
    matrix = classify.confusion_matrix(scored)
    diagonal = matrix.filter("label = prediction").agg(F.sum("n")).first()[0]
    assert diagonal == classify.evaluate(scored).first()["n_correct"]
    per_label = {r["label"]: r["n"] for r in matrix.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    assert per_label == {r["label"]: r["count"] for r in scored.groupBy("label").count().collect()}


def test_unseen_values_score_without_indicators(spark, fitted):
    rows = fitted.test.limit(3).withColumn("armed", F.lit("made-up weapon")).withColumn("first_name", F.lit(None).cast("string"))
    scored = fitted.model.transform(rows)
    vectors = [r["features"] for r in scored.select("features").collect()]
    assert all(v.size == fitted.n_features for v in vectors)
    assert all(len([i for i in v.toArray().nonzero()[0] if i >= 8]) == 0 for v in vectors)


def test_compare_feature_sets_grow(enriched):
    result = classify.compare_feature_sets(enriched).orderBy("version").collect()
    assert [r["n_features"] for r in result[:3]] == [6, 7, 8]
    assert result[3]["n_features"] > 8
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in result)
    assert len({(r["n_train"], r["n_test"]) for r in result}) == 1


def test_impute_missing_race_writes_codes(spark, odd):
    out = jobs.impute_missing_race(spark, odd)
    assert out.filter(~F.col("predicted_race").isin("W", "B", "H", "A", "N")).count() == 0
    assert out.count() > 0


def test_libsvm_job_reports_parsed_lines(spark, odd):
    row = jobs.libsvm_classification_job(spark, odd).first()
    parsed = jobs.read_libsvm(spark, odd).count()
    assert row["n_rows"] == parsed == row["n_train"] + row["n_test"]
    assert 0.0 <= row["accuracy"] <= 1.0


def test_model_summary_has_one_row_per_class(fitted):
    summary = classify.model_summary(fitted).collect()
    assert sorted(r["race"] for r in summary) == ["A", "B", "H", "N", "W"]
    assert {r["n_features"] for r in summary} == {fitted.n_features}


def test_shared_passes_fit_what_separate_ones_do(fitted):
    rows = fitted.model.stages.transform(fitted.train).withColumn("is_black", (F.col("label") == 1).cast("double"))
    alone = LogisticRegression(labelCol="is_black", maxIter=10, tol=1e-6).fit(rows)
    point = fitted.model.points[1]
    places = np.arange(8 + sum(fitted.model.features.codes.values()))
    places[8 + fitted.model.features.codes["_armed_ix"]:] += 1  # after the weapons comes the place of none
    assert np.allclose(point[1:][places], alone.coefficients.toArray(), rtol=0.02, atol=0.02)
    assert point[0] == pytest.approx(alone.intercept, abs=0.02)


def test_left_out_fold_teaches_nothing(spark):
    # Only the left-out fold has code 1, and only there is the label 1 for large numbers.
    rows = [(float(i % 7), i % 2 * (i % 3 == 0), int(i % 7 > 3) if i % 3 == 0 else i % 2, i % 3) for i in range(300)]
    rows = spark.createDataFrame(rows, "x double, code int, label int, fold int").persist()
    features = Features(["x"], {"code": 2})
    one = fit_together(rows, features, [Regression(1, 1, True, 0), Regression(1, 1, True, 1)])[0]
    alone = fit_together(rows.where("fold != 0"), features, [Regression(1, 1, True)])[0]
    assert np.allclose(one, alone) and one[3] == 0


def test_all_folds_and_feature_sets_share_their_passes(spark, enriched):
    newest = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    before = newest()
    rows = classify.feature_set_significance(enriched).collect()
    assert [r.version for r in rows] == [2, 3, 4] and len({r.n for r in rows}) == 1
    assert newest() - before < 200  # 200 regressions of ten steps each would take thousands
