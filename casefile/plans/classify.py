"""Race classifier: labels, a repeatable split, vocabularies, features, a one-vs-rest
logistic regression, scoring and evaluation.

Features come from a Spark ML ``Pipeline``: string indexers and one-hot encoders for weapon
and first name, fitted on training rows only, and a vector assembler. Unseen weapons or names
on the test side map to the indexers' unknown slot, which the encoders drop, so they add no
indicator. One logistic regression per label is fitted by ``fit_together``, which shares each
pass over the rows among all labels, folds and feature sets. A fitted model holds one
coefficient per feature, so the vocabularies are as large as the model itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casefile.functions.codes import RACE_LABELS, label_race, race_label
from casefile.operators.ordinal import positions
from casefile.operators.together import Features, Regression, Weights, fit_together, held_out_hits
from casefile.plans.quality import with_enriched
from casefile.session import job_folder
from casefile.sources.incidents import with_clean_incidents
from casefile.sources.sinks import write_table

# Numeric features in vector order.
NUMERIC_FEATURES = ["age", "share_asian", "share_black", "share_hispanic", "share_native_american",
                    "share_white", "pct_completed_hs", "poverty_rate"]

# Feature groups of the four compared versions.
FEATURE_VERSIONS = {
    1: NUMERIC_FEATURES[:6],
    2: NUMERIC_FEATURES[:7],
    3: NUMERIC_FEATURES[:8],
    4: NUMERIC_FEATURES[:8],
}
ONE_HOT_VERSIONS = {4}

TEST_FROM_BUCKET = 70


def encode_label(cohort: DataFrame) -> DataFrame:
    """W 0, B 1, H 2, A 3, N 4 as a double label."""
    return cohort.select("id", "race", race_label("race").alias("label"))


def hash_bucket(c: Column) -> Column:
    """First eight hex digits of the MD5 of the text, as an integer, modulo 100."""
    return (F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def side_of(bucket: Column) -> Column:
    """The side of a hash bucket: test from bucket 70 on, else train."""
    return F.when(bucket >= TEST_FROM_BUCKET, F.lit("test")).otherwise(F.lit("train"))


def train_test_split(enriched: DataFrame) -> DataFrame:
    """70/30 split by a hash of the id: repeatable, independent of partitioning."""
    ids = enriched.select("id").distinct()
    bucket = hash_bucket(F.col("id").cast("string"))
    return ids.select("id", bucket.alias("bucket")).withColumn("side", side_of(F.col("bucket"))).orderBy("id")


def with_side(enriched: DataFrame) -> DataFrame:
    """Rows with their train/test side from the hash of their id."""
    return enriched.withColumn("side", side_of(hash_bucket(F.col("id").cast("string"))))


def weapon_vocabulary(enriched: DataFrame) -> DataFrame:
    """Distinct weapons with their 0-based positions in code-point order."""
    return positions(enriched, "armed").orderBy("position")


def name_vocabulary(enriched: DataFrame) -> DataFrame:
    """Distinct non-null first names with their 0-based positions in code-point order."""
    return positions(enriched, "first_name").orderBy("position")


def _sizes(weapons: DataFrame, names: DataFrame) -> DataFrame:
    """One row: W and M, the two vocabulary sizes."""
    return (weapons.agg(F.count(F.lit(1)).cast("int").alias("_w")).withColumn("_one", F.lit(1))
            .join(names.agg(F.count(F.lit(1)).cast("int").alias("_m")).withColumn("_one", F.lit(1)), "_one"))


def _slotted(enriched: DataFrame, weapons: DataFrame, names: DataFrame) -> DataFrame:
    """Enriched rows with their weapon and name positions and the vocabulary sizes."""
    rows = (enriched.join(weapons.withColumnRenamed("position", "_wp"), "armed", "left")
            .join(names.withColumnRenamed("position", "_np"), "first_name", "left"))
    return rows.withColumn("_one", F.lit(1)).join(F.broadcast(_sizes(weapons, names)), "_one").drop("_one")


def assemble_features(enriched: DataFrame) -> DataFrame:
    """Each enriched row's eight numbers and its two one-hot slots in the full vector."""
    weapons, names = weapon_vocabulary(enriched), name_vocabulary(enriched)
    rows = _slotted(enriched, weapons, names)
    return rows.select(
        "id",
        F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES]).alias("numbers"),
        (F.lit(8) + F.col("_wp")).cast("int").alias("weapon_slot"),
        (F.lit(8) + F.col("_w") + F.col("_np")).cast("int").alias("name_slot"),
        (F.lit(8) + F.col("_w") + F.col("_m")).cast("int").alias("size"))


def libsvm_lines(labelled: DataFrame) -> DataFrame:
    """LIBSVM text per enriched row: label, then 1-based index:value of non-zero features.

    Indices 1-8 are the numbers, then one per weapon and one per non-null first name in
    ascending order of the distinct values.
    """
    weapons, names = weapon_vocabulary(labelled), name_vocabulary(labelled)
    rows = _slotted(labelled, weapons, names)
    numeric = [F.when(F.col(c).cast("double") != 0, F.concat(F.lit(f"{i + 1}:"), F.col(c).cast("double").cast("string")))
               for i, c in enumerate(NUMERIC_FEATURES)]
    weapon = F.when(F.col("_wp").isNotNull(), F.concat((F.col("_wp") + 9).cast("string"), F.lit(":1")))
    name = F.when(F.col("_np").isNotNull(), F.concat((F.col("_np") + 9 + F.col("_w")).cast("string"), F.lit(":1")))
    pairs = F.filter(F.array(*numeric, weapon, name), lambda x: x.isNotNull())
    line = F.concat_ws(" ", F.col("label").cast("string"), F.array_join(pairs, " "))
    return rows.select("id", line.alias("line"))


@dataclass
class RaceModel:
    """Fitted feature stages and the weights of one regression per label."""
    stages: PipelineModel
    features: Features
    regressions: list[Regression]
    points: list[np.ndarray]

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their features and the label whose regression scores highest."""
        features = self.features
        sent = rows.sparkSession.sparkContext.broadcast(Weights.of(self.regressions, self.points, len(features.numbers) + 1))

        @F.pandas_udf("double")
        def best(*columns: pd.Series) -> pd.Series:
            return pd.Series(sent.value.scores(*features.arrays([c.to_numpy() for c in columns])).argmax(1).astype(float))

        inputs = [F.col(c).cast("double") for c in features.numbers] + [F.col(c).cast("int") for c in features.codes]
        return self.stages.transform(rows).withColumn("prediction", best(*inputs))


@dataclass
class FittedClassifier:
    """A fitted model with the rows it was trained and tested on."""
    model: RaceModel
    train: DataFrame
    test: DataFrame
    n_features: int


def feature_stages(numeric: list[str], one_hot: bool) -> Pipeline:
    """The feature vector: numbers, optionally one-hot weapon and first name."""
    stages = []
    inputs = ["_numbers"]
    stages.append(VectorAssembler(inputCols=numeric, outputCol="_numbers", handleInvalid="keep"))
    if one_hot:
        stages += [
            StringIndexer(inputCols=["armed", "first_name"], outputCols=["_armed_ix", "_name_ix"], stringOrderType="alphabetAsc", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_armed_ix", "_name_ix"], outputCols=["_armed_vec", "_name_vec"], dropLast=True),
        ]
        inputs += ["_armed_vec", "_name_vec"]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return Pipeline(stages=stages)


def fit_features(train: DataFrame, numeric: list[str], one_hot: bool = True) -> tuple[PipelineModel, Features]:
    """Feature stages whose vocabularies are those of ``train``, and the columns they make."""
    stages = feature_stages(numeric, one_hot).fit(train)
    sizes = map(len, stages.stages[1].labelsArray) if one_hot else ()
    return stages, Features(numeric, dict(zip(("_armed_ix", "_name_ix"), sizes)))


def write_coded(rows: DataFrame, stages: PipelineModel, features: Features) -> DataFrame:
    """Only what the regressions read of labelled rows with a ``fold``, written once in even parts."""
    spark = rows.sparkSession
    numbers = [F.col(c).cast("double").alias(c) for c in features.numbers]
    whole = [F.col(c).cast("int").alias(c) for c in (*features.codes, "label", "fold")]
    out = job_folder(spark, "classifier_rows", fresh=True)
    write_table(stages.transform(rows).select("id", *numbers, *whole).repartition(4 * spark.sparkContext.defaultParallelism, "id"), f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def labelled_rows(enriched: DataFrame) -> DataFrame:
    """Enriched rows with their label and side."""
    return with_side(enriched.withColumn("label", race_label("race")))


def fit_classifier(enriched: DataFrame, version: int = 4) -> FittedClassifier:
    """Fit one feature version on the training side, all labels in the same passes.

    Pass a written or cached ``enriched``: the vocabularies, the fit and the test side each read it.
    """
    rows = labelled_rows(enriched)
    train = rows.filter(F.col("side") == "train")
    test = rows.filter(F.col("side") == "test")
    numeric = FEATURE_VERSIONS[version]
    stages, features = fit_features(train, numeric, version in ONE_HOT_VERSIONS)
    coded = write_coded(train.withColumn("fold", F.lit(0)), stages, features)
    n_labels = coded.agg(F.max("label")).first()[0] + 1
    regressions = [Regression(label, len(numeric), version in ONE_HOT_VERSIONS) for label in range(n_labels)]
    model = RaceModel(stages, features, regressions, fit_together(coded, features, regressions))
    return FittedClassifier(model=model, train=train, test=test, n_features=len(numeric) + sum(features.codes.values()))


def predictions(fitted: FittedClassifier) -> DataFrame:
    """Test-side rows with label and predicted label."""
    return fitted.model.transform(fitted.test).select("id", "label", "prediction")


def evaluate(scored: DataFrame) -> DataFrame:
    """One row: test rows, correct predictions, accuracy and error."""
    agg = scored.agg(F.count(F.lit(1)).alias("n_test"),
                     F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
    accuracy = F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double"))
    return agg.select("n_test", "n_correct", accuracy.alias("accuracy")) \
        .withColumn("test_error", F.lit(1.0) - F.col("accuracy"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Scored rows counted by (label, prediction)."""
    return scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n")).orderBy("label", "prediction")


def model_summary(fitted: FittedClassifier) -> DataFrame:
    """One row per class of the fitted one-vs-rest model: label, race, intercept and the
    number of non-zero coefficients."""
    spark = fitted.train.sparkSession
    rows = [(float(i), float(point[0]), fitted.n_features, int(np.count_nonzero(point[1:]))) for i, point in enumerate(fitted.model.points)]
    summary = spark.createDataFrame(rows, "label double, intercept double, n_features int, n_nonzero int")
    return summary.select("label", label_race("label").alias("race"), "intercept", "n_features", "n_nonzero")


def run_summary(fitted: FittedClassifier) -> DataFrame:
    """One row: training and test sizes, accuracy and error on the test side."""
    n_train = fitted.train.agg(F.count(F.lit(1)).alias("n_train")).withColumn("_one", F.lit(1))
    scored = evaluate(predictions(fitted)).withColumn("_one", F.lit(1))
    return n_train.join(scored, "_one").select("n_train", "n_test", "accuracy", "test_error")


def held_out_accuracy(enriched: DataFrame, numeric: list[str], sets: list[tuple[int, bool]]) -> tuple[int, int, list[float | None], int]:
    """Training rows, test rows, the test side's accuracy under each feature set, and the size of the largest.

    A set is how many of the ``numeric`` features it has, and whether it has weapon and first name. All
    sets share one split and every pass over the rows.
    """
    rows = labelled_rows(enriched).withColumn("fold", (F.col("side") == "test").cast("int"))
    stages, features = fit_features(rows.filter("fold = 0"), numeric)
    coded = write_coded(rows, stages, features)
    sides = {r["fold"]: r["count"] for r in coded.groupBy("fold").count().collect()}
    n_train, n_test = sides.get(0, 0), sides.get(1, 0)
    accuracy: list[float | None] = [None] * len(sets)
    if n_train and n_test:
        regressions = [Regression(label, n, one_hot, left_out=1) for n, one_hot in sets for label in range(len(RACE_LABELS))]
        hits = held_out_hits(coded, features, regressions, fit_together(coded, features, regressions))
        accuracy = [n / n_test for n in hits.agg(*[F.count_if(F.col("hits")[i]) for i in range(len(sets))]).first()]
    return n_train, n_test, accuracy, len(numeric) + sum(features.codes.values())


def compare_feature_sets(enriched: DataFrame) -> DataFrame:
    """Accuracy of the four growing feature sets on one split and one model setting.

    Pass written rows: the vocabularies and the features each read them.
    """
    sets = [(len(names), version in ONE_HOT_VERSIONS) for version, names in FEATURE_VERSIONS.items()]
    n_train, n_test, accuracy, size = held_out_accuracy(enriched, NUMERIC_FEATURES, sets)
    results = [(version, size if one_hot else n, n_train, n_test, share) for version, (n, one_hot), share in zip(FEATURE_VERSIONS, sets, accuracy)]
    return enriched.sparkSession.createDataFrame(results, "version int, n_features int, n_train bigint, n_test bigint, accuracy double")


def income_feature_gain(enriched: DataFrame) -> DataFrame:
    """Accuracy without and with the place's median income, on the same rows and split.

    Pass written rows that have ``median_income``: the vocabularies and the features each read them.
    """
    n_train = n_test = 0
    accuracy: list[float | None] = [None, None]
    if not enriched.isEmpty():
        n = len(NUMERIC_FEATURES)
        n_train, n_test, accuracy, _ = held_out_accuracy(enriched, [*NUMERIC_FEATURES, "median_income"], [(n, True), (n + 1, True)])
    results = [(more, n_train, n_test, share) for more, share in zip((False, True), accuracy)]
    return enriched.sparkSession.createDataFrame(results, "with_income boolean, n_train bigint, n_test bigint, accuracy double")


def sign_test(gained: int, lost: int) -> float:
    """The chance that as many throws of a fair coin split at least as unevenly, in either direction."""
    n, less = gained + lost, min(gained, lost)
    if 2 * less >= n - 1:
        return 1.0
    k = np.arange(max(0, less - 40 * math.isqrt(n) - 40), less)  # what is further off counts for nothing
    steps = np.log((k + 1) / (n - k))[::-1].cumsum()  # how much rarer each split is than the one seen
    seen = math.lgamma(n + 1) - math.lgamma(less + 1) - math.lgamma(n - less + 1) - n * math.log(2)
    return min(1.0, 2 * math.exp(seen) * (1 + float(np.exp(steps).sum())))


def feature_set_significance(enriched: DataFrame, folds: int = 10) -> DataFrame:
    """Whether each larger feature set predicts race better than the one before, or only by luck.

    Every row is predicted by models that were trained without its fold, a hash of its id. For
    each version from the second on: ``n`` ids, those right only under it (``n_gained``) or only under
    the one before (``n_lost``), and the sign test of the two. An id is right if all its rows are.
    All models are fitted in the same passes. The codes of weapons and names are common to them, but a
    model gives no weight to values that only its left-out fold has.
    """
    fold = hash_bucket(F.col("id").cast("string")) % folds
    rows = enriched.withColumn("label", race_label("race")).withColumn("fold", fold)
    present = sorted(r.fold for r in rows.select("fold").distinct().collect())
    results = [(version, 0, 0, 0, 1.0) for version in sorted(FEATURE_VERSIONS)[1:]]
    if len(present) > 1:
        stages, features = fit_features(rows, NUMERIC_FEATURES)
        coded = write_coded(rows, stages, features)
        regressions = [Regression(label, len(names), version in ONE_HOT_VERSIONS, left_out) for left_out in present
                       for version, names in FEATURE_VERSIONS.items() for label in range(len(RACE_LABELS))]
        hits = held_out_hits(coded, features, regressions, fit_together(coded, features, regressions))
        by_id = hits.groupBy("id").agg(*[F.min(F.col("hits")[i]).alias(f"v{v}") for i, v in enumerate(FEATURE_VERSIONS)])
        versions = [row[0] for row in results]
        sums = by_id.agg(F.count("*"), *[F.count_if(F.col(f"v{a}") & ~F.col(f"v{b}")) for v in versions for a, b in ((v, v - 1), (v - 1, v))]).first()
        results = [(v, sums[0], sums[2 * i + 1], sums[2 * i + 2], sign_test(sums[2 * i + 1], sums[2 * i + 2])) for i, v in enumerate(versions)]
    return enriched.sparkSession.createDataFrame(results, "version int, n bigint, n_gained bigint, n_lost bigint, p_value double")


def impute_race(fitted: FittedClassifier, unknown: DataFrame) -> DataFrame:
    """Predicted race codes for enriched rows whose race is missing."""
    scored = fitted.model.transform(unknown.withColumn("label", F.lit(None).cast("double")))
    return scored.select("id", label_race("prediction").alias("predicted_race"))


# DuckDB SQL stating the deterministic steps above from the raw tables.
_LABEL_SQL = "CAST(CASE race WHEN 'W' THEN 0 WHEN 'B' THEN 1 WHEN 'H' THEN 2 WHEN 'A' THEN 3 WHEN 'N' THEN 4 END AS DOUBLE)"
_BUCKET_SQL = "CAST(('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER)"
_VOCABULARIES_SQL = """,
w AS (SELECT armed, CAST(row_number() OVER (ORDER BY armed) - 1 AS INTEGER) AS position
      FROM (SELECT DISTINCT armed FROM enriched)),
m AS (SELECT first_name, CAST(row_number() OVER (ORDER BY first_name) - 1 AS INTEGER) AS position
      FROM (SELECT DISTINCT first_name FROM enriched WHERE first_name IS NOT NULL)),
sizes AS (SELECT (SELECT count(*) FROM w) AS n_w, (SELECT count(*) FROM m) AS n_m)"""

ENCODE_LABEL_SQL = with_clean_incidents(f"""
SELECT id, race, {_LABEL_SQL} AS label FROM clean_incidents
WHERE race IN ('W', 'B', 'H', 'A', 'N') AND age > 0 AND armed IS NOT NULL""")
TRAIN_TEST_SPLIT_SQL = with_enriched(f"""
SELECT id, bucket, CASE WHEN bucket >= 70 THEN 'test' ELSE 'train' END AS side
FROM (SELECT DISTINCT id, {_BUCKET_SQL} AS bucket FROM enriched)""")
WEAPON_VOCABULARY_SQL = with_enriched(f"{_VOCABULARIES_SQL} SELECT armed, position FROM w")
NAME_VOCABULARY_SQL = with_enriched(f"{_VOCABULARIES_SQL} SELECT first_name, position FROM m")
ASSEMBLE_FEATURES_SQL = with_enriched(f"""{_VOCABULARIES_SQL}
SELECT e.id,
       [CAST(e.age AS DOUBLE), e.share_asian, e.share_black, e.share_hispanic, e.share_native_american, e.share_white,
        e.pct_completed_hs, e.poverty_rate] AS numbers,
       CAST(8 + w.position AS INTEGER) AS weapon_slot,
       CAST(8 + sizes.n_w + m.position AS INTEGER) AS name_slot,
       CAST(8 + sizes.n_w + sizes.n_m AS INTEGER) AS size
FROM enriched e JOIN w ON w.armed = e.armed LEFT JOIN m ON m.first_name = e.first_name CROSS JOIN sizes""")
_PAIRS_SQL = ", ".join(
    f"CASE WHEN CAST(e.{c} AS DOUBLE) <> 0 THEN '{i + 1}:' || CAST(CAST(e.{c} AS DOUBLE) AS VARCHAR) END"
    for i, c in enumerate(NUMERIC_FEATURES))
WRITE_LIBSVM_SQL = with_enriched(f"""{_VOCABULARIES_SQL}
SELECT e.id, concat_ws(' ', CAST({_LABEL_SQL.replace('race', 'e.race')} AS VARCHAR), {_PAIRS_SQL},
                       CAST(w.position + 9 AS VARCHAR) || ':1',
                       CASE WHEN m.position IS NOT NULL THEN CAST(m.position + 9 + sizes.n_w AS VARCHAR) || ':1' END) AS line
FROM enriched e JOIN w ON w.armed = e.armed LEFT JOIN m ON m.first_name = e.first_name CROSS JOIN sizes""")
