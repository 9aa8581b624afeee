"""Feature stages follow MLlib's rules; the fitted models keep their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from geoprice import jobs
from geoprice.plans import models as M


def test_string_indexer_ranks_and_unseen(spark):
    df = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,)], "x string")
    model = StringIndexer(inputCol="x", outputCol="i", handleInvalid="keep").fit(df)
    assert model.labels == ["b", "a", "c"]
    test = spark.createDataFrame([("z",), (None,), ("a",)], "x string")
    assert [r["i"] for r in model.transform(test).collect()] == [3.0, 3.0, 1.0]
    encoded = OneHotEncoder(inputCol="i", outputCol="v", dropLast=True).fit(model.transform(df))
    vecs = encoded.transform(model.transform(test)).collect()
    assert vecs[0]["v"].size == 3 and vecs[0]["v"].numNonzeros() == 0
    assert list(vecs[2]["v"].toArray()) == [0.0, 1.0, 0.0]


def test_imputer_truncates_integer_mean(spark):
    df = spark.createDataFrame([(None,), (1,), (2,), (2,)], "p int")
    out = Imputer(inputCols=["p"], outputCols=["q"], strategy="mean").fit(df).transform(df)
    assert sorted(r["q"] for r in out.collect()) == [1, 1, 2, 2]


def test_scaler_zero_std_gives_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    v = VectorAssembler(inputCols=["a", "b"], outputCol="v").transform(df)
    out = StandardScaler(inputCol="v", outputCol="s", withMean=False, withStd=True).fit(v).transform(v)
    assert [list(r["s"].toArray()) for r in out.collect()] == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]


def test_dropna_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "s", 1.0), (float("nan"), "s", 1.0), (None, "s", 1.0), (3.0, "s", 1.0)],
                               "value double, state string, density double")
    from geoprice.plans.audit import training_row_filter

    assert df.where(training_row_filter()).count() == 2


def test_index_report_equals_fitted_indexer(spark, sf01):
    rows = jobs.rental_training_rows(spark, sf01)
    report = jobs.index_categories(spark, sf01)
    fitted = StringIndexer(inputCols=M.CATEGORICAL, outputCols=[c + "_i" for c in M.CATEGORICAL],
                           handleInvalid="keep").fit(rows)
    for feature, labels in zip(M.CATEGORICAL, fitted.labelsArray):
        got = [r["label"] for r in report.where(F.col("feature") == feature).orderBy("idx").collect()]
        assert got == list(labels), feature


@pytest.fixture(scope="module")
def fitted(spark, sf01):
    return M.fit_models(jobs._split_rows(spark, sf01))


def test_model_report_laws(spark, sf01, fitted):
    report = {r["model"]: r for r in M.model_report(fitted).collect()}
    n = jobs.rental_training_rows(spark, sf01).count()
    for r in report.values():
        assert r["n_train"] + r["n_test"] == n
        assert math.isfinite(r["rmse"])


def test_forest_predictions_stay_in_training_range(fitted):
    lo, hi = fitted.train.agg(F.min("value"), F.max("value")).first()
    pred = M.predictions(fitted, "random_forest").agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= pred[0] and pred[1] <= hi


def test_linear_predictions_finite_for_unseen_values(spark, fitted):
    test = fitted.test.withColumn("zip_code", F.lit("never-seen")).withColumn("city", F.lit(None).cast("string"))
    out = fitted.linear.transform(fitted.features.transform(test))
    assert out.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0


def test_models_beat_the_mean_without_planted_outliers(spark, sf01):
    # The tables plant a few values 100 times too large; with them out of the
    # training rows both models must beat predicting the training mean.
    rows = jobs._split_rows(spark, sf01)
    clean = rows.where((F.col("split") == "test") | (F.col("value") < 20000))
    f = M.fit_models(clean)
    mean = f.train.agg(F.avg("value")).first()[0]
    base = f.test.agg(F.sqrt(F.avg(F.pow(F.col("value") - mean, 2)))).first()[0]
    for r in M.model_report(f).collect():
        assert r["rmse"] < base, r["model"]


def test_cross_validation_marks_the_lowest_error_per_model(spark, sf001):
    rows = jobs._split_rows(spark, sf001).where(F.col("split") == "train").drop("split")
    out = M.cross_validate(rows, folds=3).collect()
    assert {r["model"] for r in out} == {"linear_regression", "random_forest"}
    for model in ("linear_regression", "random_forest"):
        mine = [r for r in out if r["model"] == model]
        best = [r for r in mine if r["best"]]
        assert len(best) == 1 and best[0]["mean_rmse"] == min(r["mean_rmse"] for r in mine)
        assert all(math.isfinite(r["mean_rmse"]) for r in mine)


def test_models_are_fitted_on_one_row_per_series_and_keep_all_squared_errors(spark):
    rows = spark.range(3000).select(
        *[(F.col("id") % (i + 2)).cast("string").alias(c) for i, c in enumerate(M.CATEGORICAL[:3])],
        *[F.lit("x").alias(c) for c in M.CATEGORICAL[3:]],
        (F.col("id") % 4).cast("int").alias("population"), F.lit(2.5).alias("density"), (F.col("id") % 101).cast("double").alias("value"), "id",
    )
    sums = M.summed_rows(rows)
    assert sums.count() == 12 and sums.agg(F.sum("n")).first()[0] == 3000
    error = F.pow(F.col("value") - 7 * F.col("population"), 2)
    whole, weighted = rows.agg(F.sum(error)).first()[0], M.weighted_rows(sums).agg(F.sum(error * F.col("weight"))).first()[0]
    assert weighted == pytest.approx(whole)
    assert M.fit_features(sums).stages[0].labelsArray == StringIndexer(
        inputCols=M.CATEGORICAL, outputCols=[c + "_i" for c in M.CATEGORICAL], handleInvalid="keep").fit(rows).labelsArray
