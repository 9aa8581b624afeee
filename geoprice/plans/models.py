"""Rent models: training rows, repeatable splits, shared feature stages, two regressors.

Label: ``value``.  Categorical features (one-hot, unseen and null values all
zero): indicator_id, zip_code, state, county, city, category.  Numeric
features: population and density, mean-imputed and scaled to unit standard
deviation without centring.  The feature stages are fitted once, on the
training split only, and shared by the linear model and the forest.

The reports below (label indexes, one-hot slots, imputation and scaling
statistics) are computed with DataFrame aggregates that follow the MLlib
stages' rules, so they can be read and checked without vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoprice.operators.forest import Forest, drawn_sums, fit_forest_on_sums
from geoprice.operators.sampling import fold_column, split_column
from geoprice.plans.audit import training_row_filter
from geoprice.plans.prices import PRICE_COLUMNS, PRICES_WITH

LABEL = "value"
CATEGORICAL = ["indicator_id", "zip_code", "state", "county", "city", "category"]
NUMERIC = ["population", "density"]
TRAINING_COLUMNS = [c for c in PRICE_COLUMNS if c != "metro"]
SPLIT_SEED = 17
FOREST_SEED = 17
FOREST_TREES = 20


def training_rows(rental_rows: DataFrame) -> DataFrame:
    """Rental rows with state, density and value present (NaN is missing); metro removed."""
    extra = [c for c in rental_rows.columns if c not in PRICE_COLUMNS]
    return rental_rows.where(training_row_filter()).select(*TRAINING_COLUMNS, *extra)


def with_split(rows: DataFrame, seed: int = SPLIT_SEED, weights=(0.8, 0.2), id_cols=None) -> DataFrame:
    """Rows with ``split`` 'train' or 'test', drawn from a hash of the seed and the row.

    ``id_cols`` (default: all columns) identify a row; number equal rows first to
    send them to sides independently.
    """
    keys = list(id_cols) if id_cols is not None else rows.columns
    return rows.withColumn("split", split_column(list(weights), ["train", "test"], seed, keys))


def feature_stages() -> list:
    """The shared feature stages: index, one-hot, impute, assemble, scale, assemble."""
    idx = [c + "_idx" for c in CATEGORICAL]
    vec = [c + "_vec" for c in CATEGORICAL]
    filled = [c + "_filled" for c in NUMERIC]
    return [
        StringIndexer(inputCols=CATEGORICAL, outputCols=idx, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True),
        Imputer(inputCols=NUMERIC, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=False, withStd=True),
        VectorAssembler(inputCols=vec + ["numeric_scaled"], outputCol="features"),
    ]


def linear_model(max_iter: int = 10) -> LinearRegression:
    """Least squares with intercept and no regularisation.

    The solver is named because the default changes with the number of features, and so
    with the number of zips.
    """
    return LinearRegression(featuresCol="features", labelCol=LABEL, maxIter=max_iter, solver="l-bfgs", weightCol="weight")


def with_features(rows: DataFrame, features: PipelineModel) -> DataFrame:
    """``rows`` with the fitted stages' results that the models read: vector, label indexes and scaled numbers."""
    scaled = vector_to_array("numeric_scaled")
    found = features.transform(rows)
    return found.select(*rows.columns, "features", *[c + "_idx" for c in CATEGORICAL],
                        *[scaled[i].alias(c + "_scaled") for i, c in enumerate(NUMERIC)])


def summed_rows(rows: DataFrame, *by: str) -> DataFrame:
    """The rows with equal features, and equal ``by``, as one; ``rows``' columns tell them apart.

    The features say nothing of the month, so a series has one set of them.  Fits that read
    these sums see every row, and do the work of the series only.
    """
    keys = [c for c in rows.columns if c not in by]
    return drawn_sums(rows, [*CATEGORICAL, *NUMERIC, *by], LABEL, keys, FOREST_TREES, FOREST_SEED).checkpoint()


def fit_features(sums: DataFrame) -> PipelineModel:
    """The feature stages, fitted on every row that ``summed_rows`` has summed up."""
    copies = F.explode(F.sequence(F.lit(1).cast("long"), "n"))
    return Pipeline(stages=feature_stages()).fit(sums.select(*CATEGORICAL, *NUMERIC, copies))


def weighted_rows(sums: DataFrame) -> DataFrame:
    """Two rows with ``weight`` for each of ``sums``: their labels have its mean and variance.

    Squared errors of any prediction from the features add up to those of the rows themselves.
    """
    either = F.explode(F.array(F.col("mean") - F.col("spread"), F.col("mean") + F.col("spread")))
    return sums.select("*", (F.col("n") / 2).alias("weight"), either.alias(LABEL))


def forest_model(sums: DataFrame, features: PipelineModel, depth: int = 5) -> Forest:
    """20 trees of depth at most ``depth``, 32 bins, variance impurity, over the labels' one-hot slots.

    ``sums`` come from ``summed_rows`` and ``with_features``.
    """
    labels = {c + "_idx": len(found) for c, found in zip(CATEGORICAL, features.stages[0].labelsArray)}
    return fit_forest_on_sums(sums, labels, [c + "_scaled" for c in NUMERIC], FOREST_TREES, depth, bins=32, seed=FOREST_SEED)


@dataclass
class FittedModels:
    features: PipelineModel
    linear: object
    forest: Forest
    train: DataFrame
    test: DataFrame


def fit_models(split_rows: DataFrame) -> FittedModels:
    """Fit the feature stages once on the training rows, then both models on their features.

    The split rows are checkpointed once; sums, counts and scores all read that copy.
    The feature vectors are persisted (memory, spilling to disk) only while the linear model
    is fitted, which takes several passes.
    """
    rows = split_rows.checkpoint()
    train, test = (rows.where(F.col("split") == side) for side in ("train", "test"))
    sums = summed_rows(train)
    features = fit_features(sums)
    found = with_features(sums, features)
    vectors = weighted_rows(found).select(LABEL, "weight", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        linear = linear_model().fit(vectors)
    finally:
        vectors.unpersist()
    return FittedModels(features, linear, forest_model(found, features), train, test)


def predictions(fitted: FittedModels, model: str) -> DataFrame:
    """Test rows with ``prediction`` from 'linear_regression' or 'random_forest'."""
    m = fitted.linear if model == "linear_regression" else fitted.forest
    return m.transform(with_features(fitted.test, fitted.features))


def rmse(pred: DataFrame) -> DataFrame:
    return pred.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(LABEL), 2))).alias("rmse"))


def model_report(fitted: FittedModels) -> DataFrame:
    """(model, n_train, n_test, rmse) for both models, computed by the cluster."""
    counts = fitted.train.agg(F.count(F.lit(1)).alias("n_train")).crossJoin(
        fitted.test.agg(F.count(F.lit(1)).alias("n_test"))
    )
    parts = []
    for name in ("linear_regression", "random_forest"):
        parts.append(rmse(predictions(fitted, name)).select(F.lit(name).alias("model"), "rmse"))
    scores = parts[0].unionByName(parts[1])
    return scores.crossJoin(counts).select("model", "n_train", "n_test", "rmse")


# -- reports on the feature stages ------------------------------------------

def _long_labels(rows: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("label"))
                      for c in CATEGORICAL])
    return rows.select(F.inline(pairs))


def index_categories(rows: DataFrame) -> DataFrame:
    """(feature, label, idx, n): labels ranked by descending count, ties by label."""
    counts = (
        _long_labels(rows).where(F.col("label").isNotNull())
        .groupBy("feature", "label").agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("label").asc())
    return counts.select("feature", "label", (F.row_number().over(w) - 1).cast("int").alias("idx"), "n")


def one_hot_slots(rows: DataFrame) -> DataFrame:
    """(feature, value, slot, width): each seen value's slot, plus a null row per feature."""
    idx = index_categories(rows)
    widths = idx.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("width"))
    seen = idx.select("feature", F.col("label").alias("value"), F.col("idx").alias("slot"))
    nulls = widths.select("feature", F.lit(None).cast("string").alias("value"),
                          F.lit(None).cast("int").alias("slot"))
    return seen.unionByName(nulls).join(widths, "feature").select("feature", "value", "slot", "width")


def _missing(c: str) -> F.Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def imputation(rows: DataFrame) -> DataFrame:
    """(column_name, mean, fill_value, n_filled): integer columns fill with the truncated mean."""
    stats = rows.agg(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.avg(F.when(~_missing(c), F.col(c).cast("double"))).alias("mean"),
            F.count_if(_missing(c)).alias("n_filled"),
        ).alias(c) for c in NUMERIC
    ])
    long = stats.select(F.inline(F.array(*[F.col(c) for c in NUMERIC])))
    is_int = {c: rows.schema[c].dataType.typeName() in ("integer", "long", "short") for c in NUMERIC}
    fill = F.col("mean")
    for c, integral in is_int.items():
        if integral:
            fill = F.when(F.col("column_name") == c, F.col("mean").cast("long")).otherwise(fill)
    return long.select("column_name", "mean", fill.cast("double").alias("fill_value"), "n_filled")


def filled_numeric(rows: DataFrame) -> DataFrame:
    """``rows`` with population and density replaced by their imputed values."""
    fills = imputation(rows).groupBy().pivot("column_name", NUMERIC).agg(F.first("fill_value"))
    fills = fills.select(*[F.col(c).alias("_fill_" + c) for c in NUMERIC])
    out = rows.crossJoin(F.broadcast(fills))
    return out.withColumns({
        c: F.when(_missing(c), F.col("_fill_" + c)).otherwise(F.col(c).cast("double")) for c in NUMERIC
    }).drop(*["_fill_" + c for c in NUMERIC])


def _scaled(x: F.Column) -> F.Column:
    """x divided by the column's std; 0 when the std is 0 (a constant column)."""
    return F.when(F.col("std") != 0, x / F.col("std")).otherwise(F.lit(0.0))


def scaling(rows: DataFrame) -> DataFrame:
    """(column_name, std, scaled_min, scaled_max) of the filled columns, no centring."""
    filled = filled_numeric(rows)
    stats = filled.agg(*[
        F.struct(F.lit(c).alias("column_name"), F.stddev_samp(c).alias("std"),
                 F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c)
        for c in NUMERIC
    ])
    long = stats.select(F.inline(F.array(*[F.col(c) for c in NUMERIC])))
    return long.select("column_name", "std", _scaled(F.col("lo")).alias("scaled_min"),
                       _scaled(F.col("hi")).alias("scaled_max"))


# -- cross-validation --------------------------------------------------------

def cross_validate(train_rows: DataFrame, folds: int = 3, seed: int = SPLIT_SEED) -> DataFrame:
    """(model, setting, mean_rmse, best): k-fold cross-validation over a small grid per model.

    Folds come from a hash of the row, so they do not depend on partitioning.  The rows are
    read once: each fold's fits and errors come from sums of the rows with equal features.
    Each fold fits the feature stages once, on its own training part, and all settings share them.
    """
    rows = summed_rows(train_rows.withColumn("fold", fold_column(folds, seed + 1, train_rows.columns)), "fold")
    lr = linear_model()
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.0, 0.01, 0.1]).build()
    evaluator = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="rmse", weightCol="weight")

    def errors(fold: int) -> dict[tuple[str, str], float]:
        held_out, found = F.col("fold") == fold, {}
        features = fit_features(rows.where(~held_out))
        sums = with_features(rows, features)
        vectors = weighted_rows(sums).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            test = vectors.where(held_out)
            for i, model in lr.fitMultiple(vectors.where(~held_out), grid):
                found["linear_regression", f"regParam={grid[i][lr.regParam]}"] = evaluator.evaluate(model.transform(test))
            deepest = forest_model(sums.where(~held_out), features, depth=5)
            for depth in (3, 5):
                found["random_forest", f"maxDepth={depth}"] = evaluator.evaluate(deepest.cut(depth).transform(test))
        finally:
            vectors.unpersist()
        return found

    by_fold = [errors(fold) for fold in range(folds)]
    means = {key: sum(found[key] for found in by_fold) / folds for key in by_fold[0]}
    least = {name: min(m for (other, _), m in means.items() if other == name) for name, _ in means}
    results = [(name, setting, mean, mean == least[name]) for (name, setting), mean in means.items()]
    return train_rows.sparkSession.createDataFrame(results, "model string, setting string, mean_rmse double, best boolean")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables as views.

_TRAINING_CTE = """,
training AS (
  SELECT indicator_id, region_id, date, value, zip_code, state, county, city, population,
         density, indicator, category
  FROM prices
  WHERE category = 'Rentals' AND state IS NOT NULL AND density IS NOT NULL
    AND NOT isnan(density) AND value IS NOT NULL AND NOT isnan(value))"""

RENTAL_TRAINING_ROWS_SQL = PRICES_WITH + _TRAINING_CTE + "\nSELECT * FROM training"

_LABELS_CTE = _TRAINING_CTE + """,
labels AS (
  SELECT feature, label, count(*) AS n FROM (
""" + "\n    UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS label FROM training" for c in CATEGORICAL
) + """
  ) WHERE label IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT feature, label,
         CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, label) - 1 AS INTEGER)
           AS idx, n
  FROM labels)"""

INDEX_CATEGORIES_SQL = PRICES_WITH + _LABELS_CTE + "\nSELECT * FROM ranked"

ONE_HOT_ENCODE_SQL = PRICES_WITH + _LABELS_CTE + """,
widths AS (SELECT feature, CAST(count(*) AS INTEGER) AS width FROM ranked GROUP BY 1)
SELECT r.feature, r.label AS value, r.idx AS slot, w.width FROM ranked r JOIN widths w USING (feature)
UNION ALL
SELECT feature, NULL, NULL, width FROM widths"""

_IMPUTE_CTE = _TRAINING_CTE + """,
imputed AS (
  SELECT 'population' AS column_name,
         avg(population) FILTER (WHERE population IS NOT NULL) AS mean,
         CAST(trunc(avg(population) FILTER (WHERE population IS NOT NULL)) AS DOUBLE) AS fill_value,
         count(*) FILTER (WHERE population IS NULL) AS n_filled
  FROM training
  UNION ALL
  SELECT 'density', avg(density) FILTER (WHERE density IS NOT NULL AND NOT isnan(density)),
         avg(density) FILTER (WHERE density IS NOT NULL AND NOT isnan(density)),
         count(*) FILTER (WHERE density IS NULL OR isnan(density))
  FROM training)"""

IMPUTE_MEAN_SQL = PRICES_WITH + _IMPUTE_CTE + "\nSELECT * FROM imputed"

SCALE_FEATURES_SQL = PRICES_WITH + _IMPUTE_CTE + """,
filled AS (
  SELECT coalesce(CAST(population AS DOUBLE),
                  (SELECT fill_value FROM imputed WHERE column_name = 'population')) AS population,
         CASE WHEN density IS NULL OR isnan(density)
              THEN (SELECT fill_value FROM imputed WHERE column_name = 'density')
              ELSE density END AS density
  FROM training),
stats AS (
  SELECT 'population' AS column_name, stddev_samp(population) AS std,
         min(population) AS lo, max(population) AS hi FROM filled
  UNION ALL
  SELECT 'density', stddev_samp(density), min(density), max(density) FROM filled)
SELECT column_name, std,
       CASE WHEN std <> 0 THEN lo / std ELSE 0.0 END AS scaled_min,
       CASE WHEN std <> 0 THEN hi / std ELSE 0.0 END AS scaled_max
FROM stats"""
