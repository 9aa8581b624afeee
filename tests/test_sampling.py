"""Repeatable sampling and splitting: independent of partitioning, within tolerance."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from conftest import multiset
from geoprice import jobs
from geoprice.operators import sampling
from geoprice.operators.sampling import fold_column, sample_rows, split_column
from geoprice.sources.schemas import RAW_TABLES
from geoprice.sources.tables import table_path


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sample_ignores_partitioning(spark):
    df = spark.range(20000).select(F.col("id"), (F.col("id") % 7).alias("g"))
    a = sample_rows(df.repartition(3), 0.05, seed=11, keys=["id"])
    b = sample_rows(df.repartition(17, "g"), 0.05, seed=11, keys=["id"])
    assert _rows(a) == _rows(b)
    n = a.count()
    assert abs(n - 1000) <= 4 * math.sqrt(20000 * 0.05 * 0.95) + 1


def test_exact_copies_are_drawn_independently(spark):
    # 2000 identical rows told apart only by an identity column.
    df = spark.range(2000).select(F.lit("same").alias("v"), F.col("id").alias("row_id"))
    kept = sample_rows(df, 0.01, seed=5).count()
    assert abs(kept - 20) <= 4 * math.sqrt(2000 * 0.01 * 0.99) + 1


def test_split_is_complete_disjoint_and_weighted(spark):
    df = spark.range(30000)
    s = df.withColumn("split", split_column([0.8, 0.2], ["train", "test"], 17, ["id"]))
    counts = {r["split"]: r["count"] for r in s.groupBy("split").count().collect()}
    assert sum(counts.values()) == 30000
    assert abs(counts["test"] - 6000) <= 4 * math.sqrt(30000 * 0.16) + 1
    again = df.repartition(9).withColumn("split", split_column([0.8, 0.2], ["train", "test"], 17, ["id"]))
    assert _rows(s) == _rows(again)


def test_folds_cover_range(spark):
    df = spark.range(3000).withColumn("fold", fold_column(3, 1, ["id"]))
    folds = {r["fold"]: r["count"] for r in df.groupBy("fold").count().collect()}
    assert set(folds) == {0, 1, 2} and all(800 < c < 1200 for c in folds.values())


def test_home_value_sample_within_tolerance_and_a_subset(spark, sf01):
    sample = jobs.sample_home_values(spark, sf01)
    from geoprice.plans import prices as P

    population = P.home_values(jobs.price_table(spark, sf01))
    n = population.count()
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sample.exceptAll(population).count() == 0


def test_draws_do_not_depend_on_how_the_facts_are_stored(spark, sf01, tmp_path):
    for name in RAW_TABLES:
        if name != "observations":
            os.symlink(table_path(sf01, name), table_path(tmp_path, name))
    facts = spark.read.parquet(table_path(sf01, "observations"))
    facts.repartition(3, "value").write.parquet(table_path(str(tmp_path), "observations"))
    for job in (jobs.sample_home_values, jobs.train_test_split):
        assert multiset(job(spark, str(tmp_path)).collect()) == multiset(job(spark, sf01).collect())


def test_equal_rows_are_numbered_apart(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_COPIES_PER_TASK", 10)
    df = spark.range(60).select(F.when(F.col("id") < 37, "a").when(F.col("id") < 47, "b").alias("v"), F.lit(None).alias("w"))
    rows = sampling.number_copies(df, "copy").collect()
    expected = [(v, None, i) for v, n in (("a", 37), ("b", 10), (None, 13)) for i in range(n)]
    assert multiset(rows) == multiset(expected)


def test_train_test_split_counts(spark, sf01):
    s = jobs.train_test_split(spark, sf01)
    n = jobs.rental_training_rows(spark, sf01).count()
    counts = {r["split"]: r["count"] for r in s.groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] == n
    assert abs(counts["test"] - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
