"""The forest finds the splits that matter, however many labels a feature has."""

from __future__ import annotations

from pyspark.sql import functions as F

from geoprice.operators.forest import drawn_sums, fit_forest, fit_forest_on_sums


def test_forest_splits_labels_and_numbers(spark):
    # 3000 labels: a vector with a slot for each would be read in full for every row and node.
    rows = spark.range(60000).select(
        "id", (F.col("id") % 3000).alias("zip"), (F.floor(F.col("id") / 3000) % 2).alias("kind"), (F.col("id") % 7).cast("double").alias("size"),
    ).withColumn("value", 100.0 + 50 * F.col("kind") + F.when(F.col("size") > 3, 400).otherwise(0))
    labels = {"zip": 3000, "kind": 1}  # kind 1 has no slot, as the last index has none
    forest = fit_forest(rows, "value", labels, ["size"], ["id"])
    again = fit_forest(rows.repartition(3), "value", labels, ["size"], ["id"])
    assert forest.splits == again.splits
    assert all(max(tree, default=1) < 32 for tree in forest.splits)
    out = forest.transform(rows).agg(F.min("prediction"), F.max("prediction"), F.avg(F.abs(F.col("prediction") - F.col("value")))).first()
    assert 100 <= out[0] and out[1] <= 550 and out[2] < 100


def test_a_level_reads_splits_as_rows_however_many_trees_there_are(spark, monkeypatch):
    rows = spark.range(2000).select("id", (F.col("id") % 50).alias("zip"), (F.col("id") % 31).cast("double").alias("size"), (F.col("id") % 37).alias("value"))
    when, built = F.when, []
    monkeypatch.setattr(F, "when", lambda *given: built.append(1) or when(*given))

    def conditions(trees):
        built.clear()
        forest = fit_forest(rows, "value", {"zip": 50}, ["size"], ["id"], trees=trees, depth=3)
        assert sum(map(len, forest.splits)) > 2 * trees
        return len(built)

    # Conditions written out for every node of every tree made the plans of deep levels slow to compile.
    assert conditions(6) == conditions(2)


def test_sums_of_equal_rows_give_the_same_forest_and_its_upper_levels(spark):
    rows = spark.range(6000).select("id", (F.col("id") % 60).alias("zip"), (F.col("id") % 12).cast("double").alias("size"))
    rows = rows.withColumn("value", (F.col("zip") % 7) * 100 + F.col("size") * 3 + F.col("id") % 5)
    sums = drawn_sums(rows, ["zip", "size"], "value", ["id"])
    assert sums.count() == 60
    deep, shallow = (fit_forest(rows, "value", {"zip": 60}, ["size"], ["id"], depth=d) for d in (5, 3))
    summed = fit_forest_on_sums(sums, {"zip": 60}, ["size"])
    assert summed.splits == deep.splits and summed.cut(3).splits == shallow.splits
    assert [set(tree) for tree in summed.cut(3).means] == [set(tree) for tree in shallow.means]
