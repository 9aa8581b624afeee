"""The skew-safe exact median against Spark's own median and a brute-force one."""

from __future__ import annotations

import random
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geoprice.operators.median import approx_quantiles, exact_median, median_from_counts, narrowed, ranked_median


def _by_key(rows):
    return {tuple(r[:-2]): (r[-2], r[-1]) for r in rows}


def test_hot_group_ties_and_even_counts(spark):
    rnd = random.Random(7)
    rows = []
    # One group holds most rows, with many repeated whole-number values.
    rows += [("hot", float(rnd.randint(500, 3000))) for _ in range(40000)]
    rows += [("hot", rnd.random() * 5000) for _ in range(9999)]
    rows += [("even", v) for v in (1.0, 2.0, 3.0, 10.0)]
    rows += [("one", 5.0)]
    rows += [("nulls", None), ("nulls", 4.0), ("nulls", None)]
    rows += [("same", 7.0)] * 1001
    df = spark.createDataFrame(rows, "k string, v double")
    got = _by_key(exact_median(df, ["k"], "v").collect())
    for k in {r[0] for r in rows}:
        vals = [v for kk, v in rows if kk == k and v is not None]
        assert got[(k,)] == (statistics.median(vals), len(vals)), k


def test_bands_of_large_groups_are_narrowed(spark):
    rnd = random.Random(8)
    # Distinct values of very different sizes, close ones next to a far one, and two values only.
    groups = {
        "spread": [rnd.random() * 10 ** rnd.randint(-9, 9) for _ in range(20_000)],
        "near": [rnd.random() / 10 ** 9 for _ in range(5000)] + [1.0] * 4999 + [float("inf")],
        "two": [1.0] * 3000 + [2.0] * 3000,
        "one": [4.0] * 7001,
    }
    df = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, _value double")
    want = {(k,): (statistics.median(values), len(values)) for k, values in groups.items()}
    assert _by_key(exact_median(df, ["k"], "_value", accuracy=50, band_rows=20).collect()) == want

    v = df.select("k", F.col("_value").alias("_v"))
    whole = v.groupBy("k").agg(F.count("_v").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    for bounds in (whole, whole.withColumn("_hi", F.col("_lo"))):  # the second ones miss the middle
        bands = v.join(narrowed(v, bounds, ["k"], band_rows=20), "k").where("_v between _lo and _hi")
        assert bands.groupBy("k").agg(F.count_distinct("_v").alias("n")).agg(F.max("n")).first()[0] <= 40


def test_small_groups_are_ranked(spark):
    rnd = random.Random(9)
    groups = {f"k{n}": [float(rnd.randint(0, 4)) for _ in range(n)] for n in range(1, 12)}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("k3", None), ("none", None), (None, 5.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    want = {(k,): (statistics.median(values), len(values)) for k, values in groups.items()}
    assert _by_key(ranked_median(df, ["k"], "v").collect()) == _by_key(exact_median(df, ["k"], "v").collect()) == want
    # Some groups are ranked and the others go through sketches.
    assert _by_key(exact_median(df, ["k"], "v", accuracy=6).collect()) == want


def test_matches_spark_median_on_several_keys(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 5), rnd.randint(0, 3), rnd.gauss(100, 30)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "a int, b int, v double")
    want = _by_key(df.groupBy("a", "b").agg(F.median("v").alias("m"), F.count("v").alias("n")).collect())
    got = _by_key(exact_median(df, ["a", "b"], "v").collect())
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k][0] - want[k][0]) < 1e-9 and got[k][1] == want[k][1]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(-5, 5)), min_size=1, max_size=60))
def test_property_equals_brute_force(spark, rows):
    df = spark.createDataFrame([(k, float(v)) for k, v in rows], "k string, v double")
    got = _by_key(exact_median(df, ["k"], "v", accuracy=100).collect())
    for k in {k for k, _ in rows}:
        vals = [float(v) for kk, v in rows if kk == k]
        assert got[(k,)] == (statistics.median(vals), len(vals))


def test_median_from_counts(spark):
    hist = spark.createDataFrame(
        [("a", 1.0, 3), ("a", 2.0, 1), ("a", 9.0, 2), ("b", 4.0, 2), ("b", 6.0, 2)],
        "k string, v double, n long",
    )
    got = _by_key(median_from_counts(hist, ["k"], "v", "n").collect())
    assert got == {("a",): (1.5, 6), ("b",): (5.0, 4)}


def test_approx_quantiles_rank_error(spark):
    vals = [float(i) for i in range(20000)]
    df = spark.createDataFrame([("x", v) for v in vals], "k string, v double")
    r = approx_quantiles(df, ["k"], "v", {"p10": 0.1, "p50": 0.5, "p90": 0.9}).first()
    n = len(vals)
    for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
        below = sum(1 for v in vals if v < r[name])
        at_or_below = below + 1
        assert below <= q * n + 0.001 * n + 1 and at_or_below >= q * n - 0.001 * n - 1
    assert r["n_obs"] == n


def test_band_join_is_a_broadcast(spark):
    from geoprice.operators.median import band_histogram

    v = spark.range(50000).select((F.col("id") % 3).alias("k"), (F.col("id") * 1.0).alias("_v"))
    stats = spark.createDataFrame([(0, 16667, 1.0, 2.0), (1, 16667, 3.0, 4.0), (2, 16666, 5.0, 6.0)],
                                  "k long, _n long, _lo double, _hi double")
    plan = band_histogram(v, stats, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
