"""Anomaly flags, forecasts and clusters on small made-up series with known answers."""

from __future__ import annotations

import datetime as dt
import math

from geoprice.plans import analytics as An


def _month_end(i: int) -> dt.date:
    y, m = 2015 + i // 12, i % 12 + 1
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def test_flags_level_outliers_and_lasting_steps(spark):
    rows = []
    for i in range(36):
        v = 1000.0 + i
        if i == 10:
            v = 100000.0          # a value 100 times too large
        if i == 20:
            v = 0.0               # a zero
        if i >= 28:
            v += 600.0            # a lasting step up from month 28
        rows.append(("RAAA", 1, "00001", "M", _month_end(i), v))
    df = spark.createDataFrame(rows, "indicator_id string, region_id long, zip_code string, metro string, "
                                     "month date, value double")
    got = {(r["month"], r["kind"]) for r in An.anomaly_flags(df).collect()}
    assert got == {(_month_end(10), "level"), (_month_end(20), "level"), (_month_end(28), "step")}


def test_forecast_recovers_exact_trend(spark):
    rows = [("M", _month_end(i), 1000.0 * math.exp(0.01 * i), 5) for i in range(48)]
    df = spark.createDataFrame(rows, "metro string, month date, median_value double, n_obs long")
    out = sorted(An.forecast(df, horizon=12).collect(), key=lambda r: r["month"])
    assert len(out) == 12 and out[0]["month"] == _month_end(48)
    for h, r in enumerate(out):
        assert abs(r["forecast_median"] - 1000.0 * math.exp(0.01 * (48 + h))) < 1e-6 * r["forecast_median"]
    assert abs(out[0]["trend_per_year"] - (math.exp(0.12) - 1)) < 1e-9


def test_clusters_split_fast_and_slow_growth(spark):
    rows = []
    for m in range(6):
        g = 0.10 if m < 3 else 0.01
        for y in range(2015, 2023):
            rows.append((f"M{m}", y, 1000.0 * math.exp(g * (y - 2015)), 10))
    yearly = spark.createDataFrame(rows, "metro string, year int, median_value double, n_obs long")
    paths = An.yearly_growth_paths(yearly)
    out = {r["metro"]: r["cluster"] for r in An.trajectory_clusters(paths, An.growth_years(paths), k=2).collect()}
    assert out["M0"] == out["M1"] == out["M2"] != out["M3"] == out["M4"] == out["M5"]


def test_forecast_beats_last_value_on_a_held_out_year(spark, sf01):
    from pyspark.sql import functions as F

    from geoprice import jobs

    monthly = An.monthly_metro_median(jobs._rent_series(spark, sf01))
    history = monthly.where(F.col("month") <= "2021-12-31")
    actual = monthly.where(F.col("month").between("2022-01-01", "2022-12-31"))
    naive = history.groupBy("metro").agg(F.max_by("median_value", "month").alias("naive"))
    scored = An.forecast(history, horizon=12).join(actual, ["metro", "month"]).join(naive, "metro")
    r = scored.agg(
        F.median(F.abs(F.col("forecast_median") / F.col("median_value") - 1)).alias("model"),
        F.median(F.abs(F.col("naive") / F.col("median_value") - 1)).alias("naive"),
        F.avg(F.col("median_value").between(F.col("lower"), F.col("upper")).cast("int")).alias("coverage"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert r["n"] > 100
    assert r["model"] < r["naive"]
    assert r["coverage"] > 0.8


def test_flags_catch_every_far_off_value_in_the_tables(spark, sf01):
    from geoprice import jobs

    series = jobs._rent_series(spark, sf01).toPandas()
    med = series.groupby(["indicator_id", "region_id"])["value"].transform("median")
    far = series[(series["value"] <= 0) | (series["value"] > 10 * med)]
    flagged = jobs.rent_anomaly_flags(spark, sf01).where("kind = 'level'").toPandas()
    keys = set(zip(flagged["indicator_id"], flagged["region_id"], flagged["month"]))
    assert len(far) > 0
    assert all(k in keys for k in zip(far["indicator_id"], far["region_id"], far["month"]))


def test_forecast_backtest_scores_only_months_after_the_snapshot(spark, sf01):
    from pyspark.sql import functions as F

    from geoprice import jobs

    scored = jobs.rent_forecast_backtest(spark, sf01)
    end = spark.read.parquet(f"{sf01}/observations.parquet").agg(F.max("date")).first()[0]
    rows = scored.collect()
    assert rows and all(r["month"] > end for r in rows)
    assert all(r["abs_pct_error"] >= 0 for r in rows)


def test_forecast_covers_short_and_ended_histories(spark):
    full = [("full", _month_end(i), 1000.0 + i, 5) for i in range(48)]
    ended = [("ended", _month_end(i), 500.0 + i, 5) for i in range(24)]
    rows = full + ended + [("short", _month_end(47), 800.0, 1)]
    df = spark.createDataFrame(rows, "metro string, month date, median_value double, n_obs long")
    out = An.forecast(df, horizon=12).collect()
    want = {_month_end(48 + h) for h in range(12)}
    for metro, carried in (("full", False), ("ended", True), ("short", True)):
        mine = [r for r in out if r["metro"] == metro]
        assert {r["month"] for r in mine} == want and {r["is_carried"] for r in mine} == {carried}
    assert all(abs(r["forecast_median"] - 800.0) < 1e-9 for r in out if r["metro"] == "short")


def test_zip_estimates_beat_the_overall_median_and_leave_out_the_zip_itself(spark, sf01):
    from statistics import median

    from geoprice import jobs

    rows = jobs.estimate_zip_rents(spark, sf01).collect()
    assert len({r["zip_code"] for r in rows}) == len(rows) and all(0 < r["estimate"] < float("inf") for r in rows)
    seen = [r for r in rows if r["observed"] is not None]
    middle = median(r["observed"] for r in seen)
    assert len(seen) >= 50
    assert median(abs(r["estimate"] - r["observed"]) for r in seen) < median(abs(middle - r["observed"]) for r in seen)
