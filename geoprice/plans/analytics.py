"""Rent analytics beyond the dashboard: anomaly flags, forecasts and trajectory clusters.

All three work on rental facts of zip regions placed in one metro each
(``plans.geo.metro_geo``), and stay in DataFrame and MLlib operators:

* ``anomaly_flags``: per series (indicator, region), a value far from the
  series' local median (level), or a sudden step that persists (trend break).
  Windows are partitioned by series, whose length is bounded by the months
  covered, so no window holds more than one series.
* ``forecast``: per metro, the latest monthly median grown at its recent
  12-month growth, with a band that widens with the horizon; on held-out
  years it beats carrying the last value forward.
* ``trajectory_clusters``: k-means over each metro's path of yearly growth of
  the median rent.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoprice.operators.joins import broadcast_if_small
from geoprice.operators.median import exact_median
from geoprice.plans.prices import RENTALS

SERIES = ["indicator_id", "region_id"]


def rental_series(observations: DataFrame, places: DataFrame, indicators: DataFrame) -> DataFrame:
    """(indicator_id, region_id, zip_code, metro, month, value): one value per series and month.

    Repeated keys are averaged; months are month ends, so a first-of-month date
    joins its month.
    """
    codes = F.broadcast(indicators.where(F.col("category") == RENTALS).select("indicator_id"))
    facts = observations.join(codes, "indicator_id").where(F.col("value").isNotNull())
    monthly = facts.groupBy(*SERIES, F.last_day("date").alias("month")).agg(F.avg("value").alias("value"))
    return monthly.join(broadcast_if_small(places.select("region_id", "zip_code", "metro")), "region_id")


def _array_median(sorted_values: F.Column) -> F.Column:
    """Median of a sorted, non-empty array (mean of the two middle values for an even size)."""
    n = F.size(sorted_values)
    lo = F.get(sorted_values, F.floor((n - 1) / 2).cast("int"))
    hi = F.get(sorted_values, F.floor(n / 2).cast("int"))
    return (lo + hi) / 2


def anomaly_flags(
    series: DataFrame,
    half_window: int = 6,
    level_ratio: float = 1.5,
    step_ratio: float = 1.25,
    settle_ratio: float = 1.05,
) -> DataFrame:
    """Months whose rent departs sharply from its series' usual level or trend.

    * ``level``: value <= 0, or value / local median outside
      [1 / level_ratio, level_ratio]; the local median covers ``half_window``
      months either side.
    * ``step``: the value moves by more than ``step_ratio`` from the previous
      month and the next month stays within ``settle_ratio`` of it, i.e. a
      lasting break in the trend rather than a single bad value.

    Columns: indicator_id, region_id, zip_code, metro, month, value, expected,
    ratio, kind.
    """
    by_month = Window.partitionBy(*SERIES).orderBy("month")
    local = by_month.rowsBetween(-half_window, half_window)
    s = series.select(
        "*",
        _array_median(F.array_sort(F.collect_list("value").over(local))).alias("expected"),
        F.lag("value").over(by_month).alias("_prev"),
        F.lead("value").over(by_month).alias("_next"),
    )
    ratio = F.when(F.col("expected") > 0, F.col("value") / F.col("expected"))
    level = (F.col("value") <= 0) | (ratio > level_ratio) | (ratio < 1 / level_ratio)
    s = s.select("*", ratio.alias("ratio"), F.coalesce(level, F.lit(False)).alias("_level"))
    s = s.select("*", F.coalesce(F.lag("_level").over(by_month), F.lit(False)).alias("_prev_level"))
    jump = F.col("value") / F.col("_prev")
    settle = F.col("_next") / F.col("value")
    step = (
        ~F.col("_prev_level") & (F.col("_prev") > 0) & (F.col("value") > 0)
        & ((jump > step_ratio) | (jump < 1 / step_ratio))
        & (settle < settle_ratio) & (settle > 1 / settle_ratio)
    )
    flagged = s.select(
        *series.columns,
        "expected",
        "ratio",
        F.when(F.col("_level"), F.lit("level")).when(step, F.lit("step")).alias("kind"),
    )
    return flagged.where(F.col("kind").isNotNull())


def monthly_metro_median(series: DataFrame) -> DataFrame:
    """(metro, month, median_value, n_obs): exact median of the monthly rents per metro."""
    rows = series.where(F.col("metro").isNotNull()).select("metro", "month", "value")
    return exact_median(rows, ["metro", "month"], "value")


#: Monthly spread of the log median assumed for a metro with too few months to measure it.
UNKNOWN_VOLATILITY = 0.02


def _month_index(c: F.Column) -> F.Column:
    return (F.year(c) * 12 + F.month(c) - 1).cast("double")


def forecast(monthly: DataFrame, horizon: int = 12, growth_months: int = 12) -> DataFrame:
    """The ``horizon`` months after the last of ``monthly``, per metro, from its own history.

    The forecast starts at the metro's latest monthly median and grows at the
    median 12-month log change of its last ``growth_months`` months.  A metro with less
    than 13 months, or whose data ended over a year before the others', keeps its
    latest median and has ``is_carried``.  The 95%
    band combines month-to-month volatility, which grows with the square root
    of the horizon, with the spread of the 12-month changes, scaled by the
    horizon.  Each metro's months form one bounded window partition (at most
    a few hundred rows).
    """
    m = monthly.where(F.col("median_value") > 0).select(
        "metro", _month_index(F.col("month")).alias("t"), F.log("median_value").alias("y")
    )
    w = Window.partitionBy("metro").orderBy("t")
    last = Window.partitionBy("metro")
    m = m.select(
        "metro", "t", "y",
        F.max("t").over(last).alias("t_last"),
        F.when(F.lag("t", 12).over(w) == F.col("t") - 12, F.col("y") - F.lag("y", 12).over(w)).alias("d12"),
        F.when(F.lag("t", 1).over(w) == F.col("t") - 1, F.col("y") - F.lag("y", 1).over(w)).alias("d1"),
    )
    recent = F.col("t") > F.col("t_last") - growth_months
    fit = m.groupBy("metro").agg(
        F.max("t_last").alias("t_last"),
        F.max_by("y", "t").alias("anchor"),
        F.median(F.when(recent, F.col("d12"))).alias("g12"),
        F.coalesce(F.stddev_samp(F.when(recent, F.col("d12"))), F.lit(0.0)).alias("s12"),
        F.coalesce(F.stddev_samp("d1"), F.lit(UNKNOWN_VOLATILITY)).alias("s1"),
        F.count(F.lit(1)).alias("n_months"),
    )
    end = F.broadcast(m.agg(F.max("t").alias("end")))
    fit = fit.crossJoin(end).withColumn("is_carried", F.col("g12").isNull() | (F.col("t_last") <= F.col("end") - 12))
    fit = fit.withColumn("g12", F.when(F.col("is_carried"), 0.0).otherwise(F.col("g12")))
    # h counts the months from the metro's own last one.
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_step")).withColumn(
        "t", F.col("end") + F.col("_step")
    ).withColumn("h", F.col("t") - F.col("t_last"))
    level = F.col("anchor") + F.col("g12") * F.col("h") / 12
    band = 1.96 * F.sqrt(
        F.col("h") * F.col("s1") * F.col("s1") + F.pow(F.col("h") / 12 * F.col("s12"), 2)
    )
    month = F.last_day(F.make_date(F.floor(F.col("t") / 12).cast("int"),
                                   (F.pmod(F.col("t"), F.lit(12.0)) + 1).cast("int"), F.lit(1)))
    return ahead.select(
        "metro",
        month.alias("month"),
        F.exp(level).alias("forecast_median"),
        F.exp(level - band).alias("lower"),
        F.exp(level + band).alias("upper"),
        (F.exp(F.col("g12")) - 1).alias("trend_per_year"),
        F.col("n_months").alias("n_months_fitted"),
        "is_carried",
    )


def score_forecast(forecasts: DataFrame, actual: DataFrame) -> DataFrame:
    """Forecasts against the medians that later arrived, per metro and month.

    (metro, month, forecast_median, actual_median, abs_pct_error, inside_band);
    only months with both a forecast and an actual median appear.
    """
    return forecasts.join(
        actual.select("metro", "month", F.col("median_value").alias("actual_median")),
        ["metro", "month"],
    ).select(
        "metro",
        "month",
        "forecast_median",
        "actual_median",
        F.abs(F.try_divide("forecast_median", "actual_median") - 1).alias("abs_pct_error"),
        F.col("actual_median").between(F.col("lower"), F.col("upper")).alias("inside_band"),
    )


def yearly_growth_paths(by_metro_year: DataFrame) -> DataFrame:
    """(metro, year, growth): log growth of each metro's yearly median over the previous year."""
    w = Window.partitionBy("metro").orderBy("year")
    return by_metro_year.select(
        "metro",
        "year",
        F.when(
            (F.lag("year").over(w) == F.col("year") - 1) & (F.lag("median_value").over(w) > 0)
            & (F.col("median_value") > 0),
            F.log(F.col("median_value") / F.lag("median_value").over(w)),
        ).alias("growth"),
    ).where(F.col("growth").isNotNull())


def yearly_metro_median(series: DataFrame) -> DataFrame:
    """(metro, year, median_value, n_obs) from the monthly series."""
    rows = series.where(F.col("metro").isNotNull()).select(
        "metro", F.year("month").alias("year"), "value"
    )
    return exact_median(rows, ["metro", "year"], "value")


def trajectory_clusters(paths: DataFrame, years: list[int], k: int = 4, seed: int = 17) -> DataFrame:
    """(metro, cluster, n_years, mean_growth): k-means over growth paths across ``years``.

    A year a metro lacks is filled with its own mean growth, so the path shape
    drives the grouping.
    """
    wide = paths.groupBy("metro").pivot("year", years).agg(F.first("growth"))
    stats = paths.groupBy("metro").agg(
        F.count(F.lit(1)).alias("n_years"), F.avg("growth").alias("mean_growth")
    )
    cols = [str(y) for y in years]
    filled = wide.join(stats, "metro").select(
        "metro", "n_years", "mean_growth",
        *[F.coalesce(F.col(f"`{c}`"), F.col("mean_growth")).alias("g" + c) for c in cols],
    )
    features = VectorAssembler(inputCols=["g" + c for c in cols], outputCol="features").transform(filled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    return model.transform(features).select("metro", F.col("cluster").cast("int"), "n_years", "mean_growth")


def growth_years(paths: DataFrame) -> list[int]:
    """The range of years present in the growth paths (one small aggregate)."""
    row = paths.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).first()
    if row is None or row["lo"] is None:
        return []
    return list(range(int(row["lo"]), int(row["hi"]) + 1))
