"""Price indexes from matched series, after repairing misplaced values.

Medians of all values move when the feed begins or stops to cover a region.  An index
chains the monthly changes of series that are present in both months instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoprice.operators.joins import broadcast_if_small
from geoprice.operators.median import exact_median
from geoprice.plans.facts import SERIES, SERIES_WINDOW
from geoprice.plans.history import REGULAR_MONTHLY_SERIES_SQL
from geoprice.plans.prices import HOME_VALUES, RENTALS

#: Falls and indexes that differ by less than this share are equal.
EQUAL = 1e-9


def _month_number(month: str) -> F.Column:
    return F.year(month) * 12 + F.month(month)


def repaired_series(series: DataFrame, factor: float = 10.0, reach: int = 6) -> DataFrame:
    """``series`` with values repaired that are ``factor`` times too large or too small.

    ``series`` has one row for every month of an indicator and region.  A value is compared
    with the median of up to ``reach`` months on either side.  A wrong one is put on the
    straight line between the nearest right ones, or takes the value of the only one.
    Returns the series' key, ``month``, ``value``, ``original`` and ``is_repaired``.  The
    windows hold one series, which is as long as the calendar at most.

    A series whose largest value is at most ``factor`` times its smallest has no wrong one.
    Most are like that, and only the others go through the windows.
    """
    low, high = F.min("value"), F.max("value")
    wide = series.groupBy(*SERIES).agg(low.alias("_low"), high.alias("_high")).where(
        (F.col("_low") <= 0) | (F.col("_high") > factor * F.col("_low")) | (F.col("_high") / factor > F.col("_low"))
    ).select(*SERIES).hint("shuffle_hash")
    even = series.join(wide, SERIES, "left_anti").select(
        *SERIES, "month", "value", F.col("value").alias("original"), F.lit(False).alias("is_repaired"))
    return even.unionByName(_repaired(series.join(wide, SERIES, "left_semi"), factor, reach))


def _repaired(series: DataFrame, factor: float, reach: int) -> DataFrame:
    order = Window.partitionBy(*SERIES_WINDOW).orderBy("month")
    steps = range(1, reach + 1)
    near = [F.lag("value", i).over(order) for i in steps] + [F.lead("value", i).over(order) for i in steps]
    rows = series.select(*SERIES, "month", "value", *[v.alias(f"_near{i}") for i, v in enumerate(near)])
    near = [F.col(f"_near{i}") for i in range(len(near))]
    around = F.sort_array(F.array_compact(F.array(*near)))
    n = F.size(around)
    level = (F.get(around, F.floor((n - 1) / 2).cast("int")) + F.get(around, F.floor(n / 2).cast("int"))) / 2
    wrong = (level > 0) & ((F.col("value") > factor * level) | (F.col("value") < level / factor))
    # Only a value far from one of its neighbours can be far from their median, which takes a sort.
    far = (F.col("value") > factor * F.least(*near)) | (F.col("value") < F.greatest(*near) / factor)
    rows = rows.select(*SERIES, "month", "value", F.when(far, F.coalesce(wrong, F.lit(False))).otherwise(False).alias("_wrong"))
    rows = rows.withColumn("_right", F.when(~F.col("_wrong"), F.struct(_month_number("month").alias("at"), "value")))
    nearest = "{}(_right) IGNORE NULLS OVER (PARTITION BY region_id, indicator_id ORDER BY month)"
    rows = rows.select(*SERIES, "month", "value", "_wrong", F.expr(nearest.format("lag")).alias("_a"), F.expr(nearest.format("lead")).alias("_b"))
    between = F.col("_a.value") + (F.col("_b.value") - F.col("_a.value")) * (_month_number("month") - F.col("_a.at")) / (F.col("_b.at") - F.col("_a.at"))
    mended = F.when(F.col("_wrong"), F.coalesce(between, F.col("_a.value"), F.col("_b.value")))
    return rows.select(*SERIES, "month", F.coalesce(mended, "value").alias("value"), F.col("value").alias("original"), mended.isNotNull().alias("is_repaired"))


def price_index(
    series: DataFrame, places: DataFrame, indicators: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows.checkpoint()
) -> DataFrame:
    """(category, metro, month, n_series, change, index, base_month) of rents and home values.

    ``change`` is the median change of the series that have a value above 0 in this month
    and the one before, and ``index`` chains it.  A month without such a series starts
    anew at 100 and is the ``base_month`` of those after it.  ``places`` has one row per
    region.  The last window holds one metro's months.  ``keep`` stores the series' changes,
    which are read several times.
    """
    group = ["category", "metro", "month"]
    kinds = F.broadcast(indicators.where(F.col("category").isin(RENTALS, HOME_VALUES)).select("indicator_id", "category"))
    places = broadcast_if_small(places.where("metro IS NOT NULL").select("region_id", "metro"))
    order = Window.partitionBy(*SERIES_WINDOW).orderBy("month")
    rows = series.where("value > 0").join(kinds, "indicator_id").withColumns({
        "_last": F.lag("value").over(order), "_since": _month_number("month") - F.lag(_month_number("month")).over(order),
    })
    rows = keep(rows.join(places, "region_id").select(*group, F.when(F.col("_since") == 1, F.col("value") / F.col("_last")).alias("ratio")))
    changes = exact_median(rows, group, "ratio", out="change", count_out="n_series")
    months = rows.select(*group).distinct().join(changes, group, "left")
    metro = Window.partitionBy("category", "metro")
    so_far = metro.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    months = months.withColumn("_run", F.count_if(F.col("change").isNull()).over(so_far))
    run = Window.partitionBy("category", "metro", "_run").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        *group, F.coalesce("n_series", F.lit(0).cast("long")).alias("n_series"), "change",
        (100 * F.product(F.coalesce("change", F.lit(1.0))).over(run)).alias("index"), F.min("month").over(run).alias("base_month"),
    )


def worst_falls(index: DataFrame) -> DataFrame:
    """(metro, fall, peak_month, trough_month, recovered_month) of one category's price index.

    ``fall`` is the largest loss from any month to a later one with the same base month,
    and ``recovered_month`` the first after it with an index as high as at the peak, if
    any.  Without a loss the fall is 0 and the months are null.
    """
    months = index.select("metro", "base_month", "month", "index")
    earlier = Window.partitionBy("metro", "base_month").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    lows = months.withColumn("lost", F.col("index") / F.max("index").over(earlier) - 1)
    worst = lows.groupBy("metro").agg(F.least(F.min("lost"), F.lit(0.0)).alias("fall")).withColumn("fall", F.when(F.col("fall") < -EQUAL, F.col("fall")).otherwise(0.0))
    troughs = lows.join(worst.where("fall < 0"), "metro").where(F.col("lost") <= F.col("fall") + EQUAL).select(
        "metro", "base_month", "fall", F.col("month").alias("trough_month"), F.col("index").alias("low"))
    peaks = months.withColumnsRenamed({"month": "peak_month", "index": "high"})
    pairs = troughs.join(peaks, ["metro", "base_month"]).where(
        (F.col("peak_month") < F.col("trough_month")) & (F.col("low") / F.col("high") - 1 <= F.col("fall") + EQUAL))
    first = pairs.groupBy("metro").agg(F.min(F.struct("peak_month", "trough_month", "base_month", "high")).alias("pair")).select("metro", "pair.*")
    again = months.join(first, ["metro", "base_month"]).where((F.col("month") > F.col("trough_month")) & (F.col("index") >= F.col("high") * (1 - EQUAL)))
    again = again.groupBy("metro").agg(F.min("month").alias("recovered_month"))
    return worst.join(first, "metro", "left").join(again, "metro", "left").select("metro", "fall", "peak_month", "trough_month", "recovered_month")


# Reference SQL (DuckDB dialect) over the raw tables as views.

REPAIR_SERIES_SQL = "WITH monthly AS (" + REGULAR_MONTHLY_SERIES_SQL + """),
levels AS (
  SELECT indicator_id, region_id, month, value, median(value) OVER (
    PARTITION BY indicator_id, region_id ORDER BY month ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING EXCLUDE CURRENT ROW) AS level
  FROM monthly),
flags AS (
  SELECT *, coalesce(level > 0 AND (value > 10 * level OR value < level / 10), false) AS wrong,
         row_number() OVER (PARTITION BY indicator_id, region_id ORDER BY month) AS n
  FROM levels),
rights AS (SELECT * FROM flags WHERE NOT wrong),
ends AS (
  SELECT f.*, a.value AS va, a.n AS na, b.value AS vb, b.n AS nb FROM flags f
  ASOF LEFT JOIN rights a ON a.indicator_id = f.indicator_id AND a.region_id = f.region_id AND a.n < f.n
  ASOF LEFT JOIN rights b ON b.indicator_id = f.indicator_id AND b.region_id = f.region_id AND b.n > f.n
  WHERE f.wrong),
mended AS (
  SELECT indicator_id, region_id, month, coalesce(va + (vb - va) * (n - na) / (nb - na), va, vb) AS mended FROM ends)
SELECT indicator_id, region_id, month, coalesce(mended, value) AS value, value AS original, mended IS NOT NULL AS is_repaired
FROM flags LEFT JOIN mended USING (indicator_id, region_id, month)"""
