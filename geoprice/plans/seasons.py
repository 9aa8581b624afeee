"""The trend and the yearly pattern of monthly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoprice.plans.facts import SERIES, SERIES_WINDOW
from geoprice.plans.indexes import REPAIR_SERIES_SQL


def seasonally_adjusted(series: DataFrame) -> DataFrame:
    """(indicator_id, region_id, month, value, trend, adjusted), one row per row of ``series``.

    ``series`` has one row for every month of an indicator and region.  ``trend`` is the
    average of the twelve months around a row, the outermost two of the 13 weighing half, and
    null in the first and last six.  A calendar month's effect is the median of value - trend
    over the years, less the twelve medians' mean; ``adjusted`` is the value without it, and
    null in series under 24 months.  Every window holds one series at most, as long as the
    calendar, so rows are shuffled once.
    """
    order = Window.partitionBy(*SERIES_WINDOW).orderBy("month")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    yearly = Window.partitionBy(*SERIES_WINDOW, "_season")
    wide, narrow = order.rowsBetween(-6, 6), order.rowsBetween(-5, 5)
    trend = F.when(F.count("value").over(wide) == 13, (F.sum("value").over(wide) + F.sum("value").over(narrow)) / 24)
    rows = series.select(*SERIES, "month", "value", F.month("month").alias("_season"), trend.alias("trend"))
    rows = rows.withColumn("_usual", F.median(F.col("value") - F.col("trend")).over(yearly))
    # The first twelve rows have each calendar month once.
    rows = rows.withColumn("_first", F.when(F.row_number().over(order) <= 12, F.col("_usual")))
    effect = F.when(F.count("value").over(whole) >= 24, F.col("_usual") - F.avg("_first").over(whole))
    return rows.withColumn("adjusted", F.col("value") - effect).select(*SERIES, "month", "value", "trend", "adjusted")


# Reference SQL (DuckDB dialect) over the raw tables as views.

REMOVE_SEASONALITY_SQL = "WITH series AS (" + REPAIR_SERIES_SQL + """),
trends AS (
  SELECT indicator_id, region_id, month, value, count(*) OVER (PARTITION BY indicator_id, region_id) AS n,
         CASE WHEN count(*) OVER wide = 13 THEN (sum(value) OVER wide + sum(value) OVER narrow) / 24 END AS trend
  FROM series WINDOW
    wide AS (PARTITION BY indicator_id, region_id ORDER BY month ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING),
    narrow AS (PARTITION BY indicator_id, region_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)),
usual AS (
  SELECT indicator_id, region_id, month(month) AS season, median(value - trend) AS usual
  FROM trends WHERE n >= 24 GROUP BY 1, 2, 3),
effects AS (SELECT *, usual - avg(usual) OVER (PARTITION BY indicator_id, region_id) AS effect FROM usual)
SELECT t.indicator_id, t.region_id, month, value, trend, value - effect AS adjusted
FROM trends t LEFT JOIN effects e
  ON e.indicator_id = t.indicator_id AND e.region_id = t.region_id AND e.season = month(t.month)"""
