"""Rent and home-value reports: medians by place and period, growth, rankings, changes.

All medians are exact and skew-safe (``operators.median.exact_median``); the
approximate variants use a mergeable sketch with bounded memory per group.
Reports derived from the per-metro yearly medians (growth, rankings, changes)
work on that small table, so their windows never touch the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoprice.operators.median import approx_quantiles, exact_median
from geoprice.plans.prices import HOME_VALUES, PRICES_WITH, RENTALS, in_category


def _valued(prices: DataFrame, category: str, *keys: str) -> DataFrame:
    rows = in_category(prices, category).where(F.col("value").isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows


# Place levels and the keys that identify a place at each: county and city
# names repeat across states, so they are grouped together with the state.
LEVEL_KEYS = {
    "metro": ["metro"],
    "state": ["state"],
    "county": ["state", "county"],
    "city": ["state", "city"],
    "zip_code": ["zip_code"],
}

# Periods: the column a date is reduced to.
PERIODS = {
    "year": lambda c: F.year(c).alias("year"),
    "month": lambda c: F.last_day(c).alias("month"),
    "all": None,
}


def median_by(
    prices: DataFrame,
    level: str = "metro",
    period: str = "year",
    category: str = RENTALS,
) -> DataFrame:
    """Exact median and count of values per place and period within one category.

    ``level`` is metro, state, county, city or zip_code; ``period`` is year,
    month (last day of the month) or all.  Rows whose value or place key is
    null are ignored.
    """
    keys = LEVEL_KEYS[level]
    period_col = PERIODS[period]
    rows = _valued(prices, category, *keys)
    cols = [*keys] + ([period_col(F.col("date"))] if period_col is not None else [])
    group = keys + ([period] if period_col is not None else [])
    return exact_median(rows.select(*cols, "value"), group, "value")


def median_by_metro_year(prices: DataFrame, category: str = RENTALS) -> DataFrame:
    """(metro, year, median_value, n_obs) over one category; null metro or value ignored."""
    return median_by(prices, "metro", "year", category)


def median_rent_by_metro(prices: DataFrame) -> DataFrame:
    """Median rent per metro and calendar year: the dashboard's headline figure."""
    return median_by_metro_year(prices, RENTALS)


def median_home_value_by_metro(prices: DataFrame) -> DataFrame:
    """Median home value per metro and calendar year, over the large home-value rows."""
    return median_by_metro_year(prices, HOME_VALUES)


def approx_median_home_value_by_metro(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(metro, year, approx_median, n_obs): a sketch median with rank error <= n / accuracy."""
    rows = _valued(prices, HOME_VALUES, "metro").select(
        "metro", F.year("date").alias("year"), "value"
    )
    return approx_quantiles(rows, ["metro", "year"], "value", {"approx_median": 0.5},
                            accuracy=accuracy).select("metro", "year", "approx_median", "n_obs")


def approx_rent_quantiles_by_state(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(state, n_obs, p10, p50, p90) of rents per state from a sketch."""
    rows = _valued(prices, RENTALS, "state").select("state", "value")
    return approx_quantiles(rows, ["state"], "value", {"p10": 0.1, "p50": 0.5, "p90": 0.9},
                            accuracy=accuracy)


def national_rent_trend(prices: DataFrame) -> DataFrame:
    """(year, median_value, n_obs): country-wide median rent per year; metro may be null."""
    rows = _valued(prices, RENTALS).select(F.year("date").alias("year"), "value")
    return exact_median(rows, ["year"], "value")


def monthly_median_rent_by_state(prices: DataFrame) -> DataFrame:
    """(state, month, median_value, n_obs); month is the last day of the date's month."""
    return median_by(prices, "state", "month")


def state_rent_summary(prices: DataFrame) -> DataFrame:
    """(state, n_obs, n_zips, median_value): volume and median rent per state over all years."""
    rows = _valued(prices, RENTALS, "state")
    med = exact_median(rows.select("state", "value"), ["state"], "value")
    zips = rows.groupBy("state").agg(F.count_distinct("zip_code").alias("n_zips"))
    return med.join(zips, "state", "inner").select("state", "n_obs", "n_zips", "median_value")


def median_rent_by_county(prices: DataFrame) -> DataFrame:
    """(state, county, year, median_value, n_obs): county names repeat across states, so both key."""
    return median_by(prices, "county", "year")


def metro_rent_summary(prices: DataFrame) -> DataFrame:
    """(metro, n_obs, n_zips, first_year, last_year, median_value): volume and median rent per metro."""
    rows = _valued(prices, RENTALS, "metro")
    med = exact_median(rows.select("metro", "value"), ["metro"], "value")
    extra = rows.groupBy("metro").agg(
        F.count_distinct("zip_code").alias("n_zips"),
        F.min(F.year("date")).alias("first_year"),
        F.max(F.year("date")).alias("last_year"),
    )
    return med.join(extra, "metro").select(
        "metro", "n_obs", "n_zips", "first_year", "last_year", "median_value"
    )


def rent_growth(by_metro: DataFrame) -> DataFrame:
    """Year-on-year growth of each metro's median and its change; a gap year breaks the chain."""
    w = Window.partitionBy("metro").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_med = F.lag("median_value").over(w)
    with_growth = by_metro.select(
        "metro",
        "year",
        "median_value",
        F.when(
            (prev_year == F.col("year") - 1) & (prev_med != 0),
            F.col("median_value") / prev_med - 1,
        ).alias("growth"),
    )
    return with_growth.select(
        "metro",
        "year",
        "median_value",
        "growth",
        F.when(
            F.lag("year").over(w) == F.col("year") - 1,
            F.col("growth") - F.lag("growth").over(w),
        ).alias("acceleration"),
    )


def top_metros_by_rent(by_metro: DataFrame, k: int = 10) -> DataFrame:
    """(year, rank, metro, median_value): the k most expensive metros per year, ties by name."""
    w = Window.partitionBy("year").orderBy(F.col("median_value").desc(), F.col("metro").asc())
    return (
        by_metro.select("year", "metro", "median_value", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("year", "rank", "metro", "median_value")
    )


def rent_change(by_metro: DataFrame) -> DataFrame:
    """Change of each metro's median from its first year to its last."""
    agg = by_metro.groupBy("metro").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("median_value", "year").alias("first_median"),
        F.max_by("median_value", "year").alias("last_median"),
    )
    abs_change = F.col("last_median") - F.col("first_median")
    return agg.select(
        "metro",
        "first_year",
        "last_year",
        "first_median",
        "last_median",
        abs_change.alias("abs_change"),
        F.when(F.col("first_median") != 0, abs_change / F.col("first_median")).alias("rel_change"),
    )


def rent_to_value_ratio(prices: DataFrame) -> DataFrame:
    """(zip_code, year, median_rent, median_home_value, price_to_rent) per zip and year."""
    rows = (
        prices.where(F.col("value").isNotNull() & F.col("zip_code").isNotNull())
        .where(F.col("category").isin(RENTALS, HOME_VALUES))
        .select("zip_code", F.year("date").alias("year"), "category", "value")
    )
    med = exact_median(rows, ["zip_code", "year", "category"], "value")
    wide = med.groupBy("zip_code", "year").agg(
        F.max(F.when(F.col("category") == RENTALS, F.col("median_value"))).alias("median_rent"),
        F.max(F.when(F.col("category") == HOME_VALUES, F.col("median_value"))).alias("median_home_value"),
    )
    return wide.where(
        F.col("median_rent").isNotNull()
        & F.col("median_home_value").isNotNull()
        & (F.col("median_rent") > 0)
    ).select(
        "zip_code",
        "year",
        "median_rent",
        "median_home_value",
        (F.col("median_home_value") / (F.col("median_rent") * 12)).alias("price_to_rent"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the exact reports return, over
# the raw tables as views.

_METRO_YEAR_CTE = """,
by_metro AS (
  SELECT metro, CAST(year(date) AS INTEGER) AS year, median(value) AS median_value,
         count(value) AS n_obs
  FROM prices WHERE category = 'Rentals' AND value IS NOT NULL AND metro IS NOT NULL
  GROUP BY 1, 2)"""

MEDIAN_RENT_BY_METRO_SQL = PRICES_WITH + _METRO_YEAR_CTE + "\nSELECT * FROM by_metro"

MEDIAN_HOME_VALUE_BY_METRO_SQL = PRICES_WITH + """
SELECT metro, CAST(year(date) AS INTEGER) AS year, median(value) AS median_value,
       count(value) AS n_obs
FROM prices WHERE category = 'Home values' AND value IS NOT NULL AND metro IS NOT NULL
GROUP BY 1, 2"""

NATIONAL_RENT_TREND_SQL = PRICES_WITH + """
SELECT CAST(year(date) AS INTEGER) AS year, median(value) AS median_value, count(value) AS n_obs
FROM prices WHERE category = 'Rentals' AND value IS NOT NULL GROUP BY 1"""

MONTHLY_MEDIAN_RENT_BY_STATE_SQL = PRICES_WITH + """
SELECT state, last_day(date) AS month, median(value) AS median_value, count(value) AS n_obs
FROM prices WHERE category = 'Rentals' AND value IS NOT NULL AND state IS NOT NULL
GROUP BY 1, 2"""

STATE_RENT_SUMMARY_SQL = PRICES_WITH + """
SELECT state, count(value) AS n_obs, count(DISTINCT zip_code) AS n_zips,
       median(value) AS median_value
FROM prices WHERE category = 'Rentals' AND value IS NOT NULL AND state IS NOT NULL
GROUP BY 1"""

RENT_GROWTH_SQL = PRICES_WITH + _METRO_YEAR_CTE + """,
g AS (
  SELECT metro, year, median_value,
         CASE WHEN lag(year) OVER w = year - 1 AND lag(median_value) OVER w <> 0
              THEN median_value / lag(median_value) OVER w - 1 END AS growth
  FROM by_metro WINDOW w AS (PARTITION BY metro ORDER BY year))
SELECT metro, year, median_value, growth,
       CASE WHEN lag(year) OVER w = year - 1 THEN growth - lag(growth) OVER w END AS acceleration
FROM g WINDOW w AS (PARTITION BY metro ORDER BY year)"""

TOP_METROS_BY_RENT_SQL = PRICES_WITH + _METRO_YEAR_CTE + """
SELECT year, rank, metro, median_value FROM (
  SELECT year, metro, median_value,
         CAST(row_number() OVER (PARTITION BY year ORDER BY median_value DESC, metro) AS INTEGER)
           AS rank
  FROM by_metro) WHERE rank <= 10"""

RENT_CHANGE_SQL = PRICES_WITH + _METRO_YEAR_CTE + """
SELECT metro, first_year, last_year, first_median, last_median,
       last_median - first_median AS abs_change,
       CASE WHEN first_median <> 0 THEN (last_median - first_median) / first_median END
         AS rel_change
FROM (SELECT metro, min(year) AS first_year, max(year) AS last_year,
             arg_min(median_value, year) AS first_median,
             arg_max(median_value, year) AS last_median
      FROM by_metro GROUP BY metro)"""

RENT_TO_VALUE_RATIO_SQL = PRICES_WITH + """,
m AS (
  SELECT zip_code, CAST(year(date) AS INTEGER) AS year,
         median(value) FILTER (WHERE category = 'Rentals') AS median_rent,
         median(value) FILTER (WHERE category = 'Home values') AS median_home_value
  FROM prices WHERE value IS NOT NULL AND zip_code IS NOT NULL GROUP BY 1, 2)
SELECT zip_code, year, median_rent, median_home_value,
       median_home_value / (12 * median_rent) AS price_to_rent
FROM m WHERE median_rent IS NOT NULL AND median_home_value IS NOT NULL AND median_rent > 0"""

MEDIAN_RENT_BY_COUNTY_SQL = PRICES_WITH + """
SELECT state, county, CAST(year(date) AS INTEGER) AS year, median(value) AS median_value,
       count(value) AS n_obs
FROM prices
WHERE category = 'Rentals' AND value IS NOT NULL AND state IS NOT NULL AND county IS NOT NULL
GROUP BY 1, 2, 3"""

METRO_RENT_SUMMARY_SQL = PRICES_WITH + """
SELECT metro, count(value) AS n_obs, count(DISTINCT zip_code) AS n_zips,
       CAST(min(year(date)) AS INTEGER) AS first_year, CAST(max(year(date)) AS INTEGER) AS last_year,
       median(value) AS median_value
FROM prices WHERE category = 'Rentals' AND value IS NOT NULL AND metro IS NOT NULL
GROUP BY 1"""

MEDIAN_RENT_BY_ZIP_SQL = PRICES_WITH + """
SELECT zip_code, CAST(year(date) AS INTEGER) AS year, median(value) AS median_value,
       count(value) AS n_obs
FROM prices WHERE category = 'Rentals' AND value IS NOT NULL AND zip_code IS NOT NULL
GROUP BY 1, 2"""

HOME_VALUE_GROWTH_SQL = PRICES_WITH + """,
by_metro AS (
  SELECT metro, CAST(year(date) AS INTEGER) AS year, median(value) AS median_value
  FROM prices WHERE category = 'Home values' AND value IS NOT NULL AND metro IS NOT NULL
  GROUP BY 1, 2),
g AS (
  SELECT metro, year, median_value,
         CASE WHEN lag(year) OVER w = year - 1 AND lag(median_value) OVER w <> 0
              THEN median_value / lag(median_value) OVER w - 1 END AS growth
  FROM by_metro WINDOW w AS (PARTITION BY metro ORDER BY year))
SELECT metro, year, median_value, growth,
       CASE WHEN lag(year) OVER w = year - 1 THEN growth - lag(growth) OVER w END AS acceleration
FROM g WINDOW w AS (PARTITION BY metro ORDER BY year)"""

MEDIAN_RENT_BY_CITY_SQL = PRICES_WITH + """
SELECT state, city, CAST(year(date) AS INTEGER) AS year, median(value) AS median_value,
       count(value) AS n_obs
FROM prices
WHERE category = 'Rentals' AND value IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
GROUP BY 1, 2, 3"""
