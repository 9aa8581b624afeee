"""The wide price table: every fact with its place columns and indicator name and category.

The facts are the large side and are never shuffled for the indicator join:
the indicator table has a fixed, small number of rows and is broadcast.  The
geo table grows with the regions, so it is counted first and broadcast only
when small; otherwise the planner uses a sort-merge join, with adaptive skew
splitting for a hot region.  A category filter on the
result reaches the indicator scan, so rental queries drop the other facts at the
first join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoprice.operators.joins import broadcast_if_small
from geoprice.plans.geo import GEO_WITH

RENTALS = "Rentals"
HOME_VALUES = "Home values"

PRICE_COLUMNS = [
    "indicator_id", "region_id", "date", "value",
    "zip_code", "state", "county", "city", "metro", "population", "density",
    "indicator", "category",
]


def build_prices(
    observations: DataFrame,
    geo: DataFrame,
    indicators: DataFrame,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Inner joins of the facts to indicators and geo; a region with several geo rows repeats its facts.

    ``carry`` names extra fact columns to keep after the price columns (e.g. a
    row id).  The geo table is broadcast only after its size is checked.
    """
    ind = F.broadcast(indicators.select("indicator_id", "indicator", "category"))
    return (
        observations.join(ind, "indicator_id", "inner")
        .join(broadcast_if_small(geo), "region_id", "inner")
        .select(*PRICE_COLUMNS, *carry)
    )


def in_category(prices: DataFrame, category: str) -> DataFrame:
    """Rows of one indicator category, by exact match."""
    return prices.where(F.col("category") == category)


def rentals(prices: DataFrame) -> DataFrame:
    return in_category(prices, RENTALS)


def home_values(prices: DataFrame) -> DataFrame:
    return in_category(prices, HOME_VALUES)


# Reference SQL (DuckDB dialect) for the price table, over the raw tables as views.
PRICES_CTE = """
prices AS (
  SELECT o.indicator_id, o.region_id, o.date, o.value, g.zip_code, g.state, g.county, g.city,
         g.metro, g.population, g.density, i.indicator, i.category
  FROM observations o JOIN indicators i USING (indicator_id) JOIN geo g USING (region_id))"""

PRICES_WITH = GEO_WITH + "," + PRICES_CTE

BUILD_PRICES_SQL = PRICES_WITH + "\nSELECT * FROM prices"

EXPORT_RENTALS_SQL = PRICES_WITH + "\nSELECT * FROM prices WHERE category = 'Rentals'"
