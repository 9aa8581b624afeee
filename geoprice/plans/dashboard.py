"""Tables for the rent dashboard: every place level at once, bedroom counts, and estimates per zip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoprice.operators.median import exact_median
from geoprice.operators.nearest import nearest_places
from geoprice.plans.facts import MERGE_VALUE_UPDATES_SQL
from geoprice.plans.geo import BUILD_GEO_ONE_METRO_SQL, zip_text
from geoprice.plans.prices import PRICES_WITH, rentals

#: Weight of the wider group's mean, in zips, when a narrower group's is taken.
PRIOR_ZIPS = 2.0


def _valued_rentals(prices: DataFrame) -> DataFrame:
    return rentals(prices).where(F.col("value").isNotNull() & ~F.isnan("value"))


def rent_by_bedrooms(prices: DataFrame, bedrooms: DataFrame) -> DataFrame:
    """(metro, year, bedrooms, median_value, n_obs); ``bedrooms`` has one row per indicator."""
    sizes = F.broadcast(bedrooms.where("bedrooms IS NOT NULL").select("indicator_id", "bedrooms"))
    rows = _valued_rentals(prices).where("metro IS NOT NULL").join(sizes, "indicator_id")
    return exact_median(rows.select("metro", F.year("date").alias("year"), "bedrooms", "value"), ["metro", "year", "bedrooms"], "value")


def rent_dashboard(prices: DataFrame) -> DataFrame:
    """Monthly median rent and its growth over twelve months, per place of every level.

    ``prices`` has one row per fact.  County and city names repeat across states, so
    they go with their state; a row without a place counts at its other levels only.
    """
    def place(level: str, name: str | Column, state: Column = F.lit("")) -> Column:
        name = F.col(name) if isinstance(name, str) else name
        return F.struct(F.lit(level).alias("level"), state.alias("state"), name.alias("place"))

    state = F.col("state")
    places = F.array(
        place("nation", F.lit("US")), place("metro", "metro"), place("zip", "zip_code"),
        place("state", "state", state), place("county", "county", state), place("city", "city", state),
    )
    rows = _valued_rentals(prices).select(F.last_day("date").alias("month"), "value", F.inline(places))
    rows = rows.where("place IS NOT NULL AND state IS NOT NULL")
    medians = exact_median(rows, ["level", "state", "place", "month"], "value")
    number = F.year("month") * 12 + F.month("month")
    year_before = F.max("median_value").over(Window.partitionBy("level", "state", "place").orderBy(number).rangeBetween(-12, -12))
    return medians.select(
        "level", F.when(F.col("level").isin("state", "county", "city"), state).alias("state"), "place", "month",
        "median_value", "n_obs", F.when(year_before != 0, F.col("median_value") / year_before - 1).alias("growth"),
    )


def zip_rent_estimates(prices: DataFrame, geo: DataFrame) -> DataFrame:
    """(zip_code, year, observed, estimate) for every zip of ``geo`` in the rental facts' latest year.

    An estimate starts from the mean log rent of all other zips and moves towards that of
    other zips of like density and population, then of the same state, metro and county,
    the more of them there are.  A zip's own rents are taken out of every mean.  Without
    any other zip's rent the estimate is 1.
    """
    rows = _valued_rentals(prices).withColumn("year", F.year("date"))
    latest = F.broadcast(rows.agg(F.max("year").alias("year")))
    seen = exact_median(rows.join(latest, "year").where("zip_code IS NOT NULL"), ["zip_code"], "value", out="observed")
    size = lambda c: F.coalesce(F.when(F.col(c) > 0, F.floor(2 * F.log10(c))).cast("int"), F.lit(-99))
    zips = geo.where("zip_code IS NOT NULL").groupBy("zip_code").agg(
        *(F.min(c).alias(c) for c in ("state", "metro", "county", "population", "density"))
    ).join(seen.select("zip_code", "observed"), "zip_code", "left")
    zips = zips.withColumn("_y", F.when((F.col("observed") > 0) & (F.col("observed") < float("inf")), F.log("observed"))).checkpoint()
    own, own_n = F.coalesce("_y", F.lit(0.0)), F.col("_y").isNotNull().cast("int")
    zips = zips.withColumns({"_density": size("density"), "_population": size("population")})
    total = F.broadcast(zips.agg(F.coalesce(F.sum("_y"), F.lit(0.0)).alias("_sum"), F.count("_y").alias("_n")))
    out = zips.crossJoin(total).withColumn(
        "_mean", F.when(F.col("_n") > own_n, (F.col("_sum") - own) / (F.col("_n") - own_n)).otherwise(0.0)
    ).drop("_sum", "_n")
    for keys in (["_density", "_population"], ["state"], ["metro"], ["state", "county"]):
        sums = zips.where("_y IS NOT NULL").groupBy(*keys).agg(F.sum("_y").alias("_sum"), F.count("_y").alias("_n"))
        others = F.coalesce(F.col("_n") - own_n, F.lit(0))
        towards = F.coalesce(F.col("_sum") - own, F.lit(0.0)) + PRIOR_ZIPS * F.col("_mean")
        mean = F.when(others > 0, towards / (others + PRIOR_ZIPS)).otherwise(F.col("_mean"))
        out = out.join(sums, keys, "left").withColumn("_mean", mean).drop("_sum", "_n")
    return out.crossJoin(latest).select("zip_code", "year", "observed", F.exp("_mean").alias("estimate"))


def rents_beside_neighbours(estimates: DataFrame, zip_lookup: DataFrame, k: int = 10) -> DataFrame:
    """(zip_code, year, observed, neighbour_median, ratio): each zip's rent beside that of the nearest ``k``.

    Zips without an observed rent or a place on the map are left out, as neighbours too.
    """
    at = F.broadcast(zip_lookup.select(zip_text("zip").alias("zip_code"), "lat", "lng"))
    on_map = (F.abs("lat") < float("inf")) & (F.abs("lng") < float("inf"))
    zips = estimates.where("observed IS NOT NULL").select("zip_code", "year", "observed").join(at, "zip_code").where(on_map).checkpoint()
    rents = zips.select(F.col("zip_code").alias("neighbour"), F.col("observed").alias("rent"))
    medians = nearest_places(zips, "zip_code", k).join(rents, "neighbour").groupBy("zip_code").agg(F.median("rent").alias("neighbour_median"))
    ratio = F.when(F.col("neighbour_median") != 0, F.col("observed") / F.col("neighbour_median"))
    return zips.join(medians, "zip_code", "left").select("zip_code", "year", "observed", "neighbour_median", ratio.alias("ratio"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables as views.

RENT_BY_BEDROOMS_SQL = PRICES_WITH + """
SELECT metro, CAST(year(date) AS INTEGER) AS year, bedrooms, median(value) AS median_value, count(*) AS n_obs
FROM prices JOIN indicator_bedrooms USING (indicator_id)
WHERE category = 'Rentals' AND value IS NOT NULL AND NOT isnan(value) AND metro IS NOT NULL AND bedrooms IS NOT NULL
GROUP BY 1, 2, 3"""

RENT_DASHBOARD_SQL = "WITH merged AS (" + MERGE_VALUE_UPDATES_SQL + "),\nplaces AS (" + BUILD_GEO_ONE_METRO_SQL + """),
rents AS (
  SELECT p.*, last_day(m.date) AS month, m.value
  FROM merged m JOIN places p USING (region_id) JOIN indicators i USING (indicator_id)
  WHERE i.category = 'Rentals' AND m.value IS NOT NULL AND NOT isnan(m.value)),
levels AS (
  SELECT 'nation' AS level, NULL AS state, 'US' AS place, month, value FROM rents
  UNION ALL SELECT 'metro', NULL, metro, month, value FROM rents
  UNION ALL SELECT 'zip', NULL, zip_code, month, value FROM rents
  UNION ALL SELECT 'state', state, state, month, value FROM rents WHERE state IS NOT NULL
  UNION ALL SELECT 'county', state, county, month, value FROM rents WHERE state IS NOT NULL
  UNION ALL SELECT 'city', state, city, month, value FROM rents WHERE state IS NOT NULL),
medians AS (
  SELECT level, state, place, month, median(value) AS median_value, count(*) AS n_obs
  FROM levels WHERE place IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT m.*, CASE WHEN p.median_value <> 0 THEN m.median_value / p.median_value - 1 END AS growth
FROM medians m LEFT JOIN medians p
  ON p.level = m.level AND p.place = m.place AND p.state IS NOT DISTINCT FROM m.state
 AND datediff('month', p.month, m.month) = 12"""
