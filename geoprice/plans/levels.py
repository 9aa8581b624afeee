"""Places beyond the zip codes: their names' spelling, and their figures beside those of their zips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoprice.functions.regions import county_token, state_token, zip_code
from geoprice.operators.joins import broadcast_if_small
from geoprice.operators.matching import first_match, terms
from geoprice.operators.median import ranked_median
from geoprice.operators.spelling import nearest_spellings
from geoprice.plans.geo import (
    BUILD_GEO_ONE_METRO_SQL, FIELDS_CTE, REGION_TOKENS_CTE, city_vocabulary, distinct_regions, metro_vocabulary, with_tokens,
)
from geoprice.plans.indexes import REPAIR_SERIES_SQL


def unknown_names(regions: DataFrame, city_names: DataFrame, metro_names: DataFrame) -> DataFrame:
    """(token, suggestion, distance, n_regions): place names that no vocabulary has, and the nearest that one has.

    A token is unknown if it holds no zip code, state or county and is no city or metro.
    Suggestions differ from it in one or two characters, and case counts; equally near names
    have a row each.  Without any, ``suggestion`` and ``distance`` are null.
    """
    known = terms(city_vocabulary(city_names).unionByName(metro_vocabulary(metro_names)), "term").where("term <> ''")
    alone = F.array("token")
    tokens = (
        with_tokens(regions).select("region_id", F.explode("tokens").alias("token")).where("token <> ''")
        .where(zip_code("token").isNull() & state_token(alone).isNull() & county_token(alone).isNull())
        .join(F.broadcast(known.withColumnRenamed("term", "token")), "token", "left_anti")
        .groupBy("token").agg(F.count_distinct("region_id").alias("n_regions")).checkpoint()
    )
    near = nearest_spellings(tokens.select(F.col("token").alias("text")), known.withColumnRenamed("term", "name"))
    near = near.withColumnsRenamed({"text": "token", "name": "suggestion"})
    return tokens.join(near, "token", "left").select("token", "suggestion", "distance", "n_regions")


def place_areas(regions: DataFrame, city_names: DataFrame, geo: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The counties, cities and metros with their area, and the zip regions of each area.

    Returns (region_id, region_type, area) and (region_id, area).  Places with the same zips
    share an area, which is named by the smallest of their ids.  A metro place may name
    several of the crosswalk's metros; its area then is all of them.  ``geo`` has one row per
    zip region.
    """
    named = F.col("region_type").isin("county", "city", "metro")
    places = with_tokens(distinct_regions(regions.where(named))).withColumn("state", state_token("tokens"))
    cities = places.where("region_type = 'city'")
    found = first_match(cities, "region_id", "tokens", city_vocabulary(city_names), "city")
    level = lambda kind, name: F.when(F.col("state").isNotNull() & F.col(name).isNotNull(), F.array(F.lit(kind), "state", name))

    metros = geo.select("metro").distinct().where(F.col("metro").contains(", "))
    metros = metros.select("metro", *[F.regexp_extract("metro", "(?s)^(.*), (.*)$", i).alias(p) for i, p in ((1, "token"), (2, "metro_state"))])
    of_metros = (
        places.where("region_type = 'metro'").select("region_id", "region_type", "tokens", F.explode(F.array_distinct("tokens")).alias("token"))
        .join(F.broadcast(metros), "token").where(F.array_contains("tokens", F.col("metro_state")))
        .groupBy("region_id", "region_type").agg(F.array_sort(F.collect_set("metro")).alias("names"))
    )
    placed = (
        places.where("region_type = 'county'").withColumn("county", county_token("tokens"))
        .select("region_id", "region_type", level("county", "county").alias("names"))
        .unionByName(cities.join(found, "region_id").select("region_id", "region_type", level("city", "city").alias("names")))
        .unionByName(of_metros).where(F.col("names").isNotNull()).checkpoint()
    )
    areas = placed.groupBy("region_type", "names").agg(F.min("region_id").alias("area")).checkpoint()

    zips = geo.select("region_id", F.explode(F.array(level("county", "county"), level("city", "city"))).alias("names"))
    by_name = zips.join(areas.where("region_type <> 'metro'"), "names").select("region_id", "area")
    by_metro = areas.where("region_type = 'metro'").select("area", F.explode("names").alias("metro"))
    members = by_name.unionByName(geo.join(by_metro, "metro").select("region_id", "area")).distinct()
    return placed.join(areas, ["region_type", "names"]).select("region_id", "region_type", "area"), members


def reconciled_levels(series: DataFrame, places: DataFrame, members: DataFrame) -> DataFrame:
    """(region_id, region_type, indicator_id, n_months, median_ratio): places' values beside their zips' median.

    ``series`` has one value per indicator, region and month; ``places`` and ``members`` come
    from ``place_areas``.  Months in which no zip has a value, or their median is 0, do not
    count.  Zips' values are ranked for those indicators only that a place of their area has.
    Ranking sorts rows, which may spill, so that memory does not limit the zips of an area.
    """
    places, members = places.checkpoint(), members.checkpoint()
    cells = ["area", "indicator_id", "month"]
    published = series.join(broadcast_if_small(places), "region_id").select("region_id", "region_type", *cells, "value").checkpoint()
    needed = published.select("area", "indicator_id").distinct().join(members, "area").hint("shuffle_hash")
    zips = series.select("indicator_id", "region_id", "month", "value").join(needed, ["indicator_id", "region_id"])
    medians = ranked_median(zips, cells, "value", out="zip_median")
    beside = published.join(medians.where("zip_median <> 0"), cells)
    return beside.groupBy("region_id", "region_type", "indicator_id").agg(
        F.count("*").alias("n_months"), F.median(F.col("value") / F.col("zip_median")).alias("median_ratio"),
    )


# Reference SQL (DuckDB dialect) over the raw tables as views.

RECONCILE_REGION_LEVELS_SQL = (
    "WITH series AS (" + REPAIR_SERIES_SQL + "), geo AS (" + BUILD_GEO_ONE_METRO_SQL + "),"
    + REGION_TOKENS_CTE + "," + FIELDS_CTE + """,
places AS (SELECT f.*, c.city FROM fields f LEFT JOIN city_hit c USING (region_id)),
members AS (
  SELECT p.region_id, p.region_type, g.region_id AS zip_region FROM places p JOIN geo g ON
    (p.region_type = 'county' AND p.state = g.state AND p.county = g.county)
    OR (p.region_type = 'city' AND p.state = g.state AND p.city = g.city)
    OR (p.region_type = 'metro' AND contains(g.metro, ', ')
        AND list_contains(p.tokens, regexp_extract(g.metro, '^(.*), (.*)$', 1))
        AND list_contains(p.tokens, regexp_extract(g.metro, '^(.*), (.*)$', 2)))),
medians AS (
  SELECT m.region_id, m.region_type, s.indicator_id, s.month, median(s.value) AS zip_median
  FROM members m JOIN series s ON s.region_id = m.zip_region GROUP BY ALL)
SELECT region_id, region_type, indicator_id, count(*) AS n_months, median(value / zip_median) AS median_ratio
FROM series JOIN medians USING (region_id, indicator_id, month) WHERE zip_median <> 0 GROUP BY ALL"""
)
