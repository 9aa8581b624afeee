"""Declared schemas of the raw tables and of the derived geo and price tables.

Reading with a declared schema avoids an inference pass over the facts and
pins the types every flow relies on (zips stay numbers in the lookups and
become five-character text in ``geo``).
"""

from __future__ import annotations

from pyspark.sql import types as T

OBSERVATIONS = T.StructType([
    T.StructField("indicator_id", T.StringType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("value", T.DoubleType()),
])

REGIONS = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("region_type", T.StringType()),
    T.StructField("region", T.StringType()),
])

INDICATORS = T.StructType([
    T.StructField("indicator_id", T.StringType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("category", T.StringType()),
])

INDICATOR_BEDROOMS = T.StructType([
    T.StructField("indicator_id", T.StringType()),
    T.StructField("bedrooms", T.IntegerType()),
])

ZIP_LOOKUP = T.StructType([
    T.StructField("zip", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("state_id", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("zcta", T.BooleanType()),
    T.StructField("parent_zcta", T.LongType()),
    T.StructField("population", T.IntegerType()),
    T.StructField("density", T.DoubleType()),
    T.StructField("county_fips", T.LongType()),
    T.StructField("county_name", T.StringType()),
    T.StructField("county_weights", T.StringType()),
    T.StructField("county_names_all", T.StringType()),
    T.StructField("county_fips_all", T.StringType()),
    T.StructField("imprecise", T.BooleanType()),
    T.StructField("military", T.BooleanType()),
    T.StructField("timezone", T.StringType()),
])

ZIP_METRO = T.StructType([
    T.StructField("zip", T.LongType()),
    T.StructField("cbsa_code", T.LongType()),
    T.StructField("metro", T.StringType()),
    T.StructField("state", T.StringType()),
])

CITY_NAMES = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("state_short", T.StringType()),
    T.StructField("state_full", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("city_alias", T.StringType()),
])

METRO_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

METRO_BACKUP = T.StructType([
    T.StructField("metros", T.StringType()),
])

FEED_ELEMENT = T.StructType([
    T.StructField("indicator_id", T.StringType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("value", T.DoubleType()),
])

VALUE_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("next_cursor", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("rows", T.ArrayType(FEED_ELEMENT)),
])

GEO = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("metro", T.StringType()),
    T.StructField("population", T.IntegerType()),
    T.StructField("density", T.DoubleType()),
])

PRICES = T.StructType(
    list(OBSERVATIONS.fields)
    + [f for f in GEO.fields if f.name != "region_id"]
    + [f for f in INDICATORS.fields if f.name != "indicator_id"]
)

# Raw tables by name, as they are stored in a data folder.
RAW_TABLES = {
    "observations": OBSERVATIONS,
    "regions": REGIONS,
    "indicators": INDICATORS,
    "indicator_bedrooms": INDICATOR_BEDROOMS,
    "zip_lookup": ZIP_LOOKUP,
    "zip_metro": ZIP_METRO,
    "city_names": CITY_NAMES,
    "metro_pages": METRO_PAGES,
    "metro_backup": METRO_BACKUP,
    "value_pages": VALUE_PAGES,
}
