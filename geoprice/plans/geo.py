"""The place dimension: parse zip regions and backfill them from the zip lookups.

Flow: zip regions -> parse zip, state, county, city (and optionally metro) ->
attach the zip lookup -> attach the zip-to-metro crosswalk -> fill the parsed
gaps from the lookups.  The parsed value wins any conflict.

The region table grows with the data and is only ever shuffled by region id.
The lookups (zip attributes, crosswalk, city and metro vocabularies) are bounded
by the national set of zips and places, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoprice.functions.regions import county_token, region_tokens, state_token, zip_code
from geoprice.operators.matching import first_match, terms

# The crosswalk's marker for a zip outside every metro area.
NOT_IN_METRO = "[not in a CBSA]"

ZIP_REGION_TYPE = "zip"


def zip_text(c: Column | str) -> Column:
    """A numeric zip as five digits with leading zeros (501 -> '00501')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull(), F.format_string("%05d", col))


def distinct_regions(regions: DataFrame) -> DataFrame:
    """One row per region id; repeated rows of the region table are exact copies."""
    return regions.dropDuplicates(["region_id"])


def zip_regions(regions: DataFrame, level: str = ZIP_REGION_TYPE) -> DataFrame:
    """Distinct regions of one granularity (exact, case-sensitive match)."""
    return distinct_regions(regions.where(F.col("region_type") == level))


def city_vocabulary(city_names: DataFrame) -> DataFrame:
    """Every non-null city name and city alias, as column ``term``."""
    return terms(city_names, "city", "city_alias")


def metro_vocabulary(metro_names: DataFrame, col: str = "metros") -> DataFrame:
    """Every non-null metro name of a metro list, as column ``term``."""
    return terms(metro_names, col)


def with_tokens(regions: DataFrame) -> DataFrame:
    """Regions with their place tokens in column ``tokens``."""
    return regions.withColumn("tokens", region_tokens("region"))


def parse_regions(
    regions: DataFrame,
    city_names: DataFrame,
    metro_names: DataFrame | None = None,
) -> DataFrame:
    """(region_id, region, zip_code, state, county, city, metro), one row per input row.

    ``regions`` should already be one row per region id.  Each field is found
    independently, so one token may fill two fields.  Without ``metro_names``
    the metro column is null.
    """
    base = with_tokens(regions.select("region_id", "region")).select(
        "region_id",
        "region",
        "tokens",
        zip_code("region").alias("zip_code"),
    )
    base = base.withColumns({
        "state": state_token("tokens"),
        "county": county_token("tokens"),
    })
    cities = first_match(base, "region_id", "tokens", city_vocabulary(city_names), "city")
    out = base.join(cities, "region_id", "left")
    if metro_names is not None:
        metros = first_match(base, "region_id", "tokens", metro_vocabulary(metro_names), "metro")
        out = out.join(metros, "region_id", "left")
    else:
        out = out.withColumn("metro", F.lit(None).cast("string"))
    return out.select("region_id", "region", "zip_code", "state", "county", "city", "metro")


def zip_lookup_by_text(zip_lookup: DataFrame) -> DataFrame:
    """The zip lookup keyed by five-digit text zip, with the columns the flow uses."""
    return zip_lookup.select(
        zip_text("zip").alias("zip_code"),
        "state_id",
        F.col("city").alias("lookup_city"),
        "county_name",
        "population",
        "density",
    )


def join_zip_lookup(parsed: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Left join of parsed regions to the zip lookup (one lookup row per zip)."""
    return parsed.join(F.broadcast(zip_lookup_by_text(zip_lookup)), "zip_code", "left")


def clean_zip_metro(zip_metro: DataFrame) -> DataFrame:
    """The crosswalk with text zips and null in place of the not-in-a-metro marker."""
    return zip_metro.select(
        zip_text("zip").alias("zip_code"),
        "cbsa_code",
        F.when(F.col("metro") != NOT_IN_METRO, F.col("metro")).alias("metro"),
        "state",
    )


def dedupe_zip_metro(zip_metro: DataFrame) -> DataFrame:
    """One row per zip: the least non-null metro by code point order, or null."""
    return clean_zip_metro(zip_metro).groupBy("zip_code").agg(F.min("metro").alias("metro"))


def zip_metro_fanout(zip_metro: DataFrame) -> DataFrame:
    """Zips the crosswalk assigns to two or more distinct metros, with the sorted names."""
    return (
        clean_zip_metro(zip_metro)
        .where(F.col("metro").isNotNull())
        .groupBy("zip_code")
        .agg(F.array_sort(F.collect_set("metro")).alias("metros"))
        .select("zip_code", F.size("metros").cast("bigint").alias("n_metros"), "metros")
        .where(F.col("n_metros") >= 2)
    )


def join_zip_metro(parsed: DataFrame, zip_metro: DataFrame) -> DataFrame:
    """Left join to every crosswalk row of the zip; repeated crosswalk rows multiply rows."""
    xwalk = clean_zip_metro(zip_metro).select("zip_code", "cbsa_code", "metro")
    return parsed.join(F.broadcast(xwalk), "zip_code", "left")


def geo_with_lookups(
    regions: DataFrame,
    city_names: DataFrame,
    zip_lookup: DataFrame,
    zip_metro: DataFrame,
    one_metro: bool = False,
) -> DataFrame:
    """Parsed zip regions with their lookup values side by side, before the backfill.

    Columns: region_id, zip_code, state, county, city (parsed), state_id,
    lookup_city, county_name, population, density (zip lookup) and
    crosswalk_metro.  With ``one_metro`` each region keeps one crosswalk metro.
    """
    parsed = parse_regions(zip_regions(regions), city_names).drop("metro", "region")
    with_lookup = join_zip_lookup(parsed, zip_lookup)
    if one_metro:
        xwalk = dedupe_zip_metro(zip_metro)
    else:
        xwalk = clean_zip_metro(zip_metro).select("zip_code", "metro")
    xwalk = xwalk.withColumnRenamed("metro", "crosswalk_metro")
    return with_lookup.join(F.broadcast(xwalk), "zip_code", "left")


def backfill(df: DataFrame) -> DataFrame:
    """The geo columns: parsed values, with gaps filled from the lookups."""
    return df.select(
        "region_id",
        "zip_code",
        F.coalesce("state", "state_id").alias("state"),
        F.coalesce("county", "county_name").alias("county"),
        F.coalesce("city", "lookup_city").alias("city"),
        F.col("crosswalk_metro").alias("metro"),
        "population",
        "density",
    )


def build_geo(
    regions: DataFrame,
    city_names: DataFrame,
    zip_lookup: DataFrame,
    zip_metro: DataFrame,
    one_metro: bool = False,
) -> DataFrame:
    """The geo table: one row per zip region and crosswalk match (or one per region with ``one_metro``)."""
    return backfill(geo_with_lookups(regions, city_names, zip_lookup, zip_metro, one_metro))


def metro_geo(regions: DataFrame, zip_lookup: DataFrame, zip_metro: DataFrame) -> DataFrame:
    """A light place table for metro-level analytics: one row per zip region.

    (region_id, zip_code, state, metro): the parsed zip, the parsed state else
    the lookup's, and one crosswalk metro per zip.  Needs no city vocabulary.
    """
    zr = zip_regions(regions)
    base = with_tokens(zr.select("region_id", "region")).select(
        "region_id", zip_code("region").alias("zip_code"), state_token("tokens").alias("state")
    )
    lk = F.broadcast(zip_lookup.select(zip_text("zip").alias("zip_code"), "state_id"))
    xwalk = F.broadcast(dedupe_zip_metro(zip_metro))
    return (
        base.join(lk, "zip_code", "left")
        .join(xwalk, "zip_code", "left")
        .select("region_id", "zip_code", F.coalesce("state", "state_id").alias("state"), "metro")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the region and geo flows return,
# over the raw tables as views.  The fragments are common table expressions
# that later queries build on.

_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"

REGION_TOKENS_CTE = rf"""
dregions AS (SELECT DISTINCT region_id, region_type, region FROM regions),
tokenized AS (
  SELECT region_id, region_type, region,
         list_transform(string_split(region, ';'),
                        lambda t: regexp_replace(t, '^{_WS}+|{_WS}+$', '', 'g')) AS tokens
  FROM dregions)"""

STATE_CODES_SQL = "[" + ", ".join(
    "'" + c + "'" for c in (
        "AK", "AL", "AR", "AZ", "CA", "CO", "CT", "DE", "FL", "GA",
        "HI", "IA", "ID", "IL", "IN", "KS", "KY", "LA", "MA", "MD",
        "ME", "MI", "MN", "MO", "MS", "MT", "NC", "ND", "NE", "NH",
        "NJ", "NM", "NV", "NY", "OH", "OK", "OR", "PA", "RI", "SC",
        "SD", "TN", "TX", "UT", "VA", "VT", "WA", "WI", "WV", "WY",
        "DC", "AS", "FM", "GU", "MH", "MP", "PR", "PW", "VI",
    )
) + "]"

FIELDS_CTE = rf"""
fields AS (
  SELECT region_id, region_type, region, tokens,
         nullif(regexp_extract(region, '[0-9]{{5}}'), '') AS zip_code,
         list_filter(tokens, lambda t: list_contains({STATE_CODES_SQL}, t))[1] AS state,
         list_filter(tokens, lambda t: contains(lower(t), 'county'))[1] AS county
  FROM tokenized),
positioned AS (
  SELECT region_id, unnest(tokens) AS tok, generate_subscripts(tokens, 1) AS pos FROM tokenized),
city_terms AS (
  SELECT city AS term FROM city_names WHERE city IS NOT NULL
  UNION SELECT city_alias FROM city_names WHERE city_alias IS NOT NULL),
city_hit AS (
  SELECT region_id, arg_min(tok, pos) AS city FROM positioned
  WHERE tok IN (SELECT term FROM city_terms) GROUP BY region_id)"""

METRO_HIT_CTE = r"""
metro_hit AS (
  SELECT region_id, arg_min(tok, pos) AS metro FROM positioned
  WHERE tok IN (SELECT metros FROM metro_backup WHERE metros IS NOT NULL) GROUP BY region_id)"""

GEO_CTE = r"""
parsed AS (
  SELECT f.region_id, f.zip_code, f.state, f.county, c.city
  FROM fields f LEFT JOIN city_hit c USING (region_id) WHERE f.region_type = 'zip'),
lookup AS (
  SELECT printf('%05d', zip) AS zip_code, state_id, city AS lookup_city, county_name,
         population, density FROM zip_lookup),
xwalk AS (
  SELECT printf('%05d', zip) AS zip_code, cbsa_code,
         CASE WHEN metro <> '[not in a CBSA]' THEN metro END AS metro FROM zip_metro),
geo_lookups AS (
  SELECT p.*, l.state_id, l.lookup_city, l.county_name, l.population, l.density,
         x.metro AS crosswalk_metro
  FROM parsed p LEFT JOIN lookup l USING (zip_code) LEFT JOIN xwalk x USING (zip_code)),
geo AS (
  SELECT region_id, zip_code, coalesce(state, state_id) AS state,
         coalesce(county, county_name) AS county, coalesce(city, lookup_city) AS city,
         crosswalk_metro AS metro, population, density
  FROM geo_lookups)"""

GEO_WITH = "WITH " + ",".join([REGION_TOKENS_CTE, FIELDS_CTE, GEO_CTE])

REGION_TOKENS_SQL = "WITH " + REGION_TOKENS_CTE + "\nSELECT region_id, tokens FROM tokenized"

EXTRACT_ZIP_SQL = (
    "WITH " + REGION_TOKENS_CTE + ","
    + FIELDS_CTE + "\nSELECT region_id, zip_code FROM fields"
)
EXTRACT_STATE_SQL = (
    "WITH " + REGION_TOKENS_CTE + "," + FIELDS_CTE + "\nSELECT region_id, state FROM fields"
)
EXTRACT_COUNTY_SQL = (
    "WITH " + REGION_TOKENS_CTE + "," + FIELDS_CTE + "\nSELECT region_id, county FROM fields"
)
EXTRACT_CITY_SQL = (
    "WITH " + REGION_TOKENS_CTE + "," + FIELDS_CTE
    + "\nSELECT region_id, c.city FROM dregions LEFT JOIN city_hit c USING (region_id)"
)
EXTRACT_METRO_SQL = (
    "WITH " + REGION_TOKENS_CTE + "," + FIELDS_CTE + "," + METRO_HIT_CTE
    + "\nSELECT region_id, m.metro FROM dregions LEFT JOIN metro_hit m USING (region_id)"
)
PARSE_REGIONS_SQL = (
    "WITH " + REGION_TOKENS_CTE + "," + FIELDS_CTE + "," + METRO_HIT_CTE
    + """
SELECT f.region_id, f.region, f.zip_code, f.state, f.county, c.city, m.metro
FROM fields f LEFT JOIN city_hit c USING (region_id) LEFT JOIN metro_hit m USING (region_id)
WHERE f.region_type = 'zip'"""
)

DISTINCT_REGIONS_SQL = "SELECT DISTINCT region_id, region_type, region FROM regions"

ZIP_REGIONS_SQL = """
SELECT DISTINCT region_id, region_type, region FROM regions WHERE region_type = 'zip'"""

JOIN_ZIP_LOOKUP_SQL = (
    GEO_WITH
    + """
SELECT region_id, zip_code, state_id, lookup_city, county_name, population, density
FROM parsed LEFT JOIN lookup USING (zip_code)"""
)

JOIN_ZIP_METRO_SQL = (
    GEO_WITH
    + """
SELECT region_id, zip_code, x.cbsa_code, x.metro
FROM parsed LEFT JOIN xwalk x USING (zip_code)"""
)

BUILD_GEO_SQL = GEO_WITH + "\nSELECT * FROM geo"

BUILD_GEO_ONE_METRO_SQL = (
    GEO_WITH
    + """,
one_metro AS (SELECT zip_code, min(metro) AS metro FROM xwalk GROUP BY zip_code)
SELECT p.region_id, p.zip_code, coalesce(p.state, l.state_id) AS state,
       coalesce(p.county, l.county_name) AS county, coalesce(p.city, l.lookup_city) AS city,
       m.metro, l.population, l.density
FROM parsed p LEFT JOIN lookup l USING (zip_code) LEFT JOIN one_metro m USING (zip_code)"""
)

CLEAN_ZIP_METRO_SQL = """
SELECT printf('%05d', zip) AS zip_code, cbsa_code,
       CASE WHEN metro <> '[not in a CBSA]' THEN metro END AS metro, state
FROM zip_metro"""

DEDUPE_ZIP_METRO_SQL = """
SELECT printf('%05d', zip) AS zip_code,
       min(CASE WHEN metro <> '[not in a CBSA]' THEN metro END) AS metro
FROM zip_metro GROUP BY 1"""

ZIP_METRO_FANOUT_SQL = """
WITH c AS (SELECT DISTINCT printf('%05d', zip) AS zip_code, metro FROM zip_metro
           WHERE metro <> '[not in a CBSA]')
SELECT zip_code, count(*) AS n_metros, list_sort(list(metro)) AS metros
FROM c GROUP BY zip_code HAVING count(*) >= 2"""

UNMATCHED_ZIP_REGIONS_SQL = (
    GEO_WITH
    + """
SELECT f.region_id, f.region, f.zip_code FROM fields f
WHERE f.region_type = 'zip'
  AND (f.zip_code IS NULL OR f.zip_code NOT IN (SELECT zip_code FROM lookup))"""
)

STATE_MISMATCHES_SQL = (
    GEO_WITH
    + """
SELECT region_id, zip_code, state, state_id FROM parsed LEFT JOIN lookup USING (zip_code)
WHERE state <> state_id"""
)

METRO_CITY_COLLISIONS_SQL = (
    "WITH " + REGION_TOKENS_CTE + "," + FIELDS_CTE + "," + METRO_HIT_CTE
    + """
SELECT f.region_id, c.city, m.metro
FROM fields f JOIN city_hit c USING (region_id) LEFT JOIN metro_hit m USING (region_id)
WHERE f.region_type = 'zip'
  AND c.city IN (SELECT metros FROM metro_backup WHERE metros IS NOT NULL)"""
)
