"""Fact loading, validation, and merging of the value feed.

* ``check_facts`` flags each fact row as valid or with the reason it fails:
  an indicator code absent from the indicator table (exact, case-sensitive)
  or a region id absent from the region table.  One pass gives both the clean
  facts and the quarantine, written as two partitions of one table.
* ``feed_elements`` flattens the landed API pages into one row per element,
  keeping each page's fetch metadata.
* ``merge_updates`` upserts the feed into the facts with one aggregation over
  the union of both: per fact key, the feed element with the latest
  (fetched_at, fetch_id, pos) wins, else the largest fact value.  The rule is
  order-free, so pages may be applied in any grouping or order, and applying a
  page twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoprice.operators.joins import broadcast_if_small
from geoprice.plans.geo import distinct_regions

FACT_KEY = ["indicator_id", "region_id", "date"]
SERIES = ["indicator_id", "region_id"]
#: The same for windows: rows sort faster by region first, since there are few indicators.
SERIES_WINDOW = ["region_id", "indicator_id"]
FACT_COLUMNS = ["indicator_id", "region_id", "date", "value"]

VALID = "valid"
UNKNOWN_INDICATOR = "unknown_indicator"
UNKNOWN_REGION = "unknown_region"


def check_facts(rows: DataFrame, indicators: DataFrame, regions: DataFrame) -> DataFrame:
    """``rows`` with a ``status`` column: 'valid', 'unknown_indicator' or 'unknown_region'.

    Multiplicity is kept.  The indicator table is small and fixed, so it is
    broadcast; the region ids are broadcast after a size check, otherwise
    joined with a shuffle (with skew splitting).
    """
    known_ind = F.broadcast(
        indicators.select("indicator_id").distinct().withColumn("_ind_ok", F.lit(True))
    )
    known_reg = broadcast_if_small(
        distinct_regions(regions).select("region_id").withColumn("_reg_ok", F.lit(True))
    )
    flagged = rows.join(known_ind, "indicator_id", "left").join(known_reg, "region_id", "left")
    status = (
        F.when(F.col("_ind_ok").isNull(), F.lit(UNKNOWN_INDICATOR))
        .when(F.col("_reg_ok").isNull(), F.lit(UNKNOWN_REGION))
        .otherwise(F.lit(VALID))
    )
    cols = [c for c in rows.columns]
    return flagged.select(*cols, status.alias("status"))


def clean_facts(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("status") == VALID).select(*FACT_COLUMNS)


def quarantined_facts(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("status") != VALID).select(
        *FACT_COLUMNS, F.col("status").alias("reason")
    )


def key_duplicates(observations: DataFrame) -> DataFrame:
    """Fact keys in two or more rows: row count, distinct non-null values, null values."""
    return (
        observations.groupBy(*FACT_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.size(F.collect_set("value")).cast("long").alias("n_values"),
            F.count_if(F.col("value").isNull()).alias("n_null"),
        )
        .where(F.col("n_rows") >= 2)
    )


def feed_elements(pages: DataFrame) -> DataFrame:
    """One row per element of every page's ``rows``; pos is 1-based within its page."""
    exploded = pages.select(
        "fetch_id", "page_no", "fetched_at", F.posexplode("rows").alias("_p", "_e")
    )
    return exploded.select(
        "fetch_id",
        (F.col("_p") + 1).cast("int").alias("pos"),
        "page_no",
        "fetched_at",
        F.col("_e.indicator_id").alias("indicator_id"),
        F.col("_e.region_id").alias("region_id"),
        F.col("_e.date").alias("date"),
        F.col("_e.value").alias("value"),
    )


def merge_updates(facts: DataFrame, updates: DataFrame, parts: int | None = None) -> DataFrame:
    """(indicator_id, region_id, date, value, updated_at): one row per key of either side.

    ``facts`` has the fact columns; ``updates`` the feed element columns
    (fetch_id, pos, fetched_at and the fact columns).  A key with feed elements
    takes the winner's value (null included) and fetched_at; otherwise the
    largest non-null fact value and a null updated_at.  ``parts`` deals whole series, not
    keys, to that many partitions.
    """
    winners = updates.groupBy(*FACT_KEY).agg(F.max(F.struct("fetched_at", "fetch_id", "pos", "value")).alias("_upd"))
    no_value = F.lit(None).cast("double")
    # Plain columns, unlike structs, are aggregated in a hash table without sorting the facts.
    from_facts = facts.select(
        *FACT_KEY, F.col("value").alias("_fact"), no_value.alias("_new"),
        F.lit(None).cast("timestamp").alias("updated_at"), F.lit(False).alias("_fetched"),
    )
    from_feed = winners.select(
        *FACT_KEY, no_value.alias("_fact"), F.col("_upd.value").alias("_new"),
        F.col("_upd.fetched_at").alias("updated_at"), F.lit(True).alias("_fetched"),
    )
    rows = from_facts.unionByName(from_feed)
    if parts:
        rows = rows.repartition(parts, *SERIES)
    merged = rows.groupBy(*FACT_KEY).agg(*(F.max(c).alias(c) for c in ("_fact", "_new", "updated_at", "_fetched")))
    return merged.select(*FACT_KEY, F.when(F.col("_fetched"), F.col("_new")).otherwise(F.col("_fact")).alias("value"), "updated_at")


def facts_by_region_type(observations: DataFrame, regions: DataFrame) -> DataFrame:
    """Fact rows and distinct regions per region type; unknown regions under a null type."""
    types = broadcast_if_small(distinct_regions(regions).select("region_id", "region_type"))
    return (
        observations.select("region_id")
        .join(types, "region_id", "left")
        .groupBy("region_type")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("region_id").alias("n_regions"))
    )


def mean_by_indicator(observations: DataFrame, prefix: str = "R") -> DataFrame:
    """Mean and count of non-null values per indicator code starting with ``prefix`` (case-sensitive)."""
    return (
        observations.where(F.col("indicator_id").startswith(prefix))
        .groupBy("indicator_id")
        .agg(F.avg("value").alias("mean_value"), F.count("value").alias("n_values"))
    )


def distinct_indicators(observations: DataFrame) -> DataFrame:
    return observations.groupBy("indicator_id").agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_region_types(regions: DataFrame) -> DataFrame:
    return regions.groupBy("region_type").agg(F.count_distinct("region_id").alias("n_regions"))


def approx_regions_per_indicator(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct regions per indicator code."""
    return observations.groupBy("indicator_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("region_id", rsd).alias("approx_regions"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables as views.

_CHECKED_CTE = """
checked AS (
  SELECT o.*,
         CASE WHEN o.indicator_id NOT IN (SELECT indicator_id FROM indicators)
                THEN 'unknown_indicator'
              WHEN o.region_id NOT IN (SELECT region_id FROM regions)
                THEN 'unknown_region'
              ELSE 'valid' END AS status
  FROM observations o)"""

LOAD_OBSERVATIONS_SQL = (
    "WITH " + _CHECKED_CTE
    + "\nSELECT indicator_id, region_id, date, value FROM checked WHERE status = 'valid'"
)

INVALID_OBSERVATIONS_SQL = (
    "WITH " + _CHECKED_CTE
    + "\nSELECT indicator_id, region_id, date, value, status AS reason FROM checked"
      " WHERE status <> 'valid'"
)

OBSERVATION_KEY_DUPLICATES_SQL = """
SELECT indicator_id, region_id, date, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       count(*) FILTER (WHERE value IS NULL) AS n_null
FROM observations GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

INGEST_VALUE_PAGES_SQL = """
SELECT fetch_id, CAST(e.pos AS INTEGER) AS pos, page_no, fetched_at,
       e.el.indicator_id, e.el.region_id, e.el.date, e.el.value
FROM value_pages,
     LATERAL (SELECT unnest(rows) AS el, generate_subscripts(rows, 1) AS pos) e"""

# The checked facts and the feed elements with a known indicator and region.
FEED_WITH = "WITH " + _CHECKED_CTE + """,
feed AS (
  SELECT fetch_id, e.pos, fetched_at, e.el.indicator_id, e.el.region_id, e.el.date, e.el.value
  FROM value_pages,
       LATERAL (SELECT unnest(rows) AS el, generate_subscripts(rows, 1) AS pos) e),
good_feed AS (
  SELECT * FROM feed
  WHERE indicator_id IN (SELECT indicator_id FROM indicators)
    AND region_id IN (SELECT region_id FROM regions))"""

MERGE_VALUE_UPDATES_SQL = (
    FEED_WITH + """,
winners AS (
  SELECT indicator_id, region_id, date,
         arg_max_null(value, (fetched_at, fetch_id, pos)) AS value,
         max(fetched_at) AS updated_at
  FROM good_feed GROUP BY 1, 2, 3),
base AS (
  SELECT indicator_id, region_id, date, max(value) AS value
  FROM checked WHERE status = 'valid' GROUP BY 1, 2, 3)
SELECT coalesce(w.indicator_id, b.indicator_id) AS indicator_id,
       coalesce(w.region_id, b.region_id) AS region_id,
       coalesce(w.date, b.date) AS date,
       CASE WHEN w.indicator_id IS NOT NULL THEN w.value ELSE b.value END AS value,
       w.updated_at
FROM winners w FULL OUTER JOIN base b
  ON w.indicator_id = b.indicator_id AND w.region_id = b.region_id AND w.date = b.date"""
)

FACTS_BY_REGION_TYPE_SQL = """
WITH r AS (SELECT DISTINCT region_id, region_type FROM regions)
SELECT r.region_type, count(*) AS n_rows, count(DISTINCT o.region_id) AS n_regions
FROM observations o LEFT JOIN r USING (region_id) GROUP BY 1"""

MEAN_BY_INDICATOR_SQL = """
SELECT indicator_id, avg(value) AS mean_value, count(value) AS n_values
FROM observations WHERE starts_with(indicator_id, 'R') GROUP BY 1"""

DISTINCT_INDICATORS_SQL = "SELECT indicator_id, count(*) AS n_rows FROM observations GROUP BY 1"

DISTINCT_REGION_TYPES_SQL = """
SELECT region_type, count(DISTINCT region_id) AS n_regions FROM regions GROUP BY 1"""
