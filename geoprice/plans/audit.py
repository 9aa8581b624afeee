"""Audits of the flow: stage row counts, backfill reconciliation, null profiles.

Each audit is a single aggregation per input, so auditing costs one scan
rather than a job per number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoprice.operators.quality import reconcile
from geoprice.plans.geo import GEO_WITH
from geoprice.plans.prices import HOME_VALUES, PRICE_COLUMNS, PRICES_WITH, RENTALS

# Parsed field -> its lookup counterpart in ``geo_with_lookups``.
BACKFILL_PAIRS = {
    "state": ("state", "state_id"),
    "city": ("city", "lookup_city"),
    "county": ("county", "county_name"),
    "metro": ("parsed_metro", "crosswalk_metro"),
}

# Columns that must be present for a rental row to be used in modelling.
REQUIRED_FOR_MODELS = ["state", "density", "value"]


def audit_region_backfill(with_lookups: DataFrame) -> DataFrame:
    """Parsed and backfilled fields against the lookup values, both stages in one pass.

    ``with_lookups`` is ``plans.geo.geo_with_lookups`` (fan-out included).  The
    parsed metro is null, since the geo flow takes metros from the crosswalk.
    """
    rows = with_lookups.select(
        "state", "city", "county", "state_id", "lookup_city", "county_name", "crosswalk_metro",
        F.lit(None).cast("string").alias("parsed_metro"),
        *[filled_col.alias("f_" + name) for name, filled_col in (
            ("state", F.coalesce("state", "state_id")),
            ("city", F.coalesce("city", "lookup_city")),
            ("county", F.coalesce("county", "county_name")),
            ("metro", F.col("crosswalk_metro")),
        )],
    )
    after = {f: ("f_" + f, pair[1]) for f, pair in BACKFILL_PAIRS.items()}
    return reconcile(rows, {"before": BACKFILL_PAIRS, "after": after})


def training_row_filter() -> F.Column:
    """True for rows with state, density and value present (NaN counts as missing)."""
    ok = F.col("state").isNotNull()
    for c in ("density", "value"):
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return ok


def profile_rental_nulls(rental_rows: DataFrame) -> DataFrame:
    """(stage, column_name, n_null) before and after dropping rows unusable for modelling, in one pass."""
    keep = training_row_filter()
    cols = [c for c in PRICE_COLUMNS]
    after_cols = [c for c in cols if c != "metro"]
    parts = [
        F.struct(F.lit("before").alias("stage"), F.lit(c).alias("column_name"),
                 F.count_if(F.col(c).isNull()).alias("n_null"))
        for c in cols
    ] + [
        F.struct(F.lit("after").alias("stage"), F.lit(c).alias("column_name"),
                 F.count_if(keep & F.col(c).isNull()).alias("n_null"))
        for c in after_cols
    ]
    return rental_rows.agg(F.array(*parts).alias("_p")).select(F.inline("_p"))


def price_stage_counts(prices: DataFrame) -> DataFrame:
    """(stage, n_rows) for the price table and its rental and home-value parts, in one pass."""
    return prices.agg(
        F.array(
            F.struct(F.lit("prices").alias("stage"), F.count(F.lit(1)).alias("n_rows")),
            F.struct(F.lit("rentals").alias("stage"), F.count_if(F.col("category") == RENTALS).alias("n_rows")),
            F.struct(F.lit("home_values").alias("stage"),
                     F.count_if(F.col("category") == HOME_VALUES).alias("n_rows")),
        ).alias("_c")
    ).select(F.inline("_c"))


def row_counts(stages: dict[str, DataFrame], prices: DataFrame) -> DataFrame:
    """(stage, n_rows) for each named table plus the price-table stages."""
    out = price_stage_counts(prices)
    for name, df in stages.items():
        out = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("stage"), "n_rows"
        ).unionByName(out)
    return out


def count_by_category(prices: DataFrame) -> DataFrame:
    """Price rows per category; a null category is its own group."""
    return prices.groupBy("category").agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables as views.

_AUDIT_ROWS = """
SELECT '{stage}' AS stage, '{field}' AS field,
       count(*) FILTER (WHERE {l} IS NOT NULL AND {r} IS NOT NULL AND {l} = {r}) AS n_equal,
       count(*) FILTER (WHERE {l} IS NOT NULL AND {r} IS NOT NULL AND {l} <> {r}) AS n_different,
       count(*) FILTER (WHERE {l} IS NULL) AS n_left_null,
       count(*) FILTER (WHERE {r} IS NULL) AS n_right_null
FROM audit_rows"""

AUDIT_REGION_BACKFILL_SQL = GEO_WITH + """,
audit_rows AS (
  SELECT state, city, county, CAST(NULL AS VARCHAR) AS parsed_metro, state_id, lookup_city,
         county_name, crosswalk_metro,
         coalesce(state, state_id) AS f_state, coalesce(city, lookup_city) AS f_city,
         coalesce(county, county_name) AS f_county, crosswalk_metro AS f_metro
  FROM geo_lookups)
""" + "\nUNION ALL".join(
    _AUDIT_ROWS.format(stage=stage, field=field, l=(left if stage == "before" else "f_" + field), r=right)
    for stage in ("before", "after")
    for field, (left, right) in BACKFILL_PAIRS.items()
)

_RENTAL_ROWS_CTE = ",\nrental AS (SELECT * FROM prices WHERE category = 'Rentals')"

PROFILE_RENTAL_NULLS_SQL = PRICES_WITH + _RENTAL_ROWS_CTE + "\n" + "\nUNION ALL\n".join(
    [f"SELECT 'before' AS stage, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null"
     " FROM rental" for c in PRICE_COLUMNS]
    + [f"SELECT 'after', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM rental"
       " WHERE state IS NOT NULL AND density IS NOT NULL AND NOT isnan(density)"
       " AND value IS NOT NULL AND NOT isnan(value)" for c in PRICE_COLUMNS if c != "metro"]
)

ROW_COUNTS_SQL = PRICES_WITH + """
SELECT 'observations' AS stage, count(*) AS n_rows FROM observations
UNION ALL SELECT 'regions', count(*) FROM regions
UNION ALL SELECT 'zip_regions', count(*) FROM (SELECT DISTINCT * FROM regions WHERE region_type = 'zip')
UNION ALL SELECT 'geo', count(*) FROM geo
UNION ALL SELECT 'prices', count(*) FROM prices
UNION ALL SELECT 'rentals', count(*) FROM prices WHERE category = 'Rentals'
UNION ALL SELECT 'home_values', count(*) FROM prices WHERE category = 'Home values'"""

COUNT_BY_CATEGORY_SQL = PRICES_WITH + """
SELECT category, count(*) AS n_rows FROM prices GROUP BY 1"""

ANY_NULL_INDICATORS_SQL = """
SELECT coalesce(sum((indicator_id IS NULL)::INT + (indicator IS NULL)::INT
                    + (category IS NULL)::INT), 0) > 0 AS has_null,
       coalesce(sum((indicator_id IS NULL)::INT + (indicator IS NULL)::INT
                    + (category IS NULL)::INT), 0)::BIGINT AS n_null_cells
FROM indicators"""
