"""Each query against the DuckDB statement of what it returns, at sf0.01.

Rows are compared as multisets after rounding floats to six decimals.
"""

from __future__ import annotations

import pytest

from conftest import multiset
from geoprice import jobs
from geoprice.plans import audit, dashboard, facts, geo, history, indexes, levels, models, prices, seasons, trends
from geoprice.sources import html
from geoprice.streaming import flows

CASES = {
    "region_tokens": geo.REGION_TOKENS_SQL,
    "extract_zip": geo.EXTRACT_ZIP_SQL,
    "extract_state": geo.EXTRACT_STATE_SQL,
    "extract_county": geo.EXTRACT_COUNTY_SQL,
    "extract_city": geo.EXTRACT_CITY_SQL,
    "extract_metro": geo.EXTRACT_METRO_SQL,
    "zip_regions": geo.ZIP_REGIONS_SQL,
    "parse_regions": geo.PARSE_REGIONS_SQL,
    "join_zip_lookup": geo.JOIN_ZIP_LOOKUP_SQL,
    "join_zip_metro": geo.JOIN_ZIP_METRO_SQL,
    "build_geo": geo.BUILD_GEO_SQL,
    "build_geo_one_metro": geo.BUILD_GEO_ONE_METRO_SQL,
    "clean_zip_metro": geo.CLEAN_ZIP_METRO_SQL,
    "dedupe_zip_metro": geo.DEDUPE_ZIP_METRO_SQL,
    "zip_metro_fanout": geo.ZIP_METRO_FANOUT_SQL,
    "unmatched_zip_regions": geo.UNMATCHED_ZIP_REGIONS_SQL,
    "state_mismatches": geo.STATE_MISMATCHES_SQL,
    "metro_city_collisions": geo.METRO_CITY_COLLISIONS_SQL,
    "load_regions": geo.DISTINCT_REGIONS_SQL,
    "build_prices": prices.BUILD_PRICES_SQL,
    "export_rentals": prices.EXPORT_RENTALS_SQL,
    "median_rent_by_metro": trends.MEDIAN_RENT_BY_METRO_SQL,
    "median_home_value_by_metro": trends.MEDIAN_HOME_VALUE_BY_METRO_SQL,
    "national_rent_trend": trends.NATIONAL_RENT_TREND_SQL,
    "monthly_median_rent_by_state": trends.MONTHLY_MEDIAN_RENT_BY_STATE_SQL,
    "state_rent_summary": trends.STATE_RENT_SUMMARY_SQL,
    "rent_growth": trends.RENT_GROWTH_SQL,
    "top_metros_by_rent": trends.TOP_METROS_BY_RENT_SQL,
    "rent_change": trends.RENT_CHANGE_SQL,
    "rent_to_value_ratio": trends.RENT_TO_VALUE_RATIO_SQL,
    "median_rent_by_county": trends.MEDIAN_RENT_BY_COUNTY_SQL,
    "metro_rent_summary": trends.METRO_RENT_SUMMARY_SQL,
    "median_rent_by_zip": trends.MEDIAN_RENT_BY_ZIP_SQL,
    "home_value_growth": trends.HOME_VALUE_GROWTH_SQL,
    "median_rent_by_city": trends.MEDIAN_RENT_BY_CITY_SQL,
    "rent_by_bedrooms": dashboard.RENT_BY_BEDROOMS_SQL,
    "publish_rent_dashboard": dashboard.RENT_DASHBOARD_SQL,
    "export_prices": prices.BUILD_PRICES_SQL,
    "fact_version_history": history.FACT_VERSION_HISTORY_SQL,
    "regular_monthly_series": history.REGULAR_MONTHLY_SERIES_SQL,
    "repair_series": indexes.REPAIR_SERIES_SQL,
    "remove_seasonality": seasons.REMOVE_SEASONALITY_SQL,
    "reconcile_region_levels": levels.RECONCILE_REGION_LEVELS_SQL,
    "feed_revision_report": history.FEED_REVISION_REPORT_SQL,
    "load_observations": facts.LOAD_OBSERVATIONS_SQL,
    "invalid_observations": facts.INVALID_OBSERVATIONS_SQL,
    "observation_key_duplicates": facts.OBSERVATION_KEY_DUPLICATES_SQL,
    "ingest_value_pages": facts.INGEST_VALUE_PAGES_SQL,
    "merge_value_updates": facts.MERGE_VALUE_UPDATES_SQL,
    "facts_by_region_type": facts.FACTS_BY_REGION_TYPE_SQL,
    "mean_by_indicator": facts.MEAN_BY_INDICATOR_SQL,
    "distinct_indicators": facts.DISTINCT_INDICATORS_SQL,
    "distinct_region_types": facts.DISTINCT_REGION_TYPES_SQL,
    "audit_region_backfill": audit.AUDIT_REGION_BACKFILL_SQL,
    "profile_rental_nulls": audit.PROFILE_RENTAL_NULLS_SQL,
    "row_counts": audit.ROW_COUNTS_SQL,
    "count_by_category": audit.COUNT_BY_CATEGORY_SQL,
    "any_null_indicators": audit.ANY_NULL_INDICATORS_SQL,
    "rental_training_rows": models.RENTAL_TRAINING_ROWS_SQL,
    "index_categories": models.INDEX_CATEGORIES_SQL,
    "one_hot_encode": models.ONE_HOT_ENCODE_SQL,
    "impute_mean": models.IMPUTE_MEAN_SQL,
    "scale_features": models.SCALE_FEATURES_SQL,
    "extract_metro_names": html.EXTRACT_METRO_NAMES_SQL,
    "stream_value_pages": facts.MERGE_VALUE_UPDATES_SQL,
    "stream_monthly_rent_median": flows.STREAM_MONTHLY_RENT_MEDIAN_SQL,
    "stream_feed_volume": flows.STREAM_FEED_VOLUME_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, duck01, name):
    got = getattr(jobs, name)(spark, sf01).collect()
    want = duck01.sql(CASES[name]).fetchall()
    assert multiset(got) == multiset(want)
