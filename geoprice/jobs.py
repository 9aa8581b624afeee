"""Runnable jobs: one function per report or table, each taking (spark, data_dir).

``data_dir`` is a folder holding the raw tables as Parquet (``observations``,
``regions``, ``indicators``, ``zip_lookup``, ``zip_metro``, ``city_names``,
``metro_pages``, ``metro_backup``, ``value_pages``).  Each job reads what it
needs with the declared schemas and returns a DataFrame.  Jobs that produce a
table (geo, prices, clean facts, exports, streams) write it under the session's
shared checkpoint folder and return it read back from storage.  A rerun replaces the
table for later readers (``current_table``) and leaves earlier results readable.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoprice.functions.regions import county_token, state_token, zip_code
from geoprice.operators.matching import first_match
from geoprice.operators.quality import any_null
from geoprice.operators.sampling import number_copies, sample_rows
from geoprice.plans import analytics as An
from geoprice.plans import audit as A
from geoprice.plans import dashboard as D
from geoprice.plans import facts as Fa
from geoprice.plans import geo as G
from geoprice.plans import history as H
from geoprice.plans import indexes as X
from geoprice.plans import levels as L
from geoprice.plans import models as M
from geoprice.plans import prices as P
from geoprice.plans import seasons, selection
from geoprice.plans import trends as T
from geoprice.session import dataset_tag, work_folder
from geoprice.sources.files import read_csv, snapshot, write_csv
from geoprice.sources.html import metro_names
from geoprice.sources.schemas import OBSERVATIONS, PRICES, VALUE_PAGES
from geoprice.sources.tables import Tables, table_files
from geoprice.sources.versions import current, publish
from geoprice.streaming import flows as S


def _out(spark: SparkSession, data_dir: str, name: str) -> str:
    return work_folder(spark, dataset_tag(data_dir), name)


def _write(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    return publish(df, path, partition_by)


#: Facts per bucket of the tables that hold series; a task sorts one bucket at a time.
_BUCKET_ROWS = 500_000


def _series_buckets(spark: SparkSession, data_dir: str) -> int:
    facts = Tables(spark, data_dir).observations.count()
    return max(spark.sparkContext.defaultParallelism, facts // _BUCKET_ROWS)


def _write_series(df: DataFrame, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Write a table whose series each lie in one bucket, so that later steps on series don't shuffle."""
    return publish(df, _out(spark, data_dir, name), bucket_by=Fa.SERIES, buckets=_series_buckets(spark, data_dir))


def current_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The newest version of a table that a job has written from ``data_dir``, in any session.

    Names: ``geo``, ``prices``, ``rent_dashboard``, ``checked_facts``, ``merged_facts``,
    ``fact_versions``, ``monthly_series``, ``feed_updates``, ``checked_feed``,
    ``checked_text``, ``monthly_rent_median``,
    ``repaired_series``, ``series_changes`` and ``metro_names``.
    """
    return current(spark, _out(spark, data_dir, name))


def geo_table(spark: SparkSession, data_dir: str, one_metro: bool = False) -> DataFrame:
    """The geo table, computed once and checkpointed to the shared checkpoint folder.

    Every later use (size check, joins) reads the checkpoint instead of
    parsing the regions again, and the fact plans no longer carry its lineage.
    """
    t = Tables(spark, data_dir)
    geo = G.build_geo(t.regions, t.city_names, t.zip_lookup, t.zip_metro, one_metro=one_metro)
    return geo.checkpoint(eager=True)


def price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.build_prices(t.observations, geo_table(spark, data_dir), t.indicators)


# -- regions -----------------------------------------------------------------

def region_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = G.distinct_regions(Tables(spark, data_dir).regions)
    return G.with_tokens(regions).select("region_id", "tokens")


def extract_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = G.distinct_regions(Tables(spark, data_dir).regions)
    return regions.select("region_id", zip_code("region").alias("zip_code"))


def extract_state(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = G.with_tokens(G.distinct_regions(Tables(spark, data_dir).regions))
    return regions.select("region_id", state_token("tokens").alias("state"))


def extract_county(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = G.with_tokens(G.distinct_regions(Tables(spark, data_dir).regions))
    return regions.select("region_id", county_token("tokens").alias("county"))


def extract_city(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    regions = G.with_tokens(G.distinct_regions(t.regions))
    hits = first_match(regions, "region_id", "tokens", G.city_vocabulary(t.city_names), "city")
    return regions.select("region_id").join(hits, "region_id", "left")


def extract_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    regions = G.with_tokens(G.distinct_regions(t.regions))
    hits = first_match(regions, "region_id", "tokens", G.metro_vocabulary(t.metro_backup), "metro")
    return regions.select("region_id").join(hits, "region_id", "left")


def zip_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.zip_regions(Tables(spark, data_dir).regions)


def parse_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return G.parse_regions(G.zip_regions(t.regions), t.city_names, t.metro_backup)


def join_zip_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    parsed = G.zip_regions(t.regions).select("region_id", zip_code("region").alias("zip_code"))
    return G.join_zip_lookup(parsed, t.zip_lookup).select(
        "region_id", "zip_code", "state_id", "lookup_city", "county_name", "population", "density"
    )


def join_zip_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    parsed = G.zip_regions(t.regions).select("region_id", zip_code("region").alias("zip_code"))
    return G.join_zip_metro(parsed, t.zip_metro).select("region_id", "zip_code", "cbsa_code", "metro")


def build_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the geo table (fan-out kept) and return it read back."""
    return _write(geo_table(spark, data_dir), _out(spark, data_dir, "geo"))


def build_geo_one_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_table(spark, data_dir, one_metro=True)


def clean_zip_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.clean_zip_metro(Tables(spark, data_dir).zip_metro)


def dedupe_zip_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.dedupe_zip_metro(Tables(spark, data_dir).zip_metro)


def zip_metro_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.zip_metro_fanout(Tables(spark, data_dir).zip_metro)


def unmatched_zip_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    zr = G.zip_regions(t.regions).select("region_id", "region", zip_code("region").alias("zip_code"))
    lookup = F.broadcast(t.zip_lookup.select(G.zip_text("zip").alias("zip_code")))
    return zr.join(lookup, "zip_code", "left_anti").select("region_id", "region", "zip_code")


def state_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    zr = G.with_tokens(G.zip_regions(t.regions)).select(
        "region_id", zip_code("region").alias("zip_code"), state_token("tokens").alias("state")
    )
    return (
        G.join_zip_lookup(zr, t.zip_lookup)
        .where(F.col("state") != F.col("state_id"))
        .select("region_id", "zip_code", "state", "state_id")
    )


def metro_city_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    parsed = G.parse_regions(G.zip_regions(t.regions), t.city_names, t.metro_backup)
    metros = F.broadcast(G.metro_vocabulary(t.metro_backup).withColumnRenamed("term", "city"))
    return parsed.where(F.col("city").isNotNull()).join(metros, "city", "left_semi").select(
        "region_id", "city", "metro"
    )


def suggest_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place names in region strings that no vocabulary has, with the nearest known spellings."""
    t = Tables(spark, data_dir)
    return L.unknown_names(t.regions, t.city_names, t.metro_backup)


# -- prices and reports ------------------------------------------------------

def build_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide price table, partitioned by category, and return it read back.

    Readers of one category (rentals, home values) then scan only its partition.
    """
    return _write(price_table(spark, data_dir), _out(spark, data_dir, "prices"), partition_by=["category"])


def median_rent_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.median_rent_by_metro(price_table(spark, data_dir))


def median_home_value_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.median_home_value_by_metro(price_table(spark, data_dir))


def approx_median_home_value_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.approx_median_home_value_by_metro(price_table(spark, data_dir))


def approx_rent_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.approx_rent_quantiles_by_state(price_table(spark, data_dir))


def national_rent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.national_rent_trend(price_table(spark, data_dir))


def monthly_median_rent_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.monthly_median_rent_by_state(price_table(spark, data_dir))


def state_rent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.state_rent_summary(price_table(spark, data_dir))


def median_rent_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.median_rent_by_county(price_table(spark, data_dir))


def median_rent_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """(zip_code, year, median_value, n_obs): the finest place level of the rent medians."""
    return T.median_by(price_table(spark, data_dir), "zip_code", "year")


def median_rent_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """(state, city, year, median_value, n_obs): city names repeat across states, so both key."""
    return T.median_by(price_table(spark, data_dir), "city", "year")


def home_value_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year growth of each metro's median home value, and the change in that growth."""
    return T.rent_growth(median_home_value_by_metro(spark, data_dir))


def metro_rent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.metro_rent_summary(price_table(spark, data_dir))


def rent_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.rent_growth(median_rent_by_metro(spark, data_dir))


def top_metros_by_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_metros_by_rent(median_rent_by_metro(spark, data_dir), k=10)


def rent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.rent_change(median_rent_by_metro(spark, data_dir))


def rent_to_value_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.rent_to_value_ratio(price_table(spark, data_dir))


def rent_by_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median rent per metro, year and bedroom count."""
    return D.rent_by_bedrooms(price_table(spark, data_dir), Tables(spark, data_dir).indicator_bedrooms)


def publish_rent_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly median rents and their growth at every place level, from the current facts."""
    geo = geo_table(spark, data_dir, one_metro=True)
    prices = P.build_prices(merge_value_updates(spark, data_dir), geo, Tables(spark, data_dir).indicators)
    return _write(D.rent_dashboard(prices), _out(spark, data_dir, "rent_dashboard"))


def estimate_zip_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest year's rent of every zip code, with or without rental data of its own."""
    t, geo = Tables(spark, data_dir), geo_table(spark, data_dir, one_metro=True)
    return D.zip_rent_estimates(P.build_prices(t.observations, geo, t.indicators), geo)


def compare_neighbouring_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zip's rent beside the median of the ten nearest ones, for a map of dear and cheap places."""
    estimates = estimate_zip_rents(spark, data_dir)
    return D.rents_beside_neighbours(estimates, Tables(spark, data_dir).zip_lookup)


def repair_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly series with values repaired that are wrong by a factor of ten or more."""
    return _write_series(X.repaired_series(regular_monthly_series(spark, data_dir)), spark, data_dir, "repaired_series")


def remove_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monthly series' trend, and its values without the yearly pattern."""
    return seasons.seasonally_adjusted(repair_series(spark, data_dir))


def reconcile_region_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published figures of counties, cities and metros beside the median of their zips."""
    t = Tables(spark, data_dir)
    places, members = L.place_areas(t.regions, t.city_names, geo_table(spark, data_dir, one_metro=True))
    return L.reconciled_levels(repair_series(spark, data_dir), places, members)


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly index of rents and home values per metro, which changing coverage does not move."""
    places = geo_table(spark, data_dir, one_metro=True)
    keep = lambda changes: _write(changes, _out(spark, data_dir, "series_changes"))
    return X.price_index(repair_series(spark, data_dir), places, Tables(spark, data_dir).indicators, keep)


def home_value_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each metro's home values fell at worst, and when they were back."""
    index = price_index(spark, data_dir).where(F.col("category") == P.HOME_VALUES)
    return X.worst_falls(index.checkpoint())


# -- facts and the value feed ------------------------------------------------

def _checked_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every fact row once and write both outcomes as partitions of one table."""
    t = Tables(spark, data_dir)
    checked = Fa.check_facts(t.observations, t.indicators, t.regions)
    return _write(checked, _out(spark, data_dir, "checked_facts"), partition_by=["status"])


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean facts: rows whose indicator and region are known, multiplicity kept.

    The quarantine is the other partition of the same written table.
    """
    checked = _checked_facts(spark, data_dir)
    return Fa.clean_facts(checked)


def load_text_snapshot(spark: SparkSession, data_dir: str, text_path: str) -> DataFrame:
    """Clean facts from comma-separated text with a header and NA for missing values.

    Cells may hold line breaks, so each file is read by one task: deliver large
    snapshots in several files.
    """
    t = Tables(spark, data_dir)
    facts = read_csv(spark, text_path, schema=OBSERVATIONS, null_value="NA")
    checked = Fa.check_facts(facts, t.indicators, t.regions)
    return Fa.clean_facts(_write(checked, _out(spark, data_dir, "checked_text"), partition_by=["status"]))


def invalid_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fa.quarantined_facts(_checked_facts(spark, data_dir))


def observation_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fa.key_duplicates(Tables(spark, data_dir).observations)


def ingest_value_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every landed page into one row per element and write the update table."""
    updates = Fa.feed_elements(Tables(spark, data_dir).value_pages)
    return _write(updates, _out(spark, data_dir, "feed_updates"))


def _known_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed elements with a known indicator and region; the others are written apart."""
    t = Tables(spark, data_dir)
    checked = _write(
        Fa.check_facts(Fa.feed_elements(t.value_pages), t.indicators, t.regions),
        _out(spark, data_dir, "checked_feed"),
        partition_by=["status"],
    )
    return checked.where(F.col("status") == Fa.VALID).drop("status")


def merge_value_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the clean facts; unknown feed keys go to a quarantine table."""
    merged = Fa.merge_updates(
        load_observations(spark, data_dir), _known_updates(spark, data_dir), parts=_series_buckets(spark, data_dir)
    )
    return _write_series(merged, spark, data_dir, "merged_facts")


def fact_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every value each fact has had, with the time in which it was current."""
    history = H.version_history(
        load_observations(spark, data_dir), _known_updates(spark, data_dir), parts=_series_buckets(spark, data_dir)
    )
    return _write(history, _out(spark, data_dir, "fact_versions"))


def regular_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current facts as monthly series without gaps."""
    return _write_series(H.monthly_series(merge_value_updates(spark, data_dir)), spark, data_dir, "monthly_series")


def feed_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that the feed added, revised and withdrew, per category and month."""
    t = Tables(spark, data_dir)
    return H.revision_report(load_observations(spark, data_dir), _known_updates(spark, data_dir), t.indicators)


def facts_by_region_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Fa.facts_by_region_type(t.observations, t.regions)


def mean_by_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fa.mean_by_indicator(Tables(spark, data_dir).observations, prefix="R")


def distinct_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fa.distinct_indicators(Tables(spark, data_dir).observations)


def distinct_region_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fa.distinct_region_types(Tables(spark, data_dir).regions)


def approx_regions_per_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fa.approx_regions_per_indicator(Tables(spark, data_dir).observations)


# -- audits ------------------------------------------------------------------

def audit_region_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = G.geo_with_lookups(t.regions, t.city_names, t.zip_lookup, t.zip_metro)
    return A.audit_region_backfill(rows)


def profile_rental_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.profile_rental_nulls(P.rentals(price_table(spark, data_dir)))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    stages = {
        "observations": t.observations,
        "regions": t.regions,
        "zip_regions": G.zip_regions(t.regions),
        "geo": geo_table(spark, data_dir),
    }
    return A.row_counts(stages, price_table(spark, data_dir))


def count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.count_by_category(price_table(spark, data_dir))


def any_null_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return any_null(Tables(spark, data_dir).indicators)


# -- sampling and models -----------------------------------------------------

_COPY_NUMBERS = ("fact_copy", "place_copy")


def _numbered_prices(spark: SparkSession, data_dir: str, category: str | None = None) -> DataFrame:
    """Price rows of one category or all, with numbers that tell equal rows apart for repeatable draws.

    Facts and places are numbered before they are joined, so only the category's
    narrow fact rows are shuffled.
    """
    t = Tables(spark, data_dir)
    codes = (P.in_category(t.indicators, category) if category else t.indicators).select("indicator_id")
    facts = t.observations.join(F.broadcast(codes), "indicator_id", "left_semi")
    geo = geo_table(spark, data_dir)
    geo = geo.select(*[c for c in geo.columns if c in P.PRICE_COLUMNS])
    return P.build_prices(number_copies(facts, "fact_copy"), number_copies(geo, "place_copy"),
                          t.indicators, carry=_COPY_NUMBERS)


def rental_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.training_rows(P.rentals(price_table(spark, data_dir)))


def _split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    # Drawn while the rows still have their metro, which tells the repeats of a fact apart.
    return M.training_rows(M.with_split(_numbered_prices(spark, data_dir, P.RENTALS)))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with split 'train' (80%) or 'test' (20%), seed 17, partitioning-independent."""
    return _split_rows(spark, data_dir).drop(*_COPY_NUMBERS)


def sample_home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% Bernoulli sample of the home-value rows, repeatable whatever the partitioning."""
    rows = _numbered_prices(spark, data_dir, P.HOME_VALUES)
    return sample_rows(rows, fraction=0.01, seed=17).drop(*_COPY_NUMBERS)


def sample_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% Bernoulli sample of the price rows of every category, repeatable whatever the partitioning."""
    return sample_rows(_numbered_prices(spark, data_dir), fraction=0.01, seed=17).drop(*_COPY_NUMBERS)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.index_categories(rental_training_rows(spark, data_dir))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.one_hot_slots(rental_training_rows(spark, data_dir))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.imputation(rental_training_rows(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.scaling(rental_training_rows(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of every training row, from stages fitted on the training split."""
    rows = _split_rows(spark, data_dir)
    fitted = Pipeline(stages=M.feature_stages()).fit(rows.where(F.col("split") == "train"))
    return fitted.transform(rows).select(
        "indicator_id", "region_id", "date", "value", "split", "features"
    )


def _fit(spark: SparkSession, data_dir: str) -> M.FittedModels:
    return M.fit_models(_split_rows(spark, data_dir))


def train_rent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, n_train, n_test, rmse) for the linear model and the forest."""
    return M.model_report(_fit(spark, data_dir))


_PREDICTION_COLUMNS = ["indicator_id", "region_id", "date", "zip_code", "value", "prediction"]


def linear_rent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.predictions(_fit(spark, data_dir), "linear_regression").select(*_PREDICTION_COLUMNS)


def forest_rent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.predictions(_fit(spark, data_dir), "random_forest").select(*_PREDICTION_COLUMNS)


def cross_validate_rent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out RMSE of each grid setting over 3 folds of the training split."""
    rows = _split_rows(spark, data_dir).where(F.col("split") == "train").drop("split")
    return M.cross_validate(rows, folds=3)


def select_rent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place and population features in the order in which they help to predict rent.

    Errors are those of the logarithm of the rent, so an error of 0.1 is about 10 %.  What
    kind of home an indicator stands for is known to every model from the start.
    """
    rows = rental_training_rows(spark, data_dir).where("value > 0").withColumn("log_value", F.log("value"))
    places = ["zip_code", "state", "county", "city", "population", "density"]
    return selection.select_features(rows, "log_value", places, given=["indicator_id"])


# -- files -------------------------------------------------------------------

def load_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop paging repeats, save a CSV snapshot, and continue from the saved copy.

    Raises if the saved copy holds a null region id.
    """
    regions = G.distinct_regions(Tables(spark, data_dir).regions)
    saved = snapshot(regions, _out(spark, data_dir, "regions_snapshot"))
    if saved.where(F.col("region_id").isNull()).limit(1).count() > 0:
        raise ValueError("region snapshot holds a null region_id")
    return saved


def export_rentals(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Write the rental price rows as CSV in ascending date order; return the export read back."""
    return _export(P.rentals(price_table(spark, data_dir)), _out(spark, data_dir, "rentals_csv"), single_file)


def export_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price rows of every category as CSV in ascending date order; return them read back.

    Place and indicator names repeat in every row, so the files are written with gzip.
    """
    return _export(price_table(spark, data_dir), _out(spark, data_dir, "prices_csv"), compression="gzip")


def _export(prices: DataFrame, folder: str, single_file: bool = False, compression: str | None = None) -> DataFrame:
    path = os.path.join(folder, uuid.uuid4().hex)
    # Region and indicator break date ties, so one busy month can still be split
    # across several sorted partitions.
    write_csv(prices, path, sort_by=["date", "region_id", "indicator_id"], single_file=single_file, compression=compression)
    return read_csv(prices.sparkSession, path, schema=PRICES)


def extract_metro_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked metro names of every stored page; writes the name list and returns it."""
    names = metro_names(Tables(spark, data_dir).metro_pages)
    return _write(names, _out(spark, data_dir, "metro_names"))


# -- streams -----------------------------------------------------------------

def stream_value_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed feed pages as a stream to the clean facts; return the upserted table.

    Progress is kept in a checkpoint, so a rerun reads only pages landed since.  Only
    months with new pages or corrected facts are written again.
    """
    t = Tables(spark, data_dir)
    root = _out(spark, data_dir, "feed_stream")
    pages = S.file_stream(spark, table_files(data_dir, "value_pages"), VALUE_PAGES)
    updates = os.path.join(root, "updates")
    S.upsert_feed(pages, t.indicators, t.regions, updates, os.path.join(root, "checkpoint"))
    clean = Fa.clean_facts(Fa.check_facts(t.observations, t.indicators, t.regions))
    return S.advance_state(spark, clean, updates, os.path.join(root, "state"))


def stream_monthly_rent_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the table of monthly median rents per metro over facts arriving as a stream."""
    t = Tables(spark, data_dir)
    root = _out(spark, data_dir, "monthly_median_stream")
    facts = S.file_stream(spark, table_files(data_dir, "observations"), OBSERVATIONS)
    S.monthly_median_rent(facts, geo_table(spark, data_dir), t.indicators, root,
                          os.path.join(root, "checkpoint"))
    return _write(S.monthly_median_table(spark, root), _out(spark, data_dir, "monthly_rent_median"))


def stream_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, elements and withdrawn values per hour of fetch time, as pages land."""
    root = _out(spark, data_dir, "feed_volume_stream")
    pages = S.file_stream(spark, table_files(data_dir, "value_pages"), VALUE_PAGES)
    S.feed_volume(pages, os.path.join(root, "table"), os.path.join(root, "checkpoint"))
    return S.feed_volume_table(spark, os.path.join(root, "table"))


# -- analytics ---------------------------------------------------------------

def _rent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    places = G.metro_geo(t.regions, t.zip_lookup, t.zip_metro)
    return An.rental_series(t.observations, places, t.indicators)


def rent_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series months whose rent departs sharply from the series' local level or trend."""
    return An.anomaly_flags(_rent_series(spark, data_dir))


def rent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next twelve months of median rent per metro, with a 95% band."""
    return An.forecast(An.monthly_metro_median(_rent_series(spark, data_dir)))


def rent_trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metros grouped by how their yearly median rent moves."""
    paths = An.yearly_growth_paths(An.yearly_metro_median(_rent_series(spark, data_dir)))
    return An.trajectory_clusters(paths, An.growth_years(paths), k=4)


def rent_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the forecast made from the fact snapshot against the feed's newer months.

    The forecast uses the snapshot only.  The actual medians come from the
    feed, for the months after the snapshot's last, which hold no snapshot facts.
    """
    t = Tables(spark, data_dir)
    places = G.metro_geo(t.regions, t.zip_lookup, t.zip_metro)
    history = An.monthly_metro_median(An.rental_series(t.observations, places, t.indicators))
    snapshot_end = t.observations.agg(F.max(F.last_day("date")).alias("end"))
    feed = Fa.feed_elements(t.value_pages).crossJoin(F.broadcast(snapshot_end)).where(F.col("date") > F.col("end"))
    feed = Fa.check_facts(feed.drop("end"), t.indicators, t.regions).where(F.col("status") == Fa.VALID)
    newer = Fa.merge_updates(t.observations.limit(0), feed)
    actual = An.monthly_metro_median(An.rental_series(newer, places, t.indicators))
    return An.score_forecast(An.forecast(history, horizon=12), actual)
