"""Streaming flows: feed upserts, a running median rent per metro and month, feed volume.

All three read landed Parquet files as a file stream, keep their progress in a
checkpoint folder, and write through idempotent per-batch sinks
(``streaming.sinks``), so they can be stopped and restarted at any point
without losing or double-applying input.  ``run_available`` processes what has
landed and stops; calling it again later continues from the checkpoint.

* ``upsert_feed``: validates each page's elements against the dimensions,
  quarantines unknown keys, and appends the good elements as a batch of
  updates.  ``advance_state`` keeps the clean facts merged with all updates by
  the latest-wins rule, which depends neither on batch boundaries nor on arrival
  order.  The table is stored by month, and only months with new updates or
  corrected facts are written again.
* ``monthly_median_rent``: each batch appends how often it has each (metro, month,
  value).  These counts add up, in any order, so late rows count in their own month
  and no state is kept between batches.  Now and then old counts are merged.
* ``feed_volume``: pages, elements and withdrawn values per UTC hour of fetch
  time, with no watermark, so late pages count in their own hour.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geoprice.operators.joins import broadcast_if_small
from geoprice.operators.median import median_from_counts
from geoprice.plans.facts import FACT_COLUMNS, VALID, check_facts, feed_elements, merge_updates
from geoprice.plans.prices import PRICES_WITH, RENTALS
from geoprice.sources.versions import current, publish
from geoprice.streaming.sinks import latest_by_key, prepare_batches, read_batches, write_batch

UPDATE_DDL = (
    "fetch_id bigint, pos int, page_no int, fetched_at timestamp, indicator_id string, "
    "region_id bigint, date date, value double, status string"
)
FACTS_DDL = "indicator_id string, region_id bigint, date date, value double, updated_at timestamp"
COUNTS_DDL = "metro string, month date, value double, n bigint"
VOLUME_DDL = "window_start timestamp, n_pages bigint, n_rows bigint, n_null_values bigint"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` (optionally only names matching ``glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(query_builder, checkpoint: str) -> StreamingQuery:
    """Start ``query_builder`` (a DataStreamWriter) on what has landed, wait for it, and return it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


# -- feed upserts ------------------------------------------------------------

def upsert_feed(
    pages: DataFrame,
    indicators: DataFrame,
    regions: DataFrame,
    updates_path: str,
    checkpoint: str,
) -> StreamingQuery:
    """Apply landed feed pages: checked elements land per batch, unknown keys as quarantine."""
    spark = pages.sparkSession
    prepare_batches(spark, updates_path, UPDATE_DDL)

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = check_facts(feed_elements(batch), indicators, regions)
        write_batch(checked, updates_path, batch_id)

    return run_available(pages.writeStream.foreachBatch(apply), checkpoint)


def applied_updates(spark: SparkSession, updates_path: str) -> DataFrame:
    """Feed elements applied so far with known keys."""
    return read_batches(spark, updates_path, UPDATE_DDL).where(F.col("status") == VALID)


def quarantined_updates(spark: SparkSession, updates_path: str) -> DataFrame:
    """Feed elements set aside because their indicator or region is unknown."""
    return read_batches(spark, updates_path, UPDATE_DDL).where(F.col("status") != VALID)


def advance_state(spark: SparkSession, base_facts: DataFrame, updates_path: str, state_root: str) -> DataFrame:
    """The fact table after all updates so far: ``base_facts`` merged with them by month.

    A manifest names, for each month, the folder of its rows and what they were made
    from: a digest of the month's base facts and its newest update batch.  Months for
    which either has changed are written to a new folder; the files of all others stay as
    they are.  The manifest changes in one step, so a reader sees all months before or
    after a run, and a run that fails changes nothing.
    """
    month = F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("none"))
    updates = applied_updates(spark, updates_path)
    digest = F.concat_ws("-", F.count("*"), F.sum(F.xxhash64(*FACT_COLUMNS).cast("decimal(38,0)")))
    facts = base_facts.groupBy(month.alias("month")).agg(digest.alias("facts"))
    batches = updates.groupBy(month.alias("month")).agg(F.max("batch_id").cast("string").alias("batch"))
    # At most as many rows as the calendar has months.
    sources = {r.month: (r.facts, r.batch) for r in facts.join(batches, "month", "full").collect()}
    manifest = os.path.join(state_root, "manifest")
    try:
        stored = {r.month: r for r in current(spark, manifest).collect()}
    except LookupError:
        stored = {}
    changed = [m for m, made_from in sources.items() if m not in stored or made_from != (stored[m].facts, stored[m].batch)]
    folder = {m: r.folder for m, r in stored.items() if m in sources}
    if changed or len(folder) < len(stored):
        version = os.path.join(state_root, "months", uuid.uuid4().hex)
        merged = merge_updates(base_facts.where(month.isin(changed)), updates.where(month.isin(changed)))
        merged.withColumn("month", month).hint("rebalance", "month").write.partitionBy("month").parquet(version)
        folder |= {m: os.path.join(version, f"month={m}") for m in changed}
        rows = [(m, *sources[m], folder[m]) for m in sources]
        publish(spark.createDataFrame(rows, "month string, facts string, batch string, folder string").coalesce(1), manifest)
    return spark.read.schema(FACTS_DDL).parquet(*folder.values()) if folder else spark.createDataFrame([], FACTS_DDL)


# -- running median rent per metro and month ---------------------------------

def rental_values(facts: DataFrame, geo: DataFrame, indicators: DataFrame) -> DataFrame:
    """(metro, month, value) of rental facts with a metro and a value, streaming or not."""
    rent_codes = F.broadcast(
        indicators.where(F.col("category") == RENTALS).select("indicator_id")
    )
    return (
        facts.join(rent_codes, "indicator_id", "inner")
        .join(broadcast_if_small(geo.select("region_id", "metro")), "region_id", "inner")
        .where(F.col("metro").isNotNull() & F.col("value").isNotNull())
        .select("metro", F.last_day("date").alias("month"), "value")
    )


def monthly_median_rent(
    facts_stream: DataFrame,
    geo: DataFrame,
    indicators: DataFrame,
    out_path: str,
    checkpoint: str,
    merge_after: int = 50,
) -> StreamingQuery:
    """Count the rents per metro, month and value as facts arrive.

    Each batch writes its own counts.  Once ``merge_after`` batches have come since the
    last merge, their counts are added to it, so that readers need not sum ever more files.
    """
    spark = facts_stream.sparkSession
    counts_path = os.path.join(out_path, "counts")
    prepare_batches(spark, counts_path, COUNTS_DDL)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("metro", "month", "value").agg(F.count("*").alias("n")), counts_path, batch_id)

    query = run_available(rental_values(facts_stream, geo, indicators).writeStream.foreachBatch(apply), checkpoint)
    newest = read_batches(spark, counts_path, COUNTS_DDL).agg(F.max("batch_id")).first()[0]
    if newest is not None and newest - _merged_through(spark, out_path) >= merge_after:
        publish(_summed_counts(spark, out_path).withColumn("through", F.lit(newest)), os.path.join(out_path, "merged"))
    return query


def _merged_counts(spark: SparkSession, out_path: str) -> DataFrame:
    try:
        return current(spark, os.path.join(out_path, "merged"))
    except LookupError:
        return spark.createDataFrame([], f"{COUNTS_DDL}, through int")


def _merged_through(spark: SparkSession, out_path: str) -> int:
    """The last batch whose counts are merged, or -1."""
    through = _merged_counts(spark, out_path).agg(F.max("through")).first()[0]
    return -1 if through is None else through


def _summed_counts(spark: SparkSession, out_path: str) -> DataFrame:
    newer = read_batches(spark, os.path.join(out_path, "counts"), COUNTS_DDL).where(F.col("batch_id") > _merged_through(spark, out_path))
    counts = _merged_counts(spark, out_path).drop("through").unionByName(newer.drop("batch_id"))
    return counts.groupBy("metro", "month", "value").agg(F.sum("n").alias("n"))


def monthly_median_table(spark: SparkSession, out_path: str) -> DataFrame:
    """(metro, month, median_value, n_obs) from all counts of ``monthly_median_rent`` so far."""
    medians = median_from_counts(_summed_counts(spark, out_path), ["metro", "month"], "value", "n")
    return medians.select("metro", "month", "median_value", "n_obs")


# -- feed volume -------------------------------------------------------------

def feed_volume(pages: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Pages, elements and withdrawn values per UTC hour of fetch time, maintained as pages land."""
    spark = pages.sparkSession
    prepare_batches(spark, out_path, VOLUME_DDL)
    hourly = pages.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sum(F.size("rows")).cast("bigint").alias("n_rows"),
        F.sum(F.size(F.filter("rows", lambda e: e["value"].isNull()))).cast("bigint").alias("n_null_values"),
    ).select(F.col("w.start").alias("window_start"), "n_pages", "n_rows", "n_null_values")

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    return run_available(hourly.writeStream.outputMode("update").foreachBatch(apply), checkpoint)


def feed_volume_table(spark: SparkSession, out_path: str) -> DataFrame:
    vol = read_batches(spark, out_path, VOLUME_DDL)
    return latest_by_key(vol, ["window_start"], ["n_pages", "n_rows", "n_null_values"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): what each stream's final table equals once
# every input has arrived, over the raw tables as views.

STREAM_MONTHLY_RENT_MEDIAN_SQL = PRICES_WITH + """
SELECT metro, last_day(date) AS month, median(value) AS median_value, count(value) AS n_obs
FROM prices WHERE category = 'Rentals' AND value IS NOT NULL AND metro IS NOT NULL
GROUP BY 1, 2"""

STREAM_FEED_VOLUME_SQL = """
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start,
       count(*) AS n_pages, sum(len(rows)) AS n_rows,
       sum(len(list_filter(rows, lambda e: e.value IS NULL))) AS n_null_values
FROM value_pages GROUP BY 1"""
