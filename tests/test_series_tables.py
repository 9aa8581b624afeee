"""Tables of series are dealt so that later steps on a series move no rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geoprice.plans.facts import merge_updates
from geoprice.plans.history import monthly_series, version_history
from geoprice.plans.indexes import repaired_series
from geoprice.sources.versions import current, publish, unsorted_writes


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _facts(spark):
    return spark.range(4000).select(
        F.concat(F.lit("R"), F.col("id") % 5).alias("indicator_id"), (F.col("id") % 8).alias("region_id"),
        F.last_day(F.add_months(F.lit("2000-01-31").cast("date"), F.floor(F.col("id") / 40).cast("int"))).alias("date"), F.col("id").cast("double").alias("value"),
    )


def test_series_steps_on_a_written_table_do_not_shuffle(spark, tmp_path):
    table = str(tmp_path / "facts")
    written = publish(_facts(spark), table, bucket_by=["indicator_id", "region_id"], buckets=6)
    repaired = repaired_series(monthly_series(written))
    assert "Exchange hashpartitioning" not in _plan(repaired)
    assert repaired.count() == 4000 and sorted(current(spark, table).collect()) == sorted(_facts(spark).collect())


def test_version_history_deals_rows_once(spark):
    # The update is made up for the test.
    update = "fetch_id long, pos int, fetched_at timestamp, indicator_id string, region_id long, date date, value double"
    updates = spark.sql("SELECT 1L AS fetch_id, 1 AS pos, timestamp'2023-01-01' AS fetched_at, 'R0' AS indicator_id, 0L AS region_id, date'2000-01-31' AS date, 7.0D AS value").to(spark.createDataFrame([], update).schema)
    history = version_history(_facts(spark), updates, parts=6)
    plan = _plan(history).split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and history.count() == 4001


def test_tables_are_written_without_sorting(spark, tmp_path):
    spark.sql(f"CREATE TABLE by_status (id BIGINT, status STRING) USING parquet PARTITIONED BY (status) LOCATION '{tmp_path}/by_status'")
    plan = lambda: spark.sql("EXPLAIN INSERT INTO by_status SELECT id, string(id % 3) FROM range(9)").first()[0]
    try:
        assert "Sort [" in plan()
        with unsorted_writes(spark):
            assert "Sort [" not in plan()
        assert "Sort [" in plan()
    finally:
        spark.sql("DROP TABLE by_status")
    rows = spark.range(900).selectExpr("id", "string(id % 9) AS part").coalesce(1)
    assert sorted(publish(rows, str(tmp_path / "parts"), partition_by=["part"]).select("id", F.col("part").cast("string")).collect()) == sorted(rows.collect())


def test_facts_are_merged_without_sorting(spark):
    # The updates are made up for the test.
    update = "fetch_id long, pos int, fetched_at timestamp, indicator_id string, region_id long, date date, value double"
    day, first, second = dt.date(2000, 1, 31), dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2)
    updates = spark.createDataFrame([(2, 1, first, "R0", 0, day, 7.0), (1, 1, second, "R0", 0, day, None), (1, 2, first, "R9", 1, day, 3.0)], update)
    merged = merge_updates(_facts(spark), updates, parts=6)
    assert "SortAggregate" not in _plan(merged).split("== Initial Plan ==")[0].split("Union")[0]
    found = {(r.indicator_id, r.region_id): r.value for r in merged.where("updated_at IS NOT NULL").collect()}
    assert found == {("R0", 0): None, ("R9", 1): 3.0} and merged.count() == 4001
