"""Physical plans: no Python in the flows, facts not shuffled for the joins, pruned scans."""

from __future__ import annotations

from geoprice import jobs
from geoprice.plans import prices as P


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_table_has_no_python_and_broadcasts_dimensions(spark, sf01):
    plan = _plan(jobs.price_table(spark, sf01))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") >= 2


def test_rental_rows_prune_fact_columns(spark, sf01):
    df = P.rentals(jobs.price_table(spark, sf01)).select("metro", "date", "value")
    text = _plan(df)
    assert "ReadSchema: struct<indicator_id:string,region_id:bigint,date:date,value:double>" in text
    assert "PythonUDF" not in text


def test_facts_are_not_shuffled_for_the_geo_join(spark, sf01):
    text = _plan(jobs.price_table(spark, sf01))
    assert "SortMergeJoin" not in text


def test_category_filter_reaches_indicator_scan(spark, sf01):
    df = P.rentals(jobs.price_table(spark, sf01))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,Rentals)" in text


def test_broadcast_only_under_the_row_cap(spark):
    from geoprice.operators.joins import broadcast_if_small

    big = spark.range(100000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    joined_small = big.join(broadcast_if_small(small, max_rows=100), "k")
    assert "BroadcastHashJoin" in _plan(joined_small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined_big = small.join(broadcast_if_small(big, max_rows=100), "k")
        assert "SortMergeJoin" in _plan(joined_big)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_fact_validation_does_not_shuffle_the_facts(spark, sf01):
    from geoprice.plans import facts as Fa
    from geoprice.sources.tables import Tables

    t = Tables(spark, sf01)
    text = _plan(Fa.check_facts(t.observations, t.indicators, t.regions))
    assert "SortMergeJoin" not in text and text.count("BroadcastHashJoin") >= 2
