"""What the value feed changed: fact versions, revisions, and regular monthly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoprice.operators.joins import broadcast_if_small
from geoprice.operators.median import exact_median
from geoprice.plans.facts import FACT_KEY, FEED_WITH, MERGE_VALUE_UPDATES_SQL, SERIES, SERIES_WINDOW, merge_updates


def version_history(facts: DataFrame, updates: DataFrame, parts: int | None = None) -> DataFrame:
    """Every value a fact has had: (key, version, value, valid_from, valid_to).

    The first version of a fact in ``facts`` has no valid_from and the current one no
    valid_to.  Updates fetched at one time count as one, and an update that repeats the
    value before it makes no version.  A key has as many rows as it was fetched, so the
    windows over a key are small.  ``parts`` is the number of partitions that the rows are
    dealt to, once for all steps; it bounds what one task sorts.
    """
    whole = F.struct(F.lit(None).cast("long").alias("fetch_id"), F.lit(None).cast("int").alias("pos"), "value")
    rows = facts.select(*FACT_KEY, F.lit(None).cast("timestamp").alias("valid_from"), F.lit(False).alias("_fetched"), whole.alias("_last"))
    rows = rows.unionByName(updates.select(
        *FACT_KEY, F.col("fetched_at").alias("valid_from"), F.lit(True).alias("_fetched"), F.struct("fetch_id", "pos", "value").alias("_last")
    ))
    if parts:
        rows = rows.repartition(parts, *SERIES)
    values = rows.groupBy(*FACT_KEY, "valid_from", "_fetched").agg(F.max("_last").getField("value").alias("value"))
    order = Window.partitionBy(*FACT_KEY).orderBy(F.col("valid_from").asc_nulls_first())
    versions = values.select(
        "*", F.row_number().over(order).alias("_n"), F.lag("value").over(order).alias("_before")
    ).where((F.col("_n") == 1) | ~F.col("value").eqNullSafe(F.col("_before")))
    return versions.select(
        *FACT_KEY, F.row_number().over(order).alias("version"), "value", "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
    )


def monthly_series(facts: DataFrame) -> DataFrame:
    """One row per indicator, region and month from the first value to the last.

    A month without a value lies on the straight line between its neighbours and has
    ``is_filled``.  Of several values in a month the largest counts.
    """
    pair = ["indicator_id", "region_id"]
    months = facts.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy(
        *pair, F.last_day("date").alias("month")
    ).agg(F.max("value").alias("value"))
    number = lambda month: F.year(month) * 12 + F.month(month)
    order = Window.partitionBy(*SERIES_WINDOW).orderBy("month")
    spans = months.select("*", F.lead("month").over(order).alias("_until"), F.lead("value").over(order).alias("_next")).select(
        *pair, "month", "value", F.coalesce("_next", "value").alias("_next"),
        F.coalesce(number("_until") - number("month"), F.lit(1)).alias("_gap"),
    ).select("*", F.explode(F.sequence(F.lit(0), F.col("_gap") - 1)).alias("_step"))
    between = F.col("value") + (F.col("_next") - F.col("value")) * F.col("_step") / F.col("_gap")
    return spans.select(
        *pair, F.last_day(F.add_months("month", F.col("_step"))).alias("month"),
        F.when(F.col("_step") == 0, F.col("value")).otherwise(between).alias("value"),
        (F.col("_step") > 0).alias("is_filled"),
    )


def revision_report(facts: DataFrame, updates: DataFrame, indicators: DataFrame) -> DataFrame:
    """Facts that the feed added, revised, withdrew or left alone, per category and month.

    ``median_change`` is the median relative change of the revised facts.  Only facts that
    the feed names are regrouped.
    """
    named = updates.select(*FACT_KEY).distinct()
    old = facts.join(broadcast_if_small(named), FACT_KEY, "left_semi").groupBy(*FACT_KEY).agg(F.max("value").alias("old"))
    new = merge_updates(facts.limit(0), updates).select(*FACT_KEY, F.col("value").alias("new"))
    known = F.broadcast(indicators.select("indicator_id", "category"))
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    revised = had & has & (F.col("old") != F.col("new"))
    # A null category is a group of its own, so it gets a key that joins.
    group = ["has_category", "name", "month"]
    rows = new.join(old, FACT_KEY, "left").join(known, "indicator_id").select(
        F.col("category").isNotNull().alias("has_category"), F.coalesce("category", F.lit("")).alias("name"),
        F.last_day("date").alias("month"), (~had & has).alias("added"), revised.alias("revised"), (had & ~has).alias("withdrawn"),
        F.when(revised & (F.col("old") != 0), F.col("new") / F.col("old") - 1).alias("change"),
    ).checkpoint()
    counts = rows.groupBy(*group).agg(
        F.count_if("added").alias("n_added"), F.count_if(F.coalesce("revised", F.lit(False))).alias("n_revised"),
        F.count_if("withdrawn").alias("n_withdrawn"), F.count("*").alias("_all"),
    )
    changes = exact_median(rows, group, "change", out="median_change")
    return counts.join(changes, group, "left").select(
        F.when(F.col("has_category"), F.col("name")).alias("category"), "month", "n_added", "n_revised", "n_withdrawn",
        (F.col("_all") - F.col("n_added") - F.col("n_revised") - F.col("n_withdrawn")).alias("n_unchanged"), "median_change",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables as views.

FACT_VERSION_HISTORY_SQL = FEED_WITH + """,
versions AS (
  SELECT indicator_id, region_id, date, max(value) AS value, NULL AS valid_from
  FROM checked WHERE status = 'valid' GROUP BY 1, 2, 3
  UNION ALL
  SELECT indicator_id, region_id, date, arg_max_null(value, (fetch_id, pos)), fetched_at
  FROM good_feed GROUP BY indicator_id, region_id, date, fetched_at),
compared AS (
  SELECT *, row_number() OVER w AS n, lag(value) OVER w AS before FROM versions
  WINDOW w AS (PARTITION BY indicator_id, region_id, date ORDER BY valid_from NULLS FIRST))
SELECT indicator_id, region_id, date, CAST(row_number() OVER w AS INTEGER) AS version, value,
       valid_from, lead(valid_from) OVER w AS valid_to
FROM compared WHERE n = 1 OR value IS DISTINCT FROM before
WINDOW w AS (PARTITION BY indicator_id, region_id, date ORDER BY valid_from NULLS FIRST)"""

REGULAR_MONTHLY_SERIES_SQL = "WITH merged AS (" + MERGE_VALUE_UPDATES_SQL + """),
months AS (
  SELECT indicator_id, region_id, last_day(date) AS month, max(value) AS value
  FROM merged WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3),
spans AS (
  SELECT *, coalesce(datediff('month', month, lead(month) OVER w), 1) AS gap,
         coalesce(lead(value) OVER w, value) AS next_value
  FROM months WINDOW w AS (PARTITION BY indicator_id, region_id ORDER BY month)),
steps AS (SELECT *, unnest(range(gap)) AS step FROM spans)
SELECT indicator_id, region_id,
       last_day(CAST(date_trunc('month', month) + to_months(CAST(step AS INTEGER)) AS DATE)) AS month,
       value + (next_value - value) * step / gap AS value, step > 0 AS is_filled
FROM steps"""

FEED_REVISION_REPORT_SQL = FEED_WITH + ",\nmerged AS (" + MERGE_VALUE_UPDATES_SQL + """),
base AS (
  SELECT indicator_id, region_id, date, max(value) AS old FROM checked WHERE status = 'valid' GROUP BY 1, 2, 3),
named AS (SELECT DISTINCT indicator_id, region_id, date FROM good_feed),
compared AS (
  SELECT i.category, last_day(date) AS month, b.old, m.value AS new
  FROM named JOIN merged m USING (indicator_id, region_id, date)
  LEFT JOIN base b USING (indicator_id, region_id, date) JOIN indicators i USING (indicator_id))
SELECT category, month,
       count(*) FILTER (WHERE old IS NULL AND new IS NOT NULL) AS n_added,
       count(*) FILTER (WHERE old <> new) AS n_revised,
       count(*) FILTER (WHERE old IS NOT NULL AND new IS NULL) AS n_withdrawn,
       count(*) FILTER (WHERE old = new OR (old IS NULL AND new IS NULL)) AS n_unchanged,
       median(new / old - 1) FILTER (WHERE old <> new AND old <> 0) AS median_change
FROM compared GROUP BY 1, 2"""
