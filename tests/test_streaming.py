"""Streams over pages landing in several files, with stops and restarts in between."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import multiset
from geoprice import jobs
from geoprice.operators.median import exact_median
from geoprice.plans import facts as Fa
from geoprice.sources.schemas import OBSERVATIONS, RAW_TABLES, VALUE_PAGES
from geoprice.sources.tables import Tables
from geoprice.streaming import flows as S
from geoprice.streaming.sinks import batch_folder, latest_by_key, prepare_batches, read_batches, write_batch


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_staging", name))
    staged = os.path.join(folder, "_staging", name)
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staged, f), os.path.join(folder, f"{name}.parquet"))


def test_feed_upserts_survive_restarts_and_any_order(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    pages = t.value_pages
    # Late pages first: the newest third lands before the oldest.
    _land(pages.where(F.col("fetch_id") % 3 == 2), landing, "a")
    stream = S.file_stream(spark, landing, VALUE_PAGES, glob="*.parquet", max_files_per_trigger=1)
    base = Fa.clean_facts(Fa.check_facts(t.observations, t.indicators, t.regions))
    updates, ckpt = str(tmp_path / "updates"), str(tmp_path / "ckpt")
    S.upsert_feed(stream, t.indicators, t.regions, updates, ckpt)
    _land(pages.where(F.col("fetch_id") % 3 == 0), landing, "b")
    _land(pages.where(F.col("fetch_id") % 3 == 1), landing, "c")
    stream = S.file_stream(spark, landing, VALUE_PAGES, glob="*.parquet", max_files_per_trigger=1)
    S.upsert_feed(stream, t.indicators, t.regions, updates, ckpt)
    S.upsert_feed(stream, t.indicators, t.regions, updates, ckpt)  # nothing new: no change
    got = S.advance_state(spark, base, updates, str(tmp_path / "state"))
    elements = Fa.check_facts(Fa.feed_elements(pages), t.indicators, t.regions)
    want = Fa.merge_updates(base, elements.where(F.col("status") == Fa.VALID))
    assert multiset(got.collect()) == multiset(want.collect())
    quarantined = S.quarantined_updates(spark, updates).count()
    assert quarantined == elements.where(F.col("status") != Fa.VALID).count()


def test_monthly_median_stream_equals_batch(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    landing = str(tmp_path / "facts")
    os.makedirs(landing)
    obs = t.observations
    _land(obs.where(F.col("region_id") % 2 == 1), landing, "late")
    geo = jobs.geo_table(spark, sf01)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    S.monthly_median_rent(S.file_stream(spark, landing, OBSERVATIONS, glob="*.parquet"), geo,
                          t.indicators, out, ckpt)
    _land(obs.where(F.col("region_id") % 2 == 0), landing, "early")
    S.monthly_median_rent(S.file_stream(spark, landing, OBSERVATIONS, glob="*.parquet"), geo,
                          t.indicators, out, ckpt)
    got = S.monthly_median_table(spark, out)
    want = exact_median(S.rental_values(obs, geo, t.indicators), ["metro", "month"], "value")
    assert multiset(got.collect()) == multiset(want.select(*got.columns).collect())


def test_feed_volume_stream_equals_batch(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    pages = t.value_pages
    _land(pages.where(F.col("fetch_id") % 2 == 0), landing, "a")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    S.feed_volume(S.file_stream(spark, landing, VALUE_PAGES, glob="*.parquet"), out, ckpt)
    _land(pages.where(F.col("fetch_id") % 2 == 1), landing, "b")
    S.feed_volume(S.file_stream(spark, landing, VALUE_PAGES, glob="*.parquet"), out, ckpt)
    got = S.feed_volume_table(spark, out)
    sums = got.agg(F.sum("n_pages"), F.sum("n_rows"), F.sum("n_null_values")).first()
    total = pages.agg(
        F.count(F.lit(1)), F.sum(F.size("rows")),
        F.sum(F.size(F.filter("rows", lambda e: e["value"].isNull()))),
    ).first()
    assert tuple(sums) == tuple(total)
    hours = pages.groupBy(
        F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600).alias("window_start")
    ).count()
    assert multiset(got.select("window_start", "n_pages").collect()) == multiset(hours.collect())


def test_state_versions_fold_new_batches_only(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    pages = t.value_pages
    base = Fa.clean_facts(Fa.check_facts(t.observations, t.indicators, t.regions))
    updates, ckpt, state_root = str(tmp_path / "updates"), str(tmp_path / "ckpt"), str(tmp_path / "state")
    # Newest pages first, oldest last, over two runs.
    _land(pages.where(F.col("fetch_id") % 2 == 0), landing, "a")
    S.upsert_feed(S.file_stream(spark, landing, VALUE_PAGES, glob="*.parquet"), t.indicators, t.regions,
                  updates, ckpt)
    first = S.advance_state(spark, base, updates, state_root)
    _land(pages.where(F.col("fetch_id") % 2 == 1), landing, "b")
    S.upsert_feed(S.file_stream(spark, landing, VALUE_PAGES, glob="*.parquet"), t.indicators, t.regions,
                  updates, ckpt)
    second = S.advance_state(spark, base, updates, state_root)
    again = S.advance_state(spark, base, updates, state_root)
    elements = Fa.check_facts(Fa.feed_elements(pages), t.indicators, t.regions)
    want = Fa.merge_updates(base, elements.where(F.col("status") == Fa.VALID))
    assert first.count() <= second.count()
    assert multiset(second.collect()) == multiset(want.collect())
    assert multiset(again.collect()) == multiset(want.collect())


def _files(folder):
    return {os.path.join(at, f) for at, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_only_changed_months_are_written_again(spark, tmp_path):
    facts = lambda *rows: spark.createDataFrame([("RAAA", 1, *r) for r in rows], "indicator_id string, region_id long, d string, value double").selectExpr(
        "indicator_id", "region_id", "cast(d AS date) AS date", "value")
    base = facts(("2022-01-31", 1.0), ("2022-02-28", 2.0), ("2022-03-31", 3.0))
    updates, root = str(tmp_path / "updates"), str(tmp_path / "state")
    prepare_batches(spark, updates, S.UPDATE_DDL)
    values = lambda state: [r.value for r in state.orderBy("date").collect()]
    assert values(S.advance_state(spark, base, updates, root)) == [1.0, 2.0, 3.0]
    before = _files(root)
    element = facts(("2022-02-28", 7.0)).selectExpr("1L AS fetch_id", "1 AS pos", "1 AS page_no", "timestamp'2023-01-02' AS fetched_at", "*", "'valid' AS status")
    write_batch(element, updates, 0)
    assert values(S.advance_state(spark, base, updates, root)) == [1.0, 7.0, 3.0]
    added = _files(root) - before
    assert before <= _files(root) and {m for f in added for m in f.split("/") if m.startswith("month=")} == {"month=2022-02"}
    S.advance_state(spark, base, updates, root)
    assert _files(root) == before | added
    # A corrected snapshot counts at once, and leaves the feed's value.
    assert values(S.advance_state(spark, facts(("2022-01-31", 5.0), ("2022-02-28", 2.5)), updates, root)) == [5.0, 7.0]


def test_streams_equal_batch_jobs_after_a_second_file_and_a_correction(spark, sf001, tmp_path):
    for name in RAW_TABLES:
        os.symlink(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    data = str(tmp_path)
    equal = lambda: multiset(jobs.stream_value_pages(spark, data).collect()) == multiset(jobs.merge_value_updates(spark, data).collect())
    assert equal()
    pages = Tables(spark, sf001).value_pages.withColumn("fetch_id", F.col("fetch_id") + 1_000_000).withColumn("fetched_at", F.expr("fetched_at + interval 90 days"))
    _land(pages.where("fetch_id % 4 = 0"), data, "value_pages_later")
    facts = Tables(spark, sf001).observations.withColumn("value", F.col("value") + 1).coalesce(1)
    os.remove(tmp_path / "observations.parquet")
    facts.write.parquet(str(tmp_path / "observations.parquet"))
    assert equal()
    assert jobs.stream_feed_volume(spark, data).agg(F.sum("n_pages")).first()[0] == Tables(spark, data).value_pages.count()


def test_monthly_counts_add_up_over_batches_merges_and_replays(spark, sf001, tmp_path):
    t, landing, out = Tables(spark, sf001), str(tmp_path / "facts"), str(tmp_path / "out")
    os.makedirs(landing)
    geo = jobs.geo_table(spark, sf001)
    for part in range(4):
        _land(t.observations.where(F.pmod("region_id", F.lit(4)) == part), landing, f"part{part}")
        stream = S.file_stream(spark, landing, OBSERVATIONS, glob="*.parquet")
        S.monthly_median_rent(stream, geo, t.indicators, out, str(tmp_path / "ckpt"), merge_after=2)
    # The last batch is written again, as after a failure.
    counts = spark.read.parquet(batch_folder(os.path.join(out, "counts"), 3)).collect()
    write_batch(spark.createDataFrame(counts, S.COUNTS_DDL), os.path.join(out, "counts"), 3)
    got = S.monthly_median_table(spark, out)
    want = exact_median(S.rental_values(t.observations, geo, t.indicators), ["metro", "month"], "value")
    assert multiset(got.collect()) == multiset(want.select(*got.columns).collect())


def test_state_starts_from_the_facts_when_no_page_has_landed(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    base = Fa.clean_facts(Fa.check_facts(t.observations, t.indicators, t.regions))
    updates, ckpt, state_root = str(tmp_path / "updates"), str(tmp_path / "ckpt"), str(tmp_path / "state")
    S.upsert_feed(S.file_stream(spark, landing, VALUE_PAGES, glob="*.parquet"), t.indicators, t.regions,
                  updates, ckpt)
    empty = S.advance_state(spark, base, updates, state_root)
    want = Fa.merge_updates(base, S.applied_updates(spark, updates))
    assert multiset(empty.collect()) == multiset(want.collect())
    _land(t.value_pages, landing, "all")
    S.upsert_feed(S.file_stream(spark, landing, VALUE_PAGES, glob="*.parquet"), t.indicators, t.regions,
                  updates, ckpt)
    full = S.advance_state(spark, base, updates, state_root)
    elements = Fa.check_facts(Fa.feed_elements(t.value_pages), t.indicators, t.regions)
    assert multiset(full.collect()) == multiset(
        Fa.merge_updates(base, elements.where(F.col("status") == Fa.VALID)).collect()
    )


def test_replayed_batch_replaces_its_own_rows(spark, tmp_path):
    path = str(tmp_path / "sink")
    ddl = "k string, v long"
    prepare_batches(spark, path, ddl)
    write_batch(spark.createDataFrame([("a", 1), ("b", 1)], ddl), path, 0)
    write_batch(spark.createDataFrame([("a", 2)], ddl), path, 1)
    write_batch(spark.createDataFrame([("a", 2)], ddl), path, 1)  # the same batch again after a failure
    rows = read_batches(spark, path, ddl)
    assert rows.count() == 3
    assert sorted(tuple(r) for r in latest_by_key(rows, ["k"], ["v"]).collect()) == [("a", 2), ("b", 1)]
