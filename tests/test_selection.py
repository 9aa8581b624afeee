"""Feature search and lasting table names.  All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest

from geoprice import jobs
from geoprice.plans.selection import select_features
from geoprice.sources.versions import current, publish, versions


def test_useful_features_are_chosen_and_random_ones_are_not(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        place, size, noise = rng.choice("abcdef"), rng.random(), rng.choice("uvwxyz")
        rows.append((10.0 * ord(place) + 30 * size + rng.random(), place, size if i % 50 else None, noise, rng.random()))
    rows += [(None, "a", 0.5, "u", 0.1), (float("nan"), "a", 0.5, "u", 0.1)]
    table = spark.createDataFrame(rows, "value double, place string, size double, noise string, other double")
    found = select_features(table, "value", ["noise", "place", "other", "size"]).collect()
    assert [(r.feature, r.chosen) for r in found[:3]] == [(None, True), ("place", True), ("size", True)]
    assert len(found) == 4 and not found[3].chosen
    assert found[0].error > 15 > 10 > found[1].error > 4 > found[2].error
    forced = select_features(table, "value", ["place"], given=["noise"]).collect()
    assert [(r.feature, r.chosen) for r in forced] == [(None, True), ("noise", True), ("place", True)]


def test_no_rows_have_no_error(spark):
    empty = spark.createDataFrame([], "value double, place string")
    assert [tuple(r)[:3] for r in select_features(empty, "value", ["place"]).collect()] == [(0, None, None)]


def test_another_session_finds_the_current_table(spark, tmp_path):
    table = str(tmp_path / "table")
    with pytest.raises(LookupError):
        current(spark, table)
    first = publish(spark.range(3), table)
    older = current(spark.newSession(), table)
    publish(spark.range(5), table)
    assert current(spark.newSession(), table).count() == 5
    assert first.count() == older.count() == 3
    assert [r.number for r in versions(spark, table).orderBy("number").collect()] == [0, 1]


def test_a_failed_write_leaves_the_current_table(spark, tmp_path):
    table = str(tmp_path / "table")
    publish(spark.range(3), table)
    with pytest.raises(Exception):
        publish(spark.range(3).selectExpr("raise_error('broken on purpose') AS id"), table)
    assert current(spark, table).count() == 3


def test_jobs_replace_their_tables(spark, sf001):
    jobs.load_observations(spark, sf001)
    again = jobs.load_observations(spark, sf001)
    now = jobs.current_table(spark.newSession(), sf001, "checked_facts")
    assert now.where("status = 'valid'").count() == again.count()


def test_price_sample_is_repeatable_and_of_the_right_size(spark, sf001):
    drawn, n = jobs.sample_prices(spark, sf001), jobs.price_table(spark, sf001).count()
    assert abs(drawn.count() - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1
    assert drawn.exceptAll(jobs.sample_prices(spark, sf001)).count() == 0
