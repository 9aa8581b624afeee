"""Quality profiles, views and the backfill, on small hand-built rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from geoprice.operators.quality import any_null, mismatches, null_profile, reconcile
from geoprice.plans import geo as G


def test_null_profile_counts_nulls_not_nan(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), "a"), (None, None)], "x double, s string")
    got = {r["column_name"]: r["n_null"] for r in null_profile(df).collect()}
    assert got == {"x": 1, "s": 2}
    with_nan = {r["column_name"]: r["n_null"] for r in null_profile(df, nan_counts=True).collect()}
    assert with_nan["x"] == 2


def test_any_null_counts_nan_and_is_false_when_empty(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b")], "x double, s string")
    assert tuple(any_null(df).first()) == (True, 1)
    empty = spark.createDataFrame([], "x double, s string")
    assert tuple(any_null(empty).first()) == (False, 0)


def test_reconcile_and_mismatches(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), (None, "b"), ("c", None)], "l string, r string")
    row = reconcile(df, {"check": {"f": ("l", "r")}}).first()
    assert (row["n_equal"], row["n_different"], row["n_left_null"], row["n_right_null"]) == (1, 1, 1, 1)
    assert [tuple(r) for r in mismatches(df, "l", "r").collect()] == [("a", "b")]


_text = st.one_of(st.none(), st.sampled_from(["NY", "TX", "Elm County", "Fairview", ""]))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(_text, _text, _text, _text, _text, _text), min_size=1, max_size=20))
def test_backfill_keeps_parsed_values(spark, rows):
    df = spark.createDataFrame(
        [(i, "00001", *r, None, None, None) for i, r in enumerate(rows)],
        "region_id long, zip_code string, state string, county string, city string, state_id string, "
        "county_name string, lookup_city string, population int, density double, crosswalk_metro string",
    )
    out = {r["region_id"]: r for r in G.backfill(df).collect()}
    assert len(out) == len(rows)
    for i, (state, county, city, state_id, county_name, lookup_city) in enumerate(rows):
        r = out[i]
        assert r["state"] == (state if state is not None else state_id)
        assert r["county"] == (county if county is not None else county_name)
        assert r["city"] == (city if city is not None else lookup_city)
