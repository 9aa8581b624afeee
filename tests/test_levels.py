"""Near spellings, places beside their zips, and seasonal patterns against plain Python.  All values are made up."""

from __future__ import annotations

import datetime as dt
import random
from statistics import mean, median

import pytest

from geoprice.operators.spelling import nearest_spellings
from geoprice.plans.levels import place_areas, reconciled_levels, unknown_names
from geoprice.plans.seasons import seasonally_adjusted


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_spellings_equal_all_pairs(spark):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abñ-–𝄞") for _ in range(n))
    names = {word(rng.randint(1, 9)) for _ in range(150)} | {"a" * 3000}
    texts = {word(rng.randint(1, 11)) for _ in range(150)} | {"b" + "a" * 2998, "a" * 40, "ab" * 2000}
    for name in rng.sample(sorted(names), 60):
        letters = list(name)
        for _ in range(rng.randint(1, 3)):
            at = rng.randint(0, len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "–"])
        texts.add("".join(letters) or "b")
    wanted = set()
    for text in texts:
        near = {name: edits(text, name) for name in names if abs(len(text) - len(name)) <= 2}
        wanted |= {(text, name, d) for name, d in near.items() if d == min(near.values()) and d <= 2}
    found = nearest_spellings(
        spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame([(n,) for n in names], "name string")
    )
    assert sorted(tuple(r) for r in found.select("text", "name", "distance").collect()) == sorted(wanted)


def test_unknown_names_get_the_nearest_known_ones(spark):
    regions = [
        (1, "zip", "02134; MA; Bostn; Suffolk County"), (1, "zip", "02134; MA; Bostn; Suffolk County"), (2, "city", "Bostn;;MA;Bostn"),
        (3, "metro", "Salem–Keizer; OR"), (4, "city", "ma; Nowhere at all"), (5, "city", None), (6, "city", "Boston"),
    ]
    cities = spark.createDataFrame([("Boston", "Beantown"), ("Bostan", None), ("", "")], "city string, city_alias string")
    metros = spark.createDataFrame([("Salem-Keizer",), (None,)], "metros string")
    found = unknown_names(spark.createDataFrame(regions, "region_id long, region_type string, region string"), cities, metros)
    assert {tuple(r) for r in found.collect()} == {
        ("Bostn", "Boston", 1, 2), ("Bostn", "Bostan", 1, 2), ("Salem–Keizer", "Salem-Keizer", 1, 1),
        ("ma", None, None, 1), ("Nowhere at all", None, None, 1),
    }


def test_places_are_compared_with_their_own_zips(spark):
    regions = [
        (10, "county", "MA; Suffolk County"), (11, "county", "Suffolk County; MA"), (12, "county", "Suffolk County"),
        (13, "city", "MA; Boston"), (14, "metro", "A, B; MA; C; NH"), (15, "metro", "A, B; NH"), (16, "City", "MA; Boston"),
    ]
    geo = [(1, "MA", "Suffolk County", "Boston", "A, B, MA"), (2, "MA", "Suffolk County", None, "C, NH"),
           (3, "NH", "Suffolk County", "Boston", None), (4, "MA", "Suffolk County", "Boston", "C")]
    values = {1: 10.0, 2: 30.0, 3: 7.0, 4: 50.0, 10: 60.0, 11: 15.0, 12: 1.0, 13: 15.0, 14: 40.0, 15: 9.0, 16: 8.0}
    series = [("RAAA", r, month, v) for r, v in values.items() for month in (1, 2)] + [("RAAA", 10, 3, 5.0)]
    series += [("RAAB", r, 1, v) for r, v in ((1, 0.0), (4, 0.0), (13, 5.0))]
    places, members = place_areas(
        spark.createDataFrame(regions, "region_id long, region_type string, region string"),
        spark.createDataFrame([("Boston", None)], "city string, city_alias string"),
        spark.createDataFrame(geo, "region_id long, state string, county string, city string, metro string"),
    )
    found = reconciled_levels(spark.createDataFrame(series, "indicator_id string, region_id long, month int, value double"), places, members)
    assert {tuple(r) for r in found.select("region_id", "region_type", "indicator_id", "n_months", "median_ratio").collect()} == {
        (10, "county", "RAAA", 2, 2.0), (11, "county", "RAAA", 2, 0.5), (13, "city", "RAAA", 2, 0.5), (14, "metro", "RAAA", 2, 2.0),
    }


def month(i: int) -> dt.date:
    return dt.date(2000 + (i + 1) // 12, (i + 1) % 12 + 1, 1) - dt.timedelta(1)


def test_seasonal_patterns_are_removed(spark):
    rng = random.Random(2)
    series = {n: [500 + 3 * i + 40 * (i % 12 == 5) + rng.random() for i in range(n)] for n in (1, 13, 23, 24, 25, 61)}
    series[100] = [7.0 * i for i in range(100)]
    rows = [("RAAA", r, month(i), v) for r, values in series.items() for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "indicator_id string, region_id long, month date, value double")
    found = {(r.region_id, r.month): (r.value, r.trend, r.adjusted) for r in seasonally_adjusted(table).collect()}
    assert len(found) == len(rows)
    for region, values in series.items():
        n = len(values)
        trend = [
            (sum(values[i - 5 : i + 6]) + (values[i - 6] + values[i + 6]) / 2) / 12 if 6 <= i < n - 6 else None for i in range(n)
        ]
        usual = [[values[i] - trend[i] for i in range(s, n, 12) if trend[i] is not None] for s in range(12)]
        effects = [median(u) - mean(map(median, usual)) for u in usual] if n >= 24 else None
        for i, value in enumerate(values):
            adjusted = value - effects[i % 12] if effects else None
            assert found[region, month(i)] == (value, pytest.approx(trend[i]), pytest.approx(adjusted))
    assert all(found[100, month(i)][2] == pytest.approx(7.0 * i) for i in range(100))
