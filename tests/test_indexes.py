"""Repaired series, price indexes and nearest places against plain Python.  All values are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import median

import pytest

from geoprice.operators.nearest import nearest_places
from geoprice.plans.indexes import price_index, repaired_series, worst_falls


def month(i: int) -> dt.date:
    return dt.date(2000 + (i + 1) // 12, (i + 1) % 12 + 1, 1) - dt.timedelta(1)


def plain_repair(values):
    wrong = []
    for i, v in enumerate(values):
        around = values[max(0, i - 6) : i] + values[i + 1 : i + 7]
        level = median(around) if around else 0
        wrong.append(level > 0 and (v > 10 * level or v < level / 10))
    right, out = [i for i, w in enumerate(wrong) if not w], []
    for i, v in enumerate(values):
        a, b = max((j for j in right if j < i), default=None), min((j for j in right if j > i), default=None)
        if not wrong[i] or a is b is None:
            out.append((v, False))
        elif a is None or b is None:
            out.append((values[b if a is None else a], True))
        else:
            out.append((values[a] + (values[b] - values[a]) * (i - a) / (b - a), True))
    return out


def test_misplaced_values_are_repaired(spark):
    rng = random.Random(3)
    series = {r: [1000 + 10 * i + rng.random() for i in range(n)] for r, n in enumerate([40, 40, 9, 2, 1])}
    for r, i in [(0, 0), (0, 7), (0, 8), (1, 39), (2, 4), (3, 1)]:
        series[r][i] *= rng.choice([100, 0.01])
    rows = [("RAAA", r, month(i), v, False) for r, values in series.items() for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "indicator_id string, region_id long, month date, value double, is_filled boolean")
    found = {(r.region_id, r.month): (r.value, r.is_repaired) for r in repaired_series(table).collect()}
    wanted = {(r, month(i)): v for r, values in series.items() for i, v in enumerate(plain_repair(values))}
    assert found.keys() == wanted.keys() and sum(w[1] for w in wanted.values()) >= 5
    assert all(found[k] == (pytest.approx(v), repaired) for k, (v, repaired) in wanted.items())


def test_only_wide_series_go_through_windows(spark):
    near = math.nextafter(10.0, 11.0)
    series = {0: [1.0, 10.0, 1.0], 1: [1.0, near, 1.0], 2: [0.0, 5.0, 5.0, 5.0], 3: [-1.0, 1.0, 1.0, 1.0], 4: [2.0, 3.0]}
    rows = [("RAAA", r, month(i), v) for r, values in series.items() for i, v in enumerate(values)]
    repaired = repaired_series(spark.createDataFrame(rows, "indicator_id string, region_id long, month date, value double"))
    found = {(r.region_id, r.month): (r.value, r.is_repaired) for r in repaired.collect()}
    assert found == {(r, month(i)): v for r, values in series.items() for i, v in enumerate(plain_repair(values))}
    assert {k[0] for k, v in found.items() if v[1]} == {1, 2, 3}
    # Every window reads the wide series only.
    plan = repaired._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and plan.rindex("Window [") < plan.index("LeftSemi") and plan.index("LeftAnti") < plan.index("Window [")


def test_the_index_ignores_coverage_and_levels(spark):
    growth, rows = [1.0], []
    for i in range(30):
        growth.append(growth[-1] * (0.95 if 8 <= i < 14 else 1.03))
    for region in range(6):
        # Half of the series, the dear ones, end after a year; none has month 25.
        months = range(12) if region % 2 else range(30)
        rows += [("RAAA", region, month(i), growth[i] * (5000 if region % 2 else 700 + region)) for i in months if i != 25]
    series = spark.createDataFrame(rows, "indicator_id string, region_id long, month date, value double")
    places = spark.createDataFrame([(r, "M" if r < 5 else None) for r in range(6)], "region_id long, metro string")
    kinds = spark.createDataFrame([("RAAA", "Rentals")], "indicator_id string, category string")
    index = price_index(series, places, kinds).orderBy("month")
    found = index.collect()
    assert [r.n_series for r in found] == [0] + [5] * 11 + [3] * 13 + [0] + [3] * 3
    assert [r["index"] for r in found] == pytest.approx([100 * growth[i] for i in range(25)] + [100 * growth[i] / growth[26] for i in range(26, 30)])
    assert {r.base_month for r in found} == {month(0), month(26)}
    lost = worst_falls(index).collect()
    back = next(i for i in range(15, 30) if growth[i] >= growth[8])
    assert [tuple(r) for r in lost] == [("M", pytest.approx(growth[14] / growth[8] - 1), month(8), month(14), month(back) if back < 25 else None)]
    rising = spark.createDataFrame([("N", month(i), 100.0 + i, month(0)) for i in range(4)], "metro string, month date, index double, base_month date")
    assert [tuple(r) for r in worst_falls(rising).collect()] == [("N", 0.0, None, None, None)]


@pytest.mark.parametrize("n", [400, 7, 1])
def test_nearest_places_equal_all_pairs(spark, n):
    rng = random.Random(n)
    places = [(f"{i:05}", rng.gauss(40, 3 if i % 9 else 30), rng.gauss(-90, 5 if i % 9 else 60)) for i in range(n)]
    places[-1] = (places[-1][0], *places[0][1:])

    def apart(a, b):
        (la, ga), (lb, gb) = (map(math.radians, p[1:]) for p in (a, b))
        return math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ga - gb) / 2) ** 2

    wanted = {(a[0], b[0]) for a in places for b in sorted((b for b in places if b is not a), key=lambda b: (round(apart(a, b), 15), b[0]))[:10]}
    table = spark.createDataFrame(places, "zip string, lat double, lng double")
    assert {tuple(r) for r in nearest_places(table, "zip").collect()} == wanted
