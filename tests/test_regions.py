"""Region string parsing on hand-built rows with the awkward cases spelled out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoprice.functions.regions import county_token, region_tokens, state_token, strip_space, zip_code
from geoprice.plans import geo as G

# Made-up place names for the test: a city with an alias, a city that is also
# a metro name, and a second metro.
CITY_NAMES = [("Fairview", "Old Fairview"), ("Lakeside", "Lakeside")]
METROS = [("Lakeside",), ("Twin Rivers",)]

# (region, zip_code, state, county, city, metro), worked out by hand.
CASES = [
    ("00501; NY; Twin Rivers; Elm County; Fairview", "00501", "NY", "Elm County", "Fairview", "Twin Rivers"),
    ("10001", "10001", None, None, None, None),
    ("Fairview;TX;75001", "75001", "TX", None, "Fairview", None),
    ("60601; IL; Lakeside; Fairview", "60601", "IL", None, "Lakeside", "Lakeside"),
    ("70112; la; Elm Parish; fairview", "70112", None, None, None, None),
    ("30301; GA; AL; ELM COUNTY; Old Fairview", "30301", "GA", "ELM COUNTY", "Old Fairview", None),
    ("1234567;;\tPR", "12345", "PR", None, None, None),
    ("Fairview; TX", None, "TX", None, "Fairview", None),
    (None, None, None, None, None, None),
    (" 02134-0012 ; MA ; Elm county ", "02134", "MA", "Elm county", None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    regions = spark.createDataFrame(
        [(i, "zip", c[0]) for i, c in enumerate(CASES)], "region_id long, region_type string, region string"
    )
    cities = spark.createDataFrame(CITY_NAMES, "city string, city_alias string")
    metros = spark.createDataFrame(METROS, "metros string")
    rows = G.parse_regions(regions, cities, metros).collect()
    return {r["region_id"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_fields(parsed, i):
    _, zip_, state, county, city, metro = CASES[i]
    r = parsed[i]
    assert (r["zip_code"], r["state"], r["county"], r["city"], r["metro"]) == (zip_, state, county, city, metro)


def test_one_row_per_region(parsed):
    assert len(parsed) == len(CASES)


def test_tokens_keep_empty_pieces_and_count(spark):
    df = spark.createDataFrame([(" a ;;b\t;",), ("x",), (None,)], "region string")
    got = [r[0] for r in df.select(region_tokens("region")).collect()]
    assert got == [["a", "", "b", ""], ["x"], None]


def test_strip_handles_unicode_spaces(spark):
    df = spark.createDataFrame([("  x y　\n",)], "s string")
    assert df.select(strip_space("s")).first()[0] == "x y"


def test_state_is_case_sensitive_and_first(spark):
    df = spark.createDataFrame([("ca; NV; CA",)], "region string")
    toks = region_tokens("region")
    assert df.select(state_token(toks)).first()[0] == "NV"


def test_county_keeps_case(spark):
    df = spark.createDataFrame([("Borough X; Elm cOuNtY; Y County",)], "region string")
    assert df.select(county_token(region_tokens("region"))).first()[0] == "Elm cOuNtY"


def test_zip_is_unanchored(spark):
    df = spark.createDataFrame([("a1234567b",), ("1234",)], "region string")
    assert [r[0] for r in df.select(zip_code("region")).collect()] == ["12345", None]


def test_zip_text_pads_and_keeps_long_numbers(spark):
    df = spark.createDataFrame([(501,), (123456,), (None,)], "zip long")
    assert [r[0] for r in df.select(G.zip_text("zip")).collect()] == ["00501", "123456", None]
