"""Text snapshots, exports and landed pages keep every value."""

from __future__ import annotations

import glob
import gzip
import json
import os

from geoprice import jobs
from geoprice.sources.schemas import PRICES

# Awkward made-up region strings for the round trip.
ODD_REGIONS = [
    (1, "zip", "00501; NY; Elm County"),
    (2, "zip", None),
    (3, "zip", ""),
    (4, "zip", '  lead and trail  '),
    (5, "zip", "tab\there; doubled  spaces ;"),
    (6, "city", 'quote " inside, and comma'),
    (7, "zip", "Montaña; Rivière "),
    (8, "zip", "line\nbreak"),
    (9, "zip", "x" * 5000),
]


def test_export_rentals_round_trip(spark, sf01):
    back = jobs.export_rentals(spark, sf01)
    from geoprice.plans import prices as P

    direct = P.rentals(jobs.price_table(spark, sf01))
    assert back.schema == PRICES
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_price_export_is_compressed_text_in_date_order(spark, sf001):
    back = jobs.export_prices(spark, sf001)
    lines, size = [], 0
    for path in sorted(f.removeprefix("file://") for f in back.inputFiles()):
        with gzip.open(path, "rt", encoding="utf-8") as text:
            assert next(text).startswith("indicator_id,region_id,date,value,")
            lines += text.readlines()
        size += os.path.getsize(path)
    dates = [line.split(",")[2] for line in lines]
    assert dates == sorted(dates) and len(dates) == jobs.price_table(spark, sf001).count()
    assert size < sum(map(len, lines)) / 4


def test_load_regions_round_trip(spark, sf01):
    back = jobs.load_regions(spark, sf01)
    regions = spark.read.parquet(os.path.join(sf01, "regions.parquet")).dropDuplicates(["region_id"])
    assert sorted(back.collect(), key=repr) == sorted(regions.collect(), key=repr)
