"""Streams read tables stored in parts, and reruns leave earlier results readable."""

from __future__ import annotations

import os

from geoprice import jobs
from geoprice.sources.schemas import RAW_TABLES


def test_stream_reads_a_table_in_parts(spark, sf001, tmp_path):
    for name in RAW_TABLES:
        source = os.path.join(sf001, f"{name}.parquet")
        if name == "value_pages":
            spark.read.parquet(source).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
        else:
            os.symlink(source, tmp_path / f"{name}.parquet")
    pages = spark.read.parquet(str(tmp_path / "value_pages.parquet")).count()
    assert jobs.stream_feed_volume(spark, str(tmp_path)).groupBy().sum("n_pages").first()[0] == pages


def test_reruns_keep_earlier_results(spark, sf001):
    clean = jobs.load_observations(spark, sf001)
    bad = jobs.invalid_observations(spark, sf001)
    jobs.load_observations(spark, sf001).count()
    total = spark.read.parquet(os.path.join(sf001, "observations.parquet")).count()
    assert clean.count() + bad.count() == total
