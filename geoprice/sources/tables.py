"""Loading the raw tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from geoprice.sources.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def table_files(data_dir: str, name: str) -> str:
    """Pattern of all files of table ``name``: also those that landed later beside the first.

    Batch jobs and streams both read what it matches.
    """
    return table_path(data_dir, f"{name}*")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema; no type inference."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_files(data_dir, name))


class Tables:
    """Lazy accessors for the raw tables of one data folder.

    Each attribute is a fresh DataFrame over the stored file, so Catalyst can
    prune columns and push filters into every scan independently.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
