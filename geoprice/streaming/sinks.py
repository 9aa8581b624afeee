"""Idempotent micro-batch sinks and the reads that assemble their current state.

Each micro-batch writes its rows to its own folder ``<path>/batch_id=<id>``,
replacing that folder if the batch runs again after a failure.  Replays
therefore never duplicate rows, and the stream's checkpoint decides which
input has been consumed.  The current table is read back with
``latest_by_key``: for each key, the row of the highest batch id.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(path, batch_id))


def prepare_batches(
    spark: SparkSession, path: str, schema_ddl: str, partition_by: Sequence[str] = ()
) -> None:
    """Create ``path`` with an empty seed batch (id -1), so it can be read before any batch lands.

    ``partition_by`` must match the layout the batches are written with.
    """
    write_batch(spark.createDataFrame([], schema_ddl), path, -1, partition_by)


def read_batches(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """All batch folders under ``path``, with a ``batch_id`` column."""
    return spark.read.schema(f"{schema_ddl}, batch_id int").parquet(path)


def latest_by_key(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each key, the values of the row with the highest batch id."""
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col("_v." + v).alias(v) for v in values])
