"""Tables with a lasting name, whose content changes in one step.

A table is a folder.  Each write puts a whole new version into a folder of its own and
then adds one small file to the table's manifest, which makes that version the current
one.  Readers of an older version keep it, and a write that fails leaves the current one
as it was.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_DDL = "number bigint, version string, written_at timestamp"
#: Files that a task may have open at once before it sorts the rest of its rows by file.
OPEN_FILES = 4


def versions(spark: SparkSession, table: str) -> DataFrame:
    """(number, version, written_at) of every version written so far; the last one is current."""
    try:
        return spark.read.schema(MANIFEST_DDL).parquet(os.path.join(table, "manifest"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST_DDL)


def _latest(spark: SparkSession, table: str):
    return versions(spark, table).orderBy(F.desc("number"), F.desc("written_at"), "version").first()


def current(spark: SparkSession, table: str) -> DataFrame:
    """The current version; it stays readable when a newer one is written."""
    latest = _latest(spark, table)
    if latest is None:
        raise LookupError(f"no version of {table} has been written")
    return spark.read.parquet(os.path.join(table, latest.version))


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks write rows of different partitions or buckets as they come.

    By default Spark sorts a task's rows by file first.  Facts take a few bytes each on disk,
    so a task that reads one split of them may have over 20 million to sort, and spills.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def publish(df: DataFrame, table: str, partition_by: Sequence[str] = (), bucket_by: Sequence[str] = (), buckets: int = 0) -> DataFrame:
    """Write ``df`` as the table's new version and return it read back.

    With ``bucket_by`` the rows are dealt to that many ``buckets``, and work on the result
    per value of those columns needs no shuffle.
    """
    spark, version = df.sparkSession, f"version-{uuid.uuid4().hex}"
    path = os.path.join(table, version)
    if bucket_by:
        # Only a table of the catalog knows its buckets; the name is dropped, the files stay.
        name = version.replace("-", "_")
        with unsorted_writes(spark):
            df.write.bucketBy(buckets, *bucket_by).format("parquet").option("compression", "zstd").option("path", path).saveAsTable(name)
        written = spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    else:
        with unsorted_writes(spark):
            df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        written = spark.read.parquet(path)
    latest = _latest(spark, table)
    record = spark.range(1).select(F.lit(latest.number + 1 if latest else 0).cast("long").alias("number"), F.lit(version).alias("version"), F.current_timestamp().alias("written_at"))
    record.coalesce(1).write.mode("append").parquet(os.path.join(table, "manifest"))
    return written
