"""Repeatable random sampling and splitting that do not depend on partitioning.

``DataFrame.sample`` and ``randomSplit`` draw from a per-partition random
stream, so the same seed gives different rows when the input is partitioned
differently (or recomputed after an executor loss).  Here each row's random
number is a hash of the seed and the row's identifying columns, mapped to
[0, 1).  The draw is map-only, needs no shuffle, and gives the same rows
whatever the partitioning.  Number equal rows with ``number_copies`` first to make
their draws independent of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)

# Copies of one row that a single task writes out; more are shared among tasks.
_COPIES_PER_TASK = 100_000


def number_copies(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a column ``name`` that numbers equal rows from 0.

    The numbers depend on how often a row occurs, not on the files or partitions that
    hold it.  Equal rows are counted before the shuffle, so very many copies of one
    row are no bottleneck.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    few = counted.where(F.col("_copies") <= _COPIES_PER_TASK).withColumn("_first", F.lit(0).cast("long"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(_COPIES_PER_TASK).cast("long"))
    many = counted.where(F.col("_copies") > _COPIES_PER_TASK).withColumn("_first", F.explode(starts))
    last = F.least(F.col("_copies"), F.col("_first") + _COPIES_PER_TASK) - 1
    rows = few.unionByName(many.repartition(*df.columns, "_first"))
    return rows.select(*df.columns, F.explode(F.sequence("_first", last)).alias(name))


def row_uniform(seed: int, keys: Sequence[str | Column]) -> Column:
    """A uniform number in [0, 1) determined by the seed and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def sample_rows(
    df: DataFrame, fraction: float, seed: int, keys: Sequence[str | Column] | None = None
) -> DataFrame:
    """Bernoulli sample without replacement: each row kept with probability ``fraction``."""
    keys = list(keys) if keys is not None else df.columns
    return df.where(row_uniform(seed, keys) < F.lit(fraction))


def split_column(
    weights: Sequence[float],
    names: Sequence[str],
    seed: int,
    keys: Sequence[str | Column],
) -> Column:
    """A column naming each row's part, drawn with the given weights (normalised)."""
    total = float(sum(weights))
    u = row_uniform(seed, keys)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return expr


def fold_column(k: int, seed: int, keys: Sequence[str | Column]) -> Column:
    """An integer fold id in [0, k) for k-fold cross-validation."""
    return F.least(F.floor(row_uniform(seed, keys) * k), F.lit(k - 1)).cast("int")
