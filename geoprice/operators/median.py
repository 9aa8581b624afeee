"""Exact and approximate medians per group that stay safe when one group is huge.

Spark's built-in ``median`` keeps every distinct value of a group in one task's
memory.  When one place holds a third of all rows that task fails.

Most groups are small, and ``ranked_median`` sorts their values.  A sketch of such a
group would hold all of them, and making sketches of many groups sorts a task's whole
input in memory.  Groups of more rows than a sketch holds take two passes
instead, and neither needs a group's values in one place:

1. One aggregation per group (a mergeable sketch, combined map-side): the count
   ``n`` and two approximate quantiles ``lo`` and ``hi`` just either side of the
   middle rank.
2. A second aggregation counts, per group, the rows below ``lo`` and the
   distinct values in ``[lo, hi]`` with their counts.  The band holds roughly
   ``6 n / accuracy`` distinct values, plus ties, which collapse into counts.
   A window over this small band gives each value's rank range, and the
   values at ranks ``(n + 1) div 2`` and ``n div 2 + 1`` give the median.

The band grows with the group.  Where it may hold more than ``BAND_ROWS`` values,
``narrowed`` first cuts it down: it counts the rows in a fixed number of ranges of
the band and keeps those with the middle ranks, as often as needed.  No task
therefore has more rows of a group than that, whatever the group's size.

Both middle ranks are checked against the exact counts.  Any group where the
sketch missed (not expected) is narrowed from its whole range of values, so the
result is always exact.  The per-group tables are small; they are
checkpointed and broadcast after a size check, so the rows themselves are
never shuffled by group key.  Medians of an even count are the mean of
the two middle values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoprice.operators.joins import broadcast_if_small

DEFAULT_ACCURACY = 10000
#: Rows that a group's band may have before its values are ranked in one window.
BAND_ROWS = 100_000
#: Ranges into which a band is cut each time it is narrowed.
RANGES = 1000


def _middle_ranks(n: Column) -> tuple[Column, Column]:
    """1-based ranks of the two middle values (equal for an odd count)."""
    return F.floor((n + 1) / 2), F.floor(n / 2) + 1


def _covers(rank: Column) -> Column:
    """True on the histogram row whose rank range (_start, _start + _c] holds ``rank``."""
    return (F.col("_start") < rank) & (rank <= F.col("_start") + F.col("_c"))


def band_histogram(v: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: rows below the band, and each in-band distinct value with its count.

    ``v`` has the keys and ``_v``; ``stats`` one row per group with ``_n``,
    ``_lo`` and ``_hi``.  The bounds are broadcast after a size check, so the
    rows are combined map-side and never shuffled by group key.
    """
    keys = list(keys)
    in_band = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    return (
        v.join(broadcast_if_small(stats), keys, "inner")
        .groupBy(*keys, "_n", F.when(in_band, F.col("_v")).alias("_bv"))
        .agg(
            F.count(F.lit(1)).alias("_c"),
            F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
        )
    )


def narrowed(v: DataFrame, stats: DataFrame, keys: Sequence[str], band_rows: int = BAND_ROWS) -> DataFrame:
    """``stats`` with bounds around the middle ranks that hold few rows, or few distinct values.

    Each middle rank has bounds of its own at first.  Every pass counts the rows below
    them, above them, and in each of ``RANGES`` ranges between, with the smallest and
    largest value of each; those of the range with the rank are the new bounds.  The old
    bounds lie in different ranges, so each pass shrinks them, until ``band_rows`` rows or
    one value are left.  Bounds that miss their rank are moved outwards first.
    """
    group, done = [*keys, "_n"], None
    ranks = F.array_distinct(F.array(*_middle_ranks(F.col("_n"))))
    left = stats.select(*group, "_lo", "_hi", F.explode(ranks).alias("_rank"))
    while True:
        place = F.floor(F.try_divide(F.col("_v") - F.col("_lo"), F.col("_hi") - F.col("_lo")) * RANGES)
        part = (
            F.when(F.col("_v") < F.col("_lo"), -1).when(F.col("_v") > F.col("_hi"), RANGES + 1)
            .when(F.col("_v") == F.col("_hi"), RANGES).otherwise(place)
        )
        parts = v.join(broadcast_if_small(left), list(keys)).groupBy(*group, "_rank", part.alias("_part")).agg(
            F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
        )
        before = Window.partitionBy(*group, "_rank").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.withColumn("_start", F.coalesce(F.sum("_c").over(before), F.lit(0)))
        found = parts.where(_covers(F.col("_rank"))).select(*group, "_rank", "_lo", "_hi", "_c").checkpoint(eager=True)
        small = (F.col("_c") <= band_rows) | (F.col("_lo") == F.col("_hi"))
        done = found.where(small) if done is None else done.unionByName(found.where(small))
        left = found.where(~small).drop("_c")
        if left.isEmpty():
            return done.groupBy(*group).agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))


def ranked_median(
    df: DataFrame, keys: Sequence[str], value: str, out: str = "median_value", count_out: str = "n_obs"
) -> DataFrame:
    """(keys..., out, count_out) like ``exact_median``, for groups that one task can sort.

    The rows are shuffled by group and ranked; the sort may spill, so no group has to fit in memory.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(value).cast("double").alias("_v")).dropna(subset=keys).where(F.col("_v").isNotNull())
    order = Window.partitionBy(*keys).orderBy("_v")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = rows.select(*keys, "_v", F.row_number().over(order).alias("_rank"), F.count("_v").over(whole).alias("_n"))
    middle = ranked.where(F.col("_rank").isin(*_middle_ranks(F.col("_n"))))
    return middle.groupBy(*keys).agg(
        ((F.min("_v") + F.max("_v")) / 2).alias(out), F.first("_n").alias(count_out)
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str = "median_value",
    count_out: str = "n_obs",
    accuracy: int = DEFAULT_ACCURACY,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """(keys..., out, count_out): exact median and count of non-null ``value`` per group.

    Rows with a null value are ignored; groups with no value are absent.  At
    least one key is needed.  Keys are compared with ordinary equality, so
    callers drop null keys first.

    Groups of up to ``accuracy`` rows are ranked.  For the others, the per-group tables
    (sketch bounds, then the picked middle values) are small and are checkpointed to the
    session's checkpoint folder as they are computed.  It lets the bounds be
    broadcast after a size check, so these rows are never shuffled by group key,
    and the exact fallback runs only when some group needs it.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("exact_median needs at least one group key")
    eps = 1.0 / accuracy
    v = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())

    large = v.groupBy(*keys).count().where(F.col("count") > min(accuracy, band_rows)).select(*keys).dropna().checkpoint(eager=True)
    if large.isEmpty():
        return ranked_median(v, keys, "_v", out, count_out).checkpoint(eager=True)
    large = broadcast_if_small(large)
    small = ranked_median(v.join(large, keys, "left_anti"), keys, "_v", out, count_out).checkpoint(eager=True)
    v = v.join(large, keys, "left_semi")

    stats = (
        v.groupBy(*keys)
        .agg(
            F.count("_v").alias("_n"),
            F.percentile_approx("_v", [max(0.0, 0.5 - 2 * eps), min(1.0, 0.5 + 2 * eps)], accuracy)
            .alias("_b"),
        )
        .select(*keys, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
        .checkpoint(eager=True)
    )

    # The sketch's bounds are four steps of its accuracy apart, give or take one on either side.
    wide = F.col("_n") * 6 * eps > band_rows
    if not stats.where(wide).isEmpty():
        stats = stats.where(~wide).unionByName(narrowed(v, stats.where(wide), keys, band_rows))
    return small.unionByName(_band_median(v, stats, keys, out, count_out, band_rows))


def _band_median(v: DataFrame, stats: DataFrame, keys: list[str], out: str, count_out: str, band_rows: int) -> DataFrame:
    """The medians of groups whose bounds in ``stats`` are a narrow band around the middle."""
    hist = band_histogram(v, stats, keys)

    group = Window.partitionBy(*keys)
    before = group.orderBy(F.col("_bv").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.select(
        *keys,
        "_n",
        "_bv",
        "_c",
        (
            F.sum("_below").over(group)
            + F.coalesce(F.sum(F.when(F.col("_bv").isNotNull(), F.col("_c"))).over(before), F.lit(0))
        ).alias("_start"),
    ).where(F.col("_bv").isNotNull())

    k1, k2 = _middle_ranks(F.col("_n"))
    picked = ranked.groupBy(*keys, "_n").agg(
        F.max(F.when(_covers(k1), F.col("_bv"))).alias("_x1"),
        F.max(F.when(_covers(k2), F.col("_bv"))).alias("_x2"),
    ).checkpoint(eager=True)
    exact = picked.where(F.col("_x1").isNotNull() & F.col("_x2").isNotNull()).select(
        *keys,
        ((F.col("_x1") + F.col("_x2")) / 2).alias(out),
        F.col("_n").alias(count_out),
    )

    missed = stats.join(exact.select(*keys), keys, "left_anti")
    if missed.isEmpty():
        return exact
    return exact.unionByName(_band_median(v, narrowed(v, missed, keys, band_rows), keys, out, count_out, band_rows))


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    count_out: str = "n_obs",
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """(keys..., count_out, <name>...): approximate quantiles per group from a mergeable sketch.

    Each result is one of the group's values whose rank is within
    ``n / accuracy`` of the requested rank.  Memory per group is bounded by the
    accuracy, whatever the group's size; the count is exact.
    """
    names = list(quantiles)
    v = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    agg = v.groupBy(*keys).agg(
        F.count("_v").alias(count_out),
        F.percentile_approx("_v", [quantiles[n] for n in names], accuracy).alias("_q"),
    )
    return agg.select(*keys, count_out, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def median_from_counts(
    hist: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str,
    out: str = "median_value",
    count_out: str = "n_obs",
) -> DataFrame:
    """Exact median per group from a histogram of (keys..., value, count) rows.

    One row per distinct value and group, e.g. the state of a streaming
    aggregation.  The window runs over a group's distinct values only.
    """
    keys = list(keys)
    h = hist.where(F.col(value).isNotNull() & (F.col(count) > 0))
    group = Window.partitionBy(*keys)
    before = group.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = h.select(
        *keys,
        F.col(value).alias("_bv"),
        F.col(count).alias("_c"),
        F.sum(count).over(group).alias("_n"),
        F.coalesce(F.sum(count).over(before), F.lit(0)).alias("_start"),
    )
    k1, k2 = _middle_ranks(F.col("_n"))
    return ranked.groupBy(*keys).agg(
        ((F.max(F.when(_covers(k1), F.col("_bv"))) + F.max(F.when(_covers(k2), F.col("_bv")))) / 2)
        .alias(out),
        F.first("_n").cast("bigint").alias(count_out),
    )
