"""Data-quality profiles computed in a single pass each.

Every profile is one aggregation over the table (partial aggregates combine
map-side, so the cost is one scan and a tiny shuffle), reshaped into long
form with ``inline`` afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def _missing(df: DataFrame, name: str, nan_counts: bool) -> Column:
    c = F.col(name)
    if nan_counts and isinstance(df.schema[name].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    where: Column | None = None,
    nan_counts: bool = False,
) -> DataFrame:
    """(column_name, n_null): null cells per column, optionally among rows matching ``where``."""
    cols = list(columns) if columns is not None else df.columns
    keep = where if where is not None else F.lit(True)
    counts = [
        F.struct(F.lit(c).alias("column_name"), F.count_if(keep & _missing(df, c, nan_counts)).alias("n_null"))
        for c in cols
    ]
    return df.agg(F.array(*counts).alias("_p")).select(F.inline("_p"))


def any_null(df: DataFrame, nan_counts: bool = True) -> DataFrame:
    """(has_null, n_null_cells): whether any cell is missing (NaN too by default); false when empty."""
    total = sum((F.count_if(_missing(df, c, nan_counts)) for c in df.columns), F.lit(0))
    return df.agg(total.cast("bigint").alias("n_null_cells")).select(
        (F.col("n_null_cells") > 0).alias("has_null"), "n_null_cells"
    )


def reconcile(df: DataFrame, stages: dict[str, dict[str, tuple[str, str]]]) -> DataFrame:
    """(stage, field, n_equal, n_different, n_left_null, n_right_null) per stage and column pair.

    ``stages`` maps a stage name to {field: (left column, right column)}.
    Equality is ordinary (case-sensitive) and a null on either side is never
    equal or different.  All stages and pairs are counted in one pass.
    """
    parts = []
    for stage, pairs in stages.items():
        for field, (left, right) in pairs.items():
            lc, rc = F.col(left), F.col(right)
            both = lc.isNotNull() & rc.isNotNull()
            parts.append(F.struct(
                F.lit(stage).alias("stage"),
                F.lit(field).alias("field"),
                F.count_if(both & (lc == rc)).alias("n_equal"),
                F.count_if(both & (lc != rc)).alias("n_different"),
                F.count_if(lc.isNull()).alias("n_left_null"),
                F.count_if(rc.isNull()).alias("n_right_null"),
            ))
    return df.agg(F.array(*parts).alias("_r")).select(F.inline("_r"))


def mismatches(df: DataFrame, left: str, right: str) -> DataFrame:
    """Rows where both columns are non-null and differ."""
    return df.where(F.col(left) != F.col(right))
