"""Which features predict best: a step-by-step search over subsets.

An additive model grows by one feature per step.  A feature's part of it is the mean of
what is still unexplained, for each of its labels, drawn towards zero where rows are few.
Numbers count by range.  The candidates of a step need no model fits: one aggregation of
the rows per feature, label and fold holds both the means of every fold's training rows
and the error of the held-out ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoprice.operators.joins import broadcast_if_small
from geoprice.operators.sampling import fold_column

#: Ranges into which a number is cut, each with about as many rows.
RANGES = 32
#: A label's mean counts as if it had this many more rows without any effect.
DRAWN_ROWS = 5


def _labels(rows: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    """Each feature's label: its text, or the range in which a number lies; null is a label too."""
    numbers = [c for c in features if rows.schema[c].dataType.typeName() not in ("string", "boolean", "date")]
    cuts = {}
    if numbers:
        shares = [i / RANGES for i in range(1, RANGES)]
        usable = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
        found = rows.agg(*[F.percentile_approx(usable(c), shares).alias(c) for c in numbers]).first()
        cuts = {c: sorted(set(found[c] or [])) for c in numbers}
    label = {c: F.col(c).cast("string") for c in features if c not in cuts}
    for c, edges in cuts.items():
        below = F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge <= F.col(c))) if edges else F.lit(0)
        label[c] = F.when(F.isnan(F.col(c).cast("double")), None).when(F.col(c).isNotNull(), below.cast("string"))
    return label


def select_features(
    rows: DataFrame, label: str, candidates: Sequence[str], given: Sequence[str] = (), folds: int = 3, seed: int = 17, least_gain: float = 0.01
) -> DataFrame:
    """(step, feature, error, gain, chosen): the features in the order in which they help most.

    ``error`` is the root of the mean squared error on held-out rows once the feature has
    joined those before it, and ``gain`` the share by which it fell.  Step 0 predicts the
    mean, and features in ``given`` join next, whatever they gain.  The search ends with the
    first of the ``candidates`` that gains less than ``least_gain``, which is not chosen.
    Rows without a finite ``label`` are left out; every row is held out in one of ``folds``.
    """
    names = [*given, *candidates]
    kinds = _labels(rows, names)
    fold = fold_column(folds, seed, rows.columns)
    target = F.col(label).cast("double")
    # What is left to explain, once for each fold's model.
    usable = rows.where(F.coalesce(F.abs(target) < float("inf"), F.lit(False)))
    left = usable.select(fold.alias("fold"), target.alias("target"), *[kind.alias(f"of_{i}") for i, kind in enumerate(kinds[n] for n in names)]).checkpoint()
    means = left.groupBy("fold").agg(F.count("*").alias("n"), F.sum("target").alias("total")).collect()
    n, total = sum(r.n for r in means), sum(r.total for r in means)
    apart = {r.fold: (n - r.n, total - r.total) for r in means}
    mean = [apart[k][1] / apart[k][0] if k in apart and apart[k][0] else 0.0 for k in range(folds)]
    left = left.withColumn("rest", F.array(*[F.col("target") - F.lit(m) for m in mean])).drop("target")

    squares = left.agg(F.sum(F.pow(F.get("rest", F.col("fold")), 2))).first()[0]
    error = (squares / n) ** 0.5 if n else None
    found = [(0, None, error, None, True)]
    waiting = list(range(len(names)))
    while waiting and n:
        forced = [i for i in waiting if i < len(given)][:1]
        options = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(f"of_{i}").alias("of")) for i in forced or waiting])
        parts = left.select("fold", "rest", F.inline(options)).select("fold", "feature", "of", F.posexplode("rest").alias("model", "rest"))
        held = F.col("fold") == F.col("model")
        sums = parts.groupBy("feature", "model", "of").agg(
            F.sum(F.when(~held, F.col("rest"))).alias("learned"), F.count_if(~held).alias("rows"),
            F.sum(F.when(held, F.col("rest"))).alias("total"), F.count_if(held).alias("held"), F.sum(F.when(held, F.col("rest") ** 2)).alias("squares"),
        )
        sums = sums.withColumn("effect", F.coalesce(F.col("learned") / (F.col("rows") + DRAWN_ROWS), F.lit(0.0))).checkpoint()
        wrong = F.coalesce(F.col("squares") - 2 * F.col("effect") * F.col("total") + F.col("held") * F.col("effect") ** 2, F.lit(0.0))
        best = sums.groupBy("feature").agg(F.sum(wrong).alias("squares")).orderBy("squares", "feature").first()
        after = (max(best.squares, 0.0) / n) ** 0.5
        gain = 1 - after / error if error else 0.0
        chosen = bool(forced) or gain >= least_gain
        found.append((len(found), names[best.feature], after, gain, chosen))
        if not chosen:
            break
        error = after
        waiting.remove(best.feature)
        effects = sums.where(F.col("feature") == best.feature).groupBy("of").agg(F.map_from_entries(F.collect_list(F.struct("model", "effect"))).alias("effects"))
        effects = broadcast_if_small(effects.withColumnRenamed("of", "known"))
        joined = left.join(effects, F.col(f"of_{best.feature}").eqNullSafe(F.col("known")), "left")
        rest = F.transform("rest", lambda x, i: x - F.coalesce(F.col("effects")[i], F.lit(0.0)))
        left = joined.withColumn("rest", rest).drop("known", "effects", f"of_{best.feature}").checkpoint()
    return rows.sparkSession.createDataFrame(found, "step int, feature string, error double, gain double, chosen boolean")
