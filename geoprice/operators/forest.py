"""A regression forest for features with very many labels, such as zip codes.

A one-hot vector has a slot for every label, and MLlib's forest looks at a third of all
slots for every row and node.  That product grows with the square of the data when labels
do.  Here a row only counts where its slots are 1: a split on one label needs the sums of
the rows that have it, and the node's other rows are the rest of its total.

Rows with equal features are summed up first, for all trees at once (``drawn_sums``), and each
level of the trees is one aggregation of those sums.  Only the chosen splits reach the driver.
Several forests can be fitted on parts of the same sums, as cross-validation does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from geoprice.operators.sampling import row_uniform

#: Chances that a row is drawn at most 0, 1, 2 ... times for a tree (Poisson, mean 1).
_DRAWN_AT_MOST = (0.36787944, 0.73575888, 0.91969860, 0.98101184, 0.99634015, 0.99940582, 0.99991676)


@dataclass
class Forest:
    """Trees as {node: (feature, bound)} and the mean label of every node; the children of n are 2n and 2n + 1."""

    splits: list[dict[int, tuple[str, float]]]
    means: list[dict[int, float]]
    labels: Sequence[str]

    def _value(self, tree: int, node: int = 1) -> Column:
        if node not in self.splits[tree]:
            return F.lit(self.means[tree][node])
        feature, bound = self.splits[tree][node]
        inside = F.col(feature) == bound if feature in self.labels else F.col(feature) <= bound
        return F.when(inside, self._value(tree, 2 * node)).otherwise(self._value(tree, 2 * node + 1))

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``, the mean of the trees' values."""
        values = [self._value(t) for t in range(len(self.splits))]
        return rows.withColumn("prediction", reduce(add, values) / len(values))

    def cut(self, depth: int) -> Forest:
        """The forest that a fit with this smaller ``depth`` gives: a level doesn't depend on those below it."""
        upper = lambda trees, end: [{node: v for node, v in tree.items() if node < end} for tree in trees]
        return Forest(upper(self.splits, 2 ** depth), upper(self.means, 2 ** (depth + 1)), self.labels)


def drawn_sums(rows: DataFrame, features: Sequence[str | Column], label: str, keys: Sequence[str], trees: int = 20, seed: int = 17) -> DataFrame:
    """One row per set of equal ``features``, with how often its rows are drawn for each tree and their labels' sum.

    ``n``, ``mean`` and ``spread`` are the number of rows and their labels' mean and standard
    deviation.  Draws are hashes of the seed and the ``keys`` that identify a row, whatever
    the partitions.
    """
    row = rows.select(*features, F.col(label).cast("double").alias("_y"), F.xxhash64(F.lit(seed), *keys).alias("_row"))
    sums = []
    for t in range(trees):
        number = row_uniform(t, ["_row"])
        drawn = reduce(add, [(number >= p).cast("double") for p in _DRAWN_AT_MOST])
        sums += [F.sum(drawn).alias(f"_n{t}"), F.sum(drawn * F.col("_y")).alias(f"_s{t}")]
    return row.groupBy(*row.columns[:-2]).agg(F.count("*").alias("n"), F.mean("_y").alias("mean"), F.stddev_pop("_y").alias("spread"), *sums)


def _bins(rows: DataFrame, numbers: Sequence[str], bins: int) -> list[Column]:
    """Each of ``numbers`` as the smallest of its quantiles in ``rows`` that it doesn't exceed."""
    at = [i / bins for i in range(1, bins)]
    quantiles = rows.agg(*[F.percentile_approx(c, at).alias(c) for c in numbers]).first()
    bounds = {c: sorted(set(quantiles[c])) for c in numbers}
    return [
        reduce(lambda above, b: F.when(F.col(c) <= b, b).otherwise(above), reversed(bounds[c]), F.lit(float("inf"))).alias(c)
        for c in numbers
    ]


def fit_forest(
    rows: DataFrame, label: str, labels: Mapping[str, int], numbers: Sequence[str], keys: Sequence[str],
    trees: int = 20, depth: int = 5, bins: int = 32, seed: int = 17,
) -> Forest:
    """Fit a forest that lowers the variance of ``label``.

    ``labels`` names the columns with a label's index and how many labels each has; a larger
    index stands for no label.  ``numbers`` are split at up to ``bins`` - 1 quantiles.  Each
    tree draws rows with replacement, and each node a third of all labels and numbers, from
    hashes: of the seed and the ``keys`` that identify a row, whatever the partitions.
    """
    cells = drawn_sums(rows, [*labels, *_bins(rows, numbers, bins)], label, keys, trees, seed)
    return _grown(cells, labels, numbers, trees, depth, seed)


def fit_forest_on_sums(
    sums: DataFrame, labels: Mapping[str, int], numbers: Sequence[str], trees: int = 20, depth: int = 5, bins: int = 32, seed: int = 17,
) -> Forest:
    """The forest that ``fit_forest`` gives for the rows that ``drawn_sums`` has summed up."""
    rows = sums.select(*numbers, F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    drawn = [f"_{kind}{t}" for t in range(trees) for kind in "ns"]
    cells = sums.select(*labels, *_bins(rows, numbers, bins), *drawn).groupBy(*labels, *numbers).agg(*[F.sum(c).alias(c) for c in drawn])
    return _grown(cells, labels, numbers, trees, depth, seed)


def _grown(cells: DataFrame, labels: Mapping[str, int], numbers: Sequence[str], trees: int, depth: int, seed: int) -> Forest:
    cells = cells.repartition(cells.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = cells.agg(*[F.sum(c).alias(c) for c in cells.columns if c.startswith(("_n", "_s"))]).first()
        known = {(t, 1): (totals[f"_n{t}"], totals[f"_s{t}"]) for t in range(trees) if totals[f"_n{t}"]}
        forest = Forest([{} for _ in range(trees)], [{1: 0.0} for _ in range(trees)], list(labels))
        roots = F.array(*[F.expr(f"named_struct('tree', {t}, 'node', 1, 'n', _n{t}, 's', _s{t})") for t in range(trees)])
        placed = cells.select(*labels, *numbers, F.inline(roots)).where("n > 0")
        for level in range(depth + 1):
            for (t, node), (n, s) in known.items():
                forest.means[t][node] = s / n
            if level == depth or not known:
                return forest
            found = _best_splits(placed, known, labels, numbers, seed).collect()
            placed = _children(placed, found, labels, numbers)
            level_known, known = known, {}
            for b in found:
                n, s = level_known[b.tree, b.node]
                forest.splits[b.tree][b.node] = (b.best.feature, b.best.bound)
                known[b.tree, 2 * b.node] = (b.best.n, b.best.s)
                known[b.tree, 2 * b.node + 1] = (n - b.best.n, s - b.best.s)
    finally:
        cells.unpersist()


def _children(placed: DataFrame, found: Sequence[Row], labels, numbers) -> DataFrame:
    """The rows of the nodes that were split, each in its child."""
    splits = placed.sparkSession.createDataFrame(
        [(b.tree, b.node, b.best.feature, b.best.bound) for b in found], "tree int, node int, feature string, bound double"
    )
    inside = reduce(or_, [(F.col("feature") == c) & (F.col(c) == F.col("bound") if c in labels else F.col(c) <= F.col("bound"))
                          for c in (*labels, *numbers)])
    child = (2 * F.col("node") + F.when(inside, 0).otherwise(1)).alias("node")
    return placed.join(F.broadcast(splits), ["tree", "node"]).select(*labels, *numbers, "tree", child, "n", "s")


def _best_splits(placed: DataFrame, known, labels, numbers, seed) -> DataFrame:
    """(tree, node, best) of the nodes in ``known`` that a split improves; ``best`` has the first child's sums.

    ``placed`` has the sums ``n`` and ``s`` of rows with equal features, per tree and node.
    """
    totals = placed.sparkSession.createDataFrame([(*k, *v) for k, v in known.items()], "tree int, node int, all_n double, all_s double")
    bound = {c: F.when(F.col(c) < n, F.col(c).cast("double")) for c, n in labels.items()} | {c: F.col(c) for c in numbers}
    slots = F.array(*[F.named_struct(F.lit("feature"), F.lit(c), F.lit("bound"), b) for c, b in bound.items()])
    slot = ["tree", "node", "feature", "bound"]
    parts = (
        placed.select("tree", "node", "n", "s", F.inline(slots)).where("bound IS NOT NULL")
        .groupBy(*slot).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    # A number's first child has all rows up to the bound; it has few bounds.
    up_to = Window.partitionBy("tree", "node", "feature").orderBy("bound")
    is_number = F.col("feature").isin(list(numbers))
    ranges = parts.where(is_number).select(*slot, F.sum("n").over(up_to).alias("n"), F.sum("s").over(up_to).alias("s"))
    drawn = row_uniform(seed, ["tree", "node", "feature", F.when(~is_number, F.col("bound"))]) < 1 / 3
    rest_n, rest_s = F.col("all_n") - F.col("n"), F.col("all_s") - F.col("s")
    whole = F.col("all_s") * F.col("all_s") / F.col("all_n")
    gain = F.col("s") * F.col("s") / F.col("n") + rest_s * rest_s / rest_n - whole
    # Rounded, so that the order of summation doesn't decide between equal splits.
    best = F.struct(F.round(F.log("gain"), 9).alias("gain"), "feature", "bound", "n", "s")
    return (
        parts.where(~is_number).unionByName(ranges).where(drawn).join(F.broadcast(totals), ["tree", "node"]).where(rest_n > 0)
        .withColumn("gain", gain).where(F.col("gain") > 1e-12 * whole).groupBy("tree", "node").agg(F.max(best).alias("best"))
    )
