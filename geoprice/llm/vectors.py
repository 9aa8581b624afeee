"""Near-duplicate vectors: Euclidean p-stable hashing with exact cosine checks.

Vectors are normalised, so that cosine and Euclidean distance order pairs alike.  In
each of several tables a vector's projections on random directions are quantised, and
the quantised values together name its bucket.  Vectors that share a bucket are
compared by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import groups, in_blocks
from .components import connected_components

#: Vectors of a hot bucket compared at a time.
CHUNK = 2048


@dataclass(frozen=True)
class Hashing:
    """Tables, projections in each, and the width of a quantisation step.

    A pair with cosine 0.9 lies 0.447 apart and shares a given bucket with
    probability 0.064, and one of 60 with 0.98.  At cosine 0.95 that is 0.9998.
    Unrelated vectors share a given bucket with probability 0.00004.
    """

    tables: int = 60
    projections: int = 14
    width: float = 2.0
    seed: int = 11

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """The bucket of each vector (row) in each table (column)."""
        rng = np.random.default_rng(self.seed)
        count = self.tables * self.projections
        directions = rng.normal(size=(unit.shape[1], count))
        steps = np.floor((unit @ directions) / self.width + rng.random(count)).astype(np.int64).view(np.uint64)
        key = np.zeros((len(unit), self.tables), np.uint64)
        for i in range(self.projections):
            key = (key + steps[:, i :: self.projections]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        # The table's number is in the top bits, so tables share no bucket.
        return (key >> np.uint64(8)) | (np.arange(self.tables, dtype=np.uint64) << np.uint64(56))


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors in double precision at length one, and their places.

    Null or empty vectors, zero vectors and those with null or non-finite components
    are left out, as are those whose length differs from the commonest one.
    """
    lengths = np.array([len(v) if v is not None else 0 for v in column.to_pylist()]) if column.null_count else np.diff(column.offsets.to_numpy())
    if not lengths.any():
        return np.zeros((0, 1)), np.zeros(0, np.int64)
    size = np.bincount(lengths[lengths > 0]).argmax()
    places = np.flatnonzero(lengths == size)
    flat = column.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    with np.errstate(all="ignore"):
        largest = np.abs(flat).max(1)
        good = np.isfinite(largest) & (largest > 0)
        unit = flat[good] / largest[good, None]
    return unit / np.linalg.norm(unit, axis=1, keepdims=True), places[good]


def _components(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of an adjacency matrix, the smallest id that it is connected to."""
    root, left = ids.copy(), np.ones(len(ids), bool)
    for i in np.argsort(ids, kind="stable"):
        if left[i]:
            left[i], front = False, np.array([i])
            while len(front):
                front = np.flatnonzero(near[front].any(0) & left)
                left[front] = False
                root[front] = ids[i]
    return root


def link_vectors(vectors: DataFrame, least: float = 0.9, hashing: Hashing = Hashing(), vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Vectors are linked if a bucket brings them together and their cosine in double
    precision is ``least`` or more.  A component's id is the smallest ``key`` that
    links lead to, and only that vector is kept.  Vectors without a direction (null,
    zero or with components that are null or not finite) link with nothing.  Hot
    buckets are compared chunk by chunk, and of their links only the counts and one
    tree per block leave the task.
    """
    kind = vectors.schema[vector].dataType.simpleString()

    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                unit, places = unit_vectors(part.column(1))
                if len(places):
                    keys = hashing.keys(unit)
                    places = np.repeat(places, hashing.tables)
                    rows = part.take(pa.array(places))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(keys.ravel().view(np.int64))], names=["id", "vector", "bucket"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in (whole.slice(run.start, run.stop - run.start) for whole, runs in groups(batches, ["bucket", "low", "high"]) for run in runs):
            unit, places = unit_vectors(table.column("vector").combine_chunks())
            near = unit @ unit.T >= least
            np.fill_diagonal(near, False)
            low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
            if low != high:  # each chunk's own pairs are another block's
                own = table.column("own").to_numpy()[places]
                near &= own[:, None] != own
            some = np.flatnonzero(near.any(0))
            if not len(some):
                continue
            ids, near = table.column("id").to_numpy()[places][some], near[np.ix_(some, some)]
            root = _components(near, ids)
            # A pair counts in the first table that brings it together.
            number = int(table.column("bucket")[0].as_py()) % 2**64 >> 56
            keys = hashing.keys(unit[some])[:, :number]
            for earlier in keys.T:
                near &= earlier[:, None] != earlier
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near.sum(1)), pa.array(root)], names=["id", "links", "root"])

    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null")
    rows = rows.mapInArrow(bucketed, f"id long, vector {kind}, bucket long")
    found = in_blocks(rows, "bucket", "id", CHUNK).mapInArrow(linked, "id long, links long, root long").checkpoint()
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    parts = connected_components(found, "id", "root")
    named = counts.join(parts, "id", "left").withColumnRenamed("id", key)
    return vectors.select(key).join(named, key, "left").select(
        key, F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component", key).alias("component_id"),
    ).withColumn("kept", F.col(key) == F.col("component_id"))
