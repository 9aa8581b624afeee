"""Vectors as short codes: each part of a vector is replaced by the number of a codebook entry.

The codebooks are learned by Lloyd's rounds in whole numbers, so that the result does not
depend on how rows are dealt.  A part lives in the Spark partition of its entry, from where
the entry's new value is summed up.  In the next round only the parts that are now nearer
to another entry are shuffled; all others stay where they are.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Owners of an entry.  A third of all vectors may be equal, and share their entries.
SALTS = 256


def _whole_numbers(vector: str | Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null for vectors that are null, empty or not finite."""
    x = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when((F.size(x) > 0) & finite, F.transform(x, lambda c: F.floor(c * scale).cast("double")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass(frozen=True)
class Codebooks:
    """``entries`` (part, entry, component) are whole numbers; vectors have ``size`` components."""

    entries: np.ndarray
    size: int
    scale: int

    def nearest(self, part: int, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry nearest to each row of ``x``, the first of several, and its squared distance.

        Exact while squared distances stay below 2**53.
        """
        book = self.entries[part]
        distance = (book * book).sum(1) - 2 * (x @ book.T)
        entry = distance.argmin(1)
        return entry, distance[np.arange(len(x)), entry] + (x * x).sum(1)

    def digest(self) -> str:
        """SHA-256 of all components, by part, entry and place, with commas between."""
        return hashlib.sha256(",".join(map(str, self.entries.astype(np.int64).ravel().tolist())).encode()).hexdigest()

    def encode(self, vector: str | Column) -> Column:
        """``code``, a byte for each part, and ``error``, the squared distances of the whole numbers.

        Null for vectors that are null or empty, hold null or non-finite components, or
        have another length than those that the codebooks were learned from.
        """
        if not self.size:
            return F.lit(None).cast("struct<code:binary,error:bigint>")
        parts, _, width = self.entries.shape

        @F.arrow_udf("struct<code:binary,error:bigint>")
        def coded(vectors: pa.Array) -> pa.Array:
            there = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False))
            x = np.zeros((len(there), parts * width))
            x[:, : self.size] = _matrix(vectors.take(pa.array(there)), self.size)
            found = [self.nearest(i, x[:, i * width : (i + 1) * width]) for i in range(parts)]
            code, error = np.stack([f[0] for f in found], 1).astype(np.uint8), sum(f[1] for f in found)
            codes, errors = np.full(len(vectors), None), np.full(len(vectors), None)
            codes[there], errors[there] = [c.tobytes() for c in code], error.astype(np.int64)
            gone = np.ones(len(vectors), bool)
            gone[there] = False
            return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(errors, pa.int64())], names=["code", "error"], mask=pa.array(gone))

        whole = _whole_numbers(vector, self.scale)
        return coded(F.when(F.size(whole) == self.size, whole))

    def decode(self, code: str | Column) -> Column:
        """The vectors that codes stand for: the middle of their entries' cells."""
        values = (self.entries + 0.5) / self.scale

        @F.arrow_udf("array<double>")
        def decoded(codes: pa.Array) -> pa.Array:
            restored = lambda c: np.concatenate([book[i] for book, i in zip(values, c)])[: self.size]
            return pa.array([None if c is None else restored(c) for c in codes.to_pylist()], pa.list_(pa.float64()))

        return decoded(code)


def learn(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, vector: str = "embedding", key: str = "vec_id") -> Codebooks:
    """Codebooks of ``entries`` (256 at most) for each of ``parts`` equal, consecutive parts.

    They begin with the vectors of the smallest keys.  In each round every part goes to
    its nearest entry, and entries become the rounded-down mean of their parts; unused
    ones stay.  Vectors that are null or empty or hold null or non-finite components are
    left out, as are those of another length than the smallest key's.  With fewer vectors
    than ``entries`` there are as many entries as vectors.  Repeated rows count each time.
    Vectors whose length does not divide by ``parts`` are filled up with zeros.
    """
    whole = vectors.select(F.col(key).alias("key"), _whole_numbers(vector, scale).alias("x")).where("x is not null")
    size = whole.agg(F.min_by(F.size("x"), F.struct(F.col("key").isNull(), F.col("key"), F.col("x")))).first()[0] or 0
    if not size:
        return Codebooks(np.zeros((parts, 0, 0)), 0, scale)
    width = -(-size // parts)
    whole = whole.where(F.size("x") == size)
    first = np.array([r.x for r in whole.orderBy(F.col("key").asc_nulls_last(), "x").limit(entries).collect()]).reshape(-1, size)
    first = np.pad(first, ((0, 0), (0, parts * width - size))).reshape(-1, parts, width)
    books = Codebooks(np.ascontiguousarray(first.transpose(1, 0, 2)), size, scale)

    def placed(rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the entry nearest to each part."""
        now = books

        @F.arrow_udf("int")
        def nearest(position: pa.Array, part: pa.Array) -> pa.Array:
            position, x = position.to_numpy(), _matrix(part, width)
            entry = np.zeros(len(x), np.int32)
            for i in np.unique(position):
                entry[position == i] = now.nearest(i, x[position == i])[0]
            return pa.array(entry)

        return rows.withColumn(name, nearest("position", "part"))

    filled = F.concat("x", F.array_repeat(F.lit(0.0), parts * width - size))
    cut = F.array(*[F.slice(filled, i * width + 1, width) for i in range(parts)])
    owner = ("position", "entry", "salt")
    members = placed(whole.select(F.posexplode(cut).alias("position", "part"), F.pmod(F.xxhash64("key"), F.lit(SALTS)).alias("salt")), "entry")
    members = members.repartition(*owner).checkpoint()
    for turn in range(rounds):
        if turn:
            moved = placed(members, "next").checkpoint()
            stay, go = moved.where("next = entry").drop("next"), moved.where("next <> entry").withColumn("entry", F.col("next")).drop("next")
            members = stay.unionByName(go.repartition(*owner).checkpoint())
        sums = members.groupBy("position", "entry").agg(F.count("*").alias("n"), *[F.sum(F.get("part", F.lit(i))).alias(f"sum_{i}") for i in range(width)])
        values = books.entries.copy()
        for position, entry, n, *total in sums.collect():  # at most parts * entries rows
            values[position, entry] = np.floor(np.array(total) / n)
        books = Codebooks(values, size, scale)
    return books
