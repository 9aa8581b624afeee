"""Compare all rows that share a key, whatever their number.

A key's rows are dealt into chunks of bounded size, and every pair of chunks makes a
block.  So each two rows with the same key meet in exactly one block, no task holds
more than one block, and a key with a large part of all rows is shared out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoprice.operators.joins import broadcast_if_small


def in_blocks(rows: DataFrame, key: str, spread: str, size: int) -> DataFrame:
    """Give ``rows`` the columns ``low`` and ``high``, and sort each partition by block.

    A key with up to ``size`` rows has one block (0, 0).  Others have chunks of about
    ``size`` rows by a hash of ``spread``: chunk ``c`` is in the blocks (c, c), where
    its own rows are compared, and (c, d) and (d, c), where two chunks are.  ``own`` is
    the row's chunk.
    """
    large = rows.groupBy(key).count().where(F.col("count") > size)
    large = large.select(key, F.ceil(F.col("count") / size).cast("int").alias("chunks"))
    large = broadcast_if_small(large.checkpoint())  # else all rows would be shuffled twice
    chunks = F.coalesce("chunks", F.lit(1))
    return (
        rows.join(large, key, "left")
        .withColumn("own", F.pmod(F.xxhash64(F.lit("chunk"), spread), chunks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .drop("chunks", "other")
        .repartition(key, "low", "high")
        .sortWithinPartitions(key, "low", "high")
    )


def groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, list[slice]]]:
    """The runs of two or more rows with equal ``keys`` in sorted batches, as slices of tables."""
    held: list[pa.RecordBatch] = []

    def runs(table: pa.Table, last: bool) -> tuple[list[slice], int]:
        change = np.zeros(table.num_rows - 1, bool)
        for key in keys:
            column = table.column(key).to_numpy()
            change |= column[1:] != column[:-1]
        edges = np.concatenate([[0], np.flatnonzero(change) + 1, [table.num_rows] if last else []]).astype(np.int64)
        long = np.flatnonzero(np.diff(edges) > 1)
        return [slice(a, b) for a, b in zip(edges[long].tolist(), edges[long + 1].tolist())], int(edges[-1])

    for batch in batches:
        if not batch.num_rows:
            continue
        if held and all(held[0].column(k)[0] == batch.column(k)[-1] for k in keys):
            held.append(batch)  # one long run so far
            continue
        table = pa.Table.from_batches([*held, batch])
        found, rest = runs(table, last=False)
        if found:
            yield table, found
        held = table.slice(rest).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        if found := runs(table, last=True)[0]:
            yield table, found
