"""SimHash near-duplicates: an index on byte positions with count filtering.

Two fingerprints of eight bytes that differ in at most four bits agree in at least
four bytes.  Lists of documents per single byte would each hold a 256th of the corpus,
so the index is on three byte positions at once: of any four of eight positions, three
are in one of twenty chosen triples.  Fingerprints that meet there have their shared
bytes counted, keep those with four or more, and have their differing bits verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .blocks import groups, in_blocks
from .components import connected_components
from .words import in_parts

#: Largest number of distinct fingerprints compared in one block: two chunks of half of it.
BLOCK = 1 << 17
SEED = 42


def position_triples() -> list[tuple[int, int, int]]:
    """Triples of byte positions such that any four positions contain one of them.

    The positions are split into three groups in a circle.  Four positions have three
    in one group, or two in a group and one in the next.
    """
    group = (0, 0, 0, 1, 1, 1, 2, 2)
    chosen = []
    for triple in combinations(range(8), 3):
        g = sorted(group[i] for i in triple)
        if g[0] == g[2] or g in ([0, 0, 1], [1, 1, 2], [0, 2, 2]):
            chosen.append(triple)
    return chosen


def fingerprint(text: str | None, words: int = 4) -> int:
    """The 64-bit SimHash of a text's shingles of ``words`` lower-cased words."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    stops = (ends[min(words, len(parts)) - 1 :] - 1).tolist()
    starts = [0, *ends[: len(stops) - 1].tolist()]
    total = np.zeros(64, np.int64)
    for i in range(0, len(stops), 1 << 16):
        pieces = [joined[a:b] for a, b in zip(starts[i : i + (1 << 16)], stops[i : i + (1 << 16)])]
        hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(SEED)), ">u8", len(pieces))
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(stops)).tobytes(), "big", signed=True)


def fingerprints(text: str | Column, words: int = 4) -> Column:
    """The fingerprint of each whole text as a long; null texts count as empty."""

    @F.arrow_udf("long")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, words) for part in in_parts(texts) for t in part], pa.int64())

    return column(text)


def close_sets(prints: np.ndarray, bits: int, shared_bytes: int) -> Iterator[tuple[int, int]]:
    """Links (print, print) that connect all prints which a chain of close pairs connects.

    Grows one set at a time and compares its members only with what no set has yet, so
    a dense cluster costs little more than its size.
    """
    left = prints
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            differing = left ^ queue.pop()
            near = np.bitwise_count(differing) <= bits
            if near.any():
                tally = (differing[near].view(np.uint8).reshape(-1, 8) == 0).sum(1)
                near[np.flatnonzero(near)[tally < shared_bytes]] = False
                found = left[near]
                left = left[~near]
                queue.extend(found)
                yield from ((int(root), int(x)) for x in found)


def linked_fingerprints(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``), enough to connect
    all that differ in at most ``bits`` (up to four) bits, directly or through others."""
    if not 0 <= bits <= 4:
        raise ValueError("the index finds fingerprints that differ in at most four bits")
    byte = lambda i: F.shiftrightunsigned("print", 8 * i).bitwiseAND(F.lit(255))
    keys = [
        F.lit(n << 24).cast("long") + byte(i) * 65536 + byte(j) * 256 + byte(k)
        for n, (i, j, k) in enumerate(position_triples())
    ]
    rows = prints.select("print", F.explode(F.array(*keys)).alias("key"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in groups(batches, ["key", "low", "high"]):
            column = table.column("print").to_numpy().view(np.uint64)
            found = [link for run in runs for link in close_sets(column[run], bits, 8 - bits)]
            if found:
                signed = np.array(found, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(signed[:, 0]), pa.array(signed[:, 1])], names=["a", "b"])

    return in_blocks(rows, "key", "print", BLOCK // 2).mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``print`` (the fingerprint) and ``component_id`` for every document.

    Documents whose fingerprints differ in at most ``bits`` bits are linked, and a
    component's id is the smallest key that links lead to.  Only distinct fingerprints
    are compared; copies join them afterwards.  Documents without words have the
    fingerprint zero, linked like any other.  Repeated rows stay.
    """
    marked = docs.select(key, fingerprints(text, words).alias("print")).checkpoint()
    classes = marked.groupBy("print").agg(F.min(key).alias("first"))
    parts = connected_components(linked_fingerprints(classes.select("print"), bits))
    classes = classes.join(parts.withColumnRenamed("id", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "component").select("print", "component_id").checkpoint()
    return marked.join(named, "print").select(key, "print", "component_id")
