"""Cost-balanced packing of tokenised documents into training sequences.

The cost of a piece of text is linear in its tokens for the dense layers and
quadratic for attention, which looks only inside the piece.  Pieces are taken in
descending cost, and each goes to the sequence that costs least so far among those
with room for it.  Sequences so take about equally long to train on.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import bpe
from .words import in_parts

#: Packed at a time in a task: enough for balance, and a few megabytes of ids.
BLOCK_SEQUENCES = 256

Piece = tuple[int, int, bytes, int]  # row, first id in its document, ids, ids of the document


def cost(tokens: np.ndarray | int, attention: float = 1 / 2048) -> np.ndarray | float:
    """Relative cost of a piece: attention costs as much as the rest at 2,048 tokens."""
    return tokens + attention * np.square(tokens, dtype=float)


def fill(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill whole sequences of ``capacity`` ids; also returns what is left, less than one.

    A piece that fits nowhere is cut to fill the gaps, so every sequence is full.
    """
    whole, rest = [], []
    for row, start, ids, total in pieces:
        cut = len(ids) // 4 // capacity * capacity
        whole += [[(row, start + i, ids[4 * i : 4 * (i + capacity)], total)] for i in range(0, cut, capacity)]
        if len(ids) > 4 * cut:
            rest.append((row, start + cut, ids[4 * cut :], total))
    count = sum(len(p[2]) for p in rest) // 4 // capacity
    if not count:
        return whole, rest
    rest.sort(key=lambda p: -len(p[2]))
    sequences: list[list[Piece]] = [[] for _ in range(count)]
    room, load, homeless = np.full(count, capacity), np.zeros(count), []
    for piece in rest:
        size = len(piece[2]) // 4
        best = int(np.argmin(np.where(room >= size, load, np.inf)))
        if room[best] < size:
            homeless.append(piece)
            continue
        sequences[best].append(piece)
        room[best] -= size
        load[best] += cost(size)
    for i in np.flatnonzero(room):
        while room[i]:
            row, start, ids, total = homeless.pop()
            size = min(int(room[i]), len(ids) // 4)
            sequences[i].append((row, start, ids[: 4 * size], total))
            room[i] -= size
            if len(ids) > 4 * size:
                homeless.append((row, start + size, ids[4 * size :], total))
    return whole + sequences, homeless


def pack(docs: DataFrame, vocabulary: bytes, capacity: int = 1024, end: int = 0, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokenise ``text`` and pack it into sequences of ``capacity`` ids.

    Each document's ids are followed by the id ``end``; a null text counts as empty.
    Returns a row per piece: the key, ``start`` (the document's ids before it),
    ``ids`` (binary), ``length``, ``doc_tokens``, ``sequence_id`` and ``offset`` in
    the sequence.  Every id lies in exactly one piece.  Each task packs its own rows
    a block at a time, so nothing is shuffled.  All sequences are full but for the
    task's last ids, which form sequences whose lengths are powers of two.
    """
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, start long, ids binary, length long, doc_tokens long, sequence_id long, offset long"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, number = bpe(vocabulary), itertools.count(TaskContext.get().partitionId() << 33)
        held: list[Piece] = []

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            out = [
                (row, start, ids, len(ids) // 4, total, sequence, offset)
                for pieces, sequence in zip(sequences, number)
                for (row, start, ids, total), offset in zip(pieces, itertools.accumulate((len(p[2]) // 4 for p in pieces), initial=0))
            ]
            columns = list(zip(*out)) or [()] * 7
            kinds = [key_type, pa.int64(), pa.binary(), *[pa.int64()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["key", "start", "ids", "length", "doc_tokens", "sequence_id", "offset"])

        def named(batch: pa.RecordBatch) -> pa.RecordBatch:
            return batch.rename_columns([key, *batch.schema.names[1:]])

        size, last = 0, np.array([end], "<u4").tobytes()
        for batch in batches:
            key_type = batch.schema.field(0).type
            for keys, texts in zip(in_parts(batch.column(0)), in_parts(batch.column(1))):
                for row, ids in zip(keys, model.encode(texts)):
                    ids += last
                    held.append((row, 0, ids, len(ids) // 4))
                    size += len(ids) // 4
                    if size >= BLOCK_SEQUENCES * capacity:
                        full, held = fill(held, capacity)
                        size = sum(len(p[2]) for p in held) // 4
                        yield named(rows(full))
        if held:
            full, held = fill(held, capacity)
            while held:
                tail = sum(len(p[2]) for p in held) // 4
                more, held = fill(held, 1 << (tail.bit_length() - 1))
                full += more
            yield named(rows(full))

    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(packed, schema)
