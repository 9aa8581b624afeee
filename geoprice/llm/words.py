"""Numpy view of a batch of texts: its words and a hash of any piece of it.

The text operators run over millions of words per task, so nothing here loops
over words.  A polynomial prefix hash over the batch's bytes gives the hash of
any byte range in constant time: of a word, of its first letters, of a shingle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones((2, 1), np.uint64)


def _power_tables(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, n), np.uint64)
        steps[:, 0] = 1
        steps[0, 1:], steps[1, 1:] = np.uint64(_BASE), np.uint64(_INVERSE)
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can serve as a bucket number."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """The words of some texts: runs of bytes other than space and ``\\t\\n\\v\\f\\r``.

    ``starts`` and ``stops`` are byte positions in ``data``, ``text`` is the index
    of each word's text, ``first`` the index of each text's first word (with the
    number of words at its end) and ``offsets`` each text's first byte.  ``table``
    replaces bytes first, as ``bytes.translate`` does.
    """

    def __init__(self, texts: Sequence[str | None], table: bytes | None = None):
        parts = [(t or "").encode("utf-8", "replace") for t in texts]
        if table:
            parts = [part.translate(table) for part in parts]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.data = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
        inside = np.concatenate([[False], ~SPACE[self.data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.stops = edges[::2], edges[1::2]
        self.text = np.searchsorted(self.offsets, self.starts, side="right") - 1
        self.first = np.searchsorted(self.text, np.arange(len(parts) + 1))
        self._prefix: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts)

    def hash(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The hash of each byte range; equal ranges have equal hashes wherever they lie."""
        powers = _power_tables(len(self.data) + 1)
        if self._prefix is None:
            terms = (self.data.astype(np.uint64) + np.uint64(1)) * powers[0, : len(self.data)]
            self._prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        return mix((self._prefix[stops] - self._prefix[starts]) * powers[1, starts])

    def word_hashes(self) -> np.ndarray:
        return self.hash(self.starts, self.stops)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive hashes (none if there are fewer)."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x2545F4914F6CDD1D) + hashes[i : i + n]
    return mix(total)


def in_parts(column: pa.Array, rows: int = 256) -> Iterator[list[str | None]]:
    """The texts of an Arrow column, as Python strings only a few at a time."""
    for start in range(0, len(column), rows):
        yield column.slice(start, rows).to_pylist()
    pa.default_memory_pool().release_unused()


def text_slices(texts: Sequence[str | None], chars: int = 400_000) -> Iterator[slice]:
    """Cut a batch into runs of about ``chars`` characters, to bound the arrays made for each.

    A text longer than that forms a run of its own; no text is cut.
    """
    begin, total = 0, 0
    for i, text in enumerate(texts):
        n = len(text or "") + 1
        if total and total + n > chars:
            yield slice(begin, i)
            begin, total = i, 0
        total += n
    if begin < len(texts):
        yield slice(begin, len(texts))
