"""Benchmark passages in training texts: found by their n-grams, verified, and removed.

The n-grams of the benchmark are a hash set that every task has.  Each task slides a
window over its texts and looks the windows up; where the hash is known, the words
themselves are compared.  Texts are not shuffled.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import Words, in_parts, shingles, text_slices

#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII;
#: A-Z become lower case.
NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Characters of benchmark text whose n-grams are looked up at a time.  They take about
#: five times as many bytes in each task.
BLOCK_CHARS = 8_000_000

FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,stop:int>>>"


class Windows:
    """Every run of ``size`` words of some benchmark texts; a shorter text is one run."""

    def __init__(self, items: list[str | None], texts: list[str | None], size: int):
        words = Words(texts, NORMAL)
        self.items = items
        self.data = words.data.tobytes()
        counts = np.diff(words.first)
        hashes = words.word_hashes()
        runs = []
        for length in np.unique(np.minimum(counts[counts > 0], size)).tolist():
            first = np.arange(len(hashes) - length + 1)
            inside = words.text[first] == words.text[first + length - 1]
            first = first[inside & ((length == size) | (counts[words.text[first]] == length))]
            last = first + length - 1
            runs.append((shingles(hashes, length)[first], np.full(len(first), length), words.text[first], words.starts[first], words.stops[last]))
        key, self.length, self.item, self.start, self.stop = (np.concatenate(c) for c in zip(*runs)) if runs else np.zeros((5, 0), np.int64)
        order = np.lexsort((self.length, key))
        self.key, self.length, self.item, self.start, self.stop = (c[order] for c in (key.astype(np.uint64), self.length, self.item, self.start, self.stop))
        self.lengths = np.unique(self.length).tolist()
        # A bit for each hash sorts out nearly all windows before the search.
        self.bits = np.uint64(64 - max(10, int(len(key)).bit_length() + 3))
        self.seen = np.zeros(1 << (64 - int(self.bits)), bool)
        self.seen[self.key >> self.bits] = True

    def text(self, i: int) -> bytes:
        return b" ".join(self.data[self.start[i] : self.stop[i]].split())

    def find(self, texts: list[str | None]) -> list[tuple]:
        """Of each text: words, words in a known window, items with one, and spans of characters."""
        words = Words(texts, NORMAL)
        hashes = words.word_hashes()
        hit = np.zeros(len(words) + 1, np.int64)
        items: dict[int, set[int]] = {}
        data = None
        for length in self.lengths:
            keys = shingles(hashes, length)
            place = np.flatnonzero(self.seen[keys >> self.bits])
            place = place[words.text[place] == words.text[place + length - 1]]
            low, high = (np.searchsorted(self.key, keys[place], side) for side in ("left", "right"))
            known = high > low
            for first, a, b in zip(place[known].tolist(), low[known].tolist(), high[known].tolist()):
                data = data or words.data.tobytes()
                window = b" ".join(data[words.starts[first] : words.stops[first + length - 1]].split())
                same = [self.item[i] for i in range(a, b) if self.length[i] == length and self.text(i) == window]
                if same:
                    items.setdefault(int(words.text[first]), set()).update(same)
                    hit[first] += 1
                    hit[first + length] -= 1
        inside = np.cumsum(hit[:-1]) > 0
        out = []
        for i, (begin, end) in enumerate(itertools.pairwise(words.first.tolist())):
            spans: list[dict] = []
            if i in items:
                edges = np.flatnonzero(np.diff(np.concatenate([[False], inside[begin:end], [False]]).astype(np.int8)))
                # Characters start at bytes that do not go on with an earlier one.
                own = words.data[words.offsets[i] : words.offsets[i + 1]]
                character = np.cumsum((own & 0xC0) != 0x80)
                starts, stops = words.starts[begin + edges[::2]] - words.offsets[i], words.stops[begin + edges[1::2] - 1] - words.offsets[i]
                spans = [{"start": a, "stop": b} for a, b in zip((character[starts] - 1).tolist(), character[stops - 1].tolist())]
            names = {self.items[n] for n in items.get(i, ())} - {None}
            out.append((end - begin, int(inside[begin:end].sum()), sorted(names), spans))
        return out


def _merged(a: list[tuple], earlier: list[dict | None], texts: list[str | None]) -> list[tuple]:
    """What two blocks of the benchmark have found in the same texts."""
    out = []
    for (count, hits, items, spans), other, text in zip(a, earlier, texts):
        if other and other["n_hit"]:
            spans = sorted([*spans, *other["spans"]], key=lambda s: (s["start"], s["stop"]))
            whole = [spans[0]]
            for span in spans[1:]:
                between = text[whole[-1]["stop"] : span["start"]].encode("utf-8", "replace").translate(NORMAL).strip()
                if between:
                    whole.append(span)
                else:
                    whole[-1] = {"start": whole[-1]["start"], "stop": max(whole[-1]["stop"], span["stop"])}
            spans, items = whole, sorted({*items, *other["items"]})
            hits = int(np.diff(Words([text[s["start"] : s["stop"]] for s in spans], NORMAL).first).sum())
        out.append((count, hits, items, spans))
    return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 10, text: str = "text", item: str = "item_id", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with ``found``: the words in any window of ``size`` words that the benchmark has.

    ``found`` holds ``n_words``, ``n_hit`` (words inside such a window), ``items`` (sorted
    ids, as text, of the benchmark rows that have one of them) and ``spans`` (``start`` and
    ``stop`` in characters).  A benchmark text of fewer words is one window; one without
    words has none.  Null texts have no words, and rows of ``benchmark`` with a null id
    count but are not named.  Repeated rows are answered alike; a column named ``found``
    is replaced.

    The benchmark is looked up whole if it has up to ``block_chars`` characters, else in
    blocks of about that size, one after the other, so its size never has to fit in a task.
    """
    wanted = benchmark.select(F.col(item).cast("string").alias("item"), F.col("text").cast("string").alias("text")).where("text is not null")
    total = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars) or 1
    found = docs.drop("found")
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else wanted
        rows = part.toArrow()
        windows = Windows(rows["item"].to_pylist(), rows["text"].to_pylist(), size)
        if block:
            found = found.checkpoint()  # so that tasks hold one block at a time
        found = found.withColumn("found", _scan(windows, text, "found" if block else None))
    return found


def _scan(windows: Windows, text: str, earlier: str | None) -> Column:
    def scanned(texts: pa.Array, before: pa.Array | None = None) -> pa.Array:
        out = []
        at = 0
        for part in in_parts(texts):
            for piece in text_slices(part):
                found = windows.find(part[piece])
                if before is not None:
                    found = _merged(found, before.slice(at, len(found)).to_pylist(), part[piece])
                at += len(found)
                out += found
        spans = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), spans]
        columns = list(zip(*out)) or [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["n_words", "n_hit", "items", "spans"])

    if earlier is None:
        @F.arrow_udf(FOUND)
        def first(texts: pa.Array) -> pa.Array:
            return scanned(texts)

        return first(F.col(text).cast("string"))

    @F.arrow_udf(FOUND)
    def further(texts: pa.Array, before: pa.Array) -> pa.Array:
        return scanned(texts, before)

    return further(F.col(text).cast("string"), earlier)


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, most: float = 0.5, size: int = 10, text: str = "text", item: str = "item_id") -> DataFrame:
    """``docs`` without the benchmark's passages.

    The spans that ``find_benchmark`` reports are cut out of ``text``, and rows of which
    they cover more than the share ``most`` of the words go.  All other rows stay as they are.
    """
    found = find_benchmark(docs, benchmark, size, text, item)
    spans = F.col("found.spans")
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s.stop))
    stops = F.concat(F.transform(spans, lambda s: s.start), F.array(F.length(text)))
    rest = F.array_join(F.zip_with(starts, stops, lambda start, stop: F.substr(F.col(text), start + 1, stop - start)), "")
    kept = found.where(F.col("found.n_hit") <= most * F.col("found.n_words"))
    return kept.withColumn(text, F.when(F.size(spans) > 0, rest).otherwise(F.col(text))).select(docs.columns)
