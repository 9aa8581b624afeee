"""Passages that repeat across documents, exactly or nearly, by collinear chaining.

Documents are joined on shared runs of five words (seeds).  The seeds that a document
shares with another are chained in order, at a cost for gaps, and each chain is aligned
word by word, which finds where the common passage starts and ends.

A seed links each document to the first one that has it, not every pair of them, so a
passage in very many documents costs no more than its occurrences.  Five words may stand
in an earlier document by chance, which then takes the link.  Runs of sixteen words are
therefore seeds too, with a first document of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from geoprice.operators.joins import broadcast_if_small

from .blocks import groups
from .words import Words, in_parts, mix, shingles, text_slices

#: Words in a seed.
SEED_WORDS = 5
#: Of each eight consecutive runs of five words, the one with the smallest hash is a seed.
#: An unbroken common passage of twelve words therefore has a common seed.
SPAN = 8
#: Words in a long seed, and of how many consecutive runs one is chosen: an unbroken common
#: passage of forty words has a common long seed.
LONG_WORDS, LONG_SPAN = 16, 25
#: Words beyond its outer seeds to which an alignment may extend, and the widest gap in a chain.
REACH = 32
#: What a word of distance between two seeds takes off a chain's score; a seed adds its words.
#: The widest gap in both documents costs less than a seed, so seeds in reach always chain.
GAP_COST = 0.075
#: Least share of a passage's words that must be the same.
SIMILARITY = 0.8


def chosen_runs(words: Words, hashes: np.ndarray, size: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the runs of ``size`` words that are the smallest of ``span`` in a row."""
    runs = shingles(hashes, size)
    inside = np.flatnonzero(words.text[: len(runs)] == words.text[size - 1 :][: len(runs)]) if len(runs) else np.zeros(0, np.int64)
    if not len(inside):
        return inside, np.zeros(0, np.uint64)
    # Gaps between the texts keep each choice within one text.
    place = inside + words.text[inside] * span
    spaced, back = np.full(place[-1] + span, np.iinfo(np.uint64).max), np.full(place[-1] + span, -1)
    spaced[place], back[place] = runs[inside], inside
    windows = np.lib.stride_tricks.sliding_window_view(spaced, span)
    # Full windows, and the only one of a text that has fewer runs.
    real = back >= 0
    whole = np.flatnonzero(real[: len(windows)] & (real[span - 1 :] | ~np.append(False, real[: len(windows) - 1])))
    chosen = np.unique(back[whole + windows[whole].argmin(1)])
    return chosen, runs[chosen]


def seeds(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text index, word position and key of each text's seeds, and which are repeated keys.

    The n-th occurrence of a seed in a text has a key of its own, so that periodic
    texts are matched in order.  A later occurrence also has the key of the first one,
    so that it is matched with texts that have the seed less often.  Keys of long seeds
    are odd, those of others even.
    """
    words = Words([(t or "").lower() for t in texts])
    hashes = words.word_hashes()
    found = [chosen_runs(words, hashes, *kind) for kind in ((SEED_WORDS, SPAN), (LONG_WORDS, LONG_SPAN))]
    chosen, key = (np.concatenate(x) for x in zip(*found))
    long = np.arange(len(chosen)) >= len(found[0][0])
    text = words.text[chosen]
    order = np.lexsort((chosen, key, long, text))
    new = np.ones(len(order), bool)
    new[1:] = np.any([x[order][1:] != x[order][:-1] for x in (key, long, text)], axis=0)
    first = np.flatnonzero(new)
    time = np.empty(len(order), np.uint64)
    time[order] = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    later = np.flatnonzero(time)
    every = np.append(np.arange(len(chosen)), later)
    time = np.append(time, np.zeros(len(later), np.uint64))
    key = mix(key[every] + time * np.uint64(0x9E3779B97F4A7C15)) & ~np.uint64(1) | long[every].astype(np.uint64)
    return text[every], chosen[every] - words.first[text[every]], key, np.arange(len(every)) >= len(chosen)


def chains(here: np.ndarray, there: np.ndarray) -> list[np.ndarray]:
    """Chains of matches that are in order in both documents, best first.

    ``here`` and ``there`` are the word positions of the matches, by ``here``.  A chain
    scores its seeds' words less the gap costs.  As those are linear, the best
    predecessor of a match is a maximum over all earlier positions, which a Fenwick
    tree keeps.
    """
    n = len(here)
    if (np.diff(there) > 0).all():
        order = np.arange(n)
        return np.split(order, np.flatnonzero((np.diff(here) > REACH) | (np.diff(there) > REACH)) + 1)
    rank = (np.searchsorted(np.unique(there), there) + 1).tolist()
    travelled = (GAP_COST * (here + there)).tolist()
    size = max(rank)
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    score, before = [0.0] * n, [-1] * n
    i = 0
    while i < n:
        j = i
        while j < n and here[j] == here[i]:
            best, k = (-np.inf, -1), rank[j] - 1
            while k:
                best = max(best, tree[k])
                k &= k - 1
            gain = best[0] - travelled[j]
            score[j] = SEED_WORDS + max(0.0, gain)
            before[j] = best[1] if gain > 0 else -1
            j += 1
        for m in range(i, j):
            entry, k = (score[m] + travelled[m], m), rank[m]
            while k <= size:
                if tree[k] < entry:
                    tree[k] = entry
                k += k & -k
        i = j
    out, free = [], [True] * n
    for end in sorted(range(n), key=score.__getitem__, reverse=True):
        chain = []
        while end >= 0 and free[end]:
            free[end] = False
            chain.append(end)
            end = before[end]
        if chain:
            chain = np.array(chain[::-1])
            out += np.split(chain, np.flatnonzero((np.diff(here[chain]) > REACH) | (np.diff(there[chain]) > REACH)) + 1)
    return out


def align(a: np.ndarray, b: np.ndarray, here: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Which words of ``a`` stand in ``b``, along a chain of matches at ``here`` and ``there``.

    Between two matches on one diagonal, and beyond the outer ones, words are compared
    in step.  Where words were put in or left out, they are compared in step from
    either side until they differ.
    """
    same = np.zeros(len(a), bool)
    shift = there - here
    turns = np.flatnonzero(np.diff(shift))
    begins, ends = np.append(0, turns + 1), np.append(turns, len(here) - 1)
    for i, (first, last) in enumerate(zip(begins, ends)):
        s = shift[first]
        low = max(0, -s) if i == 0 else here[first]
        high = min(len(a), len(b) - s) if i == len(begins) - 1 else min(here[last] + SEED_WORDS, len(a))
        same[low:high] |= a[low:high] == b[low + s : high + s]
        if i:
            left, left_there = here[ends[i - 1]] + SEED_WORDS, there[ends[i - 1]] + SEED_WORDS
            gap = min(here[first] - left, there[first] - left_there)
            if gap > 0:
                run = a[left : left + gap] == b[left_there : left_there + gap]
                onward = gap if run.all() else int(run.argmin())
                same[left : left + onward] = True
                run = (a[here[first] - gap : here[first]] == b[there[first] - gap : there[first]])[::-1]
                backward = min(gap - onward, gap if run.all() else int(run.argmin()))
                same[here[first] - backward : here[first]] = True
    return same


def similar_runs(same: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Runs of at least ``least`` words of which four in five are the same.

    A run is where matches outweigh mismatches the most.  A mismatch takes off two
    matches, so that one near an end does not cut the end off; a run that is then not
    similar enough is looked through again at four, which every run found meets.
    """
    todo = [(0, len(same), 2.0)]
    while todo:
        low, high, mismatch = todo.pop()
        if high - low < least:
            continue
        total = np.concatenate([[0], np.cumsum(np.where(same[low:high], 1.0, -mismatch))])
        stop = int((total - np.minimum.accumulate(total)).argmax())
        start = int(total[: stop + 1].argmin())
        if stop - start >= least and same[low + start : low + stop].mean() >= SIMILARITY:
            yield low + start, low + stop
        elif stop - start >= least:
            todo.append((low + start, low + stop, 4.0))
        elif stop == start:
            continue
        todo += [(low, low + start, mismatch), (low + stop, high, mismatch)]


def repeated_passages(docs: DataFrame, least_words: int = 40, least_part: int = 12, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Passages of ``least_words`` words or more that documents with smaller ids have too.

    One row per passage of a document: the key, ``start_word``, ``end_word`` (exclusive),
    ``n_words``, ``same_words`` and ``first_ids``, the documents in which its parts stand.
    A passage may be put together from parts of ``least_part`` words or more from several
    documents.  Upper and lower case are alike.  Null and short texts have no passages;
    rows with one key count as one document, and null keys are left out.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")

    def sown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in zip(in_parts(batch.column(0)), in_parts(batch.column(1))):
                for part in text_slices(texts):
                    owner, position, value, again = seeds(texts[part])
                    id_ = np.array(ids[part], np.int64)[owner]
                    yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(id_), pa.array(position.astype(np.int32)), pa.array(again)], names=["seed", "id", "at", "again"])

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.int32())
        for table, runs in groups(batches, ["id", "first_id"]):
            ids, firsts, here, there = (table.column(c).to_numpy() for c in ("id", "first_id", "at", "first_at"))
            found = []
            for run in runs:
                a, b = here[run], there[run]
                new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
                a, b = a[new], b[new]
                if long := [c for c in chains(a, b) if len(c) > 1]:
                    places = np.concatenate(long)
                    found.append((ids[run.start], firsts[run.start], a[places], b[places], [len(c) for c in long]))
            if found:
                columns = list(zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), *[pa.array(c, kinds) for c in columns[2:]]], names=["id", "first_id", "here", "there", "sizes"])

    def worded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in zip(in_parts(batch.column(0)), in_parts(batch.column(1))):
                for part in text_slices(texts):
                    words = Words([(t or "").lower() for t in texts[part]])
                    short = (words.word_hashes() >> np.uint64(48)).astype("<u2")
                    values = [short[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])]
                    yield pa.RecordBatch.from_arrays([pa.array(ids[part], pa.int64()), pa.array(values, pa.binary())], names=["id", "words"])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                out = []
                for row in batch.slice(start, 256).to_pylist():
                    a, b = (np.frombuffer(row[c], "<u2") for c in ("words", "first_words"))
                    ends = np.cumsum(row["sizes"])[:-1]
                    for here, there in zip(*(np.split(np.array(row[c]) - row[low], ends) for c, low in (("here", "low"), ("there", "first_low")))):
                        low, first_low = max(0, here[0] - REACH), max(0, there[0] - REACH)
                        beyond = SEED_WORDS + REACH
                        same = align(a[low : here[-1] + beyond], b[first_low : there[-1] + beyond], here - low, there - first_low)
                        low += row["low"]
                        out += [(row["id"], row["first_id"], i + low, j + low, int(same[i:j].sum())) for i, j in similar_runs(same, least_part)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["id", "first_id", "start", "stop", "same"])

    sowing = source.mapInArrow(sown, "seed long, id long, at int, again boolean")
    # Leaving out later occurrences loses no document: each has the seed once before.
    shared = sowing.where("not again").groupBy("seed").agg(F.min("id").alias("first_id"), F.min_by("at", "id").alias("first_at"), F.count("*").alias("texts"))
    shared = shared.where("texts > 1").drop("texts").checkpoint()
    matches = sowing.join(shared, "seed").where("id > first_id").select("id", "first_id", "at", "first_at", (F.col("seed") % 2 != 0).alias("long"))
    # A long match counts as two short ones, at its start and at its end.
    ends = F.when(F.col("long"), F.array(F.lit(0), F.lit(LONG_WORDS - SEED_WORDS))).otherwise(F.array(F.lit(0)))
    matches = matches.repartition("id").withColumn("end", F.explode(ends))
    matches = matches.select("id", "first_id", (F.col("at") + F.col("end")).alias("at"), (F.col("first_at") + F.col("end")).alias("first_at"))
    chain = matches.sortWithinPartitions("id", "first_id", "at", "first_at").mapInArrow(chained, "id long, first_id long, here array<int>, there array<int>, sizes array<int>")
    chain = chain.checkpoint()

    # The words of either side around the chains; the table of words is shuffled once for both,
    # without documents that have no chain if their number allows it.
    chained_ids = broadcast_if_small(chain.select(F.explode(F.array("id", "first_id")).alias("id")).distinct())
    words = source.mapInArrow(worded, "id long, words binary").join(chained_ids, "id", "left_semi")
    cut = lambda name, low, places: F.substring(name, 2 * F.col(low) + 1, 2 * (F.array_max(places) + SEED_WORDS + REACH - F.col(low)))
    start = lambda places: F.greatest(F.lit(0), F.array_min(places) - REACH)
    pairs = chain.withColumns({"low": start("here"), "first_low": start("there")})
    pairs = pairs.join(words, "id").withColumn("words", cut("words", "low", "here"))
    other = words.select(F.col("id").alias("first_id"), F.col("words").alias("first_words"))
    pairs = pairs.join(other, "first_id").withColumn("first_words", cut("first_words", "first_low", "there"))
    parts = pairs.mapInArrow(aligned, "id long, first_id long, start long, stop long, same long")

    # Parts that touch or overlap make one passage.
    order = Window.partitionBy("id").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("new", F.coalesce((F.col("start") > reached + SEED_WORDS).cast("int"), F.lit(1)))
    parts = parts.withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    passages = parts.groupBy("id", "passage").agg(
        F.min("start").alias("start_word"), F.max("stop").alias("end_word"), F.max("same").alias("same_words"),
        F.array_sort(F.collect_set("first_id")).alias("first_ids"),
    )
    length = F.col("end_word") - F.col("start_word")
    return passages.where(length >= least_words).select(F.col("id").alias(key), "start_word", "end_word", length.alias("n_words"), "same_words", "first_ids")


def without_passages(text: str | Column, passages: str | Column) -> Column:
    """``text`` less the words in ``passages``, an array of ``start_word`` and ``end_word``.

    White space around what stays is kept as it is; null passages change nothing, and
    what of a passage lies beyond the text's end is ignored.  Only texts with passages go
    to Python, and once each, even where the result is filtered on.
    """
    text, passages = (F.col(c) if isinstance(c, str) else c for c in (text, passages))

    @F.arrow_udf("string")
    def rest(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        out, at = [], 0
        for part in in_parts(texts):
            out += [_cut(text, cut) if text and cut else text for text, cut in zip(part, cuts.slice(at, len(part)).to_pylist())]
            at += len(part)
        return pa.array(out, pa.string())

    # A function that is declared deterministic is called again for each filter on its result.
    return F.coalesce(rest.asNondeterministic()(F.when(passages.isNotNull(), text), passages), text)


def _cut(text: str, passages: list[dict]) -> str:
    words = Words([text])
    data = words.data.tobytes()[:-1]
    edges = [*words.starts.tolist(), len(data)]
    kept, at = [], 0
    for start, end in sorted((p["start_word"], p["end_word"]) for p in passages):
        kept.append(data[at : edges[min(start, len(words))]])
        at = max(at, edges[min(end, len(words))])
    return b"".join([*kept, data[at:]]).decode()
