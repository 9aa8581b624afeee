"""Benchmark passages against a plain search.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest

from geoprice.llm.decontamination import find_benchmark, remove_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain_search(texts, benchmark, size=10):
    windows = {}
    for item, text in benchmark:
        words = WORD.findall(lowered(text))
        for i in range(max(1, len(words) - size + 1)):
            if words:
                windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    lengths, out = {len(w) for w in windows}, []
    for text in texts:
        words, hit, items = WORD.findall(lowered(text)), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        out.append((len(words), len(hit), sorted(str(i) for i in items if i is not None)))
    return out


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(4)
    some = lambda n: [rng.choice(["ab", "Cd", "éa", "日本", "x1", "7"]) for _ in range(n)]
    benchmark = [(i, " ".join(some(rng.choice([4, 9, 10, 11, 40])))) for i in range(40)] + [(90, None), (91, ""), (92, " .,; "), (None, "ab Cd ab Cd zz")]
    texts = [None, "", " ", "?", "ab", "ab-cd\tAB.CD zz", "x " * 5000]
    for _ in range(200):
        quoted = benchmark[rng.randrange(40)][1].split()
        start = rng.randrange(len(quoted))
        words = some(rng.randrange(30)) + quoted[start:] + some(rng.randrange(30))
        texts.append("".join(w + rng.choice([" ", "  ", ", ", "\n", "-"]) for w in words))
    return [*texts, texts[-1]], benchmark


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_hits_equal_a_plain_search(spark, made_up, block_chars):
    texts, benchmark = made_up
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    rows = find_benchmark(docs, items, block_chars=block_chars).orderBy("doc_id").collect()
    assert [(r.found.n_words, r.found.n_hit, r.found["items"]) for r in rows] == plain_search(texts, benchmark)
    for text, row in zip(texts, rows):
        inside = [w for s in row.found.spans for w in WORD.findall(lowered(text[s.start : s.stop]))]
        assert len(inside) == row.found.n_hit


def test_passages_are_cut_and_copies_go(spark):
    item = "one two three four five six seven eight nine ten eleven"
    own = " ".join(f"own{i}" for i in range(30))
    rows = [(1, f"é {own}. {item.upper()}! End {own}"), (2, item), (3, own), (4, None), (5, "")]
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, item string")
    left = remove_benchmark(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: f"é {own}. ! End {own}", 3: own, 4: None, 5: ""}


def test_without_a_benchmark_nothing_is_hit(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert [(r.found.n_words, r.found.n_hit) for r in find_benchmark(docs, empty).orderBy("doc_id").collect()] == [(2, 0), (0, 0)]
    assert find_benchmark(docs.limit(0), empty).count() == 0


def test_stored_documents(spark, sf01):
    read = lambda name: spark.read.parquet(os.path.join(sf01, f"{name}.parquet"))
    docs, items = read("documents").select("doc_id", "text"), read("benchmark")
    rows = find_benchmark(docs, items).orderBy("doc_id").collect()
    found = [(r.found.n_words, r.found.n_hit, r.found["items"]) for r in rows]
    assert found == plain_search([r.text for r in rows], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert any(r[1] for r in found)
