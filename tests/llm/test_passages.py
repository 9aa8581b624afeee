"""Cutting passages out of texts, and the stages that do.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from geoprice.llm.passages import chains, repeated_passages, without_passages



def test_passages_are_cut_out(spark):
    rows = [(1, " a  b\nc é d ", [(1, 3)]), (2, "a b", [(1, 9), (5, 7)]), (3, "a b c d", [(0, 2), (1, 3)]), (4, None, [(0, 1)]), (5, "a", None), (6, "", [(0, 1)])]
    docs = spark.createDataFrame(rows, "id long, text string, cuts array<struct<start_word:int,end_word:int>>")
    left = {r.id: r.rest for r in docs.select("id", without_passages("text", "cuts").alias("rest")).collect()}
    assert left == {1: " a  é d ", 2: "a ", 3: "d", 4: None, 5: "a", 6: ""}


def test_seeds_in_reach_chain_whatever_else_is_shared():
    here, there = np.array([0, 28, 100]), np.array([300, 328, 10])
    assert [len(c) for c in chains(here[:2], there[:2])] == [2]
    assert sorted(len(c) for c in chains(here, there)) == [1, 2]


def test_found_passages_leave_one_copy(spark):
    rng = random.Random(11)
    some = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    passage = some(60)
    rows = [(i, " ".join([*some(30), *passage, *some(30)])) for i in range(6)] + [(9, " ".join(some(30)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cuts = repeated_passages(docs).selectExpr("doc_id", "array(struct(start_word, end_word)) AS cuts")
    left = docs.join(cuts, "doc_id", "left").select("doc_id", without_passages("text", "cuts").alias("text")).collect()
    whole = " ".join(passage[5:55])
    assert [r.doc_id for r in left if whole in r.text] == [0]
    assert all(abs(len(r.text.split()) - 60) <= 8 for r in left if 0 < r.doc_id < 9)
