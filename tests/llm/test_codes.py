"""Vector codes against a plain version of Lloyd's rounds.  All vectors are made up."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest

from geoprice.llm import codes, queries


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Codes and errors by key, and the codebooks, in Python's whole numbers."""
    usable = sorted((k, [math.floor(1024 * x) for x in v]) for k, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(usable[0][1]) // parts
    cut = np.array([v for _, v in usable], np.int64).reshape(len(usable), parts, width)
    books = [cut[:entries, p].copy() for p in range(parts)]
    near = lambda p: ((cut[:, p, None] - books[p]) ** 2).sum(2)
    for _ in range(rounds):
        for p in range(parts):
            nearest = near(p).argmin(1)
            for e in set(nearest.tolist()):
                members = cut[nearest == e, p]
                books[p][e] = members.sum(0) // len(members)
    found = [near(p) for p in range(parts)]
    coded = [("".join(f"{d[i].argmin():02x}" for d in found), int(sum(d[i].min() for d in found))) for i in range(len(usable))]
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    return {k: c for (k, _), c in zip(usable, coded)}, digest


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(40, 8))[rng.integers(40, size=700)] + rng.normal(size=(700, 8)) * rng.choice([0, 0.2], 700)[:, None]
    odd = [(1000, None), (1001, []), (1002, [None] * 8), (1003, [float("nan")] + [0.0] * 7), (1004, [float("-inf")] * 8), (1005, [0.0] * 8)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    table = spark.createDataFrame([(k, v, "clash") for k, v in rows], "vec_id long, embedding array<double>, part string").repartition(5)
    books = codes.learn(table, entries=32)
    wanted, digest = plain_codes(rows, entries=32)
    found = table.select("vec_id", books.encode("embedding").alias("c")).collect()
    assert {r.vec_id: (r.c.code.hex(), r.c.error) for r in found if r.c} == wanted
    assert books.digest() == digest and sum(r.c is None for r in found) == 5
    restored = table.where("vec_id < 700").select("embedding", books.decode(books.encode("embedding").code).alias("near")).collect()
    assert np.mean([np.linalg.norm(np.subtract(*r)) for r in restored]) < 0.5 * np.mean(np.linalg.norm(x, axis=1))


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (1, [1.0, 2.0, 3.0]), (2, [0.5])], "vec_id long, embedding array<double>")
    coded = table.select(codes.learn(table).encode("embedding").alias("c")).collect()
    assert [r.c and r.c.error for r in coded] == [0, 0, None]
    assert codes.learn(table.limit(0)).entries.size == 0
    assert [r[0] for r in table.select(codes.learn(table.limit(0)).encode("embedding")).collect()] == [None] * 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_vectors(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = spark.read.parquet(f"{path}/embeddings.parquet").collect()
    wanted, digest = plain_codes([(r.vec_id, r.embedding) for r in rows])
    by_label = {}
    for r in rows:
        by_label[r.label] = by_label.get(r.label, 0) + wanted.get(r.vec_id, ("", 0))[1]
    found = queries.vector_codes(spark, path).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == wanted and len(found) == len(wanted)
    label = {r.vec_id: r.label for r in rows}
    assert all(r.label_error == by_label[label[r.vec_id]] and r.codebooks_sha256 == digest for r in found)
