"""The trie of conversation beginnings on a few made-up conversations."""

from __future__ import annotations

import hashlib

from geoprice.llm.prefixes import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def test_beginnings_of_long_and_odd_conversations(spark):
    long = [("user", f"é{i}") for i in range(20)]
    chats = {3: long, 5: [*long, (None, None)], 8: long[:16], 9: long[:8] + [("user", "x")], 12: long[:8] + [("user", "x")], 20: [("user", "x")] * 2}
    rows = [(conv, turn or None, role, text, "clash") for conv, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(7,), (3,)], "conv_id long")
    found = {(r.depth, r.conv_id): r for r in prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "y", "")], TURNS), ids).collect()}
    digest = lambda *convs: hashlib.sha256(",".join(map(str, convs)).encode()).hexdigest()
    assert len(found) == 1 + 21 + 1 + 2
    root, end, other = found[0, 3], found[21, 5], found[9, 9]
    sizes = [len(text.encode()) for _, text in long]
    shared = 4 * sum(sizes[:8]) + 2 * sum(sizes[8:16]) + sum(sizes[16:]) + 1
    assert tuple(root) == (3, 0, None, 7, 2, 3, shared, digest(7))
    assert tuple(end) == (5, 21, 3, 1, 0, 1, 0, digest(5))
    assert tuple(other) == (9, 9, 3, 2, 0, 1, 1, digest(9, 12))
    assert found[16, 3].ends_sha256 == digest(8) and found[16, 3].n_convs == 3
    assert found[8, 3].n_children == 2 and found[8, 3].n_leaves == 2


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
