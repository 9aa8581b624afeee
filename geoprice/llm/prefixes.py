"""Trie of the turns that conversations have in common from their start.

Conversations that begin alike share their first turns' keys and values in a model's
cache.  The trie has a node for every distinct beginning, with its conversations and
with what sharing it saves.

A conversation's turns stand in blocks of positional columns.  One ``ROLLUP`` over the
columns groups all beginnings in a block at once.  Longer conversations go on in further
rows, which are grouped under the node that their earlier turns lead to, so the number of
Spark jobs does not depend on the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns in a block: every row is grouped at this many levels and one more.
WIDTH = 8
STEPS = [f"turn_{i}" for i in range(1, WIDTH + 1)]
ROOT = bytes(16)


def _turn_id(role: Column, text: Column) -> Column:
    """16 bytes of digest and 8 with the text's size in UTF-8, so that a node knows its last text's size."""
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.unhex(F.concat(F.md5(said.cast("binary")), F.lpad(F.hex(F.octet_length(text)), 16, "0")))


def _size(turn: Column) -> Column:
    return F.conv(F.hex(F.substring(turn, 17, 8)), 16, 10).cast("long")


def _sizes(turns: Column) -> Column:
    return F.aggregate(turns, F.lit(0).cast("long"), lambda total, turn: total + _size(turn))


def _led_to(node: Column, turns: Column) -> Column:
    """The node that ``turns`` lead to from the node at the start of their block."""
    path = F.aggregate(turns, node, lambda path, turn: F.concat(path, turn))
    return F.when(F.size(turns) == 0, node).otherwise(F.unhex(F.md5(path)))


def _conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``n_turns``, ``size``, ``end`` (the last node) and ``blocks`` of each conversation."""
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    place = F.struct(F.col("turn").isNotNull(), F.col("turn"), blank("role"), _turn_id(blank("role"), blank("text")).alias("id"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), place.alias("place"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("place")).alias("places"))
    whole = whole.select("conv_id", F.transform("places", lambda p: p.id).alias("turns"))

    starts = F.sequence(F.lit(0), F.greatest(F.size("turns") - 1, F.lit(0)), F.lit(WIDTH))
    none = F.array().cast("array<struct<start:int,node:binary,before:bigint,turns:array<binary>>>")

    def add(state: Column, start: Column) -> Column:
        turns = F.slice("turns", start + 1, F.lit(WIDTH))
        block = F.struct(start.alias("start"), state.node.alias("node"), state.size.alias("before"), turns.alias("turns"))
        return F.struct(_led_to(state.node, turns).alias("node"), (state.size + _sizes(turns)).alias("size"), F.concat(state.blocks, F.array(block)).alias("blocks"))

    first = F.struct(F.lit(ROOT).alias("node"), F.lit(0).cast("long").alias("size"), none.alias("blocks"))
    walked = whole.select("conv_id", F.size("turns").alias("n_turns"), F.aggregate(starts, first, add).alias("path"))
    return walked.select("conv_id", "n_turns", F.col("path.size").alias("size"), F.col("path.node").alias("end"), F.col("path.blocks").alias("blocks"))


def _nodes(conversations: DataFrame, measures: str) -> DataFrame:
    """Every distinct beginning with ``measures`` of its conversations.

    ``node`` and ``parent`` name it and the beginning without its last turn; ``depth``
    is its number of turns, ``last`` the size of the last one and ``above`` that of the others.
    """
    rows = conversations.withColumn("block", F.explode("blocks")).drop("blocks")
    rows = rows.select("*", "block.start", "block.node", "block.before", *[F.get("block.turns", F.lit(i)).alias(c) for i, c in enumerate(STEPS)])
    steps = ", ".join(STEPS)
    rolled = conversations.sparkSession.sql(
        f"SELECT start, node, {steps}, {WIDTH} - bit_count(grouping_id()) AS level, max(before) AS before, {measures} "
        f"FROM {{rows}} GROUP BY start, node, ROLLUP({steps})",
        rows=rows,
    )
    # The level above a block is the last one of the block before it, except at the root.
    # Levels below the end of a conversation repeat it.
    turns, level = F.array(*STEPS), F.col("level")
    rolled = rolled.where(F.when(level == 0, F.col("start") == 0).otherwise(F.get(turns, level - 1).isNotNull()))
    upper = F.slice(turns, F.lit(1), F.greatest(level - 1, F.lit(0)))
    kept = [c for c in rolled.columns if c not in ("start", "node", "level", "before", *STEPS)]
    return rolled.select(
        _led_to(F.col("node"), F.slice(turns, F.lit(1), level)).alias("node"),
        F.when(level > 0, _led_to(F.col("node"), upper)).alias("parent"),
        (F.col("start") + level).cast("long").alias("depth"),
        F.when(level > 0, _size(F.get(turns, level - 1))).otherwise(0).alias("last"),
        (F.col("before") + _sizes(upper)).alias("above"),
        *kept,
    )


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each node in sorted batches as one text per node and batch."""
    for batch in batches:
        found: dict[bytes, list[int]] = {}
        for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found.setdefault(node, []).append(conv)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.binary()), pa.array([ids[0] for ids in found.values()], pa.int64()), pa.array([",".join(map(str, ids)) for ids in found.values()], pa.string())],
            names=["node", "first", "ids"],
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, joined by commas; a node's texts stand together and in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for next_node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if next_node == node:
                digest.update(b",")
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = next_node, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are taken in the order of their number, nulls first; those with one number by
    role, then by a digest of the text.  Repeated rows are turns too.  A null role or text
    counts as empty, and rows without a ``conv_id`` are left out.  ``conversations`` may
    name more ids, which then exist without turns.  Without any conversation there is no
    row.  Texts are hashed before anything is shuffled; only a conversation's turn ids
    (24 bytes each) have to fit in a task.

    ``conv_id`` is the smallest conversation that begins so, and names the node together
    with ``depth``, the number of turns; ``parent_conv_id`` names the node above (null for
    the root, which has no turns).  ``n_convs`` counts conversations, ``n_children`` the
    nodes one turn further, and ``n_leaves`` the nodes below, or this one, without any.
    ``saved_tokens`` adds up what each node from here on spares: the size of its last text
    for every conversation but one.  ``ends_sha256`` is the digest of the conversations
    that end here, as ascending ids with commas between.
    """
    whole = _conversations(turns, conversations).checkpoint()
    # Each node counts for the smallest of its conversations: what that one does not share
    # with a smaller one, and the leaf at its end.
    first = _nodes(whole, "min(conv_id) AS conv_id, max(n_turns) AS longest")
    own = first.groupBy("conv_id").agg(F.sum("last").alias("own"), F.count_if(F.col("longest") == F.col("depth")).alias("leaf"))
    weighed = whole.join(own, "conv_id", "left").withColumns({"shared": F.col("size") - F.coalesce("own", F.lit(0)), "leaf": F.coalesce("leaf", F.lit(0))})
    nodes = _nodes(
        weighed.select("conv_id", "shared", "leaf", "blocks"),
        "min(conv_id) AS conv_id, min_by(shared, conv_id) AS first_shared, count(*) AS n_convs, sum(leaf) AS n_leaves, sum(shared) AS shared",
    ).checkpoint()

    members = whole.select(F.col("end").alias("node"), "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    ends = members.mapInArrow(_joined_ids, "node binary, first long, ids string").repartition("node").sortWithinPartitions("node", "first")
    ends = ends.mapInArrow(_digests, "node binary, ends_sha256 string")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # All but the first conversation spare what they share with a smaller one, from this node on.
    saved = F.col("shared") - F.col("first_shared") - (F.col("n_convs") - 1) * F.col("above")
    return nodes.join(children, "node", "left").join(ends, "node", "left").join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves", saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
