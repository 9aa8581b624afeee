"""First-match lookup of tokens against a vocabulary table.

For each row, the result is the leftmost token that equals (exactly, whole
token) any term of the vocabulary, or no row when nothing matches.  The plan is:
explode the tokens with their positions, keep those present in the vocabulary
with a broadcast semi join, and keep the token of least position per key.  Only
matching tokens are shuffled, and the large side is never shuffled for the
lookup itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def terms(df: DataFrame, *cols: str) -> DataFrame:
    """The distinct non-null values of ``cols`` of ``df``, as one column ``term``."""
    parts = [df.select(F.col(c).alias("term")) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("term").isNotNull()).distinct()


def first_match(
    df: DataFrame,
    key: str,
    tokens: Column | str,
    vocab: DataFrame,
    out: str,
    broadcast_vocab: bool = True,
) -> DataFrame:
    """(key, out): for each key with a match, its leftmost token found in ``vocab.term``.

    ``vocab`` must have one column ``term``.  Keys without a match are absent;
    join the result back with a left join.  The vocabulary is broadcast by
    default, which is only right when its size is bounded (a national city or
    metro list); pass ``broadcast_vocab=False`` to let the planner choose.
    """
    tok = F.col(tokens) if isinstance(tokens, str) else tokens
    exploded = df.select(F.col(key), F.posexplode(tok).alias("_pos", "term"))
    v = vocab.select("term").distinct()
    if broadcast_vocab:
        v = F.broadcast(v)
    hits = exploded.join(v, "term", "left_semi")
    return hits.groupBy(key).agg(F.min_by("term", "_pos").alias(out))
