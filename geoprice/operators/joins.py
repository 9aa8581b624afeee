"""Broadcasting a join side only after checking its size.

Dimensions that grow with the data (regions and the geo table derived from
them) cannot be broadcast blindly.  Catalyst's static estimate for them is
useless: without table statistics a join's size is estimated as the product of
its inputs, so a small geo table looks huge and the facts get shuffled.
``broadcast_if_small`` counts the side first, which is a job over the dimension
only, never the facts.  It returns the side
with a broadcast hint when it fits, and unchanged otherwise, so the planner
falls back to a sort-merge join (with adaptive skew splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 100 bytes a row for the geo table: 1M rows is ~100 MB once hashed,
# well under what every executor holds for a broadcast.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(df) if df.count() <= max_rows else df
