"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we hint as a broadcast side; beyond it the planner's
# shuffle join (and adaptive execution's runtime choice) takes over.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check runs a count limited to ``max_rows + 1`` rows, so it stays cheap
    even when the side turns out to be large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row frame to every row of ``df``.

    The one-row side is broadcast and matched on a constant key, so the plan is
    a broadcast hash join rather than a nested loop.
    """
    key = "__one_row_key"
    left = df.withColumn(key, F.lit(1))
    right = F.broadcast(one_row.withColumn(key, F.lit(1)))
    return left.join(right, key, "inner").drop(key)
