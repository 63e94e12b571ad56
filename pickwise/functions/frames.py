"""Small DataFrame helpers used across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of a single-row frame (such as a global aggregate) to every row.

    The single row is broadcast and matched on a constant key, so the large
    side is never shuffled and no product of two large sides can arise.
    """
    key = "_attach_key"
    small = one_row.withColumn(key, F.lit(1))
    return df.withColumn(key, F.lit(1)).join(F.broadcast(small), key).drop(key)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_bytes: int = 1 << 26) -> DataFrame:
    """Joins ``small`` to ``big``, broadcasting ``small`` only after measuring it.

    Its size as JSON text, which is more than the rows take, must be at most
    ``max_bytes``; then ``big`` never moves. Above it both sides are shuffled in a
    sort-merge join (which adaptive execution splits when a key is skewed). Either
    way no side is broadcast on the strength of an underestimated plan statistic.
    """
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return big.join(F.broadcast(small) if size <= max_bytes else small.hint("merge"), on, how)
