"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that an operator broadcasts after counting it.
BROADCAST_ROW_LIMIT = 2_000_000


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once for each row.

    A filter on a column of a projection is moved below it, and then works out
    the column's expression again for every use: costly where that parses a
    message body.  Filters stay above the columns added here.
    """
    return df.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner", broadcast_right: bool = False) -> DataFrame:
    """Join on ``keys`` where null equals null (an absent project is a group).

    Key columns come from ``left``; ``right`` contributes its other columns.
    """
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    if broadcast_right:
        r = F.broadcast(r)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, on=cond, how=how)
    return out.drop(*[f"__r_{k}" for k in keys])


def small_enough_to_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Count a (small, aggregated) side to decide whether to broadcast it."""
    return df.limit(limit + 1).count() <= limit
