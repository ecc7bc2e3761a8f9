"""Replacing text values by the ids of a lookup table.

Lookups match exactly and null matches null, so no row is lost. A lookup is
broadcast only when its exact row count and value size, known from key assignment,
are under the limits; a larger one is joined by shuffle, where adaptive execution splits skewed
keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import Keyed

# Largest lookup broadcast to every task: at most this many rows and, when the
# size of its values is known, at most this many bytes of them.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def sized_broadcast(keyed: Keyed, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The lookup with a broadcast hint when it is within both size limits."""
    small = keyed.rows <= limit and (keyed.value_bytes is None or keyed.value_bytes <= BROADCAST_BYTE_LIMIT)
    return F.broadcast(keyed.df) if small else keyed.df


def attach_id(
    df: DataFrame,
    lookup: Keyed,
    pairs: dict[str, str],
    id_col: str,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Add ``id_col`` from ``lookup`` where ``df[k] <=> lookup[v]`` for each pair.

    An inner join on null-safe equality: every row of ``df`` whose values occur in
    the lookup keeps exactly one id per matching lookup row.
    """
    side = sized_broadcast(lookup, limit)
    right = side.select(
        F.col(id_col).alias(f"_lk_{id_col}"),
        *[F.col(v).alias(f"_lk_{id_col}_{i}") for i, v in enumerate(pairs.values())],
    )
    cond = reduce(
        lambda a, b: a & b,
        [df[k].eqNullSafe(right[f"_lk_{id_col}_{i}"]) for i, k in enumerate(pairs)],
    )
    joined = df.join(right, cond, "inner")
    return joined.select(*df.columns, F.col(f"_lk_{id_col}").alias(id_col))
