"""Dense generated keys: ids 1..n in a given sort order, computed in parallel.

A global ``row_number()`` runs in a single partition, which does not scale past a
small dimension. Instead the rows are range-partitioned and sorted, checkpointed
(range bounds are sampled, so the layout must be fixed before it is counted), and
each row's id is its partition's offset plus its position inside the partition.
Only two numbers per partition reach the driver, and the offsets that go back are one
number per partition, so both are bounded by the partition count rather than by the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_dir

_POS = "_salesmart_pos"
_PART = "_salesmart_part"
_POSITION_BITS = 33


@dataclass(frozen=True)
class Keyed:
    """A table with its generated key, its exact row count and, when measured, the
    total size of the values it is ordered by, in bytes."""

    df: DataFrame
    rows: int
    value_bytes: int | None = None


def _ascending(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.asc_nulls_first()


def with_dense_ids(
    df: DataFrame,
    order: list[Column | str],
    id_col: str,
    tiebreak: list[Column | str] | None = None,
    measure: bool = True,
) -> Keyed:
    """Add ``id_col`` numbering the rows 1..n by ``order``, ascending, nulls first.

    ``tiebreak`` columns extend the sort so that a large group of rows that are
    equal on ``order`` can still be spread over several range partitions; they do
    not appear in the result. Rows equal on ``order`` get consecutive ids. ``measure``
    adds up the size of the values, which only lookups need.
    """
    checkpoint_dir(df.sparkSession)
    tiebreak = tiebreak or []
    sort_keys = [_ascending(c) for c in list(order) + list(tiebreak)]
    ordered = df.orderBy(*sort_keys).checkpoint(eager=True)
    tagged = ordered.withColumn(_POS, F.monotonically_increasing_id())
    part = F.shiftright(F.col(_POS), _POSITION_BITS)
    width = sum(F.coalesce(F.octet_length((F.col(c) if isinstance(c, str) else c).cast("string")), F.lit(0)) for c in order)
    sums = [F.count(F.lit(1)), F.sum(width)] if measure else [F.count(F.lit(1))]
    counted = tagged.groupBy(part.alias(_PART)).agg(*sums).collect()
    sizes = {row[0]: row[1] for row in counted}
    partitions = range(max(sizes, default=0) + 1)
    starts = list(accumulate((sizes.get(p, 0) for p in partitions), initial=0))[:-1]
    position = F.col(_POS).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    first = F.get(F.lit(starts).cast("array<bigint>"), part.cast("int"))
    numbered = tagged.withColumn(id_col, first + position + F.lit(1))
    drop = {_POS} | {c for c in tiebreak if isinstance(c, str)}
    out_cols = [id_col] + [c for c in df.columns if c not in drop and c != id_col]
    return Keyed(numbered.select(*out_cols), sum(sizes.values()), sum(row[2] for row in counted) if measure else None)


def measured(df: DataFrame, columns: list[str]) -> Keyed:
    """A table that already has its ids, with its row count and the size of its values."""
    width = sum(F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in columns)
    rows, value_bytes = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return Keyed(df, rows, value_bytes)


def distinct_with_ids(df: DataFrame, columns: list[str], id_col: str) -> Keyed:
    """Distinct rows of ``columns`` numbered 1..n in their ascending order."""
    return with_dense_ids(df.select(*columns).distinct(), columns, id_col)
