"""Key handling: dense surrogate ids, one whole row per key, insert-if-absent.

These replace the sequence generators, ``DISTINCT ON`` and ``ON CONFLICT DO NOTHING`` of a
row store with shuffle-friendly DataFrame plans:

* ``surrogate_keys`` numbers rows by a natural key without funnelling them through one task:
  rows are range-partitioned by the key, numbered inside each partition, and shifted by the
  row counts of the partitions before them (a table with one row per partition).
* ``dedup_by_key`` keeps one whole row per key with ``min(struct(...))``, an aggregate that Spark
  combines map-side, so a key that holds a third of all rows costs one row per task in the shuffle.
* ``append_new_keys`` is a left-anti join against the stored keys, narrowed first to the keys
  the incoming rows carry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS = "_row_pos"
_PART = "_range_part"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def surrogate_keys(
    df: DataFrame,
    order_by: str | Sequence[str],
    id_col: str,
    start: int = 1,
    id_type: str = "bigint",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``id_col``: ``start``, ``start + 1``, ... in ascending order of ``order_by``.

    ``df`` must hold one row per value of ``order_by``. Ids are dense and follow the key order
    whatever the input partitioning. The range-partitioned, numbered rows are checkpointed once
    so that range boundaries and positions cannot change if a task is recomputed after an
    executor loss.
    """
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    # Without a number of partitions, adaptive execution merges neighbouring small ones.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranked = (
        ranged
        .sortWithinPartitions(*keys)
        .withColumn(_POS, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_POS), _LOCAL_BITS))
        .checkpoint(eager=True)
    )
    # One row per range partition: how many rows come before it. Its size is bounded by the
    # partition count, so broadcasting it is safe.
    offsets = (
        ranked.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select(_PART, "_offset")
    )
    local = F.col(_POS).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        ranked.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, (F.col("_offset") + local + F.lit(start)).cast(id_type))
        .drop(_POS, _PART, "_offset")
    )


def catalogue_ids(
    df: DataFrame, order_by: str, id_col: str, start: int = 1, id_type: str = "smallint"
) -> DataFrame:
    """Dense ids for a catalogue, ordered by ``order_by``.

    Catalogue ids are ``smallint``, so a catalogue holds at most 32,767 rows and numbering it
    in a single task is bounded; the load's catalogue-size gate enforces that bound.
    """
    w = Window.orderBy(F.col(order_by))
    return df.withColumn(id_col, (F.row_number().over(w) + F.lit(start - 1)).cast(id_type))


def null_count(cols: Sequence[str | Column]) -> Column:
    """Number of NULLs among ``cols``, used to prefer complete rows when a key repeats."""
    expr = F.lit(0)
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        expr = expr + F.when(c.isNull(), 1).otherwise(0)
    return expr


def dedup_by_key(df: DataFrame, key: str | Sequence[str], attrs: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the row with the fewest NULL attributes, then the smallest values.

    Values are never mixed across rows: the winner is picked as one struct. The aggregate is
    partial (map-side), so repeated and hot keys shrink before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    attrs = [c for c in (attrs or df.columns) if c not in keys]
    best = F.min(F.struct(null_count(attrs).alias("_nulls"), *[F.col(c) for c in attrs])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in attrs]).select(
        *df.columns
    )


def append_new_keys(existing: DataFrame, incoming: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not stored in ``existing``; stored rows never change.

    The stored keys are first narrowed to those the incoming rows carry (a semi-join whose small
    side, the delivery's keys, adaptive execution broadcasts), so a small delivery does not
    shuffle a large stored table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    stored = narrow_to(existing.select(*keys), incoming, keys)
    return incoming.join(stored, keys, "left_anti")


def narrow_to(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key appears among the incoming rows."""
    return stored.join(incoming.select(*keys).distinct(), list(keys), "left_semi")


def max_id(df: DataFrame | None, id_col: str) -> int:
    """Largest stored id, or 0 for an empty or absent table (one scalar to the driver)."""
    if df is None:
        return 0
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
