"""Places and running totals over large tables, with no sort of a whole group in one task.

Rows are dealt to tasks by ranges of the wanted order and sorted there. What earlier tasks hold of a
group is added up from one small row for each task and group, so a group may be larger than any task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.layers import materialize

# Offsets are sent to every executor up to so many rows; beyond that they are joined with a shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def small(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once, and marked for broadcast if its rows are counted to be few enough."""
    df = materialize(df, name)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def _in_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` written in the order of ``keys``, with the task of each row and its place there."""
    spread = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return materialize(spread.withColumns({"_task": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "ordered")


def _earlier(parts: DataFrame, by: Sequence[str], name: str) -> Column:
    """Sum of column ``name`` over the tasks before, of the same group."""
    before = Window.partitionBy(*by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(name).over(before), F.lit(0))


def _same(left: DataFrame, right: DataFrame, by: Sequence[str]) -> Column:
    same = left["_task"] == right["_task"]
    for c in by:
        same = same & left[c].eqNullSafe(right[c])
    return same


def with_place(df: DataFrame, order: Sequence[str], by: Sequence[str] = (), name: str = "place") -> DataFrame:
    """Add ``name``: how many rows of the same ``by`` values come before this one in ``order``.

    Nulls are values of their own and come first. Rows that are equal in ``order`` get different
    places, so it should name a row. ``df`` is computed twice, once to find the ranges.
    """
    placed = _in_order(df, [*by, *order])
    parts = placed.groupBy(*by, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    starts = small(parts.select(*by, "_task", (_earlier(parts, by, "_rows") - F.col("_first")).alias("_shift")), "places")
    out = placed.join(starts, _same(placed, starts, by))
    return out.select(*[placed[c] for c in df.columns], (placed["_at"] + starts["_shift"]).alias(name))


def running_totals(df: DataFrame, order: Sequence[str], totals: dict[str, str], by: Sequence[str] = ()) -> DataFrame:
    """Add for each ``name: column`` of ``totals`` the sum of that column over this row and all before it.

    Rows count as before another if they have the same ``by`` values and come earlier in ``order``,
    which should name a row: count equal ones together first.
    """
    placed = _in_order(df, [*by, *order])
    parts = placed.groupBy(*by, "_task").agg(*[F.sum(c).alias(f"_{name}") for name, c in totals.items()])
    starts = small(parts.select(*by, "_task", *[_earlier(parts, by, f"_{name}").alias(f"_{name}") for name in totals]), "totals")
    upto = Window.partitionBy("_task", *by).orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumns({name: F.sum(c).over(upto) for name, c in totals.items()})
    out = summed.join(starts, _same(summed, starts, by))
    return out.select(*[summed[c] for c in df.columns], *[(summed[name] + starts[f"_{name}"]).alias(name) for name in totals])
