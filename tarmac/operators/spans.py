"""Sums over a span of time around each of many moments, without forming pairs of rows.

Time is in whole minutes and cut into blocks of a day. Rows of the same minute are added up first, so a
block has at most one row for each of its minutes, however many flights an airport has. A span that reaches
into two blocks is looked up in both, and the two sums are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_MINUTES = 1440


def block_of(minute: Column) -> Column:
    """The number of the block that holds ``minute``."""
    return F.floor(minute / F.lit(BLOCK_MINUTES))


def blocks_of_span(minute: Column, first: int, last: int) -> Column:
    """The one or two blocks touched by the span from ``first`` to ``last`` minutes after ``minute``."""
    if not 0 <= last - first <= BLOCK_MINUTES:
        raise ValueError(f"a span has 0 to {BLOCK_MINUTES} minutes, not {last - first}")
    return F.array_distinct(F.array(block_of(minute + F.lit(first)), block_of(minute + F.lit(last))))


def sum_in_span(column: str, by: Sequence[str], first: int, last: int) -> Column:
    """Sum of ``column`` over the rows of the same ``by`` whose ``minute`` is ``first`` to ``last`` after this row's.

    ``by`` should name the block. NULL if there is no such row.
    """
    return F.sum(column).over(Window.partitionBy(*by).orderBy("minute").rangeBetween(first, last))


def recent_mean(df: DataFrame, key: str, at: Column, happened: Column, value: Column, first: int, last: int, name: str) -> DataFrame:
    """Add ``name``: the mean of ``value`` over rows of the same ``key`` that happened ``first`` to ``last`` minutes after ``at``.

    Both times are in minutes, and negative bounds lie before ``at``. Without such rows, or with a NULL key
    or time, the mean is NULL.
    """
    df = df.withColumn("_at", at.cast("bigint"))
    moments = df.select(key, F.explode(blocks_of_span(F.col("_at"), first, last)).alias("block"), F.col("_at").alias("minute"), F.lit(1).alias("asks"), F.lit(0).alias("n"), F.lit(0.0).alias("total"))
    minute = happened.try_cast("bigint")
    events = df.select(key, block_of(minute).alias("block"), minute.alias("minute"), F.lit(0).alias("asks"), F.lit(1).alias("n"), value.cast("double").alias("total"))
    rows = moments.unionAll(events).filter(F.col(key).isNotNull() & F.col("minute").isNotNull())
    cells = rows.groupBy(key, "block", "minute").agg(F.max("asks").alias("asks"), F.sum("n").alias("n"), F.sum("total").alias("total"))
    by = [key, "block"]
    found = cells.select(key, "minute", "asks", *[sum_in_span(c, by, first, last).alias(c) for c in ("n", "total")]).filter("asks = 1 and n > 0")
    means = found.groupBy(key, F.col("minute").alias("_at")).agg((F.sum("total") / F.sum("n")).alias(name))
    return df.join(means, [key, "_at"], "left").select(*[c for c in df.columns if c != "_at"], name)
