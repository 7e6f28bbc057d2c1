"""Month-of-year slices and summaries of clean flights.

Months pool all years. A row with no date belongs to no month here (unlike
the month report, where NULL dates form their own group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import mean2
from tarmac.sources.layers import table_writer


def month_slice(clean: DataFrame, m: int, date_col: str = "FL_DATE") -> DataFrame:
    """The clean rows of month ``m`` (1-12) of any year, all columns."""
    return clean.filter(F.month(date_col) == F.lit(int(m)))


def monthly_summary(clean: DataFrame, date_col: str = "FL_DATE") -> DataFrame:
    """Per non-empty month: ``avg_dep_delay``, ``avg_arr_delay`` and ``total_flights``.

    One aggregate over all months replaces one pass per month.
    """
    return (
        clean.filter(F.col(date_col).isNotNull())
        .groupBy(F.month(date_col).alias("month"))
        .agg(
            mean2("DEP_DELAY").alias("avg_dep_delay"),
            mean2("ARR_DELAY").alias("avg_arr_delay"),
            F.count(F.lit(1)).alias("total_flights"),
        )
        .orderBy("month")
    )


def with_month(clean: DataFrame, date_col: str = "FL_DATE") -> DataFrame:
    """Rows with a date, plus ``month``: the month of year that names their partition."""
    return clean.filter(F.col(date_col).isNotNull()).withColumn("month", F.month(date_col))


def write_by_month(clean: DataFrame, path: str, fmt: str = "parquet", date_col: str = "FL_DATE") -> None:
    """Write each month's rows to ``<path>/month=<m>/``, replacing only the months present.

    Dynamic partition overwrite leaves the folders of months absent from the
    input untouched. Rows are first gathered by month in partitions of even
    size: adaptive execution splits a busy month over several tasks and
    merges small ones, so the number of files follows the bytes
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes``), not the tasks that read.
    """
    rows = with_month(clean, date_col).hint("rebalance", "month")
    table_writer(rows, fmt).option("partitionOverwriteMode", "dynamic").partitionBy("month").save(path)


def late_arrivals(arrivals: DataFrame, days: int = 20, date_col: str = "FL_DATE", arrived_col: str = "ARRIVED_AT") -> DataFrame:
    """Per month of year of the flight date: rows that landed, rows that landed late, and their share.

    A row is late when it landed after the end of the ``days``-th day
    following its flight date, in UTC. Epoch days and seconds are used, so
    the result does not depend on the session time zone. One aggregate with
    a partial step per task.
    """
    deadline = (F.unix_date(F.col(date_col)) + F.lit(days + 1)).cast("bigint") * F.lit(86400)
    late = F.unix_seconds(F.col(arrived_col)) >= deadline
    days_late = F.floor(F.unix_seconds(F.col(arrived_col)) / F.lit(86400)) - F.unix_date(F.col(date_col))
    return (
        arrivals.filter(F.col(date_col).isNotNull())
        .groupBy(F.month(date_col).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.max(days_late).cast("int").alias("max_days_late"),
        )
        .withColumn("late_pct", F.round(F.col("late_rows").cast("double") / F.col("rows").cast("double") * F.lit(100.0), 2))
        .select("month", "rows", "late_rows", "late_pct", "max_days_late")
        .orderBy("month")
    )
