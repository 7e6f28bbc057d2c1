"""A table of arrived flights in which each stands once, however often and late it is delivered.

Two rows are the same flight if all columns but the file and the arrival time are equal. Each
micro-batch counts its own rows by flight and adds the result as one folder, ``batch=<n>``; nothing
written before is touched, and no state is held in the executors, so the cost of a batch does not grow with
the table. A batch that is repeated after a failure replaces its folder, so no delivery is counted
twice. Readers add up the folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac.schema import FLIGHT_ARRIVALS, FLIGHT_COLUMNS
from tarmac.streaming.queries import for_each_batch, start

DISTINCT_FLIGHTS = T.StructType(
    [FLIGHT_ARRIVALS[c] for c in FLIGHT_COLUMNS]
    + [T.StructField("first_arrived_at", T.TimestampType()), T.StructField("deliveries", T.LongType()), T.StructField("batch", T.LongType())]
)


def count_deliveries(arrivals: DataFrame) -> DataFrame:
    """One row per flight: its columns, first_arrived_at and deliveries. NULLs are equal to each other."""
    return arrivals.groupBy(*FLIGHT_COLUMNS).agg(F.min("ARRIVED_AT").alias("first_arrived_at"), F.count(F.lit(1)).alias("deliveries"))


def add_batches(rows: DataFrame) -> DataFrame:
    """One row per flight from the counts of several batches."""
    return rows.groupBy(*FLIGHT_COLUMNS).agg(F.min("first_arrived_at").alias("first_arrived_at"), F.sum("deliveries").alias("deliveries"))


def start_distinct_flights(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start the job that keeps ``output`` current; ``read_distinct_flights`` reads it at any time."""

    def append(batch: DataFrame, number: int) -> None:
        count_deliveries(batch).write.mode("overwrite").parquet(f"{output}/batch={number}")

    return start(for_each_batch(stream, append), checkpoint, available_now, processing_time)


def read_distinct_flights(spark: SparkSession, output: str) -> DataFrame:
    """The flights that have arrived so far, one row each."""
    return add_batches(spark.read.schema(DISTINCT_FLIGHTS).parquet(output))
