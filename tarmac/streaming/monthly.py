"""Structured Streaming jobs over arriving flight files.

Files land in a folder; each job reads them as a file stream with a
declared schema and keeps its progress in a checkpoint folder, so a stopped
job resumes where it left off with no row lost or counted twice.

* ``start_monthly_summary`` keeps the per-month delay summary current. Month
  of year reopens every January, so there is no watermark: the state is at
  most twelve groups of running sums, and a late row simply updates its
  month. After every micro-batch the rows of all months replace the earlier
  ones, one ``month=<m>`` folder each (safe to replay). They are written
  aside first, so a write that fails leaves the last summary readable.
* ``start_month_partitions`` cleans and labels arriving rows and appends them
  to ``month=<m>`` partitions through the file sink, whose commit log makes
  each batch land exactly once; earlier rows of a month are never erased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.columns import mean2
from tarmac.operators.prepare import attribute_cause, label_delay, require_fields
from tarmac.schema import FLIGHT_ARRIVALS
from tarmac.streaming.queries import append_files, for_each_batch, start


def arrivals_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``landing`` as a stream of flight rows (declared schema, nothing inferred)."""
    reader = spark.readStream.schema(FLIGHT_ARRIVALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def summary_of_stream(stream: DataFrame, date_col: str = "FL_DATE") -> DataFrame:
    """Per month of year: rounded mean departure and arrival delay and flights of clean, dated rows."""
    rows = require_fields(stream).filter(F.col(date_col).isNotNull())
    return rows.groupBy(F.month(date_col).alias("month")).agg(
        mean2("DEP_DELAY").alias("avg_dep_delay"),
        mean2("ARR_DELAY").alias("avg_arr_delay"),
        F.count(F.lit(1)).alias("total_flights"),
    )


def publish_summary(summary: DataFrame, output: str) -> None:
    """Replace the months in ``summary``; the only shuffle after the stateful stage is of its twelve rows."""
    writer = summary.repartition(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("month").parquet(output)


def start_monthly_summary(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start the summary job: after each micro-batch ``publish_summary`` replaces ``output``."""

    def publish(batch: DataFrame, _epoch: int) -> None:
        publish_summary(batch, output)

    return start(for_each_batch(summary_of_stream(stream), publish, "complete"), checkpoint, available_now, processing_time)


def labelled_rows(stream: DataFrame, date_col: str = "FL_DATE") -> DataFrame:
    """Clean, labelled arriving rows with a date, plus ``month``, the partition they belong to."""
    rows = attribute_cause(label_delay(require_fields(stream)))
    return rows.filter(F.col(date_col).isNotNull()).withColumn("month", F.month(date_col))


def start_month_partitions(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start the partition job: labelled rows appended to ``output/month=<m>/`` exactly once.

    The tasks and files of a micro-batch follow its size: adaptive execution splits a busy month over
    several tasks of ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` and merges small ones.
    """
    rows = labelled_rows(stream).hint("rebalance", "month")
    return start(append_files(rows, output).partitionBy("month"), checkpoint, available_now, processing_time)
