"""Starting streaming jobs: over what has arrived and then stop, or for good at an interval."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its progress in ``checkpoint``, from where a restarted job goes on."""
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")).start()


def append_files(rows: DataFrame, output: str) -> DataStreamWriter:
    """Rows appended to ``output`` as Parquet; the sink's log makes every batch land exactly once."""
    return rows.writeStream.format("parquet").outputMode("append").option("path", output)


def for_each_batch(rows: DataFrame, write: Callable[[DataFrame, int], None], mode: str = "append") -> DataStreamWriter:
    """``write`` called with every micro-batch and its number; a batch may come again after a failure."""
    return rows.writeStream.outputMode(mode).foreachBatch(write)
