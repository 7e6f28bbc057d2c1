"""Scans of the flight tables under a data folder.

A data folder holds one Parquet table per name, e.g. ``<dir>/flight_records.parquet``.
Each scan declares its schema, so column pruning and filter pushdown reach
the Parquet reader and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac import schema as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flights, one row per flight leg as delivered."""
    return spark.read.schema(S.FLIGHT_RECORDS).parquet(table_path(data_dir, "flight_records"))


def read_flight_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows as they landed in the streaming landing folder."""
    return spark.read.schema(S.FLIGHT_ARRIVALS).parquet(table_path(data_dir, "flight_arrivals"))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV flight files held as text lines (FILE_NAME, LINE_NO, LINE)."""
    return spark.read.schema(S.CSV_LINES).parquet(table_path(data_dir, "flight_csv_lines"))
