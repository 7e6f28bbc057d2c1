"""Row-level plans over flight_records: cleaning, labels, features and splits.

Each function takes a Spark session and a data folder holding
``flight_records.parquet`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.prepare import add_features, assign_split, random_split, require_fields
from tarmac.operators.prepare import stage_counts as count_stages
from tarmac.plans.inputs import clean_input
from tarmac.schema import FLIGHT_KEY
from tarmac.sources.tables import read_flight_records

CAUSE_COLUMNS = ("DELAY_DUE_CARRIER", "DELAY_DUE_WEATHER", "DELAY_DUE_NAS", "DELAY_DUE_SECURITY", "DELAY_DUE_LATE_AIRCRAFT")

# Rows of flight_records with every required field present (DuckDB SQL).
CLEAN_ROWS_SQL = """
SELECT * FROM flight_records
WHERE DEP_DELAY IS NOT NULL AND ARR_DELAY IS NOT NULL AND ORIGIN IS NOT NULL
  AND DEST IS NOT NULL AND AIRLINE_CODE IS NOT NULL
"""

# Delay label and first-positive cause of each clean row (DuckDB SQL).
LABELLED_ROWS_SQL = f"""
SELECT *,
  CAST(CASE WHEN DEP_DELAY > 15 THEN 1 ELSE 0 END AS INTEGER) AS IS_DELAYED,
  CASE WHEN DELAY_DUE_CARRIER > 0 THEN 'Carrier'
       WHEN DELAY_DUE_WEATHER > 0 THEN 'Weather'
       WHEN DELAY_DUE_NAS > 0 THEN 'NAS'
       WHEN DELAY_DUE_SECURITY > 0 THEN 'Security'
       WHEN DELAY_DUE_LATE_AIRCRAFT > 0 THEN 'Late Aircraft'
       ELSE 'No Delay' END AS DELAY_CAUSE
FROM ({CLEAN_ROWS_SQL})
"""

# Labelled clean rows with the model features and the keyed split (DuckDB SQL).
KEYED_ROWS_SQL = f"""
SELECT *,
  CASE WHEN bucket < 70 THEN 'train' WHEN bucket < 85 THEN 'validation' ELSE 'test' END AS split
FROM (
  SELECT *,
    CAST(trunc(CRS_DEP_TIME / 100) AS INTEGER) AS DEP_HOUR,
    CAST(month(FL_DATE) AS INTEGER) AS FL_MONTH,
    CAST(dayofweek(FL_DATE) + 1 AS INTEGER) AS FL_DOW,
    CAST(trunc((DISTANCE - 1) / 500) AS INTEGER) AS DIST_BUCKET,
    CAST(CAST(concat('0x', substr(md5(concat('42:', concat_ws('|',
        coalesce(CAST(FL_DATE AS VARCHAR), ''), coalesce(AIRLINE_CODE, ''),
        coalesce(CAST(FL_NUMBER AS VARCHAR), ''), coalesce(ORIGIN, ''), coalesce(DEST, ''),
        coalesce(CAST(CRS_DEP_TIME AS VARCHAR), '')))), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket
  FROM ({LABELLED_ROWS_SQL})
)
"""


def clean_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flights whose required fields are all present; all 31 columns unchanged."""
    return require_fields(read_flight_records(spark, data_dir))


CLEAN_FILTER_SQL = CLEAN_ROWS_SQL


def delay_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean flight's identity, departure delay and 0/1 delay label."""
    return clean_input(spark, data_dir).select(*FLIGHT_KEY, "DEP_DELAY", "IS_DELAYED")


DELAY_LABEL_SQL = f"""
SELECT FL_DATE, AIRLINE_CODE, FL_NUMBER, ORIGIN, DEST, CRS_DEP_TIME, DEP_DELAY, IS_DELAYED
FROM ({LABELLED_ROWS_SQL})
"""


def delay_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean flight's identity, cause columns and first positive cause."""
    return clean_input(spark, data_dir).select(*FLIGHT_KEY, *CAUSE_COLUMNS, "DELAY_CAUSE")


DELAY_CAUSE_SQL = f"""
SELECT FL_DATE, AIRLINE_CODE, FL_NUMBER, ORIGIN, DEST, CRS_DEP_TIME, {", ".join(CAUSE_COLUMNS)}, DELAY_CAUSE
FROM ({LABELLED_ROWS_SQL})
"""


def flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean flight's identity, distance and the four model features."""
    return add_features(clean_input(spark, data_dir)).select(
        *FLIGHT_KEY, "DISTANCE", "DEP_HOUR", "FL_MONTH", "FL_DOW", "DIST_BUCKET"
    )


FLIGHT_FEATURES_SQL = f"""
SELECT FL_DATE, AIRLINE_CODE, FL_NUMBER, ORIGIN, DEST, CRS_DEP_TIME, DISTANCE,
       DEP_HOUR, FL_MONTH, FL_DOW, DIST_BUCKET
FROM ({KEYED_ROWS_SQL})
"""


def split_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean flight's identity, label, hash bucket and reproducible split."""
    return assign_split(clean_input(spark, data_dir)).select(*FLIGHT_KEY, "IS_DELAYED", "bucket", "split")


SPLIT_ASSIGN_SQL = f"""
SELECT FL_DATE, AIRLINE_CODE, FL_NUMBER, ORIGIN, DEST, CRS_DEP_TIME, IS_DELAYED, bucket, split
FROM ({KEYED_ROWS_SQL})
"""


def random_split_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean flight's identity and a random 70/15/15 split (seed 42)."""
    return random_split(clean_input(spark, data_dir)).select(*FLIGHT_KEY, "split")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage -- raw, clean, train, validation, test -- from one scan."""
    return count_stages(read_flight_records(spark, data_dir))


STAGE_COUNTS_SQL = f"""
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS n_rows FROM flight_records
UNION ALL SELECT 'clean', CAST(count(*) AS BIGINT) FROM ({KEYED_ROWS_SQL})
UNION ALL SELECT 'train', CAST(count(*) AS BIGINT) FROM ({KEYED_ROWS_SQL}) WHERE split = 'train'
UNION ALL SELECT 'validation', CAST(count(*) AS BIGINT) FROM ({KEYED_ROWS_SQL}) WHERE split = 'validation'
UNION ALL SELECT 'test', CAST(count(*) AS BIGINT) FROM ({KEYED_ROWS_SQL}) WHERE split = 'test'
"""
