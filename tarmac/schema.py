"""Declared schemas of the flight tables and of the layers the jobs write.

Every read in the library passes one of these schemas, so no job pays for a
type-inference pass and no column changes type between runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw flight records: one row per flight leg, in the column order of the
# delivered flight files.
FLIGHT_RECORDS = T.StructType(
    [
        T.StructField("FL_DATE", T.DateType()),
        T.StructField("AIRLINE", T.StringType()),
        T.StructField("AIRLINE_CODE", T.StringType()),
        T.StructField("DOT_CODE", T.LongType()),
        T.StructField("FL_NUMBER", T.LongType()),
        T.StructField("ORIGIN", T.StringType()),
        T.StructField("ORIGIN_CITY", T.StringType()),
        T.StructField("DEST", T.StringType()),
        T.StructField("DEST_CITY", T.StringType()),
        T.StructField("CRS_DEP_TIME", T.IntegerType()),
        T.StructField("DEP_TIME", T.IntegerType()),
        T.StructField("DEP_DELAY", T.DoubleType()),
        T.StructField("TAXI_OUT", T.DoubleType()),
        T.StructField("WHEELS_OFF", T.IntegerType()),
        T.StructField("WHEELS_ON", T.IntegerType()),
        T.StructField("TAXI_IN", T.DoubleType()),
        T.StructField("CRS_ARR_TIME", T.IntegerType()),
        T.StructField("ARR_TIME", T.IntegerType()),
        T.StructField("ARR_DELAY", T.DoubleType()),
        T.StructField("CANCELLED", T.DoubleType()),
        T.StructField("CANCELLATION_CODE", T.StringType()),
        T.StructField("DIVERTED", T.DoubleType()),
        T.StructField("CRS_ELAPSED_TIME", T.DoubleType()),
        T.StructField("ELAPSED_TIME", T.DoubleType()),
        T.StructField("AIR_TIME", T.DoubleType()),
        T.StructField("DISTANCE", T.DoubleType()),
        T.StructField("DELAY_DUE_CARRIER", T.DoubleType()),
        T.StructField("DELAY_DUE_WEATHER", T.DoubleType()),
        T.StructField("DELAY_DUE_NAS", T.DoubleType()),
        T.StructField("DELAY_DUE_SECURITY", T.DoubleType()),
        T.StructField("DELAY_DUE_LATE_AIRCRAFT", T.DoubleType()),
    ]
)

# Columns the jobs add when they clean and label a flight.
LABELS = T.StructType(
    [
        T.StructField("IS_DELAYED", T.IntegerType()),
        T.StructField("DELAY_CAUSE", T.StringType()),
    ]
)

# The clean layer: raw columns plus the two labels.
CLEAN_FLIGHTS = T.StructType(FLIGHT_RECORDS.fields + LABELS.fields)

# Clean rows stored one folder per month of year.
MONTH_PARTITIONED_FLIGHTS = T.StructType(
    CLEAN_FLIGHTS.fields + [T.StructField("month", T.IntegerType())]
)

# Flight rows as they land in the streaming landing folder.
FLIGHT_ARRIVALS = T.StructType(
    [
        T.StructField("FILE_NAME", T.StringType()),
        T.StructField("ARRIVED_AT", T.TimestampType()),
        T.StructField("FL_DATE", T.DateType()),
        T.StructField("AIRLINE_CODE", T.StringType()),
        T.StructField("FL_NUMBER", T.LongType()),
        T.StructField("ORIGIN", T.StringType()),
        T.StructField("DEST", T.StringType()),
        T.StructField("CRS_DEP_TIME", T.IntegerType()),
        T.StructField("DEP_DELAY", T.DoubleType()),
        T.StructField("ARR_DELAY", T.DoubleType()),
        T.StructField("CANCELLED", T.DoubleType()),
        T.StructField("DISTANCE", T.DoubleType()),
        T.StructField("DELAY_DUE_CARRIER", T.DoubleType()),
        T.StructField("DELAY_DUE_WEATHER", T.DoubleType()),
        T.StructField("DELAY_DUE_NAS", T.DoubleType()),
        T.StructField("DELAY_DUE_SECURITY", T.DoubleType()),
        T.StructField("DELAY_DUE_LATE_AIRCRAFT", T.DoubleType()),
    ]
)

# Columns of an arriving row that describe the flight, not its delivery.
FLIGHT_COLUMNS = tuple(c for c in FLIGHT_ARRIVALS.fieldNames() if c not in ("FILE_NAME", "ARRIVED_AT"))

# Raw CSV files held as text lines.
CSV_LINES = T.StructType(
    [
        T.StructField("FILE_NAME", T.StringType()),
        T.StructField("LINE_NO", T.LongType()),
        T.StructField("LINE", T.StringType()),
    ]
)

# Identifying columns of a flight, used by row-level outputs and by the
# reproducible split.
FLIGHT_KEY = ("FL_DATE", "AIRLINE_CODE", "FL_NUMBER", "ORIGIN", "DEST", "CRS_DEP_TIME")


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, e.g. for ``from_csv`` or logging."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
