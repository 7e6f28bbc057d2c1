"""On-time performance analytics for scheduled flights, built on Spark DataFrames."""
