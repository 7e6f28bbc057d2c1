"""Publishing curated tables for querying, and reading them back.

Two targets are supported:

* the Spark catalog: each table is an external Parquet table at a folder
  the caller names, replaced as a whole on every publish and queried with
  ``spark.sql``;
* a JDBC database: each table is replaced with ``mode("overwrite")`` and read
  back with ``spark.read.jdbc``. The caller passes the URL and connection
  properties (user, password, driver, TLS settings).

Every row of each DataFrame is published (the whole distributed table, not
one part file), with no added index column, and text is written as text:
an ``NA`` code stays the string ``NA``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def publish_to_catalog(tables: Mapping[str, DataFrame], location_root: str) -> dict[str, str]:
    """Replace catalog table ``name`` with each DataFrame, stored under ``location_root/name``."""
    paths = {}
    for name, df in tables.items():
        path = f"{location_root.rstrip('/')}/{name}"
        df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
        paths[name] = path
    return paths


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row of published catalog table ``name``."""
    return spark.table(name)


def publish_to_jdbc(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str]) -> None:
    """Replace database table ``name`` with each DataFrame over JDBC."""
    for name, df in tables.items():
        df.write.jdbc(url, name, mode="overwrite", properties=dict(properties))


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: Mapping[str, str]) -> DataFrame:
    """Every row of database table ``name`` over JDBC."""
    return spark.read.jdbc(url, name, properties=dict(properties))


# Ten airlines with the highest published delay rate; ties go to the lower code.
TOP_RISK_AIRLINES_SQL = """
SELECT AIRLINE_CODE, airline_avg_delay, airline_delay_rate
FROM {table}
ORDER BY airline_delay_rate DESC, AIRLINE_CODE ASC
LIMIT 10
"""

# Ten departure hours with the highest published delay rate; ties go to the earlier hour.
TOP_RISK_HOURS_SQL = """
SELECT DEP_HOUR, hour_avg_delay, hour_delay_rate
FROM {table}
ORDER BY hour_delay_rate DESC, DEP_HOUR ASC NULLS FIRST
LIMIT 10
"""
