"""Report plans over clean flights: delays by airline, route, month and cause, and monthly views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import DELAY_CAUSES
from tarmac.operators import monthly as MO
from tarmac.operators import reports as R
from tarmac.operators.connections import missed_connections as count_missed
from tarmac.operators.like_for_like import like_for_like
from tarmac.operators.prepare import add_features
from tarmac.plans.flights import LABELLED_ROWS_SQL
from tarmac.plans.inputs import clean_input
from tarmac.sources.tables import read_flight_arrivals, read_flight_records
from tarmac.plans.sqltext import mean2, rate2

# Month of year checked by the month-slice query.
SLICE_MONTH = 7

# Routes with fewer flights say little about a usual delay.
MIN_FLIGHTS = 10


def delays_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline: mean departure and arrival delay and flights, worst first."""
    return R.delays_by_airline(clean_input(spark, data_dir))


DELAYS_BY_AIRLINE_SQL = f"""
SELECT AIRLINE_CODE, {mean2("DEP_DELAY")} AS avg_dep_delay_min, {mean2("ARR_DELAY")} AS avg_arr_delay_min,
       CAST(count(*) AS BIGINT) AS total_flights
FROM ({LABELLED_ROWS_SQL}) GROUP BY AIRLINE_CODE
ORDER BY avg_dep_delay_min DESC, AIRLINE_CODE
"""


def airline_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline: shares of cancelled, diverted and delayed flights, and the median and 90th percentile delay."""
    return R.airline_reliability(read_flight_records(spark, data_dir))


AIRLINE_RELIABILITY_SQL = """
SELECT AIRLINE_CODE, CAST(count(*) AS BIGINT) AS scheduled_flights,
  100.0::DOUBLE * count(*) FILTER (WHERE CANCELLED = 1) / count(*) AS cancelled_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE DIVERTED = 1) / count(*) AS diverted_pct,
  CAST(count(delay) AS BIGINT) AS flown_flights,
  100.0::DOUBLE * count(*) FILTER (WHERE delay > 15) / nullif(count(delay), 0) AS delayed_pct,
  list_sort(list(delay) FILTER (WHERE delay IS NOT NULL))[CAST((count(delay) + 1) // 2 AS BIGINT)] AS median_dep_delay,
  list_sort(list(delay) FILTER (WHERE delay IS NOT NULL))[CAST((9 * count(delay) + 9) // 10 AS BIGINT)] AS p90_dep_delay
FROM (SELECT *, CASE WHEN ARR_DELAY IS NOT NULL THEN DEP_DELAY END AS delay FROM flight_records)
GROUP BY AIRLINE_CODE ORDER BY AIRLINE_CODE NULLS FIRST
"""


def airline_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline: its mean departure delay, and what it would be in the routes, hours and months of all airlines."""
    return like_for_like(add_features(clean_input(spark, data_dir)))


def delays_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered route: mean departure delay and flights, every route."""
    return R.delays_by_route(clean_input(spark, data_dir))


DELAYS_BY_ROUTE_SQL = f"""
SELECT ORIGIN, DEST, {mean2("DEP_DELAY")} AS avg_delay_min, CAST(count(*) AS BIGINT) AS total_flights
FROM ({LABELLED_ROWS_SQL}) GROUP BY ORIGIN, DEST
"""


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten routes with the highest rounded mean departure delay."""
    return R.top_routes(R.delays_by_route(clean_input(spark, data_dir)), 10)


TOP_ROUTES_SQL = f"""
SELECT * FROM ({DELAYS_BY_ROUTE_SQL}) ORDER BY avg_delay_min DESC, ORIGIN, DEST LIMIT 10
"""


def route_delay_report_min_flights(spark: SparkSession, data_dir: str, min_flights: int = MIN_FLIGHTS) -> DataFrame:
    """Mean departure delay of every route with ``min_flights`` flights or more, worst first."""
    routes = R.delays_by_route(clean_input(spark, data_dir))
    return routes.filter(F.col("total_flights") >= F.lit(min_flights)).orderBy(F.desc("avg_delay_min"), "ORIGIN", "DEST")


ROUTE_DELAY_REPORT_MIN_FLIGHTS_SQL = f"""
SELECT * FROM ({DELAYS_BY_ROUTE_SQL}) WHERE total_flights >= {MIN_FLIGHTS} ORDER BY avg_delay_min DESC, ORIGIN, DEST
"""


def delays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of year (NULL date its own group): mean departure delay and flights."""
    return R.delays_by_month(clean_input(spark, data_dir))


DELAYS_BY_MONTH_SQL = f"""
SELECT CAST(month(FL_DATE) AS INTEGER) AS month, {mean2("DEP_DELAY")} AS avg_delay_min,
       CAST(count(*) AS BIGINT) AS total_flights
FROM ({LABELLED_ROWS_SQL}) GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def delays_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delay cause, No Delay included: flights and mean departure delay."""
    return R.delays_by_cause(clean_input(spark, data_dir))


DELAYS_BY_CAUSE_SQL = f"""
SELECT DELAY_CAUSE, CAST(count(*) AS BIGINT) AS total_flights, {mean2("DEP_DELAY")} AS avg_delay_min
FROM ({LABELLED_ROWS_SQL}) GROUP BY DELAY_CAUSE ORDER BY total_flights DESC, DELAY_CAUSE
"""


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of year with dated rows: mean departure and arrival delay and flights."""
    return MO.monthly_summary(clean_input(spark, data_dir))


MONTHLY_SUMMARY_SQL = f"""
SELECT CAST(month(FL_DATE) AS INTEGER) AS month, {mean2("DEP_DELAY")} AS avg_dep_delay,
       {mean2("ARR_DELAY")} AS avg_arr_delay, CAST(count(*) AS BIGINT) AS total_flights
FROM ({LABELLED_ROWS_SQL}) WHERE FL_DATE IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def month_slice(spark: SparkSession, data_dir: str, m: int = SLICE_MONTH) -> DataFrame:
    """The clean, labelled flights of month ``m`` of any year."""
    return MO.month_slice(clean_input(spark, data_dir), m)


MONTH_SLICE_SQL = f"""
SELECT * FROM ({LABELLED_ROWS_SQL}) WHERE month(FL_DATE) = {SLICE_MONTH}
"""


def delay_minutes_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cause column over clean flights: flights with minutes, total and mean minutes, share of minutes."""
    return R.delay_minutes_by_cause(clean_input(spark, data_dir))


def _cause_minutes_sql() -> str:
    parts = []
    for column, label in DELAY_CAUSES:
        parts.append(
            f"SELECT '{label}' AS cause, CAST(count(*) FILTER (WHERE {column} > 0) AS BIGINT) AS flights, "
            f"CAST(coalesce(sum({column}) FILTER (WHERE {column} > 0), 0) AS DOUBLE) AS minutes "
            f"FROM ({LABELLED_ROWS_SQL})"
        )
    union = " UNION ALL ".join(parts)
    return f"""
SELECT cause, flights, minutes,
  CASE WHEN flights > 0 THEN round(minutes / flights, 2) END AS avg_minutes,
  CASE WHEN sum(minutes) OVER () > 0 THEN round(minutes / sum(minutes) OVER () * 100, 2) END AS share_pct
FROM ({union}) ORDER BY minutes DESC, cause
"""


DELAY_MINUTES_BY_CAUSE_SQL = _cause_minutes_sql()


def airline_month_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline and month of year: mean departure delay, flights and percent delayed."""
    return R.airline_month_delays(clean_input(spark, data_dir))


AIRLINE_MONTH_DELAYS_SQL = f"""
SELECT AIRLINE_CODE, CAST(month(FL_DATE) AS INTEGER) AS month, {mean2("DEP_DELAY")} AS avg_delay_min,
       CAST(count(*) AS BIGINT) AS total_flights, {rate2("IS_DELAYED")} AS delay_rate
FROM ({LABELLED_ROWS_SQL}) WHERE FL_DATE IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def late_arrival_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight month of flight_arrivals: rows, rows landing more than 20 days late, their share, the worst delay in days."""
    return MO.late_arrivals(read_flight_arrivals(spark, data_dir))


LATE_ARRIVAL_SHARE_SQL = """
SELECT CAST(month(FL_DATE) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE epoch(ARRIVED_AT) >= ((FL_DATE - DATE '1970-01-01') + 21) * 86400) AS BIGINT) AS late_rows,
  round(CAST(count(*) FILTER (WHERE epoch(ARRIVED_AT) >= ((FL_DATE - DATE '1970-01-01') + 21) * 86400) AS DOUBLE)
        / count(*) * 100, 2) AS late_pct,
  CAST(max(floor(epoch(ARRIVED_AT) / 86400) - (FL_DATE - DATE '1970-01-01')) AS INTEGER) AS max_days_late
FROM flight_arrivals WHERE FL_DATE IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport: planned connections between flights, how many a late arrival broke, and their share in percent."""
    return count_missed(clean_input(spark, data_dir))


MISSED_CONNECTIONS_SQL = f"""
WITH planned AS (
  SELECT *, (FL_DATE - DATE '1970-01-01') * 1440 + CRS_DEP_TIME // 100 * 60 + CRS_DEP_TIME % 100 AS leaves,
    (FL_DATE - DATE '1970-01-01') * 1440 + CRS_ARR_TIME // 100 * 60 + CRS_ARR_TIME % 100
      + CASE WHEN CRS_ARR_TIME < CRS_DEP_TIME THEN 1440 ELSE 0 END AS lands
  FROM ({LABELLED_ROWS_SQL}) WHERE FL_DATE IS NOT NULL AND CRS_DEP_TIME IS NOT NULL
)
SELECT airport, CAST(count(*) AS BIGINT) AS connections, CAST(count(*) FILTER (WHERE slack < 30) AS BIGINT) AS missed,
  100.0::DOUBLE * count(*) FILTER (WHERE slack < 30) / count(*) AS missed_pct
FROM (SELECT a.DEST AS airport, d.leaves - a.lands - a.ARR_DELAY + d.DEP_DELAY AS slack
      FROM planned a JOIN planned d ON d.ORIGIN = a.DEST AND d.DEST <> a.ORIGIN AND d.leaves BETWEEN a.lands + 30 AND a.lands + 240)
GROUP BY airport
"""
