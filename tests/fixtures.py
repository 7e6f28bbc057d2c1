"""Small flight tables built by the tests.

Every row here is made up for the tests: codes, dates and delays are chosen
to hit one rule each (exactly 15 minutes, first positive cause, hour 24,
distance 0, the code NA, NULL fields).
"""

from __future__ import annotations

import datetime as dt

from tarmac.schema import FLIGHT_ARRIVALS, FLIGHT_RECORDS

# id, date, airline, origin, dest, crs_dep, dep_delay, arr_delay, distance, five causes
EDGE_ROWS = [
    (1, "2023-01-01", "AA", "JFK", "LAX", 5, 15.0, 10.0, 500.0, None, None, None, None, None),
    (2, "2023-01-07", "AA", "JFK", "LAX", 1759, 16.0, 20.0, 501.0, 1.0, 19.0, 0.0, 0.0, 0.0),
    (3, "2022-01-03", "BB", "LAX", "JFK", 2400, 60.0, 55.0, 1000.0, 0.0, 5.0, 50.0, 0.0, 0.0),
    (4, "2023-02-28", "BB", "LAX", "SFO", 900, -5.0, 30.0, 1001.0, 0.0, 0.0, 30.0, 0.0, 0.0),
    (5, "2024-02-29", "NA", "SFO", "LAX", 100, 40.0, 35.0, 0.0, 0.0, 0.0, 0.0, 5.0, 30.0),
    (6, "2023-12-31", "NA", "SFO", "LAX", 2359, 90.0, 85.0, 337.0, None, None, None, None, 85.0),
    (7, None, "AA", "JFK", "SFO", None, 20.0, 5.0, None, None, None, None, None, None),
    (101, "2023-03-01", "AA", "JFK", "LAX", 800, None, 1.0, 500.0, None, None, None, None, None),
    (102, "2023-03-01", "AA", "JFK", "LAX", 800, 1.0, None, 500.0, None, None, None, None, None),
    (103, "2023-03-01", "AA", None, "LAX", 800, 1.0, 1.0, 500.0, None, None, None, None, None),
    (104, "2023-03-01", "AA", "JFK", None, 800, 1.0, 1.0, 500.0, None, None, None, None, None),
    (105, "2023-03-01", None, "JFK", "LAX", 800, 1.0, 1.0, 500.0, None, None, None, None, None),
]

# id -> (IS_DELAYED, DELAY_CAUSE, DEP_HOUR, FL_MONTH, FL_DOW, DIST_BUCKET)
EDGE_EXPECTED = {
    1: (0, "No Delay", 0, 1, 1, 0),
    2: (1, "Carrier", 17, 1, 7, 1),
    3: (1, "Weather", 24, 1, 2, 1),
    4: (0, "NAS", 9, 2, 3, 2),
    5: (1, "Security", 1, 2, 5, 0),
    6: (1, "Late Aircraft", 23, 12, 1, 0),
    7: (1, "No Delay", None, None, None, None),
}

CAUSES = ("DELAY_DUE_CARRIER", "DELAY_DUE_WEATHER", "DELAY_DUE_NAS", "DELAY_DUE_SECURITY", "DELAY_DUE_LATE_AIRCRAFT")


def _date(text):
    return dt.date.fromisoformat(text) if text else None


def edge_record(row) -> dict:
    fid, date, airline, origin, dest, crs, dep, arr, dist, *causes = row
    rec = {name: None for name in FLIGHT_RECORDS.fieldNames()}
    rec.update(
        FL_DATE=_date(date),
        AIRLINE_CODE=airline,
        FL_NUMBER=fid,
        DOT_CODE=1,
        ORIGIN=origin,
        DEST=dest,
        CRS_DEP_TIME=crs,
        DEP_DELAY=dep,
        ARR_DELAY=arr,
        DISTANCE=dist,
        CANCELLED=0.0,
        DIVERTED=0.0,
    )
    rec.update(dict(zip(CAUSES, causes)))
    return rec


def edge_flights(spark):
    rows = [tuple(edge_record(r)[n] for n in FLIGHT_RECORDS.fieldNames()) for r in EDGE_ROWS]
    return spark.createDataFrame(rows, FLIGHT_RECORDS)


def edge_arrivals(spark, ids, arrived: str = "2024-03-01 00:00:00"):
    """Arrival rows of the edge flights with FL_NUMBER in ``ids``."""
    out = []
    at = dt.datetime.fromisoformat(arrived)
    for row in EDGE_ROWS:
        if row[0] not in ids:
            continue
        rec = edge_record(row)
        rec.update(FILE_NAME=f"landing/batch_{min(ids)}.csv", ARRIVED_AT=at)
        out.append(tuple(rec.get(n) for n in FLIGHT_ARRIVALS.fieldNames()))
    return spark.createDataFrame(out, FLIGHT_ARRIVALS)
