"""How often a late arrival makes passengers miss a connecting flight.

Connections are counted, not listed: their number grows with the square of an airport's traffic. Flights are
grouped by spans of two days, so each is shuffled twice: when it departs and when it arrives. An arrival near the
end of a span is entered in the next one too. Within a group, departures are sorted by airport and planned time; a
connection is missed if the second flight really leaves before the passenger can be at its gate, and
``sums_below`` counts those for all arrivals together. Flights back to where the passenger came from are counted
the same way and taken off.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import clock_minute

TRANSFER_MINUTES = 30
LONGEST_WAIT_MINUTES = 240
SPAN_MINUTES = 2 * 1440


def sums_below(values: np.ndarray, weights: np.ndarray, first: np.ndarray, end: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each query, the sum of ``weights[first:end]`` where ``values`` are below its limit.

    Goes through the binary digits of the values' ranks, highest first, and moves those with a 0 to the front.
    """
    distinct, ranks = np.unique(values, return_inverse=True)
    limits = np.searchsorted(distinct, limits)
    total = np.zeros(len(limits), np.int64)
    for digit in reversed(range(len(distinct).bit_length())):
        zero = (ranks >> digit) & 1 == 0
        zeros = np.concatenate([[0], np.cumsum(zero)])
        sums = np.concatenate([[0], np.cumsum(weights * zero)])
        above = (limits >> digit) & 1 == 1
        total += np.where(above, sums[end] - sums[first], 0)
        first, end = (np.where(above, zeros[-1] + x - zeros[x], zeros[x]) for x in (first, end))
        order = np.concatenate([np.flatnonzero(zero), np.flatnonzero(~zero)])
        ranks, weights = ranks[order], weights[order]
    return total


def missed_connections(flights: DataFrame, transfer: int = TRANSFER_MINUTES, longest: int = LONGEST_WAIT_MINUTES) -> DataFrame:
    """One row per airport with connections: airport, connections, missed and missed_pct.

    A connection is an arriving and a departing flight, planned ``transfer`` to ``longest`` minutes apart, that does
    not lead back to the first one's origin. It is missed if less than ``transfer`` minutes are left in the end.
    ``flights`` are clean; those without a date or departure time are left out, and those without an arrival
    time only depart. Delays are in whole minutes; one that is not a number never causes a miss.
    """
    if longest < transfer:
        raise ValueError(f"the longest wait, {longest}, is shorter than the transfer, {transfer}")
    flights = flights.filter(F.col("FL_DATE").isNotNull() & F.col("CRS_DEP_TIME").isNotNull())
    departure = clock_minute("FL_DATE", "CRS_DEP_TIME")
    next_day = F.when(F.col("CRS_ARR_TIME") < F.col("CRS_DEP_TIME"), F.lit(1440)).otherwise(F.lit(0))
    arrival = clock_minute("FL_DATE", "CRS_ARR_TIME") + next_day
    late_out, late_in = (F.col(c).try_cast("bigint") for c in ("DEP_DELAY", "ARR_DELAY"))

    def moves(airport: str, other: str, minute: Column, late: Column, spans: Column, arrives: bool) -> DataFrame:
        """One row per flight and span: its planned minute and its delay, NULL if unknown."""
        rows = flights.select(F.col(airport).alias("airport"), F.explode(spans).alias("span"), F.col(other).alias("other"), minute.cast("bigint").alias("minute"), late.alias("late"), F.lit(arrives).alias("arrives"))
        return rows.filter("airport is not null and minute is not null")

    def span_of(minute: Column) -> Column:
        return F.floor(minute / F.lit(SPAN_MINUTES))

    reached = F.sequence(span_of(arrival + F.lit(transfer)), span_of(arrival + F.lit(longest)))
    leaving = moves("ORIGIN", "DEST", departure, late_out, F.array(span_of(departure)), False)
    landing = moves("DEST", "ORIGIN", arrival, late_in, reached, True)
    # Equal flights are added up where they are grouped, without another shuffle.
    grouped = leaving.unionByName(landing).repartition("span")
    grouped = grouped.groupBy("airport", "span", "other", "minute", "late", "arrives").agg(F.count(F.lit(1)).alias("n"))

    def count(table: pa.Table) -> pa.Table:
        names = pa.chunked_array([*table.column("airport").chunks, *table.column("other").chunks], pa.string()).combine_chunks().dictionary_encode()
        airport, other = np.split(names.indices.fill_null(len(names.dictionary)).to_numpy(zero_copy_only=False).astype(np.int64), 2)
        minute, n = (table.column(c).to_numpy() for c in ("minute", "n"))
        known = table.column("late").is_valid().to_numpy()
        real = minute + table.column("late").fill_null(0).to_numpy()
        arrives = table.column("arrives").to_numpy()
        start = minute.min()
        width = minute.max() - start + longest + 1
        connections, missed = np.zeros((2, len(names.dictionary)), np.int64)
        # All onward flights, less those back to the arrival's origin.
        for sign, place in ((1, airport), (-1, (airport + 1) * (len(names.dictionary) + 1) + other)):
            place = place * width + minute - start
            left = np.flatnonzero(~arrives)
            left = left[np.argsort(place[left], kind="stable")]
            first = np.searchsorted(place[left], place[arrives] + transfer)
            end = np.searchsorted(place[left], place[arrives] + longest, side="right")
            sums = np.concatenate([[0], np.cumsum(n[left])])
            np.add.at(connections, airport[arrives], sign * n[arrives] * (sums[end] - sums[first]))
            below = sums_below(real[left], n[left] * known[left], first, end, real[arrives] + transfer)
            np.add.at(missed, airport[arrives], sign * n[arrives] * known[arrives] * below)
        return pa.table({"airport": names.dictionary, "connections": connections, "missed": missed})

    counts = grouped.groupBy("span").applyInArrow(count, "airport string, connections bigint, missed bigint")
    counts = counts.groupBy("airport").agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
    return counts.filter("connections > 0").withColumn("missed_pct", F.col("missed") * F.lit(100.0) / F.col("connections"))
