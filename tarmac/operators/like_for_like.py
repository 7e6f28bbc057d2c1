"""Comparing airlines as if all had flown the same routes, hours and months in the same mix.

A flight's delay is modelled as a base plus one number each for its airline, route, hour and month, by least
squares with a penalty on these numbers. Routes are many, the other groups few. Given the others, each route's
number follows from the route's own sums; put into the equations of the others, this leaves a small system
that is solved exactly. Spark adds up its coefficients, so no step depends on the number of flights.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.layers import materialize

ROUTE = ("ORIGIN", "DEST")
GROUPS = ("AIRLINE_CODE", "DEP_HOUR", "FL_MONTH")
PENALTY = 50.0


def _number_levels(cells: DataFrame) -> tuple[DataFrame, list[tuple[str, str | None]]]:
    """``cells`` with ``levels``, the numbers of their values in every group and 0 for the base; and what number 1, 2, ... stand for."""
    found = sorted((tuple(r) for g in GROUPS for r in cells.select(F.lit(g), F.col(g).cast("string")).distinct().collect()), key=lambda r: (r[0], r[1] or ""))
    number = {pair: i for i, pair in enumerate(found, start=1)}
    levels = [F.lit(0)]
    for g in GROUPS:
        values = [x for pair in number.items() if pair[0][0] == g and pair[0][1] is not None for x in (F.lit(pair[0][1]), F.lit(pair[1]))]
        known = F.create_map(*values)[F.col(g).cast("string")] if values else F.lit(None).cast("int")
        levels.append(F.coalesce(known, F.lit(number.get((g, None)))))
    return cells.withColumn("levels", F.array(*levels)), found


def like_for_like(flights: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """One row per AIRLINE_CODE: total_flights, avg_dep_delay and adjusted_dep_delay, its mean delay in the mix of all airlines.

    ``flights`` has DEP_DELAY (not null) and the columns of ``ROUTE`` and ``GROUPS``, where NULL is a value of its own.
    """
    spark = flights.sparkSession
    keys = [*ROUTE, *GROUPS]
    cells = flights.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("DEP_DELAY").alias("total"))
    cells, found = _number_levels(materialize(cells, "like-for-like-cells"))
    size = len(found) + 1

    # Flights that two levels have in common, and the summed delay of each level.
    each = cells.select(*ROUTE, "n", "total", "levels", F.explode("levels").alias("i"))
    common = each.select("n", "i", F.explode("levels").alias("j")).groupBy("i", "j").agg(F.sum("n").alias("x")).collect()
    sums = each.groupBy("i").agg(F.sum("total").alias("x")).collect()

    # The same by route. Level 0 has the sums of the whole route.
    routes = each.groupBy(*ROUTE, "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    routes = routes.groupBy(*ROUTE).agg(F.collect_list(F.struct("i", "n")).alias("levels"), F.max(F.when(F.col("i") == 0, F.struct("n", "total"))).alias("all"))
    routes = materialize(routes.select("levels", (1 / (F.col("all.n") + penalty)).alias("w"), F.col("all.total").alias("delay")), "like-for-like-routes")
    held = routes.select("w", "delay", "levels", F.inline("levels"))
    pairs = held.select("w", "i", F.col("n").alias("n_i"), F.explode("levels").alias("other"))
    by_route = pairs.groupBy("i", F.col("other.i").alias("j")).agg(F.sum(F.col("w") * F.col("n_i") * F.col("other.n")).alias("x")).collect()
    delays = held.groupBy("i").agg(F.sum(F.col("w") * F.col("delay") * F.col("n")).alias("x")).collect()

    if not found:
        return spark.createDataFrame([], "AIRLINE_CODE string, total_flights bigint, avg_dep_delay double, adjusted_dep_delay double")
    counts, shared, totals, explained = np.zeros((size, size)), np.zeros((size, size)), np.zeros(size), np.zeros(size)
    for table, rows in ((counts, common), (shared, by_route)):
        for r in rows:
            table[r.i, r.j] = r.x
    for table, rows in ((totals, sums), (explained, delays)):
        for r in rows:
            table[r.i] = r.x
    penalties = np.diag([0.0] + [penalty] * len(found))
    effect = np.linalg.solve(counts - shared + penalties, totals - explained)

    # The base has no penalty, so the modelled delays of all flights have the mean of the real ones.
    rows = []
    airlines = [i for i, (grp, _) in enumerate(found, start=1) if grp == "AIRLINE_CODE"]
    usual = sum(counts[0, i] * effect[i] for i in airlines) / counts[0, 0]
    for i in airlines:
        rows.append((found[i - 1][1], int(counts[0, i]), float(totals[i] / counts[0, i]), float(totals[0] / counts[0, 0] - usual + effect[i])))
    return spark.createDataFrame(rows, "AIRLINE_CODE string, total_flights bigint, avg_dep_delay double, adjusted_dep_delay double")
