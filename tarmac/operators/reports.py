"""Delay reports over clean flights and risk profiles over train flights.

Every report is a hash aggregate with a partial (map-side) step, so a hot
key -- a hub airport, a large carrier -- is pre-aggregated inside each task
before the shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import DELAY_CAUSES, DELAY_LIMIT_MIN, mean2, rate_pct


def delays_by_airline(clean: DataFrame) -> DataFrame:
    """Per AIRLINE_CODE: mean departure and arrival delay, flights; worst first."""
    return (
        clean.groupBy("AIRLINE_CODE")
        .agg(
            mean2("DEP_DELAY").alias("avg_dep_delay_min"),
            mean2("ARR_DELAY").alias("avg_arr_delay_min"),
            F.count(F.lit(1)).alias("total_flights"),
        )
        .orderBy(F.desc("avg_dep_delay_min"), F.asc("AIRLINE_CODE"))
    )


def delays_by_route(clean: DataFrame) -> DataFrame:
    """Per ordered route (ORIGIN, DEST): mean departure delay and flights."""
    return clean.groupBy("ORIGIN", "DEST").agg(
        mean2("DEP_DELAY").alias("avg_delay_min"),
        F.count(F.lit(1)).alias("total_flights"),
    )


def ranks_in_groups(df: DataFrame, group: str, value: str, shares: dict[str, tuple[int, int]]) -> DataFrame:
    """Per ``group`` the exact ``value`` at rank ``ceil(a * n / b)`` for each ``name: (a, b)``, n being its non-NULL values.

    Equal values are counted together in every task first, and only the counts are put in order: at
    most one row for each distinct value of a group, however many rows the group has. Meant for values
    like whole minutes, of which there are few thousand.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
    whole = Window.partitionBy(group)
    upto = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = counts.withColumns({"hi": F.sum("c").over(upto), "n": F.sum("c").over(whole)})
    # The first value whose count reaches a * n / b also reaches the next whole number.
    return spans.groupBy(group).agg(*[F.min(F.when(F.col("hi") * b >= F.col("n") * a, F.col(value))).alias(name) for name, (a, b) in shares.items()])


def airline_reliability(flights: DataFrame) -> DataFrame:
    """Per airline of the raw flights: how many are cancelled, diverted and delayed, and how long delays are.

    Flights that the delay reports drop count here: scheduled_flights, cancelled_pct and diverted_pct cover all
    rows. flown_flights, delayed_pct, median_dep_delay and p90_dep_delay cover those with both delays known.
    """
    flown = F.col("DEP_DELAY").isNotNull() & F.col("ARR_DELAY").isNotNull()
    rows = flights.select("AIRLINE_CODE", "CANCELLED", "DIVERTED", F.when(flown, F.col("DEP_DELAY")).alias("delay"))

    def percent(condition: Column, of: Column) -> Column:
        return F.when(of > 0, F.lit(100.0) * F.count_if(condition) / of)

    every, known = F.count(F.lit(1)), F.count("delay")
    counts = rows.groupBy("AIRLINE_CODE").agg(
        every.alias("scheduled_flights"),
        percent(F.col("CANCELLED") == 1, every).alias("cancelled_pct"),
        percent(F.col("DIVERTED") == 1, every).alias("diverted_pct"),
        known.alias("flown_flights"),
        percent(F.col("delay") > DELAY_LIMIT_MIN, known).alias("delayed_pct"),
    )
    ranks = ranks_in_groups(rows, "AIRLINE_CODE", "delay", {"median_dep_delay": (1, 2), "p90_dep_delay": (9, 10)})
    ranks = ranks.withColumnRenamed("AIRLINE_CODE", "code")
    return counts.join(ranks, F.col("AIRLINE_CODE").eqNullSafe(F.col("code")), "left").drop("code").orderBy("AIRLINE_CODE")


def top_k(df: DataFrame, by: str, k: int | None, tiebreak: Sequence[str | Column] = ()) -> DataFrame:
    """The ``k`` rows (all, if None) with the highest ``by``, ties broken by ``tiebreak`` ascending.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top ``k``
    and only those reach the final merge.
    """
    order = [F.desc(by)] + [F.asc(t) if isinstance(t, str) else t for t in tiebreak]
    return df.orderBy(*order) if k is None else df.orderBy(*order).limit(k)


def top_routes(routes: DataFrame, k: int | None = 10) -> DataFrame:
    """The ``k`` routes with the highest rounded mean delay; no minimum flight count."""
    return top_k(routes, "avg_delay_min", k, ("ORIGIN", "DEST"))


def delays_by_month(clean: DataFrame, date_col: str = "FL_DATE") -> DataFrame:
    """Per month of year (all years pooled): mean departure delay and flights.

    NULL dates form one extra group with a NULL month.
    """
    return (
        clean.groupBy(F.month(date_col).alias("month"))
        .agg(mean2("DEP_DELAY").alias("avg_delay_min"), F.count(F.lit(1)).alias("total_flights"))
        .orderBy(F.asc_nulls_first("month"))
    )


def delays_by_cause(clean: DataFrame) -> DataFrame:
    """Per DELAY_CAUSE, No Delay included: flights and mean departure delay."""
    return (
        clean.groupBy("DELAY_CAUSE")
        .agg(F.count(F.lit(1)).alias("total_flights"), mean2("DEP_DELAY").alias("avg_delay_min"))
        .orderBy(F.desc("total_flights"), F.asc("DELAY_CAUSE"))
    )


# Grouping keys of the combined report aggregate and the set behind each report.
REPORT_KEYS: tuple[str, ...] = ("AIRLINE_CODE", "ORIGIN", "DEST", "month", "DELAY_CAUSE")
REPORT_SETS: dict[str, tuple[str, ...]] = {
    "airline": ("AIRLINE_CODE",),
    "route": ("ORIGIN", "DEST"),
    "month": ("month",),
    "cause": ("DELAY_CAUSE",),
}


def delay_report_groups(clean: DataFrame, date_col: str = "FL_DATE") -> DataFrame:
    """The groups of all four clean-flight reports from one scan and one shuffle.

    A single grouping-sets aggregate computes the airline, route, month and
    cause groups together; ``gid`` (Spark's ``grouping_id``) tells the sets
    apart, so a NULL key is never mistaken for another set's rows. The result
    has one row per group, small enough to cache before the reports are
    written from it.
    """
    return (
        clean.select(
            "AIRLINE_CODE", "ORIGIN", "DEST", F.month(date_col).alias("month"), "DELAY_CAUSE", "DEP_DELAY", "ARR_DELAY"
        )
        .groupingSets([[F.col(c) for c in cols] for cols in REPORT_SETS.values()], *REPORT_KEYS)
        .agg(
            F.grouping_id().alias("gid"),
            mean2("DEP_DELAY").alias("avg_dep"),
            mean2("ARR_DELAY").alias("avg_arr"),
            F.count(F.lit(1)).alias("total_flights"),
        )
    )


def split_delay_reports(groups: DataFrame, top: int | None = 10) -> dict[str, DataFrame]:
    """The four curated reports, in their report order, from ``delay_report_groups``."""

    def of(name: str) -> DataFrame:
        return groups.filter(F.col("gid") == F.lit(grouping_id_of(REPORT_KEYS, REPORT_SETS[name])))

    return {
        "delays_by_airline": of("airline")
        .select(
            "AIRLINE_CODE",
            F.col("avg_dep").alias("avg_dep_delay_min"),
            F.col("avg_arr").alias("avg_arr_delay_min"),
            "total_flights",
        )
        .orderBy(F.desc("avg_dep_delay_min"), F.asc("AIRLINE_CODE")),
        "delays_by_route": top_routes(
            of("route").select("ORIGIN", "DEST", F.col("avg_dep").alias("avg_delay_min"), "total_flights"), top
        ),
        "delays_by_month": of("month")
        .select("month", F.col("avg_dep").alias("avg_delay_min"), "total_flights")
        .orderBy(F.asc_nulls_first("month")),
        "delays_by_cause": of("cause")
        .select("DELAY_CAUSE", "total_flights", F.col("avg_dep").alias("avg_delay_min"))
        .orderBy(F.desc("total_flights"), F.asc("DELAY_CAUSE")),
    }


def reports_in_one(reports: dict[str, DataFrame]) -> DataFrame:
    """The four curated reports as one table: ``report`` names the report of a row; keys that are not its own are NULL."""
    names = {"delays_by_airline": "airline", "delays_by_route": "route", "delays_by_month": "month", "delays_by_cause": "cause"}
    parts = [df.withColumnRenamed("avg_delay_min", "avg_dep_delay_min").withColumn("report", F.lit(names[name])) for name, df in reports.items()]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return both.select("report", *REPORT_KEYS, "avg_dep_delay_min", "avg_arr_delay_min", "total_flights")


def grouping_id_of(all_keys: Sequence[str], kept: Sequence[str]) -> int:
    """Spark's ``grouping_id()`` for the set ``kept``: bit set for each key left out, first key highest."""
    n = len(all_keys)
    gid = 0
    for pos, key in enumerate(all_keys):
        if key not in kept:
            gid |= 1 << (n - 1 - pos)
    return gid


def risk_profile(train: DataFrame, keys: Sequence[str], prefix: str, label: str = "IS_DELAYED") -> DataFrame:
    """Per ``keys`` on train rows: ``<prefix>_avg_delay`` and ``<prefix>_delay_rate`` (percent).

    Unsmoothed. Groups whose mean is NULL are dropped.
    """
    avg_col = f"{prefix}_avg_delay"
    return (
        train.groupBy(*keys)
        .agg(mean2("DEP_DELAY").alias(avg_col), rate_pct(label).alias(f"{prefix}_delay_rate"))
        .filter(F.col(avg_col).isNotNull())
    )


# Risk profiles published by the model job: name -> (keys, column prefix).
RISK_PROFILES: dict[str, tuple[tuple[str, ...], str]] = {
    "airline_risk_profile": (("AIRLINE_CODE",), "airline"),
    "route_risk_profile": (("ORIGIN", "DEST"), "route"),
    "hour_risk_profile": (("DEP_HOUR",), "hour"),
    "month_risk_profile": (("FL_MONTH",), "month"),
}


def ordered_profile(profile: DataFrame, name: str) -> DataFrame:
    """A profile in its report order: airlines and routes by rate descending, hours and months ascending."""
    keys, prefix = RISK_PROFILES[name]
    if prefix in ("airline", "route"):
        return profile.orderBy(F.desc(f"{prefix}_delay_rate"), *[F.asc(k) for k in keys])
    return profile.orderBy(*[F.asc_nulls_first(k) for k in keys])


def delay_minutes_by_cause(clean: DataFrame, causes: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Per cause column: flights with minutes attributed to it, total and mean minutes, share of all minutes.

    Unlike ``DELAY_CAUSE`` (the first positive cause only), this counts every
    cause column of every flight. One global aggregate of five sums, then an
    unpivot to one row per cause: no shuffle of flight rows.
    """
    rules = causes or DELAY_CAUSES
    aggs = []
    for column, label in rules:
        positive = F.col(column) > F.lit(0)
        key = label.replace(" ", "_")
        aggs += [
            F.count_if(positive).alias(f"n_{key}"),
            F.coalesce(F.sum(F.when(positive, F.col(column))), F.lit(0.0)).alias(f"m_{key}"),
        ]
    totals = clean.agg(*aggs)
    stacked = ", ".join(f"'{label}', n_{label.replace(' ', '_')}, m_{label.replace(' ', '_')}" for _, label in rules)
    rows = totals.selectExpr(f"stack({len(rules)}, {stacked}) AS (cause, flights, minutes)")
    all_minutes = F.sum("minutes").over(Window.partitionBy(F.lit(0)))
    return (
        rows.select(
            "cause",
            F.col("flights").cast("bigint").alias("flights"),
            F.col("minutes").cast("double").alias("minutes"),
            F.when(F.col("flights") > 0, F.round(F.col("minutes") / F.col("flights"), 2)).alias("avg_minutes"),
            F.when(all_minutes > 0, F.round(F.col("minutes") / all_minutes * F.lit(100.0), 2)).alias("share_pct"),
        )
        .orderBy(F.desc("minutes"), F.asc("cause"))
    )


def airline_month_delays(clean: DataFrame, date_col: str = "FL_DATE") -> DataFrame:
    """Per airline and month of year: mean departure delay, flights and percent delayed (seasonality by carrier)."""
    return (
        clean.filter(F.col(date_col).isNotNull())
        .groupBy("AIRLINE_CODE", F.month(date_col).alias("month"))
        .agg(
            mean2("DEP_DELAY").alias("avg_delay_min"),
            F.count(F.lit(1)).alias("total_flights"),
            rate_pct("IS_DELAYED").alias("delay_rate"),
        )
        .orderBy("AIRLINE_CODE", "month")
    )
