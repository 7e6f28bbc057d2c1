"""Testing the delay classifier in time order.

For a year Y the classifier is fitted on the flights before Y - 1, its threshold is tuned on those of
Y - 1, and it is measured on those of Y. One scan counts the groups of every feature by year; the model of
Y adds up the counts of its train years. A second scan scores each flight with the two models that
need it: that of its own year, as a test flight, and that of the next year, for tuning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators import evaluate as E
from tarmac.operators import model as M
from tarmac.operators.reports import grouping_id_of
from tarmac.sources.layers import materialize

YEAR = "FL_YEAR"


def year_priors(totals: Mapping[int, tuple[int, int]]) -> dict[int, tuple[M.Prior, int, int]]:
    """Prior, validation rows and test rows of every year that can be tested, from (rows, delayed) by year."""
    found = {}
    for year in sorted(totals):
        earlier = [totals[y] for y in totals if y < year - 1]
        n, late = sum(x[0] for x in earlier), sum(x[1] for x in earlier)
        if year - 1 in totals and 0 < late < n:
            found[year] = M.prior_from_counts(n, late), totals[year - 1][0], totals[year][0]
    return found


def _by_year(values: Mapping[int, float], year: str | Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[year]


def _weights(stats: DataFrame, keys: Sequence[str], cols: Sequence[str], priors: Mapping[int, M.Prior], name: str) -> DataFrame:
    """``cols`` and ``name``: a map from test year to the group's weight in that year's model, less its prior."""
    tested = F.filter(F.array(*[F.lit(y) for y in priors]), lambda y: y > F.col(YEAR) + 1)
    rows = stats.filter(F.col("gid") == F.lit(grouping_id_of(keys, [*cols, YEAR]))).select(*cols, "rows", "delayed", F.explode(tested).alias("tested"))
    sums = rows.groupBy(*cols, "tested").agg(F.sum("rows").alias("rows"), F.sum("delayed").alias("delayed"))
    gain = F.lit(0.0)
    for year, x in priors.items():
        gain = F.when(F.col("tested") == year, M.smoothed_log_odds(F.col("rows"), F.col("delayed"), x.p) - F.lit(x.prior_lo)).otherwise(gain)
    return sums.groupBy(*cols).agg(F.map_from_entries(F.collect_list(F.struct("tested", gain.alias("gain")))).alias(name))


def yearly_backtest(flights: DataFrame, features: Mapping[str, Sequence[str]] = M.FEATURES) -> DataFrame:
    """One row per testable year: year, train_flights, validation_flights, test_flights, threshold, balanced_accuracy, auc.

    ``flights`` has the model's key columns, IS_DELAYED, DEP_DELAY and FL_YEAR. A year is testable if it has flights,
    the year before has, and earlier ones hold both delayed and punctual flights. balanced_accuracy is a
    percentage; auc is NULL if the year's flights are all of one class. Flights after a year don't change its row.
    """
    flights = flights.filter(F.col(YEAR).isNotNull())
    sets = {name: (*cols, YEAR) for name, cols in features.items()} | {"year": (YEAR,)}
    keys = M.grouping_keys(sets)
    stats = materialize(M.group_stats(flights, sets), "yearly-stats")
    totals = stats.filter(F.col("gid") == F.lit(grouping_id_of(keys, [YEAR]))).collect()
    years = year_priors({r[YEAR]: (r["rows"], r["delayed"]) for r in totals})
    sizes = [(y, p.n, validation, test) for y, (p, validation, test) in years.items()]
    sizes = flights.sparkSession.createDataFrame(sizes, "year int, train_flights bigint, validation_flights bigint, test_flights bigint")
    if not years:
        return sizes.select("*", *[F.lit(None).cast("double").alias(c) for c in ("threshold", "balanced_accuracy", "auc")])

    priors = {y: x[0] for y, x in years.items()}
    tables = {name: (cols, materialize(_weights(stats, keys, cols, priors, f"w_{name}"), "yearly-weights")) for name, cols in features.items()}
    found = M.look_up(flights.select(*M.KEY_COLUMNS, YEAR, "IS_DELAYED"), tables, {name: t.count() for name, (_, t) in tables.items()})

    def score(year: Column) -> Column:
        gains = sum((F.coalesce(F.col(f"w_{name}")[year], F.lit(0.0)) for name in tables), F.lit(0.0))
        return _by_year({y: p.prior_lo for y, p in priors.items()}, year) + gains

    roles = F.array(*[F.struct(F.lit(role).alias("role"), year.alias("year"), score(year).alias("SCORE")) for role, year in (("test", F.col(YEAR)), ("validation", F.col(YEAR) + 1))])
    scores = found.select("IS_DELAYED", F.inline(roles)).filter(F.col("SCORE").isNotNull())
    by = ["role", "year"]
    totals = materialize(E.score_totals(scores, by), "yearly-scores")
    tuned = E.best_threshold(E.validation_metrics(E.sweep_groups(totals.filter("role = 'validation'"), by), ["year"]), ["year"])

    test = totals.filter("role = 'test'")
    judged = test.join(F.broadcast(tuned.select("year", "threshold")), "year")
    late, over = F.col("delayed"), F.col("SCORE") > F.col("threshold")
    counts = {"tp": F.when(over, late), "fn": F.when(~over, late), "fp": F.when(over, F.col("rows") - late), "tn": F.when(~over, F.col("rows") - late)}
    matrix = judged.groupBy("year", "threshold").agg(F.sum("rows").alias("total"), *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in counts.items()])
    metrics = E.holdout_metrics(matrix, keep=("year", "threshold")).select("year", "threshold", "balanced_accuracy")
    return sizes.join(metrics, "year").join(E.area_under_curve(test, ["year"]), "year").orderBy("year")
