"""The delay classifier with one more feature: how late flights have just been leaving the same airport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import clock_minute
from tarmac.operators import evaluate as E
from tarmac.operators import model as M
from tarmac.operators.spans import recent_mean
from tarmac.sources.layers import materialize

# Flights count as recent if they left so many minutes before the planned departure. What happened in the
# last hour is not known yet when the prediction is made.
RECENT_MINUTES = (180, 60)
LIVE = "LIVE_BUCKET"
LIVE_FEATURES = {**M.FEATURES, "live": (LIVE,)}


def with_live_delay(flights: DataFrame, recent: tuple[int, int] = RECENT_MINUTES) -> DataFrame:
    """Add LIVE_BUCKET: the mean delay of recent flights from the same airport in tens of minutes, cut toward zero.

    NULL without recent flights, date or departure time. Recent flights are all those of ``flights``.
    """
    planned = clock_minute("FL_DATE", "CRS_DEP_TIME")
    left = planned + F.col("DEP_DELAY").try_cast("bigint")
    found = recent_mean(flights, "ORIGIN", planned, left, F.col("DEP_DELAY"), -recent[0], -recent[1], "_recent")
    return found.withColumn(LIVE, (F.col("_recent") / F.lit(10.0)).try_cast("int")).drop("_recent")


def compare_live_model(flights: DataFrame) -> DataFrame:
    """Two rows, model 'base' without and 'live' with the live delay, each tuned on validation and measured on test flights.

    Columns: model, threshold, balanced_accuracy, precision and recall in percent, and live_flights, the test
    flights with a live delay. One fit serves both models, as the weights of a feature don't depend on the others.
    """
    rows = materialize(flights.select(*M.KEY_COLUMNS, LIVE, "DEP_DELAY", "IS_DELAYED", "split"), "live-delays")
    fitted = M.fit(rows.filter(F.col("split") == F.lit("train")), LIVE_FEATURES)
    prior_lo = F.lit(fitted.prior.prior_lo)
    base = sum((F.col(f"lo_{name}") for name in M.FEATURES), F.lit(0.0)) - F.lit(len(M.FEATURES) - 1) * prior_lo
    scores = {"base": base, "live": base + F.col("lo_live") - prior_lo}
    held = M.attach_weights(rows.filter(F.col("split") != F.lit("train")), fitted)
    each = F.array(*[F.struct(F.lit(name).alias("model"), s.alias("SCORE")) for name, s in scores.items()])
    held = materialize(held.select("split", "IS_DELAYED", F.col(LIVE).isNotNull().alias("is_live"), F.inline(each)), "live-scores")

    by = ["model"]
    totals = E.score_totals(held.filter(F.col("split") == F.lit("validation")), by)
    tuned = {r.model: r.threshold for r in E.best_threshold(E.validation_metrics(E.sweep_groups(totals, by), by), by).collect()}
    test = held.filter(F.col("split") == F.lit("test"))
    live_flights = test.filter((F.col("model") == F.lit("live")) & F.col("is_live")).count()
    found = None
    for name in scores:
        threshold = float(tuned.get(name, 0.0))
        matrix = E.confusion(E.predict(test.filter(F.col("model") == F.lit(name)), threshold))
        matrix = matrix.withColumns({"model": F.lit(name), "threshold": F.lit(threshold), "live_flights": F.lit(live_flights).cast("bigint")})
        row = E.holdout_metrics(matrix, keep=("model", "threshold", "live_flights")).select(
            "model", "threshold", "balanced_accuracy", "precision", "recall", "live_flights"
        )
        found = row if found is None else found.unionAll(row)
    return found
