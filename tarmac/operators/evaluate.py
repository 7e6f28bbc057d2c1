"""Threshold tuning and evaluation of scored flights.

Candidates are score quantiles at ``i / (n + 1)``; the sweep counts the
confusion matrix at every candidate in one pass over the scores; the best
candidate maximises balanced accuracy. Nothing row-level reaches the
driver: only the candidates (a fixed, small number of doubles) and single
aggregate rows do.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import safe_ratio
from tarmac.operators.ranks import running_totals, small
from tarmac.sources.layers import materialize

N_CANDIDATES = 39
REL_ERROR = 0.002
SKETCH_MARGIN = 20

# Exact order statistics put at most so many values in order at the end; ranges that hold more are narrowed first.
FEW_ROWS = 1_000_000
ACCURACY = 10_000


def predict(scored: DataFrame, threshold: float, score_col: str = "SCORE", name: str = "PREDICTED_DELAY") -> DataFrame:
    """Add ``name`` = 1 when the score is strictly above ``threshold`` (equal is 0)."""
    return scored.withColumn(name, F.when(F.col(score_col) > F.lit(float(threshold)), F.lit(1)).otherwise(F.lit(0)))


def approx_candidates(
    scored: DataFrame, n: int = N_CANDIDATES, rel_error: float = REL_ERROR, score_col: str = "SCORE"
) -> DataFrame:
    """``(i, threshold)`` for i = 1..n: approximate score quantiles at ``i / (n + 1)``.

    ``percentile_approx`` merges per-partition sketches, so the work is one
    distributed pass; each value is an observed score whose rank is within
    ``rel_error * rows`` of ``ceil(i * rows / (n + 1))``. The sketch is kept
    ``SKETCH_MARGIN`` times finer than ``rel_error``: at exactly
    ``rel_error`` its own rank convention can land one rank outside the
    bound. Equal values stay separate rows; no rows give no candidates.
    """
    probs = [i / (n + 1) for i in range(1, n + 1)]
    accuracy = max(1, int(round(SKETCH_MARGIN / rel_error)))
    q = scored.agg(F.percentile_approx(F.col(score_col), probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("pos", "threshold")).select(
        (F.col("pos") + F.lit(1)).cast("int").alias("i"), F.col("threshold").cast("double")
    )


def exact_candidates(scored: DataFrame, n: int = N_CANDIDATES, score_col: str = "SCORE") -> DataFrame:
    """``(i, threshold)`` for i = 1..n: the score at ascending rank ``ceil(i * rows / (n + 1))``.

    Equal scores are not merged. No rows give no candidates.
    """
    return values_at_ranks(scored, score_col, lambda total: [-(-(i * total) // (n + 1)) for i in range(1, n + 1)])


@dataclass(frozen=True)
class _Range:
    """Values above ``low`` and below ``high`` (no bound if None), and the wanted (number, rank among them)."""

    low: float | None
    high: float | None
    rows: int
    wanted: list[tuple[int, int]]

    def holds(self, v: Column) -> Column:
        above = F.lit(True) if self.low is None else v > F.lit(self.low)
        return above if self.high is None else above & (v < F.lit(self.high))


def values_at_ranks(df: DataFrame, value_col: str, ranks_of: Callable[[int], Sequence[int]], few: int = FEW_ROWS) -> DataFrame:
    """Exact order statistics: ``(i, threshold)``, the value at each 1-based ascending rank.

    ``ranks_of(total)`` gives the wanted ranks once the number of non-NULL
    values is known. While the ranges that hold a wanted rank have more than
    ``few`` rows together, a quantile sketch puts two values close around each rank, and one
    count of the rows between these values tells exactly where the rank lies. Each such step leaves
    about one row in a thousand for each rank. Only the rows left are counted value by value and put in order.
    """
    spark = df.sparkSession
    values = df.select(F.col(value_col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    total = values.count()
    wanted = list(enumerate(ranks_of(total), start=1)) if total else []
    ranges = [_Range(None, None, total, wanted)] if wanted else []
    found: list[tuple[int, float]] = []
    while sum(r.rows for r in ranges) > few:
        ranges, hits = _narrow(values, ranges)
        found += hits
    out = spark.createDataFrame(found, "i int, threshold double")
    if ranges:
        out = out.unionByName(_pick(values, ranges))
    return out.orderBy("i")


def _narrow(values: DataFrame, ranges: list[_Range]) -> tuple[list[_Range], list[tuple[int, float]]]:
    """Smaller ranges around the wanted ranks, and the ranks whose value is known by then."""
    v, margin = F.col("v"), 2 / ACCURACY
    inside = values.filter(reduce(Column.__or__, [r.holds(v) for r in ranges]))
    sketches = []
    for r in ranges:
        around = sorted({min(max(rank / r.rows + side, 0.0), 1.0) for _, rank in r.wanted for side in (-margin, margin)})
        sketches.append(F.percentile_approx(F.when(r.holds(v), v), around, ACCURACY))
    edges = {e for found in inside.agg(*sketches).first() for e in found}
    edges = sorted(edges | {e for r in ranges for e in (r.low, r.high) if e is not None})

    # Bin b holds the values from the b-th edge up to the next one.
    at_edge = v == F.element_at(F.array(*[F.lit(e) for e in edges]), F.greatest(F.col("b"), F.lit(1)))
    counts = _bucket_of(inside, "v", "b", edges).groupBy("b").agg(F.count(F.lit(1)).alias("rows"), F.count_if(at_edge).alias("equal")).collect()
    counts = {r.b: (r["equal"] if r.b else 0, r["rows"]) for r in counts}

    left, hits = [], []
    for r in ranges:
        first = 0 if r.low is None else bisect.bisect_right(edges, r.low)
        last = len(edges) if r.high is None else bisect.bisect_left(edges, r.high)
        before = 0
        for b in range(first, last + 1):
            equal, rows = counts.get(b, (0, 0))
            hits += [(i, edges[b - 1]) for i, rank in r.wanted if before < rank <= before + equal]
            further = [(i, rank - before - equal) for i, rank in r.wanted if before + equal < rank <= before + rows]
            if further:
                left.append(_Range(edges[b - 1] if b > first else r.low, edges[b] if b < last else r.high, rows - equal, further))
            before += rows
    return left, hits


def _pick(values: DataFrame, ranges: list[_Range]) -> DataFrame:
    """``(i, threshold)`` by counting every value in ``ranges``."""
    v, of = F.col("v"), F.lit(None).cast("int")
    for n, r in enumerate(ranges):
        of = F.when(r.holds(v), F.lit(n)).otherwise(of)
    counts = values.withColumn("r", of).filter(F.col("r").isNotNull()).groupBy("r", "v").agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy("r").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = counts.withColumn("hi", F.sum("c").over(upto))
    wanted = values.sparkSession.createDataFrame([(i, n, rank) for n, r in enumerate(ranges) for i, rank in r.wanted], "i int, of int, rank long")
    hit = (F.col("r") == F.col("of")) & (F.col("rank") > F.col("hi") - F.col("c")) & (F.col("rank") <= F.col("hi"))
    return spans.join(F.broadcast(wanted), hit).select("i", F.col("v").alias("threshold"))


def _bucket_of(df: DataFrame, value_col: str, out_col: str, edges: Sequence[float]) -> DataFrame:
    """Add ``out_col``: the number of ``edges`` at or below the value (a binary search on the JVM)."""
    if not edges:
        return df.withColumn(out_col, F.lit(0))
    splits = [float("-inf"), *[float(e) for e in edges], float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=value_col, outputCol=out_col, handleInvalid="keep")
    return bucketizer.transform(df).withColumn(out_col, F.col(out_col).cast("int"))


def threshold_sweep(
    scored: DataFrame,
    candidates: DataFrame,
    label: str = "IS_DELAYED",
    score_col: str = "SCORE",
) -> DataFrame:
    """Confusion matrix ``(i, threshold, tp, fp, fn, tn)`` at every candidate, in one pass.

    Each row gets a bin: the number of candidates strictly below its score.
    It is predicted positive at a candidate exactly when its bin reaches the
    candidate's last position among the sorted candidates, so a histogram of
    at most ``candidates + 1`` bins and running sums over it give every
    matrix. The candidate list is small and is the only thing collected.
    """
    spark = scored.sparkSession
    cands = sorted((float(r["threshold"]), int(r["i"])) for r in candidates.collect())
    schema = "i int, threshold double, tp bigint, fp bigint, fn bigint, tn bigint"
    if not cands:
        return spark.createDataFrame([], schema)
    values = [t for t, _ in cands]
    m = len(values)
    bin_expr = None
    for pos, t in enumerate(values):
        cond = F.col(score_col) <= F.lit(t)
        bin_expr = F.when(cond, F.lit(pos)) if bin_expr is None else bin_expr.when(cond, F.lit(pos))
    bin_expr = bin_expr.otherwise(F.lit(m))
    hist = scored.groupBy(bin_expr.alias("bin")).agg(
        F.count_if(F.col(label) == F.lit(1)).alias("pos"),
        F.count(F.lit(1)).alias("tot"),
    )
    bins = spark.range(0, m + 1).select(F.col("id").cast("int").alias("bin"))
    # Suffix sums over at most m + 1 bins (not over fact rows).
    suffix = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(0))
    filled = (
        bins.join(hist, "bin", "left")
        .fillna(0, ["pos", "tot"])
        .withColumn("tp", F.sum("pos").over(suffix))
        .withColumn("pp", F.sum("tot").over(suffix))
        .withColumn("P", F.sum("pos").over(everything))
        .withColumn("T", F.sum("tot").over(everything))
    )
    # Candidate i is positive for rows whose bin reaches the last position of its value.
    need = [(i, t, bisect.bisect_right(values, t)) for t, i in cands]
    wanted = spark.createDataFrame(need, "i int, threshold double, bin int")
    return (
        wanted.join(F.broadcast(filled), "bin")
        .select(
            "i",
            "threshold",
            F.col("tp").cast("bigint").alias("tp"),
            (F.col("pp") - F.col("tp")).cast("bigint").alias("fp"),
            (F.col("P") - F.col("tp")).cast("bigint").alias("fn"),
            (F.col("T") - F.col("P") - (F.col("pp") - F.col("tp"))).cast("bigint").alias("tn"),
        )
        .orderBy("i")
    )


def score_totals(scored: DataFrame, by: Sequence[str], label: str = "IS_DELAYED", score_col: str = "SCORE") -> DataFrame:
    """Every distinct score of each group with the rows and delayed rows at it, up to it and in all.

    Columns: ``by``, the score, rows, delayed, rows_upto, delayed_upto, total and positives. Written once.
    """
    counts = scored.groupBy(*by, score_col).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == F.lit(1)).alias("delayed"))
    summed = materialize(running_totals(counts, [score_col], {"rows_upto": "rows", "delayed_upto": "delayed"}, by), "score-totals")
    groups = summed.groupBy(*by).agg(F.max("rows_upto").alias("total"), F.max("delayed_upto").alias("positives"))
    return summed.join(small(groups, "score-groups"), list(by))


def sweep_groups(totals: DataFrame, by: Sequence[str], n: int = N_CANDIDATES, score_col: str = "SCORE") -> DataFrame:
    """``threshold_sweep`` of exact candidates for each group of ``score_totals``: ``by``, i, threshold, tp, fp, fn, tn."""
    # The i-th candidate is the score at rank ceil(i * total / (n + 1)).
    first = F.expr(f"{n + 1} * (rows_upto - rows) div total + 1")
    last = F.least(F.lit(n), F.expr(f"{n + 1} * rows_upto div total"))
    found = totals.withColumns({"first": first.cast("int"), "last": last.cast("int")}).filter("first <= last")
    negatives = F.col("total") - F.col("positives")
    return found.select(
        *by,
        F.explode(F.sequence("first", "last")).alias("i"),
        F.col(score_col).alias("threshold"),
        (F.col("positives") - F.col("delayed_upto")).alias("tp"),
        (negatives - (F.col("rows_upto") - F.col("delayed_upto"))).alias("fp"),
        F.col("delayed_upto").alias("fn"),
        (F.col("rows_upto") - F.col("delayed_upto")).alias("tn"),
    )


def area_under_curve(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """``by`` and auc: the share of pairs of a positive and a negative in which the positive has the higher score.

    Equal scores count half; without such a pair the share is NULL. Takes ``score_totals``.
    """
    negatives = F.col("rows") - F.col("delayed")
    lower = F.col("rows_upto") - F.col("delayed_upto") - negatives
    won = F.sum(F.col("delayed").cast("double") * (lower + negatives / F.lit(2.0)))
    pairs = F.max(F.col("positives").cast("double") * (F.col("total") - F.col("positives")))
    return totals.groupBy(*by).agg(F.when(pairs > 0, won / pairs).alias("auc"))


def validation_metrics(sweep: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Accuracy, balanced accuracy, F1, precision and recall as fractions per candidate (of each group).

    A ratio with a zero denominator is 0, and balanced accuracy is 0 as a
    whole when either class is empty.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    specificity = safe_ratio(tn, tn + fp)
    return (
        sweep.select(
            *by,
            "i",
            "threshold",
            safe_ratio(tp + tn, total).alias("accuracy"),
            F.when(((tp + fn) == 0) | ((tn + fp) == 0), F.lit(0.0))
            .otherwise((recall + specificity) / F.lit(2.0))
            .alias("balanced_accuracy"),
            precision.alias("precision"),
            recall.alias("recall"),
        )
        .withColumn(
            "f1",
            F.when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0)).otherwise(
                F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
            ),
        )
        .select(*by, "i", "threshold", "accuracy", "balanced_accuracy", "f1", "precision", "recall")
        .orderBy(*by, "i")
    )


def best_threshold(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row ``(i, threshold, balanced_accuracy)`` (for each group): the highest balanced accuracy, lowest i on ties.

    With no candidate above 0, the row is ``(NULL, 0.0, 0.0)``.
    """
    good = F.when(F.col("balanced_accuracy") > F.lit(0.0), F.struct(F.col("balanced_accuracy"), -F.col("i")))
    best = metrics.groupBy(*by).agg(F.max_by(F.struct("i", "threshold", "balanced_accuracy"), good).alias("b"))
    return best.select(
        *by,
        F.col("b.i").cast("int").alias("i"),
        F.coalesce(F.col("b.threshold"), F.lit(0.0)).alias("threshold"),
        F.coalesce(F.col("b.balanced_accuracy"), F.lit(0.0)).alias("balanced_accuracy"),
    )


def confusion(predicted: DataFrame, label: str = "IS_DELAYED", prediction: str = "PREDICTED_DELAY") -> DataFrame:
    """One row ``(total, tp, fp, fn, tn)`` from one aggregate; no rows give zeros."""
    y, p = F.col(label) == F.lit(1), F.col(prediction) == F.lit(1)
    return predicted.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    )


def holdout_metrics(matrix: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Test metrics as percentages from a confusion row; unrounded.

    A zero denominator makes its ratio 0; balanced accuracy loses only the
    missing term, so one class alone gives at most 50. ``keep`` names input
    columns to carry in front of the metrics.
    """
    tp, fp, fn, tn, total = (F.col(c) for c in ("tp", "fp", "fn", "tn", "total"))
    hundred = F.lit(100.0)
    return (
        matrix.select(
            *keep,
            (safe_ratio(tp + tn, total) * hundred).alias("accuracy"),
            (safe_ratio(tn + fp, total) * hundred).alias("baseline_accuracy"),
            ((safe_ratio(tp, tp + fn) + safe_ratio(tn, tn + fp)) / F.lit(2.0) * hundred).alias("balanced_accuracy"),
            (safe_ratio(tp, tp + fp) * hundred).alias("precision"),
            (safe_ratio(tp, tp + fn) * hundred).alias("recall"),
        )
        .withColumn(
            "f1",
            F.when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0)).otherwise(
                F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
            ),
        )
        .select(*keep, "accuracy", "baseline_accuracy", "balanced_accuracy", "precision", "recall", "f1")
    )


def chosen_threshold(best: DataFrame) -> float:
    """The threshold of a ``best_threshold`` row as a Python float (one value)."""
    row = best.first()
    return float(row["threshold"]) if row is not None else 0.0
