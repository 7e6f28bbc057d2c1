"""The classifier and threshold steps on small hand-made inputs with known answers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.plans import model as MD
from tarmac.plans import reports as RP
from tarmac.operators import evaluate as E
from tarmac.operators import model as M

KEYS = "AIRLINE_CODE string, ORIGIN string, DEST string, DEP_HOUR int, FL_MONTH int, FL_DOW int, DIST_BUCKET int"


def training_rows(spark):
    # Made-up rows, identical but for airline and label: AA 2 of 4 delayed, BB 1 of 6.
    labels = [("AA", 1), ("AA", 1), ("AA", 0), ("AA", 0)] + [("BB", 1)] + [("BB", 0)] * 5
    rows = [(a, "JFK", "LAX", 9, 5, 3, 1, y, 30.0 if y else 0.0) for a, y in labels]
    return spark.createDataFrame(rows, f"{KEYS}, IS_DELAYED int, DEP_DELAY double")


def test_fit_and_score_small_model(spark):
    model = M.fit(training_rows(spark))
    assert model.prior.p == pytest.approx(0.3)
    assert model.prior.prior_lo == pytest.approx(-0.847298, abs=1e-6)
    lo = {r["AIRLINE_CODE"]: r["lo_airline"] for r in model.table("airline").collect()}
    assert lo["AA"] == pytest.approx(-0.777705, abs=1e-6)
    assert lo["BB"] == pytest.approx(-0.916291, abs=1e-6)
    probe = spark.createDataFrame(
        [("AA", "JFK", "LAX", 9, 5, 3, 1), ("BB", "JFK", "LAX", 9, 5, 3, 1), ("CC", "JFK", "LAX", 9, 5, 3, 1), (None, "JFK", "LAX", 9, 5, 3, 1)],
        KEYS,
    )
    scores = {r["AIRLINE_CODE"]: r["SCORE"] for r in M.score(probe, model).collect()}
    assert scores["AA"] == pytest.approx(-0.638518, abs=1e-6)
    assert scores["BB"] == pytest.approx(-1.054276, abs=1e-6)
    assert scores["CC"] == pytest.approx(-0.847298, abs=1e-6)
    assert scores[None] == pytest.approx(-0.847298, abs=1e-6)


def test_one_class_training_fails_clearly(spark):
    rows = training_rows(spark).withColumn("IS_DELAYED", F.lit(0))
    with pytest.raises(ValueError, match="one class"):
        M.fit(rows)


def test_profiles_from_fit_equal_direct_group_by(spark, sf001):
    from tarmac.operators import reports as R
    from tarmac.plans.inputs import keyed_input, train_rows

    train = train_rows(keyed_input(spark, sf001))
    model = M.fit(train)
    for name, profile in M.risk_profiles(model).items():
        keys, prefix = R.RISK_PROFILES[name]
        direct = R.risk_profile(train, keys, prefix)
        assert sorted(map(tuple, profile.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)


def scored_six(spark, labels=(0, 0, 1, 0, 1, 1)):
    return spark.createDataFrame([(float(s), y) for s, y in zip(range(1, 7), labels)], "SCORE double, IS_DELAYED int")


def test_sweep_metrics_and_tie_to_lowest(spark):
    scored = scored_six(spark)
    cands = spark.createDataFrame([(1, 2.0), (2, 3.0), (3, 4.0)], "i int, threshold double")
    sweep = [tuple(r) for r in E.threshold_sweep(scored, cands).collect()]
    assert sweep == [(1, 2.0, 3, 1, 0, 2), (2, 3.0, 2, 1, 1, 2), (3, 4.0, 2, 0, 1, 3)]
    metrics = E.validation_metrics(E.threshold_sweep(scored, cands))
    bal = [r["balanced_accuracy"] for r in metrics.collect()]
    assert bal == pytest.approx([0.833333, 0.666667, 0.833333], abs=1e-6)
    best = E.best_threshold(metrics).first()
    assert (best["i"], best["threshold"]) == (1, 2.0)
    held = E.holdout_metrics(E.confusion(E.predict(scored, 2.0))).first()
    assert held["accuracy"] == pytest.approx(83.33, abs=0.01)
    assert held["baseline_accuracy"] == pytest.approx(50.0)
    assert held["balanced_accuracy"] == pytest.approx(83.33, abs=0.01)
    assert held["precision"] == pytest.approx(75.0)
    assert held["recall"] == pytest.approx(100.0)
    assert held["f1"] == pytest.approx(85.71, abs=0.01)


def test_one_class_validation_falls_back(spark):
    scored = scored_six(spark, (0,) * 6)
    cands = spark.createDataFrame([(1, 2.0), (2, 3.0), (3, 4.0)], "i int, threshold double")
    best = E.best_threshold(E.validation_metrics(E.threshold_sweep(scored, cands))).first()
    assert (best["i"], best["threshold"], best["balanced_accuracy"]) == (None, 0.0, 0.0)
    held = E.holdout_metrics(E.confusion(E.predict(scored, 3.0))).first()
    assert held["balanced_accuracy"] == pytest.approx(25.0)


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "SCORE double, IS_DELAYED int")
    assert E.exact_candidates(empty).count() == 0
    assert E.approx_candidates(empty).count() == 0
    best = E.best_threshold(E.validation_metrics(E.threshold_sweep(empty, E.exact_candidates(empty)))).first()
    assert best["threshold"] == 0.0
    assert tuple(E.confusion(E.predict(empty, 0.0)).first()) == (0, 0, 0, 0, 0)


@pytest.mark.parametrize("n,seed", [(1, 0), (7, 1), (40, 2), (1000, 3), (25000, 4)])
def test_exact_candidates_equal_sorting(spark, n, seed):
    rng = np.random.default_rng(seed)
    values = np.round(rng.normal(size=n), 2)
    values[: n // 3] = 0.5  # a third of all rows share one value
    df = spark.createDataFrame([(float(v),) for v in values], "SCORE double")
    got = [(r["i"], r["threshold"]) for r in E.exact_candidates(df).collect()]
    ordered = np.sort(values)
    want = [(i, float(ordered[math.ceil(i * n / 40) - 1])) for i in range(1, 40)]
    assert got == want
    narrowed = E.values_at_ranks(df, "SCORE", lambda total: [-(-i * total // 40) for i in range(1, 40)], few=50)
    assert [tuple(r) for r in narrowed.collect()] == want


def test_narrowing_reaches_single_ranks(spark):
    # All values differ, so only narrowing brings the rows down.
    values = np.random.default_rng(8).permutation(200_000) ** 3 * 1e-9
    df = spark.createDataFrame(values.reshape(-1, 1).tolist(), "v double").union(spark.createDataFrame([(None,)], "v double"))
    ranks = [1, 2, 77_777, 100_000, 100_001, 200_000]
    got = [r.threshold for r in E.values_at_ranks(df, "v", lambda total: ranks, few=300).collect()]
    assert got == [float(np.sort(values)[r - 1]) for r in ranks]


def test_groups_are_tuned_as_alone(spark):
    # Made-up scores: three groups of which one holds most rows, and one has a single class.
    rng = np.random.default_rng(6)
    rows = [(("hot" if i % 10 else "small") if i % 97 else "one class", round(float(rng.normal() + (i % 3 == 0)), 1), int(i % 3 == 0 and i % 97 > 0)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, SCORE double, IS_DELAYED int")
    totals = E.score_totals(df, ["g"])
    best = {r.g: r for r in E.best_threshold(E.validation_metrics(E.sweep_groups(totals, ["g"]), ["g"]), ["g"]).collect()}
    curve = {r.g: r.auc for r in E.area_under_curve(totals, ["g"]).collect()}
    for g, found in best.items():
        alone = df.filter(F.col("g") == g)
        want = E.best_threshold(E.validation_metrics(E.threshold_sweep(alone, E.exact_candidates(alone)))).first()
        assert (found.i, found.threshold, found.balanced_accuracy) == tuple(want)
        late, on_time = ([s for h, s, y in rows if h == g and y == label] for label in (1, 0))
        pairs = [(a > b) + (a == b) / 2 for a in late for b in on_time]
        assert curve[g] == (pytest.approx(np.mean(pairs)) if pairs else None)


def test_approx_candidates_within_rank_error(spark):
    rng = np.random.default_rng(9)
    values = rng.normal(size=20000)
    df = spark.createDataFrame([(float(v),) for v in values], "SCORE double")
    ordered = np.sort(values)
    n = len(values)
    got = [r["threshold"] for r in E.approx_candidates(df).orderBy("i").collect()]
    assert got == sorted(got)
    for i, t in enumerate(got, start=1):
        rank = int(np.searchsorted(ordered, t, side="right"))
        assert abs(rank - math.ceil(i * n / 40)) <= 0.002 * n


def test_strength_sweep_and_route_minimum(spark, sf001):
    sweep = MD.weights_strength_sweep(spark, sf001, (50.0, 500.0)).collect()
    best = MD.best_threshold(spark, sf001).first()
    assert [r.strength for r in sweep if r.strength == 50 and abs(r.threshold - best.threshold) < 1e-9 and r.balanced_accuracy == best.balanced_accuracy]
    assert [r.chosen for r in sweep].count(True) == 1
    routes = {(r.ORIGIN, r.DEST): r.total_flights for r in RP.delays_by_route(spark, sf001).collect()}
    wanted = RP.route_delay_report_min_flights(spark, sf001, 3).collect()
    assert {(r.ORIGIN, r.DEST) for r in wanted} == {k for k, n in routes.items() if n >= 3}
    assert [r.avg_delay_min for r in wanted] == sorted((r.avg_delay_min for r in wanted), reverse=True)
