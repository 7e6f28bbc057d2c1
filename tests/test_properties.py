"""Laws the plans must keep on the real tables."""

from pyspark.sql import functions as F

from tarmac.operators import model as M
from tarmac.plans import flights as FL
from tarmac.plans import model as MD
from tarmac.plans.inputs import clean_input, keyed_input, train_rows


def test_random_split_covers_once_in_proportion(spark, sf01):
    split = FL.random_split_assign(spark, sf01).groupBy("split").count().collect()
    counts = {r["split"]: r["count"] for r in split}
    n = clean_input(spark, sf01).count()
    assert sum(counts.values()) == n and n >= 20000
    for name, share in (("train", 0.70), ("validation", 0.15), ("test", 0.15)):
        assert abs(counts[name] / n - share) <= 0.015


def test_scoring_keeps_rows_and_heldout_labels_do_not_move_weights(spark, sf001):
    keyed = keyed_input(spark, sf001)
    model = M.fit(train_rows(keyed))
    assert M.score(keyed, model).count() == keyed.count()
    flipped = keyed.withColumn(
        "IS_DELAYED", F.when(F.col("split") == "train", F.col("IS_DELAYED")).otherwise(1 - F.col("IS_DELAYED"))
    )
    other = M.fit(train_rows(flipped))
    a = sorted(map(tuple, M.weights_long(model).collect()), key=str)
    b = sorted(map(tuple, M.weights_long(other).collect()), key=str)
    assert a == b


def test_score_is_prior_plus_weight_offsets(spark, sf001):
    keyed = keyed_input(spark, sf001)
    model = M.fit(train_rows(keyed))
    scored = M.score(keyed, model, keep_weights=True)
    offsets = sum(F.col(f"lo_{n}") - F.lit(model.prior.prior_lo) for n in M.FEATURES)
    gap = scored.select(F.max(F.abs(F.col("SCORE") - (F.lit(model.prior.prior_lo) + offsets)))).first()[0]
    assert gap < 1e-9


def test_sweep_laws(spark, sf01):
    sweep = MD.threshold_sweep(spark, sf01).orderBy("i").collect()
    n_val = keyed_input(spark, sf01).filter(F.col("split") == "validation").count()
    assert len(sweep) == 39
    for r in sweep:
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == n_val
    for a, b in zip(sweep, sweep[1:]):
        assert b["tp"] <= a["tp"] and b["fp"] <= a["fp"]


def test_weight_lookup_fills_unseen_keys_with_prior(spark, sf001):
    keyed = keyed_input(spark, sf001)
    model = M.fit(train_rows(keyed).filter(F.col("AIRLINE_CODE") != "QH"))
    held = keyed.filter(F.col("AIRLINE_CODE") == "QH")
    looked = M.attach_weights(held, model)
    assert looked.count() == held.count()
    assert looked.filter(F.col("lo_airline") != F.lit(model.prior.prior_lo)).count() == 0


def test_tune_threshold_close_to_exact(spark, sf01):
    approx = MD.tune_threshold(spark, sf01).first()
    exact = MD.best_threshold(spark, sf01).first()
    val = MD.validation_scores(spark, sf01)
    n = val.count()
    pos = val.filter(F.col("IS_DELAYED") == 1).count()
    tie = val.groupBy("SCORE").count().agg(F.max("count")).first()[0]
    k = 0.002 * n + tie
    assert approx["balanced_accuracy"] >= exact["balanced_accuracy"] - (k / pos + k / (n - pos)) / 2


def test_plans_use_no_python_udfs(spark, sf001):
    for plan in (MD.score_flights, MD.route_risk, FL.stage_counts):
        text = plan(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_fit_scans_train_once(spark, sf001):
    keyed = keyed_input(spark, sf001)
    plan = M.group_stats(train_rows(keyed))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def test_clean_filter_reaches_the_scan(spark, sf001):
    plan = FL.clean_filter(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(DEP_DELAY), IsNotNull(ARR_DELAY)" in plan


def test_approx_candidates_within_rank_bound_on_real_scores(spark, sf001, sf01):
    import bisect
    import math

    for data_dir in (sf001, sf01):
        scores = sorted(r[0] for r in MD.validation_scores(spark, data_dir).collect())
        n = len(scores)
        for r in MD.candidate_thresholds(spark, data_dir).collect():
            target = math.ceil(r["i"] * n / 40)
            first = bisect.bisect_left(scores, r["threshold"]) + 1
            last = bisect.bisect_right(scores, r["threshold"])
            assert last >= first, "a candidate is an observed score"
            gap = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
            assert gap <= 0.002 * n


def test_scoring_broadcasts_under_the_limit_and_shuffles_beyond(spark, sf001):
    keyed = keyed_input(spark, sf001)
    model = M.fit(train_rows(keyed))
    small = M.score(keyed, model)
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 12 and "SortMergeJoin" not in plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = M.score(keyed, model, max_broadcast_rows=0)
        plan = large._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        assert sorted(map(tuple, large.collect()), key=str) == sorted(map(tuple, small.collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_hot_airport_changes_nothing(spark, sf001):
    # Made-up skew: a third of the rows are moved to one origin airport.
    keyed = keyed_input(spark, sf001).withColumn(
        "ORIGIN", F.when(F.col("bucket") % 3 == 0, F.lit("HUB")).otherwise(F.col("ORIGIN"))
    )
    model = M.fit(train_rows(keyed))
    stats = M.weights_long(model).filter(F.col("feature") == "origin")
    hub = stats.filter(F.col("ORIGIN") == "HUB").count()
    assert hub == 1
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = M.score(keyed, model, max_broadcast_rows=0).select("SCORE").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    broadcast = M.score(keyed, model).select("SCORE").collect()
    assert sorted(r[0] for r in shuffled) == sorted(r[0] for r in broadcast)
