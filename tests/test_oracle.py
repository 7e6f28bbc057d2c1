"""Every plan with a DuckDB statement returns the same rows as that statement."""

import pytest

from tarmac.plans import files as PF
from tarmac.plans import flights as FL
from tarmac.plans import model as MD
from tarmac.plans import reports as RP
from tests.oracle import assert_matches

# (plan, statement, rows in a defined order)
ROW_PLANS = [
    (FL.clean_filter, FL.CLEAN_FILTER_SQL, False),
    (FL.delay_label, FL.DELAY_LABEL_SQL, False),
    (FL.delay_cause, FL.DELAY_CAUSE_SQL, False),
    (FL.flight_features, FL.FLIGHT_FEATURES_SQL, False),
    (FL.split_assign, FL.SPLIT_ASSIGN_SQL, False),
    (FL.stage_counts, FL.STAGE_COUNTS_SQL, True),
    (RP.delays_by_airline, RP.DELAYS_BY_AIRLINE_SQL, True),
    (RP.delays_by_route, RP.DELAYS_BY_ROUTE_SQL, False),
    (RP.top_routes, RP.TOP_ROUTES_SQL, True),
    (RP.route_delay_report_min_flights, RP.ROUTE_DELAY_REPORT_MIN_FLIGHTS_SQL, True),
    (RP.delays_by_month, RP.DELAYS_BY_MONTH_SQL, True),
    (RP.delays_by_cause, RP.DELAYS_BY_CAUSE_SQL, True),
    (RP.monthly_summary, RP.MONTHLY_SUMMARY_SQL, True),
    (RP.month_slice, RP.MONTH_SLICE_SQL, False),
    (RP.delay_minutes_by_cause, RP.DELAY_MINUTES_BY_CAUSE_SQL, True),
    (RP.airline_month_delays, RP.AIRLINE_MONTH_DELAYS_SQL, True),
    (RP.late_arrival_share, RP.LATE_ARRIVAL_SHARE_SQL, True),
    (RP.airline_reliability, RP.AIRLINE_RELIABILITY_SQL, True),
    (MD.airline_risk, MD.AIRLINE_RISK_SQL, True),
    (MD.route_risk, MD.ROUTE_RISK_SQL, False),
    (MD.hour_risk, MD.HOUR_RISK_SQL, True),
    (MD.month_risk, MD.MONTH_RISK_SQL, True),
    (MD.top_risk_airlines, MD.TOP_RISK_AIRLINES_SQL, True),
    (MD.top_risk_hours, MD.TOP_RISK_HOURS_SQL, True),
    (MD.hour_ranking, MD.HOUR_RANKING_SQL, True),
    (PF.clean_layer_roundtrip, PF.CLEAN_LAYER_ROUNDTRIP_SQL, False),
    (PF.curated_roundtrip, PF.CURATED_ROUNDTRIP_SQL, True),
    (PF.month_partitions, PF.MONTH_PARTITIONS_SQL, False),
    (PF.monthly_slices, PF.MONTHLY_SLICES_SQL, True),
]

MODEL_PLANS = [
    (MD.global_prior, MD.GLOBAL_PRIOR_SQL, True),
    (MD.log_odds_weights, MD.LOG_ODDS_WEIGHTS_SQL, False),
    (MD.airline_weights, MD.AIRLINE_WEIGHTS_SQL, False),
    (MD.route_month_weights, MD.ROUTE_MONTH_WEIGHTS_SQL, False),
    (MD.airline_dow_weights, MD.AIRLINE_DOW_WEIGHTS_SQL, False),
    (MD.dist_weights, MD.DIST_WEIGHTS_SQL, False),
    (MD.weight_lookup, MD.WEIGHT_LOOKUP_SQL, False),
    (MD.score_flights, MD.SCORE_FLIGHTS_SQL, False),
    (MD.exact_candidate_thresholds, MD.EXACT_CANDIDATE_THRESHOLDS_SQL, True),
    (MD.threshold_sweep, MD.THRESHOLD_SWEEP_SQL, True),
    (MD.validation_metrics, MD.VALIDATION_METRICS_SQL, True),
    (MD.best_threshold, MD.BEST_THRESHOLD_SQL, True),
    (MD.classify_flights, MD.CLASSIFY_FLIGHTS_SQL, False),
    (MD.confusion_matrix, MD.CONFUSION_MATRIX_SQL, True),
    (MD.holdout_metrics, MD.HOLDOUT_METRICS_SQL, True),
    (PF.keyed_train_evaluate, PF.KEYED_TRAIN_EVALUATE_SQL, True),
    (PF.publish_risk_profiles, PF.PUBLISH_RISK_PROFILES_SQL, True),
    (PF.published_table_scan, PF.PUBLISHED_TABLE_SCAN_SQL, False),
]


@pytest.mark.parametrize("plan,sql,ordered", ROW_PLANS, ids=[p.__name__ for p, _, _ in ROW_PLANS])
def test_row_plans_small(spark, sf001, plan, sql, ordered):
    assert_matches(plan(spark, sf001), sql, sf001, ordered)


@pytest.mark.parametrize("plan,sql,ordered", ROW_PLANS, ids=[p.__name__ for p, _, _ in ROW_PLANS])
def test_row_plans_odd_rows(spark, odd, plan, sql, ordered):
    assert_matches(plan(spark, odd), sql, odd, ordered)


@pytest.mark.parametrize("plan,sql,ordered", MODEL_PLANS, ids=[p.__name__ for p, _, _ in MODEL_PLANS])
def test_model_plans(spark, sf001, plan, sql, ordered):
    assert_matches(plan(spark, sf001), sql, sf001, ordered, tol=1e-9)


@pytest.mark.parametrize(
    "plan,sql,ordered",
    [(MD.score_flights, MD.SCORE_FLIGHTS_SQL, False), (PF.keyed_train_evaluate, PF.KEYED_TRAIN_EVALUATE_SQL, True)],
    ids=["score_flights", "keyed_train_evaluate"],
)
def test_model_plans_odd_rows(spark, odd, plan, sql, ordered):
    assert_matches(plan(spark, odd), sql, odd, ordered, tol=1e-9)


def test_reports_at_larger_scale(spark, sf01):
    assert_matches(RP.delays_by_airline(spark, sf01), RP.DELAYS_BY_AIRLINE_SQL, sf01, True)
    assert_matches(MD.route_risk(spark, sf01), MD.ROUTE_RISK_SQL, sf01, False)
    assert_matches(FL.stage_counts(spark, sf01), FL.STAGE_COUNTS_SQL, sf01, True)
