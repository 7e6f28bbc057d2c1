"""Missed connections and the live delay, against plain joins of flights with flights."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import evaluate as E
from tarmac.operators import model as M
from tarmac.operators.connections import missed_connections, sums_below
from tarmac.operators.live import LIVE, LIVE_FEATURES, with_live_delay
from tarmac.plans import files as PF
from tarmac.plans import model as MD
from tarmac.plans import reports as RP
from tarmac.plans.flights import KEYED_ROWS_SQL
from tarmac.plans.inputs import clean_input, keyed_input
from tests.oracle import assert_matches

COLUMNS = "FL_DATE date, ORIGIN string, DEST string, CRS_DEP_TIME int, CRS_ARR_TIME int, DEP_DELAY double, ARR_DELAY double"
DAY = dt.date(2023, 5, 1)

LIVE_BUCKET_SQL = f"""
WITH k AS (
  SELECT *, row_number() OVER () AS id, (FL_DATE - DATE '1970-01-01') * 1440 + CRS_DEP_TIME // 100 * 60 + CRS_DEP_TIME % 100 AS t
  FROM ({KEYED_ROWS_SQL})
)
SELECT FL_NUMBER, ORIGIN, t, CAST(trunc(avg(delay) / 10) AS INTEGER) AS LIVE_BUCKET FROM (
  SELECT a.id, a.FL_NUMBER, a.ORIGIN, a.t, b.DEP_DELAY AS delay
  FROM k a LEFT JOIN k b ON a.ORIGIN = b.ORIGIN AND b.t + b.DEP_DELAY BETWEEN a.t - 180 AND a.t - 60
) GROUP BY id, FL_NUMBER, ORIGIN, t
"""


def test_missed_connections_equal_a_join(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_matches(RP.missed_connections(spark, folder), RP.MISSED_CONNECTIONS_SQL, folder)


def test_connections_at_the_limits(spark):
    # Made up: one arrival in B at 23:30, onward flights around both limits and past midnight, and one back to A.
    arrival = (DAY, "A", "B", 2200, 2330, 0.0, 5.0)
    next_day = DAY + dt.timedelta(days=1)
    onward = [
        (DAY, "B", "C", 2359, 100, 0.0, 0.0),  # 29 minutes: no connection
        (DAY, "B", "C", 2400, 100, 4.0, 0.0),  # 30 minutes, 29 left: missed
        (next_day, "B", "C", 0, 100, 5.0, 0.0),  # the same minute, 30 left: reached
        (next_day, "B", "A", 10, 100, 0.0, 0.0),  # back to A: no connection
        (next_day, "B", "C", 330, None, 0.0, 0.0),  # 240 minutes: reached
        (next_day, "B", "C", 331, None, 0.0, 0.0),  # 241 minutes: no connection
        (None, "B", "C", 10, None, 0.0, 0.0),
    ]
    flights = spark.createDataFrame([arrival, *onward], COLUMNS)
    assert [tuple(r)[:3] for r in missed_connections(flights).collect()] == [("B", 3, 1)]
    assert missed_connections(flights.limit(0)).collect() == []


def test_sums_below_equal_plain_sums():
    random = np.random.default_rng(1)
    values, weights = random.integers(-50, 50, 300), random.integers(0, 4, 300)
    first, end, limits = random.integers(0, 150, 90), random.integers(150, 301, 90), random.integers(-60, 60, 90)
    plain = [weights[a:b][values[a:b] < x].sum() for a, b, x in zip(first, end, limits)]
    assert sums_below(values, weights, first, end, limits).tolist() == plain
    assert sums_below(values[:0], weights[:0], first * 0, end * 0, limits).tolist() == [0] * 90


def test_later_clocks_change_nothing(spark, sf001):
    flights = clean_input(spark, sf001)
    later = flights.withColumns({c: F.col(c) + 37 for c in ("DEP_DELAY", "ARR_DELAY")})
    before, after = (sorted(map(tuple, missed_connections(x).collect())) for x in (flights, later))
    assert before == after != []


def test_live_delay_equals_a_join(spark, sf01, odd):
    for folder in (sf01, odd):
        flights = with_live_delay(keyed_input(spark, folder))
        planned = F.expr("unix_date(FL_DATE) * 1440L + CRS_DEP_TIME div 100 * 60 + CRS_DEP_TIME % 100").alias("t")
        assert_matches(flights.select("FL_NUMBER", "ORIGIN", planned, LIVE), LIVE_BUCKET_SQL, folder)


def test_live_model_equals_separate_models(spark, sf01):
    base, live = MD.live_delay_model(spark, sf01).orderBy("model").collect()
    whole = PF.keyed_train_evaluate(spark, sf01).first()
    names = ("threshold", "balanced_accuracy", "precision", "recall")
    assert [base[c] for c in names] == pytest.approx([whole[c] for c in names], abs=1e-6)

    flights = with_live_delay(keyed_input(spark, sf01)).cache()
    fitted = M.fit(flights.filter("split = 'train'"), LIVE_FEATURES)
    val, test = (M.score(flights.filter(F.col("split") == s), fitted) for s in ("validation", "test"))
    threshold = E.chosen_threshold(E.best_threshold(E.validation_metrics(E.threshold_sweep(val, E.exact_candidates(val)))))
    metrics = E.holdout_metrics(E.confusion(E.predict(test, threshold))).first()
    assert [live[c] for c in names] == pytest.approx([threshold, *[metrics[c] for c in names[1:]]], abs=1e-6)
    assert live.live_flights == base.live_flights == test.filter(F.col(LIVE).isNotNull()).count() > 0
