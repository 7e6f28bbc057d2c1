"""The yearly backtest against models fitted and tuned one year at a time."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators import backtest
from tarmac.operators import evaluate as E
from tarmac.operators import model as M
from tarmac.operators.prepare import add_features
from tarmac.plans import model as MD
from tarmac.plans.inputs import clean_input


@pytest.fixture(scope="module")
def flights(spark, sf001):
    return add_features(clean_input(spark, sf001)).withColumn(backtest.YEAR, F.year("FL_DATE")).cache()


def one_year(flights, year):
    date = F.col(backtest.YEAR)
    model = M.fit(flights.filter(date < year - 1))
    held = M.score(flights.filter(date == year - 1), model)
    best = E.best_threshold(E.validation_metrics(E.threshold_sweep(held, E.exact_candidates(held)))).first()
    test = M.score(flights.filter(date == year), model).select("SCORE", "IS_DELAYED").cache()
    metrics = E.holdout_metrics(E.confusion(E.predict(test, best.threshold))).first()
    late, on_time = (sorted(r.SCORE for r in test.filter(F.col("IS_DELAYED") == y).collect()) for y in (1, 0))
    pairs = sum((a > b + 1e-9) + (abs(a - b) <= 1e-9) / 2 for a in late for b in on_time)
    return model.prior.n, held.count(), test.count(), best.threshold, metrics.balanced_accuracy, pairs / (len(late) * len(on_time))


def test_backtest_equals_separate_models(spark, sf001, flights):
    rows = MD.yearly_backtest(spark, sf001).collect()
    assert [r.year for r in rows] == [2021, 2022, 2023]
    for r in (rows[0], rows[-1]):
        assert tuple(r)[1:] == pytest.approx(one_year(flights, r.year), abs=1e-6)


def test_later_flights_change_nothing(flights):
    before = backtest.yearly_backtest(flights.filter(F.col(backtest.YEAR) <= 2021)).collect()
    later = flights.withColumn("IS_DELAYED", F.when(F.col(backtest.YEAR) > 2021, 1 - F.col("IS_DELAYED")).otherwise(F.col("IS_DELAYED")))
    after = {r.year: r for r in backtest.yearly_backtest(later).collect()}
    assert [tuple(r) for r in before] == [tuple(after[r.year]) for r in before] != []


def test_years_that_cannot_be_tested(flights):
    # A gap of a year, and train years of one class.
    date = F.col(backtest.YEAR)
    assert backtest.yearly_backtest(flights.filter(date.isin(2019, 2021, 2023))).count() == 0
    assert backtest.yearly_backtest(flights.filter((date > 2019) | (F.col("IS_DELAYED") == 0)).filter(date < 2022)).count() == 0
