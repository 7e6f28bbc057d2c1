"""The load job, calibrated probabilities and the like-for-like comparison against plain computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators.calibrate import add_probability
from tarmac.operators.like_for_like import like_for_like
from tarmac.operators.prepare import clean_flights
from tarmac.operators.reports import delay_report_groups, reports_in_one, split_delay_reports
from tarmac.plans import jobs as J
from tarmac.schema import CLEAN_FLIGHTS
from tarmac.sources.layers import CLEAN, read_layer, write_layer
from tests.fixtures import edge_arrivals, edge_flights


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_late_flights_are_added_once(spark, workdir):
    # The lake has flights 1, 3 and 7 (which has no date); 1, 2, 4, 7 and the incomplete 101 and 103 arrive, some twice.
    lake = clean_flights(edge_flights(spark).filter("FL_NUMBER in (1, 3, 7)"))
    write_layer(lake.union(lake), workdir, CLEAN, J.CLEAN_TABLE)
    arrived = edge_arrivals(spark, {1, 2, 4, 7, 101, 103}).union(edge_arrivals(spark, {2, 7}, "2024-05-01 00:00:00"))
    found = J.load_arrivals(spark, arrived, workdir)
    clean = read_layer(spark, workdir, CLEAN, J.CLEAN_TABLE, CLEAN_FLIGHTS)
    assert sorted(r.FL_NUMBER for r in clean.collect()) == [1, 1, 2, 3, 3, 4, 7, 7]
    assert {r.FL_NUMBER: r.DELAY_CAUSE for r in clean.collect()}[2] == "Carrier"
    assert rows_of(found.drop("new_flights")) == rows_of(reports_in_one(split_delay_reports(delay_report_groups(clean))))
    new = {r.report: r.new for r in found.groupBy("report").agg(F.sum("new_flights").alias("new")).collect()}
    assert new == {"airline": 2, "route": 2, "month": 2, "cause": 2}
    before = rows_of(found.drop("new_flights"))  # read before the reports are replaced
    again = J.load_arrivals(spark, arrived, workdir)
    assert again.agg(F.sum("new_flights")).first()[0] == 0 and rows_of(again.drop("new_flights")) == before


def test_probabilities_rise_with_the_score(spark):
    random = np.random.default_rng(3)
    score = np.round(random.normal(size=600), 1)
    late = (random.random(600) < 1 / (1 + np.exp(-score))).astype(int)
    rows = spark.createDataFrame([(float(s), int(y)) for s, y in zip(score, late)], "SCORE double, IS_DELAYED int")
    # Pooling neighbours that fall, one score at a time.
    pools = []
    for s in np.unique(score):
        pools.append([late[score == s].sum(), (score == s).sum(), [s]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            a, b = pools.pop(), pools.pop()
            pools.append([a[0] + b[0], a[1] + b[1], b[2] + a[2]])
    at, value = zip(*((s, p / n) for p, n, scores in pools for s in scores))
    asked = [-9.0, *np.linspace(-2.5, 2.5, 77), 9.0]
    test = spark.createDataFrame([(float(s),) for s in asked], "SCORE double")
    got = {r.SCORE: r.DELAY_PROBABILITY for r in add_probability(test, rows).collect()}
    assert [got[s] for s in asked] == pytest.approx(np.interp(asked, at, value), abs=1e-9)
    assert add_probability(test, rows.limit(0)).filter("DELAY_PROBABILITY is not null").count() == 0


def test_like_for_like_equals_one_large_regression(spark):
    # Made-up flights: airline b flies mostly from the slow airport; some values are missing.
    random = np.random.default_rng(5)
    rows = []
    for i in range(800):
        airline = "ab"[i % 2] if i % 9 else None
        origin = "slow" if random.random() < (0.8 if airline == "b" else 0.2) else f"o{i % 5}"
        hour, month = (None if i % 31 == 0 else int(random.integers(5, 9))), int(random.integers(1, 4))
        delay = 20.0 * (origin == "slow") + 3.0 * (airline == "a") + month + float(np.round(random.normal() * 5))
        rows.append((airline, origin, f"d{i % 3}", hour, month, delay))
    flights = spark.createDataFrame(rows, "AIRLINE_CODE string, ORIGIN string, DEST string, DEP_HOUR int, FL_MONTH int, DEP_DELAY double")
    names = [[("a", r[0]), ("r", r[1:3]), ("h", r[3]), ("m", r[4])] for r in rows]
    number = {x: i + 1 for i, x in enumerate(dict.fromkeys(x for row in names for x in row))}
    x, y = np.zeros((len(rows), len(number) + 1)), np.array([r[5] for r in rows])
    x[:, 0] = 1
    for i, row in enumerate(names):
        x[i, [number[v] for v in row]] = 1
    effect = np.linalg.solve(x.T @ x + 50 * np.diag([0] + [1] * len(number)), x.T @ y)
    others = (x @ effect - np.array([effect[number["a", r[0]]] for r in rows])).mean()
    got = {r.AIRLINE_CODE: r for r in like_for_like(flights).collect()}
    assert set(got) == {None, "a", "b"}
    for airline, r in got.items():
        mine = [d for a, *_, d in rows if a == airline]
        assert (r.total_flights, r.avg_dep_delay) == (len(mine), pytest.approx(np.mean(mine)))
        assert r.adjusted_dep_delay == pytest.approx(others + effect[number["a", airline]], abs=1e-6)
    assert like_for_like(flights.limit(0)).count() == 0
