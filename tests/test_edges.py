"""Cleaning, labels, features and monthly views on hand-made edge rows."""

from pyspark.sql import functions as F

from tarmac.operators import monthly as MO
from tarmac.operators import reports as R
from tarmac.operators.prepare import add_features, assign_split, clean_flights, stage_counts
from tests.fixtures import EDGE_EXPECTED, edge_flights


def test_cleaning_keeps_only_complete_rows(spark):
    clean = clean_flights(edge_flights(spark))
    assert sorted(r["FL_NUMBER"] for r in clean.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_labels_causes_and_features(spark):
    rows = add_features(clean_flights(edge_flights(spark))).collect()
    got = {
        r["FL_NUMBER"]: (r["IS_DELAYED"], r["DELAY_CAUSE"], r["DEP_HOUR"], r["FL_MONTH"], r["FL_DOW"], r["DIST_BUCKET"])
        for r in rows
    }
    assert got == EDGE_EXPECTED


def test_monthly_summary_drops_undated_rows(spark):
    summary = [tuple(r) for r in MO.monthly_summary(clean_flights(edge_flights(spark))).collect()]
    assert summary == [(1, 30.33, 28.33, 3), (2, 17.5, 32.5, 2), (12, 90.0, 85.0, 1)]


def test_month_report_keeps_a_null_month(spark):
    months = [tuple(r) for r in R.delays_by_month(clean_flights(edge_flights(spark))).collect()]
    assert months[0] == (None, 20.0, 1)
    assert [m for m, _, _ in months[1:]] == [1, 2, 12]


def test_month_slice_pools_years(spark):
    january = MO.month_slice(clean_flights(edge_flights(spark)), 1)
    assert sorted(r["FL_NUMBER"] for r in january.collect()) == [1, 2, 3]


def test_cause_report_and_na_code(spark):
    clean = clean_flights(edge_flights(spark))
    airlines = {r["AIRLINE_CODE"]: r for r in R.delays_by_airline(clean).collect()}
    assert "NA" in airlines and airlines["NA"]["total_flights"] == 2
    causes = {r["DELAY_CAUSE"]: r["total_flights"] for r in R.delays_by_cause(clean).collect()}
    assert causes == {"No Delay": 2, "Carrier": 1, "Weather": 1, "NAS": 1, "Security": 1, "Late Aircraft": 1}


def test_stage_counts_add_up(spark):
    counts = {r["stage"]: r["n_rows"] for r in stage_counts(edge_flights(spark)).collect()}
    assert counts["raw"] == 12 and counts["clean"] == 7
    assert counts["train"] + counts["validation"] + counts["test"] == counts["clean"]


def test_keyed_split_ignores_partitioning_and_order(spark):
    flights = edge_flights(spark)
    a = {r["FL_NUMBER"]: (r["bucket"], r["split"]) for r in assign_split(flights).collect()}
    shuffled = flights.repartition(5).orderBy(F.rand(7))
    b = {r["FL_NUMBER"]: (r["bucket"], r["split"]) for r in assign_split(shuffled).collect()}
    assert a == b


def test_repeated_rows_share_a_split(spark):
    flights = edge_flights(spark)
    doubled = flights.unionAll(flights)
    per_id = doubled.transform(assign_split).groupBy("FL_NUMBER").agg(F.countDistinct("split").alias("n"))
    assert per_id.filter(F.col("n") != 1).count() == 0
