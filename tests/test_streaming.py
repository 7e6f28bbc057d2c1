"""Streaming jobs over landing files equal the batch result, across stops and restarts."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarmac.operators import model as M
from tarmac.operators.evaluate import predict
from tarmac.operators.monthly import monthly_summary
from tarmac.operators.prepare import add_features, clean_flights
from tarmac.schema import FLIGHT_ARRIVALS
from tarmac.streaming.monthly import arrivals_stream, publish_summary, start_month_partitions, start_monthly_summary
from tarmac.streaming.distinct import FLIGHT_COLUMNS, count_deliveries, read_distinct_flights, start_distinct_flights
from tarmac.streaming.scoring import SCORED_COLUMNS, start_scoring
from tests.fixtures import edge_arrivals, edge_flights

# Deliveries of the edge flights: two January rows, then the rest, then a late January row.
DELIVERIES = [{1, 2}, {4, 5, 6, 7, 101, 102}, {3}]


def deliver_and_run(spark, workdir, start):
    landing, output, checkpoint = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/ck"
    for ids in DELIVERIES:
        edge_arrivals(spark, ids).write.mode("append").parquet(landing)
        start(arrivals_stream(spark, landing, 1), output, checkpoint).awaitTermination()
    # A restart with nothing new must change nothing.
    start(arrivals_stream(spark, landing, 1), output, checkpoint).awaitTermination()
    return output


def read_summary(spark, output):
    return spark.read.parquet(output).select("month", "avg_dep_delay", "avg_arr_delay", "total_flights").orderBy("month").collect()


def test_failed_publish_keeps_the_last_summary(spark, workdir):
    summary = monthly_summary(clean_flights(edge_flights(spark)))
    publish_summary(summary, f"{workdir}/out")
    before = read_summary(spark, f"{workdir}/out")
    broken = summary.withColumn("total_flights", F.expr("if(month = 12, raise_error('stopped'), total_flights)").cast("bigint"))
    with pytest.raises(Exception, match="stopped"):
        publish_summary(broken, f"{workdir}/out")
    assert read_summary(spark, f"{workdir}/out") == before


def test_stream_summary_equals_batch(spark, workdir):
    output = deliver_and_run(spark, workdir, start_monthly_summary)
    got = [tuple(r) for r in read_summary(spark, output)]
    want = [tuple(r) for r in monthly_summary(clean_flights(edge_flights(spark))).collect()]
    assert got == want == [(1, 30.33, 28.33, 3), (2, 17.5, 32.5, 2), (12, 90.0, 85.0, 1)]


def test_stream_partitions_land_every_row_once(spark, workdir):
    output = deliver_and_run(spark, workdir, start_month_partitions)
    back = spark.read.parquet(output)
    assert sorted(r["FL_NUMBER"] for r in back.collect()) == [1, 2, 3, 4, 5, 6]
    assert {r["FL_NUMBER"]: r["month"] for r in back.collect()} == {1: 1, 2: 1, 3: 1, 4: 2, 5: 2, 6: 12}
    assert {r["FL_NUMBER"]: r["DELAY_CAUSE"] for r in back.collect()}[2] == "Carrier"
    assert set(back.columns) == set(FLIGHT_ARRIVALS.fieldNames()) | {"IS_DELAYED", "DELAY_CAUSE", "month"}


def test_month_files_follow_the_batch(spark, workdir):
    rows = edge_arrivals(spark, {1}).crossJoin(spark.range(40_000)).withColumn("FL_NUMBER", F.xxhash64("id")).drop("id")
    rows.repartition(8).write.parquet(f"{workdir}/landing")
    edge_arrivals(spark, {1, 4}).write.parquet(f"{workdir}/small")
    sizes = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize")
    for size in sizes:
        spark.conf.set(size, "16k")
    try:
        start_month_partitions(arrivals_stream(spark, f"{workdir}/landing"), f"{workdir}/out", f"{workdir}/ck").awaitTermination()
    finally:
        for size in sizes:
            spark.conf.unset(size)
    start_month_partitions(arrivals_stream(spark, f"{workdir}/small"), f"{workdir}/few", f"{workdir}/ck2").awaitTermination()
    assert len(list(Path(workdir, "out", "month=1").glob("*.parquet"))) > 4
    assert len(list(Path(workdir, "few").glob("*/*.parquet"))) == 2


def distinct(df):
    return sorted((tuple(r[c] for c in (*FLIGHT_COLUMNS, "first_arrived_at", "deliveries")) for r in df.collect()), key=str)


def test_distinct_flights_over_repeats_and_restarts(spark, workdir):
    landing, output, checkpoint = (f"{workdir}/{x}" for x in ("landing", "out", "ck"))
    # Flight 7 lacks a date, 105 a code; 2 comes twice in one file and again later, 7 and 105 again in older files.
    sent = [({1, 2, 7, 105}, "2024-03-05"), ({2}, "2024-03-05"), ({2, 3, 7}, "2024-03-09"), ({1, 105}, "2024-02-01")]
    for ids, day in sent:
        edge_arrivals(spark, ids, f"{day} 10:00:00").coalesce(1).write.mode("append").parquet(landing)
        start_distinct_flights(arrivals_stream(spark, landing, 1), output, checkpoint).awaitTermination()
    want = distinct(count_deliveries(spark.read.parquet(landing)))
    assert distinct(read_distinct_flights(spark, output)) == want
    assert sorted(r[-1] for r in want) == [1, 2, 2, 2, 3]

    # A batch whose end was not recorded is done again, and counts once.
    done = sorted((p for p in Path(checkpoint, "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    for record in (done[-1], done[-1].with_name(f".{done[-1].name}.crc")):
        os.remove(record)
    start_distinct_flights(arrivals_stream(spark, landing, 1), output, checkpoint).awaitTermination()
    assert distinct(read_distinct_flights(spark, output)) == want


def test_saved_model_scores_a_stream_as_a_table(spark, workdir):
    model = M.fit(add_features(clean_flights(edge_flights(spark))))
    threshold = model.prior.prior_lo
    M.save_model(model, threshold, f"{workdir}/model")
    output = deliver_and_run(spark, workdir, lambda *x: start_scoring(x[0], f"{workdir}/model", *x[1:]))
    got = sorted(map(tuple, spark.read.parquet(output).select(*SCORED_COLUMNS).collect()), key=str)
    arrived = spark.read.parquet(f"{workdir}/landing")
    want = predict(M.score(add_features(arrived), model), threshold).select(*SCORED_COLUMNS)
    assert got == sorted(map(tuple, want.collect()), key=str) and len(got) == 9
    assert {r[-1] for r in got} == {0, 1}
    # What a flight turned out to be has no part in its score.
    later = arrived.withColumns({c: F.lit(None).cast("double") for c in ("DEP_DELAY", "ARR_DELAY", "DELAY_DUE_CARRIER")})
    assert sorted(map(tuple, predict(M.score(add_features(later), model), threshold).select(*SCORED_COLUMNS).collect()), key=str) == got
