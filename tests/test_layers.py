"""Writing and reading layers: lossless values, whole folders, replacement."""

from pathlib import Path

from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators.monthly import write_by_month
from tarmac.operators.prepare import clean_flights
from tarmac.plans import jobs as J
from tarmac.sources.layers import CLEAN, CURATED, layer_path, read_layer, read_table, write_layer, write_table
from tarmac.sources.tables import read_flight_records, table_path
from tests.fixtures import edge_flights


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_clean_layer_round_trip_is_exact_and_replaces(spark, odd, workdir):
    clean = clean_flights(read_flight_records(spark, odd))
    for _ in range(2):
        write_layer(clean, workdir, CLEAN, J.CLEAN_TABLE)
    back = read_layer(spark, workdir, CLEAN, J.CLEAN_TABLE, S.CLEAN_FLIGHTS)
    assert back.schema == S.CLEAN_FLIGHTS
    assert rows_of(back) == rows_of(clean)


def test_csv_layer_keeps_spaces_na_and_null(spark, workdir):
    # Made-up codes: padded, the text NA, an empty string and a NULL.
    df = spark.createDataFrame([(" AA ", 1.0), ("NA", 2.0), ("", 3.0), (None, 4.0)], "AIRLINE_CODE string, v double")
    path = f"{workdir}/csv_table"
    write_table(df, path, fmt="csv")
    back = read_table(spark, path, df.schema, fmt="csv")
    assert rows_of(back) == rows_of(df)


def test_month_partitions_replace_only_months_present(spark, workdir):
    clean = clean_flights(edge_flights(spark))
    path = layer_path(workdir, CURATED, J.MONTHLY_FLIGHTS)
    write_by_month(clean, path)
    first = read_table(spark, path, S.MONTH_PARTITIONED_FLIGHTS).collect()
    assert sorted({r["month"] for r in first}) == [1, 2, 12]
    # Rewrite January only, with one changed row: February and December stay.
    january = clean.filter(F.month("FL_DATE") == 1).withColumn("DEP_DELAY", F.lit(0.0))
    write_by_month(january, path)
    second = read_table(spark, path, S.MONTH_PARTITIONED_FLIGHTS)
    assert second.filter(F.col("month") == 1).agg(F.max("DEP_DELAY")).first()[0] == 0.0
    others = sorted((tuple(r) for r in first if r["month"] != 1), key=str)
    assert rows_of(second.filter(F.col("month") != 1)) == others
    assert second.count() == len(first)


def test_batch_job_writes_clean_layer_and_reports(spark, sf001, workdir):
    run = J.run_reports(spark, table_path(sf001, "flight_records"), workdir)
    again = J.run_reports(spark, table_path(sf001, "flight_records"), workdir)
    assert (run.raw_rows, run.clean_rows) == (again.raw_rows, again.clean_rows)
    clean = read_layer(spark, workdir, CLEAN, J.CLEAN_TABLE, S.CLEAN_FLIGHTS)
    assert clean.count() == run.clean_rows
    routes = read_layer(spark, workdir, CURATED, "delays_by_route")
    assert routes.count() == min(10, clean.select("ORIGIN", "DEST").distinct().count())
    for name in ("delays_by_airline", "delays_by_month", "delays_by_cause"):
        assert read_layer(spark, workdir, CURATED, name).count() > 0


def test_model_job_random_split(spark, sf01, workdir):
    clean = clean_flights(read_flight_records(spark, sf01))
    write_layer(clean, workdir, CLEAN, J.CLEAN_TABLE)
    run = J.run_model(spark, workdir, split="random")
    preds = read_layer(spark, workdir, CURATED, J.PREDICTIONS)
    n_clean, n_test = clean.count(), preds.count()
    assert 0.13 <= n_test / n_clean <= 0.17
    assert list(preds.columns) == list(J.PREDICTION_COLUMNS)
    row = preds.agg(
        F.count_if((F.col("IS_DELAYED") == 1) & (F.col("PREDICTED_DELAY") == 1)).alias("tp"),
        F.count_if(F.col("IS_DELAYED") == 1).alias("p"),
        F.count_if((F.col("IS_DELAYED") == 0) & (F.col("PREDICTED_DELAY") == 0)).alias("tn"),
        F.count_if(F.col("IS_DELAYED") == 0).alias("n"),
    ).first()
    assert (row["tp"] / row["p"] + row["tn"] / row["n"]) / 2 >= 0.55
    for name in ("airline_risk_profile", "route_risk_profile", "hour_risk_profile", "month_risk_profile", J.MODEL_METRICS):
        assert read_layer(spark, workdir, CURATED, name).count() > 0
    assert run.evaluation["total"] == n_test


def test_publish_profiles_and_query_them(spark, sf001, workdir):
    clean = clean_flights(read_flight_records(spark, sf001))
    write_layer(clean, workdir, CLEAN, J.CLEAN_TABLE)
    J.run_model(spark, workdir, split="keyed", exact_candidates=True)
    top = J.run_publish(spark, workdir, f"{workdir}/published").collect()
    airlines = read_layer(spark, workdir, CURATED, "airline_risk_profile").collect()
    want = sorted(airlines, key=lambda r: (-r["airline_delay_rate"], r["AIRLINE_CODE"]))[:10]
    assert [tuple(r) for r in top] == [tuple(r) for r in want]
    hours = J.published(spark, "hour_risk_profile").collect()
    assert len(hours) == read_layer(spark, workdir, CURATED, "hour_risk_profile").count()
    top_hours = J.published_top_hours(spark).collect()
    want_hours = sorted(hours, key=lambda r: (-r["hour_delay_rate"], r["DEP_HOUR"] if r["DEP_HOUR"] is not None else -1))[:10]
    assert [tuple(r) for r in top_hours] == [tuple(r) for r in want_hours]


def test_jobs_with_csv_layers_equal_parquet_layers(spark, odd, workdir):
    raw = table_path(odd, "flight_records")
    as_parquet = J.run_reports(spark, raw, f"{workdir}/pq")
    as_csv = J.run_reports(spark, raw, f"{workdir}/csv", fmt="csv")
    assert (as_parquet.raw_rows, as_parquet.clean_rows) == (as_csv.raw_rows, as_csv.clean_rows)
    a = read_layer(spark, f"{workdir}/pq", CLEAN, J.CLEAN_TABLE, S.CLEAN_FLIGHTS)
    b = read_layer(spark, f"{workdir}/csv", CLEAN, J.CLEAN_TABLE, S.CLEAN_FLIGHTS, fmt="csv")
    assert rows_of(a) == rows_of(b)
    for name in ("delays_by_airline", "delays_by_month", "delays_by_cause", "delays_by_route"):
        pq_report = read_layer(spark, f"{workdir}/pq", CURATED, name)
        csv_report = read_layer(spark, f"{workdir}/csv", CURATED, name, pq_report.schema, fmt="csv")
        assert rows_of(pq_report) == rows_of(csv_report)
    summary_pq = J.run_monthly(spark, f"{workdir}/pq").collect()
    summary_csv = J.run_monthly(spark, f"{workdir}/csv", fmt="csv").collect()
    assert [tuple(r) for r in summary_pq] == [tuple(r) for r in summary_csv]


def test_busy_month_is_split_over_files(spark, sf01, workdir):
    clean = clean_flights(read_flight_records(spark, sf01))
    busy = clean.repartition(12).withColumn("FL_DATE", F.when(F.col("FL_NUMBER") % 3 == 0, F.lit("2020-01-05").cast("date")).otherwise(F.col("FL_DATE")))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "128k")
    try:
        write_by_month(busy, workdir)
    finally:
        spark.conf.set(size, before)
    files = {p.name: len(list(p.glob("part-*"))) for p in Path(workdir).glob("month=*")}
    assert files["month=1"] > 2 and sum(files.values()) < 12 * 12
    assert read_table(spark, workdir, S.MONTH_PARTITIONED_FLIGHTS).count() == busy.filter("FL_DATE is not null").count()


def test_random_split_holds_when_scans_are_cut_differently(spark, sf01, workdir):
    write_layer(clean_flights(read_flight_records(spark, sf01)).repartition(3), workdir, CLEAN, J.CLEAN_TABLE)
    sets, setting = [], "spark.sql.files.minPartitionNum"
    for splits in ("1", "40"):
        spark.conf.set(setting, splits)
        clean = read_layer(spark, workdir, CLEAN, J.CLEAN_TABLE, S.CLEAN_FLIGHTS)
        place = F.struct("_metadata.file_path", "_metadata.row_index")
        split = J.model_input(clean.withColumn("place", place), "random")
        sets.append({tuple(r["place"]): r["split"] for r in split.select("place", "split").collect()})
    spark.conf.unset(setting)
    assert sets[0] == sets[1] and len(sets[0]) == clean.count()


def test_scratch_outputs_live_under_the_shared_folder(spark):
    from tarmac.sources.layers import materialize, scratch_root, shared_dir

    root = shared_dir(spark)
    assert scratch_root(spark, "probe").startswith(root + "/")
    copy = materialize(spark.range(5), "probe")
    def local(path):
        return "/" + path.replace("file:", "").lstrip("/")

    assert all(local(f).startswith(local(root)) for f in copy.inputFiles())
    assert sorted(r[0] for r in copy.collect()) == [0, 1, 2, 3, 4]
