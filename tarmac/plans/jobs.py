"""End-to-end jobs over a data root with ``raw/``, ``clean/`` and ``curated/`` layers.

* ``run_reports``  -- clean and label raw flights, replace the clean layer and
  the four curated delay reports;
* ``run_monthly``  -- summarise the clean layer per month of year and write
  each month's rows to its own partition;
* ``run_model``    -- split, fit the log-odds classifier, tune its threshold,
  evaluate it, replace the risk profiles, predictions and metrics;
* ``run_publish``  -- publish the four risk profiles as queryable tables.

Each job acts once per output. Intermediate results that several steps read (the
fitted statistics, held-out scores) are written once under the shared work
folder and stay there for the operator's retention rule to remove.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators import evaluate as E
from tarmac.operators import model as M
from tarmac.operators.monthly import monthly_summary, write_by_month
from tarmac.operators.prepare import add_features, assign_split, clean_flights, random_split, row_draw
from tarmac.operators.reports import REPORT_KEYS, RISK_PROFILES, delay_report_groups, ordered_profile, reports_in_one, split_delay_reports
from tarmac.schema import FLIGHT_COLUMNS
from tarmac.sources.csv_files import ingest_lines, read_line_files
from tarmac.sources.layers import CLEAN, CURATED, RAW, layer_path, materialize, read_layer, read_table, write_layer
from tarmac.sources.publish import TOP_RISK_AIRLINES_SQL, TOP_RISK_HOURS_SQL, publish_to_catalog, read_catalog_table

log = logging.getLogger(__name__)

INGESTED_FLIGHTS = "flights_ingested"
CLEAN_TABLE = "flights_clean"
PREDICTIONS = "predictions"
MODEL_METRICS = "model_metrics"
SAVED_MODEL = "delay_model"
MONTHLY_FLIGHTS = "monthly_flights"
MONTHLY_SUMMARY = "monthly_summary"

# Schemas of the curated risk profiles, as the model job writes them.
PROFILE_SCHEMAS = {
    "airline_risk_profile": "AIRLINE_CODE string, airline_avg_delay double, airline_delay_rate double",
    "route_risk_profile": "ORIGIN string, DEST string, route_avg_delay double, route_delay_rate double",
    "hour_risk_profile": "DEP_HOUR int, hour_avg_delay double, hour_delay_rate double",
    "month_risk_profile": "FL_MONTH int, month_avg_delay double, month_delay_rate double",
}

# Columns of the curated predictions table, in order.
PREDICTION_COLUMNS = (
    "AIRLINE_CODE",
    "ORIGIN",
    "DEST",
    "FL_MONTH",
    "DEP_HOUR",
    "DISTANCE",
    "SCORE",
    "IS_DELAYED",
    "PREDICTED_DELAY",
)


REPORT_SCHEMAS = {
    "delays_by_airline": "AIRLINE_CODE string, avg_dep_delay_min double, avg_arr_delay_min double, total_flights bigint",
    "delays_by_route": "ORIGIN string, DEST string, avg_delay_min double, total_flights bigint",
    "delays_by_month": "month int, avg_delay_min double, total_flights bigint",
    "delays_by_cause": "DELAY_CAUSE string, total_flights bigint, avg_delay_min double",
}


@dataclass
class ReportRun:
    clean_path: str
    report_paths: dict[str, str]
    raw_rows: int
    clean_rows: int


def write_reports(clean: DataFrame, root: str, fmt: str = "parquet") -> tuple[dict[str, str], int]:
    """Replace the four curated delay reports by those of ``clean``; returns their paths and the clean rows."""
    groups = delay_report_groups(clean).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports = split_delay_reports(groups)
        paths = {name: write_layer(df.coalesce(1), root, CURATED, name, fmt) for name, df in reports.items()}
        cause_totals = reports["delays_by_cause"].agg(F.sum("total_flights")).first()[0]
    finally:
        groups.unpersist()
    return paths, int(cause_totals or 0)


def run_reports(spark: SparkSession, raw_path: str, root: str, raw_format: str = "parquet", fmt: str = "parquet") -> ReportRun:
    """Batch job: raw flights to the clean layer and four curated reports.

    Reads the raw flights with the declared schema; raw CSV files go through
    the validated ingest, which leaves typed rows and rejected lines in
    ``raw/flights_ingested``. Then it drops rows missing a
    required field, labels delay and cause, replaces the clean layer, then
    replaces ``delays_by_airline``, ``delays_by_route`` (top ten),
    ``delays_by_month`` and ``delays_by_cause``. All four reports come from
    one grouping-sets aggregate of the written clean layer.
    """
    if raw_format == "csv":
        rows, _ = ingest_lines(read_line_files(spark, raw_path), layer_path(root, RAW, INGESTED_FLIGHTS))
        raw = rows.select(*S.FLIGHT_RECORDS.fieldNames())
    else:
        raw = read_table(spark, raw_path, S.FLIGHT_RECORDS, raw_format)
    raw_rows = raw.count()
    clean_path = write_layer(clean_flights(raw), root, CLEAN, CLEAN_TABLE, fmt)
    clean = read_layer(spark, root, CLEAN, CLEAN_TABLE, S.CLEAN_FLIGHTS, fmt)
    paths, clean_rows = write_reports(clean, root, fmt)
    log.info("raw rows: %d, clean rows: %d", raw_rows, clean_rows)
    return ReportRun(clean_path, paths, raw_rows, clean_rows)


def read_reports(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The four curated delay reports in one table."""
    return reports_in_one({name: read_layer(spark, root, CURATED, name, schema, fmt) for name, schema in REPORT_SCHEMAS.items()})


def load_arrivals(spark: SparkSession, arrivals: DataFrame, root: str) -> DataFrame:
    """Load job: add arrived flights that the clean layer lacks, each once, and bring the reports up to date.

    Flights are equal if all columns that arrivals have of them are, NULLs included. The new rows are worked
    out and written aside before they are appended, so loading the same arrivals again, also after a failure, adds
    nothing twice. Returns ``read_reports`` with new_flights: how many of total_flights are new.
    """
    clean = read_layer(spark, root, CLEAN, CLEAN_TABLE, S.CLEAN_FLIGHTS)
    arrived = clean_flights(arrivals.select(*FLIGHT_COLUMNS)).dropDuplicates(list(FLIGHT_COLUMNS))
    held = clean.select(*FLIGHT_COLUMNS).distinct()
    same = [arrived[c].eqNullSafe(held[c]) for c in FLIGHT_COLUMNS]
    new = arrived.join(held, same, "left_anti")
    lacking = [F.lit(None).cast(f.dataType).alias(f.name) for f in S.CLEAN_FLIGHTS.fields if f.name not in new.columns]
    new = materialize(new.select("*", *lacking).select(*S.CLEAN_FLIGHTS.fieldNames()), "new-flights")
    new.write.mode("append").parquet(layer_path(root, CLEAN, CLEAN_TABLE))
    write_reports(read_layer(spark, root, CLEAN, CLEAN_TABLE, S.CLEAN_FLIGHTS), root)

    reports, added = read_reports(spark, root), reports_in_one(split_delay_reports(delay_report_groups(new), top=None))
    keys = ["report", *REPORT_KEYS]
    added = added.select(*keys, F.col("total_flights").alias("new_flights")).alias("added")
    joined = reports.alias("all").join(added, [F.col(f"all.{c}").eqNullSafe(F.col(f"added.{c}")) for c in keys], "left")
    return joined.select("all.*", F.coalesce("new_flights", F.lit(0)).cast("bigint").alias("new_flights"))


def run_monthly(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Monthly job: per-month summary of the clean layer and one partition of rows per month.

    The summary is one aggregate; the rows go to
    ``curated/monthly_flights/month=<m>/``, replacing only the months present.
    Returns the summary as written to
    ``curated/monthly_summary``.
    """
    clean = read_layer(spark, root, CLEAN, CLEAN_TABLE, S.CLEAN_FLIGHTS, fmt)
    write_by_month(clean, layer_path(root, CURATED, MONTHLY_FLIGHTS), fmt)
    summary = monthly_summary(clean)
    write_layer(summary.coalesce(1), root, CURATED, MONTHLY_SUMMARY, fmt)
    return read_layer(spark, root, CURATED, MONTHLY_SUMMARY, summary.schema, fmt).orderBy("month")


@dataclass
class ModelRun:
    model: M.LogOddsModel
    threshold: float
    validation_balanced_accuracy: float
    evaluation: dict[str, float] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)


def model_input(clean: DataFrame, split: str = "random", seed: int = 42) -> DataFrame:
    """Clean rows with the four features and a ``split`` column (``random`` or ``keyed``).

    The random split needs ``clean`` to be a scan of Parquet files, by which it knows a row again.
    """
    if split == "keyed":
        return assign_split(add_features(clean), seed=seed)
    if split == "random":
        return random_split(add_features(clean.withColumn("row_draw", row_draw(seed))), seed=seed, draw="row_draw")
    raise ValueError(f"unknown split {split!r}; use 'random' or 'keyed'")


def tune(validation_scores: DataFrame, exact: bool) -> DataFrame:
    """``best_threshold`` row over validation scores, with exact or approximate candidates."""
    cands = E.exact_candidates(validation_scores) if exact else E.approx_candidates(validation_scores)
    return E.best_threshold(E.validation_metrics(E.threshold_sweep(validation_scores, cands)))


def evaluation_row(predicted: DataFrame, threshold: float, validation_balanced_accuracy: float) -> DataFrame:
    """One row: the threshold, its validation balanced accuracy, the test confusion matrix and metrics."""
    matrix = E.confusion(predicted).select(
        F.lit(float(threshold)).alias("threshold"),
        F.lit(float(validation_balanced_accuracy)).alias("validation_balanced_accuracy"),
        "total",
        "tp",
        "fp",
        "fn",
        "tn",
    )
    return E.holdout_metrics(matrix, keep=tuple(matrix.columns))


def run_model(
    spark: SparkSession,
    root: str,
    split: str = "random",
    exact_candidates: bool = False,
    seed: int = 42,
    fmt: str = "parquet",
) -> ModelRun:
    """Model job: fit on train, tune on validation, evaluate on test, replace curated outputs.

    Writes the four risk profiles, ``predictions`` (test rows), ``model_metrics`` (one row) and the
    model itself, for scoring later flights, to the curated layer. The clean layer is
    scanned twice and never copied: once to fit on train rows, once to
    score every held-out row, whose narrow scores are written once and then
    serve both tuning (validation) and prediction (test). The keyed split is
    a hash of each flight and the random split one of each row's place in its
    file, so the three sets stay disjoint however the scans are planned. CSV
    rows have no such place and are first copied to Parquet for it.
    """
    clean = read_layer(spark, root, CLEAN, CLEAN_TABLE, S.CLEAN_FLIGHTS, fmt)
    if fmt != "parquet" and split == "random":
        clean = materialize(clean, "model-rows")
    needed = list(dict.fromkeys([*M.KEY_COLUMNS, "DISTANCE", "DEP_DELAY", "IS_DELAYED", "split"]))
    data = model_input(clean, split, seed).select(*needed)

    model = M.fit(data.filter(F.col("split") == "train"))
    paths = {}
    for name, profile in M.risk_profiles(model).items():
        paths[name] = write_layer(ordered_profile(profile, name).coalesce(1), root, CURATED, name, fmt)

    # Score every held-out row once; validation tunes, test is predicted.
    held = M.score(data.filter(F.col("split") != "train"), model)
    held = materialize(held.select(*PREDICTION_COLUMNS[:-1], "split"), "heldout-scores")
    val = held.filter(F.col("split") == "validation").select("SCORE", "IS_DELAYED")
    best = tune(val, exact_candidates).first()
    threshold, val_bal = float(best["threshold"]), float(best["balanced_accuracy"])

    paths[SAVED_MODEL] = layer_path(root, CURATED, SAVED_MODEL)
    M.save_model(model, threshold, paths[SAVED_MODEL])

    test = held.filter(F.col("split") == "test")
    predicted = E.predict(test, threshold).select(*PREDICTION_COLUMNS)
    paths[PREDICTIONS] = write_layer(predicted, root, CURATED, PREDICTIONS, fmt)
    preds = read_layer(spark, root, CURATED, PREDICTIONS, predicted.schema, fmt)
    evaluation = evaluation_row(preds, threshold, val_bal)
    paths[MODEL_METRICS] = write_layer(evaluation.coalesce(1), root, CURATED, MODEL_METRICS, fmt)
    row = read_layer(spark, root, CURATED, MODEL_METRICS, evaluation.schema, fmt).first().asDict()
    log.info("threshold %.6f, test metrics %s", threshold, row)
    return ModelRun(model, threshold, val_bal, row, paths)


def run_publish(spark: SparkSession, root: str, location_root: str, fmt: str = "parquet") -> DataFrame:
    """Loader: publish the four curated risk profiles as catalog tables, then the ten riskiest airlines.

    Each profile is read whole (every part file) and replaces the table of
    the same name; the result is queried back from the published table.
    """
    profiles = {name: read_layer(spark, root, CURATED, name, PROFILE_SCHEMAS[name], fmt) for name in RISK_PROFILES}
    publish_to_catalog(profiles, location_root)
    return spark.sql(TOP_RISK_AIRLINES_SQL.format(table="airline_risk_profile"))


def published_rankings(spark: SparkSession) -> DataFrame:
    """The ten riskiest airlines and departure hours from the published tables, with their place from 1.

    Columns: ranking (airline or hour), place, AIRLINE_CODE, DEP_HOUR, avg_delay and delay_rate.
    """
    parts = []
    for ranking, code, hour, top in (
        ("airline", "AIRLINE_CODE", "CAST(NULL AS INT)", TOP_RISK_AIRLINES_SQL.format(table="airline_risk_profile")),
        ("hour", "CAST(NULL AS STRING)", "DEP_HOUR", TOP_RISK_HOURS_SQL.format(table="hour_risk_profile")),
    ):
        key = "AIRLINE_CODE" if ranking == "airline" else "DEP_HOUR"
        place = f"CAST(row_number() OVER (ORDER BY {ranking}_delay_rate DESC, {key} ASC NULLS FIRST) AS INT)"
        parts.append(
            f"SELECT '{ranking}' AS ranking, {place} AS place, {code} AS AIRLINE_CODE, {hour} AS DEP_HOUR, "
            f"{ranking}_avg_delay AS avg_delay, {ranking}_delay_rate AS delay_rate FROM ({top})"
        )
    return spark.sql(" UNION ALL ".join(parts)).orderBy("ranking", "place")


def run_lake(
    spark: SparkSession, raw_path: str, root: str, location_root: str, raw_format: str = "parquet", fmt: str = "parquet", split: str = "keyed"
) -> DataFrame:
    """All jobs in turn, from raw flights to published tables; returns ``published_rankings``."""
    run_reports(spark, raw_path, root, raw_format, fmt)
    run_monthly(spark, root, fmt)
    run_model(spark, root, split, exact_candidates=True, fmt=fmt)
    run_publish(spark, root, location_root, fmt)
    return published_rankings(spark)


def published_top_hours(spark: SparkSession, table: str = "hour_risk_profile") -> DataFrame:
    """The ten departure hours with the highest delay rate, queried from the published hour profile."""
    return spark.sql(TOP_RISK_HOURS_SQL.format(table=table))


def published(spark: SparkSession, name: str) -> DataFrame:
    """A published table, read back whole."""
    return read_catalog_table(spark, name)


__all__ = [
    "ModelRun",
    "ReportRun",
    "evaluation_row",
    "load_arrivals",
    "model_input",
    "published",
    "published_rankings",
    "read_reports",
    "run_lake",
    "run_model",
    "run_monthly",
    "run_publish",
    "run_reports",
    "tune",
]
