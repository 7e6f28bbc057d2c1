"""Plans that write and read layers, run the jobs, publish tables and parse raw CSV lines.

Outputs go to a fresh folder under the session's shared work folder
(``spark.checkpoint.dir``); each plan returns what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators import model as M
from tarmac.operators import reports as R
from tarmac.operators.monthly import write_by_month
from tarmac.plans import jobs as J
from tarmac.plans import model as MD
from tarmac.plans.flights import LABELLED_ROWS_SQL
from tarmac.plans.inputs import clean_input, keyed_input, train_rows
from tarmac.plans.reports import DELAYS_BY_AIRLINE_SQL, MONTHLY_SUMMARY_SQL
from tarmac.sources import csv_files as C
from tarmac.sources.layers import CLEAN, CURATED, layer_path, read_layer, read_table, scratch_root, write_layer
from tarmac.sources.publish import TOP_RISK_AIRLINES_SQL, publish_to_catalog, read_catalog_table
from tarmac.sources.tables import read_csv_lines, read_flight_arrivals, table_path

# ---------------------------------------------------------------- layers


def write_clean_layer(spark: SparkSession, data_dir: str, root: str) -> str:
    """Replace ``root``'s clean layer with the clean, labelled flights of ``data_dir``."""
    return write_layer(clean_input(spark, data_dir), root, CLEAN, J.CLEAN_TABLE)


def clean_layer_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights written to the clean layer, replacing it, and read back whole with declared types."""
    root = scratch_root(spark, "clean-layer")
    write_clean_layer(spark, data_dir, root)
    return read_layer(spark, root, CLEAN, J.CLEAN_TABLE, S.CLEAN_FLIGHTS)


CLEAN_LAYER_ROUNDTRIP_SQL = LABELLED_ROWS_SQL


def curated_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airline delay report written to its curated folder, replacing it, and read back whole."""
    root = scratch_root(spark, "curated")
    write_layer(R.delays_by_airline(clean_input(spark, data_dir)), root, CURATED, "delays_by_airline")
    back = read_layer(spark, root, CURATED, "delays_by_airline")
    return back.orderBy(F.desc("avg_dep_delay_min"), F.asc("AIRLINE_CODE"))


CURATED_ROUNDTRIP_SQL = DELAYS_BY_AIRLINE_SQL


def month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights written one partition per month of year into an empty folder, read back whole."""
    path = layer_path(scratch_root(spark, "months"), CURATED, J.MONTHLY_FLIGHTS)
    write_by_month(clean_input(spark, data_dir), path)
    return read_table(spark, path, S.MONTH_PARTITIONED_FLIGHTS)


MONTH_PARTITIONS_SQL = f"""
SELECT *, CAST(month(FL_DATE) AS INTEGER) AS month FROM ({LABELLED_ROWS_SQL}) WHERE FL_DATE IS NOT NULL
"""

# ---------------------------------------------------------------- jobs


def clean_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job over ``data_dir``'s raw flights; returns the clean layer it wrote."""
    root = scratch_root(spark, "reports")
    J.run_reports(spark, table_path(data_dir, "flight_records"), root)
    return read_layer(spark, root, CLEAN, J.CLEAN_TABLE, S.CLEAN_FLIGHTS)


CLEAN_AND_REPORT_SQL = LABELLED_ROWS_SQL


def merge_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load job over a lake of ``data_dir``'s clean flights: adds the arrived flights it lacks and returns the new reports."""
    root = scratch_root(spark, "load")
    write_clean_layer(spark, data_dir, root)
    return J.load_arrivals(spark, read_flight_arrivals(spark, data_dir), root)


def monthly_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly job over the clean layer of ``data_dir``'s flights; returns the monthly summary."""
    root = scratch_root(spark, "monthly")
    write_clean_layer(spark, data_dir, root)
    return J.run_monthly(spark, root)


MONTHLY_SLICES_SQL = MONTHLY_SUMMARY_SQL


def train_tune_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model job with a random 70/15/15 split; returns the curated predictions of test rows."""
    root = scratch_root(spark, "model")
    write_clean_layer(spark, data_dir, root)
    J.run_model(spark, root, split="random")
    return read_layer(spark, root, CURATED, J.PREDICTIONS)


def keyed_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model job with the keyed split and exact candidates; returns its one-row evaluation."""
    root = scratch_root(spark, "model-keyed")
    write_clean_layer(spark, data_dir, root)
    J.run_model(spark, root, split="keyed", exact_candidates=True)
    return read_layer(spark, root, CURATED, J.MODEL_METRICS)


KEYED_TRAIN_EVALUATE_SQL = f"""
SELECT b.threshold, b.balanced_accuracy AS validation_balanced_accuracy,
       c.total, c.tp, c.fp, c.fn, c.tn,
       h.accuracy, h.baseline_accuracy, h.balanced_accuracy, h.precision, h.recall, h.f1
FROM ({MD.BEST_THRESHOLD_SQL}) b, ({MD.CONFUSION_MATRIX_SQL}) c, ({MD.HOLDOUT_METRICS_SQL}) h
"""

# ---------------------------------------------------------------- publishing


def train_profiles(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four keyed-train risk profiles from one grouping-sets scan of train rows."""
    return M.profiles_of(train_rows(keyed_input(spark, data_dir)))


def publish_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four risk profiles as tables, replacing them; the ten riskiest airlines read back."""
    publish_to_catalog(train_profiles(spark, data_dir), scratch_root(spark, "published"))
    return spark.sql(TOP_RISK_AIRLINES_SQL.format(table="airline_risk_profile"))


PUBLISH_RISK_PROFILES_SQL = MD.TOP_RISK_AIRLINES_SQL


def published_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hour risk profile as table hour_risk_profile and read the whole table back."""
    profile = train_profiles(spark, data_dir)["hour_risk_profile"]
    publish_to_catalog({"hour_risk_profile": profile}, scratch_root(spark, "published"))
    return read_catalog_table(spark, "hour_risk_profile")


PUBLISHED_TABLE_SCAN_SQL = MD.HOUR_RISK_SQL

# ---------------------------------------------------------------- raw CSV lines


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the valid raw CSV lines; invalid lines land in the quarantine partition."""
    rows, _ = C.ingest_lines(read_csv_lines(spark, data_dir), layer_path(scratch_root(spark, "csv"), "raw", "flights_ingested"))
    return rows


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines failing validation, as written to the quarantine partition and read back."""
    _, rejects = C.ingest_lines(read_csv_lines(spark, data_dir), layer_path(scratch_root(spark, "csv"), "raw", "flights_ingested"))
    return rejects
