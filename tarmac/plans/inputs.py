"""Inputs shared by the query plans: clean flights, model input and fitted models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import model as M
from tarmac.operators.prepare import add_features, assign_split, clean_flights
from tarmac.sources.tables import read_flight_records


def clean_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, labelled flights of ``data_dir``'s flight_records."""
    return clean_flights(read_flight_records(spark, data_dir))


def keyed_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights with model features, hash ``bucket`` and keyed ``split``."""
    return assign_split(add_features(clean_input(spark, data_dir)))


def train_rows(keyed: DataFrame) -> DataFrame:
    return keyed.filter(F.col("split") == F.lit("train"))


def keyed_model(
    spark: SparkSession, data_dir: str, features: Mapping[str, Sequence[str]] = M.FEATURES
) -> tuple[DataFrame, M.LogOddsModel]:
    """The keyed model input and a model fitted on its train rows."""
    keyed = keyed_input(spark, data_dir)
    return keyed, M.fit(train_rows(keyed), features)
