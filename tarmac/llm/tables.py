"""Scans of the corpus tables under a data folder, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.layers import materialize
from tarmac.sources.tables import table_path

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality bigint, toxic bigint"
CONVERSATIONS = "conv_id bigint, turn bigint, role string, text string"

# Ids that are sent to every executor, at most; about 50 MB there.
MAX_BROADCAST_IDS = 2_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: doc_id, text, lang, source, n_chars."""
    return spark.read.schema(DOCUMENTS).parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human judgements of some documents: doc_id, quality (1 good, 0 bad), toxic."""
    return spark.read.schema(LABELS).parquet(table_path(data_dir, "labels"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per turn: conv_id, turn, role, text."""
    return spark.read.schema(CONVERSATIONS).parquet(table_path(data_dir, "conversations"))


def counted(ids: DataFrame) -> DataFrame:
    """``ids`` written once, and marked for broadcast if there are few enough.

    A join of whole texts with them then leaves the texts where they are; with more ids both sides
    are shuffled.
    """
    ids = materialize(ids, "ids")
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
