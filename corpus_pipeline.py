"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns a DataFrame; ``run`` writes it
as Parquet and hands the written table on. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.exact_dedup import drop_exact_duplicates
from tarmac.llm.mixing import mix_documents
from tarmac.llm.near_dedup import drop_near_duplicates
from tarmac.llm.packing import pack_table
from tarmac.llm.quality import drop_low_quality
from tarmac.llm.tables import read_documents, read_labels
from tarmac.sources.layers import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_low_quality(docs, read_labels(spark, data_dir))


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_table(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("source_mix", source_mix),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the pieces of the packed sequences."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
