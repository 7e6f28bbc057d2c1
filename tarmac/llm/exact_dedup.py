"""Exact deduplication of documents against an immutable snapshot and within a new batch.

Texts are equal when they are identical after A-Z are put in lower case; a null text counts as
empty. Of equal texts the row with the largest doc_id stays.

A snapshot is a table with one row per distinct text: its SHA-256 digest, the document that
stays and the number of copies, in buckets by digest. One static binary-fuse filter per bucket
screens the digests of a new batch. Only those it lets through are joined with the snapshot,
where all 32 bytes of the digest and the text's length must agree. Copies within the batch are
grouped on their own first, so a text that fills a third of a batch is one row by then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import fuse_filter
from tarmac.llm.tables import counted, read_documents
from tarmac.sources.layers import materialize

BUCKET_ROWS = 1 << 15
DIGESTS = "doc_id bigint, digest binary, n_bytes bigint"


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, SHA-256 digest and length in bytes of every normalised text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(x.as_py() or "").encode().lower() for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([hashlib.sha256(x).digest() for x in texts], pa.binary()), pa.array([len(x) for x in texts], pa.int64())],
                ["doc_id", "digest", "n_bytes"],
            )

    return docs.select("doc_id", "text").mapInArrow(digest, DIGESTS)


def group_copies(digests: DataFrame) -> DataFrame:
    """One row per distinct text: digest, n_bytes, keep_id (largest doc_id), copies."""
    return digests.groupBy("digest", "n_bytes").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _bucket(n_buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(n_buckets)).alias("bucket")


def build_snapshot(groups: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Write a snapshot of ``group_copies`` rows once; returns it, a filter for each bucket, and the number of buckets."""
    groups = materialize(groups, "dedup-snapshot")
    n_buckets = max(1, -(-groups.count() // BUCKET_ROWS))

    def build(table: pa.Table) -> pa.Table:
        held = fuse_filter.build(_keys(table.column("digest")))
        return pa.table({"bucket": table.column("bucket")[:1], "filter": pa.array([held], pa.binary())})

    filters = groups.select(_bucket(n_buckets), "digest").groupBy("bucket").applyInArrow(build, "bucket bigint, filter binary")
    return groups, materialize(filters, "dedup-filters"), n_buckets


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(x[:8] for x in digests.to_pylist()), np.uint64)


def screen(groups: DataFrame, filters: DataFrame, n_buckets: int) -> DataFrame:
    """The rows of ``groups`` whose digest the snapshot may hold; none that it holds is missing."""
    fields = groups.columns

    def ask(new: pa.Table, held: pa.Table) -> pa.Table:
        if not new.num_rows or not held.num_rows:
            return new.select(fields).slice(0, 0)
        found = fuse_filter.contains(held.column("filter")[0].as_py(), _keys(new.column("digest")))
        return new.select(fields).filter(pa.array(found))

    return groups.select(_bucket(n_buckets), *fields).groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(ask, groups.schema)


def match_snapshot(batch_groups: DataFrame, snapshot: DataFrame, filters: DataFrame, n_buckets: int) -> DataFrame:
    """Texts that both hold: digest, n_bytes, and over both sides together keep_id and copies."""
    old = snapshot.select("digest", "n_bytes", F.col("keep_id").alias("old_id"), F.col("copies").alias("old_copies"))
    return screen(batch_groups, filters, n_buckets).join(old, ["digest", "n_bytes"]).select(
        "digest", "n_bytes", F.greatest("keep_id", "old_id").alias("both_id"), (F.col("copies") + F.col("old_copies")).alias("both_copies")
    )


def dedup_batches(old: DataFrame, new: DataFrame) -> DataFrame:
    """Group the copies of two batches of ``text_digests``: the first becomes the snapshot, the second arrives.

    Returns one row per document: doc_id, digest, keep_id, group_size. Either batch may be empty.
    """
    snapshot, filters, n_buckets = build_snapshot(group_copies(old))
    arrived = materialize(group_copies(new), "dedup-batch")
    both = materialize(match_snapshot(arrived, snapshot, filters, n_buckets), "dedup-matches")

    def resolve(digests: DataFrame, groups: DataFrame) -> DataFrame:
        groups = groups.join(both, ["digest", "n_bytes"], "left").select(
            "digest", "n_bytes", F.coalesce("both_id", "keep_id").alias("keep_id"), F.coalesce("both_copies", "copies").alias("group_size")
        )
        return digests.join(groups, ["digest", "n_bytes"]).select("doc_id", "digest", "keep_id", "group_size")

    return resolve(old, snapshot).unionByName(resolve(new, arrived))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each document the copy that stays: doc_id, digest, keep_id, group_size, for ``docs`` with unique doc_id.

    Documents count as delivered in the order of their ids: the lower half of the id range is the
    snapshot, the upper half the arriving batch. An empty table gives no rows.
    """
    digests = materialize(text_digests(docs), "dedup-digests")
    ends = digests.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    middle = ((ends.low or 0) + (ends.high or 0)) // 2
    return dedup_batches(digests.where(F.col("doc_id") <= middle), digests.where(F.col("doc_id") > middle))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, one of each group of copies, with all their columns."""
    dropped = exact_duplicates(docs).where("doc_id < keep_id").select("doc_id")
    return docs.join(counted(dropped), "doc_id", "left_anti")


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of each document stays: one row per document of the ``documents`` table, dropped ones too."""
    return exact_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
