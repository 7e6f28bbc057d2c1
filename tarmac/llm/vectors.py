"""Embedding vectors as whole numbers, and the exchange that brings questions to the rows they need.

Rows are held in slabs of bounded size, one to a task. A question is sent to every slab that may hold
an answer; a task keeps its slab in memory and answers the questions batch by batch as they arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.sources.tables import table_path

EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"
SCALE = 256

SLAB_ROWS = 1 << 18  # rows that a task holds, at most
LEAST_ROWS = 1 << 11  # smaller tables are not cut further, however many cores there are
BLOCK_ROWS = 1 << 12  # rows compared at a time
BLOCK_QUESTIONS = 1 << 9


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vector: vec_id, embedding, label."""
    return spark.read.schema(EMBEDDINGS).parquet(table_path(data_dir, "embeddings"))


def whole_vectors(rows: DataFrame, *also: str) -> DataFrame:
    """vec_id, ``also`` and vector: floor(256 x) for each component x, as doubles.

    Rows whose vec_id, vector or any component is null, and those with a component that is not finite,
    are left out. Inner products are exact up to 2^53.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select("vec_id", *also, vector.alias("vector"))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row of ``width`` numbers per vector; shorter vectors end in zeros, longer ones are cut."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    offsets = vectors.offsets.to_numpy()
    row = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    at = np.arange(len(row)) + offsets[0] - offsets[row]
    out = np.zeros((len(vectors), width))
    out[row[at < width], at[at < width]] = vectors.flatten().to_numpy(zero_copy_only=False)[at < width]
    return out


def slab_rows(rows: int, cores: int) -> int:
    """Rows per slab: one slab for each core, within the two bounds."""
    return int(min(SLAB_ROWS, max(LEAST_ROWS, -(-rows // max(cores, 1)))))


def best(question: np.ndarray, score: np.ndarray, other: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each question, equal ones by the smaller id of the other row."""
    order = np.lexsort((other, -score, question))
    question, score, other = question[order], score[order], other[order]
    keep = np.arange(len(question)) - np.searchsorted(question, question) < k
    return question[keep], score[keep], other[keep]


def raised(low: np.ndarray, question: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """``low``, or the k-th score of a question where ``best`` has found so many."""
    last = np.flatnonzero(np.arange(len(question)) - np.searchsorted(question, question) == k - 1)
    low = low.copy()
    low[question[last]] = np.maximum(low[question[last]], score[last])
    return low


Answer = Callable[[pa.RecordBatch], pa.RecordBatch]


def meet(rows: DataFrame, questions: DataFrame, slabs: int, order: str, prepare: Callable[[pa.Table], Answer], schema: str) -> DataFrame:
    """Answers to ``questions`` from the rows of their slabs.

    Both tables have a column slab, from 0 to ``slabs`` - 1. ``prepare`` gets the rows of one slab, in
    the order of column ``order``, and returns the function that answers a batch of questions.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, ask = None, [], None
        for batch in batches:
            slab, asks = batch.column("slab").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(slab) != 0) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(slab)]):
                part = batch.slice(start, end - start)
                if slab[start] != at:
                    at, held, ask = slab[start], [], None
                if not asks[start]:
                    held.append(part)
                elif held or ask:
                    ask = ask or prepare(pa.Table.from_batches(held))
                    held = []
                    yield ask(part)

    both = rows.withColumn("asks", F.lit(False)).unionByName(questions.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    return both.repartitionById(slabs, F.col("slab").cast("int")).sortWithinPartitions("slab", "asks", order).mapInArrow(answer, schema)


def ranked(answers: DataFrame, by: list[str], k: int) -> DataFrame:
    """The first ``k`` answers by score, equal ones by vec_id, with their rank from 1."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", place).where(F.col("rank") <= k)
