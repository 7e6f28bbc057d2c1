"""Exact search for the highest inner products, over vectors in the order of their lengths.

By Cauchy-Schwarz, an inner product is no larger than the product of the two lengths. Vectors are
therefore held from the longest to the shortest, and a question stops at the first vector that is too
short to reach its k-th best score. Before that, all vectors are turned so that their first components
hold as much of them as possible (singular value decomposition). The product over these components, plus
the product of what is left of the two lengths, bounds the whole product; only pairs that may still
count are worked out exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import vectors as V
from tarmac.operators.ranks import with_place
from tarmac.sources.layers import materialize

TOP = 5
QUERY_STEP = 50
HEAD_ROWS = 1 << 12  # longest vectors, from which the turn and every question's first bound come
SHARE = 0.9  # of the squared lengths that the first components are to hold
MANY = 0.1  # share of pairs left from which all products of a block are worked out at once

FOUND = "query_id bigint, vec_id bigint, score bigint"


class Turned:
    """Vectors from the longest to the shortest, with their first turned components and the length of the rest."""

    def __init__(self, held: np.ndarray, ids: np.ndarray, turn: np.ndarray):
        self.held, self.ids, self.turn = held, ids, turn
        self.length = np.linalg.norm(held, axis=1)
        self.first, self.rest = self.parts(held)

    def parts(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = rows @ self.turn
        return first, np.sqrt(np.maximum((rows**2).sum(axis=1) - (first**2).sum(axis=1), 0))

    def search(self, asked: np.ndarray, own: np.ndarray, low: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(question, score, id) of the ``k`` best rows for each question, leaving out its own and scores below ``low``."""
        first, rest = self.parts(asked)
        length = np.linalg.norm(asked, axis=1)
        slack, low = 1e-9 * length * self.length.max(initial=0), low.copy()
        found = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        for start in range(0, len(self.held), V.BLOCK_ROWS):
            block = slice(start, start + V.BLOCK_ROWS)
            live = np.flatnonzero(length * self.length[start] >= low - slack)
            if not len(live):
                break
            most = first[live] @ self.first[block].T
            most += np.outer(rest[live], self.rest[block])
            left = most >= (low - slack)[live, None]
            if left.mean() > MANY:
                most = asked[live] @ self.held[block].T
                most[self.ids[block] == own[live, None]] = -np.inf
                if most.shape[1] >= k:
                    low[live] = np.maximum(low[live], np.partition(most, -k, axis=1)[:, -k])
                left = most >= low[live, None]
            at, row = np.nonzero(left)
            at, row = live[at], row + start
            score = np.einsum("ij,ij->i", asked[at], self.held[row])
            good = (score >= low[at]) & (self.ids[row] != own[at])
            found = V.best(*(np.concatenate(x) for x in zip(found, (at[good], score[good], self.ids[row[good]]))), k)
            low = V.raised(low, found[0], found[1], k)
        return found


def _turn(head: np.ndarray) -> np.ndarray:
    """The directions that hold ``SHARE`` of the squared lengths of ``head``."""
    _, size, directions = np.linalg.svd(head, full_matrices=False)
    held = np.cumsum(size**2) / max((size**2).sum(), 1e-300)
    return directions[: int(np.searchsorted(held, SHARE)) + 1].T


def top_products(rows: DataFrame, asked: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each vector in ``asked``.

    Both tables are ``whole_vectors``. Returns query_id, rank from 1, vec_id and score; equal scores go by
    the smaller vec_id, and rows with the query's own vec_id are left out. A vector that occurs several
    times is found as often; of queries with the same vec_id one counts, the largest. With fewer than
    ``k`` rows all are returned, and without rows or queries none.
    """
    spark = rows.sparkSession
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    placed = with_place(rows.select("vec_id", "vector", (-length).alias("shortness")), ["shortness", "vec_id"])
    size = placed.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width, per_slab = size.width or 0, V.slab_rows(size.rows, spark.sparkContext.defaultParallelism)
    placed = materialize(placed.withColumn("slab", F.floor(F.col("place") / per_slab).cast("int")), "vectors-by-length")
    longest = [(-r.least) ** 0.5 for r in placed.groupBy("slab").agg(F.min("shortness").alias("least")).orderBy("slab").collect()]

    head = placed.where(F.col("place") < HEAD_ROWS).select("vec_id", "vector", "place").orderBy("place").toArrow()
    held = V.matrix(head.column("vector"), width)
    turn = _turn(held) if width and len(held) else np.zeros((width, 0))
    head = Turned(held, head.column("vec_id").to_numpy(), turn)

    def route(batches):
        """The slabs that each question has to visit, given the k-th best score among the longest vectors."""
        for batch in batches:
            ids, asks = batch.column("vec_id").to_numpy(), V.matrix(batch.column("vector"), width)
            low = np.full(len(ids), -np.inf)
            for start in range(0, len(ids), V.BLOCK_QUESTIONS):
                part = slice(start, start + V.BLOCK_QUESTIONS)
                question, score, _ = head.search(asks[part], ids[part], low[part], k)
                low[part] = V.raised(low[part], question, score, k)
            reach = np.outer(np.linalg.norm(asks, axis=1), longest) * (1 + 1e-9) >= low[:, None]
            at, slab = np.nonzero(reach)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slab.astype(np.int32)), *(batch.column(c).take(pa.array(at)) for c in ("vec_id", "vector")), pa.array(low[at])],
                ["slab", "vec_id", "vector", "low"],
            )

    def prepare(table: pa.Table):
        slab = Turned(V.matrix(table.column("vector"), width), table.column("vec_id").to_numpy(), turn)

        def answer(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, asks, low = batch.column("vec_id").to_numpy(), V.matrix(batch.column("vector"), width), batch.column("low").to_numpy()
            parts = [slice(i, i + V.BLOCK_QUESTIONS) for i in range(0, len(ids), V.BLOCK_QUESTIONS)]
            found = [(p.start + q, s, o) for p in parts for q, s, o in [slab.search(asks[p], ids[p], low[p], k)]]
            question, score, other = (np.concatenate(x) for x in zip(*found))
            return pa.RecordBatch.from_arrays([pa.array(ids[question]), pa.array(other), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])

        return answer

    questions = asked.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    questions = questions.mapInArrow(route, "slab int, vec_id bigint, vector array<double>, low double")
    found = V.meet(placed.select("slab", "vec_id", "vector", "place"), questions, max(len(longest), 1), "place", prepare, FOUND)
    return V.ranked(found, ["query_id"], k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector of the ``embeddings`` table with all others."""
    rows = V.whole_vectors(V.read_embeddings(spark, data_dir))
    return top_products(rows, rows.where(F.col("vec_id") % QUERY_STEP == 0))
