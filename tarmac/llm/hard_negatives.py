"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

All vectors get one more component that makes them equally long, and anchors a zero there. Distances
from an anchor then fall exactly as inner products rise, so a range of scores is a ring around the
anchor, and ``SplitTree`` tells which leaves it can touch. Rows are stored leaf by leaf. The tree is fitted
on a bounded sample, but its distance ranges cover every row, and the rows of a leaf are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import vectors as V
from tarmac.llm.split_tree import SplitTree
from tarmac.operators.ranks import with_place
from tarmac.sources.layers import materialize

PER_ANCHOR = 5
LEAST_PERCENT = 80  # of the positive's score, that a negative reaches
SAMPLE_ROWS = 1 << 14  # on average; for the tree and for first bounds
LEAF_ROWS = 1 << 10  # a leaf's rows, if the sample is large enough to tell so few apart

ASKED = "vec_id bigint, label int, vector array<double>, slot int, low double, high double"
FOUND = "anchor_id bigint, slot int, vec_id bigint, score bigint"


@dataclass
class Index:
    """Rows (slab, place, vec_id, label, vector) in the order of their leaves, and what tells where to look."""

    rows: DataFrame
    tree: SplitTree
    width: int
    longest: float  # squared length
    leaf_of_slab: np.ndarray  # [slab, leaf]: whether the slab has rows of the leaf
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]  # vec_id, label, vector


def _level(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with the component that makes them all equally long."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))])


def build_index(rows: DataFrame) -> Index:
    """Index of ``whole_vectors`` with their label."""
    rows = materialize(rows.select("vec_id", "label", "vector"), "labelled-vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width"), F.max(length).alias("longest")).first()
    width, longest = size.width or 0, size.longest or 0.0

    share = min(1.0, SAMPLE_ROWS / max(size.rows, 1))
    drawn = rows.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(1 << 30)) < int(share * (1 << 30))).orderBy("vec_id", "vector").toArrow()
    sample = V.matrix(drawn.column("vector"), width)
    tree = SplitTree(_level(sample, longest), int(LEAF_ROWS * share) + 1)

    def assign(batches):
        for batch in batches:
            leaf = tree.assign(_level(V.matrix(batch.column("vector"), width), longest))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf.astype(np.int32))], [*batch.schema.names, "leaf"])

    def measure(batches):
        for batch in batches:
            tree.assign(_level(V.matrix(batch.column("vector"), width), longest), widen=True)
        found = list(zip(*tree.ranges())) or [()] * 5
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(found, kinds)], ["node", "point", "child", "least", "most"])

    held = rows.mapInArrow(assign, "vec_id bigint, label int, vector array<double>, leaf int")
    per_slab = V.slab_rows(size.rows, rows.sparkSession.sparkContext.defaultParallelism)
    placed = with_place(held, ["leaf", "vec_id", "label"]).withColumn("slab", F.floor(F.col("place") / per_slab).cast("int"))
    placed = materialize(placed, "vectors-by-leaf")
    ranges = placed.select("vector").mapInArrow(measure, "node int, point int, child int, least double, most double")
    ranges = ranges.groupBy("node", "point", "child").agg(F.min("least").alias("least"), F.max("most").alias("most")).collect()

    # One row for each leaf and slab that meet: no more than leaves and slabs together.
    leaf_of_slab = np.zeros((-(-size.rows // per_slab), tree.leaves), bool)
    for r in placed.select("slab", "leaf").distinct().collect():
        leaf_of_slab[r.slab, r.leaf] = True
    tree.set_ranges(ranges)
    return Index(placed, tree, width, longest, leaf_of_slab, (drawn.column("vec_id").to_numpy(), drawn.column("label").to_numpy(), sample))


def _best_within(rows: tuple[np.ndarray, np.ndarray, np.ndarray], asked: dict, at: np.ndarray, same: bool, k: int):
    """(question, score, vec_id) of the ``k`` best ``rows`` for the questions ``at``, of their label or of others, between low and high."""
    ids, labels, vectors = rows
    score = asked["vector"][at] @ vectors.T
    fits = (labels == asked["label"][at, None]) == same
    fits &= (score >= asked["low"][at, None]) & (score <= asked["high"][at, None]) & (ids != asked["vec_id"][at, None])
    question, row = np.nonzero(fits)
    return V.best(at[question], score[question, row], ids[row], k)


def _questions(batch: pa.RecordBatch, width: int) -> dict:
    plain = {c: batch.column(c).to_numpy() for c in ("vec_id", "label", "slot", "low", "high")}
    return plain | {"vector": V.matrix(batch.column("vector"), width)}


def _blocks(at: np.ndarray, size: int = V.BLOCK_QUESTIONS) -> list[np.ndarray]:
    return np.split(at, range(size, len(at), size))


def search(index: Index, asked: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of the same label, or of others, for each question (``ASKED``).

    A question is a vector and a range of scores, low to high; vec_id and slot name it. Returns
    anchor_id, slot, rank, vec_id and score; equal scores go by the smaller vec_id.
    """
    tree, width, longest, leaf_of_slab, sample = index.tree, index.width, index.longest, index.leaf_of_slab, index.sample

    def leaves(q: dict) -> np.ndarray:
        """Leaves that each question has to visit: inner product s is distance sqrt(|q|^2 + longest - 2 s)."""
        squares = (q["vector"] ** 2).sum(axis=1) + longest
        far, near = (np.sqrt(np.clip(squares - 2 * q[c], 0, 4 * squares)) for c in ("low", "high"))
        near[q["low"] > q["high"]] = np.inf
        return tree.reachable(np.column_stack([q["vector"], np.zeros(len(near))]), near, far)

    def route(batches):
        for batch in batches:
            q = _questions(batch, width)
            for at in _blocks(np.arange(len(q["low"]))):
                found = _best_within(sample, q, at, same, k)
                q["low"] = V.raised(q["low"], found[0], found[1], k)
            at, slab = np.nonzero(leaves(q).astype(np.float32) @ leaf_of_slab.T.astype(np.float32))
            sent = batch.set_column(batch.schema.get_field_index("low"), "low", pa.array(q["low"])).take(pa.array(at))
            yield pa.RecordBatch.from_arrays([pa.array(slab.astype(np.int32)), *sent.columns], ["slab", *sent.schema.names])

    def prepare(table: pa.Table):
        rows = table.column("vec_id").to_numpy(), table.column("label").to_numpy(), V.matrix(table.column("vector"), width)
        leaf = table.column("leaf").to_numpy()
        parts = [p for x in np.split(np.arange(len(leaf)), np.flatnonzero(np.diff(leaf)) + 1) for p in _blocks(x, V.BLOCK_ROWS)]

        def answer(batch: pa.RecordBatch) -> pa.RecordBatch:
            q = _questions(batch, width)
            visits = leaves(q)
            found = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
            for part in parts:
                for at in _blocks(np.flatnonzero(visits[:, leaf[part[0]]])):
                    more = _best_within(tuple(x[part] for x in rows), q, at, same, k)
                    found = V.best(*(np.concatenate(x) for x in zip(found, more)), k)
                q["low"] = V.raised(q["low"], found[0], found[1], k)
            question, score, other = found
            columns = q["vec_id"][question], q["slot"][question], other, score.astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor_id", "slot", "vec_id", "score"])

        return answer

    asked = asked.mapInArrow(route, "slab int, " + ASKED)
    held = index.rows.select("slab", "place", "leaf", "vec_id", "label", "vector")
    return V.ranked(V.meet(held, asked, max(len(leaf_of_slab), 1), "place", prepare, FOUND), ["anchor_id", "slot"], k)


def mine_negatives(rows: DataFrame, anchors: DataFrame, k: int = PER_ANCHOR, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """For each anchor its ``k`` closest rows of the same label, and for each of these the ``k`` hardest negatives.

    Both tables have vec_id, label (not null) and vector, as ``whole_vectors`` makes them; the anchors are
    also among the rows. A negative has another label, scores no higher than the positive and at least
    ``least_percent`` of it. Returns anchor_id, positive_id, rank from 1, negative_id, positive_score and
    negative_score; equal scores go by the smaller vec_id. A positive whose score is below zero has no negatives. A row
    that occurs several times is found as often; of anchors with the same vec_id one counts, the largest.
    """
    index = build_index(rows)
    anchors = anchors.groupBy("vec_id").agg(F.max(F.struct("vector", "label")).alias("x")).select("vec_id", "x.label", "x.vector")
    no_bound = F.lit(float("inf"))
    asked = anchors.select("vec_id", "label", "vector", F.lit(0).alias("slot"), (-no_bound).alias("low"), no_bound.alias("high"))
    positives = materialize(search(index, asked, True, k).select("anchor_id", F.col("rank").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    top = F.col("positive_score")
    asked = positives.join(anchors, F.col("anchor_id") == F.col("vec_id")).select(
        "vec_id", "label", "vector", "slot", F.ceil(top * least_percent / 100).cast("double").alias("low"), top.cast("double").alias("high")
    )
    negatives = search(index, asked, False, k)
    return negatives.join(positives, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
