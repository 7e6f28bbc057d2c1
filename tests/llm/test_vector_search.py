"""Vector searches against brute force over made-up vectors: ties, repeats, missing parts, one very common vector."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives, top_products
from tarmac.llm.split_tree import SplitTree
from tarmac.llm.vectors import EMBEDDINGS, whole_vectors


@pytest.fixture(scope="module")
def embeddings(spark):
    random = np.random.default_rng(11)
    centres = random.normal(size=(30, 6))
    rows = [(i, [float(x) for x in centres[i % 30] * random.choice([0.2, 1, 3]) + random.normal(size=6) * 0.3], i % 4) for i in range(5000)]
    rows = [(i, [0.5] * 6, i % 4) if i % 3 == 0 else (i, v, label) for i, v, label in rows]
    rows += [(9001, None, 1), (9002, [None] * 6, 1), (9003, [float("nan")] * 6, 1), (9004, [float("inf")] * 6, 2), (9100, [1.0, 2.0], 2), (9200, [], 3), (9300, [0.0] * 6, None)]
    rows += [rows[40], rows[40]]
    return spark.createDataFrame(rows, EMBEDDINGS).repartition(7).withColumns({c: F.lit("own") for c in ("slab", "place", "low", "leaf", "score", "vector")})


def arrays(rows):
    held = rows.collect()
    vectors = np.array([[*r.vector, *[0.0] * (6 - len(r.vector))] for r in held])
    return np.array([r.vec_id for r in held]), vectors, np.array([r["label"] for r in held])


def test_top_products(embeddings):
    rows = whole_vectors(embeddings, "label")
    ids, vectors, _ = arrays(rows)
    wanted = []
    for q in sorted({i for i in ids if i % 100 == 0}):
        score = vectors @ vectors[np.flatnonzero(ids == q)[0]]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:5]
        wanted += [(q, k + 1, ids[i], int(score[i])) for k, i in enumerate(order)]
    found = top_products.top_products(rows, rows.where("vec_id % 100 = 0")).collect()
    assert sorted(map(tuple, found)) == wanted


def test_hard_negatives(embeddings):
    rows = whole_vectors(embeddings.where("label is not null"), "label")
    ids, vectors, labels = arrays(rows)
    wanted = []
    for q in sorted({i for i in ids if i % 100 == 0}):
        at = np.flatnonzero(ids == q)[0]
        score = (vectors @ vectors[at]).astype(int)
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[at] and ids[i] != q][:5]:
            hard = [i for i in order if labels[i] != labels[at] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            wanted += [(q, ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(hard)]
    found = hard_negatives.mine_negatives(rows, rows.where("vec_id % 100 = 0")).collect()
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_tree_skips_only_leaves_out_of_reach():
    random = np.random.default_rng(2)
    rows = np.concatenate([random.normal(size=(40, 3)) * 0.05 + c for c in random.normal(size=(50, 3)) * 5])
    tree = SplitTree(rows[::5], 10)
    leaf = tree.assign(rows, widen=True)
    near, far = np.full(20, 1.0), np.full(20, 2.0)
    visits = tree.reachable(rows[:400:20], near, far)
    away = np.linalg.norm(rows[:400:20, None] - rows, axis=2)
    assert all(visits[q, leaf[i]] for q, i in np.argwhere((away >= 1) & (away <= 2)))
    assert visits.mean() < 0.5


def test_no_vectors(embeddings):
    rows = whole_vectors(embeddings, "label")
    assert top_products.top_products(rows.limit(0), rows).count() == 0
    assert top_products.top_products(rows, rows.limit(0)).count() == 0
    assert hard_negatives.mine_negatives(rows.limit(0), rows.limit(0)).count() == 0
