"""The manifest against a plain recursive tree, over made-up documents with null fields and repeated rows."""

import hashlib

from pyspark.sql import functions as F

from tarmac.llm import manifest
from tarmac.llm.tables import DOCUMENTS


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, at):
    found = []
    for level in levels[:-1]:
        start = at - at % 8
        found.append(("".join(level[start:at]), "".join(level[at + 1 : start + 8])))
        at //= 8
    return found


def documents(spark):
    languages = [None, "en", "é", "", "de"] + [f"x{i}" for i in range(9)]
    sizes = [9, 73, 8, 1, 65] + [2] * 9
    rows = [(n * 100 + i, None if i == 3 else "ß\n" * i, lang, None if i % 2 else "src", i or None) for n, (lang, size) in enumerate(zip(languages, sizes)) for i in range(size)]
    rows += [rows[20], (None, "long " * 50_000, "en", None, 0)]
    return rows, spark.createDataFrame(rows, DOCUMENTS).repartition(5)


def test_proofs_equal_a_plain_tree(spark):
    rows, docs = documents(spark)
    received = docs.withColumn("text", F.when(F.col("doc_id") % 10 == 4, F.lit("altered")).otherwise(F.col("text"))).where("doc_id % 10 <> 5")
    named = docs.withColumns({c: F.lit("own") for c in ("tree", "place", "digest", "steps", "received", "children")})
    found = sorted((r.leaf, r.doc_id or -1, r.subroot, r.root, tuple(map(tuple, r.steps)), r.verified) for r in manifest.prove(named, received).collect())

    groups = {}
    for row in sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], leaf(r))):
        groups.setdefault(row[2], []).append(row)
    languages = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: levels_of([leaf(r) for r in groups[x]]) for x in languages}
    over = levels_of([trees[x][-1][0] for x in languages])
    wanted = []
    for n, x in enumerate(languages):
        for i, row in enumerate(groups[x]):
            steps = siblings(trees[x], i) + siblings(over, n)
            same = row[0] is not None and row[0] % 10 not in (4, 5)
            wanted.append((leaf(row), row[0] or (-1 if row[0] is None else 0) or -1, trees[x][-1][0], over[-1][0], tuple(steps), same))
    assert found == sorted(wanted)


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, None, None, None, None)], DOCUMENTS)
    row = manifest.prove(one, one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf((1, None, None, None, None)) and row.verified
    none = one.limit(0)
    assert manifest.prove(none, one).count() == 0
    assert not manifest.prove(one, none).first().verified
