"""A Merkle manifest of a dataset, and the check of a received copy against it.

Every document is a leaf. The leaves of a language, in the order of doc_id, form one tree: each
run of eight neighbours becomes a node, until one is left, the language's subroot. The subroots, in
the order of the languages, form a tree of the same kind over them, whose top is the root.

A digest is the SHA-256 of texts joined without a mark, written in lower-case hexadecimal; digests
go into it as that text. Nodes are labelled with the interval of leaf places that they cover. Going
down from the top, a node finds its parent among the nodes of the level above in the same bucket of
places, as the one whose interval contains its own. The parts of the parent's interval before and
after its own are its siblings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.ranks import small, with_place
from tarmac.sources.layers import materialize

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_STEPS = "array<struct<before:string,after:string>>"


def digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def leaf_digest() -> Column:
    """Digest of a document: each of ``FIELDS`` as its length in bytes, a colon and the value, or - if null."""
    values = [F.col(c).cast("string") for c in FIELDS]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def _with_depth(placed: DataFrame) -> DataFrame:
    """Leaves with the number of levels above them: the digits, to base ``FANOUT``, of the tree's last place."""
    last = placed.groupBy("tree").agg(F.max("place").alias("last"))
    depth = F.when(F.col("last") > 0, F.length(F.conv(F.col("last").cast("string"), 10, FANOUT))).otherwise(F.lit(0))
    return placed.join(small(last.select("tree", depth.alias("depth")), "tree-depths"), "tree")


def grow(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees over ``leaves`` (tree, place, depth, digest), the leaves first.

    A node has tree, depth, first and last (the leaf places that it covers), digest and, above the
    leaves, its children. A tree has nodes up to the level of its depth.
    """
    levels = [leaves.withColumnsRenamed({"place": "first"}).withColumn("last", F.col("first"))]
    top = leaves.agg(F.max("depth")).first()[0] or 0
    for level in range(1, top + 1):
        below = levels[-1].where(F.col("depth") >= level)
        runs = below.groupBy("tree", "depth", _bucket(level)).agg(F.sort_array(F.collect_list(F.struct("first", "last", "digest"))).alias("children"))
        node = runs.select(
            "tree", "depth", F.element_at("children", 1)["first"].alias("first"), F.element_at("children", -1)["last"].alias("last"),
            digest(F.array_join("children.digest", "")).alias("digest"), "children",
        )
        levels.append(materialize(node, f"manifest-level-{level}"))
    return levels


def _bucket(level: int) -> Column:
    return F.floor(F.col("first") / F.lit(FANOUT**level)).alias("bucket")


def tops(levels: list[DataFrame]) -> DataFrame:
    """The topmost node of each tree: tree and digest."""
    found = [nodes.where(F.col("depth") == level).select("tree", "digest") for level, nodes in enumerate(levels)]
    return reduce(DataFrame.unionByName, found)


def climb(levels: list[DataFrame]) -> DataFrame:
    """The leaves with ``steps``: for each level upwards the digests of the siblings before and after, joined."""
    above = None
    for level in reversed(range(len(levels))):
        nodes = levels[level]
        found = nodes.where(F.col("depth") == level).withColumn("steps", F.array().cast(NO_STEPS))
        if above is not None:
            child = nodes.where(F.col("depth") > level).withColumn("bucket", _bucket(level + 1))
            parent = above.select(
                "tree", _bucket(level + 1), F.col("first").alias("from"), F.col("last").alias("to"), F.col("children").alias("parts"), "steps"
            )
            inside = (F.col("from") <= F.col("first")) & (F.col("last") <= F.col("to"))
            before = F.filter("parts", lambda x: x["last"] < F.col("first"))["digest"]
            after = F.filter("parts", lambda x: x["first"] > F.col("last"))["digest"]
            step = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
            joined = child.join(parent, ["tree", "bucket"]).where(inside).withColumn("steps", F.concat(F.array(step), "steps"))
            found = found.unionByName(joined.select(*found.columns))
        above = found
    return above


def fold(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``steps``."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def prove(docs: DataFrame, received: DataFrame) -> DataFrame:
    """Every document's place in the manifest of ``docs``, and whether its copy in ``received`` is unchanged.

    doc_id; leaf, subroot and root; steps, the siblings on the way to the root; folded_root, to which the
    received copy leads with these siblings; verified, whether that is the root. Both tables have the
    columns of ``documents``; others are left alone. Repeated rows are leaves of their own. A copy that
    is missing, has no doc_id or comes in several versions is not verified and has no folded_root. An
    empty table gives no rows.
    """
    copies = received.select("doc_id", leaf_digest().alias("received")).groupBy("doc_id")
    copies = copies.agg(F.when(F.min("received") == F.max("received"), F.min("received")).alias("received"))
    # Trees are named so that a missing language comes first.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = docs.select("doc_id", tree.alias("tree"), leaf_digest().alias("digest")).join(copies, "doc_id", "left")
    placed = with_place(materialize(leaves, "manifest-leaves"), ["doc_id", "digest"], ["tree"])
    languages = grow(materialize(_with_depth(placed), "manifest-placed"))

    subroots = tops(languages).select(F.lit("").alias("tree"), F.col("tree").alias("lang_tree"), "digest")
    over = grow(materialize(_with_depth(with_place(subroots, ["lang_tree"], ["tree"])), "manifest-subroots"))
    upper = climb(over).select(F.col("lang_tree").alias("tree"), F.col("digest").alias("subroot"), F.col("steps").alias("upper"))
    top = tops(over).first()
    root = F.lit(top.digest if top else None).cast("string").alias("root")

    proofs = climb(languages).join(small(upper, "manifest-upper"), "tree").withColumn("steps", F.concat("steps", "upper"))
    proofs = proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", root, "steps", fold(F.col("received"), F.col("steps")).alias("folded_root"))
    return proofs.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def proof_digest(steps: Column) -> Column:
    """Digest of all siblings on the way to the root, level by level from left to right."""
    return digest(F.array_join(F.transform(steps, lambda x: F.concat(x["before"], x["after"])), ""))
