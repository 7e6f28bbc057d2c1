"""Near-duplicate documents, exactly, by the Jaccard similarity of their word shingles.

Every document is a set of hashed shingles. Its sketch is the ``SKETCH`` smallest hashes, so one
hash function serves all documents. The steps:

1. Documents with equal sets form a class; one document of each class goes on.
2. Inverted lists over the sketches: each run of ``RUN`` neighbouring retained values lists the
   documents that have it. Of a set with all its values retained, a similar set shares a run for
   certain; beyond ``SKETCH`` values, two sets at the limit of 0.8 share none with a chance of 1e-10.
3. Every document of a list is compared with the list's first one. In a family of close copies this
   joins nearly all members without forming all pairs.
4. Where a list still holds several groups, documents of different groups are compared within
   portions of about ``PORTION`` documents. This joins families whose members are often less similar
   than the limit, with a number of pairs in proportion to the list.
5. Where a list holds several groups even then, all documents of different groups are compared.

Pairs are dropped at once if the parities of their sets already show too many differences. A
comparison then estimates the similarity from the union of both sketches, and confirms what passes on
the full sets, which are made from the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import words
from tarmac.llm.tables import counted, read_documents
from tarmac.sources.layers import materialize

SKETCH = 64
RUN = 3
PORTION = 32
PARITIES = [f"parity{i}" for i in range(16)]  # 64 bits each

# Two sets at the limit share 51 of 64 retained values on average, and fewer than this share of them
# once in ten million.
SHARED_VALUES = 0.53


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text, after A-Z are put in lower case.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    offsets, data = words.text_bytes(texts)
    data = words.lower_ascii(data)
    starts, ends, row = words.word_spans(offsets, data)
    hashes = words.hash_spans(data, starts, ends)
    shingles = words.chain(hashes, length)
    sets = []
    for a, b in zip(row, row[1:]):
        if b - a >= length:
            sets.append(np.unique(shingles[a : b - length + 1]))
        else:
            sets.append(words.chain(hashes[a:b], b - a) ^ np.uint64(b - a) if b > a else hashes[:0])
    return sets


def sketch_documents(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the set (two numbers), sketch, and the set's parities.

    Every shingle flips one of 1,024 bits, so two sets differ in at least as many shingles as bits.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                sets = shingle_sets(part.column("text"), length)
                sketches = [x[:SKETCH] for x in sets]
                rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
                bit = (np.concatenate([np.zeros(0, np.uint64), *sets]) % np.uint64(1024)).astype(np.int64)
                odd = np.bincount(rows * 1024 + bit, minlength=len(sets) * 1024).astype(np.uint8) & 1
                parity = np.packbits(odd.reshape(len(sets), 1024), axis=1).view(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                        "digest_a": np.array([np.sum(words.mix(x)) for x in sets], np.uint64).view(np.int64),
                        "digest_b": np.array([np.bitwise_xor.reduce(words.mix(x + np.uint64(1))) for x in sets], np.uint64).view(np.int64),
                        "sketch": pa.array([x.view(np.int64) for x in sketches], pa.list_(pa.int64())),
                        **{name: np.ascontiguousarray(parity[:, i]) for i, name in enumerate(PARITIES)},
                    }
                )

    parities = ", ".join(f"{name} bigint" for name in PARITIES)
    schema = f"doc_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, sketch array<bigint>, {parities}"
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def full_sets(docs: DataFrame, length: int) -> DataFrame:
    """doc_id and all shingle hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                sets = [x.view(np.int64) for x in shingle_sets(part.column("text"), length)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id bigint, shingles array<bigint>")


def _similar_sizes(a: Column, b: Column, percent: int) -> Column:
    return (100 * a >= percent * b) & (100 * b >= percent * a)


def _inverted_lists(sketches: DataFrame) -> DataFrame:
    """(key, before, doc_id, leader) for every list of two documents or more.

    The leader is the smallest doc_id of the list, ``before`` the key of the document's previous run. Sets of up to three shingles are similar to equal ones only. One of four and one of five may
    share no run of three, so these also list their runs of two.
    """
    run = ", ".join(f"sketch[i + {j}]" for j in range(RUN))
    runs = f"transform(sequence(0, size(sketch) - {RUN}), i -> xxhash64({run}))"
    pairs = "transform(sequence(0, size(sketch) - 2), i -> xxhash64(sketch[i], sketch[i + 1]))"
    keys = F.expr(f"case when size(sketch) > 5 then {runs} when size(sketch) > 3 then concat({runs}, {pairs}) end")
    keyed = sketches.select("doc_id", keys.alias("keys"))
    postings = keyed.select("doc_id", "keys", F.posexplode("keys").alias("at", "key")).select(
        "doc_id", "key", F.expr("if(at = 0, 0, keys[at - 1])").alias("before")
    )
    lists = postings.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    return postings.join(lists.drop("last"), "key")


def _split_lists(lists: DataFrame, groups: DataFrame, size: int | None) -> DataFrame:
    """The lists that hold several groups, with each document's group (``grp``) and ``portion`` of the list.

    A hash deals the documents of a list into portions of ``size`` to twice as many on average, the same way
    in lists of like length. Without a size, the whole list is one portion.
    """
    groups = groups.withColumnRenamed("component", "grp")
    grouped = lists.drop("grp", "portion").join(groups, "doc_id", "left").withColumn("grp", F.coalesce("grp", "doc_id"))
    several = grouped.groupBy("key").agg(F.min("grp").alias("low"), F.max("grp").alias("high"), F.count(F.lit(1)).alias("n")).where("low < high")
    portions = F.expr(f"shiftleft(1L, int(log2(greatest(n / {size}, 1))))") if size else F.lit(1)
    split = grouped.join(several.select("key", "n"), "key").withColumn("portion", F.pmod(F.xxhash64("doc_id"), portions))
    return materialize(split.drop("n"), "near-split")


def _candidates(lists: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that meet in a portion and may be similar by their sizes and parities."""
    x, y = lists.alias("x"), others.alias("y")
    differences = sum((F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in PARITIES), F.lit(0))
    # Two documents that also share the run before are compared there, unless one comes without it.
    pairs = x.join(
        y,
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.portion") == F.col("y.portion"))
        & (F.col("x.grp") > F.col("y.grp"))
        & _similar_sizes(F.col("x.n_shingles"), F.col("y.n_shingles"), percent)
        & ((F.col("x.before") != F.col("y.before")) | (F.col("x.before") == 0))
        & ((100 + percent) * differences <= (100 - percent) * (F.col("x.n_shingles") + F.col("y.n_shingles"))),
    ).select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    return materialize(pairs.distinct(), "near-candidates")


def _confirm(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""
    wanted = counted(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    picked = materialize(sketches.join(wanted, "doc_id", "left_semi").select("doc_id", "n_shingles", "sketch"), "near-picked")
    for side in ("a", "b"):
        own = picked.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))
        pairs = pairs.join(own, side)
    union = F.greatest(F.size("sketch_a"), F.size("sketch_b"))
    likely = _similar_sizes(F.col("n_a"), F.col("n_b"), percent) & (F.size(F.array_intersect("sketch_a", "sketch_b")) >= SHARED_VALUES * union)
    near = materialize(pairs.where(likely).select("a", "b"), "near-pairs")

    wanted = counted(near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct())
    sets = materialize(full_sets(docs.join(wanted, "doc_id", "left_semi"), length), "near-sets")
    for side in ("b", "a"):
        near = near.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    near = near.withColumn("both", F.size(F.array_intersect("set_a", "set_b")))
    return near.where(100 * F.col("both") >= percent * (F.size("set_a") + F.size("set_b") - F.col("both"))).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component) for every document in ``links`` (a, b); the component is its smallest doc_id.

    Each round first ties the larger neighbours of every document to its smallest neighbour, then the
    smaller ones and the document itself, until no link changes. All links then lead to the smallest.
    """

    def written(edges: DataFrame) -> tuple[DataFrame, dict]:
        """The links as written, with their number and a checksum taken on the way."""
        seen = Observation()
        checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        edges = materialize(edges.observe(seen, F.count(F.lit(1)).alias("n"), checksum.alias("sum")), "links")
        return edges, seen.get

    edges, before = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while before["n"]:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest).distinct()
        edges, now = written(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """For each document the group it belongs to: doc_id, n_shingles, component_id (smallest doc_id of the group).

    Documents are linked when their shingle sets have a Jaccard similarity of ``percent`` or more (80 is
    the least that the candidate search is complete for); groups are linked through any number of
    documents. A null or empty text is linked with nothing. ``docs`` has unique doc_id; an empty table
    gives no rows.
    """
    sketches = materialize(sketch_documents(docs, length), "near-sketches")
    same = ["digest_a", "digest_b", "n_shingles"]
    classes = materialize(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "near-classes")
    firsts = sketches.join(counted(classes.select(F.col("first_id").alias("doc_id"))), "doc_id", "left_semi")

    lists = _inverted_lists(firsts).join(firsts.select("doc_id", "n_shingles", *PARITIES), "doc_id")
    lists = materialize(lists.withColumns({"grp": F.col("doc_id"), "portion": F.lit(0).cast("bigint")}), "near-lists")
    leaders = lists.where("doc_id = leader").withColumn("before", F.lit(0).cast("bigint"))
    pairs = _candidates(lists, leaders, percent)
    links = materialize(_confirm(pairs, firsts, docs, length, percent), "near-links")
    for size in (PORTION, None):
        split = _split_lists(lists, components(links), size)
        found = _confirm(_candidates(split, split, percent), firsts, docs, length, percent)
        links = materialize(links.union(found), "near-links")
    groups = components(links)

    members = sketches.select("doc_id", *same).join(classes, same, "left")
    groups = groups.select(F.col("doc_id").alias("first_id"), "component")
    return members.join(groups, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with all its columns."""
    dropped = near_duplicates(docs, length, percent).where("doc_id > component_id").select("doc_id")
    return docs.join(counted(dropped), "doc_id", "left_anti")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies in the ``documents`` table, by shingles of two words."""
    groups = near_duplicates(read_documents(spark, data_dir), length=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
