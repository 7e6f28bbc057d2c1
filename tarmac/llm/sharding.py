"""A uniform random shuffle of rows into shards of exact size.

How many rows of each input partition go to each shard is drawn from the multivariate
hypergeometric distribution, which is the law of these counts under a uniform shuffle. Each
partition deals its rows, in a random order, by its drawn counts; after the exchange the rows of
each shard are put in a random order again. Shard sizes differ by one row at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from tarmac.llm.tables import read_documents
from tarmac.sources.layers import materialize

SHARDS = 40
SEED = 20240229
BLOCK_ROWS = 50_000


def hypergeometric(random: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken without return, are among the ``good`` ones; for totals of any size.

    One uniform number is looked up in the distribution. Its terms follow from each other by a simple ratio
    and are summed up as far as they can matter: within 12 standard deviations and 50 of the mean.
    """
    total = good + bad
    if not total or not drawn:
        return 0
    mean = drawn * good / total
    reach = 12 * (mean * (bad / total) * (total - drawn) / max(total - 1, 1)) ** 0.5 + 50
    low, high = max(0, drawn - bad, int(mean - reach)), min(drawn, good, int(mean + reach))
    k = np.arange(low, high, dtype=float)
    terms = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    terms = np.concatenate([[0.0], np.cumsum(terms)])
    upto = np.cumsum(np.exp(terms - terms.max()))
    return low + int(np.searchsorted(upto, random.random() * upto[-1], "right"))


def draw_counts(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition (first axis) sends to each shard; sums are exact on both axes."""
    total = sum(partition_rows)
    room = np.full(shards, total // shards)
    room[: total % shards] += 1
    random = np.random.default_rng(seed)
    drawn = np.zeros((len(partition_rows), shards), np.int64)
    for i, rows in enumerate(partition_rows):
        drawn[i] = _deal(random, room, rows)
        room -= drawn[i]
    return drawn


def _deal(random: np.random.Generator, room: np.ndarray, rows: int) -> np.ndarray:
    """A multivariate hypergeometric draw: the rows for one half of the shards, then for the halves of each half."""
    if len(room) == 1:
        return np.array([rows])
    half = len(room) // 2
    mine = hypergeometric(random, int(room[:half].sum()), int(room[half:].sum()), rows)
    return np.concatenate([_deal(random, room[:half], mine), _deal(random, room[half:], rows - mine)])


def shuffle_into_shards(rows: DataFrame, key: str, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with shard (from 0) and slot (its place in the shard, gapless from 0).

    ``key`` names the column that random orders are derived from, so a repeated run or task gives
    the same result; rows with equal keys are ordered by all their columns. Input columns named shard
    or slot are replaced. An empty table stays empty.
    """
    packed = rows.drop("shard", "slot").select(F.struct("*").alias("row"), F.spark_partition_id().alias("part"))
    packed = materialize(packed, "shard-rows")
    spark = rows.sparkSession
    sizes = packed.groupBy("part").count().orderBy("part").collect()
    drawn = np.cumsum(draw_counts([r["count"] for r in sizes], shards, seed), axis=1)
    deal = spark.createDataFrame([(r["part"], d.tolist()) for r, d in zip(sizes, drawn)], "part int, upto array<bigint>")

    def order(salt: int) -> list:
        return [F.xxhash64(F.lit(seed + salt), f"row.{key}"), F.xxhash64(F.lit(seed + salt), "row")]

    place = F.row_number().over(W.Window.partitionBy("part").orderBy(*order(1))) - 1
    dealt = packed.withColumn("place", place).join(deal, "part").select(
        "row", F.expr("size(filter(upto, x -> x <= place))").alias("shard")
    )

    # A shard is put in order block by block, so no task holds a whole shard.
    blocks = max(1, sum(r["count"] for r in sizes) // shards // BLOCK_ROWS)
    dealt = materialize(dealt.withColumn("block", F.pmod(F.xxhash64(F.lit(seed + 2), f"row.{key}"), F.lit(blocks))), "shard-dealt")
    before = W.Window.partitionBy("shard").orderBy("block").rowsBetween(W.Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(W.Window.partitionBy("shard", "block").orderBy(*order(3))) - 1
    return dealt.withColumn("within", within).join(starts, ["shard", "block"]).select(
        "row.*", "shard", (F.col("start") + F.col("within")).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each row of the ``documents`` table, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    return shuffle_into_shards(docs, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
