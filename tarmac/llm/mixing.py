"""Mixing sources to target weights under a token budget, through a tree of domain, language and source.

The budget runs down the tree in proportion to the weights. A node can take no more than its
documents hold, read ``max_epochs`` times; what it cannot take goes to its siblings first, and to
the siblings of its parent only when those are full too. Each leaf then reads its documents in a
new random order every epoch until its budget is used up, so the last epoch is a prefix.

Without a given budget the mix is the smallest one that reads every document at least once at the target
weights; short sources are repeated. Where ``max_epochs`` is too few for the weights, the mix comes as near
as it allows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import counted, read_documents
from tarmac.operators.ranks import running_totals, small, with_place
from tarmac.sources.layers import materialize

SEED = 7
LEVELS = ["domain", "language", "source"]

# Sources by domain; any other source belongs to the domain "other".
DOMAINS = {
    "web": [f"src{i}" for i in range(10)],
    "reference": [f"src{i}" for i in range(10, 15)],
    "forum": [f"src{i}" for i in range(15, 20)],
}


@dataclass(frozen=True)
class Mix:
    """Target weights by name at each level (1 for a name that is not listed), and the size of the mix."""

    domains: Mapping[str, float]
    languages: Mapping[str, float]
    sources: Mapping[str, float] | None  # None: in proportion to the tokens they hold
    share: float | None  # tokens to select, as a share of the tokens there are; None: as many as reading every document takes
    max_epochs: int


UPSAMPLED = Mix({"web": 5, "reference": 3, "forum": 2}, {"en": 5, "de": 2, "fr": 2, "es": 1}, {}, share=1.0, max_epochs=4)
EVERY_DOCUMENT = Mix(UPSAMPLED.domains, UPSAMPLED.languages, None, share=None, max_epochs=4)


def fill(budget: float, weights: Mapping[str, float], room: Mapping[str, float]) -> dict[str, float]:
    """Share ``budget`` by weight; what exceeds a member's room goes to the others by weight, while any has room."""
    given = dict.fromkeys(room, 0.0)
    open_ = {k for k in room if room[k] > 0 and weights.get(k, 1) > 0}
    left = min(budget, sum(room[k] for k in open_))
    while open_ and left > 0:
        total = sum(weights.get(k, 1) for k in open_)
        full = {k for k in open_ if room[k] <= left * weights.get(k, 1) / total}
        for k in full or open_:
            given[k] = room[k] if full else left * weights.get(k, 1) / total
        left = left - sum(given[k] for k in full) if full else 0
        open_ -= full
    return given


def allocate(tokens: Mapping[tuple, int], mix: Mix) -> dict[tuple, float]:
    """The token budget of every leaf (domain, language, source), from the tokens it holds."""

    def members(leaves: Mapping[tuple, int], level: int) -> tuple[dict[str, dict], Mapping[str, float], dict[str, float]]:
        found: dict[str, dict] = {}
        for path, held in leaves.items():
            found.setdefault(path[level], {})[path] = held
        sums = {k: sum(v.values()) for k, v in found.items()}
        weights = [mix.domains, mix.languages, mix.sources][level]
        return found, sums if weights is None else weights, {k: mix.max_epochs * x for k, x in sums.items()}

    def needed(leaves: Mapping[tuple, int], level: int) -> float:
        """The smallest budget that gives every leaf of some weight as much as it holds."""
        if level == len(LEVELS):
            return sum(leaves.values())
        found, weights, room = members(leaves, level)
        wanted = {k: weights.get(k, 1) for k in found if weights.get(k, 1) > 0}
        scale = max((needed(found[k], level + 1) / w for k, w in wanted.items()), default=0)
        return sum(min(room[k], scale * w) for k, w in wanted.items())

    def share(budget: float, leaves: Mapping[tuple, int], level: int) -> dict[tuple, float]:
        if level == len(LEVELS):
            return dict.fromkeys(leaves, budget)
        found, weights, room = members(leaves, level)
        given = fill(budget, weights, room)
        return {path: b for k, v in found.items() for path, b in share(given[k], v, level + 1).items()}

    # A little more than needed, so that rounding leaves no document out.
    budget = needed(tokens, 0) * (1 + 1e-9) if mix.share is None else mix.share * sum(tokens.values())
    return share(budget, tokens, 0)


def token_estimate() -> Column:
    """About four bytes of text to a token; one at least."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / 4)).cast("bigint")


def domain_of(source: Column) -> Column:
    name = F.lit("other")
    for domain, sources in DOMAINS.items():
        name = F.when(source.isin(sources), domain).otherwise(name)
    return name


def epoch_order(epoch: Column, seed: int) -> Column:
    """A random number for each document and epoch; an epoch is read in its order."""
    return F.xxhash64(F.lit(seed), epoch.cast("int"), "doc_id").alias("order")


def _reads(docs: DataFrame, mix: Mix, seed: int) -> DataFrame:
    rows = docs.select(
        "doc_id",
        token_estimate().alias("tokens"),
        domain_of(F.col("source")).alias("domain"),
        F.coalesce("lang", F.lit("none")).alias("language"),
        F.coalesce("source", F.lit("none")).alias("source"),
    )
    rows = materialize(rows, "mix-rows")
    held = {tuple(r[c] for c in LEVELS): r.held for r in rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("held")).collect()}
    plan = [(*path, int(budget // held[path]), int(budget % held[path])) for path, budget in allocate(held, mix).items()]
    plan = small(docs.sparkSession.createDataFrame(plan, "domain string, language string, source string, epochs int, rest bigint"), "mix-plan")

    # The last epoch is read up to the leaf's budget.
    last = rows.join(plan, LEVELS).withColumn("order", epoch_order(F.col("epochs"), seed))
    last = running_totals(last, ["order", "doc_id"], {"upto": "tokens"}, LEVELS)
    times = F.col("epochs") + (F.col("upto") - F.col("tokens") < F.col("rest")).cast("int")
    read = last.withColumn("times", times).where("times > 0")
    read = read.select("doc_id", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"), "tokens", *LEVELS)
    return read.withColumn("order", epoch_order(F.col("epoch"), seed))


def select_mix(docs: DataFrame, mix: Mix, seed: int = SEED) -> DataFrame:
    """One row for each time a document is read: doc_id, epoch (from 0), place in the epoch, tokens, domain, language, source.

    Every epoch has a random order of its own, given by place (gapless from 0). A null language or source
    is a name of its own, "none". ``docs`` has unique doc_id; an empty table gives no rows.
    """
    placed = with_place(_reads(docs, mix, seed), ["order", "doc_id"], ["epoch"])
    return placed.select("doc_id", "epoch", "place", "tokens", *LEVELS)


def mix_documents(docs: DataFrame, mix: Mix = EVERY_DOCUMENT, seed: int = SEED) -> DataFrame:
    """The documents as the mix reads them, with all their columns; one read in several epochs is repeated.

    Rows come in random order, so the copies of a document lie no closer together than others.
    """
    reads = counted(_reads(docs, mix, seed).select(F.col("doc_id").alias("read_id"), F.col("order").alias("read_order")))
    mixed = docs.join(reads, F.col("doc_id") == F.col("read_id"))
    return mixed.repartition("read_order").sortWithinPartitions("read_order").select(*[docs[c] for c in docs.columns])


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading plan over the whole ``documents`` table: as many tokens as it holds, at the target weights."""
    return select_mix(read_documents(spark, data_dir), UPSAMPLED)
