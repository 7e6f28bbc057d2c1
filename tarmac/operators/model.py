"""The smoothed log-odds delay classifier: fit, weight lookup and scoring.

The model is additive. For each feature, a group of train flights sharing
the feature's key values gets the weight ``ln(q / (1 - q))`` with the
smoothed rate ``q = (delayed + m * p) / (rows + m)``, where ``p`` is the
global train delay rate and ``m`` the smoothing strength. A flight's score
is ``prior_lo + sum(weight - prior_lo)`` over the features, where a NULL or
unseen key takes ``prior_lo`` and so adds nothing.

Fitting is one scan of the train rows: a grouping-sets aggregate with one
set per feature plus the empty set (the prior). The same aggregate carries
the mean departure delay, so the four risk profiles come out of it too.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import round_half_away
from tarmac.operators.reports import RISK_PROFILES, grouping_id_of
from tarmac.sources.layers import materialize, read_table, write_table

# The classifier's twelve features in the order their weights are summed,
# each with the key columns that define its groups.
FEATURES: dict[str, tuple[str, ...]] = {
    "airline": ("AIRLINE_CODE",),
    "route": ("ORIGIN", "DEST"),
    "hour": ("DEP_HOUR",),
    "month": ("FL_MONTH",),
    "dow": ("FL_DOW",),
    "dist": ("DIST_BUCKET",),
    "origin": ("ORIGIN",),
    "dest": ("DEST",),
    "airline_hour": ("AIRLINE_CODE", "DEP_HOUR"),
    "origin_hour": ("ORIGIN", "DEP_HOUR"),
    "route_month": ("ORIGIN", "DEST", "FL_MONTH"),
    "airline_dow": ("AIRLINE_CODE", "FL_DOW"),
}

# Every key column any feature uses, in the order of the long weight table.
KEY_COLUMNS: tuple[str, ...] = ("AIRLINE_CODE", "ORIGIN", "DEST", "DEP_HOUR", "FL_MONTH", "FL_DOW", "DIST_BUCKET")

# Pseudo-rows at the global rate added to every group.
SMOOTHING = 50.0

# Rows of weight tables that scoring broadcasts, all together; what goes beyond is
# joined with a shuffle. A row holds at most three keys and its weights.
MAX_BROADCAST_ROWS = 2_000_000


@dataclass(frozen=True)
class Prior:
    """Global train delay rate: rows, delayed rows, rate and its log-odds."""

    n: int
    n_pos: int
    p: float
    prior_lo: float


@dataclass
class LogOddsModel:
    """A fitted classifier.

    ``stats`` holds one row per (feature set, key values) with ``rows``,
    ``delayed`` and ``avg_delay``; ``weights`` is the long weight table
    (``feature``, the seven key columns, ``weight``). Both are small and
    already materialised. A model that was saved and loaded has no ``stats``.
    """

    prior: Prior
    features: dict[str, tuple[str, ...]]
    stats: DataFrame | None
    weights: DataFrame
    sizes: dict[str, int]

    def table(self, feature: str) -> DataFrame:
        """The weight table of one feature: its key columns and ``lo_<feature>``."""
        keys = self.features[feature]
        return self.weights.filter(F.col("feature") == F.lit(feature)).select(
            *keys, F.col("weight").alias(f"lo_{feature}")
        )


def grouping_keys(features: Mapping[str, Sequence[str]]) -> list[str]:
    used = {k for keys in features.values() for k in keys}
    return [k for k in KEY_COLUMNS if k in used] + sorted(used - set(KEY_COLUMNS))


def group_stats(train: DataFrame, features: Mapping[str, Sequence[str]] = FEATURES, label: str = "IS_DELAYED") -> DataFrame:
    """Rows, delayed rows and mean departure delay per key of every feature, plus the global row.

    One scan and one shuffle for all features. NULL keys form their own
    groups; ``gid`` (Spark's ``grouping_id``) tells the sets apart.
    """
    keys = grouping_keys(features)
    sets = [[F.col(k) for k in cols] for cols in features.values()] + [[]]
    return (
        train.select(*keys, label, "DEP_DELAY")
        .groupingSets(sets, *keys)
        .agg(
            F.grouping_id().alias("gid"),
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col(label).cast("bigint")).alias("delayed"),
            F.avg("DEP_DELAY").alias("avg_delay"),
        )
    )


def prior_from_counts(n: int, n_pos: int) -> Prior:
    """The prior of ``n`` rows with ``n_pos`` delayed; fails when it is not finite."""
    if n <= 0:
        raise ValueError("no train rows: the prior delay rate is undefined")
    p = n_pos / n
    if p <= 0.0 or p >= 1.0:
        raise ValueError(f"train rows are all of one class (delay rate {p}); the prior log-odds is infinite")
    return Prior(n, n_pos, p, math.log(p / (1.0 - p)))


def prior(train: DataFrame, label: str = "IS_DELAYED") -> Prior:
    """The global prior of ``train`` from one global aggregate."""
    row = train.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("bigint")).alias("n_pos")).first()
    return prior_from_counts(int(row["n"] or 0), int(row["n_pos"] or 0))


def smoothed_log_odds(rows: Column, delayed: Column, p: float, strength: float = SMOOTHING) -> Column:
    """``ln(q / (1 - q))`` with ``q = (delayed + strength * p) / (rows + strength)``."""
    q = (delayed.cast("double") + F.lit(strength * p)) / (rows.cast("double") + F.lit(strength))
    return F.log(q / (F.lit(1.0) - q))


def fit(
    train: DataFrame,
    features: Mapping[str, Sequence[str]] = FEATURES,
    label: str = "IS_DELAYED",
    strength: float = SMOOTHING,
) -> LogOddsModel:
    """Fit the prior and the weight tables of ``features`` on ``train``.

    The group statistics are written once to the shared work folder, so
    scoring and the risk profiles reuse them without rescanning train rows,
    and a lost executor does not trigger a refit.
    """
    feats = {name: tuple(cols) for name, cols in features.items()}
    keys = grouping_keys(feats)
    stats = materialize(group_stats(train, feats, label), "fit-stats")
    all_gid = (1 << len(keys)) - 1
    # One small job: the global row (the prior) and the size of every weight table.
    per_set = stats.groupBy("gid").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("rows").alias("rows"), F.sum("delayed").alias("delayed")
    ).collect()
    by_gid = {int(r["gid"]): r for r in per_set}
    top = by_gid.get(all_gid)
    pr = prior_from_counts(int(top["rows"]) if top else 0, int(top["delayed"] or 0) if top else 0)

    gids = {name: grouping_id_of(keys, cols) for name, cols in feats.items()}
    sizes = {name: int(by_gid[g]["groups"]) if g in by_gid else 0 for name, g in gids.items()}
    return LogOddsModel(pr, feats, stats, _weights(stats, feats, pr, strength), sizes)


def _weights(stats: DataFrame, features: Mapping[str, Sequence[str]], pr: Prior, strength: float) -> DataFrame:
    """Feature, key columns and smoothed log-odds of every group in ``group_stats`` output."""
    keys = grouping_keys(features)
    name_of = None
    for name, cols in features.items():
        cond = F.col("gid") == F.lit(grouping_id_of(keys, cols))
        name_of = F.when(cond, F.lit(name)) if name_of is None else name_of.when(cond, F.lit(name))
    key_cols = [F.col(k) if k in keys else F.lit(None).cast(_key_type(k)).alias(k) for k in dict.fromkeys([*KEY_COLUMNS, *keys])]
    weight = smoothed_log_odds(F.col("rows"), F.col("delayed"), pr.p, strength)
    return stats.filter(F.col("gid") != F.lit((1 << len(keys)) - 1)).select(name_of.alias("feature"), *key_cols, weight.alias("weight"))


SETTINGS = "n bigint, n_pos bigint, threshold double"


def save_model(model: LogOddsModel, threshold: float, path: str) -> None:
    """Write the weights, the prior's counts and the decision threshold to the folder ``path``, replacing a saved model."""
    write_table(weights_long(model), f"{path}/weights")
    settings = [(model.prior.n, model.prior.n_pos, float(threshold))]
    write_table(model.weights.sparkSession.createDataFrame(settings, SETTINGS).coalesce(1), f"{path}/settings")


def load_model(spark: SparkSession, path: str, features: Mapping[str, Sequence[str]] = FEATURES) -> tuple[LogOddsModel, float]:
    """A saved model, ready to score, and its threshold; nothing is fitted again."""
    keys = ", ".join(f"{k} {_key_type(k)}" for k in KEY_COLUMNS)
    weights = read_table(spark, f"{path}/weights", f"feature string, {keys}, weight double")
    settings = read_table(spark, f"{path}/settings", SETTINGS).first()
    sizes = {r["feature"]: r["count"] for r in weights.groupBy("feature").count().collect()}
    feats = {name: tuple(cols) for name, cols in features.items()}
    return LogOddsModel(prior_from_counts(settings.n, settings.n_pos), feats, None, weights, sizes), settings.threshold


def _key_type(key: str) -> str:
    return "string" if key in ("AIRLINE_CODE", "ORIGIN", "DEST") else "int"


def weights_long(model: LogOddsModel) -> DataFrame:
    """The long weight table: feature, the seven key columns (NULL outside a feature's keys), weight."""
    return model.weights.select("feature", *KEY_COLUMNS, "weight")


def profiles_from_stats(stats: DataFrame, features: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
    """The four risk profiles from ``group_stats`` output computed over ``features``.

    Each needs its key set among the features (airline, route, hour, month);
    the numbers equal a direct group-by of the same rows.
    """
    keys = grouping_keys(features)
    out = {}
    for name, (cols, prefix) in RISK_PROFILES.items():
        gid = grouping_id_of(keys, cols)
        rows = stats.filter(F.col("gid") == F.lit(gid))
        out[name] = rows.select(
            *cols,
            round_half_away(F.col("avg_delay"), 2).alias(f"{prefix}_avg_delay"),
            round_half_away(F.col("delayed").cast("double") / F.col("rows").cast("double") * F.lit(100.0), 2).alias(
                f"{prefix}_delay_rate"
            ),
        ).filter(F.col(f"{prefix}_avg_delay").isNotNull())
    return out


def risk_profiles(model: LogOddsModel) -> dict[str, DataFrame]:
    """The four train risk profiles, read off the fit's group statistics (no extra scan)."""
    return profiles_from_stats(model.stats, model.features)


# Key sets of the four risk profiles, as features of a group-statistics pass.
PROFILE_SETS: dict[str, tuple[str, ...]] = {prefix: cols for cols, prefix in RISK_PROFILES.values()}


def profiles_of(train: DataFrame, label: str = "IS_DELAYED") -> dict[str, DataFrame]:
    """The four risk profiles of ``train`` from one grouping-sets scan, written once."""
    stats = materialize(group_stats(train, PROFILE_SETS, label), "profile-stats")
    return profiles_from_stats(stats, PROFILE_SETS)


def look_up(
    df: DataFrame,
    tables: Mapping[str, tuple[Sequence[str], DataFrame]],
    sizes: Mapping[str, int],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``df`` with each table on its key columns; the row count stays.

    Tables are broadcast, smallest first, while their counted rows stay within
    ``max_broadcast_rows`` together, so the flight rows are not shuffled at all in the usual
    case. Others are joined with a shuffle on their keys, where adaptive execution
    splits skewed keys. NULL keys never match, so their groups are dropped before the join.
    """
    room, sent = max_broadcast_rows, set()
    for name in sorted(tables, key=lambda x: sizes.get(x, 0)):
        room -= sizes.get(name, 0)
        if room >= 0:
            sent.add(name)
    for name, (keys, table) in tables.items():
        table = table.dropna(subset=list(keys))
        df = df.join(F.broadcast(table) if name in sent else table, list(keys), "left")
    return df


def attach_weights(df: DataFrame, model: LogOddsModel, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``lo_<feature>`` for every feature, the prior where a key is NULL or unseen."""
    looked_up = {f"lo_{name}" for name in model.features}
    df = df.drop(*looked_up)
    out = look_up(df, {name: (keys, model.table(name)) for name, keys in model.features.items()}, model.sizes, max_broadcast_rows)
    prior_lo = F.lit(model.prior.prior_lo)
    return out.select(*df.columns, *[F.coalesce(F.col(f"lo_{name}"), prior_lo).alias(f"lo_{name}") for name in model.features])


def score_column(model: LogOddsModel) -> Column:
    """``SCORE``: the weights summed in feature order minus ``(features - 1) * prior_lo``."""
    total = None
    for name in model.features:
        term = F.col(f"lo_{name}")
        total = term if total is None else total + term
    return total - F.lit((len(model.features) - 1) * model.prior.prior_lo)


def score(df: DataFrame, model: LogOddsModel, keep_weights: bool = False, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``SCORE`` to every row of ``df`` (which must carry the model's key columns)."""
    cols = df.columns
    scored = attach_weights(df, model, max_broadcast_rows).withColumn("SCORE", score_column(model))
    if keep_weights:
        return scored
    return scored.select(*cols, "SCORE")


def score_strengths(df: DataFrame, model: LogOddsModel, strengths: Sequence[float], max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """One row per row of ``df`` and smoothing strength: the columns of ``df``, strength and SCORE.

    The counts behind the weights are looked up once; they give the weights of every strength.
    """
    keys = grouping_keys(model.features)
    prior_lo = model.prior.prior_lo
    tables = {}
    for name, cols in model.features.items():
        groups = model.stats.filter(F.col("gid") == F.lit(grouping_id_of(keys, cols)))
        weights = F.array(*[smoothed_log_odds(F.col("rows"), F.col("delayed"), model.prior.p, s) for s in strengths])
        tables[name] = (cols, groups.select(*cols, weights.alias(f"los_{name}")))
    found = look_up(df, tables, model.sizes, max_broadcast_rows)
    scores = []
    for n, strength in enumerate(strengths):
        total = sum((F.coalesce(F.col(f"los_{name}")[n], F.lit(prior_lo)) for name in tables), F.lit(0.0))
        scores.append(F.struct(F.lit(float(strength)).alias("strength"), (total - F.lit((len(tables) - 1) * prior_lo)).alias("SCORE")))
    return found.select(*df.columns, F.inline(F.array(*scores)))
