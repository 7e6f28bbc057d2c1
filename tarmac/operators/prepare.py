"""Cleaning, labelling, features and splits of flight rows.

All operators are ``DataFrame -> DataFrame`` projections or filters: they
add no shuffle and fuse into the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    DELAY_CAUSES,
    DELAY_LIMIT_MIN,
    NO_DELAY,
    exceeds,
    first_positive,
    hash_bucket,
    hhmm_hour,
    key_text,
    width_band,
)
from tarmac.schema import FLIGHT_KEY

# Fields a flight must carry to be usable: both delays and the carrier and
# airports it is grouped by.
REQUIRED_FIELDS: tuple[str, ...] = ("DEP_DELAY", "ARR_DELAY", "ORIGIN", "DEST", "AIRLINE_CODE")

# Split of the hash buckets 0-99: train below 70, validation below 85, test above.
SPLIT_EDGES: tuple[int, int] = (70, 85)
SPLIT_SEED = 42
SPLIT_NAMES: tuple[str, str, str] = ("train", "validation", "test")


def require_fields(df: DataFrame, cols: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Keep rows whose ``cols`` are all non-NULL; nothing else is dropped.

    NaN is not NULL and survives, as do duplicates, negative delays and rows
    with no date, time or distance. ``IsNotNull`` filters reach the Parquet scan.
    """
    cond = None
    for c in cols:
        test = F.col(c).isNotNull()
        cond = test if cond is None else cond & test
    return df.filter(cond) if cond is not None else df


def label_delay(df: DataFrame, source: str = "DEP_DELAY", limit: float = DELAY_LIMIT_MIN, name: str = "IS_DELAYED") -> DataFrame:
    """Add ``name`` = 1 when ``source`` > ``limit`` (exactly ``limit`` is on time)."""
    return df.withColumn(name, exceeds(source, limit))


def attribute_cause(
    df: DataFrame, rules: Sequence[tuple[str, str]] = DELAY_CAUSES, default: str = NO_DELAY, name: str = "DELAY_CAUSE"
) -> DataFrame:
    """Add ``name``: the label of the first positive cause column, else ``default``."""
    return df.withColumn(name, first_positive(rules, default))


def clean_flights(raw: DataFrame) -> DataFrame:
    """Raw flights to the clean layer: required fields present, delay label and cause added."""
    return attribute_cause(label_delay(require_fields(raw)))


def add_features(df: DataFrame, date_col: str = "FL_DATE") -> DataFrame:
    """Add the model features DEP_HOUR, FL_MONTH, FL_DOW (1 Sunday .. 7 Saturday) and DIST_BUCKET.

    Each is NULL when its source is.
    """
    return df.withColumns(
        {
            "DEP_HOUR": hhmm_hour("CRS_DEP_TIME"),
            "FL_MONTH": F.month(date_col),
            "FL_DOW": F.dayofweek(date_col),
            "DIST_BUCKET": width_band("DISTANCE"),
        }
    )


def split_of_bucket(bucket: Column, edges: tuple[int, int] = SPLIT_EDGES, names: tuple[str, str, str] = SPLIT_NAMES) -> Column:
    return (
        F.when(bucket < F.lit(edges[0]), F.lit(names[0]))
        .when(bucket < F.lit(edges[1]), F.lit(names[1]))
        .otherwise(F.lit(names[2]))
    )


def assign_split(
    df: DataFrame,
    key: Sequence[str] = FLIGHT_KEY,
    seed: int = SPLIT_SEED,
    edges: tuple[int, int] = SPLIT_EDGES,
) -> DataFrame:
    """Add ``bucket`` (0-99) and ``split`` from a hash of the flight's identity.

    The split depends only on the key values, so it is reproducible across
    runs, partitionings and engines, and repeated rows share a split.
    """
    with_bucket = df.withColumn("bucket", hash_bucket(key_text(key), seed, 100))
    return with_bucket.withColumn("split", split_of_bucket(F.col("bucket"), edges))


def row_draw(seed: int = SPLIT_SEED) -> Column:
    """A number in [0, 1) for each row of a Parquet scan, from its file and its place there.

    The same on every scan of the same files, however they are cut into tasks.
    """
    drawn = F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return F.shiftrightunsigned(drawn, 11) / F.lit(float(1 << 53))


def random_split(
    df: DataFrame, weights: Sequence[float] = (0.7, 0.15, 0.15), seed: int = SPLIT_SEED, draw: str | None = None
) -> DataFrame:
    """Add ``split``, each row placed independently at random by ``weights``.

    ``draw`` names a column of ``row_draw`` numbers, which is then dropped; it keeps the split the same
    when ``df`` is scanned again. Without it the draw holds for one scan only.
    """
    total = float(sum(weights))
    first = weights[0] / total
    second = first + weights[1] / total
    # Draw once into a column: each occurrence of rand() in an expression is
    # its own generator, so the split must read the drawn value.
    drawn = df.withColumn("_u", F.col(draw) if draw else F.rand(seed))
    u = F.col("_u")
    return drawn.withColumn(
        "split",
        F.when(u < F.lit(first), F.lit(SPLIT_NAMES[0]))
        .when(u < F.lit(second), F.lit(SPLIT_NAMES[1]))
        .otherwise(F.lit(SPLIT_NAMES[2])),
    ).drop("_u", *([draw] if draw else []))


def stage_counts(raw: DataFrame, split_key: Sequence[str] = FLIGHT_KEY, seed: int = SPLIT_SEED) -> DataFrame:
    """Rows at each stage: raw, clean, train, validation and test, in one scan.

    A single global aggregate with conditional counts replaces one count per
    stage; the five numbers are then unpivoted to rows.
    """
    clean_cond = None
    for c in REQUIRED_FIELDS:
        test = F.col(c).isNotNull()
        clean_cond = test if clean_cond is None else clean_cond & test
    bucket = hash_bucket(key_text(split_key), seed, 100)
    hashed = raw.select(clean_cond.alias("is_clean"), bucket.alias("bucket"))
    staged = hashed.select("is_clean", F.when(F.col("is_clean"), split_of_bucket(F.col("bucket"))).alias("split"))
    totals = staged.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col("is_clean")).alias("clean"),
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "validation").alias("validation"),
        F.count_if(F.col("split") == "test").alias("test"),
    )
    stages = ["raw", "clean", "train", "validation", "test"]
    return totals.unpivot([], stages, "stage", "n_rows").select("stage", F.col("n_rows").cast("bigint"))
