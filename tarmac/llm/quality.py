"""Quality rules: fixed limits on document statistics, then a boosted-tree verdict.

The statistics come from every whole text. The trees are fitted on labelled documents, at most
``MAX_LABELLED`` of them, chosen by a hash of their ids; more symbols, repetition or capitals can
only lower a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import boosting, words
from tarmac.llm.tables import counted, read_documents, read_labels
from tarmac.sources.layers import materialize

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_LABELLED = 20_000
KEEP_FROM = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals", "n_marks"]

# Features of the trees, as ratios of the counts, and the direction in which each may move the score.
FEATURES = {
    "n_words": 0,
    "word_chars / n_words": 0,
    "n_symbols / word_chars": -1,
    "n_dup_lines / n_lines": -1,
    "n_repeat_words / n_words": -1,
    "n_lines / n_words": 0,
    "n_distinct_words / n_words": 0,
    "n_capitals / word_chars": -1,
    "n_marks / n_words": -1,
}


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each two neighbouring offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurred earlier, and whether it occurs twice or more."""
    _, first, which, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return first[which] != np.arange(len(keys)), count[which] > 1


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of every text; a null text counts as empty."""
    offsets, data = words.text_bytes(texts)
    starts, ends, row = words.word_spans(offsets, data)
    hashes = words.hash_spans(data, starts, ends)
    of_row = np.repeat(np.arange(len(texts)), np.diff(row)).astype(np.uint64)
    salt = words.mix(of_row + np.uint64(1))

    windows = words.chain(hashes, WINDOW)
    whole = np.flatnonzero(of_row[: len(windows)] == of_row[WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    _, again = _repeats(windows[whole] ^ salt[whole])
    edge = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edge, whole[again], 1)
    np.add.at(edge, whole[again] + WINDOW, -1)
    repeated = np.cumsum(edge)[:-1] > 0

    # Lines of all texts in order; those without a word are left out.
    feeds = np.flatnonzero(data == 10)
    begins, breaks = np.sort(np.concatenate([offsets[:-1], feeds + 1])), np.sort(np.concatenate([feeds, offsets[1:]]))
    held = np.searchsorted(starts, breaks) > np.searchsorted(starts, begins)
    begins, breaks = begins[held], breaks[held]
    line_row = np.searchsorted(offsets, begins, "right") - 1
    lines = words.hash_spans(data, begins, breaks) ^ words.mix(line_row.astype(np.uint64) + np.uint64(1))
    earlier, _ = _repeats(lines)

    seen, _ = _repeats(hashes ^ salt)
    inside = (data != 32) & ((data - np.uint8(9)) >= 5)
    n = len(texts)
    return {
        "n_words": np.diff(row),
        "word_chars": _per_row(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_row(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets),
        "n_dup_lines": np.bincount(line_row[earlier], minlength=n),
        "n_repeat_words": _per_row(repeated, row),
        "n_lines": np.bincount(line_row, minlength=n),
        "n_distinct_words": _per_row(~seen, row),
        "n_capitals": _per_row((data - np.uint8(65)) < 26, offsets),
        "n_marks": _per_row((data == 33) | (data == 63), offsets),
    }


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the ``COUNTS`` of every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                found = text_statistics(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(found[c], pa.int64()) for c in COUNTS)], ["doc_id", *COUNTS])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))


def features(counts: pa.RecordBatch | pa.Table) -> np.ndarray:
    """One row of ``FEATURES`` for each row of counts; a ratio over nothing is 0."""
    columns = []
    for name in FEATURES:
        over, _, under = name.partition(" / ")
        column = counts.column(over).to_numpy().astype(float)
        columns.append(column / np.maximum(counts.column(under).to_numpy(), 1) if under else column)
    return np.stack(columns, axis=1)


def fit_quality(statistics: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> boosting.Trees | None:
    """Trees fitted on the ``max_labelled`` labelled documents with the smallest hashes; None without labels of both kinds."""
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = materialize(statistics.join(known, "doc_id"), "quality-labelled")
    # Hashes are spread evenly, so the sample lies below this bound; the other rows stay out of the sort.
    bound = min(int(-(2**63) + 1.5 * max_labelled / max(known.count(), 1) * 2**64), 2**63 - 1)
    sample = known.where(F.xxhash64("doc_id") <= bound).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).toArrow()
    good = sample.column("quality").to_numpy().astype(float)
    if len(np.unique(good)) < 2:
        return None
    return boosting.fit(features(sample), good, list(FEATURES.values()))


def judge(statistics: DataFrame, model: boosting.Trees | None) -> DataFrame:
    """The statistics with base_failed (the fixed limits), quality (0 to 1) and kept."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality = model.predict(features(batch)) if model else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(quality)], [*batch.schema.names, "quality"])

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = statistics.mapInArrow(score, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", quality double")
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= KEEP_FROM))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for each document. Empty tables give no rows; without labels only the fixed limits count."""
    statistics = materialize(document_statistics(docs), "quality-statistics")
    return judge(statistics, fit_quality(statistics, labels))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    dropped = judge_documents(docs, labels).where("not kept").select("doc_id")
    return docs.join(counted(dropped), "doc_id", "left_anti")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for each row of the ``documents`` table, with trees fitted on ``labels``."""
    return judge_documents(read_documents(spark, data_dir), read_labels(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
