"""Removing passages that repeat across documents, found by windows of three lines and of 32 words.

Lines without a word are passed over. Every run of three neighbouring lines of a document is hashed,
and so are runs of 32 words wherever lines start and end and at places chosen by the words
themselves: of every 20 neighbouring runs the one with the smallest hash. A passage of 51 words or
more therefore has a hashed run in common with each of its copies, however both are broken into lines.

Where a run occurs more than once in the corpus, its first occurrence (by doc_id, then place) stays, and
all later ones go; overlapping runs merge into one longer passage. A run that overlaps the first occurrence
is part of it and stays, so a line repeated a few times in a row is left alone. A copy that starts or ends within a
line can leave up to 19 words at that end.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import words
from tarmac.llm.tables import read_documents
from tarmac.sources.layers import materialize

WINDOW = 3
RUN_DOUBLINGS = 5
RUN_WORDS = 1 << RUN_DOUBLINGS
CHOICE = 20  # neighbouring runs of words of which one is hashed


def line_runs(text: bytes, window: int) -> Iterator[tuple[int, int, int]]:
    """First byte, end and hash of every run of ``window`` lines with words."""
    lines = text.split(b"\n")
    if len(lines) < window:
        return
    starts = list(accumulate((len(x) + 1 for x in lines), initial=0))
    held = [i for i, x in enumerate(lines) if x.decode().strip()]
    for run in zip(*(held[k:] for k in range(window))):
        yield starts[run[0]], starts[run[-1]] + len(lines[run[-1]]), xxhash.xxh3_64_intdigest(b"\n".join(lines[i] for i in run))


def word_runs(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte in the row, end and hash of the chosen runs of words."""
    starts, ends, before = words.word_spans(offsets, data)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    hashes = words.hash_spans(data, starts, ends)
    for i in range(RUN_DOUBLINGS):
        half = 1 << i
        hashes = words.mix(hashes[:-half] * np.uint64(0x9E3779B97F4A7C15) + hashes[half:])
    if not len(hashes):
        return row[:0], starts[:0], ends[:0], hashes
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    fresh = np.flatnonzero((np.diff(line) != 0) | (np.diff(row) != 0)) + 1  # words that begin a line, but the very first
    chosen = [[0, len(starts) - RUN_WORDS], fresh, fresh - RUN_WORDS]
    if len(hashes) >= CHOICE:
        least = np.lib.stride_tricks.sliding_window_view(hashes, CHOICE).argmin(axis=1)
        at = np.flatnonzero(row[: len(least)] == row[RUN_WORDS + CHOICE - 2 :])
        chosen.append(at + least[at])
    at = np.unique(np.concatenate(chosen))
    at = at[(at >= 0) & (at < len(hashes))]
    at = at[row[at] == row[at + RUN_WORDS - 1]]
    return row[at], starts[at] - offsets[row[at]], ends[at + RUN_WORDS - 1] - offsets[row[at]], hashes[at]


def text_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, first, last, hash) for the hashed runs of lines and words; first byte and end in the UTF-8 text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.slices(batch, "text"):
                offsets, data = words.text_bytes(rows.column("text"))
                lines = [(i, *run) for i in range(rows.num_rows) for run in line_runs(data[offsets[i] : offsets[i + 1]].tobytes(), window)]
                lines = [np.array(x, np.uint64) for x in zip(*lines)] or [np.zeros(0, np.uint64)] * 4
                row, first, last, found = (np.concatenate([x, y.astype(np.uint64)]) for x, y in zip(lines, word_runs(offsets, data)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(row)), *(pa.array(x.view(np.int64)) for x in (first, last, found))],
                    ["doc_id", "first", "last", "hash"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, first bigint, last bigint, hash bigint")


def without_runs(text: str, runs: list[dict]) -> tuple[str, int]:
    """The text without the given byte ranges, and how many lines went; one goes if no word of it is left."""
    data = text.encode()
    keep = np.ones(len(data) + 1, bool)
    for run in runs:
        # The space after a passage goes with it.
        keep[run["first"] : run["last"] + (data[run["last"] : run["last"] + 1] == b" ")] = False
    left, start, removed = [], 0, 0
    for line in data.split(b"\n"):
        held = keep[start : start + len(line) + 1]
        start += len(line) + 1
        if not held.all():
            line = np.frombuffer(line, np.uint8)[held[:-1]].tobytes()
            if not line.decode().strip():
                removed += 1
                continue
        left.append(line)
    return b"\n".join(left).decode(), removed


def repeated_runs(windows: DataFrame) -> DataFrame:
    """doc_id and runs, an array of (first, last), for the windows that have an earlier copy."""
    place = F.struct("doc_id", "first", "last")
    kept = windows.groupBy("hash").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1").select("hash", "kept")
    # Written first, so that the join below can split a passage that very many documents have.
    kept = materialize(kept, "repeated-hashes")
    inside = (F.col("doc_id") == F.col("kept.doc_id")) & (F.col("first") < F.col("kept.last"))
    later = windows.join(kept, "hash").where((place > F.col("kept")) & ~inside)
    return later.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, text without repeated passages, n_lines and n_removed (lines before, and lines taken out whole).

    A null text stays null. Texts of fewer lines than a window and fewer than 32 words stay as they are.
    ``docs`` has unique doc_id; an empty table gives no rows.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, removed = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                text, runs = text.as_py(), runs.as_py()
                before.append(text.count("\n") + 1 if text else 0)
                text, gone = without_runs(text, runs) if runs else (text, 0)
                texts.append(text)
                removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_lines", "n_removed"],
            )

    runs = repeated_runs(text_windows(docs, window))
    return docs.select("doc_id", "text").join(runs, "doc_id", "left").mapInArrow(remove, "doc_id bigint, text string, n_lines bigint, n_removed bigint")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row of the ``documents`` table without passages that an earlier document or line has."""
    return remove_repeated_lines(read_documents(spark, data_dir))
