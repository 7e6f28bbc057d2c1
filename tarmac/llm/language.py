"""Language identification, word first, with a backoff to shorter and shorter character runs.

A known word adds its log frequency in each language. An unseen word is judged by the longest of
its character runs that are known: those of four characters, else three, two or one. Words and
runs are counted over all labelled training documents; the model keeps those that are most frequent in
some language, with their counts in all of them, so its size does not grow with the corpus. Of languages
that fit equally well, the first in the order of their names is given.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import read_documents
from tarmac.operators.evaluate import values_at_ranks
from tarmac.sources.layers import materialize

MOST_WORDS = 80_000
MOST_RUNS = 40_000
LONGEST_RUN = 4
UNKNOWN = "und"
HELD_ENTRIES = 300_000
HELD_SCORES = 2_000_000
PIECE_WORDS = 10_000
LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    """The runs of letters in lower case."""
    return LETTERS.findall(text.lower()) if text else []


def character_runs(word: str, length: int) -> list[str]:
    """All runs of ``length`` characters of the word with a mark at both ends (the plain word for 1)."""
    marked = f"<{word}>" if length > 1 else word
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n) over all texts; tasks add up their own counts first and pass them on before they grow large."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, words in held.items():
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * len(words), pa.string()), "word": pa.array(words.keys(), pa.string()), "n": pa.array(words.values(), pa.int64())}
                )
            held.clear()

        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                held.setdefault(lang, Counter()).update(letter_words(text.as_py()))
                if sum(map(len, held.values())) > HELD_ENTRIES:
                    yield from flush()
        yield from flush()

    counted = docs.where("lang is not null and text is not null").select("text", "lang").mapInArrow(count, "lang string, word string, n bigint")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def count_runs(word_counts: DataFrame) -> DataFrame:
    """(lang, run, n) for runs of 1 to ``LONGEST_RUN`` characters, weighted by how often the words occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, defaultdict[str, int]] = {}
            for lang, word, n in zip(*(x.to_pylist() for x in batch.columns)):
                runs = found.setdefault(lang, defaultdict(int))
                for length in range(1, LONGEST_RUN + 1):
                    for run in character_runs(word, length):
                        runs[run] += n
            for lang, runs in found.items():
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * len(runs), pa.string()), "run": pa.array(runs.keys(), pa.string()), "n": pa.array(runs.values(), pa.int64())}
                )

    return word_counts.mapInArrow(count, "lang string, run string, n bigint").groupBy("lang", "run").agg(F.sum("n").alias("n"))


class LogFrequencies:
    """Log frequencies of names in each language.

    A name is stored with the languages it occurs in; ``unseen`` has its value in all others.
    """

    def __init__(self, languages: list[str], counts: dict[tuple[str, str], int]):
        at = {lang: i for i, lang in enumerate(languages)}
        names = sorted({name for _, name in counts})
        self.at = {name: i for i, name in enumerate(names)}
        place = np.array([self.at[name] for _, name in counts], np.int64)
        order = np.argsort(place, kind="stable")
        langs = np.array([at[lang] for lang, _ in counts], np.int32)[order]
        numbers = np.array(list(counts.values()), float)[order]
        self.ends = np.searchsorted(place[order], np.arange(len(names) + 1))
        self.langs, self.gains = langs, np.log(numbers / 0.5 + 1)
        self.unseen = np.log(0.5 / (np.bincount(langs, numbers, len(languages)) + 1))

    def means(self, groups: list[list[str]]) -> np.ndarray:
        """One row for each group of known names: their mean in each language."""
        sizes, width = np.array([len(x) for x in groups], np.int64), len(self.unseen)
        ids = np.array([self.at[name] for names in groups for name in names], np.int64)
        counts = self.ends[ids + 1] - self.ends[ids]
        entries = np.repeat(self.ends[ids + 1] - np.cumsum(counts), counts) + np.arange(counts.sum())
        cells = np.repeat(np.repeat(np.arange(len(groups)), sizes), counts) * width + self.langs[entries]
        sums = np.bincount(cells, self.gains[entries], len(groups) * width).reshape(-1, width)
        return self.unseen + sums / sizes[:, None]


class LanguageModel:
    """Scores texts by the log frequencies of known words and character runs."""

    def __init__(self, languages: list[str], words: dict[tuple[str, str], int], runs: dict[tuple[str, str], int]):
        self.languages = languages
        self.words, self.runs = LogFrequencies(languages, words), LogFrequencies(languages, runs)
        self.row: dict[str, int] = {}
        self.table = np.zeros((1024, len(languages)))

    def _known_runs(self, word: str) -> list[str]:
        for length in range(LONGEST_RUN, 0, -1):
            known = [x for x in character_runs(word, length) if x in self.runs.at]
            if known:
                return known
        return []

    def scores(self, words: list[str]) -> np.ndarray:
        """One row for each word: what an occurrence of it adds to each language."""
        out = np.zeros((len(words), len(self.languages)))
        known = [i for i, word in enumerate(words) if word in self.words.at]
        if known:
            out[known] = self.words.means([[words[i]] for i in known])
        runs = {i: self._known_runs(word) for i, word in enumerate(words) if word not in self.words.at}
        judged = [i for i, found in runs.items() if found]
        if judged:
            out[judged] = self.runs.means([runs[i] for i in judged])
        return out

    def _rows(self, words: list[str]) -> list[int]:
        """The rows of ``table`` with the scores of ``words``, which are worked out when first asked for."""
        if len(self.row) * len(self.languages) > HELD_SCORES:
            self.row.clear()
        new = [word for word in set(words) if word not in self.row]
        if new:
            first = len(self.row)
            self.row.update(zip(new, range(first, first + len(new))))
            while len(self.row) > len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[first : first + len(new)] = self.scores(new)
        return list(map(self.row.__getitem__, words))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        words = letter_words(text)
        if not words or not self.languages:
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        for start in range(0, len(words), PIECE_WORDS):
            rows = self._rows(words[start : start + PIECE_WORDS])
            total += self.table[rows].sum(axis=0)
        best = int(np.argmax(total))
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def most_telling(counts: DataFrame, name: str, most: int) -> dict[tuple[str, str], int]:
    """Counts by (lang, name) of up to ``most`` names, in every language they occur in.

    Names go by their share of all counts of the language in which that is highest; those that share the
    last place are left out together.
    """
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "lang").groupBy(name).agg(F.max(F.col("n") / F.col("total")).alias("share"), F.collect_list(F.struct("lang", "n")).alias("counts"))
    shares = materialize(shares, "language-shares")
    bound = values_at_ranks(shares, "share", lambda total: [total - most] if total > most else []).first()
    kept = shares.where(F.col("share") > (bound.threshold if bound else 0.0))
    return {(x.lang, r[name]): x.n for r in kept.select(name, "counts").collect() for x in r.counts}


def fit_languages(docs: DataFrame) -> LanguageModel:
    """A model of every language that ``docs`` names, from all texts with one."""
    words = materialize(count_words(docs), "language-words")
    runs = materialize(count_runs(words), "language-runs")
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    return LanguageModel(languages, most_telling(words, "word", MOST_WORDS), most_telling(runs, "run", MOST_RUNS))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score for every document, from its text alone.

    A Python worker keeps the model, and the words it has scored, from task to task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.predict(x.as_py()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def held_out() -> Column:
    """A fixed fifth of all documents, by their ids, that no model learns from."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each row of the ``documents`` table, and whether it was held out from the fit."""
    docs = read_documents(spark, data_dir)
    model = fit_languages(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
