"""Personal data in texts: fixed patterns first, then identifiers that stand in the same contexts.

E-mail addresses, IP addresses, card numbers and phone numbers of the usual forms are found by
pattern. They are the seeds of a search for others: the two words before an identifier are its
context, and contexts and identifiers form a graph. A context is trusted as far as the different
identifiers in it are known ones of one kind, an identifier as far as its contexts are trusted, and
both are worked out in turns until no other one becomes trusted. Numbers and handles of no fixed
form count as personal data once they are trusted, wherever they occur, and so does a known
identifier written in another form.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import read_documents
from tarmac.sources.layers import materialize

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![\w.,-])[0-9](?:[ ./-]?[0-9]){6,}+(\w?)")
WORD = re.compile(r"\S+")
HANDLE = re.compile(r"@[^\s@<>\"',;]+")

TRUSTED = 0.8
LEAST_SEEDS = 5  # different known identifiers that a context needs

SPANS = "array<struct<kind:string, start:bigint, end:bigint, context:string, name:string>>"


def _luhn(digits: str) -> bool:
    total = 0
    for i, x in enumerate(reversed(digits)):
        d = int(x) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (found := DOMAIN.match(text, at)):
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters, exclusive) of everything the fixed patterns find."""
    spans = [("email", *x) for x in _emails(text)]
    for m in IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(x.isdigit() for x in m[0]) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Numbers of seven digits or more and handles with an @ that overlap no base span."""
    found = [m.span() for m in NUMBER.finditer(text) if not m[1]]
    for m in HANDLE.finditer(text):
        start = m.start()
        while start and text[start - 1] in LOCAL:
            start -= 1
        found.append((start, m.end()))
    taken = sorted((a, b) for _, a, b in taken)
    starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max, initial=0))
    return [(a, b) for a, b in found if reach[bisect_left(starts, b)] <= a]


def contexts(text: str, places: list[int]) -> dict[int, str | None]:
    """Hashes of the two words before each place, whatever their case; None at the start of a text.

    Of a word that the place is in, the part before it counts. Such parts are hashed as they grow, so a
    long word full of identifiers is read once.
    """
    words = [m.span() for m in WORD.finditer(text)] if places else []
    starts = [a for a, _ in words]
    found: dict[int, str | None] = {}
    at, done, part, before = -1, 0, xxhash.xxh3_64(), ""
    for place in sorted(set(places)):
        last = bisect_left(starts, place) - 1
        if last < 0:
            found[place] = None
            continue
        if last != at:
            at, done, part = last, starts[last], xxhash.xxh3_64()
            before = xxhash.xxh3_64_hexdigest(text[slice(*words[last - 1])].casefold()) if last else ""
        end = min(place, words[last][1])
        part.update(text[done:end].casefold())
        done = end
        found[place] = f"{before} {part.hexdigest()}"
    return found


def _name(kind: str | None, text: str) -> str:
    """An identifier without the signs that its spellings differ in; the dots of an IP address tell it from a number."""
    return text if kind == "ip" else re.sub(r"[^\w@]", "", text).lower()


def find_spans(docs: DataFrame) -> DataFrame:
    """doc_id and all base spans (with a kind) and candidates (without) of each text; null counts as empty."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("context", pa.string()), ("name", pa.string())])
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                base = base_spans(text)
                spans = base + [(None, *x) for x in candidates(text, base)]
                before = contexts(text, [a for _, a, _ in spans])
                rows.append([(k, a, b, before[a], _name(k, text[a:b])) for k, a, b in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(item))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id bigint, spans {SPANS}")


def trusted_names(occurrences: DataFrame) -> DataFrame:
    """(name, kind) of the known identifiers and of unseen ones whose contexts are trusted, from (context, name, kind) with null for unseen."""
    graph = occurrences.where("context is not null").groupBy("context", "name").agg(F.max("kind").alias("seed"))
    graph = materialize(graph, "private-graph")
    known = occurrences.where("kind is not null").groupBy("name").agg(F.max("kind").alias("kind"), F.lit(1.0).alias("trust"))
    known = materialize(known, "private-known")
    size = graph.groupBy("context").agg(F.count("*").alias("names"))
    found = trusted = None
    before, count = -1, 0
    while count > before:
        held = known if found is None else known.unionByName(found)
        contexts = (
            graph.join(held, "name")
            .groupBy("context", "kind")
            .agg(F.sum("trust").alias("sum"), F.count("seed").alias("seeds"))
            .join(size, "context")
            .select("context", "kind", (F.col("sum") / F.col("names")).alias("trust"), "seeds")
            .where((F.col("trust") >= TRUSTED) & (F.col("seeds") >= LEAST_SEEDS))
        )
        contexts = materialize(contexts, "private-contexts")
        # Several trusted contexts support each other; of two kinds the better supported one stays.
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-6)))))
        found = (
            graph.where("seed is null")
            .join(contexts.select("context", "kind", "trust"), "context")
            .groupBy("name", "kind")
            .agg((1 - doubt).alias("trust"))
            .groupBy("name")
            .agg(F.max(F.struct("trust", "kind")).alias("best"))
            .select("name", "best.kind", "best.trust")
        )
        found = materialize(found.join(known.select("name"), "name", "left_anti"), "private-found")
        now = contexts.select(F.lit("context").alias("what"), F.col("context").alias("value"), "kind").unionByName(
            found.where(F.col("trust") >= TRUSTED).select(F.lit("name").alias("what"), F.col("name").alias("value"), "kind")
        )
        # All that was ever trusted, so that a name between two kinds does not keep the search going.
        trusted = materialize(now if trusted is None else trusted.unionByName(now).distinct(), "private-trusted")
        before, count = count, trusted.count()
    return known.unionByName(found.where(F.col("trust") >= TRUSTED)).select("name", "kind")


def private_spans(docs: DataFrame) -> DataFrame:
    """doc_id, base and spans for each document: arrays of (start, place of the kind in ``KINDS``, end), in order.

    ``spans`` holds the base spans and those found by context. A null or empty text has none; an empty
    table gives no rows. ``docs`` has unique doc_id.
    """
    found = materialize(find_spans(docs), "private-spans")
    loose = found.where("size(spans) > 0").select("doc_id", F.inline("spans"))
    names = trusted_names(loose.select("context", "name", "kind"))
    order = F.expr(f"array_position(array({', '.join(map(repr, KINDS))}), kind)").cast("int")
    more = (
        loose.where("kind is null").drop("kind").join(names, "name")
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", order.alias("kind"), "end")).alias("more"))
    )
    places = "array({})".format(", ".join(map(repr, KINDS)))
    base = F.expr(f"array_sort(transform(filter(spans, x -> x.kind is not null), x -> struct(x.start, int(array_position({places}, x.kind)) as kind, x.end)))")
    rows = found.select("doc_id", base.alias("base")).join(more, "doc_id", "left")
    none = F.expr("cast(array() as array<struct<start:bigint, kind:int, end:bigint>>)")
    return rows.select("doc_id", "base", F.array_sort(F.concat("base", F.coalesce("more", none))).alias("spans"))


def private_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each row of the ``documents`` table: counts by kind and all places as kind:start:end."""
    names = "array({})".format(", ".join(map(repr, KINDS)))

    def text(column: str) -> Column:
        return F.expr(f"array_join(transform({column}, x -> concat_ws(':', element_at({names}, x.kind), x.start, x.end)), ',')")

    counts = [F.expr(f"bigint(size(filter(base, x -> x.kind = {i + 1})))").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    found = private_spans(read_documents(spark, data_dir))
    return found.select("doc_id", *counts, F.sha2(text("base"), 256).alias("base_sha256"), text("spans").alias("spans"))
