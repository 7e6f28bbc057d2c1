"""Packing documents into token sequences of one length, by concatenating and cutting.

Documents are laid end to end, each followed by a separator token, and the line is cut into
windows of fixed length; only the last window is padded. A first pass tokenises every text and
adds up the tokens of each partition. A prefix sum over these totals gives every partition, and so
every document, its place on the whole line. A second pass cuts each document where the windows
end. A window that crosses documents or partitions is described by one record for each piece.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import words
from tarmac.llm.tables import read_documents
from tarmac.sources.layers import materialize

SEQUENCE_TOKENS = 1024
SEPARATOR = 0
IDS = "<u4"

# How the tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoder(ranks: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file, with the added tokens that the JSON file of the same name lists."""
    with open(ranks, "rb") as lines:
        pairs = [line.split() for line in lines]
    with open(os.path.splitext(ranks)[0] + ".json", encoding="utf-8") as whole:
        added = {x["content"]: x["id"] for x in json.load(whole)["added_tokens"]}
    return tiktoken.Encoding(ranks, pat_str=SPLIT, mergeable_ranks={base64.b64decode(k): int(v) for k, v in pairs}, special_tokens=added)


def tokenize(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The token ids of every document with its separator, and where they start within the partition.

    Returns doc_id, part, part_start, ids (32-bit numbers as bytes). A null text counts as empty.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        end, part, start = np.array([SEPARATOR], IDS), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in words.slices(batch, "text"):
                ids = [np.concatenate([np.array(own.encode(x.as_py() or "", allowed_special="all"), IDS), end]) for x in rows.column("text")]
                sizes = np.array([len(x) for x in ids], np.int64)
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(ids), part), pa.int32()), pa.array(starts), pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["doc_id", "part", "part_start", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, part int, part_start bigint, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document, with the tokenizer of a rank file: doc_id, start, length, doc_tokens, sequence_id, offset, ids_crc32, ids.

    ``start`` counts the document's tokens before the piece, ``offset`` is its place in the sequence.
    ``ids`` is null unless ``with_ids``. Repeated documents are packed as often as they occur; an empty
    text is its separator alone; an empty table gives no rows.
    """
    tokens = materialize(tokenize(docs, tokenizer), "pack-tokens")
    totals = tokens.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("bigint").alias("n")).orderBy("part").collect()
    before, offsets = 0, {}
    for row in totals:  # one number for each partition
        offsets[row.part] = before
        before += row.n

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, data = words.value_bytes(batch.column("ids").cast(pa.large_binary()))
            begins, sizes = bounds[:-1] // 4, np.diff(bounds) // 4
            part = np.array([offsets[x] for x in batch.column("part").to_pylist()], np.int64)
            places = part + batch.column("part_start").to_numpy()
            pieces = (places + sizes - 1) // length - places // length + 1
            row = np.repeat(np.arange(batch.num_rows), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            # A document's first piece starts with it, the others where a sequence does.
            start = np.where(nth == 0, 0, nth * length - places[row] % length)
            edges = np.append(begins[row] + start, bounds[-1] // 4)
            ids = pa.nulls(len(row), pa.list_(pa.int32()))
            if with_ids:
                ids = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(data.view(np.int32)))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(row)),
                    "start": start,
                    "length": np.diff(edges),
                    "doc_tokens": sizes[row],
                    "sequence_id": (places[row] + start) // length,
                    "offset": (places[row] + start) % length,
                    "ids_crc32": np.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(edges, edges[1:])], np.int64),
                    "ids": ids,
                }
            )

    return tokens.mapInArrow(
        cut,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids_crc32 bigint, ids array<int>",
    )


def sequences(pieces: DataFrame, length: int = SEQUENCE_TOKENS, padding: int = SEPARATOR) -> DataFrame:
    """The finished sequences: sequence_id, ids (all of ``length``, the last one padded), and starts of its pieces."""
    joined = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    ids = F.flatten("pieces.ids")
    return joined.select(
        "sequence_id", F.concat(ids, F.array_repeat(F.lit(padding), F.lit(length) - F.size(ids))).alias("ids"), F.col("pieces.offset").alias("starts")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every row of the ``documents`` table, packed into sequences of 1,024 tokens."""
    return pack_table(read_documents(spark, data_dir))


def pack_table(docs: DataFrame) -> DataFrame:
    """``pack`` with the byte-level tokenizer of 50,000 tokens in the folder that TOKENIZER_DIR names, without the ids."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), with_ids=False).drop("ids")
