"""Cutting repeated passages out of documents, shared by the ways of finding them."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clintab.llm.links import KeyFilter
from clintab.llm.words import Words, slices, split_words

#: A passage counts as repeated from this many words on.
SPAN = 50


def versioned(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``version``, which tells texts of the same doc_id apart."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")


def _covered(words: Words, starts: pa.Array) -> np.ndarray:
    """Which words lie in a span that begins at one of their text's ``starts``."""
    lists = starts.combine_chunks() if isinstance(starts, pa.ChunkedArray) else starts
    sizes = np.asarray(lists.value_lengths().fill_null(0), np.int64)
    at = np.repeat(words.splits[:-1], sizes) + np.asarray(lists.flatten(), np.int64)
    step = np.zeros(len(words.hashes) + SPAN + 1, np.int64)
    np.add.at(step, at, 1)
    np.add.at(step, at + SPAN, -1)
    return np.cumsum(step)[: len(words.hashes)] > 0


def _digest(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch.column("text"))
    gone = _covered(words, batch.column("_starts"))
    raw, sums = words.data.tobytes(), np.concatenate([[0], np.cumsum(gone)])
    hashes = []
    for i, (a, b) in enumerate(zip(words.splits, words.splits[1:])):
        if sums[b] == sums[a]:
            kept = raw[words.bounds[i] : words.bounds[i + 1]].split()
        else:
            kept = [raw[words.start[j] : words.end[j]] for j in range(a, b) if not gone[j]]
        hashes.append(sha256(b" ".join(kept)).hexdigest())
    counts = [pa.array(np.diff(words.splits), pa.int64()), pa.array(np.diff(sums[words.splits]), pa.int64())]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(hashes, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The texts without the covered words and the white space after them."""
    words = split_words(batch.column("text"))
    gone = _covered(words, batch.column("_starts"))
    step = np.zeros(len(words.data) + 1, np.int64)
    after = np.append(words.start[1:], len(words.data))
    last = words.splits[1:][np.diff(words.splits) > 0] - 1
    after[last] = words.bounds[1:][np.diff(words.splits) > 0]
    np.add.at(step, words.start[gone], 1)
    np.add.at(step, after[gone], -1)
    keep = np.cumsum(step)[:-1] == 0
    bounds = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
    texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(words.data[keep].tobytes()))
    at = batch.schema.get_field_index("text")
    return batch.set_column(at, "text", texts.cast(pa.string())).drop_columns(["_starts"])


def apply_spans(docs: DataFrame, spans: DataFrame, digest: bool) -> DataFrame:
    """Remove from ``docs`` the words of ``spans`` (doc_id, version, starts).

    ``digest`` returns doc_id, n_words, n_removed and kept_sha256 of the kept
    words joined by single spaces; otherwise the columns of ``docs`` come back
    with shorter texts.  Only documents that may have spans are moved.
    """
    touched = KeyFilter(spans.select("doc_id"), "doc_id")
    work = _digest if digest else _cut
    own = versioned(docs) if digest else docs
    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    kinds = ", ".join(f"`{c}` {t}" for c, t in own.dtypes)
    out = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string" if digest else kinds

    def part(may: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(batch.num_columns - 1)
                yield batch.filter(pa.array(touched.may_hold(np.asarray(ids)) == may)).select(range(batch.num_columns - 1))
        return run

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(work, slices(batches))

    hashed = own.withColumn("_id_hash", id_hash)
    moved = hashed.mapInArrow(part(True), kinds)
    version = F.col("version") if digest else F.xxhash64("text")
    keys = spans.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("starts").alias("_starts"))
    cut = moved.join(keys, (F.col("doc_id").cast("long") == F.col("_id")) & (version == F.col("_version")), "left").drop("_id", "_version").mapInArrow(finish, out)
    still = hashed.mapInArrow(part(False), kinds)
    if digest:
        still = still.withColumn("_starts", F.array().cast("array<int>")).mapInArrow(finish, out)
    return cut.union(still)
