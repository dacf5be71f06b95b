"""Token-id tables: whole texts as lists of token ids in Parquet, made for selective reads.

Rows lie in ascending doc_id order over the files.  ``ids`` is dictionary
encoded while its values repeat and delta encoded otherwise (format version 2);
row groups are small and every column carries a page index, so a reader of a
few documents or of the counts alone touches only their pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clintab.llm.memo import Remembered
from clintab.llm.words import BYTE_KEYS, FOLD, distinct, hash_spans, slices, split_words

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
}


#: Text that other kinds of tokenizers encode differently as a whole than by lower-cased words.
_PROBE = "One  TWO three, Four 12\nfive."
_LETTER = np.isin(np.arange(256), [*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])
_MARK = np.isin(np.arange(256), [*b".,;:!?%&$*#"])


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(x for x in range(256) if x not in shown)}


class WordEncoder:
    """Token ids of texts, encoding each distinct word once.

    For lower-casing byte-level tokenizers that take runs of letters, digits
    and other characters apart and drop white space.  The ids of a text are
    then those of its words in turn, also with punctuation after a letter cut
    off, and upper-case ASCII words have the ids of lower-case ones.  Words with
    "<", which may name special tokens, keep their case, and so do those with
    non-ASCII characters, since an accent can merge with a letter of one case
    alone.  Words are told apart by 64-bit fingerprints.  A tokenizer of another
    kind is refused.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = _byte_letters()
        self.words = Remembered()
        if self.encode(pa.array([_PROBE]))[0].tolist() != self.tokenizer.encode(_PROBE, add_special_tokens=False).ids:
            raise ValueError("the tokenizer doesn't encode lower-cased words one by one")

    def _ids(self, word: str) -> list[int]:
        # A run of common letters is one vocabulary entry or several merged ones; anything else takes the whole way.
        low = normalize("NFC", word).lower()
        if low.isalpha() and max(low) < "\u0180":
            return [t.id for t in self.tokenizer.model.tokenize(low.encode().decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the splits between texts."""
        words = split_words(texts)
        cuts = np.flatnonzero(_MARK[words.data[1:]] & _LETTER[words.data[:-1]]) + 1
        inner = np.searchsorted(words.bounds, cuts, "right") - 1
        cuts = cuts[words.bounds[inner] != cuts]
        start, end = (np.sort(np.concatenate([x, cuts]), kind="stable") for x in (words.start, words.end))

        def code(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            raw = words.data.tobytes()
            ids = [self._ids(raw[a:b].decode()) for a, b in zip(start[new].tolist(), end[new].tolist())]
            size = np.fromiter(map(len, ids), np.int32, len(ids))
            return np.fromiter((i for x in ids for i in x), np.int32, int(size.sum())), size

        keys = hash_spans(words.data, start, end, BYTE_KEYS[FOLD])
        tagged = distinct(np.searchsorted(start, np.flatnonzero((words.data == ord("<")) | (words.data > 127)), "right") - 1)
        keys[tagged] = hash_spans(words.data, start[tagged], end[tagged], BYTE_KEYS)
        ids, ends = self.words.expand(keys, code)
        return ids, ends[np.searchsorted(start, words.bounds)]


#: Encoders stay with their worker process, so later tasks find known words.
_ENCODERS: dict[str, WordEncoder] = {}


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Write the token ids of ``docs`` (doc_id, text) as a new table at ``path``.

    ``definition`` is the JSON text of a tokenizer that drops white space;
    ``end_id`` closes each document.  A null text counts as empty, null doc_ids
    come first, equal doc_ids in order of their texts, and repeated rows stay.
    Columns: doc_id, part (number of the sorted partition), part_start (ids
    before the document in its part), n_tokens, ids.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(shared.value) or _ENCODERS.setdefault(shared.value, WordEncoder(shared.value))
        part, start = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, splits = encoder.encode(batch.column("text"))
            ids = np.insert(ids, splits[1:], end_id)
            splits = splits + np.arange(len(splits))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(np.full(batch.num_rows, part, np.int32)), pa.array(start + splits[:-1]),
                    pa.array(np.diff(splits)), pa.ListArray.from_arrays(pa.array(splits, pa.int32()), pa.array(ids, pa.int32())),
                ],
                ["doc_id", "part", "part_start", "n_tokens", "ids"],
            )
            start += int(splits[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    kinds = f"doc_id {dict(docs.dtypes)['doc_id']}, part int, part_start bigint, n_tokens bigint, ids array<int>"
    ordered.mapInArrow(run, kinds).write.options(**FILE_OPTIONS).parquet(path)


def _with_start(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Adds ``start``: the ids of earlier parts plus those before the row in its part."""
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(offsets, "part").withColumn("start", F.col("before") + F.col("part_start")).drop("before")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, part, part_start, start and n_tokens of each document, without reading any ids.

    ``start`` counts the ids of all documents before it in the table.
    """
    table = spark.read.parquet(path)
    return _with_start(table.select("doc_id", "part", "part_start", "n_tokens"), table)


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the table at ``path``: doc_id, start, n_tokens, ids_crc32.

    The checksum is taken over the ids read back, each as four bytes, lowest first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids = np.asarray(lists.flatten()).astype("<u4")
            ends = np.cumsum(np.asarray(lists.value_lengths()))
            sums = [crc32(ids[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], [*batch.schema.names[:-1], "ids_crc32"])

    table = spark.read.parquet(path)
    kind = dict(table.dtypes)["doc_id"]
    sums = table.select("doc_id", "part", "part_start", "n_tokens", "ids").mapInArrow(
        run, f"doc_id {kind}, part int, part_start bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return _with_start(sums, table).select("doc_id", "start", "n_tokens", "ids_crc32")
