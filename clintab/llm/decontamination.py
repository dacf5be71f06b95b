"""Find benchmark passages in training documents by winnowed fingerprints.

A benchmark window is ``SPAN`` consecutive words of an item; a shorter item is
one window.  Documents and items are reduced to the smallest hash of every run
of ``SPAN - GRAM + 1`` consecutive ``GRAM``-word shingles.  A shared window
holds such a run, so both sides keep the same fingerprint in it: joining the
fingerprints finds every shared window, and comparing the windows around each
joined fingerprint tells exactly which ones are shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clintab.llm.words import ALNUM, mix, slices, split_words, window_hashes, winnow, within_texts

SPAN = 13
GRAM = 5
RUN = SPAN - GRAM + 1
#: Bits of the filter that spares documents' fingerprints no item has: a power of two, the same for any input.
FILTER_BITS = 1 << 22
_PAGE = 32768  # bits in one value of Spark's bitmap functions

_MARK = pa.struct([("mark", pa.int64()), ("at", pa.int32()), ("size", pa.int32()), ("windows", pa.list_(pa.int64()))])
_MARKS = "array<struct<mark: bigint, at: int, size: int, windows: array<bigint>>>"


def _marks(texts: pa.Array, short: list[int], known: np.ndarray | None, items: bool) -> tuple[np.ndarray, pa.Array]:
    """Word counts, and per text its fingerprints with the hashes of the windows around them.

    ``short`` lists window sizes below SPAN; of those, texts give every window
    (``items``: only the whole text).  ``known`` keeps what the filter holds.
    """
    words = split_words(texts, ALNUM, fold=True)
    n = np.diff(words.splits)
    grams, spans = window_hashes(words.hashes, GRAM), window_hashes(words.hashes, SPAN)
    inside = within_texts(words.splits, SPAN, len(words.hashes))
    held = lambda x: slice(None) if known is None else known[(x % np.uint64(FILTER_BITS)).astype(np.int64)]
    at = winnow(grams, inside, RUN)
    at = at[held(grams[at])]
    spans = np.concatenate([np.zeros(RUN - 1, np.uint64), np.where(inside, spans, 0), np.zeros(RUN, np.uint64)])
    found = [(at, np.full(len(at), SPAN), grams[at], spans[at[:, None] + np.arange(RUN)])]
    for size in short:
        whole = mix(window_hashes(words.hashes, size) + np.uint64(size))
        use = within_texts(words.splits, size, len(words.hashes))
        if items:
            starts = words.splits[:-1][n == size]
            use = np.isin(np.arange(len(whole)), starts)
        at = np.flatnonzero(use)
        at = at[held(whole[at])]
        own = np.zeros((len(at), RUN), np.uint64)
        own[:, -1] = whole[at]
        found.append((at, np.full(len(at), size), whole[at], own))
    at, size, mark, windows = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(at, kind="stable")
    at, size, mark, windows = at[order], size[order], mark[order], windows[order]
    splits = np.searchsorted(at, words.splits)
    text = np.searchsorted(words.splits, at, "right") - 1
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * RUN, pa.int32()), pa.array(windows.ravel().view(np.int64)))
    marks = pa.StructArray.from_arrays(
        [pa.array(mark.view(np.int64)), pa.array((at - words.splits[text]).astype(np.int32)), pa.array(size.astype(np.int32)), lists],
        fields=list(_MARK),
    )
    return n, pa.ListArray.from_arrays(pa.array(splits, pa.int32()), marks)


def _marked(df: DataFrame, key: str, short: list[int], known: np.ndarray | None, items: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n, marks = _marks(batch.column("text"), short, known, items)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(n, pa.int64()), marks], [*batch.schema.names[:-1], "n_words", "marks"])

    kinds = "".join(f"`{c}` {t}, " for c, t in df.dtypes if c != "text")
    return df.mapInArrow(run, f"{kinds}n_words bigint, marks {_MARKS}")


def _filter_of(marks: DataFrame) -> np.ndarray:
    """Which values modulo FILTER_BITS occur among ``marks``: at most FILTER_BITS bits reach the driver."""
    slot = F.col("mark").bitwiseAND(F.lit(FILTER_BITS - 1))
    pages = marks.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / _PAGE).alias("page")).agg(
        F.bitmap_construct_agg(F.col("slot") % _PAGE).alias("bits")
    )
    known = np.zeros(FILTER_BITS, bool)
    for page, bits in pages.collect():
        known[page * _PAGE : (page + 1) * _PAGE] = np.unpackbits(np.frombuffer(bytes(bits), np.uint8), bitorder="little")
    return known


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the words and items of ``benchmark`` (item_id, text) found in it.

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z lower-cased.  Returns doc_id, n_words, n_hit (words inside any shared
    window), n_items, items_sha256 (of the item ids sorted as text and joined
    by commas) and contaminated (a twentieth of the words or more are hit).
    Null and empty texts have no words and are never contaminated; items
    without words match nothing; a null item id is left out of n_items;
    repeated rows and null doc_ids get a row each; other columns are ignored.
    """
    items = benchmark.select("item_id", "text")
    sized = _marked(items, "item_id", list(range(1, SPAN)), None, True)
    marks = sized.select("item_id", F.explode("marks").alias("m")).select("item_id", "m.*").distinct()
    short = sorted(r[0] for r in marks.select("size").distinct().collect() if r[0] < SPAN)
    theirs = marks.select("mark", F.col("size").alias("item_size"), F.col("windows").alias("item_windows"), "item_id")

    own = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    ours = _marked(own, "doc_id", short, _filter_of(marks), False).select(
        "row", "doc_id", "n_words", F.explode_outer("marks").alias("m")
    ).select("row", "doc_id", "n_words", F.coalesce("m.mark", F.xxhash64("row")).alias("mark"), "m.at", "m.size", "m.windows")
    shared = F.expr(f"filter(sequence(0, {RUN - 1}), j -> windows[j] = item_windows[j] and windows[j] != 0 and size = item_size)")
    hits = ours.join(theirs, "mark", "left").select(
        "row", "doc_id", "n_words", "size", "at", "item_id", F.explode_outer(shared).alias("j")
    ).select(
        "row", "doc_id", "n_words",
        F.when(F.col("j").isNotNull(), F.col("item_id").cast("string")).alias("item"),
        (F.col("at") - (RUN - 1) + F.col("j")).alias("start"),
        (F.col("at") - (RUN - 1) + F.col("j") + F.col("size")).alias("end"),
    )
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    per_row = hits.withColumn("fresh", F.when(F.col("start").isNotNull(), fresh)).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.coalesce(F.sum("fresh"), F.lit(0)).cast("long").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"),
    )
    return per_row.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is not contaminated with ``benchmark``."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = find_benchmark_passages(texts, benchmark).where("contaminated").select(F.col("doc_id").alias("_text_hash")).distinct()
    return docs.join(found, F.xxhash64("text") == F.col("_text_hash"), "left_anti")
