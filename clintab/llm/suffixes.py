"""Repeated passages found in a sparse suffix array.

Only suffixes at minimisers are retained: the first smallest ``GRAM``-word
fingerprint of every SPAN-word window.  Windows with the same words choose the
same place, so every repeated passage has retained suffixes in common.  Equal
surroundings of a minimiser are reduced to their smallest doc_id first.  The
suffixes left are sorted by the words that follow, neighbours are compared, and
their matches extended to the left until they fill a window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clintab.llm.links import KeyFilter
from clintab.llm.passages import SPAN, apply_spans, versioned
from clintab.llm.words import Words, grouped, mix, slices, sliding, split_words, window_hashes, within_texts
from clintab.session import scratch_dir, scratch_path

GRAM = 8
#: Most words before a minimiser in its window.
LEFT = SPAN - GRAM
#: Neighbouring suffixes compared at once.
BLOCK = 8_192
_BASE = np.uint64(0x9E3779B97F4A7C15)


def minimisers(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, and of every SPAN-word window inside a text: its first word, text and minimiser."""
    words = split_words(batch.column("text"))
    inside = np.flatnonzero(within_texts(words.splits, SPAN, len(words.hashes)))
    least = sliding(np.minimum, window_hashes(words.hashes, GRAM), LEFT + 1)
    return words, inside, np.searchsorted(words.splits, inside, "right") - 1, least[inside]


def shared_suffixes(own: DataFrame) -> DataFrame:
    """Minimisers that several documents of ``own`` (doc_id, text) hold."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, _, text, least = minimisers(batch)
            new = np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))[: len(least)]
            ids = np.asarray(batch.column("doc_id"))[text[new]]
            yield pa.RecordBatch.from_arrays([pa.array(least[new].view(np.int64)), pa.array(ids)], ["suffix", "doc_id"])

    retained = own.mapInArrow(suffixes, "suffix bigint, doc_id bigint").groupBy("suffix")
    return retained.agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a != b").select("suffix")


def first_smallest(x: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in each run of ``width`` consecutive ones."""
    at, size = np.arange(len(x)), 1
    while size < width:
        step = min(size, width - size)
        a, b = at[:-step], at[step:]
        at = np.where(x[b] < x[a], b, a)
        size += step
    return at


def matches(batch: pa.RecordBatch, wanted: KeyFilter):
    """Retained suffixes whose minimiser is among ``wanted``, with all windows around it.

    Returns the words, and of every suffix its text, the first words of its
    first and last window, its own first word, its minimiser and a fingerprint
    of all words of its windows.
    """
    words, first, text, least = minimisers(batch)
    held = wanted.may_hold(least)
    first, text, least = first[held], text[held], least[held]
    if not len(first):
        return words, text, first, first, first, least, least
    place = first_smallest(window_hashes(words.hashes, GRAM), LEFT + 1)[first]
    window = window_hashes(words.hashes, SPAN)[first]
    new = np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (first[1:] != first[:-1] + 1))
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(first)) - 1
    # The first and the last window hold all words of a suffix's windows.
    content = mix(window[begin] * np.uint64(3) + window[last] + (last - begin).astype(np.uint64))
    return words, text[begin], first[begin], first[last], place[begin], least[begin], content


def _matrix(column: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Word fingerprints from binary values, one row each, and how many each has."""
    values = column.to_pylist()
    sizes = np.array([len(v) // 8 for v in values])
    out = np.zeros((len(values), width), np.uint64)
    out[np.arange(width) < sizes[:, None]] = np.frombuffer(b"".join(values), np.uint64)
    return out, sizes


class Block:
    """Neighbours in the suffix array.

    ``right`` holds the words from each minimiser on, ``left`` those before it,
    nearest first.  Suffixes that agree in their next k words stand together.
    A window is named by its row and ``o``, its number of words before the
    minimiser.
    """

    def __init__(self, rows: pa.Table):
        self.right, self.n_right = _matrix(rows.column("right"), SPAN)
        self.left, self.n_left = _matrix(rows.column("left"), LEFT)
        self.doc_ids = np.asarray(rows.column("doc_id"))
        above, below = slice(None, -1), slice(1, None)
        differs = np.ones((len(self.doc_ids) - 1, SPAN + 1), bool)
        both = np.minimum(self.n_right[above], self.n_right[below])[:, None]
        differs[:, :SPAN] = (self.right[above] != self.right[below]) | (np.arange(SPAN) >= both)
        self._common = np.append(0, differs.argmax(axis=1))  # words shared with the row above

    def runs(self, o: int) -> np.ndarray:
        """Numbers the runs of rows that agree in the SPAN - o words to the right."""
        return np.cumsum(self._common < SPAN - o)

    def present(self, o: int) -> np.ndarray:
        """Which rows have the window."""
        return (self.n_left >= o) & (self.n_right >= SPAN - o)

    @staticmethod
    def _sums(side: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(side), side.shape[1] + 1), np.uint64)
        for k in range(side.shape[1]):
            sums[:, k + 1] = mix(sums[:, k] * _BASE + side[:, k])
        return sums

    @cached_property
    def before(self) -> np.ndarray:
        """Fingerprints of the nearest 0, 1, ... words to the left."""
        return self._sums(self.left)

    def at_border(self) -> tuple[np.ndarray, np.ndarray]:
        """Windows whose run may go on outside the block, and their fingerprints."""
        after = self._sums(self.right)
        open_, window = np.zeros((len(self.left), LEFT + 1), bool), np.zeros((len(self.left), LEFT + 1), np.uint64)
        for o in range(LEFT + 1):
            run = self.runs(o)
            open_[:, o] = self.present(o) & ((run == run[0]) | (run == run[-1]))
            window[:, o] = mix(self.before[:, o] * np.uint64(3) + after[:, SPAN - o] + np.uint64(o))
        return open_, window


def compare_neighbours(block: Block) -> np.ndarray:
    """By row and ``o``: whether a smaller doc_id of the block has the same window.

    Neighbours that agree in SPAN - o words to the right are extended by ``o``
    words to the left.
    """
    repeated = np.zeros((len(block.doc_ids), LEFT + 1), bool)
    for o in range(LEFT + 1):
        run = block.runs(o)
        rows = np.flatnonzero(block.present(o) & (np.bincount(run)[run] > 1))
        if len(rows):
            _, _, which = grouped(mix(block.before[rows, o] + run[rows].astype(np.uint64) * _BASE))
            least = np.full(which.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, which, block.doc_ids[rows])
            repeated[rows, o] = least[which] < block.doc_ids[rows]
    return repeated


def _search(batches: Iterator[pa.RecordBatch], size: int, search: Callable[[Block], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Search sorted suffixes in blocks of ``size``.

    Gives a row for each suffix with repeated windows (``starts``, counted from
    its first window), and one for each window that other blocks may repeat.
    """

    def answer(rows: pa.Table) -> pa.RecordBatch:
        block = Block(rows)
        repeated = search(block)
        undecided, window = block.at_border()
        # Between two repeated windows a third covers no further word.
        ends = repeated.copy()
        ends[:, 1:-1] &= ~(repeated[:, :-2] & repeated[:, 2:])
        row, o = np.nonzero(ends)
        some, sizes = np.unique(row, return_counts=True)
        open_row, open_o = np.nonzero(undecided & ~repeated)
        starts = np.concatenate([block.n_left[row] - o, block.n_left[open_row] - open_o]).astype(np.int32)
        bounds = np.cumsum(np.concatenate([[0], sizes, np.ones(len(open_row), np.int64)]))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(starts))
        at = np.concatenate([some, open_row]).astype(np.int64)
        keys = np.append(np.zeros(len(some), np.int64), window[open_row, open_o].view(np.int64))
        own = [pa.array(np.asarray(rows.column(c))[at]) for c in ("content", "doc_id")]
        return pa.RecordBatch.from_arrays([*own, pa.array(keys, mask=np.arange(len(at)) < len(some)), lists], ["content", "doc_id", "window", "starts"])

    held, n = [], 0
    for batch in batches:
        for i in range(0, batch.num_rows, size):
            held.append(batch.slice(i, size))
            n += held[-1].num_rows
            if n >= size:
                yield answer(pa.Table.from_batches(held))
                held, n = [], 0
    if n:
        yield answer(pa.Table.from_batches(held))


def repeated_spans(docs: DataFrame, search: Callable[[Block], np.ndarray] = compare_neighbours, size: int | None = None) -> DataFrame:
    """Where SPAN-word windows start whose words also occur in a smaller doc_id: doc_id, version, starts.

    Surroundings of a minimiser that a smaller doc_id holds in full are settled
    as one.  Of the others one copy each goes into the suffix array, and only
    where a minimiser has several.  ``search`` finds the repeated windows in
    blocks of ``size`` suffixes, by default BLOCK.
    """
    spark = docs.sparkSession
    scratch_dir(spark)
    own = versioned(docs).where("doc_id is not null")
    shared = KeyFilter(shared_suffixes(own), "suffix", 26, hashed=True)

    def places_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, text, begin, last, _, suffix, content = matches(batch, shared)
            ids, versions = (np.asarray(batch.column(c))[text] for c in ("doc_id", "version"))
            start, end = ((x - words.splits[text]).astype(np.int32) for x in (begin, last))
            columns = [suffix.view(np.int64), content.view(np.int64), ids, versions, start, end]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["suffix", "content", "doc_id", "version", "start", "end"])

    path = scratch_path(spark, "matches")
    own.mapInArrow(places_of, "suffix bigint, content bigint, doc_id bigint, version bigint, start int, end int").write.parquet(path)
    places = spark.read.parquet(path)
    contents = places.groupBy("content").agg(F.min("suffix").alias("suffix"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).checkpoint()
    several = KeyFilter(contents.groupBy("suffix").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a != b"), "suffix", 26, hashed=True)
    holders = KeyFilter(contents.select(F.col("content").bitwiseXOR(F.shiftleft("first", 40)).alias("holder")), "holder", 26, hashed=True)

    def spelt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, text, begin, last, place, _, content = matches(batch, several)
            ids = np.asarray(batch.column("doc_id"))[text]
            left = np.flatnonzero(holders.may_hold(content.view(np.int64) ^ (ids << 40)))
            left = left[grouped(mix(content[left]) ^ ids[left].view(np.uint64))[1]]  # once for each document
            after = [words.hashes[a : b + SPAN].tobytes() for a, b in zip(place[left], last[left])]
            before = [words.hashes[a:b][::-1].tobytes() for a, b in zip(begin[left], place[left])]
            columns = [pa.array(after, pa.binary()), pa.array(before, pa.binary()), pa.array(content[left].view(np.int64)), pa.array(ids[left])]
            yield pa.RecordBatch.from_arrays(columns, ["right", "left", "content", "doc_id"])

    # Written first, as finding the ranges to sort by reads the suffixes once more.
    path = scratch_path(spark, "suffixes")
    own.mapInArrow(spelt, "right binary, left binary, content bigint, doc_id bigint").write.parquet(path)
    ordered = spark.read.parquet(path).repartitionByRange("right", "left").sortWithinPartitions("right", "left")
    found = ordered.mapInArrow(partial(_search, size=size or BLOCK, search=search), "content bigint, doc_id bigint, window bigint, starts array<int>").checkpoint()
    # Neighbours on both sides of a border meet by the window they may share.
    border = found.where("window is not null")
    firsts = border.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    across = border.join(firsts, "window").where("doc_id > first").select("content", "doc_id", "starts")
    partly = found.where("window is null").select("content", "doc_id", "starts").union(across)
    in_part = places.join(partly, ["content", "doc_id"]).select("doc_id", "version", F.explode(F.transform("starts", lambda x: x + F.col("start"))).alias("start"))
    in_full = places.join(contents.where("first != last").select("content", "first"), "content").where("doc_id > first")
    # The first and the last window cover all words of those between.
    in_full = in_full.select("doc_id", "version", F.explode(F.array("start", "end")).alias("start"))
    return in_part.union(in_full).groupBy("doc_id", "version").agg(F.collect_set("start").alias("starts")).checkpoint()


def remove_repeated(docs: DataFrame, digest: bool = False) -> DataFrame:
    """Remove every word covered by a SPAN-word window that also occurs in a document with a smaller doc_id.

    Words are runs of anything but ASCII white space, compared as they are; all
    windows are judged on the texts given.  Returns the columns of ``docs`` with
    shorter texts, or the ``digest`` of :func:`clintab.llm.passages.apply_spans`.
    Null and short texts stay as they are, and so do rows with a null doc_id,
    which others are not compared with either.  Rows with the same doc_id are
    one document and never repeat each other.
    """
    return apply_spans(docs, repeated_spans(docs), digest)
