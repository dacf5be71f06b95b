"""Repeated passages looked up in compressed full-text (FM) indexes, one per shard.

Passages are the surroundings of minimisers that several documents hold, each
kept once.  Sorted by their words from the minimiser on, they are cut into
shards of equal size, so that passages with words in common meet in one index
however many there are; what a border parts is put together afterwards.  The
index keeps the Burrows-Wheeler transform of its passages in a wavelet matrix.
Streamed passages are matched by backward search; each step to the left lets go
of the last word and takes in the next, which gives for every window all its
places in the shard and the smallest doc_id among them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from clintab.llm.passages import SPAN, apply_spans
from clintab.llm.suffixes import LEFT, Block, repeated_spans
from clintab.llm.words import grouped

#: Passages in one index; each has fewer than 2 * SPAN words.
INDEX_PASSAGES = 1_500


class Wavelet:
    """Packed bits of a sequence, level by level, that count any symbol before any position."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels, order = [], symbols
        for shift in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            bits = (order >> shift) & 1
            packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bits.dtype)).astype(np.uint8), bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int32))
            self.levels.append((shift, packed, before, len(bits) - int(bits.sum())))
            order = np.concatenate([order[bits == 0], order[bits == 1]])
        self.start = self._descend(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, packed, before, zeros in self.levels:
            block = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & mask)
            at = np.where((symbol >> shift) & 1, zeros + ones, at - ones)
        return at

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``at``."""
        return self._descend(symbol, at) - self.start[symbol]


class PassageIndex:
    """FM-index of passages with the smallest doc_id of each SPAN-word window."""

    def __init__(self, passages: list[np.ndarray], doc_ids: np.ndarray):
        sizes = np.array([len(p) for p in passages])
        kinds, _, which = grouped(np.concatenate(passages))
        self.kinds = kinds
        ends = np.cumsum(sizes + 1)
        text = np.zeros(ends[-1], np.int64)  # 0 closes each passage
        text[np.arange(len(which)) + np.repeat(np.arange(len(sizes)), sizes)] = which + 1
        order, same = self._sorted(text)
        self.group = np.maximum.accumulate(np.where(same(SPAN - 1), 0, np.arange(len(text))))  # first of those alike in all words but the last
        starts = np.flatnonzero(np.append(self.group[1:] != self.group[:-1], True)) + 1
        self.group_end = starts[np.searchsorted(starts, self.group, "right")]
        full = np.flatnonzero(~same(SPAN))
        owner = np.repeat(doc_ids, sizes + 1)[order]
        self.least = np.repeat(np.minimum.reduceat(owner, full), np.diff(np.append(full, len(text))))
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=len(kinds) + 1)))
        self.wavelet = Wavelet(text[order - 1], len(kinds) + 1)

    @staticmethod
    def _sorted(text: np.ndarray):
        """Suffixes in order of their first 64 words, and a test of likeness with the one before."""
        n, rank, size, ranks = len(text), text, 1, {}
        while True:
            ranks[size] = np.append(rank, np.full(SPAN, -1))
            order = np.argsort(rank * (n + 2) + ranks[size][size : n + size] + 1)
            key = (rank * (n + 2) + ranks[size][size : n + size] + 1)[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.append(False, key[1:] != key[:-1]))
            size *= 2
            if size >= 64:
                break

        def same(length: int) -> np.ndarray:
            alike, done = np.ones(n, bool), 0
            for step in sorted(ranks, reverse=True):
                if length - done >= step:
                    r = ranks[step]
                    here = r[np.minimum(order + done, len(r) - 1)]
                    alike[1:] &= here[1:] == here[:-1]
                    done += step
            alike[0] = False
            return alike

        return order, same

    def smallest_ids(self, passages: list[np.ndarray]) -> list[np.ndarray]:
        """Smallest doc_id with each SPAN-word window of each of some indexed passages."""
        sizes = np.array([len(p) for p in passages])
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        # Last words first; longer passages stand above shorter ones.
        symbols = np.zeros((sizes[0], len(order)), np.int64)
        for column, i in enumerate(order):
            symbols[: sizes[column], column] = np.searchsorted(self.kinds, passages[i][::-1]) + 1
        found = np.zeros(symbols.shape, np.int64)
        ends = np.stack([np.zeros(len(order), np.int64), np.full(len(order), self.first[-1])])
        for step in range(sizes[0]):
            active = int(np.searchsorted(-sizes, -step, "left"))
            ends, word = ends[:, :active], symbols[step, :active]
            if step >= SPAN:
                ends = np.stack([self.group[ends[0]], self.group_end[ends[0]]])
            ends = self.first[word] + self.wavelet.count(np.concatenate([word, word]), ends.ravel()).reshape(2, -1)
            if step >= SPAN - 1:
                found[step, :active] = self.least[ends[0]]
        out = [None] * len(order)
        for column, i in enumerate(order):
            out[i] = found[SPAN - 1 : sizes[column], column][::-1]
        return out


def look_up(block: Block) -> np.ndarray:
    """By row and number of words before the minimiser: whether a smaller doc_id of the block has the same window.

    The passages of the block are indexed together and each is searched for.
    """
    passages = [
        np.concatenate([left[:n_left][::-1], right[:n_right]])
        for left, n_left, right, n_right in zip(block.left, block.n_left, block.right, block.n_right)
    ]
    repeated = np.zeros((len(passages), LEFT + 1), bool)
    for row, least in enumerate(PassageIndex(passages, block.doc_ids).smallest_ids(passages)):
        repeated[row, block.n_left[row] - np.arange(len(least))] = least < block.doc_ids[row]
    return repeated


def remove_substrings(docs: DataFrame, digest: bool = False) -> DataFrame:
    """Remove every word covered by a SPAN-word window that also occurs in a document with a smaller doc_id.

    Takes, returns and treats odd rows like :func:`clintab.llm.suffixes.remove_repeated`.
    """
    return apply_spans(docs, repeated_spans(docs, look_up, INDEX_PASSAGES), digest)
