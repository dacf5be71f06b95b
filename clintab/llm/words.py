"""Word splitting and 64-bit word fingerprints over Arrow text columns.

Texts are handled as UTF-8 bytes in numpy arrays, so no Python object is made
per word.  Both word rules of this package only tell ASCII bytes apart, and
every byte of a non-ASCII character counts as part of a word, so working on
bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; bounds the memory of a task.
SLICE_BYTES = 1 << 20

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

#: Words are runs of anything but ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

BYTE_KEYS = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64)
_P = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_Q = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_P, SLICE_BYTES + 1)
_INVERSES = _powers(pow(_P, -1, 2**64), SLICE_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values, ascending."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def grouped(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different values, ascending, a position of each, and which of them each element is."""
    order = np.argsort(x)
    new = np.ones(len(x), bool)
    new[1:] = x[order[1:]] != x[order[:-1]]
    which = np.empty(len(x), np.int64)
    which[order] = np.cumsum(new) - 1
    return x[order[new]], order[new], which


@dataclass
class Words:
    """The words of several texts: fingerprints, byte spans and where each text's words begin."""

    hashes: np.ndarray  # uint64, one per word
    start: np.ndarray  # first byte in ``data``
    end: np.ndarray  # byte after the last
    splits: np.ndarray  # words of text i: splits[i] to splits[i + 1]
    data: np.ndarray  # uint8, all texts
    bounds: np.ndarray  # bytes of text i: bounds[i] to bounds[i + 1]
    keys: np.ndarray  # the random value of each byte in fingerprints

    def prefixes(self, size: int) -> np.ndarray:
        """Fingerprints of the words cut to ``size`` bytes."""
        return hash_spans(self.data, self.start, np.minimum(self.end, self.start + size), self.keys)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array and their bounds; a null is an empty text."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, letters: np.ndarray = SPACED, fold: bool = False) -> Words:
    """Words of each text; ``letters`` tells word bytes, ``fold`` lower-cases A-Z first."""
    data, bounds = text_bytes(texts)
    inside = letters[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = bounds[1:][bounds[1:] > 0] - 1
    last[edges] = inside[edges]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    keys = BYTE_KEYS[FOLD] if fold else BYTE_KEYS
    return Words(hash_spans(data, start, end, keys), start, end, np.searchsorted(start, bounds), data, bounds, keys)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Polynomial fingerprints of byte spans from running sums, a bounded piece at a time."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        base = start[i]
        j = int(np.searchsorted(end, base + SLICE_BYTES, "right"))
        if j <= i:  # one word longer than a piece
            h = 0
            for k in range(base, end[i], SLICE_BYTES):
                part = keys[data[k : min(k + SLICE_BYTES, end[i])]]
                h = (h + int((part * _POWERS[: len(part)]).sum(dtype=np.uint64)) * pow(_P, int(k - base), 2**64)) % 2**64
            out[i] = h
            i += 1
            continue
        part = keys[data[base : end[j - 1]]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWERS[: len(part)], out=sums[1:])
        a = start[i:j] - base
        out[i:j] = (sums[end[i:j] - base] - sums[a]) * _INVERSES[a]
        i = j
    return mix(out)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of each run of ``width`` consecutive words; empty if there are fewer."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    total, done, block, size, left = None, 0, hashes, 1, width
    while left:
        if left & 1:
            if total is None:
                total = block
            else:
                n = len(hashes) - done - size + 1
                total = total[:n] * np.uint64(pow(int(_Q), size, 2**64)) + block[done : done + n]
            done += size
        left >>= 1
        if left:
            block = block[: len(block) - size] * np.uint64(pow(int(_Q), size, 2**64)) + block[size:]
            size *= 2
    return mix(total)


def within_texts(splits: np.ndarray, width: int, total: int) -> np.ndarray:
    """For each window of ``width`` words, whether it lies inside one text."""
    ends = np.repeat(splits[1:], np.diff(splits))
    n = max(0, total - width + 1)
    return np.arange(n) + width <= ends[:n]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``SLICE_BYTES`` of text, or one row."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(text))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def sliding(reduce: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``reduce`` (a minimum or maximum) over each run of ``width`` consecutive values."""
    if len(x) < width:
        return x[:0]
    size = 1
    while size * 2 <= width:
        x = reduce(x[:-size], x[size:])
        size *= 2
    return reduce(x[: len(x) - (width - size)], x[width - size :]) if width > size else x


def winnow(grams: np.ndarray, inside: np.ndarray, width: int) -> np.ndarray:
    """Positions of fingerprints that are the smallest of some ``width`` consecutive ones.

    ``inside`` tells, for each such run, whether it counts (lies in one text).
    The choice depends on the run's content alone, so texts that share a run
    choose the same fingerprint in it.  Equal smallest ones are all chosen.
    """
    least = sliding(np.minimum, grams, width)
    least = np.where(inside[: len(least)], least, 0)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero((sliding(np.maximum, padded, width)[: len(grams)] == grams) & (grams != 0))
