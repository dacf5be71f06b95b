"""Token ids of pieces of text that a worker has met before."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from clintab.llm.words import grouped

#: Bytes a worker remembers pieces in, about: a fingerprint, two numbers and the ids of each.
REMEMBERED_BYTES = 96 << 20


class Remembered:
    """Ids by 64-bit fingerprint, so each distinct piece is coded once for many texts."""

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # ascending
        self.first = np.zeros(0, np.int32)  # where a piece's ids begin in ``ids``
        self.size = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.int32)

    def expand(self, pieces: np.ndarray, code: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``pieces`` in turn, and where each piece's begin and the last one's end.

        ``code`` gets the positions of pieces not met before and returns all
        their ids and how many each has.
        """
        distinct, sample, which = grouped(pieces)
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inner = at < len(self.known)
        new[inner] = self.known[at[inner]] != distinct[inner]
        if new.any():
            if len(self.known) and 16 * (len(self.known) + new.sum()) + 4 * len(self.ids) > REMEMBERED_BYTES:
                self.forget()
                return self.expand(pieces, code)
            ids, size = code(sample[new])
            first = len(self.ids) + np.cumsum(size, dtype=np.int64) - size
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.first, self.size = np.insert(self.first, at[new], first.astype(np.int32)), np.insert(self.size, at[new], size)
            self.known = np.insert(self.known, at[new], distinct[new])
            at = np.searchsorted(self.known, distinct)
        size, first = self.size[at][which], self.first[at][which].astype(np.int64)
        ends = np.cumsum(size, dtype=np.int64)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(first - (ends - size), size) + np.arange(total)], np.append(0, ends)
