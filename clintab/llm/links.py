"""Connected components of large link tables, and fixed-size filters of ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clintab.session import scratch_dir

_PAGE = 32768  # bits in one value of Spark's bitmap functions


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links`` (a, b).

    Every id is tied to its smallest neighbour until only stars are left (large
    and small star steps), which takes about as many rounds as the logarithm of
    the longest path.  Each round is checkpointed.
    """
    scratch_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")).checkpoint()
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().checkpoint()
        least = large.groupBy("a").agg(F.min("b").alias("least")).checkpoint()
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.union(least).distinct().checkpoint()


class KeyFilter:
    """A bit per hash value: tells which keys may be in a set, in memory that never grows with it.

    Keys outside the set pass at times, so a join has to follow.  ``hashed``
    says that the keys are hash values themselves.
    """

    def __init__(self, keys: DataFrame, name: str, bits: int = 23, hashed: bool = False):
        self.bits = bits
        slot = F.shiftrightunsigned(F.col(name) if hashed else F.xxhash64(name), 64 - bits)
        pages = keys.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / _PAGE).alias("page")).agg(
            F.bitmap_construct_agg(F.col("slot") % _PAGE).alias("flags")
        )
        self.flags = np.zeros(1 << (bits - 3), np.uint8)
        for page, flags in pages.collect():
            self.flags[page * _PAGE // 8 : (page + 1) * _PAGE // 8] = np.frombuffer(bytes(flags), np.uint8)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """``hashes``: the keys if they are hash values, else Spark's xxhash64 of them."""
        slot = hashes.view(np.uint64) >> np.uint64(64 - self.bits)
        return (self.flags[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
