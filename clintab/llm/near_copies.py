"""Near-duplicate documents by MinHash bands, odd sketches and a check on full shingle sets.

A document's set holds its distinct runs of five words.  Its MinHash samples
serve twice: grouped into bands they bring similar documents together, and
folded into a parity bitmap (an odd sketch) they tell from the number of
differing bits how similar two documents are.  Pairs that pass the sketch are
confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clintab.llm.links import KeyFilter, components
from clintab.llm.words import mix, slices, split_words, window_hashes
from clintab.operators.records import number_rows
from clintab.session import scratch_path

WORDS = 5
#: Documents are linked when 100 * shared shingles >= PERCENT * shingles of both.
PERCENT = 80
#: Two documents share a band with probability 1 - (1 - s^ROWS)^BANDS: 0.9996 at similarity s = 0.8.
BANDS, ROWS = 20, 5
SKETCH_LONGS = 8
#: Members of a band's group in one block, about.
BLOCK = 1_000
_BITS = 64 * SKETCH_LONGS

_RNG = np.random.default_rng(11)
_TIMES = _RNG.integers(0, 2**31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _RNG.integers(0, 2**32, BANDS * ROWS, np.uint32)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of each text, ascending, and the splits between texts.

    A text of fewer words has one shingle, all of them; one without words none.
    """
    words = split_words(texts, fold=True)
    runs = window_hashes(words.hashes, WORDS)
    sets = []
    for a, b in zip(words.splits, words.splits[1:]):
        if b - a >= WORDS:
            x = np.sort(runs[a : b - WORDS + 1])
            sets.append(x[np.append(True, x[1:] != x[:-1])])
        else:
            sets.append(mix(window_hashes(words.hashes[a:b], b - a) + np.uint64(b - a)) if b > a else runs[:0])
    return np.concatenate(sets) if sets else runs[:0], np.cumsum([0, *map(len, sets)])


def _samples(sets: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """MinHash samples of each non-empty set, a row each."""
    x = (sets >> np.uint64(32)).astype(np.uint32)
    first = splits[:-1][np.diff(splits) > 0]
    out = np.empty((len(first), BANDS * ROWS), np.uint32)
    for k in range(BANDS * ROWS):
        out[:, k] = np.minimum.reduceat(x * _TIMES[k] + _PLUS[k], first) if len(first) else 0
    return out


def _sketch(docs: DataFrame, members: KeyFilter | None = None) -> DataFrame:
    """Per row: doc_id, n_shingles, the set's identity (same_a, same_b), band keys and odd sketch.

    With ``members``, only for the documents in it, and with the full set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if members:
            batches = (b.filter(pa.array(members.may_hold(np.asarray(b.column("hash"))))) for b in batches)
        for batch in slices(batches):
            sets, splits = shingle_sets(batch.column("text"))
            n = np.diff(splits)
            full = np.flatnonzero(n)
            samples = _samples(sets, splits).astype(np.uint64)
            bands = samples.reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
            for r in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, r])
            bit = mix(samples + (np.arange(BANDS * ROWS, dtype=np.uint64) << np.uint64(32))) % np.uint64(_BITS)
            odd = np.zeros((len(full), SKETCH_LONGS), np.uint64)
            for k in range(BANDS * ROWS):
                odd[np.arange(len(full)), (bit[:, k] >> np.uint64(6)).astype(np.int64)] ^= np.uint64(1) << (bit[:, k] & np.uint64(63))
            same = np.zeros((2, batch.num_rows), np.uint64)
            if len(full):
                same[0, full] = np.add.reduceat(mix(sets), splits[:-1][full])
                same[1, full] = np.bitwise_xor.reduceat(mix(sets + np.uint64(5)), splits[:-1][full])
            lists = lambda x, width: pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(n > 0)]) * width, pa.int32()), pa.array(np.ascontiguousarray(x).ravel().view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), *(pa.array(s.view(np.int64)) for s in same), lists(keys, BANDS), lists(odd, SKETCH_LONGS)],
                ["doc_id", "n_shingles", "same_a", "same_b", "bands", "odd"],
            ).append_column("full", pa.ListArray.from_arrays(pa.array(splits if members else splits * 0, pa.int32()), pa.array(sets.view(np.int64))))

    kinds = "doc_id bigint, n_shingles bigint, same_a bigint, same_b bigint, bands array<bigint>, odd array<bigint>, full array<bigint>"
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return own.withColumn("hash", F.xxhash64("doc_id")).mapInArrow(run, kinds)


def most_bits(percent: int) -> int:
    """Bits in which the sketches of a linked pair may differ.

    They stand for a similarity 0.2 below the threshold, which is at least four
    standard errors of the estimate from the samples.
    """
    least = percent / 100 - 0.2
    return int(_BITS / 2 * (1 - np.exp(-4 * BANDS * ROWS * (1 - least) / _BITS)))


def _near(a: Column, b: Column, percent: int) -> Column:
    """Whether two odd sketches differ in few enough bits."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_LONGS)), F.lit(0)) <= most_bits(percent)


def _similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two full sets are similar enough."""
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


def _rare_shingles(docs: DataFrame, percent: int) -> DataFrame:
    """Those of ``docs`` (doc_id, component, full) that can be similar to one of another component, with their ``rare`` shingles.

    In any common order of shingles, two similar sets share one of the first
    ``100 - percent`` percent of each.  Rarest first, pages that only have a
    template in common share none, as their own words come before the
    template's.
    """
    spread = docs.select("doc_id", F.explode("full").alias("shingle"))
    common = spread.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = spread.join(common, "shingle").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("common"))
    size = F.size("full")
    first = size - F.ceil(size * percent / 100) + 1 - (size - F.size("common"))  # a document's own shingles come before all others
    rare = docs.join(ranked, "doc_id").where(first > 0).select(
        "doc_id", "component", F.explode(F.slice("common", 1, first.cast("int"))["shingle"]).alias("shingle")
    ).checkpoint()
    groups = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return rare.join(groups, "shingle").groupBy("doc_id").agg(F.collect_list("shingle").alias("rare"))


def near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Groups of near-duplicate texts: doc_id, n_shingles, component_id, kept for each row of ``docs`` (doc_id, text).

    Texts are linked when they share at least ``percent`` of the shingles of
    both.  Below 80 the bands miss more of the pairs near the threshold.

    ``component_id`` is the smallest doc_id reachable over links, ``kept``
    marks it.  Null texts and those without words have no shingles and stand
    alone; so do rows with a null doc_id, which are always kept.  Rows with the
    same doc_id are one document: they share links and are kept together.
    Other columns are ignored.

    Equal sets are tied to their smallest id first and go on as one document.
    In each band's groups every member is then compared with the group's
    smallest id.  Groups that still hold several components are compared member
    by member between components, each pair in the first band it shares; only
    confirmed links leave that join.  Left out are members without a rare
    shingle in common with another component, such as pages that only share a
    template.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "sketches")
    _sketch(docs).write.parquet(path)
    sketches = spark.read.parquet(path)
    usable = sketches.where("doc_id is not null and n_shingles > 0")
    firsts = usable.groupBy("same_a", "same_b").agg(F.min("doc_id").alias("first")).checkpoint()
    copies = usable.select("doc_id", "same_a", "same_b").join(firsts, ["same_a", "same_b"]).where("doc_id != first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b")
    )
    banded = usable.join(firsts.withColumnRenamed("first", "doc_id"), ["doc_id", "same_a", "same_b"], "left_semi").select(
        "doc_id", F.posexplode("bands").alias("at", "band")
    )
    groups = banded.groupBy("band").agg(F.min("doc_id").alias("least"), F.count("*").alias("size")).where("size > 1").checkpoint()
    members = banded.join(groups.select("band", "least"), "band").checkpoint()
    sets_path = scratch_path(spark, "sets")
    _sketch(docs, KeyFilter(members.select("doc_id"), "doc_id")).write.parquet(sets_path)
    sets = spark.read.parquet(sets_path)

    side = lambda name: sets.select(F.col("doc_id").alias(name), F.struct("bands", "odd", "full").alias(f"of_{name}"))
    stars = members.where("doc_id != least").select(F.col("doc_id").alias("a"), F.col("least").alias("b")).distinct()
    near, similar = _near(F.col("of_a.odd"), F.col("of_b.odd"), percent), _similar(F.col("of_a.full"), F.col("of_b.full"), percent)
    links = stars.join(side("a"), "a").join(side("b"), "b").where(near & similar).select("a", "b").checkpoint()

    found = components(links)
    placed = members.join(found.withColumnsRenamed({"id": "doc_id"}), "doc_id", "left")
    placed = placed.join(found.select(F.col("id").alias("least"), F.col("component").alias("main")), "least", "left").select(
        "band", "at", "doc_id", F.coalesce("component", "doc_id").alias("component"), F.coalesce("main", "least").alias("main"), "least"
    ).checkpoint()
    mixed = placed.where("component != main").select("band").distinct()
    others = placed.where("doc_id != least").join(mixed, "band", "left_semi")
    rare = _rare_shingles(others.select("doc_id", "component").distinct().join(sets.select("doc_id", "full"), "doc_id"), percent).checkpoint()
    others = others.join(rare.select("doc_id"), "doc_id")
    # Large groups are dealt in blocks, each of which meets all members that are apart.
    blocks = others.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.max(F.col("component") != F.col("main")).alias("any")).where("any")
    others = others.join(blocks.drop("any"), "band")
    side = lambda name: sets.join(rare, "doc_id").select(F.col("doc_id").alias(name), F.struct("bands", "odd", "full", "rare").alias(f"of_{name}"))
    apart = others.where("component != main").select(
        "band", "at", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("doc_id").alias("a"), F.col("component").alias("component_a")
    ).join(side("a"), "a")
    others = others.select(
        "band", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"), F.col("doc_id").alias("b"), F.col("component").alias("component_b"), "main"
    ).join(side("b"), "b")
    first_shared = F.expr("at = 0 or not exists(sequence(0, at - 1), i -> of_a.bands[i] = of_b.bands[i])")
    once = (F.col("a") > F.col("b")) | (F.col("component_b") == F.col("main"))
    likely = near & first_shared & F.arrays_overlap("of_a.rare", "of_b.rare")
    rest = apart.join(others, ["band", "block"]).where((F.col("component_a") != F.col("component_b")) & once & likely & similar).select("a", "b")
    links = links.union(rest).union(copies)

    ids = components(links).withColumnsRenamed({"id": "doc_id", "component": "component_id"})
    return sketches.select("doc_id", "n_shingles").join(ids, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def remove_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Rows with the same doc_id are judged by their own texts: of these only the
    first in order of text goes by the doc_id, the others count as later
    documents.  Rows with a null doc_id all stay.
    """
    if docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").isEmpty():
        gone = near_copies(docs, percent).where("not kept").select("doc_id")
        return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    own = "own_id"
    while own in docs.columns:
        own += "_"
    turn = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    path = scratch_path(docs.sparkSession, "own-ids")
    docs.withColumn(own, F.when(F.col("doc_id").isNull(), 1).otherwise(turn)).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    later = number_rows(rows.where(F.col(own) > 1).drop(own), ["doc_id", "text"], own, start=rows.agg(F.max("doc_id")).first()[0] + 1)
    own_path = scratch_path(docs.sparkSession, "own-ids")
    rows.where(F.col(own) == 1).withColumn(own, F.col("doc_id").cast("bigint")).unionByName(later).write.parquet(own_path)
    rows = docs.sparkSession.read.parquet(own_path)
    gone = near_copies(rows.select(F.col(own).alias("doc_id"), "text"), percent).where("not kept").select(F.col("doc_id").alias(own))
    return rows.join(gone, own, "left_anti").select(*docs.columns)
