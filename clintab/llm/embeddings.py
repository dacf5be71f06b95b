"""Near-duplicate embeddings by exact comparison of tiles in principal-axis order.

Vectors are scaled to length one and turned onto their principal axes.  Tiles
hold neighbours along the first axis, and tiles too far apart on it are never
compared.  Within a pair of tiles products grow axis by axis, and a pair of
vectors is given up as soon as its product so far plus the product of the
remaining lengths cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clintab.llm.links import components
from clintab.session import scratch_path

THRESHOLD = 0.9
TILE = 4096
#: Vectors from which the axes are found, about; any axes give the same links.
AXES_ROWS = 10_000
#: Axes taken at first, and added at a time afterwards.
LEAD, MORE = 16, 16
_SLACK = 1e-4  # for sums in single precision; survivors are checked in double
_ROWS, _PAIRS = 256, 1 << 18  # rows and surviving pairs handled at once
_REACH = float(np.arccos(THRESHOLD)) + 1e-3


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    scale = np.abs(x).max(axis=1, keepdims=True)
    x = x / scale
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Principal axes, as columns, of about AXES_ROWS of ``vectors``."""
    share = min(1.0, AXES_ROWS / max(1, vectors.count()))
    some = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))).select("embedding").toArrow()
    if not some.num_rows:
        return np.eye(size)
    x = _unit(np.asarray(some.column(0).combine_chunks().flatten()).reshape(-1, size))
    return np.linalg.eigh(x.T @ x)[1][:, ::-1]


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest one reachable over the links a-b."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def similar_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) with cosine(x[i], y[j]) >= THRESHOLD, a bounded number at a time."""
    x, y = _unit(x), _unit(y)
    u, v = (x @ axes).astype(np.float32), (y @ axes).astype(np.float32)
    left = lambda w, k: np.sqrt((w[:, k:] ** 2).sum(axis=1))
    steps = range(LEAD, u.shape[1], MORE)
    rest = {k: (left(u, k), left(v, k)) for k in steps}
    low = np.float32(THRESHOLD - _SLACK)
    lead = min(LEAD, u.shape[1])
    ends = rest.get(lead, (np.zeros(len(u), np.float32), np.zeros(len(v), np.float32)))
    first, second = np.column_stack([u[:, :lead], ends[0]]), np.column_stack([v[:, :lead], ends[1]])
    for at in range(0, len(u), _ROWS):
        i, j = np.nonzero(first[at : at + _ROWS] @ second.T >= low)
        i += at
        for part in range(0, len(i), _PAIRS):
            a, b = i[part : part + _PAIRS], j[part : part + _PAIRS]
            total = (u[a, :lead] * v[b, :lead]).sum(axis=1)
            for k in steps:
                total += (u[a, k : k + MORE] * v[b, k : k + MORE]).sum(axis=1)
                ends = rest.get(k + MORE)
                keep = total + (ends[0][a] * ends[1][b] if ends else 0) >= low
                a, b, total = a[keep], b[keep], total[keep]
            sure = (x[a] * y[b]).sum(axis=1) >= THRESHOLD
            yield a[sure], b[sure]


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Links between embeddings of cosine THRESHOLD or more: vec_id, n_links, component_id, kept per row.

    ``vectors`` has vec_id and embedding; ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest vec_id reachable.
    Vectors that are null, all zero, of another length than most, or hold null
    or non-finite values link with nothing, and so do rows with a null vec_id;
    they are kept.  Repeated rows are vectors of their own, linked with each
    other.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    size = usable.agg(F.mode(F.size("embedding"))).first()[0] or 1
    usable = usable.where(F.size("embedding") == size)
    # Equal vectors go on as one, with their number.
    ones = usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    axes = _axes(ones, size)

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, n = TaskContext.get().partitionId(), 0, [], 0

        def tile() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            angle = np.asarray(table.column("angle"))
            raw = [np.asarray(table.column("embedding").combine_chunks().flatten()).astype(np.float32 if flat else np.float64).tobytes()]
            own = [[(part << 32) + number], [angle.min()], [angle.max()], [table.column("id").to_pylist()], [table.column("copies").to_pylist()], raw]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in own], ["tile", "low", "high", "ids", "copies", "data"])

        for batch in batches:
            for i in range(0, batch.num_rows, TILE):
                piece = batch.slice(i, TILE)
                if n + piece.num_rows > TILE and n:
                    yield tile()
                    number, held, n = number + 1, [], 0
                held.append(piece)
                n += piece.num_rows
        if n:
            yield tile()

    flat = dict(vectors.dtypes)["embedding"] == "array<float>"
    kind = np.float32 if flat else np.float64
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    main = F.array(*[F.lit(float(x)) for x in axes[:, 0]])
    along = F.aggregate(F.zip_with("embedding", main, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x) / norm
    angled = ones.withColumn("angle", F.coalesce(F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), along))), F.lit(0.0)))
    path = scratch_path(spark, "tiles")
    parts = max(1, ones.count() // (4 * TILE))
    angled.repartitionByRange(parts, "angle").sortWithinPartitions("angle").mapInArrow(
        tiles, "tile bigint, low double, high double, ids array<bigint>, copies array<bigint>, data binary"
    ).write.parquet(path)

    # Tiles within reach of each other share one of the strips of that width that they touch.
    table = spark.read.parquet(path)
    strips = table.select("tile", "low", "high", F.explode(F.sequence(F.floor(F.col("low") / _REACH), F.floor(F.col("high") / _REACH) + 1)).alias("strip"))
    other = strips.select(F.col("tile").alias("tile_b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"), "strip")
    close = (F.col("tile") <= F.col("tile_b")) & (F.col("low") <= F.col("high_b") + _REACH) & (F.col("low_b") <= F.col("high") + _REACH)
    pairs = strips.join(other, "strip").where(close).select("tile", "tile_b").distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, b, ids_a, ids_b, copies_a, copies_b, data_a, data_b = (c[row] for c in batch.columns)
                ids_a, ids_b, copies_a, copies_b = (np.asarray(x.values) for x in (ids_a, ids_b, copies_a, copies_b))
                x, y = (np.frombuffer(d.as_py(), kind).reshape(-1, size) for d in (data_a, data_b))
                same, n = a.as_py() == b.as_py(), len(ids_a)
                links, label = np.zeros(n + len(ids_b), np.int64), np.arange(n + len(ids_b))
                for i, j in similar_pairs(x, y, axes):
                    if same:
                        i, j = i[i != j], j[i != j]
                    np.add.at(links, i, copies_b[j])
                    if not same:
                        np.add.at(links, n + j, copies_a[i])
                    found = forest(np.concatenate([i, np.arange(len(label))]), np.concatenate([j if same else n + j, label]), len(label))
                    label = found
                ids = np.concatenate([ids_a, ids_b])
                told = np.flatnonzero((links > 0) | (label != np.arange(len(label))))
                yield pa.RecordBatch.from_arrays([pa.array(ids[told]), pa.array(ids[label[told]]), pa.array(links[told])], ["a", "b", "links"])

    sent = lambda end: table.select(*[F.col(c).alias(c + end) for c in ("tile", "ids", "copies", "data")])
    found_path = scratch_path(spark, "links")
    pairs.repartition("tile", "tile_b").join(sent(""), "tile").join(sent("_b"), "tile_b").select(
        "tile", "tile_b", "ids", "ids_b", "copies", "copies_b", "data", "data_b"
    ).mapInArrow(compare, "a bigint, b bigint, links bigint").write.parquet(found_path)

    found = spark.read.parquet(found_path)
    groups = components(found.select("a", "b")).withColumnsRenamed({"component": "component_id"})
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    ones = ones.join(groups, "id", "left").join(counts, "id", "left").select(
        "embedding", F.coalesce("component_id", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    ).checkpoint()
    linked = usable.join(ones, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("embedding") == size)))
    return linked.union(alone.select("vec_id", F.lit(0).cast("long"), "vec_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))
    )
