"""Record-level operators: global numbering, first/last picks, event stacking.

None of these uses an unpartitioned window over record-level data: per-key
picks are aggregations with map-side partial aggregation, global numbering
works on range partitions, and only numbering within a subject uses windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clintab.session import scratch_dir


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_no",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number all rows ``start, start+1, ...`` in the given order, with no gaps.

    Rows are range-partitioned on the order (balanced even when one leading
    key is hot, as long as the full order is unique), sorted within each
    partition and checkpointed so partition boundaries are fixed.  Each row's
    number is its position within its partition plus the summed sizes of the
    partitions before it; those offsets are one row per partition and so are
    broadcast.  Ties in the order are numbered in an arbitrary but fixed way.
    """
    spark = df.sparkSession
    scratch_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    # Persisted so sampling the range boundaries does not recompute the input.
    source = df.persist()
    placed = (
        source.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    source.unpersist()
    part = F.shiftright("_rid", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    local = F.col("_rid") - F.shiftleft(part, 33)
    return (
        placed.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, F.lit(start) + F.col("_offset") + local)
        .drop("_rid", "_part", "_offset")
    )


def _order_key(order: Sequence[Column | str], nulls_last: bool) -> list[Column]:
    fields = []
    for i, c in enumerate(_cols(order)):
        if nulls_last:
            fields.append(c.isNull().alias(f"_null{i}"))
        fields.append(c.alias(f"_key{i}"))
    return fields


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: dict[str, Column | str],
    mode: str = "first",
    nulls_last: bool = True,
) -> DataFrame:
    """The first or last row per key in an ascending order, as named values.

    Computed as ``min``/``max`` of a struct (order fields, then values), which
    Spark aggregates partially on each partition before the shuffle, so a key
    holding a large share of rows never lands whole in one task.  With
    ``nulls_last`` a null order value sorts after every value, so in ``last``
    mode a null wins.  Rows equal in the whole order must be copies for the
    choice to be unique.
    """
    if mode not in ("first", "last"):
        raise ValueError("mode must be 'first' or 'last'")
    value_fields = [
        (F.col(v) if isinstance(v, str) else v).alias(f"_val_{name}")
        for name, v in values.items()
    ]
    packed = F.struct(*_order_key(order, nulls_last), *value_fields)
    agg = F.min(packed) if mode == "first" else F.max(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    return picked.select(
        *keys, *[F.col(f"_pick._val_{name}").alias(name) for name in values]
    )


def merge_picked(
    parent: DataFrame,
    child: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    new_vars: dict[str, Column | str],
    mode: str = "first",
    child_filter: Column | None = None,
    nulls_last: bool = True,
) -> DataFrame:
    """Left-join the first or last qualifying child row's values onto parent.

    Keeps every parent row; parents without a qualifying child get nulls.
    """
    source = child if child_filter is None else child.where(child_filter)
    picked = pick_per_key(source, by, order, new_vars, mode, nulls_last)
    return parent.join(picked, list(by), "left")


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str] | None = None
) -> DataFrame:
    """One whole row per key: the first in ``order``, or any when rows are copies."""
    if order is None:
        return df.dropDuplicates(list(keys))
    values = {c: F.col(f"`{c}`") for c in df.columns if c not in keys}
    picked = pick_per_key(df, keys, order, values, "first")
    return picked.select(*df.columns)


def running_count(flag: Column, window: Window, propagate_null: bool = True) -> Column:
    """Running count of true rows in window order, current row included.

    With ``propagate_null`` the count is null from the first null flag onward,
    like a cumulative sum over missing values.
    """
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    count = F.sum(F.coalesce(flag, F.lit(False)).cast("long")).over(frame)
    if not propagate_null:
        return count
    seen_null = F.max(flag.isNull().cast("int")).over(frame)
    return F.when(seen_null == 0, count)


def dense_rank_non_null(value: Column, partition: Sequence[str]) -> Column:
    """Dense rank of value within the partition, smallest 1; null for null."""
    w = Window.partitionBy(*partition).orderBy(value.asc_nulls_last())
    return F.when(value.isNotNull(), F.dense_rank().over(w))


#: Sequence numbers of one key that stay together when records are dealt over tasks.
BLOCK = 10_000


def join_facts(records: DataFrame, facts: DataFrame, keys: Sequence[str], seq: str, how: str = "left", once: bool = False) -> DataFrame:
    """Join the one row that ``facts`` has per key to the records of that key.

    The records are shuffled once, by key and block of ``BLOCK`` sequence
    numbers: a key's records stay together, which keeps shuffled and written
    data small, and a key with very many of them is still spread over tasks.
    With ``once`` each (key, ``seq``) is kept once; its repeats are copies.
    """
    # A fixed number of partitions: merged by their packed size, they would outgrow a task's memory once unpacked.
    n = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = records.withColumn("_block", F.coalesce(F.expr(f"{seq} div {BLOCK}"), F.lit(0)))
    by_block = dealt.select(*keys, "_block").distinct().join(facts, list(keys))
    rows = dealt.repartition(n, *keys, "_block")
    if once:
        rows = rows.dropDuplicates([*keys, "_block", seq])
    return rows.join(by_block.hint("shuffle_hash"), [*keys, "_block"], how).drop("_block")


@dataclass(frozen=True)
class EventSource:
    """One source of candidate events: rows of ``df`` meeting ``condition``,
    projected to the shared columns."""

    df: DataFrame
    condition: Column
    columns: dict[str, Column | str]
    event_nr: int


def stack_events(sources: Sequence[EventSource], event_col: str = "event_nr") -> DataFrame:
    """Filter, project and stack several sources with their event number."""
    frames = []
    for s in sources:
        cols = [
            (F.col(v) if isinstance(v, str) else v).alias(k) for k, v in s.columns.items()
        ]
        frames.append(
            s.df.where(s.condition).select(*cols, F.lit(s.event_nr).alias(event_col))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sequence_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    seq_name: str = "seq",
    counts: dict[str, Column] | None = None,
    propagate_null: Sequence[str] = (),
    per_key: dict[str, Column] | None = None,
) -> DataFrame:
    """Number rows 1..n within each key in order, with running counts of flags.

    Everything comes from windows over the key, in one shuffle, so a key's rows
    are sorted in one task; keys are subjects with a handful of records each.
    For a flag named in ``propagate_null`` the count is null from the key's
    first row with a null flag onward.  ``per_key`` adds further aggregates
    over the key (e.g. a minimum date) as columns on every row.
    """
    ordered = Window.partitionBy(*keys).orderBy(*_cols(order))
    outputs = {seq_name: F.row_number().over(ordered).cast("int")}
    for name, flag in (counts or {}).items():
        outputs[name] = running_count(flag, ordered, propagate_null=name in propagate_null)
    for name, agg in (per_key or {}).items():
        outputs[name] = agg.over(Window.partitionBy(*keys))
    return df.withColumns(outputs)
