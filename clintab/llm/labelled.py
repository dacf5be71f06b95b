"""Choosing rows to learn from and to hold out, shared by the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 20


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from learning: crc32 of its id as text, modulo ``folds``, is ``fold``.

    Rows without an id can have no label, so they count as held out.
    """
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(True))


def training_texts(docs: DataFrame, labels: DataFrame, target: str, folds: int, fold: int, rows: int, rounds: int = 1) -> DataFrame:
    """About ``rows`` labelled texts outside the held-out fold, as (label, text) in one partition, ``rounds`` times over.

    The labelled ids are thinned by a hash to ``rows``, so their number is
    bounded and the texts are found in one pass without moving the others.
    """
    usable = labels.select("doc_id", F.col(target).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & ~held_out(F.col("doc_id"), folds, fold)
    )
    share = min(1.0, rows / max(1, usable.count()))
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS))
    chosen = usable.withColumn("turn", turn).where(F.col("turn") < int(share * _STEPS))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    again = found.withColumn("round", F.explode(F.sequence(F.lit(1), F.lit(rounds))))
    order = ["round", "turn", "doc_id", "label", "text"]
    return again.select(*order).repartition(1).sortWithinPartitions(*order).select("label", "text")
