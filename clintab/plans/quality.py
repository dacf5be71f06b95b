"""Data-quality checks on raw and tabulation tables.

Copies are found with one aggregation over the entry content, which Spark
combines on each partition before the shuffle, so even a group of copies
holding a large share of the rows never sits whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clintab.functions.dates import dtc_shape, raw_hm_to_iso, raw_mdy_to_iso
from clintab.functions.text import is_missing
from clintab.plans.disposition import decode_value

ENTRY_KEYS = ("row_id", "entered_at")
CHECKS = ["event_date", "collection_date", "collection_time", "decode_missing", "double_entry"]


def first_keyings(ds_raw: DataFrame, keys: Sequence[str] = ENTRY_KEYS) -> DataFrame:
    """One entry per group of copies: the earliest keying, then the smallest row_id.

    Copies agree on every column except the entry keys, nulls equal nulls.
    """
    row_id, entered_at = keys
    content = [c for c in ds_raw.columns if c not in keys]
    firsts = ds_raw.groupBy(*content).agg(F.min(F.struct(entered_at, row_id)).alias("_k"))
    return firsts.select(
        *[F.col(f"_k.{row_id}").alias(row_id) if c == row_id
          else F.col(f"_k.{entered_at}").alias(entered_at) if c == entered_at
          else F.col(f"`{c}`") for c in ds_raw.columns]
    )


def quarantine(ds_raw: DataFrame) -> DataFrame:
    """One row per entry and failed check: row_id, check, STUDY, PATNUM."""
    kept = first_keyings(ds_raw).select("row_id", F.lit(True).alias("_kept"))

    def bad_date(col: str):
        return ~is_missing(F.col(col)) & raw_mdy_to_iso(F.col(col)).isNull()

    decode = decode_value(F.col("IT_DSDECOD"))
    checks = F.array(
        F.when(bad_date("IT_DSSTDAT"), F.lit("event_date")),
        F.when(bad_date("DSDTCOL"), F.lit("collection_date")),
        F.when(~is_missing(F.col("DSTMCOL")) & raw_hm_to_iso(F.col("DSTMCOL")).isNull(), F.lit("collection_time")),
        F.when(is_missing(decode, "NA") & is_missing(F.col("OTHERSP")), F.lit("decode_missing")),
        F.when(F.col("_kept").isNull(), F.lit("double_entry")),
    )
    flagged = ds_raw.join(kept, "row_id", "left").select(
        "row_id", "STUDY", "PATNUM", F.explode(F.array_compact(checks)).alias("check")
    )
    return flagged.select("row_id", "check", "STUDY", "PATNUM")


def passed_entries(ds_raw: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Entries without any failed check, for the disposition build."""
    return ds_raw.join(quarantined.select("row_id").distinct(), "row_id", "left_anti")


def dtc_profile(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Shape counts of ISO 8601 date columns.

    ``tables`` lists (table name, table, date columns).  Each table is scanned
    once: its date columns become (column, value) pairs, so the scan reads
    only USUBJID and those columns.  One row per table, column and shape that
    occurs, with rows and distinct subjects.
    """
    parts = []
    for name, df, columns in tables:
        pairs = F.explode(F.array(*[
            F.struct(F.lit(c).alias("COLUMN_NAME"), dtc_shape(F.col(c)).alias("SHAPE")) for c in columns
        ])).alias("p")
        parts.append(
            df.select(F.lit(name).alias("TABLE_NAME"), "USUBJID", pairs)
            .select("TABLE_NAME", "p.COLUMN_NAME", "p.SHAPE", "USUBJID")
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("TABLE_NAME", "COLUMN_NAME", "SHAPE").agg(
        F.count(F.lit(1)).alias("N_ROWS"), F.count_distinct("USUBJID").alias("N_SUBJECTS")
    )
