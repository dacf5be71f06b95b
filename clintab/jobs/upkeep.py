"""Incremental upkeep jobs for the written disposition and subject tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clintab.jobs.disposition import BUILD_DS_SQL
from clintab.plans import subject_level as sl
from clintab.plans.disposition import DS_COLUMNS, build_ds
from clintab.plans.upkeep import apply_ds_increment, refresh_table, write_bucketed
from clintab.session import scratch_path
from clintab.sources.tables import load_tables
from clintab.sources.versions import read_table

DS_CUTOFF = dt.datetime(2024, 1, 1)


def ds_upsert_increment(
    spark: SparkSession, data_dir: str, table_path: str | None = None, cutoff: dt.datetime = DS_CUTOFF
) -> DataFrame:
    """Write DS from entries keyed up to ``cutoff``, then merge the later ones.

    The final table equals the build over all entries; subjects with late
    entries are rebuilt whole, the others keep their written rows.
    """
    path = table_path or scratch_path(spark, "ds-table")
    raw, ct = load_tables(spark, data_dir, "ds_raw", "study_ct")
    early = F.col("entered_at") <= F.lit(cutoff)
    history, increment = raw.where(early), raw.where(~F.coalesce(early, F.lit(False)))
    write_bucketed(build_ds(history, ct), path, ["USUBJID"])
    apply_ds_increment(spark, path, increment, history, ct)
    return read_table(spark, path).select(*DS_COLUMNS)


def refresh_adsl(spark: SparkSession, data_dir: str, table_path: str, corrected: bool = False) -> dict:
    """Bring the written subject table at ``table_path`` up to date with the
    tabulation tables in ``data_dir``; returns the merge counts."""
    tables = load_tables(spark, data_dir, "dm", "ex", "vs", "ae", "ds")
    return refresh_table(spark, table_path, sl.build_adsl(*tables, corrected=corrected), sl.KEYS)


# The merged table equals the build over every entry.
DS_UPSERT_INCREMENT_SQL = BUILD_DS_SQL
