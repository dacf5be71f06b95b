"""Keeping written tables current: subject-level upserts and refreshes.

Subjects are dealt over the parts of a table by a hash.  An upsert rebuilds
only the subjects that new input touches and writes only the parts holding
them, as a new version that becomes visible when it is complete (see
``clintab.sources.versions``).  A rerun with the same input gives the same
rows, so applying an increment twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clintab.plans.disposition import subject_id, with_row_columns, with_subject_columns
from clintab.session import scratch_path
from clintab.sources.tables import written
from clintab.sources.versions import part_of, read_table, write_table

DEFAULT_BUCKETS = 64


def write_bucketed(df: DataFrame, path: str, keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> None:
    """Make ``df`` the whole content of the table at ``path``, dealt over ``buckets`` parts."""
    write_table(df, path, keys, buckets)


def _parts(df: DataFrame, keys: Sequence[str], buckets: int) -> list[int]:
    """The parts that hold the keys of ``df``; ``buckets`` at most."""
    return [r[0] for r in df.select(part_of(keys, buckets)).distinct().collect()]


def replace_subjects(
    spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str],
    buckets: int = DEFAULT_BUCKETS, touched: DataFrame | None = None,
) -> None:
    """Replace all stored rows of the subjects present in ``rows`` by ``rows``.

    Only the parts holding those subjects are written.  ``touched`` has their
    keys, if the caller knows them; ``rows`` are then computed only once, as
    they are written, and need not be stored before.
    """
    current = read_table(spark, path)
    if current is None:
        write_table(rows, path, keys, buckets)
        return
    if touched is None:
        touched = rows = written(rows, scratch_path(spark, "upsert"))
    parts = _parts(touched, keys, buckets)
    if parts:
        # One shuffle, by part, serves both the choice of a subject's rows and the write.
        part = part_of(keys, buckets)
        stored = current.where(part.isin(parts)).withColumn("_new", F.lit(0))
        both = stored.unionByName(rows.select(*current.columns).withColumn("_new", F.lit(1))).repartition(part)
        newest = F.max("_new").over(Window.partitionBy(part, *keys))
        merged = both.withColumn("_newest", newest).where("_new = _newest").select(*current.columns)
        write_table(merged, path, keys, buckets, parts)


def rebuild_ds_subjects(
    raw_rows: DataFrame, touched: DataFrame, study_ct: DataFrame, corrected: bool = False
) -> DataFrame:
    """build_ds over every raw entry of the touched subjects (row_id kept).

    Entries are shuffled once, by subject: picking the touched subjects,
    dropping repeated entries and the steps within a subject all use that.
    """
    ids = touched.select(F.col("USUBJID").alias("_touched"))
    mine = raw_rows.join(ids, subject_id(F.col("PATNUM")) == F.col("_touched"), "left_semi")
    rows = with_row_columns(mine, study_ct, corrected).dropDuplicates(["USUBJID", "row_id"])
    return with_subject_columns(rows, corrected)


def apply_ds_increment(
    spark: SparkSession, path: str, increment: DataFrame, raw_history: DataFrame,
    study_ct: DataFrame, corrected: bool = False, buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge new raw entries into the written DS table at ``path``.

    Every subject with an entry in ``increment`` is rebuilt from all of its
    raw entries (history and increment, identified by row_id), so its
    sequence numbers, study days and visit numbers shift as they should.
    """
    subjects = increment.select(subject_id(F.col("PATNUM")).alias("USUBJID")).distinct()
    touched = written(subjects, scratch_path(spark, "touched"))
    rebuilt = rebuild_ds_subjects(raw_history.unionByName(increment), touched, study_ct, corrected)
    replace_subjects(spark, path, rebuilt, ["USUBJID"], buckets, touched)


def refresh_table(spark: SparkSession, path: str, current: DataFrame, keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> dict:
    """Bring the written table in line with a freshly derived one.

    Only parts with changed, new or vanished keys are written, and nothing when
    nothing changed, so refreshing twice is a no-op.  Returns the counts.
    """
    stored = read_table(spark, path)
    if stored is None:
        write_table(current, path, keys, buckets)
        return {"inserted_or_changed": None, "deleted": 0, "written": True}
    fresh = written(current, scratch_path(spark, "refresh"))
    changed = written(fresh.subtract(stored.select(*fresh.columns)).select(*keys), scratch_path(spark, "refresh"))
    deleted = written(stored.select(*keys).subtract(fresh.select(*keys)), scratch_path(spark, "refresh"))
    touched = _parts(changed.union(deleted), keys, buckets)
    if touched:
        write_table(fresh.where(part_of(keys, buckets).isin(touched)), path, keys, buckets, touched)
    return {"inserted_or_changed": changed.count(), "deleted": deleted.count(), "written": bool(touched)}
