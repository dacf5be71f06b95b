import os
import re

import pytest
from pyspark.sql import functions as F

from clintab.jobs import upkeep as jobs
from clintab.plans import disposition
from clintab.plans.upkeep import apply_ds_increment, rebuild_ds_subjects, refresh_table, write_bucketed
from clintab.sources import versions
from clintab.sources.tables import load_tables
from clintab.sources.versions import read_table, write_table
from tests.oracle import assert_same, duck


def test_upsert_equals_full_build(spark, sf01, tmp_path):
    df = jobs.ds_upsert_increment(spark, sf01, str(tmp_path / "ds"))
    assert_same(df, duck(sf01), jobs.DS_UPSERT_INCREMENT_SQL)


def _files(path):
    """Data files of each part, by the change that wrote them."""
    out = {}
    for folder, _, files in os.walk(os.path.join(path, "data")):
        if "subject_part=" in folder:
            change, part = folder.split(os.sep)[-2:]
            out.setdefault(change, {})[part] = sorted(files)
    return out


def test_upsert_touches_only_affected_buckets_and_is_idempotent(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    raw, ct = load_tables(spark, sf001, "ds_raw", "study_ct")
    cut = F.col("entered_at") <= F.lit(jobs.DS_CUTOFF)
    history, increment = raw.where(cut), raw.where(~cut)
    path = str(tmp_path / "ds")
    write_bucketed(disposition.build_ds(history, ct), path, ["USUBJID"])
    before = _files(path)
    apply_ds_increment(spark, path, increment, history, ct)
    once = sorted(tuple(r) for r in read_table(spark, path).collect())
    after = _files(path)
    (first,) = before
    assert after[first] == before[first]
    (second,) = set(after) - set(before)
    assert 0 < len(after[second]) < len(after[first])
    apply_ds_increment(spark, path, increment, history, ct)
    assert sorted(tuple(r) for r in read_table(spark, path).collect()) == once
    full = disposition.build_ds(raw, ct)
    got = read_table(spark, path).select(*full.columns)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in full.collect())


def test_rebuild_shuffles_entries_once_and_counts_repeats_once(spark, sf001):
    raw, ct = load_tables(spark, sf001, "ds_raw", "study_ct")
    touched = raw.where("row_id % 7 = 0").select(disposition.subject_id(F.col("PATNUM")).alias("USUBJID"))
    rebuilt = rebuild_ds_subjects(raw.unionByName(raw), touched, ct)
    want = disposition.build_ds(raw, ct).join(touched, "USUBJID", "left_semi").select(*rebuilt.columns)
    assert sorted(map(tuple, rebuilt.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    # Large sets of touched subjects aren't broadcast.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = rebuild_ds_subjects(raw, touched, ct)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled_by = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert sorted(shuffled_by) == ["_touched", "concat", "spelling", "term"]


def test_refresh_inserts_changes_deletes_and_settles(spark, tmp_path):
    cols = "STUDYID string, USUBJID string, v string"
    old = spark.createDataFrame([("T", "a", "1"), ("T", "b", "1"), ("T", "gone", "1")], cols)
    new = spark.createDataFrame([("T", "a", "1"), ("T", "b", "2"), ("T", "c", None)], cols)
    path = str(tmp_path / "t")
    refresh_table(spark, path, old, ["STUDYID", "USUBJID"])
    stats = refresh_table(spark, path, new, ["STUDYID", "USUBJID"])
    assert stats == {"inserted_or_changed": 2, "deleted": 1, "written": True}
    assert sorted(tuple(r) for r in read_table(spark, path).collect()) == sorted(tuple(r) for r in new.collect())
    assert refresh_table(spark, path, new, ["STUDYID", "USUBJID"])["written"] is False


def test_failed_change_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    path, columns = str(tmp_path / "t"), "USUBJID string, v int"
    old = spark.createDataFrame([(f"s{i}", i) for i in range(50)], columns)
    write_table(old, path, ["USUBJID"], 8)
    rows = lambda: sorted(map(tuple, read_table(spark, path).collect()))
    before = rows()
    # A task fails halfway through the write.
    broken = old.withColumn("v", F.when(F.col("v") == 30, F.raise_error(F.lit("made up")).cast("int")).otherwise(-1))
    with pytest.raises(Exception, match="made up"):
        write_table(broken, path, ["USUBJID"], 8)
    assert rows() == before
    # The data are complete, but the writer ends before it logs them.
    with monkeypatch.context() as m:
        m.setattr(versions, "_LOG", "number int")
        with pytest.raises(Exception):
            versions.write_table(old.withColumn("v", F.lit(-2)), path, ["USUBJID"], 8)
    assert rows() == before
    write_table(old.where("v < 0"), path, ["USUBJID"], 8)
    assert rows() == [] and read_table(spark, path).columns == ["USUBJID", "v"]


def test_other_parts_or_keys_are_refused(spark, tmp_path):
    path, df = str(tmp_path / "t"), spark.createDataFrame([("a", 1)], "USUBJID string, v int")
    assert read_table(spark, path) is None
    write_table(df, path, ["USUBJID"], 8)
    for keys, parts in ((["USUBJID"], 16), (["v"], 8)):
        with pytest.raises(ValueError, match="8 parts"):
            write_table(df, path, keys, parts)


def test_stream_restart_matches_batch(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from clintab.sources.schemas import schema_of
    from clintab.streaming.disposition_stream import start_ds_stream
    raw, ct = load_tables(spark, sf001, "ds_raw", "study_ct")
    landing, root = str(tmp_path / "landing"), str(tmp_path)
    years = sorted(r[0] for r in raw.select(F.year("entered_at")).distinct().collect())

    def start():
        src = spark.readStream.schema(schema_of("ds_raw")).option("maxFilesPerTrigger", 1).parquet(landing)
        return start_ds_stream(src, ct, f"{root}/ds", f"{root}/raw", f"{root}/ck")

    raw.where(F.year("entered_at") == years[0]).coalesce(1).write.mode("append").parquet(landing)
    q = start()
    for i, y in enumerate(years[1:]):
        q.processAllAvailable()
        if i == 1:
            q.stop()
            q = start()
        raw.where(F.year("entered_at") == y).coalesce(1).write.mode("append").parquet(landing)
    q.processAllAvailable()
    q.stop()
    got = read_table(spark, f"{root}/ds").select(*disposition.DS_COLUMNS)
    want = disposition.build_ds(raw, ct).select(*disposition.DS_COLUMNS)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_severity_stream_restart_matches_batch(spark, sf001, tmp_path):
    from clintab.plans.safety import severity_distribution
    from clintab.sources.schemas import schema_of
    from clintab.streaming.severity_stream import OUTPUT_COLUMNS, start_severity_stream
    (adae,) = load_tables(spark, sf001, "adae")
    landing, root = str(tmp_path / "landing"), str(tmp_path)
    year = F.year("ASTDT")
    years = sorted(r[0] for r in adae.select(year).distinct().collect() if r[0] is not None)
    parts = [adae.where(year <= years[len(years) // 2]), adae.where(year > years[len(years) // 2]),
             adae.where(year.isNull())]

    def start():
        src = spark.readStream.schema(schema_of("adae")).option("maxFilesPerTrigger", 1).parquet(landing)
        return start_severity_stream(src, f"{root}/out", f"{root}/ck")

    parts[0].coalesce(1).write.mode("append").parquet(landing)
    q = start()
    q.processAllAvailable()
    q.stop()
    q = start()
    for p in parts[1:]:
        p.coalesce(1).write.mode("append").parquet(landing)
        q.processAllAvailable()
    q.stop()
    got = sorted((tuple(r[:4]) + (round(r[4], 9),) for r in read_table(spark, f"{root}/out").select(*OUTPUT_COLUMNS).collect()), key=repr)
    want = sorted((tuple(r[:4]) + (round(r[4], 9),) for r in severity_distribution(adae).collect()), key=repr)
    assert got == want
