"""Small made-up tables with the result of single operators worked out by hand."""

from datetime import date
from math import sqrt

import pytest
from pyspark.sql import functions as F

from clintab.functions.dates import iso_to_date
from clintab.functions.stats import percent_label
from clintab.jobs import subject_level as jobs
from clintab.plans import disposition, safety
from clintab.plans import subject_level as sl

ID = "STUDYID string, USUBJID string"


def _adae(spark, rows):
    return spark.createDataFrame(rows, f"{ID}, AESEQ long, TRT01A string, AEDECOD string, TRTEMFL string, ASTDT date")


def test_records_get_their_subjects_columns(spark):
    adae = _adae(spark, [("T", "a", 1, "A", "X", "Y", None)] * 2 + [("T", "b", 1, "A", "X", "Y", None), ("U", "a", 1, "A", "X", "Y", None)])
    adsl = spark.createDataFrame([("T", "a", "Drug", "Y"), ("T", "b", None, "N"), ("T", "c", "Drug", "Y")], f"{ID}, TRT01P string, SAFFL string")
    out = safety.attach_subject_columns(adae, adsl)
    assert out.columns == [*adae.columns, "TRT01P", "SAFFL"]
    assert sorted((r.STUDYID, r.USUBJID, r.TRT01P, r.SAFFL) for r in out.collect()) == [("T", "a", "Drug", "Y"), ("T", "a", "Drug", "Y"), ("T", "b", None, "N"), ("U", "a", None, None)]


def _write_vitals(spark, folder, vs, dm):
    vs.write.parquet(f"{folder}/vs.parquet")
    dm.write.parquet(f"{folder}/dm.parquet")


VS_TEXT = ["DOMAIN", "VSTESTCD", "VSTEST", "VSPOS", "VSORRES", "VSORRESU", "VSSTRESC", "VSSTRESU", "VSSTAT", "VISIT", "VSDTC"]
DM_TEXT = ["DOMAIN", "SUBJID", "SITEID", "RFSTDTC", "AGEU", "SEX", "RACE", "ARMCD", "ARM", "ACTARM", "COUNTRY", "DMDTC"]


def _vitals(rows):
    """Vital signs from (USUBJID, VSSEQ); the other columns don't matter here."""
    return rows.select(F.lit("T").alias("STUDYID"), "USUBJID", "VSSEQ", *[F.lit("x").alias(c) for c in VS_TEXT], *[F.lit(1.0).alias(c) for c in ("VSSTRESN", "VISITNUM")])


def _subjects(spark, *names):
    rows = spark.createDataFrame([("T", n) for n in names], ID)
    return rows.select("*", F.lit(30.0).alias("AGE"), *[F.lit("x").alias(c) for c in DM_TEXT])


def test_records_of_known_subjects_stay(spark, tmp_path):
    vs = _vitals(spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("c", 1)], "USUBJID string, VSSEQ long"))
    _write_vitals(spark, tmp_path, vs, _subjects(spark, "a", "a", "c"))
    assert sorted((r.USUBJID, r.VSSEQ) for r in jobs.semi_join_dm(spark, str(tmp_path)).collect()) == [("a", 1), ("a", 1), ("c", 1)]


def test_a_subject_with_most_records_is_split_over_tasks(spark, tmp_path):
    rows = spark.range(0, 40_000, 1, 8).select(F.when(F.col("id") % 10 < 8, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 997)).alias("USUBJID"), F.col("id").alias("VSSEQ"))
    _write_vitals(spark, tmp_path, _vitals(rows), _subjects(spark, "hot", *(f"s{i}" for i in range(997))))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = jobs.semi_join_dm(spark, str(tmp_path))
        assert len(out.collect()) == 40_000
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_forest_rows_by_rising_frequency(spark):
    # RASH: 3 subjects, COUGH and ACHE: 2 each, ITCH: 1 and left out of the top three.
    events = [("a", "A", "RASH"), ("b", "A", "RASH"), ("x", "B", "RASH"), ("a", "A", "COUGH"), ("b", "A", "COUGH"), ("a", "A", "ACHE"), ("x", "B", "ACHE"), ("c", "A", "ITCH")]
    rows = [("T", s, 1, arm, term, "Y", None) for s, arm, term in events] + [("T", s, 2, "A", "NONE", None, None) for s in ("d", "e", "f", "g", "h")] + [("T", "z", 1, None, "RASH", "Y", None)]
    got = {(r.AEDECOD, r.TRT01A): r for r in safety.forest_plot_data(_adae(spark, rows), 3).collect()}
    # Equally frequent terms stand in alphabetical order.
    assert {k: (r.position, r.n, r.total_n, r.pct_label, r.overall_n) for k, r in got.items()} == {
        ("ACHE", "A"): (1, 1, 8, "12%", 10), ("ACHE", "B"): (1, 1, 1, "100%", 10), ("COUGH", "A"): (2, 2, 8, "25%", 10),
        ("RASH", "A"): (3, 2, 8, "25%", 10), ("RASH", "B"): (3, 1, 1, "100%", 10),
    }
    rash = got["RASH", "A"]
    half = 1.96 * sqrt(0.25 * 0.75 / 8)
    assert (rash.lower, rash.upper, got["ACHE", "A"].lower) == (0.0, pytest.approx(0.25 + half), 0.0) and got["RASH", "B"].upper == 1.0


def test_listing_order_and_subject_count(spark):
    day = date(2020, 1, 5)
    rows = [("T", "b", 1, None, None, None, day), ("U", "a", 1, None, None, None, None), ("T", "a", 1, None, None, None, None), ("T", "a", 3, None, None, None, day), ("T", "a", 2, None, None, None, day),
            ("T", "B", 1, None, None, None, day), ("T", "a", 9, None, None, None, date(2019, 1, 1)), ("T", None, 4, None, None, None, day)]
    adae = _adae(spark, rows)
    listed = [(r.USUBJID, r.AESEQ, r.STUDYID) for r in safety.ae_listing_sorted(adae).collect() if r.USUBJID]
    assert listed == [("B", 1, "T"), ("a", 9, "T"), ("a", 2, "T"), ("a", 3, "T"), ("a", 1, "T"), ("a", 1, "U"), ("b", 1, "T")]
    assert [tuple(r) for r in safety.subject_count(adae).collect()] == [(3,)]


def test_decodes_that_are_standard_terms(spark):
    raw = spark.createDataFrame([(" adverse  event ",), ("Adverse Event",), ("complete",), ("MILD",), ("",), (None,), ("tod",)], "IT_DSDECOD string")
    ct = spark.createDataFrame(
        [("C90021", "1", "ADVERSE EVENT", "AE"), ("C90021", "2", "COMPLETED", "complete"), ("C90034", "3", "MILD", "mild"), ("C90021", "4", "Tod", "tod")],
        "codelist_code string, term_code string, term_value string, collected_value string",
    ).select("*", F.lit(None).cast("string").alias("term_preferred_term"), F.lit(None).cast("string").alias("term_synonyms"))
    assert sorted(r[0] for r in disposition.codelist_terms_present(raw, ct).collect()) == ["ADVERSE EVENT", "TOD"]


def test_raw_column_is_copied_as_it_is(spark):
    raw = spark.createDataFrame([(30, "p1", " NA "), (10, "p2", None), (20, "p1", ""), (40, "p1", " NA ")], "row_id long, PATNUM string, IT_DSTERM string")
    got = sorted(tuple(r) for r in disposition.map_raw_column(raw).collect())
    assert got == [(10, 1, "ds_raw", "p2", None), (20, 2, "ds_raw", "p1", ""), (30, 3, "ds_raw", "p1", " NA "), (40, 4, "ds_raw", "p1", " NA ")]


def test_dates_of_any_precision(spark):
    texts = {"2021-03-04": "2021-03-04", "2021-03-04T09": "2021-03-04", "2021-03-04T09:30:15": "2021-03-04", "2024-02-29": "2024-02-29", "2021-02-29": None, "2021-03": None, "2021": None,
             "2021-03-04T24": None, "2021-03-04 09:30": None, "2021-3-4": None, " 2021-03-04": None, "2021-03-04\n": None, "": None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", iso_to_date(F.col("t")).cast("string").alias("d")).collect()
    assert dict(map(tuple, got)) == texts


def test_whole_percents_round_halves_to_even(spark):
    shares = {0.0: "0%", 0.004: "0%", 0.125: "12%", 0.375: "38%", 0.625: "62%", 0.999: "100%", 1.0: "100%"}
    got = spark.createDataFrame([(x,) for x in shares], "x double").select("x", percent_label(F.col("x"))).collect()
    assert dict(map(tuple, got)) == shares


def test_age_range_and_column_choice(spark):
    dm = spark.createDataFrame([("T", a, a, "DM") for a in (17.9, 18.0, 50.0, 50.5, None)], "STUDYID string, AGE double, OTHER double, DOMAIN string")
    assert sorted(r.AGE for r in sl.age_between(dm, 18, 50).collect()) == [18.0, 50.0]
    assert sl.without_domain(dm).columns == ["STUDYID", "AGE", "OTHER"] and sl.without_domain(dm).count() == 5
