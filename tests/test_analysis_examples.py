"""Small made-up studies with analysis results worked out by hand."""

from datetime import date
from math import exp, isclose, sqrt

import pytest
from pyspark.sql import functions as F

from clintab.plans.analysis_tables import build_adae, build_advs, vital_signs_change_table
from clintab.plans.baseline import demographics_table
from clintab.plans.outcomes import days_to_first_event, kaplan_meier, risk_vs_reference
from clintab.plans.review import compare_tables, conformance_report, cut_report, cut_tables, deidentify

ID = "STUDYID string, USUBJID string"


def _table(spark, rows, columns):
    return spark.createDataFrame([("T", *r) for r in rows], f"{ID}, {columns}")


def _doses(spark, rows):
    """(subject, sequence, start, end) of valid doses."""
    return _table(spark, [(s, n, "VELORIN", 10.0, a, b) for s, n, a, b in rows], "EXSEQ long, EXTRT string, EXDOSE double, EXSTDTC string, EXENDTC string")


def _arms(spark, **arms):
    return _table(spark, list(arms.items()), "TRT01A string")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_adverse_events_are_dated_and_related_to_treatment(spark):
    ex = _doses(spark, [("a", 2, "2020-05-10T08", None), ("a", 1, "2020-05-12", None)])
    texts = {1: ("2020-05-10", None), 2: ("2020-05-09", None), 3: ("2020", None), 4: ("2020-05", "2020-05-09"), 5: ("2020-04", ""), 6: ("2021", None), 7: ("2020-13", None), 8: ("", None)}
    events = [("a", n, "Rash", "", "SKIN", "MILD", "N", *t) for n, t in texts.items()]
    events += [events[0], ("b", 1, "Rash", "RASH", "SKIN", None, "", "2020-05", None)]
    ae = _table(spark, events, "AESEQ long, AETERM string, AEDECOD string, AEBODSYS string, AESEV string, AESER string, AESTDTC string, AEENDTC string")
    got = {(r.USUBJID, r.AESEQ): (str(r.ASTDT), r.ASTDTF, r.ASTDY, r.TRTEMFL) for r in build_adae(ae, ex, _arms(spark, a="Drug")).collect()}
    assert got == {
        ("a", 1): ("2020-05-10", None, 1, "Y"), ("a", 2): ("2020-05-09", None, -1, None), ("a", 3): ("2020-05-10", "M", 1, "Y"),
        ("a", 4): ("2020-05-10", "D", 1, None), ("a", 5): ("2020-04-01", "D", -39, None), ("a", 6): ("2021-01-01", "M", 237, "Y"),
        ("a", 7): ("None", None, None, "Y"), ("a", 8): ("None", None, None, "Y"), ("b", 1): ("2020-05-01", "D", None, None),
    }
    first = build_adae(ae, ex, _arms(spark, a="Drug")).where("USUBJID = 'a' and AESEQ = 1").first()
    assert (first.TRT01A, first.AETERM, first.AEDECOD, first.AESOC, first.AESEV, first.AESER) == ("Drug", "Rash", None, "SKIN", "MILD", "N")


# Subject a has two results on the day of the first dose; b has no dose; c only a later result.
VITALS = [
    ("a", 1, "PULSE", "Screening", 70.0, "2020-01-01"), ("a", 2, "PULSE", "Baseline", 60.0, "2020-01-05T07:00"), ("a", 3, "PULSE", "Baseline", 64.0, "2020-01-05"),
    ("a", 4, "PULSE", "Week 1", 66.0, "2020-01-12"), ("a", 5, "PULSE", "Week 1", 61.0, "2020-01-12"), ("a", 6, "PULSE", "Baseline", None, "2020-01-05"),
    ("a", 7, "TEMP", "Week 1", 36.5, "2020-01-12"), ("a", 8, "PULSE", "Week 2", 70.0, "2020-01"), ("b", 1, "PULSE", "Week 1", 80.0, "2020-01-12"),
    ("c", 1, "PULSE", "Baseline", 50.0, "2020-01-04"), ("c", 2, "PULSE", "Week 1", 56.0, "2020-01-13"),
]


def _vitals(spark):
    return _table(spark, VITALS + VITALS[:1], "VSSEQ long, VSTESTCD string, VISIT string, VSSTRESN double, VSDTC string")


def test_baseline_is_the_last_result_up_to_the_first_dose(spark):
    advs = build_advs(_vitals(spark), _doses(spark, [("a", 1, "2020-01-05", None), ("c", 1, "2020-01-05", None)]))
    assert {(r.USUBJID, r.VSSEQ): (r.ADY, r.BASE, r.CHG, r.ABLFL) for r in advs.collect()} == {
        ("a", 1): (-4, 64.0, 6.0, None), ("a", 2): (1, 64.0, -4.0, None), ("a", 3): (1, 64.0, 0.0, "Y"), ("a", 4): (8, 64.0, 2.0, None),
        ("a", 5): (8, 64.0, -3.0, None), ("a", 6): (1, 64.0, None, None), ("a", 7): (8, None, None, None), ("a", 8): (None, 64.0, 6.0, None),
        ("b", 1): (None, None, None, None), ("c", 1): (-1, 50.0, 0.0, "Y"), ("c", 2): (9, 50.0, 6.0, None),
    }
    assert advs.count() == len(VITALS)
    # Each subject counts once per visit, with its last record: -3 for a and 6 for c.
    table = _rows(vital_signs_change_table(advs, _arms(spark, a="Drug", b="Drug", c="Drug")))
    assert table == [("Drug", "PULSE", "Week 1", 2, 57.0, 1.5, pytest.approx(sqrt(40.5)), 1.5, -3.0, 6.0)]
    assert [r.chg_sd for r in vital_signs_change_table(advs, _arms(spark, a="Drug", c=None)).collect()] == [None]
    # Arms that the records already carry give the same table.
    doses = _doses(spark, [("a", 1, "2020-01-05", None), ("c", 1, "2020-01-05", None)])
    assert _rows(vital_signs_change_table(build_advs(_vitals(spark), doses, _arms(spark, a="Drug", b="Drug", c="Drug")))) == table


def test_survival_steps_down_at_events_and_can_reach_zero(spark):
    times = spark.createDataFrame([("A", 1, True), ("A", 3, False), ("A", 3, True), ("A", 5, True), ("B", 2, False)], "TRT01A string, day int, event boolean")
    one, two = 3 / 4, 3 / 4 * 2 / 3
    assert _rows(kaplan_meier(times)) == [
        ("A", 1, 4, 1, 0, pytest.approx(one), pytest.approx(one * sqrt(1 / 12))), ("A", 3, 3, 1, 1, pytest.approx(two), pytest.approx(two * sqrt(1 / 12 + 1 / 6))),
        ("A", 5, 1, 1, 0, 0.0, None), ("B", 2, 1, 0, 1, 1.0, 0.0),
    ]


def test_days_to_the_first_event(spark):
    day = date.fromisoformat
    built = _table(spark, [("a", "2020-01-05T10:00:00", day("2020-02-01")), ("b", "2020-01-05T10:00:00", day("2020-01-14")), ("c", "2020-01-05T00:00:00", None),
                           ("d", "2020-01-05T00:00:00", day("2019-01-01")), ("e", None, day("2020-01-14")), ("f", "2020-01-05T00:00:00", None)], "TRTSDTM string, LSTAVLDT date")
    adae = _table(spark, [("a", "Y", day("2020-01-04")), ("a", "Y", day("2020-01-09")), ("a", "Y", day("2020-01-07")), ("b", None, day("2020-01-06")), ("b", "Y", None)], "TRTEMFL string, ASTDT date")
    got = days_to_first_event(built, _arms(spark, a="A", b="A", c="B", d="B", e="A", f=""), adae)
    assert _rows(got.select("USUBJID", "TRT01A", "day", "event")) == [("a", "A", 3, True), ("b", "A", 10, False), ("c", "B", 1, False), ("d", "B", 1, False)]


def test_risks_against_placebo(spark):
    arms = _arms(spark, a="Drug", b="Drug", c="Drug", d="Drug", p="Placebo", q="Placebo", x=None)
    events = [("a", "Y", "RASH"), ("a", "Y", "RASH"), ("b", "Y", "RASH"), ("p", "Y", "RASH"), ("q", "Y", "COUGH"), ("c", None, "ITCH"), ("x", "Y", "FEVER"), ("c", "Y", "PAIN")]
    got = {r.AEDECOD: tuple(r)[2:] for r in risk_vs_reference(_table(spark, events, "TRTEMFL string, AEDECOD string"), arms).collect()}
    half, spread = 1.96 * sqrt(0.25 / 4 + 0.25 / 2), 1.96 * sqrt(1 / 2 - 1 / 4 + 1 - 1 / 2)
    assert got["RASH"] == pytest.approx((2, 4, 1, 2, 0.0, -half, half, 1.0, exp(-spread), exp(spread)))
    assert got["COUGH"][:5] == (0, 4, 1, 2, -0.5) and got["COUGH"][7:] == (0.0, None, None)
    assert got["PAIN"][:5] == (1, 4, 0, 2, 0.25) and got["PAIN"][7:] == (None, None, None) and set(got) == {"RASH", "COUGH", "PAIN"}
    assert isclose(got["PAIN"][6] - 0.25, 1.96 * sqrt(0.25 * 0.75 / 4))


def test_baseline_characteristics(spark):
    dm = _table(spark, [("a", 17.0, "F", ""), ("b", 20.0, "F", "X"), ("b", 20.0, "F", "X"), ("c", 30.0, "M", "X"), ("d", None, "M", "X"), ("e", 60.0, "U", "Z")], "AGE double, SEX string, RACE string")
    adsl = _table(spark, [("a", "A"), ("b", "A"), ("c", "A"), ("d", "B"), ("e", ""), ("gone", "B")], "TRT01P string")
    got = {(r.characteristic, r.level, r.arm): (r.value, r.pct) for r in demographics_table(dm, adsl).collect()}
    age = lambda arm: [got["AGE", level, arm][0] for level in ("n", "mean", "sd", "median", "min", "max")]
    assert age("A") == age("Total") == [3.0, pytest.approx(67 / 3), pytest.approx(sqrt((17**2 + 20**2 + 30**2 - 67**2 / 3) / 2)), 20.0, 17.0, 30.0]
    assert age("B") == [0.0] + [None] * 5 and got["AGE", "n", "A"][1] is None
    assert {k[1:]: v for k, v in got.items() if k[0] == "SEX"} == {
        ("F", "A"): (2.0, pytest.approx(200 / 3)), ("F", "B"): (0.0, 0.0), ("F", "Total"): (2.0, 40.0), ("M", "A"): (1.0, pytest.approx(100 / 3)), ("M", "B"): (1.0, 50.0),
        ("M", "Total"): (2.0, 40.0), (None, "A"): (0.0, 0.0), (None, "B"): (1.0, 50.0), (None, "Total"): (1.0, 20.0),
    }
    assert got["AGEGR9", None, "B"] == (2.0, 100.0) and got["RACE", None, "Total"] == (2.0, 40.0) and ("RACE", "Z", "A") not in got


def test_records_that_break_a_rule(spark):
    dm = spark.createDataFrame([("T", "a"), ("T", "a"), ("T", "b")], ID)
    ex = _doses(spark, [("a", 1, "2020-01-01", "2020-01-10"), ("a", 2, "2020-01-03", "2020-01-04"), ("a", 3, "2020-01-10", "2020-01-12"), ("a", 4, "2020-01-13", "2020-01-13"),
                        ("a", 5, "2020-01-12T10", None), ("b", 1, "2020-01-05", "2020-01-01"), ("b", 2, "2020-01-01", "2020-01-01"), ("b", 2, "2020-01-01", "2020-01-01")])
    vs = _table(spark, [("a", 1, "2019-12-01"), ("a", 2, "2019-12"), ("z", 1, "2020-01-01"), ("z", 1, "2020-01-01")], "VSSEQ long, VSDTC string")
    ae = _table(spark, [("b", 1, "2021-01-02", "2021-01-01"), ("b", 2, "2021-01-01", None)], "AESEQ long, AESTDTC string, AEENDTC string")
    ds = _table(spark, [("a", 1, "INFORMED CONSENT OBTAINED", "2020-01-01"), ("a", 2, "INFORMED CONSENT OBTAINED", "2020-06-01"), ("b", 1, "DEATH", "2021-01-01"), ("y", 1, "DEATH", None)], "DSSEQ long, DSDECOD string, DSSTDTC string")
    assert _rows(conformance_report(dm, ex, vs, ae, ds).drop("STUDYID")) == [
        ("AFTER_DEATH", "AE", "b", 1), ("BEFORE_CONSENT", "VS", "a", 1), ("DOSE_OVERLAP", "EX", "a", 1), ("DOSE_OVERLAP", "EX", "a", 2), ("DOSE_OVERLAP", "EX", "a", 3),
        ("END_BEFORE_START", "AE", "b", 1), ("END_BEFORE_START", "EX", "b", 1), ("NO_SUBJECT", "DS", "y", 1), ("NO_SUBJECT", "VS", "z", 1),
    ]


def test_data_cut_keeps_what_was_known_and_is_idempotent(spark):
    dm = _table(spark, [("a", "2020-06-30"), ("a", "2020-06-30"), ("b", "2020-07-01"), ("c", "2020"), ("d", None)], "DMDTC string")
    vs = _table(spark, [("a", "2020-06-30T23:59"), ("a", "2020-07"), ("a", "2020-06"), ("a", "odd"), ("b", "2020-01-01"), ("c", "2021")], "VSDTC string")
    other = spark.createDataFrame([("U", "z", "2020-01-01")], f"{ID}, AESTDTC string")
    tables = {"dm": dm, "vs": vs, "ae": other}
    cut = cut_tables(tables, date(2020, 6, 30))
    assert [r[1:] for r in _rows(cut["dm"])] == [("a", "2020-06-30")] * 2 + [("c", "2020"), ("d", None)]
    assert [r[2] for r in _rows(cut["vs"])] == ["2020-06", "2020-06-30T23:59", "odd"]
    assert _rows(cut_report(tables, cut)) == [("AE", "U", 1, 0, 0), ("DM", "T", 5, 4, 3), ("VS", "T", 6, 3, 1)]
    again = cut_tables(cut, date(2020, 6, 30))
    assert all(_rows(again[t]) == _rows(cut[t]) for t in tables)


def test_comparison_lists_differing_values_and_lone_keys(spark):
    columns = "n long, d date, v string"
    day = date(2020, 1, 2)
    base = _table(spark, [("a", 1, day, "x"), ("b", None, None, ""), ("only base", 1, day, "x")], columns)
    other = _table(spark, [("a", 2, day, "x "), ("b", None, day, None), ("only compare", 1, None, None)], columns).select("v", "USUBJID", "d", "STUDYID", "n")
    keys = ["STUDYID", "USUBJID"]
    assert _rows(compare_tables(base, other, keys).drop("STUDYID")) == [
        ("a", "n", "1", "2"), ("a", "v", "x", "x "), ("b", "d", None, "2020-01-02"), ("b", "v", "", None),
        ("only base", "USUBJID", "only base", None), ("only compare", "USUBJID", None, "only compare"),
    ]
    assert compare_tables(base, base, keys).count() == 0
    with pytest.raises(ValueError, match="columns differ"):
        compare_tables(base, other.drop("v"), keys)


def test_records_of_a_subject_are_dealt_together(spark):
    names = [f"s{i}" for i in range(20)]
    vs = _table(spark, [(s, n, code, "Week 1", 60.0, "2020-01-12") for s in names for n, code in enumerate(["PULSE", "TEMP", "SYSBP", "DIASBP"])], "VSSEQ long, VSTESTCD string, VISIT string, VSSTRESN double, VSDTC string")
    ex = _doses(spark, [(s, 1, "2020-01-05", None) for s in names])
    dm = _table(spark, [(s, "2020-01-05", None) for s in names], "RFSTDTC string, DMDTC string")
    merged = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for table, subject in ((build_advs(vs, ex), "USUBJID"), (deidentify({"dm": dm, "vs": vs}, "key", date(2000, 1, 1))["vs"], "SUBJECT")):
            tasks = table.select(subject, F.spark_partition_id().alias("task")).groupBy(subject).agg(F.count_distinct("task").alias("tasks")).collect()
            assert len(tasks) == len(names) and {r.tasks for r in tasks} == {1}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
