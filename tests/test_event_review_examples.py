"""Small made-up studies with event reviews worked out by hand."""

from datetime import date
from math import exp

import pytest

from clintab.functions.stats import poisson_cdf
from clintab.plans.event_review import ae_episodes, ae_last_dose, site_ae_reporting
from clintab.plans.review import deidentify, shifted_dates

ID = "STUDYID string, USUBJID string"


def _table(spark, rows, columns):
    return spark.createDataFrame([("T", *r) for r in rows], f"{ID}, {columns}")


def test_records_that_touch_are_one_episode(spark):
    rows = [
        (1, "RASH", "2020-01-01", "2020-01-05", "MILD", "N"), (2, "RASH", "2020-01-06", "2020-01-07", "SEVERE", ""), (3, "RASH", "2020-01-02", "2020-01-03", "MODERATE", "Y"),
        (4, "RASH", "2020-01-09", None, None, "N"), (5, "RASH", "2021", "2021-02-01", "MILD", "N"), (6, "COUGH", "2020-02", "2020-02", "odd", "N"), (6, "COUGH", "2020-02", "2020-02", "odd", "N"),
        (7, "COUGH", "2020-03-01", "2020-01-01", "MILD", "N"), (8, "COUGH", "2020-03-03", "2020", "MILD", "N"), (9, "", "2020-01-01", None, "MILD", "N"), (10, "RASH", "", "2020-01-01", "MILD", "N"),
    ]
    ae = _table(spark, [("a", *r) for r in rows], "AESEQ long, AEDECOD string, AESTDTC string, AEENDTC string, AESEV string, AESER string")
    got = [(r.AEDECOD, str(r.ASTDT), str(r.AENDT), r.n_records, r.AESEV, r.AESER) for r in ae_episodes(ae).orderBy("AEDECOD", "ASTDT").collect()]
    assert got == [
        ("COUGH", "2020-02-01", "2020-03-01", 2, "MILD", "N"), ("COUGH", "2020-03-03", "2020-12-31", 1, "MILD", "N"),
        ("RASH", "2020-01-01", "2020-01-07", 3, "SEVERE", "Y"), ("RASH", "2020-01-09", "None", 2, "MILD", "N"),
    ]


def test_last_dose_before_an_event(spark):
    doses = [("a", 1, "V", 10.0, "2020-01-01", "2020-01-03"), ("a", 3, "V", 25.0, "2020-01-10T08", None), ("a", 2, "V", 10.0, "2020-01-10T08", "2020-01-11"), ("a", 4, "V", 0.0, "2020-01-12", None)]
    ex = _table(spark, doses + doses[:1], "EXSEQ long, EXTRT string, EXDOSE double, EXSTDTC string, EXENDTC string")
    ae = _table(spark, [("a", 1, "2019-12-31"), ("a", 2, "2020-01-05"), ("a", 2, "2020-01-05"), ("a", 3, "2020-01-10T07"), ("a", 4, "2020"), ("b", 1, "2020-01-05")], "AESEQ long, AESTDTC string")
    got = {(r.USUBJID, r.AESEQ): (r.LDOSEDTM, r.LDOSESEQ, r.LDOSE, r.LDOSEDAYS, r.ONDOSEFL, r.N_DOSES) for r in ae_last_dose(ae, ex).collect()}
    none = (None,) * 5
    assert got == {
        ("a", 1): (*none, 0), ("a", 2): ("2020-01-01T00:00:00", 1, 10.0, 4, "N", 1), ("a", 3): ("2020-01-10T08:00:00", 3, 25.0, 0, "Y", 3),
        ("a", 4): (*none, None), ("b", 1): (*none, 0),
    }


def test_sites_with_few_events(spark):
    day = date.fromisoformat
    dm = _table(spark, [("a", "1"), ("b", "2"), ("c", "2"), ("d", "3")], "SITEID string")
    built = _table(spark, [("a", "2020-01-01T00:00:00", day("2020-01-10")), ("b", "2020-01-01T00:00:00", day("2020-01-29")), ("c", "2020-01-01T00:00:00", day("2020-01-01")), ("d", None, day("2020-01-01"))], "TRTSDTM string, LSTAVLDT date")
    ae = _table(spark, [("a", 1, "2020-01-01"), ("a", 1, "2020-01-01"), ("a", 2, "2020-01-10"), ("a", 3, "2020-01-11"), ("b", 1, "2020-01-29"), ("b", 2, "2020-01"), ("a", 4, "2020-01-05"), ("d", 1, "2020-01-01")], "AESEQ long, AESTDTC string")
    got = {r.SITEID: tuple(r)[2:] for r in site_ae_reporting(dm, built, ae).collect()}
    assert got == {"1": (1, 10, 3, 1.0, 3.0, pytest.approx(exp(-1) * (1 + 1 + 1 / 2 + 1 / 6))), "2": (2, 30, 1, 3.0, pytest.approx(1 / 3), pytest.approx(4 * exp(-3)))}
    assert poisson_cdf(0, 0.0) == 1.0 and poisson_cdf(5000, 5000.0) == pytest.approx(0.50376, abs=1e-4) and poisson_cdf(10, 5000.0) == 0.0


def test_shared_tables_name_nobody(spark):
    dm = _table(spark, [("a", "7", "s1", "2020-01-10T09", "2020-01-01"), ("b", "8", "s1", None, "2020-02-01"), ("c", "9", "s1", "2020", None)], "SUBJID string, SITEID string, RFSTDTC string, DMDTC string")
    ae = _table(spark, [("a", 1, "bad rash", "2020-01-12", "2020-02"), ("a", 1, "bad rash", "2020-01-12", "2020-02"), ("b", 1, "x", "2020-01-31T10", "2020-02-02"), ("c", 1, "x", "2020-01-31", None)], "AESEQ long, AETERM string, AESTDTC string, AEENDTC string")
    out = deidentify({"dm": dm, "ae": ae}, "key", date(2000, 1, 1))
    assert out["dm"].columns == ["STUDYID", "SUBJECT", "RFSTDTC", "DMDTC"] and out["ae"].columns == ["STUDYID", "SUBJECT", "AESEQ", "AESTDTC", "AEENDTC"]
    got = sorted((r.DOMAIN, str(r.STARTDT), str(r.ENDDT)) for r in shifted_dates(out).collect())
    assert got == [("AE", "1999-12-31", "2000-01-02"), ("AE", "2000-01-03", "None"), ("AE", "None", "None"), ("DM", "1999-12-23", "None"), ("DM", "2000-01-01", "None"), ("DM", "None", "None")]
    assert {len(r.SUBJECT) for r in out["ae"].collect()} == {64}
