import pytest

from clintab.jobs import subject_level as jobs
from clintab.plans import subject_level as sl
from tests.oracle import assert_same, duck

SQL_JOBS = [
    "load_ex", "dedup_keep_first", "project_columns", "blanks_to_null", "age_group", "range_filter_age",
    "population_flag", "impute_datetime_first", "impute_datetime_last", "valid_dose_records",
    "first_dose_record", "last_dose_record", "treatment_period", "complete_date_filter",
    "stack_events", "last_known_alive", "build_adsl", "build_adsl_corrected", "semi_join_dm",
    "iso_to_date", "reference_date", "study_day", "sequence_number", "treatment_duration", "adsl_arms",
]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    assert_same(df, duck(sf01), getattr(jobs, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["build_adsl", "build_adsl_corrected", "last_known_alive", "treatment_period"])
def test_odd_tables_match_sql(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), getattr(jobs, f"{name.upper()}_SQL"))


DM = "STUDYID string, DOMAIN string, USUBJID string, SUBJID string, SITEID string, RFSTDTC string, AGE double, AGEU string, SEX string, RACE string, ARMCD string, ARM string, ACTARM string, COUNTRY string, DMDTC string"
EX = "STUDYID string, DOMAIN string, USUBJID string, EXSEQ bigint, EXTRT string, EXDOSE double, EXDOSU string, EXDOSFRM string, EXSTDTC string, EXENDTC string, VISIT string"
VS = "STUDYID string, DOMAIN string, USUBJID string, VSSEQ bigint, VSTESTCD string, VSTEST string, VSPOS string, VSORRES string, VSORRESU string, VSSTRESC string, VSSTRESN double, VSSTRESU string, VSSTAT string, VISITNUM double, VISIT string, VSDTC string"
AE = "STUDYID string, DOMAIN string, USUBJID string, AESEQ bigint, AETERM string, AEDECOD string, AEBODSYS string, AESEV string, AESER string, AESTDTC string, AEENDTC string"
DS = "STUDYID string, DOMAIN string, USUBJID string, DSSEQ bigint, DSTERM string, DSDECOD string, DSCAT string, VISIT string, DSSTDTC string"


def _worked(spark):
    dm = spark.createDataFrame([
        ("T01", "DM", u, None, None, None, age, None, None, None, None, arm, None, None, None)
        for u, age, arm in [("s1", 17.0, "Drug A"), ("s2", 18.0, "Placebo"), ("s3", 50.0, "Screen Failure"),
                            ("s4", 51.0, "SCREEN FAILURE"), ("s5", None, "")]], DM)
    ex = spark.createDataFrame([
        ("T01", "EX", u, seq, trt, dose, None, None, st, en, None)
        for u, seq, trt, dose, st, en in [
            ("s1", 1, "DRUG A", 54.0, "2020-03-01", "2020-03-14"), ("s1", 2, "DRUG A", 54.0, "2020-03-15", ""),
            ("s2", 1, "PLACEBO", 0.0, "2020-02", "2020-02-20"), ("s2", 2, "PLACEBO", 0.0, "2020-03-02T08:30", "2020-06-30"),
            ("s3", 1, "DRUG A", 0.0, "2020-03-01", "2020-03-02"), ("s4", 1, "DRUG A", 81.0, "2020-03-03T09", "2020-03-04T10")]], EX)
    vs = spark.createDataFrame([
        ("T01", "VS", u, seq, None, None, "", None, None, c, n, None, None, None, "V", dtc)
        for u, seq, dtc, c, n in [("s1", 1, "2020-04-01", "120", 120.0), ("s1", 2, "2020-05-01", "HIGH", None),
                                  ("s2", 1, "2020-06-01", "80", 80.0)]], VS)
    ae = spark.createDataFrame([("T01", "AE", "s1", 1, "x", "x", "b", None, "N", "2020-07", None),
                                ("T01", "AE", "s2", 1, "x", "x", "b", None, "N", "2020-06-10T10:00", None)], AE)
    ds = spark.createDataFrame([("T01", "DS", "s1", 1, "t", "d", "c", "V", "2020-03-20"),
                                ("T01", "DS", "s3", 1, "t", "d", "c", "V", "2020-02-10")], DS)
    return dm, ex, vs, ae, ds


def test_adsl_worked_example(spark):
    got = {r.USUBJID: tuple(r)[2:] for r in sl.build_adsl(*_worked(spark)).collect()}
    import datetime as dt
    d = dt.date
    assert got == {
        "s1": ("<18", 1, "2020-03-01T00:00:00", "H", "Y", None, d(2020, 4, 1)),
        "s2": ("18-50", 2, "2020-03-02T08:30:00", None, "Y", "2020-06-30T23:59:59", d(2020, 6, 1)),
        "s3": ("18-50", 2, None, None, "Y", None, d(2020, 2, 10)),
        "s4": (">50", 3, "2020-03-03T09:00:00", "M", "N", "2020-03-04T10:59:59", None),
        "s5": (None, None, None, None, "N", None, None),
    }


def test_adsl_corrected_worked_example(spark):
    import datetime as dt
    got = {r.USUBJID: r for r in sl.build_adsl(*_worked(spark), corrected=True).collect()}
    assert got["s1"].TRTEDTM == "2020-03-14T23:59:59"
    assert got["s3"].ITTFL == "N"
    assert got["s2"].LSTAVLDT == dt.date(2020, 6, 30) and got["s4"].LSTAVLDT == dt.date(2020, 3, 4)


def test_imputation_rules(spark):
    from pyspark.sql import functions as F
    from clintab.functions.dates import impute_datetime
    rows = [("2020-03-01",), ("2020-03-01T09",), ("2020-03-01T09:30",), ("2020-03-01T09:30:15",),
            ("2020-03",), ("2020",), (None,), ("",), ("2022-02-30",), ("2020-03-01T25",), ("2020-03-01\n",)]
    df = spark.createDataFrame(rows, "x string")
    f_dtm, f_flag = impute_datetime(F.col("x"), "first", ignore_seconds=True)
    l_dtm, l_flag = impute_datetime(F.col("x"), "last")
    got = [tuple(r) for r in df.select(f_dtm, f_flag, l_dtm, l_flag).collect()]
    assert got == [
        ("2020-03-01T00:00:00", "H", "2020-03-01T23:59:59", "H"),
        ("2020-03-01T09:00:00", "M", "2020-03-01T09:59:59", "M"),
        ("2020-03-01T09:30:00", None, "2020-03-01T09:30:59", "S"),
        ("2020-03-01T09:30:15", None, "2020-03-01T09:30:15", None),
    ] + [(None, None, None, None)] * 7


def test_merges_keep_every_subject(spark, sf01):
    dm_n = jobs.dedup_keep_first(spark, sf01).count()
    for name in ["first_dose_record", "last_dose_record", "treatment_period", "last_known_alive", "build_adsl"]:
        df = getattr(jobs, name)(spark, sf01)
        assert df.count() == dm_n == df.select("STUDYID", "USUBJID").distinct().count()


def test_study_day_never_zero(spark, sf01):
    assert jobs.study_day(spark, sf01).where("AESTDY = 0").count() == 0


def test_corrected_treatment_period_uses_end_flag(spark):
    dm, ex, *_ = _worked(spark)
    got = {r.USUBJID: (r.TRTEDTM, r.TRTETMF) for r in sl.treatment_period(dm, ex, corrected=True).collect()}
    assert got["s1"] == ("2020-03-14T23:59:59", "H") and got["s4"] == ("2020-03-04T10:59:59", "M")
    written = {r.USUBJID: r.TRTETMF for r in sl.treatment_period(dm, ex).collect()}
    assert written["s2"] is None and written["s4"] == "M"


def test_last_alive_packed_and_struct_paths_agree(spark):
    import datetime as dt
    d = dt.date
    # Made-up candidates: one subject mixes packable rows with a huge and a
    # negative sequence number, which take the struct path.
    rows = [("T", "a", 1, 5, d(2020, 1, 1)), ("T", "a", 2, 2**45, d(2020, 1, 1)), ("T", "a", 3, 7, d(2019, 5, 1)),
            ("T", "b", 1, -4, d(2021, 3, 3)), ("T", "b", 3, 2, d(2021, 3, 2)),
            ("T", "c", 2, 9, d(1950, 6, 1)), ("T", "c", 1, 9, d(1950, 6, 1))]
    ev = spark.createDataFrame(rows, "STUDYID string, USUBJID string, event_nr int, seq bigint, LSTAVLDT date")
    got = {r.USUBJID: (r.LSTAVLDT, r.LSTAVLSRC, r.LSTAVLSEQ) for r in sl.last_alive_per_subject(ev).collect()}
    assert got == {"a": (d(2020, 1, 1), "ae", 2**45), "b": (d(2021, 3, 3), "vs", -4), "c": (d(1950, 6, 1), "ae", 9)}


def test_treatment_duration_worked_example(spark):
    dm, ex, *_ = _worked(spark)
    got = {r.USUBJID: (r.N_DOSES, r.TRTDURD) for r in sl.treatment_duration(dm, ex).collect()}
    assert got == {"s1": (2, None), "s2": (1, 121), "s3": (0, None), "s4": (1, 2), "s5": (0, None)}


def test_semi_join_keeps_the_columns_of_vital_signs(spark, sf001):
    from clintab.jobs import subject_level
    from clintab.sources.tables import load_domain

    assert subject_level.semi_join_dm(spark, sf001).columns == load_domain(spark, sf001, "vs").columns
