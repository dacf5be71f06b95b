import pytest

from clintab.jobs import disposition as jobs
from clintab.plans import disposition as dsp
from tests.oracle import assert_same, duck

SQL_JOBS = [
    "build_ds", "build_ds_corrected", "raw_to_iso8601", "term_fallback", "decode_fallback",
    "disposition_category", "visit_number", "domain_identifiers", "dense_rank_weeks",
    "subject_week_max", "running_visit_count", "lineage_ids", "map_raw_column", "attach_raw_columns",
    "normalize_text", "visit_week_parse", "codelist_lookup", "codelist_terms_present", "map_codelist",
    "codelist_conflicts", "ds_disposition_summary",
]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    assert_same(df, duck(sf01), getattr(jobs, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["build_ds", "build_ds_corrected", "visit_number"])
def test_odd_tables_match_sql(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), getattr(jobs, f"{name.upper()}_SQL"))


RAW = "row_id bigint, STUDY string, PATNUM string, SITENM string, FORML string, INSTANCE string, IT_DSTERM string, IT_DSDECOD string, OTHERSP string, DSDTCOL string, DSTMCOL string, IT_DSSTDAT string, entered_at timestamp"
WORKED = [
    (1, "901-1", "Screening 1", None, None, "Consent Review", "02-25-2020", None, "02-25-2020"),
    (2, "901-1", "Baseline", "Randomized", "Randomized", None, "03-01-2020", None, "03-01-2020"),
    (3, "901-1", "Week 26", "Finished", "Complete", None, "08-30-2020", "11:45", "08-30-2020"),
    (4, "901-1", "Week 26", None, None, "Final Lab", "08-30-2020", "11:45", "08-30-2020"),
    (5, "901-1", "Retrieval", None, None, "Last Contact", "09-15-2020", None, "09-15-2020"),
    (6, "901-1", "Week 2", "Rash", " adverse  event ", "", "03-15-2020", None, "03-15-2020"),
    (7, "901-2", "Unscheduled 1.1", "Not eligible", "Trial Screen Failure", None, "04-02-2020", None, "04-02-2020"),
    (8, "901-2", None, "NA", None, "Phone Call", "04-05-2020", None, "04-05-2020"),
    (9, "901-2", "Retrieval", "Died", "Dead", None, "04-09-2020", None, None),
]
CT = [
    ("C90021", "T1", "ADVERSE EVENT", "Adverse Event", None, "ADVERSE EVENT"),
    ("C90021", "T2", "COMPLETED", "Complete", None, "COMPLETE"),
    ("C90021", "T3", "DEATH", "Dead", None, "Death"),
    ("C90021", "T8", "SCREEN FAILURE", "Trial Screen Failure", None, None),
    ("C90021", "T10", "WITHDRAWAL BY SUBJECT", "Withdrawal by Subject", None, "Discontinued Participation"),
]


def _inputs(spark):
    raw = spark.createDataFrame([(r[0], "T01", r[1], "S", "F", *r[2:], None) for r in WORKED], RAW)
    ct = spark.createDataFrame(CT, "codelist_code string, term_code string, term_value string, collected_value string, term_preferred_term string, term_synonyms string")
    return raw, ct


def test_ds_worked_example(spark):
    raw, ct = _inputs(spark)
    got = {r.row_id: (r.USUBJID, r.DSSEQ, r.DSTERM, r.DSDECOD, r.DSCAT, r.VISITNUM, r.DSDTC, r.DSSTDTC, r.DSSTDY)
           for r in dsp.build_ds(raw, ct).collect()}
    assert got == {
        1: ("01-901-1", 1, "CONSENT REVIEW", "CONSENT REVIEW", "OTHER EVENT", 0, "2020-02-25", "2020-02-25", -5),
        2: ("01-901-1", 2, "RANDOMIZED", "RANDOMIZED", "PROTOCOL MILESTONE", 1, "2020-03-01", "2020-03-01", 1),
        6: ("01-901-1", 3, "RASH", "ADVERSE EVENT", "OTHER EVENT", 2, "2020-03-15", "2020-03-15", 15),
        3: ("01-901-1", 4, "FINISHED", "COMPLETE", "DISPOSITION EVENT", 3, "2020-08-30T11:45", "2020-08-30", 183),
        4: ("01-901-1", 5, "FINAL LAB", "FINAL LAB", "OTHER EVENT", 3, "2020-08-30T11:45", "2020-08-30", 183),
        5: ("01-901-1", 6, "LAST CONTACT", "LAST CONTACT", "OTHER EVENT", 8, "2020-09-15", "2020-09-15", 199),
        7: ("01-901-2", 1, "NOT ELIGIBLE", "TRIAL SCREEN FAILURE", "DISPOSITION EVENT", 99, "2020-04-02", "2020-04-02", None),
        8: ("01-901-2", 2, "PHONE CALL", "PHONE CALL", "OTHER EVENT", None, "2020-04-05", "2020-04-05", None),
        9: ("01-901-2", 3, "DIED", "DEAD", "DISPOSITION EVENT", None, "2020-04-09", None, None),
    }


def test_ds_corrected_worked_example(spark):
    raw, ct = _inputs(spark)
    got = {r.row_id: r for r in dsp.build_ds(raw, ct, corrected=True).collect()}
    assert (got[3].DSDECOD, got[7].DSDECOD, got[9].DSDECOD) == ("COMPLETED", "SCREEN FAILURE", "DEATH")
    assert got[6].DSCAT == "DISPOSITION EVENT"
    assert (got[5].VISITNUM, got[9].VISITNUM, got[8].VISITNUM) == (4, 2, None)


def test_raw_date_rules(spark):
    from pyspark.sql import functions as F
    from clintab.functions.dates import raw_to_iso8601
    rows = [("02-25-2020", "9:05"), ("2-5-20", "23:59"), ("1-1-69", "24:00"), ("13-01-2020", None),
            ("02-30-2020", None), ("UN-UNK-2020", None), (" 02-25-2020", None), ("", ""), (None, "10:00"),
            ("02-29-2024", "25:70"), ("02-25-2020\n", None)]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(raw_to_iso8601(F.col("d"), F.col("t"))).collect()]
    assert got == ["2020-02-25T09:05", "2020-02-05T23:59", "1969-01-01", None, None, None, None, None, None,
                   "2024-02-29", None]


def test_lineage_is_dense_and_ordered(spark, sf01):
    rows = jobs.lineage_ids(spark, sf01).orderBy("row_id").collect()
    assert [r.oak_id for r in rows] == list(range(1, len(rows) + 1))


def test_build_is_partitioning_independent(spark, sf01):
    from clintab.sources.tables import load_domain
    raw = load_domain(spark, sf01, "ds_raw")
    ct = load_domain(spark, sf01, "study_ct")
    a = sorted(tuple(r) for r in dsp.build_ds(raw, ct).collect())
    b = sorted(tuple(r) for r in dsp.build_ds(raw.repartition(7).orderBy("entered_at"), ct).collect())
    assert a == b
