"""Subject-level jobs over demographics, exposure, vital signs, events and disposition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clintab.functions.dates import impute_datetime, is_complete_date, iso_to_date as iso_date_col
from clintab.functions.text import blanks_to_null as blanks_to_null_df
from clintab.jobs.sqlparts import complete_date, impute, impute_flag, is_complete, iso_date, norm
from clintab.plans import subject_level as sl
from clintab.session import scratch_path
from clintab.sources.tables import load_domain, load_tables, stored


def load_ex(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exposure table with its declared schema; extra columns pass through."""
    return load_domain(spark, data_dir, "ex")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics reduced to one row per subject."""
    return sl.subjects(load_domain(spark, data_dir, "dm"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics without the domain column."""
    return sl.without_domain(load_domain(spark, data_dir, "dm"))


def blanks_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics with every '' text value turned into null."""
    return blanks_to_null_df(load_domain(spark, data_dir, "dm"))


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age band per subject as label and number."""
    dm = sl.with_age_group(sl.subjects(load_domain(spark, data_dir, "dm")))
    return dm.select("STUDYID", "USUBJID", "AGE", "AGEGR9", "AGEGR9N")


def range_filter_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects aged 18 to 50 inclusive."""
    dm = sl.subjects(load_domain(spark, data_dir, "dm"))
    return sl.age_between(dm, 18, 50).select("STUDYID", "USUBJID", "AGE")


def population_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intent-to-treat flag per subject from the planned arm."""
    dm = blanks_to_null_df(sl.subjects(load_domain(spark, data_dir, "dm")))
    return dm.select("STUDYID", "USUBJID", "ARM", sl.itt_flag(F.col("ARM")).alias("ITTFL"))


def impute_datetime_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure start datetimes with missing time parts set to their first value."""
    ex = load_domain(spark, data_dir, "ex")
    dtm, flag = impute_datetime(F.col("EXSTDTC"), "first", ignore_seconds=True)
    return ex.select("STUDYID", "USUBJID", "EXSEQ", "EXSTDTC", dtm.alias("EXSTDTM"), flag.alias("EXSTTMF"))


def impute_datetime_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure end datetimes with missing time parts set to their last value."""
    ex = load_domain(spark, data_dir, "ex")
    dtm, flag = impute_datetime(F.col("EXENDTC"), "last")
    return ex.select("STUDYID", "USUBJID", "EXSEQ", "EXENDTC", dtm.alias("EXENDTM"), flag.alias("EXENTMF"))


def valid_dose_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exposure record: imputed start and end and the valid-dose flag."""
    doses = sl.dose_records(blanks_to_null_df(load_domain(spark, data_dir, "ex")))
    return doses.select("STUDYID", "USUBJID", "EXSEQ", "EXSTDTM", "EXENDTM", "VALIDFL")


def first_dose_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject with its first valid dose record."""
    dm, ex = load_tables(spark, data_dir, "dm", "ex")
    return sl.first_dose_record(dm, ex)


def last_dose_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject with its last valid dose record by end datetime."""
    dm, ex = load_tables(spark, data_dir, "dm", "ex")
    return sl.last_dose_record(dm, ex)


def treatment_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last valid dose datetimes per subject."""
    dm, ex = load_tables(spark, data_dir, "dm", "ex")
    return sl.treatment_period(dm, ex)


def treatment_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid doses and treatment duration in days per subject."""
    dm, ex = load_tables(spark, data_dir, "dm", "ex")
    return sl.treatment_duration(dm, ex)


def complete_date_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vital-sign records whose date is a complete date without time."""
    vs = load_domain(spark, data_dir, "vs")
    return vs.where(is_complete_date(F.col("VSDTC")))


def stack_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate last-alive records of vital signs, adverse events and disposition."""
    vs, ae, ds = load_tables(spark, data_dir, "vs", "ae", "ds")
    return sl.alive_events(vs, ae, ds)


def last_known_alive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last date each subject was known alive and its source record."""
    dm, vs, ae, ds = load_tables(spark, data_dir, "dm", "vs", "ae", "ds")
    return sl.last_known_alive(dm, vs, ae, ds)


def build_adsl(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The subject-level table as the derivation is written, ordered by subject;
    also written as Parquet at ``path`` (a scratch folder by default)."""
    adsl = sl.build_adsl(*load_tables(spark, data_dir, "dm", "ex", "vs", "ae", "ds"))
    return stored(adsl, path or scratch_path(spark, "adsl"), ["USUBJID", "STUDYID"])


def build_adsl_corrected(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The subject-level table with the derivation's evident intent; written at ``path`` (a scratch folder by default)."""
    tables = load_tables(spark, data_dir, "dm", "ex", "vs", "ae", "ds")
    adsl = sl.build_adsl(*tables, corrected=True)
    return stored(adsl, path or scratch_path(spark, "adsl"), ["USUBJID", "STUDYID"])


def adsl_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built subject-level table with planned and actual arm and safety
    flag from the given subject table (nulls for subjects it lacks)."""
    tables = load_tables(spark, data_dir, "dm", "ex", "vs", "ae", "ds", "adsl")
    built, given = sl.build_adsl(*tables[:5]), tables[5]
    arms = given.select(*sl.KEYS, "TRT01P", "TRT01A", "SAFFL").dropDuplicates(sl.KEYS)
    return built.join(arms, sl.KEYS, "left")


def semi_join_dm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vital-sign records of subjects present in demographics.

    Both sides go straight from the shuffle into the join, so adaptive
    execution can split the monitoring subject's hot partition across tasks.
    """
    vs, dm = load_tables(spark, data_dir, "vs", "dm")
    return vs.join(dm.select(*sl.KEYS), sl.KEYS, "left_semi").select(*vs.columns)


def iso_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date part of each distinct adverse-event start text."""
    ae = load_domain(spark, data_dir, "ae")
    starts = ae.select("AESTDTC").where(F.col("AESTDTC").isNotNull()).distinct()
    return starts.select("AESTDTC", iso_date_col(F.col("AESTDTC")).alias("AESTDT"))


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest randomisation date per subject from the disposition table."""
    return sl.reference_dates(load_domain(spark, data_dir, "ds"))


def study_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study day of each adverse-event start."""
    ae, dm = load_tables(spark, data_dir, "ae", "dm")
    return sl.ae_study_day(ae, dm)


def sequence_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverse events renumbered per subject by start text, then sequence."""
    return sl.resequence(load_domain(spark, data_dir, "ae"))


# Plain SQL statements of the results above (DuckDB dialect).

DM1 = "(SELECT DISTINCT ON (STUDYID, USUBJID) * FROM dm)"
AGE_LABEL = "CASE WHEN AGE < 18 THEN '<18' WHEN AGE <= 50 THEN '18-50' WHEN AGE > 50 THEN '>50' END"
AGE_NUM = "CAST(CASE WHEN AGE < 18 THEN 1 WHEN AGE <= 50 THEN 2 WHEN AGE > 50 THEN 3 END AS INTEGER)"

LOAD_EX_SQL = "SELECT * FROM ex"
DEDUP_KEEP_FIRST_SQL = f"SELECT * FROM {DM1}"
PROJECT_COLUMNS_SQL = "SELECT * EXCLUDE (DOMAIN) FROM dm"
BLANKS_TO_NULL_SQL = """SELECT nullif(STUDYID, '') STUDYID, nullif(DOMAIN, '') DOMAIN, nullif(USUBJID, '') USUBJID,
  nullif(SUBJID, '') SUBJID, nullif(SITEID, '') SITEID, nullif(RFSTDTC, '') RFSTDTC, AGE, nullif(AGEU, '') AGEU,
  nullif(SEX, '') SEX, nullif(RACE, '') RACE, nullif(ARMCD, '') ARMCD, nullif(ARM, '') ARM,
  nullif(ACTARM, '') ACTARM, nullif(COUNTRY, '') COUNTRY, nullif(DMDTC, '') DMDTC FROM dm"""
AGE_GROUP_SQL = f"SELECT STUDYID, USUBJID, AGE, {AGE_LABEL} AS AGEGR9, {AGE_NUM} AS AGEGR9N FROM {DM1}"
RANGE_FILTER_AGE_SQL = f"SELECT STUDYID, USUBJID, AGE FROM {DM1} WHERE AGE BETWEEN 18 AND 50"
POPULATION_FLAG_SQL = f"""SELECT STUDYID, USUBJID, nullif(ARM, '') AS ARM,
  CASE WHEN nullif(ARM, '') IS NOT NULL AND ARM <> 'SCREEN FAILURE' THEN 'Y' ELSE 'N' END AS ITTFL FROM {DM1}"""

IMPUTE_DATETIME_FIRST_SQL = f"""SELECT STUDYID, USUBJID, EXSEQ, EXSTDTC,
  {impute('EXSTDTC', 'first')} AS EXSTDTM, {impute_flag('EXSTDTC', True)} AS EXSTTMF FROM ex"""
IMPUTE_DATETIME_LAST_SQL = f"""SELECT STUDYID, USUBJID, EXSEQ, EXENDTC,
  {impute('EXENDTC', 'last')} AS EXENDTM, {impute_flag('EXENDTC', False)} AS EXENTMF FROM ex"""

_DOSES = f"""doses AS (
  SELECT STUDYID, USUBJID, EXSEQ, nullif(EXTRT, '') AS EXTRT, EXDOSE,
    {impute('EXSTDTC', 'first')} AS EXSTDTM, {impute_flag('EXSTDTC', True)} AS EXSTTMF,
    {impute('EXENDTC', 'last')} AS EXENDTM
  FROM ex
), vdoses AS (
  SELECT *, coalesce(EXSTDTM IS NOT NULL AND (EXDOSE > 0 OR (EXDOSE = 0 AND contains(EXTRT, 'PLACEBO'))), false) AS VALIDFL
  FROM doses
), fd AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY STUDYID, USUBJID ORDER BY EXSTDTM, EXSEQ) AS r
                 FROM vdoses WHERE VALIDFL) WHERE r = 1
), ld AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY STUDYID, USUBJID ORDER BY EXENDTM DESC NULLS FIRST, EXSEQ DESC) AS r
                 FROM vdoses WHERE VALIDFL) WHERE r = 1
), ldc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY STUDYID, USUBJID ORDER BY EXENDTM DESC, EXSEQ DESC) AS r
                 FROM vdoses WHERE VALIDFL AND EXENDTM IS NOT NULL) WHERE r = 1
)"""

VALID_DOSE_RECORDS_SQL = f"WITH {_DOSES} SELECT STUDYID, USUBJID, EXSEQ, EXSTDTM, EXENDTM, VALIDFL FROM vdoses"
FIRST_DOSE_RECORD_SQL = f"""WITH {_DOSES} SELECT d.STUDYID, d.USUBJID, fd.EXSEQ AS FEXSEQ, fd.EXTRT AS FEXTRT,
  fd.EXDOSE AS FEXDOSE, fd.EXSTDTM AS FEXSTDTM
FROM {DM1} d LEFT JOIN fd ON d.STUDYID = fd.STUDYID AND d.USUBJID = fd.USUBJID"""
LAST_DOSE_RECORD_SQL = f"""WITH {_DOSES} SELECT d.STUDYID, d.USUBJID, ld.EXSEQ AS LEXSEQ, ld.EXTRT AS LEXTRT,
  ld.EXDOSE AS LEXDOSE, ld.EXENDTM AS LEXENDTM
FROM {DM1} d LEFT JOIN ld ON d.STUDYID = ld.STUDYID AND d.USUBJID = ld.USUBJID"""
TREATMENT_PERIOD_SQL = f"""WITH {_DOSES} SELECT d.STUDYID, d.USUBJID, fd.EXSTDTM AS TRTSDTM, fd.EXSTTMF AS TRTSTMF,
  ld.EXENDTM AS TRTEDTM, ld.EXSTTMF AS TRTETMF
FROM {DM1} d LEFT JOIN fd ON d.STUDYID = fd.STUDYID AND d.USUBJID = fd.USUBJID
LEFT JOIN ld ON d.STUDYID = ld.STUDYID AND d.USUBJID = ld.USUBJID"""

TREATMENT_DURATION_SQL = f"""WITH {_DOSES}, nd AS (
  SELECT STUDYID, USUBJID, COUNT(DISTINCT EXSEQ) AS n FROM vdoses WHERE VALIDFL GROUP BY STUDYID, USUBJID
)
SELECT d.STUDYID, d.USUBJID, CAST(coalesce(nd.n, 0) AS BIGINT) AS N_DOSES, fd.EXSTDTM AS TRTSDTM,
  ld.EXENDTM AS TRTEDTM,
  CAST(date_diff('day', CAST(substr(fd.EXSTDTM, 1, 10) AS DATE), CAST(substr(ld.EXENDTM, 1, 10) AS DATE)) + 1 AS INTEGER) AS TRTDURD
FROM {DM1} d LEFT JOIN fd ON d.STUDYID = fd.STUDYID AND d.USUBJID = fd.USUBJID
LEFT JOIN ld ON d.STUDYID = ld.STUDYID AND d.USUBJID = ld.USUBJID
LEFT JOIN nd ON d.STUDYID = nd.STUDYID AND d.USUBJID = nd.USUBJID"""

COMPLETE_DATE_FILTER_SQL = f"SELECT * FROM vs WHERE {is_complete('VSDTC')}"

_EVENTS = f"""ev AS (
  SELECT STUDYID, USUBJID, 1 AS event_nr, VSSEQ AS seq, {complete_date('VSDTC')} AS LSTAVLDT FROM vs
  WHERE nullif(VSSTRESC, '') IS NOT NULL AND VSSTRESN IS NOT NULL AND {is_complete('VSDTC')}
  UNION ALL
  SELECT STUDYID, USUBJID, 2, AESEQ, {complete_date('AESTDTC')} FROM ae WHERE {is_complete('AESTDTC')}
  UNION ALL
  SELECT STUDYID, USUBJID, 3, DSSEQ, {complete_date('DSSTDTC')} FROM ds WHERE {is_complete('DSSTDTC')}
), la AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY STUDYID, USUBJID ORDER BY LSTAVLDT DESC, seq DESC, event_nr DESC) AS r
                 FROM ev WHERE LSTAVLDT IS NOT NULL) WHERE r = 1
)"""

STACK_EVENTS_SQL = f"WITH {_EVENTS} SELECT STUDYID, USUBJID, CAST(event_nr AS INTEGER) AS event_nr, seq, LSTAVLDT FROM ev"
LAST_KNOWN_ALIVE_SQL = f"""WITH {_EVENTS} SELECT d.STUDYID, d.USUBJID, la.LSTAVLDT,
  CASE la.event_nr WHEN 1 THEN 'vs' WHEN 2 THEN 'ae' WHEN 3 THEN 'ds' END AS LSTAVLSRC, la.seq AS LSTAVLSEQ
FROM {DM1} d LEFT JOIN la ON d.STUDYID = la.STUDYID AND d.USUBJID = la.USUBJID"""

BUILD_ADSL_SQL = f"""WITH {_DOSES}, {_EVENTS}
SELECT d.STUDYID, d.USUBJID, {AGE_LABEL} AS AGEGR9, {AGE_NUM} AS AGEGR9N, fd.EXSTDTM AS TRTSDTM, fd.EXSTTMF AS TRTSTMF,
  CASE WHEN nullif(d.ARM, '') IS NOT NULL AND d.ARM <> 'SCREEN FAILURE' THEN 'Y' ELSE 'N' END AS ITTFL,
  ld.EXENDTM AS TRTEDTM, la.LSTAVLDT
FROM {DM1} d LEFT JOIN fd ON d.STUDYID = fd.STUDYID AND d.USUBJID = fd.USUBJID
LEFT JOIN ld ON d.STUDYID = ld.STUDYID AND d.USUBJID = ld.USUBJID
LEFT JOIN la ON d.STUDYID = la.STUDYID AND d.USUBJID = la.USUBJID
ORDER BY d.USUBJID, d.STUDYID"""

BUILD_ADSL_CORRECTED_SQL = f"""WITH {_DOSES}, {_EVENTS}, base AS (
  SELECT d.STUDYID, d.USUBJID, {AGE_LABEL} AS AGEGR9, {AGE_NUM} AS AGEGR9N, fd.EXSTDTM AS TRTSDTM, fd.EXSTTMF AS TRTSTMF,
    CASE WHEN nullif(d.ARM, '') IS NOT NULL AND {norm('d.ARM')} <> 'SCREEN FAILURE' THEN 'Y' ELSE 'N' END AS ITTFL,
    ldc.EXENDTM AS TRTEDTM, la.LSTAVLDT AS alive
  FROM {DM1} d LEFT JOIN fd ON d.STUDYID = fd.STUDYID AND d.USUBJID = fd.USUBJID
  LEFT JOIN ldc ON d.STUDYID = ldc.STUDYID AND d.USUBJID = ldc.USUBJID
  LEFT JOIN la ON d.STUDYID = la.STUDYID AND d.USUBJID = la.USUBJID
)
SELECT STUDYID, USUBJID, AGEGR9, AGEGR9N, TRTSDTM, TRTSTMF, ITTFL, TRTEDTM,
  CASE WHEN alive IS NULL THEN CAST(substr(TRTEDTM, 1, 10) AS DATE)
       WHEN TRTEDTM IS NULL THEN alive
       ELSE greatest(alive, CAST(substr(TRTEDTM, 1, 10) AS DATE)) END AS LSTAVLDT
FROM base ORDER BY USUBJID, STUDYID"""

ADSL_ARMS_SQL = f"""WITH b AS ({BUILD_ADSL_SQL.rsplit("ORDER BY", 1)[0]}),
a AS (SELECT DISTINCT STUDYID, USUBJID, TRT01P, TRT01A, SAFFL FROM adsl)
SELECT b.*, a.TRT01P, a.TRT01A, a.SAFFL FROM b LEFT JOIN a ON b.STUDYID = a.STUDYID AND b.USUBJID = a.USUBJID"""

SEMI_JOIN_DM_SQL = "SELECT * FROM vs WHERE (STUDYID, USUBJID) IN (SELECT (STUDYID, USUBJID) FROM dm)"
ISO_TO_DATE_SQL = f"SELECT DISTINCT AESTDTC, {iso_date('AESTDTC')} AS AESTDT FROM ae WHERE AESTDTC IS NOT NULL"
REFERENCE_DATE_SQL = f"""SELECT STUDYID, USUBJID, min({iso_date('DSSTDTC')}) AS RFSTDT FROM ds
WHERE DSDECOD = 'RANDOMIZED' AND {iso_date('DSSTDTC')} IS NOT NULL GROUP BY STUDYID, USUBJID"""
STUDY_DAY_SQL = f"""WITH r AS (SELECT STUDYID, USUBJID, {iso_date('RFSTDTC')} AS ref FROM {DM1}),
j AS (SELECT a.STUDYID, a.USUBJID, a.AESEQ, a.AESTDTC, date_diff('day', r.ref, {iso_date('a.AESTDTC')}) AS d
      FROM ae a LEFT JOIN r ON a.STUDYID = r.STUDYID AND a.USUBJID = r.USUBJID)
SELECT STUDYID, USUBJID, AESEQ, AESTDTC, CAST(CASE WHEN d >= 0 THEN d + 1 ELSE d END AS INTEGER) AS AESTDY FROM j"""
SEQUENCE_NUMBER_SQL = """SELECT STUDYID, USUBJID,
  CAST(row_number() OVER (PARTITION BY STUDYID, USUBJID ORDER BY AESTDTC NULLS LAST, AESEQ) AS INTEGER) AS NEWSEQ,
  AESEQ, AESTDTC FROM ae"""
