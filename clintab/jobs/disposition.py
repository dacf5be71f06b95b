"""Disposition jobs over raw disposition entries and the study codelist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clintab.jobs.sqlparts import iso_date, norm, raw_date, raw_time
from clintab.operators import terminology
from clintab.plans import disposition as dsp
from clintab.session import scratch_path
from clintab.sources.tables import load_domain, load_tables, stored


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_domain(spark, data_dir, "ds_raw")


def build_ds(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The disposition table as the derivation is written, ordered by subject
    and sequence; also written as Parquet at ``path`` (a scratch folder by default)."""
    raw, ct = load_tables(spark, data_dir, "ds_raw", "study_ct")
    ds = dsp.build_ds(raw, ct).drop("row_id")
    return stored(ds, path or scratch_path(spark, "ds"), ["USUBJID", "DSSEQ"])


def build_ds_corrected(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The disposition table with the derivation's evident intent; written at ``path`` (a scratch folder by default)."""
    raw, ct = load_tables(spark, data_dir, "ds_raw", "study_ct")
    ds = dsp.build_ds(raw, ct, corrected=True).drop("row_id")
    return stored(ds, path or scratch_path(spark, "ds"), ["USUBJID", "DSSEQ"])


def ds_disposition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects per planned arm by final disposition event, with arm totals."""
    ds, adsl = load_tables(spark, data_dir, "ds", "adsl")
    return dsp.disposition_summary(ds, adsl)


def raw_to_iso8601(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO 8601 collection and event dates of each raw entry."""
    return dsp.raw_dates(_raw(spark, data_dir))


def term_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported term per raw entry with the other-specify fallback."""
    return dsp.term_fallback(_raw(spark, data_dir))


def decode_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised decode per raw entry with the other-specify fallback."""
    raw, ct = load_tables(spark, data_dir, "ds_raw", "study_ct")
    return dsp.decode_fallback(raw, ct)


def disposition_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of each raw entry."""
    raw, ct = load_tables(spark, data_dir, "ds_raw", "study_ct")
    return dsp.disposition_category(raw, ct)


def visit_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit number per raw entry from the free-text visit labels."""
    return dsp.visit_numbers(_raw(spark, data_dir))


def domain_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study, domain, subject and visit identifiers of each raw entry."""
    return dsp.identifiers(_raw(spark, data_dir))


def lineage_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense record numbers, source name and patient number of each raw entry."""
    return dsp.lineage_ids(_raw(spark, data_dir)).select("row_id", "oak_id", "raw_source", "patient_number")


def map_raw_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reported term copied to DSTERM with lineage keys."""
    return dsp.map_raw_column(_raw(spark, data_dir), "IT_DSTERM", "DSTERM")


def attach_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw study, patient, visit and other-specify text attached by lineage key."""
    lineage = dsp.lineage_ids(_raw(spark, data_dir))
    mapped = lineage.select("oak_id", F.col("IT_DSTERM").alias("DSTERM"))
    return dsp.attach_raw_columns(mapped, lineage)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct collected decode with its normalised form."""
    return dsp.normalized_decodes(_raw(spark, data_dir))


def visit_week_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct visit label, whether it is a week visit, and the week."""
    return dsp.visit_week_parse(_raw(spark, data_dir))


def dense_rank_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entry: week, its rank among the subject's weeks and the subject's week count."""
    return dsp.week_ranks(_raw(spark, data_dir))


def subject_week_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject: number of distinct weeks and the highest scheduled visit number."""
    return dsp.subject_week_max(_raw(spark, data_dir))


def running_visit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of each subject's non-screening entries."""
    return dsp.running_visit_count(_raw(spark, data_dir))


def codelist_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row-per-spelling lookup of the disposition codelist."""
    return terminology.codelist_lookup(load_domain(spark, data_dir, "study_ct"), dsp.DISPOSITION_CODELIST)


def codelist_terms_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised collected decodes that already are standard terms."""
    raw, ct = load_tables(spark, data_dir, "ds_raw", "study_ct")
    return dsp.codelist_terms_present(raw, ct)


def map_codelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every normalised collected decode mapped through the codelist's spellings."""
    raw, ct = load_tables(spark, data_dir, "ds_raw", "study_ct")
    return dsp.map_codelist(raw, ct)


def codelist_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings that map to several standard terms within one codelist."""
    return terminology.codelist_conflicts(load_domain(spark, data_dir, "study_ct"))


# Plain SQL statements of the results above (DuckDB dialect).

def _ds_ctes(corrected: bool, source: str = "ds_raw") -> str:
    """CTEs ending in ``ds`` (all DS columns plus row_id and helpers)."""
    spell_norm = norm if corrected else (lambda c: c)
    usable = "(OTHERSP IS NOT NULL AND OTHERSP <> ''" + (" AND OTHERSP <> 'NA')" if corrected else ")")
    present = usable if corrected else "(OTHERSP IS NOT NULL AND OTHERSP <> 'NA')"
    if corrected:
        coded = "coalesce((SELECT term_value FROM sp WHERE sp.spelling = r.v), r.v)"
    else:
        coded = (
            "CASE WHEN r.v IN (SELECT term FROM terms) "
            "THEN coalesce((SELECT term_value FROM sp WHERE sp.spelling = r.v), r.v) ELSE r.v END"
        )
    if corrected:
        flag = (
            "CASE WHEN L IS NOT NULL AND NOT (starts_with(L, 'SCREENING') OR L = 'BASELINE' "
            "OR w IS NOT NULL OR starts_with(L, 'UNSCHEDULED')) THEN 1 ELSE 0 END"
        )
        counter = f"sum({flag}) OVER (PARTITION BY USUBJID ORDER BY DSSTDTC NULLS LAST, row_id ROWS UNBOUNDED PRECEDING)"
        null_row = "WHEN L IS NULL THEN NULL "
    else:
        seen_null = (
            "max(CASE WHEN L IS NULL THEN 1 ELSE 0 END) OVER "
            "(PARTITION BY USUBJID ORDER BY DSSTDTC NULLS LAST, row_id ROWS UNBOUNDED PRECEDING)"
        )
        total = (
            "sum(CASE WHEN NOT starts_with(L, 'SCREENING') THEN 1 ELSE 0 END) OVER "
            "(PARTITION BY USUBJID ORDER BY DSSTDTC NULLS LAST, row_id ROWS UNBOUNDED PRECEDING)"
        )
        counter = f"CASE WHEN {seen_null} = 1 THEN NULL ELSE {total} END"
        null_row = ""
    return f"""r AS (
  SELECT *, '01-' || coalesce(PATNUM, 'NA') AS USUBJID,
    nullif({norm('IT_DSDECOD')}, '') AS v, {norm('INSTANCE')} AS L
  FROM {source}
), terms AS (
  SELECT DISTINCT {norm('term_value')} AS term FROM study_ct WHERE codelist_code = 'C90021'
), sp AS (
  SELECT spelling, term_value FROM (
    SELECT spelling, term_value, row_number() OVER (PARTITION BY spelling ORDER BY priority, term_code) AS rn FROM (
      SELECT {spell_norm('collected_value')} AS spelling, term_value, term_code, 0 AS priority FROM study_ct
      WHERE codelist_code = 'C90021'
      UNION ALL
      SELECT {spell_norm('term_synonyms')}, term_value, term_code, 1 FROM study_ct WHERE codelist_code = 'C90021'
    ) WHERE spelling IS NOT NULL
  ) WHERE rn = 1
), c AS (
  SELECT r.*, {coded} AS coded FROM r
), d AS (
  SELECT row_id, STUDY AS STUDYID, 'DS' AS DOMAIN, USUBJID,
    upper(CASE WHEN (IT_DSTERM IS NULL OR IT_DSTERM = '' OR IT_DSTERM = 'NA') AND {usable} THEN OTHERSP ELSE IT_DSTERM END) AS DSTERM,
    CASE WHEN (coded IS NULL OR coded = 'NA') AND {usable} THEN upper(OTHERSP) ELSE coded END AS DSDECOD,
    INSTANCE AS VISIT,
    CASE WHEN {raw_time('DSTMCOL')} IS NOT NULL THEN {raw_date('DSDTCOL')} || 'T' || {raw_time('DSTMCOL')} ELSE {raw_date('DSDTCOL')} END AS DSDTC,
    {raw_date('IT_DSSTDAT')} AS DSSTDTC,
    OTHERSP, L,
    CASE WHEN regexp_matches(L, '^WEEK\\s*\\d') THEN CAST(regexp_extract(L, '\\d+', 0) AS INTEGER) END AS w
  FROM c
), wk AS (
  SELECT USUBJID, count(DISTINCT w) AS n_weeks FROM d GROUP BY USUBJID
), ds AS (
  SELECT d.* EXCLUDE (USUBJID), USUBJID,
    CASE WHEN {present} THEN 'OTHER EVENT' WHEN DSDECOD = 'RANDOMIZED' THEN 'PROTOCOL MILESTONE' ELSE 'DISPOSITION EVENT' END AS DSCAT,
    CAST(row_number() OVER (PARTITION BY USUBJID ORDER BY DSSTDTC NULLS LAST, row_id) AS INTEGER) AS DSSEQ,
    CAST(date_diff('day', min(CASE WHEN DSDECOD = 'RANDOMIZED' THEN CAST(DSSTDTC AS DATE) END) OVER (PARTITION BY USUBJID), CAST(DSSTDTC AS DATE)) AS INTEGER) AS dd,
    CAST(CASE WHEN starts_with(L, 'SCREENING') THEN 0 WHEN L = 'BASELINE' THEN 1
      WHEN w IS NOT NULL THEN 1 + dense_rank() OVER (PARTITION BY USUBJID ORDER BY w NULLS LAST)
      WHEN starts_with(L, 'UNSCHEDULED') THEN 99 {null_row}
      ELSE 1 + wk.n_weeks + {counter} END AS INTEGER) AS VISITNUM,
    wk.n_weeks AS n_weeks
  FROM d JOIN wk USING (USUBJID)
)"""


def ds_select(corrected: bool, cols: str, order: str = "", source: str = "ds_raw") -> str:
    return f"WITH {_ds_ctes(corrected, source)}\nSELECT {cols} FROM ds {order}"


DS_COLUMNS_SQL = (
    "STUDYID, DOMAIN, USUBJID, DSSEQ, DSTERM, DSDECOD, DSCAT, VISITNUM, VISIT, DSDTC, DSSTDTC, "
    "CAST(CASE WHEN dd >= 0 THEN dd + 1 ELSE dd END AS INTEGER) AS DSSTDY"
)
BUILD_DS_SQL = ds_select(False, DS_COLUMNS_SQL, "ORDER BY USUBJID, DSSEQ")
BUILD_DS_CORRECTED_SQL = ds_select(True, DS_COLUMNS_SQL, "ORDER BY USUBJID, DSSEQ")
RAW_TO_ISO8601_SQL = ds_select(False, "row_id, DSDTC, DSSTDTC")
TERM_FALLBACK_SQL = ds_select(False, "row_id, DSTERM")
DECODE_FALLBACK_SQL = ds_select(False, "row_id, DSDECOD")
DISPOSITION_CATEGORY_SQL = ds_select(False, "row_id, DSCAT")
VISIT_NUMBER_SQL = ds_select(False, "row_id, USUBJID, VISITNUM")
DOMAIN_IDENTIFIERS_SQL = ds_select(False, "row_id, STUDYID, DOMAIN, USUBJID, VISIT")
DENSE_RANK_WEEKS_SQL = ds_select(
    False,
    "row_id, USUBJID, w AS week, CAST(CASE WHEN w IS NOT NULL THEN dense_rank() OVER "
    "(PARTITION BY USUBJID ORDER BY w NULLS LAST) END AS INTEGER) AS week_rank, CAST(n_weeks AS INTEGER) AS week_max",
)
SUBJECT_WEEK_MAX_SQL = ds_select(
    False, "USUBJID, CAST(count(DISTINCT w) AS BIGINT) AS N_WEEKS, CAST(count(DISTINCT w) + 1 AS BIGINT) AS MAXSCHED",
    "GROUP BY USUBJID",
)
RUNNING_VISIT_COUNT_SQL = ds_select(
    False,
    "row_id, USUBJID, DSSEQ, CAST(CASE WHEN max(CASE WHEN L IS NULL THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY USUBJID ORDER BY DSSEQ ROWS UNBOUNDED PRECEDING) = 1 THEN NULL ELSE "
    "sum(CASE WHEN NOT starts_with(L, 'SCREENING') THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY USUBJID ORDER BY DSSEQ ROWS UNBOUNDED PRECEDING) END AS BIGINT) AS OTHER_N",
)
LINEAGE_IDS_SQL = """SELECT row_id, row_number() OVER (ORDER BY row_id) AS oak_id, 'ds_raw' AS raw_source,
  PATNUM AS patient_number FROM ds_raw"""
MAP_RAW_COLUMN_SQL = """SELECT row_id, row_number() OVER (ORDER BY row_id) AS oak_id, 'ds_raw' AS raw_source,
  PATNUM AS patient_number, IT_DSTERM AS DSTERM FROM ds_raw"""
ATTACH_RAW_COLUMNS_SQL = """SELECT row_number() OVER (ORDER BY row_id) AS oak_id, IT_DSTERM AS DSTERM,
  STUDY, PATNUM, INSTANCE, OTHERSP FROM ds_raw"""
NORMALIZE_TEXT_SQL = f"SELECT DISTINCT IT_DSDECOD AS raw, {norm('IT_DSDECOD')} AS norm FROM ds_raw WHERE IT_DSDECOD IS NOT NULL"
VISIT_WEEK_PARSE_SQL = f"""SELECT INSTANCE, L, coalesce(regexp_matches(L, '^WEEK\\s*\\d'), false) AS is_week,
  CASE WHEN regexp_matches(L, '^WEEK\\s*\\d') THEN CAST(regexp_extract(L, '\\d+', 0) AS INTEGER) END AS week
FROM (SELECT DISTINCT INSTANCE, {norm('INSTANCE')} AS L FROM ds_raw WHERE INSTANCE IS NOT NULL)"""
_SPELLINGS = """s AS (
  SELECT codelist_code, collected_value AS spelling, term_value, term_code, 0 AS priority FROM study_ct WHERE collected_value IS NOT NULL
  UNION ALL
  SELECT codelist_code, term_synonyms, term_value, term_code, 1 FROM study_ct WHERE term_synonyms IS NOT NULL
)"""
CODELIST_LOOKUP_SQL = f"""WITH {_SPELLINGS}
SELECT spelling, term_value, term_code FROM (
  SELECT *, row_number() OVER (PARTITION BY spelling ORDER BY priority, term_code) AS rn FROM s WHERE codelist_code = 'C90021'
) WHERE rn = 1"""
CODELIST_TERMS_PRESENT_SQL = f"""SELECT DISTINCT nullif({norm('IT_DSDECOD')}, '') AS DSDECOD1 FROM ds_raw
WHERE nullif({norm('IT_DSDECOD')}, '') IN (SELECT {norm('term_value')} FROM study_ct WHERE codelist_code = 'C90021')"""
MAP_CODELIST_SQL = f"""WITH v AS (
  SELECT DISTINCT nullif({norm('IT_DSDECOD')}, '') AS v FROM ds_raw WHERE nullif({norm('IT_DSDECOD')}, '') IS NOT NULL
), lk AS ({CODELIST_LOOKUP_SQL})
SELECT v.v, coalesce(lk.term_value, v.v) AS DSDECOD_CODED, lk.spelling IS NOT NULL AS matched
FROM v LEFT JOIN lk ON v.v = lk.spelling"""
CODELIST_CONFLICTS_SQL = f"""WITH {_SPELLINGS}
SELECT codelist_code, spelling, COUNT(DISTINCT term_value) AS N_TERMS FROM s
GROUP BY codelist_code, spelling HAVING COUNT(DISTINCT term_value) >= 2"""

DS_DISPOSITION_SUMMARY_SQL = f"""WITH ev AS (
  SELECT STUDYID, USUBJID, DSDECOD,
    row_number() OVER (PARTITION BY STUDYID, USUBJID ORDER BY {iso_date('DSSTDTC')} DESC NULLS LAST, DSSEQ DESC,
                       DSDECOD DESC) AS r
  FROM ds WHERE DSCAT = 'DISPOSITION EVENT'
), subj AS (SELECT DISTINCT STUDYID, USUBJID, TRT01P AS arm FROM adsl
), ps AS (
  SELECT s.USUBJID, s.arm, e.DSDECOD FROM subj s LEFT JOIN (SELECT * FROM ev WHERE r = 1) e
    ON s.STUDYID = e.STUDYID AND s.USUBJID = e.USUBJID
), both_arms AS (SELECT arm, DSDECOD FROM ps UNION ALL SELECT 'Total', DSDECOD FROM ps
), c AS (SELECT arm, DSDECOD, COUNT(*) AS n FROM both_arms GROUP BY arm, DSDECOD)
SELECT arm, DSDECOD, n, CAST(SUM(n) OVER (PARTITION BY arm) AS BIGINT) AS total_n,
  100.0 * n / SUM(n) OVER (PARTITION BY arm) AS pct FROM c"""
