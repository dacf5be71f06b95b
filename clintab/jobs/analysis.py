"""Analysis tables and the summaries, comparisons and reviews built on them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clintab.jobs.sqlparts import cal, iso_date
from clintab.jobs.subject_level import _DOSES, AGE_LABEL, BUILD_ADSL_CORRECTED_SQL, BUILD_ADSL_SQL, DM1
from clintab.plans import analysis_tables, baseline, event_review, outcomes, review, supplemental
from clintab.plans import subject_level as sl
from clintab.plans.disposition import build_ds
from clintab.session import scratch_path
from clintab.sources.tables import load_tables, written

DATA_CUTOFF = date(2022, 6, 30)
# Stand-ins: keep your own secret outside the code.
SHARING_SECRET, SHARING_ANCHOR = "example", date(2000, 1, 1)


def build_adae(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The analysis adverse-event table, written as Parquet at ``path`` (a scratch folder by default)."""
    return written(analysis_tables.build_adae(*load_tables(spark, data_dir, "ae", "ex", "adsl")), path or scratch_path(spark, "adae"))


def build_advs(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The vital-signs analysis table, written as Parquet at ``path`` (a scratch folder by default)."""
    return written(analysis_tables.build_advs(*load_tables(spark, data_dir, "vs", "ex")), path or scratch_path(spark, "advs"))


def vital_signs_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change from baseline in vital signs per actual arm, measurement and visit."""
    vs, ex, adsl = load_tables(spark, data_dir, "vs", "ex", "adsl")
    return analysis_tables.vital_signs_change_table(analysis_tables.build_advs(vs, ex, analysis_tables.actual_arms(adsl)))


def time_to_first_ae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier estimate per arm of the days from first dose to the first treatment-emergent event."""
    *tables, adae, adsl = load_tables(spark, data_dir, "dm", "ex", "vs", "ae", "ds", "adae", "adsl")
    return outcomes.kaplan_meier(outcomes.days_to_first_event(sl.build_adsl(*tables), adsl, adae))


def ae_risk_vs_placebo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk difference and ratio of every treatment-emergent term, each active arm against placebo."""
    return outcomes.risk_vs_reference(*load_tables(spark, data_dir, "adae", "adsl"))


def demographics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age statistics and counts by age group, sex and race, per planned arm and overall."""
    return baseline.demographics_table(*load_tables(spark, data_dir, "dm", "adsl"))


def study_conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tabulation record that breaks a rule between the tables."""
    return review.conformance_report(*load_tables(spark, data_dir, "dm", "ex", "vs", "ae", "ds"))


def apply_data_cut(spark: SparkSession, data_dir: str, path: str | None = None, cutoff: date = DATA_CUTOFF) -> DataFrame:
    """Write the five tabulation tables cut at ``cutoff`` as new tables under ``path`` (a scratch folder by
    default) and report what each keeps."""
    names = ["dm", "ex", "vs", "ae", "ds"]
    tables = dict(zip(names, load_tables(spark, data_dir, *names)))
    folder = path or scratch_path(spark, "cut")
    return review.cut_report(tables, {name: written(df, f"{folder}/{name}.parquet") for name, df in review.cut_tables(tables, cutoff).items()})


def adsl_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that differ between the subject table as the derivation is written and its corrected form."""
    tables = load_tables(spark, data_dir, "dm", "ex", "vs", "ae", "ds")
    return review.compare_tables(sl.build_adsl(*tables), sl.build_adsl(*tables, corrected=True), sl.KEYS)


def ae_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverse-event records that continue each other, joined into episodes."""
    return event_review.ae_episodes(*load_tables(spark, data_dir, "ae"))


def ae_last_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each adverse event with the last dose taken before it began."""
    return event_review.ae_last_dose(*load_tables(spark, data_dir, "ae", "ex"))


def site_ae_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverse events of each site against those its follow-up suggests."""
    dm, ex, vs, ae, ds = load_tables(spark, data_dir, "dm", "ex", "vs", "ae", "ds")
    return event_review.site_ae_reporting(dm, sl.build_adsl(dm, ex, vs, ae, ds), ae)


def vs_ancova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change from baseline in vital signs, each active arm against placebo per visit, adjusted for the baseline."""
    vs, ex, adsl = load_tables(spark, data_dir, "vs", "ex", "adsl")
    return outcomes.change_vs_reference(analysis_tables.changes_by_visit(analysis_tables.build_advs(vs, ex, analysis_tables.actual_arms(adsl))))


def build_suppds(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The part of long disposition terms that the tabulation format can't hold.

    Writes the disposition table with shortened terms and this supplemental
    table under ``path`` (a scratch folder by default).
    """
    folder = path or scratch_path(spark, "suppds")
    built = written(build_ds(*load_tables(spark, data_dir, "ds_raw", "study_ct")), f"{folder}/built.parquet")
    ds, supplement = supplemental.split_terms(built)
    written(ds, f"{folder}/ds.parquet")
    return written(supplement, f"{folder}/suppds.parquet")


def deidentify_tables(
    spark: SparkSession, data_dir: str, path: str | None = None, secret: str = SHARING_SECRET, anchor: date = SHARING_ANCHOR
) -> DataFrame:
    """Write the five tabulation tables without identifiers as new tables under ``path`` (a scratch folder by
    default) and list their records with shifted dates."""
    names = ["dm", "ex", "vs", "ae", "ds"]
    folder = path or scratch_path(spark, "shared")
    cleared = review.deidentify(dict(zip(names, load_tables(spark, data_dir, *names))), secret, anchor)
    return review.shifted_dates({name: written(df, f"{folder}/{name}.parquet") for name, df in cleared.items()})


# Plain SQL statements of the results above (DuckDB dialect).


def _day(ref: str, d: str) -> str:
    """Study day of date ``d``; there is no day 0."""
    return f"CAST(CASE WHEN {d} >= {ref} THEN date_diff('day', {ref}, {d}) + 1 ELSE date_diff('day', {ref}, {d}) END AS INTEGER)"


def _earliest(x: str) -> str:
    """First day that ISO text allows."""
    return f"coalesce({iso_date(x)}, CASE WHEN regexp_full_match({x}, '\\d{{4}}-(0[1-9]|1[0-2])') THEN {cal(f'{x} || $$-01$$')} WHEN regexp_full_match({x}, '\\d{{4}}') THEN {cal(f'{x} || $$-01-01$$')} END)"


_FIRST = f"{_DOSES}, first_dose AS (SELECT STUDYID, USUBJID, CAST(substr(EXSTDTM, 1, 10) AS DATE) AS t FROM fd)"
_ARMS = "arms AS (SELECT DISTINCT STUDYID, USUBJID, nullif(TRT01A, '') AS arm FROM adsl)"

BUILD_ADAE_SQL = f"""WITH {_FIRST}, {_ARMS}, r AS (
  SELECT DISTINCT ON (STUDYID, USUBJID, AESEQ) *, nullif(AESTDTC, '') AS s FROM ae
), d AS (
  SELECT r.*, arm, t, CASE WHEN regexp_full_match(s, '\\d{{4}}') THEN 'M' WHEN regexp_full_match(s, '\\d{{4}}-(0[1-9]|1[0-2])') THEN 'D' END AS flag
  FROM r LEFT JOIN first_dose USING (STUDYID, USUBJID) LEFT JOIN arms USING (STUDYID, USUBJID)
), f AS (
  SELECT *, CASE WHEN flag IS NOT NULL AND strftime(t, '%Y-%m-%d')[:length(s)] = s THEN t ELSE {_earliest('s')} END AS start, {iso_date('AEENDTC')} AS stop FROM d
)
SELECT STUDYID, USUBJID, AESEQ, arm AS TRT01A, nullif(AETERM, '') AS AETERM, nullif(AEDECOD, '') AS AEDECOD, nullif(AEBODSYS, '') AS AESOC,
  nullif(AESEV, '') AS AESEV, nullif(AESER, '') AS AESER, start AS ASTDT, flag AS ASTDTF, {_day('t', 'start')} AS ASTDY,
  CASE WHEN t IS NOT NULL AND coalesce(start >= t, true) AND coalesce(stop >= t, true) THEN 'Y' END AS TRTEMFL FROM f"""

_ADVS = f"""{_FIRST}, r AS (
  SELECT DISTINCT ON (STUDYID, USUBJID, VSSEQ) STUDYID, USUBJID, VSSEQ, VSTESTCD AS PARAMCD, VISIT, VSSTRESN AS AVAL, {iso_date('VSDTC')} AS ADT FROM vs
), b AS (
  SELECT STUDYID, USUBJID, PARAMCD, VSSEQ AS seq, AVAL AS BASE FROM r JOIN first_dose USING (STUDYID, USUBJID) WHERE AVAL IS NOT NULL AND ADT <= t
  QUALIFY row_number() OVER (PARTITION BY STUDYID, USUBJID, PARAMCD ORDER BY ADT DESC, VSSEQ DESC) = 1
), advs AS (
  SELECT STUDYID, USUBJID, VSSEQ, PARAMCD, VISIT, ADT, {_day('t', 'ADT')} AS ADY, AVAL, BASE, AVAL - BASE AS CHG, CASE WHEN VSSEQ = seq THEN 'Y' END AS ABLFL
  FROM r LEFT JOIN first_dose USING (STUDYID, USUBJID) LEFT JOIN b USING (STUDYID, USUBJID, PARAMCD)
)"""
BUILD_ADVS_SQL = f"WITH {_ADVS} SELECT * FROM advs"
VITAL_SIGNS_CHANGE_TABLE_SQL = f"""WITH {_ADVS}, {_ARMS}, last AS (
  SELECT * FROM advs JOIN arms USING (STUDYID, USUBJID) WHERE arm IS NOT NULL AND CHG IS NOT NULL AND ADY > 1
  QUALIFY row_number() OVER (PARTITION BY STUDYID, USUBJID, PARAMCD, VISIT ORDER BY ADT DESC, VSSEQ DESC) = 1
)
SELECT arm AS TRT01A, PARAMCD, VISIT, count(*) AS n, avg(BASE) AS base_mean, avg(CHG) AS chg_mean, stddev_samp(CHG) AS chg_sd,
  median(CHG) AS chg_median, min(CHG) AS chg_min, max(CHG) AS chg_max FROM last GROUP BY arm, PARAMCD, VISIT"""

_BUILT = f"built AS ({BUILD_ADSL_SQL.rsplit('ORDER BY', 1)[0]})"
TIME_TO_FIRST_AE_SQL = f"""WITH {_BUILT}, {_ARMS}, s AS (
  SELECT STUDYID, USUBJID, arm, CAST(substr(TRTSDTM, 1, 10) AS DATE) AS s, LSTAVLDT FROM built JOIN arms USING (STUDYID, USUBJID) WHERE TRTSDTM IS NOT NULL AND arm IS NOT NULL
), e AS (
  SELECT STUDYID, USUBJID, min(ASTDT) AS first FROM s JOIN adae USING (STUDYID, USUBJID) WHERE TRTEMFL = 'Y' AND ASTDT >= s GROUP BY STUDYID, USUBJID
), times AS (
  SELECT arm, first IS NOT NULL AS event, CASE WHEN first IS NOT NULL THEN date_diff('day', s, first) + 1 ELSE greatest(coalesce(date_diff('day', s, LSTAVLDT) + 1, 1), 1) END AS day
  FROM s LEFT JOIN e USING (STUDYID, USUBJID)
), c AS (
  SELECT arm, day, count(*) FILTER (event) AS d, count(*) FILTER (NOT event) AS c FROM times GROUP BY arm, day
), r AS (SELECT *, CAST(sum(d + c) OVER (PARTITION BY arm ORDER BY day DESC) AS BIGINT) AS n FROM c),
k AS (
  SELECT *, product(1 - d / n) OVER w AS survival, sum(CASE WHEN n > d THEN d / (n * (n - d)) END) OVER w AS spread
  FROM r WINDOW w AS (PARTITION BY arm ORDER BY day)
)
SELECT arm AS TRT01A, CAST(day AS INTEGER) AS day, n AS n_risk, d AS n_event, c AS n_censor, survival, CASE WHEN survival > 0 THEN survival * sqrt(spread) END AS se FROM k"""

AE_RISK_VS_PLACEBO_SQL = f"""WITH {_ARMS}, s AS (SELECT * FROM arms WHERE arm IS NOT NULL),
t AS (SELECT DISTINCT STUDYID, USUBJID, arm, AEDECOD FROM s JOIN adae USING (STUDYID, USUBJID) WHERE TRTEMFL = 'Y' AND AEDECOD IS NOT NULL),
g AS (SELECT a.arm, x.AEDECOD, (SELECT count(*) FROM s WHERE s.arm = a.arm) AS total_n, (SELECT count(*) FROM s WHERE s.arm = 'Placebo') AS total_n_ref
      FROM (SELECT DISTINCT arm FROM s WHERE arm <> 'Placebo') a, (SELECT DISTINCT AEDECOD FROM t) x),
c AS (SELECT arm, AEDECOD, count(*) AS n FROM t GROUP BY arm, AEDECOD),
f AS (SELECT g.*, coalesce(c.n, 0) AS n, coalesce(p.n, 0) AS n_ref, coalesce(c.n, 0) / total_n AS p, coalesce(p.n, 0) / nullif(total_n_ref, 0) AS q
      FROM g LEFT JOIN c ON c.arm = g.arm AND c.AEDECOD = g.AEDECOD LEFT JOIN c p ON p.arm = 'Placebo' AND p.AEDECOD = g.AEDECOD),
h AS (SELECT *, 1.96 * sqrt(p * (1 - p) / total_n + q * (1 - q) / total_n_ref) AS half,
  CASE WHEN n > 0 AND n_ref > 0 THEN 1.96 * sqrt(1 / n - 1 / total_n + 1 / n_ref - 1 / total_n_ref) END AS spread FROM f)
SELECT arm AS TRT01A, AEDECOD, n, total_n, n_ref, total_n_ref, p - q AS risk_diff, p - q - half AS diff_lower, p - q + half AS diff_upper,
  p / nullif(q, 0) AS risk_ratio, p / nullif(q, 0) * exp(-spread) AS ratio_lower, p / nullif(q, 0) * exp(spread) AS ratio_upper FROM h"""

DEMOGRAPHICS_TABLE_SQL = f"""WITH p AS (SELECT DISTINCT STUDYID, USUBJID, TRT01P AS arm FROM adsl WHERE nullif(TRT01P, '') IS NOT NULL),
w AS (SELECT p.arm, AGE, {AGE_LABEL} AS AGEGR9, nullif(SEX, '') AS SEX, nullif(RACE, '') AS RACE FROM p LEFT JOIN {DM1} d ON d.STUDYID = p.STUDYID AND d.USUBJID = p.USUBJID),
e AS (SELECT * FROM w UNION ALL SELECT 'Total', AGE, AGEGR9, SEX, RACE FROM w),
a AS (SELECT arm, CAST(count(AGE) AS DOUBLE) AS n, avg(AGE) AS mean, stddev_samp(AGE) AS sd, median(AGE) AS median, min(AGE) AS min, max(AGE) AS max FROM e GROUP BY arm),
l AS (SELECT arm, 'AGEGR9' AS characteristic, AGEGR9 AS level FROM e UNION ALL SELECT arm, 'SEX', SEX FROM e UNION ALL SELECT arm, 'RACE', RACE FROM e),
g AS (SELECT * FROM (SELECT DISTINCT characteristic, level FROM l), (SELECT arm, count(*) AS size FROM e GROUP BY arm))
SELECT 'AGE' AS characteristic, level, arm, value, CAST(NULL AS DOUBLE) AS pct FROM a UNPIVOT INCLUDE NULLS (value FOR level IN (n, mean, sd, median, min, max))
UNION ALL
SELECT characteristic, level, arm, CAST(n AS DOUBLE), 100 * n / size
FROM (SELECT g.*, (SELECT count(*) FROM l WHERE l.arm = g.arm AND l.characteristic = g.characteristic AND l.level IS NOT DISTINCT FROM g.level) AS n FROM g)"""

STUDY_CONFORMANCE_REPORT_SQL = f"""WITH r AS (
  SELECT 'EX' AS DOMAIN, STUDYID, USUBJID, EXSEQ AS SEQ, {iso_date('EXSTDTC')} AS s, {iso_date('EXENDTC')} AS e FROM ex
  UNION SELECT 'VS', STUDYID, USUBJID, VSSEQ, {iso_date('VSDTC')}, NULL FROM vs
  UNION SELECT 'AE', STUDYID, USUBJID, AESEQ, {iso_date('AESTDTC')}, {iso_date('AEENDTC')} FROM ae
  UNION SELECT 'DS', STUDYID, USUBJID, DSSEQ, NULL, NULL FROM ds
), l AS (
  SELECT STUDYID, USUBJID, min({iso_date('DSSTDTC')}) FILTER (DSDECOD = 'INFORMED CONSENT OBTAINED') AS consent, min({iso_date('DSSTDTC')}) FILTER (DSDECOD = 'DEATH') AS death
  FROM ds GROUP BY STUDYID, USUBJID
), j AS (SELECT * FROM r LEFT JOIN l USING (STUDYID, USUBJID))
SELECT 'NO_SUBJECT' AS RULE, DOMAIN, STUDYID, USUBJID, SEQ FROM r ANTI JOIN dm USING (STUDYID, USUBJID)
UNION SELECT 'END_BEFORE_START', DOMAIN, STUDYID, USUBJID, SEQ FROM r WHERE e < s
UNION SELECT 'BEFORE_CONSENT', DOMAIN, STUDYID, USUBJID, SEQ FROM j WHERE s < consent
UNION SELECT 'AFTER_DEATH', DOMAIN, STUDYID, USUBJID, SEQ FROM j WHERE s > death
UNION SELECT 'DOSE_OVERLAP', a.DOMAIN, a.STUDYID, a.USUBJID, a.SEQ FROM r a JOIN r b ON a.STUDYID = b.STUDYID AND a.USUBJID = b.USUBJID AND a.SEQ <> b.SEQ
  AND a.DOMAIN = 'EX' AND b.DOMAIN = 'EX' AND a.s <= a.e AND b.s <= b.e AND a.s <= b.e AND b.s <= a.e"""


def _cut(name: str, dtc: str) -> str:
    kept = f"coalesce({_earliest(dtc)} <= DATE '{DATA_CUTOFF}', true)" + ("" if name == "dm" else " AND (STUDYID, USUBJID) IN (SELECT (STUDYID, USUBJID) FROM k)")
    return f"SELECT '{name.upper()}' AS DOMAIN, STUDYID, count(*) AS N_ROWS, count(*) FILTER ({kept}) AS N_KEPT, count(DISTINCT USUBJID) FILTER ({kept}) AS N_SUBJECTS FROM {name} GROUP BY STUDYID"


APPLY_DATA_CUT_SQL = f"WITH k AS (SELECT * FROM dm WHERE coalesce({_earliest('DMDTC')} <= DATE '{DATA_CUTOFF}', true)) " + " UNION ALL ".join(_cut(*x) for x in review.DATED.items())

_COMPARED = [c for c in sl.ADSL_COLUMNS if c not in sl.KEYS]
ADSL_COMPARE_SQL = f"WITH {_BUILT}, corrected AS ({BUILD_ADSL_CORRECTED_SQL.rsplit('ORDER BY', 1)[0]}) " + " UNION ALL ".join(
    f"SELECT STUDYID, USUBJID, '{c}' AS COLUMN_NAME, CAST(b.{c} AS VARCHAR) AS BASE_VALUE, CAST(c.{c} AS VARCHAR) AS COMPARE_VALUE "
    f"FROM built b JOIN corrected c USING (STUDYID, USUBJID) WHERE b.{c} IS DISTINCT FROM c.{c}" for c in _COMPARED
)

AE_EPISODES_SQL = f"""WITH r AS (
  SELECT DISTINCT ON (STUDYID, USUBJID, AESEQ) STUDYID, USUBJID, AESEQ, AEDECOD, AESEV, AESER, {_earliest('AESTDTC')} AS s,
    coalesce({iso_date('AEENDTC')}, CASE WHEN regexp_full_match(AEENDTC, '\\d{{4}}-(0[1-9]|1[0-2])') THEN last_day({cal("AEENDTC || '-01'")})
      WHEN regexp_full_match(AEENDTC, '\\d{{4}}') THEN {cal("AEENDTC || '-12-31'")} END) AS e
  FROM ae WHERE nullif(AEDECOD, '') IS NOT NULL
), f AS (SELECT * REPLACE (coalesce(CASE WHEN e < s THEN s ELSE e END, DATE '9999-12-31') AS e) FROM r WHERE s IS NOT NULL),
n AS (SELECT *, coalesce(s > max(e) OVER (PARTITION BY STUDYID, USUBJID, AEDECOD ORDER BY s, AESEQ ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 1 DAY, true) AS b FROM f),
i AS (SELECT *, count(*) FILTER (b) OVER (PARTITION BY STUDYID, USUBJID, AEDECOD ORDER BY s, AESEQ ROWS UNBOUNDED PRECEDING) AS k FROM n)
SELECT STUDYID, USUBJID, AEDECOD, min(s) AS ASTDT, nullif(max(e), DATE '9999-12-31') AS AENDT, count(*) AS n_records,
  CASE WHEN bool_or(AESEV = 'SEVERE') THEN 'SEVERE' WHEN bool_or(AESEV = 'MODERATE') THEN 'MODERATE' WHEN bool_or(AESEV = 'MILD') THEN 'MILD' END AS AESEV,
  CASE WHEN bool_or(AESER = 'Y') THEN 'Y' ELSE 'N' END AS AESER FROM i GROUP BY STUDYID, USUBJID, AEDECOD, k"""

AE_LAST_DOSE_SQL = f"""WITH {_DOSES}, e AS (SELECT DISTINCT ON (STUDYID, USUBJID, AESEQ) STUDYID, USUBJID, AESEQ, {iso_date('AESTDTC')} AS day FROM ae),
d AS (SELECT DISTINCT *, CAST(substr(EXSTDTM, 1, 10) AS DATE) AS start, CAST(substr(EXENDTM, 1, 10) AS DATE) AS stop FROM vdoses WHERE VALIDFL)
SELECT e.STUDYID, e.USUBJID, e.AESEQ, day AS ASTDT, EXSTDTM AS LDOSEDTM, EXSEQ AS LDOSESEQ, EXTRT AS LDOSETRT, EXDOSE AS LDOSE,
  CAST(date_diff('day', start, day) AS INTEGER) AS LDOSEDAYS, CASE WHEN EXSEQ IS NULL THEN NULL WHEN stop < day THEN 'N' ELSE 'Y' END AS ONDOSEFL,
  CASE WHEN day IS NOT NULL THEN count(EXSEQ) OVER (PARTITION BY e.STUDYID, e.USUBJID, e.AESEQ) END AS N_DOSES
FROM e LEFT JOIN d ON d.STUDYID = e.STUDYID AND d.USUBJID = e.USUBJID AND start <= day
QUALIFY row_number() OVER (PARTITION BY e.STUDYID, e.USUBJID, e.AESEQ ORDER BY EXSTDTM DESC, EXSEQ DESC) = 1"""


def _shared(name: str) -> str:
    end = {"ex": "EXENDTC", "ae": "AEENDTC"}.get(name)
    seq = "0" if name == "dm" else f"{name.upper()}SEQ"
    moved = lambda c: f"CAST({iso_date(c)} + to_days(CAST(shift AS INTEGER)) AS DATE)" if c else "NULL"
    return (f"SELECT DISTINCT '{name.upper()}' AS DOMAIN, STUDYID, sha256('{SHARING_SECRET}|' || STUDYID || '|' || USUBJID) AS SUBJECT, CAST({seq} AS BIGINT) AS SEQ, "
            f"{moved('t.' + review.DATED[name])} AS STARTDT, {moved(end)} AS ENDDT FROM {name} t LEFT JOIN r USING (STUDYID, USUBJID)")


DEIDENTIFY_TABLES_SQL = (
    f"WITH r AS (SELECT STUDYID, USUBJID, date_diff('day', coalesce({iso_date('RFSTDTC')}, {iso_date('DMDTC')}), DATE '{SHARING_ANCHOR}') AS shift FROM {DM1}) "
    + " UNION ALL ".join(map(_shared, review.DATED))
)

VS_ANCOVA_SQL = f"""WITH {_ADVS}, {_ARMS}, last AS (
  SELECT * FROM advs JOIN arms USING (STUDYID, USUBJID) WHERE arm IS NOT NULL AND CHG IS NOT NULL AND ADY > 1
  QUALIFY row_number() OVER (PARTITION BY STUDYID, USUBJID, PARAMCD, VISIT ORDER BY ADT DESC, VSSEQ DESC) = 1
), a AS (
  SELECT PARAMCD, VISIT, arm, count(*) AS n, avg(BASE) AS x, avg(CHG) AS y, regr_sxx(CHG, BASE) AS sxx, regr_sxy(CHG, BASE) AS sxy, regr_syy(CHG, BASE) AS syy,
    min(BASE) < max(BASE) AS varied FROM last GROUP BY PARAMCD, VISIT, arm
), f AS (SELECT PARAMCD, VISIT, sum(n) - count(*) - 1 AS d, sum(sxx) AS q, sum(sxy) / sum(sxx) AS b, sum(syy) - sum(sxy) * sum(sxy) / sum(sxx) AS r, bool_or(varied) AS varied FROM a GROUP BY PARAMCD, VISIT),
g AS (
  SELECT a.*, coalesce(p.n, 0) AS n_ref, CASE WHEN p.n > 0 AND d >= 1 AND f.varied THEN b END AS slope, a.y - p.y AS dy, a.x - p.x AS dx, greatest(r, 0) / d AS s2, q
  FROM a JOIN f USING (PARAMCD, VISIT) LEFT JOIN a p ON p.PARAMCD = a.PARAMCD AND p.VISIT = a.VISIT AND p.arm = 'Placebo' WHERE a.arm <> 'Placebo'
), h AS (SELECT *, dy - slope * dx AS diff, CASE WHEN slope IS NOT NULL THEN sqrt(s2 * (1 / n + 1 / n_ref + dx * dx / q)) END AS se FROM g)
SELECT PARAMCD, VISIT, arm AS TRT01A, n, n_ref, slope, diff, se, diff - 1.96 * se AS lower, diff + 1.96 * se AS upper FROM h"""
