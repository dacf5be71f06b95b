"""Safety summary jobs over the analysis adverse-event and subject tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clintab.plans import safety
from clintab.session import case_sensitive, scratch_path
from clintab.sources.tables import load_domain, stored


def _adae(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_domain(spark, data_dir, "adae")


def filter_teae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment-emergent records with arm, severity and term present."""
    return safety.filter_teae(_adae(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per subject, arm and treatment-emergent term."""
    return safety.distinct_subject_terms(_adae(spark, data_dir))


def subject_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subjects per arm and treatment-emergent term."""
    return safety.subject_incidence(_adae(spark, data_dir))


def term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects per term summed over arms."""
    return safety.term_totals(safety.subject_incidence(_adae(spark, data_dir)))


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms with the most subjects summed over arms, ranked."""
    return safety.top_terms(safety.subject_incidence(_adae(spark, data_dir)))


def subjects_per_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subjects per arm over all analysis adverse-event rows."""
    return safety.subjects_per_arm(_adae(spark, data_dir))


def subject_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subjects over all analysis adverse-event rows."""
    return safety.subject_count(_adae(spark, data_dir))


def wald_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence with a clamped 95% Wald interval for every arm and term."""
    return safety.wald_interval(_adae(spark, data_dir))


def top_ae_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence with 95% Wald intervals per arm for the ten most frequent terms."""
    return safety.top_ae_incidence(_adae(spark, data_dir))


def top_ae_incidence_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten incidence with every subject of the arm in the denominator."""
    adsl = load_domain(spark, data_dir, "adsl")
    return safety.top_ae_incidence(
        _adae(spark, data_dir), denominators=safety.arm_denominators(adsl)
    )


def top_ae_incidence_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten incidence computed separately within each pooled study."""
    return safety.top_ae_incidence_by_study(_adae(spark, data_dir))


def forest_plot_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the top-ten incidence forest chart."""
    return safety.forest_plot_data(_adae(spark, data_dir))


def incidence_exact_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten incidence with exact Clopper-Pearson intervals."""
    return safety.incidence_exact_ci(_adae(spark, data_dir))


def approx_subject_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct subject counts per arm and term."""
    return safety.approx_subject_incidence(_adae(spark, data_dir))


def ordered_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity as an ordered category with its position."""
    return safety.ordered_severity(_adae(spark, data_dir))


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment-emergent records per arm and severity with the share of the arm."""
    return safety.severity_distribution(_adae(spark, data_dir))


def stacked_bar_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment extents of the stacked severity bar per arm."""
    return safety.stacked_bar_data(_adae(spark, data_dir))


def teae_max_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects per arm and term by their worst treatment-emergent severity."""
    return safety.worst_severity(_adae(spark, data_dir))


def left_join_adsl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each analysis adverse event with its planned arm and safety flag."""
    return safety.attach_subject_columns(_adae(spark, data_dir), load_domain(spark, data_dir, "adsl"))


def ae_listing_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis adverse events in review order."""
    return safety.ae_listing_sorted(_adae(spark, data_dir))


def teae_summary_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Summary of treatment-emergent events by body system and term, per arm.

    The table is also written at ``path`` (a scratch folder by default) for rendering, in
    display order (row, then arm); file formats compare names without case,
    so the arm denominator N is stored as N_ARM next to the count n.
    """
    spark = case_sensitive(spark)
    table = safety.teae_summary_table(_adae(spark, data_dir), load_domain(spark, data_dir, "adsl"))
    written = stored(_stored_summary(table), path or scratch_path(spark, "summary"), ["row_order", "arm"])
    return written.toDF(*table.columns)


def teae_summary_table_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The treatment-emergent summary table computed separately for each study,
    with that study's arms and subject counts."""
    spark = case_sensitive(spark)
    adsl = load_domain(spark, data_dir, "adsl")
    return safety.teae_summary_table(_adae(spark, data_dir), adsl, by=("STUDYID",))


def _stored_summary(table: DataFrame) -> DataFrame:
    return table.toDF(*[c if c != "N" else "N_ARM" for c in table.columns])


def safety_outputs_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Severity distribution, top-ten incidence and summary table from one read.

    The needed columns of the analysis tables are read once into a checkpoint;
    the three outputs are computed from it and written side by side as Parquet
    under ``out_dir``.  Returns one row per output: name, path and row count.
    """
    out = (out_dir or scratch_path(spark, "safety-outputs")).rstrip("/")
    adae = _adae(spark, data_dir).select(
        "STUDYID", "USUBJID", "TRT01A", "AEDECOD", "AESOC", "AESEV", "TRTEMFL"
    ).checkpoint(eager=True)
    adsl = load_domain(spark, data_dir, "adsl").select("STUDYID", "USUBJID", "TRT01A").checkpoint(eager=True)
    summary = _stored_summary(safety.teae_summary_table(adae, adsl))
    outputs = {
        "severity_distribution": safety.severity_distribution(adae),
        "top_ae_incidence": safety.top_ae_incidence(adae),
        "teae_summary_table": summary,
    }
    for name, df in outputs.items():
        df.write.parquet(f"{out}/{name}")
    written = [
        spark.read.parquet(f"{out}/{name}").groupBy().count().selectExpr(
            f"'{name}' AS output", f"'{out}/{name}' AS path", "count AS n_rows"
        )
        for name in outputs
    ]
    result = written[0]
    for w in written[1:]:
        result = result.unionByName(w)
    return result


# Plain SQL statements of the results above (DuckDB dialect).

_TEAE = """teae AS (
  SELECT USUBJID, TRT01A, AEDECOD FROM adae
  WHERE TRTEMFL = 'Y' AND USUBJID IS NOT NULL AND TRT01A IS NOT NULL AND AEDECOD IS NOT NULL
), inc AS (
  SELECT TRT01A, AEDECOD, COUNT(DISTINCT USUBJID) AS n FROM teae GROUP BY TRT01A, AEDECOD
), den AS (
  SELECT TRT01A, COUNT(DISTINCT USUBJID) AS total_n FROM adae WHERE TRT01A IS NOT NULL GROUP BY TRT01A
)"""

_WALD = """n, total_n, p AS proportion, sqrt(p * (1 - p) / total_n) AS se,
  greatest(0.0, p - 1.96 * sqrt(p * (1 - p) / total_n)) AS lower,
  least(1.0, p + 1.96 * sqrt(p * (1 - p) / total_n)) AS upper"""

FILTER_TEAE_SQL = """
SELECT * FROM adae
WHERE TRTEMFL = 'Y' AND TRT01A IS NOT NULL AND AESEV IS NOT NULL AND AEDECOD IS NOT NULL
"""

DISTINCT_ROWS_SQL = f"WITH {_TEAE} SELECT DISTINCT USUBJID, TRT01A, AEDECOD FROM teae"

SUBJECT_INCIDENCE_SQL = f"WITH {_TEAE} SELECT TRT01A, AEDECOD, n FROM inc"

TERM_TOTALS_SQL = f"WITH {_TEAE} SELECT AEDECOD, CAST(SUM(n) AS BIGINT) AS total FROM inc GROUP BY AEDECOD"

TOP_TERMS_SQL = f"""WITH {_TEAE}, tot AS (
  SELECT AEDECOD, CAST(SUM(n) AS BIGINT) AS total FROM inc GROUP BY AEDECOD
)
SELECT AEDECOD, total, CAST(row_number() OVER (ORDER BY total DESC, AEDECOD) AS INTEGER) AS rank
FROM tot ORDER BY total DESC, AEDECOD LIMIT 10"""

SUBJECTS_PER_ARM_SQL = f"WITH {_TEAE} SELECT TRT01A, total_n FROM den"

SUBJECT_COUNT_SQL = "SELECT COUNT(DISTINCT USUBJID) AS total_n FROM adae"

WALD_INTERVAL_SQL = f"""WITH {_TEAE}, j AS (
  SELECT i.TRT01A, i.AEDECOD, i.n, d.total_n, CAST(i.n AS DOUBLE) / d.total_n AS p
  FROM inc i LEFT JOIN den d ON i.TRT01A = d.TRT01A
)
SELECT TRT01A, AEDECOD, {_WALD} FROM j"""

TOP_AE_INCIDENCE_SQL = f"""WITH {_TEAE}, tot AS (
  SELECT AEDECOD, SUM(n) AS total FROM inc GROUP BY AEDECOD
), top AS (
  SELECT AEDECOD FROM tot ORDER BY total DESC, AEDECOD LIMIT 10
), j AS (
  SELECT i.TRT01A, i.AEDECOD, i.n, d.total_n, CAST(i.n AS DOUBLE) / d.total_n AS p
  FROM inc i JOIN top t ON i.AEDECOD = t.AEDECOD LEFT JOIN den d ON i.TRT01A = d.TRT01A
)
SELECT TRT01A, AEDECOD, {_WALD} FROM j"""

TOP_AE_INCIDENCE_CORRECTED_SQL = f"""WITH {_TEAE}, tot AS (
  SELECT AEDECOD, SUM(n) AS total FROM inc GROUP BY AEDECOD
), top AS (
  SELECT AEDECOD FROM tot ORDER BY total DESC, AEDECOD LIMIT 10
), arm AS (
  SELECT TRT01A, COUNT(DISTINCT USUBJID) AS total_n FROM adsl WHERE TRT01A IS NOT NULL GROUP BY TRT01A
), j AS (
  SELECT i.TRT01A, i.AEDECOD, i.n, a.total_n, CAST(i.n AS DOUBLE) / a.total_n AS p
  FROM inc i JOIN top t ON i.AEDECOD = t.AEDECOD LEFT JOIN arm a ON i.TRT01A = a.TRT01A
)
SELECT TRT01A, AEDECOD, {_WALD} FROM j"""

TOP_AE_INCIDENCE_BY_STUDY_SQL = f"""WITH teae AS (
  SELECT STUDYID, USUBJID, TRT01A, AEDECOD FROM adae
  WHERE TRTEMFL = 'Y' AND USUBJID IS NOT NULL AND TRT01A IS NOT NULL AND AEDECOD IS NOT NULL
), inc AS (
  SELECT STUDYID, TRT01A, AEDECOD, COUNT(DISTINCT USUBJID) AS n FROM teae GROUP BY ALL
), tot AS (
  SELECT STUDYID, AEDECOD, SUM(n) AS total FROM inc GROUP BY ALL
), top AS (
  SELECT STUDYID, AEDECOD FROM (
    SELECT *, row_number() OVER (PARTITION BY STUDYID ORDER BY total DESC, AEDECOD) AS r FROM tot
  ) WHERE r <= 10
), den AS (
  SELECT STUDYID, TRT01A, COUNT(DISTINCT USUBJID) AS total_n FROM adae WHERE TRT01A IS NOT NULL GROUP BY ALL
), j AS (
  SELECT i.STUDYID, i.TRT01A, i.AEDECOD, i.n, d.total_n, CAST(i.n AS DOUBLE) / d.total_n AS p
  FROM inc i JOIN top t ON i.STUDYID = t.STUDYID AND i.AEDECOD = t.AEDECOD
  LEFT JOIN den d ON i.STUDYID = d.STUDYID AND i.TRT01A = d.TRT01A
)
SELECT STUDYID, TRT01A, AEDECOD, {_WALD} FROM j"""

FOREST_PLOT_DATA_SQL = f"""WITH {_TEAE}, tot AS (
  SELECT AEDECOD, SUM(n) AS total FROM inc GROUP BY AEDECOD
), top AS (
  SELECT AEDECOD, total FROM tot ORDER BY total DESC, AEDECOD LIMIT 10
), pos AS (
  SELECT AEDECOD, CAST(row_number() OVER (ORDER BY total, AEDECOD) AS INTEGER) AS position FROM top
), j AS (
  SELECT i.TRT01A, i.AEDECOD, i.n, d.total_n, CAST(i.n AS DOUBLE) / d.total_n AS p, pos.position
  FROM inc i JOIN pos ON i.AEDECOD = pos.AEDECOD LEFT JOIN den d ON i.TRT01A = d.TRT01A
)
SELECT TRT01A, AEDECOD, {_WALD}, position,
  CAST(CAST(round_even(p * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS pct_label,
  (SELECT COUNT(DISTINCT USUBJID) FROM adae) AS overall_n
FROM j"""

SEVERITY_DISTRIBUTION_SQL = """WITH r AS (
  SELECT TRT01A, CASE WHEN AESEV IN ('MILD', 'MODERATE', 'SEVERE') THEN AESEV END AS AESEV
  FROM adae
  WHERE TRTEMFL = 'Y' AND TRT01A IS NOT NULL AND AESEV IS NOT NULL AND AEDECOD IS NOT NULL
), c AS (SELECT TRT01A, AESEV, COUNT(*) AS Count FROM r GROUP BY ALL)
SELECT TRT01A, AESEV,
  CAST(CASE AESEV WHEN 'MILD' THEN 1 WHEN 'MODERATE' THEN 2 WHEN 'SEVERE' THEN 3 END AS INTEGER) AS AESEVN,
  Count, CAST(Count AS DOUBLE) / SUM(Count) OVER (PARTITION BY TRT01A) AS Percent
FROM c"""

STACKED_BAR_DATA_SQL = """WITH r AS (
  SELECT TRT01A, CASE WHEN AESEV IN ('MILD', 'MODERATE', 'SEVERE') THEN AESEV END AS AESEV
  FROM adae
  WHERE TRTEMFL = 'Y' AND TRT01A IS NOT NULL AND AESEV IS NOT NULL AND AEDECOD IS NOT NULL
), c AS (
  SELECT TRT01A, AESEV, COUNT(*) AS Count,
    CASE AESEV WHEN 'MILD' THEN 3 WHEN 'MODERATE' THEN 2 WHEN 'SEVERE' THEN 1 ELSE 0 END AS h
  FROM r GROUP BY TRT01A, AESEV
)
SELECT TRT01A, AESEV, Count,
  CAST(COALESCE(SUM(Count) OVER (PARTITION BY TRT01A ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS ymin,
  CAST(SUM(Count) OVER (PARTITION BY TRT01A ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ymax
FROM c"""

ORDERED_SEVERITY_SQL = """SELECT STUDYID, USUBJID, AESEQ, AESEV,
  CASE WHEN AESEV IN ('MILD', 'MODERATE', 'SEVERE') THEN AESEV END AS AESEVC,
  CAST(CASE AESEV WHEN 'MILD' THEN 1 WHEN 'MODERATE' THEN 2 WHEN 'SEVERE' THEN 3 END AS INTEGER) AS AESEVN
FROM adae"""

LEFT_JOIN_ADSL_SQL = """SELECT a.*, s.TRT01P, s.SAFFL FROM adae a
LEFT JOIN (SELECT DISTINCT STUDYID, USUBJID, TRT01P, SAFFL FROM adsl) s
  ON a.STUDYID = s.STUDYID AND a.USUBJID = s.USUBJID"""

AE_LISTING_SORTED_SQL = "SELECT * FROM adae ORDER BY USUBJID, ASTDT NULLS LAST, AESEQ, STUDYID"

def _summary_sql(by: str = "") -> str:
    """The summary table statement; ``by`` is a leading column list such as 'STUDYID, '."""
    pb = f"PARTITION BY {by.rstrip(', ')}" if by else ""
    pbs = f"PARTITION BY {by}AESOC"
    on = " AND ".join(f"c.{x} IS NOT DISTINCT FROM d.{x}" for x in [*(v.strip() for v in by.split(",") if v.strip()), "AESOC", "AEDECOD"])
    sel_by = "".join(f"d.{v.strip()}, " for v in by.split(",") if v.strip())
    arms_join = " AND ".join(f"a.{v.strip()} = d.{v.strip()}" for v in by.split(",") if v.strip()) or "TRUE"
    soc_join = "".join(f" AND t.{v.strip()} = s.{v.strip()}" for v in by.split(",") if v.strip())
    term_join = "".join(f" AND term.{v.strip()} = socr.{v.strip()}" for v in by.split(",") if v.strip())
    return f"""WITH ev AS (
  SELECT DISTINCT {by}USUBJID, TRT01A, AESOC, AEDECOD FROM adae
  WHERE TRTEMFL = 'Y' AND USUBJID IS NOT NULL AND TRT01A IS NOT NULL
), subj AS (SELECT * FROM adsl WHERE TRT01A IS NOT NULL
), arms AS (
  SELECT {by}TRT01A AS arm, COUNT(DISTINCT USUBJID) AS N FROM subj GROUP BY {by}TRT01A
  UNION ALL
  SELECT {by}'Total', COUNT(DISTINCT USUBJID) FROM subj {"GROUP BY " + by.rstrip(", ") if by else ""}
), ev2 AS (
  SELECT {by}USUBJID, TRT01A AS arm, AESOC, AEDECOD FROM ev
  UNION ALL SELECT {by}USUBJID, 'Total', AESOC, AEDECOD FROM ev
), cnt AS (
  SELECT {by}'ANY' AS level, arm, NULL AS AESOC, NULL AS AEDECOD, COUNT(DISTINCT USUBJID) AS n FROM ev2 GROUP BY {by}arm
  UNION ALL
  SELECT {by}'SOC', arm, AESOC, NULL, COUNT(DISTINCT USUBJID) FROM ev2 WHERE AESOC IS NOT NULL GROUP BY {by}arm, AESOC
  UNION ALL
  SELECT {by}'TERM', arm, AESOC, AEDECOD, COUNT(DISTINCT USUBJID) FROM ev2
  WHERE AESOC IS NOT NULL AND AEDECOD IS NOT NULL GROUP BY {by}arm, AESOC, AEDECOD
), soc AS (
  SELECT {by}AESOC, n AS tot FROM cnt WHERE level = 'SOC' AND arm = 'Total'
), term AS (
  SELECT {by}AESOC, AEDECOD, n AS tot,
    row_number() OVER ({pbs} ORDER BY n DESC, AEDECOD) AS trank
  FROM cnt WHERE level = 'TERM' AND arm = 'Total'
), socb AS (
  SELECT s.*, 1 + (SELECT COUNT(*) FROM term t WHERE t.AESOC = s.AESOC{soc_join}) AS block FROM soc s
), socr AS (
  SELECT {by}AESOC, 2 + COALESCE(SUM(block) OVER ({pb} ORDER BY tot DESC, AESOC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS r
  FROM socb
), grp AS (SELECT DISTINCT {by}1 AS one FROM subj
), disp AS (
  SELECT {by}1 AS row_order, 'ANY' AS level, NULL AS AESOC, NULL AS AEDECOD FROM grp
  UNION ALL SELECT {by}r, 'SOC', AESOC, NULL FROM socr
  UNION ALL SELECT {"".join(f"term.{v.strip()}, " for v in by.split(",") if v.strip())}socr.r + term.trank, 'TERM', term.AESOC, term.AEDECOD
  FROM term JOIN socr ON term.AESOC = socr.AESOC{term_join}
)
SELECT {sel_by}CAST(d.row_order AS INTEGER) AS row_order, d.level, d.AESOC, d.AEDECOD, a.arm,
  CAST(COALESCE(c.n, 0) AS BIGINT) AS n, a.N AS N, 100.0 * COALESCE(c.n, 0) / a.N AS pct
FROM disp d JOIN arms a ON {arms_join}
LEFT JOIN cnt c ON c.level = d.level AND c.arm = a.arm AND {on}"""


TEAE_SUMMARY_TABLE_SQL = _summary_sql()
TEAE_SUMMARY_TABLE_BY_STUDY_SQL = _summary_sql("STUDYID, ")

TEAE_MAX_SEVERITY_SQL = """WITH t AS (
  SELECT TRT01A, AEDECOD, USUBJID,
    CASE AESEV WHEN 'MILD' THEN 1 WHEN 'MODERATE' THEN 2 WHEN 'SEVERE' THEN 3 END AS p
  FROM adae
  WHERE TRTEMFL = 'Y' AND USUBJID IS NOT NULL AND TRT01A IS NOT NULL AND AEDECOD IS NOT NULL
), w AS (SELECT TRT01A, AEDECOD, USUBJID, max(p) AS p FROM t GROUP BY TRT01A, AEDECOD, USUBJID)
SELECT TRT01A, AEDECOD, CASE p WHEN 1 THEN 'MILD' WHEN 2 THEN 'MODERATE' WHEN 3 THEN 'SEVERE' END AS AESEV,
  CAST(p AS INTEGER) AS AESEVN, COUNT(*) AS n,
  CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY TRT01A, AEDECOD) AS Percent
FROM w GROUP BY TRT01A, AEDECOD, p"""
