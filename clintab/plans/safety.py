"""Adverse-event safety summaries from the analysis adverse-event table.

Plan shape: every summary first reduces records to (arm, term, subject) or
(arm, severity) level with partially aggregated group-bys, so the few arms and
the heavily skewed terms never become hot shuffle keys for record-level data.
Distinct subject counts shuffle on (arm, term, subject), which spreads evenly.
Only bounded results are broadcast: the top-k terms, and one-row scalars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clintab.functions.stats import clopper_pearson_columns, percent_label, wald_columns

# Severity levels in their display order.
SEVERITY_LEVELS = ["MILD", "MODERATE", "SEVERE"]
TOP_K = 10
ARM, TERM, SUBJ = "TRT01A", "AEDECOD", "USUBJID"


def is_teae(col: str = "TRTEMFL") -> Column:
    """Treatment-emergent flag exactly 'Y'; never null."""
    return F.coalesce(F.col(col) == "Y", F.lit(False))


def filter_teae(adae: DataFrame) -> DataFrame:
    """Treatment-emergent records with arm, severity and term present."""
    return adae.where(
        is_teae() & F.col(ARM).isNotNull() & F.col("AESEV").isNotNull() & F.col(TERM).isNotNull()
    )


def teae_subject_terms(adae: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Treatment-emergent rows with subject, arm and term present, projected."""
    cols = [*extra_keys, SUBJ, ARM, TERM]
    return adae.where(
        is_teae() & F.col(SUBJ).isNotNull() & F.col(ARM).isNotNull() & F.col(TERM).isNotNull()
    ).select(*cols)


def distinct_subject_terms(adae: DataFrame) -> DataFrame:
    """One row per distinct (subject, arm, term) among treatment-emergent rows."""
    return teae_subject_terms(adae).distinct()


def subject_incidence(adae: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct subjects per (arm, term): columns [*extra_keys], TRT01A, AEDECOD, n."""
    return (
        teae_subject_terms(adae, extra_keys)
        .groupBy(*extra_keys, ARM, TERM)
        .agg(F.count_distinct(SUBJ).alias("n"))
    )


def term_totals(incidence: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum of n over arms per term: columns [*extra_keys], AEDECOD, total."""
    return incidence.groupBy(*extra_keys, TERM).agg(F.sum("n").cast("bigint").alias("total"))


def top_terms(incidence: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k terms with the largest total, ties by term; with rank 1..k."""
    top = term_totals(incidence).orderBy(F.desc("total"), F.asc(TERM)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total"), F.asc(TERM)))
    return top.select(TERM, "total", rank.alias("rank"))


def subjects_per_arm(adae: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct non-null subjects per non-null arm over all rows: TRT01A, total_n."""
    return (
        adae.where(F.col(ARM).isNotNull())
        .groupBy(*extra_keys, ARM)
        .agg(F.count_distinct(SUBJ).alias("total_n"))
    )


def subject_count(adae: DataFrame) -> DataFrame:
    """One row: distinct non-null subjects over all rows."""
    return adae.agg(F.count_distinct(SUBJ).alias("total_n"))


def with_wald(df: DataFrame) -> DataFrame:
    """Add proportion, se, lower and upper from columns n and total_n."""
    return df.withColumns(wald_columns(F.col("n"), F.col("total_n")))


INCIDENCE_COLUMNS = [ARM, TERM, "n", "total_n", "proportion", "se", "lower", "upper"]


def wald_interval(adae: DataFrame) -> DataFrame:
    """Incidence and clamped Wald interval for every arm and term."""
    inc = subject_incidence(adae)
    return with_wald(inc.join(subjects_per_arm(adae), ARM, "left")).select(*INCIDENCE_COLUMNS)


def arm_denominators(adsl: DataFrame) -> DataFrame:
    """Distinct subjects per non-null arm of a subject table: TRT01A, total_n."""
    return subjects_per_arm(adsl)


def top_ae_incidence(
    adae: DataFrame, k: int = TOP_K, denominators: DataFrame | None = None
) -> DataFrame:
    """Incidence with Wald intervals per arm for the k most frequent terms.

    Denominators default to subjects with any analysis adverse-event row per
    arm; pass ``arm_denominators(adsl)`` to count every subject of the arm.
    """
    inc = subject_incidence(adae)
    top = top_terms(inc, k).select(TERM)
    # An inner join with the (unique) top terms, not a semi join: Catalyst would
    # push a semi join below the distinct count and recount the kept rows,
    # while this keeps one incidence subtree whose shuffle is reused.
    kept = inc.join(F.broadcast(top), TERM, "inner")
    denom = denominators if denominators is not None else subjects_per_arm(adae)
    return with_wald(kept.join(denom, ARM, "left")).select(*INCIDENCE_COLUMNS)


def top_ae_incidence_by_study(adae: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k incidence with Wald intervals computed within each study."""
    keys = ("STUDYID",)
    inc = subject_incidence(adae, keys)
    totals = term_totals(inc, keys)
    w = Window.partitionBy("STUDYID").orderBy(F.desc("total"), F.asc(TERM))
    top = totals.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    kept = inc.join(top.select("STUDYID", TERM), ["STUDYID", TERM], "inner")
    out = with_wald(kept.join(subjects_per_arm(adae, keys), ["STUDYID", ARM], "left"))
    return out.select("STUDYID", *INCIDENCE_COLUMNS)


def forest_plot_data(adae: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k incidence rows with display position, percent label and overall N.

    Position orders terms by ascending total, then term; all arms of a term
    share it.  The overall subject count is a one-row scalar, broadcast.
    """
    inc = subject_incidence(adae)
    top = top_terms(inc, k)
    w = Window.orderBy(F.asc("total"), F.asc(TERM))
    positions = top.select(TERM, F.row_number().over(w).alias("position"))
    rows = top_ae_incidence(adae, k).join(F.broadcast(positions), TERM, "left")
    return rows.withColumn("pct_label", percent_label(F.col("proportion"))).crossJoin(
        F.broadcast(subject_count(adae).withColumnRenamed("total_n", "overall_n"))
    ).select(*INCIDENCE_COLUMNS, "position", "pct_label", "overall_n")


def incidence_exact_ci(adae: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k incidence with exact Clopper-Pearson 95% bounds."""
    base = top_ae_incidence(adae, k)
    bounds = clopper_pearson_columns(F.col("n"), F.col("total_n"))
    return base.select(
        ARM, TERM, "n", "total_n", "proportion",
        bounds.getField("lower").alias("lower"), bounds.getField("upper").alias("upper"),
    )


def approx_subject_incidence(adae: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Distinct subjects per (arm, term) from mergeable theta sketches.

    The sketch aggregates partially on every partition, so no shuffle of
    (arm, term, subject) triples is needed.  It is exact while a group has at
    most 2^lg_nom_entries subjects and keeps a relative standard error of
    about 2^(-lg_nom_entries/2) beyond.
    """
    rows = teae_subject_terms(adae)
    sketch = F.theta_sketch_agg(F.col(SUBJ), lg_nom_entries)
    return rows.groupBy(ARM, TERM).agg(
        F.theta_sketch_estimate(sketch).cast("double").alias("n_approx")
    )


def ordered_category(col: Column, levels: list[str]) -> tuple[Column, Column]:
    """(label, position): listed labels keep their 1-based position, others null."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), col)
    position = F.when(pos > 0, pos.cast("int"))
    return F.when(position.isNotNull(), col), position


def ordered_severity(adae: DataFrame, levels: list[str] = SEVERITY_LEVELS) -> DataFrame:
    label, position = ordered_category(F.col("AESEV"), levels)
    return adae.select(
        "STUDYID", SUBJ, "AESEQ", "AESEV", label.alias("AESEVC"), position.alias("AESEVN")
    )


def severity_counts(adae: DataFrame, levels: list[str] = SEVERITY_LEVELS) -> DataFrame:
    """Treatment-emergent record counts per (arm, ordered severity)."""
    label, position = ordered_category(F.col("AESEV"), levels)
    return (
        filter_teae(adae)
        .select(ARM, label.alias("AESEV"), position.alias("AESEVN"))
        .groupBy(ARM, "AESEV", "AESEVN")
        .agg(F.count(F.lit(1)).alias("Count"))
    )


def with_arm_share(counts: DataFrame) -> DataFrame:
    """Add Percent = Count / the arm's summed Count (a window over summary rows)."""
    arm_total = F.sum("Count").over(Window.partitionBy(ARM))
    return counts.withColumn("Percent", F.col("Count") / arm_total)


def severity_distribution(adae: DataFrame, levels: list[str] = SEVERITY_LEVELS) -> DataFrame:
    """Records per arm and severity with the share within the arm."""
    return with_arm_share(severity_counts(adae, levels)).select(
        ARM, "AESEV", "AESEVN", "Count", "Percent"
    )


def stacked_bar_data(adae: DataFrame, levels: list[str] = SEVERITY_LEVELS) -> DataFrame:
    """Segment extents of the stacked severity bar per arm, first level on top.

    From the bottom: the null group, then levels from last to first.
    """
    counts = severity_counts(adae, levels)
    height = F.coalesce(F.lit(len(levels) + 1) - F.col("AESEVN"), F.lit(0))
    below = Window.partitionBy(ARM).orderBy(height).rowsBetween(Window.unboundedPreceding, -1)
    ymin = F.coalesce(F.sum("Count").over(below), F.lit(0)).cast("bigint")
    return counts.select(ARM, "AESEV", "Count", ymin.alias("ymin")).withColumn(
        "ymax", F.col("ymin") + F.col("Count")
    )


def worst_severity(adae: DataFrame, levels: list[str] = SEVERITY_LEVELS) -> DataFrame:
    """Subjects per arm and term by their worst treatment-emergent severity.

    Each subject counts once per arm and term, at the highest listed level
    among its records; a subject whose records all carry unlisted severities
    falls in the null group.  Percent is the share of the term's subjects in
    the arm.  Both reductions aggregate partially before their shuffles.
    """
    _, position = ordered_category(F.col("AESEV"), levels)
    per_subject = (
        adae.where(is_teae() & F.col(SUBJ).isNotNull() & F.col(ARM).isNotNull() & F.col(TERM).isNotNull())
        .select(ARM, TERM, SUBJ, position.alias("_p"))
        .groupBy(ARM, TERM, SUBJ).agg(F.max("_p").alias("AESEVN"))
    )
    names = F.array(*[F.lit(v) for v in levels])
    counts = per_subject.groupBy(ARM, TERM, "AESEVN").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(ARM, TERM))
    return counts.select(
        ARM, TERM, F.when(F.col("AESEVN").isNotNull(), F.element_at(names, F.col("AESEVN"))).alias("AESEV"),
        F.col("AESEVN").cast("int").alias("AESEVN"), "n", share.alias("Percent"),
    )


def attach_subject_columns(
    adae: DataFrame, adsl: DataFrame, columns: tuple[str, ...] = ("TRT01P", "SAFFL")
) -> DataFrame:
    """Left-join subject-level columns onto each record by study and subject."""
    keys = ["STUDYID", SUBJ]
    subjects = adsl.select(*keys, *columns).dropDuplicates(keys)
    return adae.join(subjects, keys, "left").select(*adae.columns, *columns)


def ae_listing_sorted(adae: DataFrame) -> DataFrame:
    """All records in review order: subject, start date (nulls last), sequence, study."""
    return adae.orderBy(
        F.asc(SUBJ), F.asc_nulls_last("ASTDT"), F.asc("AESEQ"), F.asc("STUDYID")
    )


TOTAL_ARM = "Total"


def teae_summary_table(adae: DataFrame, adsl: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Subjects with any treatment-emergent event, per body system and per term.

    One row per display row and arm (each subject-table arm plus 'Total'),
    with n distinct subjects, the arm's subject count N and pct = 100 n / N.
    Counts at every level are recounted from distinct subjects with grouping
    sets, never summed from finer levels, because one subject can have several
    terms.  Empty cells are 0.  ``by`` (e.g. ("STUDYID",)) builds one
    independent table per value of those columns, arms and N included.
    """
    by = tuple(by)
    by_cols = [F.col(c) for c in by]
    events = (
        adae.where(is_teae() & F.col(SUBJ).isNotNull() & F.col(ARM).isNotNull())
        .select(*by, SUBJ, ARM, "AESOC", TERM)
        .distinct()
    )
    arm, soc, term = F.col(ARM), F.col("AESOC"), F.col(TERM)
    sets = [
        [*by_cols, arm], [*by_cols, arm, soc], [*by_cols, arm, soc, term],
        [*by_cols], [*by_cols, soc], [*by_cols, soc, term],
    ]
    grouped = events.groupingSets(sets, *by, ARM, "AESOC", TERM).agg(
        F.count_distinct(SUBJ).alias("n"),
        F.grouping(ARM).alias("_g_arm"),
        F.grouping("AESOC").alias("_g_soc"),
        F.grouping(TERM).alias("_g_term"),
    )
    level = F.when(F.col("_g_soc") == 1, "ANY").when(F.col("_g_term") == 1, "SOC").otherwise("TERM")
    counts = grouped.select(*by, level.alias("level"), "AESOC", TERM, ARM, "n", (F.col("_g_arm") == 1).alias("_all")).where(
        (F.col("level") == "ANY")
        | ((F.col("level") == "SOC") & F.col("AESOC").isNotNull())
        | ((F.col("level") == "TERM") & F.col("AESOC").isNotNull() & F.col(TERM).isNotNull())
    )
    # The first row is shown even for a table without events.
    subjects = adsl.where(F.col(ARM).isNotNull())
    groups = subjects.select(*by).distinct() if by else adae.sparkSession.range(1).select()
    text = F.lit(None).cast("string")
    any_row = groups.select(
        *by, F.lit("ANY").alias("level"), text.alias("AESOC"), text.alias(TERM), text.alias(ARM),
        F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("_all"),
    )
    # One row per display row: its total and its count in each arm.
    rows = counts.unionByName(any_row).groupBy(*by, "level", "AESOC", TERM).agg(
        F.max(F.when(F.col("_all"), F.col("n"))).alias("_tot"),
        F.map_from_entries(F.collect_list(F.when(~F.col("_all"), F.struct(ARM, "n")))).alias("_by_arm"),
    )
    soc_total = F.max(F.when(F.col("level") == "SOC", F.col("_tot"))).over(Window.partitionBy(*by, "AESOC"))
    order = Window.partitionBy(*by).orderBy(
        F.col("level") != "ANY", F.desc("_soc_tot"), "AESOC", F.col("level") == "TERM", F.desc("_tot"), TERM
    )
    display = rows.withColumn("_soc_tot", soc_total).withColumn("row_order", F.row_number().over(order))

    # Arms with their subject counts, one row per table (a single broadcast
    # row without ``by``), expanded onto each display row.
    arm_n = subjects.groupBy(*by, ARM).agg(F.count_distinct(SUBJ).alias("N"))
    overall = subjects.groupBy(*by).agg(F.count_distinct(SUBJ).alias("N"))
    arms = arm_n.select(*by, F.col(ARM).alias("arm"), "N", F.lit(False).alias("all")).unionByName(
        overall.select(*by, F.lit(TOTAL_ARM).alias("arm"), "N", F.lit(True).alias("all"))
    ).groupBy(*by).agg(F.collect_list(F.struct("arm", "N", "all")).alias("_arms"))
    expanded = display.crossJoin(F.broadcast(arms)) if not by else display.join(arms, list(by))
    grid = expanded.withColumn("_a", F.explode("_arms"))
    in_arm = F.when(F.col("_a.all"), F.col("_tot")).otherwise(F.try_element_at("_by_arm", F.col("_a.arm")))
    n = F.coalesce(in_arm, F.lit(0)).cast("bigint")
    big_n = F.col("_a.N").cast("bigint")
    # n and N differ only in case, so pct is computed before either is named.
    return grid.select(
        *by, F.col("row_order").cast("int").alias("row_order"), "level", "AESOC", TERM, F.col("_a.arm").alias("arm"),
        n.alias("n"), big_n.alias("N"),
        F.try_divide(F.lit(100.0) * n, big_n).alias("pct"),
    )
