"""Outcomes compared between arms: time to the first adverse event, and risks against a reference arm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clintab.functions.stats import Z_95
from clintab.plans.analysis_tables import actual_arms
from clintab.plans.subject_level import KEYS


def days_to_first_event(built: DataFrame, adsl: DataFrame, adae: DataFrame) -> DataFrame:
    """Treated subjects with their arm, day of the first treatment-emergent event, and whether there was one.

    ``built`` is the derived subject table (TRTSDTM, LSTAVLDT).  Day 1 is the
    day of the first dose.  Without an event the day is the last one the subject
    was known alive, 1 at least: STUDYID, USUBJID, TRT01A, day, event.
    """
    start = F.to_date(F.substring("TRTSDTM", 1, 10))
    treated = built.where(F.col("TRTSDTM").isNotNull()).select(*KEYS, start.alias("start"), "LSTAVLDT").join(
        actual_arms(adsl).where(F.col("TRT01A").isNotNull()), KEYS
    )
    emergent = adae.where(F.col("TRTEMFL") == "Y").select(*KEYS, "ASTDT").join(treated.select(*KEYS, "start"), KEYS)
    first = emergent.where(F.col("ASTDT") >= F.col("start")).groupBy(*KEYS).agg(F.min("ASTDT").alias("first"))
    alive = F.coalesce(F.greatest(F.datediff("LSTAVLDT", "start") + 1, F.lit(1)), F.lit(1))
    return treated.join(first, KEYS, "left").select(
        *KEYS, "TRT01A", F.coalesce(F.datediff("first", "start") + 1, alive).alias("day"), F.col("first").isNotNull().alias("event")
    )


def kaplan_meier(times: DataFrame, group: str = "TRT01A") -> DataFrame:
    """Kaplan-Meier estimate with Greenwood's standard error per ``group`` and day.

    ``times`` has one row per subject with ``day`` and ``event``.  Subjects are
    counted per day first, so the running figures go over one row for each day
    of the trial, however many subjects there are.
    """
    days = times.groupBy(group, "day").agg(F.count_if("event").alias("n_event"), F.count_if(~F.col("event")).alias("n_censor"))
    by_day = Window.partitionBy(group).orderBy("day")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n, d = F.col("n_risk"), F.col("n_event")
    return (
        days.withColumn("n_risk", F.sum(F.col("n_event") + F.col("n_censor")).over(later))
        .withColumn("survival", F.product(F.lit(1.0) - d / n).over(so_far))
        .withColumn("spread", F.sum(F.try_divide(d.cast("double"), (n * (n - d)).cast("double"))).over(so_far))
        .select(group, "day", "n_risk", "n_event", "n_censor", "survival", F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("spread")).alias("se"))
    )


def _risk_columns() -> dict[str, Column]:
    n, total, n_ref, total_ref = (F.col(c).cast("double") for c in ("n", "total_n", "n_ref", "total_n_ref"))
    p, q = F.try_divide(n, total), F.try_divide(n_ref, total_ref)
    half = Z_95 * F.sqrt(F.try_divide(p * (1 - p), total) + F.try_divide(q * (1 - q), total_ref))
    ratio = F.try_divide(p, q)
    one = F.lit(1.0)
    # Null as soon as one of the counts is 0.
    spread = F.sqrt(F.greatest(F.lit(0.0), F.try_divide(one, n) - F.try_divide(one, total) + F.try_divide(one, n_ref) - F.try_divide(one, total_ref)))
    known = (n > 0) & (n_ref > 0)
    return {
        "risk_diff": p - q, "diff_lower": p - q - half, "diff_upper": p - q + half, "risk_ratio": ratio,
        "ratio_lower": F.when(known, ratio * F.exp(-Z_95 * spread)), "ratio_upper": F.when(known, ratio * F.exp(Z_95 * spread)),
    }


def risk_vs_reference(adae: DataFrame, adsl: DataFrame, reference: str = "Placebo") -> DataFrame:
    """Risk difference and ratio of each treatment-emergent term, for every arm against ``reference``.

    A subject has a term once, however many records it has; all subjects with an
    actual arm count.  Arms without the term appear with 0.
    """
    subjects = actual_arms(adsl).where(F.col("TRT01A").isNotNull())
    terms = adae.where((F.col("TRTEMFL") == "Y") & F.col("AEDECOD").isNotNull()).select(*KEYS, "AEDECOD").distinct()
    counts = terms.join(subjects, KEYS).groupBy("AEDECOD", "TRT01A").agg(F.count("*").alias("n"))
    per_term = counts.groupBy("AEDECOD").agg(F.map_from_entries(F.collect_list(F.struct("TRT01A", "n"))).alias("held"))
    # One row: the sizes of all arms.
    sizes = subjects.groupBy("TRT01A").agg(F.count("*").alias("size")).agg(F.map_from_entries(F.collect_list(F.struct("TRT01A", "size"))).alias("sizes"))
    in_arm = lambda counted, arm: F.coalesce(F.try_element_at(counted, arm), F.lit(0)).cast("bigint")
    rows = per_term.crossJoin(F.broadcast(sizes)).select("AEDECOD", "held", "sizes", F.explode(F.map_keys("sizes")).alias("TRT01A")).where(F.col("TRT01A") != reference)
    return rows.select(
        "TRT01A", "AEDECOD", in_arm(F.col("held"), F.col("TRT01A")).alias("n"), in_arm(F.col("sizes"), F.col("TRT01A")).alias("total_n"),
        in_arm(F.col("held"), F.lit(reference)).alias("n_ref"), in_arm(F.col("sizes"), F.lit(reference)).alias("total_n_ref"),
    ).select("*", *[c.alias(name) for name, c in _risk_columns().items()])


def change_vs_reference(changes: DataFrame, reference: str = "Placebo") -> DataFrame:
    """Change from baseline of each arm against ``reference`` per measurement and visit, adjusted for the baseline.

    ``changes`` has one row per subject, PARAMCD and VISIT with TRT01A, BASE and
    CHG.  The changes are fitted with one level per arm and a common slope over
    the baseline.  The fit needs only counts, means and sums of squares of each
    arm, so subjects are never gathered.
    """
    n = F.count("*")
    arms = changes.groupBy("PARAMCD", "VISIT", "TRT01A").agg(
        n.alias("n"), F.avg("BASE").alias("base"), F.avg("CHG").alias("chg"), (n * F.var_pop("BASE")).alias("xx"), (n * F.covar_pop("BASE", "CHG")).alias("xy"),
        (n * F.var_pop("CHG")).alias("yy"), (F.min("BASE") < F.max("BASE")).alias("varied"),
    )
    # Windows over these few rows, so that the changes are worked out once.
    together = Window.partitionBy("PARAMCD", "VISIT")
    of_reference = lambda c: F.max(F.when(F.col("TRT01A") == reference, F.col(c))).over(together)
    total = lambda c: F.sum(c).over(together)
    fits = arms.where(F.col("VISIT").isNotNull()).withColumns({
        "n_ref": F.coalesce(of_reference("n"), F.lit(0)), "base_ref": of_reference("base"), "chg_ref": of_reference("chg"),
        "free": total("n") - F.count("*").over(together) - 1, "q": total("xx"), "sxy": total("xy"), "syy": total("yy"), "varied": F.bool_or("varied").over(together),
    }).withColumn("slope", F.when((F.col("n_ref") > 0) & (F.col("free") >= 1) & F.col("varied"), F.col("sxy") / F.nullif("q", F.lit(0.0))))
    apart = F.col("base") - F.col("base_ref")
    noise = F.greatest(F.lit(0.0), F.col("syy") - F.col("slope") * F.col("sxy")) / F.nullif("free", F.lit(0))
    spread = F.try_divide(F.lit(1.0), F.col("n")) + F.try_divide(F.lit(1.0), F.col("n_ref")) + apart * apart / F.nullif("q", F.lit(0.0))
    return fits.where(F.col("TRT01A") != reference).select(
        "PARAMCD", "VISIT", "TRT01A", "n", "n_ref", "slope", (F.col("chg") - F.col("chg_ref") - F.col("slope") * apart).alias("diff"),
        F.when(F.col("slope").isNotNull(), F.sqrt(noise * spread)).alias("se"),
    ).withColumns({"lower": F.col("diff") - Z_95 * F.col("se"), "upper": F.col("diff") + Z_95 * F.col("se")})
