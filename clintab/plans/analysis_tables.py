"""Record-level analysis tables (ADAE, ADVS) and the vital-signs summary drawn from them.

Records are related to the subject's first dose.  A subject may hold a large
share of the vital signs, so everything per subject is an aggregation that
starts before the shuffle, joined back to the records; no window gathers a
subject's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clintab.functions.dates import YEAR, YEAR_MONTH, earliest_day, iso_to_date, study_day
from clintab.functions.text import blanks_to_null
from clintab.operators.records import join_facts
from clintab.plans.subject_level import KEYS, dose_records


def first_dose_dates(ex: DataFrame) -> DataFrame:
    """Date of each subject's earliest valid dose: STUDYID, USUBJID, FIRSTDT."""
    doses = dose_records(blanks_to_null(ex)).where("VALIDFL")
    return doses.groupBy(*KEYS).agg(F.min(F.to_date(F.substring("EXSTDTM", 1, 10))).alias("FIRSTDT"))


def actual_arms(adsl: DataFrame) -> DataFrame:
    """One row per subject with its actual arm; repeats are copies and '' is null."""
    return adsl.select(*KEYS, F.nullif("TRT01A", F.lit("")).alias("TRT01A")).dropDuplicates(KEYS)


def build_adae(ae: DataFrame, ex: DataFrame, adsl: DataFrame) -> DataFrame:
    """Analysis adverse events: one row per distinct record, with dates filled in and related to treatment.

    A start of which only the year or month is known is taken as the first
    dose's date when that lies in it, so that an event of unknown day counts as
    treatment emergent, else as its first day; ASTDTF names what was filled in.
    TRTEMFL is 'Y' for events that neither start nor end before the first dose,
    as far as their dates are known, and never set without a dose.
    """
    records = blanks_to_null(ae).dropDuplicates([*KEYS, "AESEQ"])
    text, first = F.col("AESTDTC"), F.col("FIRSTDT")
    flag = F.when(text.rlike(YEAR), "M").when(text.rlike(YEAR_MONTH), "D")
    within = F.date_format(first, "yyyy-MM-dd").startswith(text)
    start = F.when(F.col("ASTDTF").isNotNull() & within, first).otherwise(earliest_day(text))
    end = iso_to_date(F.col("AEENDTC"))
    known_before = lambda day: F.coalesce(day < first, F.lit(False))
    return (
        records.join(first_dose_dates(ex), KEYS, "left").join(actual_arms(adsl), KEYS, "left")
        .withColumn("ASTDTF", flag).withColumn("ASTDT", start)
        .select(
            *KEYS, "AESEQ", "TRT01A", "AETERM", "AEDECOD", F.col("AEBODSYS").alias("AESOC"), "AESEV", "AESER", "ASTDT", "ASTDTF",
            study_day(F.col("ASTDT"), first).cast("int").alias("ASTDY"),
            F.when(first.isNotNull() & ~known_before(F.col("ASTDT")) & ~known_before(end), "Y").alias("TRTEMFL"),
        )
    )


def _by_day(day: str, seq: str) -> Column:
    """One number that orders records by day, then sequence number; a hash aggregation can keep its maximum."""
    return F.expr(f"cast(cast(unix_date({day}) as decimal(10, 0)) * 100000000000000000000BD + {seq} as decimal(38, 0))")


def build_advs(vs: DataFrame, ex: DataFrame, subjects: DataFrame | None = None) -> DataFrame:
    """Analysis vital signs: one row per distinct record, with study day, baseline and change from it.

    The baseline of a subject and measurement is its latest result on or before
    the day of the first dose, ties by the highest VSSEQ.  Subjects without a
    dose, or without such a result, have none.  ``subjects``, one row per subject,
    adds its columns to the records of dosed subjects.
    """
    first = first_dose_dates(ex)
    records = vs.select(
        *KEYS, "VSSEQ", F.col("VSTESTCD").alias("PARAMCD"), "VISIT", iso_to_date(F.col("VSDTC")).alias("ADT"), F.col("VSSTRESN").alias("AVAL")
    )
    results = records.drop("VISIT").where(F.col("PARAMCD").isNotNull() & F.col("AVAL").isNotNull() & F.col("ADT").isNotNull())
    before = join_facts(results, first, KEYS, "VSSEQ", "inner").where(F.col("ADT") <= F.col("FIRSTDT"))
    latest = _by_day("ADT", "VSSEQ")
    base = before.groupBy(*KEYS, "PARAMCD").agg(F.max_by("AVAL", latest).alias("BASE"), F.max_by("VSSEQ", latest).alias("BASESEQ"))
    # One row per subject with its baselines by measurement.
    bases = base.groupBy(*KEYS).agg(F.map_from_entries(F.collect_list(F.struct("PARAMCD", F.struct("BASE", "BASESEQ")))).alias("bases"))
    facts = first.join(bases, KEYS, "left")
    more = [c for c in subjects.columns if c not in KEYS] if subjects else []
    if subjects:
        facts = facts.join(subjects, KEYS, "left")
    return (
        join_facts(records, facts, KEYS, "VSSEQ", once=True)
        .withColumn("baseline", F.try_element_at("bases", F.col("PARAMCD"))).select("*", "baseline.*")
        .select(
            *KEYS, "VSSEQ", "PARAMCD", "VISIT", "ADT", study_day(F.col("ADT"), F.col("FIRSTDT")).cast("int").alias("ADY"),
            "AVAL", "BASE", (F.col("AVAL") - F.col("BASE")).alias("CHG"), F.when(F.col("VSSEQ") == F.col("BASESEQ"), "Y").alias("ABLFL"), *more,
        )
    )


def changes_by_visit(advs: DataFrame, adsl: DataFrame | None = None) -> DataFrame:
    """Each subject's last change from baseline per measurement and visit after the day of the first dose.

    Only subjects with an actual arm count: STUDYID, USUBJID, TRT01A, PARAMCD, VISIT, BASE, CHG.
    The arms come from ``adsl``; without it ``advs`` must carry them as TRT01A.
    """
    if adsl is not None:
        advs = advs.join(actual_arms(adsl), KEYS)
    after = advs.where(F.col("CHG").isNotNull() & (F.col("ADY") > 1) & F.col("TRT01A").isNotNull())
    latest = _by_day("ADT", "VSSEQ")
    # A subject has one baseline per measurement.
    return after.groupBy(*KEYS, "TRT01A", "PARAMCD", "VISIT").agg(F.max("BASE").alias("BASE"), F.max_by("CHG", latest).alias("CHG"))


def vital_signs_change_table(advs: DataFrame, adsl: DataFrame | None = None) -> DataFrame:
    """Change from baseline per actual arm, measurement and visit.

    The medians are exact: equal changes are counted on each partition first,
    and results of limited precision have few different ones.
    """
    return changes_by_visit(advs, adsl).groupBy("TRT01A", "PARAMCD", "VISIT").agg(
        F.count("*").alias("n"), F.avg("BASE").alias("base_mean"), F.avg("CHG").alias("chg_mean"), F.stddev_samp("CHG").alias("chg_sd"),
        F.median("CHG").alias("chg_median"), F.min("CHG").alias("chg_min"), F.max("CHG").alias("chg_max"),
    )
