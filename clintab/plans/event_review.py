"""Adverse events seen together with doses, with each other and with the follow-up of a site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clintab.functions.dates import earliest_day, iso_to_date, latest_day
from clintab.functions.stats import poisson_cdf_column
from clintab.functions.text import blanks_to_null
from clintab.plans.safety import SEVERITY_LEVELS
from clintab.plans.subject_level import KEYS, dose_records, subjects

#: Day number of an end that is not known to have come.
_OPEN = 2**31 - 1


def ae_episodes(ae: DataFrame) -> DataFrame:
    """Episodes of each subject and coded term: records that overlap or follow each other day by day count as one.

    Partial dates stand for the longest time they allow.  An episode with a
    record that hasn't ended has no end; records without a start or a coded term
    are left out, and repeated ones count once.
    """
    start, end = F.unix_date(earliest_day(F.col("AESTDTC"))), F.unix_date(latest_day(F.col("AEENDTC")))
    severity = F.array_position(F.array(*[F.lit(v) for v in SEVERITY_LEVELS]), F.col("AESEV"))
    records = blanks_to_null(ae).where(F.col("AEDECOD").isNotNull()).dropDuplicates([*KEYS, "AESEQ"]).select(
        *KEYS, "AEDECOD", "AESEQ", start.alias("start"), F.coalesce(F.greatest(end, F.when(end.isNotNull(), start)), F.lit(_OPEN)).alias("end"), severity.alias("severity"), "AESER"
    ).where(F.col("start").isNotNull())
    group = [*KEYS, "AEDECOD"]
    ordered = Window.partitionBy(*group).orderBy("start", "AESEQ")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start").cast("long") - 1 > reached, F.lit(True))
    numbered = records.withColumn("begins", begins).withColumn("episode", F.count_if("begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    last, worst = F.max("end"), F.max("severity")
    return numbered.groupBy(*group, "episode").agg(
        F.date_from_unix_date(F.min("start")).alias("ASTDT"), F.when(last < _OPEN, F.date_from_unix_date(last)).alias("AENDT"), F.count("*").alias("n_records"),
        F.when(worst > 0, F.try_element_at(F.array(*[F.lit(v) for v in SEVERITY_LEVELS]), worst.cast("int"))).alias("AESEV"),
        F.when(F.bool_or(F.col("AESER") == "Y"), "Y").otherwise("N").alias("AESER"),
    ).drop("episode")


def ae_last_dose(ae: DataFrame, ex: DataFrame) -> DataFrame:
    """Each distinct adverse event with the last valid dose that began on or before its first day.

    Doses and events are put in one order per subject, and each event looks
    back at the doses before it, so no event is paired with every dose.
    """
    doses = dose_records(blanks_to_null(ex)).where("VALIDFL").dropDuplicates([*KEYS, "EXSEQ"]).select(
        *KEYS, F.to_date(F.substring("EXSTDTM", 1, 10)).alias("day"), F.struct("EXSTDTM", "EXSEQ", "EXTRT", "EXDOSE", "EXENDTM").alias("dose"), F.lit(None).cast("bigint").alias("AESEQ")
    )
    events = ae.dropDuplicates([*KEYS, "AESEQ"]).select(*KEYS, iso_to_date(F.col("AESTDTC")).alias("day"), F.lit(None).cast(doses.schema["dose"].dataType).alias("dose"), "AESEQ")
    # On one day doses come first, in order of time and sequence.
    earlier = Window.partitionBy(*KEYS).orderBy("day", F.col("dose").isNull(), "dose.EXSTDTM", "dose.EXSEQ").rowsBetween(Window.unboundedPreceding, 0)
    seen = doses.union(events).select("*", F.last("dose", ignorenulls=True).over(earlier).alias("last"), F.count("dose").over(earlier).alias("given")).where(F.col("dose").isNull())
    ended = F.to_date(F.substring("last.EXENDTM", 1, 10)) < F.col("day")
    return seen.select(
        *KEYS, "AESEQ", F.col("day").alias("ASTDT"), F.col("last.EXSTDTM").alias("LDOSEDTM"), F.col("last.EXSEQ").alias("LDOSESEQ"), F.col("last.EXTRT").alias("LDOSETRT"),
        F.col("last.EXDOSE").alias("LDOSE"), F.datediff("day", F.to_date(F.substring("last.EXSTDTM", 1, 10))).alias("LDOSEDAYS"),
        F.when(F.col("last").isNotNull(), F.when(ended, "N").otherwise("Y")).alias("ONDOSEFL"), F.when(F.col("day").isNotNull(), F.col("given")).alias("N_DOSES"),
    )


def site_ae_reporting(dm: DataFrame, built: DataFrame, ae: DataFrame) -> DataFrame:
    """Adverse events of each site against those its follow-up suggests at the rate of its study.

    ``built`` is the derived subject table.  Follow-up runs from the first dose
    to the last day known alive.  A small ``p_low`` tells that so few events are
    unlikely by chance.
    """
    start = F.to_date(F.substring("TRTSDTM", 1, 10))
    followed = built.select(*KEYS, start.alias("start"), F.col("LSTAVLDT").alias("end")).where(F.col("end") >= F.col("start")).join(subjects(dm).select(*KEYS, "SITEID"), KEYS)
    dated = ae.dropDuplicates([*KEYS, "AESEQ"]).select(*KEYS, iso_to_date(F.col("AESTDTC")).alias("day"))
    events = dated.join(followed, KEYS).where(F.col("day").between(F.col("start"), F.col("end"))).groupBy(*KEYS).agg(F.count("*").alias("events"))
    sites = followed.join(events, KEYS, "left").groupBy("STUDYID", "SITEID").agg(
        F.count("*").alias("n_subjects"), F.sum((F.datediff("end", "start") + 1).cast("bigint")).alias("subject_days"), F.sum(F.coalesce("events", F.lit(0))).alias("n_events")
    )
    study = Window.partitionBy("STUDYID")
    expected = F.col("subject_days") * F.sum("n_events").over(study) / F.sum("subject_days").over(study)
    return sites.withColumn("expected", expected.cast("double")).select(
        "*", F.when(F.col("expected") > 0, F.col("n_events") / F.col("expected")).alias("ratio"), poisson_cdf_column("n_events", "expected").alias("p_low")
    )
