"""Subject-level analysis table (ADSL) from the tabulation domains.

Plan shape: each child domain is reduced to one row per subject by a single
aggregation (first and last dose fused into one; the last-alive candidate of
three domains stacked and reduced once), and the results are left-joined to
the de-duplicated demographics.  All three sides end up hash-partitioned on
(STUDYID, USUBJID), so the joins add no further exchange.  Reductions use
min/max of structs, which aggregate partially before the shuffle, so a subject
holding a large share of the vital-sign rows is never one task's whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clintab.functions.dates import complete_date_value, impute_datetime, iso_to_date, study_day
from clintab.functions.text import blanks_to_null, normalize_text
from clintab.operators.records import EventSource, sequence_within, stack_events

KEYS = ["STUDYID", "USUBJID"]
SCREEN_FAILURE = "SCREEN FAILURE"
ADSL_COLUMNS = [
    "STUDYID", "USUBJID", "AGEGR9", "AGEGR9N", "TRTSDTM", "TRTSTMF", "ITTFL", "TRTEDTM", "LSTAVLDT",
]
# Source names of the last-alive events, by event number.
ALIVE_SOURCES = {1: "vs", 2: "ae", 3: "ds"}


def subjects(dm: DataFrame) -> DataFrame:
    """Demographics with one row per (STUDYID, USUBJID); repeats are copies."""
    return dm.dropDuplicates(KEYS)


def without_domain(dm: DataFrame) -> DataFrame:
    """Every demographics column except DOMAIN, in order."""
    return dm.drop("DOMAIN")


def age_group_columns(age: Column) -> tuple[Column, Column]:
    """(AGEGR9, AGEGR9N): under 18, 18 to 50 inclusive, over 50; null stays null."""
    number = F.when(age < 18, 1).when(age <= 50, 2).when(age > 50, 3)
    label = F.when(number == 1, "<18").when(number == 2, "18-50").when(number == 3, ">50")
    return label, number.cast("int")


def with_age_group(dm: DataFrame) -> DataFrame:
    label, number = age_group_columns(F.col("AGE"))
    return dm.withColumns({"AGEGR9": label, "AGEGR9N": number})


def age_between(dm: DataFrame, low: float = 18, high: float = 50) -> DataFrame:
    """Rows with low <= AGE <= high; null ages excluded."""
    return dm.where(F.col("AGE").between(low, high))


def itt_flag(arm: Column, corrected: bool = False) -> Column:
    """'Y' when the planned arm is present and not a screen failure, else 'N'.

    As written the test is exact and case-sensitive; ``corrected`` compares
    the normalised text, so any spelling of screen failure gives 'N'.
    """
    test = normalize_text(arm) if corrected else arm
    return F.when(arm.isNotNull() & (test != SCREEN_FAILURE), "Y").otherwise("N")


def dose_records(ex: DataFrame) -> DataFrame:
    """Exposure rows with imputed start and end datetimes and the valid-dose flag.

    Start fills missing time parts with their first value (a filled second
    alone sets no flag), end with their last.  A dose is valid with a start
    datetime and either a positive dose or a zero dose of a placebo.
    """
    start, start_flag = impute_datetime(F.col("EXSTDTC"), "first", ignore_seconds=True)
    end, end_flag = impute_datetime(F.col("EXENDTC"), "last")
    placebo = F.col("EXTRT").contains("PLACEBO")
    dose_ok = (F.col("EXDOSE") > 0) | ((F.col("EXDOSE") == 0) & placebo)
    return ex.withColumns(
        {"EXSTDTM": start, "EXSTTMF": start_flag, "EXENDTM": end, "EXENTMF": end_flag}
    ).withColumn("VALIDFL", F.coalesce(F.col("EXSTDTM").isNotNull() & dose_ok, F.lit(False)))


def _first_valid() -> Column:
    return F.min(
        F.when(
            F.col("VALIDFL"),
            F.struct("EXSTDTM", "EXSEQ", "EXSTTMF", "EXTRT", "EXDOSE"),
        )
    )


def _last_valid(closed_only: bool) -> Column:
    # Ascending (end, seq) with a null end after every value: the last row is
    # the max of (end is null, end, seq).
    qualifies = F.col("VALIDFL")
    if closed_only:
        qualifies = qualifies & F.col("EXENDTM").isNotNull()
    return F.max(
        F.when(
            qualifies,
            F.struct(
                F.col("EXENDTM").isNull().alias("open"), "EXENDTM", "EXSEQ",
                "EXSTTMF", "EXENTMF", "EXTRT", "EXDOSE",
            ),
        )
    )


def dose_extremes(ex: DataFrame, closed_last: bool = False) -> DataFrame:
    """Per subject, the first and last valid dose in one aggregation."""
    doses = dose_records(blanks_to_null(ex))
    return doses.groupBy(*KEYS).agg(
        _first_valid().alias("first"), _last_valid(closed_last).alias("last")
    )


def first_dose_record(dm: DataFrame, ex: DataFrame) -> DataFrame:
    """Each subject with the first valid dose's sequence, treatment, dose and start."""
    first = blanks_to_null_dose(ex).groupBy(*KEYS).agg(_first_valid().alias("f"))
    return subjects(dm).select(*KEYS).join(first, KEYS, "left").select(
        *KEYS,
        F.col("f.EXSEQ").alias("FEXSEQ"), F.col("f.EXTRT").alias("FEXTRT"),
        F.col("f.EXDOSE").alias("FEXDOSE"), F.col("f.EXSTDTM").alias("FEXSTDTM"),
    )


def last_dose_record(dm: DataFrame, ex: DataFrame) -> DataFrame:
    """Each subject with the last valid dose by end datetime (open end wins)."""
    last = blanks_to_null_dose(ex).groupBy(*KEYS).agg(_last_valid(False).alias("l"))
    return subjects(dm).select(*KEYS).join(last, KEYS, "left").select(
        *KEYS,
        F.col("l.EXSEQ").alias("LEXSEQ"), F.col("l.EXTRT").alias("LEXTRT"),
        F.col("l.EXDOSE").alias("LEXDOSE"), F.col("l.EXENDTM").alias("LEXENDTM"),
    )


def blanks_to_null_dose(ex: DataFrame) -> DataFrame:
    return dose_records(blanks_to_null(ex))


def treatment_period(dm: DataFrame, ex: DataFrame, corrected: bool = False) -> DataFrame:
    """First and last valid dose datetimes per subject, with imputation flags.

    As written, TRTETMF carries the start flag of the last dose and an
    open-ended valid dose makes TRTEDTM null; ``corrected`` picks the last
    dose among closed ones and takes that dose's end flag.
    """
    ext = dose_extremes(ex, closed_last=corrected)
    end_flag = "last.EXENTMF" if corrected else "last.EXSTTMF"
    return subjects(dm).select(*KEYS).join(ext, KEYS, "left").select(
        *KEYS,
        F.col("first.EXSTDTM").alias("TRTSDTM"), F.col("first.EXSTTMF").alias("TRTSTMF"),
        F.col("last.EXENDTM").alias("TRTEDTM"), F.col(end_flag).alias("TRTETMF"),
    )


def treatment_duration(dm: DataFrame, ex: DataFrame) -> DataFrame:
    """Per subject: number of valid doses and days from first to last valid dose.

    N_DOSES counts distinct valid exposure records (0 without any). TRTDURD is
    the last valid dose's end date minus the first valid dose's start date,
    plus one, with the first and last doses chosen as in the treatment period
    (so an open-ended last dose gives null).  One aggregation per subject.
    """
    doses = dose_records(blanks_to_null(ex))
    agg = doses.groupBy(*KEYS).agg(
        _first_valid().alias("first"), _last_valid(False).alias("last"),
        F.count_distinct(F.when(F.col("VALIDFL"), F.col("EXSEQ"))).alias("_n"),
    )
    start = F.substring("first.EXSTDTM", 1, 10).try_cast("date")
    end = F.substring("last.EXENDTM", 1, 10).try_cast("date")
    return subjects(dm).select(*KEYS).join(agg, KEYS, "left").select(
        *KEYS, F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("N_DOSES"),
        F.col("first.EXSTDTM").alias("TRTSDTM"), F.col("last.EXENDTM").alias("TRTEDTM"),
        (F.datediff(end, start) + 1).cast("int").alias("TRTDURD"),
    )


def alive_events(vs: DataFrame, ae: DataFrame, ds: DataFrame) -> DataFrame:
    """Candidate last-alive records: complete-date vital signs with a result,
    adverse-event starts and disposition starts, stacked with event numbers 1-3.

    LSTAVLDT is null when the complete-looking text is no calendar date.
    """
    vs, ae, ds = blanks_to_null(vs), blanks_to_null(ae), blanks_to_null(ds)

    def cols(dtc: str, seq: str) -> dict:
        return {
            "STUDYID": "STUDYID", "USUBJID": "USUBJID",
            "seq": F.col(seq).cast("bigint"), "LSTAVLDT": complete_date_value(F.col(dtc)),
        }

    def complete(dtc: str) -> Column:
        return F.col(dtc).rlike(r"^\d{4}-\d{2}-\d{2}\z")

    sources = [
        EventSource(vs, F.col("VSSTRESC").isNotNull() & F.col("VSSTRESN").isNotNull() & complete("VSDTC"), cols("VSDTC", "VSSEQ"), 1),
        EventSource(ae, complete("AESTDTC"), cols("AESTDTC", "AESEQ"), 2),
        EventSource(ds, complete("DSSTDTC"), cols("DSSTDTC", "DSSEQ"), 3),
    ]
    return stack_events(sources).select(
        "STUDYID", "USUBJID", F.col("event_nr").cast("int").alias("event_nr"), "seq", "LSTAVLDT"
    )


# Decimal layout of the last-alive key: the last digit is the event number, the
# 20 before it hold seq (any long, from 1 on; 0 for null), the rest the day.
# Comparing two keys compares (date, seq, event number).
_DAY_OFFSET = 1_000_000
_SEQ_OFFSET = (1 << 63) + 1
_DAY_UNIT = 10**21


def last_alive_per_subject(events: DataFrame) -> DataFrame:
    """Latest candidate per subject; ties by higher seq, then later event number (0 to 9).

    Date, seq and event number form one decimal, whose maximum Spark finds with
    a hash aggregation that starts before the shuffle.
    """
    key = F.expr(
        f"cast(unix_date(LSTAVLDT) + {_DAY_OFFSET} as decimal(7, 0)) * {_DAY_UNIT}BD"
        f" + coalesce(cast(seq as decimal(20, 0)) + {_SEQ_OFFSET}BD, 0BD) * 10BD + event_nr"
    ).cast("decimal(38, 0)")
    best = events.where(F.col("LSTAVLDT").isNotNull()).groupBy(*KEYS).agg(F.max(key).alias("k")).select(
        *KEYS, F.struct(
            F.expr(f"date_from_unix_date(cast(k div {_DAY_UNIT}BD as int) - {_DAY_OFFSET})").alias("LSTAVLDT"),
            F.expr(f"case when k % {_DAY_UNIT}BD >= 10 then (k % {_DAY_UNIT}BD - k % 10BD - {_SEQ_OFFSET * 10}BD) div 10BD end").alias("seq"),
            F.expr("cast(k % 10BD as int)").alias("event_nr"),
        ).alias("b"),
    )
    source = F.create_map(*[x for k, v in ALIVE_SOURCES.items() for x in (F.lit(k), F.lit(v))])
    return best.select(
        *KEYS, F.col("b.LSTAVLDT").alias("LSTAVLDT"),
        F.try_element_at(source, F.col("b.event_nr")).alias("LSTAVLSRC"),
        F.col("b.seq").alias("LSTAVLSEQ"),
    )


def last_known_alive(dm: DataFrame, vs: DataFrame, ae: DataFrame, ds: DataFrame) -> DataFrame:
    """Each subject's last known alive date and the record it came from."""
    best = last_alive_per_subject(alive_events(vs, ae, ds))
    return subjects(dm).select(*KEYS).join(best, KEYS, "left")


def build_adsl(
    dm: DataFrame, ex: DataFrame, vs: DataFrame, ae: DataFrame, ds: DataFrame,
    corrected: bool = False,
) -> DataFrame:
    """The subject-level table: age band, ITT flag, treatment period, last alive.

    ``corrected`` closes the last dose, compares the screen-failure arm on
    normalised text and counts the treatment end as a last-alive candidate.
    """
    base = blanks_to_null(subjects(dm))
    label, number = age_group_columns(F.col("AGE"))
    ext = dose_extremes(ex, closed_last=corrected)
    alive = last_alive_per_subject(alive_events(vs, ae, ds)).select(*KEYS, "LSTAVLDT")
    adsl = (
        base.select(*KEYS, label.alias("AGEGR9"), number.alias("AGEGR9N"),
                    itt_flag(F.col("ARM"), corrected).alias("ITTFL"))
        .join(ext, KEYS, "left")
        .join(alive, KEYS, "left")
        .select(
            *KEYS, "AGEGR9", "AGEGR9N",
            F.col("first.EXSTDTM").alias("TRTSDTM"), F.col("first.EXSTTMF").alias("TRTSTMF"),
            "ITTFL", F.col("last.EXENDTM").alias("TRTEDTM"), "LSTAVLDT",
        )
    )
    if corrected:
        # The treatment end's date joins the candidates; folded in after the
        # join so the subject branch is computed once.
        end_date = F.to_date(F.substring("TRTEDTM", 1, 10))
        adsl = adsl.withColumn(
            "LSTAVLDT",
            F.when(F.col("LSTAVLDT").isNull(), end_date)
            .when(end_date.isNull(), F.col("LSTAVLDT"))
            .otherwise(F.greatest("LSTAVLDT", end_date)),
        )
    return adsl.select(*ADSL_COLUMNS)


def reference_dates(ds: DataFrame, decode: str = "RANDOMIZED") -> DataFrame:
    """Earliest date of the given disposition decode per subject: RFSTDT."""
    d = iso_to_date(F.col("DSSTDTC"))
    return (
        ds.where((F.col("DSDECOD") == decode) & d.isNotNull())
        .groupBy(*KEYS)
        .agg(F.min(d).alias("RFSTDT"))
    )


def ae_study_day(ae: DataFrame, dm: DataFrame) -> DataFrame:
    """Study day of each adverse-event start from the subject's reference start."""
    ref = subjects(dm).select(*KEYS, iso_to_date(F.col("RFSTDTC")).alias("_ref"))
    return ae.join(ref, KEYS, "left").select(
        *KEYS, "AESEQ", "AESTDTC",
        study_day(iso_to_date(F.col("AESTDTC")), F.col("_ref")).cast("int").alias("AESTDY"),
    )


def resequence(ae: DataFrame) -> DataFrame:
    """Renumber each subject's events 1..n by start text (nulls last), then AESEQ."""
    rows = ae.select(*KEYS, "AESEQ", "AESTDTC")
    out = sequence_within(rows, KEYS, [F.asc_nulls_last("AESTDTC"), F.asc("AESEQ")], seq_name="NEWSEQ")
    return out.select(*KEYS, "NEWSEQ", "AESEQ", "AESTDTC")
