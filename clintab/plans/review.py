"""Checks and cuts of whole sets of tables before and after analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clintab.functions.dates import earliest_day, iso_to_date
from clintab.operators.records import join_facts
from clintab.plans.subject_level import KEYS

CONSENT, DEATH = "INFORMED CONSENT OBTAINED", "DEATH"
#: Column that dates a record of each tabulation table.
DATED = {"dm": "DMDTC", "ex": "EXSTDTC", "vs": "VSDTC", "ae": "AESTDTC", "ds": "DSSTDTC"}


def _records(df: DataFrame, domain: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Keys, dates and domain of a table's records, in one shape for all tables."""
    day = lambda c: iso_to_date(F.col(c)) if c else F.lit(None).cast("date")
    return df.select(F.lit(domain).alias("DOMAIN"), *KEYS, F.col(f"{domain}SEQ").cast("bigint").alias("SEQ"), day(start).alias("start"), day(end).alias("end"))


def overlapping_doses(ex: DataFrame) -> DataFrame:
    """Exposure records that share a day with another record of the subject.

    Sorted by start, a record overlaps an earlier one if the latest end so far
    reaches it, and a later one if it reaches the next start.  Records without
    both dates, or that end before they start, cover no day.
    """
    doses = _records(ex, "EX", "EXSTDTC", "EXENDTC").where(F.col("start") <= F.col("end")).dropDuplicates([*KEYS, "SEQ"])
    ordered = Window.partitionBy(*KEYS).orderBy("start", "SEQ")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("start")
    reaches = F.lead("start").over(ordered) <= F.col("end")
    return doses.withColumn("shared", F.coalesce(reached, F.lit(False)) | F.coalesce(reaches, F.lit(False))).where("shared").drop("shared")


def conformance_report(dm: DataFrame, ex: DataFrame, vs: DataFrame, ae: DataFrame, ds: DataFrame) -> DataFrame:
    """Every record of ex, vs, ae and ds that breaks a rule: RULE, DOMAIN, STUDYID, USUBJID, SEQ.

    NO_SUBJECT: the subject isn't in ``dm``.  END_BEFORE_START: dates in the
    wrong order.  BEFORE_CONSENT, AFTER_DEATH: dated before the subject's first
    consent or after its death.  DOSE_OVERLAP: doses that share a day.  Missing
    and partial dates break no rule, and repeated records count once.
    """
    records = _records(ex, "EX", "EXSTDTC", "EXENDTC").union(_records(vs, "VS", "VSDTC")).union(_records(ae, "AE", "AESTDTC", "AEENDTC")).union(_records(ds, "DS"))
    day = iso_to_date(F.col("DSSTDTC"))
    first = lambda decode: F.min(F.when(F.col("DSDECOD") == decode, day))
    limits = ds.where(F.col("DSDECOD").isin(CONSENT, DEATH)).groupBy(*KEYS).agg(first(CONSENT).alias("consent"), first(DEATH).alias("death"))
    about = dm.select(*KEYS).distinct().withColumn("known", F.lit(True)).join(limits, KEYS, "full")
    # One row per subject, so records are only matched, and a subject with many of them can be split over tasks.
    rules = {
        "NO_SUBJECT": F.col("known").isNull(),
        "END_BEFORE_START": F.col("end") < F.col("start"),
        "BEFORE_CONSENT": F.col("start") < F.col("consent"),
        "AFTER_DEATH": F.col("start") > F.col("death"),
    }
    broken = F.array_compact(F.array(*[F.when(test, F.lit(rule)) for rule, test in rules.items()]))
    columns = ["RULE", "DOMAIN", *KEYS, "SEQ"]
    found = records.join(about, KEYS, "left").select(F.explode(broken).alias("RULE"), "DOMAIN", *KEYS, "SEQ").distinct()
    return found.select(*columns).union(overlapping_doses(ex).withColumn("RULE", F.lit("DOSE_OVERLAP")).select(*columns))


def cut_tables(tables: dict[str, DataFrame], cutoff: date) -> dict[str, DataFrame]:
    """The tabulation tables as they stood at ``cutoff``.

    Subjects enrolled later go, with all their records, and so do later records
    of the others.  A partial date counts as the earliest day it allows, and
    records without a date stay.  Kept rows are unchanged, repeats included, so
    cutting again at the same date changes nothing.
    """
    in_time = lambda name: F.coalesce(earliest_day(F.col(DATED[name])) <= F.lit(cutoff), F.lit(True))
    dm = tables["dm"].where(in_time("dm"))
    kept = dm.select(*KEYS).distinct()
    return {name: dm if name == "dm" else df.where(in_time(name)).join(kept, KEYS, "left_semi").select(*df.columns) for name, df in tables.items()}


def cut_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows before and after a cut and subjects left, per table and study."""
    out = None
    for name, df in before.items():
        rows = df.groupBy("STUDYID").agg(F.count("*").alias("N_ROWS"))
        left = after[name].groupBy("STUDYID").agg(F.count("*").alias("N_KEPT"), F.count_distinct("USUBJID").alias("N_SUBJECTS"))
        number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
        part = rows.join(left, "STUDYID", "left").select(F.lit(name.upper()).alias("DOMAIN"), "STUDYID", "N_ROWS", number("N_KEPT"), number("N_SUBJECTS"))
        out = part if out is None else out.union(part)
    return out


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def compare_tables(base: DataFrame, compare: DataFrame, keys: list[str]) -> DataFrame:
    """Differences between two tables with one row per key, value by value.

    Returns the keys, COLUMN_NAME, BASE_VALUE and COMPARE_VALUE as text, one row
    for each column whose values differ; null equals null only.  A key that only
    one table holds gives one row for its last key column, null on the other
    side.  Columns are matched by name, and both tables must have the same ones.
    """
    if sorted(base.columns) != sorted(compare.columns):
        raise ValueError(f"columns differ: {sorted(set(base.columns) ^ set(compare.columns))}")
    values = [c for c in base.columns if c not in keys]
    packed = lambda df, side: df.select(*keys, F.struct(F.lit(True).alias("held"), *values).alias(side))
    both = packed(base, "base").join(packed(compare, "compare"), keys, "full")
    cell = lambda name, a, b: F.struct(F.lit(name).alias("COLUMN_NAME"), a.alias("BASE_VALUE"), b.alias("COMPARE_VALUE"))
    side = lambda name: F.when(F.col(name).isNotNull(), _text(keys[-1]))
    alone = F.col("base").isNull() | F.col("compare").isNull()
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"base.{c}").eqNullSafe(F.col(f"compare.{c}")), cell(c, _text(f"base.{c}"), _text(f"compare.{c}"))) for c in values
    ]))
    cells = F.when(alone, F.array(cell(keys[-1], side("base"), side("compare")))).otherwise(differing)
    return both.select(*keys, F.explode(cells).alias("cell")).select(*keys, "cell.*")


#: Columns that could tell who a subject is, besides USUBJID and the dates.
IDENTIFYING = ("SUBJID", "SITEID", "AETERM", "DSTERM")


def deidentify(tables: dict[str, DataFrame], secret: str, anchor: date) -> dict[str, DataFrame]:
    """The tabulation tables without anything that tells who their subjects are.

    SUBJECT, a hash of the secret, study and subject, replaces USUBJID.  Every
    date moves so that the subject's reference start (or, without one, its
    collection date in dm) falls on ``anchor``; days between two dates of a
    subject stay the same, and times and partial dates go.  Subjects without a
    reference have no dates.  Repeated records become one.
    """
    origin = F.coalesce(iso_to_date(F.col("RFSTDTC")), iso_to_date(F.col("DMDTC")))
    shifts = tables["dm"].dropDuplicates(KEYS).select(*KEYS, F.datediff(F.lit(anchor), origin).alias("shift"))
    subject = F.sha2(F.concat_ws("|", F.lit(secret), "STUDYID", "USUBJID"), 256).alias("SUBJECT")
    out = {}
    for name, df in tables.items():
        kept = [c for c in df.columns if c not in (*KEYS, *IDENTIFYING)]
        dated = df.select(*KEYS, *[iso_to_date(F.col(c)).alias(c) if c.endswith("DTC") else F.col(c) for c in kept])
        if name == "dm":
            known = dated.dropDuplicates(KEYS).join(shifts, KEYS, "left")
        else:
            known = join_facts(dated, shifts, KEYS, f"{name.upper()}SEQ", once=True)
        out[name] = known.select("STUDYID", subject, *[F.date_add(c, F.col("shift")).alias(c) if c.endswith("DTC") else F.col(c) for c in kept])
    return out


def shifted_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """Start and end date of every record of de-identified tables: DOMAIN, STUDYID, SUBJECT, SEQ, STARTDT, ENDDT."""
    out = None
    for name, df in tables.items():
        end = f"{name.upper()}ENDTC"
        part = df.select(
            F.lit(name.upper()).alias("DOMAIN"), "STUDYID", "SUBJECT", (F.lit(0) if name == "dm" else F.col(f"{name}SEQ")).cast("bigint").alias("SEQ"),
            F.col(DATED[name]).alias("STARTDT"), (F.col(end) if end in df.columns else F.lit(None).cast("date")).alias("ENDDT"),
        )
        out = part if out is None else out.union(part)
    return out
