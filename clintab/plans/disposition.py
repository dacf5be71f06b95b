"""Standard disposition table (DS) from raw disposition form entries.

Plan shape: row-level columns (identifiers, term and decode fallbacks,
category, ISO dates, visit-label parsing) are plain projections; the codelist
decode is a broadcast join to a one-row-per-spelling lookup of one codelist.
Sequence numbers, the running visit counter, the reference date and each
subject's set of distinct weeks all come from windows over the subject, in one
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clintab.functions.dates import iso_to_date as iso_date
from clintab.functions.dates import raw_to_iso8601, study_day
from clintab.functions.text import blank_to_null, is_missing, normalize_text, paste
from clintab.operators.records import sequence_within
from clintab.operators.terminology import codelist_lookup, map_to_terms, standard_terms

DISPOSITION_CODELIST = "C90021"
DOMAIN = "DS"
SUBJECT_PREFIX = "01-"
RANDOMIZED = "RANDOMIZED"
DS_COLUMNS = [
    "STUDYID", "DOMAIN", "USUBJID", "DSSEQ", "DSTERM", "DSDECOD", "DSCAT",
    "VISITNUM", "VISIT", "DSDTC", "DSSTDTC", "DSSTDY",
]
# A week visit label: WEEK, optional white space, then a digit.
WEEK_LABEL = r"^WEEK\s*\d"


def subject_id(patnum: Column) -> Column:
    """Unique subject id: the prefix and the patient number (null prints NA)."""
    return paste(SUBJECT_PREFIX, patnum)


def identifiers(raw: DataFrame) -> DataFrame:
    """row_id with STUDYID, DOMAIN, USUBJID and VISIT (label unchanged)."""
    return raw.select(
        "row_id", F.col("STUDY").alias("STUDYID"), F.lit(DOMAIN).alias("DOMAIN"),
        subject_id(F.col("PATNUM")).alias("USUBJID"), F.col("INSTANCE").alias("VISIT"),
    )


def other_specified(othersp: Column, corrected: bool = False) -> Column:
    """Whether the other-specify text may replace a missing value.

    As written it is usable unless null or ''; ``corrected`` also rejects 'NA'.
    """
    return ~is_missing(othersp, "NA") if corrected else ~is_missing(othersp)


def term_column(raw: DataFrame, corrected: bool = False) -> Column:
    """DSTERM: the upper-cased reported term, or the other-specify text when
    the term is null, '' or 'NA' and that text is usable.  Not trimmed."""
    missing = is_missing(F.col("IT_DSTERM"), "NA")
    use_other = missing & other_specified(F.col("OTHERSP"), corrected)
    return F.upper(F.when(use_other, F.col("OTHERSP")).otherwise(F.col("IT_DSTERM")))


def decode_value(col: Column) -> Column:
    """Normalised collected decode; '' and white space alone become null."""
    return blank_to_null(normalize_text(col))


def coded_decodes(raw: DataFrame, study_ct: DataFrame, corrected: bool = False) -> DataFrame:
    """raw with ``_v`` (normalised decode) and ``_coded`` (codelist decode of _v).

    As written, only values already equal to a standard term of the codelist
    reach the exact-spelling lookup; ``corrected`` decodes every value through
    spellings normalised the same way.
    """
    df = raw.withColumn("_v", decode_value(F.col("IT_DSDECOD")))
    if corrected:
        lookup = codelist_lookup(study_ct, DISPOSITION_CODELIST, normalize_text)
        return map_to_terms(df, "_v", lookup, "_coded")
    lookup = codelist_lookup(study_ct, DISPOSITION_CODELIST)
    terms = F.broadcast(
        standard_terms(study_ct, DISPOSITION_CODELIST).withColumnRenamed("term", "_term_present")
    )
    df = df.join(terms, F.col("_v") == F.col("_term_present"), "left")
    mapped = map_to_terms(df, "_v", lookup, "_mapped")
    return mapped.withColumn(
        "_coded", F.when(F.col("_term_present").isNotNull(), F.col("_mapped")).otherwise(F.col("_v"))
    ).drop("_term_present", "_mapped")


def decode_column(corrected: bool = False) -> Column:
    """DSDECOD from ``_coded``: the other-specify text when the decode is null
    or 'NA' and that text is usable."""
    fallback = (F.col("_coded").isNull() | (F.col("_coded") == "NA")) & other_specified(
        F.col("OTHERSP"), corrected
    )
    return F.when(fallback, F.upper(F.col("OTHERSP"))).otherwise(F.col("_coded"))


def category_column(decode: Column, corrected: bool = False) -> Column:
    """DSCAT: other event when other-specify text is present, protocol
    milestone when randomized, else disposition event.

    As written '' counts as present and 'NA' as absent; ``corrected`` treats
    null, '' and 'NA' all as absent.
    """
    othersp = F.col("OTHERSP")
    present = (
        ~is_missing(othersp, "NA") if corrected
        else F.coalesce(othersp.isNotNull() & (othersp != "NA"), F.lit(False))
    )
    return (
        F.when(present, "OTHER EVENT")
        .when(F.coalesce(decode == RANDOMIZED, F.lit(False)), "PROTOCOL MILESTONE")
        .otherwise("DISPOSITION EVENT")
    )


def visit_label(instance: Column) -> Column:
    """Normalised visit label L."""
    return normalize_text(instance)


def week_number(label: Column) -> Column:
    """First digit run of a week label, else null."""
    is_week = F.coalesce(label.rlike(WEEK_LABEL), F.lit(False))
    return F.when(is_week, F.regexp_extract(label, r"\d+", 0).try_cast("int"))


def with_row_columns(raw: DataFrame, study_ct: DataFrame, corrected: bool = False) -> DataFrame:
    """All per-entry columns of the DS table, before the per-subject steps."""
    df = coded_decodes(raw, study_ct, corrected)
    return df.select(
        "row_id",
        F.col("STUDY").alias("STUDYID"),
        F.lit(DOMAIN).alias("DOMAIN"),
        subject_id(F.col("PATNUM")).alias("USUBJID"),
        term_column(df, corrected).alias("DSTERM"),
        decode_column(corrected).alias("DSDECOD"),
        F.col("INSTANCE").alias("VISIT"),
        raw_to_iso8601(F.col("DSDTCOL"), F.col("DSTMCOL")).alias("DSDTC"),
        raw_to_iso8601(F.col("IT_DSSTDAT")).alias("DSSTDTC"),
        "OTHERSP",
        visit_label(F.col("INSTANCE")).alias("_L"),
    ).withColumn("DSCAT", category_column(F.col("DSDECOD"), corrected)).withColumn(
        "_week", week_number(F.col("_L"))
    ).drop("OTHERSP")


def sequence_order() -> list[Column]:
    """Each subject's entries by DSSTDTC text (nulls last), then row_id."""
    return [F.asc_nulls_last("DSSTDTC"), F.asc("row_id")]


def _labels(L: Column) -> dict[str, Column]:
    return {
        "screening": L.startswith("SCREENING"),
        "baseline": L == "BASELINE",
        "unscheduled": L.startswith("UNSCHEDULED"),
    }


def counter_flag(corrected: bool = False) -> Column:
    """Rows the running visit counter counts.

    As written: every entry whose label does not start with SCREENING (null
    for a null label, which nulls the counter from there on).  Corrected: only
    non-null labels that meet none of the screening, baseline, week and
    unscheduled rules.
    """
    L = F.col("_L")
    lab = _labels(L)
    if not corrected:
        return ~lab["screening"]
    planned = (
        F.coalesce(lab["screening"], F.lit(False)) | F.coalesce(lab["baseline"], F.lit(False))
        | F.col("_week").isNotNull() | F.coalesce(lab["unscheduled"], F.lit(False))
    )
    return L.isNotNull() & ~planned


def week_set() -> Column:
    """Per-subject aggregate: the subject's distinct week numbers.

    Bounded by the visit calendar, not by the number of entries.
    """
    return F.collect_set("_week")


def week_columns(weeks: Column) -> dict[str, Column]:
    """_week_rank (dense rank of the row's week, smallest 1; null without a
    week) and _n_weeks (number of distinct weeks) from the subject's week set."""
    week = F.col("_week")
    smaller = F.size(F.filter(weeks, lambda x: x < week))
    return {
        "_week_rank": F.when(week.isNotNull(), smaller + 1),
        "_n_weeks": F.coalesce(F.size(weeks), F.lit(0)),
    }


def with_week_ranks(rows: DataFrame) -> DataFrame:
    """Add _week_rank and _n_weeks via a per-subject aggregation joined back."""
    sets = rows.groupBy(F.col("USUBJID").alias("_wu")).agg(week_set().alias("_weeks"))
    out = rows.join(sets, F.col("USUBJID") == F.col("_wu"), "left")
    return out.withColumns(week_columns(F.col("_weeks"))).drop("_wu", "_weeks")


def visit_number_column(corrected: bool = False) -> Column:
    """VISITNUM from the label, week rank, week count and running counter _c."""
    L = F.col("_L")
    lab = _labels(L)
    number = (
        F.when(lab["screening"], 0).when(lab["baseline"], 1)
        .when(F.col("_week").isNotNull(), 1 + F.col("_week_rank"))
        .when(lab["unscheduled"], 99)
    )
    if corrected:
        number = number.when(L.isNull(), F.lit(None))
    return number.otherwise(1 + F.col("_n_weeks") + F.col("_c")).cast("int")


def sequenced(
    rows: DataFrame, corrected: bool = False, per_key: dict | None = None,
) -> DataFrame:
    """rows with DSSEQ and the running visit counter _c."""
    return sequence_within(
        rows, ["USUBJID"], sequence_order(), seq_name="DSSEQ",
        counts={"_c": counter_flag(corrected)},
        propagate_null=() if corrected else ("_c",),
        per_key=per_key,
    )


def build_ds(
    ds_raw: DataFrame, study_ct: DataFrame, corrected: bool = False,
) -> DataFrame:
    """The 12-column DS table, one row per raw entry (double entries included).

    ``corrected`` decodes through the whole codelist, treats 'NA' other-specify
    text as missing everywhere and counts only unplanned visits.
    """
    return with_subject_columns(with_row_columns(ds_raw, study_ct, corrected), corrected)


def with_subject_columns(rows: DataFrame, corrected: bool = False) -> DataFrame:
    """The DS table from its per-entry columns, which must hold whole subjects."""
    start = F.col("DSSTDTC").try_cast("date")
    reference = F.min(F.when(F.col("DSDECOD") == RANDOMIZED, start))
    seq = sequenced(
        rows, corrected, per_key={"_ref": reference, "_weeks": week_set()}
    )
    out = seq.withColumns(week_columns(F.col("_weeks"))).select(
        "*",
        study_day(start, F.col("_ref")).cast("int").alias("DSSTDY"),
        visit_number_column(corrected).alias("VISITNUM"),
    )
    return out.select("row_id", *DS_COLUMNS)


# Pieces of the build, each one row per raw entry.

def raw_dates(ds_raw: DataFrame) -> DataFrame:
    return ds_raw.select(
        "row_id",
        raw_to_iso8601(F.col("DSDTCOL"), F.col("DSTMCOL")).alias("DSDTC"),
        raw_to_iso8601(F.col("IT_DSSTDAT")).alias("DSSTDTC"),
    )


def term_fallback(ds_raw: DataFrame) -> DataFrame:
    return ds_raw.select("row_id", term_column(ds_raw).alias("DSTERM"))


def decode_fallback(ds_raw: DataFrame, study_ct: DataFrame, corrected: bool = False) -> DataFrame:
    return coded_decodes(ds_raw, study_ct, corrected).select(
        "row_id", decode_column(corrected).alias("DSDECOD")
    )


def disposition_category(ds_raw: DataFrame, study_ct: DataFrame) -> DataFrame:
    return coded_decodes(ds_raw, study_ct).select(
        "row_id", category_column(decode_column()).alias("DSCAT")
    )


def _subject_rows(ds_raw: DataFrame) -> DataFrame:
    return ds_raw.select(
        "row_id", subject_id(F.col("PATNUM")).alias("USUBJID"),
        raw_to_iso8601(F.col("IT_DSSTDAT")).alias("DSSTDTC"),
        visit_label(F.col("INSTANCE")).alias("_L"),
    ).withColumn("_week", week_number(F.col("_L")))


def visit_numbers(ds_raw: DataFrame, corrected: bool = False) -> DataFrame:
    rows = sequenced(_subject_rows(ds_raw), corrected, per_key={"_weeks": week_set()})
    rows = rows.withColumns(week_columns(F.col("_weeks")))
    return rows.select("row_id", "USUBJID", visit_number_column(corrected).alias("VISITNUM"))


def week_ranks(ds_raw: DataFrame) -> DataFrame:
    """Per entry: week number, its dense rank among the subject's weeks, and
    the subject's number of distinct weeks."""
    rows = with_week_ranks(_subject_rows(ds_raw))
    return rows.select(
        "row_id", "USUBJID", F.col("_week").alias("week"),
        F.col("_week_rank").cast("int").alias("week_rank"), F.col("_n_weeks").cast("int").alias("week_max"),
    )


def subject_week_max(ds_raw: DataFrame) -> DataFrame:
    """Per subject: distinct weeks and the highest scheduled visit number.

    An aggregation, so partially combined before the shuffle.
    """
    rows = _subject_rows(ds_raw)
    return rows.groupBy("USUBJID").agg(
        F.count_distinct("_week").cast("bigint").alias("N_WEEKS")
    ).withColumn("MAXSCHED", (F.col("N_WEEKS") + 1).cast("bigint"))


def running_visit_count(ds_raw: DataFrame) -> DataFrame:
    rows = sequenced(_subject_rows(ds_raw))
    return rows.select("row_id", "USUBJID", "DSSEQ", F.col("_c").cast("bigint").alias("OTHER_N"))


def visit_week_parse(ds_raw: DataFrame) -> DataFrame:
    labels = ds_raw.select("INSTANCE").where(F.col("INSTANCE").isNotNull()).distinct()
    L = visit_label(F.col("INSTANCE"))
    return labels.select(
        "INSTANCE", L.alias("L"),
        F.coalesce(L.rlike(WEEK_LABEL), F.lit(False)).alias("is_week"),
        week_number(L).alias("week"),
    )


def normalized_decodes(ds_raw: DataFrame) -> DataFrame:
    values = ds_raw.select(F.col("IT_DSDECOD").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return values.select("raw", normalize_text(F.col("raw")).alias("norm"))


def codelist_terms_present(ds_raw: DataFrame, study_ct: DataFrame) -> DataFrame:
    """Distinct normalised decodes that equal a normalised standard term."""
    values = ds_raw.select(decode_value(F.col("IT_DSDECOD")).alias("DSDECOD1")).where(
        F.col("DSDECOD1").isNotNull()
    ).distinct()
    terms = F.broadcast(standard_terms(study_ct, DISPOSITION_CODELIST))
    return values.join(terms, F.col("DSDECOD1") == F.col("term"), "left_semi")


def map_codelist(ds_raw: DataFrame, study_ct: DataFrame) -> DataFrame:
    """Every distinct normalised decode with its term through exact spellings."""
    values = ds_raw.select(decode_value(F.col("IT_DSDECOD")).alias("v")).where(
        F.col("v").isNotNull()
    ).distinct()
    lookup = codelist_lookup(study_ct, DISPOSITION_CODELIST)
    return map_to_terms(values, "v", lookup, "DSDECOD_CODED", "matched")


#: Entries are numbered in blocks of so many consecutive row_ids.
NUMBER_BLOCK = 1 << 17


def lineage_ids(ds_raw: DataFrame, source: str = "ds_raw") -> DataFrame:
    """Dense record number 1..n in row_id order, source name and patient number.

    An entry's number is its place in its block of row_ids plus the entries in
    the blocks before; only the block sizes, one small row each, are summed in
    one place.
    """
    block = F.floor(F.col("row_id") / NUMBER_BLOCK)
    before = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ds_raw.groupBy(block.alias("_of")).agg(F.count("*").alias("_size")).select(
        "_of", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    place = F.row_number().over(Window.partitionBy("_block").orderBy("row_id"))
    numbered = ds_raw.withColumn("_block", block).withColumn("_place", place)
    return numbered.join(offsets, F.col("_block").eqNullSafe(F.col("_of"))).select(
        "row_id", (F.col("_offset") + F.col("_place")).alias("oak_id"), F.lit(source).alias("raw_source"),
        F.col("PATNUM").alias("patient_number"), *[c for c in ds_raw.columns if c not in ("row_id",)]
    )


def map_raw_column(ds_raw: DataFrame, raw_col: str = "IT_DSTERM", target: str = "DSTERM") -> DataFrame:
    """A raw column copied to its standard name with the lineage keys."""
    return lineage_ids(ds_raw).select(
        "row_id", "oak_id", "raw_source", "patient_number", F.col(raw_col).alias(target)
    )


def attach_raw_columns(
    mapped: DataFrame, lineage: DataFrame,
    columns: tuple[str, ...] = ("STUDY", "PATNUM", "INSTANCE", "OTHERSP"),
) -> DataFrame:
    """Copy raw columns onto mapped rows through the lineage key oak_id.

    A keyed left join, so the result never depends on partitioning or row
    order; rows whose oak_id matches no entry keep nulls.
    """
    right = lineage.select("oak_id", *columns)
    return mapped.join(right, "oak_id", "left")


DISPOSITION_EVENT = "DISPOSITION EVENT"
TOTAL_ARM = "Total"


def disposition_summary(ds: DataFrame, adsl: DataFrame, arm: str = "TRT01P") -> DataFrame:
    """Subjects per planned arm by their final disposition event.

    A subject's final event is its last disposition-event record of the
    tabulated DS table by start date (undated first), then sequence; it is
    picked with a max over a struct, aggregated partially before the shuffle.
    Every subject of the subject table counts once, in its arm and in
    'Total'; subjects without a disposition event fall in the null decode
    group, and a null arm is its own group.  pct = 100 n / total_n.
    """
    keys = ["STUDYID", "USUBJID"]
    events = ds.where(F.col("DSCAT") == DISPOSITION_EVENT).select(
        *keys, F.struct(iso_date(F.col("DSSTDTC")).alias("d"), "DSSEQ", "DSDECOD").alias("_e")
    )
    final = events.groupBy(*keys).agg(F.max("_e").alias("_f"))
    subjects = adsl.select(*keys, F.col(arm).alias("arm")).dropDuplicates(keys)
    per_subject = subjects.join(final, keys, "left").select(
        "USUBJID", F.explode(F.array(F.col("arm"), F.lit(TOTAL_ARM))).alias("arm"),
        F.col("_f.DSDECOD").alias("DSDECOD"),
    )
    counts = per_subject.groupBy("arm", "DSDECOD").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("arm"))
    return counts.select("arm", "DSDECOD", "n", total.alias("total_n"),
                         (F.lit(100.0) * F.col("n") / total).alias("pct"))
