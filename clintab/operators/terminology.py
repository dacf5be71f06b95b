"""Controlled-terminology lookups built from a codelist table.

A codelist (one ``codelist_code`` of the terminology table) is metadata whose
size is bounded by the terminology itself (tens to a few thousand terms), so
lookups derived from one codelist are broadcast to the data they decode.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clintab.functions.text import normalize_text


def spellings(
    study_ct: DataFrame,
    codelist_code: str | None = None,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Every collected value and synonym as a spelling of its row's term.

    Columns: codelist_code, spelling, term_value, term_code, priority (0 for a
    collected value, 1 for a synonym).  Null spellings are dropped.
    """
    ct = study_ct
    if codelist_code is not None:
        ct = ct.where(F.col("codelist_code") == codelist_code)
    norm = normalize or (lambda c: c)
    stacked = ct.select(
        "codelist_code",
        "term_value",
        "term_code",
        F.explode(
            F.array(
                F.struct(norm(F.col("collected_value")).alias("spelling"), F.lit(0).alias("priority")),
                F.struct(norm(F.col("term_synonyms")).alias("spelling"), F.lit(1).alias("priority")),
            )
        ).alias("s"),
    )
    return stacked.select(
        "codelist_code", "s.spelling", "term_value", "term_code", "s.priority"
    ).where(F.col("spelling").isNotNull())


def codelist_lookup(
    study_ct: DataFrame,
    codelist_code: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """One row per distinct spelling of one codelist: spelling, term_value, term_code.

    When a spelling belongs to several rows, a collected value beats a synonym,
    then the smallest term_code wins, so joining the lookup never multiplies rows.
    """
    s = spellings(study_ct, codelist_code, normalize)
    best = s.groupBy("spelling").agg(
        F.min(F.struct("priority", "term_code", "term_value")).alias("b")
    )
    return best.select("spelling", "b.term_value", "b.term_code")


def map_to_terms(
    df: DataFrame, value_col: str, lookup: DataFrame, out_col: str, matched_col: str | None = None
) -> DataFrame:
    """Decode ``value_col`` through a lookup; unmatched values pass through."""
    lk = F.broadcast(
        lookup.select(F.col("spelling").alias("_spelling"), F.col("term_value").alias("_term"))
    )
    joined = df.join(lk, F.col(value_col) == F.col("_spelling"), "left")
    out = joined.withColumn(out_col, F.coalesce(F.col("_term"), F.col(value_col)))
    if matched_col:
        out = out.withColumn(matched_col, F.col("_spelling").isNotNull())
    return out.drop("_spelling", "_term")


def standard_terms(study_ct: DataFrame, codelist_code: str, normalized: bool = True) -> DataFrame:
    """Distinct standard terms of one codelist, optionally normalised: column ``term``."""
    ct = study_ct.where(F.col("codelist_code") == codelist_code)
    term = normalize_text(F.col("term_value")) if normalized else F.col("term_value")
    return ct.select(term.alias("term")).where(F.col("term").isNotNull()).distinct()


def codelist_conflicts(study_ct: DataFrame) -> DataFrame:
    """Spellings that map to two or more distinct terms within one codelist."""
    s = spellings(study_ct)
    return (
        s.groupBy("codelist_code", "spelling")
        .agg(F.count_distinct("term_value").alias("N_TERMS"))
        .where(F.col("N_TERMS") >= 2)
    )
