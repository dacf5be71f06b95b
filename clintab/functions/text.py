"""Text helpers for collected free text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode white space: tab to carriage return, space, next line, no-break
# space and the other Unicode space separators, as one character class.
WHITE_SPACE = r"[\t\n\x0B\f\r\x{0085}\p{Z}]"


def squish(col: Column) -> Column:
    """Trim Unicode white space at both ends and make inner runs one space."""
    trimmed = F.regexp_replace(col, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return F.regexp_replace(trimmed, rf"{WHITE_SPACE}+", " ")


def normalize_text(col: Column) -> Column:
    """Squished and upper-cased with full Unicode case mapping; null stays null."""
    return F.upper(squish(col))


def blank_to_null(col: Column) -> Column:
    """Exactly '' becomes null; white space and other values stay."""
    return F.nullif(col, F.lit(""))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Turn '' into null in every string column, keeping column order and types."""
    return df.select(
        *[
            blank_to_null(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def paste(*parts: Column | str) -> Column:
    """Concatenate, printing a null part as 'NA' instead of nulling the result."""
    cols = [F.lit(p) if isinstance(p, str) else F.coalesce(p, F.lit("NA")) for p in parts]
    return F.concat(*cols)


def is_missing(col: Column, *also: str) -> Column:
    """True when null, '' or one of the extra sentinel texts; never null."""
    test = col.isNull() | (col == "")
    for value in also:
        test = test | (col == value)
    return F.coalesce(test, F.lit(True))
