"""Long text split for tabulation formats that limit the length of a value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that a value of the tabulation format can hold.
LONGEST = 200


def text_pieces(text: Column, longest: int = LONGEST) -> Column:
    """``text`` cut from the front into an array of pieces of at most ``longest`` characters.

    A piece ends before the last space (U+0020) that lets it fit, and that one
    space is dropped; text without such a space is cut at full length.  Text
    that fits is one piece, null gives null.
    """
    last, to_space, full = rf".{{1,{longest}}}\z", rf".{{1,{longest}}}(?= )", rf".{{{longest}}}"
    pieces = F.regexp_extract_all(text, F.lit(f"(?s)({last}|{to_space}|{full}) ?"), F.lit(1))
    return F.when(F.length(text) > longest, pieces).when(text.isNotNull(), F.array(text))


def split_terms(ds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The disposition table with DSTERM cut to its first piece, and the supplemental table with the others.

    A supplemental row names its record by DSSEQ and its place in the text by
    QNAM, so the pieces in order, joined by the spaces between them, give DSTERM.
    """
    cut = ds.withColumn("pieces", text_pieces(F.col("DSTERM")))
    more = cut.where(F.size("pieces") > 1).select("STUDYID", "USUBJID", "DSSEQ", F.posexplode("pieces").alias("at", "piece")).where(F.col("at") > 0)
    number = F.col("at").cast("string")
    supplemental = more.select(
        "STUDYID", F.lit("DS").alias("RDOMAIN"), "USUBJID", F.lit("DSSEQ").alias("IDVAR"), F.col("DSSEQ").cast("string").alias("IDVARVAL"),
        F.concat(F.lit("DSTERM"), number).alias("QNAM"), F.concat(F.lit("Reported Term, continued "), number).alias("QLABEL"), F.col("piece").alias("QVAL"),
    )
    return cut.withColumn("DSTERM", F.element_at("pieces", 1)).select(*ds.columns), supplemental
