"""ISO 8601 dates as native column expressions.

Partial dates are never completed silently: text that is not a calendar date
gives null.  All patterns anchor with ``\\z`` so a trailing newline never
passes, and every parse goes through a ``try_`` function so bad values become
null under ANSI mode instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw form dates: month-day-year with one or two digit month and day and a
# two or four digit year.
RAW_MDY = r"^(\d{1,2})-(\d{1,2})-(\d{4}|\d{2})\z"
# Raw form times: H:MM or HH:MM, from 0:00 to 23:59.
RAW_HM = r"^([01]?\d|2[0-3]):[0-5]\d\z"
# Two-digit years up to this value are 20xx, the rest 19xx.
TWO_DIGIT_YEAR_PIVOT = 68

COMPLETE_DATE = r"^\d{4}-\d{2}-\d{2}\z"
# Dates without a day, or without day and month.
YEAR_MONTH = r"^\d{4}-(0[1-9]|1[0-2])\z"
YEAR = r"^\d{4}\z"
# Date, optionally followed by T and HH, HH:MM or HH:MM:SS in range.
ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2})(T([01]\d|2[0-3])(:([0-5]\d)(:([0-5]\d))?)?)?\z"


def _calendar_date(text: Column) -> Column:
    """Text already shaped YYYY-MM-DD to a date; impossible days give null.

    A plain cast, which parses without a formatter, is several times cheaper
    than a pattern parse; callers check the shape first, since a cast alone
    would also accept partial forms such as '2021-03'.
    """
    return text.try_cast("date")


def raw_mdy_to_iso(col: Column) -> Column:
    """Raw month-day-year text to ISO YYYY-MM-DD text, or null when invalid."""
    month = F.substring_index(col, "-", 1)
    day = F.substring_index(F.substring_index(col, "-", 2), "-", -1)
    year = F.substring_index(col, "-", -1)
    century = F.when(F.length(year) == 4, "").when(year <= f"{TWO_DIGIT_YEAR_PIVOT:02d}", "20").otherwise("19")
    # The cast takes months and days of one digit and prints them with two.
    parsed = _calendar_date(F.concat(century, year, F.lit("-"), month, F.lit("-"), day))
    return F.when(col.rlike(RAW_MDY), parsed.cast("string"))


def raw_hm_to_iso(col: Column) -> Column:
    """Raw H:MM or HH:MM time to HH:MM text, or null when invalid."""
    return F.when(col.rlike(RAW_HM), F.lpad(col, 5, "0"))


def raw_to_iso8601(date_col: Column, time_col: Column | None = None) -> Column:
    """Raw date plus optional time to ISO 8601 text without imputation.

    A valid time adds ``THH:MM``; an invalid or missing time gives the date
    alone; an invalid date gives null whatever the time.
    """
    date = raw_mdy_to_iso(date_col)
    if time_col is None:
        return date
    time = F.concat(F.lit("T"), raw_hm_to_iso(time_col))
    return F.concat(date, F.coalesce(time, F.lit("")))


def is_complete_date(col: Column) -> Column:
    """Non-null text shaped exactly YYYY-MM-DD (no calendar check); never null."""
    return F.coalesce(col.rlike(COMPLETE_DATE), F.lit(False))


def iso_to_date(col: Column) -> Column:
    """Calendar date of YYYY-MM-DD text, alone or followed by T and a time.

    Partial, impossible, blank and null values give null.
    """
    ok = F.coalesce(col.rlike(ISO_DATETIME), F.lit(False))
    return F.when(ok, _calendar_date(F.substring(col, 1, 10)))


def earliest_day(col: Column) -> Column:
    """First day that ISO text allows: its date, or the start of its month or year.

    Any other text and null give null.
    """
    return (
        F.when(col.rlike(YEAR_MONTH), _calendar_date(F.concat(col, F.lit("-01"))))
        .when(col.rlike(YEAR), _calendar_date(F.concat(col, F.lit("-01-01"))))
        .otherwise(iso_to_date(col))
    )


def latest_day(col: Column) -> Column:
    """Last day that ISO text allows: its date, or the end of its month or year."""
    return (
        F.when(col.rlike(YEAR_MONTH), F.last_day(_calendar_date(F.concat(col, F.lit("-01")))))
        .when(col.rlike(YEAR), _calendar_date(F.concat(col, F.lit("-12-31"))))
        .otherwise(iso_to_date(col))
    )


def complete_date_value(col: Column) -> Column:
    """Date of text that is exactly YYYY-MM-DD and a calendar date, else null."""
    return F.when(is_complete_date(col), _calendar_date(col))


def impute_datetime(col: Column, mode: str = "first", ignore_seconds: bool = False):
    """Impute missing time parts of ISO text; returns ``(datetime_text, flag)``.

    The date must be complete and exist in the calendar, optionally followed
    by ``THH``, ``THH:MM`` or ``THH:MM:SS``; otherwise both are null.  Missing
    parts become 00 (``first``) or 23/59/59 (``last``).  The flag names the
    highest filled part: ``H``, ``M`` or ``S``; with ``ignore_seconds`` a
    filled second alone gives no flag.
    """
    if mode not in ("first", "last"):
        raise ValueError("mode must be 'first' or 'last'")
    value = F.nullif(col, F.lit(""))
    ok = F.coalesce(value.rlike(ISO_DATETIME), F.lit(False))
    date = _calendar_date(F.regexp_extract(value, ISO_DATETIME, 1))
    hour = F.nullif(F.regexp_extract(value, ISO_DATETIME, 3), F.lit(""))
    minute = F.nullif(F.regexp_extract(value, ISO_DATETIME, 5), F.lit(""))
    second = F.nullif(F.regexp_extract(value, ISO_DATETIME, 7), F.lit(""))
    fill = ("00", "00", "00") if mode == "first" else ("23", "59", "59")
    text = F.concat(
        F.date_format(date, "yyyy-MM-dd"),
        F.lit("T"),
        F.coalesce(hour, F.lit(fill[0])),
        F.lit(":"),
        F.coalesce(minute, F.lit(fill[1])),
        F.lit(":"),
        F.coalesce(second, F.lit(fill[2])),
    )
    valid = ok & date.isNotNull()
    flag = F.when(hour.isNull(), "H").when(minute.isNull(), "M")
    if not ignore_seconds:
        flag = flag.when(second.isNull(), "S")
    return F.when(valid, text), F.when(valid, flag)


def study_day(target: Column, reference: Column) -> Column:
    """Days from the reference date, which is day 1; there is no day 0."""
    d = F.datediff(target, reference)
    return F.when(d >= 0, d + 1).otherwise(d)


def dtc_shape(col: Column) -> Column:
    """Shape of an ISO 8601 value: null, blank, year, year_month, date, hour,
    minute, second or invalid (out-of-range parts or surrounding text)."""
    month = r"(0[1-9]|1[0-2])"
    hh, mm = r"([01]\d|2[0-3])", r"([0-5]\d)"
    date_ok = _calendar_date(F.substring(col, 1, 10)).isNotNull()
    return (
        F.when(col.isNull(), "null")
        .when(col == "", "blank")
        .when(col.rlike(r"^\d{4}\z"), "year")
        .when(col.rlike(rf"^\d{{4}}-{month}\z"), "year_month")
        .when(col.rlike(r"^\d{4}-\d{2}-\d{2}\z") & date_ok, "date")
        .when(col.rlike(rf"^\d{{4}}-\d{{2}}-\d{{2}}T{hh}\z") & date_ok, "hour")
        .when(col.rlike(rf"^\d{{4}}-\d{{2}}-\d{{2}}T{hh}:{mm}\z") & date_ok, "minute")
        .when(col.rlike(rf"^\d{{4}}-\d{{2}}-\d{{2}}T{hh}:{mm}:{mm}\z") & date_ok, "second")
        .otherwise("invalid")
    )
