"""Reusable DuckDB expression snippets for the SQL statements of the jobs."""

from __future__ import annotations

# Same character class as clintab.functions.text.WHITE_SPACE.
WS = r"[\t\n\x0B\f\r\x{0085}\pZ]"
ISO_DT = r"(\d{4}-\d{2}-\d{2})(T([01]\d|2[0-3])(:([0-5]\d)(:([0-5]\d))?)?)?"


def norm(x: str) -> str:
    """Trimmed, inner white space made one space, upper-cased."""
    return f"upper(regexp_replace(regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g'), '{WS}+', ' ', 'g'))"


def cal(x: str) -> str:
    """yyyy-mm-dd text to a date, null when impossible."""
    return f"CAST(try_strptime({x}, '%Y-%m-%d') AS DATE)"


def iso_date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{ISO_DT}') THEN {cal(f'substr({x}, 1, 10)')} END"


def complete_date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN {cal(x)} END"


def is_complete(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}'), false)"


def impute(x: str, mode: str) -> str:
    """Imputed datetime text of nullif(x, '')."""
    v = f"nullif({x}, '')"
    fill = ("00", "00", "00") if mode == "first" else ("23", "59", "59")
    ok = f"(regexp_full_match({v}, '{ISO_DT}') AND {cal(f'substr({v}, 1, 10)')} IS NOT NULL)"

    def part(g: int, d: str) -> str:
        return f"coalesce(nullif(regexp_extract({v}, '{ISO_DT}', {g}), ''), '{d}')"

    return (
        f"CASE WHEN {ok} THEN substr({v}, 1, 10) || 'T' || {part(3, fill[0])} || ':' || "
        f"{part(5, fill[1])} || ':' || {part(7, fill[2])} END"
    )


def impute_flag(x: str, ignore_seconds: bool) -> str:
    v = f"nullif({x}, '')"
    ok = f"(regexp_full_match({v}, '{ISO_DT}') AND {cal(f'substr({v}, 1, 10)')} IS NOT NULL)"

    def g(i: int) -> str:
        return f"regexp_extract({v}, '{ISO_DT}', {i})"

    sec = "" if ignore_seconds else f" WHEN {g(7)} = '' THEN 'S'"
    return f"CASE WHEN {ok} THEN CASE WHEN {g(3)} = '' THEN 'H' WHEN {g(5)} = '' THEN 'M'{sec} END END"


MDY = r"(\d{1,2})-(\d{1,2})-(\d{4}|\d{2})"
HM = r"(\d{1,2}):(\d{2})"


def raw_date(x: str) -> str:
    """Raw month-day-year text to ISO date text, null when invalid."""
    y = f"CAST(regexp_extract({x}, '{MDY}', 3) AS INTEGER)"
    year = (
        f"CASE WHEN length(regexp_extract({x}, '{MDY}', 3)) = 4 THEN {y} "
        f"WHEN {y} <= 68 THEN {y} + 2000 ELSE {y} + 1900 END"
    )
    text = (
        f"lpad(CAST({year} AS VARCHAR), 4, '0') || '-' || lpad(regexp_extract({x}, '{MDY}', 1), 2, '0') "
        f"|| '-' || lpad(regexp_extract({x}, '{MDY}', 2), 2, '0')"
    )
    return (
        f"CASE WHEN coalesce(regexp_full_match({x}, '{MDY}'), false) "
        f"THEN strftime(CAST(try_strptime({text}, '%Y-%m-%d') AS DATE), '%Y-%m-%d') END"
    )


def raw_time(x: str) -> str:
    """Raw H:MM or HH:MM text to HH:MM, null when invalid."""
    h = f"CAST(regexp_extract({x}, '{HM}', 1) AS INTEGER)"
    m = f"CAST(regexp_extract({x}, '{HM}', 2) AS INTEGER)"
    return (
        f"CASE WHEN coalesce(regexp_full_match({x}, '{HM}'), false) AND {h} <= 23 AND {m} <= 59 "
        f"THEN lpad(CAST({h} AS VARCHAR), 2, '0') || ':' || regexp_extract({x}, '{HM}', 2) END"
    )
