"""The visit-number and sequence rules, restated in plain Python and compared
with the Spark build on generated raw entries."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clintab.plans import disposition as dsp

RAW = ("row_id bigint, STUDY string, PATNUM string, SITENM string, FORML string, INSTANCE string, "
       "IT_DSTERM string, IT_DSDECOD string, OTHERSP string, DSDTCOL string, DSTMCOL string, "
       "IT_DSSTDAT string, entered_at timestamp")
CT = "codelist_code string, term_code string, term_value string, collected_value string, term_preferred_term string, term_synonyms string"
WS = "[\t\n\x0b\f\r\x85\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000 ]"

# Made-up visit labels with odd spacing, case and blanks.
LABELS = [" screening 1", "Screening\t2", "Baseline", "BASELINE ", "Week 2", "week\u00a08", "WEEK26",
          "Week 2 ", "Unscheduled 1.1", "Retrieval", "End of Treatment", "", None]
DATES = ["01-05-2020", "1-5-2020", "02-30-2020", "03-01-20", None, "UN-UNK-2020"]


def _norm(text):
    if text is None:
        return None
    return re.sub(f"{WS}+", " ", re.sub(f"^{WS}+|{WS}+$", "", text)).upper()


def _iso(raw):
    m = re.fullmatch(r"(\d{1,2})-(\d{1,2})-(\d{4}|\d{2})", raw or "")
    if not m:
        return None
    mo, d, y = int(m[1]), int(m[2]), m[3]
    year = int(y) if len(y) == 4 else (2000 + int(y) if int(y) <= 68 else 1900 + int(y))
    try:
        return dt.date(year, mo, d).isoformat()
    except ValueError:
        return None


def _expected(rows, corrected):
    by_subject = {}
    for row_id, pat, label, date in rows:
        by_subject.setdefault("01-" + pat, []).append((row_id, _norm(label), _iso(date)))
    out = {}
    for entries in by_subject.values():
        entries.sort(key=lambda e: (e[2] is None, e[2] or "", e[0]))
        weeks = {}
        for _, L, _ in entries:
            if L is not None and re.match(r"^WEEK\s*\d", L):
                weeks.setdefault(int(re.search(r"\d+", L)[0]), None)
        ranks = {w: i + 1 for i, w in enumerate(sorted(weeks))}
        count, broken = 0, False
        for seq, (row_id, L, _) in enumerate(entries, start=1):
            week = int(re.search(r"\d+", L)[0]) if L is not None and re.match(r"^WEEK\s*\d", L) else None
            if corrected:
                planned = L is not None and (L.startswith("SCREENING") or L == "BASELINE" or week is not None
                                             or L.startswith("UNSCHEDULED"))
                if L is not None and not planned:
                    count += 1
                c = count
            else:
                if L is None:
                    broken = True
                elif not L.startswith("SCREENING"):
                    count += 1
                c = None if broken else count
            if L is not None and L.startswith("SCREENING"):
                v = 0
            elif L == "BASELINE":
                v = 1
            elif week is not None:
                v = 1 + ranks[week]
            elif L is not None and L.startswith("UNSCHEDULED"):
                v = 99
            elif L is None and corrected:
                v = None
            else:
                v = None if c is None else 1 + len(ranks) + c
            out[row_id] = (seq, v)
    return out


entry = st.tuples(st.sampled_from(["1-1", "1-2", "2-7"]), st.sampled_from(LABELS), st.sampled_from(DATES))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(entry, min_size=1, max_size=14), st.booleans())
def test_visit_numbers_follow_the_rules(spark, entries, corrected):
    rows = [(i * 3 + 1, pat, label, date) for i, (pat, label, date) in enumerate(entries)]
    raw = spark.createDataFrame(
        [(r, "T", pat, "S", "F", label, "x", "Complete", None, date, None, date, None) for r, pat, label, date in rows], RAW)
    ct = spark.createDataFrame([("C90021", "T1", "COMPLETED", "Complete", None, "COMPLETE")], CT)
    got = {r.row_id: (r.DSSEQ, r.VISITNUM) for r in dsp.build_ds(raw, ct, corrected).collect()}
    assert got == _expected(rows, corrected)
