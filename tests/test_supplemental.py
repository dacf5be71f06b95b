"""Long terms and adjusted comparisons, on made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clintab.jobs import analysis
from clintab.plans.outcomes import change_vs_reference
from clintab.plans.supplemental import text_pieces


def _pieces(text, longest):
    out = []
    while len(text) > longest:
        at = text.rfind(" ", 1, longest + 1)
        piece, text = (text[:at], text[at + 1 :]) if at > 0 else (text[:longest], text[longest:])
        out.append(piece)
    return out + [text] if text else out


def test_pieces_follow_the_plain_rule(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab é😀\n  ") for _ in range(rng.randrange(0, 25))) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", text_pieces(F.col("t"), 5).alias("p")).collect()
    assert all(r.p == (_pieces(r.t, 5) or [""]) for r in rows)


def test_long_terms_lose_no_text(spark, sf001, tmp_path):
    folder = str(tmp_path / "out")
    more = {}
    for r in analysis.build_suppds(spark, sf001, folder).collect():
        assert (r.RDOMAIN, r.IDVAR) == ("DS", "DSSEQ") and len(r.QLABEL) <= 40
        more.setdefault((r.USUBJID, r.IDVARVAL), {})[int(r.QNAM[6:])] = r.QVAL
    first = {(r.USUBJID, str(r.DSSEQ)): r.DSTERM for r in spark.read.parquet(f"{folder}/ds.parquet").collect()}
    whole = {(r.USUBJID, str(r.DSSEQ)): r.DSTERM for r in spark.read.parquet(f"{folder}/built.parquet").collect()}
    assert more and set(more) == {k for k, t in whole.items() if t and len(t) > 200}
    for k, text in whole.items():
        assert [first[k], *(more[k][i] for i in range(1, len(more[k]) + 1))] == _pieces(text, 200) if k in more else first[k] == text


def test_adjusted_differences_equal_least_squares(spark):
    rng = np.random.default_rng(8)
    arms = ["Placebo"] * 7 + ["High"] * 5 + ["Low"] * 6
    base = rng.normal(100, 10, len(arms))
    chg = 0.3 * base + np.array([{"Placebo": 0, "High": 5, "Low": 2}[a] for a in arms]) + rng.normal(size=len(arms))
    rows = [("SYSBP", "Week 1", a, float(x), float(y)) for a, x, y in zip(arms, base, chg)]
    rows += [("SYSBP", "Week 2", "High", 90.0, 1.0), ("SYSBP", "Week 2", "High", 91.0, 2.0), ("TEMP", "Week 1", "High", 37.0, 1.0), ("TEMP", "Week 1", "Placebo", 37.0, 0.0), ("TEMP", "Week 1", "Placebo", 37.0, 1.0), ("TEMP", "Week 1", "High", 37.0, 0.0)]
    got = {(r.PARAMCD, r.VISIT, r.TRT01A): r for r in change_vs_reference(spark.createDataFrame(rows, "PARAMCD string, VISIT string, TRT01A string, BASE double, CHG double")).collect()}
    x = np.column_stack([[a == b for a in arms] for b in ("Placebo", "High", "Low")] + [base]).astype(float)
    fit, left, *_ = np.linalg.lstsq(x, chg, rcond=None)
    spread = np.linalg.inv(x.T @ x) * left[0] / (len(arms) - 4)
    for i, arm in ((1, "High"), (2, "Low")):
        r = got["SYSBP", "Week 1", arm]
        se = np.sqrt(spread[i, i] + spread[0, 0] - 2 * spread[i, 0])
        assert (r.n, r.n_ref) == (arms.count(arm), 7)
        assert (r.slope, r.diff, r.se, r.upper) == pytest.approx((fit[3], fit[i] - fit[0], se, fit[i] - fit[0] + 1.96 * se))
    for k in (("SYSBP", "Week 2", "High"), ("TEMP", "Week 1", "High")):
        assert tuple(got[k])[5:] == (None,) * 5
    assert len(got) == 4


def test_changes_are_read_once(spark):
    rows = spark.createDataFrame([("PULSE", "Week 1", "Placebo", 60.0, 1.0)], "PARAMCD string, VISIT string, TRT01A string, BASE double, CHG double")
    plan = change_vs_reference(rows)._jdf.queryExecution().analyzed().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") == 1
