"""Small made-up studies with results worked out by hand."""

import os

from clintab.plans.disposition import attach_raw_columns, lineage_ids
from clintab.plans.safety import teae_summary_table
from clintab.plans.subject_level import last_alive_per_subject


def test_summary_table_orders_systems_and_fills_empty_cells(spark):
    adsl = spark.createDataFrame([("T", "1", "A"), ("T", "2", "A"), ("T", "3", "B"), ("T", "4", None)], "STUDYID string, USUBJID string, TRT01A string")
    events = [
        ("1", "A", "SKIN", "RASH"), ("1", "A", "SKIN", "RASH"), ("1", "A", "SKIN", "ITCH"), ("2", "A", "SKIN", "ITCH"),
        ("1", "A", "EYE", "DRY EYE"), ("3", "B", "EYE", "RED EYE"), ("3", "B", "EYE", None), ("3", "B", None, "ODD"),
    ]
    adae = spark.createDataFrame([("T", *e, "Y") for e in events], "STUDYID string, USUBJID string, TRT01A string, AESOC string, AEDECOD string, TRTEMFL string")
    got = {}
    for r in teae_summary_table(adae, adsl).collect():
        order, level, soc, term, arm, n, big_n, pct = r
        got.setdefault((order, level, soc, term), {})[arm] = (n, big_n, round(pct, 1))
    cells = lambda a, b: {"A": (a, 2, 50.0 * a), "B": (b, 1, 100.0 * b), "Total": (a + b, 3, round(100 * (a + b) / 3, 1))}
    assert got == {
        (1, "ANY", None, None): cells(2, 1),
        # Both systems have two subjects, so the alphabet decides.
        (2, "SOC", "EYE", None): cells(1, 1), (3, "TERM", "EYE", "DRY EYE"): cells(1, 0), (4, "TERM", "EYE", "RED EYE"): cells(0, 1),
        (5, "SOC", "SKIN", None): cells(2, 0), (6, "TERM", "SKIN", "ITCH"): cells(2, 0), (7, "TERM", "SKIN", "RASH"): cells(1, 0),
    }
    none = teae_summary_table(adae.where("false"), adsl).collect()
    assert sorted((r[0], r[4], r[5]) for r in none) == [(1, "A", 0), (1, "B", 0), (1, "Total", 0)]


def test_last_alive_takes_any_sequence_number(spark):
    big = 2**63 - 1
    rows = [
        ("a", 1, 5, "2020-01-02"), ("a", 2, 5, "2020-01-02"), ("a", 3, 9, "2020-01-01"), ("b", 1, -big - 1, "1960-05-05"), ("b", 3, None, "1960-05-05"),
        ("c", 2, big, "9999-12-31"), ("c", 3, big - 1, "9999-12-31"), ("d", 3, None, "0001-01-01"), ("e", 1, 1, None),
    ]
    events = spark.createDataFrame([("T", *r) for r in rows], "STUDYID string, USUBJID string, event_nr int, seq long, d string")
    out = last_alive_per_subject(events.selectExpr("*", "cast(d as date) as LSTAVLDT"))
    assert sorted((r[1], str(r[2]), r[3], r[4]) for r in out.collect()) == [
        ("a", "2020-01-02", "ae", 5), ("b", "1960-05-05", "vs", -big - 1), ("c", "9999-12-31", "ae", big), ("d", "0001-01-01", "ds", None),
    ]
    out.collect()
    assert "SortAggregate" not in out._jdf.queryExecution().executedPlan().toString()


def test_entries_are_numbered_across_blocks(spark):
    ids = [None, -4, 3, 131_071, 131_072, 10**12]
    raw = spark.createDataFrame([(i, f"p{i}") for i in reversed(ids)], "row_id long, PATNUM string")
    lineage = lineage_ids(raw)
    assert [tuple(r) for r in lineage.select("oak_id", "row_id").orderBy("oak_id").collect()] == list(enumerate(ids, 1))
    mapped = spark.createDataFrame([(2, "x"), (99, "y")], "oak_id long, v string")
    assert sorted(tuple(r) for r in attach_raw_columns(mapped, lineage, ("PATNUM",)).collect()) == [(2, "x", "p-4"), (99, "y", None)]
