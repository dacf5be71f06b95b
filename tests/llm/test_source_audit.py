import os

import duckdb
import pytest

from clintab.llm import source_audit
from clintab.llm.source_audit import SOURCE_DIFFERENCES_SQL, audit_sources


def _expected(rows=None, path=None):
    con = duckdb.connect()
    if path:
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    else:
        con.execute("CREATE TABLE documents (text VARCHAR, lang VARCHAR, source VARCHAR)")
        if rows:
            con.executemany("INSERT INTO documents VALUES (?, ?, ?)", rows)
    return sorted(con.sql(SOURCE_DIFFERENCES_SQL).fetchall())


def _got(df):
    return sorted(tuple(r) for r in audit_sources(df).collect())


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_equals_its_sql_statement(spark, request, folder):
    path = os.path.join(request.getfixturevalue(folder), "documents.parquet")
    assert _got(spark.read.parquet(path)) == _expected(path=path)


@pytest.mark.parametrize("held", [1, 1 << 24])
def test_terms_spread_over_chunks_count_documents_once(spark, monkeypatch, held):
    monkeypatch.setattr(source_audit, "HELD_BYTES", held)
    # "once" lies in ten documents but in no chunk of ten, "twice" in nine, twice in each.
    rows = [(f"Once{i}-x Ünique {i} é", "en", f"s{i % 3}") for i in range(10)]
    rows += [(f"(twice) twice{i}, TWICE", "en", "s0") for i in range(9)]
    rows += [("many words-words-MANY " * (i + 1), "en", "s1") for i in range(12)]
    rows += [(None, "en", "s9"), ("", "en", ""), ("12 34", "en", "s8"), (None, None, None), ("alone", "fr", "s0"), ("y" * 100_000, "fr", "s1"), ("tie tie", "en", "s1"), ("tie tie", "en", "s1")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int").repartition(3)
    got = _got(df)
    assert got == _expected(rows)
    terms = {r[3] for r in got if r[2] == "term"}
    assert "once" in terms and "twice" not in terms


def test_empty_table(spark):
    assert _got(spark.createDataFrame([], "text string, lang string, source string")) == []
