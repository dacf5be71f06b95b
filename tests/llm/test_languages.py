import os

import pytest

from clintab.llm.languages import dictionaries, languages, predict

ENGLISH = "the river was high and they walked along the old road to the market with bread and salt for the winter"
GERMAN = "der fluss war hoch und sie gingen auf der alten strasse zum markt mit brot und salz für den langen winter"


def test_held_out_accuracy_on_the_tables(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    held = languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null")
    n, right = held.selectExpr("count(*)", "count_if(lang = lang_pred)").first()
    assert n > 200 and right > 0.97 * n


def test_odd_rows(spark):
    docs = [(i, " ".join((ENGLISH if i % 2 else GERMAN).split()[i % 7 :]), "en" if i % 2 else "de") for i in range(60)]
    odd = [(100, None, "en"), (101, "", "en"), (102, "12 %% 3", "xx"), (None, GERMAN, None), (103, ENGLISH, None), (103, ENGLISH, None), (104, ENGLISH * 20_000, "en"), (105, "日本", None)]
    df = spark.createDataFrame([(*r, 0.5) for r in docs + odd], "doc_id long, text string, lang string, score double")
    got = {}
    for r in languages(df).collect():
        got.setdefault(r.doc_id, []).append(r)
        assert 0 <= r.score <= 1 and r.lang_pred in ("en", "de", "und")
    assert all(got[i][0].lang_pred == lang for i, _, lang in docs)
    assert [got[i][0].lang_pred for i in (100, 101, 102)] == ["und"] * 3 and got[100][0].unsure
    assert (got[None][0].lang_pred, got[None][0].held_out) == ("de", True)
    assert [r.lang_pred for r in got[103]] == ["en", "en"] and got[104][0].lang_pred == "en" and got[105][0].lang_pred != "und"


def test_narrow_margins_are_unsure(spark):
    raw = {"a": GERMAN.encode(), "b": GERMAN.encode(), "c": ENGLISH.encode()}
    df = spark.createDataFrame([(1, GERMAN), (2, ENGLISH)], "doc_id long, text string")
    assert sorted((r.doc_id, r.lang_pred, r.unsure) for r in predict(df, raw).collect()) == [(1, "a", True), (2, "c", False)]


@pytest.mark.parametrize("rows", [[], [(1, "words", None)]])
def test_nothing_to_learn_from(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert dictionaries(df) == {} and [r.lang_pred for r in languages(df).collect()] == ["und"] * len(rows)
