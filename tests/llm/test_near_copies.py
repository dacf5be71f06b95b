import re

import numpy as np
from pyspark.sql import functions as F

from clintab.llm.links import components
from clintab.llm.near_copies import _rare_shingles, near_copies, remove_near_copies


def _plain(rows, percent):
    sets = []
    for _, text in rows:
        w = [x.encode().lower() for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    ids = [r[0] for r in rows]
    label = {i: i for i in ids}
    near = [
        (ids[a], ids[b]) for a in range(len(rows)) for b in range(a) if None not in (ids[a], ids[b]) and sets[a]
        and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for _ in range(20):
        for a, b in near:
            label[a] = label[b] = min(label[a], label[b])
    return sorted([(i, len(s), label[i], i is None or label[i] == i) for i, s in zip(ids, sets)], key=repr)


def test_pages_of_one_template_are_left_out(spark):
    # Invented pages: 150 words of a shared template, 50 of their own; every tenth has a near copy.
    template = " ".join(f"t{i}" for i in range(150))
    rows = [(k, f"{template} " + " ".join(f"p{k}w{i}" for i in range(50))) for k in range(300)]
    rows += [(1000 + k, rows[k][1] + " end") for k in range(0, 300, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    full = docs.select("doc_id", F.col("doc_id").alias("component"), F.transform(F.split("text", " "), lambda word: F.xxhash64(word)).alias("full"))
    assert sorted(r.doc_id for r in _rare_shingles(full, 80).collect()) == [*range(0, 300, 10), *range(1000, 1300, 10)]
    assert sorted((tuple(r) for r in near_copies(docs).collect()), key=repr) == _plain(rows, 80)


def test_links_from_four_fifths_on(spark):
    # Invented texts of 104 words, 100 shingles; each changed end word takes one shingle from either side.
    words = [f"w{i}" for i in range(104)]
    edit = lambda n: " ".join([*words[: 104 - n], *(f"new{i}" for i in range(n))])
    docs = spark.createDataFrame([(1, edit(0)), (2, edit(11)), (3, " ".join(f"x{i}" for i in range(104)))], "doc_id long, text string")
    assert sorted(r.doc_id for r in remove_near_copies(docs).collect()) == [1, 3]  # 89 of 111 shared
    assert sorted(r.doc_id for r in remove_near_copies(docs, 85).collect()) == [1, 2, 3]


def test_different_texts_of_one_id_stay(spark):
    # Invented texts without a shared word, but for the last ones, which repeat others.
    text = lambda k: " ".join(f"{k}{i}" for i in range(40))
    rows = [(1, text("a")), (1, text("b")), (1, text("c")), (2, text("b") + " end"), (1, text("a")), (3, text("d")), (None, text("a")), (4, None), (4, None)]
    got = remove_near_copies(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, own_id int"))
    assert got.columns == ["doc_id", "text", "own_id"]
    texts = [r.text for r in got.where("doc_id is not null").collect()]
    assert sorted(t.split()[0] for t in texts if t) == ["a0", "b0", "c0", "d0"] and texts.count(None) == 2
    assert got.where("doc_id is null").count() == 1


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1300)] + [(5, 5), (3, 2), (2, 3)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(1000, 1300)]} | {2: 2, 3: 2}
