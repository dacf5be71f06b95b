import hashlib
import re

import numpy as np
import pytest

from clintab.llm import substrings, suffixes
from clintab.llm.substrings import PassageIndex, Wavelet, remove_substrings
from clintab.llm.suffixes import remove_repeated


def plain(rows):
    """Every window of 50 words looked up among all windows of smaller ids."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc_id, _), w in zip(rows, words):
        if doc_id is not None:
            for i in range(len(w) - 49):
                key = tuple(w[i : i + 50])
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = set()
        if doc_id is not None:
            for i in range(len(w) - 49):
                if first[tuple(w[i : i + 50])] < doc_id:
                    gone |= set(range(i, i + 50))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


def invented_rows():
    """Made-up texts that share passages just long enough, just too short, overlapping and repetitive."""
    rng = np.random.default_rng(2)
    fill = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 10**6, n))
    p, q = fill(50), fill(120)
    words = q.split()
    return [
        (5, f"{fill(30)} {p} {fill(30)}"), (3, f"{fill(10)}\n\t{p}"), (9, p), (4, f"{p.rsplit(' ', 1)[0]} {fill(40)}"), (1, q), (2, " ".join(words[10:70])),
        (6, " ".join(words[:60]) + " " + fill(3) + " " + " ".join(words[60:])), (7, " ".join(words[30:110]) + " " + " ".join(words[:55])),
        (10, "ha " * 300), (8, "ha " * 180), (20, "ha " * 120), (11, "ha " * 49), (12, "  " + "ha " * 70 + "é " + "ha " * 50), (13, None), (14, ""), (15, "x" * 1_500_000 + " " + q), (None, q), (None, p),
        (16, q + " " + q), (16, q + " " + q), (16, fill(60)), (17, q.upper()), (18, "一 " * 60), (19, "一 " * 60 + "二"), (0, fill(200)),
    ]


@pytest.mark.parametrize("remove", [remove_repeated, remove_substrings])
def test_equals_a_plain_search(spark, remove):
    rows = invented_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, version int")
    assert sorted((tuple(r) for r in remove(docs, digest=True).collect()), key=repr) == plain(rows)
    short = remove(docs)
    assert short.columns == docs.columns
    kept = sorted(((r.doc_id, hashlib.sha256(" ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")).encode()).hexdigest()) for r in short.collect()), key=repr)
    assert kept == sorted([(r[0], r[3]) for r in plain(rows)], key=repr)
    empty = docs.where("false")
    assert remove(empty, digest=True).count() == 0 and remove(empty).count() == 0


def test_index_counts_and_finds():
    rng = np.random.default_rng(8)
    symbols = rng.integers(0, 9, 1000)
    wavelet, at = Wavelet(symbols, 9), rng.integers(0, 1001, 200)
    for c in range(9):
        assert (wavelet.count(np.full(200, c), at) == [(symbols[:i] == c).sum() for i in at]).all()
    base = rng.integers(0, 3, 90).astype(np.uint64)
    passages = [base[a : a + n].copy() for a, n in ((0, 70), (5, 70), (5, 60), (12, 70), (20, 50))] + [np.ones(70, np.uint64)]
    ids, windows = np.array([9, 4, 7, 2, 8, 1]), {}
    for i, p in zip(ids, passages):
        for j in range(len(p) - 49):
            windows[p[j : j + 50].tobytes()] = min(windows.get(p[j : j + 50].tobytes(), 99), i)
    found = PassageIndex(passages, ids).smallest_ids(passages)
    assert [f.tolist() for f in found] == [[windows[p[j : j + 50].tobytes()] for j in range(len(p) - 49)] for p in passages]


@pytest.mark.parametrize("remove, block", [(remove_repeated, 1), (remove_repeated, 7), (remove_repeated, 8192), (remove_substrings, 7), (remove_substrings, 1500)])
def test_common_passage_with_changing_surroundings(spark, monkeypatch, remove, block):
    """Made-up texts that cut one passage at different places, so that neighbours agree on one side only."""
    monkeypatch.setattr(suffixes, "BLOCK", block)
    monkeypatch.setattr(substrings, "INDEX_PASSAGES", block)
    rng = np.random.default_rng(4)
    fill = lambda n: " ".join(f"v{x}" for x in rng.integers(0, 10**6, n))
    shared = fill(130).split()
    rows = []
    for doc_id in rng.permutation(60).tolist():
        a = int(rng.integers(0, 80))
        rows.append((doc_id, f"{fill(5)} {' '.join(shared[a : a + int(rng.integers(30, 90))])} {fill(5)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((tuple(r) for r in remove(docs, digest=True).collect()), key=repr) == plain(rows)
