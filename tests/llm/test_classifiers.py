import numpy as np
import pytest

from clintab.llm import quality, toxicity
from clintab.llm.quality import marginals

# Invented texts: mild insults mark the toxic ones, symbol noise the poor ones.
PLAIN = "the quick brown fox jumps over a lazy dog near the old river bank".split()


def _corpus(n, bad):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(n):
        label = i % 4 == 0
        lines = [" ".join(rng.choice(PLAIN, 12)) + "." for _ in range(4)]
        rows.append((i, "\n".join(bad(line, rng) if label else line for line in lines), int(label)))
    return rows


ODD = [(None, "no id"), (900_001, None), (900_002, ""), (900_003, "\n\n"), (900_004, "x" * 2_000_000), (900_004, "a\n" * 20_000), (900_005, " "), (900_005, " ")]


@pytest.mark.parametrize("run, target, bad, flip, cut", [
    (toxicity.toxicity, "toxic", lambda s, r: s + " you silly " + r.choice(["nitwit", "twerp"]), False, 0.5),
    (quality.quality, "quality", lambda s, r: s.replace(" ", "%%% ").upper(), True, 0.7),
])
def test_held_out_accuracy_and_odd_rows(spark, run, target, bad, flip, cut):
    rows = _corpus(600, bad)
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows] + [(*r, 0.0) for r in ODD], "doc_id long, text string, score double")
    labels = spark.createDataFrame(
        [(i, 1 - y if flip else y) for i, _, y in rows] + [(None, 1), (5, None), (-1, 1)], f"doc_id long, {target} int"
    )
    got = run(docs, labels).collect()
    assert len(got) == len(rows) + len(ODD)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= cut) for r in got)
    truth = {i: 1 - y if flip else y for i, _, y in rows}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert held and np.mean([truth[r.doc_id] == r.predicted for r in held]) > 0.97


@pytest.mark.parametrize("run, target", [(toxicity.toxicity, "toxic"), (quality.quality, "quality")])
def test_empty_tables(spark, run, target):
    docs, labels = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], f"doc_id long, {target} int")
    assert run(docs, labels).count() == 0
    assert 0 <= run(spark.createDataFrame([(1, "a")], "doc_id long, text string"), labels).first().score <= 1


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    splits, turn = np.array([0, 1, 5, 8]), rng.normal(size=(2, 2))
    lift = rng.normal(size=8)
    good, pairs = marginals(lift, turn, splits)
    for a, b in zip(splits, splits[1:]):
        ways = np.array(np.meshgrid(*[[0, 1]] * (b - a))).reshape(b - a, -1).T
        p = np.exp([sum(lift[a:b] * w) + sum(turn[i, j] for i, j in zip(w, w[1:])) for w in ways])
        assert np.allclose(good[a:b], (p[:, None] * ways).sum(0) / p.sum())
        for t in range(1, b - a):
            assert np.isclose(pairs[a + t, 1, 0], p[(ways[:, t - 1] == 1) & (ways[:, t] == 0)].sum() / p.sum())
