import numpy as np
import pytest

from clintab.llm import embeddings
from clintab.llm.embeddings import near_vectors


def _plain(rows):
    """All pairs, and components by repeated relabelling."""
    size = 24
    ok = [v is not None and len(v) == size and None not in v and np.isfinite(np.array(v, float)).all() and any(v) and i is not None for i, v in rows]
    out = [[i, 0, i, True] for i, _ in rows]
    x = {k: np.array(rows[k][1], np.float64) for k in range(len(rows)) if ok[k]}
    near = {(a, b) for a in x for b in x if a != b and x[a] @ x[b] / np.sqrt((x[a] @ x[a]) * (x[b] @ x[b])) >= 0.9}
    for a, _ in near:
        out[a][1] += 1
    for _ in rows:
        for a, b in near:
            out[a][2] = min(out[a][2], out[b][2])
    return sorted([(i, n, c, i is None or i == c) for i, n, c, _ in out], key=repr)


@pytest.mark.parametrize("tile", [16, 4096])
def test_equals_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "TILE", tile)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    vectors = np.concatenate([centres[rng.integers(0, 12, 120)] + rng.normal(size=(120, 24)) * 0.33, rng.normal(size=(30, 24))]).astype(np.float32)
    rows = [(i + 5, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(200 + k, rows[3][1]) for k in range(40)] + [(200, rows[3][1]), (1, [2 * x for x in rows[7][1]])]
    rows += [(300, None), (301, [0.0] * 24), (302, [float("nan")] + [1.0] * 23), (303, [None] + [1.0] * 23), (304, []), (305, [1.0] * 3), (None, rows[3][1]), (306, [float("inf")] * 24)]
    df = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, n_links int")
    assert sorted((tuple(r) for r in near_vectors(df).collect()), key=repr) == _plain(rows)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
