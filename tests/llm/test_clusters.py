from hashlib import sha256
from math import floor

import numpy as np

from clintab.llm.clusters import cluster_vectors, nearest, transform


def _plain(rows, k=16, rounds=3):
    """The same in Python integers, comparing all components of all centroids."""
    kept = [(i, tuple(floor(64 * x) for x in v)) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and abs(x) < 2**18 for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: [min((far(v, c), n) for n, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        groups = {}
        for (_, n), (_, v) in zip(assign(), kept):
            groups.setdefault(n, []).append(v)
        for n, members in groups.items():
            centroids[n] = tuple(sum(x) // len(members) for x in zip(*members))
    final = assign()
    total = lambda n=None: sum(d for d, m in final if n in (None, m))
    text = lambda n: sha256(",".join(map(str, centroids[n])).encode()).hexdigest()
    return sorted([(i, n, d, total(n), total(), text(n)) for (i, _), (d, n) in zip(kept, final)], key=repr)


def test_equals_plain_rounds(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(9, 64))[rng.integers(0, 9, 400)] + rng.normal(size=(400, 64)) * 0.4).astype(np.float32)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(i % 50, rows[7][1]) for i in range(80)]  # repeated ids and many copies
    rows += [(500, None), (501, []), (502, [1.0] * 63), (503, [None] + [1.0] * 63), (504, [float("nan")] * 64), (505, [float("inf")] * 64), (506, [0.0] * 64),
             (507, [-1.0, 1.0] * 32), (508, [2.0**18] * 64), (509, [2.0**18 - 1] * 64), (None, [0.5] * 64)]
    df = spark.createDataFrame([(*r, 3) for r in rows], "vec_id long, embedding array<float>, cluster int").repartition(5)
    assert sorted((tuple(r) for r in cluster_vectors(df).collect()), key=repr) == _plain(rows)
    few = df.where("vec_id in (501, 506, 507)")
    assert sorted((tuple(r) for r in cluster_vectors(few).collect()), key=repr) == _plain([r for r in rows if r[0] in (501, 506, 507)])


def test_empty_table(spark):
    assert cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_search_finds_the_first_of_equally_near_centroids():
    rng = np.random.default_rng(4)
    x, c = rng.integers(-3, 4, (500, 64)), rng.integers(-3, 4, (40, 64))
    c[20:] = c[:20]
    plain = ((x[:, None] - c[None]) ** 2).sum(axis=2)
    best, distance = nearest(transform(x), transform(c))
    assert (best == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()
    assert ((transform(x) ** 2).sum(axis=1) == 64 * (x**2).sum(axis=1)).all()
