"""Bit-plane k-means against plain arithmetic on made-up vectors."""

import hashlib

import numpy as np
import pytest

from formsift.llm import clusters
from formsift.llm.vectors import whole_numbers

SCHEMA = "vec_id long, vector array<long>, cluster string, planes string"


def plain_kmeans(rows, count=8, rounds=10, seed=3):
    """(id, cluster, distance, digest) of every row, with Python's own integers."""
    order = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [list(r[1]) for r in order[:count]]

    def assign():
        out = []
        for _, v in rows:
            d = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres]
            out.append((d.index(min(d)), min(d)))
        return out

    for _ in range(rounds):
        at = assign()
        for c in range(len(centres)):
            own = [v for (_, v), (k, _) in zip(rows, at) if k == c]
            if own:
                centres[c] = [sum(x) // len(own) for x in zip(*own)]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return [(i, k, d, digest[k]) for (i, _), (k, d) in zip(rows, assign())]


def test_dot_products_are_exact():
    rnd = np.random.default_rng(1)
    for low, high in ((-1024, 1024), (0, 2), (-1, 0), (-2 ** 27, 2 ** 27)):
        a, b = rnd.integers(low, high, (50, 64)), rnd.integers(-5, high + 5 if high < 2 ** 27 else high, (7, 64))
        assert (clusters.dot_products(clusters.bit_planes(a), clusters.bit_planes(b)) == a @ b.T).all()
    with pytest.raises(ValueError):
        clusters.bit_planes(np.full((1, 64), 2 ** 27))


def test_clusters_equal_plain_kmeans(spark):
    rnd = np.random.default_rng(2)
    rows = [(i, (rnd.integers(-3, 4) * 100 + rnd.integers(-90, 90, 64)).tolist()) for i in range(300)]
    rows += [(400 + i, rows[0][1]) for i in range(100)]                     # a large group of copies
    rows += [(500, [100000] * 64), (501, [0] * 64), (502, [-1] * 64), rows[5], (None, rows[7][1])]
    odd = [(600, None), (601, [1, 2]), (602, [])]
    df = spark.createDataFrame([(i, v, "x", None) for i, v in [*rows, *odd]], SCHEMA).repartition(5)
    got = clusters.cluster_vectors(df).collect()
    assert sorted(map(str, ((r["vec_id"], r["cluster"], r["distance"], r["centroid_sha256"]) for r in got))) == \
        sorted(map(str, plain_kmeans(rows)))
    total = {}
    for r in got:
        total[r["cluster"]] = total.get(r["cluster"], 0) + r["distance"]
    assert all(r["cluster_inertia"] == total[r["cluster"]] and r["inertia"] == sum(total.values()) for r in got)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1] * 64, "", ""), (2, [5] * 64, "", "")], SCHEMA)
    assert sorted(r["distance"] for r in clusters.cluster_vectors(few).collect()) == [0, 0]
    assert clusters.cluster_vectors(few.limit(0)).count() == 0


def test_whole_numbers_leave_out_unsound_vectors(spark):
    df = spark.createDataFrame([([0.5, -0.0001],), ([float("nan"), 1.0],), ([None, 1.0],), (None,), ([float("inf"), 0.0],)], "v array<float>")
    assert [r[0] for r in df.select(whole_numbers(df["v"], 1024.0)).collect()] == [[512, -1], None, None, None, None]
