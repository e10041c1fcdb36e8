import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagecraft.llm import clusters


def brute(vectors, count, rounds):
    """Lloyd's rounds over (id, integers) with every distance computed."""
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"3:{v[0]}".encode()).hexdigest(), v[1]))
    centroids = [list(v) for _, v in order[:count]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        held = {}
        for _, v in vectors:
            held.setdefault(near(v)[1], []).append(v)
        for k, members in held.items():
            centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((i, near(v)[1], near(v)[0]) for i, v in vectors), centroids


@pytest.mark.parametrize("count, spread", [(8, 100.0), (40, 0.004), (1, 1.0)])
def test_clusters_equal_those_of_all_distances(make, count, spread):
    rng = random.Random(count)
    rows = [(k, [rng.choice([-1, 1]) * rng.random() * spread for _ in range(3)]) for k in range(300)]
    rows += [(k + 1000, v) for k, v in rows[:50]]  # repeated vectors
    out, centroids = clusters.clustered(make(rows, "vec_id bigint, embedding array<double>", 5), count, 6, 3)
    expected = brute([(i, [int(np.floor(1024 * x)) for x in v]) for i, v in rows], count, 6)
    assert (sorted(tuple(r) for r in out.collect()), centroids.tolist()) == expected


def test_search_finds_the_smaller_number_of_equals():
    rng = np.random.default_rng(1)
    places = rng.integers(-2, 3, (30, 2))  # many ties, some centroids equal
    vectors = rng.integers(-4, 5, (500, 2))
    best, least = clusters.Centroids(places).nearest(vectors)
    distances = ((vectors[:, None] - places[None]) ** 2).sum(axis=2)
    assert (best == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def test_unusable_vectors_are_left_out(make):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], 5), (2, None, 5), (3, [1.0], 5), (4, [1.0, None], 5), (5, [nan, 1.0], 5), (6, [1.0, -inf], 5), (7, [1.0, 2.0, 3.0], 5), (None, [0.5, 0.5], 5), (1, [1.0, 2.0], 5)]
    table = make(rows, "vec_id int, embedding array<float>, cluster int")
    out, centroids = clusters.clustered(table, 8, 3, 2)
    assert sorted((str(r.vec_id), r.distance) for r in out.collect()) == [("1", 0), ("1", 0), ("None", 0)]
    assert len(centroids) == 3
    assert clusters.clustered(table.limit(0), 8, 3, 2)[0].count() == 0
    with pytest.raises(Exception, match="too large"):
        clusters.clustered(make([(1, [1e9]), (2, [0.0])], "vec_id int, embedding array<double>"), 2, 1, 1)[0].collect()


def test_sums_of_clusters(spark, small):
    rows = clusters.vector_clusters(spark, small)
    facts = rows.groupBy("cluster", "cluster_inertia", "inertia", "centroid_sha256").agg(F.sum("distance").alias("own")).collect()
    assert len(facts) == len({r.cluster for r in facts}) > 1
    assert all(r.cluster_inertia == r.own and r.inertia == sum(x.own for x in facts) for r in facts)
