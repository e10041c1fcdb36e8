from collections import Counter
from itertools import combinations
from random import Random

from stagecraft.llm import shuffle
from stagecraft.llm.shuffle import drawn, matrix, shuffled


def test_hypergeometric_law():
    rng, n = Random(1), 20000
    got = Counter(drawn(rng, 4, 6, 5) for _ in range(n))
    want = Counter(len({0, 1, 2, 3} & set(c)) for c in combinations(range(10), 5))
    for k in range(5):
        assert abs(got[k] / n - want[k] / 252) < 0.015
    assert drawn(rng, 0, 5, 3) == 0 and drawn(rng, 5, 0, 3) == 3 and drawn(rng, 5, 5, 0) == 0
    assert abs(drawn(rng, 10**11, 15 * 10**11, 10**9) - 10**9 / 16) < 10**6


def test_matrix_has_exact_margins():
    sizes = [0, 5, 1000, 17, 3, 0, 250]
    counts = matrix(sizes, 6, seed=9)
    assert [sum(row) for row in counts] == sizes
    totals = [sum(column) for column in zip(*counts)]
    assert max(totals) - min(totals) <= 1


def test_rows_are_dealt_whole_and_evenly(make, monkeypatch):
    monkeypatch.setattr(shuffle, "SLICE_ROWS", 20)
    rows = [(i % 700 if i % 9 else None, "replaced", i) for i in range(1003)]
    out = shuffled(make(rows, "doc_id int, shard string, part int", 5), 7, seed=3).collect()
    assert Counter(r.doc_id for r in out) == Counter(i for i, _, _ in rows)
    sizes = Counter(r.shard for r in out)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(size))


def test_every_place_is_equally_likely(make):
    docs, where = make([(i,) for i in range(6)], "doc_id int", 2), Counter()
    for seed in range(24):
        where.update((r.doc_id, r.shard) for r in shuffled(docs, 2, seed).collect())
    assert all(3 <= where[d, s] <= 21 for d in range(6) for s in range(2))


def test_fewer_rows_than_shards(make):
    assert len(shuffled(make([(1,), (1,)], "doc_id int"), 16).collect()) == 2
    assert shuffled(make([], "doc_id int", 1), 16).collect() == []
