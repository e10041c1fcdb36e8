import random

from stagecraft.operators.components import components, connected


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    n, rounds = 5000, []
    from stagecraft.operators import components as module

    step = module._hung
    monkeypatch.setattr(module, "_hung", lambda edges, small: rounds.append(small) or step(edges, small))
    order = list(range(n))
    random.Random(1).shuffle(order)
    chain = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    got = connected(chain, "a", "b").collect()
    assert len(got) == n and {r.component for r in got} == {0}
    assert len(rounds) <= 60


def test_entities_linked_by_keys(spark):
    rows = [("p1", "k1", 5), ("p2", "k1", 3), ("p2", "k2", 3), ("p3", "k2", 9), ("p4", None, 1), ("p5", "k9", 7), ("p6", "k9", 7)]
    got = components(spark.createDataFrame(rows, "e string, k string, l long"), "e", "k", "l").collect()
    assert sorted(map(tuple, got)) == [("p1", 3), ("p2", 3), ("p3", 3), ("p4", 1), ("p5", 7), ("p6", 7)]
