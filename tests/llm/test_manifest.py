import hashlib
import random

import pytest
from pyspark.sql import functions as F

from stagecraft.llm import manifest

VALUES = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root of a list of nodes, and each node's siblings on the way up."""
    under, ways = [[k] for k in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for start in under[k]:
                    ways[start].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        nodes, under = [digest(*(nodes[k] for k in run)) for run in runs], [sum((under[k] for k in run), []) for run in runs]
    return nodes[0], ways


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = {name: tree([leaf(row) for row in groups[name]]) for name in names}
    root, above = tree([built[name][0] for name in names])
    return sorted((str(row[0]), leaf(row), built[name][0], root, way + up) for name, up in zip(names, above) for row, way in zip(groups[name], built[name][1]))


def found(out):
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(level) for level in r.proof]) for r in out.collect())


@pytest.mark.parametrize("levels", [2, 7])
def test_proofs_equal_those_of_whole_trees(make, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rng = random.Random(levels)
    sizes = {"big": 100, "nine": 9, "ten": 10, "é": 4, "Z": 3, "one": 1, "": 2, None: 5}
    ids = iter(rng.sample(range(10**6), 1000))
    rows = [(next(ids), source, rng.choice(["a", "b\nc", "", None, "日本", "x" * 5000])) for source, n in sizes.items() for _ in range(n)]
    rows += [(None, "ten", "t"), (None, "ten", None), rows[0], rows[0]]
    out = manifest.with_proofs(make(rows, "doc_id bigint, source string, text string"), VALUES)
    assert found(out) == expected(rows)
    assert out.where(manifest.folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0


def test_more_groups_than_a_block_holds(make, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 2)
    rows = [(k, f"s{k % 40}", str(k)) for k in range(60)]
    assert found(manifest.with_proofs(make(rows, "doc_id bigint, source string, text string"), VALUES)) == expected(rows)


def test_single_rows_and_empty_tables(make):
    schema = "doc_id bigint, source string, text string, root string"
    one = make([(1, None, "a", "own")], schema, 1)
    row = manifest.with_proofs(one, VALUES, keep=["text"]).first()
    assert row.leaf == row.subroot == row.root and row.proof == [] and row.text == "a"
    assert manifest.with_proofs(one.limit(0), VALUES).count() == 0
