"""Job-level laws on the small tables, and operators against brute force."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stagecraft.operators.components import components
from stagecraft.operators.diff import multiset_diff
from stagecraft.operators.ranking import global_rank_desc
from stagecraft.plans import books, people
from stagecraft.sources.stage import Stage
from stagecraft.warehouse import Warehouse


def test_named_files_fail_when_missing(spark, small):
    wh = Warehouse.open(spark)
    current = [r.path for r in Stage.open(spark, small).current("people").collect()]
    with pytest.raises(FileNotFoundError):
        people.load_named_files(spark, small, current[:1] + ["json/no such file.json"], wh)
    assert not wh.exists("pets_data_json_raw")
    out = people.load_named_files(spark, small, current[:1], wh).collect()
    assert [r.path for r in out] == current[:1]


def test_books_accepted_plus_rejected(spark, odd):
    s = books.shredded(Stage.open(spark, odd)).groupBy(F.col("reason").isNull().alias("ok")).count().collect()
    total = sum(r["count"] for r in s)
    rej = books.book_rejects(spark, odd).count()
    acc = books.genre_price_stats(spark, odd).agg(F.sum("books")).first()[0]
    assert acc + rej == total


def test_global_rank(spark):
    random.seed(1)
    vals = [(i, random.choice([None, 0, 1, 2, 3, 5, 8])) for i in range(500)]
    df = spark.createDataFrame(vals, "id long, v int")
    got = {r.id: r.rank for r in global_rank_desc(df, "v", 7).collect()}
    present = [v for _, v in vals if v is not None]
    for i, v in vals:
        want = 1 + sum(1 for w in present if w > v) if v is not None else 1 + len(present)
        assert got[i] == want


def test_global_rank_of_many_rows(spark):
    """Enough rows that range boundaries are sampled, half of them ties."""
    df = spark.range(0, 300_000, 1, 6).selectExpr("id", "if(id % 2 = 0, 0, pmod(hash(id), 200000)) v")
    values = sorted((r.v for r in df.collect()), reverse=True)
    want = {}
    for place, v in enumerate(values):
        want.setdefault(v, place + 1)
    assert all(r.rank == want[r.v] for r in global_rank_desc(df, "v", 16).collect())


def test_components(spark):
    random.seed(2)
    links = [(i, random.choice([None] + [f"k{j}" for j in range(40)])) for i in range(120) for _ in range(2)]
    df = spark.createDataFrame([(e, k, e) for e, k in links], "e long, k string, label long")
    got = {r.e: r.comp for r in components(df, "e", "k", "label").collect()}
    parent = {e: e for e, _ in links}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for e, k in links:
        if k is not None:
            by_key[k].append(e)
    for es in by_key.values():
        for e in es[1:]:
            a, b = find(es[0]), find(e)
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for e in parent:
        groups[find(e)].append(e)
    for members in groups.values():
        for e in members:
            assert got[e] == min(members)


def test_multiset_diff(spark):
    items = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (2, "c"), (2, "c")]
    pairs = spark.createDataFrame([(1, 2)], "from_file_id long, to_file_id long")
    r = multiset_diff(spark.createDataFrame(items, "file_id long, record string"), pairs, "record").first()
    old, new = Counter(x for f, x in items if f == 1), Counter(x for f, x in items if f == 2)
    kept = sum((old & new).values())
    assert (r.kept, r.added, r.removed) == (kept, sum(new.values()) - kept, sum(old.values()) - kept)
