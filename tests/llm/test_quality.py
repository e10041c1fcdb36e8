import os
import random

import pytest
from pyspark.sql import functions as F

from stagecraft.llm.quality import good_documents, with_quality


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    rows = with_quality(docs, labels.where(~held)).join(labels.where(held), "doc_id").select("judged.quality", labels.quality.alias("label")).collect()
    assert len(rows) > 500
    assert sum((r[0] >= 0.5) == (r.label == 1) for r in rows) > 0.98 * len(rows)


def test_held_out_toxic_documents_are_dropped(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    kept = good_documents(docs, labels.where(~held)).select("doc_id", F.lit(1).alias("kept"))
    rows = labels.where(held & (F.col("quality") == 1)).join(kept, "doc_id", "left").groupBy("toxic").agg(F.count("kept"), F.count("*")).collect()
    share = {r.toxic: r[1] / r[2] for r in rows}
    assert share[1] < 0.25 and share[0] > 0.97


@pytest.fixture(scope="module")
def site_docs(make):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 9)))
    prose = lambda: " ".join(word() for _ in range(60)) + "."
    junk = lambda: " ".join(word().upper() + "!!$$" for _ in range(60))
    rows = [(i, junk() if i % 40 < 20 else prose(), "bad" if i % 40 < 20 else "good", "a") for i in range(400)]
    rows += [(1000, "%% ok so", "bad", "a"), (1001, "%% ok so", "good", "a"), (1002, "%% ok so", "new", None), (1003, None, None, "a"), (1004, "", "good", "a"), (1004, "", "good", "a")]
    labels = [(i, int(i % 40 >= 20)) for i in range(0, 400, 3)] + [(5000, 1), (6, None)]
    return make([(*r, 1) for r in rows], "doc_id long, text string, source string, lang string, good int"), make(labels, "doc_id long, quality int")


def test_sites_shift_borderline_documents(site_docs):
    docs, labels = site_docs
    rows = {r.doc_id: r.judged for r in with_quality(docs, labels).collect()}
    assert rows[1000].evidence == pytest.approx(rows[1001].evidence)
    assert rows[1000].quality < rows[1002].quality < rows[1001].quality
    assert 0.3 < rows[1002].host_rate < 0.7  # a site of one document keeps the global rate


def test_columns_rows_and_missing_labels(site_docs):
    docs, labels = site_docs
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns and {r.source for r in kept.where("doc_id < 400").collect()} == {"good"}
    assert with_quality(docs, labels).count() == docs.count()
    assert good_documents(docs, labels.where("quality = 1")).count() == docs.count()
    assert good_documents(docs.limit(0), labels).count() == 0
