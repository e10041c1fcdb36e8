import random

from pyspark.sql import functions as F

from stagecraft.llm import paragraphs as P


def test_differing_paragraphs_are_recovered(make):
    rng = random.Random(2)
    text = lambda n: [f"Part {rng.randrange(10**6)}." for _ in range(n)]
    rows = []
    for n in (0, 1, 5, 40, 900):
        own = text(n)
        for m in (0, 1, 3, 20, 200):
            rows.append((" ".join(own), "\n".join(own[m:] + text(m))))
    rows += [(None, ""), (None, "a"), ("a\n\na\nb", "b\na"), ("same", "same")]
    out = P.with_sketch(P.with_sketch(make(rows, "a string, b string"), F.col("a"), "left"), F.col("b"), "right")
    out = P.with_differences(out, "left", "right", "d").withColumn("near", P.likeness("left", "right", "d"))
    out = out.withColumn("fa", P.fingerprint("left")).withColumn("fb", P.fingerprint("right"))
    for r in out.collect():
        a, b = set(r.left.digests), set(r.right.digests)
        assert sorted(r.d) == sorted(a ^ b)
        assert r.near == (len(a & b) / len(a | b) if a | b else 1.0)
        assert (r.fa == r.fb) == (a == b)


def test_an_edited_letter_changes_one_short_sentence(make):
    own = " ".join(f"Part {k}." for k in range(100))
    out = P.with_sketch(P.with_sketch(make([(own, own.replace("Part 50.", "Port 50."))], "a string, b string"), F.col("a"), "left"), F.col("b"), "right")
    row = P.with_differences(out, "left", "right", "d").select(P.likeness("left", "right", "d").alias("near")).first()
    assert row.near == 99 / 101
