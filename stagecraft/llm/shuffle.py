"""A uniform shuffle of rows into shards of exact size.

How many rows go from each partition to each shard is drawn first, as one
matrix with the law that a uniform permutation would give it: row by row, each
a multivariate hypergeometric draw from the room that the shards have left.
Then every partition is permuted on its own and dealt out by its row of the
matrix, and every shard is permuted again. Each permutation of the rows is
equally likely, yet no task ever sorts more than a partition or a slice of a
shard, and the driver handles counts only.
"""

from __future__ import annotations

import json
import math
from random import Random

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.warehouse import shared_root

#: Rows that one task orders at a time within a shard, on average.
SLICE_ROWS = 50_000


def drawn(rng: Random, wanted: int, others: int, n: int) -> int:
    """How many of `n` rows drawn without replacement are among the `wanted`: a hypergeometric number."""
    low, high = max(0, n - others), min(n, wanted)
    mean = n * wanted / max(wanted + others, 1)
    width = 12 * math.sqrt(mean * others / max(wanted + others, 1)) + 30  # beyond it the probability is below 1e-30
    low, high = max(low, int(mean - width)), min(high, int(mean + width) + 1)
    k = np.arange(low, high, dtype=float)
    steps = np.log((wanted - k) / (k + 1)) + np.log((n - k) / (others - n + k + 1))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    weight = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(weight, rng.random() * weight[-1], side="right"))


def matrix(sizes: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows from each partition to each shard; shard totals differ by one at most."""
    rng, total = Random(seed), sum(sizes)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    out = []
    for size in sizes:
        row, others = [], sum(room)
        for k, wanted in enumerate(room):
            others -= wanted
            row.append(drawn(rng, wanted, others, size - sum(row)))
            room[k] -= row[-1]
        out.append(row)
    return out


def shuffled(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """`rows` with `shard`, from 0, and `slot`, the place in the shard, without gaps from 0; columns of these names are replaced.

    Shard sizes differ by at most one row. The same rows in the same partitions
    and the same seed give the same result. Columns are not looked at: nulls,
    ties and repeated rows are dealt like any other. The rows are written to the
    cluster's shared folder once, so leave out columns that can be joined later.
    """
    spark = rows.sparkSession
    shared_root(spark)
    place, own = "place before the shuffle", [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    row = F.struct(*(F.col(f"`{c}`") for c in own)).alias("row")
    rows = rows.select(row, F.monotonically_increasing_id().alias(place)).checkpoint()
    part = F.shiftright(place, 33)
    sizes = sorted(map(tuple, rows.groupBy(part.alias("part")).count().collect()))  # a row for each partition
    total = sum(n for _, n in sizes)
    ends = [{"part": p, "ends": np.cumsum(row).tolist()} for (p, _), row in zip(sizes, matrix([n for _, n in sizes], shards, seed))]
    plan = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(ends)), "array<struct<part: bigint, ends: array<bigint>>>")))

    first, second = F.xxhash64(F.lit(2 * seed), place), F.xxhash64(F.lit(2 * seed + 1), place)
    slices = max(1, total // shards // SLICE_ROWS)
    local = F.row_number().over(Window.partitionBy("part").orderBy(first, place))
    dealt = rows.withColumn("part", part).withColumn("local", local).join(F.broadcast(plan), "part")
    dealt = dealt.withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("local"))))
    # Slices cut the range of the second key evenly, in its order.
    dealt = dealt.withColumn("key", second).withColumn("slice", F.floor((F.shiftrightunsigned("key", 33) * slices) / F.lit(1 << 31)))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "slice").agg(F.count("*").alias("n")).select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("key", place))
    out = dealt.withColumn("within", within).join(offsets, ["shard", "slice"])
    return out.select("row.*", "shard", (F.col("before") + F.col("within") - 1).alias("slot"))


def document_shards(spark, data_dir: str) -> DataFrame:
    """All documents dealt at random over 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffled(docs, 16).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
