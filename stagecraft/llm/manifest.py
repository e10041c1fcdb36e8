"""A Merkle manifest: one digest that stands for a whole table, and a proof for every row.

Rows are the leaves of one tree for each group (a source, say), in the order of
their ids; the roots of all groups are the leaves of a last tree. A node is the
digest of up to `WIDTH` consecutive nodes below it.

The rank of a row in its tree, written in base `WIDTH`, is its way down from
the root. So the trees are built by grouping away one digit column after the
other, which nests the nodes below in an array of structs. This happens inside
blocks of bounded size, each in one task, with a single shuffle. The digests of
all blocks are the leaves of the next, much smaller, tier of blocks. On the way
back, one expression over a block's nested structs gives all its rows with their
proofs, and only whole blocks are joined to what lies above them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.warehouse import shared_root

WIDTH = 3
LEVELS = 7  # of the trees in one block, which so holds up to WIDTH ** LEVELS nodes
HEX = 64  # characters of a digest
PATH = "array<struct<left: string, right: string>>"


def leaf(*values: Column) -> Column:
    """The digest of a row: each value's length in bytes, a colon and its text; a dash for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def folded(node: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, node, lambda below, level: F.sha2(F.concat(level.left, below, level.right), 256))


def _stored(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """The rows, written to the shared folder and read again, so that no later loss of a task changes them."""
    rows.write.parquet(f"{folder}/{name}")
    return rows.sparkSession.read.parquet(f"{folder}/{name}")


def _ranked(rows: DataFrame, order: list[str], folder: str, name: str) -> DataFrame:
    """Adds each row's rank in its tree, from 0, and the size of the tree; no tree has to fit into one task."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["tree", *order]
    placed = _stored(rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), folder, name)
    placed = placed.withColumn("part", F.shiftright("place", 33))
    # One row for each tree in each partition.
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(F.col("tree").alias("t"), F.col("part").alias("p"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    joined = placed.join(runs, placed.tree.eqNullSafe(runs.t) & (placed.part == runs.p))
    return joined.withColumn("rank", F.col("place") + F.col("shift")).drop("t", "p", "shift", "place", "part")


def _blocks(nodes: DataFrame) -> DataFrame:
    """tree, size, rank, node and own in blocks: tree, size, rank of the block, its node, and the nested nodes below."""
    digits = [F.expr(f"cast(rank div {WIDTH**k} % {WIDTH} as tinyint)").alias(f"digit{k}") for k in range(LEVELS)]
    rows = nodes.select("tree", "size", F.expr(f"rank div {WIDTH**LEVELS}").alias("block"), *digits, "node", F.col("own").alias("below"))
    rows = rows.repartition("tree", "block")  # all groups below lie within these partitions
    for k in range(LEVELS):
        keys = ["tree", "size", "block", *(f"digit{j}" for j in range(k + 1, LEVELS))]
        rows = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(f"digit{k}", "node", "below"))).alias("below"))
        # A tree that has come down to one node already stays as it is.
        node = F.when(F.col("size") > WIDTH**k, F.sha2(F.array_join("below.node", ""), 256)).otherwise(F.col("below")[0].node)
        rows = rows.select(*keys, node.alias("node"), "below")
    return rows.withColumnRenamed("block", "rank")


def _tiers(nodes: DataFrame, folder: str, name: str) -> list[DataFrame]:
    """Tiers of blocks, until every tree is one block."""
    largest, tiers = nodes.agg(F.max("size")).first()[0] or 0, []
    while True:
        tiers.append(_stored(_blocks(nodes), folder, f"{name}-{len(tiers)}"))
        largest = -(-largest // WIDTH**LEVELS)
        if largest <= 1:
            return tiers
        size = F.expr(f"(size + {WIDTH**LEVELS - 1}) div {WIDTH**LEVELS}")
        nodes = tiers[-1].select("tree", size.alias("size"), "rank", "node", F.lit(True).alias("own"))


def _emitted(below: Column, level: int, size: Column, rank: Column, above: Column) -> Column:
    """All leaves under nested nodes: rank, node, own, and the siblings on the way up."""

    def one(child: Column, place: Column) -> Column:
        nodes = F.array_join(below.node, "")
        siblings = F.struct(nodes.substr(F.lit(1), place * HEX).alias("left"), nodes.substr((place + 1) * HEX + 1, F.lit(WIDTH * HEX)).alias("right"))
        proof = F.concat(F.when(size > WIDTH**level, F.array(siblings)).otherwise(F.array().cast(PATH)), above)
        here = rank * WIDTH + place
        if level:
            return _emitted(child.below, level - 1, size, here, proof)
        return F.array(F.struct(here.alias("rank"), child.node.alias("node"), child.below.alias("own"), proof.alias("proof")))

    return F.flatten(F.transform(below, one))


def _descended(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their proofs. `above` has the proof of each tree's root, and columns that are handed down."""
    carried = [name for name in above.columns if name not in ("tree", "rank", "proof")]
    for tier in reversed(tiers):
        top = above.select(F.col("tree").alias("t"), F.col("rank").alias("r"), F.col("proof").alias("way"), *carried)
        blocks = tier.join(top, tier.tree.eqNullSafe(top.t) & (tier["rank"] == top.r))
        leaves = _emitted(F.col("below"), LEVELS - 1, F.col("size"), F.col("rank"), F.col("way"))
        above = blocks.select("tree", *carried, F.inline(leaves))
        carried = [name for name in carried if name not in ("node", "own")]
        above = above.select("tree", "rank", "proof", "node", "own", *carried)
    return above


def with_proofs(rows: DataFrame, values: list[str], group: str = "source", id: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """One row for each of `rows`: id, group, `keep`, its leaf, and the subroot, root and proof that belong to it.

    The leaf is the digest of the columns `values`. `proof` lists, from the leaf
    up to the root, the digests to the left and to the right of each node on the
    way, so `folded(leaf, proof)` is the root.

    Null ids come first in their group, equal ids follow each other by their
    digests, and rows that repeat are leaves each. A null group is a group, the
    first one; groups are in the order of their UTF-8 bytes, if they are text. An
    empty table gives no rows. Columns that are not named don't matter.
    """
    folder = f"{shared_root(rows.sparkSession)}/manifest-{uuid4().hex}"
    own = F.struct(F.col(f"`{id}`").alias("id"), *(F.col(f"`{name}`").alias(f"keep{k}") for k, name in enumerate(keep or [])))
    leaves = rows.select(F.col(f"`{group}`").alias("tree"), leaf(*(F.col(f"`{name}`") for name in values)).alias("node"), own.alias("own"))
    # Stored first, because finding the ranges would digest every text once more.
    leaves = _ranked(_stored(leaves, folder, "leaves"), ["own.id", "node", "own"], folder, "ranked")
    groups = _tiers(leaves, folder, "groups")

    subroots = groups[-1].select(F.lit(0).alias("tree"), "node", F.col("tree").alias("own"))
    whole = _tiers(_ranked(subroots, ["own"], folder, "subroots"), folder, "whole")
    top = whole[-1].select("tree", "rank", F.array().cast(PATH).alias("proof"), F.col("node").alias("root"))
    tops = _descended(whole, top).select(F.col("own").alias("tree"), F.lit(0).alias("rank"), "proof", F.col("node").alias("subroot"), "root")

    kept = [F.col(f"own.keep{k}").alias(name) for k, name in enumerate(keep or [])]
    return _descended(groups, tops).select(F.col("own.id").alias(id), F.col("tree").alias(group), *kept, F.col("node").alias("leaf"), "subroot", "root", "proof")
