"""Multiset differences between consecutive versions of the same path."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(versions: DataFrame, group: str, order: list[str]) -> DataFrame:
    """(group, from_file_id, to_file_id, ...) for consecutive versions of each group.

    The window sees one row per version, bounded by the number of files.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return (
        versions.withColumn("from_file_id", F.lag("file_id").over(w))
        .where(F.col("from_file_id").isNotNull())
        .withColumnRenamed("file_id", "to_file_id")
    )


def multiset_diff(items: DataFrame, pairs: DataFrame, item: str) -> DataFrame:
    """kept, added, removed per pair, comparing the versions' items by multiplicity.

    ``items`` has file_id and ``item``; ``pairs`` has from_file_id and to_file_id.
    Counts are aggregated per (version, item) first, then both sides of each
    pair meet on (pair, item) -- a shuffle keyed by item, with no hot group.
    """
    counts = items.groupBy("file_id", item).agg(F.count(F.lit(1)).alias("n"))
    old = pairs.join(counts.withColumnRenamed("file_id", "from_file_id"), "from_file_id").select(
        "from_file_id", "to_file_id", item, F.col("n").alias("n_old"), F.lit(0).cast("long").alias("n_new")
    )
    new = pairs.join(counts.withColumnRenamed("file_id", "to_file_id"), "to_file_id").select(
        "from_file_id", "to_file_id", item, F.lit(0).cast("long").alias("n_old"), F.col("n").alias("n_new")
    )
    both = old.unionByName(new).groupBy("from_file_id", "to_file_id", item).agg(
        F.sum("n_old").alias("o"), F.sum("n_new").alias("w")
    )
    per_pair = both.groupBy("from_file_id", "to_file_id").agg(
        F.sum(F.least("o", "w")).alias("kept"),
        F.sum(F.col("w") - F.least("o", "w")).alias("added"),
        F.sum(F.col("o") - F.least("o", "w")).alias("removed"),
    )
    return pairs.join(per_pair, ["from_file_id", "to_file_id"], "left").na.fill(0, ["kept", "added", "removed"])
