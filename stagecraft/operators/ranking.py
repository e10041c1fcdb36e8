"""Global ranks without moving every row into one partition.

``rank() OVER (ORDER BY x DESC)`` with no partition runs in a single task.
A rank depends only on how many rows have each larger value, so rows are first
counted per distinct value. The counts are range-partitioned and written once:
each slice is an ordered stretch of values, its total gives the offset of the
slices after it, and the ranks join back to the rows. Any number of equal
values is one count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..warehouse import shared_root


def global_rank_desc(df: DataFrame, value: str, slices: int | None = None) -> DataFrame:
    """Add ``rank`` = 1 + number of rows with a larger ``value`` (NULLs rank last)."""
    spark = df.sparkSession
    shared_root(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    # Range boundaries are sampled anew by every run of the plan, so both uses below read one written copy.
    sliced = counts.repartitionByRange(n, F.col("_value").desc_nulls_last()).withColumn("_slice", F.spark_partition_id()).checkpoint()
    # One row per slice: a handful of rows, so an unpartitioned window is fine here.
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy("_slice").agg(F.sum("_n").alias("_size"))
    offsets = sizes.select("_slice", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    larger = Window.partitionBy("_slice").orderBy(F.col("_value").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_offset") + F.coalesce(F.sum("_n").over(larger), F.lit(0))
    ranks = sliced.join(F.broadcast(offsets), "_slice").select("_value", (before + 1).cast("int").alias("rank"))
    return df.join(ranks, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")
