"""Approximate aggregates for large inputs: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str, rsd: float = 0.005) -> Column:
    """HyperLogLog++ distinct count; 0.5% relative standard deviation by default."""
    return F.approx_count_distinct(col, rsd=rsd).cast("double")


def approx_quantiles(col: str, qs: list[float], accuracy: int = 2000) -> Column:
    """Greenwald-Khanna quantiles: values from the group whose rank is within n/accuracy."""
    return F.percentile_approx(col, qs, accuracy)


def heavy_hitters(df: DataFrame, item: str, share: float) -> DataFrame:
    """Items holding at least ``share`` of all rows, with their counts.

    A frequent-items sketch (Karp et al.) finds at most 1/support candidates
    in one pass; a second pass counts just those candidates.  The candidate
    list is bounded by 1/support, so it is broadcast.
    """
    support = share / 2
    cand = df.stat.freqItems([item], support=support)
    cand_items = cand.select(F.explode(F.col(f"{item}_freqItems")).alias(item)).where(F.col(item).isNotNull())
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    counts = (
        df.join(F.broadcast(cand_items), item, "left_semi")
        .groupBy(item)
        .agg(F.count(F.lit(1)).alias("total"))
    )
    return counts.crossJoin(F.broadcast(total)).where(F.col("total") >= F.col("_n") * share).drop("_n")
