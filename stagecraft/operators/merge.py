"""Latest-wins merges keyed by an id, for tables without MERGE support.

The newest row per key is found with ``max(struct(order..., values...))``:
an aggregate that Spark combines map-side, so a key with very many records
costs no more than any other.  Merging into an existing table unions its rows
with the incoming ones and keeps the newest per key, so applying the same
records twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per non-NULL key: the values of its row with the largest ``order``."""
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"v_{c}") for c in values])
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in order], *[F.col(f"_best.v_{c}").alias(c) for c in values])


def merge_latest(existing: DataFrame, incoming: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """The table after upserting ``incoming`` into ``existing`` (both hold key, order and values)."""
    cols = [key, *order, *values]
    return latest_per_key(existing.select(*cols).unionByName(incoming.select(*cols)), key, order, values)
