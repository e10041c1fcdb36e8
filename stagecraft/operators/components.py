"""Connected components of a graph too large for one machine.

Alternating large-star and small-star steps hang every node ever closer to the
smallest node of its component. The number of rounds grows with the logarithm
of the longest chain, and a node with very many neighbours is reduced to its
minimum before the shuffle. Every round's edges are checkpointed in the folder
that the cluster shares, so a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hung(edges: DataFrame, small: bool) -> DataFrame:
    """One star step over edges with a > b; `small`: towards smaller neighbours only."""
    around = edges if small else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    if small:
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    else:
        moved = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    return moved.where("a <> b").distinct()


def connected(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with an edge to another; component is its smallest reachable node.

    Edges with a null end, edges of a node to itself and repeated edges are ignored.
    """
    own = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    edges = own.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b"))).distinct().checkpoint()
    state = None
    while True:
        digest = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if digest == state or not digest[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state, edges = digest, _hung(_hung(edges, small=False), small=True).checkpoint()


def components(links: DataFrame, entity: str, key: str, label: str) -> DataFrame:
    """Smallest ``label`` of each entity's component, over entities that share keys.

    ``links`` has one row per (entity, key, label); an entity with no key
    should appear once with a NULL key; unlinked entities need different labels.  Returns (entity, comp) where comp is
    the smallest label reachable through shared keys.
    """
    own = links.groupBy(entity).agg(F.min(label).alias("_label")).checkpoint()
    labelled = links.where(F.col(key).isNotNull()).select(entity, key).join(own, entity)
    # Entities of a key hang on its smallest label: one edge each, not one for each pair.
    hubs = labelled.groupBy(key).agg(F.min("_label").alias("_hub"))
    reached = connected(labelled.join(hubs, key), "_label", "_hub")
    return own.join(reached, F.col("_label") == F.col("node"), "left").select(entity, F.coalesce("component", "_label").alias("comp"))
