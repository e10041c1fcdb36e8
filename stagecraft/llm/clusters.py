"""Clusters of vectors around centroids, with Orchard's search for the nearest one.

Every centroid has a list of all others by their distance from it. A vector
starts at some centroid and follows its list. Whenever a listed centroid is
closer, the search goes on in that one's list; centroids already looked at are
marked and skipped. It ends at the first entry that is more than twice as far
from the current centroid as the vector is, because by the triangle inequality
no later one can be closer. All numbers are integers, so the result does not
depend on how the vectors are split over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: Squared distances of longer components might not fit into 64 bits.
LONGEST = 1 << 27
#: Numbers that a block of vectors and its marks may take at once.
BLOCK = 1 << 21


class Centroids:
    """Centroids with each one's list of the others, nearest first."""

    def __init__(self, places: np.ndarray):
        self.places = places
        self.apart = np.stack([((places - own) ** 2).sum(axis=1) for own in places])
        self.lists = np.argsort(self.apart, axis=1, kind="stable")

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector and its squared distance; the smaller number of equals."""
        best = np.zeros(len(vectors), np.int64)
        least = ((vectors - self.places[0]) ** 2).sum(axis=1)
        seen = np.zeros((len(vectors), len(self.places)), bool)
        seen[:, 0] = True
        live, entry = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        while len(live):
            listed = self.lists[best[live], entry[live]]
            # Twice the distance is four times its square. Those exactly there may still be as close.
            near = self.apart[best[live], listed] <= 4 * least[live]
            live, listed = live[near], listed[near]
            entry[live] += 1
            new = ~seen[live, listed]
            asked, other = live[new], listed[new]
            seen[asked, other] = True
            distance = ((vectors[asked] - self.places[other]) ** 2).sum(axis=1)
            closer = (distance < least[asked]) | ((distance == least[asked]) & (other < best[asked]))
            asked = asked[closer]
            best[asked], least[asked], entry[asked] = other[closer], distance[closer], 0
            live = live[entry[live] < len(self.places)]
        return best, least


def _scaled(lists: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold `size` finite components, and these as integers."""
    good = pc.equal(pc.list_value_length(lists), size).fill_null(False).to_numpy(zero_copy_only=False)
    values = lists.filter(pa.array(good)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)  # a null component has become NaN
    good[good] = finite
    scaled = np.floor(values[finite] * SCALE)
    if np.abs(scaled).max(initial=0) > LONGEST:
        raise ValueError(f"components beyond {LONGEST // SCALE} are too large for exact distances")
    return np.flatnonzero(good), scaled.astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], size: int, count: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of the usable rows, some at a time."""
    step = max(1, BLOCK // (size + count))
    for batch in batches:
        for k in range(0, batch.num_rows, step):
            block = batch.slice(k, step)
            rows, vectors = _scaled(block.column("vector"), size)
            yield block.column("id").take(pa.array(rows)), vectors


def _seeds(rows: DataFrame, size: int, count: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of seed and id, in that order."""
    usable = (F.size("vector") == size) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.where(usable).orderBy(order, "vector").limit(count).select("vector").collect()
    return np.floor(np.array([row.vector for row in first], np.float64).reshape(-1, size) * SCALE).astype(np.int64)


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the mean of its vectors, rounded down."""
    size = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        for _, vectors in _blocks(batches, size, len(centroids)):
            best, _ = search.nearest(vectors)
            order = np.argsort(best, kind="stable")
            held, first = np.unique(best[order], return_index=True)
            if len(held):
                total = np.add.reduceat(vectors[order], first, axis=0)
                cells = pa.array(np.tile(np.arange(size), len(held)), pa.int32())
                counts = np.repeat(np.diff(np.append(first, len(best))), size)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(held, size)), cells, pa.array(total.ravel()), pa.array(counts)], ["cluster", "cell", "total", "n"])

    parts = rows.mapInArrow(sums, "cluster bigint, cell int, total bigint, n bigint")
    # One number for each component of each centroid.
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        moved[row.cluster, row.cell] = int(row.total) // row.n
    return moved


def _assigned(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """id, cluster and distance of every usable vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        for ids, vectors in _blocks(batches, centroids.shape[1], len(centroids)):
            best, least = search.nearest(vectors)
            yield pa.RecordBatch.from_arrays([ids, pa.array(best, pa.int32()), pa.array(least)], ["id", "cluster", "distance"])

    return rows.mapInArrow(assign, f"id {dict(rows.dtypes)['id']}, cluster int, distance bigint")


def clustered(rows: DataFrame, count: int = 8, rounds: int = 10, size: int = 64, seed: int = 3, id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Vectors in `count` clusters after `rounds` rounds, and the centroids as integers of 1/1024.

    The table has id, cluster and distance (squared, in the same unit). Vectors
    of another size than `size`, null ones and those with null or non-finite
    components are left out; other columns don't matter. Equal vectors are in one
    cluster, equal distances go to the smaller number, and a centroid without
    vectors stays where it is. The first centroids are the vectors with the
    smallest SHA-256 of seed and id, so fewer vectors than `count` give fewer
    clusters, and an empty table none. Components beyond 131072 raise an error.
    """
    rows = rows.select(F.col(f"`{id}`").alias("id"), F.col(f"`{vector}`").alias("vector"))
    centroids = _seeds(rows, size, count, seed)
    if not len(centroids):
        return rows.where("false").selectExpr("id", "0 as cluster", "0L as distance").withColumnRenamed("id", id), centroids
    for _ in range(rounds):
        moved = _moved(rows, centroids)
        if np.array_equal(moved, centroids):
            break  # further rounds would change nothing
        centroids = moved
    return _assigned(rows, centroids).withColumnRenamed("id", id), centroids


def vector_clusters(spark, data_dir: str) -> DataFrame:
    """All embeddings in eight clusters, with each cluster's centroid and how far its vectors lie from it in all."""
    out, centroids = clustered(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    # One row for each cluster.
    inertia = {row.cluster: row.sum for row in out.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    facts = [(k, inertia.get(k, 0), sum(inertia.values()), ",".join(map(str, place))) for k, place in enumerate(centroids.tolist())]
    names = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid string")
    return out.join(F.broadcast(names), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
