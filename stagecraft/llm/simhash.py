"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in at most three of their 64 bits agree on at least
one of four 16-bit quarters, and, as the same holds for what is left, on one of
four 12-bit parts of the rest. So each fingerprint goes to 16 shards, named by
28 bits, and any two that link meet in one of them. A shard's fingerprints form
a BK-tree: children hang on edges keyed by their Hamming distance to the
parent, and a search follows only edges within the radius. Each tree is sent to
the task that holds its shard's searches rather than to all tasks, because the
trees of all shards together grow with the corpus.

Equal fingerprints are one node, and each shard returns a spanning forest of
its links, not the links, so large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.operators.components import connected
from stagecraft.warehouse import shared_root

from .batches import with_column
from .words import LOWER, SPACES, text_buffer, word_spans

#: Shingles hashed at once, and pairs of search and tree node followed at once.
CHUNK = 1 << 20


def fingerprint(text: bytes, size: int) -> int:
    """Bit k is 1 if it is set in over half the hashes of all `size`-word shingles of a lower-cased text."""
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    data = np.frombuffer(joined, np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), ~SPACES)
    last = max(len(words) - size + 1, 1)
    starts, ends = starts[:last].tolist(), ends[min(size, len(words)) - 1 :].tolist()
    totals = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, last, CHUNK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[k : k + CHUNK], ends[k : k + CHUNK])], "<u8")
        totals += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * totals > last, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, size: int = 3, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """`docs` with the SimHash of each whole text as a signed 64-bit column; null and empty texts get 0."""

    def compute(block: pa.RecordBatch) -> pa.Array:
        data, bounds = text_buffer(block.column(text))
        low = LOWER[data].tobytes()
        return pa.array(np.array([fingerprint(low[a:b], size) for a, b in zip(bounds, bounds[1:])], np.uint64).view(np.int64))

    return with_column(docs, text, into, "bigint", compute)


class Forest:
    """The BK-trees of many shards; the items of a shard stand together and differ."""

    def __init__(self, prints: np.ndarray, new_shard: np.ndarray):
        self.prints = prints
        self.root = np.flatnonzero(new_shard)[np.cumsum(new_shard) - 1]
        parents, edges, children = [], [], []
        live = np.flatnonzero(~new_shard)
        parent = self.root[live]
        while len(live):
            edge = np.bitwise_count(prints[live] ^ prints[parent]).astype(np.int64)
            order = np.lexsort((live, edge, parent))
            live, parent, edge = live[order], parent[order], edge[order]
            head = np.append(True, (parent[1:] != parent[:-1]) | (edge[1:] != edge[:-1]))
            parents.append(parent[head])
            edges.append(edge[head])
            children.append(live[head])
            parent = live[head][np.cumsum(head) - 1][~head]
            live = live[~head]
        join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
        keys, children = join(parents) * 128 + join(edges), join(children)
        order = np.argsort(keys)
        self.keys, self.children = keys[order], children[order]

    def links(self, searches: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a search and another item of its shard within the radius."""
        stack = [(searches, self.root[searches])]
        while stack:
            search, node = stack.pop()
            if len(search) > CHUNK:
                stack += [(search[CHUNK:], node[CHUNK:])]
                search, node = search[:CHUNK], node[:CHUNK]
            distance = np.bitwise_count(self.prints[search] ^ self.prints[node]).astype(np.int64)
            near = (distance <= radius) & (search != node)
            yield search[near], node[near]
            first = np.searchsorted(self.keys, node * 128 + np.maximum(distance - radius, 0))
            count = np.searchsorted(self.keys, node * 128 + np.minimum(distance + radius, 127), side="right") - first
            if total := int(count.sum()):
                owner = np.repeat(np.arange(len(search)), count)
                child = self.children[np.arange(total) - np.repeat(np.cumsum(count) - count, count) + first[owner]]
                stack.append((search[owner], child))


def united(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels, each the least of its group, after groups that a pair links have become one."""
    while True:
        a, b = label[left], label[right]
        if not (apart := a != b).any():
            return label
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(label, label[label]):
            label = label[label]


def _shard_links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def searched(rows: pa.Table) -> pa.RecordBatch:
            shard, prints = (rows.column(x).to_numpy() for x in ("shard", "fingerprint"))
            new = np.append(True, shard[1:] != shard[:-1])
            alone = new & np.append(new[1:], True)
            prints, new = prints[~alone].view(np.uint64), new[~alone]
            label = np.arange(len(prints))
            if len(prints):
                forest = Forest(prints, new)
                for left, right in forest.links(label.copy(), radius):
                    label = united(label, left, right)
            linked = label != np.arange(len(prints))
            return pa.RecordBatch.from_arrays([pa.array(prints[linked].view(np.int64)), pa.array(prints[label[linked]].view(np.int64))], ["a", "b"])

        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) >= CHUNK:  # all shards but the last are complete
                rows = pa.Table.from_batches(held)
                shard = rows.column("shard").to_numpy()
                cut = int(np.searchsorted(shard, shard[-1]))
                if cut:
                    yield searched(rows.slice(0, cut))
                    held = rows.slice(cut).to_batches()
        if held:
            yield searched(pa.Table.from_batches(held))

    return run


def _shards(prints: Column) -> Column:
    """The names of the 16 shards of a fingerprint: which quarter, which part of the rest, and their bits."""
    names = []
    for quarter in range(4):
        own = F.shiftrightunsigned(prints, 16 * quarter).bitwiseAND(F.lit(0xFFFF))
        low = prints.bitwiseAND(F.lit((1 << 16 * quarter) - 1))
        high = F.shiftleft(F.shiftrightunsigned(F.shiftrightunsigned(prints, 16 * quarter), 16), 16 * quarter)
        rest = low.bitwiseOR(high)
        for part in range(4):
            bits = F.shiftrightunsigned(rest, 12 * part).bitwiseAND(F.lit(0xFFF))
            names.append(F.shiftleft(own, 12) + bits + F.lit((4 * quarter + part) << 28))
    return F.array(*names)


def components(docs: DataFrame, radius: int = 3, id: str = "doc_id") -> DataFrame:
    """(fingerprint, component) for all rows; component is the smallest id reachable by links.

    Fingerprints link at `radius` (3 or less) differing bits or fewer. Null ids
    take part but never name a component that has another id.
    """
    if not 0 <= radius <= 3:
        raise ValueError("shards find all links only for a radius of 3 or less")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = docs.groupBy("fingerprint").agg(F.min(id).alias("least"))
    shards = nodes.select(F.explode(_shards(F.col("fingerprint"))).alias("shard"), "fingerprint")
    near = shards.repartition(parts, "shard").sortWithinPartitions("shard").mapInArrow(_shard_links(radius), "a bigint, b bigint")
    reached = connected(near, "a", "b")
    joined = nodes.join(reached, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("root"))
    names = joined.groupBy("root").agg(F.min("least").alias("component"))
    return joined.join(names, "root").select("fingerprint", "component")


def near_duplicates(docs: DataFrame, size: int = 3, radius: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, fingerprint (16 hex digits) and component_id, the smallest id that links of near copies reach.

    Texts are compared with A-Z in lower case, as shingles of `size` words; one
    with fewer words is a single shingle. Texts without words, null ones too,
    have fingerprint 0 and link like any other. Repeated rows are near copies
    of each other and each return a row.
    """
    shared_root(docs.sparkSession)
    prints = with_fingerprints(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), size).drop("text").checkpoint()
    found = prints.join(components(prints, radius, "id"), "fingerprint")
    return found.select(F.col("id").alias(id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def deduplicated(docs: DataFrame, size: int = 3, radius: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near copies, columns unchanged: the one with the smallest id.

    Among rows that share this id one stays; a group without any id keeps one row.
    """
    shared_root(docs.sparkSession)
    row = F.xxhash64(id, text)
    prints = with_fingerprints(docs.select(F.col(id).alias("id"), F.col(text).alias("text"), row.alias("row")), size).drop("text").checkpoint()
    first = F.struct(F.col("id").isNull().alias("none"), F.col("id"), F.col("row"))
    best = prints.join(components(prints, radius, "id"), "fingerprint").groupBy("component", F.when(F.col("component").isNull(), F.col("fingerprint"))).agg(F.min(first).alias("best"))
    stays, mark = best.select(F.col("best.row").alias("row")), "row of a near copy"
    return docs.withColumn(mark, row).join(stays, F.col(mark) == F.col("row"), "left_semi").dropDuplicates([mark]).drop(mark)


def near_duplicate_components(spark, data_dir: str) -> DataFrame:
    """Every document's SimHash over 3-word shingles and its group of near copies, at 3 or fewer differing bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), 3, 3)
