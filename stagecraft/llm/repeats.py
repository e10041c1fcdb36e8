"""Removal of passages that occur more than once anywhere in a corpus.

A passage is a window of consecutive words. A long window can only repeat if
every shorter window inside it repeats, so the search goes level by level over
window lengths that at most double: 9, 18, 35 words for 35. Only what repeats
at one length is looked at again at the next, until the full length is reached
or no candidate survives.

Below the full length it is enough to count one sub-window for each window,
its least by hash: equal windows choose equal ones, and neighbouring windows
mostly share it, which leaves about a tenth of all positions to shuffle. Within
a block of documents equal rows are joined before the shuffle, so that a
passage found in a third of all documents meets the others only once a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import SPACES, blocks, hashed, mixed, text_buffer, word_spans

#: `run` holds the first window in its upper half and the last in its lower; it is negative if the run repeats for certain.
CANDIDATES = "key bigint, row bigint, run bigint"
RUN = (1 << 63) - 1


def levels(window: int) -> list[int]:
    """Window lengths from a few words up to `window`, each at most twice the one before."""
    out = [window]
    while out[0] > 12:
        out.insert(0, -(-out[0] // 2))
    return out


def _window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each `length` consecutive words, from windows that double until two of them overlap."""
    out, size = words, 1
    while size < length:
        step = min(size, length - size)
        out, size = mixed(out[:-step], out[step:]), size + step
    return out


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """For every `size` consecutive values, where the least is; the first of equals."""
    best, span = np.arange(len(values)), 1
    while span < size:
        step = min(span, size - span)
        left, right = best[:-step], best[step:]
        best, span = np.where(values[right] < values[left], right, left), span + step
    return best


def _joined(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy())


def _level(batches: Iterator[pa.RecordBatch], length: int, window: int) -> Iterator[pa.RecordBatch]:
    """One row for each run of neighbouring windows that share their least sub-window of `length` words.

    A run that an equal sub-window precedes in the block repeats for certain;
    it gets a key of its own and counts twice, which lets it pass.
    """
    for block in blocks(batches, "text"):
        data, bounds = text_buffer(block.column("text"))
        starts, ends, at = word_spans(data, bounds, ~SPACES)
        if len(starts) < window:
            continue
        sizes = np.diff(at)
        is_window = np.repeat(at[1:], sizes) - np.arange(len(starts)) >= window
        if "runs" in block.schema.names:  # only what the level before has found
            runs = block.column("runs")
            flat, each = _joined(runs)
            edges = np.zeros(len(starts) + 1, np.int32)
            first = np.repeat(at[:-1], each) + (flat >> 32)
            last = np.repeat(at[:-1], each) + (flat & 0xFFFFFFFF)
            np.add.at(edges, first, 1)
            np.add.at(edges, last + 1, -1)
            is_window &= np.cumsum(edges[:-1]) > 0
        hashes = _window_hashes(hashed(data, starts, ends), length)
        anchor = _least(hashes, window - length + 1)
        live = np.flatnonzero(is_window[: len(anchor)])
        if not len(live):
            continue
        new = np.append(True, (np.diff(live) != 1) | (np.diff(anchor[live]) != 0) | (np.diff(np.searchsorted(at, live, side="right")) != 0))
        first, last = live[new], live[np.append(np.flatnonzero(new)[1:], len(live)) - 1]
        keys = hashes[anchor[first]]
        _, once, slot, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        certain = (count[slot] > 1).astype(np.uint64) << np.uint64(63)
        doc = np.searchsorted(at, first, side="right") - 1
        row = block.column("row").to_numpy()[doc]
        again = np.ones(len(keys), bool)
        again[once] = False
        keys = np.where(again, mixed(mixed(keys, row.astype(np.uint64)), first.astype(np.uint64)), keys)
        run = ((first - at[doc]).astype(np.uint64) << np.uint64(32) | (last - at[doc]).astype(np.uint64) | certain).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(row), pa.array(run)], ["key", "row", "run"])


def _kept(window: int, text: str, runs: str, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            n_words, n_removed, kept = [], [], []
            for whole, spans in zip(block.column(text), block.column(runs), strict=True):
                own = (whole.as_py() or "").encode().split()
                n_words.append(len(own))
                if found := spans.as_py():
                    edges = np.zeros(len(own) + 1, np.int32)
                    np.add.at(edges, [x >> 32 for x in found], 1)
                    np.add.at(edges, [(x & 0xFFFFFFFF) + window for x in found], -1)
                    stay = np.cumsum(edges[:-1]) == 0
                    own = list(compress(own, stay.tolist()))
                n_removed.append(n_words[-1] - len(own))
                kept.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays([*(block.column(x) for x in names), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], [*names, "n_words", "n_removed", "kept"])

    return run


def without_repeats(docs: DataFrame, window: int = 35, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, n_words, n_removed, and kept, the text without its repeated passages.

    Words are runs of anything but ASCII white space, unchanged. Every word
    covered by a window of `window` words that also starts anywhere else, in the
    same document or another, is removed, the first occurrence too. The words
    that stay are joined by one space. Null and empty texts have no words and
    keep an empty text; a document with fewer words than a window stays whole.
    Rows with equal id and text are documents that repeat each other.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    # One exchange of the texts serves every level; Spark reuses it within the plan.
    rows = rows.withColumn("row", F.xxhash64("id", "text")).repartition(parts, "row")
    found = None
    for length in levels(window):
        level = rows if found is None else rows.join(found, "row")
        seen = level.mapInArrow(lambda batches, length=length: _level(batches, length, window), CANDIDATES).repartition(parts, "key")
        # A key has one uncertain row for each block at most, so no group is large. One sort serves the count and the choice.
        times = F.sum(F.when(F.col("run") < 0, 2).otherwise(1)).over(Window.partitionBy("key"))
        repeated = seen.withColumn("times", times).where("times > 1")
        found = repeated.groupBy("row").agg(F.collect_list(F.col("run").bitwiseAND(F.lit(RUN))).alias("runs"))
    schema = f"id {dict(rows.dtypes)['id']}, n_words bigint, n_removed bigint, kept string"
    out = rows.join(found, "row", "left").select("id", "text", "runs").mapInArrow(_kept(window, "text", "runs", ["id"]), schema)
    return out.withColumnRenamed("id", id)


def repeated_passages_removed(spark, data_dir: str) -> DataFrame:
    """Per document, how many words lie in passages of 35 words that occur elsewhere too, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeats(docs, 35).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
