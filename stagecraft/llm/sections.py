"""Token counts of parts of documents, from one encoding of each whole document.

Encoding parts on their own gives other tokens than the whole text has. Here
each document is encoded once, every token is mapped to its span of characters,
and spans are joined to sections. A token that crosses a boundary goes whole to
one section: the one that holds most of its bytes, the earlier of equals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokenizer import Encoder, tokenizer_json
from .words import blocks, text_buffer


def attributed(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each span, which of the sections between `bounds` holds most of it; the first of equals."""
    first = np.searchsorted(bounds, starts, side="right") - 1
    last = np.searchsorted(bounds, ends, side="left") - 1
    best, most = first.copy(), np.minimum(ends, bounds[first + 1]) - starts
    crossing = np.flatnonzero(last > first)
    step = 1
    while len(crossing):
        section = first[crossing] + step
        held = np.minimum(ends[crossing], bounds[section + 1]) - bounds[section]
        more = held > most[crossing]
        best[crossing[more]], most[crossing[more]] = section[more], held[more]
        step += 1
        crossing = crossing[first[crossing] + step <= last[crossing]]
    return best


def section_tokens(docs: DataFrame, cuts: str | None = None, tokenizer: str | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per section of each document: id, section from 0, its start and stop in characters, and n_tokens.

    `cuts` names an array column with the characters at which new sections
    start, in ascending order; others than those inside the text are ignored,
    null means none. Without it every line is a section, its line break
    included. The counts of a document add up to the tokens of its whole text.
    A null or empty text is one section without tokens.
    """
    source = tokenizer_json(tokenizer)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), *([F.col(cuts).cast("array<bigint>").alias("cuts")] if cuts else []))
    kind = dict(rows.dtypes)["id"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(source)
        for block in blocks(batches, "text"):
            data, bounds = text_buffer(block.column("text"))
            ids, _ = encoder.ids(data, bounds)
            chars = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
            at = np.searchsorted(chars, bounds)
            if cuts:
                lists = block.column("cuts").fill_null([]) if block.column("cuts").null_count else block.column("cuts")
                owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                place = lists.flatten().to_numpy(zero_copy_only=False)
                inside = (place > 0) & (place < np.diff(at)[owner])
                cut = np.unique(chars[at[owner[inside]] + place[inside].astype(np.int64)]) if inside.any() else np.zeros(0, np.int64)
            else:
                cut = np.flatnonzero(data == 0x0A) + 1
            cut = np.setdiff1d(cut, bounds)  # each document has its own first section, an empty one too
            edges = np.sort(np.concatenate([bounds, cut]))
            doc = np.concatenate([np.arange(block.num_rows), np.searchsorted(bounds, cut, side="right") - 1])
            order = np.lexsort((np.concatenate([bounds[:-1], cut]), doc))
            doc = doc[order]
            ends = np.cumsum(encoder.sizes[ids])
            tokens = np.bincount(attributed(ends - encoder.sizes[ids], ends, edges), minlength=len(doc)) if len(ids) else np.zeros(len(doc), np.int64)
            new = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
            number = np.arange(len(doc)) - np.repeat(new, np.diff(np.append(new, len(doc))))
            limits = np.searchsorted(chars, edges)
            yield pa.RecordBatch.from_arrays([block.column("id").take(pa.array(doc)), *(pa.array(x.astype(np.int64)) for x in (number, limits[:-1] - at[doc], limits[1:] - at[doc], tokens))], ["id", "section", "start", "stop", "n_tokens"])

    return rows.mapInArrow(count, f"id {kind}, section bigint, start bigint, stop bigint, n_tokens bigint").withColumnRenamed("id", id)


def line_tokens(spark, data_dir: str) -> DataFrame:
    """How many tokens of each whole document every line of it accounts for."""
    return section_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
