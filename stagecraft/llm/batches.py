"""Columns computed from whole documents, block by block, inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .words import blocks

#: Bytes of text that are worked on at once; the arrays made from them take many times as much.
BLOCK_BYTES = 1 << 20


def with_column(docs: DataFrame, text: str, into: str, kind: str, compute: Callable[[pa.RecordBatch], pa.Array], limit: int = BLOCK_BYTES) -> DataFrame:
    """The rows of `docs` with the column `into` of type `kind` (DDL), which replaces any column of that name.

    `compute` gets slices of up to `limit` bytes of text, with all columns of `docs`, and
    returns the new column's values in the order of the rows.
    """
    kept = [field.name for field in docs.schema if field.name.lower() != into.lower()]
    added = T.StructType.fromDDL(f"`{into}` {kind}").fields[0]
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in docs.schema if f.name in kept), added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, limit):
            values = compute(block)
            yield pa.RecordBatch.from_arrays([*(block.column(name) for name in kept), values], [*kept, into])

    return docs.mapInArrow(run, schema)
