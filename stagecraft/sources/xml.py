"""Catalog XML bodies as ordered element trees in a variant column.

Parsing is the one Python step: expat runs over each body of an Arrow batch and
emits the tree as JSON text, which ``try_parse_json`` turns into a variant on the
JVM.  Trees leave the task a few at a time, however many documents a batch has.
Every query after the load navigates the variant with native expressions.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import xmlparse

# Ship the parser by value so executors need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[xmlparse.__name__])
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Characters of trees that a task holds before it hands them on.
HELD_CHARS = 1 << 20
#: Documents that a task's parser gets at once.
DOCUMENTS_AT_ONCE = 64
TOO_LARGE = "an element too large for one value"


def parse_batches(batches: Iterator[pa.RecordBatch], body_col: str, tree_bytes: int, held_chars: int = HELD_CHARS) -> Iterator[pa.RecordBatch]:
    """The rows of the batches with ``earlier``, ``_error`` and ``_tree`` (JSON) for their bodies, handed on after ``held_chars`` of trees."""

    def rows(batch: pa.RecordBatch, held: list[tuple]) -> pa.RecordBatch:
        at, earlier, errors, trees = zip(*held)
        kept = {name: batch.column(name).take(pa.array(at)) for name in batch.schema.names if name != body_col}
        return pa.RecordBatch.from_pydict(kept | {"earlier": pa.array(earlier, pa.int32()), "_error": pa.array(errors, pa.string()), "_tree": pa.array(trees, pa.string())})

    for batch in batches:
        held, size = [], 0
        for at, body in enumerate(batch.column(body_col)):
            trees, error = xmlparse.parse_trees(body.as_py(), tree_bytes)
            for earlier, tree in trees or [(0, None)]:
                held.append((at, earlier, error, tree))
                size += len(tree or "")
                if size >= held_chars:
                    yield rows(batch, held)
                    held, size = [], 0
        if held:
            yield rows(batch, held)


def parse_once(files: DataFrame, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``parse`` makes of the files, checkpointed, with few documents at a time in the parser's memory.

    By default a task would get up to 10,000 documents at once. Only the session can set that number.
    """
    conf, size = files.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(size)
    conf.set(size, str(DOCUMENTS_AT_ONCE))
    try:
        return parse(files).checkpoint()
    finally:
        conf.set(size, before)


def parse_documents(files: DataFrame, body_col: str = "body", tree_bytes: int = xmlparse.TREE_BYTES) -> DataFrame:
    """The files with ``tree`` (variant root element, NULL if rejected), ``earlier`` and ``error`` in place of their bodies.

    A document whose tree would exceed ``tree_bytes`` has several rows: trees with
    the same root and the next of its children each. ``earlier`` counts the
    children that the rows before hold; it is 0 for every other document.
    """
    kept = [name for name in files.columns if name != body_col]
    added = T.StructType.fromDDL("earlier int, _error string, _tree string")
    schema = T.StructType([*(files.schema[name] for name in kept), *added])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return parse_batches(batches, body_col, tree_bytes)

    # A step of its own, so that each tree is parsed once.
    trees = files.mapInArrow(parse, schema).withColumn("tree", F.try_parse_json("_tree"))
    too_large = F.when(F.col("tree").isNull(), F.lit(TOO_LARGE))
    return trees.select(*kept, "tree", "earlier", F.coalesce("_error", too_large).alias("error"))
