"""Byte size and MD5 of files whose content is stored as numbered lines.

MD5 is sequential, so each file is hashed in one pass.  Spark joins its lines
into blocks of bounded number first, and a task streams through a file's blocks
updating one hash: memory stays bounded however large a file is.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module by value so executors need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMPTY_MD5 = hashlib.md5(b"").hexdigest()
LINES_PER_BLOCK = 1 << 12


def _stream_md5(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, digest, size = None, None, 0
    for batch in batches:
        done = []
        for file_id, block in zip(batch["file_id"].tolist(), batch["block"]):
            if file_id != current:
                if digest:
                    done.append((current, size, digest.hexdigest()))
                current, digest, size = file_id, hashlib.md5(), 0
            else:
                digest.update(b"\n")
                size += 1
            data = block.encode()
            digest.update(data)
            size += len(data)
        yield pd.DataFrame(done, columns=["file_id", "size", "md5"])
    if digest:
        yield pd.DataFrame([(current, size, digest.hexdigest())], columns=["file_id", "size", "md5"])


def lines_md5(lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """file_id, size (bytes of the lines joined by '\\n'), md5 -- for files with lines."""
    # Grouping by file and block stays within the partitions of this exchange.
    rows = lines.select("file_id", "line_no", "line").repartition("file_id")
    own = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    blocks = rows.groupBy("file_id", F.floor(F.col("line_no") / lines_per_block).alias("at")).agg(F.array_join(own["line"], "\n").alias("block"))
    return blocks.sortWithinPartitions("file_id", "at").select("file_id", "block").mapInPandas(_stream_md5, "file_id long, size long, md5 string")
