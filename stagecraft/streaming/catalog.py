"""Book catalogs as a stream: trees, accepted books and rejects, committed together.

Each micro-batch writes its rows to its own ``batch_id`` partition of every
table, and last the file versions that it has seen.  That table is the commit:
the results show only batches that stand in it, and a replayed batch overwrites
its own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans import books as B
from ..sources.xml import parse_documents, parse_once
from ..warehouse import Warehouse, stored
from .ingest import _overwrite_batch, _partitioned

LANDED_DOCUMENTS = "file_id BIGINT, path STRING, landed_at TIMESTAMP_NTZ, body STRING"
TREES, BOOKS, REJECTS, SKIPPED, VERSIONS = "stg_books_stream", "books_stream", "book_rejects_stream", "skipped_stream", "catalog_versions"
SOURCE = ["path", "file_id", "child_index"]


class CatalogIngest:
    """Append the books of each new or changed catalog version exactly once."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        _partitioned(wh, TREES, "path STRING, file_id BIGINT, xml_data VARIANT, batch_id BIGINT")
        _partitioned(wh, BOOKS, f"path STRING, file_id BIGINT, child_index INT, {B.BOOKS_DDL}, batch_id BIGINT")
        _partitioned(wh, REJECTS, "path STRING, file_id BIGINT, child_index INT, book_id STRING, reason STRING, batch_id BIGINT")
        _partitioned(wh, SKIPPED, "path STRING, file_id BIGINT, reason STRING, batch_id BIGINT")
        _partitioned(wh, VERSIONS, "path STRING, file_id BIGINT, landed_at TIMESTAMP_NTZ, digest STRING, batch_id BIGINT")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        wh, own = self.wh, F.lit(batch_id).cast("long").alias("batch_id")
        seen = batch.select("path", "file_id", "landed_at", F.sha2("body", 256).alias("digest"), own)
        earlier = wh.table(VERSIONS).where(F.col("batch_id") < batch_id)
        # A version repeats another when an earlier one of its path has the same body, in this batch or before.
        order = Window.partitionBy("path", "digest").orderBy("batch_id", "landed_at", "file_id")
        first = seen.unionByName(earlier).withColumn("n", F.row_number().over(order)).where((F.col("n") == 1) & (F.col("batch_id") == batch_id))
        parsed = parse_once(batch.join(first.select("file_id"), "file_id", "left_semi"), parse_documents)
        trees = parsed.where(F.col("tree").isNotNull())
        typed = stored(B.typed_books(B.candidate_texts(B.candidates(trees))).select(*SOURCE, *B.BOOK_COLUMNS, "reason"), "books")
        good, bad = F.col("reason").isNull(), F.col("reason").isNotNull()
        _overwrite_batch(wh, TREES, trees.select("path", "file_id", "tree", own))
        _overwrite_batch(wh, BOOKS, typed.where(good).select(*SOURCE, *B.BOOK_COLUMNS, own))
        _overwrite_batch(wh, REJECTS, typed.where(bad).select(*SOURCE, "book_id", "reason", own))
        _overwrite_batch(wh, SKIPPED, parsed.where(F.col("tree").isNull()).select("path", "file_id", "error", own))
        _overwrite_batch(wh, VERSIONS, seen)

    def run(self, landing_dir: str, checkpoint: str | None = None, files_per_batch: int = 64) -> DataFrame:
        """Process everything landed so far, then stop; rerun to pick up new files."""
        source = self.wh.spark.readStream.schema(LANDED_DOCUMENTS).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
        query = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint or self.wh.folder("_streams", "catalog_ingest"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.committed(BOOKS)

    def committed(self, table: str) -> DataFrame:
        """The rows of the batches that are complete."""
        done = self.wh.table(VERSIONS).select("batch_id").distinct()
        return self.wh.table(table).join(done, "batch_id", "left_semi").drop("batch_id")
