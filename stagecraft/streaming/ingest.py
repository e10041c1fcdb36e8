"""Streaming ingestion of landed retail file versions.

Each landed file holds the lines of one file version (``LANDED_SCHEMA``).
The file source picks files up in modification-time order; every micro-batch
is handled in ``foreachBatch`` with ordinary DataFrame operations.

Exactly-once: each batch's output goes to its own ``batch_id`` partition,
written with dynamic partition overwrite.  A batch replayed after a restart
overwrites its own partition instead of appending twice, and the stream's
checkpoint (under the warehouse folder) resumes after the last committed
batch, so no version is skipped or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.merge import merge_latest
from ..sources import csv
from ..warehouse import Warehouse, stored

LANDED_SCHEMA = "file_id BIGINT, path STRING, landed_at TIMESTAMP_NTZ, line_no INT, line STRING"

SALES_STREAM = "raw_sales_stream"
SALES_STREAM_DDL = (
    "path STRING, file_id BIGINT, line_no INT, sale_id BIGINT, customer_id BIGINT, product_id BIGINT, "
    "sale_date DATE, quantity BIGINT, unit_price DECIMAL(10,2), landed_at TIMESTAMP_NTZ, batch_id BIGINT"
)
STREAM_REJECTS_DDL = "path STRING, line_no INT, record STRING, error STRING, batch_id BIGINT"
SEEN_DDL = "path STRING, file_id BIGINT, landed_at TIMESTAMP_NTZ, digest STRING, appended BOOLEAN, batch_id BIGINT"


def landed_stream(spark: SparkSession, landing_dir: str, prefix: str | None = None, files_per_batch: int = 64) -> DataFrame:
    """The landing folder as a stream of lines with a declared schema."""
    s = spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    return s if prefix is None else s.where(F.startswith(F.col("path"), F.lit(prefix)))


def _partitioned(wh: Warehouse, table: str, ddl: str) -> None:
    if not wh.exists(table):
        wh.spark.sql(f"CREATE TABLE {wh.name(table)} ({ddl}) USING parquet PARTITIONED BY (batch_id)")


def _overwrite_batch(wh: Warehouse, table: str, df: DataFrame) -> None:
    """Replace the partition of this batch only; insertInto takes the mode from the session, not from an option."""
    target = wh.table(table).schema
    cols = [F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)]
    conf, mode = df.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(mode)
    conf.set(mode, "dynamic")
    try:
        df.select(*cols).write.insertInto(wh.name(table), overwrite=True)
    finally:
        conf.set(mode, before)


def _digests(lines: DataFrame) -> DataFrame:
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("second")).cast("decimal(38,0)")
    return lines.groupBy("file_id", "path", "landed_at").agg(
        F.concat_ws(":", F.count(F.lit(1)).cast("string"), F.sum(h1).cast("string"), F.sum(h2).cast("string")).alias("digest")
    )


class SalesIngest:
    """Append each new or changed sales version's valid records exactly once."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        _partitioned(wh, SALES_STREAM, SALES_STREAM_DDL)
        _partitioned(wh, "stream_rejects", STREAM_REJECTS_DDL)
        _partitioned(wh, "stream_versions", SEEN_DDL)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        wh = self.wh
        versions = _digests(batch).checkpoint()
        earlier = wh.table("stream_versions").where(F.col("batch_id") < batch_id).select("path", "digest", "landed_at", "file_id")
        # A version repeats an earlier one when an earlier version of its path
        # (from an earlier batch or earlier in this batch) has the same digest.
        both = versions.select("path", "digest", "landed_at", "file_id").unionByName(earlier)
        w = Window.partitionBy("path", "digest").orderBy("landed_at", "file_id")
        firsts = both.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("file_id")
        marked = versions.join(firsts.withColumn("appended", F.lit(True)), "file_id", "left").na.fill(False, ["appended"])
        # One row per version; checkpointed so the write below does not read its own target.
        marked = marked.checkpoint()
        fresh = marked.where(F.col("appended")).select("file_id")
        lines = batch.join(fresh, "file_id", "left_semi")
        recs = csv.data_records(lines.select("file_id", "line_no", "line"))
        recs = csv.with_fields(recs.join(versions.select("file_id", "path", "landed_at"), "file_id"))
        # Records are typed once; the raw text is needed for rejects only.
        typed = csv.type_records(recs, csv.SALES_SPEC).drop("fields", "n_lines")
        typed = stored(typed.withColumn("record", F.when(F.col("error").isNotNull(), F.col("record"))), "typed")
        bid = F.lit(batch_id).cast("long")
        _overwrite_batch(
            wh,
            SALES_STREAM,
            typed.where(F.col("error").isNull()).select(
                "path", "file_id", "line_no", *[n for n, _ in csv.SALES_SPEC], "landed_at", bid.alias("batch_id")
            ),
        )
        _overwrite_batch(
            wh, "stream_rejects",
            typed.where(F.col("error").isNotNull()).select("path", "line_no", "record", "error", bid.alias("batch_id")),
        )
        # Written last: the versions seen by this batch.
        _overwrite_batch(
            wh, "stream_versions",
            marked.select("path", "file_id", "landed_at", "digest", "appended", bid.alias("batch_id")),
        )

    def run(self, landing_dir: str, checkpoint: str | None = None, files_per_batch: int = 64) -> DataFrame:
        """Process everything landed so far, then stop; rerun to pick up new files."""
        spark = self.wh.spark
        q = (
            landed_stream(spark, landing_dir, "sales/", files_per_batch)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint or self.wh.folder("_streams", "sales_ingest"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        return self.wh.table(SALES_STREAM).select(
            "path", "file_id", "line_no", *[n for n, _ in csv.SALES_SPEC]
        )


class DailyRevenue:
    """Revenue per sale date from the ingested records, dropping records that
    arrive more than ``late_days`` days after their sale date.

    Sums are kept for each batch of the ingestion.  New files only tell which of
    its batches to sum again, whole, so a batch that the ingestion writes twice
    counts once.
    """

    def __init__(self, wh: Warehouse, late_days: int = 2):
        self.wh = wh
        self.late_days = late_days
        _partitioned(wh, "daily_revenue_parts", "sale_date DATE, sales BIGINT, revenue DECIMAL(38,2), batch_id BIGINT")
        _partitioned(wh, "late_records", "sale_date DATE, late BIGINT, batch_id BIGINT")

    def ingested(self, batch: DataFrame, source_table: str) -> DataFrame:
        """All rows of the ingestion's batches that ``batch`` names.

        The few batch ids go to the rows: dealt out by id, all rows would meet in as many tasks as there are batches.
        """
        self.wh.spark.catalog.refreshTable(self.wh.name(source_table))
        return self.wh.table(source_table).join(F.broadcast(batch.select("batch_id").distinct()), "batch_id", "left_semi")

    def process(self, batch: DataFrame, source_table: str) -> None:
        rows = self.ingested(batch, source_table).where(F.col("sale_date").isNotNull())
        on_time = F.col("sale_date") >= F.date_sub(F.to_date("landed_at"), self.late_days)
        amount = (F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)")
        days = rows.groupBy("sale_date", "batch_id").agg(
            F.count(F.when(on_time, 1)).alias("sales"),
            F.coalesce(F.sum(F.when(on_time, amount)), F.lit(0)).alias("revenue"),
            F.count(F.when(~on_time, 1)).alias("late"),
        ).checkpoint()
        _overwrite_batch(self.wh, "daily_revenue_parts", days.where("sales > 0").select("sale_date", "sales", "revenue", "batch_id"))
        _overwrite_batch(self.wh, "late_records", days.where("late > 0").select("sale_date", "late", "batch_id"))

    def run(self, source_table: str = SALES_STREAM, checkpoint: str | None = None) -> DataFrame:
        spark = self.wh.spark
        src = self.wh.table(source_table)
        # Files of a batch written again are gone; the ones in their place are read.
        stream = spark.readStream.schema(src.schema).option("ignoreMissingFiles", True).parquet(self.wh.folder(source_table.lower()))
        q = (
            stream.select("batch_id").writeStream.foreachBatch(lambda batch, _: self.process(batch, source_table))
            .option("checkpointLocation", checkpoint or self.wh.folder("_streams", "daily_revenue"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        return self.wh.table("daily_revenue_parts").groupBy("sale_date").agg(
            F.sum("sales").alias("sales"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
        )


class CustomerUpsert:
    """Merge each batch of customer file versions into the keyed customers table."""

    ORDER = ["source_landed_at", "source_file_id", "source_line_no"]
    ATTRS = ["customer_name", "city"]

    def __init__(self, wh: Warehouse):
        self.wh = wh
        wh.ensure(
            "customers",
            "customer_id BIGINT, customer_name STRING, city STRING, source_landed_at TIMESTAMP_NTZ, "
            "source_file_id BIGINT, source_line_no INT",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        versions = batch.select("file_id", "path", "landed_at").distinct()
        recs = csv.data_records(batch.select("file_id", "line_no", "line")).join(versions, "file_id")
        typed = csv.type_records(csv.with_fields(recs), csv.CUSTOMERS_SPEC).where(F.col("error").isNull() & F.col("customer_id").isNotNull())
        incoming = typed.select(
            "customer_id", *self.ATTRS,
            F.col("landed_at").alias("source_landed_at"), F.col("file_id").alias("source_file_id"),
            F.col("line_no").cast("int").alias("source_line_no"),
        )
        merged = merge_latest(self.wh.table("customers"), incoming, "customer_id", self.ORDER, self.ATTRS)
        # Idempotent: replaying a batch merges the same records to the same rows.
        self.wh.reload("customers", merged.select("customer_id", *self.ATTRS, *self.ORDER))

    def run(self, landing_dir: str, checkpoint: str | None = None, files_per_batch: int = 8) -> DataFrame:
        spark = self.wh.spark
        q = (
            landed_stream(spark, landing_dir, "customers/", files_per_batch)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint or self.wh.folder("_streams", "customer_upsert"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        return self.wh.table("customers").select("customer_id", *self.ATTRS, "source_file_id", "source_line_no")
