"""A raw_sales table that follows its files: a version that lands replaces its path's earlier records.

Each run writes the records of the versions that it applies to a partition of
its own. Which versions count is said by a small table with one row for each
applied version, and that table is replaced in one step. So the records of
other files are never rewritten, and a run that stops midway leaves every file's
old records in force; the next run applies the same versions again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import csv
from ..sources.stage import Stage
from ..warehouse import Warehouse
from . import records as R

RECORDS, VERSIONS, CURRENT, REJECTS = "raw_sales_records", "raw_sales_versions", "raw_sales", "raw_sales_rejects"
VERSIONS_DDL = "path STRING, file_id BIGINT, landed_at TIMESTAMP_NTZ, run STRING, records BIGINT, revenue DECIMAL(38,2)"


class SalesTable:
    """The current sales records in a warehouse: the views raw_sales and raw_sales_rejects."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        if not wh.exists(RECORDS):
            columns = f"file_id BIGINT, line_no INT, record STRING, error STRING, {csv.table_ddl(csv.SALES_SPEC)}, run STRING"
            wh.spark.sql(f"CREATE TABLE {wh.name(RECORDS)} ({columns}) USING parquet PARTITIONED BY (run)")
        wh.ensure(VERSIONS, VERSIONS_DDL)
        in_force = f"SELECT max(struct(landed_at, file_id, run)) AS v, path FROM {wh.name(VERSIONS)} GROUP BY path"
        joined = f"FROM {wh.name(RECORDS)} r JOIN ({in_force}) c ON r.file_id = c.v.file_id AND r.run = c.v.run"
        wh.view(CURRENT, f"SELECT {', '.join('r.' + name for name, _ in csv.SALES_SPEC)} {joined} WHERE r.error IS NULL")
        wh.view(REJECTS, f"SELECT c.path, r.line_no, r.record, r.error {joined} WHERE r.error IS NOT NULL")

    def apply(self, stage: Stage, versions: DataFrame) -> None:
        """Apply the versions that were not applied before. Those of one path count in landing order, whatever run brings them."""
        wh, run = self.wh, uuid.uuid4().hex[:12]
        versions = versions.join(wh.table(VERSIONS).select("file_id"), "file_id", "left_anti")
        typed = R.typed(R.records_of(stage, versions), CURRENT)
        raw = F.when(F.col("error").isNotNull(), F.col("record"))
        wh.insert(RECORDS, typed.select("file_id", "line_no", raw.alias("record"), "error", *(name for name, _ in csv.SALES_SPEC), F.lit(run).alias("run")))
        amount = R.line_total(F.col("quantity"), F.col("unit_price"))
        rows = wh.table(RECORDS).where((F.col("run") == run) & F.col("error").isNull())
        sums = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"), F.sum(amount).alias("revenue"))
        applied = versions.join(sums, "file_id", "left").select("path", "file_id", "landed_at", F.lit(run).alias("run"), F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"))
        wh.reload(VERSIONS, wh.table(VERSIONS).unionByName(applied))

    def history(self) -> DataFrame:
        """The table's records and revenue after each date on which versions landed."""
        path = Window.partitionBy("path").orderBy("landed_at", "file_id")
        change = lambda name: (F.col(name) - F.coalesce(F.lag(name).over(path), F.lit(0))).alias(name)
        changes = self.wh.table(VERSIONS).select(F.to_date("landed_at").alias("landed_on"), change("records"), change("revenue"))
        days = changes.groupBy("landed_on").agg(F.count(F.lit(1)).alias("versions"), F.sum("records").alias("records"), F.sum("revenue").alias("revenue"))
        # One row for each date, so one task holds them.
        so_far = Window.orderBy("landed_on").rowsBetween(Window.unboundedPreceding, 0)
        return days.select("landed_on", "versions", F.sum("records").over(so_far).alias("records"), F.sum("revenue").over(so_far).cast("decimal(38,2)").alias("revenue"))


def sales_refresh(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Bring raw_sales up to date with every version of the sales files, and return its state after each landing date."""
    stage = Stage.open(spark, data_dir)
    table = SalesTable(warehouse or Warehouse.open(spark))
    table.apply(stage, R.versions_of(stage, "sales/", current=False))
    return table.history()
