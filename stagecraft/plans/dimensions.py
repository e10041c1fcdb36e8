"""Customer and product dimensions merged from every file version.

Each record of every version (not only the current one) upserts its id in
landing order: landed_at, then file_id, then line number.  The merged tables
keep the ordering columns, so applying a version again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.history import type2_history
from ..operators.merge import merge_latest
from ..sources.stage import Stage
from ..warehouse import Warehouse
from . import records as R

ORDER = ["source_landed_at", "source_file_id", "source_line_no"]

DIMENSIONS = {
    "raw_customers": ("customers", "customer_id", ["customer_name", "city"]),
    "raw_products": ("products", "product_id", ["product_name", "category"]),
}


def applied_records(stage: Stage, target: str) -> DataFrame:
    """Valid records with a non-NULL id from every version of a dimension's files."""
    _, key, attrs = DIMENSIONS[target]
    recs = R.valid(stage, target, current=False).where(F.col(key).isNotNull())
    return recs.select(
        key,
        *attrs,
        F.col("landed_at").alias("source_landed_at"),
        F.col("file_id").alias("source_file_id"),
        F.col("line_no").cast("int").alias("source_line_no"),
    )


def upsert(wh: Warehouse, stage: Stage, target: str) -> DataFrame:
    """Merge every version of a dimension's files into its keyed table."""
    table, key, attrs = DIMENSIONS[target]
    ddl = f"{key} BIGINT, " + ", ".join(f"{a} STRING" for a in attrs) + (
        ", source_landed_at TIMESTAMP_NTZ, source_file_id BIGINT, source_line_no INT"
    )
    existing = wh.ensure(table, ddl)
    merged = merge_latest(existing, applied_records(stage, target), key, ORDER, attrs)
    wh.reload(table, merged.select(key, *attrs, *ORDER))
    return wh.table(table).select(key, *attrs, "source_file_id", "source_line_no")


def customer_upsert(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One current row per customer_id, the latest applied record winning."""
    return upsert(warehouse or Warehouse.open(spark), Stage.open(spark, data_dir), "raw_customers")


def product_upsert(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One current row per product_id, the latest applied record winning."""
    return upsert(warehouse or Warehouse.open(spark), Stage.open(spark, data_dir), "raw_products")


def customer_city_history(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Type-2 history of each customer's name and city across customer file versions.

    The history table is rebuilt from its own rows plus the applied records:
    a change closes the customer's current row and opens a new one, and a
    replayed version changes nothing.
    """
    stage = Stage.open(spark, data_dir)
    wh = warehouse or Warehouse.open(spark)
    ddl = (
        "customer_id BIGINT, customer_name STRING, city STRING, valid_from TIMESTAMP_NTZ, "
        "valid_to TIMESTAMP_NTZ, is_current BOOLEAN"
    )
    existing = wh.ensure("customer_history", ddl).select(
        "customer_id", "customer_name", "city", F.col("valid_from").alias("t"),
        F.lit(-1).cast("long").alias("f"), F.lit(-1).alias("l"),
    )
    recs = applied_records(stage, "raw_customers").select(
        "customer_id", "customer_name", "city", F.col("source_landed_at").alias("t"),
        F.col("source_file_id").alias("f"), F.col("source_line_no").alias("l"),
    )
    hist = type2_history(existing.unionByName(recs), "customer_id", "t", ["f", "l"], ["customer_name", "city"])
    wh.reload("customer_history", hist)
    return wh.table("customer_history")
