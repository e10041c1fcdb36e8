"""The stage tables: file versions and their contents.

A stage holds files; each upload of a path is a *version* with its own
``file_id`` and ``landed_at``.  Retail CSV content arrives as physical lines,
people JSON and catalog XML content as whole bodies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .csv import STAGE_FORMAT, CsvFormat

RETAIL, PEOPLE, CATALOG = "retail", "people", "catalog"

# Retail path prefixes and the raw table each one loads into.
RETAIL_TARGETS = {
    "sales/": "raw_sales",
    "customers/": "raw_customers",
    "products/": "raw_products",
}
# Load targets of the document stages.
PEOPLE_TARGET = "pets_data_json_raw"
CATALOG_TARGET = "stg_books"


@dataclass(frozen=True)
class Stage:
    """DataFrames over the stage tables found in one folder."""

    spark: SparkSession
    files: DataFrame
    csv_lines: DataFrame
    json_files: DataFrame
    xml_files: DataFrame
    load_history: DataFrame
    csv_format: CsvFormat = STAGE_FORMAT

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Stage":
        def read(name: str, cols: str) -> DataFrame:
            return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*cols.split())

        return cls(
            spark=spark,
            files=read("stage_files", "file_id stage path landed_at"),
            csv_lines=read("csv_lines", "file_id line_no line"),
            json_files=read("json_files", "file_id body"),
            xml_files=read("xml_files", "file_id body"),
            load_history=read("load_history", "load_id target file_id path loaded_at status error"),
        )

    def versions(self, stage: str | None = None) -> DataFrame:
        """Every version of every path (file_id, stage, path, landed_at)."""
        df = self.files
        return df if stage is None else df.where(F.col("stage") == stage)

    def current(self, stage: str | None = None) -> DataFrame:
        """The current version of each path: latest landed_at, ties to the larger file_id.

        An aggregate rather than a window, so a path with very many versions
        is combined map-side instead of landing in one task.
        """
        latest = (
            self.versions(stage)
            .groupBy("stage", "path")
            .agg(F.max(F.struct("landed_at", "file_id")).alias("v"))
        )
        return latest.select(
            F.col("v.file_id").alias("file_id"), "stage", "path", F.col("v.landed_at").alias("landed_at")
        )


def with_prefix(versions: DataFrame, prefix: str) -> DataFrame:
    """Versions whose path starts with ``prefix`` as plain text (no wildcard meaning)."""
    return versions.where(F.startswith(F.col("path"), F.lit(prefix)))


def retail_target(path: Column) -> Column:
    """The raw table a retail path loads into, by prefix; NULL for other paths."""
    expr = None
    for prefix, target in RETAIL_TARGETS.items():
        cond = F.startswith(path, F.lit(prefix))
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr
