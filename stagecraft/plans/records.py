"""Typed retail records shared by the retail jobs.

Terms used throughout:

* *records* of a file version: its CSV data records after the header;
* *valid* sale record: 6 fields, integer ids and quantity (or empty), a real
  yyyy-mm-dd date (or empty) and a price that fits DECIMAL(10,2) (or empty);
  a customer or product record is valid with 3 fields and an integer id;
* *sales*, *customers*, *products*: the typed valid records of the current
  files of each prefix, empty fields NULL, text kept exactly as parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources import csv
from ..sources.stage import RETAIL, RETAIL_TARGETS, Stage, retail_target, with_prefix


def versions_of(stage: Stage, prefix: str | None = None, current: bool = True) -> DataFrame:
    """Retail versions (current ones by default), optionally of one prefix, with their target."""
    v = stage.current(RETAIL) if current else stage.versions(RETAIL)
    if prefix is not None:
        v = with_prefix(v, prefix)
    return v.withColumn("target", retail_target(F.col("path")))


def records_of(stage: Stage, versions: DataFrame) -> DataFrame:
    """Data records of the given versions with their fields.

    Columns: file_id, path, landed_at, target, line_no, n_lines, record, fields.
    """
    # Versions are few beside their lines, so they go to the lines.
    lines = stage.csv_lines.join(F.broadcast(versions.select("file_id")), "file_id", "left_semi")
    recs = csv.data_records(lines, stage.csv_format)
    meta = versions.select("file_id", "path", "landed_at", "target")
    return csv.with_fields(recs.join(F.broadcast(meta), "file_id"), stage.csv_format)


def typed(records: DataFrame, target: str) -> DataFrame:
    """Records of one target typed by its spec, with ``error`` NULL when valid."""
    spec = csv.SPEC_BY_TARGET[target]
    return csv.type_records(records.where(F.col("target") == target), spec)


def typed_any(records: DataFrame) -> DataFrame:
    """Type every record by its own target's spec in one projection.

    Adds ``error`` and, for each target, a struct column with its typed values
    (NULL in records of other targets), so records of all targets share a table.
    """
    fields, structs, err = F.col("fields"), [], F.lit(None).cast("string")
    for target, spec in csv.SPEC_BY_TARGET.items():
        is_t = F.col("target") == target
        structs.append(F.when(is_t, F.struct(*csv.typed_columns(fields, spec))).alias(target))
        err = F.when(is_t, csv.error_column(fields, spec, [F.col(target)[name] for name, _ in spec])).otherwise(err)
    return csv.with_error(records.select("*", *structs), err)


def typed_values(target: str) -> list[Column]:
    """A target's columns from the structs of :func:`typed_any`."""
    return [F.col(f"{target}.{name}").alias(name) for name in target_columns(target)]


def target_columns(target: str) -> list[str]:
    return [name for name, _ in csv.SPEC_BY_TARGET[target]]


def valid(stage: Stage, target: str, current: bool = True) -> DataFrame:
    """Typed valid records of a target's files, with their lineage columns."""
    prefix = {t: p for p, t in RETAIL_TARGETS.items()}[target]
    recs = records_of(stage, versions_of(stage, prefix, current))
    return typed(recs, target).where(F.col("error").isNull())


def sales(stage: Stage) -> DataFrame:
    return valid(stage, "raw_sales")


def customers(stage: Stage) -> DataFrame:
    return valid(stage, "raw_customers")


def products(stage: Stage) -> DataFrame:
    return valid(stage, "raw_products")


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Exact quantity x unit price with scale 2; NULL if either is NULL."""
    return (quantity * unit_price).cast("decimal(38,2)")


def summary_rows(s: DataFrame, c: DataFrame, p: DataFrame) -> DataFrame:
    """The sales summary: one row per sale x matching customer x matching product.

    Written fact-first; NULL ids never match an equi-join.  The join
    strategy (broadcast for small dimensions, sort-merge otherwise, with
    adaptive skew splitting for hot customers) is left to the optimizer.
    """
    return (
        s.select("customer_id", "product_id", "sale_date", "quantity", "unit_price")
        .join(c.select("customer_id", "customer_name", "city"), "customer_id")
        .join(p.select("product_id", "product_name", "category"), "product_id")
        .select(
            "sale_date",
            "customer_name",
            "product_name",
            "quantity",
            "unit_price",
            line_total(F.col("quantity"), F.col("unit_price")).alias("total_amount"),
            "city",
            "category",
        )
    )


def summary(stage: Stage) -> DataFrame:
    """Rows of the sales summary computed straight from the current files."""
    return summary_rows(sales(stage), customers(stage), products(stage))


def content_digest(lines: DataFrame) -> DataFrame:
    """An order-sensitive digest of each file's lines, aggregated map-side.

    Two files have the same digest when they hold the same lines in the same
    order (up to a 128-bit hash collision).  Returns file_id, n_lines, digest.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("second")).cast("decimal(38,0)")
    agg = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(h1).alias("s1"), F.sum(h2).alias("s2")
    )
    return agg.select(
        "file_id",
        "n_lines",
        F.concat_ws(":", F.col("n_lines").cast("string"), F.col("s1").cast("string"), F.col("s2").cast("string")).alias(
            "digest"
        ),
    )
