"""Delimited text files for other systems, written and read by one format."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import csv
from ..sources.folder import read_lines
from ..warehouse import Warehouse
from .retail import sales_view

#: Semicolons, single quotes and two header lines.
EXPORT_FORMAT = csv.CsvFormat(";", "'", 2, crlf=False)


def write_delimited(rows: DataFrame, location: str, fmt: csv.CsvFormat, title: str = "") -> None:
    """Write text files in which every text is enclosed, nulls are empty, and each file starts with the header lines.

    The last header line names the columns, the one before holds ``title``;
    others are empty.  Dates are yyyy-mm-dd and decimals keep their scale.
    """
    q = fmt.quote

    def field(column: T.StructField):
        value = F.col(f"`{column.name}`").cast("string")
        if isinstance(column.dataType, T.StringType):
            value = F.concat(F.lit(q), F.replace(value, F.lit(q), F.lit(q + q)), F.lit(q))
        return F.coalesce(value, F.lit(""))

    header = ([""] * fmt.header_lines + [title.replace("\n", " "), fmt.delimiter.join(rows.columns)])[-fmt.header_lines :] if fmt.header_lines else []
    record = F.concat_ws(fmt.delimiter, *(field(column) for column in rows.schema))
    # The first row of each partition brings the header along: a partition is a file.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    lines = rows.select(record.alias("value"), first.alias("first"))
    start = F.lit("".join(line + "\n" for line in header))
    lines.select(F.when(F.col("first"), F.concat(start, "value")).otherwise(F.col("value"))).write.option("lineSep", "\n").text(location)


def read_delimited(spark: SparkSession, location: str, fmt: csv.CsvFormat, schema: T.StructType) -> DataFrame:
    """The records of all files below a location, bound to the schema by position; a value that does not fit is an error."""
    lines = read_lines(spark, location).withColumnRenamed("path", "file_id")
    records = csv.with_fields(csv.data_records(lines, fmt), fmt)
    return records.select(*(F.get("fields", F.lit(k)).cast(column.dataType).alias(column.name) for k, column in enumerate(schema)))


def sales_summary_export(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, fmt: csv.CsvFormat = EXPORT_FORMAT) -> DataFrame:
    """Export the sales summary as text files, and return what another reader of these files gets."""
    wh = warehouse or Warehouse.open(spark)
    summary = sales_view(spark, data_dir, wh)
    location = wh.folder("exports", f"sales-{uuid.uuid4().hex}")
    write_delimited(summary, location, fmt, "Sales summary")
    return read_delimited(spark, location, fmt, summary.schema)
