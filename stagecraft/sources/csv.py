"""CSV records from physical lines, split and typed with Spark expressions.

The dialect: comma-separated; any field may be enclosed in double quotes; a
doubled quote inside quotes is one quote; a quoted field may hold commas or
line breaks, so a record can span several physical lines; line 1 is a header.
An unquoted empty field is NULL, a quoted empty field is ''.  A '\\r' ending a
line belongs to the line ending.

Quotes open and close only at lines that hold an odd number of them. So these
lines, of which there are few, are numbered within their file: each odd one
starts a record of several lines and the next one ends it. Every other line is
a whole record where it stands, unless it lies between two such lines, and is
neither shuffled nor sorted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..warehouse import shared_root

LINES_PER_BLOCK = 1 << 14
#: Lines inside records of three or more lines that are sent to all tasks; beyond that, lines are shuffled to them.
BROADCAST_LINES = 1 << 18


@dataclass(frozen=True)
class CsvFormat:
    """How delimited text files are written."""

    delimiter: str = ","
    quote: str = '"'
    header_lines: int = 1
    crlf: bool = True  # a '\\r' before a line break is part of it, not of a field

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or len(self.quote) != 1 or self.delimiter == self.quote or {self.delimiter, self.quote} & set("\r\n"):
            raise ValueError("delimiter and quote must be two different characters, no line breaks")

    @property
    def field_pattern(self) -> str:
        """One field after its delimiter: a quoted run (with doubled quotes inside) or an unquoted run.

        Possessive, so that the matcher keeps no state for each character and fields of any length fit.
        """
        d, q = (rf"\x{{{ord(c):x}}}" for c in (self.delimiter, self.quote))
        return f"{d}({q}[^{q}]*+(?:{q}{q}[^{q}]*+)*+{q}|[^{d}]*+)"


#: The format of the retail stage.
STAGE_FORMAT = CsvFormat()

SALES_SPEC = [
    ("sale_id", "int64"),
    ("customer_id", "int64"),
    ("product_id", "int64"),
    ("sale_date", "date"),
    ("quantity", "int64"),
    ("unit_price", "money"),
]
CUSTOMERS_SPEC = [("customer_id", "int64"), ("customer_name", "text"), ("city", "text")]
PRODUCTS_SPEC = [("product_id", "int64"), ("product_name", "text"), ("category", "text")]

SPEC_BY_TARGET = {
    "raw_sales": SALES_SPEC,
    "raw_customers": CUSTOMERS_SPEC,
    "raw_products": PRODUCTS_SPEC,
}

SQL_TYPES = {"int64": "BIGINT", "text": "STRING", "date": "DATE", "money": "DECIMAL(10,2)"}


def table_ddl(spec: list[tuple[str, str]]) -> str:
    """Column list of the raw table for a record spec."""
    return ", ".join(f"{name} {SQL_TYPES[kind]}" for name, kind in spec)


def _numbered(odd: DataFrame, lines_per_block: int) -> DataFrame:
    """The lines with ``n``, their number within their file from 1; no file has to fit into one task."""
    odd = odd.withColumn("blk", F.floor(F.col("line_no") / F.lit(lines_per_block)))
    earlier = Window.partitionBy("file_id").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = odd.groupBy("file_id", "blk").agg(F.count(F.lit(1)).alias("k"))
    blocks = blocks.select("file_id", "blk", F.coalesce(F.sum("k").over(earlier), F.lit(0)).alias("before"))
    in_block = Window.partitionBy("file_id", "blk").orderBy("line_no")
    n = F.col("before") + F.row_number().over(in_block)
    return odd.join(blocks, ["file_id", "blk"]).select("file_id", "line_no", "line", n.alias("n"))


def assemble_records(lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK, fmt: CsvFormat = STAGE_FORMAT) -> DataFrame:
    """Group physical lines into CSV records.

    ``lines`` has ``file_id, line_no, line``.  Returns ``file_id, line_no,
    n_lines, record``: ``line_no`` is the record's first physical line and
    ``record`` its lines joined by '\n' with each line-ending '\r' removed.
    A quote that is never closed makes the rest of its file one record.

    Looks for records of several lines when called, not only when the result is read.
    """
    shared_root(lines.sparkSession)
    lines = lines.select("file_id", "line_no", "line")
    if fmt.crlf:
        lines = lines.withColumn("line", F.when(F.endswith("line", F.lit("\r")), F.expr("left(line, length(line) - 1)")).otherwise(F.col("line")))
    is_odd = F.contains("line", F.lit(fmt.quote)) & ((F.length("line") - F.length(F.replace("line", F.lit(fmt.quote), F.lit("")))) % 2 == 1)
    even = lines.where(~is_odd)

    def whole(rows: DataFrame) -> DataFrame:
        return rows.select("file_id", "line_no", F.lit(1).alias("n_lines"), F.col("line").alias("record"))

    # Found once: numbering reads them twice, and they are few beside all lines.
    odd = _numbered(lines.where(is_odd).checkpoint(), lines_per_block).withColumn("pair", F.expr("(n + 1) div 2")).drop("n").checkpoint()
    pairs = odd.groupBy("file_id", "pair").agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"), F.count(F.lit(1)).alias("n"))
    facts = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.count(F.when(F.col("n") == 1, 1)).alias("open"), F.sum(F.col("last") - F.col("first")).alias("span")).first()
    if not facts.pairs:
        return whole(even)
    parts = odd
    if facts.open or facts.span > facts.pairs:
        if facts.open:
            ends = lines.join(pairs.where("n = 1").select("file_id"), "file_id", "left_semi").groupBy("file_id").agg((F.max("line_no") + 1).alias("end"))
            pairs = pairs.join(ends, "file_id", "left").withColumn("last", F.when(F.col("n") == 1, F.col("end")).otherwise(F.col("last")))
        gaps = pairs.where("last > first + 1").select("file_id", "pair", F.explode(F.sequence(F.col("first") + 1, F.col("last") - 1)).alias("line_no")).checkpoint()
        inside = F.broadcast(gaps) if gaps.count() <= BROADCAST_LINES else gaps
        parts = odd.unionByName(even.join(inside, ["file_id", "line_no"]))
        even = even.join(inside, ["file_id", "line_no"], "left_anti")
    grouped = parts.groupBy("file_id", "pair").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("ls"))
    several = grouped.select("file_id", F.col("ls")[0].line_no.alias("line_no"), F.size("ls").alias("n_lines"), F.array_join("ls.line", "\n").alias("record"))
    return whole(even).unionByName(several)


def data_records(lines: DataFrame, fmt: CsvFormat = STAGE_FORMAT) -> DataFrame:
    """Records after the header lines, whatever those say."""
    return assemble_records(lines.where(F.col("line_no") > fmt.header_lines), fmt=fmt)


def split_fields(record: Column, fmt: CsvFormat = STAGE_FORMAT) -> Column:
    """The record's fields as text, quotes removed and doubled quotes undone.

    A quoted field without its closing quote is kept as raw text.
    """
    d, q = fmt.delimiter, fmt.quote
    raw = F.regexp_extract_all(F.concat(F.lit(fmt.delimiter), record), F.lit(fmt.field_pattern), F.lit(1))

    def unquote(f: Column) -> Column:
        quoted = F.startswith(f, F.lit(q)) & F.endswith(f, F.lit(q)) & (F.length(f) >= 2)
        inner = F.replace(F.substring(f, 2, F.length(f) - 2), F.lit(q + q), F.lit(q))
        return F.when(f == "", F.lit(None)).when(quoted, inner).otherwise(f)

    # Without a quote, every delimiter ends a field; most records are like that and take the cheaper way.
    plain = F.split(record, d if d.isalnum() else "\\" + d, -1)
    has_empty = F.startswith(record, F.lit(d)) | F.endswith(record, F.lit(d)) | F.contains(record, F.lit(d + d))
    return (
        F.when(record == "", F.array(F.lit(None).cast("string")))
        .when(F.contains(record, F.lit(q)), F.transform(raw, unquote))
        .when(has_empty, F.transform(plain, lambda f: F.nullif(f, F.lit(""))))
        .otherwise(plain)
    )


def with_fields(records: DataFrame, fmt: CsvFormat = STAGE_FORMAT) -> DataFrame:
    """Records with ``fields``, split once for each record.

    They are a generated column: a later filter on typed values would otherwise
    be moved below the split and repeat it for every field it looks at.  The split
    is a column before that, as Spark compiles columns but not every generator.
    """
    split = records.withColumn("_split", split_fields(F.col("record"), fmt))
    return split.select(*records.columns, F.explode(F.array("_split")).alias("fields"))


_INT = r"^[+-]?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MONEY = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _typed(f: Column, kind: str) -> Column:
    """The typed value of one field; NULL if it is empty or invalid."""
    if kind == "text":
        return f
    if kind == "int64":
        v = F.when(f.rlike(_INT), f.try_cast("bigint"))
    elif kind == "date":
        v = F.when(f.rlike(_DATE) & (F.length(f) == 10), f.try_cast("date"))
    elif kind == "money":
        v = F.when(f.rlike(_MONEY), f.try_cast("decimal(10,2)"))
    else:
        raise ValueError(kind)
    return F.when(f != "", v)


_KIND_WORDS = {"int64": "a 64-bit integer", "date": "a yyyy-mm-dd date", "money": "a DECIMAL(10,2) amount"}


def typed_columns(fields: Column, spec: list[tuple[str, str]]) -> list[Column]:
    """The typed values of a spec, all NULL in records with another number of fields."""
    return [F.when(F.size(fields) == len(spec), _typed(F.get(fields, i), kind)).alias(name) for i, (name, kind) in enumerate(spec)]


def error_column(fields: Column, spec: list[tuple[str, str]], typed: list[Column]) -> Column:
    """NULL for a valid record, else a message naming the wrong field count or the first bad field."""
    n = len(spec)
    err = F.when(F.size(fields) != n, F.format_string(f"expected {n} fields, found %d", F.size(fields)))
    for i, ((name, kind), value) in enumerate(zip(spec, typed, strict=True)):
        if kind != "text":
            err = err.when(value.isNull() & (F.get(fields, i) != ""), F.lit(f"field {i + 1} ({name}) is not {_KIND_WORDS[kind]}"))
    return err


def with_error(typed: DataFrame, error: Column) -> DataFrame:
    """Add ``error``, as a generated column, so that a later filter on it does not type the records twice."""
    return typed.select("*", F.explode(F.array(error)).alias("error"))


def type_records(records: DataFrame, spec: list[tuple[str, str]], fields_col: str = "fields") -> DataFrame:
    """Add the spec's typed columns and ``error`` (NULL when the record is valid)."""
    fields = F.col(fields_col)
    typed = records.select("*", *typed_columns(fields, spec))
    return with_error(typed, error_column(fields, spec, [F.col(name) for name, _ in spec]))
