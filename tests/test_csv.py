"""CSV record assembly, field splitting and typing against a plain-Python parser."""

from collections import defaultdict

import bruteforce as B
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stagecraft.sources import csv

# Made-up lines for the test: quoted commas, doubled quotes, a quoted line
# break, CRLF endings, empty versus "" fields and malformed records.
LINES = [
    (1, 1, "id,name,city"),
    (1, 2, '1,"Smith, Ann",Oslo'),
    (1, 3, '2,"Ann ""Jo"" Lee",""'),
    (1, 4, '3,"two'),
    (1, 5, 'lines",Rome\r'),
    (1, 6, "4,,"),
    (1, 7, "x,y"),
    (1, 8, '5,"a\r'),
    (1, 9, "b\r"),
    (1, 10, 'c",Kyiv'),
    (1, 11, ""),
    (2, 1, "header only"),
    (3, 1, "h"),
    (3, 2, '"unterminated'),
    (3, 3, "rest"),
]


@pytest.mark.parametrize("block", [2, 3, 1 << 14])
def test_records_match_reference(spark, block):
    df = spark.createDataFrame(LINES, "file_id long, line_no int, line string")
    got = {
        (r.file_id, r.line_no): (r.record, list(r.fields))
        for r in csv.assemble_records(df, block).withColumn("fields", csv.split_fields(F.col("record"))).collect()
    }
    by_file = defaultdict(list)
    for f, n, line in LINES:
        by_file[f].append((n, line))
    want = {}
    for f, lines in by_file.items():
        for start, rec in B.split_records(lines):
            want[(f, start)] = (rec, B.split_fields(rec))
    assert got == want


def test_field_values(spark):
    df = spark.createDataFrame([(r,) for r in ['1,"Smith, Ann",Oslo', '2,"A ""J"" L",""', "4,,", ""]], "record string")
    rows = [list(r.f) for r in df.select(csv.split_fields(F.col("record")).alias("f")).collect()]
    assert rows == [["1", "Smith, Ann", "Oslo"], ["2", 'A "J" L', ""], ["4", None, None], [None]]


def test_typing_and_errors(spark):
    recs = [
        (["1", "7", "9", "2026-01-05", "2", "10.005"],),
        (["1", "7", "9", "2026-02-30", "2", "1.00"],),
        (["1", " 7", "9", "2026-01-05", "2", "1.00"],),
        (["1", "7", "9", "2026-01-05", "N/A", "1.00"],),
        (["1", "7", "9", "2026-01-05", "2", "$1.00"],),
        (["1", "7", "9", "2026-01-05", "2", "99999999.995"],),
        (["9223372036854775808", "7", "9", "2026-01-05", "2", "1"],),
        (["1", None, "", None, "", None],),
        (["1", "2"],),
    ]
    df = spark.createDataFrame(recs, "fields array<string>")
    out = csv.type_records(df, csv.SALES_SPEC).collect()
    assert out[0].error is None and str(out[0].unit_price) == "10.01"
    assert "sale_date" in out[1].error
    assert "customer_id" in out[2].error
    assert "quantity" in out[3].error
    assert "unit_price" in out[4].error
    assert "unit_price" in out[5].error
    assert "sale_id" in out[6].error
    assert out[7].error is None and out[7].customer_id is None and out[7].quantity is None
    assert out[8].error.startswith("expected 6 fields")
    for r in out:
        ok, _ = B.type_record(list(r.fields), B.SALES)
        assert ok == (r.error is None)


def test_whole_files_match_reference(spark, small):
    lines = spark.read.parquet(f"{small}/csv_lines.parquet")
    got = {(r.file_id, r.line_no): r.record for r in csv.assemble_records(lines, 64).collect()}
    by_file = defaultdict(list)
    for r in pq.read_table(f"{small}/csv_lines.parquet").to_pylist():
        by_file[r["file_id"]].append((r["line_no"], r["line"]))
    want = {(f, s): rec for f, ls in by_file.items() for s, rec in B.split_records(ls)}
    assert got == want


def test_fields_match_reference(spark, small):
    """Fields, not only records, of made-up lines and of every line supplied."""
    made_up = [",a,b", "", ",", ',"x,""y""",', '"' + "long, " * 200_000 + '",1', '"open,2', ",,", '"",a']
    lines = [r.line for r in spark.read.parquet(f"{small}/csv_lines.parquet").select("line").collect() if r.line.count('"') % 2 == 0]
    df = spark.createDataFrame([(x,) for x in made_up + lines], "record string")
    for r in df.select("record", csv.split_fields(F.col("record")).alias("fields")).collect():
        assert r.fields == B.split_fields(r.record), r.record[:200]


def test_a_date_with_more_text_is_no_date(spark):
    texts = ["2026-01-05", "2026-01-05\n", "2026-01-05T00", "2026-1-5", "2024-02-29", "2026-02-29", "0000-01-01"]
    df = spark.createDataFrame([([None, None, None, x, None, None],) for x in texts], "fields array<string>")
    assert [r.error is None for r in csv.type_records(df, csv.SALES_SPEC).select("error").collect()] == [True, False, False, False, True, False, True]


def test_records_are_split_in_a_compiled_column(spark):
    """Spark interprets a generator that holds a function over array elements, row by row."""
    rows = csv.with_fields(spark.createDataFrame([('1,"a, b",',), ("2,,c",)], "record string"))
    assert [r.fields for r in rows.collect()] == [["1", "a, b", None], ["2", None, "c"]]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    generators = [line for line in plan.splitlines() if "Generate explode" in line]
    assert generators and not any("lambda" in line for line in generators)
