import datetime as dt
from collections import Counter
from decimal import Decimal

import plainretail as P

from stagecraft.plans import export, people
from stagecraft.sources.csv import CsvFormat
from stagecraft.warehouse import Warehouse


def test_texts_come_back_as_they_were(spark, tmp_path):
    texts = ["", None, " a ", "it's; 'so'", "two\nlines\r\nand\n\nmore\r", "É\t\"x\"", "'", "\n", "''", ";"]
    rows = [(t, dt.date(2026, 1, 2) if k % 2 else None, Decimal(k) / 4, k - 5, texts[-k]) for k, t in enumerate(texts)] * 3
    df = spark.createDataFrame(rows, "a string, `b b` date, c decimal(20,2), d bigint, e string").repartition(4)
    for fmt in (export.EXPORT_FORMAT, CsvFormat("|", '"', 0, crlf=False), CsvFormat(",", '"', 4, crlf=False)):
        folder = str(tmp_path / f"{fmt.header_lines}")
        export.write_delimited(df, folder, fmt, "a title's quote")
        assert Counter(map(tuple, export.read_delimited(spark, folder, fmt, df.schema).collect())) == Counter(rows)


def test_summary_equals_plain_joins(spark, small):
    versions = P.versions(small)
    dims = {prefix: [values for v in P.current(versions, prefix) for _, values in v.valid] for prefix in ("customers/", "products/")}
    expected = Counter(
        (day, c[1], p[1], n, price, None if None in (n, price) else n * price, c[2], p[2])
        for _, customer, product, day, n, price in P.sales(versions)
        for c in dims["customers/"] if c[0] == customer and customer is not None
        for p in dims["products/"] if p[0] == product and product is not None
    )
    assert Counter(map(tuple, export.sales_summary_export(spark, small).collect())) == expected


def test_people_files_load_once(spark, small):
    wh = Warehouse.open(spark)
    first = people.pets_incremental(spark, small, wh).collect()
    added = wh.table("pets_data_json_raw").count()
    assert added == sum(r.persons for r in first) and {r.action for r in first} >= {"skipped", "loaded"}
    again = {r.path: r for r in people.pets_incremental(spark, small, wh).collect()}
    assert wh.table("pets_data_json_raw").count() == added
    assert all(again[r.path].action == ("failed" if r.action == "failed" else "skipped") for r in first)
