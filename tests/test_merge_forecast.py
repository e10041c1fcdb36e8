import datetime as dt

from pyspark.sql import functions as F

from stagecraft.plans import books, models
from stagecraft.warehouse import Warehouse


def test_books_merge_into_what_the_table_holds(spark, small):
    wh = Warehouse.open(spark)
    first = sorted(books.books_upsert(spark, small, wh).collect(), key=lambda r: r.book_id)
    assert len(first) > 1 and len({r.book_id for r in first}) == len(first)
    # Made-up rows: a book of another source, and a later edition of one that the catalogs hold.
    known = wh.table("books_merged").where(F.col("book_id") == first[0].book_id)
    later = known.withColumn("title", F.lit("Later")).withColumn("landed_at", F.lit("2999-01-01").cast("timestamp_ntz"))
    other = known.withColumn("book_id", F.lit("elsewhere"))
    wh.insert("books_merged", later.unionByName(other).checkpoint())
    again = {r.book_id: r for r in books.books_upsert(spark, small, wh).collect()}
    assert again.pop("elsewhere").author == first[0].author
    assert again.pop(first[0].book_id).title == "Later"
    assert again == {r.book_id: r for r in first[1:]}


def _sold(spark, rows):
    return spark.createDataFrame(rows, "category string, sale_date date, revenue decimal(38,2), sales bigint")


def test_forecast_continues_lines_and_groups_spellings(spark):
    from decimal import Decimal

    day = lambda k: dt.date(2024, 2, 20) + dt.timedelta(k)
    rows = [("Toys" if k % 3 else " toys", day(k), Decimal(10 + 2 * k), 1) for k in range(20)]
    rows += [(None, day(k), Decimal(5), 1) for k in range(20)]
    got = {(r.category, r.forecast_date): float(r.revenue_forecast) for r in models.forecast(_sold(spark, rows), 3).collect()}
    assert got == {("Toys", day(k)): 10.0 + 2 * k for k in (20, 21, 22)} | {(None, day(k)): 5.0 for k in (20, 21, 22)}


def test_forecast_counts_days_without_sales_and_takes_no_rows(spark):
    from decimal import Decimal

    rows = [("a", dt.date(2024, 1, 1), Decimal(8), 1), ("a", dt.date(2024, 1, 4), Decimal(8), 1)]
    assert [float(r.revenue_forecast) for r in models.forecast(_sold(spark, rows), 2).collect()] == [4.0, 4.0]
    assert models.forecast(_sold(spark, []), 2).collect() == []
