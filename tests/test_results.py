"""Whole results of the jobs over a small stage written out here, with the expected rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stagecraft.plans import analytics, books, dimensions, people
from stagecraft.sources.xml import parse_documents
from stagecraft.warehouse import Warehouse

DAY, NEXT = dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)
SALES = "sale_id,customer_id,product_id,sale_date,quantity,unit_price"
CUSTOMERS, PRODUCTS = "customer_id,customer_name,city", "product_id,product_name,category"

# All people, sales and books are made up for the tests.
RETAIL_FILES = [
    ("customers/c.csv", DAY, [CUSTOMERS, "1,Ana,Rome", "2,Bo,Oslo"]),
    ("customers/c.csv", NEXT, [CUSTOMERS, "1,Ana,Bern", "2,Bo,Oslo", "3,Cy,", "3,Cy,Oslo"]),
    ("products/p.csv", DAY, [PRODUCTS, "10,Lamp,Home", "11,Pen,Office"]),
    ("sales/a.csv", DAY, [SALES, "100,1,10,2024-01-05,9,9.99"]),  # replaced by its next version
    ("sales/a.csv", NEXT, [SALES, "1,1,10,2024-01-05,3,0.35", "2,1,11,2024-01-05,,2.00", "3,2,10,2024-01-06,2,1.50", "4,3,11,,1,4.00"]),
    ("sales/b.csv", NEXT, [SALES, "5,9,10,2024-01-05,1,1.00", "6,2,99,2024-01-05,1,1.00", "7,,10,2024-01-05,1,1.00", "8,1,10,2024-01-05,many,1.00"]),
]
PEOPLE_FILES = [("one.json", '[{"Name": "Ana", "Pets": ["Rex", "Tom"]}, {"Name": "Bo", "Pets": []}]'), ("two.json", '{"Name": "Cy", "Pets": ["Ada", "Bix", "Cam", "Dot"]}')]
long = "x" * 51
CATALOGS = [
    (
        "a.xml",
        "<catalog><book><id>b1</id><author>Ivy</author><price>4.005</price><publish_date>2020-02-29</publish_date></book>"
        "<book><author>Ivy</author></book><magazine><id>m1</id><author>Gus</author><genre/></magazine></catalog>",
    ),
    (
        "b.xml",
        f"<catalog><book><id>{'k' * 21}</id></book><book><id>b2</id><title>{long}</title></book><book><id>b3</id><price>free</price></book>"
        "<book><id>b4</id><publish_date>2021-02-29</publish_date></book><book><id>b1</id><author>Gus</author><price>1</price></book><book><id>b5</id><author>Ivy</author></book></catalog>",
    ),
    ("none.xml", "<catalog/>"),
    ("cut.xml", "<catalog><book>"),
]


@pytest.fixture(scope="module")
def stage(tmp_path_factory):
    folder = tmp_path_factory.mktemp("stage")
    files, lines, bodies = [], [], {"people": [], "catalog": []}
    for path, landed, content in RETAIL_FILES:
        files.append((len(files) + 1, "retail", path, landed))
        lines += [(len(files), n, line) for n, line in enumerate(content, 1)]
    for name, contents in (("people", PEOPLE_FILES), ("catalog", CATALOGS)):
        for path, body in contents:
            files.append((len(files) + 1, name, path, DAY))
            bodies[name].append((len(files), body))

    def write(name, rows, **columns):
        table = pa.table({c: pa.array([r[k] for r in rows], t) for k, (c, t) in enumerate(columns.items())})
        pq.write_table(table, folder / f"{name}.parquet")

    time, text, whole = pa.timestamp("us"), pa.string(), pa.int64()
    write("stage_files", files, file_id=whole, stage=text, path=text, landed_at=time)
    write("csv_lines", lines, file_id=whole, line_no=pa.int32(), line=text)
    write("json_files", bodies["people"], file_id=whole, body=text)
    write("xml_files", bodies["catalog"], file_id=whole, body=text)
    write("load_history", [], load_id=whole, target=text, file_id=whole, path=text, loaded_at=time, status=text, error=text)
    return str(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_revenue(spark, stage):
    day, money = dt.date, Decimal
    assert rows(analytics.daily_revenue_by_city_category(spark, stage)) == sorted(
        [
            (day(2024, 1, 5), "Bern", "Home", 1, 3, money("1.05")),
            (day(2024, 1, 5), "Bern", "Office", 1, None, None),
            (day(2024, 1, 6), "Oslo", "Home", 1, 2, money("3.00")),
            (None, None, "Office", 1, 1, money("4.00")),
            (None, "Oslo", "Office", 1, 1, money("4.00")),
        ],
        key=str,
    )
    month = day(2024, 1, 1)
    assert rows(analytics.monthly_revenue_rollup(spark, stage)) == sorted(
        [
            ("category_month", "Home", month, 2, money("4.05")),
            ("category_month", "Office", month, 1, None),
            ("category", "Home", None, 2, money("4.05")),
            ("category", "Office", None, 1, None),
            ("total", None, None, 3, money("4.05")),
        ],
        key=str,
    )


def test_sales_and_dimensions_that_do_not_match(spark, stage):
    assert rows(analytics.orphan_sales(spark, stage)) == [(5, 9, 10, "customer"), (6, 2, 99, "product"), (7, None, 10, "customer")]
    assert rows(analytics.duplicate_dimension_keys(spark, stage)) == [("customer", 3, 2, 2)]


def test_city_history(spark, stage):
    got = [r for r in rows(dimensions.customer_city_history(spark, stage)) if r[0] < 3]
    assert got == [(1, "Ana", "Bern", NEXT, None, True), (1, "Ana", "Rome", DAY, NEXT, False), (2, "Bo", "Oslo", DAY, None, True)]


def test_pets(spark, stage):
    assert people.longest_pets_array(spark, stage).collect() == [(4,)]
    flat = people.pets_flatten_reload(spark, stage)
    assert sorted((r[0], r[-1]) for r in flat.select("name", "pets").collect() if r.pets) == [("Ana", "Rex"), ("Ana", "Tom"), ("Cy", "Ada"), ("Cy", "Bix"), ("Cy", "Cam"), ("Cy", "Dot")]


def test_books_and_rejects(spark, stage):
    wh = Warehouse.open(spark)
    got = rows(books.books_shred(spark, stage, wh))
    assert got == sorted(
        [
            ("b1", "Ivy", None, None, Decimal("4.01"), dt.date(2020, 2, 29), None),
            ("m1", "Gus", None, "", None, None, None),
            ("b1", "Gus", None, None, Decimal("1.00"), None, None),
            ("b5", "Ivy", None, None, None, None, None),
        ],
        key=str,
    )
    rejects = [
        ("a.xml", 1, None, "null_key"),
        ("b.xml", 0, "k" * 21, "key_too_long"),
        ("b.xml", 1, "b2", "too_long"),
        ("b.xml", 2, "b3", "bad_price"),
        ("b.xml", 3, "b4", "bad_date"),
        ("none.xml", 0, None, "null_key"),
    ]
    assert rows(wh.table("book_rejects")) == rows(books.book_rejects(spark, stage)) == rejects
    assert rows(wh.table("book_duplicate_ids")) == [("b1", 2)]
    assert [r.path for r in wh.table("load_skipped").collect()] == ["cut.xml"]


def test_authors_most_frequent_first(spark, stage):
    # Null stands for the books without an author and the catalog without books.
    assert [tuple(r) for r in books.author_frequency(spark, stage).collect()] == [(None, 5), ("Ivy", 3), ("Gus", 2)]


CATALOG_JOBS = [books.books_shred, books.book_rejects, books.author_frequency, books.root_tags, books.nth_book, books.positional_walk, books.tag_inventory, books.catalog_book_counts, books.rowtag_shred]


def test_catalogs_too_large_for_one_tree(spark, stage, monkeypatch):
    whole = [rows(job(spark, stage)) for job in CATALOG_JOBS]
    with monkeypatch.context() as small:
        small.setattr(books, "parse_documents", lambda docs: parse_documents(docs, tree_bytes=100))
        assert books.documents(books.Stage.open(spark, stage)).count() > 6
        for job, want in zip(CATALOG_JOBS, whole):
            assert rows(job(spark, stage)) == want, job.__name__


def test_tables_keep_their_declared_form(spark):
    wh = Warehouse.open(spark)
    wh.replace("books", books.BOOKS_DDL)
    row = lambda id, title: spark.createDataFrame([(id, "A", title, "G", "1.5", "2024-01-31", "D")], "g string, f string, e string, d string, c string, b string, a string")
    wh.insert("books", row("b1", "t" * 50))  # by position, whatever the names
    assert rows(wh.table("books")) == [("b1", "A", "t" * 50, "G", Decimal("1.50"), dt.date(2024, 1, 31), "D")]
    for refused in (row(None, "T"), row("b2", "t" * 51), row("b2", "T").drop("a")):
        with pytest.raises(Exception, match="null|50|7 columns"):
            wh.insert("books", refused)
    assert wh.table("books").count() == 1
    assert wh.create_as("copy", wh.table("books")).count() == 1
    with pytest.raises(Exception, match="exists"):
        wh.create_as("copy", wh.table("books"))
