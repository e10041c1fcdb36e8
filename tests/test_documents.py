"""JSON bodies and XML trees: parsing rules and navigation helpers."""

import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from stagecraft.functions import xmltree as X
from stagecraft.plans import people
from stagecraft.sources import json as J
from stagecraft.sources.xml import DOCUMENTS_AT_ONCE, parse_batches, parse_documents, parse_once
from stagecraft.sources.xmlparse import parse_trees

# Made-up people documents for the test, including broken bodies.
BODIES = [
    (1, '[{"Name":"A","Pets":["x",null,"z"],"Phone":{"Work":2.5,"Mobile":"4000"}},{"Name":"B","Pets":[]}]'),
    (2, '{"Name":"C","Pets":"Rex","DOB":"1990-02-30","Phone":{"Work":"12-34","Mobile":true}}'),
    (3, '{"name":"D"}\n{"name":"E"}'),
    (4, "  \n"),
    (5, '[{"Name":"F"'),
    (6, '{"a":1}]'),
    (7, " 42 "),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame(BODIES, "file_id long, body string").withColumn("path", F.concat(F.lit("p"), F.col("file_id").cast("string")))
    return J.parse_bodies(df).cache()


def test_layouts(parsed):
    got = {r.file_id: (r.layout, r.n) for r in parsed.select("file_id", "layout", J.persons_in(F.col("layout"), F.col("value")).alias("n")).collect()}
    assert got == {1: ("array", 2), 2: ("object", 1), 3: ("invalid", 0), 4: ("empty", 0), 5: ("invalid", 0), 6: ("invalid", 0), 7: ("other", 1)}


def test_values_match_python_json(parsed):
    for r in parsed.where(F.col("value").isNotNull()).select("body", F.to_json("value").alias("j")).collect():
        assert json.loads(r.j) == json.loads(r.body)


def test_person_columns(parsed):
    raw = J.raw_rows(parsed)
    rows = {(r.path, r.position): r for r in raw.select("path", "position", *people.person_columns(F.col("raw"), F.lit(None))).collect()}
    a = rows[("p1", 0)]
    assert a.name == "A" and str(a.work_phone) == "3" and str(a.mobile_phone) == "4000"
    c = rows[("p2", 0)]
    assert c.dob is None and c.work_phone is None and c.mobile_phone is None
    assert ("p7", 0) in rows and rows[("p7", 0)].name is None


def test_slots_and_flatten(parsed):
    raw = J.raw_rows(parsed).select(F.col("raw").alias("raw_file"))
    slots = [(r.name, r.pets) for r in people.slot_rows(raw).collect()]
    assert sorted(slots, key=str) == sorted(
        [("A", "x"), ("A", None), ("A", "z"), ("B", None), ("B", None), ("C", None), ("C", None), (None, None), (None, None)], key=str
    )
    flat = sorted((r.name, r.pets) for r in people.flat_rows(raw).collect() if r.pets is not None)
    assert flat == [("A", "x"), ("A", "z")]
    assert sum(1 for _ in people.flat_rows(raw).collect()) == 3


# Made-up catalog documents for the test, with a DTD, CDATA and mixed content.
XML = {
    "ok": '<?xml version="1.0"?><catalog><!-- c --><book lang="en"><id>007</id><genre/>'
    "<title>A &amp; <![CDATA[<B>]]></title><author>X</author><author>Y</author></book>"
    "<magazine><id>m1</id></magazine><book><id>2</id></book></catalog>",
    "one": "<catalog><book><id>1</id></book></catalog>",
    "none": "<catalog> </catalog>",
    "dtd": '<!DOCTYPE catalog [<!ENTITY e "boom">]><catalog>&e;</catalog>',
    "bad": "<catalog><book>",
    "empty": "",
}


def test_tree_parser():
    t = json.loads(parse_trees(XML["ok"])[0][0][1])
    assert t["@"] == "catalog" and len(t["$"]) == 3
    book = t["$"][0]
    assert book["@lang"] == "en"
    assert [c["@"] for c in book["$"]] == ["id", "genre", "title", "author", "author"]
    assert book["$"][0]["$"] == "007" and book["$"][1]["$"] == "" and book["$"][2]["$"] == "A & <B>"
    assert json.loads(parse_trees(XML["one"])[0][0][1])["$"]["@"] == "book"
    assert json.loads(parse_trees(XML["none"])[0][0][1])["$"] == " "
    for k in ("dtd", "bad", "empty"):
        tree, err = parse_trees(XML[k])
        assert tree is None and err


def test_trees_leave_a_batch_a_few_at_a_time():
    batch = pa.RecordBatch.from_pydict({"path": [str(k) for k in range(60)], "body": [XML["ok"], XML["bad"], None] * 20})
    parts = list(parse_batches(iter([batch]), "body", 1 << 20, held_chars=1000))
    assert [p for part in parts for p in part.column("path").to_pylist()] == [str(k) for k in range(60)]
    tree = len(parse_trees(XML["ok"])[0][0][1])
    assert all(sum(len(t or "") for t in part.column("_tree").to_pylist()) < 1000 + tree for part in parts)


def test_tree_navigation(spark):
    df = spark.createDataFrame(list(XML.items()), "path string, body string")
    t = parse_documents(df).where(F.col("tree").isNotNull())
    rows = {
        r.path: r
        for r in t.select(
            "path",
            F.size(X.children("tree" and F.col("tree"))).alias("n"),
            X.child_text(X.xml_get(F.col("tree"), "book", 0), "author").alias("a0"),
            X.child_text(X.xml_get(F.col("tree"), "book", 1), "id").alias("id1"),
            X.tag(X.nth_child(F.col("tree"), 1)).alias("tag1"),
            X.attribute_count(X.xml_get(F.col("tree"), "book", 0)).alias("attrs"),
        ).collect()
    }
    assert set(rows) == {"ok", "one", "none"}
    assert (rows["ok"].n, rows["ok"].a0, rows["ok"].id1, rows["ok"].tag1, rows["ok"].attrs) == (3, "X", "2", "magazine", 1)
    assert (rows["one"].n, rows["one"].id1) == (1, None)
    assert rows["none"].n == 0


def test_parser_gets_few_documents_at_once(spark):
    def sizes(files):
        def count(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

        return files.mapInArrow(count, "n bigint")

    files = spark.range(300).coalesce(1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = [r.n for r in parse_once(files, sizes).collect()]
    assert sum(got) == 300 and max(got) <= DOCUMENTS_AT_ONCE
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
