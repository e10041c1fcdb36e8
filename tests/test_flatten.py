"""Documents by one level, repeated keys, large arrays and equal values. All documents are made up."""

import json

import pyarrow.parquet as pq

from stagecraft.plans import documents, people
from stagecraft.sources import json as J
from stagecraft.sources.canonical import canonical


def test_each_kind_of_value(spark):
    texts = ['[1, null, [2]]', '{"b c": {"x": 1}, "a": null}', '"text"', "5", "true", "null", "[]", "{}"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, t string").selectExpr("id", "parse_json(t) v")
    got = {(r.id, r["index"], r.key): r.j for r in documents.flattened(df, "v").selectExpr("*", "to_json(value) j").collect()}
    assert got == {(0, 0, None): "1", (0, 1, None): "null", (0, 2, None): "[2]", (1, None, "a"): "null", (1, None, "b c"): '{"x":1}'}


def test_people_files_by_one_level(spark, small):
    current = {r.file_id: r.path for r in people.file_layouts(spark, small).collect()}
    expected = {}
    for row in pq.read_table(f"{small}/json_files.parquet").to_pylist():
        try:
            value = json.loads(row["body"]) if row["file_id"] in current else None
        except ValueError:
            continue
        entries = enumerate(value) if isinstance(value, list) else value.items() if isinstance(value, dict) else ()
        expected |= {(current[row["file_id"]], *((k, None) if isinstance(k, int) else (None, k))): v for k, v in entries}
    rows = documents.flatten_documents(spark, small).selectExpr("*", "to_json(value) j").collect()
    assert {(r.path, r["index"], r.key): json.loads(r.j) for r in rows if r.stage == "people"} == expected
    assert any(r.stage == "catalog" for r in rows)


def test_repeated_keys_and_large_arrays_keep_their_people(spark, monkeypatch):
    monkeypatch.setattr(J, "VARIANT_BYTES", 200)
    monkeypatch.setattr(J, "parse_one_value", lambda body, parse=J.parse_one_value: J.F.when(J.F.octet_length(body) <= 200, parse(body)))
    person = {"Name": "A [\"1\"] }", "Phone": {"Work": 12345678901234567890, "x": 1.50}, "Pets": ["p", None]}
    many = json.dumps([person] * 9)
    bodies = ['{"Name": "A", "Name": "B"}', many, many + " 1", many[:-1], "[1, 2]"]
    df = spark.createDataFrame([("p", k, b) for k, b in enumerate(bodies)], "path string, file_id int, body string")
    parsed = J.parse_bodies(df)
    layouts = {r.file_id: (r.layout, r.n) for r in parsed.select("file_id", "layout", J.persons_in(J.F.col("layout"), J.F.col("value"), J.F.col("parts")).alias("n")).collect()}
    assert layouts == {0: ("object", 1), 1: ("array", 9), 2: ("invalid", 0), 3: ("invalid", 0), 4: ("array", 2)}
    rows = J.raw_rows(parsed).selectExpr("file_id", "to_json(raw) j").collect()
    assert [json.loads(r.j) for r in rows if r.file_id == 1] == [person] * 9
    assert [json.loads(r.j) for r in rows if r.file_id == 0] == [{"Name": "B"}]


def test_equal_values_have_one_text():
    same = ['{"a": 1e7, "b": "x"}', '{"b":"x","a":10000000}', '{"b":"x","a":10000000.0}']
    assert len(set(map(canonical, same))) == 1
    different = ['{"a":1}', '{"a":"1"}', '{"a":-1}', '{"a":10}', '{"a":0.1}', '{"a":[1]}', '{"a":null}', '{"a":true}', '{"a":0}']
    assert len(set(map(canonical, different))) == len(different)
    assert canonical("-0.0") == canonical("0") and canonical(None) is None
    assert len(canonical(json.dumps("x" * 10**6))) == 10**6 + 2
