"""Folders of real files, made up by the tests."""

import pytest
from stagecraft.plans import records as R
from stagecraft.sources.csv import CsvFormat
from stagecraft.sources.stage import Stage

FILES = {
    "retail/sales/a b+c%20.csv": "Sales of Ann's shop\nid;customer;product;date;n;price\n1;2;3;2026-01-02;4;5.50\r\n'2';'';3;;;\nbad;2;3;;;\n",
    "retail/customers/new/c.csv": "it's\na header\n1;'O''Neil;\nJr.';'Rome'\n2;;\n",
    "retail/products/empty.csv": "",
    "people/one.json": '{"Name": "A", "Pets": ["x"], "Name": "B"}',
    "people/many.json": ' [{"Name":\n "C"},\n {"Name": "D"}]\n',
    "people/cut.json": '[{"Name": "E"}',
    "people/blank.json": "\n ",
    "catalog/books.xml": "<catalog><book><id>b1</id></book></catalog>",
    "catalog/cut.xml": "<catalog><book>",
    "catalog/empty.xml": "",
}


@pytest.fixture
def location(tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "in box" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "in box")


def _plan(spark, rows):
    """The plan made of ``rows()`` as if no table were small enough to be sent around unasked."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        return rows()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)


def test_lines_stay_in_place_for_their_versions(spark, small):
    stage = Stage.open(spark, small)
    assert "SortMergeJoin" not in _plan(spark, lambda: R.records_of(stage, R.versions_of(stage)).where("n_lines = 1"))
