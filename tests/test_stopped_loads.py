"""Runs that stop between their steps, or do a step again, neither lose nor double rows."""

import datetime as dt
from decimal import Decimal

import pytest

from stagecraft.plans import models, people
from stagecraft.streaming.ingest import LANDED_SCHEMA, SALES_STREAM, DailyRevenue, SalesIngest
from stagecraft.warehouse import LEDGER, Warehouse


def _stop(*_):
    raise KeyboardInterrupt


@pytest.mark.parametrize(
    "load, tables, appended",
    [
        (people.pets_incremental, ["pets_data_json_raw"], "persons"),
    ],
)
def test_load_stopped_before_the_ledger_is_taken_back(spark, small, monkeypatch, load, tables, appended):
    wh = Warehouse.open(spark)
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "record_loads", _stop)
        with pytest.raises(KeyboardInterrupt):
            load(spark, small, wh)
    assert sum(wh.table(t).count() for t in tables) > 0
    done = load(spark, small, wh).collect()
    assert sum(r[appended] for r in done) == sum(wh.table(t).count() for t in tables) > 0
    assert sum(r[appended] for r in load(spark, small, wh).collect()) == 0


def test_appends_count_together(spark, monkeypatch):
    wh = Warehouse.open(spark)
    row = lambda n: spark.createDataFrame([(n,)], "n int")
    held = lambda: [sorted(r.n for r in wh.table(t).collect()) for t in ("a", "b")]
    for t in ("a", "b"):
        wh.replace(t, "n INT")
    wh.insert("a", row(1))

    with wh.load_together("a", "b"):
        wh.insert("a", row(2))
        wh.insert("b", row(3))
    wh.undo_stopped_load()
    assert held() == [[1, 2], [3]]

    with pytest.raises(ValueError), wh.load_together("a", "b"):  # an error takes back at once
        wh.insert("a", row(4))
        raise ValueError
    assert held() == [[1, 2], [3]]

    with pytest.raises(KeyboardInterrupt), wh.load_together("a", "b"):
        wh.insert("a", row(5))
        wh.insert("b", row(6))
        _stop()
    reload, calls = Warehouse.reload, []

    def stop_after_one(self, table, df):
        calls.append(table)
        return reload(self, table, df) if len(calls) == 1 else _stop()

    with monkeypatch.context() as stopped:  # the undo stops too, with one table taken back
        stopped.setattr(Warehouse, "reload", stop_after_one)
        with pytest.raises(KeyboardInterrupt):
            wh.undo_stopped_load()
    wh.undo_stopped_load()
    assert held() == [[1, 2], [3]]


def test_daily_revenue_counts_a_repeated_batch_once(spark):
    wh = Warehouse.open(spark)
    # Made-up sales: one on time, one without a quantity, one that arrives too late, one without a date.
    lines = [
        "sale_id,customer_id,product_id,sale_date,quantity,unit_price",
        "1,1,1,2024-03-01,2,1.50",
        "2,1,1,2024-03-01,,9.00",
        "3,1,1,2024-02-01,1,5.00",
        "4,1,1,,1,5.00",
    ]
    landed = dt.datetime(2024, 3, 2)
    rows = spark.createDataFrame([(1, "sales/a.csv", landed, n, line) for n, line in enumerate(lines, 1)], LANDED_SCHEMA)
    folder = wh.folder("landing")
    rows.write.parquet(folder)
    ingest = SalesIngest(wh)
    assert ingest.run(folder).count() == 4
    revenue = DailyRevenue(wh)
    want = [(dt.date(2024, 3, 1), 2, Decimal("3.00"))]
    assert [tuple(r) for r in revenue.run().collect()] == want
    ingest.process(rows, 0)  # the batch is written again, as after a stop
    assert ingest.result().count() == 4
    assert [tuple(r) for r in revenue.run().collect()] == want
    assert [(r.sale_date, r.late) for r in wh.table("late_records").collect()] == [(dt.date(2024, 2, 1), 1)]


def test_ingested_rows_are_not_dealt_out_by_their_batch(spark):
    wh = Warehouse.open(spark)
    SalesIngest(wh)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the tables were too large to be sent around unasked
    try:
        rows = DailyRevenue(wh).ingested(wh.table(SALES_STREAM), SALES_STREAM)
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_products_with_unknown_words(spark):
    names = lambda *n: spark.createDataFrame(list(enumerate(n)), "product_id long, product_name string")
    held_out = names("Red lamp X200", "red SOFA", "Lamp, red!", "", "77")
    assert [r.product_id for r in models.with_unknown_words(held_out, names("RED lamp", "Chair")).collect()] == [1]


def test_classifier_reports_both_accuracies(spark, small):
    wh = Warehouse.open(spark)
    models.category_classifier(spark, small, wh)
    measured = {r.metric: r.value for r in wh.table("model_metrics").collect()}
    assert 0 <= measured["holdout_accuracy"] <= 1 and measured["holdout_products_known_words"] >= 0
