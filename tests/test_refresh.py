from collections import defaultdict
from decimal import Decimal

import plainretail as P
import pytest
from pyspark.sql import functions as F

from stagecraft.plans import records as R
from stagecraft.plans.refresh import SalesTable
from stagecraft.sources.stage import Stage
from stagecraft.warehouse import Warehouse


def expected(versions):
    state, days = {}, defaultdict(int)
    out = {}
    for v in versions:
        if v.path.startswith("sales/"):
            state[v.path] = [s for _, s in v.valid]
            day = v.landed_at.date()
            days[day] += 1
            rows = [s for own in state.values() for s in own]
            out[day] = (days[day], len(rows), sum((s[4] * s[5] for s in rows if s[4] is not None and s[5] is not None), Decimal(0)))
    return sorted((day, *facts) for day, facts in out.items())


def test_versions_replace_their_own_records_and_stops_do_no_harm(spark, small, monkeypatch):
    versions = P.versions(small)
    stage, wh = Stage.open(spark, small), Warehouse.open(spark)
    table = SalesTable(wh)
    every = R.versions_of(stage, "sales/", current=False)
    middle = sorted(v.landed_at for v in versions)[len(versions) // 2]
    table.apply(stage, every.where(F.col("landed_at") < F.lit(middle)))
    before = sorted(map(str, wh.table("raw_sales").collect()))

    with monkeypatch.context() as stopped:  # after the records are written, before they are in force
        stopped.setattr(Warehouse, "reload", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            table.apply(stage, every)
    assert sorted(map(str, wh.table("raw_sales").collect())) == before

    for _ in range(2):  # applying versions again changes nothing
        table.apply(stage, every)
        assert sorted(map(str, (tuple(r) for r in wh.table("raw_sales").collect()))) == sorted(map(str, (tuple(s) for s in P.sales(versions))))
    assert [tuple(r) for r in table.history().orderBy("landed_on").collect()] == expected(versions)
    assert wh.table("raw_sales_rejects").count() == sum(len(v.rejected) for v in P.current(versions, "sales/"))


def test_reload_switches_in_one_step(spark, monkeypatch):
    wh = Warehouse.open(spark)
    wh.replace("t", "a VARCHAR(3), b INT")
    wh.insert("t", spark.createDataFrame([("x", 1)], "a string, b int"))
    longer = wh.table("t").unionByName(spark.createDataFrame([("y", 2)], "a string, b int"))
    wh.reload("t", longer)  # reads the table that it replaces
    assert sorted(map(tuple, wh.table("t").collect())) == [("x", 1), ("y", 2)]
    with pytest.raises(Exception, match="3"):  # the new rows break the declared length
        wh.reload("t", spark.createDataFrame([("four", 1)], "a string, b int"))
    assert wh.table("t").count() == 2
    wh.insert("t", spark.createDataFrame([("z", 3)], "a string, b int"))
    assert wh.table("t").count() == 3
