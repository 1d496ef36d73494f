"""Purges described as data, on given tables and on a small made-up pair."""

import duckdb
import pytest

from purgeflow.plans.described import INACTIVE_CUSTOMERS_SQL, Change, Keys, Purge, purge_inactive_customers, run_described_purge

from helpers import assert_same_bag


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_inactive_customers(spark, folder, request):
    path = request.getfixturevalue(folder)
    con = duckdb.connect()
    for t in ("customer", "orders", "lineitem"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    assert_same_bag(purge_inactive_customers(spark, path), con, INACTIVE_CUSTOMERS_SQL)


@pytest.fixture()
def tables(spark):
    return {"parent": spark.createDataFrame([(1, "old"), (2, "new"), (None, "old")], "id long, age string"),
            "child": spark.createDataFrame([(10, 1, "x"), (11, 1, None), (12, 2, "x"), (13, None, "x"), (10, 1, "x")],
                                           "id long, parent long, kind string"),
            "other": spark.createDataFrame([(1,)], "id long")}


OLD = Keys("old", "parent", "id", where="age = 'old'")


def test_delete_detach_and_retain(tables, scratch):
    purge = Purge((OLD,), (Change("parent", "id", "old"), Change("child", "parent", "old", where="kind = 'x'"),
                           Change("child", "parent", "old", detach=True)), retain=("other",))
    written, log = run_described_purge(tables, purge, scratch + "/run", {"parent": "id", "child": "id"})
    assert sorted(map(tuple, log.collect())) == [("child", 10, "removed"), ("child", 10, "removed"),
                                                 ("child", 11, "detached"), ("parent", 1, "removed")]
    assert {tuple(r) for r in written["child"].collect()} == {(11, None, None), (12, 2, "x"), (13, None, "x")}
    assert {tuple(r) for r in written["parent"].collect()} == {(2, "new"), (None, "old")}
    assert written["other"].count() == 1


@pytest.mark.parametrize(("steps", "retain"), [
    ((Change("parent", "id", "old"), Change("other", "id", "old")), ("other", "child")),
    ((Change("parent", "id", "old"),), ("other",)),
    ((Change("parent", "id", "unknown"),), ("other", "child")),
])
def test_refused_descriptions(tables, scratch, steps, retain):
    with pytest.raises(ValueError):
        run_described_purge(tables, Purge((OLD,), steps, retain), scratch + "/run", {"parent": "id"})
