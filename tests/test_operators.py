"""Operators on small made-up rows: NULL keys, repeats, lookups, windows and the list file."""

import os

import pytest
from pyspark.sql import functions as F

from purgeflow.functions.filters import filter_flag, filter_time_window
from purgeflow.functions.keys import MalformedKeyError, cast_key
from purgeflow.operators.deletes import delete_any_path, delete_by_keys, delete_owned
from purgeflow.operators.keysets import ordered_keyset, semi_join, union_keysets
from purgeflow.operators.updates import AmbiguousLookupError, detach_set_null, update_from_lookup
from purgeflow.plans.snapshots import bag_difference
from purgeflow.sources.list_csv import csv_key_load, csv_key_write
from purgeflow.sources.snapshot import OverlappingDestinationError, overlaps, snapshot_write


def test_null_in_key_set_removes_nothing_else(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (2, "b")], "id long, v string")
    keys = spark.createDataFrame([(2,), (None,)], "k long")
    kept = sorted(delete_by_keys(df, "id", keys).collect(), key=str)
    assert [tuple(r) for r in kept] == [(1, "a"), (None, "c")]
    # NOT IN against a set holding NULL keeps nothing, which is why deletes are anti joins.
    df.createOrReplaceTempView("t")
    keys.createOrReplaceTempView("k")
    assert spark.sql("SELECT * FROM t WHERE id NOT IN (SELECT k FROM k)").count() == 0


def test_semi_join_never_multiplies(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    keys = spark.createDataFrame([(1,), (1,), (1,)], "k long")
    assert semi_join(df, "id", keys).count() == 2


def test_lookup_rules(spark):
    target = spark.createDataFrame([("x", 5), ("y", 6), ("z", 7)], "num string, v long")
    source = spark.createDataFrame([("x", 1, None), ("y", 2, 20), ("y", 3, 30)], "num string, id long, v long")
    with pytest.raises(AmbiguousLookupError):
        update_from_lookup(target, source, ("num", "num"), {"v": "v"})
    out = {r["num"]: r["v"] for r in update_from_lookup(target, source, ("num", "num"), {"v": "v"},
                                                        on_multiple="first", order_by="id").collect()}
    assert out == {"x": None, "y": 20, "z": 7}    # matched NULL overwrites; unmatched untouched


def test_window_is_strict(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (1, TIMESTAMP_NTZ '2023-08-14 00:00:00'), (2, TIMESTAMP_NTZ '2023-08-14 00:00:00.000001'),
        (3, TIMESTAMP_NTZ '2023-08-15 23:59:59.999999'), (4, TIMESTAMP_NTZ '2023-08-16 00:00:00'),
        (5, CAST(NULL AS TIMESTAMP_NTZ)) AS t(id, ts)""")
    got = sorted(r["id"] for r in filter_time_window(df, "ts", "2023-08-14", "2023-08-16").collect())
    assert got == [2, 3]


def test_flag_drops_false_and_null(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id long, f boolean")
    assert [r["id"] for r in filter_flag(df, "f").collect()] == [1]


def test_owned_and_any_path(spark):
    parents = spark.createDataFrame([(1, 10, 10), (2, 11, None)], "id long, a long, b long")
    addresses = spark.createDataFrame([(10,), (11,), (12,)], "id long")
    assert sorted(r["id"] for r in delete_owned(addresses, "id", parents, ["a", "b"]).collect()) == [12]
    subjects = spark.createDataFrame([(1, 5, None), (2, None, 6), (3, 5, 6), (4, None, None)],
                                     "id long, v long, g long")
    kv = spark.createDataFrame([(5,)], "k long")
    kg = spark.createDataFrame([(6,)], "k long")
    out = delete_any_path(subjects, [("v", kv), ("g", kg)])
    assert [r["id"] for r in out.collect()] == [4]
    assert "NestedLoop" not in out._jdf.queryExecution().executedPlan().toString()


def test_detach_and_keysets(spark):
    df = spark.createDataFrame([(1, 100), (2, 200)], "id long, svc long")
    keys = spark.createDataFrame([(1,), (1,)], "k long")
    assert sorted(tuple(r) for r in detach_set_null(df, "id", keys, "svc").collect()) == [(1, None), (2, 200)]
    a = spark.createDataFrame([(1,), (None,), (3,)], "x long")
    b = spark.createDataFrame([(3,), (None,), (4,)], "y long")
    u = union_keysets(a, b)
    assert sorted(u.collect(), key=lambda r: (r[0] is not None, r[0])) == [(None,), (1,), (3,), (4,)]
    assert [r[0] for r in ordered_keyset(u).collect()] == [None, 4, 3, 1]


def test_cast_key_fails_only_in_scope(spark):
    files = spark.createDataFrame([(1, "12"), (2, None), (3, "-7")], "id long, s string")
    assert sorted(tuple(r) for r in cast_key(files, "s", "k").select("id", "k").collect()) == \
        [(1, 12), (2, None), (3, -7)]
    for bad in ["", " 12", "+1", "0x1f", "١٢", "9223372036854775808"]:
        with pytest.raises(MalformedKeyError):
            cast_key(spark.createDataFrame([(9, bad)], "id long, s string"), "s", "k")


def test_list_file_round_trip(spark, scratch):
    # Made-up list values: padding, leading zeros, quotes, a line break, a NULL.
    values = [" 007 ", "007", 'quo"te', "two\nlines", None, "007"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no long, vendornumber string")
    csv_key_write(df.select("vendornumber"), scratch + "/list.csv", order_by=None)
    back = [r[0] for r in csv_key_load(spark, scratch + "/list.csv").collect()]
    assert sorted(back, key=str) == sorted(values, key=str)
    with open(scratch + "/other.csv", "w") as fh:
        fh.write('number\n"1"\n"2","3"\n')
    with pytest.raises(Exception):
        csv_key_load(spark, scratch + "/other.csv").collect()
    with open(scratch + "/header.csv", "w") as fh:
        fh.write("anything\n")
    assert csv_key_load(spark, scratch + "/header.csv").count() == 0


def test_snapshot_write_refuses_overlap(spark, scratch):
    src = scratch + "/t"
    spark.range(5).write.parquet(src)
    df = spark.read.parquet(src)
    with pytest.raises(OverlappingDestinationError):
        snapshot_write(df, src + "/inside")
    with pytest.raises(OverlappingDestinationError):
        snapshot_write(df, scratch)
    back = snapshot_write(df.where(F.col("id") > 1), scratch + "/new")
    assert sorted(r[0] for r in back.collect()) == [2, 3, 4]


@pytest.mark.parametrize(("a", "b", "same"), [
    ("/data/current/t.parquet/out", "hdfs://nn:8020/data/current/t.parquet", True),
    ("hdfs://nn:8020/data/current/t.parquet/out", "/data/current/t.parquet", True),
    ("hdfs:///data/x", "hdfs://nn:8020/data", True),
    ("file:/data/x", "file:///data/x/", True),
    ("hdfs://nn:8020/data/x", "s3a://nn/data/x", False),
    ("/data/xy", "/data/x", False),
])
def test_overlap_of_paths_with_and_without_scheme(a, b, same):
    assert overlaps(a, b) is same


@pytest.mark.parametrize(("before", "after"), [
    ((1, None, 5, ["x"]), (1, 5, None, ["x"])),
    ((1, 2, 3, None), (1, 2, 3, [])),
])
def test_altered_nulls_are_seen_as_a_difference(spark, before, after):
    schema = "a int, b int, c int, d array<string>"
    same = bag_difference(spark.createDataFrame([before], schema), spark.createDataFrame([before], schema)).head()
    other = bag_difference(spark.createDataFrame([before], schema), spark.createDataFrame([after], schema)).head()
    assert tuple(same) == (1, 1, 0, 0)
    assert tuple(other) == (1, 1, 1, 1)


def test_snapshot_write_refuses_its_input_however_the_path_is_written(spark, scratch):
    folder = scratch + "/my tables"
    spark.range(3).write.parquet(folder + "/t")
    df = spark.read.parquet(folder + "/t")
    for dest in (folder + "/t/out", "file:" + folder + "/t", os.path.relpath(folder) + "/t/out", folder):
        with pytest.raises(OverlappingDestinationError):
            snapshot_write(df, dest)
    assert snapshot_write(df, folder + "/other").count() == 3
