"""The streamed purge equals the batch purge, whatever arrives first."""

from collections import Counter

import pytest

import tiny
from helpers import duck
from purgeflow.plans import reference_sql as R
from purgeflow.streaming.cascade_stream import SCHEMAS, STREAMED, HeldRows, fixed_keys, purge_streams, streamed_cascade

ORDERS = {"children first": STREAMED[::-1], "parents first": STREAMED, "mixed": ("monitor_service", "monitor_record", "monitor_subject", "service_request")}


def batch_purge(con):
    return Counter(r for r in con.execute(R.SURVIVOR_IDS_SQL).fetchall() if r[0] in STREAMED)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_equals_the_batch_purge(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert Counter(map(tuple, streamed_cascade(spark, folder).collect())) == batch_purge(duck(folder))


@pytest.mark.parametrize("order", ORDERS)
def test_any_order_with_a_restart_after_every_table(spark, scratch, order):
    folder = tiny.build(spark, scratch + "/in")
    keys = fixed_keys(spark, folder, scratch + "/fixed")
    sources = {t: f"{scratch}/incoming/{t}/*" for t in STREAMED}
    for t in STREAMED:   # an empty delivery, so that each source exists from the start
        spark.createDataFrame([], SCHEMAS[t]).coalesce(1).write.parquet(f"{scratch}/incoming/{t}/0")
    for t in ORDERS[order]:
        spark.read.parquet(f"{folder}/{t}.parquet").write.parquet(f"{scratch}/incoming/{t}/1")
        left = purge_streams(spark, sources, keys, scratch + "/run")
    want = batch_purge(duck(folder, "/*.parquet"))
    assert Counter(map(tuple, left.collect())) == want


def test_a_repeated_or_broken_off_batch_changes_nothing(spark, scratch):
    """Made-up rows: record 5 waits for service 3, which waits for subject 1."""
    schema = "tbl string, row_id long, ref long, purged boolean, owned boolean"
    held = HeldRows(spark, scratch + "/held")
    rows = lambda *r: spark.createDataFrame(r, schema)
    content = lambda: sorted(map(tuple, HeldRows(spark, scratch + "/held").remaining().collect()))
    first = rows(("monitor_record", 5, 3, False, False), ("monitor_record", 6, 4, False, False))
    held.take(first, 0)
    held.take(first, 0)
    assert content() == [("monitor_record", 5), ("monitor_record", 6)]
    held.take(rows(("monitor_service", 3, 1, False, False)), 1)
    first.select("tbl", "row_id").write.parquet(scratch + "/held/kept/attempt=broken")   # written, but never logged
    assert content() == [("monitor_record", 5), ("monitor_record", 6), ("monitor_service", 3)]
    held.take(rows(("monitor_subject", 1, None, True, True)), 2)
    assert content() == [("monitor_record", 6)]
