"""Withdrawing vendors from a finished purge gives the tables of a purge that never listed them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from purgeflow.plans.cascade import cascade_purge
from purgeflow.plans.context import open_purge
from purgeflow.plans.restore import withdraw_vendors
from purgeflow.plans.run import read_archive, run_vendor_purge, snapshot_paths
from purgeflow.plans.scope import PurgeScope
from purgeflow.plans.spec import ROW_ID
from purgeflow.sources.tables import PURGE_TABLES, folder_paths

import tiny


@pytest.fixture(params=["given", "odd", "tiny"])
def folder(request, spark, scratch):
    if request.param == "tiny":
        return tiny.build(spark, scratch + "/in")
    return request.getfixturevalue("sf001" if request.param == "given" else "odd_dir")


def test_restored_tables_equal_a_purge_of_flagged_vendors_only(spark, folder, scratch):
    run = scratch + "/run"
    run_vendor_purge(spark, folder_paths(folder), run, archive_rows=True)
    returned, tables = withdraw_vendors(spark, run, scratch + "/restored", F.col("covgtodelete"))
    p = open_purge(spark, folder, PURGE_TABLES)
    want = cascade_purge(p.tables, PurgeScope(p.tables, p.worklist.where("covgtodelete")))
    purged, back = snapshot_paths(spark, run), Counter()
    for t in PURGE_TABLES:
        assert Counter(rows_of(tables[t])) == Counter(rows_of(want[t])), t
        ids = lambda df: Counter((t, r[0]) for r in df.select(ROW_ID[t]).collect())
        back += ids(want[t]) - ids(spark.read.parquet(purged[t]))
    assert Counter(map(tuple, returned.collect())) == back and back
    assert {t for t, _ in back} <= {"client_vendor", "monitor_subject", "address"}


def test_what_cannot_be_withdrawn(spark, scratch):
    run, folder = scratch + "/run", tiny.build(spark, scratch + "/in")
    run_vendor_purge(spark, folder_paths(folder), run)
    with pytest.raises(FileNotFoundError, match="kept no archive"):
        read_archive(spark, run)
    with pytest.raises(ValueError, match="group was not flagged"):
        withdraw_vendors(spark, run, scratch + "/restored", F.lit(False))
