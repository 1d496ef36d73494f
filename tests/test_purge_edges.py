"""The purge on a tiny hand-built input whose every result is worked out by hand."""

import pytest
from pyspark.sql import functions as F

from purgeflow.functions.keys import MalformedKeyError
from purgeflow.plans.cascade import cascade_purge, row_ids, sequential_purge, step_counts
from purgeflow.plans.context import open_purge
from purgeflow.plans.run import read_report, run_vendor_purge, snapshot_paths
from purgeflow.plans.snapshots import snapshot_diff
from purgeflow.sources.snapshot import OverlappingDestinationError
from purgeflow.sources.tables import PURGE_TABLES, folder_paths

import tiny


@pytest.fixture()
def tiny_dir(spark, scratch):
    return tiny.build(spark, scratch + "/in")


def _purge(spark, d, store=None):
    return open_purge(spark, d, PURGE_TABLES, store=store)


def test_worklist_resolution_rules(spark, tiny_dir):
    wl = {r["line_no"]: r for r in _purge(spark, tiny_dir).worklist.collect()}
    assert len(wl) == 11                                  # one row per line, repeats and NULL included
    assert wl[1]["covid"] == 1 and wl[2]["covid"] == 1    # repeated number; lowest of two eligible ids
    assert wl[3]["covid"] is None                         # NULL line matches nothing
    assert wl[4]["covid"] is None                         # unknown number
    assert wl[6]["covid"] is None                         # exactly on the lower bound
    assert wl[7]["covid"] == 4                            # one microsecond inside
    assert wl[8]["covid"] is None                         # on the upper bound
    assert wl[9]["covid"] is None                         # another tenant
    assert wl[10]["covid"] is None                        # padded text must match exactly
    flags = {k: r["covgtodelete"] for k, r in wl.items()}
    assert flags[1] and flags[2]                          # group 10: trashed, tenant, window
    assert not flags[5]                                   # group 20 not trashed
    assert not flags[7]                                   # group 30 trashed NULL
    assert not flags[11]                                  # group 40 too old
    assert wl[5]["covid"] == 2                            # the vendor still resolves


def test_key_sets(spark, tiny_dir):
    s = _purge(spark, tiny_dir).scope
    got = {n: sorted(r["k"] for r in s.frame(n).collect()) for n in
           ("vendors", "mailing", "designated", "groups", "collections", "owners", "services", "requests",
            "responses", "blobs", "status_events")}
    assert got == {"vendors": [1, 2, 4, 7], "mailing": [500, 502, 503], "designated": [501, 502],
                   "groups": [10], "collections": [70], "owners": [80], "services": [100, 400],
                   "requests": [6000, 6002], "responses": [7000], "blobs": [42], "status_events": [9000]}


def test_cascade_survivors_and_step_counts(spark, tiny_dir, scratch):
    p = _purge(spark, tiny_dir, store=scratch + "/scope")
    kept = {t: sorted(r["row_id"] for r in df.collect())
            for t, df in [(t, row_ids({t: d}, [t])) for t, d in cascade_purge(p.tables, p.scope).items()]}
    assert kept["client_vendor"] == [3, 5, 6, 8, 11]
    assert kept["monitor_record"] == [5001, 5002, 5004]     # both copies of 5000 go; NULL stays
    assert kept["monitor_service"] == [200, 300]            # B2's service is kept (group not flagged)
    assert kept["address"] == [504]                          # 500 shared with Z9 still goes
    assert kept["vendor_owner"] == [80, 81]                  # owners are never purged
    assert kept["monitor_subject"] == [1003]
    assert kept["file_stream"] == [43, 44]
    counts = {r["step"]: r["n"] for r in step_counts(p.tables, p.scope).collect()}
    assert counts == {1: 3, 2: 1, 3: 1, 4: 2, 5: 2, 6: 2, 7: 1, 8: 4, 9: 3, 10: 1, 11: 0, 12: 1, 13: 1, 14: 1}


def test_sequential_keeps_blob_contents(spark, tiny_dir, scratch):
    p = _purge(spark, tiny_dir, store=scratch + "/scope")
    snap = sorted(r["streamid"] for r in cascade_purge(p.tables, p.scope)["file_stream"].collect())
    seq = sorted(r["streamid"] for r in sequential_purge(p.tables, p.scope)["file_stream"].collect())
    assert snap == [43, 44] and seq == [42, 43, 44]


def test_malformed_blob_id_in_scope_fails(spark, scratch):
    d = tiny.build(spark, scratch + "/in")
    fe = spark.read.parquet(f"{d}/file_entity.parquet").withColumn(
        "streamid", F.when(F.col("id") == 7000, F.lit("0x2a")).otherwise(F.col("streamid")))
    fe.write.parquet(f"{scratch}/bad/file_entity.parquet")
    paths = folder_paths(d)
    bad_dir = f"{scratch}/bad"
    for t, path in paths.items():
        if t != "file_entity":
            spark.read.parquet(path).write.parquet(f"{bad_dir}/{t}.parquet")
    with pytest.raises(MalformedKeyError):
        _purge(spark, bad_dir, store=scratch + "/scope").scope.freeze_all()
    # The '#junk' text of a file outside the scope never fails the purge.
    _purge(spark, d, store=scratch + "/scope2").scope.freeze_all()


def test_run_report_restart_and_refusal(spark, tiny_dir, scratch):
    run = scratch + "/run"
    stopped = []

    def stop(table, record):
        stopped.append(table)
        raise RuntimeError("made-up stop after the first table")

    with pytest.raises(RuntimeError):
        run_vendor_purge(spark, folder_paths(tiny_dir), run, on_table_written=stop, max_parallel_tables=1)
    assert 1 <= len(stopped) < 11          # stopped part-way, never marked complete
    report = {r["tbl"]: r for r in run_vendor_purge(spark, folder_paths(tiny_dir), run).collect()}
    assert len(report) == 11
    assert all(r["rows_before"] == r["rows_removed"] + r["rows_after"] for r in report.values())
    assert report["monitor_record"]["rows_removed"] == 3 and report["vendor_owner"]["rows_removed"] == 0
    # A completed run is not rewritten; the same report comes back.
    again = run_vendor_purge(spark, folder_paths(tiny_dir), run)
    assert sorted(again.collect()) == sorted(read_report(spark, run).collect())
    diff = {r["tbl"]: r for r in snapshot_diff(spark, folder_paths(tiny_dir, PURGE_TABLES),
                                               snapshot_paths(spark, run)).collect()}
    assert all(r["ok"] for r in diff.values())
    assert diff["client_vendor"]["n_removed"] == 4
    with pytest.raises(OverlappingDestinationError):
        run_vendor_purge(spark, folder_paths(tiny_dir), tiny_dir + "/client_vendor.parquet/out")


def test_header_only_list_changes_nothing(spark, scratch):
    d = tiny.build(spark, scratch + "/in", list_numbers=[])
    report = run_vendor_purge(spark, folder_paths(d), scratch + "/run").collect()
    assert all(r["rows_removed"] == 0 and r["rows_after"] == r["rows_before"] for r in report)


def test_per_vendor_erasure(spark, tiny_dir, scratch):
    from purgeflow.plans.erasure_report import erasure_by_vendor
    p = _purge(spark, tiny_dir, store=scratch + "/scope")
    got = {(r["vendor_id"], r["tbl"]): r["rows_removed"]
           for r in erasure_by_vendor(p.tables, p.scope, p.scope.worklist, scratch + "/credits").collect()}
    assert got == {
        (1, "client_vendor"): 1, (1, "address"): 2, (1, "vendor_group"): 1, (1, "compliance_event"): 1,
        (1, "monitor_subject"): 2, (1, "monitor_service"): 1, (1, "monitor_record"): 2,
        (1, "service_request"): 1, (1, "file_entity"): 1, (1, "file_stream"): 1,
        (2, "client_vendor"): 1, (2, "address"): 1, (2, "monitor_subject"): 1,
        (4, "client_vendor"): 1, (4, "address"): 1,
        (7, "client_vendor"): 1,
        (None, "monitor_subject"): 1, (None, "monitor_service"): 1, (None, "monitor_record"): 1,
        (None, "service_request"): 1,
    }


def test_expected_counts_and_stored_scope(spark, tiny_dir, scratch):
    from purgeflow.plans.audit import check_expected_counts
    from purgeflow.plans.scope import resolve_scope
    counts = spark.createDataFrame([("collections", 1), ("step_11", 0)], "check_name string, n long")
    got = {r["check_name"]: (r["n"], r["ok"]) for r in
           check_expected_counts(counts, {"collections": 0, "step_6": 0, "step_11": 0}).collect()}
    assert got == {"collections": (1, False), "step_6": (0, True), "step_11": (0, True)}
    p = _purge(spark, tiny_dir)
    stored = resolve_scope(p.tables, p.worklist, scratch + "/scope")
    assert stored.keyset("services").rows == 2 and stored.keyset("blobs").rows == 1
    assert sorted(r["k"] for r in stored.frame("vendors").collect()) == [1, 2, 4, 7]


def test_affected_files_of_a_folder_with_a_space(spark, scratch):
    from purgeflow.plans.snapshots import rewrite_affected_files
    folder = tiny.build(spark, scratch + "/my tables")
    p = _purge(spark, folder)
    want = row_ids(cascade_purge(p.tables, p.scope)).collect()
    assert sorted(rewrite_affected_files(spark, folder).collect()) == sorted(want)
