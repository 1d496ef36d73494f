"""The check of purge descriptions against plain counts, and on a made-up description with every kind of finding."""

from collections import Counter

import pytest

import tiny
from helpers import duck
from purgeflow.plans import reference_sql as R
from purgeflow.plans.audit import REFERENCES, Reference
from purgeflow.plans.cascade import removed_rows
from purgeflow.plans.context import open_purge
from purgeflow.plans.described import VENDOR_PURGE, Change, Keys, Purge, run_described_purge
from purgeflow.plans.description_check import check_description, check_vendor_purge
from purgeflow.plans.spec import ROW_ID
from purgeflow.sources.tables import PURGE_TABLES
from test_fixpoints_and_estimates import _ref_values


def plain_findings(con):
    """Count kept rows that refer to removed ones, row by row."""
    rows = con.execute(R.SCOPE_PREFIX + "SELECT tbl, row_id, step FROM removed").fetchall()
    step = {(t, i): s for t, i, s in rows}
    want = Counter({("repeat", 11, "monitor_subject.vendorgroup_id"): 0,
                    ("stale_lookup", 3, "file_entity"): sum(t == "file_stream" for t, _, _ in rows)})
    for ref in REFERENCES:
        times = Counter(i for i, in con.execute(f"SELECT {ROW_ID[ref.table]} FROM {ref.table}").fetchall())
        hit = {(i, step[ref.target, v]) for i, v in _ref_values(con, f"SELECT * FROM {ref.table}", ref)
               if (ref.table, i) not in step and (ref.target, v) in step}
        for i, s in hit:
            want["left_behind", s, f"{ref.table}.{ref.column}"] += times[i]
    return dict(want)


@pytest.mark.parametrize("name", ["sf0.01", "odd", "tiny"])
def test_findings_equal_plain_counts(spark, scratch, sf001, name):
    folder = tiny.build(spark, scratch + "/in") if name == "tiny" else sf001.replace("sf0.01", name)
    got = check_vendor_purge(spark, folder).collect()
    assert {(r.kind, r.step, r.via): r.n for r in got} == plain_findings(duck(folder, "/*.parquet" if name == "tiny" else ""))
    assert len(got) == len({r[:3] for r in got})


def test_the_described_vendor_purge_removes_the_same_rows(spark, scratch):
    p = open_purge(spark, tiny.build(spark, scratch + "/in"), PURGE_TABLES)
    p.worklist.write.parquet(scratch + "/worklist")
    tables = {**p.tables, "worklist": spark.read.parquet(scratch + "/worklist")}
    log = run_described_purge(tables, VENDOR_PURGE, scratch + "/run", ROW_ID)[1]
    want = Counter((r.tbl, r.row_id, "removed") for r in removed_rows(p.tables, p.scope).collect())
    assert Counter(map(tuple, log.collect())) == want


def test_references_in_a_cycle_and_detached_rows(spark, scratch):
    """Made-up people and teams that refer to each other."""
    tables = {"person": spark.createDataFrame([(1, 10, None), (2, 10, 1), (3, 20, 1), (3, 20, 1), (4, None, 9)], "id long, team long, boss long"),
              "team": spark.createDataFrame([(10, [1, 2]), (20, [1, 1, 3]), (30, None)], "id long, leads array<long>")}
    purge = Purge(keys=(Keys("gone", "person", "id", where="id = 1", stored=True), Keys("teams", "person", "team", within=("id", "gone"))),
                  steps=(Change("person", "id", "gone"), Change("team", "id", "teams"), Change("person", "boss", "gone", detach=True),
                         Change("person", "id", "gone")))
    refs = (Reference("person", "team", "team", "id"), Reference("person", "boss", "person", "id"), Reference("team", "leads", "person", "id", "array"))
    got = Counter(map(tuple, check_description(tables, purge, refs, scratch + "/check").collect()))
    assert got == Counter([("stale_lookup", 2, "person", 1), ("repeat", 4, "person.id", 0),
                           ("left_behind", 2, "person.team", 1), ("left_behind", 1, "team.leads", 1)])
