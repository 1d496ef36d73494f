"""Spared and unreachable rows against a plain graph search, on the given tables, the odd ones and a hand-built case."""

from collections import Counter, defaultdict

import pytest

from purgeflow.plans import reachability as reach
from purgeflow.plans import reference_sql as R
from purgeflow.plans.audit import REFERENCES, find_orphans
from purgeflow.plans.context import open_purge
from purgeflow.plans.spec import ROW_ID, SNAPSHOT_TABLES
from purgeflow.sources.tables import PURGE_TABLES

import tiny
from helpers import duck
from test_fixpoints_and_estimates import _ref_values

OWNED = ("monitor_record", "service_request", "compliance_event")


def rows_and_references(con):
    """Every row with how often it occurs, and all references between existing rows."""
    rows = Counter((t, r[0]) for t in SNAPSHOT_TABLES for r in con.execute(f"SELECT {ROW_ID[t]} FROM {t}").fetchall())
    links = {((ref.table, rid), (ref.target, v)) for ref in REFERENCES
             for rid, v in _ref_values(con, f"SELECT * FROM {ref.table}", ref) if (ref.target, v) in rows}
    return rows, links


def search(start, links, belongs):
    """Rows reached from ``start``: along references, and back along those for which ``belongs`` holds."""
    leads = defaultdict(set)
    for a, b in links:
        leads[a].add(b)
        if belongs(a, b):
            leads[b].add(a)
    reached, todo = set(start), list(start)
    while todo:
        for row in leads[todo.pop()] - reached:
            reached.add(row)
            todo.append(row)
    return reached


def removed_rows(con):
    return set(con.execute(R.SCOPE_PREFIX + "SELECT tbl, row_id FROM removed").fetchall())


def plain_sparing(con):
    rows, links = rows_and_references(con)
    removed = removed_rows(con)
    first = {b for a, b in links if a not in removed and b in removed}
    inside = {(a, b) for a, b in links if a in removed and b in removed}
    spared = search(first, inside, lambda a, b: a[0] in OWNED and b[0] in ("monitor_service", "vendor_group"))
    return Counter({(t, i, (t, i) in spared): rows[t, i] for t, i in removed})


def plain_unreachable(con):
    rows, links = rows_and_references(con)
    left = set(rows) - {r for r in removed_rows(con) if r[0] != "file_stream"}   # script order leaves all blobs behind
    # A request isn't part of the response file it refers to, which other requests may share.
    belongs = lambda a, b: a[0] in (*OWNED, "monitor_subject", "monitor_service") and b[0] != "file_entity"
    roots = {r for r in rows if r[0] in reach.ROOTS}
    before = search(roots, links, belongs)
    after = search(roots & left, {(a, b) for a, b in links if a in left and b in left}, belongs)
    return Counter({(*r, r in before): rows[r] for r in left - after})


@pytest.fixture(params=["given", "odd", "tiny"])
def folder(request, spark, scratch):
    if request.param == "tiny":
        return tiny.build(spark, scratch + "/in")
    return request.getfixturevalue("sf001" if request.param == "given" else "odd_dir")


def duck_of(folder):
    return duck(folder) if not folder.startswith("/tmp") else duck(folder, "/*.parquet")


def test_spared_rows_equal_a_plain_search(spark, folder):
    got = Counter(map(tuple, reach.purge_sparing_referenced(spark, folder).collect()))
    assert got == plain_sparing(duck_of(folder))


def test_unreachable_rows_equal_a_plain_search(spark, folder):
    got = Counter(map(tuple, reach.unreachable_rows(spark, folder).collect()))
    assert got == plain_unreachable(duck_of(folder))


def test_the_sparing_snapshot_breaks_no_reference(spark, sf001, scratch):
    p = open_purge(spark, sf001, PURGE_TABLES, store=scratch + "/scope")
    removed, spared = reach.spare_referenced(p.tables, p.scope, scratch + "/work")
    after = reach.write_sparing_snapshot(p.tables, p.scope, spared, scratch + "/snapshot")
    broken = Counter(map(tuple, find_orphans(after).collect()))
    assert not broken - Counter(map(tuple, find_orphans(p.tables).collect()))
    assert spared.count() > 0
    assert sum(t.count() for t in after.values()) == sum(p.tables[t].count() for t in after) - removed.count() \
        + removed.join(spared, ["tbl", "row_id"], "left_semi").count()


def test_the_search_goes_on_from_what_an_earlier_one_reached(spark, scratch):
    folder = tiny.build(spark, scratch + "/in")
    before = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in SNAPSHOT_TABLES}
    after = before | {"vendor_group": before["vendor_group"].limit(0), "client_vendor": before["client_vendor"].where("id % 2 = 0")}
    rows = lambda df: Counter(map(tuple, df.collect()))
    reached = reach.reachable(after, scratch + "/after")
    more = rows(reach.reachable_only_before(before, reached, scratch + "/more"))
    assert more and not more & rows(reached)
    assert more + rows(reached) == rows(reach.reachable(before, scratch + "/before"))
    assert not {t for t, _ in more + rows(reached)} & set(reach.END_TABLES)   # the largest tables are looked up once, at the end
