"""Batches of a purge, and what each vendor gets credit for, against a plain search that purges each vendor alone."""

from collections import Counter, defaultdict

import pytest

import tiny
from helpers import duck
from purgeflow.operators.components import connected_components
from purgeflow.plans import reference_sql as R
from purgeflow.plans.batches import archive_batches, independent_purge_batches, purge_batches, undo_batches
from purgeflow.plans.cascade import cascade_purge, row_ids
from purgeflow.plans.erasure_report import per_vendor_erasure
from purgeflow.plans.scope import resolve_scope
from purgeflow.plans.worklist import build_worklist
from purgeflow.sources.snapshot import write_and_read, write_together
from purgeflow.sources.tables import PURGE_TABLES


def purged_alone(con, through_owners=True):
    """Each vendor of the worklist with the rows that purging it alone removes, repeated rows each time."""
    con.execute("CREATE OR REPLACE TEMP TABLE fixed_list AS " + R.PURGE_WORKLIST_SQL)
    head, tail = R.SCOPE_PREFIX.split("wl AS (", 1)
    one = f"{head}wl AS (SELECT * FROM fixed_list WHERE covid = $1),\nks_vendors AS ({tail.split('ks_vendors AS (', 1)[1]}"
    if not through_owners:
        one = one.replace("AND vendorownercollection_id IS NOT NULL)", "AND false)")
    return {vendor: Counter(con.execute(one + "SELECT tbl, row_id FROM removed", [vendor]).fetchall())
            for vendor, in con.execute("SELECT DISTINCT covid FROM fixed_list WHERE covid IS NOT NULL").fetchall()}


def plain_batches(con):
    """Purge each vendor alone, then merge vendors with a row in common."""
    rows, owners, batch = Counter(), defaultdict(set), {}
    for vendor, mine in purged_alone(con).items():
        batch[vendor] = vendor
        rows |= mine
        for row in mine:
            owners[row].add(vendor)
    changed = True
    while changed:
        changed = False
        for together in owners.values():
            low = min(batch[v] for v in together)
            for v in together:
                changed |= batch[v] != low
                batch[v] = low
    return Counter({(*row, batch[min(owners[row])]): n for row, n in rows.items()})


@pytest.mark.parametrize("name", ["sf0.001", "odd", "tiny"])
def test_batches_equal_purging_each_vendor_alone(spark, scratch, sf001, name):
    folder = tiny.build(spark, scratch + "/in") if name == "tiny" else sf001.replace("sf0.01", name)
    want = plain_batches(duck(folder, "/*.parquet" if name == "tiny" else ""))
    assert Counter(map(tuple, independent_purge_batches(spark, folder).collect())) == want


@pytest.mark.parametrize("name", ["sf0.001", "odd", "tiny"])
def test_each_vendor_gets_credit_for_all_its_rows(spark, scratch, sf001, name):
    folder = tiny.build(spark, scratch + "/in") if name == "tiny" else sf001.replace("sf0.01", name)
    con = duck(folder, "/*.parquet" if name == "tiny" else "")
    rest, want = Counter(con.execute(R.SCOPE_PREFIX + "SELECT tbl, row_id FROM removed").fetchall()), Counter()
    for vendor, mine in purged_alone(con, through_owners=False).items():
        for (tbl, row_id), n in mine.items():
            want[vendor, tbl] += n
            rest.pop((tbl, row_id), None)
    for (tbl, _), n in rest.items():
        want[None, tbl] += n
    assert {(r.vendor_id, r.tbl): r.rows_removed for r in per_vendor_erasure(spark, folder).collect()} == want


def shared_everything(spark, folder):
    """Made-up vendors 1 to 9 of flagged groups, joined in different ways; see the test below."""
    number = lambda i: f"N{i}"
    tiny.build(spark, folder, [number(i) for i in range(1, 10)])
    tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("purge_list", *PURGE_TABLES)}
    made = {
        "client_vendor": [tiny.cv(1, "N1", group=1, service=1), tiny.cv(2, "N2", group=2, service=2),      # one response file
                          tiny.cv(3, "N3", group=3, service=99), tiny.cv(4, "N4", group=4, service=99),    # a service that left only a record
                          tiny.cv(5, "N5", group=5, service=98), tiny.cv(6, "N6", group=6, service=98),    # a service that left nothing
                          tiny.cv(7, "N7", mail=70, group=7), tiny.cv(8, "N8", desig=70, group=8),         # one address, used in two ways
                          tiny.cv(9, "N9", mail=71, group=9)],                                             # joined with 6 by a subject
        "vendor_group": [(i, 1509, tiny.IN_WINDOW, True, 60 if i in (5, 9) else None) for i in range(1, 10)],   # a collection nobody watches
        "vendor_owner": [(600, 60)], "monitor_subject": [(1, "VENDOR", 9, 6, None)],
        "monitor_service": [(1, None), (2, None)], "monitor_record": [(1, 99), (1, 99)],
        "service_request": [(i, i, [(i, tiny.IN_WINDOW, 500, 200)]) for i in (1, 2)],
        "file_entity": [(500, "5000")], "file_stream": [(5000, b"x")], "address": [(70, "X")], "compliance_event": [],
    }
    made = {t: spark.createDataFrame(rows, tables[t].schema) for t, rows in made.items()}
    return tables | write_together(made, folder + "/made")


def test_batches_run_and_undone_alone(spark, scratch):
    tables = shared_everything(spark, scratch + "/in")
    worklist = write_and_read(build_worklist(tables.pop("purge_list"), tables), scratch + "/worklist")
    vendors, keys = purge_batches(tables, worklist, scratch + "/work")
    batch = {r.vendor: r.batch for r in vendors.collect()}
    assert batch == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 7, 9: 6}
    content = lambda ts: Counter(map(tuple, row_ids(ts).collect()))
    whole = write_together(cascade_purge(tables, resolve_scope(tables, worklist, scratch + "/scope")), scratch + "/purged")
    left = tables
    for b in (7, 3, 6, 1, 5):
        mine = worklist.join(vendors.where(f"batch = {b}"), worklist.covid == vendors.vendor, "left_semi")
        left = write_together(cascade_purge(left, resolve_scope(left, mine, f"{scratch}/scope-{b}")), f"{scratch}/without-{b}")
    assert content(left) == content(whole)

    archive = archive_batches(tables, keys, scratch + "/archive")
    others = worklist.join(vendors.where("batch NOT IN (1, 6)"), worklist.covid == vendors.vendor, "left_semi")
    assert content(undo_batches(whole, archive, [1, 6])) == content(cascade_purge(tables, resolve_scope(tables, others, scratch + "/others")))
    assert content(undo_batches(whole, archive, batch.values())) == content(tables)


def test_components_of_a_long_chain(spark, scratch):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "x long, y long")
    got = {tuple(r) for r in connected_components(links, scratch + "/chain").collect()}
    assert got == {(i, 0) for i in range(1, 61)} | {(101, 100)}
