"""Jobs with no exact SQL, checked against brute force in plain Python, or against their error bounds."""

from collections import Counter

from purgeflow.plans import closure, estimates, list_reports
from purgeflow.plans import reference_sql as R
from purgeflow.plans.audit import REFERENCES
from purgeflow.plans.spec import ROW_ID, SNAPSHOT_TABLES

from helpers import duck


def _is_int_text(s):
    if s is None:
        return False
    body = s[1:] if s.startswith("-") else s
    return body != "" and all("0" <= c <= "9" for c in body) and -2**63 <= int(s) < 2**63


def _ref_values(con, table_sql, ref):
    """[(row_id, value)] of a reference over the rows of ``table_sql``."""
    rid = ROW_ID[ref.table]
    if ref.kind == "array":
        col, field = ref.column.split(".")
        rows = con.execute(f"SELECT {rid}, {col} FROM ({table_sql}) t").fetchall()
        return [(r[0], e[field]) for r in rows for e in (r[1] or []) if e[field] is not None]
    rows = con.execute(f"SELECT {rid}, {ref.column} FROM ({table_sql}) t").fetchall()
    if ref.kind == "text":
        return [(r[0], int(r[1])) for r in rows if _is_int_text(r[1])]
    return [(r[0], r[1]) for r in rows if r[1] is not None]


def _rows(con, sql):
    return con.execute(sql).fetchall()


def _brute_sweep(con):
    # Current rows per table as multisets of full rows keyed by row id.
    prefix = R.SCOPE_PREFIX
    cur = {t: Counter(r[0] for r in _rows(con, prefix + f"SELECT {ROW_ID[t]} FROM k_{t}")) for t in SNAPSHOT_TABLES}
    refs = {ref: _ref_values(con, prefix + f"SELECT * FROM k_{ref.table}", ref) for ref in REFERENCES}
    out = Counter()
    rnd = 0
    while True:
        rnd += 1
        bad = set()
        for ref, vals in refs.items():
            targets = set(cur[ref.target])
            for rid, v in vals:
                if rid in cur[ref.table] and v not in targets and ref.table != "vendor_owner":
                    bad.add((ref.table, rid))
        if not bad:
            return out
        for t, rid in bad:
            out[(t, rid, rnd)] += cur[t][rid]
            del cur[t][rid]


def test_orphan_sweep_matches_brute_force(spark, sf001):
    got = Counter(tuple(r) for r in closure.sweep_after_purge(spark, sf001).collect())
    assert got == _brute_sweep(duck(sf001))


def _brute_closure(con):
    counts = {t: Counter(r[0] for r in _rows(con, f"SELECT {ROW_ID[t]} FROM {t}")) for t in SNAPSHOT_TABLES}
    refs = {ref: _ref_values(con, f"SELECT * FROM {ref.table}", ref) for ref in REFERENCES}
    removed = {(r[0], r[1]) for r in _rows(con, R.SCOPE_PREFIX + "SELECT tbl, row_id FROM removed")}
    frontier = set(removed)
    depth = 0
    out = Counter()
    while frontier:
        depth += 1
        new = set()
        for ref, vals in refs.items():
            keys = {rid for (t, rid) in frontier if t == ref.target}
            for rid, v in vals:
                if v in keys and (ref.table, rid) not in removed and ref.table != "vendor_owner":
                    new.add((ref.table, rid))
        for t, rid in new:
            out[(t, rid, depth)] = counts[t][rid]
        removed |= new
        frontier = new
    return out


def test_reference_closure_matches_brute_force(spark, sf001):
    got = Counter(tuple(r) for r in closure.closure_of_purge(spark, sf001).collect())
    assert got == _brute_closure(duck(sf001))


def test_impact_estimate_within_bounds(spark, sf001):
    exact = {r[0]: r[2] for r in duck(sf001).execute(R.PURGE_REPORT_SQL).fetchall()}
    est = {r["tbl"]: r["est_removed"] for r in estimates.purge_impact_estimate(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert est["vendor_owner"] == 0
    for t, n in exact.items():
        assert abs(est[t] - n) <= max(0.05 * n, 100), t


def test_distinct_numbers_estimate_within_two_percent(spark, sf001):
    exact = duck(sf001).execute("SELECT count(DISTINCT vendornumber) FROM purge_list").fetchall()[0][0]
    est = list_reports.approx_distinct_numbers(spark, sf001).collect()[0][0]
    assert abs(est - exact) <= 0.02 * exact
