"""Suggestions for mistyped numbers and overlaps of lists, against plain searches."""

from itertools import combinations, product

import pytest

from helpers import duck
from purgeflow.operators.near_keys import one_edit_apart
from purgeflow.plans.list_overlap import add_summaries, estimate_overlaps, monthly_service_overlap
from purgeflow.plans.list_reports import suggested_numbers


def one_edit(a, b):
    """Whether one character added, left out or replaced turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_pairs_equal_a_comparison_of_all_texts(spark):
    texts = ["", "a", "b", "ab", "ba", "aab", "aaab", "abab", "baba", " ab", "AB", "é", "é", "\U0001f600b", "\U0001f600", "a" * 300, "a" * 299 + "b"]
    texts += ["".join(t) for t in product("ab", repeat=5)]
    df = spark.createDataFrame([(t,) for t in [*texts, *texts[:5], None]], "text string")
    got = [tuple(r) for r in one_edit_apart(df, df).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in texts for b in texts if one_edit(a, b)}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_suggestions_equal_a_plain_search(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duck(folder)
    eligible = {n for n, in con.execute("""SELECT vendornumber FROM client_vendor WHERE client_id = 1509 AND vendornumber IS NOT NULL
        AND createtime > TIMESTAMP '2023-08-14' AND createtime < TIMESTAMP '2023-08-16'""").fetchall()}
    lines = con.execute("SELECT line_no, vendornumber FROM purge_list WHERE vendornumber IS NOT NULL").fetchall()
    want = sorted((i, n, e) for i, n in lines if n not in eligible for e in eligible if one_edit(n, e))
    assert sorted(map(tuple, suggested_numbers(spark, folder).collect())) == want
    assert want or folder.endswith("odd")


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_overlap_of_months_is_within_its_bound(spark, request, folder):
    folder = request.getfixturevalue(folder)
    months = {}
    for month, service in duck(folder).execute("""SELECT DISTINCT date_trunc('month', recorded_at)::DATE, monitorservice_id FROM monitor_record
            WHERE recorded_at IS NOT NULL AND monitorservice_id IS NOT NULL""").fetchall():
        months.setdefault(month, set()).add(service)
    got = {(r.month_a, r.month_b): (r.in_both, r.in_either) for r in monthly_service_overlap(spark, folder).collect()}
    assert set(got) == set(combinations(sorted(months), 2))
    for (a, b), (both, either) in got.items():
        exact = len(months[a] | months[b])
        assert abs(both - len(months[a] & months[b])) <= 0.05 * exact and abs(either - exact) <= 0.05 * exact


def test_long_lists_that_arrive_in_parts(spark, scratch):
    """Lists far longer than their summaries; one part is added twice."""
    part = lambda name, lo, hi: spark.range(lo, hi).selectExpr(f"'{name}' AS list", "id")
    for rows in (part("x", 0, 200_000), part("y", 150_000, 500_000), part("x", 200_000, 300_000), part("x", 0, 200_000), part("z", 900_000, 900_010)):
        stored = add_summaries(rows, scratch + "/summaries")
    got = {(r.list_a, r.list_b): (r.in_both, r.in_either) for r in estimate_overlaps(stored).collect()}
    for pair, both, either in ((("x", "y"), 150_000, 500_000), (("x", "z"), 0, 300_010), (("y", "z"), 0, 350_010)):
        assert abs(got[pair][0] - both) <= 0.05 * either and abs(got[pair][1] - either) <= 0.05 * either
    assert max(r.n for r in stored.selectExpr("length(summary) AS n").collect()) <= 2 ** 18
