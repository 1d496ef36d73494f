"""The search for purged vendors' personal data against a plain search, and on a hand-built case."""

import re
from collections import Counter, defaultdict

import pytest

from helpers import duck
from purgeflow.plans import reference_sql as R
from purgeflow.plans.leftovers import leftover_personal_data, leftover_values, purged_values


def plain(value, tax=False):
    text = re.sub(r"^\s+|\s+$", "", (value or "").lower(), flags=re.ASCII)
    return text.replace("-", "") if tax else text


def plain_search(con):
    names, taxes, emails = defaultdict(set), defaultdict(set), defaultdict(set)
    rows = lambda sql: con.execute(R.SCOPE_PREFIX + sql).fetchall()
    for i, name, tax, email in rows("SELECT id, legal_name, tax_id, contact_email FROM client_vendor WHERE id IN (SELECT k FROM ks_vendors)"):
        names[plain(name)].add(i), taxes[plain(tax, True)].add(i), emails[plain(email)].add(i)
    for own in (names, taxes, emails):
        own.pop("", None)
    out = Counter()

    def add(tbl, row_id, col, *found):
        n = len(set().union(*found))
        if n:
            out[tbl, row_id, col, n] += 1

    none = set()
    for i, name, tax, email in rows("SELECT id, legal_name, tax_id, contact_email FROM k_client_vendor"):
        add("client_vendor", i, "legal_name", names.get(plain(name), none))
        add("client_vendor", i, "tax_id", taxes.get(plain(tax, True), none))
        add("client_vendor", i, "contact_email", emails.get(plain(email), none))
    for i, name in rows("SELECT id, name FROM k_vendor_owner"):
        add("vendor_owner", i, "name", names.get(plain(name), none))
    for i, tin in rows("SELECT id, w9.tin FROM k_vendor_group"):
        add("vendor_group", i, "w9.tin", taxes.get(plain(tin, True), none))
    for i, objects in rows("SELECT id, objects FROM k_monitor_subject"):
        add("monitor_subject", i, "objects", *[taxes.get(plain(plain(o)[4:], True), none) for o in objects or [] if plain(o).startswith("tin:")], none)
    for i, detail, notes in rows("SELECT id, detail, notes FROM k_monitor_record"):
        for col, texts in (("detail", [detail]), ("notes", notes or [])):
            words = [w for t in texts for w in re.split(r"\s+", t or "", flags=re.ASCII)]
            add("monitor_record", i, col, *[own.get(plain(w, tax), none) for w in words for own, tax in ((taxes, True), (emails, False))], none)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_leftovers_equal_a_plain_search(spark, request, folder):
    folder = request.getfixturevalue(folder)
    want = plain_search(duck(folder))
    assert Counter(map(tuple, leftover_personal_data(spark, folder).collect())) == want


def test_values_in_other_writings_and_several_in_one_cell(spark, scratch):
    """All names, numbers and addresses are made up."""
    vendors = spark.createDataFrame([(1, " Ada Ltd", "12-345", "a@x.org"), (2, "ada ltd ", "12345", None), (3, "", "-", "B@x.org"), (4, None, "9", "a@x.org")],
                                    "id long, legal_name string, tax_id string, contact_email string")
    purged_values(vendors).write.parquet(scratch + "/values")
    kept = {
        "client_vendor": spark.createDataFrame([(10, "ADA LTD\t", "1-2-3-4-5", "c@x.org")], vendors.schema),
        "vendor_owner": spark.createDataFrame([(20, "Ada  Ltd"), (21, "")], "id long, name string"),
        "vendor_group": spark.createDataFrame([(30, ("9 ",)), (31, None)], "id long, w9 struct<tin: string>"),
        "monitor_subject": spark.createDataFrame([(40, ["EIN:12345", "tin: 12-345"]), (41, None)], "id long, objects array<string>"),
        "monitor_record": spark.createDataFrame([*2 * [(50, "see A@X.ORG and 12-345", ["b@x.org,", None, "x 9"])], (51, None, None)],
                                                "id long, detail string, notes array<string>")}
    got = Counter(map(tuple, leftover_values(kept, spark.read.parquet(scratch + "/values")).collect()))
    assert got == Counter({("client_vendor", 10, "legal_name", 2): 1, ("client_vendor", 10, "tax_id", 2): 1, ("vendor_group", 30, "w9.tin", 1): 1,
                           ("monitor_subject", 40, "objects", 2): 1, ("monitor_record", 50, "detail", 3): 2, ("monitor_record", 50, "notes", 1): 2})
