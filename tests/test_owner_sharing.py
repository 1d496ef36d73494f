"""Which owners of purged groups are still used, against SQL over the resolved key sets."""

import pytest

from purgeflow.plans import keyset_jobs
from purgeflow.plans.audit import OWNER_SHARING_SQL, owner_sharing
from purgeflow.plans.reference_sql import PURGE_KEYSETS_SQL

from helpers import assert_same_bag, duck


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_owner_sharing(spark, folder, request):
    path = request.getfixturevalue(folder)
    con = duck(path)
    con.execute(f"CREATE TABLE keysets AS {PURGE_KEYSETS_SQL}")
    assert con.execute("DESCRIBE keysets").fetchall()[0][0] == keyset_jobs.purge_keysets(spark, path).columns[0]
    assert_same_bag(owner_sharing(spark, path), con, OWNER_SHARING_SQL)
