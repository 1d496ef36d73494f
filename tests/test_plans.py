"""Plan checks: every job is equi-joins and built-in expressions only."""

import os

import pytest

from purgeflow.plans import (audit, cascade_jobs, erasure_report, estimates, keyset_jobs, list_reports, table_jobs,
                             worklist)

from conftest import data_root

JOBS = [worklist.purge_worklist, keyset_jobs.purge_keysets, keyset_jobs.purged_services_descending,
        keyset_jobs.owner_collection_services, cascade_jobs.purge_survivor_ids, cascade_jobs.purge_dry_run_counts,
        cascade_jobs.purge_erasure_log, cascade_jobs.sequential_vs_snapshot_rows, table_jobs.subjects_after_purge,
        table_jobs.files_after_response_purge, table_jobs.addresses_after_purge, table_jobs.blobs_after_purge,
        audit.purge_orphans, audit.shared_candidates, audit.detached_services, audit.representative_roles,
        list_reports.unresolved_lines, list_reports.ambiguous_numbers, list_reports.group_flag_explanations,
        estimates.heaviest_purged_services, erasure_report.per_vendor_erasure]

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_only_equi_joins_and_builtins(spark, job):
    df = job(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{job.__name__} plans a {word}"
