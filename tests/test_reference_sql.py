"""Each job against its reference SQL, at sf0.01 and on the odd tables (nulls, repeats)."""

import pytest

from purgeflow.plans import (audit, cascade_jobs, estimates, keyset_jobs, list_reports, snapshots, table_jobs,
                             worklist)
from purgeflow.plans import reference_sql as R
from purgeflow.streaming import purge_streams

from helpers import assert_same_bag, duck

CASES = [
    (worklist.list_as_worklist, R.WORKLIST_DEFAULTS_SQL),
    (worklist.resolved_worklist, R.RESOLVED_WORKLIST_SQL),
    (worklist.purge_worklist, R.PURGE_WORKLIST_SQL),
    (worklist.vendor_resolve_columns, R.VENDOR_RESOLVE_COLUMNS_SQL),
    (worklist.tenant_vendors, R.TENANT_VENDORS_SQL),
    (worklist.window_vendors, R.WINDOW_VENDORS_SQL),
    (worklist.trashed_groups, R.TRASHED_GROUPS_SQL),
    (worklist.collection_groups, R.COLLECTION_GROUPS_SQL),
    (keyset_jobs.purge_keysets, R.PURGE_KEYSETS_SQL),
    (keyset_jobs.purge_keyset_sizes, R.PURGE_KEYSET_SIZES_SQL),
    (keyset_jobs.purged_service_records, R.PURGED_SERVICE_RECORDS_SQL),
    (keyset_jobs.owner_collection_services, R.OWNER_COLLECTION_SERVICES_SQL),
    (keyset_jobs.flagged_group_collections, R.FLAGGED_GROUP_COLLECTIONS_SQL),
    (keyset_jobs.purged_services, R.PURGED_SERVICES_SQL),
    (keyset_jobs.appended_group_and_vendor_keys, R.APPENDED_KEYS_SQL),
    (keyset_jobs.appended_keys_in_memory, R.APPENDED_KEYS_SQL),
    (keyset_jobs.response_blob_keys, R.RESPONSE_BLOB_KEYS_SQL),
    (cascade_jobs.purge_survivor_ids, R.SURVIVOR_IDS_SQL),
    (cascade_jobs.purge_dry_run_counts, R.STEP_COUNTS_SQL),
    (cascade_jobs.expected_zero_checks, R.EXPECTED_ZERO_CHECKS_SQL),
    (cascade_jobs.purge_erasure_log, R.ERASURE_LOG_SQL),
    (cascade_jobs.sequential_purge_report, R.SEQUENTIAL_REPORT_SQL),
    (cascade_jobs.owner_purge_report, R.OWNER_PURGE_REPORT_SQL),
    (cascade_jobs.sequential_vs_snapshot_rows, R.SEQUENTIAL_DIFFERENCE_SQL),
    (table_jobs.vendors_after_purge, R.VENDORS_AFTER_PURGE_SQL),
    (table_jobs.files_after_response_purge, R.FILES_AFTER_RESPONSE_PURGE_SQL),
    (table_jobs.addresses_after_purge, R.ADDRESSES_AFTER_PURGE_SQL),
    (table_jobs.subjects_after_purge, R.SUBJECTS_AFTER_PURGE_SQL),
    (table_jobs.groups_after_purge, R.GROUPS_AFTER_PURGE_SQL),
    (table_jobs.blobs_after_purge, R.BLOBS_AFTER_PURGE_SQL),
    (table_jobs.vendors_detached_from_services, R.VENDORS_DETACHED_SQL),
    (table_jobs.written_vendor_survivors, R.WRITTEN_VENDOR_SURVIVORS_SQL),
    (table_jobs.records_after_purge, R.RECORDS_AFTER_PURGE_SQL),
    (table_jobs.requests_after_purge, R.REQUESTS_AFTER_PURGE_SQL),
    (table_jobs.services_after_purge, R.SERVICES_AFTER_PURGE_SQL),
    (table_jobs.compliance_events_after_purge, R.COMPLIANCE_EVENTS_AFTER_PURGE_SQL),
    (audit.purge_orphans, R.PURGE_ORPHANS_SQL),
    (audit.input_orphans, R.INPUT_ORPHANS_SQL),
    (audit.shared_candidates, R.SHARED_CANDIDATES_SQL),
    (audit.tenant_isolation, R.TENANT_ISOLATION_SQL),
    (audit.detached_services, R.DETACHED_SERVICES_SQL),
    (audit.malformed_stream_ids, R.MALFORMED_STREAM_IDS_SQL),
    (audit.representative_roles, R.REPRESENTATIVE_ROLES_SQL),
    (list_reports.unresolved_lines, R.UNRESOLVED_LINES_SQL),
    (list_reports.duplicate_numbers, R.DUPLICATE_NUMBERS_SQL),
    (list_reports.ambiguous_numbers, R.AMBIGUOUS_NUMBERS_SQL),
    (list_reports.group_flag_explanations, R.GROUP_FLAG_REASONS_SQL),
    (snapshots.tenant_partitioned_survivors, R.TENANT_PARTITIONED_SQL),
    (snapshots.rewrite_affected_files, R.SURVIVOR_IDS_SQL),
    (estimates.heaviest_purged_services, R.HEAVIEST_SERVICES_SQL),
    (purge_streams.streamed_worklist, R.PURGE_WORKLIST_SQL),
    (purge_streams.streamed_record_table, R.STREAMED_RECORDS_SQL),
    (purge_streams.streamed_drop_counts, R.STREAMED_DROP_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_bag(job(spark, sf001), duck(sf001), sql)


ODD_CASES = [c for c in CASES if c[0] not in (keyset_jobs.response_blob_keys,)]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_reference_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_bag(job(spark, odd_dir), duck(odd_dir), sql)


def test_descending_keyset_order(spark, sf001):
    assert_same_bag(keyset_jobs.purged_services_descending(spark, sf001), duck(sf001),
                    R.PURGED_SERVICES_DESC_SQL, ordered=True)
