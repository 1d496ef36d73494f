"""Reference SQL of the purge's queries, as independent checks of the Spark jobs.

Plain SQL (DuckDB dialect) over the input tables registered as views under
their own names. It states *what* each job returns, written the direct way
(subqueries, NOT EXISTS) with no attention to scale; the tests run it next to
the Spark jobs and compare the results as bags.
"""

from __future__ import annotations

# Tenant and import window of the default purge, as SQL literals.
_TENANT = "1509"
_AFTER = "TIMESTAMP '2023-08-14 00:00:00'"
_BEFORE = "TIMESTAMP '2023-08-16 00:00:00'"

# The worklist and every key set, shared by the statements below.
SCOPE_PREFIX = f"""
WITH
elig AS (
  SELECT * FROM client_vendor
  WHERE client_id = {_TENANT} AND createtime > {_AFTER} AND createtime < {_BEFORE}),
best AS (
  SELECT * FROM (
    SELECT e.*, row_number() OVER (PARTITION BY vendornumber ORDER BY id) AS rn
    FROM elig e WHERE vendornumber IS NOT NULL) x
  WHERE rn = 1),
resolved AS (
  SELECT pl.line_no, pl.vendornumber, b.id AS covid, b.name_id, b.primaryrepresentative_id,
         b.secondaryrepresentative_id, b.mailingaddress_id, b.designatedaddress_id,
         b.vendorgroup_id AS covgid, false AS covgtodelete, b.monitorservice_id
  FROM purge_list pl LEFT JOIN best b ON pl.vendornumber = b.vendornumber),
qgroups AS (
  SELECT DISTINCT id FROM vendor_group
  WHERE trashed AND client_id = {_TENANT} AND createtime > {_AFTER} AND createtime < {_BEFORE}),
wl AS (
  SELECT r.line_no, r.vendornumber, r.covid, r.name_id, r.primaryrepresentative_id,
         r.secondaryrepresentative_id, r.mailingaddress_id, r.designatedaddress_id, r.covgid,
         (q.id IS NOT NULL) AS covgtodelete, r.monitorservice_id
  FROM resolved r LEFT JOIN qgroups q ON r.covgid = q.id),
ks_vendors AS (SELECT DISTINCT covid AS k FROM wl WHERE covid IS NOT NULL),
ks_mailing AS (SELECT DISTINCT mailingaddress_id AS k FROM wl WHERE mailingaddress_id IS NOT NULL),
ks_designated AS (SELECT DISTINCT designatedaddress_id AS k FROM wl WHERE designatedaddress_id IS NOT NULL),
ks_groups AS (SELECT DISTINCT covgid AS k FROM wl WHERE covgtodelete AND covgid IS NOT NULL),
ks_collections AS (
  SELECT DISTINCT vendorownercollection_id AS k FROM vendor_group
  WHERE id IN (SELECT k FROM ks_groups) AND vendorownercollection_id IS NOT NULL),
ks_owners AS (
  SELECT DISTINCT id AS k FROM vendor_owner WHERE vendorownercollection_id IN (SELECT k FROM ks_collections)),
owner_services AS (
  SELECT id, monitorsubject_id FROM monitor_service WHERE monitorsubject_id IN (
    SELECT id FROM monitor_subject WHERE vendorowner_id IN (SELECT k FROM ks_owners))),
ks_services AS (
  SELECT DISTINCT k FROM (
    SELECT monitorservice_id AS k FROM wl WHERE covgtodelete
    UNION ALL SELECT id FROM owner_services) s
  WHERE k IS NOT NULL),
ks_requests AS (SELECT DISTINCT id AS k FROM service_request WHERE monitorservice_id IN (SELECT k FROM ks_services)),
req_logs AS (
  SELECT r.id AS request_id, r.monitorservice_id, u.response_id
  FROM service_request r CROSS JOIN UNNEST(r.logs) AS t(u)),
ks_responses AS (
  SELECT DISTINCT response_id AS k FROM req_logs
  WHERE request_id IN (SELECT k FROM ks_requests) AND response_id IS NOT NULL),
ks_blobs AS (
  SELECT DISTINCT TRY_CAST(streamid AS BIGINT) AS k FROM file_entity
  WHERE id IN (SELECT k FROM ks_responses) AND regexp_full_match(streamid, '-?[0-9]+')),
ks_status_events AS (SELECT DISTINCT id AS k FROM compliance_event WHERE vendorgroup_id IN (SELECT k FROM ks_groups)),
keysets AS (
  SELECT 'vendors' AS keyset, k FROM ks_vendors
  UNION ALL SELECT 'mailing', k FROM ks_mailing
  UNION ALL SELECT 'designated', k FROM ks_designated
  UNION ALL SELECT 'groups', k FROM ks_groups
  UNION ALL SELECT 'collections', k FROM ks_collections
  UNION ALL SELECT 'owners', k FROM ks_owners
  UNION ALL SELECT 'services', k FROM ks_services
  UNION ALL SELECT 'requests', k FROM ks_requests
  UNION ALL SELECT 'responses', k FROM ks_responses
  UNION ALL SELECT 'blobs', k FROM ks_blobs
  UNION ALL SELECT 'status_events', k FROM ks_status_events),
k_client_vendor AS (SELECT * FROM client_vendor c WHERE NOT EXISTS (SELECT 1 FROM ks_vendors WHERE k = c.id)),
k_vendor_group AS (SELECT * FROM vendor_group g WHERE NOT EXISTS (SELECT 1 FROM ks_groups WHERE k = g.id)),
k_vendor_owner AS (SELECT * FROM vendor_owner),
k_monitor_subject AS (
  SELECT * FROM monitor_subject s
  WHERE NOT EXISTS (SELECT 1 FROM ks_vendors WHERE k = s.vendor_id)
    AND NOT EXISTS (SELECT 1 FROM ks_groups WHERE k = s.vendorgroup_id)
    AND NOT EXISTS (SELECT 1 FROM ks_owners WHERE k = s.vendorowner_id)),
k_monitor_service AS (SELECT * FROM monitor_service s WHERE NOT EXISTS (SELECT 1 FROM ks_services WHERE k = s.id)),
k_monitor_record AS (
  SELECT * FROM monitor_record r WHERE NOT EXISTS (SELECT 1 FROM ks_services WHERE k = r.monitorservice_id)),
k_service_request AS (SELECT * FROM service_request r WHERE NOT EXISTS (SELECT 1 FROM ks_requests WHERE k = r.id)),
k_file_entity AS (SELECT * FROM file_entity f WHERE NOT EXISTS (SELECT 1 FROM ks_responses WHERE k = f.id)),
k_file_stream AS (SELECT * FROM file_stream f WHERE NOT EXISTS (SELECT 1 FROM ks_blobs WHERE k = f.streamid)),
k_address AS (
  SELECT * FROM address a
  WHERE NOT EXISTS (SELECT 1 FROM ks_mailing WHERE k = a.id)
    AND NOT EXISTS (SELECT 1 FROM ks_designated WHERE k = a.id)),
k_compliance_event AS (
  SELECT * FROM compliance_event e WHERE NOT EXISTS (SELECT 1 FROM ks_status_events WHERE k = e.id)),
removed AS (
  SELECT 'monitor_record' AS tbl, id AS row_id, 1 AS step FROM monitor_record
    WHERE monitorservice_id IN (SELECT k FROM ks_services)
  UNION ALL SELECT 'file_entity', id, 2 FROM file_entity WHERE id IN (SELECT k FROM ks_responses)
  UNION ALL SELECT 'file_stream', streamid, 3 FROM file_stream WHERE streamid IN (SELECT k FROM ks_blobs)
  UNION ALL SELECT 'service_request', id, 4 FROM service_request
    WHERE monitorservice_id IN (SELECT k FROM ks_services)
  UNION ALL SELECT 'monitor_service', id, 5 FROM monitor_service WHERE id IN (SELECT k FROM ks_services)
  UNION ALL SELECT 'monitor_subject', id,
      CASE WHEN vendor_id IN (SELECT k FROM ks_vendors) THEN 6
           WHEN vendorgroup_id IN (SELECT k FROM ks_groups) THEN 7 ELSE 14 END
    FROM monitor_subject
    WHERE vendor_id IN (SELECT k FROM ks_vendors) OR vendorgroup_id IN (SELECT k FROM ks_groups)
       OR vendorowner_id IN (SELECT k FROM ks_owners)
  UNION ALL SELECT 'client_vendor', id, 8 FROM client_vendor WHERE id IN (SELECT k FROM ks_vendors)
  UNION ALL SELECT 'address', id, CASE WHEN id IN (SELECT k FROM ks_mailing) THEN 9 ELSE 10 END FROM address
    WHERE id IN (SELECT k FROM ks_mailing) OR id IN (SELECT k FROM ks_designated)
  UNION ALL SELECT 'compliance_event', id, 12 FROM compliance_event WHERE vendorgroup_id IN (SELECT k FROM ks_groups)
  UNION ALL SELECT 'vendor_group', id, 13 FROM vendor_group WHERE id IN (SELECT k FROM ks_groups)),
steps AS (
  SELECT * FROM (VALUES (1, 'monitor_record'), (2, 'file_entity'), (3, 'file_stream'), (4, 'service_request'),
    (5, 'monitor_service'), (6, 'monitor_subject'), (7, 'monitor_subject'), (8, 'client_vendor'),
    (9, 'address'), (10, 'address'), (11, 'monitor_subject'), (12, 'compliance_event'),
    (13, 'vendor_group'), (14, 'monitor_subject')) v(step, tbl)),
tables_before AS (
  SELECT 'client_vendor' AS tbl, count(*) AS n FROM client_vendor
  UNION ALL SELECT 'vendor_group', count(*) FROM vendor_group
  UNION ALL SELECT 'vendor_owner', count(*) FROM vendor_owner
  UNION ALL SELECT 'monitor_subject', count(*) FROM monitor_subject
  UNION ALL SELECT 'monitor_service', count(*) FROM monitor_service
  UNION ALL SELECT 'monitor_record', count(*) FROM monitor_record
  UNION ALL SELECT 'service_request', count(*) FROM service_request
  UNION ALL SELECT 'file_entity', count(*) FROM file_entity
  UNION ALL SELECT 'file_stream', count(*) FROM file_stream
  UNION ALL SELECT 'address', count(*) FROM address
  UNION ALL SELECT 'compliance_event', count(*) FROM compliance_event),
report AS (
  SELECT b.tbl, b.n AS rows_before, coalesce(r.n, 0) AS rows_removed, b.n - coalesce(r.n, 0) AS rows_after
  FROM tables_before b LEFT JOIN (SELECT tbl, count(*) AS n FROM removed GROUP BY tbl) r ON r.tbl = b.tbl)
"""

WORKLIST_DEFAULTS_SQL = """
SELECT line_no, vendornumber, CAST(NULL AS BIGINT) AS covid, CAST(NULL AS BIGINT) AS name_id,
       CAST(NULL AS BIGINT) AS primaryrepresentative_id, CAST(NULL AS BIGINT) AS secondaryrepresentative_id,
       CAST(NULL AS BIGINT) AS mailingaddress_id, CAST(NULL AS BIGINT) AS designatedaddress_id,
       CAST(NULL AS BIGINT) AS covgid, false AS covgtodelete, CAST(NULL AS BIGINT) AS monitorservice_id
FROM purge_list
"""

RESOLVED_WORKLIST_SQL = SCOPE_PREFIX + "SELECT * FROM resolved"
PURGE_WORKLIST_SQL = SCOPE_PREFIX + "SELECT * FROM wl"
PURGE_KEYSETS_SQL = SCOPE_PREFIX + "SELECT keyset, k FROM keysets"
PURGE_KEYSET_SIZES_SQL = SCOPE_PREFIX + """
SELECT n.keyset, coalesce(c.n_keys, 0) AS n_keys
FROM (VALUES ('vendors'), ('mailing'), ('designated'), ('groups'), ('collections'), ('owners'), ('services'),
             ('requests'), ('responses'), ('blobs'), ('status_events')) n(keyset)
LEFT JOIN (SELECT keyset, count(*) AS n_keys FROM keysets GROUP BY keyset) c ON c.keyset = n.keyset
"""
SURVIVOR_IDS_SQL = SCOPE_PREFIX + """
SELECT 'client_vendor' AS tbl, id AS row_id FROM k_client_vendor
UNION ALL SELECT 'vendor_group', id FROM k_vendor_group
UNION ALL SELECT 'vendor_owner', id FROM k_vendor_owner
UNION ALL SELECT 'monitor_subject', id FROM k_monitor_subject
UNION ALL SELECT 'monitor_service', id FROM k_monitor_service
UNION ALL SELECT 'monitor_record', id FROM k_monitor_record
UNION ALL SELECT 'service_request', id FROM k_service_request
UNION ALL SELECT 'file_entity', id FROM k_file_entity
UNION ALL SELECT 'file_stream', streamid FROM k_file_stream
UNION ALL SELECT 'address', id FROM k_address
UNION ALL SELECT 'compliance_event', id FROM k_compliance_event
"""
STEP_COUNTS_SQL = SCOPE_PREFIX + """
SELECT s.step, s.tbl, coalesce(c.n, 0) AS n
FROM steps s LEFT JOIN (SELECT step, count(*) AS n FROM removed GROUP BY step) c ON c.step = s.step
"""
EXPECTED_ZERO_CHECKS_SQL = SCOPE_PREFIX + """
SELECT check_name, n, 0 AS expected, n = 0 AS ok FROM (
  SELECT 'collections' AS check_name, (SELECT count(*) FROM ks_collections) AS n
  UNION ALL SELECT 'step_6', (SELECT count(*) FROM removed WHERE step = 6)
  UNION ALL SELECT 'step_11', (SELECT count(*) FROM removed WHERE step = 11)) c
"""
ERASURE_LOG_SQL = SCOPE_PREFIX + "SELECT tbl, row_id, step FROM removed"
PURGE_REPORT_SQL = SCOPE_PREFIX + "SELECT tbl, rows_before, rows_removed, rows_after FROM report"
SEQUENTIAL_REPORT_SQL = SCOPE_PREFIX + """
SELECT tbl, rows_before,
       CASE WHEN tbl = 'file_stream' THEN 0 ELSE rows_removed END AS rows_removed,
       CASE WHEN tbl = 'file_stream' THEN rows_before ELSE rows_after END AS rows_after
FROM report
"""
OWNER_PURGE_REPORT_SQL = SCOPE_PREFIX + """
SELECT tbl, rows_before,
       rows_removed + CASE WHEN tbl = 'vendor_owner' THEN (SELECT count(*) FROM vendor_owner
                                                          WHERE id IN (SELECT k FROM ks_owners)) ELSE 0 END
         AS rows_removed,
       rows_after - CASE WHEN tbl = 'vendor_owner' THEN (SELECT count(*) FROM vendor_owner
                                                        WHERE id IN (SELECT k FROM ks_owners)) ELSE 0 END
         AS rows_after
FROM report
"""
EMPTY_LIST_REPORT_SQL = SCOPE_PREFIX + "SELECT tbl, rows_before, 0 AS rows_removed, rows_before AS rows_after FROM report"
REPEAT_PURGE_REPORT_SQL = SCOPE_PREFIX + "SELECT tbl, rows_after AS rows_before, 0 AS rows_removed, rows_after FROM report"
SNAPSHOT_DIFF_SQL = SCOPE_PREFIX + """
SELECT tbl, rows_before AS n_input, rows_after AS n_output, rows_removed AS n_removed, 0 AS n_added, true AS ok
FROM report
"""
SEQUENTIAL_DIFFERENCE_SQL = SCOPE_PREFIX + """
SELECT 'file_stream' AS tbl, streamid AS row_id, 'sequential' AS kept_by
FROM file_stream WHERE streamid IN (SELECT k FROM ks_blobs)
"""

# Broken references: (table, row id, reference column, referenced id, target ids).
_REFERENCE_ROWS = """
  SELECT 'client_vendor' AS tbl, id AS row_id, 'vendorgroup_id' AS ref_col, vendorgroup_id AS ref_id
    FROM {p}client_vendor c WHERE vendorgroup_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {p}vendor_group t WHERE t.id = c.vendorgroup_id)
  UNION ALL SELECT 'client_vendor', id, 'mailingaddress_id', mailingaddress_id
    FROM {p}client_vendor c WHERE mailingaddress_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {p}address t WHERE t.id = c.mailingaddress_id)
  UNION ALL SELECT 'client_vendor', id, 'designatedaddress_id', designatedaddress_id
    FROM {p}client_vendor c WHERE designatedaddress_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {p}address t WHERE t.id = c.designatedaddress_id)
  UNION ALL SELECT 'client_vendor', id, 'monitorservice_id', monitorservice_id
    FROM {p}client_vendor c WHERE monitorservice_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {p}monitor_service t WHERE t.id = c.monitorservice_id)
  UNION ALL SELECT 'monitor_subject', id, 'vendor_id', vendor_id
    FROM {p}monitor_subject s WHERE vendor_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {p}client_vendor t WHERE t.id = s.vendor_id)
  UNION ALL SELECT 'monitor_subject', id, 'vendorgroup_id', vendorgroup_id
    FROM {p}monitor_subject s WHERE vendorgroup_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {p}vendor_group t WHERE t.id = s.vendorgroup_id)
  UNION ALL SELECT 'monitor_subject', id, 'vendorowner_id', vendorowner_id
    FROM {p}monitor_subject s WHERE vendorowner_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {p}vendor_owner t WHERE t.id = s.vendorowner_id)
  UNION ALL SELECT 'monitor_service', id, 'monitorsubject_id', monitorsubject_id
    FROM {p}monitor_service s WHERE monitorsubject_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {p}monitor_subject t WHERE t.id = s.monitorsubject_id)
  UNION ALL SELECT 'monitor_record', id, 'monitorservice_id', monitorservice_id
    FROM {p}monitor_record r WHERE monitorservice_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {p}monitor_service t WHERE t.id = r.monitorservice_id)
  UNION ALL SELECT 'service_request', id, 'monitorservice_id', monitorservice_id
    FROM {p}service_request r WHERE monitorservice_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {p}monitor_service t WHERE t.id = r.monitorservice_id)
  UNION ALL SELECT 'service_request', r.id, 'logs.response_id', u.response_id
    FROM {p}service_request r CROSS JOIN UNNEST(r.logs) AS x(u) WHERE u.response_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {p}file_entity t WHERE t.id = u.response_id)
  UNION ALL SELECT 'file_entity', id, 'streamid', TRY_CAST(streamid AS BIGINT)
    FROM {p}file_entity f WHERE regexp_full_match(streamid, '-?[0-9]+') AND TRY_CAST(streamid AS BIGINT) IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {p}file_stream t WHERE t.streamid = TRY_CAST(f.streamid AS BIGINT))
  UNION ALL SELECT 'compliance_event', id, 'vendorgroup_id', vendorgroup_id
    FROM {p}compliance_event e WHERE vendorgroup_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {p}vendor_group t WHERE t.id = e.vendorgroup_id)
"""
PURGE_ORPHANS_SQL = SCOPE_PREFIX + _REFERENCE_ROWS.format(p="k_")
INPUT_ORPHANS_SQL = "SELECT * FROM (" + _REFERENCE_ROWS.format(p="") + ") o"

SHARED_CANDIDATES_SQL = SCOPE_PREFIX + """
SELECT keyset, k, count(*) AS outside_refs FROM (
  SELECT 'addresses' AS keyset, mailingaddress_id AS k FROM k_client_vendor
    WHERE mailingaddress_id IN (SELECT k FROM ks_mailing UNION SELECT k FROM ks_designated)
  UNION ALL SELECT 'addresses', designatedaddress_id FROM k_client_vendor
    WHERE designatedaddress_id IN (SELECT k FROM ks_mailing UNION SELECT k FROM ks_designated)
  UNION ALL SELECT 'groups', vendorgroup_id FROM k_client_vendor WHERE vendorgroup_id IN (SELECT k FROM ks_groups)
  UNION ALL SELECT 'groups', vendorgroup_id FROM k_monitor_subject WHERE vendorgroup_id IN (SELECT k FROM ks_groups)
  UNION ALL SELECT 'services', monitorservice_id FROM k_client_vendor
    WHERE monitorservice_id IN (SELECT k FROM ks_services)
  UNION ALL SELECT 'services', monitorservice_id FROM k_monitor_record
    WHERE monitorservice_id IN (SELECT k FROM ks_services)
  UNION ALL SELECT 'services', monitorservice_id FROM k_service_request
    WHERE monitorservice_id IN (SELECT k FROM ks_services)
  UNION ALL SELECT 'blobs', TRY_CAST(streamid AS BIGINT) FROM k_file_entity
    WHERE regexp_full_match(streamid, '-?[0-9]+') AND TRY_CAST(streamid AS BIGINT) IN (SELECT k FROM ks_blobs)) r
GROUP BY keyset, k
"""

TENANT_ISOLATION_SQL = SCOPE_PREFIX + f"""
SELECT t.tbl, count(r.tbl) AS removed, count(r.tbl) FILTER (WHERE NOT r.inside) AS outside,
       count(r.tbl) FILTER (WHERE NOT r.inside) = 0 AS ok
FROM (VALUES ('client_vendor'), ('vendor_group')) t(tbl)
LEFT JOIN (
  SELECT 'client_vendor' AS tbl,
         coalesce(client_id = {_TENANT} AND createtime > {_AFTER} AND createtime < {_BEFORE}, false) AS inside
    FROM client_vendor WHERE id IN (SELECT k FROM ks_vendors)
  UNION ALL SELECT 'vendor_group',
         coalesce(client_id = {_TENANT} AND createtime > {_AFTER} AND createtime < {_BEFORE}, false)
    FROM vendor_group WHERE id IN (SELECT k FROM ks_groups)) r ON r.tbl = t.tbl
GROUP BY t.tbl
"""

DETACHED_SERVICES_SQL = SCOPE_PREFIX + """
SELECT p.vendor_id, p.service_id,
       EXISTS (SELECT 1 FROM monitor_service s WHERE s.id = p.service_id) AS service_exists,
       (SELECT count(*) FROM monitor_record r WHERE r.monitorservice_id = p.service_id) AS n_records
FROM (SELECT DISTINCT covid AS vendor_id, monitorservice_id AS service_id FROM wl
      WHERE covid IS NOT NULL AND monitorservice_id IS NOT NULL
        AND monitorservice_id NOT IN (SELECT k FROM ks_services)) p
"""

MALFORMED_STREAM_IDS_SQL = """
SELECT f.id, f.streamid,
       EXISTS (SELECT 1 FROM service_request r CROSS JOIN UNNEST(r.logs) AS x(u) WHERE u.response_id = f.id)
         AS referenced
FROM file_entity f
WHERE f.streamid IS NOT NULL
  AND NOT (regexp_full_match(f.streamid, '-?[0-9]+') AND TRY_CAST(f.streamid AS BIGINT) IS NOT NULL)
"""

REPRESENTATIVE_ROLES_SQL = SCOPE_PREFIX + """
SELECT role_id, kind, count(DISTINCT covid) AS n_vendors,
       EXISTS (SELECT 1 FROM client_vendor c
               WHERE c.id NOT IN (SELECT covid FROM resolved WHERE covid IS NOT NULL)
                 AND (c.primaryrepresentative_id = role_id OR c.secondaryrepresentative_id = role_id))
         AS shared_outside
FROM (
  SELECT covid, primaryrepresentative_id AS role_id, 'primary' AS kind FROM resolved
    WHERE covid IS NOT NULL AND primaryrepresentative_id IS NOT NULL
  UNION ALL SELECT covid, secondaryrepresentative_id, 'secondary' FROM resolved
    WHERE covid IS NOT NULL AND secondaryrepresentative_id IS NOT NULL) r
GROUP BY role_id, kind
"""

UNRESOLVED_LINES_SQL = SCOPE_PREFIX + r"""
SELECT line_no, vendornumber,
  CASE WHEN vendornumber IS NULL THEN 'null'
       WHEN EXISTS (SELECT 1 FROM client_vendor c WHERE c.vendornumber = r.vendornumber) THEN 'ineligible'
       WHEN EXISTS (SELECT 1 FROM elig e
                    WHERE regexp_replace(e.vendornumber, '^0+', '')
                        = regexp_replace(regexp_replace(r.vendornumber, '^\s+|\s+$', '', 'g'), '^0+', ''))
         THEN 'near_match'
       ELSE 'unknown' END AS reason
FROM resolved r WHERE covid IS NULL
"""

DUPLICATE_NUMBERS_SQL = """
SELECT vendornumber, count(*) AS lines, min(line_no) AS first_line
FROM purge_list WHERE vendornumber IS NOT NULL GROUP BY vendornumber HAVING count(*) >= 2
"""

AMBIGUOUS_NUMBERS_SQL = SCOPE_PREFIX + """
SELECT vendornumber, count(DISTINCT id) AS n_vendors, min(id) AS chosen_id,
       list_sort(list_distinct(list(id)))[2:] AS other_ids
FROM elig WHERE vendornumber IN (SELECT vendornumber FROM purge_list WHERE vendornumber IS NOT NULL)
GROUP BY vendornumber HAVING count(DISTINCT id) >= 2
"""

GROUP_FLAG_REASONS_SQL = SCOPE_PREFIX + f"""
SELECT w.line_no, w.covid, w.covgid,
  CASE WHEN w.covgtodelete THEN 'flagged'
       WHEN w.covgid IS NULL THEN 'no_group'
       WHEN g.id IS NULL THEN 'missing'
       WHEN NOT coalesce(g.client_id = {_TENANT}, false) THEN 'other_tenant'
       WHEN NOT coalesce(g.createtime > {_AFTER} AND g.createtime < {_BEFORE}, false) THEN 'outside_window'
       WHEN g.trashed IS NULL THEN 'trashed_null'
       ELSE 'not_trashed' END AS reason
FROM wl w LEFT JOIN vendor_group g ON g.id = w.covgid
WHERE w.covid IS NOT NULL
"""

VENDOR_RESOLVE_COLUMNS_SQL = "SELECT id, vendornumber, client_id, createtime, vendorgroup_id AS covgid FROM client_vendor"
TENANT_VENDORS_SQL = f"SELECT id, vendornumber FROM client_vendor WHERE client_id = {_TENANT}"
WINDOW_VENDORS_SQL = f"SELECT id, createtime FROM client_vendor WHERE createtime > {_AFTER} AND createtime < {_BEFORE}"
TRASHED_GROUPS_SQL = "SELECT id, client_id, createtime FROM vendor_group WHERE trashed"
COLLECTION_GROUPS_SQL = "SELECT id, vendorownercollection_id FROM vendor_group WHERE vendorownercollection_id IS NOT NULL"

PURGED_SERVICE_RECORDS_SQL = SCOPE_PREFIX + """
SELECT id, monitorservice_id, recorded_at FROM monitor_record WHERE monitorservice_id IN (SELECT k FROM ks_services)
"""
OWNER_COLLECTION_SERVICES_SQL = SCOPE_PREFIX + "SELECT id, monitorsubject_id FROM owner_services"
FLAGGED_GROUP_COLLECTIONS_SQL = SCOPE_PREFIX + "SELECT k AS vocid FROM ks_collections"
PURGED_SERVICES_SQL = SCOPE_PREFIX + """
SELECT monitorservice_id AS msid FROM wl WHERE covgtodelete
UNION SELECT id FROM owner_services
"""
PURGED_SERVICES_DESC_SQL = PURGED_SERVICES_SQL + "ORDER BY msid DESC NULLS FIRST"
APPENDED_KEYS_SQL = SCOPE_PREFIX + """
SELECT covgid AS k FROM wl WHERE covgtodelete
UNION ALL SELECT covid FROM wl WHERE covid IS NOT NULL
"""
RESPONSE_BLOB_KEYS_SQL = SCOPE_PREFIX + """
SELECT id, CASE WHEN regexp_full_match(streamid, '-?[0-9]+') THEN TRY_CAST(streamid AS BIGINT) END AS stream_key
FROM file_entity WHERE id IN (SELECT k FROM ks_responses)
"""

VENDORS_AFTER_PURGE_SQL = SCOPE_PREFIX + "SELECT id, vendornumber, client_id, vendorgroup_id FROM k_client_vendor"
FILES_AFTER_RESPONSE_PURGE_SQL = SCOPE_PREFIX + """
SELECT id, streamid, file_name FROM file_entity f
WHERE NOT EXISTS (SELECT 1 FROM req_logs l
                  WHERE l.response_id = f.id AND l.monitorservice_id IN (SELECT k FROM ks_services))
"""
ADDRESSES_AFTER_PURGE_SQL = SCOPE_PREFIX + "SELECT id, city, postal_code FROM k_address"
SUBJECTS_AFTER_PURGE_SQL = SCOPE_PREFIX + """
SELECT id, subject_type, vendor_id, vendorgroup_id, vendorowner_id FROM k_monitor_subject
"""
GROUPS_AFTER_PURGE_SQL = SCOPE_PREFIX + "SELECT id, client_id, trashed FROM k_vendor_group"
BLOBS_AFTER_PURGE_SQL = SCOPE_PREFIX + "SELECT streamid, stored_at FROM k_file_stream"
VENDORS_DETACHED_SQL = SCOPE_PREFIX + """
SELECT id, CASE WHEN id IN (SELECT k FROM ks_vendors) THEN NULL ELSE monitorservice_id END AS monitorservice_id
FROM client_vendor
"""
WRITTEN_VENDOR_SURVIVORS_SQL = SCOPE_PREFIX + "SELECT * FROM k_client_vendor"
RECORDS_AFTER_PURGE_SQL = SCOPE_PREFIX + """
SELECT id, monitorservice_id, recorded_at, received_at FROM k_monitor_record
"""
REQUESTS_AFTER_PURGE_SQL = SCOPE_PREFIX + """
SELECT id, monitorservice_id, requested_at, CAST(coalesce(len(logs), 0) AS INTEGER) AS n_logs
FROM service_request r WHERE NOT EXISTS (SELECT 1 FROM ks_services WHERE k = r.monitorservice_id)
"""
SERVICES_AFTER_PURGE_SQL = SCOPE_PREFIX + "SELECT id, monitorsubject_id, status FROM k_monitor_service"
COMPLIANCE_EVENTS_AFTER_PURGE_SQL = SCOPE_PREFIX + "SELECT id, vendorgroup_id, event_time FROM k_compliance_event"

TENANT_PARTITIONED_SQL = SCOPE_PREFIX + """
SELECT 'client_vendor' AS tbl, client_id, count(*) AS rows FROM k_client_vendor GROUP BY client_id
UNION ALL SELECT 'vendor_group', client_id, count(*) FROM k_vendor_group GROUP BY client_id
"""
STREAMED_RECORDS_SQL = RECORDS_AFTER_PURGE_SQL
STREAMED_DROP_COUNTS_SQL = SCOPE_PREFIX + """
SELECT CAST(received_at AS DATE) AS day, count(*) AS dropped
FROM monitor_record WHERE monitorservice_id IN (SELECT k FROM ks_services) GROUP BY 1
"""
HEAVIEST_SERVICES_SQL = SCOPE_PREFIX + """
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, msid) AS INTEGER) AS rank, msid, n_records FROM (
  SELECT s.k AS msid, (SELECT count(*) FROM monitor_record r WHERE r.monitorservice_id = s.k) AS n_records
  FROM ks_services s) x
ORDER BY n_records DESC, msid LIMIT 10
"""
APPROX_DISTINCT_EXACT_SQL = "SELECT CAST(count(DISTINCT vendornumber) AS DOUBLE) AS est_distinct FROM purge_list"
