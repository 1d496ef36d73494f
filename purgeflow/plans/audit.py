"""Audits of a purge: broken references, shared candidates, tenant isolation.

Parquet enforces no foreign keys, so these jobs stand in for them. Every check
is a set of equi anti or semi joins; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purgeflow.functions.keys import is_malformed_bigint_text, parse_bigint_text
from purgeflow.operators.keysets import KeySet, anti_join, semi_join
from purgeflow.plans.cascade import cascade_purge, steps_of
from purgeflow.plans.context import open_purge
from purgeflow.plans.spec import DEFAULT_SPEC, PURGE_STEPS, ROW_ID
from purgeflow.plans.scope import PurgeScope
from purgeflow.plans.worklist import eligible_vendor_predicate
from purgeflow.session import new_run_dir
from purgeflow.sources.snapshot import snapshot_write
from purgeflow.sources.tables import PURGE_TABLES, join_path, read_folder


@dataclass(frozen=True)
class Reference:
    """``table.column`` holds an id of ``target.target_col``.

    ``kind`` says how the value is read: ``plain`` column, ``array`` of structs
    (``column`` is ``array_col.field``, one value per element), or ``text``
    (a BIGINT held as text; malformed texts are skipped).
    """

    table: str
    column: str
    target: str
    target_col: str
    kind: str = "plain"


# The references between purge tables, as column -> target.
REFERENCES = (
    Reference("client_vendor", "vendorgroup_id", "vendor_group", "id"),
    Reference("client_vendor", "mailingaddress_id", "address", "id"),
    Reference("client_vendor", "designatedaddress_id", "address", "id"),
    Reference("client_vendor", "monitorservice_id", "monitor_service", "id"),
    Reference("monitor_subject", "vendor_id", "client_vendor", "id"),
    Reference("monitor_subject", "vendorgroup_id", "vendor_group", "id"),
    Reference("monitor_subject", "vendorowner_id", "vendor_owner", "id"),
    Reference("monitor_service", "monitorsubject_id", "monitor_subject", "id"),
    Reference("monitor_record", "monitorservice_id", "monitor_service", "id"),
    Reference("service_request", "monitorservice_id", "monitor_service", "id"),
    Reference("service_request", "logs.response_id", "file_entity", "id", "array"),
    Reference("file_entity", "streamid", "file_stream", "streamid", "text"),
    Reference("compliance_event", "vendorgroup_id", "vendor_group", "id"),
)


def reference_values(df: DataFrame, ref: Reference) -> DataFrame:
    """(row_id, ref_id) for every non-NULL value of a reference; one row per array element."""
    row_id = F.col(ROW_ID[ref.table]).cast("bigint").alias("row_id")
    if ref.kind == "array":
        array_col, field = ref.column.split(".", 1)
        vals = df.select(row_id, F.explode(F.col(array_col)).alias("__e")).select(
            "row_id", F.col(f"__e.{field}").cast("bigint").alias("ref_id"))
    elif ref.kind == "text":
        vals = df.select(row_id, parse_bigint_text(F.col(ref.column)).alias("ref_id"))
    else:
        vals = df.select(row_id, F.col(ref.column).cast("bigint").alias("ref_id"))
    return vals.where(F.col("ref_id").isNotNull())


def _missing(rows: DataFrame, ref: Reference, targets: DataFrame) -> DataFrame:
    """The values of a reference in ``rows`` that are not among ``targets``."""
    return anti_join(reference_values(rows, ref), "ref_id", targets, "k").select(
        F.lit(ref.table).alias("tbl"), "row_id", F.lit(ref.column).alias("ref_col"), "ref_id")


def _target_ids(tables: Mapping[str, DataFrame], ref: Reference) -> DataFrame:
    return tables[ref.target].select(F.col(ref.target_col).cast("bigint").alias("k"))


def find_orphans(tables: Mapping[str, DataFrame], references: Sequence[Reference] = REFERENCES) -> DataFrame:
    """(tbl, row_id, ref_col, ref_id): references whose target row does not exist in ``tables``."""
    return _stacked([_missing(tables[ref.table], ref, _target_ids(tables, ref)) for ref in references
                     if ref.table in tables and ref.target in tables])


def orphans_after_purge(tables: Mapping[str, DataFrame], scope: PurgeScope) -> DataFrame:
    """``find_orphans`` on the tables as they stand after the purge.

    Where the purge removes rows by the very reference that is checked, and its targets by
    the same keys, a kept row is broken exactly when its value is neither a purged key nor
    in the input. One join with both together finds that, and it can be split for a hot key.
    """
    kept = cascade_purge(tables, scope)
    parts = []
    for ref in REFERENCES:
        own = {(s.column, s.keyset) for s in steps_of(PURGE_STEPS, ref.table)}
        target = {(s.column, s.keyset) for s in steps_of(PURGE_STEPS, ref.target)}
        keys = {k for _, k in own | target}
        if own == {(ref.column, *keys)} and target == {(ref.target_col, *keys)}:
            parts.append(_missing(tables[ref.table], ref, _target_ids(tables, ref).union(scope.frame(*keys))))
        else:
            parts.append(_missing(kept[ref.table], ref, _target_ids(kept, ref)))
    return _stacked(parts)


def _stacked(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shared_reference_guard(candidates: Mapping[str, DataFrame | KeySet],
                           referrers: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """(keyset, k, outside_refs): purge candidates that kept rows still reference.

    ``referrers`` are ``(keyset, kept_rows, column, kind)``; each (kept row,
    column) pair holding a candidate key counts once. Counting is a grouped
    aggregate with partial aggregation, so a key referenced by millions of rows
    is summed map-side before the shuffle.
    """
    parts = []
    for name, kept, column, kind in referrers:
        if kind == "text":
            vals = kept.select(parse_bigint_text(F.col(column)).alias("k"))
        else:
            vals = kept.select(F.col(column).cast("bigint").alias("k"))
        hits = semi_join(vals.where(F.col("k").isNotNull()), "k", candidates[name])
        parts.append(hits.select(F.lit(name).alias("keyset"), "k"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("keyset", "k").agg(F.count(F.lit(1)).alias("outside_refs"))


def check_expected_counts(counts: DataFrame, expected: Mapping[str, int], name_col: str = "check_name",
                          count_col: str = "n") -> DataFrame:
    """(check_name, n, expected, ok) for every expected check; a missing count is 0.

    Checks report and never raise, so a purge can run and be reviewed after.
    """
    spark = counts.sparkSession
    exp = spark.createDataFrame(list(expected.items()), f"{name_col} string, expected bigint")
    got = counts.select(F.col(name_col), F.col(count_col).cast("bigint").alias("__n"))
    return exp.join(got, name_col, "left").select(
        name_col, F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n"), "expected",
        (F.coalesce(F.col("__n"), F.lit(0)) == F.col("expected")).alias("ok"))


# Jobs over a folder of input tables ---------------------------------------------


def purge_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References of rows that survive the purge whose target no longer exists."""
    from purgeflow.plans.cascade_jobs import frozen_purge
    p = frozen_purge(spark, tables_dir, "orphans")
    return orphans_after_purge(p.tables, p.scope)


def input_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References that are already broken in the input, before any purge."""
    return find_orphans(read_folder(spark, tables_dir, PURGE_TABLES))


def shared_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, groups, services and blobs the purge removes that kept rows still use."""
    from purgeflow.plans.cascade_jobs import frozen_purge
    p = frozen_purge(spark, tables_dir, "shared-guard")
    s = p.scope
    # Rows that are purged by the reference itself (records and requests by service, subjects by group)
    # can't be kept and still hold a purged key, so only vendors and files are searched.
    kept = cascade_purge(p.tables, s, names=["client_vendor", "file_entity"])
    addresses = s.frame("mailing").union(s.frame("designated")).distinct()
    candidates = {"addresses": addresses, "groups": s.keyset("groups"), "services": s.keyset("services"),
                  "blobs": s.keyset("blobs")}
    return shared_reference_guard(candidates, [
        ("addresses", kept["client_vendor"], "mailingaddress_id", "plain"),
        ("addresses", kept["client_vendor"], "designatedaddress_id", "plain"),
        ("groups", kept["client_vendor"], "vendorgroup_id", "plain"),
        ("services", kept["client_vendor"], "monitorservice_id", "plain"),
        ("blobs", kept["file_entity"], "streamid", "text"),
    ])


def tenant_isolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed vendors and groups that lie outside the tenant or the window (should be none)."""
    spec = DEFAULT_SPEC
    p = open_purge(spark, tables_dir, ["client_vendor", "vendor_group"])
    parts = []
    for tbl, keyset in (("client_vendor", "vendors"), ("vendor_group", "groups")):
        df = p.tables[tbl]
        removed = semi_join(df, "id", p.scope.keyset(keyset))
        inside = F.coalesce(eligible_vendor_predicate(df, spec), F.lit(False))
        parts.append(removed.agg(F.count(F.lit(1)).alias("removed"),
                                 F.count(F.when(~inside, True)).alias("outside"))
                     .select(F.lit(tbl).alias("tbl"), "removed", "outside"))
    both = parts[0].unionByName(parts[1])
    return both.select("tbl", F.col("removed").cast("bigint"), F.col("outside").cast("bigint"),
                       (F.col("outside") == 0).alias("ok"))


OWNER_SHARING_SQL = """
WITH listed AS (SELECT k FROM keysets WHERE keyset = 'groups'),
     uses AS (SELECT vendorownercollection_id AS c, client_id FROM vendor_group
              WHERE id IS NULL OR id NOT IN (SELECT k FROM listed))
SELECT o.id AS owner_id, count(u.c) AS kept_groups,
       count(DISTINCT u.client_id) FILTER (u.client_id <> 1509) AS other_tenants, count(u.c) = 0 AS removable
FROM vendor_owner o LEFT JOIN uses u ON u.c = o.vendorownercollection_id
WHERE o.id IN (SELECT k FROM keysets WHERE keyset = 'owners')
GROUP BY o.id
"""


def owner_sharing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner that the opt-in purge would remove: kept groups and other tenants that still use it.

    Columns: owner_id, kept_groups, other_tenants, removable (no kept group uses it).
    """
    p = open_purge(spark, tables_dir, ["vendor_group", "vendor_owner"])
    owners = semi_join(p.tables["vendor_owner"], "id", p.scope.keyset("owners")).select(
        F.col("id").alias("owner_id"), F.col("vendorownercollection_id").alias("collection"))
    kept = anti_join(p.tables["vendor_group"], "id", p.scope.keyset("groups"))
    kept = semi_join(kept, "vendorownercollection_id", owners.select("collection"))
    uses = kept.groupBy(F.col("vendorownercollection_id").alias("collection")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.when(F.col("client_id") != DEFAULT_SPEC.tenant, F.col("client_id"))).alias("tenants"))
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return owners.join(uses, "collection", "left").select(
        "owner_id", n.alias("kept_groups"), F.coalesce("tenants", F.lit(0)).cast("bigint").alias("other_tenants"),
        (n == 0).alias("removable"))


def detached_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services of listed vendors kept because their group was not flagged, with records left."""
    p = open_purge(spark, tables_dir, ["vendor_group", "vendor_owner", "monitor_subject", "monitor_service",
                                       "monitor_record"])
    pairs = (p.worklist.where(F.col("covid").isNotNull() & F.col("monitorservice_id").isNotNull())
             .select(F.col("covid").alias("vendor_id"), F.col("monitorservice_id").alias("service_id"))
             .distinct())
    pairs = anti_join(pairs, "service_id", p.scope.keyset("services"))
    services = p.tables["monitor_service"].select(F.col("id").alias("__sid"), F.lit(True).alias("__exists"))
    records = semi_join(p.tables["monitor_record"], "monitorservice_id", pairs.select("service_id"))
    counts = records.groupBy(F.col("monitorservice_id").alias("__rid")).agg(F.count(F.lit(1)).alias("__n"))
    return (pairs.join(services, F.col("service_id") == F.col("__sid"), "left")
            .join(counts, F.col("service_id") == F.col("__rid"), "left")
            .select("vendor_id", "service_id",
                    F.coalesce(F.col("__exists"), F.lit(False)).alias("service_exists"),
                    F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n_records")))


def malformed_stream_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose blob id text is not a 64-bit integer, and whether a request log uses them.

    The rows are written to a quarantine table and read back.
    """
    t = read_folder(spark, tables_dir, ["file_entity", "service_request"])
    bad = t["file_entity"].where(is_malformed_bigint_text(F.col("streamid"))).select("id", "streamid")
    used = (t["service_request"].select(F.explode(F.col("logs.response_id")).alias("rid"))
            .where(F.col("rid").isNotNull()).distinct().select(F.col("rid"), F.lit(True).alias("__used")))
    out = bad.join(used, F.col("id") == F.col("rid"), "left").select(
        "id", "streamid", F.coalesce(F.col("__used"), F.lit(False)).alias("referenced"))
    return snapshot_write(out, join_path(new_run_dir(spark, "quarantine"), "malformed_stream_ids"))


def representative_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Representative role ids of listed vendors, and whether vendors outside the purge share them."""
    from purgeflow.plans.worklist import initial_worklist, resolve_worklist
    t = read_folder(spark, tables_dir, ["purge_list", "client_vendor"])
    wl = resolve_worklist(initial_worklist(t["purge_list"]), t["client_vendor"], DEFAULT_SPEC)
    wl = wl.where(F.col("covid").isNotNull())
    roles = (wl.select("covid", F.col("primaryrepresentative_id").alias("role_id"), F.lit("primary").alias("kind"))
             .unionByName(wl.select("covid", F.col("secondaryrepresentative_id").alias("role_id"),
                                    F.lit("secondary").alias("kind")))
             .where(F.col("role_id").isNotNull()))
    per_role = roles.groupBy("role_id", "kind").agg(F.countDistinct("covid").alias("n_vendors"))
    vendors = wl.select(F.col("covid").alias("k")).distinct()
    outside = anti_join(t["client_vendor"], "id", vendors, "k")
    outside_roles = (outside.select(F.explode(F.array("primaryrepresentative_id",
                                                      "secondaryrepresentative_id")).alias("rid"))
                     .where(F.col("rid").isNotNull()).distinct().select("rid", F.lit(True).alias("__shared")))
    return per_role.join(outside_roles, F.col("role_id") == F.col("rid"), "left").select(
        "role_id", "kind", F.col("n_vendors").cast("bigint"),
        F.coalesce(F.col("__shared"), F.lit(False)).alias("shared_outside"))
