"""From the received list to the purge worklist: resolve numbers, flag groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from purgeflow.functions.filters import (filter_flag, filter_not_null, filter_tenant,
                                         filter_time_window, tenant_predicate, window_predicate)
from purgeflow.operators.updates import update_flag_from_join, update_from_lookup, worklist_defaults
from purgeflow.plans.spec import DEFAULT_SPEC, RESOLVED_IDS, WORKLIST_DEFAULTS, WORKLIST_SCHEMA, PurgeSpec
from purgeflow.sources.tables import read_folder, scan_project


def worklist_schema_for(list_df: DataFrame) -> T.StructType:
    """The worklist schema, without ``line_no`` when the list carries no line numbers."""
    if "line_no" in list_df.columns:
        return WORKLIST_SCHEMA
    return T.StructType([f for f in WORKLIST_SCHEMA.fields if f.name != "line_no"])


def initial_worklist(list_df: DataFrame) -> DataFrame:
    """One row per list line: ids NULL, flag false."""
    return worklist_defaults(list_df, worklist_schema_for(list_df), WORKLIST_DEFAULTS)


def eligible_vendor_predicate(client_vendor: DataFrame, spec: PurgeSpec):
    return (tenant_predicate("client_id", spec.tenant)
            & window_predicate(client_vendor, "createtime", spec.after, spec.before))


def qualifying_group_predicate(vendor_group: DataFrame, spec: PurgeSpec):
    return ((F.col("trashed") == F.lit(True))
            & tenant_predicate("client_id", spec.tenant)
            & window_predicate(vendor_group, "createtime", spec.after, spec.before))


def resolve_worklist(worklist: DataFrame, client_vendor: DataFrame, spec: PurgeSpec = DEFAULT_SPEC) -> DataFrame:
    """Copy the eight ids of the eligible vendor with the listed number.

    Matching is exact text (case, spaces and leading zeros count). When several
    eligible vendors share a number, the one with the lowest id is used.
    """
    return update_from_lookup(worklist, client_vendor, on=("vendornumber", "vendornumber"),
                              assign=RESOLVED_IDS, where=eligible_vendor_predicate(client_vendor, spec),
                              on_multiple="first", order_by="id")


def flag_worklist(worklist: DataFrame, vendor_group: DataFrame, spec: PurgeSpec = DEFAULT_SPEC) -> DataFrame:
    """Set ``covgtodelete`` where the vendor's group is trashed, the tenant's, and inside the window."""
    return update_flag_from_join(worklist, vendor_group, on=("covgid", "id"), flag="covgtodelete",
                                 where=qualifying_group_predicate(vendor_group, spec))


def build_worklist(list_df: DataFrame, tables: Mapping[str, DataFrame],
                   spec: PurgeSpec = DEFAULT_SPEC) -> DataFrame:
    """The purge worklist: defaults, then resolve, then flag."""
    resolved = resolve_worklist(initial_worklist(list_df), tables["client_vendor"], spec)
    return flag_worklist(resolved, tables["vendor_group"], spec)


# Jobs over a folder of input tables -------------------------------------------------


def list_as_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The received list shaped as the worklist, before any lookup."""
    return initial_worklist(read_folder(spark, tables_dir, ["purge_list"])["purge_list"])


def resolved_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each list line with the ids of the vendor it resolves to (flag still false)."""
    t = read_folder(spark, tables_dir, ["purge_list", "client_vendor"])
    return resolve_worklist(initial_worklist(t["purge_list"]), t["client_vendor"], DEFAULT_SPEC)


def purge_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purge worklist: resolved lines, flagged where their group goes too."""
    t = read_folder(spark, tables_dir, ["purge_list", "client_vendor", "vendor_group"])
    return build_worklist(t["purge_list"], t, DEFAULT_SPEC)


def vendor_resolve_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor columns the resolve step reads, the group id renamed covgid."""
    cv = read_folder(spark, tables_dir, ["client_vendor"])["client_vendor"]
    return scan_project(cv, ["id", "vendornumber", "client_id", "createtime", ("vendorgroup_id", "covgid")])


def tenant_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purge tenant's vendors (id, vendornumber)."""
    cv = read_folder(spark, tables_dir, ["client_vendor"])["client_vendor"]
    return filter_tenant(cv, "client_id", DEFAULT_SPEC.tenant).select("id", "vendornumber")


def window_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors of any tenant created strictly inside the import window."""
    cv = read_folder(spark, tables_dir, ["client_vendor"])["client_vendor"]
    return filter_time_window(cv, "createtime", DEFAULT_SPEC.after, DEFAULT_SPEC.before).select("id", "createtime")


def trashed_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soft-deleted vendor groups."""
    vg = read_folder(spark, tables_dir, ["vendor_group"])["vendor_group"]
    return filter_flag(vg, "trashed").select("id", "client_id", "createtime")


def collection_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor groups that belong to an owner collection."""
    vg = read_folder(spark, tables_dir, ["vendor_group"])["vendor_group"]
    return filter_not_null(vg, "vendorownercollection_id").select("id", "vendorownercollection_id")
