"""Jobs over a folder of input tables that purge one table and return its survivors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purgeflow.operators.deletes import (delete_any_path, delete_by_cast_key, delete_by_keys, delete_flagged,
                                         delete_owned, delete_via_chain)
from purgeflow.operators.keysets import Hop, semi_join
from purgeflow.operators.updates import detach_set_null
from purgeflow.plans.context import open_purge
from purgeflow.session import new_run_dir
from purgeflow.sources.snapshot import snapshot_write, write_and_read
from purgeflow.sources.tables import join_path

SERVICE_TABLES = ["vendor_group", "vendor_owner", "monitor_subject", "monitor_service"]


def vendors_after_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """client_vendor without the listed vendors."""
    p = open_purge(spark, tables_dir, [])
    return delete_by_keys(p.tables["client_vendor"], "id", p.scope.keyset("vendors")).select(
        "id", "vendornumber", "client_id", "vendorgroup_id")


def files_after_response_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_entity without the responses of requests made by purged services.

    The chain runs services -> requests -> their logs' response ids.
    """
    p = open_purge(spark, tables_dir, SERVICE_TABLES + ["service_request", "file_entity"])
    request_logs = p.tables["service_request"].select(
        "monitorservice_id", F.explode(F.col("logs.response_id")).alias("response_id"))
    survivors = delete_via_chain(p.tables["file_entity"], "id", p.scope.keyset("services"),
                                 [Hop(request_logs, "monitorservice_id", "response_id")])
    return survivors.select("id", "streamid", "file_name")


def addresses_after_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """address without the mailing and designated addresses of listed vendors."""
    p = open_purge(spark, tables_dir, ["address"])
    parents = p.worklist.where(F.col("covid").isNotNull())
    return delete_owned(p.tables["address"], "id", parents, ["mailingaddress_id", "designatedaddress_id"]).select(
        "id", "city", "postal_code")


def subjects_after_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """monitor_subject without subjects of listed vendors, flagged groups or collection owners."""
    p = open_purge(spark, tables_dir, ["vendor_group", "vendor_owner", "monitor_subject"])
    s = p.scope
    return delete_any_path(p.tables["monitor_subject"], [
        ("vendor_id", s.keyset("vendors")),
        ("vendorgroup_id", s.keyset("groups")),
        ("vendorowner_id", s.keyset("owners")),
    ]).select("id", "subject_type", "vendor_id", "vendorgroup_id", "vendorowner_id")


def groups_after_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """vendor_group without the groups the worklist flagged."""
    p = open_purge(spark, tables_dir, ["vendor_group"])
    return delete_flagged(p.tables["vendor_group"], "id", p.worklist, "covgid", "covgtodelete").select(
        "id", "client_id", "trashed")


def blobs_after_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_stream without the blobs of purged response files (ids held as text)."""
    p = open_purge(spark, tables_dir, SERVICE_TABLES + ["service_request", "file_entity", "file_stream"])
    in_scope = semi_join(p.tables["file_entity"], "id", p.scope.keyset("responses")).select("id", "streamid")
    in_scope = write_and_read(in_scope, new_run_dir(spark, "files-in-scope"))   # found once, then checked and cast
    return delete_by_cast_key(p.tables["file_stream"], "streamid", in_scope, "streamid", "id").select(
        "streamid", "stored_at")


def vendors_detached_from_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """client_vendor with the service reference nulled on listed vendors."""
    p = open_purge(spark, tables_dir, [])
    return detach_set_null(p.tables["client_vendor"], "id", p.scope.keyset("vendors"), "monitorservice_id").select(
        "id", "monitorservice_id")


def written_vendor_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving vendors, all columns, written to a new folder and read back."""
    p = open_purge(spark, tables_dir, [])
    kept = delete_by_keys(p.tables["client_vendor"], "id", p.scope.keyset("vendors"))
    return snapshot_write(kept, join_path(new_run_dir(spark, "snapshot-write"), "client_vendor"))


def records_after_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """monitor_record without the records of purged services; repeated deliveries stay repeated."""
    p = open_purge(spark, tables_dir, SERVICE_TABLES + ["monitor_record"])
    return delete_by_keys(p.tables["monitor_record"], "monitorservice_id", p.scope.keyset("services")).select(
        "id", "monitorservice_id", "recorded_at", "received_at")


def requests_after_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """service_request without requests of purged services, with each kept request's log count."""
    p = open_purge(spark, tables_dir, SERVICE_TABLES + ["service_request"])
    kept = delete_by_keys(p.tables["service_request"], "monitorservice_id", p.scope.keyset("services"))
    return kept.select("id", "monitorservice_id", "requested_at",
                       F.coalesce(F.size("logs"), F.lit(0)).cast("int").alias("n_logs"))


def services_after_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """monitor_service without the purged services."""
    p = open_purge(spark, tables_dir, SERVICE_TABLES)
    return delete_by_keys(p.tables["monitor_service"], "id", p.scope.keyset("services")).select(
        "id", "monitorsubject_id", "status")


def compliance_events_after_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """compliance_event without the events of flagged groups."""
    p = open_purge(spark, tables_dir, ["compliance_event"])
    return delete_by_keys(p.tables["compliance_event"], "vendorgroup_id", p.scope.keyset("groups")).select(
        "id", "vendorgroup_id", "event_time")
