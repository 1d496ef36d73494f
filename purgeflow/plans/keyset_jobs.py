"""Jobs over a folder of input tables that return key sets of the purge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purgeflow.functions.keys import cast_key
from purgeflow.operators.keysets import (Hop, distinct_keys, keyset_append, ordered_keyset, semi_join,
                                         semi_join_chain, store_keyset_append, union_keysets)
from purgeflow.plans.context import open_purge
from purgeflow.plans.spec import KEYSET_NAMES
from purgeflow.session import new_run_dir
from purgeflow.sources.snapshot import write_and_read
from purgeflow.sources.tables import join_path

SCOPE_TABLES = ("client_vendor", "vendor_group", "vendor_owner", "monitor_subject", "monitor_service",
                "service_request", "file_entity", "compliance_event")


def purge_keysets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key set of the purge as (keyset, k), each set written once and read back."""
    store = new_run_dir(spark, "scope")
    p = open_purge(spark, tables_dir, SCOPE_TABLES, store=store)
    return p.scope.freeze_all().long_form()


def purge_keyset_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys per key set, all eleven listed, for a review before running."""
    p = open_purge(spark, tables_dir, SCOPE_TABLES)
    counts = p.scope.long_form().groupBy("keyset").agg(F.count(F.lit(1)).alias("n_keys"))
    names = spark.createDataFrame([(n,) for n in KEYSET_NAMES], "keyset string")
    return names.join(counts, "keyset", "left").select(
        "keyset", F.coalesce(F.col("n_keys"), F.lit(0)).cast("bigint").alias("n_keys"))


def flagged_group_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct owner collections of the flagged groups (vocid)."""
    p = open_purge(spark, tables_dir, ["vendor_group"])
    groups = semi_join(p.tables["vendor_group"], "id", p.scope.keyset("groups"))
    return distinct_keys(groups, "vendorownercollection_id", "vocid")


def owner_collection_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services reached from the collections through owners and their subjects."""
    p = open_purge(spark, tables_dir, ["vendor_group", "vendor_owner", "monitor_subject", "monitor_service"])
    t = p.tables
    hops = [Hop(t["vendor_owner"], "vendorownercollection_id", "id"),
            Hop(t["monitor_subject"], "vendorowner_id", "id")]
    return semi_join_chain(p.scope.keyset("collections"), hops, t["monitor_service"],
                           "monitorsubject_id").select("id", "monitorsubject_id")


def _service_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = open_purge(spark, tables_dir, ["vendor_group", "vendor_owner", "monitor_subject", "monitor_service"])
    flagged = p.worklist.where(F.col("covgtodelete") == F.lit(True)).select(F.col("monitorservice_id").alias("msid"))
    via_owners = owner_collection_services(spark, tables_dir).select(F.col("id").alias("msid"))
    return union_keysets(flagged, via_owners)


def purged_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services of flagged listed vendors merged with those reached through collections (one NULL may stay)."""
    return _service_union(spark, tables_dir)


def purged_services_descending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purged service ids in descending order, a NULL first."""
    return ordered_keyset(_service_union(spark, tables_dir), "msid", descending=True)


def appended_group_and_vendor_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored key set filled by two appends: flagged groups, then resolved vendors; repeats kept."""
    p = open_purge(spark, tables_dir, [])
    groups = p.worklist.where(F.col("covgtodelete") == F.lit(True)).select(F.col("covgid").alias("k"))
    vendors = p.worklist.where(F.col("covid").isNotNull()).select(F.col("covid").alias("k"))
    path = join_path(new_run_dir(spark, "keyset-append"), "keys")
    store_keyset_append(groups, path)
    store_keyset_append(vendors, path)
    return spark.read.schema("k bigint").parquet(path)


def appended_keys_in_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same two parts appended without storage (``keyset_append``)."""
    p = open_purge(spark, tables_dir, [])
    groups = p.worklist.where(F.col("covgtodelete") == F.lit(True)).select(F.col("covgid").alias("k"))
    vendors = p.worklist.where(F.col("covid").isNotNull()).select(F.col("covid").alias("k"))
    return keyset_append(groups, vendors)


def response_blob_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, stream_key) of purged response files; fails on a malformed in-scope blob id."""
    p = open_purge(spark, tables_dir, SCOPE_TABLES)
    files = semi_join(p.tables["file_entity"], "id", p.scope.keyset("responses")).select("id", "streamid")
    files = write_and_read(files, new_run_dir(spark, "files-in-scope"))   # found once, then checked and cast
    return cast_key(files, "streamid", "stream_key", "id").select("id", "stream_key")


def purged_service_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring records of purged services, each occurrence once."""
    p = open_purge(spark, tables_dir, ["vendor_group", "vendor_owner", "monitor_subject", "monitor_service",
                                       "monitor_record"])
    return semi_join(p.tables["monitor_record"], "monitorservice_id", p.scope.keyset("services")).select(
        "id", "monitorservice_id", "recorded_at")
