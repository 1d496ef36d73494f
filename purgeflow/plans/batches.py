"""Splitting a purge into batches that have no removed row in common, so that each can be run and undone alone.

Two vendors belong together if the purge removes a row for both, or through a chain of such
vendors. Keys are followed from the vendors downwards: group, collection, owner, service,
response file, blob. Vendors that hold the same key are linked to the lowest of them, and only
that one is carried further down, so a key shared by many vendors never multiplies the keys
below it. A key that removes no row links nobody.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purgeflow.functions.keys import parse_bigint_text
from purgeflow.operators.components import connected_components
from purgeflow.operators.keysets import anti_join, semi_join
from purgeflow.plans.cascade import steps_of
from purgeflow.plans.cascade_jobs import frozen_purge
from purgeflow.plans.spec import PURGE_STEPS, ROW_ID, SNAPSHOT_TABLES
from purgeflow.session import new_run_dir
from purgeflow.sources.snapshot import write_and_read, write_together
from purgeflow.sources.tables import join_path

# Both remove rows of address by its id, so two vendors share an address whichever way each uses it.
ONE_SET = {"mailing": "addresses", "designated": "addresses"}


def _lowest(held: DataFrame) -> DataFrame:
    return held.groupBy("k").agg(F.min("vendor").alias("vendor"))


def _follow(held: DataFrame, rows: DataFrame, match: str, emit: Column | str) -> DataFrame:
    """(k, vendor): the keys ``emit`` of rows whose ``match`` is a held key, with that key's lowest vendor."""
    emit = F.col(emit) if isinstance(emit, str) else emit
    found = rows.select(F.col(match).alias("k"), emit.alias("next")).dropna().join(_lowest(held), "k")
    return found.select(F.col("next").alias("k"), "vendor").distinct()


def _sharing(held: DataFrame) -> DataFrame:
    """Links from each holder of a key to the lowest one."""
    return held.join(_lowest(held).withColumnRenamed("vendor", "lowest"), "k").where("vendor <> lowest").select("vendor", "lowest")


def key_holders(tables: Mapping[str, DataFrame], worklist: DataFrame, work_dir: str) -> dict[str, DataFrame]:
    """(k, vendor) per key set whose keys remove rows: its keys and who leads to them. Keys without any row are left out."""
    flagged = worklist.where("covgtodelete")

    def own(rows: DataFrame, col: str) -> DataFrame:
        return rows.select(F.col(col).alias("k"), F.col("covid").alias("vendor")).dropna().distinct()

    def store(name: str, held: DataFrame) -> DataFrame:
        return write_and_read(held, join_path(work_dir, "held", name))

    subjects, services, requests = (tables[t] for t in ("monitor_subject", "monitor_service", "service_request"))
    held = {"vendors": own(worklist, "covid"), "groups": own(flagged, "covgid")}
    addresses = own(worklist, "mailingaddress_id").union(own(worklist, "designatedaddress_id")).distinct()
    held["addresses"] = semi_join(addresses, "k", tables["address"], "id")

    watched = semi_join(tables["vendor_owner"], "id", subjects, "vendorowner_id")
    collections = semi_join(_follow(held["groups"], tables["vendor_group"], "id", "vendorownercollection_id"),
                            "k", watched, "vendorownercollection_id")
    held["collections"] = store("collections", collections)
    held["owners"] = store("owners", _follow(held["collections"], watched, "vendorownercollection_id", "id"))

    through_owners = _follow(_follow(held["owners"], subjects, "vendorowner_id", "id"), services, "monitorsubject_id", "id")
    all_services = store("all_services", own(flagged, "monitorservice_id").union(through_owners).distinct())
    gone = anti_join(all_services, "k", services, "id")   # their records and requests may still be there
    used = reduce(DataFrame.union, [semi_join(tables[t], "monitorservice_id", gone).select("monitorservice_id")
                                    for t in ("monitor_record", "service_request")]).distinct()
    held["services"] = store("services", semi_join(all_services, "k", services.select("id").union(used)))

    answers = requests.select("monitorservice_id", F.explode("logs.response_id").alias("file"))
    held["responses"] = store("responses", semi_join(_follow(held["services"], answers, "monitorservice_id", "file"),
                                                     "k", tables["file_entity"], "id"))
    held["blobs"] = store("blobs", semi_join(_follow(held["responses"], tables["file_entity"], "id", parse_bigint_text(F.col("streamid"))),
                                             "k", tables["file_stream"], "streamid"))
    return held


def _with_holders(rows: DataFrame, table: str, holders: Mapping[str, DataFrame], value: str) -> tuple[DataFrame, list[str]]:
    """Add one column per way that the purge removes rows of ``table``: ``value`` of the matching key, or NULL."""
    ways = list(dict.fromkeys((s.column, ONE_SET.get(s.keyset, s.keyset)) for s in steps_of(PURGE_STEPS, table)))
    for i, (column, keyset) in enumerate(ways):
        side = holders[keyset].select(F.col("k").alias(f"__k{i}"), F.col(value).alias(f"__by{i}"))
        rows = rows.join(side, F.col(column) == F.col(f"__k{i}"), "left").drop(f"__k{i}")
    return rows, [f"__by{i}" for i in range(len(ways))]


def purge_batches(tables: Mapping[str, DataFrame], worklist: DataFrame, work_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(vendor, batch) of every purged vendor, and (k, batch) of the keys in each key set.

    A batch is named by its lowest vendor. List lines without a vendor take no part.
    """
    held = key_holders(tables, worklist, work_dir)
    lowest = {n: _lowest(h) for n, h in held.items()}
    links = [_sharing(h) for n, h in held.items() if n != "vendors"]
    # A subject may be removed for its vendor, its group and its owner at once.
    subjects, ways = _with_holders(tables["monitor_subject"].select("vendor_id", "vendorgroup_id", "vendorowner_id"),
                                   "monitor_subject", lowest, "vendor")
    links.append(subjects.select(F.explode(F.array(*ways)).alias("vendor"), F.least(*ways).alias("lowest")).where("vendor <> lowest"))
    roots = connected_components(reduce(DataFrame.union, links).distinct(), join_path(work_dir, "components"))

    def batch_of(rows: DataFrame) -> DataFrame:
        return rows.join(roots, F.col("vendor") == F.col("node"), "left").withColumn("batch", F.coalesce("root", "vendor")).drop("node", "root")

    vendors = write_and_read(batch_of(held["vendors"].select("vendor")), join_path(work_dir, "vendor_batches"))
    return vendors, write_together({n: batch_of(rows).select("k", "batch") for n, rows in lowest.items()}, join_path(work_dir, "key_batches"))


def archive_batches(tables: Mapping[str, DataFrame], keys: Mapping[str, DataFrame], dest: str) -> dict[str, DataFrame]:
    """Write the rows that the purge removes, all columns and their ``__batch``, one folder per table.

    Rows are sorted by batch over the files, so reading one batch skips the others; one that
    holds most of the rows is spread over many files.
    """
    def removed(t: str) -> DataFrame:
        rows, ways = _with_holders(tables[t], t, keys, "batch")
        rows = rows.withColumn("__batch", F.coalesce(*ways)).where("__batch IS NOT NULL").drop(*ways)
        return rows.repartitionByRange("__batch", ROW_ID[t]).sortWithinPartitions("__batch", ROW_ID[t])

    return write_together({t: removed(t) for t in SNAPSHOT_TABLES if steps_of(PURGE_STEPS, t)}, dest)


def undo_batches(purged: Mapping[str, DataFrame], archive: Mapping[str, DataFrame], batches: Iterable[int]) -> dict[str, DataFrame]:
    """The purged tables with all rows of some batches back in."""
    wanted = F.col("__batch").isin(*batches)
    return {t: rows.unionByName(archive[t].where(wanted).drop("__batch")) if t in archive else rows for t, rows in purged.items()}


def independent_purge_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tbl, row_id, batch) of every row that the purge removes, from the archive it writes for undoing single batches."""
    p = frozen_purge(spark, tables_dir, "batches")   # also refuses files in scope with a malformed blob id
    run = new_run_dir(spark, "batches")
    _, keys = purge_batches(p.tables, p.worklist, run)
    archive = archive_batches(p.tables, keys, join_path(run, "removed"))
    return reduce(DataFrame.union, [
        rows.select(F.lit(t).alias("tbl"), F.col(ROW_ID[t]).cast("bigint").alias("row_id"), F.col("__batch").alias("batch"))
        for t, rows in archive.items()])
