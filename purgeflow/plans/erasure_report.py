"""Per-vendor proof of erasure: rows removed on behalf of each purged vendor.

A removed row is traced back to every *root key* that brought it into the purge: a vendor
itself, one of its addresses, its flagged group or its own service. Rows reached through
response files and blobs are traced to the services whose requests logged them. Each vendor
gets credit for a row once, however many of its keys lead there.

Rows are first counted by the keys that remove them; only these counts are joined to the
vendors, so the records of one service shared by many vendors aren't multiplied. Rows that no vendor's
own key leads to, only an owner of a collection, are reported with a NULL vendor_id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purgeflow.functions.keys import parse_bigint_text
from purgeflow.operators.keysets import semi_join
from purgeflow.operators.updates import mark_matches
from purgeflow.plans.cascade import steps_of
from purgeflow.plans.cascade_jobs import frozen_purge
from purgeflow.plans.spec import PURGE_STEPS
from purgeflow.session import new_run_dir
from purgeflow.sources.snapshot import write_and_read

# Key sets that are roots themselves; responses and blobs are traced to services.
ROOT_KEYSETS = ("vendors", "mailing", "designated", "groups", "services")


def removed_by_keys(tables, scope, steps=PURGE_STEPS) -> DataFrame:
    """(tbl, keys, n): removed rows, counted by all the keys that remove them; ``keys`` are (keyset, key) pairs."""
    parts = []
    for t in sorted({s.table for s in steps}):
        ways = list(dict.fromkeys((s.column, s.keyset) for s in steps_of(steps, t)))
        marked = mark_matches(tables[t], [(c, scope.keyset(k), f"__hit{i}") for i, (c, k) in enumerate(ways)])
        hits = [F.when(F.col(f"__hit{i}"), F.struct(F.lit(k).alias("keyset"), F.col(c).cast("bigint").alias("key")))
                for i, (c, k) in enumerate(ways)]
        parts.append(marked.select(F.lit(t).alias("tbl"), F.array_compact(F.array(*hits)).alias("keys")).where(F.size("keys") > 0))
    return reduce(DataFrame.unionByName, parts).groupBy("tbl", "keys").agg(F.count(F.lit(1)).alias("n"))


def erasure_by_vendor(tables, scope, worklist, work_dir: str) -> DataFrame:
    """(vendor_id, tbl, rows_removed) for every purged vendor and every table it lost rows from."""
    services = scope.keyset("services")
    logs = (semi_join(tables["service_request"], "monitorservice_id", services)
            .select(F.col("monitorservice_id").alias("root_key"),
                    F.explode(F.col("logs.response_id")).alias("key"))
            .where(F.col("key").isNotNull()).distinct())
    blobs = (tables["file_entity"].select(F.col("id").alias("__rid"),
                                          parse_bigint_text(F.col("streamid")).alias("key"))
             .join(logs.select(F.col("key").alias("__rid2"), "root_key"), F.col("__rid") == F.col("__rid2"))
             .select("key", "root_key").where(F.col("key").isNotNull()).distinct())
    traced = (logs.select(F.lit("responses").alias("keyset"), "key", F.lit("services").alias("root_keyset"),
                          "root_key")
              .unionByName(blobs.select(F.lit("blobs").alias("keyset"), "key",
                                        F.lit("services").alias("root_keyset"), "root_key")))
    removed = write_and_read(removed_by_keys(tables, scope), work_dir)
    keys = removed.select("*", F.explode("keys").alias("by")).select("tbl", "keys", "n", "by.keyset", "by.key")
    direct = keys.where(F.col("keyset").isin(*ROOT_KEYSETS)).withColumnsRenamed({"keyset": "root_keyset", "key": "root_key"})
    via = keys.join(traced, ["keyset", "key"]).select(*direct.columns)

    flagged = F.col("covgtodelete") == F.lit(True)
    wl = worklist.where(F.col("covid").isNotNull())
    def root(rows, name, col):
        return rows.select("covid", F.lit(name).alias("root_keyset"), F.col(col).alias("root_key"))

    roots = (root(wl, "vendors", "covid")
             .unionByName(root(wl, "mailing", "mailingaddress_id"))
             .unionByName(root(wl, "designated", "designatedaddress_id"))
             .unionByName(root(wl.where(flagged), "groups", "covgid"))
             .unionByName(root(wl.where(flagged), "services", "monitorservice_id"))
             .where(F.col("root_key").isNotNull()).distinct())
    credited = (direct.unionByName(via).join(roots, ["root_keyset", "root_key"])
                .select(F.col("covid").alias("vendor_id"), "tbl", "keys", "n").distinct())
    nobodys = removed.join(credited.select("tbl", "keys"), ["tbl", "keys"], "left_anti").select(
        F.lit(None).cast("bigint").alias("vendor_id"), "tbl", "keys", "n")
    return credited.unionByName(nobodys).groupBy("vendor_id", "tbl").agg(F.sum("n").cast("bigint").alias("rows_removed"))


def per_vendor_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed on behalf of each purged vendor, per table (NULL vendor: collection owners)."""
    p = frozen_purge(spark, tables_dir, "erasure-report")
    return erasure_by_vendor(p.tables, p.scope, p.scope.worklist, new_run_dir(spark, "erasure-counts"))
