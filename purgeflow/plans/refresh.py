"""Keeping a purged snapshot up to date from a source that is never purged itself.

New rows arrive, and some of them lead to data that the purge must remove. Nothing is
resolved again: the keys stored with the purge meet the new rows, and only keys that the
new rows bring in meet the old ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from purgeflow.functions.keys import parse_bigint_text
from purgeflow.operators.keysets import KeySet, anti_join, semi_join
from purgeflow.plans.cascade import STEP_COL, annotate_steps
from purgeflow.plans.run import snapshot_paths, stored_scope
from purgeflow.plans.scope import OWNER_SUBJECTS, PurgeScope
from purgeflow.plans.spec import DEFAULT_SPEC, PURGE_STEPS, SNAPSHOT_TABLES, PurgeSpec
from purgeflow.plans.worklist import eligible_vendor_predicate
from purgeflow.sources.snapshot import refuse_overlap, write_and_read
from purgeflow.sources.tables import join_path


def new_keys(old: Mapping[str, DataFrame], later: Mapping[str, DataFrame], stored: PurgeScope, work_dir: str) -> dict[str, KeySet]:
    """The keys that later rows add to the stored ones: owners, their subjects, services, responses and blobs.

    Each set is written once and counted. Old rows are read only where a new key can meet them.
    """
    found: dict[str, KeySet] = {}

    def add(name: str, *keys: DataFrame) -> None:
        rows = keys[0]
        for k in keys[1:]:
            rows = rows.union(k)
        fresh = anti_join(rows.toDF("k").where("k IS NOT NULL").distinct(), "k", stored.keyset(name))
        written = write_and_read(fresh, join_path(work_dir, name))
        found[name] = KeySet(written, written.count())

    def reached(table: str, column: str, name: str) -> DataFrame:
        """Later rows with a stored or a new key, and old rows with a new key."""
        return semi_join(later[table], column, stored.keyset(name)).unionByName(
            semi_join(later[table], column, found[name])).unionByName(semi_join(old[table], column, found[name]))

    add("owners", semi_join(later["vendor_owner"], "vendorownercollection_id", stored.keyset("collections")).select("id"))
    add(OWNER_SUBJECTS, reached("monitor_subject", "vendorowner_id", "owners").select("id"))
    add("services", reached("monitor_service", "monitorsubject_id", OWNER_SUBJECTS).select("id"))
    add("responses", reached("service_request", "monitorservice_id", "services").select(F.explode("logs.response_id")))
    add("blobs", reached("file_entity", "id", "responses").select(parse_bigint_text(F.col("streamid"))))
    return found


def refresh_snapshot(spark: SparkSession, run_dir: str, later: Mapping[str, DataFrame], dest: str,
                     spec: PurgeSpec = DEFAULT_SPEC) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Add later rows to a finished purge's snapshot and remove what the purge now reaches, old rows included.

    ``later`` holds the rows that arrived since, for every table. The result, written to ``dest`` (a
    new folder), equals a purge of old and later rows together. Returns a report (tbl, rows_before,
    rows_arrived, rows_removed, rows_after) and the tables. Later vendors and groups inside the
    purge's own window are refused, because the list would have to be resolved again.
    """
    for t in ("client_vendor", "vendor_group"):
        if not later[t].where(eligible_vendor_predicate(later[t], spec)).isEmpty():
            raise ValueError(f"later rows of {t} lie inside the purge's window: run the purge again")
    paths = snapshot_paths(spark, run_dir)
    refuse_overlap(spark, dest, paths.values())
    old, stored = {t: spark.read.parquet(paths[t]) for t in SNAPSHOT_TABLES}, stored_scope(spark, run_dir)
    fresh = new_keys(old, later, stored, join_path(dest, "keys"))
    fixed = {n: stored.keyset(n) for n in stored.counted()}
    for_old = PurgeScope({}, stored.worklist, fixed=fresh)
    of_new_keys = [s for s in PURGE_STEPS if s.keyset in fresh]

    tables, report = {}, []
    for t in SNAPSHOT_TABLES:
        # Later rows meet the stored keys and the new ones, old rows only the new ones.
        arrived = annotate_steps(later[t], t, PurgeScope({}, stored.worklist, fixed=fixed))
        arrived = annotate_steps(arrived.withColumnRenamed(STEP_COL, "__stored"), t, for_old, of_new_keys)
        arrived = arrived.withColumn(STEP_COL, F.coalesce("__stored", STEP_COL)).drop("__stored").withColumn("__old", F.lit(False))
        both = annotate_steps(old[t], t, for_old, of_new_keys).withColumn("__old", F.lit(True)).unionByName(arrived)
        seen = Observation(f"refresh_{t}_{dest[-12:]}")
        counted = both.observe(seen, F.count_if("__old").alias("before"), F.count_if(~F.col("__old")).alias("arrived"),
                               F.count(STEP_COL).alias("removed"))
        tables[t] = write_and_read(counted.where(F.col(STEP_COL).isNull()).drop(STEP_COL, "__old"), join_path(dest, "snapshot", t))
        before, came, removed = (int(seen.get[n]) for n in ("before", "arrived", "removed"))
        report.append((t, before, came, removed, before + came - removed))
    columns = "tbl string, rows_before bigint, rows_arrived bigint, rows_removed bigint, rows_after bigint"
    return spark.createDataFrame(report, columns), tables
