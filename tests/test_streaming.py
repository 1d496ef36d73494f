"""Streaming jobs fed in several batches, stopped and started again."""

from collections import Counter

from pyspark.sql import functions as F

from purgeflow.plans import reference_sql as R
from purgeflow.plans.context import open_purge
from purgeflow.plans.spec import WORKLIST_SCHEMA
from purgeflow.sources.tables import read_folder
from purgeflow.streaming.purge_streams import dropped_per_day, latest_counts, list_intake, record_erasure_filter

from helpers import duck, norm


def _split(spark, df, out_dir, parts):
    """Write ``df`` as ``parts`` separate files under ``out_dir``; returns the file folders."""
    paths = []
    for i in range(parts):
        p = f"{out_dir}/part{i}"
        df.where(F.abs(F.xxhash64(*df.columns)) % parts == i).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_list_intake_survives_restart(spark, sf001, scratch):
    t = read_folder(spark, sf001, ["purge_list", "client_vendor", "vendor_group"])
    src = scratch + "/incoming"
    files = _split(spark, t["purge_list"], scratch + "/staged", 3)
    out, ckpt = scratch + "/worklist", scratch + "/ckpt"
    # First start sees one file, the restart sees all three; nothing is lost or repeated.
    spark.read.parquet(files[0]).write.parquet(src + "/a")
    list_intake(spark, src + "/*", t, out, ckpt, max_files_per_trigger=1)
    for i, f in enumerate(files[1:]):
        spark.read.parquet(f).write.parquet(src + f"/b{i}")
    list_intake(spark, src + "/*", t, out, ckpt, max_files_per_trigger=1)
    list_intake(spark, src + "/*", t, out, ckpt, max_files_per_trigger=1)
    got = Counter(tuple(norm(x) for x in r) for r in spark.read.schema(WORKLIST_SCHEMA).parquet(out).collect())
    want = Counter(tuple(norm(x) for x in r) for r in duck(sf001).execute(R.PURGE_WORKLIST_SQL).fetchall())
    assert got == want


def test_record_filter_and_counts_survive_restart(spark, sf001, scratch):
    p = open_purge(spark, sf001, ["vendor_group", "vendor_owner", "monitor_subject", "monitor_service",
                                  "monitor_record"], store=scratch + "/scope")
    services = p.scope.keyset("services")
    records = p.tables["monitor_record"]
    files = _split(spark, records, scratch + "/staged", 4)
    src = scratch + "/incoming"
    out, ckpt = scratch + "/records", scratch + "/ckpt"
    counts, ckpt2 = scratch + "/counts", scratch + "/ckpt2"
    for i, f in enumerate(files):
        spark.read.parquet(f).write.parquet(src + f"/{i}")
        record_erasure_filter(spark, src + "/*", records.schema, services, out, ckpt, max_files_per_trigger=1)
        dropped_per_day(spark, src + "/*", records.schema, services, counts, ckpt2, max_files_per_trigger=1)
    got = Counter(tuple(norm(x) for x in r) for r in spark.read.parquet(out).collect())
    want = Counter(tuple(norm(x) for x in r) for r in duck(sf001).execute(R.RECORDS_AFTER_PURGE_SQL).fetchall())
    assert got == want
    got_days = Counter(tuple(norm(x) for x in r) for r in latest_counts(spark, counts).collect())
    want_days = Counter(tuple(norm(x) for x in r) for r in duck(sf001).execute(R.STREAMED_DROP_COUNTS_SQL).fetchall())
    assert got_days == want_days
