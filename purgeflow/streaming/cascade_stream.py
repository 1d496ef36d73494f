"""Purging subjects, services, records and requests while they arrive as streams, in any order.

A service may be purged because of its subject, and a record or request because of its service.
A row that comes before what it depends on is held back in a table; each batch joins the held
rows with what is known by then. The joins are those of a batch purge, so a service with very many
waiting records is split over tasks like any other hot key.

Every batch writes to folders of its own and then adds one line to a log. Readers only see folders
that the log names, and a batch in the log isn't repeated: a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from purgeflow.operators.keysets import KeySet
from purgeflow.operators.updates import mark_matches
from purgeflow.plans.context import open_purge
from purgeflow.session import new_run_dir
from purgeflow.sources.snapshot import new_attempt_id, path_exists, write_and_read
from purgeflow.sources.tables import folder_paths, join_path
from purgeflow.streaming.purge_streams import stream_source

STREAMED = ("monitor_subject", "monitor_service", "monitor_record", "service_request")
_LONG = {"monitor_subject": ("id", "vendor_id", "vendorgroup_id", "vendorowner_id"), "monitor_service": ("id", "monitorsubject_id"),
         "monitor_record": ("id", "monitorservice_id"), "service_request": ("id", "monitorservice_id")}
SCHEMAS = {t: T.StructType([T.StructField(c, T.LongType()) for c in cols]) for t, cols in _LONG.items()}

# ref: the subject or service that decides; purged: decided without it; owned: a subject of a purged collection's owner.
ARRIVED = "tbl string, row_id bigint, ref bigint, purged boolean, owned boolean"
LOG = "batch_id bigint, attempt string"
# What batches add to: known subjects and services with whether they purge what depends on them, and rows that stay.
TABLES = {"subjects": "id bigint, purges boolean", "services": "id bigint, purges boolean", "kept": "tbl string, row_id bigint",
          "held": "tbl string, row_id bigint, ref bigint"}


def arrivals(streams: Mapping[str, DataFrame], keys: Mapping[str, KeySet | DataFrame]) -> DataFrame:
    """The four streams as one, each row with what the fixed key sets (vendors, groups, owners, services) say about it."""
    def rows(t: str, ref: str | None, paths: list[tuple[str, str]]) -> DataFrame:
        marked = mark_matches(streams[t], [(col, keys[k], f"__in_{k}") for col, k in paths])
        hit = lambda *sets: F.coalesce(*[F.col(f"__in_{k}") for k in sets], F.lit(False))
        return marked.select(F.lit(t).alias("tbl"), F.col("id").alias("row_id"), (F.col(ref) if ref else F.lit(None).cast("bigint")).alias("ref"),
                             hit(*[k for _, k in paths]).alias("purged"), (hit("owners") if not ref else F.lit(False)).alias("owned"))

    return reduce(DataFrame.union, [
        rows("monitor_subject", None, [("vendor_id", "vendors"), ("vendorgroup_id", "groups"), ("vendorowner_id", "owners")]),
        rows("monitor_service", "monitorsubject_id", [("id", "services")]),
        rows("monitor_record", "monitorservice_id", [("monitorservice_id", "services")]),
        rows("service_request", "monitorservice_id", [("monitorservice_id", "services")])])


class HeldRows:
    """The tables between batches, in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        if not path_exists(spark, join_path(folder, "log")):
            self._finish(-1, {t: spark.createDataFrame([], schema) for t, schema in TABLES.items()}, f"a{new_attempt_id()}")

    def _log(self) -> DataFrame:
        return self.spark.read.schema(LOG).parquet(join_path(self.folder, "log"))

    def _finish(self, batch_id: int, tables: Mapping[str, DataFrame], attempt: str) -> None:
        for t, rows in tables.items():
            rows.write.parquet(join_path(self.folder, t, f"attempt={attempt}"))
        self.spark.createDataFrame([(batch_id, attempt)], LOG).coalesce(1).write.mode("append").parquet(join_path(self.folder, "log"))

    def _finished(self, table: str) -> DataFrame:
        """All that finished batches added to a table; of the held rows, those that the last one left."""
        rows = self.spark.read.schema(f"{TABLES[table]}, attempt string").parquet(join_path(self.folder, table))
        log = self._log()
        if table == "held":
            log = log.agg(F.max_by("attempt", "batch_id").alias("attempt"))
        return rows.join(log, "attempt", "left_semi").drop("attempt")

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Decide what can be decided after one more batch, and hold back the rest."""
        if not self._log().where(F.col("batch_id") >= batch_id).isEmpty():
            return
        attempt = f"a{new_attempt_id()}"
        path = join_path(self.folder, "arrived", attempt)
        batch.write.parquet(path)
        new = self.spark.read.schema(ARRIVED).parquet(path)   # in the purge's own session, which splits hot keys
        is_subject, is_service = F.col("tbl") == "monitor_subject", F.col("tbl") == "monitor_service"
        waiting = self._finished("held").union(new.where("NOT purged AND ref IS NOT NULL").select("tbl", "row_id", "ref"))

        def judged(rows: DataFrame, known: DataFrame) -> DataFrame:
            """Add ``purges`` of what each row refers to: NULL while that isn't known."""
            return rows.join(known.withColumnRenamed("id", "ref"), "ref", "left").select("tbl", "row_id", "ref", "purges")

        subjects = new.where(is_subject).select(F.col("row_id").alias("id"), F.col("owned").alias("purges"))
        services = write_and_read(judged(waiting.where(is_service), self._finished("subjects").union(subjects)), f"{path}-services")
        # A service that needs no subject is known at once.
        known = services.where("purges IS NOT NULL").select(F.col("row_id").alias("id"), "purges").union(
            new.where(is_service & (F.col("purged") | F.col("ref").isNull())).select("row_id", "purged"))
        others = write_and_read(judged(waiting.where(~is_service), self._finished("services").union(known)), f"{path}-others")
        all_judged = services.union(others)
        self._finish(batch_id, {
            "subjects": subjects, "services": known,
            "kept": new.where("NOT purged AND ref IS NULL").select("tbl", "row_id").union(all_judged.where("NOT purges").select("tbl", "row_id")),
            "held": all_judged.where("purges IS NULL").select("tbl", "row_id", "ref")}, attempt)

    def remaining(self) -> DataFrame:
        """(tbl, row_id) of the rows that stay if nothing more arrives, undecided ones included; repeated rows each time."""
        return self._finished("kept").union(self._finished("held").select("tbl", "row_id"))


def purge_streams(spark: SparkSession, sources: Mapping[str, str], keys: Mapping[str, KeySet | DataFrame], folder: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Take all that has arrived in the four ``sources`` since the last call with this ``folder``; returns the remaining rows.

    NULL references lead nowhere. A row whose service or subject never comes stays.
    """
    held = HeldRows(spark, join_path(folder, "tables"))
    streams = {t: stream_source(spark, sources[t], SCHEMAS[t], max_files_per_trigger) for t in STREAMED}
    query = (arrivals(streams, keys).writeStream.foreachBatch(held.take).option("checkpointLocation", join_path(folder, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return held.remaining()


def fixed_keys(spark: SparkSession, tables_dir: str, folder: str) -> dict[str, KeySet | DataFrame]:
    """The key sets that need no streamed table, written once."""
    p = open_purge(spark, tables_dir, ["vendor_group", "vendor_owner"], store=join_path(folder, "scope"))
    services = p.worklist.where("covgtodelete").select(F.col("monitorservice_id").alias("k"))
    return {"services": write_and_read(services.dropna().distinct(), join_path(folder, "vendor_services")),
            **{n: p.scope.keyset(n) for n in ("vendors", "groups", "owners")}}


def streamed_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tbl, row_id) of the subjects, services, records and requests that stay after streaming them through the purge."""
    run = new_run_dir(spark, "cascade-stream")
    return purge_streams(spark, folder_paths(tables_dir, STREAMED), fixed_keys(spark, tables_dir, run), run)
