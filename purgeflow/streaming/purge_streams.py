"""Streaming jobs of the purge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from purgeflow.operators.keysets import anti_join, semi_join
from purgeflow.plans.context import open_purge
from purgeflow.plans.spec import DEFAULT_SPEC, WORKLIST_SCHEMA, PurgeSpec
from purgeflow.plans.worklist import build_worklist
from purgeflow.session import new_run_dir
from purgeflow.sources.tables import folder_paths, join_path, read_folder

RECORD_COLUMNS = ("id", "monitorservice_id", "recorded_at", "received_at")


def as_glob(path: str) -> str:
    """Name a file or folder through a one-entry glob (``.../{name}``).

    A file source given a plain path uses it as the base of partition discovery,
    which must be a folder; a glob works for a single file and a folder alike.
    """
    if any(ch in path for ch in "{}[]*?"):
        return path
    parent, _, last = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{last}}}"


def stream_source(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder, a glob or one file), read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_glob(path))


def _run_available(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


def list_intake(spark: SparkSession, list_source: str, tables: dict[str, DataFrame], worklist_path: str,
                checkpoint: str, spec: PurgeSpec = DEFAULT_SPEC, max_files_per_trigger: int | None = None) -> None:
    """Resolve and flag list lines as they arrive, appending them to the worklist table.

    The vendor and group tables are static; each arriving batch of lines is
    joined to the eligible vendors (reduced to the lowest id per number) and to
    the qualifying groups, exactly as in a batch purge. Progress lives in
    ``checkpoint``; the file sink commits each batch once.
    """
    schema = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("vendornumber", T.StringType())])
    lines = stream_source(spark, list_source, schema, max_files_per_trigger)
    worklist = build_worklist(lines, tables, spec)
    _run_available(worklist.writeStream.format("parquet").option("path", worklist_path).outputMode("append"),
                   checkpoint)


def record_erasure_filter(spark: SparkSession, record_source: str, schema: T.StructType, services,
                          record_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append arriving monitoring records to the record table unless their service is purged.

    No watermark: a late record is judged like any other, and repeated
    deliveries are kept as delivered. NULL service ids are kept.
    """
    records = stream_source(spark, record_source, schema, max_files_per_trigger)
    kept = anti_join(records, "monitorservice_id", services).select(*RECORD_COLUMNS)
    _run_available(kept.writeStream.format("parquet").option("path", record_path).outputMode("append"),
                   checkpoint)


def dropped_per_day(spark: SparkSession, record_source: str, schema: T.StructType, services,
                    out_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Running count of dropped records per day of arrival (received_at date).

    A stateful aggregate in complete mode: no day is ever closed, so a late row
    still counts on its own day. Each batch writes the whole, small table of
    days under ``out_path/batch_id=<n>``; the highest batch is the current count.
    """
    records = stream_source(spark, record_source, schema, max_files_per_trigger)
    dropped = semi_join(records, "monitorservice_id", services)
    counts = dropped.groupBy(F.to_date("received_at").alias("day")).agg(F.count(F.lit(1)).alias("dropped"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch rewrites only its own folder.
        batch.write.mode("overwrite").parquet(join_path(out_path, f"batch_id={batch_id}"))

    _run_available(counts.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)


def latest_counts(spark: SparkSession, out_path: str) -> DataFrame:
    all_batches = spark.read.schema("day date, dropped bigint, batch_id bigint").parquet(out_path)
    last = all_batches.agg(F.max("batch_id").alias("__last"))
    return all_batches.join(last, F.col("batch_id") == F.col("__last")).select(
        "day", F.col("dropped").cast("bigint"))


# Jobs over a folder of input tables ---------------------------------------------


def streamed_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purge worklist built by streaming the list table through the intake."""
    run = new_run_dir(spark, "list-intake")
    tables = read_folder(spark, tables_dir, ["client_vendor", "vendor_group"])
    out = join_path(run, "worklist")
    list_intake(spark, folder_paths(tables_dir, ["purge_list"])["purge_list"], tables, out,
                join_path(run, "checkpoint"))
    return spark.read.schema(WORKLIST_SCHEMA).parquet(out)


def _frozen_services(spark: SparkSession, tables_dir: str, run: str):
    p = open_purge(spark, tables_dir, ["vendor_group", "vendor_owner", "monitor_subject", "monitor_service"],
                   store=join_path(run, "scope"))
    return p.scope.keyset("services")


def streamed_record_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring records streamed through the erasure filter into a new record table."""
    run = new_run_dir(spark, "record-filter")
    services = _frozen_services(spark, tables_dir, run)
    src = folder_paths(tables_dir, ["monitor_record"])["monitor_record"]
    schema = spark.read.parquet(src).schema
    out = join_path(run, "monitor_record")
    record_erasure_filter(spark, src, schema, services, out, join_path(run, "checkpoint"))
    return spark.read.schema(T.StructType([schema[c] for c in RECORD_COLUMNS])).parquet(out)


def streamed_drop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of arrival, monitoring records the erasure filter dropped."""
    run = new_run_dir(spark, "drop-counts")
    services = _frozen_services(spark, tables_dir, run)
    src = folder_paths(tables_dir, ["monitor_record"])["monitor_record"]
    schema = spark.read.parquet(src).schema
    out = join_path(run, "counts")
    dropped_per_day(spark, src, schema, services, out, join_path(run, "checkpoint"))
    return latest_counts(spark, out)
