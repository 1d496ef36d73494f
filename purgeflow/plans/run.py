"""The end-to-end purge run: list in, new snapshot and report out, restartable.

Layout of a run folder (every piece written once, nothing ever deleted)::

    scope/<attempt>/...            worklist and key sets, frozen before any write
    snapshot/<table>/<attempt>/    the table as it stands after the purge
    progress/<table>/<attempt>/    one JSON row once that table is written
    removed_rows/<attempt>/        on request, the erasure log: table, id and step of each removed row
    archive/<attempt>/<table>/     on request, the removed rows themselves, with all columns
    complete/<attempt>/            the report, written last: the completion mark

A run that stops part-way is started again with the same inputs and folder:
the key sets it froze are used again, so all tables follow the same ones;
tables with a progress record are kept, the others are written afresh under a
new attempt (unfinished attempts are never read), and the report is written
last. Starting a completed run again returns its report and writes nothing.

The input snapshot still holds every purged row. Retiring it is the caller's
explicit next step; this run only produces the purged copy.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from purgeflow.operators.keysets import semi_join
from purgeflow.plans.cascade import STEP_COL, annotate_steps, removed_rows, sequential_purge
from purgeflow.plans.scope import PurgeScope
from purgeflow.plans.spec import DEFAULT_SPEC, OWNER_STEP, PURGE_STEPS, SNAPSHOT_TABLES, PurgeSpec, Step
from purgeflow.plans.worklist import build_worklist
from purgeflow.sources.list_csv import csv_key_load
from purgeflow.sources.snapshot import is_committed, new_attempt_id, path_exists, refuse_overlap, write_and_read, write_together
from purgeflow.sources.tables import LIST_TABLE, join_path, read_tables

REPORT_SCHEMA = T.StructType([
    T.StructField("tbl", T.StringType()),
    T.StructField("rows_before", T.LongType()),
    T.StructField("rows_removed", T.LongType()),
    T.StructField("rows_after", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("by_step", T.MapType(T.StringType(), T.LongType())),
])


# What a run writes besides tables; also the names of their progress records.
KEY_SETS, ERASURE_LOG, ARCHIVE = "key_sets", "removed_rows", "archive"


class PurgeCountMismatch(RuntimeError):
    """The written table does not hold input rows minus removed rows."""


def run_vendor_purge(spark: SparkSession, inputs: Mapping[str, str], run_dir: str,
                     list_csv: str | None = None, spec: PurgeSpec = DEFAULT_SPEC,
                     sequential: bool = False, steps: Sequence[Step] = PURGE_STEPS,
                     tables: Sequence[str] = SNAPSHOT_TABLES, repeats: str | None = None, log_rows: bool = False,
                     archive_rows: bool = False,
                     on_table_written: Callable[[str, dict], None] | None = None,
                     max_parallel_tables: int = 8) -> DataFrame:
    """Purge the vendors of a list and write every table to a new snapshot.

    ``inputs`` maps table names to Parquet paths (``purge_list`` too, unless
    ``list_csv`` names the received list file). Returns the report: one row per
    table with rows_before, rows_removed and rows_after (and the written path).
    ``repeats`` names the folder of an earlier run of the same list: each number
    then stands for the vendor it stood for there, even if that vendor is gone,
    so repeating a purge on its own snapshot erases nobody else.
    ``log_rows`` also writes the erasure log (see ``read_erasure_log``), from the same
    key sets; script order has none. ``archive_rows`` keeps the removed rows in the run folder,
    so that a part of the purge can be undone (``plans.restore``); retiring the archive makes it final.
    ``on_table_written`` is called after each table is durably written (from
    the thread that wrote it; tables are written concurrently, at most
    ``max_parallel_tables`` at a time).
    """
    if (log_rows or archive_rows) and sequential:
        raise ValueError("the erasure log and the archive belong to snapshot evaluation, not to script order")
    complete = join_path(run_dir, "complete")
    if is_committed(spark, join_path(complete, "*")):
        return read_report(spark, run_dir)

    sources = [inputs[t] for t in tables] + ([list_csv] if list_csv else [inputs[LIST_TABLE]])
    refuse_overlap(spark, run_dir, sources)

    attempt = new_attempt_id()
    data = read_tables(spark, inputs, tables)
    if list_csv:
        purge_list = csv_key_load(spark, list_csv, ["vendornumber"])
    else:
        purge_list = spark.read.parquet(inputs[LIST_TABLE])
    lookups = dict(data)
    if repeats:
        earlier = spark.read.parquet(join_path(repeats, "worklist", "*")).select(F.col("covid").alias("k"))
        lookups["client_vendor"] = semi_join(data["client_vendor"], "id", earlier.where(F.col("k").isNotNull()))
    worklist = build_worklist(purge_list, lookups, spec)
    # The resolved list is written once; a restart follows it even if the list file has changed since.
    resolved = join_path(run_dir, "worklist")
    if is_committed(spark, join_path(resolved, "*")):
        worklist = spark.read.schema(worklist.schema).parquet(join_path(resolved, "*"))
    else:
        worklist = write_and_read(worklist, join_path(resolved, attempt))
    frozen = _read_progress(spark, run_dir, KEY_SETS)
    if frozen:
        scope = PurgeScope.reopen(data, worklist, frozen["path"], frozen["by_step"])
    else:
        store = join_path(run_dir, "scope", attempt)
        scope = PurgeScope(data, worklist, store).freeze_all()
        _write_progress(spark, run_dir, KEY_SETS, attempt, _piece(KEY_SETS, join_path(store, "keysets"), scope.counted()))

    purged = sequential_purge(data, scope, steps, tables) if sequential else None
    done = {t: _read_progress(spark, run_dir, t) for t in tables}
    todo = [t for t in tables if done[t] is None]

    def write_one(t: str) -> dict:
        record = _write_table(spark, t, data[t], purged[t] if purged else None, scope, steps,
                              join_path(run_dir, "snapshot", t, attempt))
        _write_progress(spark, run_dir, t, attempt, record)
        if on_table_written:
            on_table_written(t, record)
        return record

    # The table rewrites are independent: submit them together so that small
    # tables do not wait behind the largest one, and the cluster stays busy.
    # The first failure stops the run: tables not yet started are not started.
    with ThreadPoolExecutor(max_workers=max(1, min(len(todo), max_parallel_tables))) as pool:
        futures = {pool.submit(write_one, t): t for t in todo}
        for fut in as_completed(futures):
            exc = fut.exception()
            if exc is not None:
                for other in futures:
                    other.cancel()
                raise exc
            done[futures[fut]] = fut.result()
    records = [done[t] for t in tables]
    if log_rows and _read_progress(spark, run_dir, ERASURE_LOG) is None:
        path = join_path(run_dir, ERASURE_LOG, attempt)
        removed_rows({t: data[t] for t in tables}, scope, [s for s in steps if s.table in tables]).write.parquet(path)
        _write_progress(spark, run_dir, ERASURE_LOG, attempt, _piece(ERASURE_LOG, path, {}))

    if archive_rows and _read_progress(spark, run_dir, ARCHIVE) is None:
        path = join_path(run_dir, ARCHIVE, attempt)
        gone = {t: annotate_steps(data[t], t, scope, steps).where(F.col(STEP_COL).isNotNull()).drop(STEP_COL)
                for t in tables if any(s.table == t for s in steps)}
        write_together(gone, path)
        _write_progress(spark, run_dir, ARCHIVE, attempt, _piece(ARCHIVE, join_path(path, next(iter(gone))), {}))

    report = spark.createDataFrame([tuple(r[f.name] for f in REPORT_SCHEMA.fields) for r in records],
                                   REPORT_SCHEMA)
    report.coalesce(1).write.mode("errorifexists").json(join_path(complete, attempt))
    return read_report(spark, run_dir)


def _write_table(spark: SparkSession, table: str, df: DataFrame, purged: DataFrame | None,
                 scope: PurgeScope, steps: Sequence[Step], path: str) -> dict:
    if purged is None:
        # One scan: mark each row with its first step, count on the way through
        # the write, keep the unmarked rows.
        obs = Observation(f"purge_{table}_{path[-12:]}")
        annotated = annotate_steps(df, table, scope, steps)
        own = sorted({s.number for s in steps if s.table == table})
        per_step = [F.count_if(F.col(STEP_COL) == n).alias(f"step_{n}") for n in own]
        kept = (annotated.observe(obs, F.count(F.lit(1)).alias("seen"), F.count(F.col(STEP_COL)).alias("removed"), *per_step)
                .where(F.col(STEP_COL).isNull()).drop(STEP_COL))
        written = write_and_read(kept, path)
        seen, removed = int(obs.get["seen"]), int(obs.get["removed"])
        rows_before, by_step = seen, {str(n): int(obs.get[f"step_{n}"]) for n in own}
    else:
        written = write_and_read(purged, path)
        rows_before = df.count()
        seen, removed, by_step = rows_before, None, {}
    rows_after = written.count()
    if removed is None:
        removed = rows_before - rows_after
    if seen != rows_before or rows_before != removed + rows_after:
        raise PurgeCountMismatch(f"{table}: before={rows_before} seen={seen} removed={removed} after={rows_after}")
    return {"tbl": table, "rows_before": rows_before, "rows_removed": removed,
            "rows_after": rows_after, "path": path, "by_step": by_step}


def _piece(name: str, path: str, sizes: Mapping[str, int]) -> dict:
    """Progress record of something written that is not a table of the snapshot."""
    return {"tbl": name, "rows_before": None, "rows_removed": None, "rows_after": None, "path": path, "by_step": dict(sizes)}


def _progress_dir(run_dir: str, table: str) -> str:
    return join_path(run_dir, "progress", table)


def _write_progress(spark: SparkSession, run_dir: str, table: str, attempt: str, record: dict) -> None:
    row = spark.createDataFrame([tuple(record[f.name] for f in REPORT_SCHEMA.fields)], REPORT_SCHEMA)
    row.coalesce(1).write.mode("errorifexists").json(join_path(_progress_dir(run_dir, table), attempt))


def _read_progress(spark: SparkSession, run_dir: str, table: str) -> dict | None:
    pdir = _progress_dir(run_dir, table)
    if not path_exists(spark, pdir) or not is_committed(spark, join_path(pdir, "*")):
        return None
    rows = spark.read.schema(REPORT_SCHEMA).json(join_path(pdir, "*")).collect()
    for r in rows:
        if is_committed(spark, r["path"]):
            return r.asDict()
    return None


def read_report(spark: SparkSession, run_dir: str) -> DataFrame:
    """The report of a completed run (tbl, rows_before, rows_removed, rows_after)."""
    rep = spark.read.schema(REPORT_SCHEMA).json(join_path(run_dir, "complete", "*"))
    return rep.dropDuplicates(["tbl"]).select("tbl", "rows_before", "rows_removed", "rows_after")


def read_erasure_log(spark: SparkSession, run_dir: str) -> DataFrame:
    """(tbl, row_id, step) of every row a run removed, as written beside its snapshot."""
    record = _read_progress(spark, run_dir, ERASURE_LOG)
    if record is None:
        raise FileNotFoundError(f"the run in {run_dir!r} wrote no erasure log")
    return spark.read.schema("tbl string, row_id bigint, step int").parquet(record["path"])


def stored_scope(spark: SparkSession, run_dir: str) -> PurgeScope:
    """The worklist and key sets that a run froze, without its tables."""
    frozen = _read_progress(spark, run_dir, KEY_SETS)
    if frozen is None:
        raise FileNotFoundError(f"the run in {run_dir!r} has no key sets")
    return PurgeScope.reopen({}, spark.read.parquet(join_path(run_dir, "worklist", "*")), frozen["path"], frozen["by_step"])


def read_archive(spark: SparkSession, run_dir: str) -> dict[str, DataFrame]:
    """The rows that a run removed from each table, with all columns."""
    record = _read_progress(spark, run_dir, ARCHIVE)
    if record is None:
        raise FileNotFoundError(f"the run in {run_dir!r} kept no archive")
    folder = record["path"].rsplit("/", 1)[0]
    return {t: spark.read.parquet(join_path(folder, t)) for t in SNAPSHOT_TABLES if is_committed(spark, join_path(folder, t))}


def written_step_counts(spark: SparkSession, run_dir: str, dry_run: DataFrame) -> DataFrame:
    """(step, tbl, n_written, n_dry_run, ok): rows each step left out of the snapshot, beside a dry run's counts."""
    rep = spark.read.schema(REPORT_SCHEMA).json(join_path(run_dir, "complete", "*")).dropDuplicates(["tbl"])
    written = rep.select(F.explode("by_step").alias("step", "n_written")).withColumn("step", F.col("step").cast("int"))
    n = F.coalesce("n_written", F.lit(0)).cast("bigint")
    return dry_run.join(written, "step", "left").select(
        F.col("step").cast("int"), "tbl", n.alias("n_written"), F.col("n").cast("bigint").alias("n_dry_run"), (n == F.col("n")).alias("ok"))


def snapshot_paths(spark: SparkSession, run_dir: str) -> dict[str, str]:
    """Table name -> path of each table in a completed run's snapshot."""
    rep = spark.read.schema(REPORT_SCHEMA).json(join_path(run_dir, "complete", "*"))
    return {r["tbl"]: r["path"] for r in rep.collect()}


def owner_purge_steps() -> tuple[Step, ...]:
    """The standard steps plus removing the owners of the flagged groups' collections."""
    return PURGE_STEPS + (OWNER_STEP,)
