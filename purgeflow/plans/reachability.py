"""Following references in both directions, to spare what is still needed and to find what nothing leads to.

``spread`` starts from some rows and adds the rows that they refer to or that belong to
them, round after round. A round follows only the rows that the last one added; it is
written and read back, so plans stay short and a lost executor repeats one round.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purgeflow.operators.keysets import anti_join, semi_join
from purgeflow.operators.updates import mark_matches
from purgeflow.plans.audit import REFERENCES, Reference, reference_values
from purgeflow.plans.cascade import STEP_COL, annotate_steps, cascade_purge, row_ids, sequential_purge, steps_of
from purgeflow.plans.cascade_jobs import frozen_purge
from purgeflow.plans.closure import anti_join_pair, reference_columns
from purgeflow.plans.scope import PurgeScope
from purgeflow.plans.spec import PURGE_STEPS, ROW_ID, SNAPSHOT_TABLES
from purgeflow.session import new_run_dir
from purgeflow.sources.snapshot import write_and_read, write_together
from purgeflow.sources.tables import join_path

# Rows that belong to what they refer to: they are of use as long as that is there.
PARTS_OF_SERVICES_AND_GROUPS = tuple(r for r in REFERENCES if r.target in ("monitor_service", "vendor_group")
                                     and r.table in ("monitor_record", "service_request", "compliance_event"))
PARTS = PARTS_OF_SERVICES_AND_GROUPS + tuple(r for r in REFERENCES if r.table in ("monitor_subject", "monitor_service"))
ROOTS = ("client_vendor", "vendor_group", "vendor_owner")
# Rows of the largest tables: nothing refers to them and they refer to one row, so they are of use exactly if that is.
END_TABLES = ("monitor_record", "compliance_event")
ENDS = tuple(r for r in PARTS if r.table in END_TABLES)
# What a search from all roots follows: other references lead from ENDS or to a root.
INNER_REFERENCES = tuple(r for r in REFERENCES if r.table not in END_TABLES and r.target not in ROOTS)
INNER_PARTS = tuple(r for r in PARTS if r not in ENDS)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _ids(rows: DataFrame, table: str) -> DataFrame:
    return rows.where(F.col("tbl") == table).select(F.col("row_id").alias("k"))


def _named(table: str, ids: DataFrame) -> DataFrame:
    return ids.select(F.lit(table).alias("tbl"), F.col(ids.columns[0]).cast("bigint").alias("row_id"))


def spread(rows: Mapping[str, DataFrame], start: DataFrame, work_dir: str, needed: Sequence[Reference] = REFERENCES,
           parts: Sequence[Reference] = ()) -> DataFrame:
    """All rows among ``rows`` that ``start`` (tbl, row_id) leads to, itself included; each once.

    A row leads to those it refers to by a ``needed`` reference, and to those that refer to it
    by a ``parts`` reference. NULL references and those to rows that aren't there lead nowhere;
    references may form cycles.
    """
    last = write_and_read(start.select("tbl", "row_id").distinct(), join_path(work_dir, "round=0"))
    reached = last
    for number in count(1):   # every round adds a row, so this ends
        fresh = {r["tbl"] for r in last.select("tbl").distinct().collect()}
        found = []
        for ref in needed:
            if ref.table in fresh and ref.target in rows:
                values = reference_values(semi_join(rows[ref.table], ROW_ID[ref.table], _ids(last, ref.table)), ref)
                found.append(_named(ref.target, semi_join(rows[ref.target].select(ref.target_col), ref.target_col, values, "ref_id")))
        for ref in parts:
            if ref.target in fresh and ref.table in rows:
                found.append(_named(ref.table, semi_join(reference_values(rows[ref.table], ref), "ref_id", _ids(last, ref.target))))
        if not found:
            return reached
        new = anti_join_pair(_union(found).distinct(), reached)
        last = write_and_read(new, join_path(work_dir, f"round={number}"))
        if last.isEmpty():
            return reached
        reached = reached.unionByName(last)


# Sparing what kept rows need --------------------------------------------------------


def _may_refer_to_removed(ref: Reference) -> bool:
    """Whether a row can survive the purge and still refer to a removed row.

    It can't if its own steps remove it by the same keys in the same reference.
    """
    own = {(s.column, s.keyset) for s in steps_of(PURGE_STEPS, ref.table)}
    return any((ref.column, s.keyset) not in own for s in steps_of(PURGE_STEPS, ref.target))


def spare_referenced(tables: Mapping[str, DataFrame], scope: PurgeScope, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """(removed, spared): what the purge would remove, with references only, and what of it must stay.

    A removed row is spared if a kept or spared row refers to it, or if it is a record or request
    of a spared service or an event of a spared group. Both results are (tbl, row_id); repeated
    rows are repeated in ``removed`` only.
    """
    removed = write_together({
        t: annotate_steps(tables[t].select(*reference_columns(t)), t, scope).where(F.col(STEP_COL).isNotNull()).drop(STEP_COL)
        for t in SNAPSHOT_TABLES if steps_of(PURGE_STEPS, t)}, join_path(work_dir, "removed"))
    kept = cascade_purge(tables, scope)
    needed = [_named(ref.target, semi_join(removed[ref.target].select(ref.target_col), ref.target_col,
                                           reference_values(kept[ref.table], ref), "ref_id"))
              for ref in REFERENCES if _may_refer_to_removed(ref)]
    spared = spread(removed, _union(needed), join_path(work_dir, "spared"), parts=PARTS_OF_SERVICES_AND_GROUPS)
    return row_ids(removed, removed), spared


def write_sparing_snapshot(tables: Mapping[str, DataFrame], scope: PurgeScope, spared: DataFrame, dest: str) -> dict[str, DataFrame]:
    """Every table without its removed rows but with the spared ones, all columns unchanged, in a new folder each."""
    def staying(t: str) -> DataFrame:
        marked = mark_matches(annotate_steps(tables[t], t, scope), [(ROW_ID[t], _ids(spared, t), "__spared")])
        return marked.where(F.col(STEP_COL).isNull() | F.col("__spared")).select(*tables[t].columns)

    return write_together({t: staying(t) if steps_of(PURGE_STEPS, t) else tables[t] for t in SNAPSHOT_TABLES}, dest)


def purge_sparing_referenced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tbl, row_id, spared) of every row the purge would remove; the snapshot it writes keeps the spared ones."""
    p = frozen_purge(spark, tables_dir, "sparing")
    run = new_run_dir(spark, "sparing")
    removed, spared = spare_referenced(p.tables, p.scope, run)
    write_sparing_snapshot(p.tables, p.scope, spared, join_path(run, "snapshot"))
    return _marked(removed, spared, "spared")


def _marked(rows: DataFrame, among: DataFrame, name: str) -> DataFrame:
    """Add whether each (tbl, row_id) is in ``among``, which holds each once."""
    return rows.join(among.withColumn(name, F.lit(True)), ["tbl", "row_id"], "left") \
        .select("tbl", "row_id", F.coalesce(name, F.lit(False)).alias(name))


# Rows that nothing leads to ---------------------------------------------------------


def reachable(tables: Mapping[str, DataFrame], work_dir: str) -> DataFrame:
    """(tbl, row_id) of every row that a vendor, group or owner leads to, those included, but none of ``ENDS``."""
    return spread(tables, row_ids(tables, ROOTS), work_dir, INNER_REFERENCES, INNER_PARTS)


def reachable_only_before(before: Mapping[str, DataFrame], reached: DataFrame, work_dir: str) -> DataFrame:
    """What ``reachable`` finds in ``before`` beyond ``reached``, all that it finds in some of these rows.

    The search goes on from there among the other rows, usually few.
    """
    names = [t for t in before if t not in END_TABLES]
    rest = write_together({t: anti_join(before[t], ROW_ID[t], _ids(reached, t)) for t in names}, join_path(work_dir, "rest"))
    start = [row_ids(rest, ROOTS)]
    for ref in INNER_REFERENCES:
        values = semi_join(reference_values(before[ref.table], ref), "ref_id", rest[ref.target], ref.target_col)
        start.append(_named(ref.target, anti_join(values.where("row_id IS NOT NULL"), "row_id", rest[ref.table], ROW_ID[ref.table]).select("ref_id")))
    for ref in INNER_PARTS:
        start.append(_named(ref.table, semi_join(reference_values(rest[ref.table], ref), "ref_id", _ids(reached, ref.target))))
    return spread(rest, _union(start), work_dir, INNER_REFERENCES, INNER_PARTS)


def unreachable_after(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], work_dir: str) -> DataFrame:
    """(tbl, row_id, stranded) of the rows of ``after`` that nothing leads to; ``stranded`` if something did ``before``.

    ``after`` holds rows of ``before`` only. Repeated rows appear each time.
    """
    reached = reachable(after, join_path(work_dir, "after"))
    # Each row comes with the one that decides whether it is reached: itself or, for ENDS, the row it refers to.
    inner = anti_join_pair(row_ids(after, [t for t in after if t not in ROOTS and t not in END_TABLES]), reached)
    lost = [inner.select("tbl", "row_id", F.col("tbl").alias("by_tbl"), F.col("row_id").alias("by_id"))]
    for ref in ENDS:
        rows = after[ref.table].select(
            F.lit(ref.table).alias("tbl"), F.col(ROW_ID[ref.table]).cast("bigint").alias("row_id"),
            F.lit(ref.target).alias("by_tbl"), F.col(ref.column).cast("bigint").alias("by_id"))
        lost.append(anti_join(rows, "by_id", _ids(reached, ref.target)))
    found = write_and_read(_union(lost), join_path(work_dir, "lost"))
    earlier = reachable_only_before(before, reached, join_path(work_dir, "before")) \
        .select(F.col("tbl").alias("by_tbl"), F.col("row_id").alias("by_id"), F.lit(True).alias("stranded"))
    return found.join(earlier, ["by_tbl", "by_id"], "left").select("tbl", "row_id", F.coalesce("stranded", F.lit(False)).alias("stranded"))


def unreachable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that no remaining vendor, group or owner leads to after the purge in script order, blobs left behind included."""
    p = frozen_purge(spark, tables_dir, "unreachable")
    run = new_run_dir(spark, "unreachable")
    before = {t: p.tables[t].select(*reference_columns(t)) for t in SNAPSHOT_TABLES}
    after = write_together({t: df.select(*reference_columns(t)) for t, df in sequential_purge(p.tables, p.scope).items()}, join_path(run, "remaining"))
    return unreachable_after(before, after, run)
