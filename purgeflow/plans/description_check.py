"""Checking a purge description before it runs: steps that can't match, lookups that come too late, dependants left behind.

The check runs nothing and changes no table. It reads the tables to say how many rows each finding concerns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purgeflow.functions.keys import parse_bigint_text
from purgeflow.operators.keysets import KeySet
from purgeflow.plans.audit import REFERENCES, Reference
from purgeflow.plans.context import open_purge
from purgeflow.plans.described import VENDOR_PURGE, Change, Purge, changed_rows, mark_changes, resolve_keys
from purgeflow.session import new_run_dir
from purgeflow.sources.snapshot import write_and_read
from purgeflow.sources.tables import PURGE_TABLES, join_path

FINDING = "kind string, step int, via string, n bigint"


def looked_up(purge: Purge, name: str) -> dict[str, str]:
    """The key sets to find again at a step's turn for key set ``name``, each with the table it reads; stored ones end the search."""
    keys = {k.name: k for k in purge.keys}
    found, todo = {}, [name]
    while todo:
        k = keys[todo.pop()]
        if not k.stored and k.name not in found:
            found[k.name] = k.table
            todo.extend(k.uses())
    return found


def _marked(df: DataFrame, steps: Sequence[Change], sets: Mapping[str, KeySet], flag: str) -> DataFrame:
    """Add whether any of the steps matches a row."""
    return mark_changes(df, [replace(s, detach=False) for s in steps], sets).withColumnRenamed("__removed", flag)


def _remaining(df: DataFrame, steps: list[Change], sets: Mapping[str, KeySet]) -> DataFrame:
    return changed_rows(mark_changes(df, steps, sets), steps, df.columns) if steps else df


def _finding(rows: DataFrame, kind: str, step: int, via: str) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(kind).alias("kind"), F.lit(step).alias("step"), F.lit(via).alias("via"), "n")


def _order_findings(tables: Mapping[str, DataFrame], purge: Purge, sets: dict[str, KeySet], work_dir: str) -> list[DataFrame]:
    """Findings of a purge that runs step by step: repeated steps, and keys looked up in tables that have lost rows."""
    done: list[Change] = []   # earlier steps, with the keys they had at their turn
    found = []
    for number, step in enumerate(purge.steps, 1):
        lookups = looked_up(purge, step.keys)
        stale = sorted(set(lookups.values()) & {s.table for s in done if not s.detach})
        now = step
        if stale:
            current = {t: _remaining(tables[t], [s for s in done if s.table == t], sets) for t in set(lookups.values())}
            again = replace(purge, keys=tuple(k for k in purge.keys if k.name in lookups))
            known = {n: ks for n, ks in sets.items() if n not in lookups}
            now = replace(step, keys=f"{step.keys} at step {number}")
            sets[now.keys] = resolve_keys(current, again, join_path(work_dir, f"step-{number}"), known)[step.keys]
        repeated = step in purge.steps[:number - 1]
        if stale or repeated:
            rows = _marked(tables[step.table], [step], sets, "__on_input")
            rows = _marked(rows, [now], sets, "__at_turn")
            rows = _marked(rows, [s for s in done if s.table == step.table and (not s.detach or s.column == step.column)], sets, "__gone")
            still = F.col("__at_turn") & ~F.col("__gone")
            if repeated:
                found.append(_finding(rows.where(still), "repeat", number, f"{step.table}.{step.column}"))
            found += [_finding(rows.where(F.col("__on_input") & ~still), "stale_lookup", number, t) for t in stale]
        done.append(now)
    return found


def _values(ref: Reference) -> Column:
    """The distinct values of a reference in one row, as an array."""
    col = F.col(ref.column)
    return F.array_distinct(col) if ref.kind == "array" else F.array(parse_bigint_text(col) if ref.kind == "text" else col.cast("bigint"))


def _left_behind(tables: Mapping[str, DataFrame], purge: Purge, sets: Mapping[str, KeySet], references: Sequence[Reference],
                 work_dir: str) -> list[DataFrame]:
    """Per step and reference, the rows that stay and refer to rows whose first matching step is this one."""
    removed = {}
    for t in {r.target for r in references}:
        key = {r.target_col for r in references if r.target == t}
        steps = [(n, s) for n, s in enumerate(purge.steps, 1) if s.table == t and not s.detach and s not in purge.steps[:n - 1]]
        if steps:
            rows = tables[t].select(*key.union(*({s.column} for _, s in steps))) if not any(s.where for _, s in steps) else tables[t]
            for n, s in steps:
                rows = _marked(rows, [s], sets, f"__step{n}")
            first = F.coalesce(*[F.when(F.col(f"__step{n}"), F.lit(n)) for n, _ in steps])
            removed[t] = write_and_read(rows.select(*key, first.alias("__step")).where("__step IS NOT NULL"), join_path(work_dir, "removed", t))
    found = []
    for ref in references:
        if ref.target in removed and ref.table in tables:
            kept = _remaining(tables[ref.table], [s for s in purge.steps if s.table == ref.table], sets)
            # Rows with the same values count together, so a value that very many rows share is joined once.
            values = kept.select(_values(ref).alias("values")).groupBy("values").agg(F.count(F.lit(1)).alias("rows"))
            hit = values.select("*", F.explode("values").alias("value")).join(
                removed[ref.target], F.col("value") == F.col(ref.target_col)).select("values", "rows", "__step").distinct()
            found.append(hit.groupBy("__step").agg(F.sum("rows").alias("n")).select(
                F.lit("left_behind").alias("kind"), F.col("__step").alias("step"), F.lit(f"{ref.table}.{ref.column}").alias("via"), "n"))
    return found


def check_description(tables: Mapping[str, DataFrame], purge: Purge, references: Sequence[Reference], work_dir: str) -> DataFrame:
    """(kind, step, via, n): what to look at before running ``purge`` on ``tables``; steps count from 1.

    - ``repeat``: an earlier step is the same; n rows are left for this one.
    - ``stale_lookup``: run step by step, the keys are looked up in table ``via`` after an earlier step deleted
      from it; n rows match on the input but no longer at the step's turn.
    - ``left_behind``: n rows stay and refer, by column ``via``, to rows that this step removes first.

    References may form cycles. Repeated rows count each time, NULL references lead nowhere.
    """
    purge.check(tables)
    sets = resolve_keys(tables, purge, join_path(work_dir, "keys"))
    found = _left_behind(tables, purge, sets, references, work_dir) + _order_findings(tables, purge, sets, work_dir)
    empty = next(iter(tables.values())).sparkSession.createDataFrame([], FINDING)
    return write_and_read(reduce(DataFrame.union, found, empty), join_path(work_dir, "findings"))


def check_vendor_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings in the vendor purge's own description."""
    p = open_purge(spark, tables_dir, PURGE_TABLES)
    run = new_run_dir(spark, "description-check")
    worklist = write_and_read(p.worklist, join_path(run, "worklist"))
    return check_description({**p.tables, "worklist": worklist}, VENDOR_PURGE, REFERENCES, run)
