"""Purges described as data: key sets, steps that delete or detach, and tables to retain.

A description names every table it is given, so nothing is kept or changed by oversight:

    Purge(keys=(Keys("gone", "customer", "c_custkey", where="c_mktsegment = 'TEST'"),),
          steps=(Change("orders", "o_custkey", "gone"), Change("customer", "c_custkey", "gone")),
          retain=("part",))

Key sets and conditions are evaluated on the input tables. Each key set is written
before any table and read back, so all tables follow the same keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from purgeflow.functions.keys import cast_key
from purgeflow.operators.keysets import KEY, KeySet, anti_join, semi_join
from purgeflow.operators.updates import mark_matches
from purgeflow.plans.spec import PURGE_STEPS
from purgeflow.session import new_run_dir
from purgeflow.sources.snapshot import input_files, refuse_overlap, write_and_read
from purgeflow.sources.tables import join_path, read_folder


@dataclass(frozen=True)
class Keys:
    """The distinct non-NULL values of ``column`` in ``table``; of a list, those of each element.

    ``where`` is an SQL condition on the rows; ``within`` is (column, earlier key set)
    that a row must match; ``without`` names an earlier key set whose keys are left out, ``also``
    one whose keys are added. ``text`` says that the keys are integers held as text; one in scope
    that isn't fails the purge. ``stored`` keys are fixed before any step runs; this matters only
    to a purge that runs step by step, where others are looked up at their step's turn.
    """

    name: str
    table: str
    column: str
    where: str | None = None
    within: tuple[str, str] | None = None
    without: str | None = None
    also: str | None = None
    text: bool = False
    stored: bool = False

    def uses(self) -> set[str]:
        """The earlier key sets that this one is made from."""
        return {n for n in (self.within and self.within[1], self.without, self.also) if n}


@dataclass(frozen=True)
class Change:
    """Delete the rows whose ``column`` is in key set ``keys``, or with ``detach`` set that column to NULL.

    ``where`` narrows the step to rows that satisfy an SQL condition. A row that one step
    deletes and another detaches is deleted.
    """

    table: str
    column: str
    keys: str
    where: str | None = None
    detach: bool = False


@dataclass(frozen=True)
class Purge:
    keys: tuple[Keys, ...]
    steps: tuple[Change, ...]
    retain: tuple[str, ...] = ()

    def check(self, tables: Mapping[str, DataFrame]) -> None:
        """Refuse a description that changes a retained table, leaves a table out or names unknown things."""
        changed, known = {s.table for s in self.steps}, set()
        if both := changed & set(self.retain):
            raise ValueError(f"steps change retained tables {sorted(both)}")
        if left := set(tables) ^ (changed | set(self.retain)):
            raise ValueError(f"tables {sorted(left)} are not both given and either changed or retained")
        for k in self.keys:
            if k.name in known or k.table not in tables:
                raise ValueError(f"key set {k.name!r} is repeated or reads an unknown table")
            if missing := k.uses() - known:
                raise ValueError(f"key set {k.name!r} uses {sorted(missing)} before they are defined")
            known.add(k.name)
        if missing := {s.keys for s in self.steps} - known:
            raise ValueError(f"steps use unknown key sets {sorted(missing)}")


def resolve_keys(tables: Mapping[str, DataFrame], purge: Purge, store: str, known: Mapping[str, KeySet] | None = None) -> dict[str, KeySet]:
    """Write every key set of the description once, in its order, and count it on the way. ``known`` sets stay as they are."""
    sets: dict[str, KeySet] = dict(known or {})
    for k in purge.keys:
        if k.name in sets:
            continue
        rows = tables[k.table].where(k.where) if k.where else tables[k.table]
        if k.within:
            rows = semi_join(rows, k.within[0], sets[k.within[1]])
        found = rows.select(F.col(k.column).alias(KEY))
        if isinstance(found.schema[KEY].dataType, T.ArrayType):
            found = found.select(F.explode(KEY).alias(KEY))
        if k.text:
            found = cast_key(write_and_read(found, join_path(store, f"{k.name}_as_text")), KEY)
        if k.also:
            found = found.union(sets[k.also].df)
        found = found.where(F.col(KEY).isNotNull()).distinct()
        if k.without:
            found = anti_join(found, KEY, sets[k.without])
        seen = Observation()
        stored = write_and_read(found, join_path(store, k.name), observe=(seen, F.count(F.lit(1)).alias("n")))
        sets[k.name] = KeySet(stored, int(seen.get["n"]))
    return sets


def mark_changes(df: DataFrame, steps: list[Change], sets: Mapping[str, KeySet]) -> DataFrame:
    """Add ``__removed`` and one ``__detach_<column>`` flag per detached column, never NULL."""
    pairs = list(dict.fromkeys((s.column, s.keys) for s in steps))
    marked = mark_matches(df, [(c, sets[k], f"__in{i}") for i, (c, k) in enumerate(pairs)])
    flags = {"__removed": F.lit(False)}
    for s in steps:
        name = f"__detach_{s.column}" if s.detach else "__removed"
        hit = F.col(f"__in{pairs.index((s.column, s.keys))}")
        hit = F.coalesce(hit & F.expr(s.where) if s.where else hit, F.lit(False))
        flags[name] = flags.get(name, F.lit(False)) | hit
    return marked.select(*df.columns, *[flag.alias(name) for name, flag in flags.items()])


def changed_rows(marked: DataFrame, steps: list[Change], columns: list[str]) -> DataFrame:
    """What is left of a table whose rows ``mark_changes`` marked: deleted rows gone, detached references NULL."""
    detached = {s.column for s in steps if s.detach}
    return marked.where(~F.col("__removed")).select(
        *[F.when(~F.col(f"__detach_{c}"), F.col(c)).alias(c) if c in detached else F.col(c) for c in columns])


def run_described_purge(tables: Mapping[str, DataFrame], purge: Purge, run_dir: str,
                        row_ids: Mapping[str, str]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write every table as it stands after the purge, and a log of changed rows beside them.

    Returns the written tables and the log (tbl, row_id, action), action being ``removed``
    or ``detached``; ``row_ids`` names each changed table's identity column. Rows with a NULL
    key match no step; repeated rows are each changed and each logged.
    """
    purge.check(tables)
    refuse_overlap(next(iter(tables.values())).sparkSession, run_dir, [f for df in tables.values() for f in input_files(df)])
    sets = resolve_keys(tables, purge, join_path(run_dir, "keys"))
    written, logs = {}, []
    for name, df in tables.items():
        dest = join_path(run_dir, "snapshot", name)
        steps = [s for s in purge.steps if s.table == name]
        if not steps:
            written[name] = write_and_read(df, dest)
            continue
        marked = mark_changes(df, steps, sets)
        detached = {s.column for s in steps if s.detach}
        written[name] = write_and_read(changed_rows(marked, steps, df.columns), dest)
        action = F.when(F.col("__removed"), "removed")
        for c in detached:
            action = action.when(F.col(f"__detach_{c}"), "detached")
        logs.append(marked.select(F.lit(name).alias("tbl"), F.col(row_ids[name]).cast("bigint").alias("row_id"),
                                  action.alias("action")).where(F.col("action").isNotNull()))
    log = logs[0]
    for more in logs[1:]:
        log = log.unionByName(more)
    return written, write_and_read(log, join_path(run_dir, "changed_rows"))


# The vendor purge. ``worklist`` is the resolved list as a table.
VENDOR_PURGE = Purge(
    keys=(
        Keys("vendors", "worklist", "covid", stored=True),
        Keys("mailing", "worklist", "mailingaddress_id", stored=True),
        Keys("designated", "worklist", "designatedaddress_id", stored=True),
        Keys("groups", "worklist", "covgid", where="covgtodelete", stored=True),
        Keys("collections", "vendor_group", "vendorownercollection_id", within=("id", "groups"), stored=True),
        Keys("owners", "vendor_owner", "id", within=("vendorownercollection_id", "collections")),
        Keys("owner_subjects", "monitor_subject", "id", within=("vendorowner_id", "owners"), stored=True),
        Keys("vendor_services", "worklist", "monitorservice_id", where="covgtodelete", stored=True),
        Keys("services", "monitor_service", "id", within=("monitorsubject_id", "owner_subjects"), also="vendor_services", stored=True),
        Keys("responses", "service_request", "logs.response_id", within=("monitorservice_id", "services")),
        Keys("blobs", "file_entity", "streamid", within=("id", "responses"), text=True),
    ),
    steps=tuple(Change(s.table, s.column, s.keyset) for s in PURGE_STEPS),
    retain=("worklist", "vendor_owner"),
)

# Customers without an order since 2001 go, with their unfinished orders and these orders'
# line items; finished orders stay for the books, without their customer.
INACTIVE_CUSTOMERS = Purge(
    keys=(
        Keys("active", "orders", "o_custkey", where="o_orderdate >= TIMESTAMP_NTZ '2001-01-01 00:00:00'"),
        Keys("inactive", "customer", "c_custkey", without="active"),
        Keys("unfinished", "orders", "o_orderkey", where="NOT (o_orderstatus <=> 'F')", within=("o_custkey", "inactive")),
    ),
    steps=(
        Change("lineitem", "l_orderkey", "unfinished"),
        Change("orders", "o_custkey", "inactive", where="NOT (o_orderstatus <=> 'F')"),
        Change("orders", "o_custkey", "inactive", where="o_orderstatus = 'F'", detach=True),
        Change("customer", "c_custkey", "inactive"),
    ),
    retain=("supplier", "part"),
)

INACTIVE_CUSTOMERS_SQL = """
WITH gone AS (SELECT c_custkey FROM customer c WHERE NOT EXISTS (
       SELECT 1 FROM orders WHERE o_custkey = c.c_custkey AND o_orderdate >= TIMESTAMP '2001-01-01')),
     hit AS (SELECT o_orderkey, o_orderstatus IS NOT DISTINCT FROM 'F' AS finished
             FROM orders WHERE o_custkey IN (SELECT c_custkey FROM gone))
SELECT 'customer' AS tbl, c_custkey AS row_id, 'removed' AS action FROM gone
UNION ALL SELECT 'orders', o_orderkey, CASE WHEN finished THEN 'detached' ELSE 'removed' END FROM hit
UNION ALL SELECT 'lineitem', l_orderkey, 'removed' FROM lineitem
          WHERE l_orderkey IN (SELECT o_orderkey FROM hit WHERE NOT finished)
"""


def purge_inactive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tbl, row_id, action) of every row that the purge of inactive customers removed or detached."""
    tables = read_folder(spark, tables_dir, ["customer", "orders", "lineitem", "supplier", "part"])
    ids = {"customer": "c_custkey", "orders": "o_orderkey", "lineitem": "l_orderkey"}
    return run_described_purge(tables, INACTIVE_CUSTOMERS, new_run_dir(spark, "inactive-customers"), ids)[1]
