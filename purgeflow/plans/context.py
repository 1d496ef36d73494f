"""Opening a purge over a folder of input tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from purgeflow.plans.scope import PurgeScope
from purgeflow.plans.spec import DEFAULT_SPEC, PurgeSpec
from purgeflow.plans.worklist import build_worklist
from purgeflow.sources.tables import LIST_TABLE, PURGE_TABLES, read_folder


@dataclass
class OpenPurge:
    tables: dict[str, DataFrame]
    worklist: DataFrame
    scope: PurgeScope


def open_purge(spark: SparkSession, tables_dir: str, names: Iterable[str] = PURGE_TABLES,
               spec: PurgeSpec = DEFAULT_SPEC, store: str | None = None,
               purge_list: DataFrame | None = None) -> OpenPurge:
    """Tables, worklist and (lazy or stored) key sets of the purge driven by ``purge_list``."""
    wanted = list(dict.fromkeys(list(names) + ["client_vendor", "vendor_group"]))
    tables = read_folder(spark, tables_dir, wanted)
    if purge_list is None:
        purge_list = read_folder(spark, tables_dir, [LIST_TABLE])[LIST_TABLE]
    worklist = build_worklist(purge_list, tables, spec)
    scope = PurgeScope(tables, worklist, store)
    return OpenPurge(tables, scope.worklist, scope)
