"""Input tables of a purge.

A *snapshot* is a mapping from table name to the path of its Parquet data.
Input folders hold one ``<name>.parquet`` per table; snapshots written by a
purge run are described by their manifest (see ``sources.snapshot``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The tables a vendor purge reads. purge_list is the received list as a table;
# vendor_owner is read but never changed.
PURGE_TABLES = (
    "client_vendor", "vendor_group", "vendor_owner", "monitor_subject",
    "monitor_service", "monitor_record", "service_request", "file_entity",
    "file_stream", "address", "compliance_event",
)
LIST_TABLE = "purge_list"


def join_path(base: str, *parts: str) -> str:
    """Join path segments with '/', keeping URI schemes intact."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def folder_paths(base_dir: str, names: Iterable[str] = PURGE_TABLES + (LIST_TABLE,)) -> dict[str, str]:
    """Paths of tables stored as ``<base_dir>/<name>.parquet``."""
    return {name: join_path(base_dir, f"{name}.parquet") for name in names}


def read_tables(spark: SparkSession, paths: Mapping[str, str],
                names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Read each named table lazily; nothing is scanned until a job runs."""
    wanted = list(names) if names is not None else list(paths)
    return {name: spark.read.parquet(paths[name]) for name in wanted}


def read_folder(spark: SparkSession, base_dir: str,
                names: Iterable[str] = PURGE_TABLES + (LIST_TABLE,)) -> dict[str, DataFrame]:
    """Read the tables of an input folder."""
    names = list(names)
    return read_tables(spark, folder_paths(base_dir, names), names)


def scan_project(df: DataFrame, columns: Iterable[str | tuple[str, str]]) -> DataFrame:
    """Keep plain columns, optionally renamed: ``"id"`` or ``("vendorgroup_id", "covgid")``.

    Only the kept columns reach the Parquet reader's schema.
    """
    cols: list[Column] = []
    for item in columns:
        if isinstance(item, tuple):
            source, alias = item
            cols.append(F.col(source).alias(alias))
        else:
            cols.append(F.col(item))
    return df.select(*cols)
