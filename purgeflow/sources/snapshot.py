"""Writing purged tables as a new snapshot.

Parquet tables cannot be updated in place, so a purge writes every table to a
new location and never touches its input: overwriting a path that is being
read would leave it empty. Writers here refuse any destination that overlaps
an input, and never delete anything.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class OverlappingDestinationError(ValueError):
    """The destination lies inside an input, or contains one."""


def _parts(path: str) -> tuple[str, str, str]:
    """Scheme, host and normal path; scheme and host are empty where the path leaves them to the session."""
    url = urlsplit(path.replace("#", "%23").replace("?", "%3F"))
    return url.scheme.lower(), url.netloc.lower(), posixpath.normpath("/" + url.path.lstrip("/")).rstrip("/")


def overlaps(a: str, b: str) -> bool:
    """True when one path equals or contains the other.

    A path without scheme or host may lie in any file system, so only its place counts.
    """
    (scheme_a, host_a, na), (scheme_b, host_b, nb) = _parts(a), _parts(b)
    if scheme_a and scheme_b and (scheme_a != scheme_b or (host_a and host_b and host_a != host_b)):
        return False
    return na == nb or na.startswith(nb + "/") or nb.startswith(na + "/")


def absolute_path(spark: SparkSession, path: str) -> str:
    """The path with scheme and full folder, as the session's file system reads it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()


def input_files(df: DataFrame) -> list[str]:
    """The files a DataFrame reads, by the names that a reader takes (Spark lists them URL-encoded)."""
    return [unquote(f) for f in df.inputFiles()]


def refuse_overlap(spark: SparkSession, dest: str, inputs: Iterable[str]) -> None:
    """Fail if ``dest`` equals, contains or lies in one of the ``inputs``, however the paths are written."""
    dest = absolute_path(spark, dest)
    for src in inputs:
        if overlaps(dest, absolute_path(spark, src)):
            raise OverlappingDestinationError(f"destination {dest!r} overlaps input {src!r}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path (or glob) exists, asked through the data source API; no job runs."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise


def is_committed(spark: SparkSession, path: str) -> bool:
    """A folder written by a Spark job that committed (its ``_SUCCESS`` mark exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def new_attempt_id() -> str:
    return uuid.uuid4().hex[:12]


def snapshot_write(df: DataFrame, dest: str, partition_by: Sequence[str] = (),
                   extra_inputs: Iterable[str] = ()) -> DataFrame:
    """Write ``df`` to a folder that must not exist yet and read it back.

    The destination may not overlap any file ``df`` reads. Column names, types
    and values, NULLs included, come back unchanged.
    """
    files = input_files(df)
    folders = {f.rsplit("/", 1)[0] for f in files}
    refuse_overlap(df.sparkSession, dest, [*sorted(folders), *extra_inputs])
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(dest)
    back = df.sparkSession.read.schema(df.schema).parquet(dest)
    if partition_by:
        back = back.select(*df.columns)
    return back


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = (), observe=None) -> DataFrame:
    """Write ``df`` to a new folder and read it back with its own schema.

    Reading with the known schema also works when the write produced no data
    file (an empty result), where schema inference would fail.
    """
    writer = (df.observe(*observe) if observe else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns) if partition_by else back


def write_together(tables: Mapping[str, DataFrame], dest: str, at_once: int = 8) -> dict[str, DataFrame]:
    """Write each table to a new folder under ``dest``, several at a time, and read them back."""
    with ThreadPoolExecutor(at_once) as pool:
        return dict(zip(tables, pool.map(lambda t: write_and_read(tables[t], f"{dest.rstrip('/')}/{t}"), tables)))
