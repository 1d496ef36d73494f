"""Shared helpers: run reference SQL in DuckDB and compare with Spark as bags."""

import datetime
import decimal
from collections import Counter

import duckdb

TABLES = ["purge_list", "client_vendor", "vendor_group", "vendor_owner", "monitor_subject", "monitor_service",
          "monitor_record", "service_request", "file_entity", "file_stream", "address", "compliance_event"]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck(tables_dir, inside=""):
    """The tables as views; ``inside`` is the pattern of files where each table is a folder."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet{inside}')")
    return con


def sql_rows(con, sql):
    res = con.execute(sql)
    return [tuple(norm(x) for x in r) for r in res.fetchall()], [d[0] for d in res.description]


def assert_same_bag(df, con, sql, ordered=False):
    got = rows_of(df)
    want, cols = sql_rows(con, sql)
    assert df.columns == cols
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, f"missing={list(missing)[:5]} extra={list(extra)[:5]}"
