"""Compare a Spark result with DuckDB SQL over the same raw Parquet tables."""

import datetime
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, base_dir: str, sql: str, ordered: bool = False):
    got_rows = [tuple(r) for r in spark_df.collect()]
    want_rows = duckdb_rows(base_dir, sql)
    if ordered:
        assert [tuple(norm_value(v) for v in r) for r in got_rows] == \
               [tuple(norm_value(v) for v in r) for r in want_rows]
    got, want = norm_rows(got_rows), norm_rows(want_rows)
    if got != want:
        got_set, want_set = set(got), set(want)
        extra = sorted(got_set - want_set, key=repr)[:5]
        missing = sorted(want_set - got_set, key=repr)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}")
