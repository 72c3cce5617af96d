"""Compare a Spark DataFrame with rows of reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "trade_pairs", "trade_ticks", "trade_archives", "wiki_lines", "int_blocks",
    "events", "documents", "lineitem",
]


class Result:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows


def duck(tables_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 6)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected: Result, ordered: bool = False, rel: float = 1e-9):
    cols = spark_df.columns
    assert cols == expected.columns, (cols, expected.columns)
    g = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    e = [tuple(_norm(v) for v in r) for r in expected.rows]
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    for i, (a, b) in enumerate(zip(g, e)):
        for x, y, name in zip(a, b, cols):
            assert _close(x, y, rel), f"row {i} column {name}: {x!r} != {y!r}\n{a}\n{b}"
