"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

from decimal import Decimal

import duckdb

TABLES = ["observations", "model_scores", "score_requests", "reply_log", "label_dicts", "route_fields"]


def duck(data_dir: str, sql: str, views: bool = False) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with the tables registered as Parquet views, or loaded as tables."""
    con = duckdb.connect()
    kind = "VIEW" if views else "TABLE"
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE {kind} {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return "NULL"
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return f"{v:.{digits}g}"
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(str(_norm(x, digits)) for x in v) + "]"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return str(v)


def rows_of(rows, digits: int) -> list[tuple]:
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 9, views: bool = False) -> None:
    """The Spark result and the SQL result hold the same rows (order ignored, floats
    compared to ``digits`` significant digits)."""
    got = [tuple(r) for r in spark_df.collect()]
    cols, want = duck(data_dir, sql, views)
    assert list(spark_df.columns) == cols, (list(spark_df.columns), cols)
    g, w = rows_of(got, digits), rows_of(want, digits)
    assert len(g) == len(w), (len(g), len(w))
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, diff[:5]
