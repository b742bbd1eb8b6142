"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 2):.2f}"))
        else:
            key.append((2, str(v)))
    return key


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns) -> None:
    """Same multiset of rows, floats equal up to rounding noise."""
    left = sorted(([_norm(v) for v in r] for r in spark_rows), key=_sort_key)
    right = sorted(([_norm(v) for v in r] for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        bad = [c for c, x, y in zip(columns, a, b) if not _same(x, y)]
        assert not bad, f"row {i} differs in {bad}: spark {a} vs sql {b}"


def compare_with_sql(df, con, sql: str) -> None:
    """Run ``sql`` on DuckDB and compare its rows with ``df`` column by column."""
    columns = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    rel = con.sql(sql)
    duck_cols = rel.columns
    missing = [c for c in columns if c not in duck_cols]
    assert not missing, f"sql lacks columns {missing}"
    quoted = ", ".join(f'"{c}"' for c in columns)
    duck_rows = con.execute(f"SELECT {quoted} FROM ({sql})").fetchall()
    assert_same_rows(spark_rows, duck_rows, columns)
