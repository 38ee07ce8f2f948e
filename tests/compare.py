"""Order-free comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Row


def normal(value):
    """Turn nested rows, dicts and lists into hashable tuples."""
    if isinstance(value, Row):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, float):
        return round(value, 6)
    return value


def spark_rows(df) -> Counter:
    return Counter(normal(r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(normal(r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
