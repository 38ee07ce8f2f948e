"""Sinks: Parquet and JSON Lines article stores and plain text exports.

Every sink writes in parallel, one file per task, and takes the save mode as a parameter
(``append`` by default, so a rerun adds the rows again). JSON is always UTF-8; null fields are
left out of each object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAVE_MODES = ("append", "overwrite", "error", "errorifexists", "ignore")


def _mode(mode: str) -> str:
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    return mode


def write_parquet(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append (or write with ``mode``) rows to a Parquet folder."""
    w = df.write.mode(_mode(mode))
    w.parquet(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows as UTF-8 JSON Lines, one object per line."""
    df.write.mode(_mode(mode)).option("encoding", "UTF-8").json(path)


def write_text(df: DataFrame, column: str, path: str, mode: str = "append") -> None:
    """Write one string column as UTF-8 text, one value per line."""
    df.select(F.col(column).alias("value")).write.mode(_mode(mode)).text(path)


# Reference SQL (DuckDB) over a table ``articles``: a store appended to twice, read back.
TWICE_APPENDED_SQL = "SELECT * FROM articles UNION ALL SELECT * FROM articles"
