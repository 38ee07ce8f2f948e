"""Scans of the article stores and of raw dump files.

Scans declare their schema (never inferring it for typed work), so Catalyst reads only the
declared columns, nested fields included, and JSON numbers land in the right types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bibliolake.functions.json import parse_json_array_file, parse_json_record, typed_article, typed_array
from bibliolake.functions.text import drop_trailing_cr, is_blank_line
from bibliolake.schema import ARTICLE_COLUMNS, ARTICLE_SCHEMA, AUTHOR_IDS_SCHEMA
from bibliolake.session import written_once
from bibliolake.sources.json_arrays import array_pieces, joined_ends

FORMATS = ("parquet", "json")


def check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unknown store format {fmt!r}; expected one of {FORMATS}")
    return fmt


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet store with its stored schema."""
    return spark.read.parquet(path)


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines store, inferring the schema from the data.

    Inference types integers as bigint, so typed work should use :func:`scan_store` instead.
    """
    return spark.read.json(path)


def scan_store(spark: SparkSession, path: str, fmt: str, schema: T.StructType = ARTICLE_SCHEMA
               ) -> DataFrame:
    """Read only the declared fields of a Parquet or JSON Lines article store.

    On Parquet a declared nested field such as ``authors.id`` is the only column read. On JSON
    an unparsable line becomes a row of nulls (Spark's permissive mode), and no repair is done.
    """
    reader = spark.read.schema(schema)
    if check_format(fmt) == "parquet":
        return reader.parquet(path)
    return reader.json(path)


def scan_parquet_projected(spark: SparkSession, path: str, schema: T.StructType = AUTHOR_IDS_SCHEMA
                           ) -> DataFrame:
    """Parquet store with a declared (narrow) schema: by default ``id`` and ``authors[].id``."""
    return scan_store(spark, path, "parquet", schema)


def scan_json_projected(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines read with the article schema and no repair; a bad line is an all-null row.

    A line that is not one JSON object of the article types (a bracket, a comma-led record,
    cut-off text, a field of the wrong type, trailing text) gives a row of nulls rather than a
    partial row. Blank lines give no row; a carriage return before the line feed is ignored.
    Lines are parsed in parallel splits by the same strict parser as the dump ingest.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    text = drop_trailing_cr(F.col("value"))
    staged = lines.select(text.alias("_text")).where(~is_blank_line(F.col("_text"))).select(
        "_text", parse_json_record(F.col("_text")).alias("_raw")
    )
    article, ok = typed_article(F.col("_raw"))
    return staged.select(article.alias("_a"), ok.alias("_ok")).select(
        *[F.when(F.col("_ok"), F.col("_a").getField(c)).alias(c) for c in ARTICLE_COLUMNS]
    )


class BadJsonFileError(ValueError):
    """Raised by a fail-fast scan when a file is not a JSON array of article objects."""


def scan_json_array(spark: SparkSession, path: str, fail_fast: bool = False) -> DataFrame:
    """Files that each hold one JSON array: one row per element, ``file_name`` first.

    Files are read in parallel splits and cut into records, whatever their layout (see
    :mod:`bibliolake.sources.json_arrays`); only a single line must fit into one task. A file that is
    not a JSON array of objects of the article types (any syntax error or type mismatch) gives
    exactly one all-null row; with ``fail_fast`` the scan raises instead, naming a bad file.
    Spark's scans skip files without a single byte.

    Whether a file is good shows only when all of it is parsed, so the parsed records are written to
    the shared work folder before any is returned.
    """
    pieces = array_pieces(spark, path)
    whole = (F.col("n") > 0) & ~F.col("last")
    parsed = written_once(_parsed_array(pieces.select(
        "file_path", "file_name", "block", "n", F.lit(False).alias("only"), F.when(~whole, F.col("text")).alias("end"),
        F.when(whole, F.concat(F.lit("["), "text", F.lit("]"))).alias("text"))), "parsed-array-records")
    ends = parsed.where("end IS NOT NULL").select("file_path", "file_name", "block", "n", F.col("end").alias("text"))
    columns = ["file_path", "file_name", "good", "records"]
    every = parsed.where("end IS NULL").select(*columns).union(
        written_once(_parsed_array(joined_ends(ends)).select(*columns), "parsed-array-ends"))
    bad = every.where(~F.col("good")).select("file_path", "file_name").distinct()
    if fail_fast and (found := bad.limit(1).collect()):
        raise BadJsonFileError(f"not a JSON array of article objects: {found[0].file_name}")
    rows = every.join(bad, "file_path", "left_anti").select("file_name", F.explode("records").alias("_r")).select(
        "file_name", *[F.col("_r").getField(c).alias(c) for c in ARTICLE_COLUMNS])
    return rows.union(bad.select("file_name", *[
        F.lit(None).cast(f.dataType).alias(f.name) for f in ARTICLE_SCHEMA.fields]))


def _parsed_array(texts: DataFrame) -> DataFrame:
    """``texts (only, text)`` with the ``records`` of each array, and whether it is ``good``.

    An array cut out of a file must have an element: there was a comma beside it.
    """
    raw = texts.withColumn("_raw", parse_json_array_file(F.col("text")))
    records, ok = typed_array(F.col("_raw"))
    return raw.select(*texts.columns, records.alias("records"), ok.alias("_ok")).withColumn(
        "good", F.coalesce(F.col("_ok") & (F.col("only") | (F.size("records") > 0)), F.lit(False))).drop("_ok", "text")


def with_file_position(raw: DataFrame) -> DataFrame:
    """Add the hidden columns :func:`number_lines` needs to a text scan (batch or stream):
    ``_file_path``, ``_block_start`` (the split's first byte) and ``file_name``."""
    return raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block_start"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` (1-based, per file) to lines of a text scan, in parallel splits.

    ``lines`` comes from :func:`with_file_position` with no shuffle in between, so each task
    still reads its splits in order. Within a split, a line's position is its offset from the
    split's first row id; across splits, a small table with one row per split gives each
    split's first line number by a running sum, and is joined back on the split. No task ever
    holds a whole file. The split table has one row per split, so it is broadcast and the text
    itself is never shuffled.
    """
    pos = lines.withColumn("_pos", F.monotonically_increasing_id())
    splits = pos.groupBy("_file_path", "_block_start").agg(
        F.min("_pos").alias("_first_pos"), F.count(F.lit(1)).alias("_n_lines")
    )
    earlier = Window.partitionBy("_file_path").orderBy("_block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.select(
        "_file_path", "_block_start", "_first_pos",
        F.coalesce(F.sum("_n_lines").over(earlier), F.lit(0)).alias("_lines_before"),
    )
    numbered = pos.join(F.broadcast(splits), ["_file_path", "_block_start"])
    line_no = (F.col("_lines_before") + (F.col("_pos") - F.col("_first_pos")) + 1).cast("int")
    out = [c for c in lines.columns if not c.startswith("_")]
    return numbered.select(*out, line_no.alias("line_no"))


def scan_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw dump files as UTF-8 lines, in parallel splits, with each line's number.

    Returns ``file_name, line_no, value`` with the line ending (LF or CRLF) removed. A file is
    split across tasks; see :func:`number_lines` for how line numbers are found.
    """
    raw = with_file_position(spark.read.option("lineSep", "\n").text(path))
    numbered = number_lines(raw)
    return numbered.select("file_name", "line_no", drop_trailing_cr(F.col("value")).alias("value"))


# Reference SQL (DuckDB) over tables ``articles`` and ``dump_lines``.
SCAN_PARQUET_SQL = "SELECT * FROM articles"

SCAN_PARQUET_PROJECTED_SQL = """
SELECT id, list_transform(authors, lambda a: CASE WHEN a IS NULL THEN NULL
                                        ELSE struct_pack(id := a.id) END) AS authors
FROM articles
"""

# Raw dump files hold the lines as delivered; a read drops the line ending, CR included.
SCAN_DUMP_LINES_SQL = r"""
SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS value FROM dump_lines
"""
