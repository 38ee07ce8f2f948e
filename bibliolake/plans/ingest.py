"""Ingest of raw JSON-array dumps, one record per line, as one parallel map stage.

A dump file is a JSON array written one record per line: ``[`` and ``]`` on their own lines,
the first record bare and every later one led by a comma. Each line is repaired on its own:

1. one trailing carriage return is dropped;
2. bracket lines (exactly ``[`` or ``]``, before any comma is stripped) and blank lines are
   skipped;
3. every leading comma is removed;
4. the rest is accepted if it parses as one JSON object whose known fields have the article
   types, else rejected. Unknown fields are dropped, missing ones are null.

No line depends on another, so the work is one map stage over the input splits with no
shuffle.
Frame, blank, accepted and rejected lines partition the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliolake.functions.json import article_fields, parse_json_record, typed_article
from bibliolake.functions.text import (
    drop_trailing_cr,
    is_blank_line,
    is_frame_line,
    mask_non_ascii,
    strip_leading_commas,
)
from bibliolake.operators.authors import dedupe_authors
from bibliolake.operators.reshape import article_author_edges, normalize_article
from bibliolake.schema import ARTICLE_COLUMNS, ARTICLE_SCHEMA
from bibliolake.session import written_once
from bibliolake.sources.sinks import write_jsonl, write_parquet

FRAME, BLANK, ACCEPTED, REJECTED = "frame", "blank", "accepted", "rejected"


class RejectedLinesError(RuntimeError):
    """Raised in fail-fast mode when a dump holds a line that is not a valid record."""


def drop_frame_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are exactly ``[`` or ``]`` (after one trailing CR); other rows as stored."""
    return lines.where(~is_frame_line(drop_trailing_cr(F.col("value"))))


def _typed_lines(lines: DataFrame, lenient: bool, mask: bool) -> DataFrame:
    """Lines with ``_kind`` (frame, blank or null), ``_article`` and ``_ok``.

    The raw parse gets a projection of its own, referenced whole by the next one, so each line
    is parsed once rather than once per extracted field.
    """
    raw = F.col("value")
    text = drop_trailing_cr(mask_non_ascii(raw) if mask else raw)
    body = strip_leading_commas(text)
    kind = F.when(is_frame_line(text), F.lit(FRAME)).when(is_blank_line(text), F.lit(BLANK))
    staged = lines.select(
        *lines.columns, kind.alias("_kind"), parse_json_record(body, lenient=lenient).alias("_raw"),
    )
    article, ok = typed_article(F.col("_raw"), lenient=lenient)
    return staged.select(*lines.columns, "_kind", article.alias("_article"), ok.alias("_ok"))


def _kind_col() -> Column:
    return F.coalesce(
        F.col("_kind"), F.when(F.col("_ok"), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    )


def classify_lines(lines: DataFrame, lenient: bool = False, mask: bool = False) -> DataFrame:
    """Add ``kind`` (frame, blank, accepted, rejected) and the parsed article columns.

    Article columns are null unless the line is accepted. With ``lenient``, integer fields
    written as quoted digits or whole-valued decimals are coerced instead of rejected. With
    ``mask``, each raw non-ASCII character becomes ``?`` first (``\\uXXXX`` escapes are ASCII
    text, so the characters they encode still decode).
    """
    typed = _typed_lines(lines, lenient, mask)
    accepted = F.col("_kind").isNull() & F.col("_ok")
    return typed.select(
        *lines.columns, _kind_col().alias("kind"), *article_fields(F.col("_article"), accepted)
    )


def _keep_where(typed: DataFrame, condition: Column, row: Column, keep: list[str]) -> DataFrame:
    """Rows of ``typed`` meeting ``condition``, as the fields of ``row``.

    Selection is an explode of a one-element list that is null where the condition fails,
    rather than a filter: Catalyst would push a filter on the parse result below the parse and
    inline the parse into it, parsing every line again.
    """
    picked = typed.select(*keep, F.explode(F.when(condition, F.array(row))).alias("_row"))
    return picked.select(*keep, "_row.*")


def accepted_articles(lines: DataFrame, lenient: bool = False, mask: bool = False,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Article rows of the accepted lines, in the article columns (plus any ``keep`` columns)."""
    typed = _typed_lines(lines, lenient, mask)
    accepted = F.col("_kind").isNull() & F.col("_ok")
    return _keep_where(typed, accepted, F.col("_article"), list(keep))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The lines that are neither frame, blank nor a valid record, with their columns as stored."""
    typed = _typed_lines(lines, lenient=False, mask=False)
    rejected = F.col("_kind").isNull() & ~F.col("_ok")
    return _keep_where(typed, rejected, F.struct(*lines.columns), [])


def parse_article_json(lines: DataFrame, lenient: bool = False) -> DataFrame:
    """``line_id, ok`` and the article fields for every line that is not frame or blank.

    The filter tests only the frame and blank flags, which need no parse, so it is pushed to
    the scan without dragging the parse along.
    """
    typed = _typed_lines(lines, lenient, mask=False).where(F.col("_kind").isNull())
    return typed.select(
        "line_id", F.col("_ok").alias("ok"), *article_fields(F.col("_article"), F.col("_ok"))
    )


def _fail_fast(classified: DataFrame) -> None:
    bad = classified.where(F.col("kind") == REJECTED).limit(1).collect()
    if bad:
        raise RejectedLinesError(f"rejected dump line: {bad[0].asDict()}")


def _ingest(lines: DataFrame, write, out_path: str, rejects_path: str | None, mode: str,
            fail_fast: bool, zero_fill: bool, mask: bool = False) -> None:
    """Parse once and feed both sinks.

    The parsed lines are written once to the shared work folder, with the raw text kept only for
    rejected lines, and both sinks read them from there.
    """
    classified = classify_lines(lines, mask=mask)
    keep = [
        F.when(F.col("kind") == REJECTED, F.col(c)).alias(c) if c == "value" else F.col(c)
        for c in lines.columns
    ]
    slim = written_once(classified.select(*keep, "kind", *ARTICLE_COLUMNS), "parsed-lines")
    if fail_fast:
        _fail_fast(slim)
    articles = slim.where(F.col("kind") == ACCEPTED).select(*ARTICLE_COLUMNS)
    if zero_fill:
        articles = normalize_article(articles)
    write(articles, out_path, mode)
    if rejects_path is not None:
        rejects = slim.where(F.col("kind") == REJECTED).select(*lines.columns)
        write_parquet(rejects, rejects_path, mode)


def repair_dump_to_jsonl(lines: DataFrame, out_path: str, rejects_path: str | None = None,
                         mode: str = "append", fail_fast: bool = False) -> None:
    """Repair dump lines into JSON Lines articles with zero-filled numbers.

    Null id, year and n_citation, and null author-entry ids, become 0. Text keeps its
    characters: ``\\uXXXX`` escapes decode and raw non-ASCII stays, written as UTF-8. Rejected
    lines go to ``rejects_path`` as Parquet; ``fail_fast`` stops before writing on the first one.
    """
    _ingest(lines, write_jsonl, out_path, rejects_path, mode, fail_fast, zero_fill=True)


def convert_dump_to_parquet(lines: DataFrame, out_path: str, rejects_path: str | None = None,
                            mode: str = "append", fail_fast: bool = False) -> None:
    """Convert dump lines into the typed, nested Parquet store; missing numbers stay null."""
    _ingest(lines, write_parquet, out_path, rejects_path, mode, fail_fast, zero_fill=False)


def build_store(lines: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Fill a whole store from dump lines with ``file_name`` and ``line_no``, as four Parquet tables.

    ``articles`` has one row for each id: the record of its last line, by file name and then line.
    ``article_authors`` (article_id, author_id) and ``authors`` (id, name, org) are those of the stored
    articles. ``rejects`` has every line that is no valid record or has no id. The same files give the
    same tables again. Tables that exist stay unless ``mode`` says otherwise.
    """
    classified = classify_lines(lines)
    usable = (F.col("kind") == ACCEPTED) & F.col("id").isNotNull()
    record = F.when(usable, F.struct(*ARTICLE_COLUMNS))
    parsed = written_once(classified.where(F.col("kind").isin(ACCEPTED, REJECTED)).select(
        "file_name", "line_no", F.when(~usable, F.col("value")).alias("value"), record.alias("record")), "parsed-lines")
    last = parsed.where("record is not null").groupBy("record.id").agg(
        F.max_by("record", F.struct("file_name", "line_no")).alias("record"))
    write_parquet(last.select("record.*"), f"{out_dir}/articles", mode)
    articles = lines.sparkSession.read.schema(ARTICLE_SCHEMA).parquet(f"{out_dir}/articles")
    write_parquet(article_author_edges(articles), f"{out_dir}/article_authors", mode)
    write_parquet(dedupe_authors(articles), f"{out_dir}/authors", mode)
    write_parquet(parsed.where("record is null").select("file_name", "line_no", "value"), f"{out_dir}/rejects", mode)


def parse_dump_ascii(lines: DataFrame) -> DataFrame:
    """Zero-filled articles parsed after masking every raw non-ASCII character as ``?``."""
    return normalize_article(accepted_articles(lines, mask=True))


def quarantine_rejected_lines(lines: DataFrame, rejects_path: str | None = None,
                              mode: str = "append") -> DataFrame:
    """The rejected lines, written as their own table when ``rejects_path`` is given."""
    rejects = rejected_lines(lines)
    if rejects_path is not None:
        write_parquet(rejects, rejects_path, mode)
    return rejects


def convert_jsonl_to_parquet(spark, jsonl_path: str, out_path: str, mode: str = "append") -> None:
    """Convert a JSON Lines article store to the Parquet store, reading with the fixed schema.

    The schema is declared, never inferred: inference would type ``year`` as bigint.
    """
    from bibliolake.sources.files import scan_store

    write_parquet(scan_store(spark, jsonl_path, "json"), out_path, mode)


# Reference SQL (DuckDB) over a table ``dump_lines`` for the line-level steps. RE2's "$"
# matches only at the very end, so "\r$" drops exactly one trailing carriage return.
DROP_FRAME_LINES_SQL = r"""
SELECT line_id, file_name, line_no, value FROM dump_lines
WHERE regexp_replace(value, '\r$', '') NOT IN ('[', ']')
"""

STRIP_LEADING_COMMAS_SQL = "SELECT line_id, regexp_replace(value, '^,+', '') AS value FROM dump_lines"

MASK_NON_ASCII_SQL = r"""
SELECT line_id, regexp_replace(value, '[^\x00-\x7F]', '?', 'g') AS value FROM dump_lines
"""
