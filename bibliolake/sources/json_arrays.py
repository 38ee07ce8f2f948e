"""Cutting files that hold one JSON array each into records, in parallel splits.

A record may span lines, and a line may hold several records. What tells where a record ends is a
comma directly inside the outer array. Each task counts the brackets of its split; a running sum over the
splits, one small row each, gives the depth at which a split starts. Then every task cuts its own lines.
Only the ends of a split, which may continue in the next one, are joined across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

RUN_LENGTH = 1 << 18  # characters that are looked at together; the arrays for them take about 100 times as much
STEP = np.zeros(256, np.int64)
STEP[list(b"[{")], STEP[list(b"]}")] = 1, -1
QUOTE, BACKSLASH, COMMA, LINE_FEED = b'"\\,\n'
PIECE = "file_path string, file_name string, block long, n long, last boolean, text string"


def structure(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bracket depth behind each byte, counted from the start of ``text``, and which bytes are commas.

    Brackets and commas inside strings don't count. A string ends with its line at the latest, since
    JSON allows no line feed inside one.
    """
    at = np.arange(len(text))
    plain = np.maximum.accumulate(np.where(text != BACKSLASH, at, -1))
    escaped = np.zeros(len(text), bool)
    escaped[1:] = (at[:-1] - plain[:-1]) % 2 == 1
    quotes = np.cumsum((text == QUOTE) & ~escaped)
    line_ends = text == LINE_FEED
    before = np.maximum.accumulate(np.where(line_ends, quotes, 0))
    outside = (quotes - before) % 2 == 0
    return np.cumsum(np.where(outside, STEP[text], 0)), outside & (text == COMMA)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[str], int]]:
    """Lines that follow each other in one split: its key, the lines and the depth before the split.

    A run has at most ``RUN_LENGTH`` characters, or one line.
    """
    for batch in batches:
        columns = batch.to_pydict()
        rows = zip(columns["file_path"], columns["file_name"], columns["block"], columns["depth"], columns["value"])
        for (*key, depth), lines in groupby(rows, key=lambda r: r[:4]):
            run, length = [], 0
            for *_, line in lines:
                if run and length + len(line) > RUN_LENGTH:
                    yield tuple(key), run, depth
                    run, length = [], 0
                run.append(line)
                length += len(line)
            yield tuple(key), run, depth


def _bytes(lines: list[str]) -> bytes:
    return ("\n".join(lines) + "\n").encode()


def _depths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How much deeper each split ends than it starts."""
    for (path, _, block), lines, _ in _runs(batches):
        depth = structure(np.frombuffer(_bytes(lines), np.uint8))[0]
        yield pa.RecordBatch.from_pydict({"file_path": [path], "block": [block], "deeper": [int(depth[-1])]})


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each split, cut at the commas of the outer array. The last piece is marked."""
    def rows(key: tuple, first: int, texts: list[bytes], last: bool) -> pa.RecordBatch:
        n = len(texts)
        return pa.RecordBatch.from_pydict({
            "file_path": [key[0]] * n, "file_name": [key[1]] * n, "block": [key[2]] * n,
            "n": range(first, first + n), "last": [last] * n, "text": pa.array(texts, pa.binary()).cast(pa.string())})

    split, n, depth, rest = None, 0, 0, []
    for key, lines, before in _runs(batches):
        if key != split:
            if split:
                yield rows(split, n, [b"".join(rest)], True)
            split, n, depth, rest = key, 0, before, []
        data = _bytes(lines)
        inside, commas = structure(np.frombuffer(data, np.uint8))
        cuts = np.flatnonzero(commas & (inside + depth == 1)).tolist()
        texts = [data[a:b] for a, b in zip([0, *[c + 1 for c in cuts]], [*cuts, len(data)])]
        depth += int(inside[-1])
        if cuts:
            yield rows(split, n, [b"".join([*rest, texts[0]]), *texts[1:-1]], False)
            n, rest = n + len(cuts), []
        rest.append(texts[-1])
    if split:
        yield rows(split, n, [b"".join(rest)], True)


def array_pieces(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, file_name, block, n, last, text``: the text of each split, cut between records.

    Pieces count from 0 in their split. The first piece may continue one of the split before, and the
    ``last`` one may go on in the next split; the others are whole records.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), "value")
    columns = ["file_path", "file_name", "block", "depth", "value"]
    deeper = lines.withColumn("depth", F.lit(0).cast("long")).select(*columns).mapInArrow(
        _depths, "file_path string, block long, deeper long").groupBy("file_path", "block").agg(
        F.sum("deeper").alias("deeper"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = deeper.select("file_path", "block", F.coalesce(F.sum("deeper").over(earlier), F.lit(0)).alias("depth"))
    return lines.join(F.broadcast(starts), ["file_path", "block"]).select(*columns).mapInArrow(_pieces, PIECE)


def joined_ends(ends: DataFrame) -> DataFrame:
    """``file_path, file_name, only, text``: the first and last pieces of all splits, joined to whole records.

    ``text`` is an array of its own. ``only`` marks the text of a file that was never cut.
    """
    order = Window.partitionBy("file_path").orderBy("block", "n")
    record = F.sum((F.col("n") > 0).cast("int")).over(order)
    # The running sum sees the pieces' places alone; their texts meet only those of the same record.
    places = ends.select("file_path", "block", "n").withColumn("record", record)
    final = places.groupBy("file_path").agg(F.max("record").alias("final"))
    parts = F.sort_array(F.collect_list(F.struct("block", "n", "text")))
    whole = ends.join(places, ["file_path", "block", "n"]).groupBy("file_path", "file_name", "record").agg(
        F.array_join(parts.getField("text"), "").alias("text")).join(final, "file_path")
    text = F.concat(F.when(F.col("record") > 0, "[").otherwise(""), "text",
                    F.when(F.col("record") < F.col("final"), "]").otherwise(""))
    return whole.select("file_path", "file_name", (F.col("final") == 0).alias("only"), text.alias("text"))
