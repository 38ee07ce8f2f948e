"""Incremental ingest of dump files as they arrive, and running aggregates over them.

The source watches a folder of dump files and takes a bounded number of new files per
micro-batch. Progress lives in a checkpoint folder, so a stopped job resumes where it left
off. Each micro-batch is repaired and parsed exactly as the batch ingest does.

Sinks:

* accepted articles and rejected lines go to two Parquet file sinks with their own
  checkpoints; the file sink's commit log makes each exactly-once across restarts;
* running aggregates run in update mode and write each micro-batch's changed keys to their own
  folder ``batch_id=N`` (overwritten if the batch is replayed), so the change log is idempotent.
  The current table is the latest row per key, read with :func:`read_latest`. Only changed
  keys are written per batch, never the whole table; :func:`compact_changelog` snapshots the
  log so reads stay bounded as a long-running stream ages.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bibliolake.functions.text import drop_trailing_cr
from bibliolake.operators.authors import scalar_subquery_max
from bibliolake.plans.ingest import accepted_articles, rejected_lines
from bibliolake.schema import ARTICLE_SCHEMA, DUMP_LINE_SCHEMA
from bibliolake.sources.files import number_lines, with_file_position

LAYOUTS = ("lines", "text")


def read_dump_stream(spark: SparkSession, source_dir: str, layout: str = "lines",
                     max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of dump lines from files landing in ``source_dir``.

    ``lines``: each file is a Parquet table of one dump file's lines as delivered
    (``line_id, file_name, line_no, value``). ``text``: each file is a raw dump file; rows
    carry ``file_name`` and ``value`` (with any CR kept for the repair step) plus hidden split
    columns from which :func:`bibliolake.sources.files.number_lines` finds line numbers;
    ``line_id`` and ``line_no`` are null.

    Spark can read a Parquet file in as many tasks as it has row groups, often one. Its lines are
    dealt out to all cores, as parsing them is most of the work.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if layout == "lines":
        return reader.schema(DUMP_LINE_SCHEMA).parquet(source_dir).repartition(spark.sparkContext.defaultParallelism)
    if layout == "text":
        raw = with_file_position(reader.option("lineSep", "\n").text(source_dir))
        return raw.select(
            F.lit(None).cast("bigint").alias("line_id"), "file_name",
            F.lit(None).cast("int").alias("line_no"), "value", "_file_path", "_block_start",
        )
    raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(path)


def ingest_incremental(spark: SparkSession, source_dir: str, store_path: str, rejects_path: str,
                       checkpoint_dir: str, max_files_per_trigger: int = 1, layout: str = "lines",
                       available_now: bool = True) -> list[StreamingQuery]:
    """Append accepted articles of new dump files to the Parquet store; rejects go elsewhere.

    Two streaming queries read the same source, each with its own checkpoint: one appends the
    accepted articles (missing numbers stay null), one appends rejected lines as stored. With
    ``available_now`` the call processes every file present, in bounded batches, and returns
    when done; otherwise both queries keep running (one trigger a minute) and are returned.
    """
    stream = read_dump_stream(spark, source_dir, layout, max_files_per_trigger)
    lines = stream.select(*DUMP_LINE_SCHEMA.fieldNames())
    q1 = _file_sink(accepted_articles(lines), store_path, f"{checkpoint_dir}/articles", available_now)
    if layout == "text":
        q2 = _numbered_rejects_sink(stream, rejects_path, f"{checkpoint_dir}/rejects", available_now)
    else:
        q2 = _file_sink(rejected_lines(lines), rejects_path, f"{checkpoint_dir}/rejects", available_now)
    if available_now:
        _run(q1)
        _run(q2)
    return [q1, q2]


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # no file has arrived yet
        return spark.createDataFrame([], schema)


def ingest_text_files(spark: SparkSession, source_dir: str, store_path: str, rejects_path: str,
                      checkpoint_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Ingest the raw text files that have landed in ``source_dir``; return all that is stored so far.

    One row for each accepted article, with null ``file_name, line_no, value``, and one for each
    rejected line, with its place, its text without the line ending and null article columns.
    """
    ingest_incremental(spark, source_dir, store_path, rejects_path, checkpoint_dir, max_files_per_trigger, "text")
    rejects = _read_or_empty(spark, rejects_path, DUMP_LINE_SCHEMA).select(
        "file_name", "line_no", drop_trailing_cr(F.col("value")).alias("value"))
    articles = _read_or_empty(spark, store_path, ARTICLE_SCHEMA)
    return rejects.unionByName(articles, allowMissingColumns=True)


def _numbered_rejects_sink(stream: DataFrame, rejects_path: str, checkpoint: str,
                           available_now: bool) -> StreamingQuery:
    """Rejected lines of raw text files, with line numbers found per micro-batch.

    Each micro-batch holds whole files, so numbering its lines by split gives file line
    numbers. The batch's rejects are written to their own folder ``batch_id=N`` (overwritten
    if the batch is replayed), which keeps the sink exactly-once across restarts.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch.drop("line_no")).select(*DUMP_LINE_SCHEMA.fieldNames())
        rejected_lines(numbered).write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}")

    w = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _changelog_sink(agg: DataFrame, table_dir: str, checkpoint: str) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    return (
        agg.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    row = F.struct(*values)
    if keys:
        latest = log.groupBy(*keys).agg(F.max_by(row, "batch_id").alias("_r"))
    else:
        latest = log.agg(F.max_by(row, "batch_id").alias("_r"))
    return latest.select(*keys, *[F.col("_r").getField(c).alias(c) for c in values])


def _read_log(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.option("basePath", table_dir).parquet(f"{table_dir}/batch_id=*")


def _latest_snapshot(spark: SparkSession, snapshot_dir: str | None) -> DataFrame | None:
    """The newest snapshot as a change-log batch (``batch_id`` = the batch it covers), if any."""
    if snapshot_dir is None:
        return None
    try:
        snaps = spark.read.option("basePath", snapshot_dir).parquet(f"{snapshot_dir}/upto=*")
    except AnalysisException:
        return None
    newest = snaps.agg(F.max("upto")).first()[0]
    return snaps.where(F.col("upto") == newest).withColumnRenamed("upto", "batch_id")


def _with_snapshot(spark: SparkSession, log: DataFrame, snapshot_dir: str | None) -> DataFrame:
    """The change log with the newest snapshot standing in for the batches it covers."""
    snapshot = _latest_snapshot(spark, snapshot_dir)
    if snapshot is None:
        return log
    covered = snapshot.select(F.max("batch_id")).scalar()
    return snapshot.unionByName(log.where(F.col("batch_id") > covered))


def read_latest(spark: SparkSession, table_dir: str, keys: list[str],
                schema: T.StructType | None = None, snapshot_dir: str | None = None) -> DataFrame:
    """The current aggregate table: for each key, its row from the latest micro-batch.

    With ``snapshot_dir``, the newest snapshot from :func:`compact_changelog` stands for all
    batches it covers, and only later batches are read on top of it. Before any micro-batch
    has written (no input yet), the table is empty, with ``schema``.
    """
    try:
        log = _read_log(spark, table_dir)
    except AnalysisException:
        snapshot = _latest_snapshot(spark, snapshot_dir)
        if snapshot is not None:
            return _latest(snapshot, keys)
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return _latest(_with_snapshot(spark, log, snapshot_dir), keys)


def compact_changelog(spark: SparkSession, table_dir: str, snapshot_dir: str, keys: list[str]
                      ) -> int:
    """Write the latest row per key, up to the newest batch, as a new snapshot; return that
    batch id.

    Readers given ``snapshot_dir`` then skip every batch the snapshot covers, so reading the
    table no longer grows with the stream's age. Batches written meanwhile stay on top.
    """
    log = _read_log(spark, table_dir)
    upto = log.agg(F.max("batch_id")).first()[0]
    bounded = _with_snapshot(spark, log.where(F.col("batch_id") <= upto), snapshot_dir)
    _latest(bounded, keys).write.mode("overwrite").parquet(f"{snapshot_dir}/upto={upto}")
    return upto


def _accepted_stream(spark, source_dir, max_files_per_trigger):
    return accepted_articles(read_dump_stream(spark, source_dir, "lines", max_files_per_trigger))


def stream_article_count(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int = 1, snapshot_dir: str | None = None) -> DataFrame:
    """Keep a running count of accepted articles; returns the current count ``n_articles``."""
    agg = _accepted_stream(spark, source_dir, max_files_per_trigger).agg(
        F.count(F.lit(1)).alias("n_articles")
    )
    _run(_changelog_sink(agg, table_dir, f"{checkpoint_dir}/count"))
    # Before any batch has been written there is no row to read, and nothing has been counted.
    return read_latest(spark, table_dir, [], agg.schema, snapshot_dir).agg(
        F.coalesce(F.max("n_articles"), F.lit(0)).alias("n_articles"))


def _mentions_stream(spark, source_dir, max_files_per_trigger):
    accepted = _accepted_stream(spark, source_dir, max_files_per_trigger)
    entries = accepted.select(F.explode("authors").alias("a"))
    return entries.select(
        F.col("a.id").alias("id"), F.col("a.name").alias("name"), F.col("a.org").alias("org")
    ).where(F.col("id").isNotNull())


def stream_author_mention_counts(spark: SparkSession, source_dir: str, table_dir: str,
                                 checkpoint_dir: str, max_files_per_trigger: int = 1,
                                 snapshot_dir: str | None = None) -> DataFrame:
    """Maintain per-author mention counts; returns the current ``(id, n_articles)`` table."""
    agg = _mentions_stream(spark, source_dir, max_files_per_trigger).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_articles")
    )
    _run(_changelog_sink(agg, table_dir, f"{checkpoint_dir}/mentions"))
    return read_latest(spark, table_dir, ["id"], agg.schema, snapshot_dir)


def stream_top_authors(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 1, snapshot_dir: str | None = None) -> DataFrame:
    """Authors tied for the most mentions so far, each with its smallest ``(name, org)`` pair.

    The stream keeps per-author state (count and smallest pair); the winners are a scalar
    maximum over the current table.
    """
    agg = _mentions_stream(spark, source_dir, max_files_per_trigger).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_articles"), F.min(F.struct("name", "org")).alias("pair")
    )
    _run(_changelog_sink(agg, table_dir, f"{checkpoint_dir}/authors"))
    current = read_latest(spark, table_dir, ["id"], agg.schema, snapshot_dir)
    flat = current.select(
        "id", F.col("pair.name").alias("name"), F.col("pair.org").alias("org"), "n_articles"
    )
    return scalar_subquery_max(flat)
