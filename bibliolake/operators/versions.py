"""Articles over time: their history across dump files, and a store that takes updates in place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from bibliolake.operators.articles import merge_by_id
from bibliolake.schema import ARTICLE_COLUMNS
from bibliolake.session import written_once

BUCKET = "bucket_of_"


def article_history(records: DataFrame) -> DataFrame:
    """Every version of every article in ``records`` (the article columns, ``file_name, line_no``).

    Returns ``id, version, valid_from, valid_until`` and the other article columns. A file's record of an id
    is its last one. It makes a version if it differs from the record in the last earlier file that has
    one. A version holds from its file until the next version's file; the newest has no end.
    """
    row = F.struct(*ARTICLE_COLUMNS)
    latest = records.where("id IS NOT NULL").groupBy("id", "file_name").agg(
        F.max_by(row, F.struct("line_no", row)).alias("row"))
    files = Window.partitionBy("id").orderBy("file_name")
    changed = latest.withColumn("same", F.col("row").eqNullSafe(F.lag("row").over(files))).where("NOT same")
    others = [c for c in ARTICLE_COLUMNS if c != "id"]
    return changed.select(
        "id", F.row_number().over(files).alias("version"), F.col("file_name").alias("valid_from"),
        F.lead("file_name").over(files).alias("valid_until"), *[F.col(f"row.{c}").alias(c) for c in others])


def articles_as_of(history: DataFrame, file_name: str) -> DataFrame:
    """The articles as they stood after the dump file ``file_name``, one row per id."""
    valid = (F.col("valid_from") <= file_name) & (F.col("valid_until").isNull() | (F.col("valid_until") > file_name))
    return history.where(valid).select(*ARTICLE_COLUMNS)


def create_keyed_store(articles: DataFrame, path: str, buckets: int = 64) -> None:
    """Write ``articles`` to a new store with one row per id, in folders by a hash of the id.

    The folders' name tells the number of buckets, so that later merges deal ids out alike.
    """
    nothing = articles.limit(0).select(*ARTICLE_COLUMNS, F.lit(0).alias("order"))
    name = f"{BUCKET}{buckets}"
    merge_by_id(articles, nothing, ["order"]).withColumn(name, _bucket(buckets)).write.partitionBy(name).parquet(path)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")


def merge_into_keyed_store(updates: DataFrame, path: str, order_cols: list[str]) -> list[int]:
    """Upsert ``updates`` into the store at ``path`` and return the buckets that were replaced.

    The rules are those of :func:`merge_by_id`. Only buckets with an updated id are read and written; the
    files of all others stay as they are. Running the same updates again leaves the same articles. The
    new buckets are complete in the shared work folder before any stored one is replaced.
    """
    spark = updates.sparkSession
    store = spark.read.parquet(path)
    name = next(c for c in store.columns if c.startswith(BUCKET))
    bucket = _bucket(int(name.removeprefix(BUCKET)))
    updates = written_once(updates.where("id IS NOT NULL").select(*ARTICLE_COLUMNS, *order_cols), "updates")
    touched = sorted(r[0] for r in updates.select(bucket).distinct().collect())
    if touched:
        merged = written_once(merge_by_id(store.where(F.col(name).isin(touched)), updates, order_cols), "merged-buckets")
        merged.withColumn(name, bucket).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(name).parquet(path)
    return touched
