"""Whole-store counts: articles, author entries and distinct authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def count_articles(articles: DataFrame) -> DataFrame:
    """One row, ``n_articles``: every row, null and repeated ids included."""
    return articles.agg(F.count(F.lit(1)).alias("n_articles"))


def count_article_ids(articles: DataFrame) -> DataFrame:
    """One row, ``n_articles``: rows with a non-null id, repeats included."""
    return articles.agg(F.count("id").alias("n_articles"))


def count_distinct_author_entries(articles: DataFrame) -> DataFrame:
    """One row, ``n_authors``: distinct author entries reduced to their id.

    A null entry and an entry with a null id are two further distinct values. Feed it a scan
    that declares ``authors`` as a list of id-only structs, so only the nested id is read.
    """
    entry_fields = articles.schema["authors"].dataType.elementType.fieldNames()
    if entry_fields == ["id"]:
        reduced = F.col("authors")
    else:
        reduced = F.transform(
            "authors", lambda a: F.when(a.isNotNull(), F.struct(a.getField("id").alias("id")))
        )
    entries = articles.select(F.explode(reduced).alias("entry"))
    return entries.distinct().agg(F.count(F.lit(1)).alias("n_authors"))


def count_distinct_authors(articles: DataFrame) -> DataFrame:
    """One row, ``n_authors``: the exact number of distinct non-null author ids."""
    ids = articles.select(F.explode("authors.id").alias("author_id"))
    return ids.agg(F.count_distinct("author_id").alias("n_authors"))


def approx_distinct_authors(articles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row, ``n_authors_estimate``: a HyperLogLog++ estimate of distinct author ids.

    With a relative standard deviation of 1% the estimate stays within 5% of the exact value;
    the sketch merges per task, so no id set is ever gathered in one place.
    """
    ids = articles.select(F.explode("authors.id").alias("author_id"))
    return ids.agg(
        F.approx_count_distinct("author_id", rsd).cast("double").alias("n_authors_estimate")
    )


def count_author_mentions(articles: DataFrame) -> DataFrame:
    """One row: author entries, mentions (non-null entry and id), and articles without authors.

    Counted per row from the list of entry ids, so nothing is unnested and only ``authors.id``
    is read.
    """
    ids = F.col("authors.id")
    # A null list counts 0 entries whatever the session's sizeOfNull setting.
    n_entries = F.when(ids.isNull(), F.lit(0)).otherwise(F.size(ids))
    n_mentions = F.when(ids.isNull(), F.lit(0)).otherwise(F.size(F.filter(ids, lambda x: x.isNotNull())))
    no_authors = (ids.isNull() | (F.size(ids) == 0)).cast("long")
    return articles.agg(
        F.sum(n_entries).cast("long").alias("n_entries"),
        F.sum(n_mentions).cast("long").alias("n_mentions"),
        F.sum(no_authors).cast("long").alias("n_articles_without_authors"),
    ).select(
        F.coalesce("n_entries", F.lit(0)).cast("long").alias("n_entries"),
        F.coalesce("n_mentions", F.lit(0)).cast("long").alias("n_mentions"),
        F.coalesce("n_articles_without_authors", F.lit(0)).cast("long").alias(
            "n_articles_without_authors"
        ),
    )


def authors_by_year(articles: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(year, authors)``: a sketch of the distinct author ids of each known year.

    A sketch takes at most ``2 ** lg_k`` bytes, however many authors it has seen. Sketches of several
    years merge into the sketch of their union, so authors active in more than one count once.
    """
    ids = articles.where("year IS NOT NULL AND year <> 0").select("year", F.explode("authors.id").alias("id"))
    return ids.where("id IS NOT NULL").groupBy("year").agg(F.hll_sketch_agg("id", F.lit(lg_k)).alias("authors"))


def distinct_authors_by_period(sketches: DataFrame) -> DataFrame:
    """``(first_year, last_year, n_authors_estimate)`` for every span of the years in ``sketches``.

    Reads the yearly sketches of :func:`authors_by_year` alone. With their default size the standard error
    is below 1%.
    """
    spans = sketches.select("year", "authors").join(sketches.select(F.col("year").alias("first_year")),
                                                    F.col("first_year") <= F.col("year"))
    so_far = F.hll_union_agg("authors").over(Window.partitionBy("first_year").orderBy("year"))
    return spans.select("first_year", F.col("year").alias("last_year"),
                        F.hll_sketch_estimate(so_far).cast("double").alias("n_authors_estimate"))


# Reference SQL (DuckDB) over a table ``articles``.
COUNT_ARTICLES_SQL = "SELECT COUNT(*) AS n_articles FROM articles"

COUNT_ARTICLE_IDS_SQL = "SELECT COUNT(id) AS n_articles FROM articles"

COUNT_DISTINCT_AUTHOR_ENTRIES_SQL = """
WITH e AS (SELECT unnest(authors) AS a FROM articles)
SELECT CAST(COUNT(DISTINCT a.id)
       + COALESCE(MAX(CASE WHEN a IS NULL THEN 1 ELSE 0 END), 0)
       + COALESCE(MAX(CASE WHEN a IS NOT NULL AND a.id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
       AS n_authors
FROM e
"""

COUNT_DISTINCT_AUTHORS_SQL = """
SELECT COUNT(DISTINCT a.id) AS n_authors FROM (SELECT unnest(authors) AS a FROM articles)
"""

COUNT_AUTHOR_MENTIONS_SQL = """
SELECT
  (SELECT COUNT(*) FROM (SELECT unnest(authors) AS a FROM articles)) AS n_entries,
  (SELECT COUNT(a.id) FROM (SELECT unnest(authors) AS a FROM articles)) AS n_mentions,
  (SELECT COUNT(*) FROM articles WHERE authors IS NULL OR len(authors) = 0)
    AS n_articles_without_authors
"""
