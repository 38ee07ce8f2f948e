"""The SQL surface: author mentions as a named view, and the queries written in Spark SQL.

Views are created with ``createOrReplaceTempView``, so running a query twice in one session
never clashes on the name; each ``spark.sql`` call resolves the view when it is called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MENTIONS_VIEW = "author_mentions"
MENTION_IDS_VIEW = "author_mention_ids"

# Every author entry as a row (a null entry gives a row of nulls).
SELECT_MENTIONS = f"SELECT id, name, org FROM {MENTIONS_VIEW}"

# Authors tied for the most mentions, with the smallest name and the smallest org taken
# independently, in one pass over the mentions. The maximum is taken over a struct of all columns, so the subquery reuses the aggregation's
# shuffle instead of being pruned to a count and re-reading the input.
TOP_AUTHORS_SPARK_SQL = f"""
WITH agg AS (
  SELECT id, MIN(name) AS name, MIN(org) AS org, COUNT(*) AS n_articles
  FROM {MENTIONS_VIEW}
  WHERE id IS NOT NULL
  GROUP BY id
)
SELECT id, name, org, n_articles FROM agg
WHERE n_articles = (SELECT MAX(STRUCT(n_articles, id, name, org)).n_articles FROM agg)
"""

# Author ids tied for the most mentions, with their count; reads only the nested ids.
TIED_AUTHORS_SPARK_SQL = f"""
WITH counts AS (
  SELECT id, COUNT(*) AS n_articles FROM {MENTION_IDS_VIEW} WHERE id IS NOT NULL GROUP BY id
)
SELECT id, n_articles FROM counts WHERE n_articles = (SELECT MAX(n_articles) FROM counts)
"""

COUNT_IDS_SPARK_SQL = "SELECT COUNT(id) AS n_articles FROM article_ids"

COUNT_DISTINCT_AUTHORS_SPARK_SQL = "SELECT COUNT(DISTINCT author_id) AS n_authors FROM author_ids"


def register_mentions(articles: DataFrame, name: str = MENTIONS_VIEW,
                      ids_name: str = MENTION_IDS_VIEW) -> None:
    """Name the unnested author entries ``(id, name, org)`` as a session view, and their ids
    alone as a second view (unnested from ``authors.id``, so only that nested field is read)."""
    exploded = articles.select(F.explode("authors").alias("a"))
    exploded.select(
        F.col("a.id").alias("id"), F.col("a.name").alias("name"), F.col("a.org").alias("org")
    ).createOrReplaceTempView(name)
    articles.select(F.explode("authors.id").alias("id")).createOrReplaceTempView(ids_name)


def sql_over_views(spark: SparkSession, articles: DataFrame) -> DataFrame:
    """Register the mentions view and select ``id, name, org`` of all its rows, in SQL."""
    register_mentions(articles)
    return spark.sql(SELECT_MENTIONS)


def top_authors_sql(spark: SparkSession, articles: DataFrame) -> DataFrame:
    """The most mentioned authors in SQL: tied winners with independent minimum name and org."""
    register_mentions(articles)
    return spark.sql(TOP_AUTHORS_SPARK_SQL)


def tied_authors_sql(spark: SparkSession, articles: DataFrame) -> DataFrame:
    """``(id, n_articles)`` of the authors tied for the most mentions, in SQL."""
    articles.select(F.explode("authors.id").alias("id")).createOrReplaceTempView(MENTION_IDS_VIEW)
    return spark.sql(TIED_AUTHORS_SPARK_SQL)


def count_article_ids_sql(spark: SparkSession, articles: DataFrame) -> DataFrame:
    """``COUNT(id)`` over a view of the article ids."""
    articles.select("id").createOrReplaceTempView("article_ids")
    return spark.sql(COUNT_IDS_SPARK_SQL)


def count_distinct_authors_sql(spark: SparkSession, articles: DataFrame) -> DataFrame:
    """``COUNT(DISTINCT author_id)`` over a view of the unnested author ids."""
    articles.select(F.explode("authors.id").alias("author_id")).createOrReplaceTempView("author_ids")
    return spark.sql(COUNT_DISTINCT_AUTHORS_SPARK_SQL)
