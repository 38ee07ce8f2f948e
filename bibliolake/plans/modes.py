"""The three questions on either store, through either surface: twelve variants.

``count`` counts articles, ``distinct_authors`` counts authors and ``most_articles`` finds the
authors with most mentions. ``api`` uses DataFrame operators, ``sql`` Spark SQL over views.
Each variant reads only the fields it declares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bibliolake.operators.authors import MENTION_CTES_SQL, articles_per_author, scalar_subquery_max, top_authors
from bibliolake.operators.counts import count_articles, count_distinct_author_entries
from bibliolake.plans.sql import (
    count_article_ids_sql,
    count_distinct_authors_sql,
    tied_authors_sql,
    top_authors_sql,
)
from bibliolake.schema import AUTHOR_TYPE, ID_ONLY_SCHEMA
from bibliolake.sources.files import FORMATS, check_format, scan_store

QUERIES = ("count", "distinct_authors", "most_articles")
MODES = ("api", "sql")

_AUTHOR_IDS_ONLY = T.StructType(
    [T.StructField("authors", T.ArrayType(T.StructType([T.StructField("id", T.LongType())])))]
)

_AUTHORS_ONLY = T.StructType([T.StructField("authors", T.ArrayType(AUTHOR_TYPE))])


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")


def authors_with_most_articles(spark: SparkSession, path: str, fmt: str, mode: str) -> DataFrame:
    """The authors tied for the most mentions, ``id, name, org, n_articles``, from either store.

    Mode ``api`` gives the smallest name and organisation that occur together, ``sql`` the smallest
    of each. Unknown formats or modes raise ``ValueError``.
    """
    check_format(fmt)
    _check_mode(mode)
    df = scan_store(spark, path, fmt, _AUTHORS_ONLY)
    return top_authors(df) if mode == "api" else top_authors_sql(spark, df)


def top_authors_by_format_and_mode(spark: SparkSession, parquet_path: str, json_path: str) -> DataFrame:
    """The winning authors of all four variants, with ``read_format`` and ``mode``."""
    paths, out = {"parquet": parquet_path, "json": json_path}, None
    for fmt in FORMATS:
        for mode in MODES:
            part = authors_with_most_articles(spark, paths[fmt], fmt, mode).select(
                F.lit(fmt).alias("read_format"), F.lit(mode).alias("mode"), "id", "name", "org", "n_articles")
            out = part if out is None else out.union(part)
    return out


def run_query(spark: SparkSession, path: str, fmt: str, query: str, mode: str) -> DataFrame:
    """One variant as a one-row DataFrame ``(result, n_rows)``.

    ``n_rows`` is 1 for the counts and the number of tied winners for ``most_articles``.
    Unknown formats, queries or modes raise ``ValueError``.
    """
    check_format(fmt)
    _check_mode(mode)
    if query == "count":
        df = scan_store(spark, path, fmt, ID_ONLY_SCHEMA)
        out = count_articles(df) if mode == "api" else count_article_ids_sql(spark, df)
        return out.select(F.col("n_articles").alias("result"), F.lit(1).cast("long").alias("n_rows"))
    if query == "distinct_authors":
        df = scan_store(spark, path, fmt, _AUTHOR_IDS_ONLY)
        out = count_distinct_author_entries(df) if mode == "api" else count_distinct_authors_sql(spark, df)
        return out.select(F.col("n_authors").alias("result"), F.lit(1).cast("long").alias("n_rows"))
    if query == "most_articles":
        # The answer is the winners' count and how many tie, so only author ids are read: on
        # Parquet just the nested id column, on JSON one parse, whose count the maximum reuses.
        df = scan_store(spark, path, fmt, _AUTHOR_IDS_ONLY)
        if mode == "api":
            winners = scalar_subquery_max(articles_per_author(df))
        else:
            winners = tied_authors_sql(spark, df)
        return winners.agg(
            F.max("n_articles").cast("long").alias("result"), F.count(F.lit(1)).alias("n_rows")
        )
    raise ValueError(f"unknown query {query!r}; expected one of {QUERIES}")


def query_by_format_and_mode(spark: SparkSession, parquet_path: str, json_path: str) -> DataFrame:
    """All twelve variants as rows ``(query, read_format, mode, result, n_rows)``."""
    paths = {"parquet": parquet_path, "json": json_path}
    parts = []
    for query in QUERIES:
        for fmt in FORMATS:
            for mode in MODES:
                one = run_query(spark, paths[fmt], fmt, query, mode)
                parts.append(one.select(
                    F.lit(query).alias("query"), F.lit(fmt).alias("read_format"),
                    F.lit(mode).alias("mode"), "result", "n_rows",
                ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) over a table ``articles``: both stores hold the same rows, so each
# format gives the same four results.
QUERY_BY_FORMAT_AND_MODE_SQL = """
WITH e AS (SELECT unnest(authors) AS a FROM articles),
counts AS (SELECT a.id AS id, COUNT(*) AS n FROM e WHERE a.id IS NOT NULL GROUP BY a.id),
most AS (
  SELECT MAX(n) AS result, CAST(COUNT(*) FILTER (WHERE n = (SELECT MAX(n) FROM counts)) AS BIGINT)
         AS n_rows
  FROM counts
),
results AS (
  SELECT 'count' AS query, 'api' AS mode, (SELECT COUNT(*) FROM articles) AS result,
         CAST(1 AS BIGINT) AS n_rows
  UNION ALL SELECT 'count', 'sql', (SELECT COUNT(id) FROM articles), 1
  UNION ALL SELECT 'distinct_authors', 'api',
    (SELECT CAST(COUNT(DISTINCT a.id)
       + COALESCE(MAX(CASE WHEN a IS NULL THEN 1 ELSE 0 END), 0)
       + COALESCE(MAX(CASE WHEN a IS NOT NULL AND a.id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
     FROM e), 1
  UNION ALL SELECT 'distinct_authors', 'sql', (SELECT COUNT(DISTINCT a.id) FROM e), 1
  UNION ALL SELECT 'most_articles', 'api', result, n_rows FROM most
  UNION ALL SELECT 'most_articles', 'sql', result, n_rows FROM most
)
SELECT query, f.read_format, mode, CAST(result AS BIGINT) AS result, CAST(n_rows AS BIGINT) AS n_rows
FROM results, (VALUES ('json'), ('parquet')) f(read_format)
"""

TOP_AUTHORS_BY_FORMAT_AND_MODE_SQL = MENTION_CTES_SQL + """,
least AS (SELECT id, MIN(name) AS name, MIN(org) AS org FROM mentions GROUP BY id),
winners AS (SELECT id, n_articles FROM counts WHERE n_articles = (SELECT MAX(n_articles) FROM counts))
SELECT read_format, mode, id, name, org, n_articles
FROM (SELECT 'api' AS mode, * FROM pairs UNION ALL SELECT 'sql', * FROM least) JOIN winners USING (id),
     (VALUES ('json'), ('parquet')) f(read_format)
"""
