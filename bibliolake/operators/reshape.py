"""Unnesting and projection of nested articles.

``explode`` keeps null entries of a list and drops null or empty lists, so one output row
stands for exactly one author entry. Taking ``authors.id`` before exploding lets the Parquet
reader fetch only the nested id column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliolake.schema import ARTICLE_COLUMNS


def project_columns(articles: DataFrame) -> DataFrame:
    """Select and rename: ``article_id`` (the id), ``title`` and ``year``."""
    return articles.select(F.col("id").alias("article_id"), "title", "year")


def explode_authors(articles: DataFrame) -> DataFrame:
    """One row per author entry, as the struct ``author``; null entries stay null."""
    return articles.select(F.explode("authors").alias("author"))


def author_mentions(articles: DataFrame, with_article_id: bool = False) -> DataFrame:
    """One row per author entry with ``id, name, org`` taken by field name.

    A null entry gives a row of nulls. With ``with_article_id`` the row's article id leads.
    """
    lead = [F.col("id").alias("article_id")] if with_article_id else []
    exploded = articles.select(*lead, F.explode("authors").alias("a"))
    return exploded.select(
        *(["article_id"] if with_article_id else []),
        F.col("a.id").alias("id"),
        F.col("a.name").alias("name"),
        F.col("a.org").alias("org"),
    )


def mentions(articles: DataFrame, with_article_id: bool = False) -> DataFrame:
    """Author mentions: non-null entries with a non-null id, repeats kept."""
    return author_mentions(articles, with_article_id).where(F.col("id").isNotNull())


def explode_author_ids(articles: DataFrame) -> DataFrame:
    """The id of each author entry, unnested; null for a null entry or id."""
    return articles.select(F.explode("authors.id").alias("author_id"))


def mention_ids(articles: DataFrame) -> DataFrame:
    """Non-null author ids of all entries, one row per mention (reads only ``authors.id``)."""
    ids = explode_author_ids(articles)
    return ids.where(F.col("author_id").isNotNull()).select(F.col("author_id").alias("id"))


def article_author_edges(articles: DataFrame) -> DataFrame:
    """Bridge table ``(article_id, author_id)``: one row per author entry, repeats kept."""
    return articles.select(
        F.col("id").alias("article_id"), F.explode("authors.id").alias("author_id")
    )


def article_reference_edges(articles: DataFrame) -> DataFrame:
    """Citing-to-cited edges, one per reference list element, with ``resolved``.

    ``resolved`` is true when the cited id is the id of some stored article. The distinct
    stored ids are the build side of a left outer join; adaptive execution broadcasts them only
    when their measured size is small, and otherwise both sides shuffle on the id.
    """
    edges = articles.select(
        F.col("id").alias("article_id"), F.explode("references").alias("ref_id")
    )
    known = (
        articles.select(F.col("id").alias("known_id"))
        .where(F.col("known_id").isNotNull())
        .distinct()
        .withColumn("resolved", F.lit(True))
    )
    joined = edges.join(known, edges.ref_id == known.known_id, "left")
    return joined.select(
        "article_id", "ref_id", F.coalesce(F.col("resolved"), F.lit(False)).alias("resolved")
    )


def normalize_article(articles: DataFrame) -> DataFrame:
    """Conform rows to the record type: null id, year, n_citation and author ids become 0.

    Null author entries and null lists stay null; list order is kept.
    """
    authors = F.transform(
        "authors",
        lambda a: F.when(a.isNull(), a).otherwise(
            a.withField("id", F.coalesce(a.getField("id"), F.lit(0).cast("bigint")))
        ),
    )
    replaced = {
        "id": F.coalesce(F.col("id"), F.lit(0).cast("bigint")),
        "year": F.coalesce(F.col("year"), F.lit(0)),
        "n_citation": F.coalesce(F.col("n_citation"), F.lit(0)),
        "authors": authors,
    }
    return articles.select(*[replaced.get(c, F.col(c)).alias(c) for c in ARTICLE_COLUMNS])


def limit_rows(articles: DataFrame, n: int = 20) -> DataFrame:
    """Preview: ``n`` rows in no defined order, with id, title and year."""
    return articles.select("id", "title", "year").limit(n)


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate article tables by column name, keeping duplicates."""
    out = frames[0].select(*ARTICLE_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*ARTICLE_COLUMNS))
    return out


def entry_mentions(articles: DataFrame) -> DataFrame:
    """``(article_id, id, name, org)`` for every non-null author entry; the id may be null."""
    entries = articles.select(
        F.col("id").alias("article_id"), F.explode("authors").alias("a")
    ).where(F.col("a").isNotNull())
    return entries.select(
        "article_id",
        F.col("a.id").alias("id"),
        F.col("a.name").alias("name"),
        F.col("a.org").alias("org"),
    )


# Reference SQL (DuckDB) over a table ``articles``.
PROJECT_COLUMNS_SQL = "SELECT id AS article_id, title, year FROM articles"

EXPLODE_AUTHORS_SQL = "SELECT unnest(authors) AS author FROM articles"

AUTHOR_MENTIONS_SQL = """
SELECT a.id AS id, a.name AS name, a.org AS org FROM (SELECT unnest(authors) AS a FROM articles)
"""

EXPLODE_AUTHOR_IDS_SQL = "SELECT a.id AS author_id FROM (SELECT unnest(authors) AS a FROM articles)"

ARTICLE_AUTHOR_EDGES_SQL = """
SELECT article_id, a.id AS author_id
FROM (SELECT id AS article_id, unnest(authors) AS a FROM articles)
"""

ARTICLE_REFERENCE_EDGES_SQL = """
WITH e AS (SELECT id AS article_id, unnest("references") AS ref_id FROM articles),
     k AS (SELECT DISTINCT id FROM articles WHERE id IS NOT NULL)
SELECT e.article_id, e.ref_id, k.id IS NOT NULL AS resolved
FROM e LEFT JOIN k ON e.ref_id = k.id
"""

NORMALIZE_ARTICLE_SQL = """
SELECT COALESCE(id, 0) AS id, title, COALESCE(year, 0) AS year,
       COALESCE(n_citation, 0) AS n_citation, doc_type, page_start, page_end, publisher, issue,
       volume, doi, "references",
       list_transform(authors, lambda a: CASE WHEN a IS NULL THEN NULL
         ELSE struct_pack(id := COALESCE(a.id, 0), org := a.org, name := a.name) END) AS authors
FROM articles
"""
