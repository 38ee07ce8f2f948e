"""Author card tables: cleaned strings, rendered cards, and stored responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliolake.functions.cards import author_card, author_card_with_count
from bibliolake.functions.text import clean_author_text
from bibliolake.operators.authors import CLEAN_TEXT_SQL, MENTION_CTES_SQL, author_table, dedupe_authors


def _distinct_strings(articles: DataFrame, field: str) -> DataFrame:
    values = articles.select(F.explode(f"authors.{field}").alias(field))
    return values.where(F.col(field).isNotNull()).distinct()


def clean_author_names(articles: DataFrame) -> DataFrame:
    """``(name, clean_name)`` for each distinct non-null author name."""
    return _distinct_strings(articles, "name").select(
        "name", clean_author_text(F.col("name")).alias("clean_name")
    )


def clean_author_orgs(articles: DataFrame) -> DataFrame:
    """``(org, clean_org)`` for each distinct non-null organisation."""
    return _distinct_strings(articles, "org").select(
        "org", clean_author_text(F.col("org")).alias("clean_org")
    )


def author_cards(articles: DataFrame) -> DataFrame:
    """``(name, org, card)`` for each distinct pair among non-null entries, numArticles "1"."""
    entries = articles.select(F.explode("authors").alias("a")).where(F.col("a").isNotNull())
    pairs = entries.select(F.col("a.name").alias("name"), F.col("a.org").alias("org")).distinct()
    return pairs.select("name", "org", author_card(F.col("name"), F.col("org")).alias("card"))


def author_cards_with_counts(articles: DataFrame) -> DataFrame:
    """``(id, card)``: one card per author id with its smallest pair, mention count and id."""
    t = author_table(articles)
    return t.select(
        "id", author_card_with_count(F.col("id"), F.col("name"), F.col("org"), F.col("n_articles"))
        .alias("card")
    )


def author_cards_or_responses(articles: DataFrame, responses: DataFrame) -> DataFrame:
    """``(id, card)``: the stored non-null response verbatim, else a card with count 0.

    Ids that appear only among the responses give no row.
    """
    authors = dedupe_authors(articles)
    stored = responses.where(F.col("response").isNotNull()).select(
        F.col("author_id").alias("id"), "response"
    )
    joined = authors.join(stored, "id", "left")
    fallback = author_card_with_count(F.col("id"), F.col("name"), F.col("org"), F.lit(0))
    return joined.select("id", F.coalesce(F.col("response"), fallback).alias("card"))


# Reference SQL (DuckDB) over tables ``articles`` and ``card_responses``.


_SHOWN = "COALESCE(" + CLEAN_TEXT_SQL + ", 'null')"

CLEAN_AUTHOR_NAME_SQL = f"""
SELECT DISTINCT a.name AS name, {CLEAN_TEXT_SQL.format(x="a.name")} AS clean_name
FROM (SELECT unnest(authors) AS a FROM articles) WHERE a.name IS NOT NULL
"""

CLEAN_AUTHOR_ORG_SQL = f"""
SELECT DISTINCT a.org AS org, {CLEAN_TEXT_SQL.format(x="a.org")} AS clean_org
FROM (SELECT unnest(authors) AS a FROM articles) WHERE a.org IS NOT NULL
"""

AUTHOR_CARD_SQL = f"""
SELECT name, org,
       json_object('name', {_SHOWN.format(x="name")}, 'org', {_SHOWN.format(x="org")},
                   'numArticles', '1')::VARCHAR AS card
FROM (SELECT DISTINCT a.name AS name, a.org AS org
      FROM (SELECT unnest(authors) AS a FROM articles) WHERE a IS NOT NULL)
"""

AUTHOR_CARD_WITH_COUNT_SQL = MENTION_CTES_SQL + f"""
SELECT p.id,
       json_object('name', {_SHOWN.format(x="p.name")}, 'org', {_SHOWN.format(x="p.org")},
                   'numArticles', CAST(c.n_articles AS VARCHAR), 'id', CAST(p.id AS VARCHAR)
       )::VARCHAR AS card
FROM pairs p JOIN counts c ON p.id = c.id
"""

AUTHOR_CARD_OR_RESPONSE_SQL = MENTION_CTES_SQL + f"""
SELECT p.id,
       COALESCE(r.response,
         json_object('name', {_SHOWN.format(x="p.name")}, 'org', {_SHOWN.format(x="p.org")},
                     'numArticles', '0', 'id', CAST(p.id AS VARCHAR))::VARCHAR) AS card
FROM pairs p LEFT JOIN (SELECT author_id, response FROM card_responses WHERE response IS NOT NULL) r
  ON p.id = r.author_id
"""
