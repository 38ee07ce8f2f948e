"""Per-author counting and the author queries built on it.

Counting alone reads only ``authors.id``. Where names and organisations are asked for too, the same
aggregation finds them with the count, and each task reduces an author's mentions to one row before
the shuffle. All ties are kept. The "smallest pair" of an
author is ``min(struct(name, org))``: by name, then org, null before any string, strings
compared by code point. Picking it this way keeps a pair that occurred together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibliolake.functions.text import clean_author_text
from bibliolake.operators.reshape import entry_mentions, mention_ids, mentions


def articles_per_author(articles: DataFrame) -> DataFrame:
    """``(id, n_articles)``: mentions per non-null author id, an author listed twice counting twice.

    Map-side partial aggregation collapses a frequent author's mentions within each task, so a
    key holding a large share of rows does not overload one reducer.
    """
    return mention_ids(articles).groupBy("id").agg(F.count(F.lit(1)).alias("n_articles"))


def max_articles_per_author(articles: DataFrame) -> DataFrame:
    """One row, ``max_articles``: the highest per-author count; null without mentions."""
    return articles_per_author(articles).agg(F.max("n_articles").alias("max_articles"))


def scalar_subquery_max(counts: DataFrame, count_col: str = "n_articles",
                        share_input: bool = False) -> DataFrame:
    """Keep the rows whose count equals the single global maximum (an uncorrelated subquery).

    The maximum is a scalar subquery, so no value travels through the driver; an empty input
    gives a null maximum and so no rows. With ``share_input`` the subquery takes the maximum of
    a struct of all columns, so column pruning cannot trim its input and it reuses the main
    query's shuffle of ``counts`` instead of recomputing ``counts`` from its source.
    """
    if share_input:
        others = [c for c in counts.columns if c != count_col]
        top = counts.select(F.max(F.struct(count_col, *others)).getField(count_col)).scalar()
    else:
        top = counts.select(F.max(count_col)).scalar()
    return counts.where(F.col(count_col) == top)


def having_article_count(articles: DataFrame, t: int = 20) -> DataFrame:
    """Author groups whose mention count is at least ``t``."""
    return articles_per_author(articles).where(F.col("n_articles") >= F.lit(t))


def filter_equals(articles: DataFrame, v: int = 2) -> DataFrame:
    """Authors whose mention count equals ``v``."""
    return articles_per_author(articles).where(F.col("n_articles") == F.lit(v))


def _pick_pairs(named_mentions: DataFrame) -> DataFrame:
    """Per id, the smallest ``(name, org)`` pair among its mentions."""
    picked = named_mentions.groupBy("id").agg(F.min(F.struct("name", "org")).alias("p"))
    return picked.select("id", F.col("p.name").alias("name"), F.col("p.org").alias("org"))


def dedupe_authors(articles: DataFrame) -> DataFrame:
    """One row per author id with its smallest real ``(name, org)`` pair."""
    return _pick_pairs(mentions(articles))


def author_min_attributes(articles: DataFrame) -> DataFrame:
    """Per author id, the smallest name and the smallest org, independently, ignoring nulls."""
    return mentions(articles).groupBy("id").agg(
        F.min("name").alias("name"), F.min("org").alias("org")
    )


def author_table(articles: DataFrame) -> DataFrame:
    """``(id, name, org, n_articles)`` for every author id, in one aggregation."""
    agg = mentions(articles).groupBy("id").agg(
        F.min(F.struct("name", "org")).alias("p"), F.count(F.lit(1)).alias("n_articles")
    )
    return agg.select(
        "id", F.col("p.name").alias("name"), F.col("p.org").alias("org"), "n_articles"
    )


def clean_author_table(articles: DataFrame) -> DataFrame:
    """The author table with scrubbed name and organisation, ready for export."""
    t = author_table(articles)
    return t.select(
        "id",
        clean_author_text(F.col("name")).alias("name"),
        clean_author_text(F.col("org")).alias("org"),
        "n_articles",
    )


def top_authors(articles: DataFrame) -> DataFrame:
    """Every author tied for the most mentions, with a real name and org pair and the count.

    One aggregation finds every author's count and smallest pair. It collapses an author's mentions
    within each task, so what is shuffled has one row for each author and task, however frequent the
    author. The scalar maximum reuses that shuffle, so the input is read once.
    """
    return scalar_subquery_max(author_table(articles), share_input=True)


def top_authors_by_distinct_articles(articles: DataFrame) -> DataFrame:
    """Authors tied for the most distinct article ids, whatever the repeats in their lists.

    The distinct step groups by ``(author, article)``, which spreads a frequent author over
    many tasks; the count per author then aggregates partially before its shuffle. Names come
    from the author table, which has one row for each author.
    """
    pairs = articles.select(
        F.col("id").alias("article_id"), F.explode("authors.id").alias("id")
    ).where(F.col("id").isNotNull() & F.col("article_id").isNotNull())
    counts = pairs.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n_articles"))
    names = author_table(articles).select("id", "name", "org")
    return scalar_subquery_max(counts).join(names, "id").select("id", "name", "org", "n_articles")


def top_k_authors(articles: DataFrame, k: int = 10) -> DataFrame:
    """Authors ranked in the top ``k`` by mentions; rank is 1 plus the ids with strictly more.

    Ranks are computed on the histogram of count values, which has at most one row per
    distinct count (far fewer than authors), so the global ordering never sees the authors.
    The chosen authors are the rows of the author table at or above the smallest ranked count (a
    scalar subquery); ranks are joined on last, by count value.
    """
    counts = articles_per_author(articles)
    hist = counts.groupBy("n_articles").agg(F.count(F.lit(1)).alias("n_ids"))
    above = Window.orderBy(F.col("n_articles").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = hist.select(
        "n_articles", (F.coalesce(F.sum("n_ids").over(above), F.lit(0)) + 1).cast("int").alias("rank")
    ).where(F.col("rank") <= k)
    lowest = ranked.select(F.min("n_articles")).scalar()
    chosen = author_table(articles).where(F.col("n_articles") >= lowest)
    return chosen.join(ranked, "n_articles").select("id", "name", "org", "n_articles", "rank")


def semi_join_ids(articles: DataFrame, ids: DataFrame, id_col: str = "author_id") -> DataFrame:
    """Mentions ``(article_id, id, name, org)`` whose id occurs in ``ids``, each mention once.

    A left semi-join: repeated keys on the right never repeat a mention, null ids never match.
    """
    keys = ids.select(F.col(id_col).alias("id"))
    return entry_mentions(articles).join(keys, "id", "left_semi").select(
        "article_id", "id", "name", "org"
    )


def filter_in_list(articles: DataFrame, ids: list[int]) -> DataFrame:
    """Mentions ``(article_id, id, name, org)`` of non-null entries whose id is in a literal list."""
    return entry_mentions(articles).where(F.col("id").isin(list(ids)))


# Reference SQL (DuckDB) over a table ``articles``, stating each result independently of the
# Spark plans above. ``mentions`` are non-null entries with a non-null id, repeats kept.
MENTION_CTES_SQL = """
WITH mentions AS (
  SELECT a.id AS id, a.name AS name, a.org AS org, article_id
  FROM (SELECT id AS article_id, unnest(authors) AS a FROM articles)
  WHERE a.id IS NOT NULL
),
counts AS (SELECT id, COUNT(*) AS n_articles FROM mentions GROUP BY id),
pairs AS (
  SELECT id,
         first(name ORDER BY name ASC NULLS FIRST, org ASC NULLS FIRST) AS name,
         first(org ORDER BY name ASC NULLS FIRST, org ASC NULLS FIRST) AS org
  FROM mentions GROUP BY id
)
"""

ARTICLES_PER_AUTHOR_SQL = MENTION_CTES_SQL + "SELECT id, n_articles FROM counts"

MAX_ARTICLES_PER_AUTHOR_SQL = MENTION_CTES_SQL + "SELECT MAX(n_articles) AS max_articles FROM counts"

HAVING_ARTICLE_COUNT_SQL = MENTION_CTES_SQL + "SELECT id, n_articles FROM counts WHERE n_articles >= 20"

FILTER_EQUALS_SQL = MENTION_CTES_SQL + "SELECT id, n_articles FROM counts WHERE n_articles = 2"

SCALAR_SUBQUERY_MAX_SQL = MENTION_CTES_SQL + """
SELECT id, n_articles FROM counts WHERE n_articles = (SELECT MAX(n_articles) FROM counts)
"""

DEDUPE_AUTHORS_SQL = MENTION_CTES_SQL + "SELECT id, name, org FROM pairs"

AUTHOR_MIN_ATTRIBUTES_SQL = MENTION_CTES_SQL + """
SELECT id, MIN(name) AS name, MIN(org) AS org FROM mentions GROUP BY id
"""

AUTHOR_TABLE_SQL = MENTION_CTES_SQL + """
SELECT p.id, p.name, p.org, c.n_articles FROM pairs p JOIN counts c ON p.id = c.id
"""

# Java's "#.*?#" written for RE2: "." stops at the same line terminators.
CLEAN_TEXT_SQL = r"""replace(regexp_replace(regexp_replace({x},
  '#[^#\n\r\x{{85}}\x{{2028}}\x{{2029}}]*#', '', 'g'), '\\', '', 'g'), '"', '?')"""

CLEAN_AUTHOR_TABLE_SQL = MENTION_CTES_SQL + f"""
SELECT p.id, {CLEAN_TEXT_SQL.format(x="p.name")} AS name, {CLEAN_TEXT_SQL.format(x="p.org")} AS org, c.n_articles
FROM pairs p JOIN counts c ON p.id = c.id
"""

TOP_AUTHORS_SQL = MENTION_CTES_SQL + """
SELECT p.id, p.name, p.org, c.n_articles
FROM pairs p JOIN counts c ON p.id = c.id
WHERE c.n_articles = (SELECT MAX(n_articles) FROM counts)
"""

TOP_AUTHORS_MIN_ATTRIBUTES_SQL = MENTION_CTES_SQL + """
SELECT m.id, MIN(m.name) AS name, MIN(m.org) AS org, c.n_articles
FROM mentions m JOIN counts c ON m.id = c.id
WHERE c.n_articles = (SELECT MAX(n_articles) FROM counts)
GROUP BY m.id, c.n_articles
"""

TOP_AUTHORS_BY_DISTINCT_ARTICLES_SQL = MENTION_CTES_SQL + """,
distinct_counts AS (
  SELECT id, COUNT(DISTINCT article_id) AS n_articles
  FROM mentions WHERE article_id IS NOT NULL GROUP BY id
)
SELECT p.id, p.name, p.org, d.n_articles
FROM pairs p JOIN distinct_counts d ON p.id = d.id
WHERE d.n_articles = (SELECT MAX(n_articles) FROM distinct_counts)
"""

TOP_K_AUTHORS_SQL = MENTION_CTES_SQL + """,
ranked AS (
  SELECT id, n_articles, CAST(RANK() OVER (ORDER BY n_articles DESC) AS INTEGER) AS rank
  FROM counts
)
SELECT p.id, p.name, p.org, r.n_articles, r.rank
FROM pairs p JOIN ranked r ON p.id = r.id
WHERE r.rank <= 10
"""

_ENTRY_MENTIONS = """
SELECT article_id, a.id AS id, a.name AS name, a.org AS org
FROM (SELECT id AS article_id, unnest(authors) AS a FROM articles)
WHERE a IS NOT NULL
"""

SEMI_JOIN_IDS_SQL = f"""
SELECT * FROM ({_ENTRY_MENTIONS}) m
WHERE m.id IN (SELECT author_id FROM card_responses)
"""

FILTER_IN_LIST_SQL = f"""
SELECT * FROM ({_ENTRY_MENTIONS}) m
WHERE m.id IN (
  SELECT author_id FROM card_responses WHERE author_id IS NOT NULL ORDER BY author_id LIMIT 5
)
"""
