"""The citation and collaboration networks of the stored articles.

Articles are the distinct non-null ids. An article cites another one if any row with its id lists the
other among its references; repeated rows, repeated references and list order change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from bibliolake.operators.authors import dedupe_authors
from bibliolake.operators.reshape import mentions
from bibliolake.session import written_once


def article_ids(articles: DataFrame) -> DataFrame:
    """``id``: the distinct non-null article ids."""
    return articles.select("id").where(F.col("id").isNotNull()).distinct()


def citations(articles: DataFrame) -> DataFrame:
    """``(citing, cited)``: once for each article and other stored article that it cites."""
    edges = articles.select(F.col("id").alias("citing"), F.explode("references").alias("cited")).where(
        "citing != cited").distinct()
    return edges.join(article_ids(articles).withColumnRenamed("id", "cited"), "cited", "left_semi").select(
        "citing", "cited")


def author_profiles(articles: DataFrame) -> DataFrame:
    """``id, name, org, n_articles, n_citations, h_index, first_year, last_year`` of every author.

    Rows without an id are left out. An article has the greatest citation count of its rows. The
    h-index comes from each author's histogram of citation counts, not from a sorted list of
    articles, so an author with a large share of all articles doesn't land in one task whole. Names
    and years are reduced on their own: that shuffle has one row for each author and task.
    """
    known = articles.where(F.col("id").isNotNull())
    counts = known.groupBy(F.col("id").alias("article_id")).agg(
        F.max(F.coalesce("n_citation", F.lit(0))).cast("long").alias("cited"))
    written = known.select(F.col("id").alias("article_id"), F.explode("authors.id").alias("id")).where(
        F.col("id").isNotNull()).distinct()
    histogram = written.join(counts, "article_id").groupBy("id", "cited").agg(F.count(F.lit(1)).alias("n"))
    at_least = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("cited")))
    figures = histogram.withColumn("at_least", at_least).groupBy("id").agg(
        F.sum("n").alias("n_articles"), F.sum(F.col("n") * F.col("cited")).alias("n_citations"),
        F.greatest(F.lit(0).cast("long"), F.max(F.least("cited", "at_least"))).alias("h_index"))
    year = F.when(F.col("year") != 0, F.col("year"))
    years = known.select(year.alias("year"), F.explode("authors.id").alias("id")).where(
        F.col("id").isNotNull()).groupBy("id").agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    return dedupe_authors(known).join(figures, "id").join(years, "id").select(
        "id", "name", "org", "n_articles", "n_citations", "h_index", "first_year", "last_year")


def coauthor_network(articles: DataFrame) -> DataFrame:
    """``(author_id, coauthor_id, n_articles)``: authors that stand in one list, the smaller id first.

    Each list is unnested author by author with those behind, so a list of thousands of authors
    streams through its task.
    """
    ids = F.array_sort(F.array_distinct(F.filter("authors.id", lambda i: i.isNotNull())))
    lists = articles.where(F.col("id").isNotNull()).select("id", ids.alias("ids")).where(F.size("ids") > 1).distinct()
    firsts = lists.select("id", "ids", F.posexplode("ids").alias("at", "author_id"))
    pairs = firsts.select("id", "author_id", F.explode(
        F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("coauthor_id"))
    return pairs.distinct().groupBy("author_id", "coauthor_id").agg(F.count(F.lit(1)).alias("n_articles"))


def related_articles(articles: DataFrame, k: int = 10) -> DataFrame:
    """``(article_id, related_id, n_together, position)``: the ``k`` articles most often cited with each.

    ``n_together`` is the number of articles that cite both; ties go to the smaller id. The work grows
    with the pairs in each reference list. Spark keeps only each task's best ``k`` before it shuffles
    for the ranking, so an article that is cited with very many others does not gather them all.
    """
    edges = written_once(citations(articles), "citations")
    one, other = (edges.select("citing", F.col("cited").alias(name)) for name in ("one", "other"))
    together = one.join(other, "citing").where("one < other").groupBy("one", "other").agg(
        F.count(F.lit(1)).alias("n_together"))
    both = F.explode(F.array(
        F.struct(F.col("one").alias("article_id"), F.col("other").alias("related_id")),
        F.struct(F.col("other").alias("article_id"), F.col("one").alias("related_id"))))
    order = Window.partitionBy("article_id").orderBy(F.desc("n_together"), "related_id")
    return together.select("n_together", both.alias("p")).select("p.*", "n_together").withColumn(
        "position", F.row_number().over(order)).where(F.col("position") <= k)


def rank_articles_by_influence(articles: DataFrame, damping: float = 0.85, error: float = 5e-4,
                               steps: int = 5) -> DataFrame:
    """``(id, score)``: the PageRank of every article, each within a relative ``error``; sums to 1.

    An article that cites none passes its score on to all alike. That adds the same amount to every
    article, so it is enough to solve ``rank = 1 + damping * (ranks passed on by citations)`` and to
    divide by the sum. The ranks grow towards the solution from below. Every ``steps`` steps they are
    written to the shared work folder. If no article's gain since then is more than a share ``c`` of
    its gain before, what is still missing is at most ``c / (1 - c)`` of the last gain; the sum of
    all gains gives a second bound, which holds for any network. Either one ends the loop.
    """
    spark = articles.sparkSession
    edges = citations(articles)
    passed = edges.groupBy("citing").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    edges = written_once(edges.join(passed, "citing"), "weighted-citations")
    start = written_once(article_ids(articles).select("id", F.lit(1.0).alias("rank")), "articles")
    state = start.withColumn("gain", F.lit(None).cast("double"))
    shrinks = damping**steps
    while True:
        ranks = state.select("id", "rank")
        for _ in range(steps):
            given = edges.join(ranks, edges.citing == ranks.id).select(
                F.col("cited").alias("id"), (F.col("share") * F.col("rank")).alias("rank"))
            ranks = start.union(given).groupBy("id").agg(F.sum("rank").alias("rank"))
        before = state.select("id", F.col("rank").alias("before"), F.col("gain").alias("gain_before"))
        state = written_once(ranks.join(before, "id").select(
            "id", "rank", (F.col("rank") - F.col("before")).alias("gain"), "gain_before"), "ranks")
        # Gains below the rounding error of the ranks say nothing about their course.
        floor = F.greatest("gain_before", F.col("rank") * 1e-9)
        total, gains, gain, c = state.agg(
            F.sum("rank"), F.sum("gain"), F.max(F.col("gain") / F.col("rank")),
            F.max(F.when(F.col("gain_before").isNotNull(), F.col("gain") / floor))).first()
        if total is None or gains * shrinks / (1 - shrinks) <= error or (
                c is not None and c < 1 and gain * c / (1 - c) <= error):
            return state.select("id", (F.col("rank") / F.lit(total)).alias("score"))


# Reference SQL (DuckDB) over a table ``articles``.
AUTHOR_PROFILES_SQL = """
WITH entries AS (SELECT id AS article_id, year, unnest(authors) AS a FROM articles WHERE id IS NOT NULL),
mentions AS (SELECT a.id AS id, a.name AS name, a.org AS org, article_id, year FROM entries WHERE a.id IS NOT NULL),
cited AS (SELECT id AS article_id, MAX(COALESCE(n_citation, 0)) AS c FROM articles WHERE id IS NOT NULL GROUP BY id),
ranked AS (
  SELECT id, c, row_number() OVER (PARTITION BY id ORDER BY c DESC) AS r
  FROM (SELECT DISTINCT id, article_id FROM mentions) JOIN cited USING (article_id)
),
figures AS (
  SELECT id, COUNT(*) AS n_articles, CAST(SUM(c) AS BIGINT) AS n_citations, COUNT(*) FILTER (WHERE c >= r) AS h_index
  FROM ranked GROUP BY id
),
named AS (
  SELECT id,
         first(name ORDER BY name ASC NULLS FIRST, org ASC NULLS FIRST) AS name,
         first(org ORDER BY name ASC NULLS FIRST, org ASC NULLS FIRST) AS org,
         MIN(year) FILTER (WHERE year <> 0) AS first_year, MAX(year) FILTER (WHERE year <> 0) AS last_year
  FROM mentions GROUP BY id
)
SELECT id, name, org, n_articles, n_citations, h_index, first_year, last_year FROM named JOIN figures USING (id)
"""

COAUTHOR_NETWORK_SQL = """
WITH lists AS (SELECT row_number() OVER () AS row_id, id, authors FROM articles WHERE id IS NOT NULL),
entries AS (SELECT row_id, id, unnest(authors).id AS author FROM lists)
SELECT x.author AS author_id, y.author AS coauthor_id, COUNT(DISTINCT x.id) AS n_articles
FROM entries x JOIN entries y ON x.row_id = y.row_id AND x.author < y.author
GROUP BY x.author, y.author
"""

RELATED_ARTICLES_SQL = """
WITH edges AS (
  SELECT DISTINCT citing, cited FROM (SELECT id AS citing, unnest("references") AS cited FROM articles)
  WHERE citing <> cited AND cited IN (SELECT id FROM articles WHERE id IS NOT NULL)
),
together AS (
  SELECT x.cited AS article_id, y.cited AS related_id, COUNT(*) AS n_together
  FROM edges x JOIN edges y ON x.citing = y.citing AND x.cited <> y.cited GROUP BY x.cited, y.cited
)
SELECT article_id, related_id, n_together, CAST(position AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY n_together DESC, related_id) AS position FROM together
) WHERE position <= 10
"""
