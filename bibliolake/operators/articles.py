"""Article-level operators: making the id a key, reporting repeats, and upserting a dump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliolake.operators.authors import scalar_subquery_max
from bibliolake.schema import ARTICLE_COLUMNS


def dedupe_articles_by_id(articles: DataFrame) -> DataFrame:
    """One whole, unchanged row per non-null id; rows with a null id are dropped.

    One shuffle on the id; duplicates collapse map-side first.
    """
    return articles.where(F.col("id").isNotNull()).dropDuplicates(["id"]).select(*ARTICLE_COLUMNS)


def find_duplicate_article_ids(articles: DataFrame) -> DataFrame:
    """``(id, n_rows, n_versions)`` for ids stored in two or more rows.

    Versions are told apart by a digest of all thirteen columns, nested lists and nulls included, so
    only ids and digests are shuffled, never whole rows.
    """
    row = F.to_json(F.struct(*ARTICLE_COLUMNS), {"ignoreNullFields": "false"})
    digests = articles.where(F.col("id").isNotNull()).select("id", F.sha2(row, 256).alias("digest"))
    counts = digests.groupBy("id", "digest").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")).where(F.col("n_rows") >= 2)


def merge_by_id(store: DataFrame, updates: DataFrame, order_cols: list[str]) -> DataFrame:
    """Upsert ``updates`` into ``store`` by id: one row per distinct non-null id.

    An id with any update takes the update that is greatest by ``order_cols``, whole; other ids
    keep the greatest of their stored rows. Both inputs are unioned and reduced in one aggregation
    on a priority key and then the row itself, so the store shuffles once, no join is needed and
    the order in which rows arrive doesn't matter.
    """
    store_key = F.struct(
        F.lit(0).alias("_src"), *[F.lit(None).cast(updates.schema[c].dataType).alias(c) for c in order_cols]
    )
    update_key = F.struct(F.lit(1).alias("_src"), *[F.col(c) for c in order_cols])
    row = F.struct(*ARTICLE_COLUMNS)
    both = store.where(F.col("id").isNotNull()).select("id", store_key.alias("_key"), row.alias("_row")) \
        .unionByName(
            updates.where(F.col("id").isNotNull()).select("id", update_key.alias("_key"), row.alias("_row"))
        )
    merged = both.groupBy("id").agg(F.max(F.struct("_key", "_row")).getField("_row").alias("_row"))
    return merged.select(*[F.col("_row").getField(c).alias(c) for c in ARTICLE_COLUMNS])


# Reference SQL (DuckDB) over a table ``articles``.
FIND_DUPLICATE_ARTICLE_IDS_SQL = """
WITH r AS (
  SELECT id, COUNT(*) AS n_rows FROM articles WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2
),
v AS (
  SELECT id, COUNT(*) AS n_versions
  FROM (SELECT DISTINCT * FROM articles WHERE id IS NOT NULL) GROUP BY id
)
SELECT r.id, r.n_rows, v.n_versions FROM r JOIN v ON r.id = v.id
"""


def articles_per_year(articles: DataFrame) -> DataFrame:
    """``(year, n_articles)``: stored rows per publication year; null and 0 years stay as they
    are (each its own group), so the counts add up to the row count."""
    return articles.groupBy("year").agg(F.count(F.lit(1)).alias("n_articles"))


def most_referenced_articles(articles: DataFrame) -> DataFrame:
    """Stored article ids tied for the most incoming references, with that count.

    Every element of every reference list counts, repeats included; only ids that are some
    row's id are ranked. Counts aggregate partially per task, so a heavily cited id never
    gathers its citing rows in one task; the maximum is a scalar subquery.
    """
    cited = articles.select(F.explode("references").alias("id")).where(F.col("id").isNotNull())
    counts = cited.groupBy("id").agg(F.count(F.lit(1)).alias("n_references"))
    stored = articles.select("id").where(F.col("id").isNotNull()).distinct()
    return scalar_subquery_max(counts.join(stored, "id", "left_semi"), "n_references")

ARTICLES_PER_YEAR_SQL = "SELECT year, COUNT(*) AS n_articles FROM articles GROUP BY year"

MOST_REFERENCED_ARTICLES_SQL = """
WITH cited AS (SELECT unnest("references") AS id FROM articles),
counts AS (
  SELECT id, COUNT(*) AS n_references FROM cited
  WHERE id IS NOT NULL AND id IN (SELECT id FROM articles WHERE id IS NOT NULL)
  GROUP BY id
)
SELECT id, n_references FROM counts WHERE n_references = (SELECT MAX(n_references) FROM counts)
"""
