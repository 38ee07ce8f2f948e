"""Jobs over a data folder: each reads the tables it needs and returns the result DataFrame.

A data folder holds ``articles.parquet``, ``dump_lines.parquet`` and ``card_responses.parquet``.
Every job takes ``(spark, data_dir)``. Jobs that must write (stores, exports, rejects) write
under the shared work folder named by ``spark.checkpoint.dir`` and return what they wrote, read
back, so the result reflects the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliolake.functions.json import article_to_json as _to_json
from bibliolake.functions.text import mask_non_ascii as _mask
from bibliolake.functions.text import strip_leading_commas as _strip
from bibliolake.operators import articles as AR
from bibliolake.operators import authors as AU
from bibliolake.operators import cards as CA
from bibliolake.operators import citations as CI
from bibliolake.operators import counts as CO
from bibliolake.operators import networks as NE
from bibliolake.operators import people as PE
from bibliolake.operators import reshape as RS
from bibliolake.operators import titles as TI
from bibliolake.operators import versions as VE
from bibliolake.plans import ingest as IN
from bibliolake.plans import modes as MO
from bibliolake.plans import sql as SQ
from bibliolake.schema import ARTICLE_COLUMNS, ARTICLE_SCHEMA, AUTHOR_IDS_SCHEMA
from bibliolake.session import work_path, written_once
from bibliolake.sources import files as FI
from bibliolake.sources import sinks as SI
from bibliolake.sources.tables import (
    read_articles,
    read_card_responses,
    read_dump_lines,
    read_preprints,
    read_works,
    table_path,
)


def _arts(spark, data_dir, schema=ARTICLE_SCHEMA) -> DataFrame:
    return read_articles(spark, data_dir, schema)


# --- reshaping and projection ---------------------------------------------------------------

def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article id (as article_id), title and year of every row."""
    return RS.project_columns(_arts(spark, data_dir))


def explode_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every author entry as a struct, null entries kept."""
    return RS.explode_authors(_arts(spark, data_dir))


def author_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every author entry as id, name and org columns, repeats kept."""
    return RS.author_mentions(_arts(spark, data_dir))


def explode_author_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id of every author entry, unnested."""
    return RS.explode_author_ids(_arts(spark, data_dir))


def article_author_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article-author bridge table, one row per author entry."""
    return RS.article_author_edges(_arts(spark, data_dir))


def article_reference_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citing-to-cited edges, flagged when the cited id is stored."""
    return RS.article_reference_edges(_arts(spark, data_dir))


def normalize_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles with null id, year, n_citation and author ids set to 0."""
    return RS.normalize_article(_arts(spark, data_dir))


def limit_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A preview: ``n`` rows (id, title, year) in no defined order."""
    return RS.limit_rows(_arts(spark, data_dir), n)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored articles plus a freshly converted dump batch, by column name, repeats kept."""
    batch = IN.accepted_articles(read_dump_lines(spark, data_dir))
    return RS.union_batches(_arts(spark, data_dir), batch)


# --- per-author counts and picks ------------------------------------------------------------

def articles_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per author id."""
    return AU.articles_per_author(_arts(spark, data_dir))


def max_articles_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest per-author mention count."""
    return AU.max_articles_per_author(_arts(spark, data_dir))


def scalar_subquery_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author ids whose mention count equals the global maximum."""
    return AU.scalar_subquery_max(AU.articles_per_author(_arts(spark, data_dir)))


def having_article_count(spark: SparkSession, data_dir: str, t: int = 20) -> DataFrame:
    """Author ids with at least ``t`` mentions."""
    return AU.having_article_count(_arts(spark, data_dir), t)


def filter_equals(spark: SparkSession, data_dir: str, v: int = 2) -> DataFrame:
    """Author ids with exactly ``v`` mentions."""
    return AU.filter_equals(_arts(spark, data_dir), v)


def dedupe_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per author id with its smallest real (name, org) pair."""
    return AU.dedupe_authors(_arts(spark, data_dir))


def author_min_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author id, the smallest name and smallest org, independently."""
    return AU.author_min_attributes(_arts(spark, data_dir))


def author_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The author table: id, chosen name and org, mention count."""
    return AU.author_table(_arts(spark, data_dir))


def clean_author_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The author table with scrubbed name and org."""
    return AU.clean_author_table(_arts(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every author tied for the most mentions, with a real name and org pair."""
    return AU.top_authors(_arts(spark, data_dir))


def top_authors_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tied winners in Spark SQL, with independent minimum name and org."""
    return SQ.top_authors_sql(spark, _arts(spark, data_dir))


def top_authors_by_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors tied for the most distinct article ids."""
    return AU.top_authors_by_distinct_articles(_arts(spark, data_dir))


def top_k_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Authors ranked in the top ``k`` by mentions, ties at the boundary kept."""
    return AU.top_k_authors(_arts(spark, data_dir), k)


def semi_join_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of the authors that have a stored card response."""
    return AU.semi_join_ids(_arts(spark, data_dir), read_card_responses(spark, data_dir))


def filter_in_list(spark: SparkSession, data_dir: str, n_ids: int = 5) -> DataFrame:
    """Mentions whose id is in a literal list: here the ``n_ids`` smallest response author ids."""
    ids = (
        read_card_responses(spark, data_dir).where(F.col("author_id").isNotNull())
        .select("author_id").orderBy("author_id").limit(n_ids).collect()
    )
    return AU.filter_in_list(_arts(spark, data_dir), [r.author_id for r in ids])


# --- counts ---------------------------------------------------------------------------------

def count_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of article rows."""
    return CO.count_articles(_arts(spark, data_dir))


def count_article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows with a non-null article id."""
    return CO.count_article_ids(_arts(spark, data_dir))


def count_distinct_author_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct author entries by id, a null entry and a null id each counting once."""
    return CO.count_distinct_author_entries(_arts(spark, data_dir, AUTHOR_IDS_SCHEMA))


def count_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-null author ids."""
    return CO.count_distinct_authors(_arts(spark, data_dir))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct author ids."""
    return CO.approx_distinct_authors(_arts(spark, data_dir))


def count_author_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author entries, mentions and articles without authors."""
    return CO.count_author_mentions(_arts(spark, data_dir))


# --- articles as a keyed table --------------------------------------------------------------

def dedupe_articles_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole row per non-null article id."""
    return AR.dedupe_articles_by_id(_arts(spark, data_dir))


def find_duplicate_article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article ids stored more than once, with row and version counts."""
    return AR.find_duplicate_article_ids(_arts(spark, data_dir))


def articles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article rows per publication year."""
    return AR.articles_per_year(_arts(spark, data_dir))


def most_referenced_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored articles tied for the most incoming references."""
    return AR.most_referenced_articles(_arts(spark, data_dir))


def merge_dump_into_articles(spark: SparkSession, data_dir: str, out_path: str | None = None
                             ) -> DataFrame:
    """Upsert the dump's accepted records into the store, the latest line per id winning.

    The merged store is written as Parquet (overwrite, so rerunning gives the same store) and
    returned, read back.
    """
    updates = IN.accepted_articles(read_dump_lines(spark, data_dir), keep=("file_name", "line_no"))
    merged = AR.merge_by_id(_arts(spark, data_dir), updates, ["file_name", "line_no"])
    out_path = out_path or work_path(spark, "merged-articles")
    SI.write_parquet(merged, out_path, mode="overwrite")
    return spark.read.schema(ARTICLE_SCHEMA).parquet(out_path)


def update_keyed_store(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """The articles as a store keyed by id, updated in place with the dump's accepted records.

    A store that is already at ``store_path`` is updated; otherwise one is made of the articles first.
    """
    if store_path is None:
        store_path = work_path(spark, "keyed-store")
        VE.create_keyed_store(_arts(spark, data_dir), store_path)
    updates = IN.accepted_articles(read_dump_lines(spark, data_dir), keep=("file_name", "line_no"))
    VE.merge_into_keyed_store(updates, store_path, ["file_name", "line_no"])
    return spark.read.parquet(store_path).select(*ARTICLE_COLUMNS)


def article_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every version of every article in the dump files as a table; returned, read back."""
    records = IN.accepted_articles(read_dump_lines(spark, data_dir), keep=("file_name", "line_no"))
    out_path = out_path or work_path(spark, "article-history")
    SI.write_parquet(VE.article_history(records), out_path, mode="overwrite")
    return spark.read.parquet(out_path)


def distinct_authors_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many authors published in each span of years, from one written sketch per year."""
    sketches = written_once(CO.authors_by_year(_arts(spark, data_dir)), "authors-by-year")
    return CO.distinct_authors_by_period(sketches)


def split_articles_to_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Write the article-author edge table and the author table; return the edges, read back."""
    arts = _arts(spark, data_dir)
    out_dir = out_dir or work_path(spark, "split-articles")
    SI.write_parquet(RS.article_author_edges(arts), f"{out_dir}/article_authors", mode="overwrite")
    SI.write_parquet(AU.dedupe_authors(arts), f"{out_dir}/authors", mode="overwrite")
    return spark.read.parquet(f"{out_dir}/article_authors")


# --- networks -------------------------------------------------------------------------------

def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct articles, citations, h-index and active years of every author."""
    return NE.author_profiles(_arts(spark, data_dir))


def coauthor_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which authors have written together, and on how many articles."""
    return NE.coauthor_network(_arts(spark, data_dir))


def related_articles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The articles most often cited together with each stored article."""
    return NE.related_articles(_arts(spark, data_dir), k)


def citation_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many citations lead from each work to one of the most cited works."""
    return CI.citation_distance(read_works(spark, data_dir))


def citation_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of works that cite each other in a circle."""
    return CI.citation_cycles(read_works(spark, data_dir))


def citation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of preprints that mostly cite each other."""
    return CI.citation_communities(read_preprints(spark, data_dir))


def coauthor_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each author's co-authors work together."""
    return PE.coauthor_clustering(_arts(spark, data_dir))


def same_person_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each author id of the articles and preprints."""
    return PE.same_person_authors(read_works(spark, data_dir))


def suggest_reviewers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Up to ``k`` reviewers for every preprint, from the works it cites."""
    return PE.suggest_reviewers(read_preprints(spark, data_dir), _arts(spark, data_dir), k)


def similar_article_titles(spark: SparkSession, data_dir: str, least: float = 0.8) -> DataFrame:
    """Articles and preprints with a common author and nearly the same title."""
    return TI.similar_titles(read_works(spark, data_dir), least)


def rank_articles_by_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored article's standing in the citation network (PageRank)."""
    return NE.rank_articles_by_influence(_arts(spark, data_dir))


# --- cards ----------------------------------------------------------------------------------

def clean_author_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct author name with its scrubbed form."""
    return CA.clean_author_names(_arts(spark, data_dir))


def clean_author_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct organisation with its scrubbed form."""
    return CA.clean_author_orgs(_arts(spark, data_dir))


def author_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """A card with numArticles 1 for each distinct (name, org) pair."""
    return CA.author_cards(_arts(spark, data_dir))


def author_card_with_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One card per author id with its mention count."""
    return CA.author_cards_with_counts(_arts(spark, data_dir))


def author_card_or_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's stored response, or a card with count 0."""
    return CA.author_cards_or_responses(_arts(spark, data_dir), read_card_responses(spark, data_dir))


def export_author_cards(spark: SparkSession, data_dir: str, out_path: str | None = None,
                        mode: str = "overwrite") -> DataFrame:
    """Write one card per author id as UTF-8 text, one per line; return the ``(id, card)`` rows."""
    cards = CA.author_cards_with_counts(_arts(spark, data_dir))
    cards = written_once(cards, "author-cards-rows")
    out_path = out_path or work_path(spark, "author-cards")
    SI.write_text(cards, "card", out_path, mode)
    return cards


def export_author_cards_with_responses(spark: SparkSession, data_dir: str, out_path: str | None = None,
                                       mode: str = "overwrite") -> DataFrame:
    """Write each author's stored response or zero-count card, one per line; return the rows."""
    cards = CA.author_cards_or_responses(_arts(spark, data_dir), read_card_responses(spark, data_dir))
    cards = written_once(cards, "author-cards-or-responses-rows")
    out_path = out_path or work_path(spark, "author-cards-or-responses")
    SI.write_text(cards, "card", out_path, mode)
    return cards


def article_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article as a JSON object without its null fields."""
    arts = _arts(spark, data_dir)
    return arts.select("id", _to_json().alias("json"))


# --- dump lines and ingest ------------------------------------------------------------------

def drop_frame_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines without the array bracket lines."""
    return IN.drop_frame_lines(read_dump_lines(spark, data_dir))


def strip_leading_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines with their leading commas removed."""
    return read_dump_lines(spark, data_dir).select("line_id", _strip(F.col("value")).alias("value"))


def mask_non_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines with each non-ASCII character replaced by a question mark."""
    return read_dump_lines(spark, data_dir).select("line_id", _mask(F.col("value")).alias("value"))


def parse_article_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict parse of every non-frame, non-blank dump line, with an ok flag."""
    return IN.parse_article_json(read_dump_lines(spark, data_dir))


def parse_article_json_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient parse of every non-frame, non-blank dump line, with an ok flag."""
    return IN.parse_article_json(read_dump_lines(spark, data_dir), lenient=True)


def parse_dump_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled articles parsed after masking raw non-ASCII characters."""
    return IN.parse_dump_ascii(read_dump_lines(spark, data_dir))


def quarantine_rejected_lines(spark: SparkSession, data_dir: str, rejects_path: str | None = None
                              ) -> DataFrame:
    """Write the rejected dump lines as their own table; return them, read back."""
    rejects_path = rejects_path or work_path(spark, "rejected-lines")
    IN.quarantine_rejected_lines(read_dump_lines(spark, data_dir), rejects_path, mode="overwrite")
    return spark.read.parquet(rejects_path)


def repair_dump_to_jsonl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair the dump into zero-filled JSON Lines (rejects beside it); return the lines read back."""
    out_dir = out_dir or work_path(spark, "repaired-dump")
    IN.repair_dump_to_jsonl(read_dump_lines(spark, data_dir), f"{out_dir}/articles",
                            f"{out_dir}/rejects")
    return FI.scan_store(spark, f"{out_dir}/articles", "json")


def convert_dump_to_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Convert the dump into the typed Parquet store (rejects beside it); return it read back."""
    out_dir = out_dir or work_path(spark, "converted-dump")
    IN.convert_dump_to_parquet(read_dump_lines(spark, data_dir), f"{out_dir}/articles",
                               f"{out_dir}/rejects")
    return FI.scan_store(spark, f"{out_dir}/articles", "parquet")


def load_dump_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill a store (articles, authors, edges, rejects) from a folder of raw dump files; return its articles."""
    out_dir = out_dir or work_path(spark, "store")
    IN.build_store(FI.scan_dump_lines(spark, data_dir), out_dir)
    return FI.scan_store(spark, f"{out_dir}/articles", "parquet")


def top_authors_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors tied for the most mentions among the dump's accepted records (parsed once)."""
    accepted = IN.accepted_articles(read_dump_lines(spark, data_dir)).select("authors")
    return AU.top_authors(accepted)


# --- stores and surfaces --------------------------------------------------------------------

def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Parquet article store with its stored schema."""
    return FI.scan_parquet(spark, table_path(data_dir, "articles"))


def scan_parquet_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article id and author ids only, read from the nested column."""
    return FI.scan_parquet_projected(spark, table_path(data_dir, "articles"))


def sink_parquet_append(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Append the articles twice to an empty Parquet folder; return the folder read back."""
    out_path = out_path or work_path(spark, "parquet-append")
    arts = _arts(spark, data_dir)
    SI.write_parquet(arts, out_path)
    SI.write_parquet(arts, out_path)
    return spark.read.schema(ARTICLE_SCHEMA).parquet(out_path)


def sink_jsonl_append(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Append the articles twice as JSON Lines to an empty folder; return it read back."""
    out_path = out_path or work_path(spark, "jsonl-append")
    arts = _arts(spark, data_dir)
    SI.write_jsonl(arts, out_path)
    SI.write_jsonl(arts, out_path)
    return FI.scan_store(spark, out_path, "json")


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mentions SQL twice in one session (the view is replaced, never clashes)."""
    arts = _arts(spark, data_dir)
    SQ.sql_over_views(spark, arts)
    return SQ.sql_over_views(spark, arts)


def _both_stores(spark, data_dir, out_dir) -> tuple[str, str]:
    out_dir = out_dir or work_path(spark, "stores")
    arts = _arts(spark, data_dir)
    SI.write_parquet(arts, f"{out_dir}/parquet", mode="overwrite")
    SI.write_jsonl(arts, f"{out_dir}/json", mode="overwrite")
    return f"{out_dir}/parquet", f"{out_dir}/json"


def query_by_format_and_mode(spark: SparkSession, data_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Write the articles once as JSON Lines and once as Parquet, then run all twelve variants."""
    return MO.query_by_format_and_mode(spark, *_both_stores(spark, data_dir, out_dir))


def top_authors_by_format_and_mode(spark: SparkSession, data_dir: str, out_dir: str | None = None
                                   ) -> DataFrame:
    """Write both stores, then find the authors with most articles in each, through either surface."""
    return MO.top_authors_by_format_and_mode(spark, *_both_stores(spark, data_dir, out_dir))
