"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from bibliolake.operators import articles as AR
from bibliolake.operators import authors as AU
from bibliolake.operators import cards as CA
from bibliolake.operators import counts as CO
from bibliolake.operators import networks as NE
from bibliolake.operators import reshape as RS
from bibliolake.plans import ingest as IN
from bibliolake.plans import jobs
from bibliolake.plans import modes as MO
from bibliolake.sources import files as FI
from bibliolake.sources import sinks as SI
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (jobs.articles_per_author, AU.ARTICLES_PER_AUTHOR_SQL),
    (jobs.max_articles_per_author, AU.MAX_ARTICLES_PER_AUTHOR_SQL),
    (jobs.having_article_count, AU.HAVING_ARTICLE_COUNT_SQL),
    (jobs.filter_equals, AU.FILTER_EQUALS_SQL),
    (jobs.scalar_subquery_max, AU.SCALAR_SUBQUERY_MAX_SQL),
    (jobs.dedupe_authors, AU.DEDUPE_AUTHORS_SQL),
    (jobs.author_min_attributes, AU.AUTHOR_MIN_ATTRIBUTES_SQL),
    (jobs.author_table, AU.AUTHOR_TABLE_SQL),
    (jobs.clean_author_table, AU.CLEAN_AUTHOR_TABLE_SQL),
    (jobs.top_authors, AU.TOP_AUTHORS_SQL),
    (jobs.top_authors_sql, AU.TOP_AUTHORS_MIN_ATTRIBUTES_SQL),
    (jobs.top_authors_by_distinct_articles, AU.TOP_AUTHORS_BY_DISTINCT_ARTICLES_SQL),
    (jobs.top_k_authors, AU.TOP_K_AUTHORS_SQL),
    (jobs.semi_join_ids, AU.SEMI_JOIN_IDS_SQL),
    (jobs.filter_in_list, AU.FILTER_IN_LIST_SQL),
    (jobs.count_articles, CO.COUNT_ARTICLES_SQL),
    (jobs.count_article_ids, CO.COUNT_ARTICLE_IDS_SQL),
    (jobs.count_distinct_author_entries, CO.COUNT_DISTINCT_AUTHOR_ENTRIES_SQL),
    (jobs.count_distinct_authors, CO.COUNT_DISTINCT_AUTHORS_SQL),
    (jobs.count_author_mentions, CO.COUNT_AUTHOR_MENTIONS_SQL),
    (jobs.project_columns, RS.PROJECT_COLUMNS_SQL),
    (jobs.explode_authors, RS.EXPLODE_AUTHORS_SQL),
    (jobs.author_mentions, RS.AUTHOR_MENTIONS_SQL),
    (jobs.sql_over_views, RS.AUTHOR_MENTIONS_SQL),
    (jobs.explode_author_ids, RS.EXPLODE_AUTHOR_IDS_SQL),
    (jobs.article_author_edges, RS.ARTICLE_AUTHOR_EDGES_SQL),
    (jobs.split_articles_to_tables, RS.ARTICLE_AUTHOR_EDGES_SQL),
    (jobs.article_reference_edges, RS.ARTICLE_REFERENCE_EDGES_SQL),
    (jobs.normalize_article, RS.NORMALIZE_ARTICLE_SQL),
    (jobs.find_duplicate_article_ids, AR.FIND_DUPLICATE_ARTICLE_IDS_SQL),
    (jobs.articles_per_year, AR.ARTICLES_PER_YEAR_SQL),
    (jobs.most_referenced_articles, AR.MOST_REFERENCED_ARTICLES_SQL),
    (jobs.clean_author_name, CA.CLEAN_AUTHOR_NAME_SQL),
    (jobs.clean_author_org, CA.CLEAN_AUTHOR_ORG_SQL),
    (jobs.author_card, CA.AUTHOR_CARD_SQL),
    (jobs.author_card_with_count, CA.AUTHOR_CARD_WITH_COUNT_SQL),
    (jobs.export_author_cards, CA.AUTHOR_CARD_WITH_COUNT_SQL),
    (jobs.author_card_or_response, CA.AUTHOR_CARD_OR_RESPONSE_SQL),
    (jobs.export_author_cards_with_responses, CA.AUTHOR_CARD_OR_RESPONSE_SQL),
    (jobs.drop_frame_lines, IN.DROP_FRAME_LINES_SQL),
    (jobs.strip_leading_commas, IN.STRIP_LEADING_COMMAS_SQL),
    (jobs.mask_non_ascii, IN.MASK_NON_ASCII_SQL),
    (jobs.scan_parquet, FI.SCAN_PARQUET_SQL),
    (jobs.scan_parquet_projected, FI.SCAN_PARQUET_PROJECTED_SQL),
    (jobs.sink_parquet_append, SI.TWICE_APPENDED_SQL),
    (jobs.sink_jsonl_append, SI.TWICE_APPENDED_SQL),
    (jobs.query_by_format_and_mode, MO.QUERY_BY_FORMAT_AND_MODE_SQL),
    (jobs.top_authors_by_format_and_mode, MO.TOP_AUTHORS_BY_FORMAT_AND_MODE_SQL),
    (jobs.author_profiles, NE.AUTHOR_PROFILES_SQL),
    (jobs.coauthor_network, NE.COAUTHOR_NETWORK_SQL),
    (jobs.related_articles, NE.RELATED_ARTICLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, which, job, sql, request):
    data_dir = request.getfixturevalue("sf_dir" if which == "sf0.01" else "odd_dir")
    assert_same(job(spark, data_dir), duck_for(data_dir), sql)
