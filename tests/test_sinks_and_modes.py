"""Save modes, written folders, the twelve variants and the upsert's idempotence."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from bibliolake.operators import articles as AR
from bibliolake.operators import authors as AU
from bibliolake.plans import ingest as IN
from bibliolake.plans import jobs
from bibliolake.plans.modes import run_query
from bibliolake.schema import ARTICLE_SCHEMA
from bibliolake.session import work_path
from bibliolake.sources import sinks as SI
from bibliolake.sources.tables import read_articles, read_dump_lines, table_path
from tests.compare import normal


def test_unknown_format_mode_or_query_raises(spark, small_dir):
    path = table_path(small_dir, "articles")
    with pytest.raises(ValueError):
        run_query(spark, path, "csv", "count", "api")
    with pytest.raises(ValueError):
        run_query(spark, path, "parquet", "count", "rdd")
    with pytest.raises(ValueError):
        run_query(spark, path, "parquet", "median", "api")
    with pytest.raises(ValueError):
        SI.write_parquet(read_articles(spark, small_dir), work_path(spark, "x"), mode="merge")


def test_overwrite_holds_each_row_once(spark, small_dir):
    arts = read_articles(spark, small_dir)
    out = work_path(spark, "overwrite")
    SI.write_parquet(arts, out)
    SI.write_parquet(arts, out, mode="overwrite")
    back = Counter(normal(r) for r in spark.read.schema(ARTICLE_SCHEMA).parquet(out).collect())
    assert back == Counter(normal(r) for r in arts.collect())


def test_variants_agree_across_formats(spark, sf_dir):
    rows = jobs.query_by_format_and_mode(spark, sf_dir).collect()
    assert len(rows) == 12
    by = {(r.query, r.read_format, r.mode): (r.result, r.n_rows) for r in rows}
    for (query, fmt, mode), value in by.items():
        assert by[(query, "json", mode)] == by[(query, "parquet", mode)] == value
    assert by[("most_articles", "json", "api")] == by[("most_articles", "json", "sql")]


def test_merge_is_idempotent(spark, sf_dir):
    updates = IN.accepted_articles(read_dump_lines(spark, sf_dir), keep=("file_name", "line_no"))
    once = AR.merge_by_id(read_articles(spark, sf_dir), updates, ["file_name", "line_no"])
    twice = AR.merge_by_id(once, updates, ["file_name", "line_no"])
    assert Counter(normal(r) for r in once.collect()) == Counter(normal(r) for r in twice.collect())


def test_exported_cards_are_one_valid_line_each(spark, sf_dir):
    out = work_path(spark, "cards")
    rows = jobs.export_author_cards(spark, sf_dir, out_path=out).collect()
    lines = [r.value for r in spark.read.text(out).collect()]
    assert Counter(lines) == Counter(r.card for r in rows)
    assert all(set(json.loads(x)) == {"name", "org", "numArticles", "id"} for x in lines)
    out2 = work_path(spark, "cards-or-responses")
    rows2 = jobs.export_author_cards_with_responses(spark, sf_dir, out_path=out2).collect()
    assert spark.read.text(out2).count() == len(rows2)


def test_split_writes_author_table(spark, sf_dir):
    out = work_path(spark, "split")
    jobs.split_articles_to_tables(spark, sf_dir, out_dir=out)
    authors = Counter(tuple(r) for r in spark.read.parquet(f"{out}/authors").collect())
    assert authors == Counter(tuple(r) for r in AU.dedupe_authors(read_articles(spark, sf_dir)).collect())


def test_ingest_writes_rejects_beside_articles(spark, sf_dir):
    out = work_path(spark, "repair")
    jobs.repair_dump_to_jsonl(spark, sf_dir, out_dir=out)
    rejects = Counter(tuple(r) for r in spark.read.parquet(f"{out}/rejects").collect())
    assert rejects == Counter(tuple(r) for r in IN.rejected_lines(read_dump_lines(spark, sf_dir)).collect())
    text = spark.read.text(f"{out}/articles").collect()
    assert all(json.loads(r.value)["id"] is not None for r in text)
