"""Plan checks: nested columns are pruned, no Python runs in a plan, work is shared."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from bibliolake.plans import ingest as IN
from bibliolake.plans import jobs
from bibliolake.sources.files import scan_dump_lines
from bibliolake.sources.tables import read_dump_lines

ID_ONLY = "struct<authors:array<struct<id:bigint>>>"


def plan_text(df, executed: bool = False, mode: str = "formatted") -> str:
    if executed:
        df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (\S+)", text)


@pytest.mark.parametrize("job", [jobs.articles_per_author, jobs.count_distinct_authors,
                                 jobs.count_author_mentions, jobs.max_articles_per_author,
                                 jobs.count_distinct_author_entries])
def test_counting_reads_only_nested_ids(spark, sf_dir, job):
    schemas = read_schemas(plan_text(job(spark, sf_dir)))
    assert schemas and all(s == ID_ONLY for s in schemas), schemas


@pytest.mark.parametrize("job", [jobs.top_authors, jobs.top_authors_sql, jobs.top_k_authors,
                                 jobs.top_authors_by_distinct_articles])
def test_names_are_aggregated_before_they_are_shuffled(spark, sf_dir, job):
    """With joins that can't be broadcast when planned, no mention is shuffled with its strings."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    try:
        text = plan_text(job(spark, sf_dir), mode="simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = text.splitlines()
    for line, below in zip(lines, lines[1:]):
        assert not ("Exchange hashpartitioning(id#" in line and re.search("Generate|Project", below)), line


def test_building_an_ingest_plan_runs_no_job(spark, tmp_path):
    (tmp_path / "dump.json").write_text('[\n{"id":1}\n,{"id":2}\n]\n')
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "only plans")
    IN.accepted_articles(scan_dump_lines(spark, str(tmp_path)))
    started = tracker.getJobIdsForGroup("planning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not list(started)


def _batch_jobs():
    skip = {"merge_dump_into_articles", "split_articles_to_tables", "quarantine_rejected_lines",
            "repair_dump_to_jsonl", "convert_dump_to_parquet", "sink_parquet_append",
            "sink_jsonl_append", "query_by_format_and_mode", "export_author_cards",
            "export_author_cards_with_responses"}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in skip:
            yield name, fn


@pytest.mark.parametrize("name,job", list(_batch_jobs()), ids=[n for n, _ in _batch_jobs()])
def test_no_python_in_plans(spark, sf_dir, name, job):
    text = plan_text(job(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text, (name, node)


def test_dump_lines_are_parsed_once(spark, sf_dir):
    lines = read_dump_lines(spark, sf_dir)
    for df in (IN.accepted_articles(lines), IN.rejected_lines(lines), IN.classify_lines(lines),
               IN.parse_article_json(lines), IN.parse_article_json(lines, lenient=True)):
        text = plan_text(df, mode="extended")
        optimized = text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
        assert optimized.count("from_json") == 2  # the record, and its syntax
