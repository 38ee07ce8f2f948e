"""Influence scores against a direct solution, and a store filled from raw dump files."""

from __future__ import annotations

import json

import numpy as np
import pytest

from bibliolake.operators.networks import rank_articles_by_influence
from bibliolake.plans import ingest as IN
from bibliolake.schema import ARTICLE_SCHEMA
from bibliolake.session import work_path
from bibliolake.sources.files import scan_dump_lines
from bibliolake.sources.tables import read_articles


def solved(rows) -> dict[int, float]:
    ids = sorted({r.id for r in rows if r.id is not None})
    at = {i: k for k, i in enumerate(ids)}
    edges = {(at[r.id], at[b]) for r in rows if r.id is not None for b in (r.references or [])
             if b in at and b != r.id}
    passes = np.zeros((len(ids), len(ids)))
    for a, b in edges:
        passes[b, a] = 1
    cites = passes.sum(axis=0)
    passes = np.where(cites > 0, passes / np.maximum(cites, 1), 1 / len(ids))
    score = np.linalg.solve(np.eye(len(ids)) - 0.85 * passes, np.full(len(ids), 0.15 / len(ids)))
    return dict(zip(ids, score))


def graph(spark, references: dict):
    return spark.createDataFrame([(i, refs) for i, refs in references.items()], "id long, references array<long>")


@pytest.mark.parametrize("references", [
    {1: [2], 2: [3], 3: [1], 4: [1, 1, None, 99], 5: None},
    {1: [2], 2: [1], 3: [1]},  # a cycle of two, whose gains alternate
    {1: [], 2: [2]},
])
def test_influence_of_small_networks(spark, references):
    df = graph(spark, references)
    want, got = solved(df.collect()), {r.id: r.score for r in rank_articles_by_influence(df).collect()}
    assert got == pytest.approx(want, rel=1e-3)


def test_influence_of_stored_articles(spark, small_dir):
    df = read_articles(spark, small_dir)
    want, got = solved(df.collect()), {r.id: r.score for r in rank_articles_by_influence(df).collect()}
    assert got == pytest.approx(want, rel=1e-3)
    assert sum(got.values()) == pytest.approx(1)


def test_influence_without_articles(spark):
    assert rank_articles_by_influence(spark.createDataFrame([], ARTICLE_SCHEMA)).isEmpty()


def test_store_from_raw_files(spark, tmp_path):
    # Dump lines made up for this test.
    author = {"id": 7, "name": "A", "org": None}
    (tmp_path / "a.json").write_text("\n".join([
        "[", json.dumps({"id": 1, "title": "old"}), "," + json.dumps({"id": 2, "title": "two", "authors": [author]}),
        ',{"title": "no id"}', ",broken", "]"]) + "\n")
    (tmp_path / "b.json").write_text('[\r\n{"id": 1, "title": "new", "authors": [{"id": 8}]}\r\n]\r\n')
    tables = []
    for _ in range(2):
        out = work_path(spark, "store")
        IN.build_store(scan_dump_lines(spark, str(tmp_path)), out)
        tables.append({t: sorted(map(tuple, spark.read.parquet(f"{out}/{t}").select(*columns).collect()))
                       for t, columns in {"articles": ["id", "title"], "article_authors": ["article_id", "author_id"],
                                          "authors": ["id", "name"], "rejects": ["file_name", "line_no", "value"]}.items()})
    assert tables[0] == tables[1] == {
        "articles": [(1, "new"), (2, "two")], "article_authors": [(1, 8), (2, 7)], "authors": [(7, "A"), (8, None)],
        "rejects": [("a.json", 4, ',{"title": "no id"}'), ("a.json", 5, ",broken")]}
