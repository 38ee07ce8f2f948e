"""Dump repair and parsing against the plain-Python statement of the rules."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from bibliolake.plans import ingest as IN
from bibliolake.plans import jobs
from bibliolake.sources.tables import read_articles, read_dump_lines
from tests import bruteforce as B
from tests.compare import normal


def _lines(spark, data_dir):
    return [(r.line_id, r.file_name, r.line_no, r.value) for r in read_dump_lines(spark, data_dir).collect()]


def _expected(lines, lenient=False, mask=False):
    return {lid: B.classify(v, lenient=lenient, mask=mask) for lid, _, _, v in lines}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("lenient", [False, True])
def test_parse_article_json_matches_rules(spark, data_dir, lenient):
    want = _expected(_lines(spark, data_dir), lenient=lenient)
    job = jobs.parse_article_json_lenient if lenient else jobs.parse_article_json
    got = {r.line_id: r for r in job(spark, data_dir).collect()}
    assert set(got) == {k for k, (kind, _) in want.items() if kind in ("accepted", "rejected")}
    for lid, row in got.items():
        kind, rec = want[lid]
        assert row.ok == (kind == "accepted"), (lid, row)
        fields = normal(tuple(row[c] for c in B.COLUMNS))
        assert fields == (normal(rec) if row.ok else (None,) * 13), lid


def test_lines_partition_into_four_kinds(spark, data_dir):
    lines = read_dump_lines(spark, data_dir)
    kinds = {r.kind: r["count"] for r in IN.classify_lines(lines).groupBy("kind").count().collect()}
    want = Counter(kind for kind, _ in _expected(_lines(spark, data_dir)).values())
    assert kinds == dict(want)
    assert sum(kinds.values()) == lines.count()


def test_quarantine_and_convert(spark, data_dir):
    lines = _lines(spark, data_dir)
    want = _expected(lines)
    rejected = {r.line_id for r in jobs.quarantine_rejected_lines(spark, data_dir).collect()}
    assert rejected == {k for k, (kind, _) in want.items() if kind == "rejected"}
    converted = Counter(normal(r) for r in jobs.convert_dump_to_parquet(spark, data_dir).collect())
    assert converted == Counter(normal(rec) for kind, rec in want.values() if kind == "accepted")


def test_repair_zero_fills(spark, data_dir):
    want = Counter(
        normal(B.zero_fill(rec)) for kind, rec in _expected(_lines(spark, data_dir)).values()
        if kind == "accepted"
    )
    got = Counter(normal(r) for r in jobs.repair_dump_to_jsonl(spark, data_dir).collect())
    assert got == want


def test_parse_dump_ascii_masks_raw_characters(spark, data_dir):
    want = Counter(
        normal(B.zero_fill(rec))
        for kind, rec in _expected(_lines(spark, data_dir), mask=True).values() if kind == "accepted"
    )
    got = Counter(normal(r) for r in jobs.parse_dump_ascii(spark, data_dir).collect())
    assert got == want


def test_top_authors_from_dump(spark, data_dir):
    accepted = [rec for kind, rec in _expected(_lines(spark, data_dir)).values() if kind == "accepted"]
    got = {tuple(r) for r in jobs.top_authors_from_dump(spark, data_dir).collect()}
    assert got == B.top_authors(accepted)


def test_union_batches_keeps_everything(spark, data_dir):
    accepted = [rec for kind, rec in _expected(_lines(spark, data_dir)).values() if kind == "accepted"]
    stored = [normal(r) for r in read_articles(spark, data_dir).collect()]
    got = Counter(normal(r) for r in jobs.union_batches(spark, data_dir).collect())
    assert got == Counter(stored) + Counter(normal(r) for r in accepted)


def test_merge_dump_into_articles(spark, data_dir):
    lines = _lines(spark, data_dir)
    latest = {}
    for lid, fname, lno, value in lines:
        kind, rec = B.classify(value)
        if kind == "accepted" and rec[0] is not None:
            if rec[0] not in latest or (fname, lno) > latest[rec[0]][0]:
                latest[rec[0]] = ((fname, lno), normal(rec))
    stored = {}
    for r in read_articles(spark, data_dir).collect():
        if r.id is not None:
            stored.setdefault(r.id, set()).add(normal(r))
    got = jobs.merge_dump_into_articles(spark, data_dir).collect()
    ids = [r.id for r in got]
    assert len(ids) == len(set(ids)) == len(set(stored) | set(latest))
    for r in got:
        row = normal(r)
        if r.id in latest:
            assert row == latest[r.id][1]
        else:
            assert row in stored[r.id]


def test_dedupe_articles_by_id(spark, data_dir):
    stored = {}
    for r in read_articles(spark, data_dir).collect():
        if r.id is not None:
            stored.setdefault(r.id, set()).add(normal(r))
    got = jobs.dedupe_articles_by_id(spark, data_dir).collect()
    assert sorted(r.id for r in got) == sorted(stored)
    assert all(normal(r) in stored[r.id] for r in got)


def test_approx_distinct_within_five_percent(spark, data_dir):
    exact = jobs.count_distinct_authors(spark, data_dir).first().n_authors
    est = jobs.approx_distinct_authors(spark, data_dir).first().n_authors_estimate
    assert abs(est - exact) <= 0.05 * exact


def test_limit_rows(spark, data_dir):
    stored = Counter((r.id, r.title, r.year) for r in read_articles(spark, data_dir).collect())
    got = Counter(tuple(r) for r in jobs.limit_rows(spark, data_dir, 20).collect())
    assert sum(got.values()) == min(20, sum(stored.values()))
    assert not got - stored


def test_article_to_json_round_trips(spark, data_dir):
    import json

    rows = {}
    for r in read_articles(spark, data_dir).collect():
        rows.setdefault(r.id, []).append(r)
    for r in jobs.article_to_json(spark, data_dir).collect():
        obj = json.loads(r.json)
        assert all(v is not None for v in obj.values())
        match = [
            s for s in rows[r.id]
            if all(obj.get(c) == (s[c] if c != "authors" or s[c] is None else [
                None if a is None else {k: v for k, v in a.asDict().items() if v is not None}
                for a in s[c]]) for c in B.COLUMNS)
        ]
        assert match, r.json
