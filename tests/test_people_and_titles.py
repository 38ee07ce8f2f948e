"""Co-authors, persons, reviewers, similar titles, periods and histories against plain Python."""

from __future__ import annotations

import os
import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from bibliolake.operators import versions as VE
from bibliolake.plans import jobs
from bibliolake.schema import ARTICLE_COLUMNS
from bibliolake.sources.tables import read_articles, read_dump_lines, read_preprints, read_works
from tests import bruteforce as B


@pytest.fixture(params=["sf_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def author_ids(row) -> set[int]:
    return {a.id for a in row.authors or [] if a is not None and a.id is not None}


def coauthors(rows) -> dict[int, set]:
    near = defaultdict(set)
    for r in rows:
        ids = author_ids(r)
        for a in ids:
            near[a] |= ids - {a}
    return near


def runs(text: str, kinds: tuple[str, ...]) -> list[str]:
    return "".join(c if unicodedata.category(c).startswith(kinds) else " " for c in text).split(" ")


def test_coauthor_clustering(spark, data_dir):
    near = coauthors(r for r in read_articles(spark, data_dir).collect() if r.id is not None)
    want = {}
    for a, others in near.items():
        if others:
            linked = sum(len(near[b] & others) for b in others) // 2
            n = len(others)
            want[a] = (n, linked, linked / (n * (n - 1) / 2) if n > 1 else None)
    got = jobs.coauthor_clustering(spark, data_dir).collect()
    assert {r.author_id: (r.n_coauthors, r.n_linked, r.clustering) for r in got} == want and len(got) == len(want)


def test_same_person_authors(spark, data_dir):
    rows = read_works(spark, data_dir).collect()
    near, forms = coauthors(rows), defaultdict(set)
    for r in rows:
        for a in r.authors or []:
            if a is not None and a.id is not None and a.name is not None:
                words = [w for w in runs(re.sub("#.*?#", "", a.name, flags=re.S), ("L",)) if w]
                if words:
                    forms[words[0][0].lower(), words[-1].lower()].add(a.id)
    person = {a: a for a in set().union(*map(author_ids, rows))}

    def root(a):
        while person[a] != a:
            a = person[a]
        return a

    for ids in forms.values():
        for a, b in combinations(ids, 2):
            if len(near[a] & near[b]) >= 2:
                a, b = sorted((root(a), root(b)))
                person[b] = a
    roots = {a: root(a) for a in person}
    sizes = Counter(roots.values())
    got = jobs.same_person_authors(spark, data_dir).collect()
    assert Counter(map(tuple, got)) == Counter((a, p, sizes[p]) for a, p in roots.items())


def test_suggest_reviewers(spark, data_dir):
    preprints, articles = ([r for r in t.collect() if r.id is not None] for t in (
        read_preprints(spark, data_dir), read_articles(spark, data_dir)))
    wrote, near, cites = defaultdict(set), coauthors(preprints + articles), defaultdict(set)
    for r in preprints + articles:
        wrote[r.id] |= author_ids(r)
    for r in preprints:
        cites[r.id] |= {b for b in r.references or [] if b is not None}
    want = set()
    for p, cited in cites.items():
        own = wrote[p]
        counts = Counter(a for b in cited for a in wrote.get(b, ()) if a not in own and not near[a] & own)
        best = sorted(counts, key=lambda a: (-counts[a], a))[:5]
        want |= {(p, a, counts[a], k + 1) for k, a in enumerate(best)}
    got = jobs.suggest_reviewers(spark, data_dir).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_reviewers_never_broadcast_coauthor_pairs(spark, data_dir):
    plan = jobs.suggest_reviewers(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[author_id#\d+L, coauthor_id#\d+L\].*LeftSemi", plan)


def test_similar_article_titles(spark, data_dir):
    titles, wrote, by_author = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in read_works(spark, data_dir).collect():
        if r.id is not None:
            titles[r.id].add(frozenset(w for w in runs((r.title or "").lower(), ("L", "Nd")) if w))
            wrote[r.id] |= author_ids(r)
            for a in author_ids(r):
                by_author[a].add(r.id)
    want = {}
    for a, b in {p for ids in by_author.values() for p in combinations(sorted(ids), 2)}:
        best = max((len(x & y) / len(x | y) for x in titles[a] for y in titles[b] if x and y), default=0)
        if best >= 0.8:
            want[a, b] = best
    got = jobs.similar_article_titles(spark, data_dir).collect()
    assert {(r.id, r.similar_id): r.similarity for r in got} == pytest.approx(want) and len(got) == len(want)


def test_distinct_authors_by_period(spark, data_dir):
    active = defaultdict(set)
    for r in read_articles(spark, data_dir).collect():
        if r.year and author_ids(r):
            active[r.year] |= author_ids(r)
    got = {(r.first_year, r.last_year): r.n_authors_estimate for r in jobs.distinct_authors_by_period(spark, data_dir).collect()}
    want = {}
    for first in active:
        seen: set = set()
        for last in sorted(y for y in active if y >= first):
            seen |= active[last]
            want[first, last] = len(seen)
    assert got == pytest.approx(want, rel=0.05)


def accepted(spark, data_dir) -> list[tuple]:
    """``(file_name, line_no, record)`` of every accepted dump line with an id, in order."""
    out = []
    for r in read_dump_lines(spark, data_dir).collect():
        text = r.value.removesuffix("\r")
        if text not in ("[", "]") and text.strip(" \t\n\x0b\x0c\r"):
            try:
                record = B.record(text.lstrip(","))
            except B.Reject:
                continue
            if record[0] is not None:
                out.append((r.file_name, r.line_no, record))
    return sorted(out, key=lambda x: x[:2])


def plain(value):
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def test_article_history(spark, data_dir):
    last = {(record[0], name): plain(record) for name, _, record in accepted(spark, data_dir)}
    versions = defaultdict(list)
    for (i, name), record in sorted(last.items(), key=lambda x: x[0]):
        if not versions[i] or versions[i][-1][1] != record:
            versions[i].append((name, record))
    want = Counter()
    for i, held in versions.items():
        for k, (name, record) in enumerate(held):
            want[i, k + 1, name, held[k + 1][0] if k + 1 < len(held) else None, *record[1:]] += 1
    history = jobs.article_history(spark, data_dir)
    assert Counter(plain(tuple(r)) for r in history.collect()) == want
    files = sorted({name for _, name in last})
    middle = files[len(files) // 2]
    stood = {i: record for (i, name), record in sorted(last.items(), key=lambda x: x[0]) if name <= middle}
    assert Counter(plain(tuple(r)) for r in VE.articles_as_of(history, middle).collect()) == Counter(stood.values())


def test_keyed_store_replaces_only_touched_buckets(spark, small_dir, tmp_path):
    articles = read_articles(spark, small_dir)
    path = str(tmp_path / "store")
    VE.create_keyed_store(articles, path, buckets=16)

    def files() -> set:
        return {(os.path.basename(d), f) for d, _, names in os.walk(path) for f in names if f.startswith("part-")}

    before, first = files(), articles.where("id IS NOT NULL").first()
    update = spark.createDataFrame([first], articles.schema).selectExpr(
        *[c if c != "title" else "'new title' AS title" for c in ARTICLE_COLUMNS], "1 AS turn")
    for _ in range(2):
        touched = VE.merge_into_keyed_store(update, path, ["turn"])
        assert len(touched) == 1
        assert {f for f in before ^ files() if not f[0].endswith(f"={touched[0]}")} == set()
    stored = spark.read.parquet(path)
    assert stored.where(stored.id == first.id).first().title == "new title"
    assert stored.count() == articles.where("id IS NOT NULL").select("id").distinct().count()


def test_updated_store_equals_the_merged_one(spark, small_dir):
    updated, merged = jobs.update_keyed_store(spark, small_dir), jobs.merge_dump_into_articles(spark, small_dir)
    assert Counter(plain(tuple(r)) for r in updated.collect()) == Counter(plain(tuple(r)) for r in merged.collect())
