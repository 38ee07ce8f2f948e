"""Distances, circles and communities of citations, against direct searches in plain Python."""

from __future__ import annotations

import random
from collections import Counter, deque

import pytest

from bibliolake.operators import citations as CI
from bibliolake.plans import jobs
from bibliolake.sources.tables import read_preprints, read_works


def network(rows) -> tuple[set, set]:
    ids = {r.id for r in rows if r.id is not None}
    return ids, {(r.id, b) for r in rows if r.id is not None for b in r.references or [] if b in ids and b != r.id}


def reached(edges, start) -> dict:
    """Every work that ``edges`` lead to from the works ``start``, with its distance."""
    ahead: dict = {}
    for a, b in edges:
        ahead.setdefault(a, []).append(b)
    found, queue = dict.fromkeys(start, 0), deque(start)
    while queue:
        a = queue.popleft()
        for b in ahead.get(a, []):
            if b not in found:
                found[b] = found[a] + 1
                queue.append(b)
    return found


def distances(rows) -> set:
    _, edges = network(rows)
    n = Counter(b for _, b in edges)
    return set(reached([(b, a) for a, b in edges], [i for i in n if n[i] == max(n.values())]).items())


def circles(rows) -> set:
    _, edges = network(rows)
    # Only works that lead somewhere and are led to can be in a circle.
    before = None
    while edges != before:
        before, citing, cited = edges, {a for a, _ in edges}, {b for _, b in edges}
        edges = {(a, b) for a, b in edges if a in cited and b in citing}
    leads = {a: set(reached(edges, [a])) for a, _ in edges}
    groups = {a: {b for b in leads[a] if a in leads[b]} for a in leads}
    return {(a, min(g), len(g)) for a, g in groups.items() if len(g) > 1}


def communities(rows, rounds: int = 20) -> set:
    ids, edges = network(rows)
    near = {i: {i} for i in ids}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    label = {i: i for i in ids}
    for _ in range(rounds):
        votes = {i: Counter(label[j] for j in near[i]) for i in ids}
        label = {i: min(v, key=lambda c: (-v[c], c)) for i, v in votes.items()}
    sizes = Counter(label.values())
    return {(i, c, sizes[c]) for i, c in label.items()}


def works(spark, references: dict):
    return spark.createDataFrame(list(references.items()), "id long, references array<long>")


def tangled() -> dict:
    """Circles of several lengths, paths between them, works that cite themselves, and a hub."""
    pick = random.Random(8)
    refs = {i: [pick.randrange(60) for _ in range(pick.randrange(3))] for i in range(60)}
    refs |= {i: [i + 1] for i in range(100, 118)} | {118: [100, 7], 119: [119], 120: None, 121: [999, None, 120]}
    refs |= {200: [201], 201: [200, 202], 202: [203], 203: [202]}
    return refs | {i: [200] for i in range(300, 330)}


def test_tangled_network(spark):
    df = works(spark, tangled())
    rows = df.collect()
    assert set(map(tuple, CI.citation_distance(df).collect())) == distances(rows)
    assert set(map(tuple, CI.citation_cycles(df).collect())) == circles(rows)
    assert set(map(tuple, CI.citation_communities(df, rounds=4).collect())) == communities(rows, 4)
    starts = works(spark, {203: None, 12345: None})
    assert {r.id: r.distance for r in CI.citation_distance(df, starts).collect()}[200] == 3


def test_long_paths_outside_circles_dont_rewrite_the_others(spark, monkeypatch):
    """A path is taken out work by work. The citations that stay aren't written again each time."""
    edges = spark.createDataFrame([(i, i ^ 1) for i in range(200)] + [(i, i + 1) for i in range(300, 320)], "citing long, cited long")
    rows = []
    write = CI.written_once

    def counted(df, name):
        out = write(df, name)
        rows.append(out.count())
        return out

    monkeypatch.setattr(CI, "written_once", counted)
    assert CI._trimmed(edges).count() == 200
    assert sum(rows) < 1500


def test_no_works_and_no_citations(spark):
    for df in (works(spark, {1: None}), works(spark, {1: None}).where("id < 0")):
        assert CI.citation_distance(df).count() == CI.citation_cycles(df).count() == 0
        assert CI.citation_communities(df).count() == df.count()


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_stored_works(spark, which, request):
    data_dir = request.getfixturevalue(which)
    rows = read_works(spark, data_dir).select("id", "references").collect()
    for job, want in ((jobs.citation_distance, distances(rows)), (jobs.citation_cycles, circles(rows)),
                      (jobs.citation_communities, communities(read_preprints(spark, data_dir).collect()))):
        got = job(spark, data_dir).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want
