"""Mixing sources: targets, whole copies and fair draws."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from bibliolake.llm import mixing

SCHEMA = "doc_id long, text string, source string, key string, words int, p double, target string"


def targets(sizes: dict) -> dict:
    """Shares by weight 1, 2, 3 in code-point order; what exceeds three times a source goes to the others."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-8")))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        rest = [s for s in order if s not in full]
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = left / sum(weight[s] for s in rest) if rest else 0
        above = {s for s in rest if 3 * sizes[s] < weight[s] * share}
        if not above:
            return {s: 3 * sizes[s] if s in full else weight[s] * share for s in order}
        full |= above


def documents():
    pick = random.Random(3)
    rows = [(i, "w " * int(pick.lognormvariate(3, 1)), pick.choice(["a", "a", "a", "B", "é", "ﬀ", "𐀀", None]))
            for i in range(900)]
    rows += [(1000, "long " * 30_000, "a"), (1001, None, "a"), (1002, " \t\n", "B"), (1003, "one word x\x0by", "tiny"),
             (1004, "x" * 2_000_000, "B"), (1005, None, "nothing"), (None, "no id", "B"), (None, "no id either", "B")]
    return [*rows, rows[5], rows[5]]


@pytest.mark.parametrize("group", [4, 128])
def test_sources_meet_their_targets(spark, group):
    rows = documents()
    df = spark.createDataFrame([(*r, "k", 1, .5, "t") for r in rows], SCHEMA)
    got = mixing.mix(df, group=group).collect()
    size = {(i, s): len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, s in rows if i is not None}
    assert Counter((r.doc_id, r.source) for r in got) == Counter((i, s) for i, _, s in rows)
    assert all(r.size == size[r.doc_id, r.source] for r in got if r.doc_id is not None)
    sizes, taken, parts = defaultdict(int), defaultdict(int), Counter()
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
        parts[r.source] += r.size > 0 and r.taken % r.size > 0
    want = targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert taken == pytest.approx(want, abs=2)
    assert max(parts.values()) <= 3  # repeated rows share the part
    again = mixing.mix(df.repartition(7), group=group).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_draws_are_fair(spark):
    """Over many sources alike, every document is taken as often as its source's target asks for."""
    sizes, sources = [1, 2, 40, 9], 900
    docs = [(len(sizes) * s + k, "w " * n, f"s{s:04}") for s in range(sources) for k, n in enumerate(sizes)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    copies = Counter()
    for r in mixing.mix(df, group=3).collect():
        copies[int(r.source[1:]) % 3, r.size] += r.taken / r.size / (sources / 3)
    assert all(abs(copies[weight, size] - (weight + 1) / 2) < 0.12 for weight in range(3) for size in sizes)


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_no_python_workers(spark):
    df = spark.createDataFrame(documents(), "doc_id long, text string, source string")
    assert "Python" not in mixing.mix(df)._jdf.queryExecution().toString()
