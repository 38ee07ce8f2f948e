"""Importance resampling against a plain statement of its scores."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from bibliolake.llm import resampling

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, weight string, position int, enough string"


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000
                        for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def expected(docs: list[tuple], target: list[str | None], percent: int) -> Counter:
    held = [(d, *features(t)) for d, t in docs]
    corpus, goal = Counter(b for h in held for b in h[2]), Counter(b for t in target for b in features(t)[1])
    in_corpus, in_goal = sum(corpus.values()) + 10_000, sum(goal.values()) + 10_000
    gain = [math.floor(1000 * math.log((goal[b] + 1) * in_corpus / ((corpus[b] + 1) * in_goal))) for b in range(10_000)]
    scored = []
    for doc_id, n, buckets in held:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, len(buckets), weight, weight + noise, n >= 20))
    enough = sorted((s for s in scored if s[4]), key=lambda s: (-s[3], s[0] is not None, s[0]))
    drawn = enough[:len(enough) * percent // 100]
    return Counter((*s[:4], k + 1) for k, s in enumerate(drawn)) + Counter(
        (*s[:4], None) for s in enough[len(drawn):] + [s for s in scored if not s[4]])


def test_scores_and_draws(spark):
    pick = random.Random(5)
    words = "ash Birch CEDAR don't elm-tree 3 éclair ÀB 漢字かな x9 ß".split()
    docs = [(i, " ".join(pick.choices(words, k=pick.randrange(60)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, " ,.\n"), (203, "ash " * 30_000), (204, "漢" * 400_000), (205, "a b " * 10)]
    docs += [docs[7], docs[7], (None, docs[9][1] + " ash" * 20), (206, docs[8][1])]
    target = ["elm-tree éclair 3", None, "", "Cedar ash cedar"]
    df = spark.createDataFrame([(*d, "w", 1, "e") for d in docs], SCHEMA).repartition(3)
    got = resampling.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert Counter(map(tuple, got.collect())) == expected(docs, target, 30)


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "one two three " * 9)], "doc_id long, text string")
    none = some.where("false")
    assert resampling.resample(none, some).count() == 0
    assert [r["rank"] for r in resampling.resample(some, none, percent=100).collect()] == [1]


def test_checksums_of_short_and_long_strings():
    data = np.frombuffer(bytes(random.Random(1).randrange(256) for _ in range(200_000)), np.uint8)
    start = np.array([0, 5, 5, *range(50), 9, 100])
    size = np.array([0, 1, 1, *[7] * 50, 65_535, 150_000])
    want = [zlib.crc32(data[s:s + n]) for s, n in zip(start, size)]
    assert resampling.checksums(data, start, size).tolist() == want
