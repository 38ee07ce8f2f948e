"""The corpus operators against plain statements of what they do, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bibliolake.llm import (
    decontamination,
    language,
    licenses,
    packing,
    prefix_tokens,
    quality,
    repeats,
    search,
    sharding,
    simhash,
    word_tokens,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "ash birch cedar dogwood elm fir ginkgo hazel ivy juniper kauri larch maple nutmeg oak pine".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies and a shared passage, and odd rows."""
    passage = prose(99, 60)
    texts = [prose(i, 30 + 20 * i) for i in range(20)]
    texts += [texts[5], texts[5], texts[9] + " oak", f"{prose(50, 20)} {passage} {prose(51, 9)}", f"é {passage} ü"]
    texts += [None, "", " \n\t", "x", "a" * 450, "ß" * 130, texts[3][:120]]
    out = [(i, t, ("en", "de", None)[i % 3], ("web", None)[i % 5 == 0], len(t or "")) for i, t in enumerate(texts)]
    return [*out, out[2], (None, texts[4], "en", "web", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_gapless_and_near_equal(docs, empty, rows):
    got = sharding.pack_into_shards(docs, shards=3).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    for shard in range(3):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(3)]
    assert max(sizes) < 1.2 * min(sizes)
    assert sharding.pack_into_shards(empty).count() == 0


def test_a_large_group_is_split(spark):
    same = spark.createDataFrame([(i, "the same text") for i in range(400)], "doc_id long, text string")
    counts = Counter(r.shard for r in sharding.pack_into_shards(same, shards=4).collect())
    assert len(counts) == 4 and max(counts.values()) < 1.5 * min(counts.values())


def test_equal_texts_share_a_shard(spark):
    texts = [prose(i // 2, 3 + i // 2 % 7 * 20) for i in range(800)] + ["half a shard of equal texts " * 15] * 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sharding.pack_into_shards(docs, shards=4).collect()
    shards = {}
    for r in got:
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(got) == len(texts) and all(len(s) == 1 for s in shards.values())
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r.size
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_short_documents_fill_their_sequences(spark):
    docs = spark.range(16_000).selectExpr("id AS doc_id", "concat('source', id % 5) AS source", "id AS cluster",
                                          "10L AS n_tokens")
    got = packing.pack_sequences(docs).groupBy("sequence").sum("n_tokens").collect()
    assert sum(r[1] for r in got) == 160_000 and max(r[1] for r in got) <= 2048
    assert len(got) <= 90  # 79 would be full to the last token


@pytest.mark.parametrize("values", [3, 40, 500])
def test_packing_is_as_tight_as_trying_every_bin(values):
    pick = random.Random(values)
    sizes, sources, clusters = (packing.np.array([pick.randrange(low, high) for _ in range(600)])
                                for low, high in ((1, 90), (-1, values), (-1, 200)))
    bins = []  # of each: the room left, its sources and its clusters
    for i in packing.np.argsort(-sizes, kind="stable").tolist():
        fits = [b for b in bins if b[0] >= sizes[i] and sources[i] not in b[1] and clusters[i] not in b[2]]
        if not fits:
            bins.append([100, set(), set()])
        best = min(fits, key=lambda b: b[0]) if fits else bins[-1]
        best[0] -= sizes[i]
        best[1].update({sources[i]} - {-1})
        best[2].update({clusters[i]} - {-1})
    got = packing.pack_block(sizes, sources, clusters, 100)
    filled = packing.np.bincount(got, sizes)
    assert filled.max() <= 100 and abs(len(filled) - len(bins)) <= 0.02 * len(bins)  # equal bins may be chosen otherwise
    for kind in (sources, clusters):
        pairs = [(b, v) for b, v in zip(got.tolist(), kind.tolist()) if v >= 0]
        assert len(pairs) == len(set(pairs))


def test_sequences_respect_capacity_and_conflicts(docs, empty):
    got = packing.pack_sequences(packing.sized(docs), capacity=100).collect()
    packed = [r for r in got if r.sequence is not None]
    filled, clusters = Counter(), Counter()
    for r in packed:
        filled[r.sequence] += r.n_tokens
        clusters[r.sequence, r.cluster] += 1
    assert max(filled.values()) <= 100 and max(clusters.values()) == 1
    expected = sum(r.n_tokens or 0 for r in packing.sized(docs).collect())
    assert sum(filled.values()) == expected
    assert packing.pack_sequences(packing.sized(empty)).count() == 0


def test_sequences_hold_tokens_not_words(spark):
    library = Tokenizer.from_str(prefix_tokens.tokenizer_file())
    texts = {1: prose(1, 40), 2: "unbelievable" * 300, 3: None}
    docs = spark.createDataFrame([(i, t, "web") for i, t in texts.items()], "doc_id long, text string, source string")
    got = packing.pack_sequences(packing.sized(docs), capacity=100).collect()
    for i, text in texts.items():
        sizes = [r.n_tokens for r in got if r.doc_id == i]
        assert sum(sizes) == len(library.encode(text or "", add_special_tokens=False)) and max(sizes) <= 100


def test_near_copies_are_kept_apart(spark):
    text = prose(1, 400)
    texts = [text, text + " oak", text, prose(2, 400)]
    assert simhash.fingerprint(texts[0]) != simhash.fingerprint(texts[3])
    docs = spark.createDataFrame([(None, t, None) for t in texts], "doc_id long, text string, source string")
    sized = packing.sized(docs)
    assert sorted(Counter(r.cluster for r in sized.collect()).values()) == [1, 3]
    got = packing.pack_sequences(sized, capacity=100_000).collect()
    assert len({r.sequence for r in got}) == 3


def test_best_fit_takes_the_tightest_compatible_bin():
    bins = packing.OpenBins(room=1)
    for residual, number, source in ((10, 0, 1), (20, 1, 2), (30, 2, 1)):
        bins.put((residual, number, source, 0))
    zero, one = packing.np.uint64(0), packing.np.uint64(1)
    assert bins.take(bins.tightest(5, zero, zero))[1] == 0
    assert bins.take(bins.tightest(5, one, zero))[1] == 1
    assert bins.tightest(5, one, zero) == -1


def test_token_counts_equal_the_library(spark, docs, empty):
    definition = prefix_tokens.tokenizer_file()
    library = Tokenizer.from_str(definition)
    count = lambda text: len(library.encode(text, add_special_tokens=False))
    pick = random.Random(3)
    # Made-up strings that mix scripts, white space and special strings.
    parts = [*"abtheing 'sST\n\t.,!<|>09éßİΣςΑ中字😀\u0085\x1c​_٣", "<|endoftext|>", "'ll", " the"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(15))) for _ in range(400)]
    made = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in prefix_tokens.count_tokens(made, definition).collect()}
    assert got == {1000 + i: count(t) for i, t in enumerate(texts)}
    few = word_tokens.WordCounter(definition, most=20)
    assert [few.count(t) for t in texts] == list(map(count, texts)) and few.count(None) == 0
    assert {r.doc_id: r.n_tokens for r in prefix_tokens.count_tokens(docs, definition).collect()} == {
        r.doc_id: count(r.text or "") for r in docs.collect()}
    assert prefix_tokens.count_tokens(empty, definition).count() == 0
    assert all(count(r.text) <= 3 for r in prefix_tokens.truncated(made, definition, 3).collect())


def test_prefix_tables_answer_budgets():
    counter = prefix_tokens.counter(prefix_tokens.tokenizer_file())
    text = "The unbelievable squirrels aren't hibernating, apparently."
    ends, counts = counter.table(text)
    assert [counter.count(text[:end]) for end in ends] == counts
    for budget in range(counts[-1] + 1):
        best = max(k for k in range(len(text) + 1) if counter.count(text[:k]) <= budget)
        assert counter.longest_prefix(text, budget) == best


def test_near_duplicates_equal_all_pairs(spark, docs, empty, rows):
    got = simhash.near_duplicates(docs).collect()
    codes = {r[0]: simhash.fingerprint(r[1]) for r in rows if r[0] is not None}
    group = {i: i for i in codes}
    for _ in codes:
        for a in codes:
            for b in codes:
                if bin((codes[a] ^ codes[b]) & (1 << 64) - 1).count("1") <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group
    assert len(got) == len(rows)
    assert simhash.near_duplicates(empty).count() == 0


def test_dense_groups_link_without_comparing_pairs(spark):
    pick = random.Random(1)
    codes = {pick.getrandbits(6) << pick.randrange(50) for _ in range(300)} | {pick.getrandbits(62) for _ in range(50)}
    table = spark.createDataFrame([(c,) for c in codes], "code long")
    expected = {c: c for c in codes}
    for _ in range(8):
        for a in codes:
            for b in codes:
                if bin(a ^ b).count("1") <= 2:
                    expected[a] = expected[b] = min(expected[a], expected[b])
    for full in (4, 1000):
        roots = {r.node: r.root for r in simhash.components(simhash.links(table, 2, full=full)).collect()}
        assert {c: roots.get(c, c) for c in codes} == expected


def plain_removal(texts: list[bytes], length: int) -> list[tuple[int, str]]:
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = {k for i in range(len(t) - length + 1) if seen[t[i:i + length]] > 1 for k in range(i, i + length)}
        out.append((len(gone), hashlib.sha256(bytes(b for i, b in enumerate(t) if i not in gone)).hexdigest()))
    return out


@pytest.mark.parametrize("small", [32, 1])
def test_repeats_equal_all_substrings(docs, empty, rows, monkeypatch, small):
    """With groups of one row at most settled at once, all others take the digit passes."""
    monkeypatch.setattr(repeats, "SMALL", small)
    got = Counter((r.doc_id, r.n_removed, r.kept_sha256) for r in repeats.remove_repeats(docs).collect())
    expected = plain_removal([(r[1] or "").encode() for r in rows], 200)
    assert got == Counter((r[0], *e) for r, e in zip(rows, expected))
    assert repeats.remove_repeats(empty).count() == 0
    assert repeats.without_repeats(docs).columns == docs.columns


def test_leaks_include_other_values_in_the_same_template(spark, empty):
    item = "Then Anna buys 12 apples for 3 dollars each and eats 12 of them before the long train ride home."
    texts = {
        1: f"Some words before. {item} And after.",
        2: item.replace("Anna", "Omar").replace("12", "75"),
        3: item.replace("12", "75", 1),  # one value in two roles: not the same question
        4: prose(1, 80), 5: None, 6: "", 7: " ".join(item.split()[:8]),
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {(1, 9): True, (2, 9): False}
    assert {r.doc_id for r in decontamination.clean(docs, benchmark).collect()} == {3, 4, 5, 6, 7}
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.where("false")).count() == 0


def test_leaks_survive_added_and_missing_words(spark):
    # Invented questions.
    words = prose(7, 55).split()
    item = ("Then Anna walks 5km from her house to the old mill near Paris and buys some bread there before "
            "she walks 5km back along the river with her dog and sleeps")
    other = item.replace("Anna", "Mary Ann").replace("Paris", "New York").replace("5km", "7km")
    texts = {
        1: " ".join([*words[:27], "well", *words[27:]]),
        2: " ".join(words[:27] + words[28:]),
        3: other,
        4: other.replace("7km", "9 km", 1),  # one value in two roles
        5: " ".join([*words[:27], prose(8, 300), *words[27:]]),
        6: "1 2 3 4 5 6",
        7: "We heard that " + item.replace("5km", "5 km"),
        8: "Well: who married Anna Maria Smith in Paris?",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = [(1, " ".join(words)), (2, item), (3, " ".join(map(str, range(30)))), (4, "Who married Anna Maria Smith in Paris?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {(1, 1), (2, 1), (3, 2), (7, 2), (8, 4)}


def test_rows_are_dropped_by_their_own_text(spark):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    docs = spark.createDataFrame([(None, a), (None, b), (None, b), (7, a), (7, c)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, a)], "item_id long, text string")
    assert Counter(map(tuple, decontamination.clean(docs, benchmark).collect())) == {(None, b): 2, (7, c): 1}
    assert Counter(map(tuple, simhash.one_of_each(docs).collect())) == {(7, a): 1, (7, c): 1, (None, b): 1}


def test_quality_separates_held_out_texts(spark, empty):
    good = [(i, prose(i, 60), 1) for i in range(150)]
    bad = [(i, " ".join(w.upper() + "!!" for w in prose(i, 60).split()), 0) for i in range(150, 300)]
    table = spark.createDataFrame(good + bad + [(300, None, None), (301, "", 1)], "doc_id long, text string, q int")
    labels = table.select("doc_id", table.q.alias("quality"))
    model = quality.fit(table, labels)
    got = {r.doc_id: r for r in quality.score_quality(table, model).collect()}
    assert all(got[i].predicted == q for i, _, q in good + bad)
    assert 0 <= got[300].score <= 1 and got[300].score == got[301].score
    assert quality.score_quality(empty, quality.fit(empty, labels)).count() == 0


def test_languages_of_mixed_texts(spark, empty):
    # Invented words of two languages that differ in their endings.
    speak = lambda seed, end: " ".join(w[:3] + end for w in prose(seed, 40).split())
    rows = [(i, speak(i, "ung"), "xa") for i in range(60)] + [(i, speak(i, "eaux"), "xb") for i in range(60, 120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(table)
    odd = [(200, None), (201, "12 34 !!"), (202, speak(7, "ung") + " " + speak(8, "eaux")[:60]), (None, speak(9, "eaux"))]
    got = {r.doc_id: r for r in language.identify(
        table.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string")), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert got[200].lang_pred == got[201].lang_pred == "und"
    assert got[202].lang_pred == "xa" and 0.5 < got[202].score < 0.95
    assert got[None].lang_pred == "xb"
    assert language.identify(empty, language.fit(empty)).count() == 0


def test_posteriors_equal_a_single_pass():
    np = language.np
    pick = np.random.default_rng(0)
    emissions, moves, start = pick.normal(size=(37, 3)), pick.normal(size=(3, 3)), pick.normal(size=3)
    starts = np.isin(np.arange(37), [0, 5, 6, 30])
    got = language.posteriors(emissions, starts, moves, start)
    for a, b in ((0, 5), (5, 6), (6, 30), (30, 37)):
        forward, backward = [np.exp(start + emissions[a])], [np.ones(3)]
        for k in range(a + 1, b):
            forward.append(forward[-1] @ np.exp(moves) * np.exp(emissions[k]))
        for k in range(b - 1, a, -1):
            backward.append(np.exp(moves) @ (np.exp(emissions[k]) * backward[-1]))
        joint = np.array(forward) * np.array(backward[::-1])
        assert np.allclose(got[a:b], joint / joint.sum(axis=1, keepdims=True))


def test_license_notices_are_found_whole(spark, empty):
    texts = {i: f"{prose(i, 7 * i)} {notice} {prose(i + 1, 5)}" for i, (_, notice) in enumerate(licenses.NOTICES)}
    texts |= {50: prose(1, 90), 51: None, 52: "", 53: "MIT License"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    notices = spark.createDataFrame(licenses.NOTICES, "license string, notice string")
    got = {(r.doc_id, r.license) for r in licenses.scan_notices(docs, notices).collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(licenses.NOTICES)}
    assert licenses.scan_notices(empty, notices).count() == 0


def test_full_license_texts_and_headers_are_found(spark):
    full = licenses.license_texts()
    texts = {i: f"{prose(i, 30)} {text} {prose(i + 1, 30)}" for i, (_, text) in enumerate(full)}
    texts[50] = "This program is licensed under the GNU General Public License, version 3."
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    notices = spark.createDataFrame(licenses.NOTICES + full, "license string, notice string")
    got = {(r.doc_id, r.license) for r in licenses.scan_notices(docs, notices).collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(full)} | {(50, "GPL-3.0")}


def test_notices_side_by_side_all_count(spark):
    text = "Released under the MIT License. The work is licensed under the GNU General Public License, version 3."
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    notices = spark.createDataFrame(licenses.NOTICES[:12], "license string, notice string")
    assert {r.license for r in licenses.scan_notices(docs, notices).collect()} == {"MIT", "GPL-3.0"}


def test_search_equals_scoring_every_row(spark, docs, empty, rows):
    table = docs.select("doc_id", "text").where("doc_id is not null").dropDuplicates(["doc_id"])
    queries = table.where("doc_id % 4 = 1").withColumnRenamed("doc_id", "query_id")
    got: dict[int, list] = {}
    for r in search.search(table, queries, k=3, shard_postings=300, block=2).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((round(r.score, 3), r.doc_id))
    texts = {r[0]: Counter((r[1] or "").lower().split()) for r in rows if r[0] is not None}
    frequency, log = Counter(t for c in texts.values() for t in c), search.np.log
    mean = sum(sum(c.values()) for c in texts.values()) / len(texts)
    for query, scored in got.items():
        best = sorted(((sum(
            log(1 + (len(texts) - frequency[t] + .5) / (frequency[t] + .5)) * c[t] * 2.2
            / (c[t] + 1.2 * (.25 + .75 * sum(c.values()) / mean)) for t in texts[query] if t in c), -d)
            for d, c in texts.items()), reverse=True)[:3]
        assert [s for s, _ in scored] == pytest.approx([s for s, _ in best if s > 0], abs=2e-3)
    assert search.search(empty, queries).count() == 0


def test_a_search_task_holds_one_shard_at_a_time():
    sizes = [3, 0, 4, 9, 1, 1, 5, 2, 2, 30, 1]
    rows = pa.RecordBatch.from_pydict({"doc_id": range(11), "terms": [list(range(n)) for n in sizes]})
    shards = list(search.pieces([rows[:6], rows[6:6], rows[6:]], 10))
    assert [i for s in shards for i in s["doc_id"].to_pylist()] == list(range(11))
    assert [sum(map(len, s["terms"].to_pylist())) for s in shards] == [7, 10, 10, 30, 1]


def test_tokenizer_folder_is_a_parameter():
    assert prefix_tokens.tokenizer_file(os.environ["TOKENIZER_DIR"]) == prefix_tokens.tokenizer_file()
