"""SimHash near-duplicates, found with the generalised pigeonhole principle.

Two fingerprints within ``distance`` bits of each other, cut into parts with thresholds that sum to
``distance - parts + 1``, are within the threshold of at least one part. Correlated bits share a
part, so that the parts differ in how well they separate; a dynamic program then gives each part
the threshold that keeps the estimated number of candidates lowest. Fingerprints are probed part by
part and every candidate is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliolake.llm.corpus import components, read_table, written

BITS = 64


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit integer.

    Shingles are runs of ``words`` words in lower-case ASCII; a shorter text is one shingle, and a
    text without words has fingerprint zero. A bit is set if over half of the hashes have it.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for block in np.split(hashes, range(65536, len(hashes), 65536)):
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, also: tuple[Column, ...] = ()) -> DataFrame:
    """``doc_id, code`` of every row of ``docs (doc_id, text)``, and the columns ``also``."""
    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.select("doc_id", code("text").alias("code"), *also)


def joint_bits(codes: DataFrame) -> tuple[int, np.ndarray]:
    """The number of codes, and of those that have bits i and j set, over all ``codes``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            raw = np.ascontiguousarray(batch.code.to_numpy(dtype="<i8")).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            both, n = both + bits.T @ bits, n + len(batch)
        yield pd.DataFrame({"n": [n], "both": [both.ravel()]})

    sums = codes.select("code").mapInPandas(count, "n long, both array<double>").select(
        "n", F.posexplode("both").alias("cell", "both")).groupBy("cell").agg(
        F.sum("n").alias("n"), F.sum("both").alias("both")).collect()
    both = np.zeros(BITS * BITS)
    for r in sums:
        both[r.cell] = r.both
    return (sums[0].n if sums else 0), both.reshape(BITS, BITS)


def agreement(n: int, both: np.ndarray) -> np.ndarray:
    """The chance that two random codes agree on bits i and j (on bit i, on the diagonal)."""
    p11 = both / max(n, 1)
    one = np.diag(p11)
    p10 = one[:, None] - p11
    p00 = 1 - one[:, None] - one[None, :] + p11
    pairs = p11**2 + p10**2 + p10.T**2 + p00**2
    np.fill_diagonal(pairs, one**2 + (1 - one) ** 2)
    return np.clip(pairs, 1e-9, 1)


def correlated_parts(agree: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in parts of near-equal width; each part grows by the bit closest to its last one."""
    single = np.diag(agree)
    lift = agree / np.outer(single, single)
    left, out = set(range(BITS)), []
    for k in range(parts):
        part = [max(left, key=lambda b: (single[b], -b))]
        left.remove(part[0])
        for _ in range((BITS + k) // parts - 1):
            bit = max(left, key=lambda b: (lift[part[-1], b], -b))
            part.append(bit)
            left.remove(bit)
        out.append(part)
    return out


def candidates(agree: np.ndarray, part: list[int], threshold: int, n: int) -> float:
    """Estimated work per code: keys to look up, and codes within ``threshold`` on the part."""
    if threshold < 0:
        return 0.0
    chain = agree[part[0], part[0]]
    for a, b in zip(part, part[1:]):
        chain *= agree[a, b] / agree[a, a]
    odds = [(1 - agree[b, b]) / agree[b, b] for b in part]
    ways = [1.0] + [0.0] * threshold  # elementary symmetric sums: which bits differ
    for o in odds:
        for t in range(threshold, 0, -1):
            ways[t] += ways[t - 1] * o
    keys = sum(len(list(combinations(part, t))) for t in range(threshold + 1))
    return keys + n * min(1.0, chain * sum(ways))


def allocate(agree: np.ndarray, n: int, distance: int, most_parts: int = 4) -> list[tuple[list[int], int]]:
    """``(bits, threshold)`` of each part to probe, with the least estimated work in total."""
    best: tuple[float, list] = (float("inf"), [])
    for parts in range(1, most_parts + 1):
        split = correlated_parts(agree, parts)
        # Least work by the sum of thresholds so far; a threshold of -1 leaves the part out.
        states = {0: (0.0, [])}
        for part in split:
            following: dict[int, tuple[float, list]] = {}
            for total, (work, chosen) in states.items():
                for t in range(-1, distance + 1):
                    now = work + candidates(agree, part, t, n)
                    if now < following.get(total + t, (float("inf"),))[0]:
                        following[total + t] = (now, chosen + [(part, t)] * (t >= 0))
            states = following
        best = min(best, states[distance - parts + 1], key=lambda s: s[0])
    return best[1]


def _unsigned_mask(bits: list[int]) -> int:
    mask = sum(1 << b for b in bits)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _keys(part: int, bits: list[int], threshold: int) -> Column:
    """Structs ``(part, key, probe)`` of a code: its own bits of the part, and those to look up."""
    own = F.col("code").bitwiseAND(F.lit(_unsigned_mask(bits)))
    flips = [_unsigned_mask(list(c)) for t in range(1, threshold + 1) for c in combinations(bits, t)]
    row = lambda key, probe: F.struct(F.lit(part).alias("part"), key.alias("key"), F.lit(probe).alias("probe"))
    looked_up = F.transform(F.array(*map(F.lit, flips)), lambda f: row(own.bitwiseXOR(f), True)) if flips else None
    return F.concat(F.array(row(own, False)), looked_up) if flips else F.array(row(own, False))


def links(codes: DataFrame, distance: int = 2, full: int = 64) -> DataFrame:
    """Edges ``a, b`` that connect distinct ``codes (code)`` exactly as all pairs within ``distance`` do.

    Pairs are compared within buckets of up to ``full`` codes. Codes of larger buckets, which come
    from large groups of near copies, are linked without comparing pairs: each is listed under
    every code within half the distance of it, so all codes listed together are close enough, and
    at most a few dozen can be listed under one. An odd distance lists one side half a bit further
    and verifies.
    """
    n, both = joint_bits(codes)
    plan = allocate(agreement(n, both), n, distance)
    keys = F.concat(*[_keys(k, bits, t) for k, (bits, t) in enumerate(plan)])
    probes = codes.select("code", F.explode(keys).alias("k")).select("code", "k.*")
    sizes = probes.groupBy("part", "key").agg(
        F.count("*").alias("n"), F.count_if(~F.col("probe")).alias("own")).where("n > 1 and own > 0")
    busy = written(probes.join(sizes, ["part", "key"]), "probes")
    pair = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    near = lambda a, b: (F.bit_count(a.bitwiseXOR(b)) <= distance) & (a != b)
    few = busy.where(F.col("n") <= full).groupBy("part", "key").agg(
        F.collect_list(F.when(~F.col("probe"), F.col("code"))).alias("own"),
        F.collect_list("code").alias("all"))
    verified = few.select(F.explode(F.flatten(F.transform("own", lambda a: F.transform(
        F.filter("all", lambda b: near(a, b)), lambda b: pair(a, b))))).alias("e")).select("e.*")

    reach = -(-distance // 2)
    flips = [_unsigned_mask(list(c)) for t in range(reach + 1) for c in combinations(range(BITS), t)]
    centre = F.explode(F.transform(F.array(*map(F.lit, flips)), lambda f: F.col("code").bitwiseXOR(f)))
    listed = busy.where(F.col("n") > full).select("code").distinct().select("code", centre.alias("centre"))
    if distance % 2 == 0:
        first = listed.groupBy("centre").agg(F.min("code").alias("a"), F.collect_list("code").alias("all"))
        starred = first.select("a", F.explode("all").alias("b")).where("a != b")
    else:
        together = listed.groupBy("centre").agg(F.collect_list("code").alias("all"))
        starred = together.select(F.explode(F.flatten(F.transform("all", lambda a: F.transform(
            F.filter("all", lambda b: near(a, b)), lambda b: pair(a, b))))).alias("e")).select("e.*")
    return verified.union(starred).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2, also: tuple[Column, ...] = ()) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs (doc_id, text)``, and the columns ``also``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``distance``
    differing bits, the document itself included. Null and blank texts have fingerprint zero and
    link like any other. Repeated rows stay; a null ``doc_id`` names no component unless all ids
    of the component are null.
    """
    marked = written(fingerprints(docs, words, also), "fingerprints")
    codes = written(marked.groupBy("code").agg(F.min("doc_id").alias("first")), "codes")
    member = components(links(codes.select("code"), distance))
    joined = codes.join(member, codes.code == member.node)
    least = joined.groupBy("root").agg(F.min("first").alias("least"))
    linked = joined.join(least, "root").select("code", "least")
    named = codes.join(linked, "code", "left").select("code", F.coalesce("least", "first").alias("component_id"))
    return marked.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id",
        *marked.columns[2:])


def one_of_each(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """The row of ``docs`` with the smallest ``doc_id`` of each group of near duplicates.

    Rows are told apart by their texts, so different texts under one id each stay in their own group.
    A row with a null id stays only if its group has no other.
    """
    key = F.xxhash64("text")
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text", F.col("doc_id").alias("id")), words, distance,
                             also=(F.col("id"),))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", F.col("doc_id").alias("text_key")))
    chosen = groups.groupBy("component_id").agg(first.alias("first")).select("first.id", "first.text_key")
    keyed = docs.withColumn("text_key", key)
    same = (keyed.text_key == chosen.text_key) & keyed.doc_id.eqNullSafe(chosen.id)
    return keyed.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of each of the ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
