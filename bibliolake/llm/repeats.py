"""Removal of long byte strings that occur more than once, by a depth-limited radix sort.

Every string of 200 bytes contains a 40-byte anchor that depends on its content alone: the one with
the smallest hash. The sort's first digit is that anchor, so only a few positions of each text take
part, each for the strings that share its anchor. Where the digit is unique, none of them repeats.
Where their joint extent recurs, all of them do. The rest is settled with the bytes around the anchor:
small groups by comparing their members, as radix sorts finish small buckets, and large ones by
further digits. Each digit halves the range of strings and holds the part that they share, down to
single strings of full length: the equal groups are then exactly the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from bibliolake.llm.corpus import read_table, written

LENGTH, ANCHOR = 200, 40
BLOCK = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
SMALL, FRAME = 32, 10_000
SORTED = "text_id long, place long, digit long, extent long"
WITH_BYTES = f"{SORTED}, first int, last int, around binary"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


POWERS = _powers(MULTIPLIER, BLOCK + 2 * LENGTH)
INVERSES = _powers(pow(MULTIPLIER, -1, 1 << 64), BLOCK + 2 * LENGTH)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * POWERS[:len(data)], out=sums[1:])
    mixed = (sums[ANCHOR:] - sums[:-ANCHOR]) * INVERSES[:len(data) - ANCHOR + 1]
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Anchors of the strings of ``length`` bytes in ``text``: position, hash, least and most offset.

    The offsets say how far before the anchor the strings begin that have it.
    """
    data, found = np.frombuffer(text, np.uint8), []
    for start in range(0, len(data) - length + 1, BLOCK):
        hashed = anchor_hashes(data[start:start + BLOCK + length - 1])
        # The leftmost of the smallest: the position breaks ties in the low half of the number.
        least = hashed & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashed), dtype=np.uint64)
        width, span = length - ANCHOR + 1, 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if span < width:
            least = np.minimum(least[:span - width], least[width - span:])
        begins = np.flatnonzero(np.diff(least, prepend=~least[:1]))
        ends = np.append(begins[1:], len(least)) - 1
        at = (least[begins] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        found.append(np.stack([at + start, hashed[at].view(np.int64), at - ends, at - begins]))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    at, hashes, low, high = np.concatenate(found, axis=1)
    new = np.flatnonzero(np.diff(at, prepend=-1))  # two blocks may share an anchor
    return at[new], hashes[new], np.minimum.reduceat(low, new), np.maximum.reduceat(high, new)


def unpacked(place):
    """Position, least and most offset of the number that holds them and, last, 12 bits of salt."""
    return place >> 32, place >> 22 & 1023, place >> 12 & 1023


def _unpacked(place: str) -> tuple[Column, ...]:
    bits = lambda n: F.shiftright(place, n).bitwiseAND(F.lit(1023)).cast("int")
    return F.shiftright(place, 32).cast("int"), bits(22), bits(12)


def first_digits(texts: DataFrame, length: int) -> DataFrame:
    """One row for each anchor of ``texts (text_id, text, salt)``: its hash and its extent's."""
    def digits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text_id, text, salt in zip(batch.text_id, batch.text, batch.salt):
                data = text.encode()
                at, hashes, low, high = anchors(data, length)
                extents = [xxh3_64_intdigest(data[s:e], seed=h) for s, e, h in zip(
                    (at - high).tolist(), (at - low + length).tolist(), high.tolist())]
                out.append((np.full(len(at), text_id), at << 32 | low << 22 | high << 12 | salt, hashes,
                            np.array(extents, np.uint64).view(np.int64)))
            if out:
                yield pd.DataFrame(dict(zip(("text_id", "place", "digit", "extent"), map(np.concatenate, zip(*out)))))

    return texts.mapInPandas(digits, SORTED)


def by_digit(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, bool, bool]]:
    """Frames of sorted rows, and whether their first and last digit may have more rows elsewhere.

    Frames end where a digit ends, but for digits of many rows and for the sorted part's own ends.
    """
    held, begun = None, True
    for batch in batches:
        if not len(batch):
            continue
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        digit = held.digit.to_numpy()
        whole = int(np.searchsorted(digit, digit[-1]))
        if whole or len(held) > FRAME:
            cut = not whole
            whole = whole or len(held)
            yield held.iloc[:whole].reset_index(drop=True), begun, cut
            held, begun = (None if cut else held.iloc[whole:]), cut
    if held is not None and len(held):
        yield held.reset_index(drop=True), begun, True


def compared(frame: pd.DataFrame, begun: bool, cut: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row: the extent recurs; the row goes on to the next digit; a neighbour is unseen.

    One row of each extent goes on if its digit has, or may have, other extents too. It stands for
    its equals, which all repeat.
    """
    digit, extent = frame.digit.to_numpy(), frame.extent.to_numpy()
    new_digit = np.append(True, digit[1:] != digit[:-1])
    new = new_digit | np.append(True, extent[1:] != extent[:-1])
    edge = np.zeros(len(frame), bool)
    edge[:1], edge[-1:] = begun, edge[-1:] | cut
    first = np.flatnonzero(new_digit)
    several = (np.add.reduceat(new.astype(int), first) > 1) | np.logical_or.reduceat(edge, first)
    goes_on = new & np.repeat(several, np.diff(first, append=len(frame)))
    return ~new | ~np.append(new[1:], True), goes_on, edge


def in_order(rows: DataFrame) -> DataFrame:
    """Rows sorted in ranges, so that even a very common digit or extent spreads over several tasks."""
    return rows.repartitionByRange("digit", "extent", "place").sortWithinPartitions("digit", "extent", "place")


def settle(group: list, length: int) -> Iterator[tuple[int, int, int]]:
    """``(text_id, start, end)`` of what the rows of one digit share pairwise, in whole strings."""
    reach = length - ANCHOR
    sides = []
    for r in group:
        at, low, high = unpacked(r.place)
        before, after = r.around[:high], r.around[high:]
        sides.append((at, max(low, r.first), min(high, r.last), len(before), len(after),
                      int.from_bytes(before, "little") << 8 * (reach - len(before)),
                      int.from_bytes(after, "big") << 8 * (length - len(after))))
    for i, x in enumerate(sides):
        for j in range(i):
            y = sides[j]
            before = min(x[3], y[3], reach - ((x[5] ^ y[5]).bit_length() + 7) // 8)
            after = min(x[4], y[4], length - ((x[6] ^ y[6]).bit_length() + 7) // 8)
            for row, (at, low, high, *_) in ((group[i], x), (group[j], y)):
                least, most = max(low, length - after), min(high, before)
                if least <= most:
                    yield row.text_id, at - most, at - least + length


def halves(row, length: int) -> Iterator[tuple]:
    """The row's next digits, one for each half of its range that has strings of the row."""
    at, low, high = unpacked(row.place)
    middle = (row.first + row.last) // 2
    for first, last in ((row.first, middle), (middle + 1, row.last)):
        least, most = max(first, low), min(last, high)
        if first <= last and least <= most:
            shared = row.around[high - first:high - last + length] if first <= high else b""
            extent = row.around[high - most:high - least + length]
            yield (row.text_id, row.place, xxh3_64_intdigest(shared, seed=first),
                   xxh3_64_intdigest(extent, seed=most), first, last, row.around)


def joined(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``(text_id, start, end)`` with the overlapping and touching spans of each text made one."""
    out: list[tuple[int, int, int]] = []
    for text_id, start, end in sorted(set(spans)):
        if out and out[-1][0] == text_id and start <= out[-1][2]:
            out[-1] = (text_id, out[-1][1], max(end, out[-1][2]))
        else:
            out.append((text_id, start, end))
    return out


def sifted(rows: DataFrame, length: int) -> DataFrame:
    """One pass over rows with the bytes around them.

    Returns repeated spans (``start`` and ``end`` are set) and rows for the next pass. Single strings
    at the end of a frame come back as they are, to be matched across frames.
    """
    def sift(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, begun, cut in by_digit(batches):
            spans, following = [], []
            repeats, goes_on, edge = compared(frame, begun, cut)
            members = list(frame.itertuples(index=False))
            starts = np.flatnonzero(np.diff(frame.digit.to_numpy(), prepend=~frame.digit.to_numpy()[:1])).tolist()
            for a, b in zip(starts, [*starts[1:], len(frame)]):
                whole = not (edge[a] or edge[b - 1])
                if whole and b - a <= SMALL:
                    spans += settle(members[a:b], length)
                    continue
                for i in range(a, b):
                    row = members[i]
                    at, low, high = unpacked(row.place)
                    if repeats[i]:
                        spans.append((row.text_id, at - min(high, row.last), at - max(low, row.first) + length))
                    if row.first < row.last and goes_on[i]:
                        following += halves(row, length)
                    elif row.first == row.last and edge[i]:
                        following.append(tuple(row))
            out = pd.DataFrame(following, columns=["text_id", "place", "digit", "extent", "first", "last", "around"])
            for c in ("digit", "extent"):
                out[c] = np.array([x & (1 << 64) - 1 for x in out[c]], np.uint64).view(np.int64)
            yield out.assign(start=-1, end=-1)
            spans = joined(spans)
            yield pd.DataFrame({
                "text_id": [x[0] for x in spans], "place": 0, "digit": 0, "extent": 0, "first": 0, "last": 0,
                "around": None, "start": [x[1] for x in spans], "end": [x[2] for x in spans]})

    return in_order(rows).mapInPandas(sift, f"{WITH_BYTES}, start int, end int")


def met(edges: DataFrame) -> DataFrame:
    """Rows at the ends of frames whose digit and extent also stand at the end of another."""
    return edges.groupBy("digit", "extent").agg(F.collect_list(F.struct("text_id", "place")).alias("rows")).where(
        F.size("rows") > 1).select(F.explode("rows").alias("r")).select("r.*")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``text_id, spans``: where strings of ``length`` bytes that occur elsewhere cover a text.

    ``docs`` has ``text_id`` (a hash of the text), ``text`` and ``salt``, one row per document. Spans
    may overlap; texts without any have no row.
    """
    if not 2 * ANCHOR <= length < ANCHOR + 1024:
        raise ValueError(f"length must be from {2 * ANCHOR} to {ANCHOR + 1023}")
    long = docs.where(F.octet_length("text") >= length)

    def first_pass(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, begun, cut in by_digit(batches):
            repeats, goes_on, edge = compared(frame, begun, cut)
            yield frame.assign(repeats=repeats, goes_on=goes_on, edge=edge)[repeats | goes_on | edge]

    marked = written(in_order(written(first_digits(long, length), "anchors")).mapInPandas(
        first_pass, f"{SORTED}, repeats boolean, goes_on boolean, edge boolean"), "repeated-anchors")
    at, low, high = _unpacked("place")
    extent = [(at - high).alias("start"), (at - low + length).alias("end")]
    found = [marked.where("repeats").select("text_id", *extent),
             met(marked.where("edge")).select("text_id", *extent)]

    going = marked.where("goes_on").select("text_id", "digit", "extent", F.shiftleft(
        F.shiftright("place", 12), 12).alias("place")).distinct()
    places = going.groupBy("text_id").agg(F.collect_list(F.struct("place", "digit", "extent")).alias("places"))
    texts = long.select("text_id", "text").dropDuplicates(["text_id"])
    rows = texts.join(places, "text_id").select(
        "text_id", F.encode("text", "UTF-8").alias("data"), F.explode("places").alias("p")).select(
        "text_id", "data", "p.*").select(
        "text_id", "place", "digit", "extent", F.lit(0).alias("first"), F.lit(length - ANCHOR).alias("last"),
        F.substring("data", at - high + 1, high - low + length).alias("around"))
    for _ in range((length - ANCHOR).bit_length() + 1):
        passed = written(sifted(rows, length), "digits")
        found.append(passed.where("start >= 0").select("text_id", "start", "end"))
        single = passed.where("start < 0 and first = last")
        # A single string begins as far before its anchor as its range says.
        alone = single.groupBy("digit", "extent").agg(
            F.collect_set(F.struct("text_id", (at - F.col("first")).alias("start"))).alias("rows"))
        found.append(alone.where(F.size("rows") > 1).select(F.explode("rows").alias("r")).select(
            "r.text_id", "r.start", (F.col("r.start") + length).alias("end")))
        rows = passed.where("start < 0 and first < last").drop("start", "end")
        if rows.isEmpty():
            break
    spans = found[0]
    for more in found[1:]:
        spans = spans.union(more)
    return spans.groupBy("text_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def runs(spans: list | None) -> list[tuple[int, int]]:
    """The maximal runs that overlapping or touching spans cover."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def kept(data: bytes, removed: list[tuple[int, int]]) -> bytes:
    ends = [0, *(end for _, end in removed)]
    return b"".join(data[a:b] for a, b in zip(ends, [*(start for start, _ in removed), len(data)]))


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.withColumn("text_id", F.xxhash64(text))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(4096)).cast("int")
    spans = repeated_spans(keyed.select("text_id", text.alias("text"), salt.alias("salt")), length)
    return keyed.join(written(spans, "spans"), "text_id", "left")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What remains of each row of ``docs (doc_id, text)`` without its repeated strings.

    Removes every byte covered by a string of ``length`` bytes that also starts anywhere else, in
    the same text or another one; all copies go. Returns ``doc_id, n_bytes, n_removed, n_spans,
    kept_sha256``. A null text counts as empty; texts shorter than ``length`` stay whole. Rows are
    documents of their own even if their ids are null or repeat.
    """
    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string")
    def summary(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            removed = runs(found)
            out.append((sum(b - a for a, b in removed), len(removed),
                        sha256(kept(text.encode(), removed)).hexdigest()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept_sha256"])

    text = F.coalesce(F.col("text"), F.lit(""))
    return _with_spans(docs.select("doc_id", "text"), length).select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), summary(text, "spans").alias("s"),
    ).select("doc_id", "n_bytes", "s.*")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeated strings cut out of ``text``, and ``n_chars`` to match.

    A character that is cut in part goes as a whole. Texts without repeats, null ones included,
    stay as they are.
    """
    @F.pandas_udf("string")
    def rest(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else kept(t.encode(), runs(s)).decode(errors="ignore")
                          for t, s in zip(texts, spans)], dtype=object)

    text = F.when(F.col("spans").isNotNull(), rest("text", "spans")).otherwise(F.col("text"))
    cut = _with_spans(docs, length).withColumn("text", text)
    return cut.withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(
        F.length("text").cast("long"))).select(*docs.columns)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without the 200-byte strings that occur more than once."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
