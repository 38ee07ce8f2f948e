"""Benchmark decontamination that also catches re-parameterised questions.

Texts become templates: numbers, units and names turn into typed placeholders. Windows of a few
template words are looked up by hash among those of the benchmark items. A document leaks an item
if it holds enough of the item's windows in place, and if the values behind the placeholders are
consistent: whatever stood for one value of the item stands for it wherever it recurs. Words added
to a copy, or missing from it, only cost the windows they lie in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliolake.llm.corpus import read_table

# Units of measure and currency that become one placeholder.
UNITS = frozenset("""
    mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters
    mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons tonne tonnes
    ml l litre litres liter liters gallon gallons s sec min h hr second seconds minute minutes hour
    hours day days week weeks month months year years percent % $ € £ dollar dollars euro euros cent
    cents kmh mph
""".split())
NUMBER = re.compile(r"[+-]?[$€£]?\d+(?:[.,:/]\d+)*%?")
MEASURE = re.compile(rf"({NUMBER.pattern})-?([^\W\d_]+)")
EDGES = "\"'()[]{}<>.,;:!?*_`“”‘’«»…"
HASH = np.uint64(2**64 - 16)
NAME_LIKE, ENDS, CLOSES, JOINED = map(np.uint64, (1, 2, 4, 8))
PLACEHOLDERS = {k: np.uint64(xxhash.xxh64_intdigest(k) & ~15) for k in ("<number>", "<unit>", "<name>")}
FOLLOWS = np.uint64(0x9E3779B97F4A7C15)
# Capitalised words in a row that can be one name. Longer runs are headings or shouting.
NAME_WORDS = 4


def measure(core: str) -> re.Match | None:
    """The parts of a number with its unit attached, as in ``5km``."""
    found = MEASURE.fullmatch(core)
    return found if found and found[2].lower() in UNITS else None


class Templates(dict):
    """Template word of each word, as a hash with four flags.

    They tell whether it is written like a name, ends a sentence, ends a name by the punctuation
    after it, and is a number with its unit attached.
    """

    def __missing__(self, word: str) -> int:
        if len(self) >= 100_000:
            self.clear()
        core = word.strip(EDGES)
        if NUMBER.fullmatch(core):
            code = int(PLACEHOLDERS["<number>"])
        elif core.lower() in UNITS:
            code = int(PLACEHOLDERS["<unit>"])
        elif measure(core):
            code = int(PLACEHOLDERS["<number>"] | JOINED)
        else:
            code = xxhash.xxh64_intdigest(core.lower()) & ~15 | core[:1].isupper()
        code |= 2 if word.rstrip("\"')”’»")[-1:] in (".", "!", "?") else 0
        self[word] = code = code | (4 if word[-1:] in EDGES else 0)
        return code


TEMPLATES = Templates()


def template(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Template hashes, and the place of the first word behind each.

    A capitalised word counts as a name unless it starts a sentence, and a run of them as one name.
    A number and the unit attached to it count as two words.
    """
    codes = np.fromiter(map(TEMPLATES.__getitem__, words), np.uint64, len(words))
    named = codes & NAME_LIKE != 0
    named[:1] = False
    named[1:] &= codes[:-1] & ENDS == 0
    joins = np.zeros(len(codes), bool)
    joins[1:] = named[1:] & named[:-1] & (codes[:-1] & CLOSES == 0)
    run = np.cumsum(~joins) - 1
    short = (np.bincount(run) <= NAME_WORDS)[run]
    named &= short
    at = np.flatnonzero(~(joins & short))
    out = np.where(named, PLACEHOLDERS["<name>"], codes & HASH)[at]
    measures = np.flatnonzero(codes[at] & JOINED) + 1
    if len(measures):
        out, at = np.insert(out, measures, PLACEHOLDERS["<unit>"]), np.insert(at, measures, at[measures - 1])
    return out, at


def windows(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` template words; a shorter text has none."""
    if len(codes) < width:
        return np.zeros(0, np.uint64)
    out = codes[:len(codes) - width + 1].copy()
    for k in range(1, width):
        out = (out ^ out >> np.uint64(29)) * FOLLOWS + codes[k:len(codes) - width + 1 + k]
    return out


class Text:
    """The words of a text and its template."""

    def __init__(self, text: str):
        self.words = text.split()
        self.codes, self.at = template(self.words)

    def word(self, i: int) -> int:
        """The place of the first word behind template word ``i``, or the end of the text."""
        return int(self.at[i]) if i < len(self.at) else len(self.words)

    def value(self, i: int) -> tuple[str, ...]:
        """The words behind template word ``i``."""
        first, after = self.word(i), self.word(i + 1)
        if first == after:
            return (measure(self.words[first].strip(EDGES))[1],)
        if i and self.word(i - 1) == first:
            return (measure(self.words[first].strip(EDGES))[2],)
        return tuple(w.strip(EDGES) for w in self.words[first:after])


def agreed(values: dict, item: Text, text: Text, slots: np.ndarray, offset: int) -> dict | None:
    """``values`` with those of more slots, or none if one value of the item has two in the text.

    A name may be given in full in one place and in part in another.
    """
    values = dict(values)
    for i in slots.tolist():
        found = text.value(i + offset)
        if not set(values.setdefault(item.value(i), found)) & set(found):
            return None
    return values


class Benchmark:
    """The template windows of some benchmark items, sorted for lookup."""

    def __init__(self, items: list[tuple[int, Text]], width: int):
        self.width, self.texts, self.ids = width, [], []
        parts = []
        for item_id, item in items:
            # A document may read the item's first word as a name, so it takes no part.
            hashes = windows(item.codes[1:], width)
            if len(hashes):
                parts.append((hashes, np.full(len(hashes), len(self.ids)), np.arange(1, len(hashes) + 1)))
                self.ids.append(item_id)
                self.texts.append(item)
        self.hashes, self.item, self.at = (
            np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.uint64),) + (np.zeros(0, int),) * 2
        self.sizes = np.bincount(self.item)
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.item, self.at = self.hashes[order], self.item[order], self.at[order]

    def leaks(self, known: Text, least: float) -> Iterator[tuple[int, float, bool, int, int]]:
        """``(item_id, containment, verbatim, first_word, n_words)`` of the best place of each item."""
        if not len(self.hashes):
            return
        found = windows(known.codes, self.width)
        if not len(found):
            return
        first = np.searchsorted(self.hashes, found)
        hits = np.flatnonzero(self.hashes[np.minimum(first, len(self.hashes) - 1)] == found)
        if not len(hits):
            return
        last = np.searchsorted(self.hashes, found[hits], "right")
        many = last - first[hits]
        row = np.repeat(first[hits] - np.cumsum(many) + many, many) + np.arange(many.sum())
        hits = np.repeat(hits, many)
        # Only items with enough of their windows anywhere in the text can have them in one place.
        items, counts = np.unique(self.item[np.unique(row)], return_counts=True)
        for item in items[counts / self.sizes[items] >= least].tolist():
            mine = self.item[row] == item
            best = self.best_place(item, known, self.at[row[mine]], hits[mine], least)
            if best:
                yield self.ids[item], *best

    def best_place(self, item: int, text: Text, at: np.ndarray, hits: np.ndarray,
                   least: float) -> tuple[float, bool, int, int] | None:
        """The place with the most of an item's windows, which match at ``hits`` those at ``at``.

        Matches at one offset are a stretch of the copy; added or missing words start another one
        at an offset nearby. A place is a stretch with all that fit it within the item's length.
        """
        size, best = int(self.sizes[item]), None
        order = np.argsort(hits - at, kind="stable")
        at, hits = at[order], hits[order]
        offsets, begin, counts = np.unique(hits - at, return_index=True, return_counts=True)
        total = np.concatenate([[0], np.cumsum(counts)])
        low, high = np.searchsorted(offsets, offsets - size), np.searchsorted(offsets, offsets + size, "right")
        enough = (total[high] - total[low]) / size >= least
        for main in np.flatnonzero(enough)[np.argsort(-counts[enough], kind="stable")].tolist():
            near = np.arange(low[main], high[main])
            near = near[np.lexsort((abs(near - main), -counts[near], near != main))]
            place = self.place(item, text, [(int(offsets[k]), at[begin[k]:begin[k] + counts[k]]) for k in near], least)
            if place and (best is None or place > best):
                best = place
            if best and best[:2] == (1.0, True):
                break
        return best

    def place(self, item: int, text: Text, stretches: list[tuple[int, np.ndarray]],
              least: float) -> tuple[float, bool, int, int] | None:
        """What the stretches ``(offset, windows)`` hold together, the first of them included."""
        copy, size, width = self.texts[item], int(self.sizes[item]), self.width
        aligned = np.full(len(copy.codes), -1)  # the template word of the text for each of the item
        counted, used, values = np.zeros(size + 1, bool), set(), {}
        left = sum(len(at) for _, at in stretches)
        for offset, at in stretches:
            if counted.sum() == size or (counted.sum() + left) / size < least:
                break
            left -= len(at)
            at = at[~counted[at]]
            at = at[[p not in used for p in (at + offset).tolist()]] if used else at
            if len(at):
                covered = np.unique(at[:, None] + np.arange(width))
                covered = covered[aligned[covered] < 0]
                slots = covered[np.isin(copy.codes[covered], list(PLACEHOLDERS.values()))]
                more = agreed(values, copy, text, slots, offset)
                if more is not None:
                    values, counted[at], aligned[covered] = more, True, covered + offset
                    used.update((at + offset).tolist())
            if not used:
                return None
        share = float(counted.sum() / size)
        if share < least:
            return None
        # The place reaches to the item's ends, as far as the text does.
        known = np.flatnonzero(aligned >= 0)
        first, last = known[0], known[-1]
        before = min(first - 1, aligned[first])
        after = min(len(copy.codes) - 1 - last, len(text.codes) - 1 - aligned[last])
        start, end = text.word(aligned[first] - before), text.word(aligned[last] + after + 1)
        words = copy.words[copy.word(first - before):copy.word(last + after + 1)]
        same = next((k for k in range(start, end - len(words) + 1) if text.words[k:k + len(words)] == words), None)
        return (share, False, start, end - start) if same is None else (share, True, same, len(words))


def benchmarks(items: list[tuple[int, str]], width: int) -> list[Benchmark]:
    """The items by the width of their windows.

    It is less than ``width`` only for items whose long names leave them a template too short for it.
    """
    groups: dict[int, list] = {}
    for item_id, text in items:
        item = Text(text or "")
        if len(item.words) > width and len(item.codes) > 1:
            groups.setdefault(min(width, len(item.codes) - 1), []).append((item_id, item))
    return [Benchmark(group, w) for w, group in groups.items()]


RESULT = "doc_id long, item_id long, containment double, verbatim boolean, first_word int, n_words int"


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.8,
               block: int = 20_000) -> DataFrame:
    """Benchmark items that rows of ``docs (doc_id, text)`` contain, one row per document and item.

    ``containment`` is the share of the item's windows of ``width`` template words that stand in
    one place, at least ``least``; ``verbatim`` tells whether the words are those of the item, or other
    values in its template. ``first_word`` and ``n_words`` give the place in the document. Items
    come from ``benchmark (item_id, text)`` and are compared from their second word on. Items of up
    to ``width`` words, null and empty texts match nothing. Repeated rows give repeated results.

    The items go to the tasks in blocks of ``block``, so a large benchmark takes more passes over
    the documents, not more memory.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    count = items.count()
    blocks = max(1, -(-count // block))
    numbered = items.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks)))
    out = None
    for k in range(blocks):
        rows = [(r.item_id, r.text) for r in numbered.where(F.col("block") == k).orderBy("item_id", "text").collect()]
        shared = docs.sparkSession.sparkContext.broadcast(rows)

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            indexes = benchmarks(shared.value, width)
            for batch in batches:
                texts = ((d, Text(t)) for d, t in zip(batch.doc_id, batch.text) if t)
                found = [(d, *leak) for d, t in texts for index in indexes for leak in index.leaks(t, least)]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "containment", "verbatim", "first_word",
                                                   "n_words"]).astype({"doc_id": "Int64", "item_id": "Int64"})

        part = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(scan, RESULT)
        out = part if out is None else out.union(part)
    return out


def clean(docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain no item of ``benchmark``. Each row is judged by its own text."""
    key = F.xxhash64("text")
    leaking = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark, width, least)
    return docs.join(leaking.select(F.col("doc_id").alias("leaking")).distinct(), key == F.col("leaking"), "left_anti")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``benchmark`` items that the ``documents`` contain."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
