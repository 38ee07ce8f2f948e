"""Exact token counts at every prefix of a text, by dynamic programming over its words.

In byte-pair encoding, the last token of each prefix determines the whole encoding: it is the one
token that ends the prefix and stays intact beside the last token of what precedes it. Walking
through a word once therefore gives the exact count at each of its prefixes. Counts of whole words
add up, so a table of running sums answers how many tokens any prefix has, or how much text fits
a budget, without encoding the text again.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bibliolake.llm.corpus import read_table

END = "</w>"
# The characters that stand for the 256 byte values in byte-level vocabularies: printable
# Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
HIDDEN = [b for b in range(256) if b not in PRINTABLE]
BYTE_CHARS = {b: chr(b) for b in PRINTABLE} | {b: chr(0x100 + i) for i, b in enumerate(HIDDEN)}
# Text of these characters alone is split here; any other goes through the tokenizer's own steps.
PLAIN = re.compile("[\t\n\r -~¡-¬®-ɏ]*")
CACHED = 1_000_000


class Learned(dict):
    """A dictionary that works out what it lacks and starts anew when it has grown large."""

    def __init__(self, work_out: Callable[[str], int], most: int = CACHED):
        super().__init__()
        self.work_out, self.most = work_out, most

    def __missing__(self, key: str) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.work_out(key)
        return value


class PrefixCounter:
    """Token counts of a lower-casing word-end BPE tokenizer, given as the text of its JSON file."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self.vocab = set(model["model"]["vocab"])
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        self.rank = {tuple(m): i for i, m in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in reversed(self.rank)}
        self.whole = {t for t in self.vocab if self.merged(self._symbols(t)) == [t]}
        split = next(p["pattern"]["Regex"] for p in model["pre_tokenizer"]["pretokenizers"]
                     if p["type"] == "Split")
        self.words = regex.compile(split)
        special = [regex.escape(t["content"]) for t in model["added_tokens"]]
        self.special = regex.compile("|".join(special) or r"(?!)")
        self.apart = lru_cache(CACHED)(self._apart)
        self.chunks = Learned(self.chunk)

    def merged(self, symbols: list[str]) -> list[str]:
        """The tokens that the merge rules make of a list of symbols."""
        while len(symbols) > 1:
            ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(symbols, symbols[1:])]
            at = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[at] == len(self.rank):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    @staticmethod
    def _symbols(token: str) -> list[str]:
        text = token.removesuffix(END)
        return [*text[:-1], text[-1:] + token[len(text):]]

    def _apart(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart when their joint text is encoded.

        Takes back, latest first, the merges that made the tokens' inner edges. The tokens join
        if a pair that meets there has an earlier turn than the merge just taken back.
        """
        never = len(self.rank)
        turn = never
        while self.rank.get((left, right), never) >= turn:
            made_left, made_right = self.parts.get(left), self.parts.get(right)
            of_left, of_right = self.rank.get(made_left, -1), self.rank.get(made_right, -1)
            if of_left < 0 and of_right < 0:
                return True
            if of_left > of_right:
                left, turn = made_left[1], of_left
            else:  # of two equal pairs the left one merges first
                right, turn = made_right[0], of_right + 1
        return False

    def word(self, word: str) -> list[int]:
        """Counts at each byte of one lower-case word; the last one is that of the whole word."""
        plain = word.isascii() and word.isprintable()
        text = word if plain else "".join(BYTE_CHARS[b] for b in word.encode())
        whole, apart, length = self.whole, self.apart, len(text)
        last, counts = [""], [0]
        for i in range(1, length + 1):
            for j in range(i - 1, -1, -1):  # most tokens are short
                token = text[j:i] if i < length else text[j:] + END
                if token in whole and (j == 0 or apart(last[j], token)):
                    last.append(token)
                    counts.append(counts[j] + 1)
                    break
            else:
                raise ValueError(f"the vocabulary can't encode {word!r}")
        return counts[1:]

    def chunk(self, chunk: str) -> int:
        """The count of a piece of plain text without white space."""
        return sum(self.word(w)[-1] for w in self.words.findall(chunk.lower()))

    def _pieces(self, text: str) -> list[tuple[int, int]]:
        """``(end, count)`` of each run between white space, special string or library word."""
        out, at = [], 0
        for stop in [*self.special.finditer(text), None]:
            part = text[at:stop.start() if stop else len(text)]
            if PLAIN.fullmatch(part):
                out += [(at + m.end(), self.chunks[m[0]]) for m in re.finditer(r"\S+", part)]
            elif part:
                out.append((at + len(part), self._other(part)))
            if stop:
                out.append((stop.end(), 1))
                at = stop.end()
        return out

    def _other(self, part: str) -> int:
        normal = self.library.normalizer.normalize_str(part)
        words = self.library.pre_tokenizer.pre_tokenize_str(normal)
        chars = {c: b for b, c in BYTE_CHARS.items()}
        return sum(self.word(bytes(chars[c] for c in w).decode())[-1] for w, _ in words)

    def count(self, text: str | None) -> int:
        text = text or ""
        if PLAIN.fullmatch(text) and not self.special.search(text):
            return sum(map(self.chunks.__getitem__, text.split()))
        return sum(n for _, n in self._pieces(text))

    def table(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ends of the text's pieces, in characters, and the running token count at each."""
        pieces = self._pieces(text or "")
        return [end for end, _ in pieces], list(accumulate(n for _, n in pieces))

    def longest_prefix(self, text: str, budget: int) -> int:
        """Characters of the longest prefix with at most ``budget`` tokens."""
        ends, counts = self.table(text)
        fits = bisect_right(counts, budget)
        if fits == len(ends):
            return len(text)
        start = ends[fits - 1] if fits else 0
        left = budget - (counts[fits - 1] if fits else 0)
        return next(k for k in range(ends[fits], start - 1, -1) if self.count(text[start:k]) <= left)


@lru_cache(1)
def counter(definition: str) -> PrefixCounter:
    """One counter for each Python process, so that tasks share what it has learned."""
    return PrefixCounter(definition)


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_count(spark: SparkSession, definition: str, text: Column) -> Column:
    """The number of tokens of ``text``; a null has none."""
    shared = spark.sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(counter(shared.value).count).astype("int64")

    return tokens(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, definition: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs (doc_id, text)``.

    Counts are those of the tokenizer's own library without added special tokens; special strings
    inside a text are one token each. A null text counts as empty. Repeated rows stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                       token_count(docs.sparkSession, definition, text).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def prefix_tables(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, ends, counts``: where each piece of the text ends and the token count up to there."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("ends array<int>, counts array<int>")
    def tables(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([counter(shared.value).table(t) for t in texts], columns=["ends", "counts"])

    return docs.select("doc_id", tables(F.coalesce("text", F.lit(""))).alias("t")).select("doc_id", "t.*")


def truncated(docs: DataFrame, definition: str, budget: int) -> DataFrame:
    """``doc_id, text``: the longest prefix of each text with at most ``budget`` tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("string")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t[:counter(shared.value).longest_prefix(t, budget)])

    return docs.select("doc_id", cut(F.coalesce("text", F.lit(""))).alias("text"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all ``documents``, and whether they exceed 2,048."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file())
