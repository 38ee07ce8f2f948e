"""Token counts of whole texts, where no counts at their prefixes are needed.

The tokenizer's own library encodes each word once; a text's count is the sum over its words.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bibliolake.llm.prefix_tokens import BYTE_CHARS, PLAIN, Learned


class WordCounter:
    """Token counts of a lower-casing word-end BPE tokenizer, given as the text of its JSON file.

    It remembers at most ``most`` words, so a long-lived process doesn't fill up with rare ones.
    """

    def __init__(self, definition: str, most: int = 500_000):
        rules = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self.model = self.library.model
        split = next(p for p in rules["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.letters_are_words = r"[\p{L}]+" in split["pattern"]["Regex"].split("|")
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in rules["added_tokens"]) or r"(?!)")
        self.known = Learned(self.learn, most)

    def learn(self, run: str) -> int:
        """The count of a run of plain text without white space."""
        run = run.lower()
        words = [run] if self.letters_are_words and run.isalpha() else self.words.findall(run)
        if not run.isascii():
            words = ["".join(BYTE_CHARS[b] for b in w.encode()) for w in words]
        return sum(map(len, map(self.model.tokenize, words)))

    def count(self, text: str | None) -> int:
        text = text or ""
        if PLAIN.fullmatch(text) and not self.special.search(text):
            return sum(map(self.known.__getitem__, text.split()))
        return len(self.library.encode(text, add_special_tokens=False))


@lru_cache(1)
def word_counter(definition: str) -> WordCounter:
    """One counter for each Python process, so that tasks share what it has learned."""
    return WordCounter(definition)


def text_tokens(spark: SparkSession, definition: str, text: Column) -> Column:
    """The number of tokens of ``text``; a null has none."""
    shared = spark.sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(word_counter(shared.value).count).astype("int64")

    return tokens(F.coalesce(text, F.lit("")))
