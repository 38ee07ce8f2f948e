"""Language identification of code-switched text with a linear-chain conditional random field.

Each word gets scores for every language from its affixes, its character n-grams and the word itself,
and a learned transition score ties it to the word before. The forward-backward algorithm turns both
into the chance of each language at each word; a document's language is the one with the largest share
of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliolake.llm.corpus import in_training_part, read_table

HASHED = 1 << 16
WIDTH = 24  # bytes of a word that its n-grams see: the first and last half of longer words
EDGES = "\"'()[]{}<>.,;:!?*_`#$%&|~^=+/\\-0123456789“”‘’«»…–—¿¡"
MIX = np.uint32(2654435761)


def core(word: str) -> str:
    """The word in lower case without marks and digits at its ends; empty if it has no letter."""
    bare = word.strip(EDGES).lower()
    return bare if any(map(str.isalpha, bare)) else ""


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each word, and which of them exist.

    They are the pairs and triples of bytes, with marks for the word's ends, which makes prefixes
    and suffixes features of their own, and the whole word.
    """
    raw = [w.encode() for w in words]
    short = [b if len(b) <= WIDTH else b[:WIDTH // 2] + b[-WIDTH // 2:] for b in raw]
    sizes = np.fromiter(map(len, short), np.int64, len(short))
    grid = np.zeros((len(short), WIDTH + 2), np.uint32)
    grid[:, 1:-1] = np.array(short, dtype=f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH)
    grid[:, 0] = 1
    grid[np.arange(len(short)), sizes + 1] = 2
    pairs = grid[:, :-1] << 8 | grid[:, 1:]
    triples = grid[:, :-2] << 16 | pairs[:, 1:]
    whole = np.zeros(len(short), np.uint32)
    for column in grid.T:
        whole = (whole ^ column) * np.uint32(16777619)
    codes = np.concatenate([pairs + np.uint32(1 << 25), triples, whole[:, None]], axis=1)
    column = np.arange(WIDTH + 1)
    there = np.concatenate([column < sizes[:, None] + 1, column[:-1] < sizes[:, None],
                            np.ones((len(short), 1), bool)], axis=1)
    return (codes * MIX >> np.uint32(16)).astype(np.int64), there


@dataclass(frozen=True)
class Model:
    """Languages, feature weights (features by languages), transition and start scores."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    start: np.ndarray

    def emissions(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(self.languages)), np.float32)
        for at in range(0, len(words), 4096):
            codes, there = word_features(words[at:at + 4096])
            out[at:at + 4096] = (self.weights[codes] * there[:, :, None]).sum(axis=1)
        return out


def _normal(x: np.ndarray, axes: tuple) -> np.ndarray:
    return x / x.max(axis=axes, keepdims=True)


def posteriors(emissions: np.ndarray, starts: np.ndarray, transitions: np.ndarray,
               start: np.ndarray) -> np.ndarray:
    """The chance of each label at each word of many texts laid end to end.

    ``starts`` marks the first word of each text. The chain is cut into blocks that advance side by
    side: their transfer matrices first give what enters each block from either side, then all
    blocks run forward and backward with it. The result is that of one pass over the whole chain.
    """
    n, labels = emissions.shape
    steps = max(1, int(n**0.5))
    blocks = -(-n // steps)
    pad = blocks * steps - n
    own = np.exp(emissions - emissions.max(axis=1, keepdims=True)).astype(np.float64)
    own = np.concatenate([own, np.ones((pad, labels))]).reshape(blocks, steps, labels)
    first = np.concatenate([starts, np.ones(pad, bool)]).reshape(blocks, steps)
    move, enter = np.exp(transitions - transitions.max()), np.exp(start - start.max())

    def step(x: np.ndarray, k: int) -> np.ndarray:
        """From the labels before step ``k`` to those at it; a text's first word forgets the past."""
        fresh = x.sum(axis=-1, keepdims=True) * enter
        reset = first[:, k].reshape((-1,) + (1,) * (x.ndim - 1))
        return np.where(reset, fresh, x @ move) * own[:, k].reshape((blocks,) + (1,) * (x.ndim - 2) + (labels,))

    transfer = np.broadcast_to(np.eye(labels), (blocks, labels, labels))
    for k in range(steps):
        transfer = _normal(step(transfer, k), (1, 2))
    into, back = np.ones((blocks, labels)), np.ones((blocks, labels))
    for b in range(1, blocks):
        into[b] = _normal(into[b - 1] @ transfer[b - 1], (0,))
    for b in range(blocks - 2, -1, -1):
        back[b] = _normal(transfer[b + 1] @ back[b + 1], (0,))

    forward = np.empty((blocks, steps, labels))
    state = into
    for k in range(steps):
        state = forward[:, k] = _normal(step(state, k), (1,))
    state = back
    for k in range(steps - 1, -1, -1):
        forward[:, k] *= state
        ahead = own[:, k] * state
        state = _normal(np.where(first[:, k, None], (ahead @ enter)[:, None], ahead @ move.T), (1,))
    joint = forward.reshape(-1, labels)[:n]
    return joint / joint.sum(axis=1, keepdims=True)


class Words(dict):
    """Numbers of the words met so far, and the emission scores behind them; number 0 has no letter."""

    def __init__(self, model: Model, most: int = 1_000_000):
        super().__init__()
        self.model, self.most = model, most
        self.scores = np.zeros((1, len(model.languages)), np.float32)

    def numbers(self, words: list[str]) -> np.ndarray:
        new = {w for w in words if w not in self}
        if len(self) + len(new) > self.most:
            self.clear()
            self.scores, new = self.scores[:1], set(words)
        cores = {w: core(w) for w in sorted(new)}
        known = [w for w, c in cores.items() if c]
        self.update(dict.fromkeys(cores, 0))
        self.update(zip(known, range(len(self.scores), len(self.scores) + len(known))))
        if known:
            self.scores = np.concatenate([self.scores, self.model.emissions([cores[w] for w in known])])
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def label_texts(texts: list[str], words: Words) -> list[tuple[str, float]]:
    """The language of each text and its share of the text's words."""
    split = [t.split() for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    out = [("und", 0.0)] * len(texts)
    if not sizes.sum() or not words.model.languages:
        return out
    numbers = words.numbers([w for ws in split for w in ws])
    starts = np.zeros(len(numbers), bool)
    filled = np.flatnonzero(sizes)
    begins = (np.cumsum(sizes) - sizes)[filled]
    starts[begins] = True
    chance = posteriors(words.scores[numbers], starts, words.model.transitions, words.model.start)
    chance[numbers == 0] = 0
    sums = np.add.reduceat(chance, begins, axis=0)
    for i, row in zip(filled, sums):
        if row.sum() > 0:
            best = int(row.argmax())
            out[i] = (words.model.languages[best], float(row[best] / row.sum()))
    return out


def train(samples: list[tuple[str, list[str]]], steps: int = 500, batch: int = 64, length: int = 24,
          rate: float = 0.05, decay: float = 1e-4) -> Model:
    """A model fitted to ``(language, runs of words)`` by gradient steps on the chain's likelihood.

    Training sequences join runs of several texts, so the transitions learn how languages switch.
    """
    languages = sorted({lang for lang, _ in samples})
    size, random = len(languages), np.random.default_rng(0)
    by_language = [[ws for lang, texts in samples if lang == want for t in texts
                    if (ws := [c for w in t.split() if (c := core(w))])] for want in languages]
    by_language = [runs or [["?"]] for runs in by_language]
    weights, moves, start = np.zeros((HASHED, size)), np.zeros((size, size)), np.zeros(size)
    squares = [np.full_like(x, 1e-8) for x in (weights, moves, start)]
    for _ in range(steps if size > 1 else 0):
        words, labels = [], np.empty((batch, length), np.int64)
        for row in labels:
            filled = 0
            while filled < length:
                label = int(random.integers(size))
                runs = by_language[label]
                run = runs[int(random.integers(len(runs)))][:length - filled]
                words += run
                row[filled:filled + len(run)] = label
                filled += len(run)
        codes, there = word_features(words)
        scores = (weights[codes] * there[:, :, None]).sum(axis=1).reshape(batch, length, size)
        own, move, enter = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(moves), np.exp(start)
        forward, backward = np.empty_like(own), np.ones_like(own)
        forward[:, 0] = _normal(enter * own[:, 0], (1,))
        for k in range(1, length):
            forward[:, k] = _normal(forward[:, k - 1] @ move * own[:, k], (1,))
        for k in range(length - 2, -1, -1):
            backward[:, k] = _normal((own[:, k + 1] * backward[:, k + 1]) @ move.T, (1,))
        chance = forward * backward
        chance /= chance.sum(axis=2, keepdims=True)
        pairs = forward[:, :-1, :, None] * move * (own[:, 1:] * backward[:, 1:])[:, :, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        truth = np.eye(size)[labels]
        wrong = (truth - chance).reshape(-1, size) / batch
        at, row = codes[there], np.nonzero(there)[0]
        slopes = [
            np.stack([np.bincount(at, wrong[row, j], HASHED) for j in range(size)], axis=1) - decay * weights,
            (np.einsum("btj,btk->jk", truth[:, :-1], truth[:, 1:]) - pairs.sum(axis=(0, 1))) / batch - decay * moves,
            (truth[:, 0] - chance[:, 0]).mean(axis=0) - decay * start,
        ]
        for value, slope, square in zip((weights, moves, start), slopes, squares):
            square += slope**2
            value += rate * slope / np.sqrt(square)
    return Model(languages, weights.astype(np.float32), moves, start)


def fit(docs: DataFrame, per_language: int = 500, runs: int = 16, words: int = 12) -> Model:
    """A model fitted to the training part of ``docs (doc_id, text, lang)``.

    Takes about ``per_language`` texts of each language, chosen by a hash of their id, and from each
    up to ``runs`` runs of ``words`` words spread over the whole text.
    """
    @F.pandas_udf("array<string>")
    def spread(texts: pd.Series) -> pd.Series:
        def of(text: str) -> list[str]:
            found = text.split()
            starts = np.unique(np.linspace(0, max(0, len(found) - words), runs).astype(int))
            return [" ".join(found[s:s + words]) for s in starts.tolist()]
        return texts.map(of)

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & in_training_part(F.col("doc_id")))
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    chosen = known.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) * F.col("n") <= F.lit(per_language * 1_000_003))
    rows = chosen.select("doc_id", "lang", spread("text").alias("runs")).collect()
    return train([(r.lang, list(r.runs)) for r in sorted(rows, key=lambda r: (r.doc_id or 0, r.lang, r.runs))])


def identify(docs: DataFrame, model: Model, most_words: int = 200_000) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every row of ``docs (doc_id, text)``.

    ``score`` is the language's share of the text's words. Null texts and texts without a letter
    are ``und`` with score 0. Repeated rows and null ids stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words(shared.value)
        for batch in batches:
            texts = batch.text.fillna("").tolist()
            sizes = np.cumsum([len(t) // 6 for t in texts]) // most_words
            labels = []
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes)) + 1):
                labels += label_texts([texts[i] for i in part], words)
            yield pd.DataFrame({"doc_id": batch.doc_id, "held_out": batch.held_out,
                                "lang_pred": [x for x, _ in labels], "score": [x for _, x in labels]})

    held_out = (~in_training_part(F.col("doc_id"))).alias("held_out")
    rows = docs.select(F.col("doc_id").cast("long"), held_out, F.col("text").cast("string"))
    return rows.mapInPandas(label, "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each of the ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    return identify(docs, fit(docs))
