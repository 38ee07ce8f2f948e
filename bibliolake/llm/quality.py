"""A text quality classifier: a support vector machine on naive Bayes features.

Each text is a set of n-grams: of its bytes, and of the shapes of its words (case, symbols, a
repeat of the word before). An n-gram's indicator is scaled by the log ratio of its smoothed
counts in good and in bad texts; a linear model with hinge loss is then fitted to the scaled
indicators by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliolake.llm.corpus import in_training_part, read_table

BYTE_GRAMS, SHAPE_GRAMS = 1 << 17, 1 << 13
FEATURES = BYTE_GRAMS + SHAPE_GRAMS
REPEAT = 1


def word_shape(word: bytes) -> int:
    """A number from 2 to 63 for the case of a word, its last byte's kind and its symbols."""
    letters = word.strip(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
    case = 0 if not letters else 1 if letters.isdigit() else 2 if letters.isupper() and len(letters) > 1 \
        else 3 if letters[:1].isupper() else 4
    ends = 0 if not letters else min(2, len(word) - len(letters))
    symbols = bool(letters) and not letters.isalnum() and letters.isascii()
    return 2 + case * 6 + ends * 2 + symbols


class Shapes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= 100_000:
            self.clear()
        shape = self[word] = word_shape(word)
        return shape


SHAPES = Shapes()


def ngrams(text: str | None) -> np.ndarray:
    """The distinct feature numbers of a text: byte trigrams and trigrams of word shapes."""
    data = (text or "").encode()
    found = []
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(raw) > 2:
        code = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)
        found.append(code >> np.uint32(32 - 17))
    words = data.split()
    if words:
        shape = np.fromiter(map(SHAPES.__getitem__, words), np.uint32, len(words))
        shape[1:][np.fromiter(map(bytes.__eq__, words[1:], words), bool, len(words) - 1)] = REPEAT
        shape = np.concatenate([[0, 0], shape, [0]]).astype(np.uint32)
        code = (shape[:-2] << 12 | shape[1:-1] << 6 | shape[2:]) * np.uint32(2654435761)
        found.append((code >> np.uint32(32 - 13)) + np.uint32(BYTE_GRAMS))
    if not found:
        return np.zeros(0, np.int32)
    seen = np.zeros(FEATURES, bool)
    for codes in found:
        seen[codes] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass(frozen=True)
class Model:
    """Weights of the n-grams, the bias, and the slope and offset that turn margins into scores."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, features: np.ndarray) -> float:
        """Indicators are scaled to unit length, so long texts don't outweigh short ones."""
        return float(self.weights[features].sum()) / max(1, len(features)) ** 0.5 + self.bias

    def score(self, text: str | None) -> float:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngrams(text)) + self.offset, -30, 30)))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    counts = np.full((2, FEATURES), smoothing)
    for features, label in zip(rows, good):
        counts[int(label), features] += 1
    share = counts / counts.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def descend(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0,
            passes: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias with the least L2-regularised hinge loss, by dual coordinate descent.

    Both classes count alike in total, however rare one is.
    """
    y = np.where(good, 1.0, -1.0)
    limit = cost * len(y) / (2 * np.where(good, max(1, good.sum()), max(1, (~good).sum())))
    scaled = [ratios[f] / max(1, len(f)) ** 0.5 for f in rows]
    square = np.array([s @ s + 1 for s in scaled])
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(y))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(y)):
            slope = y[i] * (weights[rows[i]] @ scaled[i] + bias) - 1
            new = min(max(dual[i] - slope / square[i], 0.0), limit[i])
            if new != dual[i]:
                step = (new - dual[i]) * y[i]
                weights[rows[i]] += step * scaled[i]
                bias, dual[i] = bias + step, new
    return weights * ratios, bias


def calibrate(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the labels, by damped Newton steps."""
    x, theta = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        theta = theta - np.linalg.solve(hessian, x.T @ (p - good) + 0.1 * (theta - [1.0, 0.0]))
    return max(float(theta[0]), 1e-3), float(theta[1])


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 6000) -> Model:
    """A model fitted to at most ``most_rows`` labelled rows of the training part.

    The rows are those with the smallest hash of their id. A document with several labels counts
    as bad if one of them says so; null labels are ignored. Without both classes, every text
    scores as the class that exists (good, if there is none).
    """
    known = labels.where(F.col("quality").isNotNull() & in_training_part(F.col("doc_id"))).groupBy(
        "doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(ngrams)

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "quality", features(F.coalesce("text", F.lit(""))).alias("features"), F.xxhash64("doc_id").alias("order"),
    ).toPandas().sort_values("order", kind="stable")
    good, grams = rows.quality.to_numpy() == 1, [np.asarray(f, dtype=np.int64) for f in rows.features]
    if good.all() or not good.any():
        return Model(np.zeros(FEATURES), 1.0 if good.all() else -1.0, 4.0, 0.0)
    aside = np.arange(len(good)) % 5 == 0  # scores are calibrated on texts that the model hasn't seen
    fitted = [g for g, a in zip(grams, aside) if not a]
    if good[~aside].all() or not good[~aside].any():
        aside, fitted = np.ones(len(good), bool), grams
        train = good
    else:
        train = good[~aside]
    ratios = log_count_ratios(fitted, train)
    model = Model(*descend(fitted, train, ratios), 1.0, 0.0)
    margins = np.array([model.margin(g) for g, a in zip(grams, aside) if a])
    return Model(model.weights, model.bias, *calibrate(margins, good[aside]))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs (doc_id, text)``.

    ``score`` runs from 0 to 1, higher for better texts; null and empty texts are scored by the
    model's bias. Repeated rows and null ids stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype("float64")

    return docs.select(
        "doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"),
        score(F.coalesce("text", F.lit(""))).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def accepted(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` that score at least 0.5, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype("float64")

    return docs.where(score(F.coalesce("text", F.lit(""))) >= 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each of the ``documents``, learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit(docs, read_table(spark, data_dir, "labels")))
