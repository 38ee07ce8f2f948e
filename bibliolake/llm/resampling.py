"""Importance resampling: draws the documents whose wording is most like a target collection's.

A document's features are its runs of one to three words, each hashed into a bucket by its CRC-32.
How much more often the target uses a bucket than the corpus does is the bucket's gain; a document
weighs the sum of its features' gains. Adding Gumbel noise to the weights and taking the highest
scores draws without replacement, in proportion to the documents' importance.

Hashing goes over the distinct features of a block of text at once: those of equal length form a
matrix of bytes, and every column updates the checksums of all its rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliolake.llm.corpus import in_order, read_table, written

#: The lower-case form of every byte of a word; 0 for a byte that ends one. Bytes of non-ASCII characters belong to words.
WORD_BYTES = np.zeros(256, np.uint8)
for WORD_PART in (b"0123456789", b"abcdefghijklmnopqrstuvwxyz", bytes(range(128, 256))):
    WORD_BYTES[list(WORD_PART)] = list(WORD_PART)
WORD_BYTES[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = list(b"abcdefghijklmnopqrstuvwxyz")


def _checksums_of_bytes() -> np.ndarray:
    """What a byte adds to a CRC-32 with the polynomial 0xEDB88320."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(0xEDB88320), crc >> 1)
    return crc


BYTE_CRC = _checksums_of_bytes()


def checksums(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The CRC-32 of each string ``data[start:start + size]``."""
    out = np.empty(len(start), np.uint32)
    short = np.minimum(size, 65535).astype(np.uint16)
    by_size = np.argsort(short, kind="stable")
    lengths, first = np.unique(short[by_size], return_index=True)
    for length, rows in zip(lengths.tolist(), np.split(by_size, first[1:])):
        if length == 65535 or length > 8 * len(rows):  # a few long strings: their columns would be nearly empty
            out[rows] = [zlib.crc32(data[s:s + n]) for s, n in zip(start[rows].tolist(), size[rows].tolist())]
            continue
        matrix = np.lib.stride_tricks.sliding_window_view(data, length)[start[rows]]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(matrix.T):
            low = crc.astype(np.uint8)
            low ^= column
            crc >>= 8
            crc ^= BYTE_CRC.take(low, mode="clip")
        out[rows] = ~crc
    return out


class Words:
    """The words of a block of texts: ``data`` holds them in order, each with a space behind it."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        lengths = np.diff(ends)
        # A zero behind each text keeps its last word apart from the next text's first.
        data = np.insert(WORD_BYTES[raw], np.cumsum(lengths), 0)
        within = data != 0
        last = np.flatnonzero(within[:-1] & ~within[1:]) + 1  # the byte behind each word
        self.text = np.searchsorted(np.cumsum(lengths + 1) - 1, last)
        self.n_texts = len(texts)
        data[last] = 32
        self.data = data[data != 0]
        self.end = np.flatnonzero(self.data == 32)
        self.start = np.concatenate([[0], self.end[:-1] + 1]).astype(np.int64) if len(self.end) else self.end

    def codes(self, a: int, b: int) -> np.ndarray:
        """A number for each of the words from ``a`` to ``b``, equal for equal words."""
        edges = np.append(self.start[a:b], self.end[b - 1] + 1)
        words = pa.Array.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(edges), pa.py_buffer(self.data)])
        return words.dictionary_encode().indices.to_numpy().astype(np.int64)

    def buckets(self, longest: int, buckets: int, block: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The text and the bucket of every run of up to ``longest`` words, in blocks of words."""
        n = len(self.end)
        for a in range(0, n, block):
            b, held = min(n, a + block), min(n, a + block + longest - 1)
            word = self.codes(a, held)
            run = np.zeros(b - a, np.int64)
            for k in range(longest):
                # Runs of k + 1 words are told apart by their first k words and the last one.
                end = min(b, n - k)
                here = np.flatnonzero(self.text[a:end] == self.text[a + k:end + k])
                codes, distinct = pd.factorize(run[here] * (held - a) + word[here + k])
                run[here] = codes
                here += a
                first = np.empty(len(distinct), np.int64)
                first[codes[::-1]] = here[::-1]
                crc = checksums(self.data, self.start[first], self.end[first + k] - self.start[first])
                yield self.text[here], (crc % buckets).astype(np.int64)[codes]


def _blocks(batch: pa.RecordBatch, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each; a longer text is a slice of its own."""
    ends = np.cumsum([0 if n is None else n for n in pc.binary_length(batch.column("text")).to_pylist()])
    cuts = np.flatnonzero(np.diff(ends // size, prepend=0)) if len(ends) else []
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all ``texts (text)`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in _blocks(batch):
                for _, bucket in Words(block.column("text")).buckets(longest, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held, "n": total[held]})

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for r in rows.collect():
        out[r.bucket] = r.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log ratio of the two collections' smoothed bucket frequencies, rounded down."""
    n, corpus, target = len(corpus), corpus.tolist(), target.tolist()
    in_corpus, in_target = sum(corpus) + n, sum(target) + n
    return np.floor(1000 * np.log([(t + 1) * in_corpus / ((s + 1) * in_target) for s, t in zip(corpus, target)])
                    ).astype(np.int64)


def weighted(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row of ``docs (doc_id, text)``."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                words, n = Words(block.column("text")), block.num_rows
                features, weight = np.zeros(n, np.int64), np.zeros(n, np.int64)
                for text, bucket in words.buckets(longest, len(gain)):
                    features += np.bincount(text, minlength=n)
                    # Sums of whole numbers below 2**53 are exact in doubles.
                    weight += np.bincount(text, gain[bucket], minlength=n).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": block.column("doc_id"), "n_words": np.bincount(words.text, minlength=n),
                    "n_features": features, "weight": weight})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same in every run. It comes from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000,
             longest: int = 3, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the ``docs (doc_id, text)`` that are most like ``target (text)``.

    Returns ``doc_id, n_features, weight, score, rank`` of every row of ``docs``; ``rank`` counts the
    drawn ones from 1, highest score first and ties by smaller id, and is null for the rest. Only
    documents with ``min_words`` words are counted and drawn.

    Null and empty texts have no features and weigh 0. Repeated rows are drawn row by row; they have
    equal scores. Rows without an id share one noise value and come first among ties. Without target
    texts, all buckets are judged by the corpus alone. Other columns are ignored.
    """
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    scored = written(weighted(docs, gain, longest), "weights").withColumn(
        "score", F.col("weight") + noise(F.col("doc_id"), seed))
    enough = F.col("n_words") >= min_words
    ordered = in_order(scored.withColumn("enough", enough), F.desc("enough"), F.desc("score"), F.asc("doc_id"))
    drawn = ordered.where("enough").count() * percent // 100
    return ordered.select("doc_id", "n_features", "weight", "score",
                          F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank"))


def document_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth of all ``documents`` whose wording is most like the ``benchmark`` texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
