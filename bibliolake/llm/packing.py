"""Conflict-constrained best-fit packing of documents into training sequences.

Each sequence holds at most ``capacity`` tokens, no two documents of one cluster of duplicates and
no more documents of one source than twice its fair share (one, for most sources). Rows are dealt
out evenly into blocks, and each block packs its own sequences. Bins stand in the order of their residual capacity and carry bitmaps of their sources
and clusters; the search starts at the tightest bin that has room and continues through its
successors until one is compatible.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliolake.llm.corpus import read_table, written
from bibliolake.llm.prefix_tokens import tokenizer_file
from bibliolake.llm.simhash import near_duplicates
from bibliolake.llm.word_tokens import text_tokens

RESULT = ("doc_id long, piece int, sequence long, position int, start_token long, n_tokens int, "
          "source string, cluster long")
# The commonest values of a block have one of the lower bits each; the rest share the upper ones.
OWN_BITS = 32
OWN = np.uint64((1 << OWN_BITS) - 1)


class OpenBins:
    """Bins by ascending residual capacity, with 64-bit maps of sources and clusters."""

    def __init__(self, room: int = 1024):
        self.n = 0
        self.residual, self.bin = np.zeros(room, np.int64), np.zeros(room, np.int64)
        self.sources, self.clusters = np.zeros(room, np.uint64), np.zeros(room, np.uint64)

    def columns(self) -> list[np.ndarray]:
        return [self.residual, self.bin, self.sources, self.clusters]

    def tightest(self, size: int, source: np.uint64, cluster: np.uint64,
                 compatible: Callable[[int], bool] = lambda number: False) -> int:
        """The place of the first compatible bin from the tightest that has room; -1 if none.

        Where only shared bits meet, ``compatible`` decides by the bin's number.
        """
        at, step = int(np.searchsorted(self.residual[:self.n], size)), 32
        while at < self.n:
            end = min(self.n, at + step)
            taken = (self.sources[at:end] & source) | (self.clusters[at:end] & cluster)
            for k in np.flatnonzero(taken & OWN == 0).tolist():
                if not taken[k] or compatible(int(self.bin[at + k])):
                    return at + k
            at, step = end, step * 4
        return -1

    def take(self, at: int) -> tuple:
        row = tuple(c[at] for c in self.columns())
        for c in self.columns():
            c[at:self.n - 1] = c[at + 1:self.n]
        self.n -= 1
        return row

    def put(self, row: tuple) -> None:
        if self.n == len(self.residual):
            self.residual, self.bin, self.sources, self.clusters = (
                np.concatenate([c, np.zeros_like(c)]) for c in self.columns())
        at = int(np.searchsorted(self.residual[:self.n], row[0]))
        for c, value in zip(self.columns(), row):
            c[at + 1:self.n + 1] = c[at:self.n]
            c[at] = value
        self.n += 1


def bitmaps(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bit of each value, and whether other values share it.

    A missing value (-1) has no bit, nor has one that occurs once: neither can conflict.
    """
    counts = np.bincount(values[values >= 0], minlength=1)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    place, matters = rank[values], (values >= 0) & (counts[values] > 1)
    bit = np.where(place < OWN_BITS, place, OWN_BITS + place % (64 - OWN_BITS)).astype(np.uint64)
    return np.where(matters, np.left_shift(np.uint64(1), bit), np.uint64(0)), matters & (place >= OWN_BITS)


def pack_block(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray,
               capacity: int) -> np.ndarray:
    """The bin of each item, largest items first.

    Items with equal numbers in ``sources`` or in ``clusters`` never share a bin; -1 conflicts with
    nothing.
    """
    (source, shared_sources), (cluster, shared_clusters) = bitmaps(sources), bitmaps(clusters)
    kinds = ("source", sources, shared_sources), ("cluster", clusters, shared_clusters)
    bins, held = OpenBins(), []  # what each bin holds of the values that share a bit
    out = np.empty(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        mine = [(kind, values[i]) for kind, values, shared in kinds if shared[i]]
        at = bins.tightest(sizes[i], source[i], cluster[i], lambda number: held[number].isdisjoint(mine))
        if at < 0:
            row = (capacity, len(held), np.uint64(0), np.uint64(0))
            held.append(set())
        else:
            row = bins.take(at)
        out[i] = row[1]
        held[row[1]].update(mine)
        bins.put((row[0] - sizes[i], row[1], row[2] | source[i], row[3] | cluster[i]))
    return out


def pack_sequences(docs: DataFrame, capacity: int = 2048, block_rows: int = 16384) -> DataFrame:
    """Pack ``docs (doc_id, source, cluster, n_tokens)`` into sequences.

    Returns one row per piece: ``doc_id, piece, sequence, position`` (order within the sequence),
    ``start_token`` (within the document), ``n_tokens, source, cluster``. A document longer than
    ``capacity`` is cut into full pieces, each a sequence of its own, and a rest that is packed
    with others. A document without tokens gets one row with a null sequence. A null source or
    cluster conflicts with nothing.

    A source with many documents gets several lanes, and a sequence takes one document of each
    lane at most. Only sources with more than half as many documents as there must be sequences
    have more than one, so their table is small whatever the number of sources.
    """
    slim = written(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("cluster").cast("long"),
        F.coalesce(F.col("n_tokens"), F.lit(0)).cast("long").alias("n_tokens"),
    ), "lengths")
    rows, tokens = slim.agg(F.count("*"), F.sum("n_tokens")).first()
    blocks, sequences = max(1, -(-rows // block_rows)), max(1, -(-(tokens or 0) // capacity))
    lanes = slim.where("n_tokens > 0").groupBy("source").agg(
        F.ceil(2 * F.count("*") / sequences).alias("lanes")).where("lanes > 1")
    lane = F.pmod(F.xxhash64("doc_id"), F.coalesce("lanes", F.lit(1)))
    slim = slim.join(F.broadcast(lanes), "source", "left").select(
        "doc_id", "source", "cluster", "n_tokens",
        F.when(F.col("source").isNotNull(), F.xxhash64("source", lane)).alias("source_hash"),
        F.when(F.col("cluster").isNotNull(), F.xxhash64("cluster")).alias("cluster_hash"),
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        rows = pd.concat(rows, ignore_index=True)
        tokens = rows.n_tokens.to_numpy()
        pieces = np.maximum(1, -(-tokens // capacity))
        row = np.repeat(np.arange(len(rows)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * capacity
        size = np.minimum(tokens[row] - start, capacity)
        rest, full = np.flatnonzero(size > 0), size == capacity  # a full piece shares its sequence with none
        sources, clusters = (np.where(full, -1, pd.factorize(c)[0][row]) for c in (rows.source_hash, rows.cluster_hash))
        local = np.full(len(row), -1, np.int64)
        local[rest] = pack_block(size[rest], sources[rest], clusters[rest], capacity)
        out = pd.DataFrame({
            "doc_id": rows.doc_id.to_numpy()[row], "piece": piece, "sequence": local,
            "start_token": start, "n_tokens": size, "source": rows.source.to_numpy()[row],
            "cluster": rows.cluster.astype("Int64").array[row],
        }).sort_values(["sequence", "start_token"], kind="stable")
        out["position"] = out.groupby("sequence").cumcount()
        block = TaskContext.get().partitionId()
        out["sequence"] = (out.sequence + (block << 32)).astype("Int64").where(out.sequence >= 0)
        out["doc_id"] = out.doc_id.astype("Int64")
        yield out[["doc_id", "piece", "sequence", "position", "start_token", "n_tokens", "source",
                   "cluster"]]

    return slim.repartition(blocks).mapInPandas(pack, RESULT)


def sized(docs: DataFrame, definition: str | None = None) -> DataFrame:
    """``doc_id, source, cluster, n_tokens`` of documents: near duplicates form a cluster.

    A cluster is named by the hash of one of its texts, so documents without an id have one too.
    Tokens are those of the tokenizer ``definition``, by default the one in ``TOKENIZER_DIR``.
    """
    tokens = text_tokens(docs.sparkSession, definition or tokenizer_file(), F.col("text"))
    also = (F.col("id"), F.col("source"), tokens.alias("n_tokens"))
    hashed = docs.select(F.xxhash64("text").alias("doc_id"), "text", F.col("doc_id").alias("id"), "source")
    return near_duplicates(hashed, also=also).select(
        F.col("id").alias("doc_id"), "source", F.col("component_id").alias("cluster"), "n_tokens")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in sequences of at most 2,048 tokens."""
    return pack_sequences(sized(read_table(spark, data_dir, "documents")))
