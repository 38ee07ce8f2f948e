"""Exact BM25 top-k search over an inverted index with block-max pruning.

Documents are dealt into shards. Each shard keeps, for every term, its postings and, for common terms,
the largest impact in each block of documents. For a query, the postings of its rarer terms are summed;
the block maxima of the common ones bound what these add to a document. Only documents whose bound reaches
the k-th best score so far are scored. A task with several shards takes one after another and keeps each
query's best rows, so the threshold rises and memory doesn't. Impacts use the document frequencies and the
mean length of the whole collection, so merging the tasks' best rows gives exactly the best rows overall.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from bibliolake.llm.corpus import read_table, written

K1, B = 1.2, 0.75
KEPT_WORDS = 100_000  # words whose hashes a process remembers
EDGES = "\"'()[]{}<>.,;:!?*_`|#$%&“”‘’«»…"


class Terms(dict):
    """The hash of each word without marks at its ends, in lower case; 0 if nothing remains."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        term = word.strip(EDGES).lower()
        code = self[word] = xxhash.xxh3_64_intdigest(term) >> 1 if term else 0
        return code


TERMS = Terms()


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of a text, in the order of their hashes, and how often each occurs."""
    words = (text or "").split()
    codes, counts = np.unique(np.fromiter(map(TERMS.__getitem__, words), np.int64, len(words)), return_counts=True)
    real = codes != 0
    return codes[real], counts[real]


def counted(docs: DataFrame) -> DataFrame:
    """``doc_id, terms, counts, length`` of every row of ``docs (doc_id, text)``."""
    @F.pandas_udf("terms array<long>, counts array<int>, length int")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = [term_counts(t) for t in texts]
        return pd.DataFrame({"terms": [t for t, _ in rows], "counts": [c.astype(np.int32) for _, c in rows],
                             "length": [int(c.sum()) for _, c in rows]})

    return docs.select("doc_id", count(F.coalesce("text", F.lit(""))).alias("c")).select("doc_id", "c.*")


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``size`` of them, in one array."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def joined(held: list[pa.RecordBatch]) -> pa.Table:
    """The batches as one table. The list is emptied, so that nothing else keeps them in memory."""
    table = pa.Table.from_batches(held).combine_chunks()
    held.clear()
    return table


def pieces(batches: Iterable[pa.RecordBatch], postings: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of at most ``postings`` terms, or of one row with more."""
    held, room = [], postings
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch["terms"]).to_numpy(zero_copy_only=False))
        start = before = 0
        while start < len(ends):
            end = int(np.searchsorted(ends, before + room, "right"))
            if end > start or not held:
                end = max(end, start + 1)
                held.append(batch.slice(start, end - start))
                room, before, start = room - (ends[end - 1] - before), ends[end - 1], end
            if start < len(ends):
                yield joined(held)
                room = postings
    if held:
        yield joined(held)


class Shard:
    """The postings of some documents, by term and by document, with block maxima of the common terms."""

    def __init__(self, docs: pa.Table, vocabulary: np.ndarray, idf: np.ndarray, mean: float, block: int):
        # Texts of like length stand together, so the impacts in a block are alike.
        docs = docs.take(pc.sort_indices(pc.list_value_length(docs["terms"]))).combine_chunks()
        self.ids, self.block = docs["doc_id"].to_numpy(), block
        self.size = pc.list_value_length(docs["terms"]).to_numpy().astype(np.int64)
        self.start = np.cumsum(self.size) - self.size
        doc = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.size)
        term, count = pc.list_flatten(docs["terms"]).to_numpy(), pc.list_flatten(docs["counts"]).to_numpy()
        norm = K1 * (1 - B + B * docs["length"].to_numpy() / max(mean, 1))
        impact = norm[doc]
        impact += count
        self.impact = np.divide(count * (K1 + 1), impact, out=impact).astype(np.float32)
        del docs, count, impact
        by_term = np.argsort(term, kind="stable")
        term = term[by_term]
        first = np.flatnonzero(np.diff(term, prepend=-1))
        self.first, self.postings = first, np.diff(first, append=len(term))
        self.term = np.empty(len(term), np.int32)
        self.term[by_term] = np.repeat(np.arange(len(first), dtype=np.int32), self.postings)
        # Where each word of the vocabulary stands here; those that no document has stand at -1.
        at = np.minimum(np.searchsorted(term[first], vocabulary), len(first) - 1) if len(first) else None
        self.at = np.full(len(vocabulary), -1) if at is None else np.where(term[first][at] == vocabulary, at, -1)
        self.worth, self.idf = np.zeros(len(first)), np.zeros(len(first))
        self.worth[self.at[self.at >= 0]] = idf[self.at >= 0]
        self.doc = doc[by_term]
        self.weight = (self.impact[by_term] * np.repeat(self.worth, self.postings)).astype(np.float32)
        # The common terms have a column each, and the most in each block of rows.
        self.column = np.full(len(first), -1)
        common = np.flatnonzero(self.postings > max(1, len(self.ids) // 8))
        self.column[common] = np.arange(len(common))
        blocks = -(-len(self.ids) // block)
        self.common = np.zeros((blocks * block, len(common)), np.float32)
        p = ranges(first[common], self.postings[common])
        self.common[self.doc[p], np.repeat(np.arange(len(common)), self.postings[common])] = self.weight[p]
        self.most = self.common.reshape(blocks, block, len(common)).max(axis=1)

    def scores(self, docs: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The scores of ``docs`` from the terms ``at``. Equal texts get equal sums."""
        self.idf[at] = self.worth[at]
        ends = self.start[docs] + self.size[docs]
        # Slices are much faster here than one gather over all rows, as the best documents are often long.
        sums = np.array([(self.impact[a:b] * self.idf[self.term[a:b]]).sum() for a, b in zip(self.start[docs], ends)])
        self.idf[at] = 0
        return sums

    def improve(self, words: np.ndarray, ends: np.ndarray, best: np.ndarray, rows: np.ndarray) -> None:
        """Put the documents that belong there among the ``best`` scores and their ``rows`` of each query.

        A query's ``words`` are places in the vocabulary and stop before its entry of ``ends``.
        """
        at, query = self.at[words], np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        at, query = at[at >= 0], query[at >= 0]
        column = self.column[at]
        has = np.zeros((len(ends), self.common.shape[1]), np.float32)
        has[query[column >= 0], column[column >= 0]] = 1
        bounds = has @ self.most.T
        rare, n, k = column < 0, len(self.ids), best.shape[1]
        cuts, rare_cuts = (np.searchsorted(q, np.arange(len(ends) + 1)) for q in (query, query[rare]))
        rare = at[rare]
        for i in np.flatnonzero(np.diff(cuts)):
            terms, few = at[cuts[i]:cuts[i + 1]], rare[rare_cuts[i]:rare_cuts[i + 1]]
            p = ranges(self.first[few], self.postings[few])
            known = np.bincount(self.doc[p], self.weight[p], len(self.common))
            bound = (known.reshape(-1, self.block) + bounds[i][:, None]).ravel()[:n]
            floor = best[i, -1]
            if floor <= 0 and n > k:  # the documents with the highest bounds give a first threshold
                high = np.argpartition(bound, -k)[-k:]
                floor = (known[high] + self.common[high] @ has[i]).min()
            likely = np.flatnonzero((bound >= floor * (1 - 1e-5)) & (bound > 0))
            sums = known[likely] + self.common[likely] @ has[i]
            if len(likely) > k:
                floor = max(floor, np.partition(sums, -k)[-k])
            likely = likely[(sums >= floor * (1 - 1e-5)) & (sums > 0)]
            if len(likely):
                scores = np.append(best[i], np.round(self.scores(likely, terms), 6))
                ids = np.append(rows[i], self.ids[likely])
                order = np.lexsort((ids, -scores))[:k]
                best[i], rows[i] = scores[order], ids[order]


def search(docs: DataFrame, queries: DataFrame, k: int = 10, shard_postings: int = 2_000_000, block: int = 8,
           query_block: int = 8192, query_terms: int = 4_000_000) -> DataFrame:
    """The ``k`` best rows of ``docs (doc_id, text)`` for each row of ``queries (query_id, text)``.

    Returns ``query_id, rank, doc_id, score``; equal scores rank by ``doc_id``. Every distinct term of a
    query counts once. Only rows that share a term with the query are returned, so null and empty
    texts neither find nor are found. Rows without an id are left out. Scores are rounded to six digits.

    Shards hold at most ``shard_postings`` distinct terms of documents, and queries visit them in blocks of
    about ``query_block`` rows and ``query_terms`` terms, which bounds what each task holds.
    """
    index = written(counted(docs.where("doc_id is not null")), "terms")
    n, mean, postings = index.agg(F.count("*"), F.avg("length"), F.sum(F.size("terms"))).first()

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                terms, found = np.unique(np.concatenate(batch.terms.to_list()), return_counts=True)
                yield pd.DataFrame({"term": terms, "n": found})

    df = index.select("terms").mapInPandas(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    asked = written(counted(queries.where("query_id is not null").select(F.col("query_id").alias("doc_id"), "text")),
                    "queries").select(F.col("doc_id").alias("query_id"), F.explode("terms").alias("term")).distinct()
    idf = F.log(1 + (F.lit(n) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = written(asked.join(df, "term").groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("term", idf.cast("float").alias("idf")))).alias("q")).select(
        "query_id", F.col("q.term").alias("terms"), F.col("q.idf").alias("idf")), "weighted-queries")

    shards = max(1, -(-(postings or 0) // shard_postings))
    dealt = written(index.repartition(shards), "shards")
    asked_rows, asked_terms = weighted.agg(F.count("*"), F.sum(F.size("terms"))).first()
    parts = max(1, -(-asked_rows // query_block), -(-(asked_terms or 0) // query_terms))
    best = None
    for part in range(parts):
        rows = weighted.where(F.pmod(F.xxhash64("query_id"), F.lit(parts)) == part).toPandas()
        if not len(rows):
            continue
        vocabulary, first, words = np.unique(np.concatenate(rows.terms.to_list()), return_index=True, return_inverse=True)
        shared = docs.sparkSession.sparkContext.broadcast((
            rows.query_id.to_numpy(), words.astype(np.int32), np.cumsum(rows.terms.map(len).to_numpy()),
            vocabulary, np.concatenate(rows.idf.to_list())[first]))
        del rows

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, words, ends, vocabulary, idf = shared.value
            scores, found = np.zeros((len(ids), k)), np.zeros((len(ids), k), np.int64)
            for shard in map(lambda docs: Shard(docs, vocabulary, idf, mean or 1.0, block), pieces(batches, shard_postings)):
                for i in range(0, len(ids), 256):
                    start = ends[i - 1] if i else 0
                    shard.improve(words[start:ends[min(i + 256, len(ids)) - 1]], ends[i:i + 256] - start,
                                  scores[i:i + 256], found[i:i + 256])
                del shard  # before the next one is built
            query, place = np.nonzero(scores)
            yield pa.RecordBatch.from_pydict(
                {"query_id": ids[query], "doc_id": found[query, place], "score": scores[query, place]})

        found = dealt.mapInArrow(scan, "query_id long, doc_id long, score double")
        best = found if best is None else best.union(found)
    if best is None:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")


def document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ``documents`` most like each one whose id is divisible by 50, itself included."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return search(docs, docs.where("doc_id % 50 = 0").withColumnRenamed("doc_id", "query_id"))
