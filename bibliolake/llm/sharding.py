"""Vector bin packing of documents into shards of near-equal bytes, tokens and rows.

Equal texts form a group and stay in one shard, unless they exceed a whole shard's share. Groups
are bundled by a hash of their text, so the packing itself handles a bounded number of items
whatever the size of the corpus. Each item goes where the dot product of its size vector with the
residual capacity is highest; the largest items go first.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from bibliolake.llm.corpus import read_table, written

SIZES = ("size", "tokens", "n")
# Where a large group of equal texts can't suit all three, bytes count most.
WEIGHTS = np.array([8.0, 1.0, 1.0])


def place(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``items`` (non-negative sizes, one column per dimension)."""
    total = items.sum(axis=0)
    share = items / np.where(total > 0, total, 1) * shards
    residual = np.ones((shards, items.shape[1]))
    placed = np.empty(len(items), dtype=np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        # Residuals are scaled so that nearly full shards still differ clearly.
        best = int(np.argmax(residual @ (share[i] * WEIGHTS)))
        placed[i] = best
        residual[best] -= share[i]
    return placed


def _tokens(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


def pack_into_shards(docs: DataFrame, shards: int = 40, bundles_per_shard: int = 1024,
                     large_group: float = 1 / 16, piece: float = 1 / 64) -> DataFrame:
    """Assign every row of ``docs (doc_id, text)`` to a shard and a gapless slot in it.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard, tokens``. ``size`` is the
    text's UTF-8 bytes plus 16; a null text counts as empty. Rows with a null or repeated
    ``doc_id`` are all kept. An empty input gives an empty result; other columns are ignored.

    A group of equal texts above ``large_group`` of a shard is numbered by ``doc_id`` in pieces of
    about ``piece`` of a shard, so no task gets it whole. The pieces stay in one shard, unless the
    group exceeds a shard's share. Only such groups (at most three times ``shards / large_group``)
    and the bundles' sums reach the driver.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), _tokens(text).alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"),
    ), "sizes")
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("n")]
    total = rows.agg(*sums).first()
    capacity = {c: max(1.0, (total[c] or 0) / shards) for c in SIZES}
    share = F.greatest(*[F.col(c) / F.lit(capacity[c]) for c in SIZES])
    bundles = shards * bundles_per_shard
    large = rows.groupBy("group").agg(*sums).where((share > large_group) & (F.col("n") > 1))
    found = large.select("group", F.ceil(share / piece).cast("long").alias("pieces"),
                         (share <= 1).alias("together")).collect()
    firsts = bundles + np.cumsum([0] + [r.pieces for r in found])
    split = spark.createDataFrame(
        [(r.group, r.pieces, int(first)) for r, first in zip(found, firsts)],
        "group long, pieces long, first long")
    item = F.coalesce(F.col("first") + F.pmod(F.xxhash64("doc_id"), F.col("pieces")),
                      F.pmod("group", F.lit(bundles)))
    items = rows.join(F.broadcast(split), "group", "left").select(
        "doc_id", "size", "tokens", "text_crc32", item.alias("item"))

    known = items.groupBy("item").agg(*sums).orderBy("item").collect()
    unit = {int(first) + k: int(first) for r, first in zip(found, firsts) if r.together for k in range(r.pieces)}
    units, member = np.unique([unit.get(r["item"], r["item"]) for r in known], return_inverse=True)
    sizes = np.zeros((len(units), len(SIZES)))
    np.add.at(sizes, member, np.array([[r[c] for c in SIZES] for r in known], dtype=float).reshape(-1, len(SIZES)))
    shard = place(sizes, shards)[member]
    filled, placement = np.zeros(shards, dtype=np.int64), []
    for r, s in zip(known, shard):
        placement.append((r["item"], int(s), int(filled[s])))
        filled[s] += r.n
    places = spark.createDataFrame(placement, "item long, shard int, start long")
    within = F.row_number().over(Window.partitionBy("item").orderBy("doc_id", "text_crc32")) - 1
    return items.withColumn("within", within).join(F.broadcast(places), "item").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("start") + F.col("within")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in 40 shards with near-equal bytes, tokens and rows."""
    return pack_into_shards(read_table(spark, data_dir, "documents"))
