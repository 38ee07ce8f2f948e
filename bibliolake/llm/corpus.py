"""Shared steps of the corpus operators: reading tables, cutting lineage, connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliolake.session import work_path
from bibliolake.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then start from files that every executor can read, whichever machine is lost.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_training_part(doc_id: Column) -> Column:
    """True for two thirds of the ids; the rest is held out to measure a classifier."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 != 1


def in_order(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with a column ``position``: 0, 1, 2 ... in the order of the columns ``order``.

    Rows are ranged into partitions and sorted there; a partition's first position is the number of
    rows before it. Only these numbers, one for each partition, reach the driver. Rows that are equal
    in ``order`` share a partition, so ``order`` should end with a column that tells them apart.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = written(ranged.withColumn("position", F.monotonically_increasing_id()), "in-order")
    part, within = F.shiftright("position", 33), F.col("position").bitwiseAND((1 << 33) - 1)
    firsts, before = [], 0
    for r in rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect():
        firsts.append((r.part, before))
        before += r.n
    starts = df.sparkSession.createDataFrame(firsts, "part long, before long")
    return rows.join(F.broadcast(starts), part == F.col("part")).withColumn(
        "position", F.col("before") + within).drop("part", "before")


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node, root`` for every node of the undirected ``edges (a, b)``; root is its smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours to its
    smallest one, then its smaller neighbours to the smallest. Edges turn into stars in a number
    of rounds that grows with the logarithm of the longest path, and the number of edges never
    grows. Each round is written to the shared work folder.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("least"))

    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = written(both.where("a > b").distinct(), "links")
    before = None
    for _ in range(max_rounds):
        # Larger neighbours of each node go to the smallest in its neighbourhood.
        mutual = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = smallest(mutual).select("a", F.least("a", "least").alias("least"))
        large = (mutual.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        # Every node and its smaller neighbours go to the smallest of these.
        down = smallest(large)
        small = (large.join(down, "a").where("b > least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(down.select("a", F.col("least").alias("b"))).distinct())
        links = written(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
