"""Mixing sources to target weights by dependent rounding of copy probabilities.

A source's target divided by its size says how often each of its documents should appear. The whole part
is taken as it is. The fraction is a probability, and pairs of documents trade it: words move from one
to the other, in a random direction, until one of the two is fully in or out. The other one goes on to
the next pair. Every trade keeps the number of words, so a source meets its target, and every document
keeps its expected number of copies.

Documents trade in groups of bounded size. What each group has left over trades again with that of
other groups, level by level, until a source has a single document left; the mix takes just that
document's share of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliolake.llm.corpus import in_order, read_table, written


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def with_targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``sources (source, source_size)`` and each one's ``target`` in words.

    Weights repeat over the sources in code-point order, a null source last. Together the targets are as
    large as the sources. No target exceeds ``most`` times its source; the excess goes to the others by
    weight, again and again until it fits. Each round is a single sum over the sources.
    """
    ordered = in_order(sources, F.asc_nulls_last("source"))
    cycle = F.array(*[F.lit(w) for w in weights])
    ordered = ordered.withColumn("weight", F.element_at(cycle, (F.col("position") % len(weights) + 1).cast("int")))
    limit, share, full = F.col("source_size") * most, 0.0, -1
    while True:
        above = limit < F.col("weight") * F.lit(share)
        total, kept, weight, n = ordered.agg(
            F.sum("source_size"), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight"))),
            F.count(F.when(above, 1))).first()
        if n == full or not weight:
            break
        share, full = ((total or 0) - (kept or 0)) / weight, n
    return ordered.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(share))).drop(
        "position", "weight")


def _draw(key: str, seed: int, level: int) -> Column:
    """A number from 0 to below 1 for each document and level, the same in every run."""
    return F.pmod(F.xxhash64(key, F.lit(seed), F.lit(level)), F.lit(1 << 52)).cast("double") / (1 << 52)


def _trade(members: Column) -> Column:
    """``left`` and ``done`` of a group whose members trade one after another: one of them is left over.

    ``p`` is the share of a document's words that is in. A trade moves as many words as one of the two
    can give or take, and settles that one. The direction is drawn so that no expected share changes.
    """
    def share(p: Column) -> Column:
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), p))

    def step(state: Column, b: Column) -> Column:
        a = state["left"]
        a_in, a_out, b_in, b_out = (a["p"] * a["words"], (1 - a["p"]) * a["words"],
                                    b["p"] * b["words"], (1 - b["p"]) * b["words"])
        rise, fall = F.least(a_out, b_in), F.least(a_in, b_out)
        a_rises = b["draw"] * (rise + fall) < fall
        a_settles = F.when(a_rises, a_out <= b_in).otherwise(a_in <= b_out)
        moved = F.when(a_rises, rise).otherwise(-fall)
        left = F.when(a_settles, b.withField("p", share(b["p"] - moved / b["words"]))).otherwise(
            a.withField("p", share(a["p"] + moved / a["words"])))
        settled = F.when(a_settles, a).otherwise(b).withField("p", (a_settles == a_rises).cast("double"))
        return F.struct(left.alias("left"), F.concat(state["done"], F.array(settled)).alias("done"))

    start = F.struct(members[0].alias("left"), F.slice(members, 1, 0).alias("done"))
    return F.aggregate(F.slice(members, 2, F.size(members)), start, step)


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, group: int = 128,
        seed: int = 42) -> DataFrame:
    """How many words of each row of ``docs (doc_id, text, source)`` a weighted mix of the sources takes.

    Returns ``doc_id, size, source, source_size, target, taken``. ``size`` counts the text's words; a
    null or empty text has none and gives none. ``taken`` counts repeats: a document is taken whole,
    once or up to ``most`` times, or not at all. One document of each source at most is taken in part,
    so that the source's ``taken`` words differ from its ``target`` by no more than rounding.

    Draws come from hashes, so reruns agree. Rows that repeat an id, a source and a text share their
    fate. A null source is a source like any other. Other columns are ignored.
    """
    units = written(
        docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64("doc_id", "text").alias("key"),
                    word_count(F.col("text")).alias("size"))
        .groupBy("doc_id", "source", "key", "size").agg(F.count("*").alias("rows")), "sizes")
    sources = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                          F.count("*").alias("units"))
    targets = written(with_targets(sources, weights, most), "targets")

    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = units.join(targets, units.source.eqNullSafe(targets.source)).select(
        "doc_id", units.source, "key", "size", "rows", "source_size", "target",
        F.floor(copies).alias("whole"), (copies - F.floor(copies)).alias("p"),
        (F.col("size") * F.col("rows")).alias("words"), F.ceil(F.col("units") / group).alias("groups"))
    result = ["doc_id", "size", "source", "source_size", "target", "rows", "whole", "p"]
    traded = (F.col("p") > 0) & (F.col("words") > 0)
    rated = written(rated.withColumn("group", F.when(traded, F.pmod("key", F.col("groups")))), "rated")
    parts = [rated.where("group IS NULL").select(*result)]

    # Each level leaves one document of each group, and these form the groups of the next level.
    open_, level = rated.where("group IS NOT NULL"), 0
    while True:
        member = F.struct(_draw("key", seed, level).alias("draw"), "key", "words", *result)
        held = written(open_.groupBy("source", "group").agg(
            F.max("groups").alias("groups"), F.sort_array(F.collect_list(member)).alias("members")).select(
            "group", "groups", _trade(F.col("members")).alias("t")).select("group", "groups", "t.*"), "trades")
        parts.append(held.select(F.explode("done").alias("d")).select(*[F.col(f"d.{c}") for c in result]))
        most_groups = held.agg(F.max("groups")).first()[0]
        left = held.select("group", "groups", "left.*")
        if most_groups is None or most_groups <= 1:
            parts.append(left.select(*result))
            break
        open_ = left.withColumn("group", F.floor(F.col("group") / group)).withColumn(
            "groups", F.ceil(F.col("groups") / group))
        level += 1

    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    taken = F.when(F.col("size") > 0, F.round((F.col("whole") + F.col("p")) * F.col("size"))).otherwise(0)
    return every.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id", "size", "source", "source_size", "target", taken.cast("long").alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in a mix of their sources at weights of 1, 2 and 3 in turn."""
    return mix(read_table(spark, data_dir, "documents"))
