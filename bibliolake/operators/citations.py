"""How works cite each other: distances, circles and communities.

Works are the distinct non-null ids of the given rows, articles and preprints alike. Repeated rows,
repeated references and references to ids that are not stored change nothing. Each search goes in rounds
over the whole network at once and writes every round's state to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliolake.operators.articles import scalar_subquery_max
from bibliolake.operators.networks import article_ids, citations
from bibliolake.session import work_path, written_once


def most_cited(edges: DataFrame) -> DataFrame:
    """``id``: the works tied for being cited by the most works in ``edges (citing, cited)``."""
    counts = edges.groupBy(F.col("cited").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return scalar_subquery_max(counts, "n").select("id")


def citation_distance(works: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """``(id, distance)``: the fewest citations that lead from each work to one of ``starts (id)``.

    By default the most cited works are the starts. Works that lead to none have no row. Each round
    joins the citations with the works reached last alone, so it costs what these are cited.
    """
    edges = written_once(citations(works), "citations")
    starts = most_cited(edges) if starts is None else starts.join(article_ids(works), "id", "left_semi").distinct()
    newest = written_once(starts.select("id", F.lit(0).alias("distance")), "reached")
    reached, distance = newest, 0
    while not newest.isEmpty():
        distance += 1
        citing = edges.join(newest.select(F.col("id").alias("cited")), "cited", "left_semi").select(
            F.col("citing").alias("id")).distinct()
        newest = written_once(citing.join(reached, "id", "left_anti").withColumn("distance", F.lit(distance)), "reached")
        reached = reached.union(newest)
    return reached


def citation_communities(works: DataFrame, rounds: int = 20) -> DataFrame:
    """``(id, community_id, n_works)``: works that mostly cite each other, by label propagation.

    Each work starts with its own id as label. In every round all works at once take the label that is
    most frequent among their own and their neighbours' labels, the smallest of tied ones. The count of
    each label is summed within tasks before it is shuffled, so a much cited work doesn't gather its
    neighbours. Rounds end early once labels stay as they are.
    """
    edges = citations(works)
    both = edges.union(edges.select("cited", "citing")).distinct()
    ids = article_ids(works)
    # A work counts its own label too.
    links = written_once(both.union(ids.select("id", "id")).toDF("id", "neighbour"), "neighbours")
    labels = written_once(ids.withColumn("community_id", F.col("id")), "labels")
    before = None
    for _ in range(rounds):
        votes = links.join(labels.withColumnRenamed("id", "neighbour"), "neighbour").groupBy("id", "community_id").agg(
            F.count(F.lit(1)).alias("n"))
        # Of tied labels the smallest has the greatest complement.
        best = F.max(F.struct("n", F.bitwise_not("community_id").alias("rest"))).getField("rest")
        after = written_once(votes.groupBy("id").agg(F.bitwise_not(best).alias("community_id")), "labels")
        if after.join(labels, ["id", "community_id"], "left_anti").isEmpty():
            break
        labels = after
    sizes = labels.groupBy("community_id").agg(F.count(F.lit(1)).alias("n_works"))
    return labels.join(sizes, "community_id").select("id", "community_id", "n_works")


def _by_work(links: DataFrame) -> DataFrame:
    """``links`` kept on the executors by their ``id``, so that joins on it don't shuffle them again."""
    n = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return links.repartition(n, "id").sortWithinPartitions("id").persist()


def _appended(df: DataFrame, path: str) -> DataFrame:
    """All rows at ``path`` after those of ``df`` were added."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _trimmed(edges: DataFrame) -> DataFrame:
    """``edges`` without the works that can't be in a circle: those that cite none or that none cites.

    Taking them out makes others so, until only circles and the paths between them are left. Each round
    handles only the works taken out last and those beside them, so every citation is passed on once from
    either end. ``counts`` adds up to how many of the works left each one cites and is cited by.
    """
    ends = F.array(F.struct(F.col("citing").alias("id"), F.col("cited").alias("other"), F.lit(True).alias("cites")),
                   F.struct(F.col("cited").alias("id"), F.col("citing").alias("other"), F.lit(False).alias("cites")))
    links = _by_work(edges.select(F.explode(ends).alias("l")).select("l.*"))
    beside = [F.count_if("cites").alias("cited_by"), F.count_if(~F.col("cites")).alias("cites")]
    sums = [F.sum(c).alias(c) for c in ("cited_by", "cites")]
    counts = written_once(links.groupBy(F.col("other").alias("id")).agg(*beside), "citation-counts")
    newest, rounds = written_once(counts.where("cited_by = 0 OR cites = 0").select("id"), "outside-circles"), 0
    while not newest.isEmpty():
        lost = written_once(links.join(newest, "id", "left_semi").groupBy(F.col("other").alias("id")).agg(*beside).select(
            "id", (-F.col("cited_by")).alias("cited_by"), (-F.col("cites")).alias("cites")), "lost-citations")
        left = counts.join(lost.toDF("id", "lost_by", "lost"), "id").groupBy("id", "lost_by", "lost").agg(*sums)
        newest = written_once(left.where(
            "least(cited_by, cites) > 0 AND least(cited_by + lost_by, cites + lost) = 0").select("id"), "outside-circles")
        counts, rounds = counts.union(lost), rounds + 1
        if rounds % 10 == 0:  # so that plans and files stay few
            counts = written_once(counts.groupBy("id").agg(*sums).where("cited_by > 0 AND cites > 0"), "citation-counts")
    stay = written_once(counts.groupBy("id").agg(*sums).where("cited_by > 0 AND cites > 0").select("id"), "in-or-between-circles")
    inside = links.where("cites").join(stay, "id", "left_semi").select(F.col("id").alias("citing"), F.col("other").alias("id"))
    inside = written_once(inside.join(stay, "id", "left_semi").select("citing", F.col("id").alias("cited")), "circle-edges")
    links.unpersist()
    return inside


def _first_to_reach(edges: DataFrame) -> DataFrame:
    """``(id, first)``: the smallest id from which citations lead to each work, itself included.

    Each round passes on only what the round before has changed.
    """
    links = _by_work(edges.select(F.col("citing").alias("id"), "cited"))
    newest = written_once(edges.select(F.explode(F.array("citing", "cited")).alias("id")).distinct().withColumn(
        "first", F.col("id")), "first")
    folder = work_path(edges.sparkSession, "first")
    known = _appended(newest, folder)
    while not newest.isEmpty():
        passed = written_once(links.join(newest, "id").groupBy(F.col("cited").alias("id")).agg(
            F.min("first").alias("passed")), "passed")
        newest = written_once(known.join(passed, "id").groupBy("id", "passed").agg(F.min("first").alias("first")).where(
            "passed < first").select("id", F.col("passed").alias("first")), "first")
        known = _appended(newest, folder)
    links.unpersist()
    return written_once(known.groupBy("id").agg(F.min("first").alias("first")), "first")


def citation_cycles(works: DataFrame) -> DataFrame:
    """``(id, group_id, n_works)``: works that cite each other in a circle, over any number of steps.

    ``group_id`` is the smallest id of the group. Works in one circle are reached from the same works, so
    they agree on the smallest one. If that one belongs to the circle, the works that lead back to it are
    the group. Each pass finds at least one group in every part of the network that holds a circle.
    """
    edges, groups = _trimmed(written_once(citations(works), "citations")), None
    while not edges.isEmpty():
        first = _first_to_reach(edges)
        ends = [first.select(F.col("id").alias(end), F.col("first").alias(f"{end}_first")) for end in ("citing", "cited")]
        inside = written_once(edges.join(ends[0], "citing").join(ends[1], "cited").where(
            "citing_first = cited_first").select("citing", "cited", F.col("citing_first").alias("group_id")), "inside")
        newest = inside.where("cited = group_id").select(F.col("cited").alias("id"), "group_id").distinct()
        found = newest = written_once(newest, "circles")
        while not newest.isEmpty():
            back = inside.join(newest.select(F.col("id").alias("cited")), "cited", "left_semi").select(
                F.col("citing").alias("id"), "group_id").distinct()
            newest = written_once(back.join(found, "id", "left_anti"), "circles")
            found = found.union(newest)
        groups = found if groups is None else groups.union(found)
        rest = inside.select("citing", "cited")
        for end in ("citing", "cited"):
            rest = rest.join(found.select(F.col("id").alias(end)), end, "left_anti")
        edges = _trimmed(written_once(rest, "circle-edges"))
    if groups is None:
        return edges.select(F.col("citing").alias("id"), F.col("cited").alias("group_id"), F.lit(0).cast("long").alias("n_works"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_works")).where("n_works > 1")
    return groups.join(sizes, "group_id").select("id", "group_id", "n_works")
