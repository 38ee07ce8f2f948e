"""The running-aggregate change log: the latest row per key wins, and no batch means empty."""

from __future__ import annotations

from pyspark.sql import functions as F

from bibliolake.session import work_path
from bibliolake.streaming import dump_stream as DS
from bibliolake.streaming.dump_stream import read_latest


def test_latest_row_per_key(spark):
    d = work_path(spark, "changelog")
    for batch, rows in ((0, [(1, 5), (2, 1)]), (1, [(1, 7)]), (2, [(3, 2)])):
        spark.createDataFrame(rows, "id bigint, n bigint").write.parquet(f"{d}/batch_id={batch}")
    assert sorted(tuple(r) for r in read_latest(spark, d, ["id"]).collect()) == [(1, 7), (2, 1), (3, 2)]


def test_no_batches_is_an_empty_table(spark):
    schema = spark.createDataFrame([], "id bigint, n bigint").schema
    empty = read_latest(spark, work_path(spark, "changelog-empty"), ["id"], schema)
    assert empty.count() == 0 and empty.columns == ["id", "n"]


def test_snapshot_stands_for_covered_batches(spark):
    from bibliolake.streaming.dump_stream import compact_changelog

    d, snaps = work_path(spark, "changelog-c"), work_path(spark, "snapshots")
    for batch, rows in ((0, [(1, 5), (2, 1)]), (1, [(1, 7)])):
        spark.createDataFrame(rows, "id bigint, n bigint").write.parquet(f"{d}/batch_id={batch}")
    assert compact_changelog(spark, d, snaps, ["id"]) == 1
    spark.createDataFrame([(2, 4), (3, 1)], "id bigint, n bigint").write.parquet(f"{d}/batch_id=2")
    want = [(1, 7), (2, 4), (3, 1)]
    assert sorted(tuple(r) for r in read_latest(spark, d, ["id"], snapshot_dir=snaps).collect()) == want
    assert compact_changelog(spark, d, snaps, ["id"]) == 2
    assert sorted(tuple(r) for r in read_latest(spark, d, ["id"], snapshot_dir=snaps).collect()) == want
    assert sorted(tuple(r) for r in read_latest(spark, d, ["id"]).collect()) == want


def test_lines_of_one_file_are_dealt_to_several_tasks(spark, tmp_path):
    lines = spark.range(1000).selectExpr("id AS line_id", "'dump.json' AS file_name", "int(id) AS line_no", "'{}' AS value")
    lines.coalesce(1).write.parquet(str(tmp_path / "in"))
    rows = []

    def count(batch, batch_id):
        rows.extend(r["count"] for r in batch.groupBy(F.spark_partition_id()).count().collect())

    stream = DS.read_dump_stream(spark, str(tmp_path / "in")).writeStream.foreachBatch(count)
    stream.option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start().awaitTermination()
    assert sum(rows) == 1000 and len(rows) > 1
