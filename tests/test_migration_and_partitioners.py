import datetime

import pytest
from pyspark.sql import functions as F

from keyline.operators import consumers
from keyline.operators.user import python_partitioner
from keyline.plans import counts, logs, publish
from keyline.sources.envelope import ENVELOPE_COLUMNS, read_log

from log_records import T0


def test_groups_go_on_with_what_they_had_not_read(spark, data_dir, folder):
    source = f"{data_dir}/odd"
    moved = logs.topic_migration(spark, source, f"{folder}/moved")
    again = logs.topic_migration(spark, source, f"{folder}/again")
    assert moved.exceptAll(again).count() == 0
    old = consumers.latest_commits(spark.read.parquet(f"{source}/offset_commits.parquet"))
    new = spark.read.parquet(f"{folder}/moved/offset_commits")
    assert new.count() == old.count()
    both = old.join(new.withColumnRenamed("committed_offset", "now"), ["group_id", "topic", "partition"])
    unread = moved.join(both.select("group_id", "topic", "partition", "committed_offset", "now"), ["topic", "partition"])
    assert unread.where((F.col("source_offset") >= F.col("committed_offset")) != (F.col("offset") >= F.col("now"))).count() == 0


def test_positions_between_and_beyond_records(spark):
    offsets = [3, 4, 9, 25, 26, 31, 70]
    log = spark.createDataFrame([("t", 0, o) for o in offsets + [9]], "topic string, partition int, offset long")
    moved = consumers.renumbered(log, width=10)
    assert {(r.source_offset, r.offset) for r in moved.collect()} == {(o, i) for i, o in enumerate(offsets)}
    at = [0, 3, 5, 10, 20, 26, 33, 69, 70, 71, 500]
    commits = spark.createDataFrame([(f"g{c}", "t", 0, c, T0) for c in at] + [("g", "empty", 1, 8, T0)], "group_id string, topic string, partition int, committed_offset long, committed_at timestamp")
    got = {r.group_id: r.committed_offset for r in consumers.moved_positions(commits, moved, width=10).collect()}
    assert got == {f"g{c}": sum(o < c for o in offsets) for c in at} | {"g": 0}


def readings(spark, folder):
    rows = [(i, m, i, T0 + datetime.timedelta(seconds=-i)) for i, m in enumerate(["mbhq000001", "b", None, "", " mbhq000001", "b"])]
    spark.createDataFrame(rows, "reading_id long, member string, count long, read_at timestamp").write.parquet(f"{folder}/count_readings.parquet")


def test_any_partitioner(spark, folder):
    readings(spark, folder)
    by_length = publish.custom_partitioner_publish(spark, folder, python_partitioner(lambda key, n: len(key or b"") % n), 4, path=f"{folder}/topic")
    assert {(r.reading_id, r.partition, r.offset) for r in by_length.collect()} == {(0, 2, 0), (4, 3, 0), (5, 1, 0), (1, 1, 1), (3, 0, 0), (2, 0, 1)}
    topic = read_log(spark, f"{folder}/topic")
    assert topic.columns == ENVELOPE_COLUMNS and topic.count() == 6
    alone = publish.custom_partitioner_publish(spark, folder).where("partition = 11").collect()
    assert [bytes(r.key) for r in alone] == [b"mbhq000001"]


@pytest.mark.parametrize("chosen", [-1, 4, None])
def test_partition_out_of_range_fails_the_job(spark, folder, chosen):
    readings(spark, folder)
    with pytest.raises(Exception, match="partitioner chose partition"):
        publish.custom_partitioner_publish(spark, folder, lambda key, n: F.lit(chosen).cast("int"), 4)


def test_reducer_laws(spark, data_dir):
    source = f"{data_dir}/odd"
    sums = counts.custom_reducer(spark, source, lambda a, v: a + v).select("key", "value")
    assert {tuple(r) for r in sums.collect()} == {tuple(r) for r in counts.sum_by_key(spark, source).collect()}
    last = counts.custom_reducer(spark, source, lambda a, v: v).select("key", "value")
    assert {tuple(r) for r in last.collect()} == {tuple(r) for r in counts.latest_value_by_key(spark, source).select("key", "count").collect()}
