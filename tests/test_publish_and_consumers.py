import datetime
import time

from pyspark.sql import functions as F

from log_records import T0, envelope_rows
from keyline.operators import consumers
from keyline.sources import topics
from keyline.sources.envelope import ENVELOPE, dedupe_positions


def test_publish_keys_share_partitions_and_offsets_continue(spark, folder):
    rows = [(i, (f"k{i % 7}" if i % 5 else None)) for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, member string").select(
        "id", F.col("member").cast("binary").alias("key"), F.col("id").cast("string").cast("binary").alias("value")
    )
    path = f"{folder}/topic"
    first = topics.publish(spark, df.where("id < 120"), path, "t", 4, ["id"], spread="id")
    second = topics.publish(spark, df.where("id >= 120"), path, "t", 4, ["id"], spread="id")
    written = second.records.collect()
    assert len(written) == 200
    parts_of_key = {}
    for r in written:
        if r.key is not None:
            parts_of_key.setdefault(bytes(r.key), set()).add(r.partition)
    assert all(len(p) == 1 for p in parts_of_key.values())
    for p in range(4):
        offs = sorted(r.offset for r in written if r.partition == p)
        assert offs == list(range(len(offs)))
        ids = [int(bytes(r.value)) for r in sorted((r for r in written if r.partition == p), key=lambda r: r.offset)]
        assert ids == sorted(ids)
    audit = second.audit.collect()
    assert sum(a.records for a in audit) == 200
    assert sum(a.records for a in first.audit.collect()) == 120


def _commit(g, t, p, off, minutes):
    return (g, t, p, off, T0 + datetime.timedelta(minutes=minutes), None)


def test_lag_latest_commit_and_resume(spark, folder):
    log = spark.createDataFrame(
        envelope_rows([(0, o, "k", "v") for o in [3, 4, 6, 7, 9]] + [(0, 6, "k", "v")] + [(1, o, "k", "v") for o in [0, 1]], "t"),
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    commits = spark.createDataFrame(
        [_commit("g", "t", 0, 9, 1), _commit("g", "t", 0, 5, 2), _commit("g", "t", 0, 7, 2), _commit("h", "t", 0, 10, 1)],
        "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, metadata string",
    )
    lag = {(r.group_id, r.partition): (r.committed_offset, r.end_offset, r.lag) for r in consumers.consumer_lag(commits, log).collect()}
    assert lag == {("g", 0): (7, 10, 2), ("h", 0): (10, 10, 0)}
    starts = {r.partition: r.start for r in consumers.resume_positions(commits, log, "g", "earliest").collect()}
    assert starts == {0: 7, 1: 0}
    assert {r.partition for r in consumers.resume_positions(commits, log, "g", "latest").collect()} == {0}
    resumed = sorted((r.partition, r.offset) for r in consumers.resume_from(log, consumers.resume_positions(commits, log, "g")).collect())
    assert resumed == [(0, 7), (0, 9), (1, 0), (1, 1)]


def test_commit_regressions_count_reread_records(spark):
    log = spark.createDataFrame(
        envelope_rows([(0, o, "k", "v") for o in [0, 1, 2, 4, 5, 8]] + [(0, 4, "k", "v")], "t"),
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    commits = spark.createDataFrame(
        [_commit("g", "t", 0, 6, 1), _commit("g", "t", 0, 2, 2), _commit("g", "t", 0, 9, 3), _commit("g", "t", 0, 8, 4)],
        "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, metadata string",
    )
    got = sorted((r.previous_offset, r.committed_offset, r.reread) for r in consumers.commit_regressions(commits, log).collect())
    assert got == [(6, 2, 3), (9, 8, 1)]


def test_many_regressions_and_positions_are_not_paired(spark):
    log = spark.range(200_000).selectExpr("'t' AS topic", "0 AS partition", "id * 2 AS offset")
    commits = spark.range(40_000).selectExpr(
        "'g' || id DIV 2 AS group_id", "'t' AS topic", "0 AS partition", "IF(id % 2 = 0, 399999, id DIV 2) AS committed_offset", "timestamp_micros(id) AS committed_at"
    )
    begun = time.monotonic()
    found = consumers.commit_regressions(commits, log).agg(F.count("*"), F.sum("reread")).first()
    # From offset g to 399,998 there are 200,000 - ceil(g / 2) even ones.
    assert tuple(found) == (20_000, sum(200_000 - (g + 1) // 2 for g in range(20_000)))
    lag = consumers.consumer_lag(commits, log).agg(F.count("*"), F.sum("lag")).first()
    assert tuple(lag) == tuple(found)
    assert time.monotonic() - begun < 40


def test_copies_are_dropped_after_the_shuffle_only(spark):
    log = spark.createDataFrame(envelope_rows([(0, i % 5, "k", "v") for i in range(10)]), ENVELOPE)
    once = dedupe_positions(log.select("topic", "partition", "offset", "value"))
    assert once.count() == 5
    plan = once._jdf.queryExecution().sparkPlan().toString() + once._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.rindex("Exchange"):]
