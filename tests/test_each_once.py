import random

from keyline.plans import streams
from keyline.session import run_folder
from keyline.sources.envelope import ENVELOPE
from keyline.streaming import once
from log_records import envelope_rows, write_log

SCHEMA = "topic string, partition int, offset long"


def test_ranges_keep_track_of_any_order(spark):
    rng = random.Random(6)
    ranges, read = spark.createDataFrame([], once.RANGES), set()
    for _ in range(5):
        batch = {("t", rng.randrange(3), rng.randrange(80)) for _ in range(60)} | {("u", 0, 7)}
        rows = spark.createDataFrame(sorted(batch), SCHEMA)
        new = once.unseen(rows, ranges, width=16)
        assert sorted(tuple(r) for r in new.collect()) == sorted(batch - read)
        ranges = spark.createDataFrame(once.extended(ranges, new, width=16).collect(), once.RANGES)
        read |= batch
        stored = [r for r in ranges.collect()]
        assert {(r.topic, r.partition, o) for r in stored for o in range(r.first, r.last + 1)} == read
        gaps = sum((t, p, o - 1) not in read for t, p, o in read)
        assert len(stored) == gaps


def test_late_rows_are_looked_up_in_one_pass(spark):
    """Blocks of offsets are looked up by themselves, so rows are sorted once and joined with no totals of other blocks."""
    ranges = spark.createDataFrame([("t", 0, 0, 69), ("t", 0, 90, 99)], once.RANGES)
    rows = spark.createDataFrame([("t", 0, o) for o in range(50, 120)], SCHEMA)
    new = once.unseen(rows, ranges, width=16)
    assert sorted(r.offset for r in new.collect()) == [*range(70, 90), *range(100, 120)]
    assert new._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1
    for added in (new, rows):  # rows read before change nothing
        assert [tuple(r) for r in once.extended(ranges, added, width=16).collect()] == [("t", 0, 0, 119)]


def test_late_copies_of_records_are_left_out(spark, folder):
    """Copies and late records that arrive in any later batch, and after a restart."""
    recs = [(i % 2, i, None, f"line {i}") for i in range(0, 90)]
    write_log(spark, f"{folder}/a", "line_log", envelope_rows(recs[:40] + recs[50:60], "lines-raw"))
    run = run_folder(spark, "test_once")
    first = streams.text_topic_copy(spark, f"{folder}/a/line_log.parquet", glob="*.parquet", run=run)
    assert first.count() == 50
    spark.createDataFrame(envelope_rows(recs[30:], "lines-raw"), ENVELOPE).coalesce(1).write.mode("append").parquet(f"{folder}/a/line_log.parquet")
    both = streams.text_topic_copy(spark, f"{folder}/a/line_log.parquet", glob="*.parquet", run=run)
    assert sorted(r.offset for r in both.collect()) == list(range(90))
    ranges = spark.read.parquet(f"{run}/read/batch_id=1")
    assert ranges.count() == 90  # every second offset of a partition is missing
    assert streams.batch_metrics(spark, run).where("metric = 'records'").agg({"value": "sum"}).first()[0] == 90


def test_named_table_is_there_while_the_job_runs(spark, folder, monkeypatch):
    from keyline.streaming import jobs

    recs = [(0, i, None, "a b" if i < 5 else "a") for i in range(10)]
    write_log(spark, folder, "line_log", envelope_rows(recs, "lines-raw"), files=2)
    seen = []
    writer = jobs.word_table_writer

    def watched(path, stored):
        def look():
            before = {r.word: r.n for r in spark.table("LiveCounts").collect()}
            stored()
            seen.append((before, {r.word: r.n for r in spark.table("LiveCounts").collect()}))

        return writer(path, look)

    monkeypatch.setattr(jobs, "word_table_writer", watched)
    run = run_folder(spark, "test_named")
    streams.word_table_run(spark, f"{folder}/line_log.parquet", run, glob="*.parquet", max_files=1, name="LiveCounts")
    assert seen == [({}, {"a": 5, "b": 5}), ({"a": 5, "b": 5}, {"a": 10, "b": 5})]
    assert {r.word: r.last_batch for r in streams.word_table(spark, run).collect()} == {"a": 1, "b": 0}


def test_snapshots_go_on_after_a_restart(spark, folder):
    from keyline.plans import counts

    rng = random.Random(2)
    recs = [(p, o, rng.choice(["a", "b", None]), "{}", o * 400_000 - rng.randrange(3) * 900_000) for p in range(2) for o in range(60)]
    write_log(spark, folder, "count_log", envelope_rows(recs, "counts-json"), files=4)
    run = run_folder(spark, "test_snapshots")
    for files in ("part-0000[01]*", "*.parquet", "*.parquet"):
        got = streams.stream_time_snapshots_stream(spark, f"{folder}/count_log.parquet", glob=files, max_files=1, run=run)
    want = {tuple(r) for r in counts.stream_time_snapshots(spark, folder).collect()}
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
