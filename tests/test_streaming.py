import json
import os
import random

from log_records import envelope_rows, write_log
from keyline.plans import counts, streams
from keyline.session import run_folder


def _staged_counts(spark, folder, n=400, files=4, seed=1):
    rnd = random.Random(seed)
    recs = []
    for off in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "A", " a", "", None])
        part = len(key or "") % 3
        val = rnd.choice([json.dumps({"count": rnd.randint(-9, 99)}), '{"count":"7"}', "{}", None, "bad"])
        recs.append((part, off, key, val))
    recs += recs[:: 37]  # copies of some records, as a redelivering sink writes them
    write_log(spark, folder, "count_log", envelope_rows(recs, "counts-json"), files=files)
    return f"{folder}/count_log.parquet"


def _table(rows, key, value):
    return {r[key]: r[value] for r in rows}


def test_keyed_sum_survives_stop_and_restart(spark, folder):
    staged = _staged_counts(spark, folder)
    batch = _table(counts.sum_by_key(spark, folder).collect(), "key", "total")
    restarted = streams.checkpointed_restart(spark, staged, glob="*.parquet", max_files=1, first_batches=2)
    assert _table(restarted.collect(), "key", "total") == batch


def test_changelog_emits_updates_per_batch(spark, folder):
    staged = _staged_counts(spark, folder)
    run = run_folder(spark, "test_changelog")
    table = streams.keyed_sum_run(spark, staged, run, glob="*.parquet", max_files=1)
    log = spark.read.parquet(f"{run}/changelog")
    assert log.select("batch_id").distinct().count() == 4
    assert _table(table.collect(), "key", "total") == _table(counts.sum_by_key(spark, folder).collect(), "key", "total")


def test_stream_running_sum_equals_batch(spark, folder):
    staged = _staged_counts(spark, folder)
    run = run_folder(spark, "test_running_sum")
    streams.stream_running_sum(spark, staged, glob="*.parquet", max_files=1, run=run)
    out = streams.stream_running_sum(spark, staged, glob="*.parquet", max_files=1, run=run)  # restart: nothing new
    got = {(r.partition, r.offset): r.running_sum for r in out.collect()}
    want = {(r.partition, r.offset): r.running_sum for r in counts.running_sum_by_key(spark, folder).collect()}
    assert got == want


def test_stream_running_total_orders_within_partitions(spark, folder):
    staged = _staged_counts(spark, folder)
    out = streams.stream_running_total(spark, staged, glob="*.parquet", max_files=1).collect()
    by_seq = sorted(out, key=lambda r: r.seq)
    assert [r.seq for r in by_seq] == list(range(1, len(out) + 1))
    acc = 0
    last_offset = {}
    for r in by_seq:
        acc += r["count"]
        assert r.total == acc
        assert r.offset > last_offset.get(r.partition, -1)
        last_offset[r.partition] = r.offset
    assert acc == counts.global_total(spark, folder).collect()[0].total


def test_topic_copy_restart_neither_loses_nor_repeats(spark, folder):
    recs = [(i % 2, i, None if i % 3 else "k", b"\xff" if i == 5 else f"line {i}") for i in range(60)]
    recs += recs[:5]
    write_log(spark, folder, "line_log", envelope_rows(recs, "lines-raw"), files=3)
    staged = f"{folder}/line_log.parquet"
    run = run_folder(spark, "test_copy")
    streams.text_topic_copy(spark, staged, glob="*.parquet", max_files=1, run=run)
    out = streams.text_topic_copy(spark, staged, glob="*.parquet", max_files=1, run=run).collect()
    assert sorted((r.partition, r.offset) for r in out) == sorted({(p, o) for p, o, _, _ in recs})
    assert {r.offset: bytes(r.value) for r in out}[5] == b"\xff"


def test_tap_counts_input_records_per_batch(spark, folder):
    recs = [(0, i, None, None if i % 4 == 0 else f"w{i % 3} x") for i in range(40)] + [(0, 3, None, "w0 x")]
    write_log(spark, folder, "line_log", envelope_rows(recs, "lines-raw"), files=2)
    run = run_folder(spark, "test_tap")
    out = streams.word_count_publish(spark, f"{folder}/line_log.parquet", glob="*.parquet", max_files=1, run=run, tap=True)
    metrics = streams.batch_metrics(spark, run)
    taps = [r.value for r in metrics.where("observation = 'input_tap' AND metric = 'records'").collect()]
    assert sum(taps) == 40
    last = {}
    for r in out.collect():
        last[r.word] = max(last.get(r.word, 0), r.n)
        assert bytes(r.value) == r.n.to_bytes(8, "big")
    assert last == {"w0": 10, "w1": 10, "w2": 10, "x": 30}


def test_fan_out_reads_once_and_feeds_both_outputs(spark, folder):
    from keyline.operators import records
    from keyline.plans.tables import log

    _staged_counts(spark, folder, files=1)
    got = {r.output: r.records for r in counts.fan_out_two_sinks(spark, folder).collect()}
    whole = records.count_records(log(spark, folder, "count_log"))
    assert got == {"copy": whole.count(), "counts": whole.where("status = 'ok'").count()}


def test_stream_time_snapshots_same_rows_however_batched(spark, folder):
    rnd = random.Random(4)
    recs = []
    for part in range(2):
        t = 0
        for off in range(0, 90):
            t += rnd.randint(0, 900_000)
            ts = t - rnd.randint(0, 4_000_000) if rnd.random() < 0.2 else t
            recs.append((part, off, rnd.choice(["a", "b", "c", None]), "{}", ts))
    recs += recs[::11]
    write_log(spark, folder, "count_log", envelope_rows(recs, "counts-json"), files=3)
    staged = f"{folder}/count_log.parquet"
    hour = 3_600_000_000
    want = {tuple(r) for r in counts.stream_time_snapshots(spark, staged.rsplit("/", 1)[0], interval_us=hour).collect()}
    got = {tuple(r) for r in streams.stream_time_snapshots_stream(spark, staged, interval_us=hour, glob="*.parquet", max_files=1).collect()}
    assert got == want and len(want) > 0


def test_word_table_readable_while_and_after_running(spark, folder):
    from keyline.plans import lines

    recs = [(i % 2, i, None, f"The cat {i % 5} sat") for i in range(30)] + [(0, 0, None, "The cat 0 sat")]
    write_log(spark, folder, "line_log", envelope_rows(recs, "lines-raw"), files=3)
    run = run_folder(spark, "test_word_state")
    table = streams.word_table_run(spark, f"{folder}/line_log.parquet", run, glob="*.parquet", max_files=1)
    want = {r.word: r.n for r in lines.word_count(spark, folder).collect()}
    assert {r.word: r.n for r in table.collect()} == want
    assert {r.word: r.n for r in streams.word_table(spark, run).collect()} == want


def test_labelled_running_sum_stream_with_quarantine(spark, folder):
    staged = _staged_counts(spark, folder)
    run = run_folder(spark, "test_labelled")
    streams.json_keyed_running_sum_stream(spark, staged, glob="*.parquet", max_files=1, run=run)
    out = streams.json_keyed_running_sum_stream(spark, staged, glob="*.parquet", max_files=1, run=run)  # resumed: nothing new
    want = {(r.partition, r.offset): r.running_sum for r in counts.running_sum_by_key(spark, folder).collect()}
    rows = out.collect()
    assert {(r.partition, r.offset): r.running_sum for r in rows} == want
    assert all(r.line == f"[Running count]: {r.key}, {r.running_sum}" for r in rows)
    quarantined = spark.read.parquet(f"{run}/quarantine")
    assert {r.reason for r in quarantined.collect()} == {"malformed"}
    consumed = spark.read.text(f"{run}/consumed").count()
    assert consumed == counts.map_to_key_count(spark, folder).count()


def test_json_running_total_stream_carries_total(spark, folder):
    staged = _staged_counts(spark, folder)
    run = run_folder(spark, "test_json_total")
    streams.json_running_total_stream(spark, staged, glob="*.parquet", max_files=1, run=run)
    out = streams.json_running_total_stream(spark, staged, glob="*.parquet", max_files=1, run=run)  # resumed: nothing new
    rows = out.collect()
    want = {(r.partition, r.offset) for r in counts.running_total(spark, folder).collect()}
    assert {(r.partition, r.offset) for r in rows} == want
    seqs = sorted(spark.read.parquet(f"{run}/out").collect(), key=lambda r: r.seq)
    acc = 0
    for r in seqs:
        acc += r["count"]
        assert r.total == acc
    assert acc == counts.global_total(spark, folder).collect()[0].total
    assert all(r.line.endswith(f"updated total count to {r.total}") for r in rows)
    assert spark.read.parquet(f"{run}/quarantine").count() > 0


def test_published_word_counts_are_written_once(spark, folder):
    """Each count goes straight to the topic; beside it only the words' totals are stored."""
    recs = [(0, 0, None, "a b a"), (0, 1, "k", ""), (0, 2, None, "..."), (0, 3, None, None), (1, 0, None, b"\xff a"), (0, 0, None, "a b a")]
    write_log(spark, folder, "line_log", envelope_rows(recs, "lines-raw"), files=1)
    run = f"{folder}/run"
    out = streams.word_count_publish(spark, folder, run=run).collect()
    assert os.listdir(f"{run}/counts") == ["totals"]
    want = [(0, 0, 0, "a", 1), (0, 0, 1, "b", 1), (0, 0, 2, "a", 2), (0, 1, 0, "", 1), (1, 0, 0, "", 2), (1, 0, 1, "a", 3)]
    assert sorted((r.partition, r.offset, r.pos, r.word, r.n) for r in out) == want
    assert all(bytes(r.value) == r.n.to_bytes(8, "big") for r in out)


def test_feed_activity_adds_up_per_feed(spark, folder):
    recs = [(0, 0, "a", "one two"), (0, 1, "a", "three"), (0, 2, None, "four"), (1, 0, None, ""), (1, 1, None, None), (0, 1, "a", "three")]
    write_log(spark, folder, "line_log", envelope_rows(recs, "lines-raw"))
    got = {(r.partition, r.feed): (r.last_offset, r.lines, r.words) for r in streams.custom_processor(spark, folder).collect()}
    assert got == {(0, "a"): (1, 2, 3), (0, ""): (2, 1, 1), (1, ""): (0, 1, 1)}


def test_continuous_job_runs_until_stopped(spark, folder):
    import threading
    import time

    write_log(spark, folder, "line_log", envelope_rows([(0, i, None, f"line {i}") for i in range(5)], "lines-raw"))

    def stop_when_read():
        while not any(q.lastProgress and q.lastProgress["batchId"] >= 0 and q.lastProgress["sink"]["numOutputRows"] != 0 for q in spark.streams.active):
            time.sleep(0.2)
        for q in spark.streams.active:
            q.stop()

    stopper = threading.Thread(target=stop_when_read, daemon=True)
    stopper.start()
    out = streams.stream_append_sink(spark, folder, trigger={"processingTime": "1 second"})
    stopper.join()
    assert sorted(bytes(r.value) for r in out.collect()) == [f"line {i}".encode() for i in range(5)]
