import json

from pyspark.sql import functions as F

from log_records import envelope_rows, write_log
from keyline.plans import counts, lines

SENTENCES = [
    "Rain fell on the roof and on the road",
    "The old ferry leaves at noon, not at nine",
    "Seven cranes sleep beside the river",
    "Do not wake the ferry",
]


def _line_log(spark, folder, values, topic="lines-raw"):
    recs = [(0, i, None, v) for i, v in enumerate(values)]
    write_log(spark, folder, "line_log", envelope_rows(recs, topic))


def test_sentence_word_counts(spark, folder):
    _line_log(spark, folder, SENTENCES)
    wc = {r.word: r.n for r in lines.word_count(spark, folder).collect()}
    assert sum(wc.values()) == 29 and len(wc) == 21
    assert wc["the"] == 5
    assert all(wc[w] == 2 for w in ["on", "at", "not", "ferry"])


def test_quoted_sentences_add_empty_word(spark, folder):
    _line_log(spark, folder, [json.dumps(s) for s in SENTENCES])
    wc = {r.word: r.n for r in lines.word_count(spark, folder).collect()}
    assert sum(wc.values()) == 33 and wc[""] == 4


def test_running_word_count_last_equals_total(spark, folder):
    # made-up lines with repeats, nulls and copies of one record
    values = ["a a b", None, "B a!", "", "!!!", "a"]
    recs = [(0, i, None, v) for i, v in enumerate(values)] + [(0, 0, None, "a a b")]
    write_log(spark, folder, "line_log", envelope_rows(recs, "lines-raw"))
    rw = lines.running_word_count(spark, folder).collect()
    last = {}
    for r in rw:
        last[r.word] = max(last.get(r.word, 0), r.n)
    assert last == {r.word: r.n for r in lines.word_count(spark, folder).collect()} == {"a": 4, "b": 2, "": 1}


def _count_log(spark, folder, recs):
    write_log(spark, folder, "count_log", envelope_rows(recs, "counts-json"))


FX4 = [(0, 0, "a", '{"count":1}'), (0, 1, "b", '{"count":10}'), (0, 2, None, '{"count":100}'),
       (0, 3, "c", '{"count":null}'), (0, 4, "a", '{"count":-3}')]


def test_keyed_and_global_sums(spark, folder):
    _count_log(spark, folder, FX4 + [(0, 4, "a", '{"count":-3}')])
    assert {r.key: r.total for r in counts.sum_by_key(spark, folder).collect()} == {"a": -2, "b": 10}
    assert counts.global_total(spark, folder).collect()[0].total == 108
    rs = {r.offset: r.running_sum for r in counts.running_sum_by_key(spark, folder).collect()}
    assert rs == {0: 1, 1: 10, 4: -2}
    rt = {r.offset: r.total for r in counts.running_total(spark, folder).collect()}
    assert rt == {0: 1, 1: 11, 2: 111, 4: 108}


def test_demo_counts_running_values(spark, folder):
    _count_log(spark, folder, [(0, i, "bob", json.dumps({"count": i})) for i in range(10)])
    rs = [r.running_sum for r in counts.running_sum_by_key(spark, folder).orderBy("offset").collect()]
    rt = [r.total for r in counts.running_total(spark, folder).orderBy("offset").collect()]
    assert rs == rt == [0, 1, 3, 6, 10, 15, 21, 28, 36, 45]


def test_global_total_of_nothing_is_zero(spark, folder):
    _count_log(spark, folder, [(0, 0, "a", "{}"), (0, 1, "a", None)])
    assert counts.global_total(spark, folder).collect()[0].total == 0


def test_compacted_view_tombstones(spark, folder):
    _count_log(spark, folder, [(0, 0, "a", '{"count":1}'), (0, 1, "a", None), (1, 2, "b", '{"count":2}'),
                               (1, 3, "b", ""), (2, 4, "", '{"count":3}'), (2, 5, None, '{"count":4}')])
    view = {bytes(r.key): bytes(r.value) for r in counts.compacted_topic_view(spark, folder).collect()}
    assert view == {b"b": b"", b"": b'{"count":3}'}


def test_quarantine_partition_of_all_records(spark, folder):
    vals = ['{"count":1}', '{"Count":1}', '{"count":true}', "{cut", "", None, '{"count":1,"memo":"x"}']
    _count_log(spark, folder, [(0, i, "k", v) for i, v in enumerate(vals)])
    q = {r.offset: r.reason for r in counts.json_ingest_quarantine(spark, folder).collect()}
    assert q == {1: "unknown_field", 2: "bad_type", 3: "malformed", 6: "unknown_field"}
    health = counts.json_payload_health(spark, folder).collect()[0]
    assert (health.records, health.ok, health.empty, health.invalid) == (7, 1, 2, 4)


def test_snapshots_per_partition_keys(spark, folder):
    hour = 3_600_000
    recs = [(0, 0, "a", "{}", 0), (0, 1, "b", "{}", 10), (0, 2, "a", "{}", hour + 5), (0, 3, None, "{}", 3 * hour), (1, 0, "z", "{}", 7)]
    _count_log(spark, folder, recs)
    got = {(r.partition, r.key, r.n) for r in counts.stream_time_snapshots(spark, folder).collect()}
    assert got == {(0, "a", 1), (0, "a", 2), (0, "b", 1), (1, "z", 1)}


def test_approx_distinct_words_within_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = lines.word_count(spark, folder).count()
    est = lines.approx_distinct_words(spark, folder).collect()[0].distinct_words
    assert abs(est - exact) <= 0.03 * exact


def test_heavy_keys_against_exact_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    from keyline.operators import records
    from keyline.plans.tables import log

    kept = records.dedupe_positions(log(spark, folder, "count_log").where(F.col("key").isNotNull()).select("topic", "partition", "offset", "key"))
    n = kept.count()
    exact = {bytes(r.key).decode("utf-8", "replace"): r["count"] for r in kept.groupBy("key").count().collect()}
    got = {r.key: r.est_records for r in counts.approx_heavy_keys(spark, folder).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got and abs(got[k] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert k not in got
