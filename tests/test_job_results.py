"""Jobs on small logs with results written out by hand."""

import json

from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from keyline.functions import avro
from keyline.operators import avro_records
from keyline.operators.user import reduce_values
from keyline.plans import avro_jobs, counts, lines, logs, publish, streams
from keyline.plans.counts import LONG_FORMAT
from keyline.sources.envelope import read_log
from keyline.sources.topics import publish as publish_topic
from log_records import T0, envelope_rows, write_log

COUNT_V1 = '{"type":"record","name":"CountRecord","fields":[{"name":"count","type":"long"}]}'
COUNT_V2 = '{"type":"record","name":"CountRecord","fields":[{"name":"note","type":"string"},{"name":"count","type":"long"}]}'
VISIT = '{"type":"record","name":"CountRecord","fields":[{"name":"count","type":{"type":"long","logicalType":"timestamp-millis"}}]}'


def _counts(spark, folder):
    # Made-up payloads, some of them deliberately malformed, and one record written twice.
    values = [("a", '{"count":5}'), ("a", '{"count":"-2"}'), (None, '{"count":1}'), ("", "{}"), ("b", None), ("b", "{oops"), ("b", '{"n":1}'), ("b", '{"count":true}')]
    recs = [(0, i, k, v) for i, (k, v) in enumerate(values)]
    write_log(spark, folder, "count_log", envelope_rows(recs + recs[:1], "counts-json"))


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_good_and_invalid_counts_are_written_apart(spark, folder):
    _counts(spark, folder)
    bad = counts.json_ingest_quarantine(spark, folder, f"{folder}/tables")
    assert _rows(bad, "offset", "reason") == [(5, "malformed"), (6, "unknown_field"), (7, "bad_type")]
    assert _rows(spark.read.parquet(f"{folder}/tables/quarantined=false"), "offset", "count") == [(0, 5), (1, -2), (2, 1), (3, None), (4, None)]
    every = counts.json_ingest(spark, folder, "quarantine", f"{folder}/ingested")
    assert _rows(every, "offset", "status") == _rows(counts.json_ingest(spark, folder), "offset", "status")
    assert spark.read.parquet(f"{folder}/ingested/quarantined=true").count() == 3


def test_labelled_lines_reach_a_text_sink(spark, folder):
    _counts(spark, folder)
    counts.labelled_render(spark, folder, "Seen", f"{folder}/lines")
    assert _rows(spark.read.text(f"{folder}/lines"), "value") == [("[Seen]: , null",), ("[Seen]: a, -2",), ("[Seen]: a, 5",), ("[Seen]: null, 1",)]


def test_rekey_keeps_empty_keys_and_drops_null_ones(spark, folder):
    _counts(spark, folder)
    assert _rows(counts.rekey_drop_null(spark, folder), "offset", "key") == [(0, "a"), (1, "a"), (3, ""), (4, "b"), (5, "b"), (6, "b"), (7, "b")]


def test_word_snapshots_give_counts_as_text(spark, folder):
    recs = [(0, 0, None, "a b", 0), (0, 1, None, "a", 400), (0, 2, None, "a", 1200)]
    write_log(spark, folder, "line_log", envelope_rows(recs, "lines-raw"))
    found = streams.word_count_snapshots_publish(spark, folder).select(F.unix_millis("snapshot_time").alias("t"), "word", "value")
    t0 = int(T0.timestamp() * 1000)
    assert _rows(found, "t", "word", "value") == [(t0, "a", "1"), (t0, "b", "1"), (t0 + 1200, "a", "3"), (t0 + 1200, "b", "1")]


def test_bounded_scan_and_receipts(spark, folder):
    rows = envelope_rows([(0, 0, None, '"x"'), (0, 1, None, None), (0, 1, None, None)], "lines-quoted") + envelope_rows([(2, 7, "k", b"a\xff")], "lines-raw")
    write_log(spark, folder, "line_log", rows)
    assert _rows(publish.bounded_topic_scan(spark, folder), "offset", "value") == [(0, '"x"'), (1, None)]
    assert _rows(publish.text_drain_render(spark, folder), "line") == [("Receive record: a� from lines-raw-2@7",)]


def test_readers_go_on_from_saved_positions(spark, folder):
    for name in ("count_log", "line_log", "avro_log"):
        write_log(spark, folder, name, envelope_rows([(0, i, None, "{}") for i in range(4)], name))
    commits = [("g", "count_log", 0, 1, T0, None)]
    schema = "group_id string, topic string, partition int, committed_offset long, committed_at timestamp, metadata string"
    spark.createDataFrame(commits, schema).write.parquet(f"{folder}/offset_commits.parquet")
    log = f"{folder}/saved"
    assert _rows(logs.resume_from_commits(spark, folder, "g", commit_log=log), "topic", "offset") == [("count_log", i) for i in (1, 2, 3)]
    assert logs.resume_from_commits(spark, folder, "g", commit_log=log).count() == 0


def _avro_log(spark, folder, frames, topic):
    schemas = [(1, COUNT_V1), (3, COUNT_V2)]
    spark.createDataFrame(schemas, "schema_id int, schema_json string").write.parquet(f"{folder}/avro_schemas.parquet")
    write_log(spark, folder, "avro_log", envelope_rows([(0, i, "k", f) for i, f in enumerate(frames)], topic))


def test_registry_frames_decode_by_their_writer(spark, folder):
    # Count 300; note "hi" and count 9; a body cut short; an unknown schema.
    frames = [bytes.fromhex(h) for h in ("0000000001d804", "000000000304686912", "0000000001d8", "000000000902")]
    _avro_log(spark, folder, frames, "counts-avro")
    assert _rows(avro_jobs.avro_ingest(spark, folder), "offset", "count", "status") == [
        (0, 300, "ok"), (1, None, "rejected"), (2, None, "rejected"), (3, None, "rejected")]
    assert _rows(avro_jobs.avro_schema_evolution(spark, folder), "offset", "writer_id", "count", "status") == [
        (0, 1, 300, "ok"), (1, 3, 9, "ok"), (2, None, None, "error"), (3, None, None, "error")]
    assert _rows(avro_jobs.avro_running_total(spark, folder), "offset", "count", "total") == [(0, 300, 300), (1, 9, 309)]
    avro_jobs.avro_ingest(spark, folder, on_error="quarantine", path=f"{folder}/ingested")
    assert spark.read.parquet(f"{folder}/ingested/quarantined=true").count() == 3


def test_single_object_frames_decode_by_fingerprint(spark, folder):
    header = b"\xc3\x01" + avro.fingerprint64(avro.parse_schema(COUNT_V1))
    _avro_log(spark, folder, [header + b"\x12", header, b"\xc3\x01" + bytes(8) + b"\x12"], "counts-single")
    assert _rows(avro_jobs.avro_single_object_ingest(spark, folder), "offset", "writer_id", "count", "status") == [
        (0, 1, 9, "ok"), (1, None, None, "error"), (2, None, None, "error")]


def test_times_out_of_range_are_errors_of_their_record(spark):
    visit = avro.parse_schema(VISIT)
    frames = spark.createDataFrame([(b"\0\0\0\0\x01\x02",), (b"\0\0\0\0\x01" + b"\xfe" + b"\xff" * 8 + b"\x01",)], "value binary")
    assert [r.error for r in avro_records.decode(frames, {1: visit}, visit).collect()] == [None, "time out of range"]


def test_user_reducer_folds_each_key_once(spark):
    rows = [("hot", i) for i in range(500)] + [("b", 7), (None, 1), ("c", None)]
    df = spark.createDataFrame(rows, "key string, value long").repartition(6)
    found = reduce_values(df, lambda a, b: max(a, b), LongType())
    assert _rows(found, "key", "value") == [("b", 7), ("c", None), ("hot", 499)]


def test_topics_take_a_payload_format(spark, folder):
    df = spark.createDataFrame([(1, b"a", 5), (2, None, -1)], "id int, key binary, value long")
    publish_topic(spark, df, f"{folder}/topic", "longs", 2, ["id"], value_format=LONG_FORMAT)
    assert _rows(read_log(spark, f"{folder}/topic", value_format=LONG_FORMAT), "value") == [(-1,), (5,)]


def test_sentences_keep_their_key_and_order(spark, folder):
    write_log(spark, folder, "line_log", envelope_rows([(0, 0, "k", "One. Two!  Three"), (0, 1, None, None)], "lines-raw"))
    assert _rows(lines.custom_flat_mapper(spark, folder), "key", "pos", "sentence") == [("k", 0, "One."), ("k", 1, "Two!"), ("k", 2, "Three")]


def test_json_export_writes_nulls_and_rendering_drops_them(spark, folder):
    views = spark.createDataFrame([(None, "u1", "p1")], "viewtime long, userid string, pageid string")
    views.write.parquet(f"{folder}/page_views.parquet")
    whole = {"viewtime": None, "userid": "u1", "pageid": "p1"}
    assert json.loads(publish.json_export(spark, folder, path=f"{folder}/topic").first().json) == whole
    assert [json.loads(r.value) for r in read_log(spark, f"{folder}/topic", "page-views-json").collect()] == [whole]
    assert json.loads(publish.render_records(spark, folder).first().text) == {"userid": "u1", "pageid": "p1"}
