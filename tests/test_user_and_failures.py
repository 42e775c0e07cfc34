import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from log_records import envelope_rows, write_log
from keyline.functions import binary, text
from keyline.operators import user
from keyline.plans import avro_jobs, counts


def test_column_mapper_and_flat_mapper(spark):
    df = spark.createDataFrame([("k", "a b"), (None, "!!"), ("", "")], "key string, value string")
    mapped = user.map_records(df, lambda k, v: (F.upper(k), F.length(v)))
    assert [(r.key, r.value) for r in mapped.collect()] == [("K", 3), (None, 2), ("", 0)]
    flat = user.flat_map_values(df, text.split_words)
    assert [(r.key, r.pos, r.value) for r in flat.collect()] == [("k", 0, "a"), ("k", 1, "b"), ("", 0, "")]


def test_python_mapper_and_flat_mapper(spark):
    df = spark.createDataFrame([(" A ", 1), (None, None)], "key string, value bigint")
    out = user.map_records_python(df, lambda k, v: (None if k is None else k.strip().lower(), None if v is None else v * 2), StringType(), LongType())
    assert [(r.key, r.value) for r in out.collect()] == [("a", 2), (None, None)]
    lines = spark.createDataFrame([("k", "One. Two!"), ("j", None)], "key string, line string")
    flat = user.flat_map_values_python(lines, lambda s: s.split(" "), "line", "part")
    assert [(r.key, r.pos, r.part) for r in flat.collect()] == [("k", 0, "One."), ("k", 1, "Two!")]


def test_payload_format_round_trip(spark):
    fmt = user.PayloadFormat("long", decode=binary.be8_to_long, encode=binary.long_to_be8)
    df = spark.createDataFrame([(-(2**63),), (7,), (None,)], "n bigint")
    back = user.decode_with(user.encode_with(df, fmt, "n", "b"), fmt, "b", "m")
    assert [r.m for r in back.collect()] == [-(2**63), 7, None]


def test_json_ingest_fails_on_first_invalid_value(spark, folder):
    # made-up payloads, one of them deliberately broken
    recs = [(0, 0, "a", '{"count":1}'), (0, 1, "a", '{"count":')]
    write_log(spark, folder, "count_log", envelope_rows(recs, "counts-json"))
    assert [r.status for r in counts.json_ingest(spark, folder).orderBy("offset").collect()] == ["ok", "invalid"]
    with pytest.raises(Exception, match="invalid JSON count"):
        counts.json_ingest(spark, folder, on_error="fail").collect()


def test_required_fields_fail_mode(spark, folder):
    cols = avro_jobs.ADHERENCE_COLUMNS
    row_ok = ("m", "t", "c", "d", "n", None, 1, True, 0.5, 2, "e", "x", "s")
    df = spark.createDataFrame([row_ok], "member_id string, transaction_id string, measure_code string, measure_description string, ndc_code string, date_of_extract timestamp, pdc_numerator int, adherent_benefit_flag boolean, pdc_rate double, refills_used int, event_id string, contributor_entity string, dataset_name string")
    df.write.parquet(f"{folder}/adherence_facts.parquet")
    got = avro_jobs.validate_required_fields(spark, folder).collect()[0]
    assert got.violations == ["date_of_extract"] and [got[c] for c in cols if c != "date_of_extract"][0] == "m"
    with pytest.raises(Exception, match="required fields are null: date_of_extract"):
        avro_jobs.validate_required_fields(spark, folder, on_error="fail").collect()
