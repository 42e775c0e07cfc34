import datetime
import struct

import pytest
from pyspark.sql import functions as F

from keyline.functions import avro
from keyline.operators import avro_records

FIXTURE_COUNT = '{"name":"fixtures.CountRecord","type":"record","fields":[{"name":"count","type":"long"}]}'
COUNT_V1 = '{"type":"record","name":"CountRecord","namespace":"ledger","fields":[{"name":"count","type":"long"}]}'
COUNT_V2 = '{"type":"record","name":"CountRecord","namespace":"ledger","fields":[{"name":"note","type":"string"},{"name":"count","type":"long"}]}'
PAGE_VIEW = '{"type":"record","name":"PageView","namespace":"ledger","fields":[{"name":"viewtime","type":["null","long"]},{"name":"userid","type":["null","string"]}]}'


@pytest.fixture(scope="module")
def wide(spark, data_dir):
    """The adherence record's schema, as registered."""
    return avro.parse_schema(spark.read.parquet(f"{data_dir}/sf0.001/avro_schemas.parquet").where("schema_id = 2").first().schema_json)


def test_fingerprint_of_fixture_schema():
    assert avro.fingerprint64(avro.parse_schema(FIXTURE_COUNT)).hex() == "d63a170f5c764e51"


def test_canonical_form_strips_and_orders(wide):
    pcf = avro.canonical_form(wide)
    assert pcf.startswith('{"name":"' + wide.fullname + '","type":"record","fields":[')
    assert '"logicalType"' not in pcf and " " not in pcf
    assert avro.canonical_form(avro.parse_schema(PAGE_VIEW)).endswith('{"name":"userid","type":["null","string"]}]}')


def test_unsupported_schema_rejected():
    with pytest.raises(avro.UnsupportedSchema):
        avro.parse_schema('{"type":"record","name":"R","fields":[{"name":"m","type":{"type":"map","values":"long"}}]}')


def test_count_frames(spark):
    schema = avro.parse_schema(FIXTURE_COUNT)
    df = spark.createDataFrame([(9,)], "count bigint")
    body = avro.encode_record(schema, {"count": F.col("count")})
    r = df.select(avro.registry_frame(1, body).alias("a"), avro.single_object_frame(schema, body).alias("b")).collect()[0]
    assert bytes(r.a).hex() == "000000000112"
    assert bytes(r.b).hex() == "c301d63a170f5c764e5112"


def test_wide_body_bytes(spark, wide):
    """Fields follow each other in the schema's order, each in its own layout (values made up for the test)."""
    samples = {"string": ("né", b"\x06n\xc3\xa9"), "int": (-3, b"\x05"), "boolean": (True, b"\x01"), "double": (1.0, bytes(6) + b"\xf0\x3f")}
    at = datetime.datetime(1970, 1, 1, 0, 0, 1, tzinfo=datetime.timezone.utc)
    chosen = [samples.get(f.type, (at, b"\xd0\x0f")) for f in wide.fields]
    df = spark.createDataFrame([tuple(v for v, _ in chosen)], avro.record_struct(wide))
    body = avro.encode_record(wide, {f.name: F.col(f.name) for f in wide.fields})
    assert bytes(df.select(body.alias("b")).first().b) == b"".join(b for _, b in chosen)


def test_timestamp_millis_encoding(spark):
    schema = avro.parse_schema('{"type":"record","name":"T","fields":[{"name":"t","type":{"type":"long","logicalType":"timestamp-millis"}}]}')
    ts = datetime.datetime.fromtimestamp(1704067207.179, tz=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    got = bytes(df.select(avro.encode_record(schema, {"t": F.col("t")}).alias("b")).collect()[0].b)
    assert got.hex() == "96c090a59863"


def _registry(wide):
    return {1: avro.parse_schema(COUNT_V1), 2: wide, 3: avro.parse_schema(COUNT_V2)}


def test_decode_with_resolution_and_errors(spark, wide):
    reg = _registry(wide)
    v1 = bytes.fromhex("0000000001") + bytes.fromhex("d804")  # 300
    v2 = bytes.fromhex("0000000003") + bytes.fromhex("04") + b"hi" + bytes.fromhex("12")  # note "hi", count 9
    values = {
        "v1": v1, "v2": v2, "cut": v1[:-1], "extra": v1 + b"\x00", "bad_magic": b"\x01" + v1[1:],
        "unknown": bytes.fromhex("0000000007") + b"\x02", "short": b"\x00\x00", "wide_as_count": bytes.fromhex("0000000002") + b"\x00",
    }
    df = spark.createDataFrame(list(values.items()), "name string, value binary")
    out = {r.name: r for r in avro_records.decode(df, reg, reg[1], "registry_id").collect()}
    assert (out["v1"].writer_id, out["v1"]["count"], out["v1"].error) == (1, 300, None)
    assert (out["v2"].writer_id, out["v2"]["count"], out["v2"].error) == (3, 9, None)
    for bad in ["cut", "extra", "bad_magic", "unknown", "short", "wide_as_count"]:
        assert out[bad].error is not None and out[bad]["count"] is None, bad
    only_v1 = {r.name: r for r in avro_records.decode(df, reg, reg[1], "registry_id", {1}).collect()}
    assert only_v1["v2"].error == "unexpected schema id"


def test_single_object_decode(spark, wide):
    reg = _registry(wide)
    fp1 = avro.fingerprint64(reg[1])
    fp3 = avro.fingerprint64(reg[3])
    values = [("a", b"\xc3\x01" + fp1 + b"\x12"), ("b", b"\xc3\x01" + fp3 + b"\x02x" + b"\x01"),
              ("zero", b"\xc3\x01" + b"\x00" * 8 + b"\x12"), ("magic", b"\x01\x01" + fp1 + b"\x12")]
    df = spark.createDataFrame(values, "name string, value binary")
    out = {r.name: r for r in avro_records.decode(df, reg, reg[1], "single_object").collect()}
    assert (out["a"].writer_id, out["a"]["count"]) == (1, 9)
    assert (out["b"].writer_id, out["b"]["count"]) == (3, -1)
    assert out["zero"].error == "unknown fingerprint"
    assert out["magic"].error == "bad header"


def test_wide_round_trip(spark, wide):
    reg = _registry(wide)
    schema = reg[2]
    names = {f.name: avro_records.snake_case(f.name) for f in schema.fields}
    ts = datetime.datetime(2026, 3, 2, 1, 2, 3, 456789, tzinfo=datetime.timezone.utc)
    # made-up adherence rows, including empty strings, non-ASCII and extremes
    rows = [("m1", "t1", "PDC", "Désc ", "", ts, 2**31 - 1, True, 0.125, -(2**31), "e", "c", "d"),
            ("", "t2", "x", "y" * 3000, "n", ts, 0, False, -1e300, 3, "", "", "")]
    df = spark.createDataFrame(rows, avro.record_struct(schema, names))
    framed = df.select(avro_records.encode_framed(2, schema, {f.name: F.col(names[f.name]) for f in schema.fields}).alias("value"))
    back = avro_records.decode(framed, reg, schema, "registry_id", {2}, names).collect()
    for src, got in zip(rows, back):
        assert got.error is None
        vals = [got[names[f.name]] for f in schema.fields]
        want = list(src)
        want[5] = ts.replace(microsecond=456000)
        assert [v.astimezone(datetime.timezone.utc) if isinstance(v, datetime.datetime) else v for v in vals] == want


EVERYTHING = (
    '{"type":"record","name":"All","fields":[{"name":"skipped","type":["null","string","long"]},{"name":"f","type":"float"},{"name":"d","type":"double"},'
    '{"name":"b","type":"bytes"},{"name":"n","type":"null"},{"name":"u","type":["null","long"]},{"name":"v","type":["string","null"]},{"name":"i","type":"int"}]}'
)
SOME = (
    '{"type":"record","name":"All","fields":[{"name":"i","type":"long"},{"name":"v","type":["string","null"]},{"name":"u","type":["null","long"]},'
    '{"name":"b","type":"bytes"},{"name":"d","type":"double"},{"name":"f","type":"float"},{"name":"added","type":"string","default":"new"}]}'
)


def test_every_type_and_what_can_be_wrong_with_it(spark):
    writer, reader = avro.parse_schema(EVERYTHING), avro.parse_schema(SOME)
    head = b"\0\0\0\0\x05"
    long_skipped, text_skipped = b"\x04\x0e", b"\x02\x04hi"
    real = struct.pack("<f", -2.5) + struct.pack("<d", -1e-300)
    whole = head + text_skipped + real + b"\x04\xff\x00" + b"\x02\x07" + b"\x00\x02z" + b"\x03"
    nulls = head + long_skipped + real + b"\x00" + b"\x00" + b"\x02" + b"\x04"
    ends = whole[:-1]
    cases = {
        "whole": whole, "nulls": nulls, "cut": ends, "more": whole + b"\0", "branch": head + b"\x06" + whole[6:],
        "big": ends + b"\x80\x80\x80\x80\x10", "endless": ends + b"\xff" * 11, "no text": ends[:-1] + b"\xff" + b"\x03", "negative": head + b"\x02\x01",
    }
    rows = spark.createDataFrame(list(cases.items()), "name string, value binary")
    got = {r.name: r for r in avro_records.decode(rows, {5: writer}, reader).collect()}
    values = lambda r: (r.i, r.v, r.u, bytes(r.b), r.d, r.f, r.added)
    assert values(got["whole"]) == (-2, "z", -4, b"\xff\x00", -1e-300, -2.5, "new")
    assert values(got["nulls"]) == (2, None, None, b"", -1e-300, -2.5, "new")
    assert {n: r.error for n, r in got.items() if r.error} == {
        "cut": "truncated", "more": "bytes left over after the body", "branch": "bad union branch", "big": "int out of range",
        "endless": "varint too long", "no text": "string is not UTF-8", "negative": "truncated",
    }
    assert all(r.i is None and r.added is None for r in got.values() if r.error)
