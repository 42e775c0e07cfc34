
from keyline.functions import binary

EXTREMES = [0, 1, -1, 5, 63, 64, 300, 2**31 - 1, -(2**31), 2**63 - 1, -(2**63)]


def test_long_be8_round_trip(spark):
    df = spark.createDataFrame([(v,) for v in EXTREMES] + [(None,)], "n bigint")
    rows = df.select("n", binary.long_to_be8("n").alias("b")).select("n", "b", binary.be8_to_long("b").alias("back")).collect()
    for r in rows:
        if r.n is None:
            assert r.b is None and r.back is None
            continue
        assert bytes(r.b) == r.n.to_bytes(8, "big", signed=True)
        assert r.back == r.n


def test_be8_rejects_other_lengths(spark):
    df = spark.createDataFrame([(b"\x00\x01",), (b"\x00" * 9,), (b"",)], "b binary")
    assert [r.v for r in df.select(binary.be8_to_long("b").alias("v")).collect()] == [None, None, None]


def zigzag(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        if z >> 7:
            out.append((z & 0x7F) | 0x80)
            z >>= 7
        else:
            out.append(z)
            return bytes(out)


def test_zigzag_varint_table(spark):
    expected = {0: "00", 1: "02", -1: "01", 9: "12", 63: "7e", 64: "8001", 300: "d804",
                2**63 - 1: "feffffffffffffffff01", -(2**63): "ffffffffffffffffff01"}
    df = spark.createDataFrame([(v,) for v in EXTREMES], "n bigint")
    for r in df.select("n", binary.zigzag_varint("n").alias("b")).collect():
        assert bytes(r.b) == zigzag(r.n)
        if r.n in expected:
            assert bytes(r.b).hex() == expected[r.n]


def test_double_string_boolean_encodings(spark):
    df = spark.createDataFrame([(0.5, "é", True, ""), (-2.25, "a", False, "x")], "d double, s string, f boolean, e string")
    r = df.select(
        binary.double_le8("d").alias("d"), binary.avro_string("s").alias("s"),
        binary.avro_boolean("f").alias("f"), binary.avro_string("e").alias("e"),
    ).collect()
    assert bytes(r[0].d).hex() == "000000000000e03f"
    assert bytes(r[0].s).hex() == "04c3a9"
    assert bytes(r[0].f).hex() == "01"
    assert bytes(r[0].e).hex() == "00"
    import struct

    assert bytes(r[1].d) == struct.pack("<d", -2.25)
    assert bytes(r[1].f).hex() == "00"


def test_schema_id_header(spark):
    df = spark.createDataFrame([(1,), (2,), (4294967295,)], "i bigint")
    got = [bytes(r.h).hex() for r in df.select(binary.uint_to_be4("i").alias("h")).collect()]
    assert got == ["00000001", "00000002", "ffffffff"]
    back = df.select(binary.be4_to_uint(binary.uint_to_be4("i")).alias("v")).collect()
    assert [r.v for r in back] == [1, 2, 4294967295]
