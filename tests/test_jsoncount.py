from keyline.functions import jsoncount

CASES = [
    (b'{"count":5}', "ok", 5, None),
    (b' { "count" : 5 }\n', "ok", 5, None),
    (b'{"count":5.7}', "ok", 5, None),
    (b'{"count":-5.7}', "ok", -5, None),
    (b'{"count":1e3}', "ok", 1000, None),
    (b'{"count":"42"}', "ok", 42, None),
    (b'{"count":"3"}', "ok", 3, None),
    (b'{"count":3.7}', "ok", 3, None),
    (b'{"count":null}', "ok", None, None),
    (b"{}", "ok", None, None),
    (b'{"\\u0063ount":7}', "ok", 7, None),
    (b"", "empty", None, None),
    (None, "empty", None, None),
    (b'{"count":true}', "invalid", None, "bad_type"),
    (b'{"count":"n/a"}', "invalid", None, "bad_type"),
    (b'{"count":"5.7"}', "invalid", None, "bad_type"),
    (b'{"count":{"a":1}}', "invalid", None, "bad_type"),
    (b'{"count":99999999999999999999}', "invalid", None, "bad_type"),
    (b'{"Count":5}', "invalid", None, "unknown_field"),
    (b'{"count":3,"x":1}', "invalid", None, "unknown_field"),
    (b'{"count":5', "invalid", None, "malformed"),
    (b'{bad', "invalid", None, "malformed"),
    (b'{"count":5} x', "invalid", None, "malformed"),
    (b"[1]", "invalid", None, "malformed"),
    (b'{"count":9,"memo":"\xff\xfe"}', "invalid", None, "malformed"),
    (b'{"count":9223372036854775807}', "ok", 9223372036854775807, None),
    (b'{"count":-9223372036854775808}', "ok", -9223372036854775808, None),
    (b'{"count":9223372036854775808}', "invalid", None, "bad_type"),
]


def test_count_payload_decode(spark):
    df = spark.createDataFrame([(i, v) for i, (v, *_ ) in enumerate(CASES)], "i int, value binary")
    out = {r.i: r for r in jsoncount.with_count_decode(df, "value").collect()}
    for i, (v, status, count, reason) in enumerate(CASES):
        r = out[i]
        assert (r.status, r["count"], r.reason) == (status, count, reason), v


def test_filter_on_decoded_status(spark):
    df = spark.createDataFrame([(i, v) for i, (v, *_ ) in enumerate(CASES)], "i int, value binary")
    decoded = jsoncount.with_count_decode(df, "value")
    ok = {r.i for r in decoded.where("status = 'ok' AND count IS NOT NULL").collect()}
    assert ok == {i for i, c in enumerate(CASES) if c[1] == "ok" and c[2] is not None}


def test_count_json_export(spark):
    df = spark.createDataFrame([(5,), (None,), (-1,)], "c bigint")
    assert [r.j for r in df.select(jsoncount.count_json("c").alias("j")).collect()] == ['{"count":5}', '{"count":null}', '{"count":-1}']
