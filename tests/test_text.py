import random
import re

from pyspark.sql import functions as F

from keyline.functions import text
from keyline.operators import records


def java_split(s: str) -> list[str]:
    """String.split("[^A-Za-z0-9_]+") semantics, written out directly."""
    if s == "":
        return [""]
    parts = re.split(r"[^A-Za-z0-9_]+", s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


EDGES = ["", "!!!", "a b.", " a", '"A b"', "don't", "a_b 1", "café noir", "été", "a\tb\r\nc", "__", " ", "x!", "日本 語", "a b", "ét"]


def test_split_edges(spark):
    df = spark.createDataFrame([(s,) for s in EDGES], "line string")
    got = {r.line: r.t for r in df.select("line", text.split_words("line").alias("t")).collect()}
    assert got[""] == [""]
    assert got["!!!"] == []
    assert got["a b."] == ["a", "b"]
    assert got[" a"] == ["", "a"]
    assert got['"A b"'] == ["", "A", "b"]
    assert got["don't"] == ["don", "t"]
    assert got["a_b 1"] == ["a_b", "1"]
    assert got["café noir"] == ["caf", "noir"]
    assert got["été"] == ["", "t"]
    for s in EDGES:
        assert got[s] == java_split(s), s


def test_split_random_strings(spark):
    rnd = random.Random(7)
    alphabet = "ab_9 .,!'\t\né 日"
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    for r in df.select("i", text.split_words("line").alias("t")).collect():
        assert r.t == java_split(lines[r.i]), lines[r.i]


def test_utf8_repair_matches_maximal_subpart_rule(spark):
    # made-up byte strings, some deliberately not valid UTF-8
    samples = [b"ab\xffcd", b"\xe2\x82", b"a\xed\xa0\x80b", b"\xf0\x9f\x98", b"\xc0\xaf", "ok é".encode(), b"", None]
    df = spark.createDataFrame([(s,) for s in samples], "v binary")
    rows = df.select("v", text.utf8_text("v").alias("t"), text.utf8_repaired("v").alias("r")).collect()
    for row in rows:
        if row.v is None:
            assert row.t is None
            continue
        assert row.t == bytes(row.v).decode("utf-8", "replace")
        try:
            bytes(row.v).decode("utf-8")
            assert row.r is False
        except UnicodeDecodeError:
            assert row.r is True


def test_fold_case_is_unicode_default(spark):
    words = ["İSTANBUL", "ΟΔΟΣ", "Straße", "Kelvin", "ÀÉÎ"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.l for r in df.select(text.fold_case("w").alias("l")).collect()]
    assert got == [w.lower() for w in words]


def test_json_string_literal_round_trip(spark):
    # made-up lines with quotes, escapes, control characters and astral characters
    lines = ['say "hi"', "back\\slash", "tab\tnew\nline\r", "\x01\x1f", "emoji 😀", "", "é日", None]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    out = df.select("line", text.json_string_literal("line").alias("j"))
    out = out.select("line", "j", text.decode_json_string("j").alias("back"))
    import json

    for r in out.collect():
        if r.line is None:
            assert r.j is None
            continue
        assert json.loads(r.j) == r.line
        assert r.back == r.line


def test_decode_json_string_rejects_non_strings(spark):
    vals = ['"x" "y"', "5", '"unescaped\x01"', '"cut', ' "ok" ', '"\\ud83d\\ude00"', "null"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = {r.v: r.d for r in df.select("v", text.decode_json_string("v").alias("d")).collect()}
    assert got['"x" "y"'] is None
    assert got["5"] is None
    assert got['"unescaped\x01"'] is None
    assert got['"cut'] is None
    assert got["null"] is None
    assert got[' "ok" '] == "ok"
    assert got['"\\ud83d\\ude00"'] == "😀"


def test_lines_are_folded_and_split_once_for_their_tokens(spark):
    lines = ["", "...", " A b", "A b.", "a,,B", "\u0130x", "é", None]
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    out = records.tokens(df)
    want = df.select("i", F.posexplode(text.split_words(text.fold_case("line"))).alias("pos", "word"))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, want.collect()))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lower(") == 1 and plan.count("split(") == 1
