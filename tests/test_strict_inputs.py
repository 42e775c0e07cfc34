"""Inputs that must be refused or kept exact."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from keyline.functions import jsoncount, text
from keyline.operators.user import map_records_python
from keyline.sources.envelope import EnvelopeMismatch, read_log
from log_records import envelope_rows, write_log


def test_json_counts_refuse_text_behind_the_object(spark):
    # Deliberately malformed payloads made up for this test, after two sound ones.
    values = ['{"count":5}', ' { "count" : "42" } ', '{"count":5}{"count":6}', '{"count":5} x}', '{"count":5}\u2028', '{"count":5},{"count":6}', '{"count":5},null}']
    rows = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "i int, value binary")
    found = {r.i: (r["count"], r.status) for r in jsoncount.with_count_decode(rows).collect()}
    assert found == {0: (5, "ok"), 1: (42, "ok")} | {i: (None, "invalid") for i in range(2, 7)}


def test_json_text_refuses_a_trailing_line_separator(spark):
    row = spark.range(1).select(F.lit('"abc"\u2028').rlike(text.JSON_STRING_LITERAL), F.lit('"abc"\n').rlike(text.JSON_STRING_LITERAL)).first()
    assert tuple(row) == (False, True)


def test_lower_case_ignores_the_machines_locale(spark):
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert spark.createDataFrame([("TITLE É I",)], "t string").select(text.fold_case("t")).first()[0] == "title é i"
    finally:
        locale.setDefault(before)


def test_python_mappers_see_exact_integers_beside_nulls(spark):
    rows = spark.createDataFrame([("a", 9007199254740993), ("b", None)], "key string, value long").coalesce(1)
    found = map_records_python(rows, lambda k, v: (k, v), StringType(), LongType()).collect()
    assert [tuple(r) for r in found] == [("a", 9007199254740993), ("b", None)]


def test_one_mismatched_file_refuses_the_whole_log(spark, folder):
    path = write_log(spark, folder, "count_log", envelope_rows([(0, i, "a", "{}") for i in range(9)]), files=2)
    assert read_log(spark, path).count() == 9
    spark.range(3).write.mode("append").parquet(path)
    with pytest.raises(EnvelopeMismatch):
        read_log(spark, path)
    other = write_log(spark, folder, "line_log", envelope_rows([(0, 0, "a", "{}")]))
    spark.read.parquet(other).withColumn("partition", F.lit("0")).write.mode("append").parquet(other)
    with pytest.raises(EnvelopeMismatch):
        read_log(spark, other)
