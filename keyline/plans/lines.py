"""Jobs over the text log: tokens, word counts and decoded lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import re

from keyline.functions import text
from keyline.operators import records, user
from keyline.plans.tables import log
from keyline.session import run_folder

LINE_LOG = "line_log"
RAW = "lines-raw"
QUOTED = "lines-quoted"


def raw_lines(spark: SparkSession, folder: str, topic: str = RAW, with_key: bool = True, with_time: bool = False) -> DataFrame:
    return records.text_lines(log(spark, folder, LINE_LOG, topic), with_key=with_key, with_time=with_time)


def raw_words(spark: SparkSession, folder: str, lower: bool = True, with_key: bool = False) -> DataFrame:
    return records.tokens(raw_lines(spark, folder, with_key=with_key), lower=lower)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each lower-cased word over all plain text lines."""
    return records.word_count(raw_words(spark, folder))


def partition_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased word counts kept separate per input partition."""
    return records.partition_word_count(raw_words(spark, folder)).select("partition", "word", "n")


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """For every word occurrence, the word's count so far in (partition, offset, pos) order."""
    return records.running_word_count(raw_words(spark, folder)).select("word", "partition", "offset", "pos", "n")


def flat_map_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per case-preserved token, keeping the record key and token order."""
    w = raw_words(spark, folder, lower=False, with_key=True)
    return w.select(F.col("key_text").alias("key"), "partition", "offset", "pos", F.col("word").alias("token"))


def line_split_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's list of case-preserved word tokens."""
    return raw_lines(spark, folder, with_key=False).select("partition", "offset", text.split_words("line").alias("tokens"))


def lowercase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line folded to lower case with the Unicode default mapping."""
    return raw_lines(spark, folder, with_key=False).select("partition", "offset", text.fold_case("line").alias("line"))


def text_payload_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and values of all text topics as UTF-8 text, flagging repaired values."""
    df = log(spark, folder, LINE_LOG).select(
        "topic", "partition", "offset",
        text.utf8_text("key").alias("key"), text.utf8_text("value").alias("value"),
        F.coalesce(text.utf8_repaired("value"), F.lit(False)).alias("repaired"),
    )
    return records.dedupe_positions(df)


def json_text_decode(spark: SparkSession, folder: str) -> DataFrame:
    """JSON-quoted lines decoded back to text; ``valid`` false for values that are not one JSON string."""
    return records.quoted_lines(log(spark, folder, LINE_LOG, QUOTED)).select("partition", "offset", "line", "valid")


def word_count_all_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over plain and JSON-quoted lines together."""
    plain = raw_lines(spark, folder, with_key=False).select("partition", "offset", "line")
    quoted = records.quoted_lines(log(spark, folder, LINE_LOG, QUOTED)).where("valid").select("partition", "offset", "line")
    return records.word_count(records.tokens(plain.unionByName(quoted)))


def approx_distinct_words(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the number of distinct lower-cased words.

    Repeated records cannot change a distinct count, so no dedupe shuffle is
    needed; each task keeps one fixed-size sketch.
    """
    lines = log(spark, folder, LINE_LOG, RAW).select(text.utf8_text("value").alias("line")).where(F.col("line").isNotNull())
    words = lines.select(F.explode(text.split_words(text.fold_case("line"))).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def trending_words(spark: SparkSession, folder: str, k: int = 20, days: int = 7) -> DataFrame:
    """Each day's ``k`` words used far more often than in the ``days`` before, by log-likelihood ratio.

    Words are counted per day first; only those counts are carried forward to
    the days that look back on them.
    """
    lines = raw_lines(spark, folder, with_key=False, with_time=True)
    words = records.tokens(lines.select(F.to_date("timestamp").alias("day"), "line")).where("word <> ''")
    daily = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("_ahead")
    seen = daily.select("day", "word", "n", ahead).select(
        F.date_add("day", F.col("_ahead")).alias("day"), "word",
        F.when(F.col("_ahead") == 0, F.col("n")).otherwise(0).alias("n"), F.when(F.col("_ahead") > 0, F.col("n")).otherwise(0).alias("b"),
    )
    counts = seen.groupBy("day", "word").agg(F.sum("n").alias("n"), F.sum("b").alias("before"))
    totals = counts.groupBy("day").agg(F.sum("n").alias("_N"), F.sum("before").alias("_B")).where("_N > 0 AND _B > 0")
    n, b, all_n, all_b = (F.col(c).cast("double") for c in ("n", "before", "_N", "_B"))
    both = counts.where("n > 0").join(F.broadcast(totals), "day").where(n / all_n > b / all_b)  # totals: one row a day
    expected, expected_before = all_n * (n + b) / (all_n + all_b), all_b * (n + b) / (all_n + all_b)
    score = 2 * (n * F.ln(n / expected) + F.when(b > 0, b * F.ln(b / expected_before)).otherwise(0.0))
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("score"), "word"))
    ranked = both.withColumn("score", score).withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "word", "n", "before", "score")


# Sentence boundaries for the example flat-mapper: end punctuation followed by space.
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


def sentences(line: str) -> list[str]:
    """Example user flat-mapper: the non-empty sentences of a line, in order."""
    return [s for s in SENTENCE_END.split(line) if s]


def custom_flat_mapper(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a user Python function turning each line into zero or more values, keeping key and order.

    The example function splits lines into sentences; each output row keeps
    the record's key and position and the sentence's index.
    """
    lines = records.text_lines(log(spark, folder, LINE_LOG)).select("topic", F.col("key_text").alias("key"), "partition", "offset", "line")
    return user.flat_map_values_python(lines, sentences, "line", "sentence")
