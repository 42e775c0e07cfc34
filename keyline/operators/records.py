"""Decoded views of record logs and the aggregates over them.

Each view decodes with narrow Column expressions first and removes repeated
positions afterwards, so the one shuffle of the dedupe carries only decoded
columns, never raw payloads that are no longer needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.functions import jsoncount, text
from keyline.operators import prefix
from keyline.sources.envelope import dedupe_positions, key_text


# ----------------------------------------------------------------------------
# JSON count records


def count_records(log: DataFrame, dedupe: bool = True, with_time: bool = False) -> DataFrame:
    """Every record of a JSON count log with its decode.

    Columns: topic, partition, offset, key (bytes), key_text, value (bytes),
    count, status (ok/empty/invalid), reason, and timestamp when ``with_time``.
    Repeated positions are removed before decoding, so the decode runs spread
    over the dedupe's shuffle partitions.  The dedupe groups by every column it
    sees, so only the needed columns are projected into it.
    """
    cols = ["topic", "partition", "offset", "key", "value"] + (["timestamp"] if with_time else [])
    df = log.select(*cols)
    if dedupe:
        df = dedupe_positions(df)
    return jsoncount.with_count_decode(df, "value").withColumn("key_text", key_text("key"))


def decoded_counts(log: DataFrame, dedupe: bool = True, with_time: bool = False) -> DataFrame:
    """Records whose value decodes; count may still be null.

    Values are decoded before the dedupe, whose shuffle (or streaming state)
    then holds counts of good records and no raw payloads.
    """
    df = count_records(log, False, with_time).where(F.col("status") == F.lit(jsoncount.OK)).drop("value", "status", "reason")
    return dedupe_positions(df) if dedupe else df


def kept_counts(log: DataFrame, keyed: bool = True, with_time: bool = False, dedupe: bool = True) -> DataFrame:
    """Decoded records with a non-null count, and a non-null key when ``keyed``."""
    df = decoded_counts(log, dedupe, with_time).where(F.col("count").isNotNull())
    if keyed:
        df = df.where(F.col("key").isNotNull())
    return df


def sum_by_key(counts: DataFrame, key: str = "key_text", value: str = "count", out: str = "total") -> DataFrame:
    """One row per key: the sum of its counts (partial aggregation before the shuffle).

    64-bit overflow raises under ANSI arithmetic, failing the job.
    """
    return counts.groupBy(F.col(key).alias("key")).agg(F.sum(value).cast("bigint").alias(out))


def global_total(counts: DataFrame, value: str = "count") -> DataFrame:
    """One row: the sum of all counts, 0 when there are none."""
    return counts.agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("total"))


def latest_by_key(counts: DataFrame, key: str = "key_text") -> DataFrame:
    """Keep-the-newest fold: each key's count at its largest offset.

    A key's records share one partition, so the largest offset is the newest.
    ``max_by`` folds in the partial aggregate, so hot keys do not gather rows.
    """
    return counts.groupBy(F.col(key).alias("key")).agg(
        F.max_by("count", "offset").alias("count"), F.max("offset").alias("offset")
    )


def running_sum_by_key(counts: DataFrame, width: int = prefix.DEFAULT_WIDTH) -> DataFrame:
    """After each record, the running sum of its key's counts in (partition, offset) order."""
    df = counts.select(F.col("key_text").alias("key"), "partition", "offset", "count")
    return prefix.running(df, "count", "running_sum", ["key"], ["partition", "offset"], "offset", "sum", True, width)


def running_total(counts: DataFrame, width: int = prefix.DEFAULT_WIDTH) -> DataFrame:
    """After each record, the total of all counts so far in (partition, offset) order."""
    df = counts.select(F.col("key_text").alias("key"), "partition", "offset", "count")
    return prefix.running(df, "count", "total", [], ["partition", "offset"], "offset", "sum", True, width)


# ----------------------------------------------------------------------------
# Text lines and words


def text_lines(log: DataFrame, keep_null: bool = False, with_key: bool = True, with_time: bool = False, dedupe: bool = True) -> DataFrame:
    """Records of a text log decoded as UTF-8 (invalid bytes become U+FFFD).

    Columns: topic, partition, offset, line, then key (bytes) and key_text
    when ``with_key``, and timestamp when ``with_time``.  Null values are
    dropped unless ``keep_null``.  Only these columns enter the dedupe shuffle;
    ``dedupe=False`` leaves it out for a log that has one row per position.
    """
    cols = ["topic", "partition", "offset", "value"] + (["key"] if with_key else []) + (["timestamp"] if with_time else [])
    df = log.select(*cols)
    if not keep_null:
        df = df.where(F.col("value").isNotNull())
    if dedupe:
        df = dedupe_positions(df)
    df = df.withColumn("line", text.utf8_text("value")).drop("value")
    if with_key:
        df = df.withColumn("key_text", key_text("key"))
    return df


def quoted_lines(log: DataFrame) -> DataFrame:
    """Records holding JSON string literals, decoded (``valid`` false when not one literal)."""
    df = log.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "key",
        F.when(F.is_valid_utf8(F.col("value").cast("string")), text.decode_json_string(F.col("value").cast("string"))).alias("line"),
    )
    df = df.withColumn("valid", F.col("line").isNotNull())
    return dedupe_positions(df)


def tokens(lines: DataFrame, lower: bool = True, line: str = "line", separators: str = text.WORD_SEPARATORS) -> DataFrame:
    """One row per token of each line, with its 0-based ``pos``; other columns are kept.

    Folding and splitting are projections of their own, so each runs once a
    line, not once for every use in the expression that picks the tokens.
    """
    src: Column = F.col(line)
    if lower:
        src = text.fold_case(src)
    rest = [c for c in lines.columns if c != line]
    split = lines.select(*rest, src.alias("_line")).withColumn("_parts", text.split_at("_line", separators))
    return split.select(*rest, F.posexplode(text.words_between("_line", "_parts", separators)).alias("pos", "word"))


def word_count(words: DataFrame, word: str = "word") -> DataFrame:
    """One row per distinct word: n = occurrences (partial aggregation before the shuffle)."""
    return words.groupBy(word).agg(F.count(F.lit(1)).alias("n"))


def partition_word_count(words: DataFrame) -> DataFrame:
    """Word counts kept apart per input partition."""
    return words.groupBy("partition", "word").agg(F.count(F.lit(1)).alias("n"))


def running_word_count(words: DataFrame, width: int = prefix.DEFAULT_WIDTH) -> DataFrame:
    """For every occurrence, how many times its word has occurred up to and including it,
    in (partition, offset, pos) order."""
    df = words.select("word", "partition", "offset", "pos")
    return prefix.running_count(df, "n", ["word"], ["partition", "offset", "pos"], "offset", width)

