"""Audits of record logs: what landed where, gaps, copies, lateness, key placement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.operators import prefix
from keyline.sources.envelope import POSITION, dedupe_positions


def delivery_audit(log: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct records and first and last offsets.

    Positions are deduplicated first (shuffle keyed on the position, so a hot
    partition spreads over tasks); the per-partition aggregate then combines
    map-side and moves one row per task.
    """
    pos = dedupe_positions(log.select(*POSITION))
    return pos.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def offset_gap_audit(log: DataFrame) -> DataFrame:
    """Per (topic, partition): first/last offset, distinct records, missing offsets and repeated rows."""
    per_pos = log.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("_stored"))
    out = per_pos.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum("_stored").alias("_stored"),
    )
    return out.select(
        "topic", "partition", "first_offset", "last_offset", "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("_stored") - F.col("records")).alias("repeated_rows"),
    )


def late_records(log: DataFrame, width: int = prefix.DEFAULT_WIDTH) -> DataFrame:
    """Each record with ``lateness_us``: how far its time lies below the largest earlier time in its partition."""
    pos = dedupe_positions(log.select(*POSITION, F.unix_micros("timestamp").alias("ts_us")))
    seen = prefix.running(pos, "ts_us", "_before", ["topic", "partition"], ["offset"], "offset", "max", False, width)
    return seen.withColumn(
        "lateness_us", F.when(F.col("ts_us") < F.col("_before"), F.col("_before") - F.col("ts_us")).otherwise(F.lit(0))
    ).drop("_before")


def late_record_report(log: DataFrame, width: int = prefix.DEFAULT_WIDTH) -> DataFrame:
    """Per (topic, partition): records, late records and the largest lateness in whole milliseconds."""
    lr = late_records(log, width)
    return lr.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lateness_us") > 0, 1)).alias("late"),
        prefix.floor_div(F.max("lateness_us"), 1000).alias("max_lateness_ms"),
    )


def key_partition_check(log: DataFrame) -> DataFrame:
    """Keys (exact bytes) of a topic whose records sit in two or more partitions."""
    placed = log.where(F.col("key").isNotNull()).select("topic", "key", "partition").distinct()
    return (
        placed.groupBy("topic", "key").agg(F.count(F.lit(1)).cast("int").alias("partitions"))
        .where(F.col("partitions") >= 2)
    )


def topic_inventory(log: DataFrame) -> DataFrame:
    """Distinct topic names holding at least one row."""
    return log.select("topic").distinct()


def peek_counts(log: DataFrame) -> DataFrame:
    """Per topic: rows seen, rows with null key or null value, and bytes of non-null values."""
    return log.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
    )


def tap(df: DataFrame, name: str) -> DataFrame:
    """Pass rows through unchanged while collecting metrics about them.

    Uses ``DataFrame.observe``: on a stream the metrics appear in each batch's
    progress report; on a batch read they fill the returned ``Observation``
    attached to the DataFrame as ``df.tap_observation`` once an action runs.
    """
    from pyspark.sql import Observation

    metrics = [
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys") if "key" in df.columns else F.lit(0).alias("null_keys"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values") if "value" in df.columns else F.lit(0).alias("null_values"),
    ]
    if df.isStreaming:
        return df.observe(name, *metrics)
    obs = Observation(name)
    out = df.observe(obs, *metrics)
    out.tap_observation = obs
    return out
