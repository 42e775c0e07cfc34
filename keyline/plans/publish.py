"""Jobs that publish typed tables as keyed records, export JSON and render text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import jsoncount, render, text
from keyline.operators import records
from keyline.plans.tables import log, table
from keyline.session import materialize, run_folder
from keyline.sources import topics

PAGE_VIEW_FIELDS = ["viewtime", "userid", "pageid"]


def json_count_publish(spark: SparkSession, folder: str, topic: str = "counts-json", partitions: int = 12) -> DataFrame:
    """Count readings as keyed ``{"count":N}`` records; equal members share a partition; audited after writing."""
    readings = table(spark, folder, "count_readings")
    rows = readings.select(
        "reading_id", F.col("member").cast("binary").alias("key"),
        jsoncount.count_json("count").cast("binary").alias("value"), "read_at",
    )
    base = run_folder(spark, "json_count_publish")
    published = topics.publish(
        spark, rows.withColumn("read_at_us", F.unix_micros("read_at")), f"{base}/topic", topic, partitions,
        ["read_at_us", "reading_id"], spread="reading_id", timestamp=F.col("read_at"), bucket_on="read_at_us",
    )
    published.audit.write.parquet(f"{base}/audit")
    return rows.select("reading_id", "key", "value")


def own_partition(key: Column, partitions: int, busy: str = "mbhq000001") -> Column:
    """Give the member ``busy`` the last partition alone; unkeyed records go to the first, others by the sum of their bytes."""
    if partitions < 2:
        raise ValueError("a partition of its own needs at least two partitions")
    digits = F.hex(key)
    places = F.when(F.length(key) > 0, F.sequence(F.lit(1), F.length(key))).otherwise(F.array().cast("array<int>"))
    total = F.aggregate(places, F.lit(0).cast("long"), lambda s, i: s + F.conv(F.substring(digits, 2 * i - 1, F.lit(2)), 16, 10).cast("long"))
    return F.when(key.isNull(), 0).when(key == F.lit(busy).cast("binary"), partitions - 1).otherwise(total % (partitions - 1)).cast("int")


def custom_partitioner_publish(
    spark: SparkSession, folder: str, partitioner: topics.Partitioner = own_partition, partitions: int = 12,
    topic: str = "counts-json", path: str | None = None,
) -> DataFrame:
    """Count readings published as JSON records to the partitions that ``partitioner`` chooses, numbered by time.

    The topic is written to ``path``.  A partition out of range, or any failed
    write, fails the job with nothing published.
    """
    rows = table(spark, folder, "count_readings").select(
        "reading_id", F.col("member").cast("binary").alias("key"), jsoncount.count_json("count").cast("binary").alias("value"),
        "read_at", F.unix_micros("read_at").alias("read_at_us"),
    )
    placed = materialize(topics.assign_positions(rows, partitions, ["read_at_us", "reading_id"], "reading_id", partitioner=partitioner))
    placed.select(
        "key", "value", F.lit(topic).alias("topic"), "partition", "offset", F.col("read_at").alias("timestamp"), F.lit(0).alias("timestampType")
    ).write.parquet(path or run_folder(spark, "custom_partitioner_publish"))
    return placed.select("reading_id", "key", "value", "partition", "offset")


def sentence_json_publish(spark: SparkSession, folder: str, topic: str = "sentences", partitions: int = 4) -> DataFrame:
    """Text lines as unkeyed JSON string records; the written topic is audited."""
    drafts = table(spark, folder, "text_drafts")
    rows = drafts.select("line_id", F.lit(None).cast("binary").alias("key"), text.json_string_literal("line").cast("binary").alias("value"), "written_at")
    base = run_folder(spark, "sentence_json_publish")
    published = topics.publish(spark, rows, f"{base}/topic", topic, partitions, ["line_id"], spread="line_id", timestamp=F.col("written_at"))
    published.audit.write.parquet(f"{base}/audit")
    return rows.select("line_id", "value")


def text_publish_audit(spark: SparkSession, folder: str, topic: str = "drafts", partitions: int = 8) -> DataFrame:
    """Text lines as UTF-8 records keyed by feed, then the per-partition audit read back from the topic."""
    drafts = table(spark, folder, "text_drafts")
    rows = drafts.select("line_id", F.col("member").cast("binary").alias("key"), F.col("line").cast("binary").alias("value"), "written_at")
    base = run_folder(spark, "text_publish_audit")
    published = topics.publish(spark, rows, f"{base}/topic", topic, partitions, ["line_id"], spread="line_id", timestamp=F.col("written_at"))
    return published.audit


def keyed_table_publish(spark: SparkSession, folder: str, partitions: int = 12, topic: str = "readings") -> DataFrame:
    """Count readings published keyed by member; each partition numbered by (read_at, reading_id).

    ``seq`` is the 1-based position among the records written to a partition,
    so within a key it rises with (read_at, reading_id).
    """
    readings = table(spark, folder, "count_readings")
    rows = readings.select(
        "reading_id", F.col("member").cast("binary").alias("key"),
        F.col("count").cast("string").cast("binary").alias("value"),
        F.unix_micros("read_at").alias("read_at_us"), "read_at",
    )
    placed = topics.assign_positions(rows, partitions, ["read_at_us", "reading_id"], "reading_id", "read_at_us")
    base = run_folder(spark, "keyed_table_publish")
    placed.select(
        "key", "value", F.lit(topic).alias("topic"), "partition", "offset",
        F.col("read_at").alias("timestamp"), F.lit(0).alias("timestampType"), "reading_id",
    ).write.parquet(base)
    written = spark.read.parquet(base)
    return written.select("reading_id", "key", "value", "partition", (F.col("offset") + 1).alias("seq"))


def json_export(spark: SparkSession, folder: str, topic: str = "page-views-json", partitions: int = 6, path: str | None = None) -> DataFrame:
    """Page views as JSON objects writing every field, nulls included; appended to the topic at ``path``."""
    views = table(spark, folder, "page_views")
    out = views.select(*PAGE_VIEW_FIELDS, render.json_object(PAGE_VIEW_FIELDS, keep_nulls=True).alias("json"))
    rows = out.select(F.lit(None).cast("binary").alias("key"), F.col("json").cast("binary").alias("value"), F.monotonically_increasing_id().alias("_row"))
    topics.publish(spark, rows, path or run_folder(spark, "json_export"), topic, partitions, ["_row"])
    return out


def render_records(spark: SparkSession, folder: str) -> DataFrame:
    """Page views as compact JSON text that leaves out null fields."""
    views = table(spark, folder, "page_views")
    return views.select(*PAGE_VIEW_FIELDS, render.json_object(PAGE_VIEW_FIELDS, keep_nulls=False).alias("text"))


def bounded_topic_scan(spark: SparkSession, folder: str, topic: str = "lines-quoted") -> DataFrame:
    """Every record present in a topic at start, value as UTF-8 text with its position; then stop."""
    df = log(spark, folder, "line_log", topic).select(text.utf8_text("value").alias("value"), "topic", "partition", "offset")
    return records.dedupe_positions(df)


def text_drain_render(spark: SparkSession, folder: str, topic: str = "lines-raw") -> DataFrame:
    """Every record present in a text topic, rendered as a receipt line with its position."""
    df = records.text_lines(log(spark, folder, "line_log", topic), keep_null=True, with_key=False)
    return df.select(
        "topic", "partition", "offset",
        render.receipt(F.col("line"), F.col("topic"), F.col("partition"), F.col("offset")).alias("line"),
    )
