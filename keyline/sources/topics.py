"""Publishing tables as keyed records, to file topics or a Kafka-compatible broker.

A *file topic* is a folder of envelope Parquet files.  Publishing assigns each
record a partition -- a hash of the key bytes, so equal keys share a partition;
unkeyed records spread by a hash of a row-identifying column -- and offsets
that continue after the partition's current end, in the order given.  The
write is one Spark job whose files are committed atomically: if any task
fails for good, nothing is published and the job fails.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import prefix
from keyline.operators.audits import delivery_audit
from keyline.operators.user import PayloadFormat, encode_with
from keyline.session import nothing_written
from keyline.sources.envelope import ENVELOPE_COLUMNS, read_log


#: Rows that one numbering window holds, where they are spread evenly.
WINDOW_ROWS = 1 << 20

# From a record's key (bytes, null if unkeyed) and the number of partitions to a partition.
Partitioner = Callable[[Column, int], Column]


@dataclass
class Published:
    """The records as written (read back from the topic) and their per-partition audit."""

    records: DataFrame
    audit: DataFrame


def key_partition(key: Column, partitions: int, spread: Column) -> Column:
    """Partition of a record: hash of the key bytes; unkeyed records by hash of ``spread``."""
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(partitions))).otherwise(
        F.pmod(F.xxhash64(spread), F.lit(partitions))
    ).cast("int")


def checked_partition(partition: Column, partitions: int) -> Column:
    """``partition`` as it is; one outside 0 to ``partitions`` - 1 (or null) fails the job."""
    fits = (partition >= 0) & (partition < partitions)
    wrong = F.concat(F.lit("the partitioner chose partition "), F.coalesce(partition.cast("string"), F.lit("null")), F.lit(f" of {partitions}"))
    return F.when(fits, partition).otherwise(F.raise_error(wrong).cast("int"))


def window_width(df: DataFrame, column: str, rows: int = WINDOW_ROWS) -> int:
    """The range of ``column`` (a whole number) that holds about ``rows`` rows of ``df``."""
    n, least, most = df.agg(F.count(column), F.min(column), F.max(column)).first()
    return (most - least) * rows // n + 1 if n else 1


def assign_positions(
    df: DataFrame,
    partitions: int,
    order: list[str],
    spread: str,
    bucket_on: str | None = None,
    start: DataFrame | None = None,
    width: int | None = None,
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Add ``partition`` and a 0-based ``offset`` per partition along ``order``.

    ``order`` should end with a unique column so positions are deterministic.
    ``bucket_on`` (an integer column of ``order``; default the first) cuts the
    numbering into windows of ``width``, measured from the data unless given.
    ``start`` (topic, partition, end_offset) shifts offsets past records
    already in the topic.  ``partitioner`` replaces the hash of the key.
    """
    if partitioner:
        placed = df.withColumn("_partition", partitioner(F.col("key"), partitions).cast("int"))
        placed = placed.withColumn("partition", checked_partition(F.col("_partition"), partitions)).drop("_partition")
    else:
        placed = df.withColumn("partition", key_partition(F.col("key"), partitions, F.col(spread)))
    bucket_on = bucket_on or order[0]
    width = width or window_width(df, bucket_on)
    numbered = prefix.running_count(placed, "_seq", ["partition"], order, bucket_on, width)
    numbered = numbered.withColumn("offset", F.col("_seq") - 1).drop("_seq")
    if start is not None:
        numbered = (
            numbered.join(F.broadcast(start.select("partition", "end_offset")), "partition", "left")
            .withColumn("offset", F.col("offset") + F.coalesce("end_offset", F.lit(0)))
            .drop("end_offset")
        )
    return numbered


def _topic_ends(spark: SparkSession, path: str, topic: str) -> DataFrame | None:
    try:
        existing = read_log(spark, path, topic)
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return None
    return existing.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))


def publish(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    topic: str,
    partitions: int,
    order: list[str],
    spread: str | None = None,
    timestamp: Column | None = None,
    bucket_on: str | None = None,
    value_format: PayloadFormat | None = None,
    partitioner: Partitioner | None = None,
) -> Published:
    """Append ``df`` (columns ``key``, ``value`` as bytes, or as ``value_format`` encodes it) to the file topic at ``path``.

    Records get ``topic``, a partition (by ``partitioner``, else a hash of the key), offsets after the current end,
    ``timestamp`` (default: now; producer time, type 0).  Returns the written
    records and an audit of the whole topic, both read back from storage.
    """
    spread = spread or order[-1]
    if value_format:
        df = encode_with(df, value_format)
    ends = _topic_ends(spark, path, topic)
    placed = assign_positions(df, partitions, order, spread, bucket_on, ends, partitioner=partitioner)
    out = placed.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        (timestamp if timestamp is not None else F.current_timestamp()).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("append").parquet(path)
    written = read_log(spark, path, topic).select(*ENVELOPE_COLUMNS)
    return Published(written, delivery_audit(written))


def publish_kafka(df: DataFrame, bootstrap: str, topic: str, **options: str) -> None:
    """Write ``key``/``value`` rows to a broker topic, every replica acknowledging.

    Needs the Spark Kafka connector; ``options`` pass through (``kafka.*``
    security settings, for example).  Equal keys share a partition by the
    broker client's partitioner.
    """
    writer = (
        df.select("key", "value").write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("topic", topic)
        .option("kafka.acks", "all")
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
