"""The envelope: the one interchange schema for record logs.

It equals the schema of Spark's Kafka source, so every operator works the same
whether rows came from a broker or from files a sink wrote.  Logs written by
at-least-once sinks can hold the same record more than once; a record is
identified by its position ``(topic, partition, offset)``.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from keyline.operators.user import PayloadFormat, decode_with

ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# A record's identity in its log.
POSITION = ["topic", "partition", "offset"]


class EnvelopeMismatch(ValueError):
    """A file's columns do not match the declared envelope schema."""


def check_envelope(schema: StructType) -> None:
    """Raise unless ``schema`` has exactly the envelope's column names and types."""
    found = {f.name: f.dataType for f in schema.fields}
    wanted = {f.name: f.dataType for f in ENVELOPE.fields}
    if found != wanted:
        missing = sorted(set(wanted) - set(found))
        extra = sorted(set(found) - set(wanted))
        wrong = sorted(n for n in set(found) & set(wanted) if found[n] != wanted[n])
        raise EnvelopeMismatch(
            f"not an envelope table: missing {missing}, unexpected {extra}, wrong types {wrong}"
        )


def _merged_schema(reader: DataFrameReader, path: str) -> StructType:
    """The columns of all files at ``path``; files that contradict each other are a mismatch."""
    try:
        return reader.option("mergeSchema", "true").parquet(path).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
            raise
        raise EnvelopeMismatch(f"files at {path} differ in their column types") from error


def read_log(spark: SparkSession, path: str, topic: str | None = None, check: bool = True, value_format: PayloadFormat | None = None) -> DataFrame:
    """Read a record log under the declared envelope schema.

    Nothing is inferred: the merged schema of all files (footers only, read in
    tasks) is checked against the envelope and the data is read with the
    declared schema.  ``topic`` keeps one topic; the filter reaches the Parquet
    scan.  ``value_format`` decodes the values.
    """
    if check:
        check_envelope(_merged_schema(spark.read, path))
    df = spark.read.schema(ENVELOPE).parquet(path)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return decode_with(df, value_format) if value_format else df


def read_log_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
    check: bool = True,
) -> DataFrame:
    """Read a folder of envelope files as an unbounded stream.

    The stream uses the declared envelope schema; files already present are
    checked against it before the query starts.  ``file_glob`` selects files
    inside the folder (a file source cannot watch a single file path).
    """
    if check:
        check_envelope(_merged_schema(spark.read.option("pathGlobFilter", file_glob), folder))
    reader = spark.readStream.schema(ENVELOPE).option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(folder)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, asked of the path's own file system (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, folder: str, name: str, topic: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the envelope table ``<folder>/<name>``, stored either as a folder of files or as one file."""
    path = f"{folder}/{name}"
    if is_directory(spark, path):
        return read_log_stream(spark, path, "*.parquet", topic, max_files_per_trigger)
    return read_log_stream(spark, folder, name, topic, max_files_per_trigger)


def read_kafka_stream(spark: SparkSession, bootstrap: str, topics: str, starting: str = "earliest", **options: str) -> DataFrame:
    """Read topics from a Kafka-compatible broker; rows already have the envelope schema.

    Needs the Spark Kafka connector on the classpath.  ``options`` pass through
    as ``kafka.*`` or source options (security settings included).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE_COLUMNS)


def dedupe_positions(df: DataFrame, position: list[str] | None = None) -> DataFrame:
    """Keep one row per log position.

    Rows sharing a position are copies a sink wrote again: identical in every
    column.  So a ``distinct`` over the projected columns keeps exactly one row
    per position, and it plans as a hash aggregate (``dropDuplicates`` would
    keep ``first()`` of binary columns, which forces a sort-based aggregate).
    Rows are dealt out by position first: nearly all are different, so a task
    that combined them while reading would hold its whole share of the log and
    save nothing.  A position is unique per record, so no key can skew the
    shuffle.  Project to the needed columns first so only those move.  Streams
    use ``dropDuplicates`` on the position, whose state holds positions only.
    """
    cols = position or POSITION
    if df.isStreaming:
        return df.dropDuplicates(cols)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot dedupe without position columns {missing}")
    return df.repartition(*cols).distinct()


def key_text(col: str | Column = "key") -> Column:
    """Key bytes as UTF-8 text, invalid bytes replaced by U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))
