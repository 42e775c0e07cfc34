"""Continuous jobs: each runs a Structured Streaming query over a record log and returns its result.

A job reads the log file ``<name>.parquet`` inside a folder as a stream under
the envelope schema, keeps its progress (and state) in a checkpoint under the
session's checkpoint root, and writes to a sink there.  Run as given, a job
processes what is present and stops (``availableNow``); with a ``trigger``
such as ``{"processingTime": "1 second"}`` it runs until it is stopped,
saving progress each time.  ``max_files`` bounds what one batch reads.
Starting a job again with the same ``run`` folder resumes from its saved
progress.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import text
from keyline.operators import records
from keyline.session import nothing_written, run_folder
from keyline.sources.envelope import read_log, read_log_stream, read_table_stream
from keyline.streaming import carried, jobs, processors, runner, silences
from keyline.streaming.once import Sink, each_once

COUNT_LOG = "count_log.parquet"
LINE_LOG = "line_log.parquet"

# What decoding a count needs; only these columns are deduplicated and kept.
COUNT_COLUMNS = ["topic", "partition", "offset", "key", "value"]


def _stream(spark: SparkSession, folder: str, glob: str, topic: str | None = None, max_files: int | None = None) -> DataFrame:
    if "*" in glob:
        return read_log_stream(spark, folder, glob, topic, max_files)
    return read_table_stream(spark, folder, glob, topic, max_files)


def _run(df: DataFrame, run: str, batches: int | None = None, **kwargs) -> None:
    if batches is not None:
        runner.run_batches(df, f"{run}/checkpoint", batches, **kwargs)
    else:
        runner.run_to_end(df, f"{run}/checkpoint", **kwargs)


def _run_once(df: DataFrame, run: str, write: Sink, tap: str | None = None, **kwargs) -> None:
    """Run a stream whose records each go to ``write`` once, over all batches and restarts."""
    _run(df, run, sink=each_once(run, write, tap), **kwargs)


def batch_metrics(spark: SparkSession, run: str) -> DataFrame:
    """Per-batch metrics a job recorded (observation, metric, value per batch id)."""
    return spark.read.parquet(f"{run}/metrics")


# ----------------------------------------------------------------------------
# Keyed sums as changelogs.


def keyed_sum_run(
    spark: SparkSession, folder: str, run: str, glob: str = COUNT_LOG, batches: int | None = None, max_files: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Run (or resume) the continuous keyed sum of a JSON count log; return the table it has built.

    Each micro-batch adds one row per key it changed to ``<run>/changelog``,
    under its batch id; the last row per key is the table.  ``batches`` stops the run after
    that many micro-batches (a stop midway); running again resumes.
    """
    stream = _stream(spark, folder, glob, max_files=max_files).select(*COUNT_COLUMNS)
    _run_once(stream, run, jobs.key_sum_writer(run), batches=batches, trigger=trigger)
    return carried.totals(spark, run, ["key"]).select("key", "total")


def stream_changelog(spark: SparkSession, folder: str, max_files: int | None = None, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Per-key sums of a JSON count stream kept as a changelog of upserts, folded to the table."""
    return keyed_sum_run(spark, folder, run or run_folder(spark, "stream_changelog"), max_files=max_files, trigger=trigger)


def checkpointed_restart(spark: SparkSession, folder: str, glob: str = COUNT_LOG, max_files: int | None = None, first_batches: int = 1) -> DataFrame:
    """Run the keyed sum continuously, stop it after ``first_batches`` batches, restart it from saved progress.

    Returns the final table; it equals the batch sum per key wherever the stop fell.
    """
    run = run_folder(spark, "checkpointed_restart")
    keyed_sum_run(spark, folder, run, glob, batches=first_batches, max_files=max_files)
    return keyed_sum_run(spark, folder, run, glob, max_files=max_files)


# ----------------------------------------------------------------------------
# Per-record running values on a stream.


def stream_running_sum(spark: SparkSession, folder: str, glob: str = COUNT_LOG, max_files: int | None = None, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Every kept record with its key's running sum, carried in stored totals across batches and restarts."""
    run = run or run_folder(spark, "stream_running_sum")
    stream = _stream(spark, folder, glob, max_files=max_files).select(*COUNT_COLUMNS)
    _run_once(stream, run, jobs.running_sum_writer(run), trigger=trigger)
    return spark.read.parquet(f"{run}/out").select("key", "partition", "offset", "count", "running_sum")


def stream_running_total(spark: SparkSession, folder: str, glob: str = COUNT_LOG, max_files: int | None = None, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Every kept record numbered in arrival order with the total over all keys so far, carried across batches."""
    run = run or run_folder(spark, "stream_running_total")
    stream = _stream(spark, folder, glob, max_files=max_files).select(*COUNT_COLUMNS)
    _run_once(stream, run, jobs.running_total_writer(run), trigger=trigger)
    return spark.read.parquet(f"{run}/out").select("partition", "offset", "count", "seq", "total")


# ----------------------------------------------------------------------------
# Word tables.


def word_table(spark: SparkSession, run: str) -> DataFrame:
    """The word counts that a job has stored so far: word, n and the last batch that changed it."""
    try:
        return carried.totals(spark, run, ["word"]).withColumnRenamed("total", "n")
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return spark.createDataFrame([], "word STRING, n BIGINT, last_batch BIGINT")


def word_table_run(
    spark: SparkSession, folder: str, run: str, glob: str = LINE_LOG, max_files: int | None = None, batches: int | None = None,
    trigger: dict | None = None, name: str | None = None,
) -> DataFrame:
    """Run (or resume) continuous word counts upserted per batch into a stored table by word.

    With ``name``, that name stands for the table from the start and shows its
    current counts after every batch.
    """

    def show() -> None:
        if name:
            word_table(spark, run).select("word", "n").createOrReplaceTempView(name)

    show()
    _run_once(_stream(spark, folder, glob, "lines-raw", max_files), run, jobs.word_table_writer(run, show), batches=batches, trigger=trigger)
    return word_table(spark, run)


def word_count_table_upsert(spark: SparkSession, folder: str, max_files: int | None = None, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Continuous word counts merged into a stored table by word each batch."""
    return word_table_run(spark, folder, run or run_folder(spark, "word_count_table_upsert"), max_files=max_files, trigger=trigger)


def materialized_word_table(spark: SparkSession, folder: str, name: str = "Counts", max_files: int | None = None, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Continuously updated word counts kept as a table registered under ``name``.

    The name can be queried while the job runs and after it stops; a restart
    with the same ``run`` folder resumes counting from the stored table.
    """
    word_table_run(spark, folder, run or run_folder(spark, "materialized_word_table"), max_files=max_files, trigger=trigger, name=name)
    return spark.table(name)


def word_count_publish(
    spark: SparkSession, folder: str, glob: str = LINE_LOG, max_files: int | None = None, run: str | None = None,
    tap: bool = False, name: str = "Counts", out_topic: str = "word-counts", trigger: dict | None = None,
) -> DataFrame:
    """Every word occurrence with the word's count so far, published as 8-byte big-endian values keyed by word.

    The counts are also a table, registered under ``name``; after a restart
    with the same ``run`` folder both go on from where they were.
    """
    run = run or run_folder(spark, "word_count_publish")
    stream = _stream(spark, folder, glob, "lines-raw", max_files)
    _run_once(stream, run, jobs.word_count_writer(run, out_topic), tap="input_tap" if tap else "records_read", trigger=trigger)
    carried.totals(spark, f"{run}/counts", ["word"]).withColumnRenamed("total", "n").createOrReplaceTempView(name)
    return spark.read.parquet(f"{run}/topic").select("word", "partition", "offset", "pos", "n", "value")


def word_count_with_input_tap(spark: SparkSession, folder: str, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """The continuous word count and publish, with the single input read also feeding a record-counting tap."""
    return word_count_publish(spark, folder, run=run, tap=True, trigger=trigger)


# ----------------------------------------------------------------------------
# Copies and appends.


def text_topic_copy(spark: SparkSession, folder: str, topic: str = "lines-raw", out_topic: str = "lines-copy", glob: str = LINE_LOG, max_files: int | None = None, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Every record of a text topic copied once, bytes unchanged, into an output topic."""
    run = run or run_folder(spark, "text_topic_copy")
    write = jobs.append_writer(f"{run}/out", lambda rows: jobs.copied(rows, out_topic))
    _run_once(_stream(spark, folder, glob, topic, max_files), run, write, tap="records_read", trigger=trigger)
    return read_log(spark, f"{run}/out/*").drop("timestampType")


def line_split_publish(spark: SparkSession, folder: str, out_topic: str = "lines-split", max_files: int | None = None, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """One published record per case-preserved word of each line."""
    run = run or run_folder(spark, "line_split_publish")
    write = jobs.append_writer(f"{run}/out", lambda rows: jobs.split_to_topic(rows, out_topic))
    _run_once(_stream(spark, folder, LINE_LOG, "lines-raw", max_files), run, write, tap="records_read", trigger=trigger)
    return spark.read.parquet(f"{run}/out/*")


def stream_append_sink(spark: SparkSession, folder: str, out_topic: str = "lines-text", max_files: int | None = None, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Text key-value rows encoded as UTF-8 and appended to a topic table as batches arrive."""
    run = run or run_folder(spark, "stream_append_sink")
    write = jobs.append_writer(f"{run}/out", lambda rows: jobs.reencoded(rows, out_topic))
    _run_once(_stream(spark, folder, LINE_LOG, "lines-raw", max_files), run, write, trigger=trigger)
    return read_log(spark, f"{run}/out/*").select("key", "value", "topic", "partition", "offset")


def envelope_stream_scan(spark: SparkSession, folder: str, max_files: int | None = None, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """The count log read as a stream under the declared envelope schema, keys decoded to text."""
    run = run or run_folder(spark, "envelope_stream_scan")
    _run(jobs.envelope_view(_stream(spark, folder, COUNT_LOG, max_files=max_files)), run, trigger=trigger, path=f"{run}/out")
    return spark.read.parquet(f"{run}/out")


def custom_processor(spark: SparkSession, folder: str, max_files: int | None = None, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Run a user-written stateful processor (init, per-record and close hooks, durable keyed state).

    The example processor tracks, per feed and partition, the lines and words sent so far.
    """
    run = run or run_folder(spark, "custom_processor")
    lines = records.text_lines(_stream(spark, folder, LINE_LOG, max_files=max_files), dedupe=False)
    out = processors.process(processors.each_once(processors.feed_lines(lines)), processors.FEED, processors.FeedActivity(), processors.FEED_ACTIVITY)
    _run(out, run, trigger=trigger, path=f"{run}/out")
    return spark.read.parquet(f"{run}/out")


def stream_time_snapshots_stream(
    spark: SparkSession, folder: str, interval_us: int = 3_600_000_000, glob: str = COUNT_LOG,
    max_files: int | None = None, run: str | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Record-time snapshots of per-key counts on a live stream, counts kept per partition in stored totals.

    Gives the same rows as the batch plan however the input is batched, as
    long as each partition's records arrive in offset order.
    """
    run = run or run_folder(spark, "stream_time_snapshots_stream")

    def keys(rows: DataFrame) -> DataFrame:
        return rows.select("partition", "offset", F.unix_micros("timestamp").alias("ts_us"), records.key_text("key").alias("key"))

    stream = _stream(spark, folder, glob, max_files=max_files).where(F.col("key").isNotNull()).drop("value", "timestampType")
    _run_once(stream, run, jobs.snapshot_writer(run, "key", interval_us, keys), trigger=trigger)
    return spark.read.parquet(f"{run}/snapshots").select("partition", "snapshot_time", "key", "n")


def silent_key_alerts(
    spark: SparkSession, folder: str, hours: float = 48, glob: str = COUNT_LOG, max_files: int | None = None, run: str | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Alerts for keys that have sent nothing for ``hours`` of record time, raised while the job runs.

    Returns the alerts that hold at the end: late records correct earlier ones.
    """
    run, silence = run or run_folder(spark, "silent_key_alerts"), int(hours * 3_600_000_000)
    stream = _stream(spark, folder, glob, max_files=max_files).select("topic", "partition", "offset", "key", "timestamp")
    _run_once(stream, run, silences.silence_writer(run, silence), trigger=trigger)
    return silences.current(spark, run, silence)


def word_count_snapshots_publish(
    spark: SparkSession, folder: str, interval_us: int = 1_000_000, topic: str = "word-count-snapshots", glob: str = LINE_LOG,
    max_files: int | None = None, run: str | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Per partition, full snapshots of lower-cased word counts whenever record time enters a new second.

    Snapshot records are published keyed by word with the count as decimal
    text, stamped with the snapshot time, and returned.
    """
    run = run or run_folder(spark, "word_count_snapshots_publish")

    def words(rows: DataFrame) -> DataFrame:
        lines = records.text_lines(rows, with_key=False, with_time=True, dedupe=False)
        return lines.select("partition", "offset", F.unix_micros("timestamp").alias("ts_us"), text.split_words(text.fold_case("line")).alias("word"))

    def publish(rows: DataFrame, batch_id: int) -> None:
        count(rows, batch_id)
        snaps = rows.sparkSession.read.parquet(f"{run}/snapshots/batch_id={batch_id}")
        snaps.select(
            F.col("word").cast("binary").alias("key"), F.col("n").cast("string").cast("binary").alias("value"), F.lit(topic).alias("topic"),
            "partition", F.col("snapshot_time").alias("timestamp"), F.lit(0).alias("timestampType"),
        ).write.mode("overwrite").parquet(f"{run}/out/batch_id={batch_id}")

    count = jobs.snapshot_writer(run, "word", interval_us, words)
    stream = _stream(spark, folder, glob, "lines-raw", max_files).where(F.col("value").isNotNull()).drop("key", "timestampType")
    _run_once(stream, run, publish, trigger=trigger)
    return spark.read.parquet(f"{run}/out").select(
        "partition", F.col("timestamp").alias("snapshot_time"), F.col("key").cast("string").alias("word"), F.col("value").cast("string").alias("value")
    )


def json_keyed_running_sum_stream(spark: SparkSession, folder: str, glob: str = COUNT_LOG, max_files: int | None = None, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """The labelled keyed running sum as a continuous job reading the count log from its earliest record.

    Each micro-batch is decoded once: invalid payloads go to a quarantine (raw
    bytes and a reason), each decoded record becomes a ``[Consumed record]:
    key, count`` line, and kept ones get ``[Running count]: key, sum``, also
    written as text to ``<run>/printed``.
    """
    run = run or run_folder(spark, "json_keyed_running_sum")
    stream = _stream(spark, folder, glob, max_files=max_files).select(*COUNT_COLUMNS)
    _run_once(stream, run, jobs.json_sum_writer(run), trigger=trigger)
    return spark.read.parquet(f"{run}/out").select(
        "key", "partition", "offset", "count", "running_sum",
        F.format_string("[Running count]: %s, %s", F.col("key"), F.col("running_sum")).alias("line"),
    )


def json_running_total_stream(spark: SparkSession, folder: str, glob: str = COUNT_LOG, max_files: int | None = None, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """One running total over all keys, read from the earliest record, reported after each record.

    A single continuous query: each micro-batch is decoded once, invalid
    payloads go to a quarantine, and the kept records get the total so far,
    carried in a stored state across batches and restarts.
    """
    run = run or run_folder(spark, "json_running_total")
    stream = _stream(spark, folder, glob, max_files=max_files).select(*COUNT_COLUMNS)
    _run_once(stream, run, jobs.json_total_writer(run), trigger=trigger)
    out = spark.read.parquet(f"{run}/out").withColumnRenamed("key_str", "key")
    line = F.format_string(
        'Consumed record with key %s and value {"count":%s}, and updated total count to %s',
        F.col("key"), F.col("count"), F.col("total"),
    )
    return out.select("key", "partition", "offset", "count", "total", line.alias("line"))
