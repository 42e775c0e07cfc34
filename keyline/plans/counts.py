"""Jobs over the JSON count log: sums, totals, running values and decode reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import binary, jsoncount, render
from keyline.operators import ordered_fold, records, snapshots, user
from keyline.operators.quarantine import set_aside
from keyline.operators.user import PayloadFormat
from keyline.plans.tables import log
from keyline.session import materialize, run_folder
from keyline.sources.envelope import ENVELOPE_COLUMNS, dedupe_positions

COUNT_LOG = "count_log"


def sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of decoded counts per key over all time (null keys and counts skipped)."""
    return records.sum_by_key(records.kept_counts(log(spark, folder, COUNT_LOG)))


def global_total(spark: SparkSession, folder: str) -> DataFrame:
    """One total of all decoded counts over every key, null keys included."""
    return records.global_total(records.kept_counts(log(spark, folder, COUNT_LOG), keyed=False))


def latest_value_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The newest decoded count per key, with its offset."""
    return records.latest_by_key(records.kept_counts(log(spark, folder, COUNT_LOG)))


def custom_reducer(spark: SparkSession, folder: str, reducer: Callable[[int, int], int] = ordered_fold.BALANCE) -> DataFrame:
    """Each key's counts folded in arrival order by ``reducer``; by default a balance that never falls below zero."""
    kept = records.kept_counts(log(spark, folder, COUNT_LOG)).select(F.col("key_text").alias("key"), "partition", "offset", F.col("count").alias("value"))
    return ordered_fold.fold_in_order(kept, reducer, "key", "value", ["partition", "offset"])


def running_sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per kept record: its key's running sum in offset order."""
    out = records.running_sum_by_key(records.kept_counts(log(spark, folder, COUNT_LOG)))
    return out.select("key", "partition", "offset", "count", "running_sum")


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """One row per kept record: the total over all keys so far, in (partition, offset) order."""
    out = records.running_total(records.kept_counts(log(spark, folder, COUNT_LOG), keyed=False))
    return out.select("key", "partition", "offset", "count", "total")


def map_to_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded record as a (key, count) pair."""
    return records.decoded_counts(log(spark, folder, COUNT_LOG)).select(
        F.col("key_text").alias("key"), "count", "partition", "offset"
    )


def rekey_drop_null(spark: SparkSession, folder: str) -> DataFrame:
    """Records keyed by their text key; null keys dropped, empty keys kept."""
    df = records.count_records(log(spark, folder, COUNT_LOG))
    return df.where(F.col("key").isNotNull()).select(F.col("key_text").alias("key"), "partition", "offset", "value")


def json_ingest(spark: SparkSession, folder: str, on_error: str = "report", path: str | None = None) -> DataFrame:
    """Every record with its decoded count and status ok / empty / invalid.

    ``on_error="fail"`` raises on the first invalid value instead of reporting
    it; ``"quarantine"`` also writes the table to ``path``, invalid records apart.
    """
    df = records.count_records(log(spark, folder, COUNT_LOG))
    if on_error == "fail":
        df = df.withColumn(
            "status",
            F.when(F.col("status") == F.lit(jsoncount.INVALID), F.raise_error(F.concat(F.lit("invalid JSON count at offset "), F.col("offset").cast("string")))).otherwise(F.col("status")),
        )
    if on_error == "quarantine":
        df = set_aside(df, F.col("status") == F.lit(jsoncount.INVALID), path or run_folder(spark, "json_ingest"))
    return df.select("partition", "offset", F.col("key_text").alias("key"), "count", "status")


def json_ingest_quarantine(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write decoded records and a quarantine to ``path``; return the quarantine.

    It holds undecodable records with raw key and value bytes and a reason.
    """
    df = records.count_records(log(spark, folder, COUNT_LOG))
    written = set_aside(df, F.col("status") == F.lit(jsoncount.INVALID), path or run_folder(spark, "json_ingest"))
    return written.where("quarantined").select("partition", "offset", "key", "value", "reason")


def json_payload_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: records, ok, empty, invalid and records without a key."""
    df = records.count_records(log(spark, folder, COUNT_LOG))
    s = F.col("status")
    return df.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(s == jsoncount.OK, 1)).alias("ok"),
        F.count(F.when(s == jsoncount.EMPTY, 1)).alias("empty"),
        F.count(F.when(s == jsoncount.INVALID, 1)).alias("invalid"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
    )


def labelled_render(spark: SparkSession, folder: str, label: str = "Consumed record", path: str | None = None) -> DataFrame:
    """Decoded records as ``[label]: key, count`` lines, printing null as ``null``; also written as text to ``path``."""
    df = records.decoded_counts(log(spark, folder, COUNT_LOG))
    out = df.select("partition", "offset", F.format_string(f"[{label.replace('%', '%%')}]: %s, %s", F.col("key_text"), F.col("count")).alias("line"))
    out.select("line").write.text(path or run_folder(spark, "labelled_render"))
    return out


def compacted_topic_view(spark: SparkSession, folder: str) -> DataFrame:
    """What a compacted topic converges to: each key's newest record, tombstoned keys removed.

    Keys compare as bytes; the newest record is the one at the largest offset
    (a key's records share a partition).  ``max_by`` folds map-side, so a hot
    key never gathers its rows.  The view is written as a table, replacing the
    previous one, and read back.
    """
    df = dedupe_positions(log(spark, folder, COUNT_LOG).where(F.col("key").isNotNull()))
    newest = df.groupBy("key").agg(F.max_by(F.struct("value", "partition", "offset", "timestamp"), "offset").alias("r"))
    view = newest.where(F.col("r.value").isNotNull()).select("key", "r.value", "r.partition", "r.offset", "r.timestamp")
    out = run_folder(spark, "compacted_topic_view")
    view.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def approx_heavy_keys(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the topic's records, with their record counts.

    Counts per key combine map-side, so the shuffle moves one row per key per
    task; the total is one scalar.  Counts are exact, which is within any
    estimate's tolerance.
    """
    kept = dedupe_positions(log(spark, folder, COUNT_LOG).where(F.col("key").isNotNull()).select("topic", "partition", "offset", "key"))
    per_key = kept.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    total = kept.count()
    return per_key.where(F.col("n") >= F.lit(share * total)).select(
        records.key_text("key").alias("key"), F.col("n").cast("double").alias("est_records")
    )


def stream_time_snapshots(spark: SparkSession, folder: str, interval_us: int = 3_600_000_000) -> DataFrame:
    """Per partition, full snapshots of per-key record counts whenever record time enters a new interval."""
    df = dedupe_positions(log(spark, folder, COUNT_LOG).where(F.col("key").isNotNull()).select("topic", "partition", "offset", "timestamp", "key"))
    recs = df.select("partition", "offset", F.unix_micros("timestamp").alias("ts_us"), records.key_text("key").alias("key"))
    return snapshots.snapshots(recs, "key", interval_us).select("partition", "snapshot_time", "key", "n")


def _quarantine_invalid(spark: SparkSession, df: DataFrame, job: str) -> str:
    path = run_folder(spark, job)
    df.where(F.col("status") == F.lit(jsoncount.INVALID)).select("topic", "partition", "offset", "key", "value", "reason").write.parquet(f"{path}/quarantine")
    return path


def json_keyed_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, in offset order, the running sum of decoded counts, printed as ``[Running count]: key, sum``.

    Invalid values are quarantined with raw bytes and a reason, and every
    decoded record is written to a text sink as ``[Consumed record]: key, count``.
    """
    all_records = materialize(records.count_records(log(spark, folder, COUNT_LOG)))
    base = _quarantine_invalid(spark, all_records, "json_keyed_running_sum")
    decoded = all_records.where(F.col("status") == F.lit(jsoncount.OK))
    decoded.select(render.labelled("Consumed record", F.col("key_text"), F.col("count")).alias("value")).write.text(f"{base}/consumed")
    kept = decoded.where(F.col("key").isNotNull() & F.col("count").isNotNull())
    out = records.running_sum_by_key(kept)
    return out.select(
        "key", "partition", "offset", "count", "running_sum",
        render.labelled("Running count", F.col("key"), F.col("running_sum")).alias("line"),
    )


def json_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """One running total over all keys in (partition, offset) order, reported after each record."""
    all_records = materialize(records.count_records(log(spark, folder, COUNT_LOG)))
    _quarantine_invalid(spark, all_records, "json_running_total")
    kept = all_records.where((F.col("status") == F.lit(jsoncount.OK)) & F.col("count").isNotNull())
    out = records.running_total(kept)
    line = F.format_string(
        'Consumed record with key %s and value {"count":%s}, and updated total count to %s',
        F.col("key"), F.col("count"), F.col("total"),
    )
    return out.select("key", "partition", "offset", "count", "total", line.alias("line"))


def fan_out_two_sinks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log once, as a stream, and feed two outputs: an unchanged copy and a decoded (key, count) table.

    Each micro-batch (one row per position) is persisted once and both outputs
    are written from it.  Returns one row per output with the records written,
    read back.
    """
    from keyline.sources.envelope import read_table_stream
    from keyline.streaming import jobs, once, runner

    base = run_folder(spark, "fan_out_two_sinks")
    stream = read_table_stream(spark, folder, f"{COUNT_LOG}.parquet")
    runner.run_to_end(stream, f"{base}/checkpoint", sink=once.each_once(base, jobs.fan_out_writer(f"{base}/copy", f"{base}/counts")))
    copy = spark.read.parquet(f"{base}/copy").agg(F.count(F.lit(1)).alias("records")).withColumn("output", F.lit("copy"))
    counts_out = spark.read.parquet(f"{base}/counts").agg(F.count(F.lit(1)).alias("records")).withColumn("output", F.lit("counts"))
    return copy.unionByName(counts_out).select("output", "records")


def normalized_handle(key: str | None, count: int | None) -> tuple[str | None, int | None]:
    """Example user mapper: fold a member handle's case and spacing, keep the count."""
    return (None if key is None else key.strip().lower(), count)


def custom_key_mapper(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a user Python function deriving a new key and value from each decoded record.

    The example function folds member handles to one spelling, so variants of
    a handle land on one key; the result keeps each record's position.
    """
    from pyspark.sql.types import LongType, StringType

    decoded = records.decoded_counts(log(spark, folder, COUNT_LOG)).select(
        F.col("key_text").alias("key"), F.col("count").alias("value"), "partition", "offset"
    )
    return user.map_records_python(decoded, normalized_handle, StringType(), LongType())


# A user payload format for counts: 8-byte big-endian longs.
LONG_FORMAT = PayloadFormat("long", decode=binary.be8_to_long, encode=binary.long_to_be8)


def custom_format_roundtrip(spark: SparkSession, folder: str, fmt: PayloadFormat = LONG_FORMAT) -> DataFrame:
    """Publish decoded counts through a user payload format, read them back through it and compare.

    Returns one row per decoded record: partition, offset, key, count, the
    count read back and whether the two agree (null counts stay null).
    """
    decoded = records.kept_counts(log(spark, folder, COUNT_LOG), keyed=False, with_time=True)
    encoded = user.encode_with(decoded.select("topic", "partition", "offset", "timestamp", "key", "key_text", "count"), fmt, "count", "value")
    base = run_folder(spark, "custom_format_roundtrip")
    encoded.select(*ENVELOPE_COLUMNS[:1], "value", F.lit("counts-long").alias("topic"), "partition", "offset", "timestamp",
                   F.lit(0).alias("timestampType"), F.col("count").alias("source_count"), F.col("key_text")).write.parquet(base)
    back = user.decode_with(spark.read.parquet(base), fmt, "value", "count")
    return back.select(
        "partition", "offset", F.col("key_text").alias("key"), F.col("source_count").alias("count"),
        F.col("count").alias("read_back"), F.col("count").eqNullSafe(F.col("source_count")).alias("equal"),
    )
