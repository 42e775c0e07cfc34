"""Streaming jobs over envelope streams.

Each function takes a streaming (or batch) DataFrame and returns the
transformed stream, or builds a ``foreachBatch`` sink.  Sinks that keep
tables write each micro-batch under its batch id, replacing that batch's
folder, so a batch replayed after a failure leaves the table unchanged.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import binary, jsoncount, render, text
from keyline.operators import prefix, records, snapshots
from keyline.sources.envelope import ENVELOPE_COLUMNS, key_text
from keyline.streaming import carried
from keyline.streaming.once import Sink


# ----------------------------------------------------------------------------
# Tables kept by key: each batch adds to the stored totals and leaves its changes.


def key_sum_writer(path: str) -> Sink:
    """Sink for raw count records: per-key sums over all batches."""

    def write(rows: DataFrame, batch_id: int) -> None:
        carried.add_totals(records.sum_by_key(records.kept_counts(rows, dedupe=False)), batch_id, path, ["key"])

    return write


def word_table_writer(path: str, stored: Callable[[], None] = lambda: None) -> Sink:
    """Sink for raw text records: lower-cased word counts over all batches; ``stored`` is called after each."""

    def write(rows: DataFrame, batch_id: int) -> None:
        counts = records.word_count(text_words(rows)).withColumnRenamed("n", "total")
        carried.add_totals(counts, batch_id, path, ["word"])
        stored()

    return write


def snapshot_writer(path: str, item: str, interval_us: int, prepare: Callable[[DataFrame], DataFrame]) -> Sink:
    """Sink for full snapshots of counts per source partition whenever record time enters a new interval.

    ``prepare`` turns a batch into records of partition, offset, ts_us and
    ``item`` (one value or several).  The counts and each partition's stream
    time are stored after each batch, and the next one goes on from there.
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        recs = prepare(rows).persist()
        try:
            clocks = spark.read.parquet(f"{path}/clocks/batch_id={batch_id - 1}") if batch_id else None
            counts = carried.totals_before(spark, f"{path}/counts", ["partition", item], batch_id)
            snaps = snapshots.snapshots(recs, item, interval_us, clocks=clocks, counts=counts)
            snaps.write.mode("overwrite").parquet(f"{path}/snapshots/batch_id={batch_id}")
            one = F.explode(item) if dict(recs.dtypes)[item].startswith("array") else F.col(item)
            counted = recs.select("partition", one.alias(item)).groupBy("partition", item).agg(F.count(F.lit(1)).alias("total"))
            carried.add_totals(counted, batch_id, f"{path}/counts", ["partition", item])
            reached = recs.select("partition", "ts_us")
            reached = reached.unionByName(clocks) if clocks is not None else reached
            reached.groupBy("partition").agg(F.max("ts_us").alias("ts_us")).write.mode("overwrite").parquet(f"{path}/clocks/batch_id={batch_id}")
        finally:
            recs.unpersist()

    return write


# ----------------------------------------------------------------------------
# Per-record running values.


def running_sum_writer(path: str, width: int = prefix.DEFAULT_WIDTH) -> Sink:
    """Sink for raw count records: each kept one with its key's running sum over all batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = records.kept_counts(batch, dedupe=False).select("key_text", "partition", "offset", "count").persist()
        try:
            _write_key_sums(kept, batch_id, path, width)
        finally:
            kept.unpersist()

    return write


def _write_key_sums(kept: DataFrame, batch_id: int, path: str, width: int) -> None:
    rows = kept.select(F.col("key_text").alias("key"), "partition", "offset", "count")
    carried.write_running_sums(rows, batch_id, path, "count", "running_sum", ["key"], ["partition", "offset"], width)


def _previous_total(spark: SparkSession, path: str, batch_id: int) -> tuple[int, int]:
    """(seq, total) reached after the batch before ``batch_id``; (0, 0) before the first batch."""
    if batch_id == 0:
        return 0, 0
    reached = spark.read.parquet(f"{path}/state/batch_id={batch_id - 1}").first()
    return reached["seq"], reached["total"]


def write_running_total(rows: DataFrame, batch_id: int, path: str, carry: list[str] | None = None, width: int = prefix.DEFAULT_WIDTH) -> DataFrame:
    """Number one micro-batch's kept count rows after all earlier batches and add the carried total.

    ``rows`` has partition, offset, count (and the ``carry`` columns).  Output
    and the (seq, total) reached are stored under the batch id, so a replayed
    batch starts again from the previous batch's state.  Returns the written rows.
    """
    spark = rows.sparkSession
    carry = carry or []
    seq0, total0 = _previous_total(spark, path, batch_id)
    # The batch feeds two running passes; persist it so its source is read once.
    kept = rows.select(*carry, "partition", "offset", "count").persist()
    try:
        numbered = prefix.running_count(kept, "_seq", [], ["partition", "offset"], "offset", width)
        summed = prefix.running(numbered, "count", "_total", [], ["partition", "offset"], "offset", "sum", True, width)
        out = summed.select(
            *carry, "partition", "offset", "count",
            (F.col("_seq") + F.lit(seq0)).alias("seq"), (F.col("_total") + F.lit(total0)).alias("total"),
        )
        target = f"{path}/out/batch_id={batch_id}"
        out.write.mode("overwrite").parquet(target)
    finally:
        kept.unpersist()
    written = spark.read.parquet(target)
    end = written.agg(F.coalesce(F.max("seq"), F.lit(seq0)).alias("seq"), F.max_by("total", "seq").alias("total")).collect()[0]
    total_end = total0 if end["total"] is None else int(end["total"])
    spark.createDataFrame([(int(end["seq"]), total_end)], "seq BIGINT, total BIGINT").write.mode("overwrite").parquet(
        f"{path}/state/batch_id={batch_id}"
    )
    return written


def running_total_writer(path: str, width: int = prefix.DEFAULT_WIDTH) -> Sink:
    """Sink for raw count records, numbering the kept ones and carrying one total across batches.

    Within a batch records go in (partition, offset) order after every record of
    earlier batches.  The total and sequence reached after each batch are stored
    with the batch id; a replayed batch starts again from the previous batch's.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_running_total(records.kept_counts(batch, keyed=False, dedupe=False), batch_id, path, width=width)

    return write


def _write_quarantine(decoded: DataFrame, batch_id: int, path: str) -> None:
    decoded.where(F.col("status") == F.lit(jsoncount.INVALID)).select(
        "topic", "partition", "offset", "key", "value", "reason"
    ).write.mode("overwrite").parquet(f"{path}/quarantine/batch_id={batch_id}")


def json_total_writer(path: str, width: int = prefix.DEFAULT_WIDTH) -> Sink:
    """Sink for raw count records: quarantine invalid payloads, then carry one running total.

    Decoded records with a count (null keys included) get the total over all
    keys so far; invalid ones go to ``<path>/quarantine`` with raw bytes and a
    reason.  One read of each batch feeds both.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = jsoncount.with_count_decode(batch, "value").withColumn("key_text", key_text("key")).persist()
        try:
            _write_quarantine(decoded, batch_id, path)
            kept = decoded.where((F.col("status") == F.lit(jsoncount.OK)) & F.col("count").isNotNull())
            write_running_total(kept.withColumnRenamed("key_text", "key_str"), batch_id, path, ["key_str"], width)
        finally:
            decoded.unpersist()

    return write


def word_count_writer(path: str, topic: str, width: int = prefix.DEFAULT_WIDTH) -> Sink:
    """Sink for raw text records: the updated count of each word occurrence published to ``topic``.

    Records are keyed by the word, with the word's count so far as ``value``
    (8 bytes, big-endian), beside the occurrence that raised it.
    """

    def records_of(counted: DataFrame) -> DataFrame:
        return counted.select(
            F.col("word").cast("binary").alias("key"), binary.long_to_be8("n").alias("value"), F.lit(topic).alias("topic"),
            "word", "partition", "offset", "pos", "n",
        )

    publish = append_writer(f"{path}/topic", records_of)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = text_words(batch).select("word", "partition", "offset", "pos", F.lit(1).cast("bigint").alias("one")).persist()
        try:
            carried.write_running_sums(rows, batch_id, f"{path}/counts", "one", "n", ["word"], ["partition", "offset", "pos"], width, publish)
        finally:
            rows.unpersist()

    return write


# ----------------------------------------------------------------------------
# Stateless stream jobs.


def text_words(rows: DataFrame, lower: bool = True) -> DataFrame:
    """Tokens of text records' lines (UTF-8 repaired, null values dropped)."""
    return records.tokens(records.text_lines(rows, dedupe=False), lower=lower)


def append_writer(path: str, convert: Callable[[DataFrame], DataFrame]) -> Sink:
    """Sink appending ``convert`` of each batch to the topic at ``path``; a replayed batch replaces its own files."""

    def write(rows: DataFrame, batch_id: int) -> None:
        convert(rows).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def copied(rows: DataFrame, out_topic: str) -> DataFrame:
    """Records with key and value bytes unchanged, moved to ``out_topic``."""
    return rows.withColumn("topic", F.lit(out_topic)).select(*ENVELOPE_COLUMNS)


def split_to_topic(rows: DataFrame, out_topic: str) -> DataFrame:
    """One record per case-preserved token: key bytes unchanged, the token as value, source position and pos."""
    return text_words(rows, lower=False).select(
        "key", F.col("word").cast("binary").alias("value"), F.lit(out_topic).alias("topic"), "partition", "offset", "pos"
    )


def reencoded(rows: DataFrame, out_topic: str) -> DataFrame:
    """Keys and values decoded as UTF-8 text and written back as UTF-8 bytes to ``out_topic``."""
    as_text = {c: text.utf8_bytes(text.utf8_text(c)) for c in ("key", "value")}
    return copied(rows.withColumns(as_text), out_topic)


def envelope_view(stream: DataFrame) -> DataFrame:
    """Stored rows as they are, keys decoded to text."""
    return stream.select(
        key_text("key").alias("key_text"), "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )


def fan_out_writer(copy_path: str, counts_path: str) -> Sink:
    """Sink feeding two outputs from one read of each micro-batch.

    The batch is persisted once, written unchanged to ``copy_path`` and, decoded
    to (key, count) for values that decode, to ``counts_path``.  Each output is
    written under the batch id, so a replayed batch replaces its own files.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            kept.write.mode("overwrite").parquet(f"{copy_path}/batch_id={batch_id}")
            decoded = jsoncount.with_count_decode(kept, "value").where(F.col("status") == F.lit(jsoncount.OK))
            decoded.select(key_text("key").alias("key"), "count").write.mode("overwrite").parquet(
                f"{counts_path}/batch_id={batch_id}"
            )
        finally:
            kept.unpersist()

    return write


def json_sum_writer(path: str, label: str = "Consumed record", width: int = prefix.DEFAULT_WIDTH) -> Sink:
    """Sink for raw count records: a quarantine, printed records and running sums per key.

    Invalid payloads go to ``<path>/quarantine`` with raw bytes and a reason,
    every decoded record to ``<path>/consumed`` as a ``[label]: key, count``
    line, and keyed counts to ``<path>/out`` with their key's running sum.
    One read of each batch feeds all three.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = jsoncount.with_count_decode(batch, "value").withColumn("key_text", key_text("key")).persist()
        try:
            _write_quarantine(decoded, batch_id, path)
            good = decoded.where(F.col("status") == F.lit(jsoncount.OK))
            good.select(render.labelled(label, F.col("key_text"), F.col("count")).alias("value")).write.mode("overwrite").text(
                f"{path}/consumed/batch_id={batch_id}"
            )
            _write_key_sums(good.where(F.col("key").isNotNull() & F.col("count").isNotNull()), batch_id, path, width)
            sums = batch.sparkSession.read.parquet(f"{path}/out/batch_id={batch_id}")
            sums.select(render.labelled("Running count", F.col("key"), F.col("running_sum"))).write.mode("overwrite").text(f"{path}/printed/batch_id={batch_id}")
        finally:
            decoded.unpersist()

    return write
