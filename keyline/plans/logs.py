"""Jobs over all three record logs and the consumer commit log."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import audits, consumers
from keyline.plans.tables import all_logs, log, table
from keyline.session import materialize, nothing_written, run_folder
from keyline.sources.envelope import ENVELOPE_COLUMNS, dedupe_positions


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: records landed, first and last offsets."""
    return audits.delivery_audit(all_logs(spark, folder))


def offset_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: offset range, missing offsets and repeated rows."""
    return audits.offset_gap_audit(all_logs(spark, folder))


def late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: how many records are late and by how much at most."""
    return audits.late_record_report(all_logs(spark, folder))


def key_partition_check(spark: SparkSession, folder: str) -> DataFrame:
    """Keys found in more than one partition of their topic."""
    return audits.key_partition_check(all_logs(spark, folder))


def topic_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Names of all topics holding records."""
    return audits.topic_inventory(all_logs(spark, folder))


def peek_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Pass the text log through a metrics tap and report per-topic metrics of what passed."""
    passed = audits.tap(log(spark, folder, "line_log"), "line_log_tap")
    return audits.peek_counts(passed)


def redelivery_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One row per log position, written as a table and read back."""
    out = run_folder(spark, "redelivery_dedupe")
    dedupe_positions(all_logs(spark, folder)).select(*ENVELOPE_COLUMNS).write.parquet(out)
    return spark.read.parquet(out)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and partition: saved position, log end and records left to read."""
    return consumers.consumer_lag(table(spark, folder, "offset_commits"), all_logs(spark, folder))


def saved_commits(spark: SparkSession, folder: str, commit_log: str | None) -> DataFrame:
    """The table ``offset_commits`` and the commits that earlier runs appended to ``commit_log``."""
    commits = table(spark, folder, "offset_commits")
    if commit_log is None:
        return commits
    try:
        return commits.unionByName(spark.read.parquet(commit_log))
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return commits


def next_commit_positions(spark: SparkSession, folder: str, commit_log: str | None = None) -> DataFrame:
    """Positions each group saves after reading all current records, appended to ``commit_log``."""
    positions = materialize(consumers.next_commit_positions(table(spark, folder, "offset_commits"), all_logs(spark, folder)))
    consumers.commit_rows(positions).write.mode("append").parquet(commit_log or run_folder(spark, "offset_commits"))
    return positions


def resume_from_commits(spark: SparkSession, folder: str, group: str = "json-sum-app", reset: str = "earliest", commit_log: str | None = None) -> DataFrame:
    """Records the group has not consumed yet, from each partition's saved position.

    The records are stored first and the group's new positions appended to
    ``commit_log`` after that, so a failed read skips nothing; the next run
    with the same ``commit_log`` goes on from there.
    """
    commits = saved_commits(spark, folder, commit_log)
    logs = all_logs(spark, folder)
    starts = consumers.resume_positions(commits, logs, group, reset)
    out = consumers.resume_from(logs, starts).select("topic", "partition", "offset", "key", "value", "timestamp")
    read = run_folder(spark, "resumed_read")
    out.write.parquet(read)
    out = spark.read.parquet(read)
    read_to = out.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
    consumers.commit_rows(read_to.withColumn("group_id", F.lit(group))).write.mode("append").parquet(commit_log or run_folder(spark, "offset_commits"))
    return out


def consumer_commit_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a consumer group's position backwards, and how many records each makes it re-read."""
    return consumers.commit_regressions(table(spark, folder, "offset_commits"), all_logs(spark, folder))


def topic_migration(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """All topics moved to new ones whose offsets run from 0 without gaps, and every consumer group with them.

    Records are written to ``<path>/topics`` and the groups' new positions to
    ``<path>/offset_commits``, so each group goes on with exactly the records it
    had not read.  If a partition's record count differs from the source, the
    job fails before any position is written.
    """
    path = path or run_folder(spark, "topic_migration")
    logs = all_logs(spark, folder)
    consumers.renumbered(logs).select(*ENVELOPE_COLUMNS, "source_offset").write.parquet(f"{path}/topics")
    moved = spark.read.parquet(f"{path}/topics")
    before = audits.delivery_audit(logs).select("topic", "partition", "records")
    after = moved.groupBy("topic", "partition").agg(F.count("*").alias("moved"))
    wrong = before.join(after, ["topic", "partition"], "full").where(~F.col("records").eqNullSafe(F.col("moved"))).limit(10).collect()
    if wrong:
        raise RuntimeError(f"partitions whose record counts differ after the move: {wrong}")
    positions = consumers.moved_positions(table(spark, folder, "offset_commits"), moved)
    consumers.commit_rows(positions, "moved").write.parquet(f"{path}/offset_commits")
    return moved


def keyed_table_sync(spark: SparkSession, folder: str, group: str = "json-sum-app", path: str | None = None) -> DataFrame:
    """The inserts, updates and deletes that bring a stored copy of the count topic up to date.

    Each run writes a new version of the copy under ``<path>/table`` with the
    changes applied, and then appends the group's new positions to
    ``<path>/offset_commits``, with the version's name; the next run with the
    same ``path`` goes on from there.  If a run fails, the next one repeats it.
    The first copy is what ``group`` has read so far.
    """
    path = path or run_folder(spark, "keyed_table_sync")
    records = log(spark, folder, "count_log")
    commits = saved_commits(spark, folder, f"{path}/offset_commits").where(F.col("group_id") == group)
    positions = materialize(consumers.latest_commits(commits))
    changes = materialize(consumers.changes_since(records, positions))
    version = stored_version(spark, path)
    if version:
        copy = spark.read.parquet(f"{path}/table/{version}")
    else:
        read = consumers.read_before(records, positions).where("key IS NOT NULL")
        copy = read.groupBy("key").agg(F.max_by("value", "offset").alias("value")).where("value IS NOT NULL")
    new_version = uuid.uuid4().hex
    consumers.applied(copy, changes).write.parquet(f"{path}/table/{new_version}")
    ends = consumers.log_ends(records).select(F.lit(group).alias("group_id"), "topic", "partition", F.col("end_offset").alias("committed_offset"))
    consumers.commit_rows(ends, new_version).write.mode("append").parquet(f"{path}/offset_commits")
    return changes


def stored_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete version of the copy that :func:`keyed_table_sync` keeps at ``path``."""
    try:
        return spark.read.parquet(f"{path}/offset_commits").agg(F.max_by("metadata", "committed_at")).first()[0]
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return None
