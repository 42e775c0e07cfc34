"""Consumer positions: latest commits, lag, next positions and resumed reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.operators import prefix
from keyline.operators.joins import sized_broadcast
from keyline.session import materialize
from keyline.sources.envelope import POSITION, dedupe_positions

GROUP_POSITION = ["group_id", "topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each (group, topic, partition)'s latest commit: largest committed_at, ties to the larger offset.

    A commit that moved back still counts when it is the latest.
    """
    return commits.groupBy(*GROUP_POSITION).agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed_offset")
    )


def log_ends(log: DataFrame) -> DataFrame:
    """Per (topic, partition) holding records: end_offset = largest offset + 1, and first_offset."""
    return log.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"), F.min("offset").alias("first_offset")
    )


def records_below(log: DataFrame, places: DataFrame, width: int = prefix.DEFAULT_WIDTH) -> DataFrame:
    """How many distinct offsets lie below each of ``places`` (topic, partition, offset), as ``below``; one row per place.

    Records and places are merged along the offsets and counted once, so the
    work grows with their sum however many places a partition has.
    """
    records = dedupe_positions(log.select(*POSITION)).withColumn("_record", F.lit(1).cast("bigint"))
    merged = records.unionByName(places.select(*POSITION).distinct().withColumn("_record", F.lit(0).cast("bigint")))
    # At the same offset the place stands before the record, which isn't below it.
    counted = prefix.running(merged, "_record", "below", ["topic", "partition"], ["offset", "_record"], "offset", width=width)
    return counted.where("_record = 0").select(*POSITION, "below")


def consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Per committed (group, topic, partition): saved position, log end and records still to read.

    Lag counts distinct offsets at or above the saved position.
    """
    latest = latest_commits(commits)
    part = ["topic", "partition"]
    ends = log_ends(log).select(*part, "end_offset")
    places = latest.select(*part, F.col("committed_offset").alias("offset")).unionByName(ends.select(*part, F.col("end_offset").alias("offset")))
    below = materialize(records_below(log, places))
    read = below.select(*part, F.col("offset").alias("committed_offset"), F.col("below").alias("_read"))
    landed = below.groupBy(*part).agg(F.max("below").alias("_landed"))
    return latest.join(ends, part, "left").join(read, [*part, "committed_offset"]).join(landed, part).select(
        *GROUP_POSITION, "committed_offset", "end_offset", (F.col("_landed") - F.col("_read")).alias("lag")
    )


def next_commit_positions(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Positions each group saves after reading everything now in its topics: last offset + 1."""
    group_topics = commits.select("group_id", "topic").distinct()
    ends = log_ends(log).select("topic", "partition", F.col("end_offset").alias("committed_offset"))
    return group_topics.join(ends, "topic").select(*GROUP_POSITION, "committed_offset")


def resume_positions(commits: DataFrame, log: DataFrame, group: str, reset: str = "earliest") -> DataFrame:
    """Start offset per (topic, partition) of ``group``'s topics.

    The start is the latest commit; a partition with records but no commit
    starts at its first record under ``earliest`` and is skipped under ``latest``.
    """
    if reset not in ("earliest", "latest"):
        raise ValueError("reset must be 'earliest' or 'latest'")
    mine = commits.where(F.col("group_id") == F.lit(group))
    topics = mine.select("topic").distinct()
    latest = latest_commits(mine).select("topic", "partition", F.col("committed_offset").alias("start"))
    parts = log_ends(log).join(topics, "topic")
    starts = parts.join(latest, ["topic", "partition"], "left")
    if reset == "earliest":
        starts = starts.withColumn("start", F.coalesce("start", "first_offset"))
    else:
        starts = starts.where(F.col("start").isNotNull())
    return starts.select("topic", "partition", "start")


def resume_from(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after each partition's start, one row per position."""
    s = sized_broadcast(starts)
    kept = log.join(s, ["topic", "partition"]).where(F.col("offset") >= F.col("start")).drop("start")
    return dedupe_positions(kept)


def commit_rows(positions: DataFrame, metadata: str | None = None) -> DataFrame:
    """New commit-log rows for ``positions`` (group_id, topic, partition, committed_offset), stamped now."""
    return positions.select(
        *GROUP_POSITION, "committed_offset",
        F.current_timestamp().alias("committed_at"),
        F.lit(metadata).cast("string").alias("metadata"),
    )


def commit_regressions(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Commits that moved a group's position back (a reset), with the records it makes the group read again.

    Commits of one (group, topic, partition) are ordered by time, ties by
    offset.  A regression is a commit below the one before it; ``reread``
    counts the distinct record offsets in ``[committed_offset, previous)``.
    """
    w = Window.partitionBy(*GROUP_POSITION).orderBy("committed_at", "committed_offset")
    steps = commits.select(*GROUP_POSITION, "committed_at", "committed_offset", F.lag("committed_offset").over(w).alias("previous_offset"))
    back = steps.where(F.col("committed_offset") < F.col("previous_offset"))
    below = materialize(records_below(log, back.select("topic", "partition", F.explode(F.array("committed_offset", "previous_offset")).alias("offset"))))
    part = ["topic", "partition"]
    start = below.select(*part, F.col("offset").alias("committed_offset"), F.col("below").alias("_start"))
    stop = below.select(*part, F.col("offset").alias("previous_offset"), F.col("below").alias("_stop"))
    return back.join(start, [*part, "committed_offset"]).join(stop, [*part, "previous_offset"]).select(
        *GROUP_POSITION, "committed_at", "previous_offset", "committed_offset", (F.col("_stop") - F.col("_start")).alias("reread")
    )


def renumbered(log: DataFrame, width: int = prefix.DEFAULT_WIDTH) -> DataFrame:
    """Each record once with ``source_offset``, its old offset, and an ``offset`` counted from 0 in the old order."""
    once = dedupe_positions(log).withColumnRenamed("offset", "source_offset")
    counted = prefix.running_count(once, "offset", ["topic", "partition"], ["source_offset"], "source_offset", width)
    return counted.withColumn("offset", F.col("offset") - 1)


def moved_positions(commits: DataFrame, moved: DataFrame, width: int = prefix.DEFAULT_WIDTH) -> DataFrame:
    """Where each group goes on reading in a renumbered log: how many records lie below its saved position.

    That position need not hold a record.  Records are counted per range of
    ``width`` old offsets, and looked up only in the range the position is in.
    """
    part = ["topic", "partition"]
    ranged = moved.select(*part, "offset", "source_offset", prefix.floor_div(F.col("source_offset"), width).alias("_range"))
    marks = latest_commits(commits).withColumn("_range", prefix.floor_div(F.col("committed_offset"), width))
    inside = (
        ranged.join(sized_broadcast(marks), [*part, "_range"]).where(F.col("source_offset") < F.col("committed_offset"))
        .groupBy(*GROUP_POSITION).agg((F.max("offset") + 1).alias("_inside"))
    )
    ends = ranged.groupBy(*part, "_range").agg((F.max("offset") + 1).alias("_end")).withColumnRenamed("_range", "_earlier")
    before = (
        ends.join(sized_broadcast(marks), part).where(F.col("_earlier") < F.col("_range"))
        .groupBy(*GROUP_POSITION).agg(F.max("_end").alias("_before"))
    )
    return marks.join(inside, GROUP_POSITION, "left").join(before, GROUP_POSITION, "left").select(
        *GROUP_POSITION, F.coalesce("_inside", "_before", F.lit(0)).alias("committed_offset")
    )


def changes_since(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Keys whose newest value differs from their newest one below ``positions`` (topic, partition, committed_offset).

    ``change`` is insert, update or delete; a null value or no record means
    that a key is absent.  Both states come from one pass over the log, with
    one row per key and task.  ``partition`` and ``offset`` are the newest record's.
    """
    part = ["topic", "partition"]
    placed = log.where(F.col("key").isNotNull()).select("key", "value", *part, "offset")
    read = placed.join(sized_broadcast(positions.select(*part, "committed_offset")), part, "left")
    before = F.when(F.col("offset") < F.col("committed_offset"), F.col("offset"))
    states = read.groupBy("key").agg(
        F.max_by("value", before).alias("old_value"), F.max_by(F.struct("value", "partition", "offset"), "offset").alias("_new")
    ).select("key", "old_value", F.col("_new.value").alias("new_value"), "_new.partition", "_new.offset")
    change = F.when(F.col("old_value").isNull(), "insert").when(F.col("new_value").isNull(), "delete").otherwise("update")
    return states.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select("key", change.alias("change"), "old_value", "new_value", "partition", "offset")


def read_before(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Records below ``positions``."""
    marks = sized_broadcast(positions.select("topic", "partition", "committed_offset"))
    return log.join(marks, ["topic", "partition"]).where(F.col("offset") < F.col("committed_offset")).drop("committed_offset")


def applied(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` (key, value) with ``changes`` made."""
    kept = table.join(changes.select("key"), "key", "left_anti")
    return kept.unionByName(changes.where("change <> 'delete'").select("key", F.col("new_value").alias("value")))
