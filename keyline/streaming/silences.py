"""Alerts for keys of a live topic that have fallen silent, by record time.

Records of a key that are no further apart than the allowed silence form a
spell of activity.  Only spells are stored, a first and a last time each, so a
key's state grows with its silences and not with its records.  A late record
can extend a spell or join two; alerts it proves wrong are withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import prefix, timeline
from keyline.sources.envelope import key_text
from keyline.streaming import carried
from keyline.streaming.once import Sink

KEY = ["key"]


def spells(seen: DataFrame, silence: int) -> DataFrame:
    """Join what lies no more than ``silence`` apart; ``seen`` and the result have key, first and last (microseconds)."""
    known = timeline.highest_so_far(seen, "last", "_before", KEY, ["first", "last"], before=True)
    opens = F.col("_before").isNull() | (F.col("first") - F.col("_before") > silence)
    placed = timeline.highest_so_far(known.withColumn("_opening", F.when(opens, F.col("first"))), "_opening", "_begin", KEY, ["first", "last"])
    return placed.groupBy("key", "_begin").agg(F.max("last").alias("last")).withColumnRenamed("_begin", "first")


def alerts(stored: DataFrame, silence: int, now: int) -> DataFrame:
    """Silences that had lasted too long at the record time ``now``: key, last_seen, alert_at and resumed_at."""
    spell = stored.select("key", "total", F.posexplode("total").alias("_at", "_spell"))
    ended = spell.where(F.col("_spell.last") + silence < now)
    return ended.select(
        "key", F.timestamp_micros("_spell.last").alias("last_seen"), F.timestamp_micros(F.col("_spell.last") + silence).alias("alert_at"),
        F.timestamp_micros(F.get("total", F.col("_at") + 1)["first"]).alias("resumed_at"),
    )


def reached(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """The latest record time up to and including a batch; null before the first record."""
    return spark.read.parquet(f"{path}/clock/batch_id={batch_id}").first()[0] if batch_id >= 0 else None


def silence_writer(path: str, silence: int) -> Sink:
    """Sink for raw records that raises and withdraws alerts, under ``<path>/raised`` and ``<path>/withdrawn``."""

    def write(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        stored, clock = carried.totals_before(spark, path, KEY, batch_id), reached(spark, path, batch_id - 1)
        seen = rows.select(key_text("key").alias("key"), F.unix_micros("timestamp").alias("_us"))
        latest = seen.agg(F.max("_us")).first()[0]
        now = max((t for t in (clock, latest) if t is not None), default=None)
        # Whatever falls into one stretch of that length belongs together, so a busy key sends a few rows per task.
        new = seen.where("key IS NOT NULL").groupBy("key", prefix.floor_div(F.col("_us"), silence).alias("_part")).agg(F.min("_us").alias("first"), F.max("_us").alias("last")).drop("_part")
        if stored is not None:
            touched = stored.join(new.select("key").distinct(), "key", "left_semi")
            new = new.unionByName(touched.select("key", F.inline("total")))
        changed = spells(new, silence).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("total"))
        carried.put(changed, stored, batch_id, path, KEY)
        spark.createDataFrame([(now,)], "now BIGINT").write.mode("overwrite").parquet(f"{path}/clock/batch_id={batch_id}")
        if now is not None:
            after = alerts(carried.totals_before(spark, path, KEY, batch_id + 1), silence, now)
            before = alerts(stored, silence, clock) if stored is not None and clock is not None else after.limit(0)
            after.subtract(before).write.mode("overwrite").parquet(f"{path}/raised/batch_id={batch_id}")
            before.subtract(after).write.mode("overwrite").parquet(f"{path}/withdrawn/batch_id={batch_id}")

    return write


def current(spark: SparkSession, path: str, silence: int) -> DataFrame:
    """All alerts that hold after the latest batch."""
    last = spark.read.parquet(f"{path}/clock").agg(F.max("now")).first()[0]
    return alerts(carried.totals(spark, path, KEY), silence, last if last is not None else 0)
