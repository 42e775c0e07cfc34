"""Handling each record of a stream once, however often a sink wrote it.

A redelivered record can arrive in any later batch, so a stream has to
remember what it has read.  Offsets run on in a partition, so what was read is
kept as ranges of offsets: one row per gap, not one per record.  Almost every
record lies beyond the last range of its partition and needs no look-up.

The ranges after each batch are stored under its id once the batch's output is
complete.  A batch replayed after a failure starts from the ranges before it,
sees the same records, and replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.operators import prefix

RANGES = "topic STRING, partition INT, first BIGINT, last BIGINT"
PART = ["topic", "partition"]

# Offsets per block.  Rows are dealt out and compared by block, so a busy partition spreads over tasks.
BLOCK = 1 << 13

Sink = Callable[[DataFrame, int], None]


def ranges_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Offsets read before ``batch_id``."""
    if batch_id == 0:
        return spark.createDataFrame([], RANGES)
    return spark.read.schema(RANGES).parquet(f"{path}/batch_id={batch_id - 1}")


def in_blocks(rows: DataFrame, width: int = BLOCK) -> DataFrame:
    """``rows`` with ``_block``, the number of their range of ``width`` offsets; kept where it is there already."""
    return rows if "_block" in rows.columns else rows.withColumn("_block", prefix.floor_div(F.col("offset"), width))


def unseen(rows: DataFrame, ranges: DataFrame, width: int = BLOCK) -> DataFrame:
    """Those of ``rows`` (one per position) that lie in none of the ``ranges``.

    Only rows at or below a partition's last range are looked up.  Ranges are
    cut at the ends of blocks, so each block is looked up by itself: along its
    offsets, the last range that begins before a row has to end before it too.
    """
    ends = F.broadcast(ranges.groupBy(*PART).agg(F.max("last").alias("_end")))  # one row per partition
    placed = rows.join(ends, PART, "left")
    again = placed.where(F.col("offset") <= F.col("_end")).drop("_end")
    if again.isEmpty():
        return rows
    new = placed.where(F.col("_end").isNull() | (F.col("offset") > F.col("_end"))).drop("_end")
    blocks = F.sequence(prefix.floor_div(F.col("first"), width), prefix.floor_div(F.col("last"), width))
    begins = ranges.select(*PART, "first", F.col("last").alias("_read_to"), F.explode(blocks).alias("_block")).select(
        *PART, "_block", F.greatest("first", F.col("_block") * width).alias("offset"), "_read_to", F.lit(False).alias("_asks")
    )
    both = in_blocks(again, width).withColumn("_asks", F.lit(True)).unionByName(begins, allowMissingColumns=True)
    along = Window.partitionBy(*PART, "_block").orderBy("offset", "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = both.withColumn("_known", F.max("_read_to").over(along))
    late = known.where(F.col("_asks") & (F.col("_known").isNull() | (F.col("_known") < F.col("offset"))))
    return new.unionByName(late.select(*rows.columns))


def extended(ranges: DataFrame, rows: DataFrame, width: int = BLOCK) -> DataFrame:
    """``ranges`` with the positions of ``rows`` added; ranges that touch or overlap become one."""
    place = F.row_number().over(Window.partitionBy(*PART, "_block").orderBy("offset"))
    runs = in_blocks(rows, width).select(*PART, "offset", "_block").withColumn("_run", F.col("offset") - place)
    found = runs.groupBy(*PART, "_block", "_run").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    both = ranges.unionByName(found.select(*PART, "first", "last"))
    along = Window.partitionBy(*PART).orderBy("first")
    before = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    opens = both.withColumn("_opens", F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int"))
    numbered = opens.withColumn("_range", F.sum("_opens").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*PART, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def report(rows: DataFrame, name: str, path: str, batch_id: int) -> None:
    """Store how many ``rows`` a batch had, and how many without key or value."""
    null = lambda c: F.count_if(F.col(c).isNull()) if c in rows.columns else F.lit(0).cast("long")
    figures = rows.agg(F.count(F.lit(1)).alias("records"), null("key").alias("null_keys"), null("value").alias("null_values"))
    figures.unpivot([], ["records", "null_keys", "null_values"], "metric", "value").write.mode("overwrite").parquet(
        f"{path}/observation={name}/batch_id={batch_id}"
    )


def each_once(path: str, write: Sink, tap: str | None = None) -> Sink:
    """``foreachBatch`` sink that passes records it has not seen yet to ``write``, one row per position.

    What was read is kept in ``<path>/read``.  With ``tap``, each batch's
    number of records is stored under that name in ``<path>/metrics``.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        # It feeds the look-up, the output and the ranges; dealt out by block, it is not shuffled again for the ranges.
        once = in_blocks(batch).repartition(*PART, "_block").distinct().persist()
        try:
            ranges = ranges_before(batch.sparkSession, f"{path}/read", batch_id)
            rows = unseen(once, ranges).select(*batch.columns)
            if tap:
                report(rows, tap, f"{path}/metrics", batch_id)
            write(rows, batch_id)
            extended(ranges, once).write.mode("overwrite").parquet(f"{path}/read/batch_id={batch_id}")
        finally:
            once.unpersist()

    return sink
