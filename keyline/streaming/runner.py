"""Starting, stopping and resuming streaming jobs with saved progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (required by the transform-with-state operators).

    State never expires in these jobs, so it must live on disk, not in memory.
    Only set when the session has no provider of its own.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB)


def start(
    df: DataFrame,
    checkpoint: str,
    sink=None,
    path: str | None = None,
    fmt: str = "parquet",
    mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with progress saved at ``checkpoint``.

    ``sink`` is a ``foreachBatch`` function; otherwise rows go to ``fmt`` at
    ``path``.  ``trigger`` defaults to ``availableNow`` (process what is there,
    then stop); pass ``{"processingTime": "1 second"}`` to run continuously
    with progress saved every second.
    """
    use_rocksdb_state(df.sparkSession)
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    if sink is not None:
        w = w.foreachBatch(sink)
    else:
        w = w.format(fmt).option("path", path)
    return w.start()


def run_to_end(df: DataFrame, checkpoint: str, **kwargs) -> StreamingQuery:
    """Start and wait for the end: of what is present, or with a ``trigger`` until the query is stopped."""
    q = start(df, checkpoint, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def run_batches(df: DataFrame, checkpoint: str, batches: int, **kwargs) -> StreamingQuery:
    """Run continuously until ``batches`` micro-batches have committed, then stop.

    Models a stop on request midway through the input; a later start on the
    same checkpoint resumes after the last committed batch.
    """
    q = start(df, checkpoint, **{**kwargs, "trigger": {"processingTime": "1 second"}})
    done: set[int] = set()  # the query itself remembers only its latest batches
    try:
        while len(done) < batches and q.isActive:
            q.awaitTermination(0.5)
            if q.exception() is not None:
                raise q.exception()
            done.update(p["batchId"] for p in q.recentProgress if p["numInputRows"] > 0)
    finally:
        q.stop()
    return q
