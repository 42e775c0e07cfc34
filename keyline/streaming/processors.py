"""User-written record processors with init, per-record and close hooks and durable keyed state.

A processor is Spark's ``StatefulProcessor``: ``init`` receives the handle
that creates named state, ``handleInputRows`` sees a key's records of one
micro-batch and may emit rows, ``close`` runs when the task finishes.  State
is checkpointed with the query, so it survives restarts.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from keyline.functions import text
from keyline.operators import prefix


def process(
    df: DataFrame, key: str | list[str], processor: StatefulProcessor, output: StructType | str, mode: str = "Append"
) -> DataFrame:
    """Run ``processor`` over ``df`` grouped by ``key`` (a column or several)."""
    return df.groupBy(*([key] if isinstance(key, str) else key)).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=output, outputMode=mode, timeMode="None"
    )


# What identifies a feed's lines; partitions are apart, so unkeyed lines spread over tasks.
FEED = ["topic", "partition", "feed"]

FEED_ACTIVITY = "topic STRING, partition INT, feed STRING, last_offset BIGINT, lines BIGINT, words BIGINT"


class FeedActivity(StatefulProcessor):
    """Example processor: how many lines and words a feed has sent so far, after each batch.

    Rows come in chunks and are folded as they come, so a busy feed is never held whole.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "last_offset BIGINT, lines BIGINT, words BIGINT")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last, lines, words = self.seen.get() if self.seen.exists() else (-1, 0, 0)
        for chunk in rows:
            last = max(last, int(chunk["offset"].max()))
            lines += len(chunk)
            words += int(chunk["n_words"].sum())
        self.seen.update((last, lines, words))
        yield pd.DataFrame([(*key, last, lines, words)], columns=[*FEED, "last_offset", "lines", "words"])

    def close(self) -> None:
        pass


def feed_lines(lines: DataFrame) -> DataFrame:
    """Input rows for :class:`FeedActivity`: feed (unkeyed lines under ``""``), position and word count."""
    return lines.select(
        "topic", "partition", F.coalesce(F.col("key_text"), F.lit("")).alias("feed"), "offset",
        F.size(text.split_words("line")).cast("bigint").alias("n_words"),
    )


#: Offsets whose records share one state.
BLOCK = 1 << 16


class UnseenOffsets(StatefulProcessor):
    """Passes on records whose offset has not been read before.

    For processors that need their input free of copies on the stream itself.
    The state of a block of offsets is the ranges read so far, as edges.
    """

    def __init__(self, columns: list[str]) -> None:
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.read = handle.getValueState("read", "edges ARRAY<BIGINT>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        read = np.zeros(BLOCK, bool)
        edges = self.read.get()[0] if self.read.exists() else []
        for first, end in zip(edges[::2], edges[1::2]):
            read[first:end] = True
        for chunk in rows:
            at = chunk["offset"] % BLOCK
            new = ~(read[at] | at.duplicated().to_numpy())
            read[at] = True
            yield chunk[new].assign(topic=key[0], partition=key[1])[self.columns]
        changes = np.diff(np.concatenate([[False], read, [False]]).astype(np.int8))
        self.read.update((np.flatnonzero(changes).tolist(),))

    def close(self) -> None:
        pass


def each_once(stream: DataFrame) -> DataFrame:
    """Each record of ``stream`` once, in any batch, with state that grows with the gaps between offsets."""
    blocks = stream.withColumn("_block", prefix.floor_div(F.col("offset"), BLOCK))
    return process(blocks, ["topic", "partition", "_block"], UnseenOffsets(stream.columns), stream.schema)
