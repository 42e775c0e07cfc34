"""Helpers for functions that run on Arrow batches of texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that one step of a batch function works on.
SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``limit`` bytes of ``column``.

    A single longer text makes a slice of its own; no text is cut.
    """
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), n]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Byte by byte: A to Z in lower case, and a space for every other ASCII character that is no digit or letter.
_WORD_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _SEPARATORS, b"abcdefghijklmnopqrstuvwxyz" + b" " * len(_SEPARATORS))


def plain_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters and non-ASCII characters, with A to Z in lower case."""
    return (text or b"").translate(_WORD_BYTES).split()


def held_out() -> Column:
    """Whether a document is kept for testing models: a third of all, by a checksum of ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def passes(df: DataFrame, columns: list[str], rows: int) -> Iterator[DataFrame]:
    """Split ``df`` by a hash of ``columns`` into parts of about ``rows`` rows, for queries that go to every task."""
    parts = -(-df.count() // rows)
    for part in range(parts):
        yield df.where(F.pmod(F.xxhash64(*columns), F.lit(parts)) == part)
