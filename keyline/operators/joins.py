"""Joining a large table to a small one without guessing the small side's size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every task.
BROADCAST_ROWS = 1_000_000


def sized_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint if it really has at most ``max_rows`` rows.

    The size is measured (a bounded ``limit`` count), not assumed; a larger
    side is returned unhinted and joins by shuffle.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small
