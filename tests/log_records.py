"""Envelope records and log tables for tests."""

import datetime
import glob
import os
import time


def _utf8(x):
    return x.encode("utf-8") if isinstance(x, str) else x


T0 = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)


def envelope_rows(records, topic="t", ts_step_ms=1):
    """Envelope tuples from (partition, offset, key, value[, ts_ms]) with text or bytes keys and values."""
    out = []
    for r in records:
        p, o, k, v = r[:4]
        ts = r[4] if len(r) > 4 else o * ts_step_ms
        enc = _utf8
        out.append((enc(k), enc(v), topic, p, o, T0 + datetime.timedelta(milliseconds=ts), 0))
    return out


def write_log(spark, folder, name, rows, files=1):
    """Write envelope rows as ``<folder>/<name>.parquet`` (``files`` > 1 writes a folder of files)."""
    from keyline.sources.envelope import ENVELOPE

    df = spark.createDataFrame(rows, ENVELOPE)
    path = f"{folder}/{name}.parquet"
    if files == 1:
        df.coalesce(1).write.parquet(path)
    else:
        df.repartitionByRange(files, "offset").sortWithinPartitions("offset").write.parquet(path)
        # Files arrive in offset order, as segments of a log do: give them rising times.
        parts = sorted(glob.glob(f"{path}/part-*.parquet"))
        base = time.time() - 1000
        for i, f in enumerate(parts):
            os.utime(f, (base + 10 * i, base + 10 * i))
    return path
