import datetime
import random

from keyline.plans import streams
from keyline.session import run_folder
from log_records import T0, envelope_rows, write_log

HOUR = 3_600_000


def silences(records, hours):
    """Walk each key's times in order."""
    times, now = {}, max(r[4] for r in records)
    for r in records:
        if r[2] is not None:
            times.setdefault(r[2], set()).add(r[4])
    found = set()
    for key, seen in times.items():
        ordered = [*sorted(seen), None]
        for t, then in zip(ordered, ordered[1:]):
            if (then is None or then - t > hours * HOUR) and now > t + hours * HOUR:
                found.add((key, t, then))
    return found


def millis(t):
    return None if t is None else round((t.astimezone(datetime.timezone.utc) - T0).total_seconds() * 1000)


def test_alerts_are_corrected_by_late_records_and_survive_restarts(spark, folder):
    rng = random.Random(12)
    recs = [(0, i, rng.choice(["a", "b", "c", "d", None]), None, rng.randrange(i, i + 90) * HOUR) for i in range(150)]
    recs += [(1, 0, "edge", None, 0), (1, 1, "edge", None, 5 * HOUR), (1, 2, "edge", None, 10 * HOUR + 1)]
    write_log(spark, folder, "count_log", envelope_rows(recs, "counts-json"), files=4)
    run = run_folder(spark, "test_silences")
    for files in ("part-0000[01]*", "*.parquet", "*.parquet"):
        got = streams.silent_key_alerts(spark, f"{folder}/count_log.parquet", 5, glob=files, max_files=1, run=run)
    rows = {(r.key, millis(r.last_seen), millis(r.resumed_at)) for r in got.collect()}
    assert rows == silences(recs, 5) and got.count() == len(rows)
    assert ("edge", 5 * HOUR, 10 * HOUR + 1) in rows and ("edge", 0, 5 * HOUR) not in rows
    raised, withdrawn = (spark.read.parquet(f"{run}/{x}").drop("batch_id") for x in ("raised", "withdrawn"))
    assert withdrawn.count() > 0
    assert raised.exceptAll(withdrawn).exceptAll(got).count() == 0 == got.exceptAll(raised).count()
