import datetime
import random

from pyspark.sql import functions as F

from keyline.operators import ordered_fold, timeline
from keyline.plans import histories

DAY = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)


def moment(us):
    return DAY + datetime.timedelta(microseconds=us)


def stamp(t):
    return None if t is None else round((t.astimezone(datetime.timezone.utc) - DAY).total_seconds() * 1e6)


def visits(views, gap):
    """Sessions by walking each user's views in order."""
    found, users = set(), {}
    for at, user, page in sorted({v for v in views if None not in v[:2]}, key=lambda v: v[0]):
        users.setdefault(user, []).append((at, page))
    for user, seen in users.items():
        runs = [[seen[0]]]
        for v in seen[1:]:
            if v[0] - runs[-1][-1][0] > gap:
                runs.append([])
            runs[-1].append(v)
        found |= {(user, r[0][0], r[-1][0], len(r), len({p for _, p in r} - {None})) for r in runs}
    return found


def test_sessions_of_busy_and_quiet_users(spark):
    rng = random.Random(1)
    views = [(rng.randrange(40_000), "hub", rng.choice("abc")) for _ in range(900)] + [(rng.randrange(40_000), f"u{rng.randrange(40)}", "") for _ in range(300)]
    views += [(100, "edge", "a"), (130, "edge", None), (160, "edge", "a"), (191, "edge", "a"), (None, "hub", "a"), (5, None, "a"), (100, "edge", "a")]
    df = spark.createDataFrame(views, "at long, who string, page string").repartition(4)
    for busy in (50, 10_000):
        rows = timeline.sessions(df, "who", "at", "page", 30, busy).collect()
        assert {tuple(r) for r in rows} == visits(views, 30) and len(rows) == len(visits(views, 30))
    edge = [tuple(r)[1:] for r in rows if r.who == "edge"]
    assert sorted(edge) == [(100, 160, 3, 1), (191, 191, 1, 1)]
    assert timeline.sessions(df.limit(0), "who", "at", "page", 30).count() == 0


def test_history_takes_late_records_and_deletions(spark):
    rows = [("k", 10, 1, "a"), ("k", 30, 2, "c"), ("k", 20, 3, "late"), ("k", 40, 4, None), ("k", 50, 5, ""), ("k", 50, 6, "newer"), ("k", 30, 2, "c"), (None, 1, 7, "x")]
    df = spark.createDataFrame([(k, moment(t), o, v) for k, t, o, v in rows], "key string, at timestamp, offset long, value string")
    for busy in (1, 100):
        spans = {(stamp(r["at"]), r.value, stamp(r.valid_to)) for r in timeline.history(df, "key", "at", "offset", busy).collect()}
        assert spans == {(10, "a", 20), (20, "late", 30), (30, "c", 40), (40, None, 50), (50, "newer", None)}


def test_spans_of_a_busy_key_never_overlap(spark):
    rng = random.Random(3)
    rows = [("hot" if i % 3 else f"k{i % 40}", moment(rng.randrange(-500, 500)), i, "v") for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, at timestamp, offset long, value string")
    spans = {}
    for r in timeline.history(df, "key", "at", "offset", 100).collect():
        spans.setdefault(r.key, []).append((stamp(r["at"]), stamp(r.valid_to)))
    assert sum(map(len, spans.values())) == len({(k, t) for k, t, _, _ in rows})
    for key in spans.values():
        key.sort()
        assert [end for _, end in key] == [start for start, _ in key[1:]] + [None]


def test_newest_fact_of_the_moment(spark):
    rng = random.Random(7)
    facts = [(rng.choice("abc") if i % 2 else "busy", moment(rng.randrange(3000)), f"t{i % 50}", i % 50) for i in range(900)]
    rows = [(i, rng.choice(["a", "b", "busy", "none", None]), moment(rng.randrange(3000))) for i in range(700)]
    known = spark.createDataFrame(facts + facts[:40] + [("a", None, "z", 1), (None, moment(0), "z", 1)], "who string, day timestamp, id string, score long")
    asked = spark.createDataFrame(rows, "n long, who string, read_at timestamp").repartition(3)
    want = set()
    for n, who, at in rows:
        fit = [(day, name, score) for key, day, name, score in facts if key == who and day <= at]
        want.add((n, who, stamp(at), *(max(fit)[1:] if fit else (None, None))))
    for busy in (60, 10_000):
        got = timeline.enrich_as_of(asked, known, "who", "read_at", "day", ["id", "score"], ["id"], busy).collect()
        assert len(got) == len(rows)
        assert {(r.n, r.who, stamp(r.read_at), r.id, r.score) for r in got} == want
    assert timeline.enrich_as_of(asked, known.limit(0), "who", "read_at", "day", ["id"], ["id"]).where("id IS NULL").count() == len(rows)


def fold(values, reducer):
    total = values[0]
    for v in values[1:]:
        total = reducer(total, v)
    return total


def test_fold_in_arrival_order(spark):
    rng = random.Random(9)
    values = {k: [rng.randrange(-50, 50) for _ in range(n)] for k, n in (("hot", 3000), ("b", 7), ("", 1), ("neg", 2))}
    values["neg"] = [-9, 4]
    rows = [(k, i % 1, i * 3, v) for k, vs in values.items() for i, v in enumerate(vs)] + [(None, 0, 1, 5), ("b", 0, 1, None)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, partition int, offset long, value long").repartition(6)
    reducers = [ordered_fold.BALANCE, lambda a, v: 3 * a % 1001 - v, lambda a, v: a + v, lambda a, v: v]
    for reducer in reducers:
        for busy in (100, 1 << 20):
            got = {r.key: (r.value, r.records) for r in ordered_fold.fold_in_order(df, reducer, "key", "value", ["partition", "offset"], busy).collect()}
            assert got == {k: (fold(vs, reducer), len(vs)) for k, vs in values.items()}
    assert ordered_fold.fold_in_order(df.where(F.lit(False)), max, "key", "value", ["offset"]).count() == 0


def test_fold_beyond_64_bits_fails(spark):
    import pytest

    df = spark.createDataFrame([("a", 1, 2**62), ("a", 2, 2**62)], "key string, offset long, value long")
    with pytest.raises(Exception, match="(?i)too large|overflow|out of bounds"):
        ordered_fold.fold_in_order(df, lambda a, v: a + v, "key", "value", ["offset"]).collect()


def test_medians_are_worked_out_once_a_reading(spark, folder):
    rows = spark.range(200).selectExpr("id AS reading_id", "'m' AS member", "IF(id = 150, 1000, id % 7) AS count", "timestamp_micros(id) AS read_at")
    rows.write.parquet(f"{folder}/count_readings.parquet")
    found = histories.reading_anomalies(spark, folder)
    assert [(r["reading_id"], r["count"]) for r in found.collect()] == [(150, 1000)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(") + plan.count("array_sort(") == 2
