import random

from keyline.operators import prefix


def _rows(n=300, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", ""])
        rows.append((key, rnd.randint(0, 2), i * 3 + rnd.randint(0, 2), rnd.randint(-50, 50)))
    return rows


def _brute(rows, keyed):
    out = {}
    acc = {}
    for key, part, off, v in sorted(rows, key=lambda r: (r[1], r[2])):
        k = key if keyed else None
        acc[k] = acc.get(k, 0) + v
        out[(part, off)] = acc[k]
    return out


def test_running_sum_matches_sequential(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, partition int, offset bigint, v bigint")
    for width in (4, 64, 1 << 20):
        per_key = prefix.running(df, "v", "s", ["key"], ["partition", "offset"], "offset", "sum", True, width)
        assert {(r.partition, r.offset): r.s for r in per_key.collect()} == _brute(rows, True)
        overall = prefix.running(df, "v", "s", [], ["partition", "offset"], "offset", "sum", True, width)
        assert {(r.partition, r.offset): r.s for r in overall.collect()} == _brute(rows, False)


def test_running_sum_from_bucket_bases_shuffles_rows_once(spark):
    """The same sums, null keys and values included, without a join or a second window over the rows."""
    rows = _rows() + [(None, 1, 2000 + i, 5) for i in range(9)] + [("a", None, 3000 + i, 7) for i in range(9)] + [("b", 2, -20, None), ("new", 2, 4000, None)]
    df = spark.createDataFrame(rows, "key string, partition int, offset bigint, v bigint").persist()
    earlier = spark.createDataFrame([("hot", 1000), ("gone", 3)], "key string, total bigint")
    order = ["partition", "offset"]
    for width in (4, 64, 1 << 20):
        for keys, start in ((["key"], earlier), (["key"], None), ([], None)):
            bases = prefix.bucket_bases(df, "v", keys, order, "offset", width, start)
            want = {tuple(r[:4]): r.s + (1000 if start and r.key == "hot" else 0) for r in prefix.running(df, "v", "s", keys, order, "offset", width=width).collect()}
            out = prefix.running(df, "v", "s", keys, order, "offset", width=width, bases=bases)
            got = out.collect()
            assert {tuple(r[:4]): r.s for r in got} == want and len(got) == len(rows)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Window [") == 2
    df.unpersist()


def test_only_the_running_sum_has_to_fit_64_bits(spark):
    most = (1 << 63) - 1
    df = spark.createDataFrame([("a", 0, i, most if i % 2 == 0 else -most) for i in range(40)], "key string, partition int, offset bigint, v bigint").repartition(8, "v", "offset")
    bases = prefix.bucket_bases(df, "v", ["key"], ["partition", "offset"], "offset", 16)
    out = prefix.running(df, "v", "s", ["key"], ["partition", "offset"], "offset", width=16, bases=bases)
    assert {r.offset: r.s for r in out.collect()} == {i: most if i % 2 == 0 else 0 for i in range(40)}


def test_running_max_strictly_before(spark):
    rows = _rows(200, 9)
    df = spark.createDataFrame(rows, "key string, partition int, offset bigint, v bigint")
    out = prefix.running(df, "v", "m", ["partition"], ["offset"], "offset", "max", True, 5, before_out="b")
    got = {(r.partition, r.offset): (r.m, r.b) for r in out.collect()}
    for part in range(3):
        seen = None
        for _, p, off, v in sorted((r for r in rows if r[1] == part), key=lambda r: r[2]):
            assert got[(p, off)] == (v if seen is None else max(seen, v), seen)
            seen = v if seen is None else max(seen, v)


def test_running_count_numbers_rows(spark):
    rows = _rows(150, 11)
    df = spark.createDataFrame(rows, "key string, partition int, offset bigint, v bigint")
    out = prefix.running_count(df, "n", ["key"], ["partition", "offset"], "offset", 7)
    got = {(r.partition, r.offset): r.n for r in out.collect()}
    counts = {}
    for key, p, off, _ in sorted(rows, key=lambda r: (r[1], r[2])):
        counts[key] = counts.get(key, 0) + 1
        assert got[(p, off)] == counts[key]


def test_floor_div_negative(spark):
    df = spark.createDataFrame([(-1,), (-1000,), (-1001,), (999,), (1000,)], "x bigint")
    got = [r.q for r in df.select(prefix.floor_div(df.x, 1000).alias("q")).collect()]
    assert got == [-1, -1, -2, 0, 1]
