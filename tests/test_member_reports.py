"""Jobs that judge, convert and keep tables of members' records."""

import hashlib
import hmac
import random
import statistics

from keyline.operators import avro_records, timeline
from keyline.plans import avro_jobs, counts, logs


def test_values_before_of_busy_and_quiet_keys(spark):
    rng = random.Random(4)
    rows = [("hot" if i % 4 else f"k{i % 12}", rng.randrange(-300, 300), i, rng.randrange(99)) for i in range(1200)]
    df = spark.createDataFrame(rows, "who string, at long, id long, v long").repartition(5)
    want, seen = {}, {}
    for who, at, i, v in sorted(rows, key=lambda r: r[1:3]):
        want[i] = seen.setdefault(who, [])[-7:]
        seen[who].append(v)
    for busy in (5, 60, 1 << 20):
        got = timeline.values_before(df, "v", "before", "who", "at", ["at", "id"], 7, busy).collect()
        assert {r.id: r.before for r in got} == want and len(got) == len(rows)


def test_median(spark):
    lists = [[5], [1, 9], [3, 1, 2], [4, 1, 3, 2]]
    rows = spark.createDataFrame([(x,) for x in lists], "x array<long>").withColumn("m", timeline.median("x"))
    assert {tuple(r.x): r.m for r in rows.collect()} == {tuple(x): statistics.median(x) for x in lists}


def test_synced_copy_is_the_compacted_topic(spark, data_dir, folder):
    source = f"{data_dir}/odd"
    changes = logs.keyed_table_sync(spark, source, path=folder)
    assert {r.change for r in changes.select("change").distinct().collect()} == {"insert", "update", "delete"}
    for _ in range(2):
        copy = spark.read.parquet(f"{folder}/table/{logs.stored_version(spark, folder)}")
        want = counts.compacted_topic_view(spark, source).select("key", "value")
        assert {(bytes(r.key), bytes(r.value)) for r in copy.collect()} == {(bytes(r.key), bytes(r.value)) for r in want.collect()}
        assert logs.keyed_table_sync(spark, source, path=folder).count() == 0


def test_converted_topic_decodes_to_the_same_counts(spark, data_dir, folder):
    source = f"{data_dir}/odd"
    converted = avro_jobs.json_topic_to_avro(spark, source, path=folder)
    reg = avro_jobs.registry(spark, source)
    back = avro_records.decode(converted.where("value IS NOT NULL"), reg, reg[1])
    assert back.where("error IS NOT NULL").count() == 0
    want = counts.json_ingest(spark, source)
    assert {(r.partition, r.offset, r["count"]) for r in back.collect()} == {(r.partition, r.offset, r["count"]) for r in want.where("status = 'ok' AND count IS NOT NULL").collect()}
    assert converted.where("value IS NULL").count() == want.where("status = 'empty'").count()
    aside = spark.read.parquet(f"{folder}/quarantine")
    assert converted.count() + aside.count() == want.count()
    assert aside.where("reason = 'null_count'").count() == want.where("status = 'ok' AND count IS NULL").count()


def test_measures_go_by_each_members_newest_record(spark, data_dir):
    source = f"{data_dir}/odd"
    newest = {}
    for r in avro_jobs.adherence_mixed_ingest(spark, source).collect():
        known = ((r.date_of_extract, r.partition, r.offset), r.adherent_benefit_flag, r.pdc_rate)
        newest[r.measure_code, r.member_id] = max(known, newest.get((r.measure_code, r.member_id), known))
    report = avro_jobs.adherence_measure_report(spark, source).collect()
    assert len(report) == len({m for m, _ in newest})
    for r in report:
        own = [v for (measure, _), v in newest.items() if measure == r.measure_code]
        assert (r.members, r.adherent) == (len(own), sum(flag for _, flag, _ in own))
        assert abs(r.mean_pdc_rate - statistics.fmean(rate for _, _, rate in own)) < 1e-9
        assert r.adherent_rate == r.adherent / r.members


def test_pseudonyms_hide_members_and_still_join(spark, data_dir, folder):
    source = f"{data_dir}/odd"
    secret = "made up for the test"
    hide = lambda handle: hmac.new(secret.encode(), handle, hashlib.sha256).hexdigest()
    released = avro_jobs.topic_pseudonymize(spark, source, secret, folder)
    place = lambda r: (r.topic, r.partition, r.offset)
    before = {place(r): r for name in ("count_log", "avro_log") for r in spark.read.parquet(f"{source}/{name}.parquet").collect()}
    rows = {place(r): r for r in released.collect()}
    aside = {place(r): r for r in spark.read.parquet(f"{folder}/quarantine").collect()}
    assert rows.keys() | aside.keys() == before.keys() and not rows.keys() & aside.keys()
    assert len(rows) == released.count() and {r.topic for r in aside.values()} == {"adherence-in"}
    for at, r in rows.items():
        old = before[at]
        assert (None if r.key is None else r.key.decode()) == (None if old.key is None else hide(bytes(old.key)))
        if r.topic != "adherence-in" or old.value is None or old.value[:5] != b"\0\0\0\0\2":
            assert r.value == old.value
    reg = avro_jobs.registry(spark, source)
    decoded = lambda df: {place(r): r.asDict() for r in avro_records.decode(df.select("topic", "partition", "offset", "value").where("topic = 'adherence-in'"), reg, reg[2], "registry_id", {2}).where("error IS NULL").collect()}
    was, now = decoded(spark.read.parquet(f"{source}/avro_log.parquet")), decoded(released)
    assert was.keys() == now.keys() and len(was) > 50
    for at, r in was.items():
        assert now[at] | {"value": None} == r | {"value": None, "memberId": hide(r["memberId"].encode())}
