import hashlib
import random
import time

from pyspark.sql import functions as F

from keyline.llm import fingerprints


def test_edited_texts_and_likeness(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "STRETCH", 20)
    rng = random.Random(4)
    texts = {i * i - 50: " ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(60, 200))) for i in range(90)}
    texts |= {9000: None, 9001: "", 9002: "短い文章です" * 40, 9003: "x" * 500, 9004: "one two"}
    texts[9005] = texts[9006] = texts[-50]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, fingerprint int")
    found = {r.doc_id: r for r in fingerprints.compare_edited(docs).collect()}
    order = sorted(texts)
    for i, behind in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[behind] or ""
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].n_chars == len(text)
        if 0 <= i < 7000:
            assert 0.1 < found[i].near_edited < 0.6 and found[i].near_next < 0.05
    assert found[9005].fingerprint == found[9006].fingerprint == found[-50].fingerprint
    assert found[9005].near_next == found[9006].near_next == found[9000].near_next == 1
    assert fingerprints.compare_edited(docs.limit(0)).count() == 0


def test_long_texts_match_in_a_short_passage(spark):
    rng = random.Random(6)
    passage = [f"p{k}" for k in range(60)]
    texts = [" ".join([f"{side}{rng.randrange(10**6)}" for _ in range(9000)] + passage + [f"{side}{k}" for k in range(500 * side)]) for side in (1, 2)]
    found = fingerprints.compare_edited(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(0 < r.near_next < 0.02 for r in found)
    places = [{h: int(at) for at, h in (x.split(":") for x in r.fingerprint.split(","))} for r in found]
    common = places[0].keys() & places[1].keys()
    assert len(common) > 10 and all(9000 <= places[0][h] == places[1][h] <= 9055 for h in common)


def test_anchors_are_the_runs_whose_least_word_stands_at_an_edge(spark):
    rng = random.Random(9)
    words = [f"w{rng.randrange(50)}" for _ in range(400)]
    hashes = [r[0] for r in spark.createDataFrame([(k, w) for k, w in enumerate(words)], "k int, w string").orderBy("k").selectExpr("xxhash64(w)").collect()]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    found = [int(x.split(":")[0]) for x in fingerprints.compare_edited(docs).first().fingerprint.split(",")]
    runs = [hashes[i : i + 5] for i in range(396)]
    assert found == [i for i, run in enumerate(runs) if min(run) in (run[0], run[4])]


def test_time_grows_with_the_length_of_a_text_not_its_square(spark):
    def seconds(words: int) -> float:
        docs = spark.range(1).select(F.col("id").alias("doc_id"), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(words)), lambda i: i.cast("string")), " ").alias("text"))
        begun = time.monotonic()
        assert fingerprints.compare_edited(docs).first().near_next == 1
        return time.monotonic() - begun

    seconds(1_000)  # compiles the plan
    assert seconds(150_000) < 20
