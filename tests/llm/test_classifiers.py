import random

from keyline.llm import line_quality, toxicity

# Made-up words: "grobnik" and its forms stand for abuse in these tests.
PLAIN = [f"{a}{b}" for a in ("har", "vel", "mor", "tin", "sol", "ber") for b in ("est", "and", "ing", "or", "um", "ath", "en")]


def plain(rng, n):
    return " ".join(rng.choices(PLAIN, k=n))


def test_toxicity_is_learnt_from_confirmed_and_unlabelled_texts(spark):
    rng, rows, labels = random.Random(1), [], []
    for i in range(600):
        toxic = i % 5 == 0
        rows.append((i, f"{plain(rng, 20)} {'Grobnik' + rng.choice(['', 'en', 'ar']) + '! ' if toxic else ''}{plain(rng, 20)}", 0.5))
        labels.append((i, int(toxic)))
    rows += [(900, None, 0.1), (901, "", 0.1), (None, "grobniken", 0.1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn(docs.where("doc_id % 2 = 0"), known.where("doc_id % 2 = 0"))
    found = {r.doc_id: r.predicted for r in toxicity.score_documents(docs, model).collect()}
    test = [i for i in range(600) if i % 2]
    assert sum(found[i] == (i % 5 == 0) for i in test) > 0.97 * len(test)
    assert found[900] == found[901] == 0 and found[None] == 1
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() < 520
    assert toxicity.score_documents(docs.limit(0), toxicity.learn(docs.limit(0), known.limit(0))).count() == 0


def test_quality_is_learnt_from_lines(spark):
    rng, rows, labels = random.Random(2), [], []
    for i in range(400):
        good = i % 4 != 0
        lines = [plain(rng, 12).capitalize() + "." for _ in range(4)]
        if not good:
            lines[1:3] = [" | ".join(rng.choices(PLAIN, k=30)), "BUY!! " * 30]
        rows.append((i, "\n".join(lines)))
        labels.append((i, int(good)))
    rows += [(900, None), (901, ""), (902, "\n" * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    model = line_quality.learn(docs, known.where("doc_id % 2 = 0 OR doc_id % 3 = 0"))
    found = {r.doc_id: r for r in line_quality.score_documents(docs, model).collect()}
    test = [i for i in range(400) if i % 2 and i % 3]
    assert sum(found[i].predicted == (i % 4 != 0) for i in test) > 0.97 * len(test)
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == 403
    assert line_quality.drop_bad(docs, model).columns == docs.columns
    assert line_quality.learn(docs, known.limit(0)) is None
