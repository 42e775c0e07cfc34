import random

from pyspark.sql import functions as F

from keyline.llm import hard_negatives


def all_pairs(rows, positives=5, negatives=5, nearest=80):
    """Hard negatives by scoring every row for every anchor, in plain Python."""
    found = set()
    rows = {r for r in rows if None not in r and None not in r[2]}
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, lab) for i, lab, v in rows if i != anchor and len(v) == len(vector) > 0)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and nearest * -score <= 100 * -s[0] <= 100 * -score]
            found |= {(anchor, positive, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(fit[:negatives])}
    return found


def test_same_negatives_as_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PASS_BYTES", 20 * 8 * 20)
    rng = random.Random(8)
    rows = []
    for i in range(700):
        centre = i % 6
        rows.append((i, rng.randrange(4) if i % 9 == 0 else centre % 4, tuple(rng.randrange(-9, 10) + (25 if d % 6 == centre else 5) for d in range(20))))
    rows += [(700 + i, i % 3, rows[10][2]) for i in range(60)]
    rows += [(800, 1, (3,) * 7), (801, 1, (2,) * 7), (810, 2, (3,) * 7), (820, 1, ()), (830, None, rows[0][2]), (840, 1, None), (850, 1, (None,) * 20), (860, 0, (0,) * 20), (None, 0, rows[0][2])]
    table = spark.createDataFrame([(*r, 1) for r in rows + rows[:50]], "id long, label long, vector array<long>, score int").repartition(7)
    mined = hard_negatives.mine(table, F.col("id") % 10 == 0).collect()
    assert len(mined) == len(set(mined)) > 500
    assert {tuple(r) for r in mined} == all_pairs(rows)
    assert hard_negatives.mine(table.limit(0), F.col("id") % 10 == 0).count() == 0
