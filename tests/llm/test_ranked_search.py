import math
import random
import re
from collections import Counter

from keyline.llm import ranked_search

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_documents(docs, items, k):
    """Every document scored for every item, in plain Python."""
    counts = {d: Counter(split(t)) for d, t in docs if split(t)}
    total = sum(sum(c.values()) for c in counts.values())
    found = set()
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 50 + 50 * sum(c.values()) * len(counts) // total
            score = 0
            for t in set(split(text)):
                df = sum(t in other for other in counts.values())
                score += math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
            if score:
                scores.append((-score, doc))
        found |= {(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:k])}
    return found


def test_same_ranks_as_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES", 12)
    monkeypatch.setattr(ranked_search, "LEAF", 4)
    monkeypatch.setattr(ranked_search, "BRANCH", 3)
    rng = random.Random(5)
    word = lambda: f"W{int(rng.paretovariate(0.6)) % 300}"
    docs = [(i, " ".join(word() for _ in range(rng.randrange(1, 60)))) for i in range(400)]
    docs += [(400 + i, docs[3][1]) for i in range(30)]
    docs += [(500, None), (501, ""), (502, "!?"), (503, "Été w5_W5 日本"), (504, "w7 " * 30000)]
    items = [(i, " ".join(word() for _ in range(rng.randrange(1, 12)))) for i in range(30)]
    items += [(90, None), (91, "... "), (92, "été 日本"), (93, "nowhere"), (94, docs[3][1])]
    table = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, score string").repartition(5)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    for k in (3, 50):
        rows = ranked_search.rank(table, asked, k).collect()
        assert {tuple(r) for r in rows} == best_documents(docs, items, k)
        assert len(rows) == len(set(rows))
    assert ranked_search.rank(table.limit(0), asked).count() == 0
    assert ranked_search.rank(table, asked.limit(0)).count() == 0


def test_far_pairs_are_not_scored():
    import numpy as np

    n = 4000
    words = np.arange(n) // 40
    weights = np.zeros((100, 100))
    weights[np.arange(100), np.arange(100)] = 5
    top = ranked_search.Top(100, 10)
    scored = ranked_search.search_block(np.arange(n), np.arange(n + 1), words, np.full(n, 7), weights, top)
    assert (top.scores == 35).all()
    assert scored < 100 * n / ranked_search.LEAF / 10
