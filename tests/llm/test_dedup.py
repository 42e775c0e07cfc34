import random
import re

import numpy as np
import pytest

from keyline.llm import exact_dedup, near_dedup


def test_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 48, 500)
    parts = [exact_dedup.merge(rng.choice(keys, 400), np.ones(400, np.int64)) for _ in range(3)]
    whole = 1 << exact_dedup.QUOTIENT_BITS
    for k, c in parts:
        back = exact_dedup.from_filter(exact_dedup.to_filter(k, c, 0, whole), 0, whole)
        assert (back[0] == k).all() and (back[1] == c).all()
    merged = exact_dedup.merge(*(np.concatenate(x) for x in zip(*parts)))
    assert merged[1].sum() == 1200 and (np.diff(merged[0]) > 0).all()


def test_exact_copies(spark):
    # Made-up rows: copies that differ in white space, nulls, a repeated row, a row without id, a clashing column.
    rows = [(5, "a  b\n", 1), (3, "a b ", 1), (9, "a\tb ", 1), (4, "A b ", 1), (7, None, 1), (6, "", 1), (8, "solo", 1), (8, "solo", 1), (None, "alone", 1), (None, "a b ", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    found = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_dedup.find_copies(docs).collect())
    assert found == [(0, 0, 1, True), (0, 3, 4, False), (3, 3, 4, True), (4, 4, 1, True), (5, 3, 4, False), (6, 6, 2, True), (7, 6, 2, False), (8, 8, 2, True), (8, 8, 2, True), (9, 3, 4, False)]
    left = exact_dedup.drop_copies(docs.where("doc_id IS NOT NULL"))
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [3, 4, 6, 8]
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


def test_only_the_copies_are_dropped(spark):
    # Made-up rows: copies and unique texts without an id, and an id that stands on a copy and on a unique text.
    rows = [(3, "a b"), (None, "a  b"), (None, "alone"), (None, "pair x"), (None, "pair  x"), (9, "a b"), (9, "unique"), (8, "solo"), (8, "solo"), (None, None)]
    left = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, " ".join((r.text or "").split())) for r in left) == [(0, ""), (0, "alone"), (0, "pair x"), (3, "a b"), (8, "solo"), (9, "unique")]


def test_copies_equal_grouping_by_text(spark):
    # Made-up rows over few texts, with a long one and columns whose names the operator uses itself.
    rng = random.Random(8)
    texts = [None, "", " ", "a b", "a\tb", "a  b ", "long text " * 30_000, *(f"unique {k}" for k in range(40))]
    rows = [(i, rng.choice(texts), 1, "x", 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _sha int, _id string, doc int")
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {i: (min(own), len(own)) for own in groups.values() for i in own}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.find_copies(docs).collect()} == want
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(min(own) for own in groups.values())


def brute_force(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in root):
            break
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 4])
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    # Chains of edits around a few base texts; small blocks force the path for large clusters.
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = random.Random(3)
    rows = [(200, None), (201, ""), (202, "one"), (203, "One"), (204, "one two")]
    for base in range(3):
        words = [f"w{rng.randrange(400)}" for _ in range(120)]
        for k in range(14):
            words = list(words)
            words[rng.randrange(120)] = f"x{rng.randrange(999)}"
            rows.append((base * 50 + rng.randrange(2) * 20 + k, " ".join(words)))
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_components(docs, 3, 85).collect()}
    assert found == brute_force(rows, 3, 85)
    assert near_dedup.near_components(docs.limit(0)).count() == 0
