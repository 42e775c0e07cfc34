import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from keyline.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_lies_in_one_piece_of_full_sequences(spark):
    # Made-up texts: short, empty, null, repeated, and one longer than several windows.
    rows = [(i, f"grain harvest report {i} " * (i % 40), 0) for i in range(300)]
    rows += [(500, None, 1), (501, "", 1), (7, rows[7][1], 0), (502, "tide table " * 9000, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = packing.pack(docs, PATH).toPandas()
    library = Tokenizer.from_file(PATH)
    for doc_id, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = found[found.doc_id == doc_id].sort_values("start")
        assert pieces.length.sum() == len(ids) * (2 if doc_id == 7 else 1)
        assert (pieces.doc_tokens == len(ids)).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        total = int(own.length.sum())
        assert total & (total - 1) == 0 and total <= packing.WINDOW
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
    assert packing.pack(docs.limit(0), PATH).count() == 0


def test_a_window_takes_the_seeds_nearest_neighbours():
    # Three subjects of ten documents each, in mixed order; a window holds four documents.
    rng = np.random.default_rng(2)
    docs = [rng.integers(100 * (i % 3), 100 * (i % 3) + 60, 16).astype("<u2") for i in range(30)]
    df = np.bincount(np.concatenate([np.unique(d) for d in docs]), minlength=400)
    idf = np.log1p((30 - df + 0.5) / (df + 0.5))
    sequences = list(packing.fill_windows(docs, idf, 16.0, window=64))
    same = [len({d % 3 for d, _, _ in s}) == 1 for s in sequences[:5]]
    assert all(same)
    assert sum(length for s in sequences for _, _, length in s) == 480


def test_windows_take_neighbours_from_the_whole_corpus(spark, monkeypatch):
    # Made-up texts on eight subjects in mixed order; the rarest word of each says nothing about its subject.
    monkeypatch.setattr(packing, "SHARD_TOKENS", 20_000)
    rng = np.random.default_rng(5)
    subjects = ["harbour tide sail anchor", "wheat barley harvest plough", "violin cello sonata tempo", "glacier summit ridge alpine", "oven flour yeast crust", "planet orbit comet lunar", "goalkeeper penalty referee league", "verdict judge appeal lawyer"]
    library = Tokenizer.from_file(PATH)
    rare = [library.decode([library.get_vocab_size() - 1 - k]) for k in range(24)]
    rows = [(i, " ".join(rng.choice(subjects[i % 8].split(), 600)) + " " + rare[i // 8 % 24].strip()) for i in range(320)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), PATH).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found.length.sum() == found.drop_duplicates("doc_id").doc_tokens.sum()
    assert (found.groupby("sequence_id").length.sum() <= packing.WINDOW).all()
    full = found.groupby("sequence_id").filter(lambda own: own.length.sum() == packing.WINDOW)
    assert (full.assign(subject=full.doc_id % 8).groupby("sequence_id").subject.nunique() == 1).mean() > 0.6


def test_windows_are_those_of_scoring_every_document():
    rng = np.random.default_rng(11)
    docs = [rng.integers(0, 300, rng.integers(1, 60)).astype("<u2") for _ in range(500)] + [np.array([7], "<u2")]
    sizes = np.array([len(d) for d in docs])
    tf = np.stack([np.bincount(d, minlength=301) for d in docs])
    df = (tf > 0).sum(axis=0)
    idf = np.log1p((len(docs) - df + 0.5) / (df + 0.5))
    weights = packing.bm25(tf, idf, sizes[:, None], 30.0)
    used = np.zeros(len(docs), int)
    full = [s for s in packing.fill_windows(docs, idf, 30.0, window=256) if sum(length for _, _, length in s) == 256]
    assert len(full) == sizes.sum() // 256
    for sequence in full:
        seed = sequence[0][0]
        assert seed == np.flatnonzero(used < sizes)[0]
        terms = np.argsort(-weights[seed], kind="stable")[: packing.QUERY_TERMS]
        scores = weights[:, terms[weights[seed, terms] > 0]].sum(axis=1)
        for d, start, length in sequence:
            free = used < sizes
            assert start == used[d] and (d == seed or np.isclose(scores[d], scores[free & (np.arange(len(docs)) != seed)].max()))
            used[d] += length


def test_topics_keep_similar_documents_together():
    # Made-up documents of ten subjects, and many copies of one.
    rng = np.random.default_rng(3)
    docs = [rng.integers(100 * (i % 10), 100 * (i % 10) + 80, 200).astype("<u2") for i in range(600)]
    docs += [docs[4]] * 300 + [np.array([2], "<u2")] * 3
    topics = packing.Topics(np.ones(1000), docs)
    leaf, along = topics.place(docs)
    order = np.lexsort((along, leaf))
    subjects = order[order < 600] % 10
    assert (subjects[1:] != subjects[:-1]).sum() < 20
    assert len(set(zip(leaf[600:900], along[600:900]))) == 1 and (leaf[4], along[4]) == (leaf[600], along[600])
    assert packing.Topics(np.ones(1000), []).place([])[0].size == 0
