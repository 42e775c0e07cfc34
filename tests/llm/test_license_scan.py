import math
import random

from keyline.llm import license_scan
from keyline.llm.batches import plain_words

NOTICES = {"Released under the Foo License": "foo", "you may copy and you may share this work if you keep this notice": "share", "bar": "bar"}
PHRASES = {"all rights reserved": "reserved", "no no": "no"}


def every_block(text):
    """Places found by comparing every block of words with every template."""
    words, found = plain_words((text or "").encode()), set()
    for notice, label in NOTICES.items():
        template = plain_words(notice.encode())
        wanted = set(template)
        blocks = []
        for start in range(max(len(words) - len(template), 0) + 1):
            block = words[start : start + len(template)]
            common = len(wanted & set(block))
            if common >= math.ceil(0.8 * len(wanted)):
                if blocks and start < blocks[-1][1]:
                    blocks[-1] = (blocks[-1][0], start + len(block), max(common, blocks[-1][2]))
                else:
                    blocks.append((start, start + len(block), common))
        found |= {(label, False, a, b, c / len(wanted)) for a, b, c in blocks}
    for phrase, label in PHRASES.items():
        template = plain_words(phrase.encode())
        found |= {(label, True, i, i + len(template), 1.0) for i in range(len(words)) if words[i : i + len(template)] == template}
    return found


def test_same_places_as_comparing_every_block(spark):
    rng = random.Random(2)
    known = sorted({w.decode() for t in [*NOTICES, *PHRASES] for w in plain_words(t.encode())})
    texts = [" ".join(rng.choice(known + ["x", "Y", "ü"] * rng.randrange(1, 9)) for _ in range(rng.randrange(80))) for _ in range(300)]
    texts += [None, "", "...", "ALL\nrights,reserved", "no no no no", "foo license released", "Released under\tthe FOO-License! " * 3, "bar", "a " * 200_000 + "all rights reserved"]
    texts += [f"{'z ' * i}you may copy, you may share this work if you keep it" for i in range(5)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "bar", "x")], "doc_id long, text string, places string")
    found = {r.doc_id: r for r in license_scan.scan(docs, NOTICES, PHRASES).collect()}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        assert found[i].n_words == len(plain_words((text or "").encode()))
        assert sorted(tuple(p) for p in found[i].places) == sorted(every_block(text)), text
    assert sum(len(r.places) for r in found.values()) > 100
    assert license_scan.scan(docs.limit(0)).count() == 0


def test_labels_of_documents(spark, folder):
    texts = {1: "All rights reserved. Licensed under the Apache License, Version 2.0.", 2: "plain text", 3: None, 4: "released under an MIT license"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    rows = {r.doc_id: r for r in license_scan.license_labels(spark, folder).collect()}
    assert (rows[1].base_labels, rows[1].labels, rows[1].n_base, rows[1].first_word, rows[1].score) == ("reserved", "apache-2.0,reserved", 1, 0, 1.0)
    assert (rows[2].labels, rows[2].score, rows[2].first_word) == ("", 0.0, None)
    assert (rows[3].n_words, rows[3].labels) == (0, "")
    assert (rows[4].base_labels, rows[4].labels, rows[4].score) == ("", "mit", 0.8)
