import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from keyline.llm import bpe

# Made-up texts: spacing, contractions, case rules, scripts, special tokens and long unbroken words.
TEXTS = [
    "", "a", " a", "a  b", "a   b", " ", "  ", "a ", "a\n b", "a \nb", "a\n  b", "a\n ", "it's 'S I'LL 1234 ½", "Été été, ́x",
    "ΑΣ ΑΣ. İI", "日本語 テスト", "a\x1cb\x1d c\x85d e", "x<|endoftext|>y <|endoftext|>", "<|startoftext|>", "\x00\x00a b", "a \x00\x00b",
    "\U0001f600\U0001f600 z", "x" * 1000 + "the" * 400 + " end", "don''t  \t\r\n  q",
]
MARKS = ["a", "b", " ", "\n", "\t", "'s", "'", "1", "é", "é", " ", "<|endoftext|>", ".", "!!", "Σ", "日", "  ", "ß"]


def ids_of(encoder, texts):
    codes, ends, ids, id_ends = encoder.encode(pa.array(texts))
    flat, cuts = bpe.gather(ids, id_ends, codes)
    cuts = np.concatenate([[0], cuts])[np.concatenate([[0], ends])]
    return [flat[a:b].tolist() for a, b in zip(cuts, cuts[1:])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizers_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choices(MARKS, k=rng.randint(1, 25))) for _ in range(3000)]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert ids_of(bpe.Encoder(bpe.load_vocabulary(path)), texts) == expected


def test_documents_are_encoded_and_decoded(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(90, None, None), (None, "a", "x"), (1, "a", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    library = Tokenizer.from_file(path)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    found = [tuple(r) for r in bpe.encode_documents(docs, path).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert bpe.encode_documents(docs.limit(0), path).count() == 0
