"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Labels of this kind are one-sided: reviewers confirm toxic texts, and every
other text may be either.  The classifier is therefore learnt by non-negative
positive-unlabelled learning.  Its risk counts the confirmed texts as toxic,
weighted by the share of toxic texts in the corpus, and the unlabelled ones as
clean less what the toxic texts hidden among them would add.  Where that
difference falls below zero the model has begun to fit the labels' gaps, and
the step goes the other way.

The model is linear in the distinct words of a text, by the words and their
beginnings, so that inflected forms share evidence.  Scoring reads each text
once, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.batches import held_out, text_slices
from keyline.session import run_folder

#: Feature slots that words are hashed to.
SLOTS = 1 << 18
#: Beginnings of words that count as features, in characters; 0 is the whole word.
STEMS = (0, 4, 5, 6)
#: Texts to learn from at most, of each kind.
SAMPLE = 12_000
#: Scores from this on are rejected.
THRESHOLD = 0.7
#: A feature is evidence if confirmed texts have it so many standard errors, and times, more often than others.
CERTAINTY, LIFT = 5.0, 3.0
STEPS, RATE, DECAY = 400, 0.05, 1e-5


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(slots, words, texts): hashed features of each distinct word, and which words each text has.

    ``words`` and ``texts`` run in parallel, one entry for each distinct word of a text.
    """
    split = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    coded = split.flatten().dictionary_encode()
    bare = pc.utf8_trim(coded.dictionary, "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’…")
    words = bare.dictionary_encode()
    names = words.dictionary
    slots = np.stack([pd.util.hash_array(np.array((pc.utf8_slice_codeunits(names, 0, n) if n else names).to_pylist(), object), hash_key=f"keyline stem {n:03}", categorize=False) % SLOTS for n in STEMS], 1) if len(names) else np.empty((0, len(STEMS)), np.uint64)
    sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    which = words.indices.to_numpy()[coded.indices.to_numpy()].astype(np.int64)
    pairs = np.unique(np.repeat(np.arange(len(texts)), sizes) * max(len(names), 1) + which)
    return slots.astype(np.int64), pairs % max(len(names), 1), pairs // max(len(names), 1)


def scores(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability that each text is toxic."""
    slots, words, of = features(texts)
    total = np.bincount(of, weights[slots].sum(1)[words], len(texts)) + bias
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk with logistic loss.

    Each text is given as its feature slots.  ``prior`` is the share of toxic
    texts in the corpus.  Without texts of either kind every score is near 0.
    """
    n_pos, n = len(positive), len(positive) + len(unlabelled)
    if not n_pos or not unlabelled or not prior:
        return np.zeros(SLOTS), -30.0
    texts = [*positive, *unlabelled]
    of = np.repeat(np.arange(n), [len(t) for t in texts])
    used, at = np.unique(np.concatenate(texts), return_inverse=True)
    is_pos = np.arange(n) < n_pos
    w, bias = np.zeros(len(used)), float(np.log(prior / (1 - prior)))
    m, v, mb, vb = np.zeros(len(used)), np.zeros(len(used)), 0.0, 0.0
    for step in range(1, STEPS + 1):
        z = np.bincount(of, w[at], n) + bias
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.logaddexp(0, z)
        # Slopes of the losses: p - 1 for "toxic", p for "clean".
        if clean[~is_pos].mean() >= prior * clean[is_pos].mean():
            g = np.where(is_pos, -prior / n_pos, p / (n - n_pos))
        else:
            g = np.where(is_pos, prior * p / n_pos, -p / (n - n_pos))
        gw, gb = np.bincount(at, g[of], len(used)) + DECAY * w, float(g.sum())
        m, v, mb, vb = 0.9 * m + 0.1 * gw, 0.999 * v + 0.001 * gw**2, 0.9 * mb + 0.1 * gb, 0.999 * vb + 0.001 * gb**2
        c1, c2 = 1 - 0.9**step, 1 - 0.999**step
        w -= RATE * (m / c1) / (np.sqrt(v / c2) + 1e-8)
        bias -= RATE * (mb / c1) / (np.sqrt(vb / c2) + 1e-8)
    weights = np.zeros(SLOTS)
    weights[used] = w
    return weights, bias


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Learn from texts that ``labels`` (doc_id, toxic) confirms as toxic, and from reviewed texts of unknown outcome.

    The unlabelled texts are drawn from all that ``labels`` names, whatever it
    says of them, so that the share of toxic texts among them is known: it is
    that of all labels given.  At most ``sample`` texts of each kind are used,
    chosen by a hash of their id.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    first = lambda ids, kind: ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", F.lit(kind).alias("positive"))
    chosen = first(known.where("toxic = 1"), True).unionByName(first(known, False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            slots, words, of = features(pc.fill_null(batch.column("text"), ""))
            ends = np.searchsorted(of, np.arange(batch.num_rows), side="right")
            own = [np.unique(slots[words[a:b]]) for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([batch.column("positive"), pa.array(own, pa.list_(pa.int32()))], ["positive", "slots"])

    folder = f"{run_folder(spark, 'toxicity')}/sample"
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("positive", "text").mapInArrow(run, "positive boolean, slots array<int>").write.parquet(folder)
    texts = spark.read.parquet(folder)
    n = dict(texts.groupBy("positive").count().collect())
    toxic, others = F.col("toxic") / max(n.get(True, 0), 1), F.greatest("others", F.lit(1)) / max(n.get(False, 0), 1)
    evidence = (
        texts.select("positive", F.explode("slots").alias("slot")).groupBy("slot")
        .agg(F.count_if("positive").alias("toxic"), F.count_if(~F.col("positive")).alias("others"))
        .where((toxic > LIFT * others) & (toxic - others > CERTAINTY * F.sqrt(others / max(n.get(True, 0), 1))))
        .toPandas()["slot"].to_numpy()
    )
    telling = np.zeros(SLOTS, bool)
    telling[evidence] = True

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [s[telling[s]] for s in map(np.asarray, batch.column("slots").to_numpy(zero_copy_only=False))] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column("positive"), pa.array(own, pa.list_(pa.int32()))], ["positive", "slots"])

    rows = texts.mapInArrow(keep, "positive boolean, slots array<int>").collect()
    kinds = [[np.array(r.slots, np.int64) for r in rows if r.positive == k] for k in (True, False)]
    return fit(*kinds, float(prior))


def score_documents(docs: DataFrame, model: tuple[np.ndarray, float], threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from ``threshold`` on) to each document's id.

    Null and empty texts hold no evidence and score low; repeated rows score
    alike; columns other than ``doc_id`` and ``text`` are dropped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            score = scores(pc.fill_null(batch.column("text"), ""), *model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: tuple[np.ndarray, float], threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose texts score below ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield batch.filter(pa.array(scores(pc.fill_null(batch.column("text"), ""), *model) < threshold))

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole ``documents`` table, learning from the part of ``labels`` that is not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn(docs.where(~held_out()), labels.where(~held_out()))
    return score_documents(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
