"""Document quality from the quality of lines, labelled by a conditional random field.

Junk comes in runs: a menu, a table torn apart, a block of shouted or repeated
words.  A linear-chain conditional random field therefore labels the lines of
a document good or bad together, from each line's own figures and those of the
lines before and behind.  The forward-backward algorithm gives each line's
probability of being bad; their mean, weighted by length, is the document's
share of bad text, which a logistic curve turns into its score.

Labels exist for documents only.  Training starts from lines that carry their
document's label and then lets the model relabel the lines of bad documents,
which often hold good lines too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.batches import held_out, text_slices

#: Bytes of text handled at once; the figures of a slice take some twenty times as much memory.
SLICE = 4 << 20
#: Labelled documents to learn from at most, of each kind.
SAMPLE = 3_000
#: Scores from this on are kept.
THRESHOLD = 0.5
#: Where each figure of a line changes its level: six shares, the mean word length, the log length.
SHARES = [0.005, 0.02, 0.06, 0.12, 0.25, 0.45, 0.7]
EDGES = [SHARES, SHARES, SHARES, SHARES, SHARES, [0.1, 0.25, 0.4, 0.5, 0.6, 0.75, 0.9], [2, 3, 4, 5, 6.5, 9, 14], [1, 2.5, 3.5, 4.5, 5.5, 6.5, 8]]
LEVELS = 8
STEPS, RATE, DECAY, RELABELLINGS = 80, 0.2, 1e-4, 2

_CLASSES = {"upper": range(65, 91), "digit": range(48, 58), "stop": b".,;:?'-", "sign": b"!\"#$%&()*+/<=>@[\\]^_`{|}~", "space": b" \t\r"}


def line_figures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(figures, lengths, lines): a row of figures for each line, its bytes, and the lines of each text.

    The figures are shares of capitals, digits, stops and other signs, the
    share of words that repeat the word before, the share of distinct words,
    the mean length of words, and the logarithm of the line's length.
    """
    split = pc.split_pattern(texts, "\n")
    n_lines = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    lines = split.flatten()
    sizes = pc.binary_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.frombuffer(b"".join(lines.cast(pa.binary()).to_pylist()), np.uint8)
    ends = np.cumsum(sizes)
    kinds = np.zeros(256, np.uint8)
    for k, members in enumerate(_CLASSES.values(), 1):
        kinds[list(members)] = k
    kind = kinds[flat]
    count = []
    for k in range(1, len(_CLASSES) + 1):
        seen = np.cumsum(kind == k, dtype=np.int32)
        seen = np.append(seen, np.int32(0))  # so that place -1, before the first byte, counts none
        count.append((seen[ends - 1] - seen[ends - sizes - 1]) * (sizes > 0))
    upper, digit, stop, sign, space = count
    letters = np.maximum(sizes - digit - stop - sign - space, 1)
    words = pc.split_pattern(lines, " ")
    n_words = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    of = np.repeat(np.arange(len(lines)), n_words)
    again = np.bincount(of[1:][(codes[1:] == codes[:-1]) & (of[1:] == of[:-1])], minlength=len(lines))
    own = np.unique(of * (codes.max(initial=0) + 1) + codes) // (codes.max(initial=0) + 1)
    distinct = np.bincount(own, minlength=len(lines))
    shown = np.maximum(sizes, 1)
    figures = np.stack([upper / letters, digit / shown, stop / shown, sign / shown, again / n_words, distinct / n_words, letters / n_words, np.log1p(sizes)], 1)
    return figures, sizes, n_lines


def levels(figures: np.ndarray, n_lines: np.ndarray) -> np.ndarray:
    """The features that are on for each line: a level of each figure, its own and its neighbours'."""
    width = figures.shape[1]
    own = np.stack([np.searchsorted(EDGES[k], figures[:, k], side="right") for k in range(width)], 1)
    own += np.arange(width) * (LEVELS + 1)
    none, span = np.arange(width) * (LEVELS + 1) + LEVELS, width * (LEVELS + 1)
    ends = np.cumsum(n_lines)
    before, behind = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[(ends - n_lines)[n_lines > 0]] = none
    behind[(ends - 1)[n_lines > 0]] = none
    return np.concatenate([own, before + span, behind + 2 * span], 1)


def marginals(bad: np.ndarray, move: np.ndarray, n_lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being bad, and the expected number of moves between labels.

    ``bad`` scores label 1 of each line against label 0, and ``move`` scores
    each pair of labels in a row.  All documents advance line by line together.
    """
    order = np.argsort(-n_lines, kind="stable")
    first, sizes = (np.cumsum(n_lines) - n_lines)[order], n_lines[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    emit = np.stack([np.zeros(len(bad)), bad], 1)
    ahead, back = emit.copy(), np.zeros_like(emit)
    for t in range(1, longest):
        at = first[: active[t]] + t
        x = ahead[at - 1][:, :, None] + move
        ahead[at] += np.logaddexp(x[:, 0], x[:, 1])
    moves = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = first[: active[t]] + t
        x = move + (emit[at] + back[at])[:, None, :]
        back[at - 1] = np.logaddexp(x[:, :, 0], x[:, :, 1])
        both = ahead[at - 1][:, :, None] + x
        both -= both.max((1, 2), keepdims=True)
        both = np.exp(both)
        moves += (both / both.sum((1, 2), keepdims=True)).sum(0)
    total = ahead + back
    return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -50, 50))), moves


def bad_share(p: np.ndarray, sizes: np.ndarray, n_lines: np.ndarray) -> np.ndarray:
    """Mean of the lines' probabilities in each document, weighted by length (at least 1)."""
    of, weight = np.repeat(np.arange(len(n_lines)), n_lines), np.maximum(sizes, 1)
    return np.bincount(of, p * weight, len(n_lines)) / np.maximum(np.bincount(of, weight, len(n_lines)), 1)


def fit(texts: pa.Array, good: np.ndarray) -> dict:
    """Learn the field and the score's curve from texts and their labels."""
    parts = [line_figures(b.column(0)) for b in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", SLICE)]
    figures, sizes, n_lines = (np.concatenate(x) for x in zip(*parts))
    on = levels(figures, n_lines)
    size = 3 * figures.shape[1] * (LEVELS + 1)
    line_good = np.repeat(good.astype(bool), n_lines)
    target = (~line_good).astype(float)
    starts = np.cumsum(n_lines) - n_lines
    inside = np.ones(len(target), bool)
    inside[starts] = False
    w, move = np.zeros(size), np.zeros((2, 2))
    for turn in range(RELABELLINGS + 1):
        pairs = np.zeros((2, 2))
        now, last = target[inside], target[np.flatnonzero(inside) - 1]
        for a in (0, 1):
            for b in (0, 1):
                pairs[a, b] = ((last if a else 1 - last) * (now if b else 1 - now)).sum()
        state = [np.zeros(size), np.zeros(size), np.zeros((2, 2)), np.zeros((2, 2))]
        for step in range(1, STEPS + 1):
            p, moves = marginals(w[on].sum(1), move, n_lines)
            gw = np.bincount(on.ravel(), np.repeat(p - target, on.shape[1]), size) / len(target) + DECAY * w
            gm = (moves - pairs) / len(target) + DECAY * move
            for k, g in ((0, gw), (2, gm)):
                state[k] = 0.9 * state[k] + 0.1 * g
                state[k + 1] = 0.99 * state[k + 1] + 0.01 * g**2
            adam = lambda k: RATE * (state[k] / (1 - 0.9**step)) / (np.sqrt(state[k + 1] / (1 - 0.99**step)) + 1e-8)
            w, move = w - adam(0), move - adam(2)
        p, _ = marginals(w[on].sum(1), move, n_lines)
        if turn < RELABELLINGS:
            # A bad document has a bad line at least: its worst.
            worst = np.maximum.reduceat(p, starts)
            target = np.where(line_good, 0.0, np.maximum(p > 0.5, p >= np.repeat(worst, n_lines)))
    share = bad_share(p, sizes, n_lines)
    a, b, y = 0.0, 0.0, good.astype(float)
    for _ in range(50):  # Newton's method, held back a little
        q = 1 / (1 + np.exp(-(a - b * share)))
        h = q * (1 - q)
        hess = np.array([[h.sum(), -(h * share).sum()], [-(h * share).sum(), (h * share**2).sum()]]) + np.eye(2) * 0.5
        step = np.linalg.solve(hess, np.array([(y - q).sum() - 0.01 * a, -((y - q) * share).sum() - 0.01 * b]))
        a, b = a + step[0], b + step[1]
    return {"weights": w, "move": move, "curve": (a, b)}


def scores(texts: pa.Array, model: dict | None) -> np.ndarray:
    """Probability that each text is good; without a model 0.5."""
    if model is None:
        return np.full(len(texts), 0.5)
    figures, sizes, n_lines = line_figures(texts)
    p, _ = marginals(model["weights"][levels(figures, n_lines)].sum(1), model["move"], n_lines)
    a, b = model["curve"]
    return 1 / (1 + np.exp(-(a - b * bad_share(p, sizes, n_lines))))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> dict | None:
    """Learn from documents that ``labels`` (doc_id, quality) marks as good (1) or bad (0).

    At most ``sample`` documents of each kind are used, chosen by a hash of
    their id.  Returns None if either kind is missing.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for q in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    rows = rows.select("quality", F.coalesce("text", F.lit("")).alias("text")).toArrow()
    good = rows.column("quality").to_numpy() == 1
    if good.all() or not good.any():
        return None
    return fit(rows.column("text").combine_chunks(), good)


def score_documents(docs: DataFrame, model: dict | None, threshold: float = THRESHOLD) -> DataFrame:
    """The id, ``score`` (0 to 1, higher: likelier good) and ``predicted`` (1 from ``threshold`` on) of each document.

    A null or empty text counts as one empty line.  Repeated rows score alike;
    columns other than ``doc_id`` and ``text`` are dropped.  Without a model
    (no labels of one kind) every score is 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            score = scores(pc.fill_null(batch.column("text"), ""), model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def drop_bad(docs: DataFrame, model: dict | None, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose texts score at least ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            yield batch.filter(pa.array(scores(pc.fill_null(batch.column("text"), ""), model) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole ``documents`` table, learning from the part of ``labels`` that is not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn(docs, labels.where(~held_out()))
    return score_documents(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
