"""Rank all documents for a set of queries at once, by searching two hierarchies together.

A document's score for a query is a sum over the query's words of the word's
weight (rare words weigh more) times its impact in the document (repeats count
less each time, and less in long documents), in whole numbers.

Documents that lean on the same word are put together in leaves, and leaves in
branches; queries that share rare words are put together too.  Each node holds
the largest weight or impact that any of its members has for a word, so the
product of two nodes bounds the score of every pair below them.  A pair of nodes
is passed over whole when its bound is below the weakest of the scores that its
queries' last places already have.  What remains is scored in full.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.llm.batches import passes, plain_words, text_slices
from keyline.session import run_folder

#: Queries that are searched for together; more take several passes.
QUERIES = 256
#: Documents in a leaf, leaves in a branch, and queries in a group.
LEAF, BRANCH, GROUP = 64, 8, 8
RESULT = "item_id long, rank int, doc_id long, score long"


def count_words(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """For each document its number of words (``n``) and how often it holds words of ``vocabulary``."""
    places = {w: i for i, w in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sizes, words, times = [], [], []
            for text in part.column(1):
                split = plain_words(text.as_py())
                found = Counter(filter(None.__ne__, map(places.get, split)))
                sizes.append(len(split))
                words.append(list(found))
                times.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(words, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                ["doc_id", "n", "words", "times"],
            )

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n long, words array<int>, times array<int>")


class Top:
    """The ``k`` best documents of each query so far; equal scores go by ascending id."""

    def __init__(self, queries: int, k: int) -> None:
        self.scores = np.zeros((queries, k))
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    @property
    def last(self) -> np.ndarray:
        """The score in each query's last place, at least 1."""
        return np.maximum(self.scores[:, -1], 1)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        better = (scores >= self.last[queries, None]).any(axis=1)
        queries, scores = queries[better], scores[better]
        if len(queries):
            k = self.scores.shape[1]
            scores = np.concatenate([self.scores[queries], scores], axis=1)
            ids = np.concatenate([self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))], axis=1)
            first = np.lexsort((ids, -scores), axis=-1)[:, :k]
            self.scores[queries], self.ids[queries] = np.take_along_axis(scores, first, 1), np.take_along_axis(ids, first, 1)


def search_block(ids: np.ndarray, starts: np.ndarray, words: np.ndarray, impacts: np.ndarray, weights: np.ndarray, top: Top) -> int:
    """Update ``top`` with the documents of one block; returns how many query-leaf pairs were scored in full.

    Document ``i`` holds ``words[starts[i]:starts[i + 1]]``.  ``weights`` has a row per query
    and a column per word, and rows of a group stand together.
    """
    row = np.repeat(np.arange(len(ids)), np.diff(starts))
    strength = impacts * weights.max(axis=0)[words]
    by_strength = np.lexsort((strength, row))
    held = np.flatnonzero(np.diff(starts))
    leading = words[by_strength[starts[1:][held] - 1]]
    order = held[np.lexsort((np.diff(starts)[held], leading))]
    place = np.full(len(ids), -1)
    place[order] = np.arange(len(order))
    place, width = place[row], weights.shape[1]
    leaves = -(-len(order) // LEAF)
    tips = np.zeros((leaves, width))
    np.maximum.at(tips.reshape(-1), place // LEAF * width + words, impacts)
    branches = np.maximum.reduceat(tips, np.arange(0, leaves, BRANCH), axis=0) if leaves else tips
    groups = np.arange(0, len(weights), GROUP)
    hopeful = np.maximum.reduceat(weights, groups, axis=0) @ branches.T >= np.minimum.reduceat(top.last, groups)[:, None]
    by_place = np.argsort(place, kind="stable")
    edges = np.searchsorted(place[by_place], np.arange(0, leaves + 1) * LEAF)
    scored = 0
    for branch in np.argsort(-hopeful.sum(axis=0), kind="stable"):
        queries = np.flatnonzero(np.repeat(hopeful[:, branch], GROUP)[: len(weights)])
        if not len(queries):
            continue
        span = np.arange(branch * BRANCH, min((branch + 1) * BRANCH, leaves))
        bounds = weights[queries] @ tips[span].T
        for at in np.argsort(-bounds.max(axis=0), kind="stable"):
            left = queries[bounds[:, at] >= top.last[queries]]
            if not len(left):
                continue
            leaf = span[at]
            members = order[leaf * LEAF : (leaf + 1) * LEAF]
            cells = by_place[edges[leaf] : edges[leaf + 1]]
            table = np.zeros((width, len(members)))
            table[words[cells], place[cells] - leaf * LEAF] = impacts[cells]
            top.add(left, weights[left] @ table, ids[members])
            scored += len(left)
    return scored


def weigh(queries: list[list[int]], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of word weights per query, and the order of the rows: queries that share their rarest word stand together."""
    lead = [max(q, key=lambda w: (idf[w], w), default=-1) for q in queries]
    order = np.lexsort((np.arange(len(queries)), lead))
    weights = np.zeros((len(queries), len(idf)))
    for row, q in enumerate(order):
        weights[row, queries[q]] = idf[queries[q]]
    return weights, order


def rank(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each item (``item_id``, ``text``): ``rank`` from 1 and ``score``.

    Items that share an id are one query with the words of all.  Texts that are
    null or have no words find nothing and are found by nothing; neither are
    rows without an id.  Repeated documents are ranked each.  Equal scores go
    by ascending ``doc_id``.  Other columns are dropped.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "ranked_search")
    written = []
    for part in passes(items.where("item_id IS NOT NULL").select("item_id").distinct(), ["item_id"], QUERIES):
        texts: dict[int, set[bytes]] = {}
        for r in items.join(F.broadcast(part), "item_id", "left_semi").select("item_id", F.col("text").cast("binary").alias("text")).collect():
            texts.setdefault(r.item_id, set()).update(plain_words(r.text))
        written.append(f"{folder}/ranked-{len(written)}")
        _rank_some(docs, texts, k, f"{folder}/words-{len(written)}").write.parquet(written[-1])
    return spark.read.schema(RESULT).parquet(*written) if written else spark.createDataFrame([], RESULT)


def _rank_some(docs: DataFrame, texts: dict[int, set[bytes]], k: int, path: str) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = sorted(set().union(*texts.values()))
    count_words(docs, vocabulary).write.parquet(path)
    counted = spark.read.parquet(path).where("n > 0")
    documents, length = counted.agg(F.count("*"), F.sum("n")).first()
    if not documents or not vocabulary:
        return spark.createDataFrame([], RESULT)
    held = dict(counted.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    idf = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(w, 0) + 1))) for w in range(len(vocabulary))], float)
    places = {w: i for i, w in enumerate(vocabulary)}
    names = list(texts)
    queries = [sorted(places[w] for w in texts[name]) for name in names]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, order = weigh(queries, idf)
        top = Top(len(queries), k)
        for batch in batches:
            if batch.num_rows:
                ids, damping, words, times = batch.columns
                starts = words.offsets.to_numpy() - words.offsets[0].as_py()
                times = times.flatten().to_numpy().astype(np.int64)
                damping = np.repeat(damping.to_numpy(), np.diff(starts))
                search_block(ids.to_numpy(), starts, words.flatten().to_numpy(), 1_000_000_000 * times // (1000 * times + 20 * damping), weights, top)
        item, at = np.nonzero(top.scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[order[i]] for i in item], pa.int64()), pa.array(top.ids[item, at]), pa.array(top.scores[item, at].astype(np.int64))], ["item_id", "doc_id", "score"]
        )

    damping = F.expr(f"50 + (50 * n * {documents}) div {length}")
    found = counted.where("size(words) > 0").select("doc_id", damping.alias("damping"), "words", "times").mapInArrow(search, "item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents of ``documents`` closest to each item of ``benchmark``, for finding leaked test passages."""
    return rank(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
