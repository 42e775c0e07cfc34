"""Mine hard negatives for contrastive training by a vertical scan of vectors.

For every anchor the nearest rows of its own label are its positives.  Its hard
negatives are rows of other labels that score nearly as high as a positive.
Nearness is the inner product of integer vectors, so results are exact.

Vectors are held by dimension.  An anchor's dimensions are read in descending
order of their size, a few at a time.  What the unread ones can still add lies
between bounds that follow from each dimension's smallest and largest value; a
row leaves the scan once no score within its bounds can matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.llm.batches import passes
from keyline.session import run_folder

#: Bytes of anchors that one pass sends to every task.
PASS_BYTES = 16 << 20
#: Dimensions read between two cuts of the candidates.
STEP = 8
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Block:
    """Vectors of equal length, held by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels = ids, labels
        self.columns = np.ascontiguousarray(vectors.T)
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)
        self.size = max(-int(self.least.min()), int(self.most.max()))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Blocks from batches of ``id``, ``label`` and ``vector``; each length of vector has its own."""
    for batch in batches:
        ids, labels, vectors = batch.columns
        lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            flat = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
            yield Block(ids.to_numpy()[rows], labels.to_numpy()[rows], flat.reshape(len(rows), length))


def vertical_scan(block: Block, anchor: np.ndarray, rows: np.ndarray, windows: list[tuple[float, float]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that can be among the ``k`` best of any window of scores, with their exact scores."""
    if len(anchor) * block.size * int(np.abs(anchor).max()) >= 1 << 53:
        raise OverflowError("vectors too large for exact scores")
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor[order] * block.least[order], anchor[order] * block.most[order]], axis=0)
    rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), np.int64)], axis=1)
    scores = np.zeros(len(rows), np.int64)
    for start in range(0, len(order), STEP):
        dims = order[start : start + STEP]
        scores = scores + anchor[dims] @ block.columns[np.ix_(dims, rows)]
        low, high = scores + rest[0, start + len(dims)], scores + rest[1, start + len(dims)]
        keep = np.zeros(len(rows), bool)
        for floor, top in windows:
            sure = low[high <= top]
            if len(sure) >= k:
                floor = max(floor, np.partition(sure, len(sure) - k)[len(sure) - k])
            keep |= (low <= top) & (high >= floor)
        rows, scores = rows[keep], scores[keep]
        if not len(rows):
            break
    return rows, scores


class Best:
    """The k highest scores seen so far; smaller ids win ties."""

    def __init__(self, k: int, floor: float, top: float) -> None:
        self.k, self.floor, self.top = k, floor, top
        self.scores = self.ids = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.floor) & (scores <= self.top)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            first = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[first], ids[first]
            if len(first) == self.k:
                self.floor = int(self.scores[-1])


def search(rows: DataFrame, anchors: list[tuple[int, int, np.ndarray]], windows: dict[int, list[tuple[float, float]]], k: int, same: bool) -> DataFrame:
    """Each anchor's ``k`` best rows of its own label (or of all others) in each of its windows of scores.

    Every task gives its own best rows, so what is merged is small: ``anchor``
    and ``window`` (places in the lists given), ``id``, ``score`` and ``place``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {a: [Best(k, *w) for w in spans] for a, spans in windows.items()}
        for block in blocks(batches):
            for a, found in best.items():
                anchor_id, label, vector = anchors[a]
                if len(vector) != len(block.columns):
                    continue
                candidates = np.flatnonzero(((block.labels == label) == same) & (block.ids != anchor_id))
                chosen, scores = vertical_scan(block, vector, candidates, [(b.floor, b.top) for b in found], k)
                for b in found:
                    b.add(scores, block.ids[chosen])
        for a, found in best.items():
            for w, b in enumerate(found):
                n = len(b.ids)
                if n:
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(n, a)), pa.array(np.full(n, w)), pa.array(b.ids), pa.array(b.scores)], ["anchor", "window", "id", "score"])

    found = rows.select("id", "label", "vector").mapInArrow(scan, "anchor long, window long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, nearest: int = 80) -> DataFrame:
    """Hard negatives of the rows that ``is_anchor`` chooses, against all ``rows``.

    ``rows`` holds ``id``, ``label`` and ``vector`` (whole numbers); rows with
    a null among them take no part, and neither do other columns.  A negative
    scores at most as high as the positive and at least ``nearest`` percent of
    it, so positives that score below 0 have none.  Equal scores go by
    ascending id.  Rows repeated in full count once; vectors of different
    lengths never meet; empty vectors match nothing.
    """
    spark = rows.sparkSession
    kept = rows.select("id", "label", "vector").where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)").distinct()
    folder = run_folder(spark, "hard_negatives")
    kept.write.parquet(f"{folder}/vectors")
    kept = spark.read.parquet(f"{folder}/vectors")
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 1
    written = []
    for part in passes(kept.where(is_anchor), ["id", "label", "vector"], max(1, PASS_BYTES // (8 * longest))):
        anchors = [(r.id, r.label, np.array(r.vector, np.int64)) for r in part.collect() if r.vector]
        near = search(kept, anchors, {a: [(-np.inf, np.inf)] for a in range(len(anchors))}, positives, same=True).orderBy("anchor", "place").collect()
        windows: dict[int, list[tuple[float, float]]] = {}
        chosen = []
        for r in near:
            spans = windows.setdefault(r.anchor, [])
            chosen.append((r.anchor, len(spans), anchors[r.anchor][0], r.id, r.score))
            spans.append((-(-nearest * r.score // 100), r.score))
        if chosen:
            pairs = spark.createDataFrame(chosen, "anchor long, window long, anchor_id long, positive_id long, positive_score long")
            found = search(kept, anchors, windows, negatives, same=False).join(F.broadcast(pairs), ["anchor", "window"])
            written.append(f"{folder}/negatives-{len(written)}")
            found.select(
                "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            ).write.parquet(written[-1])
    return spark.read.schema(RESULT).parquet(*written) if written else spark.createDataFrame([], RESULT)


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth row of ``embeddings``, against the whole table.

    Components are scaled by 256 and rounded down.  Every seventh row carries
    the next label, as noise that mining has to cope with.  Vectors with a
    null or non-finite component take no part.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    sound = rows.where("embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return mine(sound.select(F.col("vec_id").alias("id"), label.cast("long").alias("label"), scaled.alias("vector")), F.col("id") % 100 == 0)
