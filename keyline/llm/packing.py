"""Pack documents into fixed-length token sequences beside lexically similar ones.

A window is filled from a seed document and its nearest unused neighbours by
BM25, so that a sequence holds related text.  The inverted index is sharded by
topic: a tree of topics, grown on a bounded sample, puts every document beside
those with similar words, and each run of about ``SHARD_TOKENS`` tokens in that
order has an index of its own, which one task builds, queries and drops.  A
seed asks the shard of its topic alone, so the work grows with the corpus and
not with its square.  Document frequencies and the mean length are those of
the whole corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.batches import text_slices
from keyline.llm.bpe import Encoder, gather, load_vocabulary
from keyline.session import run_folder

WINDOW = 4096
#: Tokens in one shard of the index.
SHARD_TOKENS = 4_000_000
#: A seed's query: its terms of highest weight.
QUERY_TERMS = 32
#: BM25 term saturation and length normalisation.
K1, B = 1.2, 0.75
#: Documents that the topics are grown on, and those of them that a topic holds at least.
SAMPLE, LEAST = 16_384, 8
#: Dimensions of a document's vector.
DIMENSIONS = 32

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Topics:
    """A tree that orders documents by their words, so that similar ones stand together.

    A document's vector is a random projection of its weighted terms.  Each
    inner node splits its documents where the main direction of their vectors
    parts them best.  Nodes are numbered from left to right.
    """

    def __init__(self, idf: np.ndarray, docs: list[np.ndarray]) -> None:
        self.idf, self.directions, self.cuts, self.below = idf, [], [], []
        vectors = self.vectors(docs)
        open_nodes = [(None, 0, np.arange(len(docs)))]
        while open_nodes:
            parent, side, own = open_nodes.pop()
            node = len(self.cuts)
            if parent is not None:
                self.below[parent][side] = node
            direction, cut = self.split(vectors[own])
            self.directions.append(direction)
            self.cuts.append(cut)
            self.below.append([node, node])
            if cut is not None:
                high = self.along(vectors[own], direction) > cut
                open_nodes += [(node, 1, own[high]), (node, 0, own[~high])]
        self.directions, self.below = np.array(self.directions), np.array(self.below)
        self.cuts = np.array([0 if c is None else c for c in self.cuts])

    def vectors(self, docs: list[np.ndarray]) -> np.ndarray:
        axes = np.random.default_rng(7).standard_normal((len(self.idf), DIMENSIONS), np.float32)
        out = np.zeros((len(docs), DIMENSIONS), np.float32)
        for k, ids in enumerate(docs):
            term, tf = np.unique(ids, return_counts=True)
            out[k] = (self.idf[term] * tf / (tf + K1)).astype(np.float32) @ axes[term]
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    @staticmethod
    def along(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
        # Rounded, so that copies stay together.
        return np.round((vectors * directions).sum(axis=1, dtype=float), 5)

    def split(self, vectors: np.ndarray) -> tuple[np.ndarray, float | None]:
        """The main direction and the place on it that leaves the least variance on both sides, or None for a leaf."""
        n = len(vectors)
        if n < 2 * LEAST:
            return np.zeros(DIMENSIONS, np.float32), None
        centred = vectors - vectors.mean(axis=0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        place = np.sort(self.along(vectors, direction))
        k = np.arange(max(LEAST, n // 8), n - max(LEAST, n // 8) + 1)
        k = k[place[k - 1] < place[k]]
        if not len(k):
            return direction, None
        low = np.cumsum(place)[k - 1]
        k = k[np.argmax((low / k - (place.sum() - low) / (n - k)) ** 2 * k * (n - k))]
        return direction, float(place[k - 1])

    def place(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of each document, and its place there."""
        vectors, at = self.vectors(docs), np.zeros(len(docs), np.int64)
        while True:
            along = self.along(vectors, self.directions[at])
            below = self.below[at, (along > self.cuts[at]).astype(int)]
            if (below == at).all():
                return at, along
            at = below


def tokenize(docs: DataFrame, vocabulary: dict, end_id: int, topics: Topics | None = None) -> DataFrame:
    """Token ids of each text (null: empty) with ``end_id`` behind, as packed little-endian integers.

    ``topic`` and ``along`` are the document's place in the order of topics, if given.
    """
    kind = np.dtype("<u2" if len(vocabulary["spelled"]) <= 1 << 16 else "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in text_slices(batches, "text"):
            codes, ends, ids, id_ends = encoder.encode(pc.fill_null(batch.column("text"), ""))
            flat, flat_ends = gather(ids.astype(kind), id_ends, codes)
            cuts = np.concatenate([[0], flat_ends])[np.concatenate([[0], ends])].tolist()
            rows = [np.append(flat[a:b], kind.type(end_id)) for a, b in zip(cuts, cuts[1:])]
            topic, along = topics.place(rows) if topics else (np.zeros(len(rows), np.int64), np.zeros(len(rows)))
            columns = [batch.column("doc_id"), pa.array(np.diff(cuts) + 1, pa.int64()), pa.array([r.tobytes() for r in rows], pa.binary()), pa.array(topic), pa.array(along)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "topic", "along"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, topic long, along double")


def token_frequencies(tokens: DataFrame, size: int, kind: str) -> np.ndarray:
    """In how many documents each token id occurs: one number per vocabulary entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                own = np.zeros(size, bool)
                own[np.frombuffer(ids.as_py(), kind)] = True
                seen += own
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["token", "docs"])

    out = np.zeros(size, np.int64)
    found = tokens.select("ids").mapInArrow(run, "token long, docs long").groupBy("token").agg(F.sum("docs").alias("docs")).toPandas()
    out[found["token"]] = found["docs"]
    return out


def inverse_frequencies(tokens: DataFrame, size: int, kind: str, end_id: int) -> np.ndarray:
    """BM25's weight of each token id by the number of documents that hold it."""
    frequencies = token_frequencies(tokens, size, kind)
    idf = np.log1p((tokens.count() - frequencies + 0.5) / (frequencies + 0.5))
    idf[end_id] = 0  # every document has it
    return idf


def bm25(tf: np.ndarray, idf: np.ndarray, sizes: np.ndarray, mean_tokens: float) -> np.ndarray:
    """Weight of a term that occurs ``tf`` times in a document of ``sizes`` tokens."""
    return idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes / mean_tokens))


def fill_windows(docs: list[np.ndarray], idf: np.ndarray, mean_tokens: float, window: int = WINDOW) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of one shard, each a list of (document, start, length).

    Documents are cut where a window ends, and the rest goes on as an unused
    document.  All sequences are full; what is left at the end is laid out in
    sequences whose lengths are powers of two.
    """
    n = len(docs)
    sizes = np.array([len(d) for d in docs], np.int64)
    tokens = np.concatenate(docs).astype(np.int64)
    keys, tf = np.unique(tokens * n + np.repeat(np.arange(n), sizes), return_counts=True)
    term, doc = keys // n, keys % n
    weight = bm25(tf, idf[term], sizes[doc], mean_tokens)
    edges = np.searchsorted(term, np.arange(len(idf) + 1))
    used, free = np.zeros(n, np.int64), np.ones(n, bool)
    by_doc = np.lexsort((-weight, doc))
    rows = np.searchsorted(doc[by_doc], np.arange(n))
    left, cursor = int(sizes.sum()), 0
    while left >= window:
        while not free[cursor]:
            cursor += 1
        seed, room, sequence, scores = cursor, window, [], None
        at = seed
        while True:
            take = int(min(room, sizes[at] - used[at]))
            sequence.append((at, int(used[at]), take))
            used[at] += take
            room -= take
            free[at] = used[at] < sizes[at]
            if not room:
                break
            if scores is None:
                own = by_doc[rows[seed] : rows[seed] + QUERY_TERMS]
                query = term[own[doc[own] == seed]]
                spans = [slice(edges[t], edges[t + 1]) for t in query.tolist()]
                scores = np.bincount(np.concatenate([doc[s] for s in spans]), np.concatenate([weight[s] for s in spans]), n)
                scores[~free] = -1
            scores[at] = -1
            at = int(scores.argmax())
        left -= window
        yield sequence
    rest = [(int(d), int(used[d]), int(sizes[d] - used[d])) for d in np.flatnonzero(free)]
    while left:
        room, sequence = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            d, start, length = rest.pop(0)
            take = min(room, length)
            sequence.append((d, start, take))
            room -= take
            if take < length:
                rest.insert(0, (d, start + take, length - take))
        yield sequence


def pack(docs: DataFrame, vocabulary_path: str, end_id: int = 2) -> DataFrame:
    """Pack every document's tokens, each in exactly one place, into sequences.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` in the
    document, the CRC-32 of its ids, the document's tokens, and its
    ``sequence_id`` and ``offset`` there.  Null and empty texts consist of the
    end token alone.  Repeated rows are packed as often as they occur; other
    columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    vocabulary = load_vocabulary(vocabulary_path)
    size = len(vocabulary["spelled"])
    kind = "<u2" if size <= 1 << 16 else "<u4"
    folder = run_folder(spark, "packing")
    tokenize(docs.sample(min(1.0, SAMPLE / max(docs.count(), 1)), seed=7), vocabulary, end_id).write.parquet(f"{folder}/sample")
    sample = spark.read.parquet(f"{folder}/sample")
    topics = Topics(inverse_frequencies(sample, size, kind, end_id), [np.frombuffer(r.ids, kind) for r in sample.select("ids").toLocalIterator()])

    tokenize(docs, vocabulary, end_id, topics).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    idf = inverse_frequencies(tokens, size, kind, end_id)
    mean_tokens = tokens.agg(F.avg("n_tokens")).first()[0] or 1.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << 32

        def shard(names: list, docs: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal sequence_id
            rows = []
            for sequence in fill_windows(docs, idf, mean_tokens):
                offset = 0
                for d, start, length in sequence:
                    crc = zlib.crc32(docs[d][start : start + length].astype("<u4").tobytes())
                    rows.append((names[d], start, length, crc, len(docs[d]), sequence_id, offset))
                    offset += length
                sequence_id += 1
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], [x.split()[0] for x in PIECES.split(", ")])

        names, held, n = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                names.append(doc_id)
                held.append(np.frombuffer(ids.as_py(), kind))
                n += len(held[-1])
                if n >= SHARD_TOKENS:
                    yield shard(names, held)
                    names, held, n = [], [], 0
        if held:
            yield shard(names, held)

    order = ["topic", "along", "row"]
    laid = tokens.select(*order, "doc_id", "ids").repartitionByRange(*order).sortWithinPartitions(*order)
    return laid.select("doc_id", "ids").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 4,096 tokens."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), path)
