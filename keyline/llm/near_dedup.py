"""Near-duplicate documents by min-max hashing of word shingles.

Each permutation of a document's shingles yields two values, the smallest and
the largest, so a signature needs half the hash evaluations of plain MinHash.
Both values agree between two documents with a probability of their
similarity.  Signatures are cut into bands; documents that agree on a whole
band are candidates, and every link is confirmed on full shingle sets.

Documents with equal sets count as one from the start.  Candidates that hang
together form clusters.  A cluster of up to ``BLOCK`` documents is compared in
one step.  In a larger one, all documents are first compared with one central
document; only those it doesn't link are then compared with all others, in
blocks, so that no task holds an unbounded group and no link is lost.  Tasks
return as few links as keep the linked documents together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.batches import text_slices
from keyline.llm.components import components
from keyline.session import run_folder

#: Bands, and permutations in each: a band holds twice as many values.
BANDS, BAND_PERMUTATIONS = 28, 3
#: Documents of one cluster that are compared in one step.
BLOCK = 128
SLICE = 4 << 20


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words.

    Words are parted by ASCII white space, A to Z in lower case.  A text with
    fewer words has one run, one without words none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    of = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64))
    coded = split.flatten().dictionary_encode()
    names = coded.dictionary.to_pylist()
    hashes = pd.util.hash_array(np.array(names, object), categorize=False) if names else np.empty(0, np.uint64)
    codes = coded.indices.to_numpy()
    full = np.array([bool(n) for n in names], bool)[codes] if names else np.empty(0, bool)
    words, of = hashes[codes[full]], of[full]
    ends = np.searchsorted(of, np.arange(len(texts)), side="right")
    runs = _mix(words)
    for k in range(1, width):
        runs[:-k] = _mix(runs[:-k] * np.uint64(0x9E3779B97F4A7C15) + words[k:])
    out, start = [], 0
    for end in ends.tolist():
        if end - start >= width:
            out.append(np.unique(runs[start : end - width + 1]))
        elif end > start:
            one = np.array([end - start], np.uint64)
            for w in words[start:end]:
                one = _mix(one * np.uint64(3) ^ w)
            out.append(one)
        else:
            out.append(np.empty(0, np.uint64))
        start = end
    return out


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One key per band for each non-empty set, from the least and greatest value of each permutation."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    rng = np.random.default_rng(20)
    keys = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band + 1, np.uint64)
        for _ in range(BAND_PERMUTATIONS):
            a, b = rng.integers(1, 1 << 63, 2, dtype=np.uint64)
            # The set's hashes are spread already; multiplying an odd number in and folding gives a new order.
            order = (flat ^ b) * (a | np.uint64(1))
            order ^= order >> np.uint64(32)
            order *= np.uint64(0x9E3779B97F4A7C15)
            key = _mix(key * np.uint64(31) + np.minimum.reduceat(order, starts))
            key = _mix(key * np.uint64(31) + np.maximum.reduceat(order, starts))
        keys[:, band] = key
    return keys.astype(np.int64)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the whole set, and the bands' keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            sets = shingle_sets(pc.fill_null(batch.column("text"), ""), width)
            full = [k for k, s in enumerate(sets) if len(s)]
            bands: list = [None] * len(sets)
            for k, keys in zip(full, band_keys([sets[k] for k in full]) if full else ()):
                bands[k] = keys
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def similar(shared: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` are alike by at least ``percent``."""
    return 100 * shared >= percent * (a + b - shared)


def spanning_links(ids: list[int], sets: list[np.ndarray], queries: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that hold together all documents linked by a pair with a query in it."""
    n, sizes = len(ids), np.array([len(s) for s in sets])
    flat, of = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(flat, kind="stable")
    flat, of = flat[order], of[order]
    new = np.append(True, flat[1:] != flat[:-1])
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    of, column = of[common], column[common]
    shared = np.zeros((n, n), np.float32)
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + 8193, 8192))
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            _, at = np.unique(column[a:b], return_inverse=True)
            part = np.zeros((n, int(at.max()) + 1), np.float32)
            part[of[a:b], at] = 1
            shared += part @ part.T
    linked = similar(np.rint(shared).astype(np.int64), sizes[:, None], sizes[None, :], percent) & (queries[:, None] | queries[None, :])
    out, seen = [], np.zeros(n, bool)
    for first in range(n):
        front = [] if seen[first] else [first]
        seen[first] = True
        while front:
            x = front.pop()
            near = np.flatnonzero(linked[x] & ~seen)
            seen[near] = True
            out += [(ids[x], ids[y]) for y in near.tolist()]
            front += near.tolist()
    return out


def confirmed_links(docs: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) confirmed on full sets among the documents of each cluster (``doc_id``, ``cluster``, ``weight``)."""
    spark = docs.sparkSession

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            sets = [s.tobytes() for s in shingle_sets(pc.fill_null(batch.column("text"), ""), width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("cluster"), batch.column("weight"), pa.array(sets, pa.binary())], ["doc_id", "cluster", "weight", "shingles"])

    folder = f"{run_folder(spark, 'near_dedup')}/sets"
    docs.select("doc_id", "text").join(clusters, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "cluster", "weight", "text").mapInArrow(full_sets, "doc_id long, cluster long, weight long, shingles binary").write.parquet(folder)
    sets = spark.read.parquet(folder)
    sizes = sets.groupBy("cluster").agg(F.count("*").alias("size"), F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("centre"))
    large = sizes.where(F.col("size") > BLOCK)
    centres = large.join(sets.select(F.col("doc_id").alias("centre"), F.col("shingles").alias("central")), "centre")

    def with_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for own, central in zip(batch.column("shingles"), batch.column("central")):
                a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (own, central))
                near.append(bool(similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "cluster", "centre", "size")), pa.array(near)], ["doc_id", "cluster", "centre", "size", "near"])

    judged_folder = f"{folder}-judged"
    sets.join(centres, "cluster").select("doc_id", "cluster", "centre", "size", "shingles", "central").mapInArrow(with_centre, "doc_id long, cluster long, centre long, size long, near boolean").write.parquet(judged_folder)
    judged = spark.read.parquet(judged_folder)
    # In a large cluster, documents that the centre doesn't link are queries against all; block numbers deal both out.
    strays = judged.groupBy("cluster").agg(F.count_if(~F.col("near")).alias("strays"))
    blocks = lambda n: F.ceil(n / F.lit(BLOCK)).cast("int")
    deal = lambda n, seed: F.pmod(F.xxhash64("doc_id", F.lit(seed)), n).cast("int")
    parts = judged.join(strays.where("strays > 0"), "cluster").select("doc_id", "cluster", (~F.col("near")).alias("stray"), blocks(F.col("size")).alias("rows"), blocks(F.col("strays")).alias("columns"))
    as_row = parts.select("doc_id", "cluster", F.lit(False).alias("query"), deal(F.col("rows"), 1).alias("i"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("j"))
    as_query = parts.where("stray").select("doc_id", "cluster", F.lit(True).alias("query"), F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("i"), deal(F.col("columns"), 2).alias("j"))
    small = sets.join(sizes.where(F.col("size") <= BLOCK), "cluster").select("doc_id", "cluster", F.lit(True).alias("query"), F.lit(0).alias("i"), F.lit(0).alias("j"), "shingles")
    groups = small.unionByName(as_row.unionByName(as_query).join(sets.select("doc_id", "shingles"), "doc_id"))

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(held: dict) -> pa.RecordBatch:
            ids = [*held]
            links = spanning_links(ids, [np.frombuffer(held[i][1], np.uint64) for i in ids], np.array([held[i][0] for i in ids]), percent)
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

        key, held = None, {}
        for batch in batches:
            for doc_id, c, query, i, j, shingles in zip(*(x.to_pylist() for x in batch.columns)):
                if (c, i, j) != key:
                    if len(held) > 1:
                        yield solve(held)
                    key, held = (c, i, j), {}
                held[doc_id] = (query or held.get(doc_id, (False,))[0], shingles)
        if len(held) > 1:
            yield solve(held)

    found = groups.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j").mapInArrow(within, "a long, b long")
    return found.unionByName(judged.where("near AND doc_id != centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")))


def near_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles are alike by at least ``percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links reach, its own included) and ``kept`` (whether that is its own).
    Null, empty and blank texts have no shingles and no links.  Repeated rows
    of one id are one document in the comparison and come back as often as
    they occur; rows without an id have no links.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_dedup")
    signatures(docs, width).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    full = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    equal = full.groupBy("digest").agg(F.min("doc_id").alias("first"))
    members = full.join(equal, "digest").where("doc_id = first").select("doc_id", F.explode("bands").alias("band")).distinct()
    buckets = members.groupBy("band").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    members.join(buckets, "band").groupBy("doc_id", "least").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    clusters = components(candidates.select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    weights = candidates.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    clusters = clusters.select(F.col("node").alias("doc_id"), F.col("root").alias("cluster")).join(weights, "doc_id")
    links = confirmed_links(docs, clusters, width, percent)
    same = full.join(equal, "digest").where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    roots = components(links.unionByName(same))
    root = F.coalesce("root", "doc_id")
    return signed.join(roots, signed.doc_id == roots.node, "left").select("doc_id", "n_shingles", root.alias("component_id"), F.col("doc_id").eqNullSafe(root).alias("kept"))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stand for their component, all columns kept."""
    dropped = near_components(docs, width, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Link the near copies in the whole ``documents`` table: three-word shingles, 85 percent alike."""
    return near_components(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=85)
