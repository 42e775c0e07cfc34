"""Exact deduplication of documents through counting quotient filters.

Each partition counts the fingerprints of its texts in quotient filters.  A
filter splits a fingerprint into a quotient, which names a slot, and a
remainder, which is stored there in order with its count.  The filters of all
partitions merge without loss, by merging their sorted remainders, so a
fingerprint's total count is exact however often one text occurs.  Only texts
whose fingerprint occurs more than once are then compared, byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.session import run_folder

#: Bits of a remainder; the 16 bits above them are the quotient.
REMAINDER_BITS = 32
QUOTIENT_BITS = 16
#: Fingerprints that one merged filter should hold.
REGION_SIZE = 1 << 20
LEAST_REGIONS = 64


def normalised(text: Column | str) -> Column:
    """The text that copies share: each run of ASCII white space as one space, null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def to_filter(keys: np.ndarray, counts: np.ndarray, first: int, quotients: int) -> bytes:
    """Lay out sorted distinct fingerprints as a filter over ``quotients`` slots from ``first`` on.

    The parts are: which quotients occur, where each run of remainders ends,
    which remainders have a count above one, the remainders, and those counts.
    """
    quotient = (keys >> REMAINDER_BITS) - first
    occupied = np.zeros(quotients, bool)
    occupied[quotient] = True
    run_ends = np.append(quotient[1:] != quotient[:-1], True)[: len(keys)]
    repeated = counts > 1
    parts = [np.packbits(occupied), np.packbits(run_ends), np.packbits(repeated), keys.astype("<u4"), counts[repeated].astype("<u8")]
    return len(keys).to_bytes(8, "little") + b"".join(p.tobytes() for p in parts)


def from_filter(data: bytes, first: int, quotients: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of a filter and their counts."""
    n, at, parts = int.from_bytes(data[:8], "little"), 8, []
    for size, total in ((-(-quotients // 8), quotients), (-(-n // 8), n), (-(-n // 8), n)):
        parts.append(np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=total).astype(bool))
        at += size
    occupied, run_ends, repeated = parts
    remainder = np.frombuffer(data, "<u4", n, at).astype(np.int64)
    run = np.cumsum(run_ends) - run_ends
    counts = np.ones(n, np.int64)
    counts[repeated] = np.frombuffer(data, "<u8", offset=at + 4 * n)
    return (np.flatnonzero(occupied)[run] + first) << REMAINDER_BITS | remainder, counts


def merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[heads], np.add.reduceat(counts, heads) if len(heads) else counts[:0]


def repeated_fingerprints(fingerprints: DataFrame, regions: int) -> DataFrame:
    """Fingerprints (column ``fingerprint``, 48 bits) that occur more than once, with their ``count``.

    ``regions``, a power of two, is the number of slot ranges that merge apart.
    """
    width = (1 << QUOTIENT_BITS) // regions

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy()
            keys, counts = merge(np.concatenate([keys, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
        cuts = np.searchsorted(keys, np.arange(regions + 1, dtype=np.int64) * width << REMAINDER_BITS)
        full = np.flatnonzero(np.diff(cuts))
        made = [to_filter(keys[cuts[r] : cuts[r + 1]], counts[cuts[r] : cuts[r + 1]], int(r) * width, width) for r in full]
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(made, pa.binary())], ["region", "filter"])

    def combine(key: tuple, filters: pd.DataFrame) -> pd.DataFrame:
        held = [from_filter(f, key[0] * width, width) for f in filters["filter"]]
        keys, counts = merge(*(np.concatenate(x) for x in zip(*held)))
        return pd.DataFrame({"fingerprint": keys[counts > 1], "count": counts[counts > 1]})

    return fingerprints.select("fingerprint").mapInArrow(build, "region int, filter binary").groupBy("region").applyInPandas(combine, "fingerprint long, count long")


def find_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` the document that stays in its place.

    Returns ``doc_id``, ``keep_id`` (the smallest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).
    Null and empty texts equal each other.  Rows without an id are kept only
    if no equal text has one; a row that occurs twice counts twice and both
    are kept, since they are one document.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", normalised("text").alias("text"))
    texts = texts.withColumn("fingerprint", F.shiftrightunsigned(F.xxhash64("text"), 64 - QUOTIENT_BITS - REMAINDER_BITS))
    folder = f"{run_folder(spark, 'exact_dedup')}/digests"
    texts.select("doc_id", "fingerprint", F.sha2("text", 256).alias("text_sha256")).write.parquet(folder)
    digests = spark.read.parquet(folder)
    regions = LEAST_REGIONS
    while regions < 1 << QUOTIENT_BITS and regions * REGION_SIZE < digests.count():
        regions *= 2
    repeated = repeated_fingerprints(digests, regions).select("fingerprint")
    groups = (
        texts.join(repeated.hint("shuffle_hash"), "fingerprint").groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without copies of other documents, all columns kept.

    Rows that repeat a document's id and text are reduced to one.
    """
    found = find_copies(docs).withColumnsRenamed({"doc_id": "_id", "text_sha256": "_sha"})
    dropped = found.where("NOT kept").select("_id", "_sha").distinct()
    twice = found.where("kept AND group_size > 1").groupBy("_id", "_sha").count().where("count > 1").select("_id", "_sha", F.lit(True).alias("_twice"))
    # An id alone does not name a row: it may be missing, or stand on several texts.
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_sha256") == F.col("_sha"))
    # The rows travel as one column, so that none of their names can clash.
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.sha2(normalised("text"), 256).alias("text_sha256"))
    rest = rows.join(dropped, same, "left_anti")
    if twice.isEmpty():
        return rest.select("doc.*")
    marked = rest.join(twice, same, "left")
    return marked.where("_twice IS NULL").unionByName(marked.where("_twice").dropDuplicates(["doc_id", "text_sha256"])).select("doc.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find the copies in the whole ``documents`` table."""
    return find_copies(spark.read.parquet(f"{folder}/documents.parquet"))
