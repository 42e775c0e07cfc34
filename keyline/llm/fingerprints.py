"""Fingerprints of documents from closed syncmers, in Spark's own expressions.

A run of ``RUN`` words is chosen where the least of its words' hashes stands at
the run's first or last place.  That depends on the run alone, not on what
surrounds it, so two texts that share a passage choose the same anchors in it
wherever the passage stands.  The fingerprint keeps every anchor with its
position.  Two texts match where neighbouring anchors stand equally far apart
in both, and their likeness is the share of such steps that they have in common.

Chinese, Japanese and Thai characters count as words of their own, and longer
unbroken strings are cut after ``LONGEST`` characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN = 5
LONGEST = 40
UNSPACED = "\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff"
WORDS = rf"[{UNSPACED}]|[^\s{UNSPACED}]{{1,{LONGEST}}}"
#: Documents that one stretch of the order by id should hold, and stretches at most.
STRETCH, STRETCHES = 2_000, 16_384


def anchors(text: Column) -> Column:
    """A text's closed syncmers in order: the word ``at`` which each begins, and its ``hash``.

    A text of fewer than ``RUN`` words has one anchor, the whole; one without words has none.
    """
    # Plain words are found by a pattern that runs eight times faster and finds the same ones.
    special = text.rlike(f"[{UNSPACED}]") | text.rlike(rf"\S{{{LONGEST + 1}}}")
    words = F.when(special, F.regexp_extract_all(text, F.lit(f"({WORDS})"), F.lit(1))).otherwise(F.regexp_extract_all(text, F.lit(r"(\S+)"), F.lit(1)))
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def choose(h: Column) -> Column:
        n = F.size(h)
        at = lambda i, k: F.get(h, i + k)
        inner = lambda i: F.least(*(at(i, k) for k in range(1, RUN - 1)))
        runs = F.filter(F.sequence(F.lit(0), n - RUN), lambda i: F.least(at(i, 0), at(i, RUN - 1)) <= inner(i))
        anchor = lambda i, value: F.struct(i.alias("at"), value.alias("hash"))
        return F.when(n >= RUN, F.transform(runs, lambda i: anchor(i, F.xxhash64(*(at(i, k) for k in range(RUN)))))).when(n > 0, F.array(anchor(F.lit(0), F.xxhash64(h))))

    # The word hashes are bound once, as the only element of an array.
    return F.coalesce(F.get(F.transform(F.array(hashes), choose), F.lit(0)), F.array().cast("array<struct<at:int,hash:bigint>>"))


def steps(found: Column) -> Column:
    """The distinct pairs of neighbouring anchors with the words between them; a lone anchor stands for itself."""
    # Anchors are taken one by one: found["hash"] in here would copy all hashes for each pair.
    one, other = lambda i: F.get(found, i), lambda i: F.get(found, i + 1)
    pair = lambda i: F.xxhash64(one(i)["hash"], other(i)["hash"], other(i)["at"] - one(i)["at"])
    return F.when(F.size(found) < 2, found["hash"]).otherwise(F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(found) - 2), pair)))


def likeness(a: Column, b: Column) -> Column:
    """Share of common steps among those of both texts; 1 where neither has any."""
    common = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(common, F.size(a) + F.size(b) - common), F.lit(1.0))


def shown(found: Column) -> Column:
    """A fingerprint as text: each anchor's word number and hash."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["at"], F.lower(F.hex(x["hash"])))), ",")


def beside_next(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of each row, and ``next_text`` of the row behind it.

    Rows are in ascending order of ``doc_id`` (null first, equal ids by text),
    and the first follows the last.  The order is cut into stretches at
    quantiles of the ids, and each stretch also receives the first row of the
    one behind it, so no task sorts more than a stretch.
    """
    spark = docs.sparkSession
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("_place"))
    pieces = max(1, min(STRETCHES, rows.count() // STRETCH))
    quantiles = F.percentile_approx("_place", [k / pieces for k in range(1, pieces)] or [0.5], 10 * pieces)
    cuts = sorted(set(rows.agg(quantiles).first()[0] or []))
    edges = F.lit(cuts) if cuts else F.array().cast("array<bigint>")

    def halve(span: Column, _: Column) -> Column:
        low, high = span["low"], span["high"]
        middle = F.shiftright(low + high, 1)
        above = F.get(edges, middle) <= F.col("_place")
        return F.when(low >= high, span).otherwise(F.struct(F.when(above, middle + 1).otherwise(low).alias("low"), F.when(above, high).otherwise(middle).alias("high")))

    # Binary search for the number of cuts up to the row's place.
    search = F.aggregate(F.sequence(F.lit(0), F.lit(len(cuts).bit_length())), F.struct(F.lit(0).alias("low"), F.lit(len(cuts)).alias("high")), halve)
    placed = rows.withColumn("_stretch", search["low"])
    starts = [(r[0], r[1]) for r in placed.groupBy("_stretch").agg(F.min("_place")).orderBy("_stretch").collect()]
    heads = [(first, stretch) for (stretch, _), (_, first) in zip(starts, starts[1:] + starts[:1])]
    guests = rows.join(F.broadcast(spark.createDataFrame(heads, "_place long, _stretch int")), "_place").select("doc_id", "text", "_place", "_stretch", F.lit(True).alias("_guest"))
    every = placed.withColumn("_guest", F.lit(False)).unionByName(guests)
    order = Window.partitionBy("_stretch").orderBy("_guest", "_place", "text")
    return every.withColumn("next_text", F.lead("text").over(order)).where("NOT _guest").drop("_place", "_stretch", "_guest")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, and the same text with its second half replaced by the beginning of the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and
    the likeness of the text's own to the edited text's (``near_edited``) and
    to the next document's (``near_next``).  Null texts are empty; an empty
    text has an empty fingerprint.  Other columns are ignored.
    """
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    both = beside_next(docs).select("doc_id", n.cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    # One-row generators keep anchors and steps from being worked out again for each column that uses them.
    found = F.struct(*(anchors(F.col(c)).alias(name) for c, name in (("text", "own"), ("edited", "changed"), ("next_text", "behind"))))
    both = both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.inline(F.array(found)))
    walked = F.struct(*(steps(F.col(c)).alias(f"{c}_steps") for c in ("own", "changed", "behind")))
    both = both.select("doc_id", "n_chars", "edited_sha256", "own", "changed", F.inline(F.array(walked)))
    return both.select(
        "doc_id", "n_chars", "edited_sha256", shown(F.col("own")).alias("fingerprint"), shown(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own_steps"), F.col("changed_steps")).alias("near_edited"), likeness(F.col("own_steps"), F.col("behind_steps")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint the whole ``documents`` table."""
    return compare_edited(spark.read.parquet(f"{folder}/documents.parquet"))
