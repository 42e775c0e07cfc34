"""Running (prefix) aggregates in two passes, so no group needs one big sorted window.

A cumulative frame over a whole key -- or over a whole topic for a running
total -- would put every row of that key into one task.  Instead:

1. Rows get a coarse *bucket*: the leading order columns plus the integer
   order column cut into ranges of ``width``.
2. Rows are shuffled once by bucket.  Inside each bucket a window of bounded
   size gives the within-bucket running value.
3. From the same shuffled rows each bucket is totalled and the totals are
   accumulated across buckets (there are ``rows / width`` of them at most);
   each bucket's base is joined back on.  Both branches share the one
   exchange, so the input is read and shuffled once.

The shape holds for a key with a third of all rows: its buckets spread over
tasks.  The bucket columns must order rows the same way the full order does.

For rows that are persisted, ``bucket_bases`` totals the buckets beforehand.
Each bucket then begins with the sum of all rows before it, so that one window
gives the running sum: rows are shuffled and sorted once and joined with nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order-column range per bucket; rows per bucket are at most this many.
DEFAULT_WIDTH = 1 << 20


def running(
    df: DataFrame,
    value: str,
    out: str,
    keys: list[str],
    order: list[str],
    bucket_on: str,
    how: str = "sum",
    inclusive: bool = True,
    width: int = DEFAULT_WIDTH,
    before_out: str | None = None,
    bases: DataFrame | None = None,
) -> DataFrame:
    """Add ``out`` = running ``how`` (``sum`` or ``max``) of ``value`` per ``keys`` along ``order``.

    ``bucket_on`` is an integer column of ``order``; the columns before it in
    ``order`` and its ranges of ``width`` form the bucket.  ``inclusive``
    includes the current row; otherwise only rows strictly before it count
    (null for the first row under ``max``, 0 under ``sum``).  ``before_out``
    additionally adds the strictly-before value in the same pass.  ``bases``
    are the ``bucket_bases`` of a persisted ``df``, for inclusive sums only.
    """
    if how not in ("sum", "max"):
        raise ValueError(how)
    if bases is not None and (how != "sum" or not inclusive or before_out):
        raise ValueError("bucket bases serve inclusive running sums only")
    lead = order[: order.index(bucket_on)]
    agg = F.sum if how == "sum" else F.max
    b = df.withColumn("_bucket", floor_div(F.col(bucket_on), width))
    coarse = keys + lead + ["_bucket"]

    if bases is not None:
        opening = bases.select(*coarse, F.col("_base").alias(value), F.lit(True).alias("_opens"))
        both = b.withColumn("_opens", F.lit(False)).unionByName(opening, allowMissingColumns=True)
        along = Window.partitionBy(*coarse).orderBy(F.desc("_opens"), *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return both.withColumn(out, F.sum(value).over(along)).where(~F.col("_opens")).drop("_bucket", "_opens")

    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*coarse).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    inner = b.withColumn("_within", agg(value).over(within))
    if before_out:
        strictly = Window.partitionBy(*coarse).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        inner = inner.withColumn("_within_before", agg(value).over(strictly))

    # Bucket totals are read off the window's own output (the inclusive running
    # value at each bucket's last row), so both branches consume the one
    # exchange of rows by bucket and Spark reuses it: the input is read once.
    if inclusive:
        incl = "_within"
    else:
        whole = Window.partitionBy(*coarse).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        inner = inner.withColumn("_within_incl", agg(value).over(whole))
        incl = "_within_incl"
    last = F.max_by(incl, F.struct(*order)) if how == "sum" else F.max(incl)
    totals = inner.groupBy(*coarse).agg(last.alias("_bucket_total"))
    across = Window.partitionBy(*keys).orderBy(*(lead + ["_bucket"])).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*coarse, agg("_bucket_total").over(across).alias("_base"))

    # Null-safe equality infers no not-null filters, so both sides keep one
    # identical input plan and Spark reuses its exchange instead of reading twice.
    renamed = bases.select(*[F.col(c).alias(f"_b_{c}") for c in coarse], "_base")
    cond = [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in coarse]
    joined = inner.join(renamed, cond, "inner").drop(*[f"_b_{c}" for c in coarse])

    def combine(part: str):
        if how == "sum":
            return F.coalesce(F.col("_base"), F.lit(0)) + F.coalesce(F.col(part), F.lit(0))
        return F.greatest(F.col("_base"), F.col(part))

    joined = joined.withColumn(out, combine("_within"))
    if before_out:
        joined = joined.withColumn(before_out, combine("_within_before")).drop("_within_before")
    return joined.drop("_bucket", "_base", "_within", "_within_incl")


def bucket_bases(
    df: DataFrame, value: str, keys: list[str], order: list[str], bucket_on: str, width: int = DEFAULT_WIDTH, start: DataFrame | None = None,
) -> DataFrame:
    """The buckets of ``running`` with their keys' running sum before each (``_base``) and at its end (``_end``).

    ``start`` (``keys`` and ``total``) continues the sums of earlier rows; a
    hot key doesn't skew its join, which has one row per bucket.  The parts of
    a bucket are added before the shuffle and in any order, so as decimals:
    only the running sum itself has to fit 64 bits.
    """
    lead = order[: order.index(bucket_on)]
    bucket = floor_div(F.col(bucket_on), width).alias("_bucket")
    sums = df.groupBy(*keys, *lead, bucket).agg(F.coalesce(F.sum(F.col(value).cast("decimal(20,0)")), F.lit(0)).alias("_sum"))
    along = Window.partitionBy(*keys).orderBy(*lead, "_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = sums.withColumn("_end", F.sum("_sum").over(along))
    if start is not None:
        earlier = start.select(*keys, F.col("total").alias("_start"))
        ends = ends.join(earlier, keys, "left").withColumn("_end", F.col("_end") + F.coalesce("_start", F.lit(0)))
    base = F.col("_end") - F.col("_sum")
    return ends.select(*keys, *lead, "_bucket", base.cast("bigint").alias("_base"), F.col("_end").cast("bigint").alias("_end"))


def running_count(df: DataFrame, out: str, keys: list[str], order: list[str], bucket_on: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = 1-based position of each row within its keys, along ``order``."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    return running(ones, "_one", out, keys, order, bucket_on, "sum", True, width).drop("_one")


def floor_div(col: Column, divisor: int) -> Column:
    """Integer floor division, exact for 64-bit values (negative ones included)."""
    return F.call_function("div", col - F.pmod(col, F.lit(divisor)), F.lit(divisor))
