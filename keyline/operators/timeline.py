"""Work along each key's time line: what came just before, what held at a moment, and visits.

Most keys have few rows and are handled in one window each.  A key with more
than ``BUSY`` rows would put them all into one task, so its time line is cut
into stretches first, and what one stretch ends with is carried into the next
(see :mod:`keyline.operators.prefix`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.operators import prefix
from keyline.operators.joins import sized_broadcast
from keyline.session import materialize

#: Rows of one key that a task may have to sort.
BUSY = 1 << 20


def cut_busy_keys(df: DataFrame, keys: list[str], along: str, busy: int = BUSY) -> DataFrame:
    """Add ``_stretch``, the part of its key's time line that a row lies in, if any key has more than ``busy`` rows.

    ``along`` is an integer column that is never null, and so are the keys.
    Stretches are evenly long, so that a busy key's hold about ``busy`` rows
    each where its rows are spread evenly; other keys have a single one.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(along).alias("_first"), F.max(along).alias("_last"))
    cuts = materialize(sizes.where(F.col("_n") > busy).select(
        *keys, "_first", (F.call_function("div", F.col("_last") - F.col("_first"), F.ceil(F.col("_n") / busy)) + 1).alias("_width")
    ))
    if cuts.isEmpty():
        return df
    stretch = F.coalesce(F.call_function("div", F.col(along) - F.col("_first"), F.col("_width")), F.lit(0))
    return df.join(sized_broadcast(cuts), keys, "left").withColumn("_stretch", stretch).drop("_first", "_width")


def highest_so_far(df: DataFrame, value: str, out: str, keys: list[str], order: list[str], before: bool = False) -> DataFrame:
    """Add ``out``, the largest ``value`` among a key's rows up to this one in ``order`` (``before``: without this one).

    Takes tables with or without the stretches of :func:`cut_busy_keys`; the
    stretches must rise along ``order``.
    """
    if "_stretch" in df.columns:
        return prefix.running(df, value, out, keys, ["_stretch", *order], "_stretch", "max", not before, width=1)
    frame = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else Window.currentRow)
    return df.withColumn(out, F.max(value).over(frame))


def history(changes: DataFrame, key: str, at: str, newest: str, busy: int = BUSY) -> DataFrame:
    """One row per change with ``valid_to``, the time of the key's next change; null if there is none.

    Of changes of a key at the same time ``at`` only the one with the largest
    ``newest`` counts, so repeated rows count once.  Rows without a key are dropped.
    """
    rest = [c for c in changes.columns if c not in (key, at)]
    once = changes.where(F.col(key).isNotNull()).groupBy(key, at).agg(F.max_by(F.struct(*rest), newest).alias("_row"))
    backwards = once.withColumn("_back", -F.unix_micros(at))
    following = highest_so_far(cut_busy_keys(backwards, [key], "_back", busy), "_back", "_next", [key], ["_back"], before=True)
    return following.select(key, at, "_row.*", F.timestamp_micros(-F.col("_next")).alias("valid_to"))


def sessions(views: DataFrame, user: str, at: str, page: str, gap: int, busy: int = BUSY) -> DataFrame:
    """Visits of each user: views no more than ``gap`` after the one before belong together.

    ``at`` is a whole number in the unit of ``gap``.  Rows equal in all three
    columns are one view; rows without a user or time are skipped.
    """
    once = views.where(F.col(user).isNotNull() & F.col(at).isNotNull()).select(user, at, page).distinct()
    known = highest_so_far(cut_busy_keys(once, [user], at, busy), at, "_before", [user], [at, page], before=True)
    opens = F.col("_before").isNull() | (F.col(at) - F.col("_before") > gap)
    placed = highest_so_far(known.withColumn("_opening", F.when(opens, F.col(at))), "_opening", "session_start", [user], [at, page])
    return placed.groupBy(user, "session_start").agg(
        F.max(at).alias("session_end"), F.count(F.lit(1)).alias("views"), F.count_distinct(page).alias("pages")
    )


def enrich_as_of(
    rows: DataFrame, facts: DataFrame, key: str, rows_at: str, facts_at: str, take: list[str], prefer: list[str], busy: int = BUSY
) -> DataFrame:
    """Add to each of ``rows`` the columns ``take`` of the key's newest fact at that time (a fact of the same moment counts).

    Both tables are merged along each key's time line and the newest fact is
    carried forward, so rows and facts are never paired.  Among facts of the
    same time the one with the largest ``prefer`` wins.  Rows without a key,
    or before the first fact, get nulls.
    """
    fact = F.struct(F.col(facts_at).alias("_at"), *[F.col(c).alias(f"_by{i}") for i, c in enumerate(prefer)], F.struct(*take).alias("_taken"))
    known = facts.where(F.col(key).isNotNull() & F.col(facts_at).isNotNull()).select(F.col(key).alias("_key"), F.unix_micros(facts_at).alias("_us"), fact.alias("_fact")).distinct()
    keyed = F.col(key).isNotNull() & F.col(rows_at).isNotNull()
    asked = rows.where(keyed).select(F.col(key).alias("_key"), F.unix_micros(rows_at).alias("_us"), F.struct(*rows.columns).alias("_row"))
    merged = known.unionByName(asked, allowMissingColumns=True).withColumn("_asks", F.col("_row").isNotNull())
    carried = highest_so_far(cut_busy_keys(merged, ["_key"], "_us", busy), "_fact", "_newest", ["_key"], ["_us", "_asks"])
    found = carried.where("_asks").select("_row.*", *[F.col(f"_newest._taken.{c}").alias(c) for c in take])
    return found.unionByName(rows.where(~keyed), allowMissingColumns=True)


def values_before(df: DataFrame, value: str, out: str, key: str, at: str, order: list[str], n: int, busy: int = BUSY) -> DataFrame:
    """Add ``out``, the ``n`` values of the key's rows just before this one along ``order``, or all if there are fewer.

    ``at`` is the first column of ``order`` as a whole number.  A busy key's
    rows are numbered and cut into blocks; each block also gets the last ``n``
    rows of the one before it, which its first rows look back on.
    """
    last = lambda *keys: F.collect_list(value).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(-n, -1))
    cut = cut_busy_keys(df, [key], at, busy)
    if "_stretch" not in cut.columns:
        return df.withColumn(out, last(key))
    numbered = prefix.running_count(cut, "_place", [key], ["_stretch", *order], "_stretch", width=1)
    size = max(busy, n)
    placed = numbered.withColumn("_block", prefix.floor_div(F.col("_place") - 1, size)).withColumn("_own", F.lit(True))
    shown = placed.where((F.col("_place") - 1) % size >= size - n).withColumns({"_block": F.col("_block") + 1, "_own": F.lit(False)})
    return placed.unionByName(shown).withColumn(out, last(key, "_block")).where("_own").select(*df.columns, out)


def median(values: str | Column) -> Column:
    """The middle of an array without nulls, or the mean of its two middle values."""
    def middle(ordered: Column) -> Column:
        at = lambda i: F.get(ordered, i.cast("int")).cast("double")
        return (at(F.floor((F.size(ordered) - 1) / 2)) + at(F.floor(F.size(ordered) / 2))) / 2

    # The sorted array is bound once, as the only element of an array.
    return F.get(F.transform(F.array(F.sort_array(values)), middle), F.lit(0))
