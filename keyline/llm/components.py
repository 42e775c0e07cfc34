"""Connected components of large graphs, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.session import run_folder

#: Turns after which a search that has not ended fails; a few dozen are enough for any graph that can be stored.
TURNS = 1000


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (``node``, ``root``).

    ``links`` has columns ``a`` and ``b`` in any direction; links of a node to
    itself count for nothing, and nodes without links are left out.  Each turn
    first ties a node's larger neighbours, then its smaller ones, to its
    smallest, which needs a number of turns that grows with the logarithm of
    the longest path.  Turns are written to the shared folder.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for turn in range(TURNS):
        path = f"{folder}/turn-{turn}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == before:
            break
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b")
        edges = small.unionByName(least.select("a", F.col("root").alias("b"))).distinct()
    else:
        raise RuntimeError(f"components are not complete after {TURNS} turns")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
