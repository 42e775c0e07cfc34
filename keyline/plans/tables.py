"""Reading the tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyline.sources.envelope import read_log

LOGS = ("count_log", "line_log", "avro_log")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A plain table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def log(spark: SparkSession, folder: str, name: str, topic: str | None = None) -> DataFrame:
    """A record log ``<folder>/<name>.parquet`` under the declared envelope schema."""
    return read_log(spark, f"{folder}/{name}.parquet", topic)


def all_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The three record logs as one envelope table."""
    parts = [log(spark, folder, n) for n in LOGS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
