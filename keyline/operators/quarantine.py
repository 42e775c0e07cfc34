"""Setting rejected rows aside while a table is written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType


def set_aside(df: DataFrame, bad: Column, path: str) -> DataFrame:
    """Write ``df`` in one pass, good rows to ``<path>/quarantined=false`` and ``bad`` ones to ``quarantined=true``.

    Returns all rows read back, with the column ``quarantined``.
    """
    df.withColumn("quarantined", F.coalesce(bad, F.lit(False))).write.partitionBy("quarantined").parquet(path)
    schema = StructType(df.schema.fields).add("quarantined", BooleanType())
    return df.sparkSession.read.schema(schema).parquet(path)
