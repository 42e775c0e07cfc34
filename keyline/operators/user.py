"""Plugging user logic into operators: mappers, flat-mappers, reducers and payload formats.

Column callables (``Column -> Column``) stay in the JVM and are the first
choice.  Opaque Python functions run in Arrow-batched pandas UDFs, one call
per record inside each batch, never row-at-a-time Python UDFs.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType


def map_records(df: DataFrame, mapper: Callable[[Column, Column], tuple[Column, Column]], key: str = "key", value: str = "value") -> DataFrame:
    """One record in, one out: replace ``key`` and ``value`` with ``mapper(key, value)``."""
    k, v = mapper(F.col(key), F.col(value))
    return df.withColumns({key: k, value: v})


def map_records_python(
    df: DataFrame,
    fn: Callable[[object, object], tuple[object, object]],
    key_type: DataType,
    value_type: DataType,
    key: str = "key",
    value: str = "value",
) -> DataFrame:
    """Like :func:`map_records` with an opaque Python ``fn(key, value) -> (key, value)``."""
    out = StructType([StructField("k", key_type), StructField("v", value_type)])

    # Arrow keeps whole numbers beside nulls exact; pandas would turn them into floats.
    @F.arrow_udf(out)
    def apply(keys: pa.Array, values: pa.Array) -> pa.Array:
        pairs = [fn(k, v) for k, v in zip(keys.to_pylist(), values.to_pylist())]
        return pa.array([{"k": k, "v": v} for k, v in pairs], to_arrow_type(out))

    mapped = df.withColumn("_kv", apply(F.col(key), F.col(value)))
    return mapped.withColumns({key: F.col("_kv.k"), value: F.col("_kv.v")}).drop("_kv")


def flat_map_values(df: DataFrame, fn: Callable[[Column], Column], value: str = "value", out: str = "value") -> DataFrame:
    """Zero or more values per record from an array-valued Column function, keeping key and order (``pos``)."""
    rest = [c for c in df.columns if c != value]
    return df.select(*rest, F.posexplode(fn(F.col(value))).alias("pos", out))


def flat_map_values_python(
    df: DataFrame, fn: Callable[[object], Iterable[object]], value: str = "value", out: str = "value", element: DataType = StringType()
) -> DataFrame:
    """Like :func:`flat_map_values` with an opaque Python ``fn(value) -> iterable``; null values give no rows."""

    @F.pandas_udf(ArrayType(element))
    def apply(values: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else list(fn(v)) for v in values])

    return flat_map_values(df, apply, value, out)


def reduce_values(
    df: DataFrame, fn: Callable[[object, object], object], value_type: DataType, key: str = "key", value: str = "value"
) -> DataFrame:
    """One row per key: its values folded by an opaque Python ``fn(value, value) -> value``.

    ``fn`` must be associative and commutative.  Rows without a key are
    dropped.  Each task first folds what it has of a key, so a busy key sends
    one row per task; rows come sorted by key, so no group is held in memory.
    """
    out = StructType([StructField(key, df.schema[key].dataType), StructField(value, value_type)])
    arrow = to_arrow_schema(out)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        for batch in batches:
            done = []
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if k == current:
                    total = fn(total, v)
                    continue
                if current is not None:
                    done.append({key: current, value: total})
                current, total = k, v
            yield pa.RecordBatch.from_pylist(done, arrow)
        if current is not None:
            yield pa.RecordBatch.from_pylist([{key: current, value: total}], arrow)

    kept = df.where(F.col(key).isNotNull()).select(key, F.col(value).cast(value_type).alias(value))
    partial = kept.sortWithinPartitions(key).mapInArrow(fold, out)
    return partial.repartition(key).sortWithinPartitions(key).mapInArrow(fold, out)


def python_partitioner(fn: Callable[[bytes | None, int], int]) -> Callable[[Column, int], Column]:
    """A partitioner from an opaque Python ``fn(key, partitions) -> partition``, for publishing to file topics."""

    def partitioner(key: Column, partitions: int) -> Column:
        @F.arrow_udf("int")
        def place(keys: pa.Array) -> pa.Array:
            return pa.array([fn(k, partitions) for k in keys.to_pylist()], pa.int32())

        return place(key.cast("binary"))

    return partitioner


@dataclass(frozen=True)
class PayloadFormat:
    """A user payload format: Column functions from bytes to a typed value and back."""

    name: str
    decode: Callable[[Column], Column]
    encode: Callable[[Column], Column]


def decode_with(df: DataFrame, fmt: PayloadFormat, column: str = "value", out: str | None = None) -> DataFrame:
    return df.withColumn(out or column, fmt.decode(F.col(column)))


def encode_with(df: DataFrame, fmt: PayloadFormat, column: str = "value", out: str | None = None) -> DataFrame:
    return df.withColumn(out or column, fmt.encode(F.col(column)))
